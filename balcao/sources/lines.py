"""Raw text lines: the common shape of every CSV and JSON Lines source.

Ingest jobs see a source as a table of lines ``(arquivo, linha, texto)``: the
file path, the 1-based line number inside that file and the line without its
newline. That table either comes from a landing zone that already stores raw
lines (a Parquet table), or is read here from the files themselves with
:func:`read_lines`. Parsing, validation and quarantine then work on lines with
built-in expressions, so every rule (header per file, trailing CR, field
counts, strict types) is explicit and identical for both kinds of input.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from balcao.sources.errors import CorruptInputError, MissingInputError


def _hadoop_path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    matches = fs.globStatus(p)
    return matches is not None and len(matches) > 0


def require_paths(spark: SparkSession, paths: str | list[str]) -> list[str]:
    """Raise :class:`MissingInputError` unless every path (or glob) exists."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    missing = [p for p in paths if not _hadoop_path_exists(spark, p)]
    if missing:
        raise MissingInputError(f"input path does not exist: {', '.join(missing)}")
    return paths


def raw_text(spark: SparkSession, paths: str | list[str], line_sep: str = "\n") -> DataFrame:
    """Text files as ``value`` plus the file path and split start of each line."""
    return spark.read.option("lineSep", line_sep).text(paths).select(
        F.col("_metadata.file_path").alias("arquivo"),
        F.col("_metadata.file_block_start").alias("_bloco"),
        F.col("value").alias("texto"),
    )


def number_lines(raw: DataFrame, spread: bool = False) -> DataFrame:
    """``(arquivo, _bloco, texto)`` rows in scan order to ``(arquivo, linha, texto)``.

    Each input split (a whole file for gzip, a block for plain text) numbers
    its own lines from a monotonically increasing id; a small per-split count
    table (one row per split, never per line) gives each split its offset
    inside its file, and a join adds the offset back. The split table is what
    gets shuffled, not the lines. Works on a batch DataFrame, including one
    micro-batch of a file stream, where every file is whole.
    """
    positioned = raw.select("arquivo", "_bloco", F.monotonically_increasing_id().alias("_pos"), "texto")
    splits = positioned.groupBy("arquivo", "_bloco").agg(
        F.min("_pos").alias("_primeiro"), F.count(F.lit(1)).alias("_n")
    )
    before = Window.partitionBy("arquivo").orderBy("_bloco").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = splits.withColumn("_antes", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    numbered = positioned.join(offsets, ["arquivo", "_bloco"]).select(
        "arquivo",
        (F.col("_antes") + F.col("_pos") - F.col("_primeiro") + 1).alias("linha"),
        "texto",
    )
    if spread:
        spark = raw.sparkSession
        cores = spark.sparkContext.defaultParallelism
        if raw.rdd.getNumPartitions() < cores:
            numbered = numbered.repartition(cores)
    return numbered


def read_lines(
    spark: SparkSession, paths: str | list[str], line_sep: str = "\n", spread: bool = True
) -> DataFrame:
    """Read text files (gzip or plain) into ``(arquivo, linha, texto)``.

    Lines are split on ``line_sep`` only, so a CRLF file keeps its trailing CR
    in ``texto`` exactly as stored; the parsers drop it. Numbering reads the
    files twice (a count pass and the numbering pass); land the lines once
    with :func:`land_lines` and run jobs on the landed table.

    A gzip file cannot be split, so a few large files would leave the parse to
    a few tasks. With ``spread`` the numbered lines are redistributed
    round-robin when the scan has fewer partitions than the cluster has
    cores.
    """
    paths = require_paths(spark, paths)
    return number_lines(raw_text(spark, paths, line_sep), spread=spread)


def land_lines(spark: SparkSession, paths: str | list[str], table: str) -> str:
    """Append the numbered lines of text files to a Parquet table of raw lines
    (``arquivo, linha, texto``), the input every job and stream here accepts.

    Landing keeps the raw data in a columnar, splittable form, decompressed and
    numbered once. Files whose path is already in the table are skipped, so
    landing the same files again changes nothing.
    """
    new = read_lines(spark, paths, spread=False)
    if _hadoop_path_exists(spark, table):
        landed = spark.read.parquet(table).select("arquivo").distinct()
        new = new.join(landed, "arquivo", "left_anti")
    new.write.mode("append").parquet(table)
    return table


@contextmanager
def read_errors() -> Iterator[None]:
    """Around an action: an undecodable file anywhere in its input raises
    :class:`CorruptInputError`, a missing one :class:`MissingInputError`."""
    try:
        yield
    except Exception as err:  # Spark wraps codec errors in several types
        text = str(err)
        if "PATH_NOT_FOUND" in text or "FileNotFoundException" in text:
            raise MissingInputError(text.splitlines()[0]) from err
        raise CorruptInputError(f"input cannot be decoded: {text.splitlines()[0]}") from err


def guard_readable(df: DataFrame) -> DataFrame:
    """Read all of ``df`` once, so that :func:`read_errors` come before a job starts on it."""
    with read_errors():
        df.write.format("noop").mode("overwrite").save()
    return df


def is_blank(text: str = "texto"):
    """True for a line that is empty or only white space."""
    return F.col(text).rlike(r"^\s*$")


def file_month(path: str = "arquivo"):
    """The ``YYYY-MM`` carried by a monthly file name, else null."""
    m = F.regexp_extract(F.col(path), r"([0-9]{4}-[0-9]{2})[^/]*$", 1)
    return F.when(m != "", m)


def file_batch(path: str = "arquivo"):
    """The batch number at the end of a file name (``...-007.csv.gz`` -> 7)."""
    b = F.regexp_extract(F.col(path), r"-([0-9]+)\.[^/]*$", 1)
    return F.when(b != "", b.cast("int"))
