"""Streaming sources and idempotent per-batch sinks."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files landing under ``path`` as a stream, in file-name order.

    ``path`` may be a folder of files or a single file (then its folder is
    watched for that name). Progress is kept by the query's checkpoint, so
    each file is read exactly once across restarts.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_file(spark, path):
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def stream_text_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw text files landing under ``path`` as a stream of
    ``(arquivo, _bloco, texto)`` rows; each file arrives whole in one
    micro-batch, where :func:`balcao.sources.lines.number_lines` numbers it."""
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(path).select(
        F.col("_metadata.file_path").alias("arquivo"),
        F.col("_metadata.file_block_start").alias("_bloco"),
        F.col("value").alias("texto"),
    )


def batch_folder(root: str, batch_id: int) -> str:
    """The folder a micro-batch writes to. Rewriting it on replay makes the
    write idempotent."""
    return f"{root.rstrip('/')}/lote={batch_id:09d}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder, replacing a partial
    write left by a stopped run."""
    df.write.mode("overwrite").parquet(batch_folder(root, batch_id))


def committed_batches(spark: SparkSession, root: str) -> list[int]:
    """Batch ids under ``root`` whose folder write completed."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    ids = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("lote=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def read_appended(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All rows appended by completed micro-batches under ``root``."""
    ids = committed_batches(spark, root)
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[batch_folder(root, i) for i in ids])


def read_latest_snapshot(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The snapshot written by the latest completed micro-batch under ``root``."""
    ids = committed_batches(spark, root)
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(batch_folder(root, ids[-1]))
