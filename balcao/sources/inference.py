"""Schema inference over tables of raw lines.

Spark's CSV and JSON readers can infer a schema from a dataset of strings as
well as from files; this hands the line column to them without leaving the
JVM, so inference runs as the same distributed jobs as on files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balcao.functions import drop_trailing_cr


def _text_dataset(spark: SparkSession, lines: DataFrame):
    encoder = spark.sparkContext._jvm.org.apache.spark.sql.Encoders.STRING()
    return getattr(lines.select(F.col("texto").alias("value"))._jdf, "as")(encoder)


def _file_headers(lines: DataFrame) -> DataFrame:
    """``arquivo`` and its header line, without byte-order mark and CR."""
    header = F.regexp_replace(drop_trailing_cr("texto"), "^\uFEFF", "")
    return lines.where(F.col("linha") == 1).select("arquivo", header.alias("_cabecalho"))


def infer_csv(spark: SparkSession, lines: DataFrame, sep: str = ",", header: bool = True) -> DataFrame:
    """CSV lines read with types inferred from the data lines of every file.

    With ``header``, line 1 of each file names that file's fields, so files
    with another column order are read properly: every column holds the values
    of its own name. Columns come in the order of the first file, then names
    that only later files have; without any data line they are all text. A short
    line leaves its last fields null; fields beyond the header are dropped.
    """
    data = lines.where(drop_trailing_cr("texto") != F.lit(""))
    text = drop_trailing_cr("texto")
    names: list[str] = []
    if header:
        headers = _file_headers(lines)
        # One row per distinct header, however many files there are.
        kinds = headers.groupBy("_cabecalho").agg(F.min("arquivo").alias("_a")).orderBy("_a").collect()
        fields = {k["_cabecalho"]: [n.strip().strip('"') for n in k["_cabecalho"].split(sep)] for k in kinds}
        names = list(dict.fromkeys(n for own in fields.values() for n in own))
        data = data.where(F.col("linha") > 1)
        if len(fields) > 1:
            data = data.join(headers, "arquivo")
        options = {"sep": sep, "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
        bound = None
        for line, own in fields.items():
            parsed = F.from_csv(text, ", ".join(f"_{i} string" for i in range(len(own))), options)
            row = F.struct(*((parsed[f"_{own.index(n)}"] if n in own else F.lit(None).cast("string")).alias(n) for n in names))
            same = F.to_csv(row, options)
            if len(fields) == 1:
                text = same
            else:
                fits = F.col("_cabecalho") == F.lit(line)
                bound = F.when(fits, same) if bound is None else bound.when(fits, same)
        text = text if bound is None else bound
    data = data.select(text.alias("texto"))
    reader = spark._jsparkSession.read().option("sep", sep).option("header", "false")
    df = DataFrame(reader.option("inferSchema", "true").csv(_text_dataset(spark, data)), spark)
    if not df.columns and names:  # headers only: the names are known, the types are not
        return spark.createDataFrame([], ", ".join(f"`{name}` string" for name in names))
    return df.toDF(*names) if len(names) == len(df.columns) else df


def infer_json(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """JSON Lines read with the schema inferred from the data; a broken line
    lands in ``_corrupt_record``."""
    data = lines.where(~F.col("texto").rlike(r"^\s*$"))
    return DataFrame(spark._jsparkSession.read().json(_text_dataset(spark, data)), spark)
