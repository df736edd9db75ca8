"""Keyed merges: keep, for each key, the values of its last-arriving row.

Tables are stored as numbered versions under one folder
(``<table>/versao=000001/dados`` and ``.../arquivos``). A merge reads the
latest committed version, adds the rows of files it has not merged before,
keeps the last-arriving row per key and writes the next version. A version is
committed when its ``arquivos`` folder is complete, so a merge stopped midway
leaves the previous version current and a rerun writes the same result.
Merging files already merged changes nothing.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ORDER_KEY = "_ordem"


def latest_by_key(rows: DataFrame, key: str, order: str = ORDER_KEY) -> DataFrame:
    """One row per non-null ``key``: the row with the greatest ``order``.

    ``max_by`` is an ordinary aggregate with a map-side partial step, so a key
    that repeats millions of times sends one candidate per task through the
    shuffle instead of all its rows, and nothing is sorted.
    """
    values = [c for c in rows.columns if c != key]
    packed = rows.where(F.col(key).isNotNull()).select(
        key, F.struct(*values).alias("_v"), F.col(order).alias("_o")
    )
    best = packed.groupBy(key).agg(F.max_by("_v", "_o").alias("_v"))
    return best.select(key, *[F.col("_v")[c].alias(c) for c in values])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def committed_versions(spark: SparkSession, table: str) -> list[int]:
    """Version numbers under ``table`` whose write completed."""
    fs, root = _fs(spark, table)
    if not fs.exists(root):
        return []
    jvm = spark.sparkContext._jvm
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if not name.startswith("versao="):
            continue
        marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "arquivos/_SUCCESS")
        if fs.exists(marker):
            found.append(int(name.split("=", 1)[1]))
    return sorted(found)


def _version_path(table: str, version: int) -> str:
    return f"{table.rstrip('/')}/versao={version:06d}"


def read_current(spark: SparkSession, table: str) -> DataFrame | None:
    """The rows of the latest committed version, or None for a new table."""
    versions = committed_versions(spark, table)
    if not versions:
        return None
    return spark.read.parquet(_version_path(table, versions[-1]) + "/dados")


def merge_files(
    spark: SparkSession,
    table: str,
    rows: DataFrame,
    key: str,
    order: str = ORDER_KEY,
    file_col: str = "arquivo",
) -> DataFrame:
    """Merge ``rows`` (with a file column and an orderable arrival column)
    into the keyed table at ``table`` and return the new current rows.

    Files already recorded in the current version are skipped, so each file is
    merged once; with nothing new the current version stays as it is.
    """
    versions = committed_versions(spark, table)
    current_version = versions[-1] if versions else 0
    if current_version:
        base = _version_path(table, current_version)
        current = spark.read.parquet(base + "/dados")
        merged_files = spark.read.parquet(base + "/arquivos")
        rows = rows.join(merged_files, file_col, "left_anti")
    else:
        current = None
        merged_files = None
    # The incoming rows feed three steps (the emptiness check, the data and
    # the file list); keep them after their one parse. Lost partitions are
    # recomputed from the source.
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        new_files = rows.select(file_col).distinct()
        if current is not None and rows.isEmpty():
            return current
        incoming = rows.drop(file_col)
        combined = incoming if current is None else current.unionByName(incoming)
        result = latest_by_key(combined, key, order)
        files = new_files if merged_files is None else merged_files.unionByName(new_files).distinct()
        target = _version_path(table, current_version + 1)
        result.write.mode("overwrite").parquet(target + "/dados")
        files.write.mode("overwrite").parquet(target + "/arquivos")
    finally:
        rows.unpersist()
    return spark.read.parquet(target + "/dados")
