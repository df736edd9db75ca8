"""Parquet sinks and read-back inspection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_parquet_overwrite(df: DataFrame, path: str) -> str:
    """Write ``df`` to ``path`` as Parquet, replacing what was there; no
    partition columns. Returns ``path``."""
    df.write.mode("overwrite").parquet(path)
    return path


def inspect_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet dataset back and describe it: one row per column with
    ``coluna``, ``tipo`` (lower-case SQL form), ``linhas`` (rows read) and
    ``nulos`` (rows where the column is null).

    All counts come from one aggregation pass over the data; the per-column
    rows are produced by ``stack`` on that single result row.
    """
    df = spark.read.parquet(path)
    cols = df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("_linhas"),
        *[F.count(F.when(F.col(c).isNull(), 1)).alias(f"_n{i}") for i, c in enumerate(cols)],
    )
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    pairs = ", ".join(f"'{c}', '{types[c]}', `_n{i}`" for i, c in enumerate(cols))
    return counts.selectExpr(
        f"stack({len(cols)}, {pairs}) AS (coluna, tipo, nulos)", "_linhas AS linhas"
    ).select("coluna", "tipo", "linhas", "nulos")


def show_preview(df: DataFrame, n: int = 20) -> None:
    """Print the first ``n`` rows to the console without truncating long text
    (names hundreds of characters long are printed whole)."""
    df.show(n, truncate=False)
