"""Table checks: multiset comparison and schema description."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def compare_tables(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Rows whose multiplicity differs between two tables with the same
    columns: the columns, ``lado`` ('actual' or 'expected', where the row
    occurs more often) and ``n`` the difference in counts.

    Both sides are tagged +1 / -1 and summed per distinct row, one aggregation
    with map-side pre-aggregation instead of a join, so nulls compare equal and
    a row repeated many times costs one partial count per task.
    """
    cols = actual.columns
    tagged = actual.select(*cols, F.lit(1).alias("_s")).unionByName(
        expected.select(*cols, F.lit(-1).alias("_s"))
    )
    diff = tagged.groupBy(*cols).agg(F.sum("_s").alias("_d")).where(F.col("_d") != 0)
    return diff.select(
        *cols,
        F.when(F.col("_d") > 0, F.lit("actual")).otherwise(F.lit("expected")).alias("lado"),
        F.abs(F.col("_d")).cast("bigint").alias("n"),
    )


def describe_schema(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per column of ``df`` in order: ``coluna`` and ``tipo`` in
    lower-case SQL form. Reads only the schema, never the data."""
    rows = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    return spark.createDataFrame(rows, "coluna string, tipo string")


def join_key_report(relation: str, rows: DataFrame, key: str, others: DataFrame, other_key: str) -> DataFrame:
    """One row on what an inner join of ``rows`` with ``others`` loses and multiplies.

    Both sides are counted per key first, so a key shared by many rows joins as
    one row a side.
    """
    looked_up = rows.groupBy(F.col(key).alias("chave")).agg(F.count("*").alias("n"))
    matches = others.where(F.col(other_key).isNotNull()).groupBy(F.col(other_key).alias("chave")).agg(F.count("*").alias("m"))
    missing = F.col("chave").isNotNull() & F.col("m").isNull()
    counts = {
        "linhas": F.sum("n"),
        "nulos": F.sum(F.when(F.col("chave").isNull(), F.col("n"))),
        "sem_par": F.sum(F.when(missing, F.col("n"))),
        "chaves_sem_par": F.count(F.when(missing, 1)),
        "multiplicadas": F.sum(F.when(F.col("m") > 1, F.col("n"))),
        "linhas_juntas": F.sum(F.col("n") * F.col("m")),
    }
    return looked_up.join(matches, "chave", "left").agg(
        F.lit(relation).alias("relacao"), *[F.coalesce(c, F.lit(0)).alias(name) for name, c in counts.items()]
    )
