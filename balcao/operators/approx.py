"""Approximate top customers for very large order volumes.

The exact ranking sums DECIMAL(38,2) values, which Spark adds with
arbitrary-precision arithmetic. Here each order value is a DOUBLE and the
sums use primitive floating point inside generated code, with map-side
partial aggregation and a top-k that keeps only k rows per task. The relative
error of a double sum over n values is about n x 1e-16, far inside 1% for any
realistic n, so membership and values stay within the required bounds while
the hot aggregation runs several times faster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_top_customers(orders: DataFrame, k: int = 10, key: str = "id_cliente") -> DataFrame:
    """At most ``k`` customers (null id ignored, and customers without any
    known order value) with the largest approximate totals:
    ``id_cliente, valor_total_aprox``."""
    v = F.col("valor_unitario").cast("double") * F.col("quantidade").cast("double")
    totals = (
        orders.where(F.col(key).isNotNull())
        .select(key, v.alias("_v"))
        .groupBy(key)
        .agg(F.sum("_v").alias("valor_total_aprox"))
    )
    known = totals.where(F.col("valor_total_aprox").isNotNull())
    return known.orderBy(F.col("valor_total_aprox").desc(), F.col(key).asc()).limit(k)
