"""Sets of products that customers buy together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balcao.operators.orders import product_name


def product_sets(orders: DataFrame, support: float = 0.005, least: int = 3) -> DataFrame:
    """Sets of at least ``least`` products that a share of ``support`` of all baskets contain.

    A basket is what one customer ordered in one calendar month. Returns ``produtos``
    in order, ``cestas`` (baskets with all of them) and ``suporte`` (their share).
    Spark's frequent-pattern growth finds the sets, each branch of its tree in a task of its own.
    """
    bought = orders.select("id_cliente", F.trunc(F.col("data_criacao").cast("date"), "month").alias("mes"), product_name().alias("produto"))
    baskets = bought.dropna().groupBy("id_cliente", "mes").agg(F.collect_set("produto").alias("items")).select("items").persist()
    number = baskets.count()
    # The search takes a slightly lower share, as its own limit is rounded; the exact test follows.
    found = FPGrowth(minSupport=support * (1 - 1e-9)).fit(baskets).freqItemsets if number else None
    baskets.unpersist()
    if found is None:
        found = baskets.select("items", F.lit(0).cast("bigint").alias("freq"))
    share = F.col("freq") / F.lit(max(number, 1))
    frequent = found.where((F.size("items") >= least) & (share >= support))
    return frequent.select(F.array_sort("items").alias("produtos"), F.col("freq").alias("cestas"), share.alias("suporte"))
