"""Connected groups of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balcao.plans.workspace import stored


def _attach(links: DataFrame, both_ways: bool) -> DataFrame:
    """Point the neighbours of each node at its smallest neighbour.

    With `both_ways` every node passes its larger neighbours on; else it passes
    on itself and its smaller ones.
    """
    if both_ways:
        links = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    joined = links.join(least, "a")
    if both_ways:
        moved = joined.filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b"))
        )
    return moved.filter(F.col("a") != F.col("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """Smallest node that each linked node can reach.

    `links` has the columns a and b, in any order and with repeats. Returns
    node and component for every node with a link to another one. Each round
    is written to the shared checkpoint folder, so a lost executor costs only
    the current round.
    """
    links = links.dropna().filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, before = stored(links.distinct(), "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        before = state
        links = stored(_attach(_attach(links, True), False), "links")
