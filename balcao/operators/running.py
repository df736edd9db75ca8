"""Running totals over groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def add_running_totals(rows: DataFrame, group: list[str], chunk: str, order: list[str], totals: dict[str, Column]) -> DataFrame:
    """Append, under each name of ``totals``, its sum over the rows of the group before this one.

    Rows are summed up within their chunk and the chunks within their group, so
    a group that holds a large part of all rows is spread over many tasks. Chunks
    must sort like the rows themselves; ``order`` is the order within a chunk.
    """
    before = Window.unboundedPreceding, -1
    inside = Window.partitionBy(*group, chunk).orderBy(*order).rowsBetween(*before)
    earlier = Window.partitionBy(*group).orderBy(chunk).rowsBetween(*before)
    chunks = rows.groupBy(*group, chunk).agg(*(F.sum(value).alias(name) for name, value in totals.items()))
    chunks = chunks.select(*group, chunk, *(F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"_{name}") for name in totals))
    return rows.join(chunks, [*group, chunk]).select(
        *rows.columns, *((F.coalesce(F.sum(value).over(inside), F.lit(0)) + F.col(f"_{name}")).alias(name) for name, value in totals.items())
    )
