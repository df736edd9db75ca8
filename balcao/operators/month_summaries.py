"""Small monthly summaries of the orders that answer questions about any range of months.

Each holds two sketches: one of its different customers, one of its order values.
Sketches of several months merge into that of all of them, so no order is read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balcao.functions import order_value

#: 2^14 registers: a standard error below 1 % for the number of customers.
CUSTOMER_REGISTERS = 14
#: Ranks of order values are off by about 0.2 %.
VALUE_ITEMS = 2000


def summarise_months(orders: DataFrame) -> DataFrame:
    """One row per month with orders: ``mes`` (its first day), ``clientes``, ``valores`` and ``n_valores``."""
    value = order_value().cast("double")
    known = orders.where("data_criacao is not null")
    return known.groupBy(F.trunc(F.col("data_criacao").cast("date"), "month").alias("mes")).agg(
        F.hll_sketch_agg("id_cliente", CUSTOMER_REGISTERS).alias("clientes"),
        F.kll_sketch_agg_double(value, VALUE_ITEMS).alias("valores"),
        F.count(value).alias("n_valores"),
    )


def month_ranges(summaries: DataFrame) -> DataFrame:
    """About how many customers bought in each range of months, and the median and 95th percentile of order values.

    One row per pair of months ``inicio`` and ``fim``, both included. The number of months is small, so
    each summary goes to every range that covers it.
    """
    months = summaries.agg(F.collect_set("mes")).scalar()
    first = summaries.select("*", F.explode(months).alias("inicio")).where("inicio <= mes")
    ranges = first.select("*", F.explode(months).alias("fim")).where("fim >= mes")
    merged = ranges.groupBy("inicio", "fim").agg(
        F.hll_sketch_estimate(F.hll_union_agg("clientes")).alias("clientes"),
        F.kll_merge_agg_double(F.when(F.col("n_valores") > 0, F.col("valores"))).alias("valores"),
        F.sum("n_valores").alias("n_valores"),
    )

    def quantile(rank: float):
        return F.when(F.col("n_valores") > 0, F.kll_sketch_get_quantile_double("valores", F.lit(rank)))

    return merged.select("inicio", "fim", "clientes", quantile(0.5).alias("valor_mediano"), quantile(0.95).alias("valor_p95"))
