"""Where every customer stands by order value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balcao.operators.orders import customer_totals
from balcao.operators.running import add_running_totals
from balcao.plans.workspace import stored


def _cents(value: Column) -> Column:
    # Whole cents are exact in a double up to 2^53, so that shares do not depend on the unit of money.
    return (value.cast("decimal(36,2)") * 100).cast("double")


def customer_value_rank(orders: DataFrame) -> DataFrame:
    """Rank, percentile and accumulated share of sales of every customer with a total.

    ``posicao`` is one more than the number of customers with a larger total,
    ``percentil`` the share of customers whose total is no larger, and
    ``parte_acumulada`` the share of all positive totals that those no smaller than
    this one make up, null if there are none.

    Spark sorts the different totals into ranges; sums per range then place each
    total among all others, so no task ever sees the whole ranking.
    """
    totals = customer_totals(orders).where("id_cliente is not null and valor_total is not null")
    levels = totals.groupBy("valor_total").agg(F.count("*").alias("clientes"))
    levels = stored(levels.repartitionByRange(F.desc("valor_total")).withColumn("faixa", F.spark_partition_id()), "niveis")
    positive = F.greatest("valor_total", F.lit(0)) * F.col("clientes")
    placed = add_running_totals(levels, [], "faixa", [F.desc("valor_total")], {"maiores": F.col("clientes"), "valor_maior": positive})
    everyone, everything = levels.agg(F.sum("clientes")).scalar(), levels.agg(F.sum(positive)).scalar()
    share = _cents(F.col("valor_maior") + positive) / F.nullif(_cents(everything), F.lit(0.0))
    places = placed.select(
        "valor_total",
        (F.col("maiores") + 1).alias("posicao"),
        ((everyone - F.col("maiores")) / everyone).alias("percentil"),
        share.alias("parte_acumulada"),
    )
    return totals.join(places, "valor_total").select("id_cliente", "valor_total", "posicao", "percentil", "parte_acumulada")
