"""Payment attempts of a customer that lie close in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from balcao.functions import VALUE_TYPE


def payment_sessions(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Attempts of one customer, whatever the order, with at most 24 hours between one and the next.

    Equal payment rows are one attempt. Its customer is the smallest id that an
    order of that number has; attempts without one, or without a time, are left out.

    All attempts of one calendar day belong together, so sessions are made from days:
    a new one starts on a day that begins over 24 hours after the last attempt before it.
    A customer with very many attempts thus weighs no more than one row per day.
    """
    owners = orders.groupBy("id_pedido").agg(F.min("id_cliente").alias("id_cliente")).where("id_cliente is not null")
    attempts = payments.where("data_processamento is not null").distinct().join(owners, "id_pedido")
    approved = F.when(F.col("status"), F.coalesce("valor_pagamento", F.lit(0)))
    per_order = attempts.groupBy("id_cliente", F.col("data_processamento").cast("date").alias("dia"), "id_pedido").agg(
        F.min("data_processamento").alias("inicio"),
        F.max("data_processamento").alias("fim"),
        F.count("*").alias("tentativas"),
        F.count_if(~F.col("status")).alias("recusadas"),
        F.count_if("status").alias("aprovadas"),
        F.sum(approved).alias("valor_aprovado"),
    )
    by_day = Window.partitionBy("id_cliente").orderBy("dia")
    days = per_order.groupBy("id_cliente", "dia").agg(F.min("inicio").alias("inicio"), F.max("fim").alias("fim"))
    starts = F.coalesce(F.col("inicio") > F.lag("fim").over(by_day) + F.expr("INTERVAL 24 HOURS"), F.lit(True))
    sessions = days.select("id_cliente", "dia", "inicio", starts.alias("nova")).select(
        "id_cliente", "dia", F.last(F.when(F.col("nova"), F.col("inicio")), ignorenulls=True).over(by_day).alias("sessao")
    )
    sums = [F.sum(c).alias(c) for c in ("tentativas", "recusadas", "aprovadas", "valor_aprovado")]
    in_session = per_order.join(sessions, ["id_cliente", "dia"]).groupBy("id_cliente", "sessao", "id_pedido").agg(F.max("fim").alias("fim"), *sums)
    found = in_session.groupBy("id_cliente", "sessao").agg(F.max("fim").alias("fim"), F.count("*").alias("pedidos"), *sums)
    return found.select(
        "id_cliente",
        F.col("sessao").alias("inicio"),
        "fim",
        "tentativas",
        "pedidos",
        "recusadas",
        "aprovadas",
        F.coalesce("valor_aprovado", F.lit(0)).cast(VALUE_TYPE).alias("valor_aprovado"),
    )
