"""Payment operators: declined and legitimate filters, order-payment joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balcao.functions import VALUE_TYPE, order_value
from balcao.sources.schemas import ORDER_COLUMNS, PAYMENT_COLUMNS


def filter_declined(payments: DataFrame) -> DataFrame:
    """Payments whose status is false; true and null are dropped."""
    return payments.where(F.col("status") == F.lit(False))


def filter_legitimate(payments: DataFrame) -> DataFrame:
    """Payments the fraud check judged legitimate (flag false) whatever the
    score; a null struct or flag is dropped. The nested predicate reaches the
    Parquet scan."""
    return payments.where(F.col("avaliacao_fraude.fraude") == F.lit(False))


def join_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Each order row paired with each payment row of the same order id (exact
    text; null never matches). Orders first, then the payment columns."""
    joined = orders.join(payments, "id_pedido", "inner")
    return joined.select(*ORDER_COLUMNS, *[c for c in PAYMENT_COLUMNS if c != "id_pedido"])


def payment_value_mismatch(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Approved payments whose amount differs from the value of the order they
    pay: ``id_pedido, forma_pagamento, valor_total, valor_pagamento, diferenca``.

    Both sides are reduced before the join: orders to the id and a non-null
    value, payments to approved rows with an amount.
    """
    o = orders.select("id_pedido", order_value().alias("valor_total")).where(
        F.col("valor_total").isNotNull()
    )
    p = payments.where((F.col("status") == F.lit(True)) & F.col("valor_pagamento").isNotNull()).select(
        "id_pedido", "forma_pagamento", "valor_pagamento"
    )
    j = o.join(p, "id_pedido", "inner").where(F.col("valor_pagamento") != F.col("valor_total"))
    return j.select(
        "id_pedido",
        "forma_pagamento",
        "valor_total",
        "valor_pagamento",
        (F.col("valor_pagamento") - F.col("valor_total")).cast(VALUE_TYPE).alias("diferenca"),
    )


def orders_without_payment(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Order rows with no payment row of the same id at all (an anti join:
    only the payment ids are shuffled, and each order row appears at most once)."""
    return orders.join(payments.select("id_pedido"), "id_pedido", "left_anti")


def approval_after_decline(payments: DataFrame) -> DataFrame:
    """Orders whose payment was declined and later approved: ``id_pedido``,
    ``primeira_recusa`` (first declined processing time), ``aprovacao`` (first
    approved processing time after it) and ``espera_segundos``.

    The first decline is an aggregate per order; approved payments are then
    joined to that single row per order, so no order ever pairs its payments
    with each other, however many it has.
    """
    declined = (
        payments.where((F.col("status") == F.lit(False)) & F.col("data_processamento").isNotNull())
        .groupBy("id_pedido")
        .agg(F.min("data_processamento").alias("primeira_recusa"))
    )
    approved = payments.where(
        (F.col("status") == F.lit(True)) & F.col("data_processamento").isNotNull()
    ).select("id_pedido", F.col("data_processamento").alias("_ok"))
    later = declined.join(approved, "id_pedido").where(F.col("_ok") > F.col("primeira_recusa"))
    first = later.groupBy("id_pedido", "primeira_recusa").agg(F.min("_ok").alias("aprovacao"))
    # The difference of zone-free times; no session time zone comes into it.
    wait = F.col("aprovacao") - F.col("primeira_recusa")
    seconds = sum(
        F.extract(F.lit(unit), wait).cast("double") * size
        for unit, size in (("DAY", 86400), ("HOUR", 3600), ("MINUTE", 60), ("SECOND", 1))
    )
    return first.select("id_pedido", "primeira_recusa", "aprovacao", seconds.alias("espera_segundos"))


def payment_method_mix(payments: DataFrame) -> DataFrame:
    """Per payment method as stored and processing month (``yyyy-MM``):
    ``pagamentos`` rows, ``aprovados`` and ``recusados`` (status true / false;
    a null status counts in neither), ``taxa_recusa`` = declined / (approved +
    declined), and ``valor_aprovado`` the amount of approved payments."""
    month = F.date_format("data_processamento", "yyyy-MM")
    grouped = payments.groupBy("forma_pagamento", month.alias("mes")).agg(
        F.count(F.lit(1)).alias("pagamentos"),
        F.count(F.when(F.col("status") == F.lit(True), 1)).alias("aprovados"),
        F.count(F.when(F.col("status") == F.lit(False), 1)).alias("recusados"),
        F.sum(F.when(F.col("status") == F.lit(True), F.col("valor_pagamento"))).cast(VALUE_TYPE).alias(
            "valor_aprovado"
        ),
    )
    decided = F.col("aprovados") + F.col("recusados")
    return grouped.select(
        "forma_pagamento",
        "mes",
        "pagamentos",
        "aprovados",
        "recusados",
        F.when(decided > 0, F.col("recusados") / decided).alias("taxa_recusa"),
        "valor_aprovado",
    )
