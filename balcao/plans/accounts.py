"""Customer accounts: approved payments settle each customer's oldest orders first.

A customer's orders lie end to end on a line of money, oldest first, and so do
the payments, whatever order they name. Where an order and a payment cover the
same stretch, that payment settles that order. The line is cut into cells of
about `CELL_ROWS` orders and payments, and each cell is walked through once, so
neither a large customer nor many small payments against many small orders
weigh on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from balcao.functions import VALUE_TYPE, order_value
from balcao.operators.running import add_running_totals
from balcao.plans.jobs import Settings, _csv_options, _path, load_lines
from balcao.plans.ledger import current_orders, distinct_payments, quarantine_broken_lines
from balcao.plans.workspace import stored
from balcao.sources.sinks import write_parquet_overwrite

CELL_ROWS = 10_000


def _stretches(rows: DataFrame) -> DataFrame:
    """Where each row's ``valor`` begins and ends on its customer's line of money, by ``momento``."""
    rows = rows.withColumn("dia", F.col("momento").cast("date"))
    placed = add_running_totals(rows, ["id_cliente"], "dia", ["momento", "id_pedido"], {"de": F.col("valor")})
    start = F.col("de").cast(VALUE_TYPE)
    return placed.select("id_cliente", "id_pedido", "momento", start.alias("de"), (start + F.col("valor")).cast(VALUE_TYPE).alias("ate"))


def _cells(stretches: DataFrame) -> DataFrame:
    """The part of each stretch in each cell of its customer's line that it touches."""
    per_row = F.max("ate").cast("double") / F.count("*")
    widths = stretches.groupBy("id_cliente").agg(F.greatest((per_row * CELL_ROWS).cast(VALUE_TYPE), F.expr("0.01BD")).cast(VALUE_TYPE).alias("largura"))
    touched = F.sequence(F.expr("de div largura"), F.expr("(ate - 0.01BD) div largura"))
    parts = stretches.join(widths, "id_cliente").withColumn("celula", F.explode(touched))
    begin = (F.col("celula") * F.col("largura")).cast(VALUE_TYPE)
    return parts.withColumns({"inicio": begin, "ate": F.least("ate", (begin + F.col("largura")).cast(VALUE_TYPE))})


def allocate(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """What each payment pays of each order, oldest first on both sides.

    Both have ``id_cliente, id_pedido, momento`` and a positive ``valor``, with
    one row per order, and per order and time of payment; ties in time go by
    ``id_pedido``. The amounts of an order add up to its value and those of a
    payment to what was paid: what stays open has no payment, what is left of a
    payment no order.
    """
    order = F.struct("id_pedido").alias("pedido")
    payment = F.struct("id_pedido", F.col("momento").alias("data_processamento")).alias("pagamento")
    sides = _stretches(orders).select("id_cliente", "de", "ate", order).unionByName(
        _stretches(payments).select("id_cliente", "de", "ate", payment), allowMissingColumns=True
    )
    ends = _cells(stored(sides, "trechos")).groupBy("id_cliente", "celula", "inicio", "ate").agg(
        F.max("pedido").alias("pedido"), F.max("pagamento").alias("pagamento")
    )
    # From the far end of a cell back, the last order and payment met cover the stretch up to the next end.
    back = Window.partitionBy("id_cliente", "celula").orderBy(F.desc("ate"))
    met = back.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    covered = ends.select(
        "id_cliente",
        F.last("pedido", ignorenulls=True).over(met).alias("pedido"),
        F.last("pagamento", ignorenulls=True).over(met).alias("pagamento"),
        (F.col("ate") - F.coalesce(F.lead("ate").over(back), "inicio")).alias("valor"),
    )
    return (
        covered.groupBy(
            "id_cliente",
            F.col("pedido.id_pedido").alias("id_pedido"),
            F.col("pagamento.id_pedido").alias("pedido_informado"),
            F.col("pagamento.data_processamento").alias("data_processamento"),
        )
        .agg(F.sum("valor").cast(VALUE_TYPE).alias("valor"))
    )


def run_customer_accounts(spark: SparkSession, settings: Settings) -> str:
    """Write the customer accounts to ``paths.output`` and set unusable lines aside.

    Orders count with a customer, a time and a positive value; payments if approved, with
    a positive amount, a time and a known customer, found through the order that they name.
    """
    _, sep = _csv_options(settings, "pedidos_csv", ";")
    order_lines, payment_lines = load_lines(spark, settings, "pedidos"), load_lines(spark, settings, "pagamentos")
    quarantine_broken_lines(settings, order_lines, payment_lines, sep)
    orders = current_orders(order_lines, sep).where("id_cliente is not null")
    orders = stored(orders.select("id_cliente", "id_pedido", F.col("data_criacao").alias("momento"), order_value().alias("valor")), "pedidos")
    approved = distinct_payments(payment_lines).where("status and valor_pagamento > 0 and data_processamento is not null")
    payments = (
        approved.groupBy("id_pedido", F.col("data_processamento").alias("momento"))
        .agg(F.sum("valor_pagamento").cast(VALUE_TYPE).alias("valor"))
        .join(orders.select("id_pedido", "id_cliente"), "id_pedido")
    )
    accounts = allocate(orders.where("momento is not null and valor > 0"), stored(payments, "pagamentos"))
    return write_parquet_overwrite(accounts, _path(settings, "output"))
