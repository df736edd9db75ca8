"""Order settlement and customer profiles, from the raw files to Parquet.

Both jobs rest on the same two tables: the current version of each order (its
last line to arrive) and the distinct payments totalled per order. Each side has
one row per order before they meet, so an order with very many lines or payments
does not multiply. Every job is a pure function of its inputs and replaces its
output folder, so a rerun gives the same folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balcao.functions import VALUE_TYPE, order_value
from balcao.operators.merge import latest_by_key
from balcao.operators.orders import product_name
from balcao.plans.jobs import Settings, _csv_options, _path, load_lines
from balcao.sources.json_lines import broken_lines, parse_customer_lines, scan_payments
from balcao.sources.orders_csv import arrival, bind_by_header, parse_order_lines
from balcao.sources.schemas import ORDER_COLUMNS
from balcao.sources.sinks import write_parquet_overwrite


def _parsed_orders(lines: DataFrame, sep: str) -> DataFrame:
    return parse_order_lines(bind_by_header(lines, sep), sep, carry=("original",))


def current_orders(lines: DataFrame, sep: str = ";") -> DataFrame:
    """One row per order id: its last well-formed line, read by the header of its file."""
    rows = _parsed_orders(lines, sep).where("dados and motivo is null")
    return latest_by_key(rows.select(*ORDER_COLUMNS, arrival().alias("_ordem")), "id_pedido").select(*ORDER_COLUMNS)


def distinct_payments(lines: DataFrame) -> DataFrame:
    """Payments that name an order. Rows equal in all fields are one payment that was sent again."""
    return scan_payments(lines).where(F.col("id_pedido").isNotNull()).distinct()


def payments_per_order(lines: DataFrame) -> DataFrame:
    """Payments of each order: number, declined ones, approved amount and latest approval."""
    return distinct_payments(lines).groupBy("id_pedido").agg(
        F.count("*").alias("pagamentos"),
        F.count(F.when(~F.col("status"), 1)).alias("recusados"),
        F.coalesce(F.sum(F.when(F.col("status"), F.col("valor_pagamento"))), F.lit(0)).cast(VALUE_TYPE).alias("valor_aprovado"),
        F.max(F.when(F.col("status"), F.col("data_processamento"))).alias("ultima_aprovacao"),
    )


def settle(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """What each order is worth against what was approved for it.

    ``orders`` and ``payments`` have one row per order id; an id found on one
    side only has a row too.
    """
    worth = orders.select("id_pedido", F.lit(True).alias("tem_pedido"), order_value().alias("valor_total"))
    approved = F.coalesce("valor_aprovado", F.lit(0).cast(VALUE_TYPE))
    return worth.join(payments, "id_pedido", "full").select(
        "id_pedido",
        F.coalesce("tem_pedido", F.lit(False)).alias("tem_pedido"),
        "valor_total",
        F.coalesce("pagamentos", F.lit(0)).alias("pagamentos"),
        F.coalesce("recusados", F.lit(0)).alias("recusados"),
        approved.alias("valor_aprovado"),
        (F.col("valor_total") - approved).cast(VALUE_TYPE).alias("saldo"),
        "ultima_aprovacao",
    )


def current_customers(lines: DataFrame) -> DataFrame:
    """One row per customer id, from its last line: details, interests and the sum invested.

    ``investido`` is 0 for an empty portfolio and null for a missing one or one
    that is no object.
    """
    amounts = F.map_values(F.from_json("texto", "carteira_investimentos map<string,string>")["carteira_investimentos"])
    total = F.aggregate(
        amounts,
        F.lit(0).cast(VALUE_TYPE),
        lambda total, amount: (total + F.coalesce(amount.try_cast(VALUE_TYPE), F.lit(0))).cast(VALUE_TYPE),
    )
    rows = parse_customer_lines(lines).where("not vazia and not quebrada and id is not null")
    rows = rows.select("id", "nome", "email", "interesses", total.alias("investido"), F.struct("arquivo", "linha").alias("_ordem"))
    return latest_by_key(rows, "id").select("id", "nome", "email", "interesses", "investido")


def customer_profiles(customers: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Each customer with the history of their orders and payments.

    Orders are summed per customer and product first; of the products on most
    orders the first by name is the favourite.
    """
    declined = payments.select("id_pedido", "recusados")
    rows = orders.where(F.col("id_cliente").isNotNull()).join(declined, "id_pedido", "left")
    per_product = rows.groupBy("id_cliente", product_name().alias("produto")).agg(
        F.count("*").alias("pedidos"),
        F.sum(order_value()).cast(VALUE_TYPE).alias("valor_total"),
        F.min("data_criacao").alias("primeira_compra"),
        F.max("data_criacao").alias("ultima_compra"),
        F.sum("recusados").alias("recusados"),
    )
    ranked = F.when(F.col("produto").isNotNull(), F.struct((-F.col("pedidos")).alias("n"), "produto"))
    history = per_product.groupBy(F.col("id_cliente").alias("id")).agg(
        F.sum("pedidos").alias("pedidos"),
        F.sum("valor_total").cast(VALUE_TYPE).alias("valor_total"),
        F.min("primeira_compra").alias("primeira_compra"),
        F.max("ultima_compra").alias("ultima_compra"),
        F.min(ranked)["produto"].alias("produto_preferido"),
        F.sum("recusados").alias("recusados"),
    )
    return customers.join(history, "id", "left").select(
        *customers.columns,
        F.coalesce("pedidos", F.lit(0)).alias("pedidos"),
        "valor_total",
        "primeira_compra",
        "ultima_compra",
        "produto_preferido",
        F.coalesce("recusados", F.lit(0)).alias("recusados"),
    )


def quarantine_broken_lines(settings: Settings, order_lines: DataFrame, payment_lines: DataFrame | None, sep: str) -> None:
    """Set malformed order lines and broken payment lines aside, with their text as stored.

    They go to the folders ``pedidos`` and ``pagamentos`` under ``paths.quarantine``.
    """
    quarantine = _path(settings, "quarantine").rstrip("/")
    bad = _parsed_orders(order_lines, sep).where(F.col("motivo").isNotNull())
    write_parquet_overwrite(bad.select("arquivo", "linha", F.col("original").alias("texto"), "motivo"), f"{quarantine}/pedidos")
    if payment_lines is not None:
        write_parquet_overwrite(broken_lines(payment_lines), f"{quarantine}/pagamentos")


def run_settle_orders(spark: SparkSession, settings: Settings) -> str:
    """Write the settlement ledger to ``paths.output`` and set unusable lines aside."""
    _, sep = _csv_options(settings, "pedidos_csv", ";")
    order_lines, payment_lines = load_lines(spark, settings, "pedidos"), load_lines(spark, settings, "pagamentos")
    quarantine_broken_lines(settings, order_lines, payment_lines, sep)
    ledger = settle(current_orders(order_lines, sep), payments_per_order(payment_lines))
    return write_parquet_overwrite(ledger, _path(settings, "output"))


def run_customer_profile(spark: SparkSession, settings: Settings) -> str:
    """Write the customer profile table to ``paths.output``."""
    _, sep = _csv_options(settings, "pedidos_csv", ";")
    profiles = customer_profiles(
        current_customers(load_lines(spark, settings, "clientes")),
        current_orders(load_lines(spark, settings, "pedidos"), sep),
        payments_per_order(load_lines(spark, settings, "pagamentos")),
    )
    return write_parquet_overwrite(profiles, _path(settings, "output"))
