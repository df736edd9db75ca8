"""The business reports, as functions of DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balcao.functions import VALUE_TYPE, order_value
from balcao.operators.orders import enrich_customers, filter_year, top_k_customers
from balcao.operators.payments import filter_declined, filter_legitimate


def top_customers_report(orders: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers whose orders add up to the most, with name and email.

    The ranking happens before the join: a top spender with a null or unknown
    id takes a slot and then yields no row, and a customer stored twice yields
    two rows.
    """
    return enrich_customers(top_k_customers(orders, k), customers)


def top_customers_by_year(orders: DataFrame, customers: DataFrame, year: int, k: int = 10) -> DataFrame:
    """:func:`top_customers_report` over the orders created in ``year``."""
    return top_customers_report(filter_year(orders, year), customers, k)


def declined_legitimate_report(orders: DataFrame, payments: DataFrame, year: int = 2025) -> DataFrame:
    """Orders of ``year`` with a declined payment that the fraud check judged
    legitimate: ``uf, forma_pagamento, valor_total, data_criacao``.

    One row per (order row, qualifying payment row) pair; the value is the
    order's price x quantity, never the amount paid. Both sides are filtered
    and narrowed at the scan before the join on the order id.
    """
    o = filter_year(orders, year).select(
        "id_pedido", "uf", order_value().alias("valor_total"), "data_criacao"
    )
    p = filter_legitimate(filter_declined(payments)).select("id_pedido", "forma_pagamento")
    return o.join(p, "id_pedido", "inner").select("uf", "forma_pagamento", "valor_total", "data_criacao")


def declined_legitimate_totals(report: DataFrame) -> DataFrame:
    """Per (state, payment method) as stored: ``linhas`` report rows and the
    sum of their values (null when none is known)."""
    return report.groupBy("uf", "forma_pagamento").agg(
        F.count(F.lit(1)).alias("linhas"), F.sum("valor_total").cast(VALUE_TYPE).alias("valor_total")
    )
