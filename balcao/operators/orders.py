"""Order operators: value, filters, totals, ranking and enrichment.

Ordering conventions (both engines agree on them): totals sort descending
with nulls last and ties broken by the customer id ascending, nulls last, so
that a cut at rank k is deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balcao.functions import VALUE_TYPE, in_year, order_value

VALUE = "valor_total"


def add_order_value(orders: DataFrame, out: str = VALUE) -> DataFrame:
    """Append ``valor_total`` = unit price x quantity, keeping every row and
    column; null when either factor is null."""
    return orders.withColumn(out, order_value("valor_unitario", "quantidade"))


def filter_year(orders: DataFrame, year: int, ts: str = "data_criacao") -> DataFrame:
    """Orders created in calendar ``year`` (half-open range, pushed to the scan);
    a null time is dropped."""
    return orders.where(in_year(ts, year))


def customer_totals(orders: DataFrame, key: str = "id_cliente", out: str = VALUE) -> DataFrame:
    """One row per customer id (all null ids form one group) with the sum of
    the non-null order values; null when a group has none.

    Spark plans this as a partial aggregate before the shuffle, so a customer
    holding a large share of the rows sends one partial sum per task, not its
    rows.
    """
    valued = orders.select(key, order_value("valor_unitario", "quantidade").alias("_v"))
    return valued.groupBy(key).agg(F.sum("_v").cast(VALUE_TYPE).alias(out))


def rank_order(value: str = VALUE, key: str = "id_cliente") -> list[Column]:
    """Sort keys of a ranking: value descending, then key ascending, nulls last."""
    return [F.col(value).desc_nulls_last(), F.col(key).asc_nulls_last()]


def top_k_customers(orders: DataFrame, k: int = 10, key: str = "id_cliente") -> DataFrame:
    """The ``k`` customer ids with the largest totals, ranked.

    Sort and limit stay adjacent so Spark uses a top-k (``TakeOrderedAndProject``)
    that keeps only ``k`` rows per task instead of sorting every total.
    """
    return customer_totals(orders, key).orderBy(*rank_order(VALUE, key)).limit(k)


def enrich_customers(
    totals: DataFrame,
    customers: DataFrame,
    left_key: str = "id_cliente",
    right_key: str = "id",
) -> DataFrame:
    """Attach ``nome`` and ``email`` to each total by an inner join on
    differently named keys; a null or unknown id gives no row and a customer id
    stored several times gives one row per stored row.

    Spark knows how few rows a top-k result has and broadcasts it; for larger
    sides it chooses from runtime sizes.
    """
    right = customers.select(F.col(right_key).alias("_id"), "nome", "email")
    joined = totals.join(right, F.col(left_key) == F.col("_id"), "inner")
    return joined.select(left_key, "nome", "email", VALUE)


def sort_by_value(orders: DataFrame) -> DataFrame:
    """Every order row with its value, sorted by value descending, nulls last.

    A global sort range-partitions on its keys, and rows with equal keys land
    in one partition. Order id, customer and time follow the value as
    tie-breaks so that a value shared by a large share of the rows still
    spreads over many partitions; rows equal in all of them are identical in
    what the sort sees.
    """
    return add_order_value(orders).orderBy(
        F.col(VALUE).desc_nulls_last(),
        F.col("id_pedido").asc_nulls_last(),
        F.col("id_cliente").asc_nulls_last(),
        F.col("data_criacao").asc_nulls_last(),
    )


def top_orders_by_value(orders: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` order rows with the largest value, ties by order id."""
    return add_order_value(orders).orderBy(
        F.col(VALUE).desc_nulls_last(), F.col("id_pedido").asc_nulls_last()
    ).limit(k)


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """At most ``n`` unchanged rows; which ones is left to Spark."""
    return df.limit(n)


def row_count(df: DataFrame, out: str = "linhas") -> DataFrame:
    """One row holding the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias(out))


def sales_by_state(orders: DataFrame) -> DataFrame:
    """Order count and value per (state as stored, calendar year); null state
    and null year are groups of their own."""
    valued = orders.select(
        "uf",
        F.year("data_criacao").alias("ano"),
        order_value("valor_unitario", "quantidade").alias("_v"),
    )
    return valued.groupBy("uf", "ano").agg(
        F.count(F.lit(1)).alias("pedidos"), F.sum("_v").cast(VALUE_TYPE).alias(VALUE)
    )


def sales_by_product(orders: DataFrame) -> DataFrame:
    """Per product name as stored (null is a group): ``pedidos`` rows,
    ``quantidade`` sum of quantities and ``valor_total`` sum of order values."""
    valued = orders.select(
        "produto", "quantidade", order_value("valor_unitario", "quantidade").alias("_v")
    )
    return valued.groupBy("produto").agg(
        F.count(F.lit(1)).alias("pedidos"),
        F.sum("quantidade").alias("quantidade"),
        F.sum("_v").cast(VALUE_TYPE).alias(VALUE),
    )


def customer_recency(orders: DataFrame, key: str = "id_cliente") -> DataFrame:
    """Per customer id (null a group of its own): ``ultimo_pedido`` the latest
    order time, ``pedidos`` rows and ``valor_total`` the sum of order values."""
    valued = orders.select(key, "data_criacao", order_value("valor_unitario", "quantidade").alias("_v"))
    return valued.groupBy(key).agg(
        F.max("data_criacao").alias("ultimo_pedido"),
        F.count(F.lit(1)).alias("pedidos"),
        F.sum("_v").cast(VALUE_TYPE).alias(VALUE),
    )


def monthly_sales_by_state(orders: DataFrame) -> DataFrame:
    """Order count and value per (state as stored, calendar month ``yyyy-MM``
    of the order time); null state and null month are groups of their own."""
    valued = orders.select(
        "uf",
        F.date_format("data_criacao", "yyyy-MM").alias("mes"),
        order_value("valor_unitario", "quantidade").alias("_v"),
    )
    return valued.groupBy("uf", "mes").agg(
        F.count(F.lit(1)).alias("pedidos"), F.sum("_v").cast(VALUE_TYPE).alias(VALUE)
    )


def order_corrections(orders: DataFrame) -> DataFrame:
    """Order ids stored in more than one distinct version (a correction
    changed a field): ``id_pedido``, ``versoes`` distinct rows of the id and
    ``linhas`` all its rows, exact repeats included.

    Distinct rows are counted per id by a two-level aggregation (rows first,
    then ids), each with a map-side step, so an id repeated many times costs
    one partial row per task.
    """
    cols = [c for c in orders.columns if c != "id_pedido"]
    per_version = orders.groupBy("id_pedido", *cols).agg(F.count(F.lit(1)).alias("_n"))
    per_id = per_version.groupBy("id_pedido").agg(
        F.count(F.lit(1)).alias("versoes"), F.sum("_n").alias("linhas")
    )
    return per_id.where(F.col("versoes") > 1)


def cohort_order_value(orders: DataFrame, key: str = "id_cliente") -> DataFrame:
    """Order value by customer cohort: ``coorte`` (``yyyy-MM`` of the
    customer's first order), ``meses`` (calendar months from that month to the
    order's month), ``clientes`` distinct customers, ``pedidos`` rows and
    ``valor_total``. Orders without a customer id or a time are left out.

    Orders are summed per customer and month first, with a map-side step, so a
    customer that holds a large share of the orders has few rows in the join.
    """
    known = orders.where(F.col(key).isNotNull() & F.col("data_criacao").isNotNull())
    per_month = known.groupBy(key, F.trunc(F.col("data_criacao").cast("date"), "month").alias("_mes")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(order_value("valor_unitario", "quantidade")).alias("_v")
    )
    first = per_month.groupBy(key).agg(F.min("_mes").alias("_coorte"))
    per_customer = per_month.join(first, key).select(
        F.date_format("_coorte", "yyyy-MM").alias("coorte"),
        F.months_between("_mes", "_coorte").cast("int").alias("meses"),
        "_n",
        "_v",
    )
    return per_customer.groupBy("coorte", "meses").agg(
        F.count(F.lit(1)).alias("clientes"),
        F.sum("_n").alias("pedidos"),
        F.sum("_v").cast(VALUE_TYPE).alias(VALUE),
    )


def product_name(column: str = "produto") -> Column:
    """Product name for comparison: no outer spaces, upper case, null when empty."""
    return F.nullif(F.upper(F.trim(column)), F.lit(""))


def product_affinity(orders: DataFrame) -> DataFrame:
    """For each ordered pair of products, how many customers bought both.

    ``confianca`` is the share of the first product's customers that bought the
    second too; ``lift`` compares the pair with chance. Customers with the same
    products are counted together before any pair is formed.
    """
    bought = orders.select("id_cliente", product_name().alias("produto")).dropna()
    baskets = bought.groupBy("id_cliente").agg(F.array_sort(F.collect_set("produto")).alias("produtos"))
    baskets = baskets.groupBy("produtos").agg(F.count("*").alias("clientes"))
    buyers = baskets.select(F.explode("produtos").alias("produto"), "clientes").groupBy("produto").agg(F.sum("clientes").alias("clientes"))
    pairs = (
        baskets.select(F.explode("produtos").alias("produto_a"), "produtos", "clientes")
        .select("produto_a", F.explode("produtos").alias("produto_b"), "clientes")
        .where("produto_a != produto_b")
        .groupBy("produto_a", "produto_b")
        .agg(F.sum("clientes").alias("clientes_ambos"))
    )
    a = buyers.select(F.col("produto").alias("produto_a"), F.col("clientes").alias("clientes_a"))
    b = buyers.select(F.col("produto").alias("produto_b"), F.col("clientes").alias("clientes_b"))
    both, customers = F.col("clientes_ambos").cast("double"), baskets.agg(F.sum("clientes")).scalar()
    return pairs.join(a, "produto_a").join(b, "produto_b").select(
        "produto_a",
        "produto_b",
        "clientes_a",
        "clientes_b",
        "clientes_ambos",
        (both / F.col("clientes_a")).alias("confianca"),
        (both * customers / (F.col("clientes_a").cast("double") * F.col("clientes_b"))).alias("lift"),
    )
