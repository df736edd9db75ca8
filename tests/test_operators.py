"""Operators on small literal tables, including the awkward rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from balcao.operators import approx, checks, orders, payments, staff
from balcao.plans import reports
from balcao.sources.schemas import CUSTOMER_SCHEMA, ORDER_SCHEMA, PAYMENT_SCHEMA, STAFF_SCHEMA

D = Decimal


def order_rows(spark, rows):
    """rows: (id_pedido, valor_unitario, quantidade, data_criacao, id_cliente)."""
    full = [(i, "P", p, q, t, "SP", c) for i, p, q, t, c in rows]
    return spark.createDataFrame(full, ORDER_SCHEMA)


def customers(spark, rows):
    full = [(i, n, None, None, e, None) for i, n, e in rows]
    return spark.createDataFrame(full, CUSTOMER_SCHEMA)


T0 = dt.datetime(2025, 3, 1, 10, 0, 0)


def test_order_value_is_exact_for_decimal_and_float_prices(spark):
    rows = [("cabo", 7.25, 4), ("mouse", 39.9, 3), ("tela", 1249.99, 2)]
    want = {"cabo": D("29.00"), "mouse": D("119.70"), "tela": D("2499.98")}
    for kind in ("decimal(12,2)", "float"):
        df = spark.createDataFrame(rows, "produto string, preco double, quantidade bigint").select(
            "produto", F.col("preco").cast(kind).alias("valor_unitario"), "quantidade"
        )
        out = orders.add_order_value(df)
        assert out.columns == ["produto", "valor_unitario", "quantidade", "valor_total"]
        assert dict(out.dtypes)["valor_total"] == "decimal(38,2)"
        assert {r.produto: r.valor_total for r in out.collect()} == want


def test_order_value_nulls_and_negative(spark):
    df = order_rows(spark, [("a", None, 2, T0, 1), ("b", D("3.00"), None, T0, 1), ("c", D("2.50"), -1, T0, 1), ("d", D("2.50"), 0, T0, 1)])
    got = {r.id_pedido: r.valor_total for r in orders.add_order_value(df).collect()}
    assert got == {"a": None, "b": None, "c": D("-2.50"), "d": D("0.00")}


def test_top_k_ranks_sums_not_single_orders(spark):
    rows = [(f"a{i}", D("30.25"), 1, T0, 70) for i in range(5)]
    rows += [("b", D("151.00"), 1, T0, 71), ("c", D("75.50"), 2, T0, 72), ("d", D("152.10"), 1, T0, 73)]
    out = orders.top_k_customers(order_rows(spark, rows), 3).collect()
    assert [(r.id_cliente, r.valor_total) for r in out] == [(73, D("152.10")), (70, D("151.25")), (71, D("151.00"))]


def test_top_k_sums_small_orders_breaks_ties_and_puts_nulls_last(spark):
    rows = [(f"s{i}", D("10.00"), 1, T0, 50) for i in range(30)]  # 300 in small orders
    rows += [("x", D("250.00"), 1, T0, 9), ("y", D("250.00"), 1, T0, 8), ("z", None, 1, T0, 7)]
    rows += [("n", D("1000.00"), 1, T0, None)]
    out = orders.top_k_customers(order_rows(spark, rows), 4).collect()
    assert [(r.id_cliente, r.valor_total) for r in out] == [
        (None, D("1000.00")),
        (50, D("300.00")),
        (8, D("250.00")),
        (9, D("250.00")),
    ]
    everything = orders.top_k_customers(order_rows(spark, rows), 10).collect()
    assert len(everything) == 5 and everything[-1].id_cliente == 7 and everything[-1].valor_total is None


def test_report_drops_null_and_unknown_ids_after_ranking_and_fans_out_duplicates(spark):
    rows = [("a", D("900.00"), 1, T0, None), ("b", D("800.00"), 1, T0, 404), ("c", D("100.00"), 1, T0, 1), ("d", D("50.00"), 1, T0, 2)]
    cust = customers(spark, [(1, "Ana", "a@x"), (1, "Ana", "ana@y"), (2, "Bia", "b@x")])
    out = reports.top_customers_report(order_rows(spark, rows), cust, k=3).collect()
    assert sorted((r.id_cliente, r.email, r.valor_total) for r in out) == [
        (1, "a@x", D("100.00")),
        (1, "ana@y", D("100.00")),
    ]


def test_filter_year_bounds(spark):
    rows = [
        ("last", D("1.00"), 1, dt.datetime(2025, 12, 31, 23, 59, 59, 999999), 1),
        ("next", D("1.00"), 1, dt.datetime(2026, 1, 1, 0, 0, 0), 1),
        ("first", D("1.00"), 1, dt.datetime(2025, 1, 1, 0, 0, 0), 1),
        ("before", D("1.00"), 1, dt.datetime(2024, 12, 31, 23, 59, 59), 1),
        ("null", D("1.00"), 1, None, 1),
    ]
    got = sorted(r.id_pedido for r in orders.filter_year(order_rows(spark, rows), 2025).collect())
    assert got == ["first", "last"]


def payment_rows(spark, rows):
    """rows: (id_pedido, status, fraud struct or None)."""
    full = [(i, "PIX", D("1.00"), s, T0, f) for i, s, f in rows]
    return spark.createDataFrame(full, PAYMENT_SCHEMA)


def test_declined_and_legitimate_filters_drop_nulls(spark):
    p = payment_rows(
        spark,
        [
            ("a", False, (False, 0.83)),
            ("b", True, (False, 0.1)),
            ("c", None, (False, 0.1)),
            ("d", False, None),
            ("e", False, (None, 0.2)),
            ("f", False, (True, 0.9)),
        ],
    )
    assert sorted(r.id_pedido for r in payments.filter_declined(p).collect()) == ["a", "d", "e", "f"]
    assert sorted(r.id_pedido for r in payments.filter_legitimate(p).collect()) == ["a", "b", "c"]


def test_declined_legitimate_report_pairs(spark):
    o = order_rows(spark, [("o1", D("10.00"), 2, T0, 1), ("o1", D("10.00"), 2, T0, 1), ("o2", D("5.00"), 1, T0, 1), ("o3", D("7.00"), 1, T0, 1)])
    p = payment_rows(spark, [("o1", False, (False, 0.5)), ("o2", False, (False, 0.1)), ("o2", False, (False, 0.2)), ("O3", False, (False, 0.1))])
    out = reports.declined_legitimate_report(o, p, 2025).collect()
    got = sorted((r.valor_total, r.forma_pagamento) for r in out)
    assert got == [(D("5.00"), "PIX"), (D("5.00"), "PIX"), (D("20.00"), "PIX"), (D("20.00"), "PIX")]


def staff_rows(spark, rows):
    return spark.createDataFrame(rows, STAFF_SCHEMA)


def test_bonus_by_exact_and_by_numeric_code(spark):
    s = staff_rows(spark, [(11, "Rui", "x", 2600.0, "101"), (12, "Eva", "y", 3100.0, "00101"), (13, "Ana", "z", 1900.0, "1010")])
    exact = {r.id: r.valor_bonus for r in staff.add_bonus_exact(s, "101", 0.5).collect()}
    numeric = {r.id: r.valor_bonus for r in staff.add_bonus_numeric(s, 101, 0.5).collect()}
    assert exact == {11: 1300.0, 12: 0.0, 13: 0.0}
    assert numeric == {11: 1300.0, 12: 1550.0, 13: 0.0}


def test_bonus_edge_codes(spark):
    s = staff_rows(
        spark,
        [
            (1, "A", "x", 100.0, None),
            (2, "B", "x", None, "101"),
            (3, "C", "x", 100.0, " 101"),
            (4, "D", "x", 100.0, "101-A"),
            (5, "E", "x", 100.0, "00101"),
            (6, "F", "x", 100.0, "+101"),
        ],
    )
    exact = {r.id: r.valor_bonus for r in staff.add_bonus_exact(s).collect()}
    numeric = {r.id: r.valor_bonus for r in staff.add_bonus_numeric(s).collect()}
    assert exact == {1: 0.0, 2: None, 3: 0.0, 4: 0.0, 5: 0.0, 6: 0.0}
    assert numeric == {1: 0.0, 2: None, 3: 50.0, 4: 0.0, 5: 50.0, 6: 50.0}


def test_audit_inference(spark):
    s = staff_rows(
        spark,
        [
            (1, "007", "Dev", 1.0, "0101"),
            (2, "Ana", "Dev", 1.0, "101"),
            (3, "Bia", "-05", 1.0, " 101"),
            (None, "Caio", "Dev", 1.0, "101-A"),
            (4, "99999999999999999999", "Dev", 1.0, "+7"),
        ],
    )
    got = sorted(tuple(r) for r in staff.audit_inference(s).collect())
    assert got == [
        (1, "cod_bonus", "0101", "101"),
        (1, "nome", "007", "7"),
        (3, "cargo", "-05", "-5"),
        (4, "cod_bonus", "+7", "7"),
    ]


def test_bonus_payroll_by_title(spark):
    s = staff_rows(spark, [(1, "A", "Dir", 100.0, "101"), (2, "B", "Dir", 300.0, "0101"), (3, "C", None, 10.0, "101")])
    got = sorted((r.cargo or "", r.pessoas, r.com_bonus, r.total_bonus) for r in staff.bonus_payroll_by_title(s).collect())
    assert got == [("", 1, 1, 5.0), ("Dir", 2, 1, 50.0)]


def test_compare_tables(spark):
    a = spark.createDataFrame([(1, "x"), (2, None), (2, None), (3, "z")], "k int, v string")
    same = spark.createDataFrame([(3, "z"), (2, None), (1, "x"), (2, None)], "k int, v string")
    assert checks.compare_tables(a, same).count() == 0
    extra = a.unionByName(spark.createDataFrame([(1, "x")], "k int, v string"))
    out = [tuple(r) for r in checks.compare_tables(extra, a).collect()]
    assert out == [(1, "x", "actual", 1)]
    out = [tuple(r) for r in checks.compare_tables(a, extra).collect()]
    assert out == [(1, "x", "expected", 1)]


def test_payment_value_mismatch(spark):
    o = order_rows(spark, [("o1", D("300.00"), 1, T0, 1), ("o2", D("10.00"), 2, T0, 1), ("o3", None, 1, T0, 1)])
    p = spark.createDataFrame(
        [("o1", "PIX", D("285.00"), True, T0, None), ("o2", "PIX", D("20.00"), True, T0, None), ("o3", "PIX", D("5.00"), True, T0, None), ("o1", "PIX", D("1.00"), False, T0, None)],
        PAYMENT_SCHEMA,
    )
    got = [tuple(r) for r in payments.payment_value_mismatch(o, p).collect()]
    assert got == [("o1", "PIX", D("300.00"), D("285.00"), D("-15.00"))]


def test_approx_top_customers_bounds(spark):
    rows = [(f"r{i}", D("%d.37" % (i % 97 + 1)), (i % 5) + 1, T0, i % 40) for i in range(4000)]
    rows += [("neg", D("10.00"), -1, T0, 3), ("nul", D("99999.00"), 1, T0, None), ("unk", None, 5, T0, 77)]
    df = order_rows(spark, rows)
    exact = {r.id_cliente: r.valor_total for r in orders.customer_totals(df).collect() if r.id_cliente is not None}
    ranked = sorted((v for v in exact.values() if v is not None), reverse=True)
    t = float(ranked[min(9, len(ranked) - 1)])
    out = approx.approx_top_customers(df, 10).collect()
    assert len(out) <= 10 and len({r.id_cliente for r in out}) == len(out)
    few = approx.approx_top_customers(df.where("id_cliente in (3, 77)"), 10).collect()
    assert [r.id_cliente for r in few] == [3]
    returned = {r.id_cliente for r in out}
    for cid, total in exact.items():
        if total is not None and float(total) >= 1.02 * t:
            assert cid in returned
    for r in out:
        true = float(exact[r.id_cliente])
        assert true >= 0.98 * t
        assert abs(r.valor_total_aprox - true) <= 0.01 * abs(true)


def test_sales_by_state_groups_null_state_and_year(spark):
    df = spark.createDataFrame(
        [("a", "P", D("1.00"), 2, T0, "SP", 1), ("b", "P", None, 2, T0, "SP", 1), ("c", "P", D("1.00"), 1, None, None, 1), ("d", "P", D("1.00"), 1, T0, "sp", 1)],
        ORDER_SCHEMA,
    )
    got = sorted((r.uf or "", r.ano or 0, r.pedidos, r.valor_total) for r in orders.sales_by_state(df).collect())
    assert got == [("", 0, 1, D("1.00")), ("SP", 2025, 2, D("2.00")), ("sp", 2025, 1, D("1.00"))]


def test_row_count_and_preview(spark):
    df = order_rows(spark, [("a", D("1.00"), 1, T0, 1)] * 30)
    assert orders.row_count(df).collect()[0].linhas == 30
    assert orders.preview(df, 20).count() == 20
    assert orders.preview(df.limit(3), 20).count() == 3


def test_enrich_customers_keeps_all_matches(spark):
    totals = spark.createDataFrame([(1, D("5.00")), (None, D("9.00")), (3, D("1.00"))], "id_cliente bigint, valor_total decimal(38,2)")
    cust = customers(spark, [(1, "A", "a"), (1, "A", "a"), (2, "B", "b")])
    out = orders.enrich_customers(totals, cust).collect()
    assert [tuple(r) for r in out] == [(1, "A", "a", D("5.00"))] * 2


def test_approval_after_decline(spark):
    def t(hour):
        return dt.datetime(2025, 1, 1, hour, 0, 0)

    p = spark.createDataFrame(
        [
            ("a", "PIX", D("1.00"), True, t(1), None),   # approved before the decline: ignored
            ("a", "PIX", D("1.00"), False, t(2), None),
            ("a", "PIX", D("1.00"), False, t(3), None),
            ("a", "PIX", D("1.00"), True, t(5), None),
            ("a", "PIX", D("1.00"), True, t(4), None),
            ("b", "PIX", D("1.00"), False, t(2), None),  # never approved
            ("c", "PIX", D("1.00"), None, t(1), None),
            ("c", "PIX", D("1.00"), True, t(2), None),   # no decline
            ("d", "PIX", D("1.00"), False, None, None),
            ("d", "PIX", D("1.00"), True, t(9), None),   # decline without a time
        ],
        PAYMENT_SCHEMA,
    )
    got = [tuple(r) for r in payments.approval_after_decline(p).collect()]
    assert got == [("a", t(2), t(4), 7200.0)]


def test_orders_without_payment_and_sales_by_product(spark):
    o = order_rows(spark, [("o1", D("1.00"), 1, T0, 1), ("o1", D("1.00"), 1, T0, 1), ("o2", D("2.00"), 3, T0, 1)])
    p = payment_rows(spark, [("o2", True, None), ("o2", False, None)])
    assert [r.id_pedido for r in payments.orders_without_payment(o, p).collect()] == ["o1", "o1"]
    got = [tuple(r) for r in orders.sales_by_product(o).collect()]
    assert got == [("P", 3, 5, D("8.00"))]


def test_sort_by_value_spreads_a_hot_value(spark):
    rows = [(f"o{i:05d}", D("9.99"), 1, T0, i % 7) for i in range(3000)] + [("top", D("50.00"), 1, T0, 1), ("nul", None, 1, T0, 1)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = orders.sort_by_value(order_rows(spark, rows).repartition(8))
        sorted_rows = df.collect()
        sizes = df.rdd.glom().map(len).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sorted_rows[0].id_pedido == "top" and sorted_rows[-1].id_pedido == "nul"
    assert len(sizes) > 1 and max(sizes) < 3000


def test_wait_for_approval_ignores_clock_changes(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    rows = [("a", False, "2025-03-09T01:00:00"), ("a", True, "2025-03-09T04:00:00.5")]
    df = spark.createDataFrame(rows, "id_pedido string, status boolean, t string").select(
        "id_pedido", "status", F.col("t").cast("timestamp_ntz").alias("data_processamento")
    )
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert payments.approval_after_decline(df).first().espera_segundos == 10800.5
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_order_corrections_treat_nulls_as_values(spark):
    df = spark.createDataFrame(
        [
            ("a", "P", D("1.00"), 1, T0, None, 1),
            ("a", "P", D("1.00"), 1, T0, None, 1),
            ("b", "P", D("1.00"), 1, T0, None, 1),
            ("b", "P", D("1.00"), 1, T0, "SP", 1),
            ("b", "P", D("1.00"), 2, T0, "SP", 1),
        ],
        ORDER_SCHEMA,
    )
    assert [tuple(r) for r in orders.order_corrections(df).collect()] == [("b", 3, 3)]


def test_cohort_order_value(spark):
    def o(i, c, y, m, price="10.00"):
        return (i, "P", D(price), 1, dt.datetime(y, m, 15), "SP", c)

    df = spark.createDataFrame(
        [o("a", 1, 2024, 11), o("b", 1, 2025, 1), o("c", 2, 2025, 1), o("d", None, 2024, 1),
         ("e", "P", D("1.00"), 1, None, "SP", 2), o("f", 2, 2025, 1, price="5.00")],
        ORDER_SCHEMA,
    )
    got = sorted(tuple(r) for r in orders.cohort_order_value(df).collect())
    assert got == [("2024-11", 0, 1, 1, D("10.00")), ("2024-11", 2, 1, 1, D("10.00")), ("2025-01", 0, 1, 2, D("15.00"))]


def test_show_preview_prints_whole_text(spark, capsys):
    from balcao.sources.sinks import show_preview

    long_name = "Nome " + "muito " * 60 + "longo"
    show_preview(customers(spark, [(1, long_name, "a@x"), (2, "Bia", "b@x")]), 5)
    assert long_name in capsys.readouterr().out
