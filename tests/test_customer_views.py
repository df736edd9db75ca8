"""Ranks, sessions, monthly summaries, baskets and type drift on made-up orders and payments."""

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import pytest

from balcao.operators.baskets import product_sets
from balcao.operators.month_summaries import month_ranges, summarise_months
from balcao.operators.ranking import customer_value_rank
from balcao.operators.sessions import payment_sessions
from balcao.plans import account_queries
from balcao.sources.orders_csv import scan_orders_by_header
from balcao.sources.schemas import LINES_SCHEMA, ORDER_SCHEMA, PAYMENT_SCHEMA
from balcao.sources.type_drift import order_type_drift

DAY = dt.datetime(2025, 1, 31)


def orders(spark, rows):
    """Orders from (number, product, price, quantity, days after DAY, customer)."""
    full = [
        (n, p, None if v is None else Decimal(v), q, None if d is None else DAY + dt.timedelta(days=d), "SP", c)
        for n, p, v, q, d, c in rows
    ]
    return spark.createDataFrame(full, ORDER_SCHEMA)


@pytest.mark.parametrize("factor", [1, 7])
def test_rank_with_ties_and_negative_totals(spark, factor):
    totals = {1: 30, 2: 10, 3: 10, 4: 0, 5: -5, 6: None, None: 99}
    rows = [("o", "TV", None if v is None else v * factor, 1, 0, c) for c, v in totals.items()]
    got = {r.id_cliente: (r.posicao, r.percentil, r.parte_acumulada) for r in customer_value_rank(orders(spark, rows)).collect()}
    assert got == {1: (1, 1.0, 0.6), 2: (2, 0.8, 1.0), 3: (2, 0.8, 1.0), 4: (4, 0.4, 1.0), 5: (5, 0.2, 1.0)}


def test_rank_without_positive_totals(spark):
    got = customer_value_rank(orders(spark, [("o", "TV", 1, -1, 0, 1)])).collect()
    assert [(r.posicao, r.percentil, r.parte_acumulada) for r in got] == [(1, 1.0, None)]
    assert customer_value_rank(orders(spark, [])).count() == 0


def test_sessions_end_after_more_than_a_day(spark):
    hours = {"a": [0, 24, 47.9, 72], "b": [48, 200]}
    placed = orders(spark, [("a", "TV", 1, 1, 0, 1), ("a", "TV", 1, 1, 0, 9), ("b", "TV", 1, 1, 0, 1), ("c", "TV", 1, 1, 0, None)])
    rows = [(n, "PIX", Decimal(2), h != 24, DAY + dt.timedelta(hours=h), None) for n, hs in hours.items() for h in hs]
    rows += [rows[0], ("c", "PIX", Decimal(2), True, DAY, None), ("a", "PIX", Decimal(2), True, None, None)]
    rows += [("a", "PIX", None, None, DAY + dt.timedelta(hours=224, microseconds=1), (False, 0.5))]
    got = sorted(tuple(r) for r in payment_sessions(spark.createDataFrame(rows, PAYMENT_SCHEMA), placed).collect())
    at = [DAY + dt.timedelta(hours=h) for h in (0, 72, 200)]
    last = DAY + dt.timedelta(hours=224, microseconds=1)
    assert got == [
        (1, at[0], at[1], 5, 2, 1, 4, Decimal("8.00")),
        (1, at[2], at[2], 1, 1, 0, 1, Decimal("2.00")),
        (1, last, last, 1, 1, 0, 0, Decimal("0.00")),
    ]


def test_month_ranges_stay_within_their_error(spark, tables):
    table = spark.read.parquet(f"{tables['sf0.1']}/pedidos.parquet")
    rows = table.where("data_criacao is not null").selectExpr(
        "date_format(data_criacao, 'yyyy-MM')", "id_cliente", "double(valor_unitario * quantidade)"
    ).collect()
    by_month = defaultdict(list)
    for month, customer, value in rows:
        by_month[month].append((customer, value))
    ranges = month_ranges(summarise_months(table)).collect()
    months = sorted(by_month)
    assert len(ranges) == len(months) * (len(months) + 1) // 2
    for r in random.Random(1).sample(ranges, 60):
        inside = [x for m in months if str(r.inicio)[:7] <= m <= str(r.fim)[:7] for x in by_month[m]]
        customers = len({c for c, _ in inside if c is not None})
        assert abs(r.clientes - customers) <= max(2, 0.05 * customers)
        values = [v for _, v in inside if v is not None]
        for quantile, low, high in ((r.valor_mediano, 0.49, 0.49), (r.valor_p95, 0.94, 0.04)):
            assert sum(v <= quantile for v in values) >= low * len(values)
            assert sum(v >= quantile for v in values) >= high * len(values)


def test_month_without_values(spark):
    got = month_ranges(summarise_months(orders(spark, [("o", "TV", None, 1, 0, None), ("o", "TV", 2, 1, 1, 5)]))).collect()
    assert sorted((str(r.inicio), str(r.fim), r.clientes, r.valor_mediano, r.valor_p95) for r in got) == [
        ("2025-01-01", "2025-01-01", 0, None, None),
        ("2025-01-01", "2025-02-01", 1, 2.0, 2.0),
        ("2025-02-01", "2025-02-01", 1, 2.0, 2.0),
    ]
    assert month_ranges(summarise_months(orders(spark, []))).count() == 0


def test_product_sets_equal_those_of_all_combinations(spark):
    rng = random.Random(3)
    names = ["tv", "TV ", "Mesa", "cama", "CAMA", "luz", "som", "", None]
    rows = [("o", rng.choice(names), 1, 1, rng.choice([0, 0, 1, None]), rng.choice([*range(40), None])) for _ in range(300)]
    baskets = defaultdict(set)
    for _, name, _, _, day, customer in rows:
        if name and name.strip() and day is not None and customer is not None:
            baskets[customer, day].add(name.strip().upper())
    counts = Counter(c for b in baskets.values() for k in range(3, 7) for c in combinations(sorted(b), k))
    want = {c: n for c, n in counts.items() if n >= 0.05 * len(baskets)}
    got = {tuple(r.produtos): (r.cestas, r.suporte) for r in product_sets(orders(spark, rows), support=0.05).collect()}
    assert got == {c: (n, n / len(baskets)) for c, n in want.items()} and len(want) > 3
    assert product_sets(orders(spark, [])).count() == 0


def test_product_sets_of_a_table(spark, tables):
    found = account_queries.product_sets(spark, tables["odd"])
    assert found.columns == ["produtos", "cestas", "suporte"]
    assert all(r.suporte >= 0.005 and r.produtos == sorted(set(r.produtos)) for r in found.collect())


def test_types_of_odd_fields_and_second_carriage_return(spark):
    file = "pedidos/pedidos-2025-0{}-000.csv.gz"
    rows = [
        (file.format(1), 1, "ID_CLIENTE;PRODUTO\r"),
        (file.format(1), 2, "5;12\r"),
        (file.format(1), 3, "99999999999999999999;2025-01-05T10:00:00;extra"),
        (file.format(2), 1, "PRODUTO;ID_CLIENTE"),
        (file.format(2), 2, "2025-02-30T10:00:00;5\r\r"),
        (file.format(2), 3, ""),
    ]
    lines = spark.createDataFrame(rows, LINES_SCHEMA)
    got = sorted(tuple(r) for r in order_type_drift(lines).collect())
    assert got == [
        ("id_cliente", "2025-01", 1, 1, 0, 0, "decimal", None),
        ("id_cliente", "2025-02", 0, 0, 0, 1, "string", "decimal"),
        ("produto", "2025-01", 1, 0, 1, 0, "string", None),
        ("produto", "2025-02", 0, 0, 0, 1, "string", "string"),
    ]
    assert [r.id_cliente for r in scan_orders_by_header(lines).where("produto like '%-30T%'").collect()] == [None]
