"""Customer accounts and order histories on made-up orders and payments."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest

from balcao.operators.merge import committed_versions
from balcao.plans import accounts, order_history
from balcao.sources.schemas import LINES_SCHEMA

SIDE = "id_cliente long, id_pedido string, momento timestamp_ntz, valor decimal(38,2)"
HEADER = "ID_PEDIDO;PRODUTO;VALOR_UNITARIO;QUANTIDADE;DATA_CRIACAO;UF;ID_CLIENTE"


def plain_allocation(orders, payments):
    """Each customer's payments settle the oldest open order, one after another."""
    out = Counter()
    for customer in {r[0] for r in orders + payments}:
        open_orders = sorted(([o[2], o[1], o[3]] for o in orders if o[0] == customer), reverse=True)
        for moment, named, left in sorted((p[2], p[1], p[3]) for p in payments if p[0] == customer):
            while left and open_orders:
                part = min(left, open_orders[-1][2])
                out[customer, open_orders[-1][1], named, moment] += part
                left -= part
                open_orders[-1][2] -= part
                if not open_orders[-1][2]:
                    open_orders.pop()
            if left:
                out[customer, None, named, moment] += left
        for _, order, left in open_orders:
            out[customer, order, None, None] += left
    return out


@pytest.mark.parametrize("cell_rows", [1, 3, 10_000])
def test_allocation_equals_the_plain_version(spark, monkeypatch, cell_rows):
    monkeypatch.setattr(accounts, "CELL_ROWS", cell_rows)
    rng = random.Random(cell_rows)

    def side(n, most):
        start = dt.datetime(2025, 1, 1)
        return [
            (rng.choice([7, 7, 7, 8, 9]), f"p{i}", start + dt.timedelta(hours=rng.randint(0, 900)), Decimal(rng.choice([1, 100, most])) / 100)
            for i in range(n)
        ]

    orders, payments = side(120, 90_000), side(100, 70_000)
    payments.append((11, "p500", dt.datetime(2025, 1, 1), Decimal("5.00")))
    got = accounts.allocate(spark.createDataFrame(orders, SIDE), spark.createDataFrame(payments, SIDE)).collect()
    assert {tuple(r)[:4]: r.valor for r in got} == plain_allocation(orders, payments)
    assert len(got) == len({tuple(r)[:4] for r in got})


def test_accounts_without_rows(spark):
    nothing = spark.createDataFrame([], SIDE)
    assert accounts.allocate(nothing, nothing).count() == 0


def month_file(spark, month, rows, batch=0):
    name = f"pedidos/pedidos-{month}-{batch:03d}.csv.gz"
    return spark.createDataFrame([(name, i, t) for i, t in enumerate([HEADER, *rows], 1)], LINES_SCHEMA)


def order(number, quantity):
    return f"{number};TV;10.0;{quantity};2025-01-05T10:00:00;SP;1"


def history(spark, table):
    rows = order_history.read_order_history(spark, table).collect()
    return sorted((r.id_pedido, r.versao, str(r.valido_de)[:7], str(r.valido_ate)[:7], r.quantidade) for r in rows)


def test_history_takes_late_files_and_repeats(spark, scratch):
    files = {
        "2025-01": month_file(spark, "2025-01", [order("a", 1), order("b", 1), "broken"]),
        "2025-02": month_file(spark, "2025-02", [order("a", 2), order("a", 1), order("b", 1)]),
        "2025-03": month_file(spark, "2025-03", [order("a", 5)]),
        "2025-04": month_file(spark, "2025-04", [order("a", 1)]),
    }
    table, bad = f"{scratch}/table", f"{scratch}/bad"
    for month in ("2025-01", "2025-04", "2025-04"):
        order_history.add_order_files(spark, table, bad, files[month])
    assert history(spark, table) == [("a", 1, "2025-01", "None", 1), ("b", 1, "2025-01", "None", 1)]
    # A run that stopped before its list of files was complete has no effect.
    order_history.last_of_each_month(spark.read.parquet(f"{table}/versao=000001/dados")).write.parquet(f"{table}/versao=000003/dados")
    for month in ("2025-03", "2025-02", "2025-03"):
        order_history.add_order_files(spark, table, bad, files[month])
    want = [("a", 1, "2025-01", "2025-03", 1), ("a", 2, "2025-03", "2025-04", 5), ("a", 3, "2025-04", "None", 1), ("b", 1, "2025-01", "None", 1)]
    assert history(spark, table) == want
    assert len(committed_versions(spark, table)) == 4
    assert [r.texto for r in spark.read.parquet(bad).collect()] == ["broken"]
    whole = f"{scratch}/whole"
    everything = files["2025-04"].union(files["2025-02"]).union(files["2025-01"]).union(files["2025-03"])
    order_history.add_order_files(spark, whole, f"{scratch}/whole-bad", everything)
    assert history(spark, whole) == want
