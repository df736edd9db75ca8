"""Streaming jobs: results after a stop and restart, without loss or repeats."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from balcao.operators.orders import customer_totals
from balcao.sources.schemas import LINES_SCHEMA, ORDER_SCHEMA, PAYMENT_SCHEMA
from balcao.streaming import jobs, unpaid
from balcao.streaming.sources import read_appended, read_latest_snapshot

HEADER = "ID_PEDIDO;PRODUTO;VALOR_UNITARIO;QUANTIDADE;DATA_CRIACAO;UF;ID_CLIENTE"


def land(spark, rows, folder, name, schema):
    """Write one landed file (a single Parquet file) into ``folder``."""
    tmp = f"{folder}-staging-{name}"
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(tmp)
    import glob
    import os
    import shutil

    os.makedirs(folder, exist_ok=True)
    part = glob.glob(f"{tmp}/part-*.parquet")[0]
    shutil.copy(part, f"{folder}/{name}.parquet")


def order_lines(month, n, bad_every=0):
    # Made-up order lines for the test.
    arquivo = f"pedidos/pedidos-{month}-000.csv.gz"
    rows = [(arquivo, 1, HEADER)]
    for i in range(2, n + 2):
        text = f"{month}-{i};TV;10.0;{i};{month}-05T10:00:00;SP;{i % 3}"
        if bad_every and i % bad_every == 0:
            text = text.replace("10.0", "10,0")
        rows.append((arquivo, i, text))
    return rows


def test_order_ingest_restart_neither_loses_nor_repeats(spark, scratch):
    landing, table, quarantine, ckpt = (f"{scratch}/{x}" for x in ("landing", "tabela", "quarentena", "ckpt"))
    land(spark, order_lines("2025-01", 20, bad_every=5), landing, "a", LINES_SCHEMA)
    land(spark, order_lines("2025-02", 10), landing, "b", LINES_SCHEMA)
    jobs.ingest_order_lines(spark, landing, table, quarantine, ckpt, max_files_per_trigger=1)
    first = read_appended(spark, table, jobs.ORDER_ROWS_SCHEMA).count()
    assert first == 16 + 10
    # More files land; the restarted query reads only those.
    land(spark, order_lines("2025-03", 7), landing, "c", LINES_SCHEMA)
    jobs.ingest_order_lines(spark, landing, table, quarantine, ckpt, max_files_per_trigger=1)
    rows = read_appended(spark, table, jobs.ORDER_ROWS_SCHEMA)
    assert rows.count() == 33
    assert rows.select("arquivo", "linha").distinct().count() == 33
    bad = read_appended(spark, quarantine, jobs.QUARANTINE_SCHEMA)
    assert sorted(r.linha for r in bad.collect()) == [5, 10, 15, 20]
    # A restart with nothing new changes nothing.
    jobs.ingest_order_lines(spark, landing, table, quarantine, ckpt)
    assert read_appended(spark, table, jobs.ORDER_ROWS_SCHEMA).count() == 33


def typed_orders(rows):
    import datetime as dt

    return [(i, "TV", Decimal(p), q, dt.datetime(2025, m, 5), "SP", c) for i, p, q, m, c in rows]


def test_running_totals_and_top_survive_restart(spark, scratch):
    landing, out, top, ckpt, ckpt2 = (f"{scratch}/{x}" for x in ("landing", "out", "top", "ck1", "ck2"))
    batch1 = typed_orders([("a", "10.00", 1, 1, 1), ("b", "5.00", 2, 1, 2), ("c", "1.00", 1, 1, None)])
    batch2 = typed_orders([("d", "10.00", -1, 2, 1), ("e", "100.00", 1, 2, 3), ("b", "5.00", 2, 2, 2)])
    land(spark, batch1, landing, "a", ORDER_SCHEMA)
    jobs.running_customer_totals(spark, landing, out, ckpt)
    jobs.running_top_customers(spark, landing, top, ckpt2, k=2)
    land(spark, batch2, landing, "b", ORDER_SCHEMA)
    jobs.running_customer_totals(spark, landing, out, ckpt)
    jobs.running_top_customers(spark, landing, top, ckpt2, k=2)
    everything = spark.createDataFrame(batch1 + batch2, ORDER_SCHEMA)
    want = sorted((tuple(r) for r in customer_totals(everything).collect()), key=repr)
    got = sorted((tuple(r) for r in jobs.current_customer_totals(spark, out).collect()), key=repr)
    assert got == want
    # The second batch wrote only the customers it changed.
    changed = read_appended(spark, out, jobs.TOTALS_CHANGE_SCHEMA).where("lote = 1")
    assert sorted(r.id_cliente for r in changed.collect()) == [1, 2, 3]
    ranked = read_latest_snapshot(spark, top, jobs.TOTALS_SCHEMA).orderBy(F.desc("valor_total")).collect()
    assert [(r.id_cliente, r.valor_total) for r in ranked] == [(3, Decimal("100.00")), (2, Decimal("20.00"))]


def test_monthly_totals_keep_open_months_and_drop_orders_of_closed_ones(spark, scratch):
    import datetime as dt

    landing, out, ckpt = (f"{scratch}/{x}" for x in ("landing", "out", "ck"))

    def o(i, month, day, price="10.00", uf="SP"):
        return (i, "TV", Decimal(price), 1, dt.datetime(2025, month, day), uf, 1)

    def run(name, *rows):
        land(spark, list(rows), landing, name, ORDER_SCHEMA)
        jobs.monthly_order_totals(spark, landing, out, ckpt, lateness="5 days")

    run("a", o("a", 3, 25), o("b", 3, 20), o("c", 3, 3, uf="RJ"))
    run("b", o("early", 3, 5))  # March is open: an earlier order than those before still counts
    assert jobs.closed_monthly_totals(spark, out).count() == 0
    run("c", o("d", 5, 20))
    run("d", o("late", 3, 25, price="999.00"))  # March has closed
    got = sorted(tuple(r) for r in jobs.closed_monthly_totals(spark, out).collect())
    assert got == [("RJ", "2025-03", 1, Decimal("10.00")), ("SP", "2025-03", 3, Decimal("30.00"))]


def test_payment_ingest_and_report_stream_restart(spark, scratch):
    import datetime as dt

    landing, table, quarantine, ckpt = (f"{scratch}/{x}" for x in ("landing", "tabela", "quarentena", "ckpt"))
    # Made-up payment lines for the test, one broken and one blank.
    first = [
        ("p/pagamentos-2025-01-000.json.gz", 1, '{"id_pedido": "o1", "status": false, "avaliacao_fraude": {"fraude": false, "score": 0.9}}'),
        ("p/pagamentos-2025-01-000.json.gz", 2, '{"id_pedido": "o2", "sta'),
        ("p/pagamentos-2025-01-000.json.gz", 3, ""),
    ]
    second = [("p/pagamentos-2025-02-000.json.gz", 1, '{"id_pedido": "o1", "status": true}')]
    land(spark, first, landing, "a", LINES_SCHEMA)
    jobs.ingest_payment_lines(spark, landing, table, quarantine, ckpt)
    land(spark, second, landing, "b", LINES_SCHEMA)
    jobs.ingest_payment_lines(spark, landing, table, quarantine, ckpt)
    rows = sorted((r.arquivo, r.linha, r.status) for r in read_appended(spark, table, jobs.PAYMENT_ROWS_SCHEMA).collect())
    assert rows == [("p/pagamentos-2025-01-000.json.gz", 1, False), ("p/pagamentos-2025-02-000.json.gz", 1, True)]
    assert [r.linha for r in read_appended(spark, quarantine, jobs.QUARANTINE_SCHEMA).collect()] == [2]

    # Declined-but-legitimate rows against a static order table, across a restart.
    orders = spark.createDataFrame(
        [("o1", "TV", Decimal("10.00"), 3, dt.datetime(2025, 12, 31, 23, 0), "SP", 1),
         ("o2", "TV", Decimal("10.00"), 1, dt.datetime(2024, 12, 31, 23, 0), "SP", 1)],
        ORDER_SCHEMA,
    )
    from balcao.sources.schemas import PAYMENT_SCHEMA

    plan, out, ck = f"{scratch}/pag", f"{scratch}/rel", f"{scratch}/ck2"
    def pay(order_id, status, fraud):
        return (order_id, "PIX", Decimal("1.00"), status, dt.datetime(2026, 1, 20, 10, 0), fraud)

    land(spark, [pay("o1", False, (False, 0.9)), pay("o2", False, (False, 0.1))], plan, "a", PAYMENT_SCHEMA)
    jobs.declined_legitimate_stream(spark, plan, orders, out, ck, 2025)
    land(spark, [pay("o1", False, (False, 0.2)), pay("o1", True, (False, 0.2))], plan, "b", PAYMENT_SCHEMA)
    jobs.declined_legitimate_stream(spark, plan, orders, out, ck, 2025)
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert got == [("SP", "PIX", Decimal("30.00"), dt.datetime(2025, 12, 31, 23, 0))] * 2


def test_monthly_stream_equals_batch_totals_of_closed_months(spark, tables):
    """One batch over a whole order table: nothing arrives late, so each closed
    month equals a direct monthly total, and exactly the months that start before
    the watermark (latest month minus 31 days and the allowance) are closed."""
    import datetime as dt

    from balcao.streaming import table_streams

    folder = tables["sf0.01"]
    got = {(r.uf, r.mes): (r.pedidos, r.valor_total) for r in table_streams.stream_monthly_order_totals(spark, folder).collect()}
    rows = spark.read.parquet(f"{folder}/pedidos.parquet").where("data_criacao is not null").collect()
    latest = max(r.data_criacao for r in rows)
    watermark = latest.replace(day=1, hour=0, minute=0, second=0, microsecond=0) - dt.timedelta(days=31 + 15)
    want = {}
    for r in rows:
        start = r.data_criacao.replace(day=1, hour=0, minute=0, second=0, microsecond=0)
        if start > watermark:
            continue
        key = (r.uf, start.strftime("%Y-%m"))
        n, v = want.get(key, (0, None))
        value = None if r.valor_unitario is None or r.quantidade is None else r.valor_unitario * r.quantidade
        want[key] = (n + 1, v if value is None else (value if v is None else v + value))
    assert got == want


def test_order_ingest_from_raw_gzip_files(spark, scratch):
    import gzip
    import os

    landing, table, quarantine, ckpt = (f"{scratch}/{x}" for x in ("raw", "tabela", "quarentena", "ckpt"))
    os.makedirs(landing)
    for month, n in (("2025-01", 12), ("2025-02", 5)):
        rows = order_lines(month, n, bad_every=4)
        with gzip.open(f"{landing}/pedidos-{month}-000.csv.gz", "wt") as fh:
            fh.write("\r\n".join(t for _, _, t in rows) + "\r\n")
    jobs.ingest_order_lines(spark, landing, table, quarantine, ckpt, source_format="text", max_files_per_trigger=1)
    got = read_appended(spark, table, jobs.ORDER_ROWS_SCHEMA).collect()
    assert len(got) == 9 + 4
    assert sorted(r.linha for r in got if r.arquivo.endswith("2025-02-000.csv.gz")) == [2, 3, 5, 6]
    bad = read_appended(spark, quarantine, jobs.QUARANTINE_SCHEMA).collect()
    assert sorted((os.path.basename(r.arquivo), r.linha) for r in bad) == [
        ("pedidos-2025-01-000.csv.gz", 4),
        ("pedidos-2025-01-000.csv.gz", 8),
        ("pedidos-2025-01-000.csv.gz", 12),
        ("pedidos-2025-02-000.csv.gz", 4),
    ]
    assert all(r.texto.endswith("\r") for r in bad)


def test_land_lines_then_jobs_read_the_table(spark, scratch):
    import gzip
    import os

    from balcao.sources.lines import land_lines
    from balcao.sources.orders_csv import scan_orders

    os.makedirs(f"{scratch}/raw")
    with gzip.open(f"{scratch}/raw/pedidos-2025-03-000.csv.gz", "wt") as fh:
        fh.write("\n".join(t for _, _, t in order_lines("2025-03", 3)) + "\n")
    table = land_lines(spark, f"{scratch}/raw", f"{scratch}/linhas")
    landed = spark.read.parquet(table)
    assert landed.columns == ["arquivo", "linha", "texto"] and landed.count() == 4
    assert scan_orders(landed).count() == 3
    # A new file lands; landing the folder again adds only that file.
    with gzip.open(f"{scratch}/raw/pedidos-2025-04-000.csv.gz", "wt") as fh:
        fh.write("\n".join(t for _, _, t in order_lines("2025-04", 2)) + "\n")
    land_lines(spark, f"{scratch}/raw", table)
    assert spark.read.parquet(table).count() == 7


def test_replayed_batches_replace_their_folder_and_partial_ones_are_ignored(spark, scratch):
    import os

    from balcao.streaming.sources import committed_batches, write_batch

    root = f"{scratch}/saida"
    df = spark.createDataFrame([(1, Decimal("1.00"), 0)], jobs.TOTALS_CHANGE_SCHEMA)
    write_batch(df, root, 0)
    write_batch(df, root, 0)
    os.makedirs(f"{root}/lote=000000001")  # a batch stopped before its commit
    assert committed_batches(spark, root) == [0]
    assert read_appended(spark, root, jobs.TOTALS_CHANGE_SCHEMA).count() == 1


@pytest.mark.parametrize("payments_first", [True, False])
def test_unpaid_orders_do_not_depend_on_arrival(spark, scratch, payments_first):
    """Made-up orders and payments, landed bit by bit with a restart each time."""
    day = dt.datetime(2025, 1, 1)

    def order(name, after):
        return (name, "TV", Decimal("2.00"), 3, None if after is None else day + dt.timedelta(days=after), "SP", 1)

    def payment(name, after, status=True):
        return (name, "PIX", Decimal("6.00"), status, None if after is None else day + dt.timedelta(days=after), None)

    orders = [
        [order("paid", 0), order("open", 0), order("open", 0), order("late", 0), order("timeless", None)],
        [order("young", 30), order("old", -300), order("late", 1)],
        [order("never", 2)],
    ]
    payments = [
        [payment("open", 1, False), payment("late", 7.5), payment("none", 20), payment("open", None)],
        [payment("paid", 7)],  # made in time, but known only after the order was reported
        [payment("young", 37)],
    ]
    landed, out, ckpt = {k: f"{scratch}/{k}" for k in ("orders", "payments")}, f"{scratch}/out", f"{scratch}/ckpt"
    for side in landed.values():
        os.makedirs(side)
    steps = [("orders", o, ORDER_SCHEMA) for o in orders], [("payments", p, PAYMENT_SCHEMA) for p in payments]
    for i, pair in enumerate(zip(*(reversed(steps) if payments_first else steps), strict=True)):
        for side, rows, schema in pair:
            land(spark, rows, landed[side], f"{i}", schema)
            if payments_first or side == "payments":  # one file at a time, or both sides together
                unpaid.report_unpaid_orders(spark, landed["orders"], landed["payments"], out, ckpt)
    rows = sorted(r.id_pedido for r in unpaid.unpaid_orders(spark, out).collect())
    assert rows == ["late", "never", "old", "open", "open"]
    ledger = read_appended(spark, out, unpaid.LEDGER).collect()
    assert sum(r.linhas for r in ledger if r.id_pedido == "open") == 2
    assert len([r for r in ledger if r.id_pedido == "open"]) == 1
