"""Configured jobs and keyed merges on small made-up inputs."""

import gzip
import os
from decimal import Decimal

import pytest

from balcao.operators.merge import committed_versions
from balcao.plans import jobs
from balcao.sources.errors import MalformedDataError, MissingInputError
from balcao.sources.schemas import LINES_SCHEMA

HEADER = "ID_PEDIDO;PRODUTO;VALOR_UNITARIO;QUANTIDADE;DATA_CRIACAO;UF;ID_CLIENTE"
# Made-up customer and order lines for the tests.
CUSTOMERS = [
    ("clientes/clientes-000.json.gz", 1, '{"id": 1, "nome": "Ana", "email": "a@x"}'),
    ("clientes/clientes-000.json.gz", 2, '{"id": 2, "nome": "Bia", "email": "b@x"}'),
    ("clientes/clientes-000.json.gz", 3, '{"id": 2, "nome": "Bia", "email": "B@X "}'),
    ("clientes/clientes-000.json.gz", 4, '{"id": 3, "nome": "Tru'),
]
GOOD_ORDERS = [
    ("pedidos/pedidos-2025-01-000.csv.gz", 1, HEADER),
    ("pedidos/pedidos-2025-01-000.csv.gz", 2, "o1;TV;100.0;2;2025-01-05T10:00:00;SP;1"),
    ("pedidos/pedidos-2025-01-000.csv.gz", 3, "o2;TV;50.0;1;2025-01-05T10:00:00;SP;2"),
    ("pedidos/pedidos-2025-01-000.csv.gz", 4, "o3;TV;999.0;1;2025-01-05T10:00:00;SP;"),
    ("pedidos/pedidos-2025-02-000.csv.gz", 1, HEADER),
    ("pedidos/pedidos-2025-02-000.csv.gz", 2, "o1;TV;100.0;5;2025-01-05T10:00:00;SP;1"),
]
BAD_ORDERS = GOOD_ORDERS + [("pedidos/pedidos-2025-02-000.csv.gz", 3, "o9;TV;10,5;1;2025-02-05T10:00:00;SP;1")]


def write_lines(spark, rows, path):
    spark.createDataFrame(rows, LINES_SCHEMA).write.mode("overwrite").parquet(path)
    return path


def settings(spark, scratch, orders_rows, customers_rows=CUSTOMERS):
    return {
        "input_format": "lines",
        "paths": {
            "clientes": write_lines(spark, customers_rows, f"{scratch}/clientes_json"),
            "pedidos": write_lines(spark, orders_rows, f"{scratch}/pedidos_csv"),
            "output": f"{scratch}/saida",
            "quarantine": f"{scratch}/quarentena",
            "table": f"{scratch}/tabela",
        },
        "file_options": {"pedidos_csv": {"header": "true", "sep": ";"}},
    }


def report(spark, path):
    return sorted(tuple(r) for r in spark.read.parquet(path).collect())


def test_strict_job_writes_report(spark, scratch):
    s = settings(spark, scratch, GOOD_ORDERS)
    out = jobs.run_top_customers(spark, s, k=2)
    # Ranked: null id (999), customer 1 (200 + 500); the null id yields no row.
    assert report(spark, out) == [(1, "Ana", "a@x", Decimal("700.00"))]
    assert jobs.run_top_customers(spark, s, k=2) == out
    assert report(spark, out) == [(1, "Ana", "a@x", Decimal("700.00"))]


def test_strict_job_fails_on_bad_line_and_leaves_output(spark, scratch):
    s = settings(spark, scratch, GOOD_ORDERS)
    out = jobs.run_top_customers(spark, s, k=3)
    before = report(spark, out)
    s_bad = settings(spark, scratch + "/b", BAD_ORDERS)
    s_bad["paths"]["output"] = out
    with pytest.raises(MalformedDataError, match="pedidos-2025-02-000.csv.gz:3"):
        jobs.run_top_customers(spark, s_bad, k=3)
    assert report(spark, out) == before


def test_missing_input_is_its_own_error(spark, scratch):
    s = settings(spark, scratch, GOOD_ORDERS)
    s["paths"]["pedidos"] = f"{scratch}/does-not-exist"
    with pytest.raises(MissingInputError):
        jobs.run_top_customers(spark, s)


def test_empty_order_input_warns_and_goes_on(spark, scratch, caplog):
    s = settings(spark, scratch, [("pedidos/pedidos-2024-07-000.csv.gz", 1, HEADER)])
    with caplog.at_level("WARNING"):
        out = jobs.run_top_customers(spark, s)
    assert "no data lines" in caplog.text
    assert report(spark, out) == []


def test_quarantine_job(spark, scratch):
    s = settings(spark, scratch, BAD_ORDERS)
    out, q = jobs.run_top_customers_quarantine(spark, s, k=10)
    assert report(spark, out) == [
        (1, "Ana", "a@x", Decimal("700.00")),
        (2, "Bia", "B@X ", Decimal("50.00")),
        (2, "Bia", "b@x", Decimal("50.00")),
    ]
    assert report(spark, q) == [("pedidos/pedidos-2025-02-000.csv.gz", 3, "o9;TV;10,5;1;2025-02-05T10:00:00;SP;1", "tipo")]
    first = (report(spark, out), report(spark, q))
    jobs.run_top_customers_quarantine(spark, s, k=10)
    assert (report(spark, out), report(spark, q)) == first


def test_job_reads_raw_gzip_files(spark, scratch):
    os.makedirs(f"{scratch}/raw/pedidos")
    os.makedirs(f"{scratch}/raw/clientes")
    with gzip.open(f"{scratch}/raw/pedidos/pedidos-2025-01-000.csv.gz", "wt") as fh:
        fh.write("\r\n".join(t for _, _, t in GOOD_ORDERS[:4]) + "\r\n")
    with gzip.open(f"{scratch}/raw/clientes/clientes-000.json.gz", "wt") as fh:
        fh.write("\n".join(t for _, _, t in CUSTOMERS) + "\n")
    s = {
        "paths": {"clientes": f"{scratch}/raw/clientes", "pedidos": f"{scratch}/raw/pedidos", "output": f"{scratch}/out"},
    }
    out = jobs.run_top_customers(spark, s, k=3)
    assert report(spark, out) == [
        (1, "Ana", "a@x", Decimal("200.00")),
        (2, "Bia", "B@X ", Decimal("50.00")),
        (2, "Bia", "b@x", Decimal("50.00")),
    ]


def test_customer_merge_is_idempotent_and_incremental(spark, scratch):
    s = settings(spark, scratch, GOOD_ORDERS, CUSTOMERS[:2])
    first = sorted(tuple(r) for r in jobs.merge_customers(spark, s).collect())
    assert [(r[0], r[4]) for r in first] == [(1, "a@x"), (2, "b@x")]
    again = sorted(tuple(r) for r in jobs.merge_customers(spark, s).collect())
    assert again == first and committed_versions(spark, s["paths"]["table"]) == [1]
    later = [("clientes/clientes-001.json.gz", 1, '{"id": 2, "nome": "Bia", "email": "new@x"}')]
    s2 = dict(s, paths=dict(s["paths"], clientes=write_lines(spark, later, f"{scratch}/clientes_json_2")))
    merged = sorted(tuple(r) for r in jobs.merge_customers(spark, s2).collect())
    assert [(r[0], r[4]) for r in merged] == [(1, "a@x"), (2, "new@x")]
    # A stopped merge leaves a version without its commit marker; it is ignored.
    os.makedirs(f"{s['paths']['table']}/versao=000003/dados")
    assert committed_versions(spark, s["paths"]["table"]) == [1, 2]
    resumed = sorted(tuple(r) for r in jobs.merge_customers(spark, s2).collect())
    assert resumed == merged


def test_order_merge_takes_latest_file_and_skips_bad_lines(spark, scratch):
    rows = BAD_ORDERS + [
        ("pedidos/pedidos-2024-12-001.csv.gz", 2, "o2;TV;1.0;1;2024-12-05T10:00:00;SP;2"),
        ("pedidos/pedidos-2025-01-001.csv.gz", 2, "o2;TV;2.0;1;2025-01-06T10:00:00;SP;2"),
    ]
    s = settings(spark, scratch, rows)
    got = {r.id_pedido: (r.valor_unitario, r.quantidade) for r in jobs.merge_orders(spark, s).collect()}
    assert got == {
        "o1": (Decimal("100.00"), 5),
        "o2": (Decimal("2.00"), 1),
        "o3": (Decimal("999.00"), 1),
    }


def test_unreadable_line_table_is_its_own_error(spark, scratch):
    from balcao.sources.errors import CorruptInputError

    s = settings(spark, scratch, GOOD_ORDERS)
    broken = f"{scratch}/broken.parquet"
    with open(broken, "wb") as fh:
        fh.write(b"not a parquet file" * 20)
    s["paths"]["pedidos"] = broken
    with pytest.raises(CorruptInputError):
        jobs.run_top_customers(spark, s)


def test_inferred_bonus_with_text_salary_and_codes(spark, scratch):
    # Made-up staff lines for the test: one salary 'n/d', one code '101-A'.
    rows = [
        ("f/funcionarios-000.csv", 1, "id,nome,cargo,salario,cod_bonus"),
        ("f/funcionarios-000.csv", 2, '1,"Ana",Diretor,100.0,101'),
        ("f/funcionarios-000.csv", 3, '2,"Bia",Diretor,n/d,101'),
        ("f/funcionarios-000.csv", 4, '3,"Caio",Analista,50.0,101-A'),
    ]
    out = jobs.bonus_over_inferred(spark, spark.createDataFrame(rows, LINES_SCHEMA)).collect()
    assert sorted((r.id, r.valor_bonus) for r in out) == [(1, 50.0), (2, None), (3, 0.0)]


def test_empty_inputs_of_every_kind_warn_and_give_an_empty_report(spark, scratch, caplog):
    os.makedirs(f"{scratch}/empty-folder")
    os.makedirs(f"{scratch}/zero")
    open(f"{scratch}/zero/pedidos-2025-05-000.csv", "w").close()
    os.makedirs(f"{scratch}/header")
    with gzip.open(f"{scratch}/header/pedidos-2025-06-000.csv.gz", "wt") as fh:
        fh.write(HEADER + "\r\n")
    os.makedirs(f"{scratch}/clientes")
    with gzip.open(f"{scratch}/clientes/clientes-000.json.gz", "wt") as fh:
        fh.write(CUSTOMERS[0][2] + "\n")
    for n, orders_path in enumerate(("empty-folder", "zero", "header")):
        s = {
            "input_format": "files",
            "paths": {"clientes": f"{scratch}/clientes", "pedidos": f"{scratch}/{orders_path}", "output": f"{scratch}/out{n}"},
        }
        caplog.clear()
        with caplog.at_level("WARNING"):
            out = jobs.run_top_customers(spark, s)
        assert "order input has no data lines" in caplog.text
        assert report(spark, out) == []


def test_command_line_runs_a_job_and_reports_failure(scratch, spark):
    import json
    import subprocess
    import sys as _sys

    s = settings(spark, scratch, GOOD_ORDERS)
    s["spark"] = {"app_name": "cli-test"}
    good = f"{scratch}/good.json"
    with open(good, "w") as fh:
        json.dump(s, fh)
    bad = f"{scratch}/bad.json"
    with open(bad, "w") as fh:
        json.dump(settings(spark, scratch + "/b", BAD_ORDERS), fh)
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(
        os.environ,
        PYTHONPATH=root + os.pathsep + os.environ.get("PYTHONPATH", ""),
        # The job's own session: local, without the web UI.
        PYSPARK_SUBMIT_ARGS="--master local[2] --conf spark.ui.enabled=false pyspark-shell",
    )
    run = [_sys.executable, "-m", "balcao", "top_customers_quarantine"]
    done = subprocess.run([*run, good], env=env, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    assert report(spark, s["paths"]["output"]) == [(1, "Ana", "a@x", Decimal("700.00")), (2, "Bia", "B@X ", Decimal("50.00")), (2, "Bia", "b@x", Decimal("50.00"))]
    failed = subprocess.run([_sys.executable, "-m", "balcao", "top_customers", bad], env=env, capture_output=True, text=True, timeout=600)
    assert failed.returncode == 1 and "MalformedDataError" in failed.stderr


def test_ingest_jobs_from_raw_files_with_quarantine(spark, scratch):
    os.makedirs(f"{scratch}/raw/pagamentos")
    os.makedirs(f"{scratch}/raw/clientes")
    # Made-up payment and customer lines for the test, one broken line each.
    pays = [
        '{"id_pedido": "o1", "forma_pagamento": "PIX", "valor_pagamento": 10.5, "status": false, '
        '"data_processamento": "2025-01-01T10:00:00.123456", "avaliacao_fraude": {"fraude": false, "score": 0.5}}',
        '{"id_pedido": "o2", "status": tr',
        "",
    ]
    with gzip.open(f"{scratch}/raw/pagamentos/pagamentos-2025-01-000.json.gz", "wt") as fh:
        fh.write("\n".join(pays) + "\n")
    with gzip.open(f"{scratch}/raw/clientes/clientes-000.json.gz", "wt") as fh:
        fh.write("\n".join(t for _, _, t in CUSTOMERS) + "\n")
    s = {
        "input_format": "files",
        "paths": {
            "pagamentos": f"{scratch}/raw/pagamentos",
            "clientes": f"{scratch}/raw/clientes",
            "output": f"{scratch}/tabela",
            "quarantine": f"{scratch}/quarentena",
        },
    }
    table, quarantine = jobs.run_ingest_payments(spark, s)
    rows = spark.read.parquet(table).collect()
    assert [(r.linha, r.id_pedido, r.valor_pagamento, r.avaliacao_fraude.score) for r in rows] == [
        (1, "o1", Decimal("10.50"), 0.5)
    ]
    assert [r.linha for r in spark.read.parquet(quarantine).collect()] == [2]
    table, quarantine = jobs.run_ingest_customers(spark, dict(s, paths=dict(s["paths"], output=f"{scratch}/c", quarantine=f"{scratch}/cq")))
    assert sorted(r.linha for r in spark.read.parquet(table).collect()) == [1, 2, 3]
    assert [r.linha for r in spark.read.parquet(quarantine).collect()] == [4]
    again, _ = jobs.run_ingest_customers(spark, dict(s, paths=dict(s["paths"], output=f"{scratch}/c", quarantine=f"{scratch}/cq")))
    assert spark.read.parquet(again).count() == 3
