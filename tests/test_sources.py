"""Line parsers, file readers and read guards."""

import csv
import gzip
import io
import os
import re
from decimal import Decimal

import pytest

from balcao.sources import json_lines, lines, orders_csv, staff_csv
from balcao.sources.errors import CorruptInputError, MalformedDataError, MissingInputError
from balcao.sources.files import read_customers_json, read_orders_csv
from balcao.sources.schemas import LINES_SCHEMA

HEADER = "ID_PEDIDO;PRODUTO;VALOR_UNITARIO;QUANTIDADE;DATA_CRIACAO;UF;ID_CLIENTE"
# Made-up order lines for the test, one per kind of dirt.
ORDER_LINES = [
    ("m/pedidos-2025-01-000.csv.gz", 1, HEADER),
    ("m/pedidos-2025-01-000.csv.gz", 2, "u1;TV;300.0;2;2025-01-05T10:00:00;SP;7"),
    ("m/pedidos-2025-01-000.csv.gz", 3, "u2;TV;359,91;1;2025-01-05T10:00:00;SP;7"),
    ("m/pedidos-2025-01-000.csv.gz", 4, "u3;TV;10.0;dois;2025-01-05T10:00:00;SP;7"),
    ("m/pedidos-2025-01-000.csv.gz", 5, "u4;TV;10.0;1;05/01/2025 10:00;SP;7"),
    ("m/pedidos-2025-01-000.csv.gz", 6, "u5;TV;10.0;1"),
    ("m/pedidos-2025-01-000.csv.gz", 7, "u6;TV;10.0;1;2025-01-05T10:00:00;SP;7;extra"),
    ("m/pedidos-2025-01-000.csv.gz", 8, ""),
    ("m/pedidos-2025-01-000.csv.gz", 9, "u7; tv ;;1;2025-01-05T10:00:00;sp;\r"),
    ("m/pedidos-2025-01-000.csv.gz", 10, "u1;TV;300.0;2;2025-01-05T10:00:00;SP;7"),
    ("m/pedidos-2025-01-000.csv.gz", 11, "\r"),
    ("m/pedidos-2025-01-000.csv.gz", 12, "u8;TV;10.0;1;2025-02-30T10:00:00;SP;99999999999999999999"),
    ("m/pedidos-2024-12-000.csv.gz", 1, "﻿" + HEADER),
    ("m/pedidos-2024-12-000.csv.gz", 2, "u9;TV;1.5;4;2024-11-30T23:59:59;RJ;8"),
    ("m/pedidos-2025-04-000.csv.gz", 1, "ID_PEDIDO;ID_CLIENTE;PRODUTO;VALOR_UNITARIO;QUANTIDADE;DATA_CRIACAO;UF"),
    ("m/pedidos-2024-07-000.csv.gz", 1, HEADER + "\r"),
]

DEC = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")
INT = re.compile(r"[+-]?[0-9]+")
TS = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}")


def brute_force_parse(text):
    """Straight Python statement of the order line rule: (fields, reason)."""
    import datetime as dt

    t = text[:-1] if text.endswith("\r") else text
    parts = t.split(";")

    def field(i):
        return parts[i] if i < len(parts) else None

    def dec(s):
        if s is None or not DEC.fullmatch(s):
            return None
        v = Decimal(s).quantize(Decimal("0.01"))
        return v if abs(v) < Decimal(10) ** 10 else None

    def big(s):
        if s is None or not INT.fullmatch(s):
            return None
        v = int(s)
        return v if -(2**63) <= v < 2**63 else None

    def ts(s):
        if s is None or not TS.fullmatch(s):
            return None
        try:
            return dt.datetime.strptime(s, "%Y-%m-%dT%H:%M:%S")
        except ValueError:
            return None

    raw = [field(i) for i in range(7)]
    typed = (
        raw[0] or None,
        raw[1] or None,
        dec(raw[2]),
        big(raw[3]),
        ts(raw[4]),
        raw[5] or None,
        big(raw[6]),
    )
    bad = any(raw[i] not in (None, "") and typed[i] is None for i in (2, 3, 4, 6))
    reason = "campos" if len(parts) != 7 else ("tipo" if bad else None)
    return typed, reason, t


@pytest.fixture()
def order_lines(spark):
    return spark.createDataFrame(ORDER_LINES, LINES_SCHEMA)


def expected_data_lines():
    out = []
    for arquivo, linha, texto in ORDER_LINES:
        t = texto[:-1] if texto.endswith("\r") else texto
        if linha > 1 and t != "":
            out.append((arquivo, linha, texto) + brute_force_parse(texto))
    return out


def test_directory_scan_matches_brute_force(order_lines):
    got = sorted((tuple(r) for r in orders_csv.scan_orders(order_lines).collect()), key=repr)
    want = sorted((e[3] for e in expected_data_lines()), key=repr)
    assert got == want


def test_permissive_and_quarantine_match_brute_force(order_lines):
    got = sorted((tuple(r) for r in orders_csv.scan_orders_permissive(order_lines).collect()), key=repr)
    want = sorted((e[3] + ((e[5] if e[4] else None),) for e in expected_data_lines()), key=repr)
    assert got == want
    bad = sorted(tuple(r) for r in orders_csv.malformed_order_lines(order_lines).collect())
    assert bad == sorted((e[0], e[1], e[2], e[4]) for e in expected_data_lines() if e[4])
    reasons = {r.linha: r.motivo for r in orders_csv.malformed_order_lines(order_lines).collect() if r.arquivo.endswith("2025-01-000.csv.gz")}
    assert reasons == {3: "tipo", 4: "tipo", 5: "tipo", 6: "campos", 7: "campos", 12: "tipo"}


def test_month_scan_reads_only_that_month(order_lines):
    got = orders_csv.scan_orders_month(order_lines, "2024-12").collect()
    assert [r.id_pedido for r in got] == ["u9"]


def test_strict_scan_raises_on_first_malformed_line(spark, order_lines):
    with pytest.raises(MalformedDataError, match=r"pedidos-2025-01-000\.csv\.gz:\d+"):
        orders_csv.scan_orders_strict(order_lines)
    clean = order_lines.where("linha in (1, 2, 10)")
    assert orders_csv.scan_orders_strict(clean).count() == 3


def test_guard_fails_whatever_columns_are_used(spark, order_lines):
    guarded = orders_csv.guard_well_formed(orders_csv.parse_order_lines(order_lines))
    with pytest.raises(Exception, match="malformed order line"):
        guarded.select("uf").collect()


def test_file_summary_headers_and_late_lines(order_lines, caplog):
    with caplog.at_level("WARNING"):
        summary = {r.arquivo: (r.linhas_dados, r.vazio) for r in orders_csv.order_file_summary(order_lines).collect()}
    assert summary["m/pedidos-2025-01-000.csv.gz"] == (9, False)
    assert summary["m/pedidos-2024-07-000.csv.gz"] == (0, True)
    assert "pedidos-2024-07-000" in caplog.text
    headers = {r.arquivo: r.conforme for r in orders_csv.check_order_headers(order_lines).collect()}
    assert headers == {
        "m/pedidos-2025-01-000.csv.gz": True,
        "m/pedidos-2024-12-000.csv.gz": True,
        "m/pedidos-2025-04-000.csv.gz": False,
        "m/pedidos-2024-07-000.csv.gz": True,
    }
    late = {r.arquivo: (r.validas, r.atrasadas) for r in orders_csv.late_order_lines(order_lines).collect()}
    assert late["m/pedidos-2024-12-000.csv.gz"] == (1, 1)
    assert late["m/pedidos-2025-01-000.csv.gz"] == (3, 0)
    assert late["m/pedidos-2024-07-000.csv.gz"] == (0, 0)


# Made-up customer lines for the test: escapes, wrong types, broken and blank lines.
CUSTOMER_LINES = [
    ("c/clientes-000.json.gz", 1, '{"id": 1, "nome": "Jo\\u00e3o", "data_nasc": "1990-03-15", "cpf": "1", "email": "a@x", "interesses": ["a", "b"], "carteira_investimentos": {"LCI": 1.5}}'),
    ("c/clientes-000.json.gz", 2, '{"id": "2", "nome": "João", "data_nasc": "15/03/1990", "interesses": "a", "telefone": "9"}'),
    ("c/clientes-000.json.gz", 3, '{"id": 3, "nome": "Trunc'),
    ("c/clientes-000.json.gz", 4, "   "),
    ("c/clientes-000.json.gz", 5, ""),
    ("c/clientes-000.json.gz", 6, '{"id": 1, "nome": "Dup", "data_nasc": "1990-02-30"}'),
    ("c/clientes-000.json.gz", 7, "[1, 2]"),
    ("c/clientes-000.json.gz", 8, '{"id": 1, "nome": "Dup", "data_nasc": "1990-02-30"}'),
]


def test_customer_json_rules(spark):
    df = spark.createDataFrame(CUSTOMER_LINES, LINES_SCHEMA)
    got = [tuple(r) for r in json_lines.scan_customers(df).orderBy("id", "nome").collect()]
    import datetime as dt

    assert sorted(got, key=repr) == sorted(
        [
            (1, "João", dt.date(1990, 3, 15), "1", "a@x", ["a", "b"]),
            (None, "João", None, None, None, None),
            (None, None, None, None, None, None),
            (1, "Dup", None, None, None, None),
            (None, None, None, None, None, None),
            (1, "Dup", None, None, None, None),
        ],
        key=repr,
    )
    summary = [tuple(r) for r in json_lines.validate_customer_files(df).collect()]
    assert summary == [("c/clientes-000.json.gz", 8, 2, 2, 1, 1)]
    broken = sorted(r.linha for r in json_lines.broken_lines(df).collect())
    assert broken == [3, 7]


# Made-up payment lines for the test.
PAYMENT_LINES = [
    ("p/pagamentos-2025-01-000.json.gz", 1, '{"id_pedido": "a", "forma_pagamento": "PIX", "valor_pagamento": 285.5, "status": false, "data_processamento": "2025-01-01T10:00:00.123456", "avaliacao_fraude": {"fraude": false, "score": 0.83}}'),
    ("p/pagamentos-2025-01-000.json.gz", 2, '{"id_pedido": "b", "forma_pagamento": "pix", "valor_pagamento": "285.5", "status": "false", "data_processamento": "2025-01-01T10:00:00", "parcelas": 3}'),
    ("p/pagamentos-2025-01-000.json.gz", 3, '{"id_pedido": "c", "status": true, "avaliacao_fraude": {"score": null}}'),
    ("p/pagamentos-2025-01-000.json.gz", 4, '{"id_pedido": "a", "forma_pagamento": "PIX", "valor_pagamento": 285.5, "status": false, "data_processamento": "2025-01-01T10:00:00.123456", "avaliacao_fraude": {"fraude": false, "score": 0.83}}'),
    ("p/pagamentos-2025-01-000.json.gz", 5, '{"id_pedido": "d", "valor'),
    ("p/pagamentos-2025-02-000.json.gz", 1, ""),
]


def test_payment_json_rules(spark):
    import datetime as dt

    df = spark.createDataFrame(PAYMENT_LINES, LINES_SCHEMA)
    rows = {r.id_pedido: r for r in json_lines.scan_payments(df).collect() if r.id_pedido}
    a, b, c = rows["a"], rows["b"], rows["c"]
    assert a.valor_pagamento == Decimal("285.50") and a.status is False
    assert a.data_processamento == dt.datetime(2025, 1, 1, 10, 0, 0, 123456)
    assert a.avaliacao_fraude.fraude is False and a.avaliacao_fraude.score == 0.83
    assert b.valor_pagamento is None and b.status is None and b.data_processamento is None
    assert b.avaliacao_fraude is None and b.forma_pagamento == "pix"
    assert c.avaliacao_fraude.fraude is None and c.avaliacao_fraude.score is None
    assert json_lines.scan_payments(df).count() == 5
    summary = {r.arquivo: tuple(r)[1:] for r in json_lines.validate_payment_files(df).collect()}
    assert summary["p/pagamentos-2025-01-000.json.gz"] == (5, 0, 1, 1, 2, 1)
    assert summary["p/pagamentos-2025-02-000.json.gz"] == (1, 1, 0, 0, 0, 0)


# Made-up staff lines for the test: quoted commas, escaped quotes, dirty codes.
STAFF_LINES = [
    ("f/funcionarios-000.csv", 1, "id,nome,cargo,salario,cod_bonus"),
    ("f/funcionarios-000.csv", 2, '1,"Silva, Ana",Diretor,40000.0,0101'),
    ("f/funcionarios-000.csv", 3, '2,"Bia ""B""",Analista,n/d, 101'),
    ("f/funcionarios-000.csv", 4, '3,"Caio",Analista,,101-A'),
    ("f/funcionarios-000.csv", 5, ""),
    ("f/funcionarios-000.csv", 6, '4,"Duda",Analista'),
    ("f/funcionarios-000.csv", 7, 'x,"Eva",Diretor,100.5,101'),
]


def test_staff_csv_matches_python_csv(spark):
    df = spark.createDataFrame(STAFF_LINES, LINES_SCHEMA)
    got = [tuple(r) for r in staff_csv.scan_staff(df).collect()]

    def num(s, kind):
        try:
            return kind(s) if s not in (None, "") else None
        except ValueError:
            return None

    want = []
    for _, linha, texto in STAFF_LINES:
        if linha == 1 or texto == "":
            continue
        f = next(csv.reader(io.StringIO(texto))) + [None] * 5
        want.append((num(f[0], int), f[1] or None, f[2] or None, num(f[3], float), f[4] or None))
    assert sorted(got, key=repr) == sorted(want, key=repr)


def write_gzip(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wt", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_read_lines_numbers_lines_per_file(spark, scratch):
    write_gzip(f"{scratch}/pedidos/pedidos-2025-01-000.csv.gz", HEADER + "\r\na;b\r\n\r\nc;d\r\n")
    write_gzip(f"{scratch}/pedidos/pedidos-2025-02-000.csv.gz", HEADER + "\nx\n")
    with open(f"{scratch}/pedidos/plain.csv", "w") as fh:
        fh.write("".join(f"line {i}\n" for i in range(1, 2001)))
    got = lines.read_lines(spark, f"{scratch}/pedidos").collect()
    by_file = {}
    for r in got:
        by_file.setdefault(os.path.basename(r.arquivo), []).append((r.linha, r.texto))
    assert sorted(by_file["pedidos-2025-01-000.csv.gz"]) == [(1, HEADER + "\r"), (2, "a;b\r"), (3, "\r"), (4, "c;d\r")]
    assert sorted(by_file["pedidos-2025-02-000.csv.gz"]) == [(1, HEADER), (2, "x")]
    assert sorted(by_file["plain.csv"]) == [(i, f"line {i}") for i in range(1, 2001)]


def test_read_lines_splits_large_plain_files(spark, scratch):
    path = f"{scratch}/big.txt"
    with open(path, "w") as fh:
        fh.write("".join(f"{i:08d}\n" for i in range(1, 200001)))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200000")
    try:
        df = lines.read_lines(spark, path)
        bad = df.where("cast(texto as bigint) != linha").count()
        assert df.count() == 200000 and bad == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_missing_and_corrupt_inputs_raise_distinct_errors(spark, scratch):
    with pytest.raises(MissingInputError):
        lines.read_lines(spark, f"{scratch}/nowhere")
    with pytest.raises(MissingInputError):
        read_orders_csv(spark, f"{scratch}/nowhere.csv")
    bad = f"{scratch}/bad/pedidos-2025-01-000.csv.gz"
    os.makedirs(os.path.dirname(bad))
    with open(bad, "wb") as fh:
        fh.write(b"this is not gzip data at all" * 10)
    with pytest.raises(CorruptInputError):
        lines.guard_readable(lines.read_lines(spark, bad))


def test_spark_file_readers_on_real_files(spark, scratch):
    write_gzip(
        f"{scratch}/clientes/clientes-000.json.gz",
        '{"id": 1, "nome": "A", "data_nasc": "1990-01-02", "carteira_investimentos": {"LCI": 2}}\n{"id": 2, "nome": "B"}\n',
    )
    cust = read_customers_json(spark, f"{scratch}/clientes")
    assert cust.columns == ["id", "nome", "data_nasc", "cpf", "email", "interesses"]
    assert sorted(r.id for r in cust.collect()) == [1, 2]
    write_gzip(f"{scratch}/pedidos/pedidos-2025-01-000.csv.gz", HEADER + "\nu1;TV;300.0;2;2025-01-05T10:00:00;SP;7\n")
    write_gzip(f"{scratch}/pedidos/pedidos-2025-02-000.csv.gz", HEADER + "\n")
    o = read_orders_csv(spark, f"{scratch}/pedidos").collect()
    assert [(r.id_pedido, r.valor_unitario, r.quantidade) for r in o] == [("u1", Decimal("300.00"), 2)]


def test_staff_reader_and_inference_on_real_files(spark, scratch):
    from balcao.sources.files import read_csv_inferred, read_json_inferred, read_staff_csv
    from balcao.sources.inference import infer_csv, infer_json

    os.makedirs(f"{scratch}/staff")
    text = "\n".join(t for _, _, t in STAFF_LINES[:2]) + "\n" + '5,"Gil",Diretor,10.0,101\n'
    with open(f"{scratch}/staff/funcionarios-000.csv", "w") as fh:
        fh.write(text)
    declared = read_staff_csv(spark, f"{scratch}/staff").collect()
    assert [(r.id, r.nome, r.cod_bonus) for r in declared] == [(1, "Silva, Ana", "0101"), (5, "Gil", "101")]
    inferred = read_csv_inferred(spark, f"{scratch}/staff")
    assert dict(inferred.dtypes)["cod_bonus"] == "int"
    # The same inference over a table of lines: codes lose their zeros.
    lines_df = spark.createDataFrame(
        [("f/funcionarios-000.csv", i + 1, t) for i, t in enumerate(text.splitlines())], LINES_SCHEMA
    )
    staff = infer_csv(spark, lines_df, sep=",", header=True)
    assert staff.columns == ["id", "nome", "cargo", "salario", "cod_bonus"]
    assert sorted(r.cod_bonus for r in staff.collect()) == [101, 101]
    with open(f"{scratch}/c.json", "w") as fh:
        fh.write('{"id": 1, "carteira_investimentos": {"LCI": 2.5}}\n{"id": 2}\n')
    assert "carteira_investimentos" in read_json_inferred(spark, f"{scratch}/c.json").columns
    j = infer_json(spark, spark.createDataFrame([("a", 1, '{"id": 1}'), ("a", 2, "  ")], LINES_SCHEMA))
    assert [r.id for r in j.collect()] == [1]


def test_strict_scan_with_staging_parses_once(spark, order_lines, scratch):
    with pytest.raises(MalformedDataError, match=r"pedidos-2025-01-000\.csv\.gz:\d+"):
        orders_csv.scan_orders_strict(order_lines, staging=f"{scratch}/bad")
    clean = order_lines.where("linha in (1, 2, 10)")
    staged = orders_csv.scan_orders_strict(clean, staging=f"{scratch}/ok")
    assert sorted(r.id_pedido for r in staged.collect()) == ["u1", "u1", "u9"]
    assert "Generate" not in staged._jdf.queryExecution().optimizedPlan().toString()


def test_json_text_fields_take_only_json_strings(spark):
    # Made-up customer lines for the test: numbers, arrays and objects where text is declared.
    rows = [
        ("c/x.json", 1, '{"id": 1, "nome": 5, "email": ["a@x"], "cpf": {"n": 1}, "interesses": ["a", 1]}'),
        ("c/x.json", 2, '{"id": 2, "nome": "Ana", "email": null, "interesses": []}'),
        ("c/x.json", 3, '{"id": 3, "nome": "Bia", "interesses": ["a", null, "b"], "data_nasc": 19900101}'),
    ]
    got = {r.id: r for r in json_lines.scan_customers(spark.createDataFrame(rows, LINES_SCHEMA)).collect()}
    assert (got[1].nome, got[1].email, got[1].cpf, got[1].interesses) == (None, None, None, None)
    assert (got[2].nome, got[2].email, got[2].interesses) == ("Ana", None, [])
    assert (got[3].interesses, got[3].data_nasc) == (["a", None, "b"], None)
    pays = [("p/x.json", 1, '{"id_pedido": 7, "forma_pagamento": "PIX", "data_processamento": "2025-01-01T10:00:00.000001"}')]
    p = json_lines.scan_payments(spark.createDataFrame(pays, LINES_SCHEMA)).collect()[0]
    assert (p.id_pedido, p.forma_pagamento, p.data_processamento.microsecond) == (None, "PIX", 1)


def test_inferred_csv_binds_each_file_by_its_own_header(spark):
    from balcao.sources.inference import infer_csv

    rows = [("a", 1, "\ufeffID;NOME;VALOR\r"), ("a", 2, "1"), ("a", 3, "2;x;3.5\r"), ("b", 1, "VALOR;ID;UF"), ("b", 2, "4.5;3;SP"), ("b", 3, "5.5;4;SP;extra")]
    df = infer_csv(spark, spark.createDataFrame(rows, "arquivo string, linha long, texto string"), sep=";")
    assert df.dtypes == [("ID", "int"), ("NOME", "string"), ("VALOR", "double"), ("UF", "string")]
    assert sorted(tuple(r) for r in df.collect()) == [(1, None, None, None), (2, "x", 3.5, None), (3, None, 4.5, "SP"), (4, None, 5.5, "SP")]


def test_only_one_complete_object_is_a_json_line(spark):
    from balcao.sources import json_lines

    broken = ['{"id": 1} lixo', '{"id": 2}{"id": 3}', "{'id': 4}", '{"id": 5},0]', '{"id": 7},0] x', '{"id": 8, "nome": "a\tb"}', '{"id": 5}]', '{"id": 6}}', '{"id": 7},{"id": 8}', '{"id": NaN}', '{"id": 9', "[1]", "7"]
    whole = ['{"id": 1}', ' {"id": 2, "nome": "D\'Ávila \\" \'x\'"} ', '{"id": 3, "id": 3}', "{}"]
    lines = spark.createDataFrame([("a", i, t) for i, t in enumerate(broken + whole)], "arquivo string, linha long, texto string")
    assert sorted(r.linha for r in json_lines.broken_lines(lines).collect()) == list(range(len(broken)))
    assert sorted(r.linha for r in json_lines.customer_rows(lines).collect()) == list(range(len(broken), len(broken) + len(whole)))


def test_one_corrupt_part_among_good_ones_is_reported(spark, scratch):
    import pytest

    from balcao.sources import lines
    from balcao.sources.errors import CorruptInputError

    spark.range(2000).repartition(4).write.parquet(f"{scratch}/t")
    with open(f"{scratch}/t/part-99999-bad.parquet", "wb") as file:
        file.write(b"PAR1 not a table PAR1")
    with pytest.raises(CorruptInputError):
        lines.guard_readable(spark.read.schema("id long").parquet(f"{scratch}/t"))
    read = spark.read.schema("arquivo string, linha long, texto string").parquet(f"{scratch}/t")
    with pytest.raises(CorruptInputError):
        orders_csv.order_file_summary(read)


def test_orders_bound_by_header_name(spark):
    from balcao.sources import orders_csv

    names = ["ID_PEDIDO", "PRODUTO", "VALOR_UNITARIO", "QUANTIDADE", "DATA_CRIACAO", "UF", "ID_CLIENTE"]
    orders = [["p1", "TV", "10.5", "2", "2025-01-02T03:04:05", "SP", "7"], ["p2", "", "1,5", "x", "", "RJ", ""]]

    def file(name, order):
        text = [";".join(row[i] for i in order) for row in (names, *orders)]
        return [(name, n, t) for n, t in enumerate([text[0] + "\r", *text[1:], ""], 1)]

    schema = "arquivo string, linha long, texto string"
    plain = spark.createDataFrame(file("a", range(7)), schema)
    want = sorted(map(str, orders_csv.scan_orders(plain).collect()))
    assert sorted(map(str, orders_csv.scan_orders_by_header(plain).collect())) == want
    turned = spark.createDataFrame(file("b", [0, 6, 1, 2, 3, 4, 5]), schema)
    assert sorted(map(str, orders_csv.scan_orders_by_header(turned).collect())) == want
    odd = [("c", 1, " uf ;ID_PEDIDO;UF;outra"), ("c", 2, "SP;p;RJ;1;2"), ("c", 3, "MG")]
    got = orders_csv.scan_orders_by_header(spark.createDataFrame(odd, schema)).collect()
    assert sorted((r.uf, r.id_pedido, r.produto) for r in got) == [("MG", None, None), ("SP", "p", None)]


def test_inferred_csv_of_headers_alone_keeps_their_names(spark):
    from balcao.sources.inference import infer_csv

    lines = spark.createDataFrame([("a", 1, "ID;NOME\r"), ("b", 1, "NOME;UF")], LINES_SCHEMA)
    assert infer_csv(spark, lines, sep=";").dtypes == [("ID", "string"), ("NOME", "string"), ("UF", "string")]
