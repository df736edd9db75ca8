"""Property checks: the order line parser against a straight Python reading
of the same rule, on generated dirty lines."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from balcao.sources import orders_csv
from balcao.sources.schemas import LINES_SCHEMA
from tests.test_sources import brute_force_parse

# Field values, clean and dirty, made up for the test.
PRICES = st.sampled_from(["300.0", "359.91", "359,91", "", "dois", " 10.0", "1e3", "-5.5", "+7", "12345678901.0", "0"])
QUANTITIES = st.sampled_from(["1", "10", "-1", "0", "dois", "", "99999999999999999999", "+3", "1.0"])
TIMES = st.sampled_from(
    ["2025-01-05T10:00:00", "05/01/2025 10:00", "2025-02-30T10:00:00", "", "2025-01-05 10:00:00", "2025-1-5T10:00:00"]
)
TEXTS = st.sampled_from(["TV", " tv ", "", "SP", "sp", "ÇÃO", "a b"])
IDS = st.sampled_from(["7", "", "x", "-2", "9223372036854775807", "9223372036854775808"])


@st.composite
def order_line(draw):
    fields = [draw(TEXTS), draw(TEXTS), draw(PRICES), draw(QUANTITIES), draw(TIMES), draw(TEXTS), draw(IDS)]
    n = draw(st.sampled_from([7, 7, 7, 6, 8, 1]))
    fields = (fields + ["extra"])[:n]
    line = ";".join(fields)
    return line + draw(st.sampled_from(["", "", "\r"]))


def brute_force_half_up(text):
    typed, reason, clean = brute_force_parse(text)
    # Spark rounds a longer fraction half up; the brute force reads it the same way.
    parts = clean.split(";")
    if len(parts) > 2 and typed[2] is not None:
        typed = typed[:2] + (Decimal(parts[2]).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP),) + typed[3:]
    return typed, reason


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(order_line(), min_size=1, max_size=120))
def test_order_parser_matches_brute_force(spark, lines):
    rows = [("m/pedidos-2025-01-000.csv.gz", 1, "HEADER")] + [
        ("m/pedidos-2025-01-000.csv.gz", i + 2, t) for i, t in enumerate(lines)
    ]
    df = spark.createDataFrame(rows, LINES_SCHEMA)
    cols = ["id_pedido", "produto", "valor_unitario", "quantidade", "data_criacao", "uf", "id_cliente"]
    parsed = orders_csv.parse_order_lines(df).where("dados").select("linha", *cols, "motivo").collect()
    got = {r.linha: (tuple(r[c] for c in cols), r.motivo) for r in parsed}
    want = {}
    for i, t in enumerate(lines):
        clean = t[:-1] if t.endswith("\r") else t
        if clean != "":
            want[i + 2] = brute_force_half_up(t)
    assert got == want


# Values of random JSON types for the customer fields, made up for the test.
JSON_VALUES = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(min_value=-(2**70), max_value=2**70),
    st.floats(allow_nan=False, allow_infinity=False, width=32),
    st.sampled_from(["Ana", "João", "", "1990-03-15", "15/03/1990", "1990-02-30", "ção \\u00e7"]),
    st.lists(st.one_of(st.none(), st.sampled_from(["a", "b"]), st.integers(0, 9)), max_size=3),
)
FIELDS = ["id", "nome", "data_nasc", "cpf", "email", "interesses"]


@st.composite
def customer_line(draw):
    import json

    obj = {}
    for field in FIELDS + ["carteira_investimentos"]:
        if draw(st.booleans()):
            obj[field] = draw(JSON_VALUES)
    text = json.dumps(obj, ensure_ascii=draw(st.booleans()))
    kind = draw(st.sampled_from(["ok", "ok", "ok", "cut", "blank", "array", "continued", "control"]))
    if kind == "continued":  # a complete object followed by something else
        return text + draw(st.sampled_from([",0]", ",0] x", "]", ",", " x", "}", '"', text, f",{text}]", ',"a"]']))
    if kind == "control":  # a raw control character somewhere in the line
        at = draw(st.integers(0, len(text)))
        return text[:at] + draw(st.sampled_from("\t\r\x01")) + text[at:]
    if kind == "cut":
        return text[: max(1, len(text) // 2)]
    if kind == "blank":
        return "   "
    if kind == "array":
        return "[1, 2]"
    return text


def is_object(text):
    import json

    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


def python_reading(text):
    """The customer line rule read with Python's json module."""
    import datetime as dt
    import json
    import re

    if text.strip() == "":
        return "blank"
    try:
        obj = json.loads(text)
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return (None,) * 6

    def text_of(v):
        return v if isinstance(v, str) else None

    ident = obj.get("id")
    ident = ident if isinstance(ident, int) and not isinstance(ident, bool) and -(2**63) <= ident < 2**63 else None
    born = text_of(obj.get("data_nasc"))
    if born is not None:
        try:
            born = dt.date.fromisoformat(born) if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", born) else None
        except ValueError:
            born = None
    tags = obj.get("interesses")
    tags = tags if isinstance(tags, list) and all(t is None or isinstance(t, str) for t in tags) else None
    return (ident, text_of(obj.get("nome")), born, text_of(obj.get("cpf")), text_of(obj.get("email")), tags)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(customer_line(), min_size=1, max_size=80))
def test_customer_json_parser_matches_python(spark, lines):
    from balcao.sources import json_lines

    rows = [("c/clientes-000.json.gz", i + 1, t) for i, t in enumerate(lines)]
    parsed = json_lines.parse_customer_lines(spark.createDataFrame(rows, LINES_SCHEMA)).collect()
    got = {r.linha: ("blank" if r.vazia else tuple(r[f] for f in FIELDS)) for r in parsed}
    want = {i + 1: python_reading(t) for i, t in enumerate(lines)}
    assert got == want
    assert {r.linha for r in parsed if r.quebrada} == {i + 1 for i, t in enumerate(lines) if t.strip() and not is_object(t)}


# Payment field values of random JSON types, made up for the test.
PAYMENT_VALUES = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(min_value=-(10**11), max_value=10**11),
    st.sampled_from([2250.0, 359.91, 0.5, 12345678901.5, -3.25]),
    st.sampled_from(["PIX", "pix", "2250.0", "false", "2025-01-01T10:00:00.123456", "2025-01-01T10:00:00", "2025-02-30T10:00:00.000001"]),
    st.fixed_dictionaries({}, optional={"fraude": st.one_of(st.none(), st.booleans(), st.just("false")), "score": st.one_of(st.none(), st.floats(0, 1, width=32), st.just("0.5"))}),
)
PAYMENT_FIELDS = ["id_pedido", "forma_pagamento", "valor_pagamento", "status", "data_processamento", "avaliacao_fraude"]


@st.composite
def payment_line(draw):
    import json

    obj = {f: draw(PAYMENT_VALUES) for f in PAYMENT_FIELDS + ["parcelas"] if draw(st.booleans())}
    text = json.dumps(obj)
    return text if draw(st.integers(0, 5)) else text[: max(1, len(text) // 2)]


def python_payment_reading(text):
    import datetime as dt
    import json
    import re

    try:
        obj = json.loads(text)
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return (None,) * 6

    def text_of(v):
        return v if isinstance(v, str) else None

    amount = obj.get("valor_pagamento")
    if isinstance(amount, (int, float)) and not isinstance(amount, bool):
        q = Decimal(repr(float(amount))).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        amount = q if abs(q) < Decimal(10) ** 10 else None
    else:
        amount = None
    status = obj.get("status") if isinstance(obj.get("status"), bool) else None
    when = text_of(obj.get("data_processamento"))
    if when is not None:
        try:
            ok = re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}", when)
            when = dt.datetime.fromisoformat(when) if ok else None
        except ValueError:
            when = None
    fraud = obj.get("avaliacao_fraude")
    if isinstance(fraud, dict):
        flag = fraud.get("fraude") if isinstance(fraud.get("fraude"), bool) else None
        score = fraud.get("score")
        score = float(score) if isinstance(score, (int, float)) and not isinstance(score, bool) else None
        fraud = (flag, score)
    else:
        fraud = None
    return (text_of(obj.get("id_pedido")), text_of(obj.get("forma_pagamento")), amount, status, when, fraud)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(payment_line(), min_size=1, max_size=80))
def test_payment_json_parser_matches_python(spark, lines):
    from balcao.sources import json_lines

    rows = [("p/pagamentos-2025-01-000.json.gz", i + 1, t) for i, t in enumerate(lines)]
    parsed = json_lines.parse_payment_lines(spark.createDataFrame(rows, LINES_SCHEMA)).collect()

    def norm(r):
        f = r["avaliacao_fraude"]
        return tuple(r[c] for c in PAYMENT_FIELDS[:-1]) + (None if f is None else (f.fraude, f.score),)

    got = {r.linha: norm(r) for r in parsed}
    want = {i + 1: python_payment_reading(t) for i, t in enumerate(lines)}
    assert got == want
