"""JSON Lines parsing shared by the customer and payment sources.

A line that is empty or only white space is skipped. A line that is not one
complete JSON object is *broken*. Other lines bind keys by exact,
case-sensitive name to the declared fields; a missing key, a JSON null or a
value of the wrong JSON type gives null for that field only, and undeclared
keys are dropped (a number in a text field is null, not its digits).
Parsing uses Spark's ``from_json`` with a schema, never inference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from balcao.functions import once, strict_date, strict_timestamp_ntz
from balcao.sources.lines import is_blank
from balcao.sources.schemas import CUSTOMER_COLUMNS, FRAUD_SCHEMA, PAYMENT_COLUMNS

# What from_json reads. Text fields are read as VARIANT so that their JSON
# type is kept: only a JSON string (or an array of strings) is accepted, where
# a plain string field would also take a number as its text. Dates and
# timestamps are then parsed by the strict parsers (the JSON reader would
# accept other layouts), and the amount is read as a JSON number only (the
# JSON reader would also take a quoted amount as a decimal).
_CUSTOMER_WIRE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("nome", T.VariantType()),
        T.StructField("data_nasc", T.VariantType()),
        T.StructField("cpf", T.VariantType()),
        T.StructField("email", T.VariantType()),
        T.StructField("interesses", T.VariantType()),
    ]
)

_PAYMENT_WIRE = T.StructType(
    [
        T.StructField("id_pedido", T.VariantType()),
        T.StructField("forma_pagamento", T.VariantType()),
        T.StructField("valor_pagamento", T.DoubleType()),
        T.StructField("status", T.BooleanType()),
        T.StructField("data_processamento", T.VariantType()),
        T.StructField("avaliacao_fraude", FRAUD_SCHEMA),
    ]
)


def json_string(value: Column) -> Column:
    """The text of a VARIANT holding a JSON string; null for any other type."""
    return F.when(F.schema_of_variant(value) == F.lit("STRING"), F.variant_get(value, "$", "string"))


def json_string_array(value: Column) -> Column:
    """A VARIANT holding a JSON array of strings (or an empty array) as
    ARRAY<STRING>; null for any other value."""
    kind = F.schema_of_variant(value)
    return F.when(kind.isin("ARRAY<STRING>", "ARRAY<VOID>"), F.variant_get(value, "$", "array<string>"))


def is_broken(text: str = "texto") -> Column:
    """True for a non-blank line that is not one complete JSON object.

    In an array, followed by a mark made from the line itself, a complete object
    leaves the mark as the second element; a cut, doubled or continued one does
    not. The JSON functions accept single quotes, and text in quotes with a raw
    control character gives no row, so both are looked for where they occur.
    """
    t = F.col(text)
    mark = F.hex(F.xxhash64(t))
    marked = F.get_json_object(F.concat(F.lit("["), t, F.lit(',"'), mark, F.lit('"]')), "$[1]")
    alone = marked.eqNullSafe(mark) & t.rlike(r"^\s*\{")
    outside = F.regexp_replace(t, r'"(?:[^"\\\x00-\x1F]++|\\.)*+"', "")
    return ~alone | (t.rlike(r"['\x00-\x1F]") & outside.rlike("""['"]"""))


def _parse(lines: DataFrame, wire: T.StructType, fields: dict[str, Column]) -> DataFrame:
    # The same rule as in broken_lines decides what is broken, so that no line
    # lands both in a table and in quarantine.
    j = F.from_json(F.col("texto"), wire, {"mode": "PERMISSIVE", "allowNonNumericNumbers": "false"})
    blank = is_blank("texto")
    # One-row generators: each line is parsed once, and filters on the results
    # cannot be pushed below the parse and repeat it.
    parsed = lines.select(
        "arquivo", "linha", "texto", once(blank.alias("vazia"), F.when(~blank, j).alias("_j"))
    )
    broken = ~F.col("vazia") & F.coalesce(is_broken("texto"), F.lit(False))
    checked = parsed.select(
        "arquivo",
        "linha",
        "texto",
        "vazia",
        once(broken.alias("quebrada"), F.col("_j").alias("_j0")),
    )
    staged = checked.select(
        "arquivo",
        "linha",
        "texto",
        "vazia",
        "quebrada",
        F.when(~F.col("vazia") & ~F.col("quebrada"), F.col("_j0")).alias("_j"),
    )
    return staged.select(
        "arquivo", "linha", "texto", "vazia", "quebrada", *[c.alias(n) for n, c in fields.items()]
    )


def parse_customer_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``vazia`` (blank), ``quebrada`` (broken) and the six
    declared customer fields (null on blank and broken lines)."""
    j = F.col("_j")
    return _parse(
        lines,
        _CUSTOMER_WIRE,
        {
            "id": j["id"],
            "nome": json_string(j["nome"]),
            "data_nasc": strict_date(json_string(j["data_nasc"])),
            "cpf": json_string(j["cpf"]),
            "email": json_string(j["email"]),
            "interesses": json_string_array(j["interesses"]),
        },
    )


def parse_payment_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``vazia``, ``quebrada`` and the six declared payment
    fields: the amount only from a JSON number, ``status`` only from a JSON
    boolean, the processing time only as ``yyyy-MM-ddTHH:mm:ss.ffffff`` with
    all six fractional digits, and the fraud assessment as a struct (a missing
    key gives a null struct, a missing member a null member)."""
    j = F.col("_j")
    return _parse(
        lines,
        _PAYMENT_WIRE,
        {
            "id_pedido": json_string(j["id_pedido"]),
            "forma_pagamento": json_string(j["forma_pagamento"]),
            "valor_pagamento": j["valor_pagamento"].try_cast("decimal(12,2)"),
            "status": j["status"],
            "data_processamento": strict_timestamp_ntz(json_string(j["data_processamento"]), micros=True),
            "avaliacao_fraude": j["avaliacao_fraude"],
        },
    )


def scan_customers(lines: DataFrame) -> DataFrame:
    """Lenient customer read: one row per non-blank line, a broken line as a
    row of nulls, undeclared keys such as the investment portfolio dropped."""
    return parse_customer_lines(lines).where(~F.col("vazia")).select(*CUSTOMER_COLUMNS)


def scan_payments(lines: DataFrame) -> DataFrame:
    """Lenient payment read with the nested declared schema; same line rules as
    :func:`scan_customers`."""
    return parse_payment_lines(lines).where(~F.col("vazia")).select(*PAYMENT_COLUMNS)


def customer_rows(lines: DataFrame) -> DataFrame:
    """Object lines only, with their position: ``arquivo, linha`` and the six
    customer fields."""
    parsed = parse_customer_lines(lines)
    return parsed.where(~F.col("vazia") & ~F.col("quebrada")).select(
        "arquivo", "linha", *CUSTOMER_COLUMNS
    )


def payment_rows(lines: DataFrame) -> DataFrame:
    """Object lines only, with their position: ``arquivo, linha`` and the six
    payment fields."""
    parsed = parse_payment_lines(lines)
    return parsed.where(~F.col("vazia") & ~F.col("quebrada")).select(
        "arquivo", "linha", *PAYMENT_COLUMNS
    )


def broken_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not one complete JSON object: ``arquivo, linha, texto``."""
    return lines.where(~is_blank("texto") & is_broken("texto")).select("arquivo", "linha", "texto")


def validate_customer_files(lines: DataFrame) -> DataFrame:
    """Per customer file: ``linhas`` all lines, ``vazias`` blank lines,
    ``invalidas`` broken lines, ``sem_id`` object lines without an id and
    ``ids_repetidos`` distinct ids found on more than one object line.

    Two aggregations: first per (file, id), pre-aggregated on the map side so
    a hot id costs one row per task, then per file.
    """
    parsed = parse_customer_lines(lines)
    obj = ~F.col("vazia") & ~F.col("quebrada")
    per_id = parsed.groupBy("arquivo", "id").agg(
        F.count(F.lit(1)).alias("linhas"),
        F.count(F.when(F.col("vazia"), 1)).alias("vazias"),
        F.count(F.when(F.col("quebrada"), 1)).alias("invalidas"),
        F.count(F.when(obj, 1)).alias("objetos"),
    )
    return per_id.groupBy("arquivo").agg(
        F.sum("linhas").alias("linhas"),
        F.sum("vazias").alias("vazias"),
        F.sum("invalidas").alias("invalidas"),
        F.coalesce(F.sum(F.when(F.col("id").isNull(), F.col("objetos"))), F.lit(0)).alias("sem_id"),
        F.count(F.when(F.col("id").isNotNull() & (F.col("objetos") > 1), 1)).alias("ids_repetidos"),
    )


def validate_payment_files(lines: DataFrame) -> DataFrame:
    """Per payment file: ``linhas``, ``vazias``, ``invalidas``, ``sem_status``
    (object lines whose status is not a JSON boolean), ``sem_avaliacao``
    (object lines whose fraud struct or flag is null) and ``repetidas``
    (object lines minus distinct object line texts).

    Repeats are found by grouping on a SHA-256 digest of the line rather than
    the line itself, so the shuffle moves 32 bytes per distinct line instead
    of the whole text.
    """
    parsed = parse_payment_lines(lines)
    obj = ~F.col("vazia") & ~F.col("quebrada")
    digest = F.unhex(F.sha2(F.col("texto"), 256))
    per_text = parsed.groupBy("arquivo", digest.alias("_h")).agg(
        F.count(F.lit(1)).alias("linhas"),
        F.count(F.when(F.col("vazia"), 1)).alias("vazias"),
        F.count(F.when(F.col("quebrada"), 1)).alias("invalidas"),
        F.count(F.when(obj, 1)).alias("objetos"),
        F.count(F.when(obj & F.col("status").isNull(), 1)).alias("sem_status"),
        F.count(F.when(obj & F.col("avaliacao_fraude.fraude").isNull(), 1)).alias("sem_avaliacao"),
    )
    return per_text.groupBy("arquivo").agg(
        F.sum("linhas").alias("linhas"),
        F.sum("vazias").alias("vazias"),
        F.sum("invalidas").alias("invalidas"),
        F.sum("sem_status").alias("sem_status"),
        F.sum("sem_avaliacao").alias("sem_avaliacao"),
        F.sum(F.greatest(F.col("objetos") - 1, F.lit(0))).alias("repetidas"),
    )
