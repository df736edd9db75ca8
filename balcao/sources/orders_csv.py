"""The monthly order CSV files: header, ``;`` separator, seven fields bound by
position.

Every line after line 1 of a file that is not empty (once a trailing CR is
dropped) is a data line. A data line is *malformed* when it does not split into
exactly seven fields (reason ``campos``) or a non-empty field does not parse
as its declared type (reason ``tipo``). Readers differ only in what they do
with malformed lines: keep them with null fields, keep them and show their
text, fail, or set them aside in quarantine.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balcao.functions import (
    drop_trailing_cr,
    once,
    strict_bigint,
    strict_decimal,
    strict_timestamp_ntz,
)
from balcao.plans.workspace import stored
from balcao.sources.errors import MalformedDataError
from balcao.sources.lines import file_batch, file_month, read_errors
from balcao.sources.schemas import ORDER_COLUMNS

log = logging.getLogger(__name__)

# Reasons recorded for a malformed order line.
REASON_FIELDS = "campos"
REASON_TYPE = "tipo"

# Column names of the order layout, in file order.
DECLARED_HEADER = ["id_pedido", "produto", "valor_unitario", "quantidade", "data_criacao", "uf", "id_cliente"]


def _field(parts: Column, i: int) -> Column:
    return F.try_element_at(parts, F.lit(i))


def separator_pattern(sep: str) -> str:
    """The split pattern for a literal separator.

    A single character that is not a regex metacharacter is passed as is, so
    the JVM splits without compiling a pattern per line.
    """
    if len(sep) == 1 and sep not in ".$|()[]{}^?*+\\":
        return sep
    return "\\Q" + sep + "\\E"


def parse_order_lines(lines: DataFrame, sep: str = ";", header: bool = True, carry: tuple[str, ...] = ()) -> DataFrame:
    """Parse every line of an order line table; columns named in ``carry`` are kept.

    Returns the input columns plus ``dados`` (true for a data line), the seven
    typed order columns, ``texto_limpo`` (the line without a trailing CR) and
    ``motivo`` (null for a well-formed data line, else ``campos`` or ``tipo``).
    Nothing is filtered, so per-file summaries can still see header lines.

    Each line is cleaned and split once; the fields are then typed from the
    split parts.
    """
    t = drop_trailing_cr("texto")
    split = lines.select(
        "arquivo",
        "linha",
        "texto",
        *carry,
        once(t.alias("texto_limpo"), F.split(t, separator_pattern(sep), -1).alias("_partes")),
    )
    parts = F.col("_partes")
    fields = split.select(
        "arquivo",
        "linha",
        "texto",
        *carry,
        "texto_limpo",
        F.size(parts).alias("_n"),
        *[_field(parts, i).alias(f"_f{i}") for i in range(1, 8)],
    )
    f = [F.col(f"_f{i}") for i in range(1, 8)]
    typed = {
        "id_pedido": F.nullif(f[0], F.lit("")),
        "produto": F.nullif(f[1], F.lit("")),
        "valor_unitario": strict_decimal(f[2], 12, 2),
        "quantidade": strict_bigint(f[3]),
        "data_criacao": strict_timestamp_ntz(f[4]),
        "uf": F.nullif(f[5], F.lit("")),
        "id_cliente": strict_bigint(f[6]),
    }

    def bad(raw: Column, parsed: Column) -> Column:
        return F.coalesce((raw != F.lit("")) & parsed.isNull(), F.lit(False))

    bad_type = (
        bad(f[2], typed["valor_unitario"])
        | bad(f[3], typed["quantidade"])
        | bad(f[4], typed["data_criacao"])
        | bad(f[6], typed["id_cliente"])
    )
    is_data = F.col("texto_limpo") != F.lit("")
    if header:
        is_data = is_data & (F.col("linha") > 1)
    motivo = (
        F.when(~is_data, F.lit(None).cast("string"))
        .when(F.col("_n") != 7, F.lit(REASON_FIELDS))
        .when(bad_type, F.lit(REASON_TYPE))
    )
    return fields.select(
        "arquivo",
        "linha",
        "texto",
        *carry,
        "texto_limpo",
        once(is_data.alias("dados"), *[c.alias(n) for n, c in typed.items()], motivo.alias("motivo")),
    )


def scan_orders(lines: DataFrame, sep: str = ";", header: bool = True) -> DataFrame:
    """Lenient read of every order file: one row per data line, fields bound by
    position, an unparseable field null, missing trailing fields null, extra
    fields ignored. Repeated lines stay repeated."""
    return parse_order_lines(lines, sep, header).where("dados").select(*ORDER_COLUMNS)


def order_fields(lines: DataFrame, sep: str = ";") -> DataFrame:
    """Each line's fields in the declared order, by the header of its own file.

    Names are compared without case and outer spaces; of a repeated name the
    first counts, a column that the header lacks is empty, and other fields are
    left out. Adds ``limpo`` (the line without its trailing CR), ``campos`` and
    ``desigual``: whether the line has more or fewer fields than its header.

    The headers, one row per file, are written first, so that Spark knows how few
    they are and does not shuffle the lines to find them.
    """
    pattern = separator_pattern(sep)
    headers = lines.where(F.col("linha") == 1).groupBy("arquivo").agg(F.min("texto").alias("texto"))
    header = F.lower(F.regexp_replace(drop_trailing_cr("texto"), "^\uFEFF", ""))
    names = F.transform(F.split(header, pattern, -1), lambda name: F.trim(name))
    headers = stored(headers.select("arquivo", names.alias("_nomes")), "cabecalhos")
    text = drop_trailing_cr("texto")
    fields = F.split(text, pattern, -1)
    ordered = [
        F.coalesce(F.get("_partes", F.array_position("_nomes", F.lit(name)).cast("int") - 1), F.lit(""))
        for name in ORDER_COLUMNS
    ]
    split = lines.join(headers, "arquivo", "left").select(
        "arquivo", "linha", "texto", "_nomes", once(text.alias("limpo"), fields.alias("_partes"))
    )
    uneven = ~F.size("_partes").eqNullSafe(F.size("_nomes"))
    return split.select("arquivo", "linha", "texto", "limpo", F.array(*ordered).alias("campos"), uneven.alias("desigual"))


def bind_by_header(lines: DataFrame, sep: str = ";") -> DataFrame:
    """Order lines with their fields put into the declared order; see :func:`order_fields`.

    A line with more or fewer fields than its header gets a field too many, which
    lenient reads ignore and the others report. ``original`` holds the line as stored.
    """
    bound = F.concat(F.array_join("campos", sep), F.when(F.col("desigual"), F.lit(sep)).otherwise(F.lit("")))
    kept = F.when((F.col("linha") == 1) | (F.col("limpo") == ""), F.col("limpo")).otherwise(bound)
    # Readers drop one trailing CR; a second one is part of the last field and must stay.
    text = F.when(kept.endswith("\r"), F.concat(kept, F.lit("\r"))).otherwise(kept)
    return order_fields(lines, sep).select("arquivo", "linha", text.alias("texto"), F.col("texto").alias("original"))


def scan_orders_by_header(lines: DataFrame, sep: str = ";") -> DataFrame:
    """:func:`scan_orders` with fields bound by the header names of their own file."""
    return scan_orders(bind_by_header(lines, sep), sep)


def arrival() -> Column:
    """When an order line arrived: file month, batch number, then line number."""
    return F.struct(file_month("arquivo").alias("mes"), file_batch("arquivo").alias("lote"), F.col("linha"), F.col("arquivo"))


def scan_orders_month(lines: DataFrame, month: str, sep: str = ";", header: bool = True) -> DataFrame:
    """:func:`scan_orders` restricted to the files of one month (``YYYY-MM``).

    The month filter is applied to the file path before the lines are parsed.
    """
    chosen = lines.where(file_month("arquivo") == F.lit(month))
    return scan_orders(chosen, sep, header)


def scan_orders_permissive(lines: DataFrame, sep: str = ";", header: bool = True) -> DataFrame:
    """:func:`scan_orders` plus ``linha_invalida``: the text of a malformed line
    (trailing CR dropped), null for a well-formed one."""
    parsed = parse_order_lines(lines, sep, header).where("dados")
    return parsed.select(
        *ORDER_COLUMNS,
        F.when(F.col("motivo").isNotNull(), F.col("texto_limpo")).alias("linha_invalida"),
    )


def malformed_order_lines(lines: DataFrame, sep: str = ";", header: bool = True) -> DataFrame:
    """Every malformed data line: ``arquivo, linha, texto`` as stored, ``motivo``."""
    parsed = parse_order_lines(lines, sep, header)
    return parsed.where(F.col("motivo").isNotNull()).select("arquivo", "linha", "texto", "motivo")


def valid_order_lines(lines: DataFrame, sep: str = ";", header: bool = True) -> DataFrame:
    """Well-formed data lines with their position: ``arquivo, linha`` and the
    seven order columns."""
    parsed = parse_order_lines(lines, sep, header)
    return parsed.where(F.col("dados") & F.col("motivo").isNull()).select(
        "arquivo", "linha", *ORDER_COLUMNS
    )


def guard_well_formed(parsed: DataFrame) -> DataFrame:
    """Data lines of ``parsed`` with a guard that fails the running job at the
    first malformed line.

    The guard is a filter, so it is evaluated for every line whatever columns
    later steps use; a plan that reads the result fails before producing
    anything that depends on it.
    """
    message = F.concat(
        F.lit("malformed order line ("),
        F.col("motivo"),
        F.lit(") at "),
        F.col("arquivo"),
        F.lit(":"),
        F.col("linha").cast("string"),
    )
    guard = F.when(F.col("motivo").isNotNull(), F.raise_error(message)).otherwise(F.lit(True))
    return parsed.where("dados").where(guard)


def scan_orders_strict(
    lines: DataFrame, sep: str = ";", header: bool = True, staging: str | None = None
) -> DataFrame:
    """Strict read: validate every line of every file, raise
    :class:`MalformedDataError` naming a malformed line, else return the rows
    of :func:`scan_orders`.

    With ``staging`` (a folder on shared storage) the lines are parsed once:
    the guarded rows are written there as Parquet, the write fails at the first
    malformed line, and the result is read back from the columnar copy, so
    later steps never parse the text again. Without it, one eager pass checks
    the lines (stopping at the first bad one) and the returned DataFrame parses
    them again when used.
    """
    parsed = parse_order_lines(lines, sep, header)
    if staging is not None:
        try:
            guard_well_formed(parsed).select(*ORDER_COLUMNS).write.mode("overwrite").parquet(staging)
        except Exception as err:
            if "malformed order line" in str(err):
                raise MalformedDataError(malformed_message(err)) from err
            raise
        return lines.sparkSession.read.parquet(staging)
    first_bad = (
        parsed.where(F.col("motivo").isNotNull())
        .select("arquivo", "linha", "motivo")
        .limit(1)
        .collect()
    )
    if first_bad:
        row = first_bad[0]
        raise MalformedDataError(
            f"malformed order line ({row['motivo']}) at {row['arquivo']}:{row['linha']}"
        )
    return parsed.where("dados").select(*ORDER_COLUMNS)


def malformed_message(err: Exception) -> str:
    """The line of a Spark error that names the malformed order line."""
    for line in str(err).splitlines():
        if "malformed order line" in line:
            return line.strip()
    return str(err).splitlines()[0]


def order_file_summary(lines: DataFrame, header: bool = True, warn: bool = True) -> DataFrame:
    """One row per file: ``arquivo``, ``linhas_dados`` (data lines, repeats
    counted) and ``vazio`` (no data lines). With ``warn``, a warning names each
    empty file, which is not an error; an unreadable file is one."""
    t = drop_trailing_cr("texto")
    is_data = t != F.lit("")
    if header:
        is_data = is_data & (F.col("linha") > 1)
    summary = lines.groupBy("arquivo").agg(
        F.count(F.when(is_data, F.lit(1))).alias("linhas_dados")
    )
    summary = summary.withColumn("vazio", F.col("linhas_dados") == 0)
    if warn:
        # The files are read here and never again; only the names of empty ones come back.
        with read_errors():
            summary = stored(summary, "resumo-arquivos")
        for row in summary.where("vazio").select("arquivo").collect():
            log.warning("order file has no data lines: %s", row["arquivo"])
    return summary


def check_order_headers(lines: DataFrame, sep: str = ";") -> DataFrame:
    """One row per file with its line 1 (``cabecalho``) and ``conforme``: true
    when the names, after removing a byte-order mark and a trailing CR and
    trimming spaces, equal the declared column order ignoring case."""
    first = lines.where(F.col("linha") == 1)
    cleaned = F.regexp_replace(drop_trailing_cr("texto"), "^\\x{FEFF}", "")
    names = F.transform(F.split(cleaned, separator_pattern(sep), -1), lambda x: F.lower(F.trim(x)))
    expected = F.array(*[F.lit(n) for n in DECLARED_HEADER])
    return first.select(
        "arquivo",
        F.col("texto").alias("cabecalho"),
        (names == expected).alias("conforme"),
    )


def late_order_lines(lines: DataFrame, sep: str = ";", header: bool = True) -> DataFrame:
    """Per file (header-only files included): ``validas`` well-formed data
    lines and ``atrasadas`` those created before the month the file covers."""
    parsed = parse_order_lines(lines, sep, header)
    month_start = F.concat(file_month("arquivo"), F.lit("-01 00:00:00")).try_cast("timestamp_ntz")
    valid = F.col("dados") & F.col("motivo").isNull()
    late = valid & F.col("data_criacao").isNotNull() & (F.col("data_criacao") < month_start)
    return parsed.groupBy("arquivo").agg(
        F.count(F.when(valid, F.lit(1))).alias("validas"),
        F.count(F.when(late, F.lit(1))).alias("atrasadas"),
    )
