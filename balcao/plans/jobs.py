"""Configured batch jobs: files (or landed raw lines) in, Parquet out.

Every job takes a settings mapping::

    {
        "spark": {"app_name": ...},
        "input_format": "files",          # "files" (or left out): the raw text files
                                          # "lines": Parquet tables of raw lines
        "paths": {"clientes": ..., "pedidos": ..., "pagamentos": ...,
                  "funcionarios": ..., "output": ..., "quarantine": ...},
        "file_options": {"pedidos_csv": {"header": True, "sep": ";"},
                         "funcionarios_csv": {"header": True, "sep": ","}},
    }

Outputs replace the contents of their folders, and every job is a pure
function of its inputs, so a rerun after a stop writes the same folders.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balcao.operators.merge import merge_files
from balcao.operators.staff import add_bonus_exact
from balcao.plans.reports import declined_legitimate_report, top_customers_report
from balcao.plans.workspace import checkpoint_dir
from balcao.sources.errors import CorruptInputError, MalformedDataError
from balcao.sources.inference import infer_csv
from balcao.sources.json_lines import (
    broken_lines,
    customer_rows,
    payment_rows,
    scan_customers,
    scan_payments,
)
from balcao.sources.lines import guard_readable, read_lines, require_paths
from balcao.sources.orders_csv import (
    arrival,
    guard_well_formed,
    malformed_message,
    parse_order_lines,
    scan_orders,
    valid_order_lines,
)
from balcao.sources.schemas import CUSTOMER_COLUMNS, ORDER_COLUMNS
from balcao.sources.sinks import write_parquet_overwrite
from balcao.sources.staff_csv import scan_staff

log = logging.getLogger(__name__)

Settings = Mapping[str, Any]


def _path(settings: Settings, name: str) -> str:
    try:
        return settings["paths"][name]
    except KeyError as err:
        raise KeyError(f"settings has no paths.{name}") from err


def _csv_options(settings: Settings, source: str, default_sep: str) -> tuple[bool, str]:
    opts = settings.get("file_options", {}).get(source, {})
    header = opts.get("header", True)
    if isinstance(header, str):
        header = header.strip().lower() == "true"
    return bool(header), opts.get("sep", default_sep)


def load_lines(spark: SparkSession, settings: Settings, name: str) -> DataFrame:
    """The raw lines of input ``name`` as ``(arquivo, linha, texto)``.

    A missing path raises :class:`MissingInputError`; an undecodable file
    raises :class:`CorruptInputError`.
    """
    path = _path(settings, name)
    if settings.get("input_format", "files") == "files":
        return guard_readable(read_lines(spark, path))
    require_paths(spark, path)
    try:
        return spark.read.parquet(path).select("arquivo", "linha", "texto")
    except (AnalysisException, Py4JJavaError) as err:
        # The path exists (checked above), so this is a table Spark cannot read.
        raise CorruptInputError(f"input cannot be read: {str(err).splitlines()[0]}") from err


def _warn_if_empty(df: DataFrame, what: str) -> None:
    # Stops at the first row, so it costs a fraction of one scan.
    if df.isEmpty():
        log.warning("%s has no data lines", what)


def _is_malformed_error(err: Exception) -> bool:
    return "malformed order line" in str(err)


def run_top_customers(spark: SparkSession, settings: Settings, k: int = 10) -> str:
    """Top-customers job with a strict order read.

    Any malformed order line fails the job with :class:`MalformedDataError`
    before anything is written. The guard sits in the same pass as the
    aggregation, and the small ranked result is checkpointed (to the shared
    checkpoint folder) before the output folder is touched, so the order
    files are read once and a failure leaves the output as it was.
    """
    header, sep = _csv_options(settings, "pedidos_csv", ";")
    parsed = parse_order_lines(load_lines(spark, settings, "pedidos"), sep, header)
    customers = scan_customers(load_lines(spark, settings, "clientes"))
    _warn_if_empty(parsed.where("dados"), "order input")
    _warn_if_empty(customers, "customer input")
    orders = guard_well_formed(parsed).select(*ORDER_COLUMNS)
    report = top_customers_report(orders, customers, k)
    checkpoint_dir(spark)
    try:
        report = report.checkpoint(eager=True)
    except Exception as err:
        if _is_malformed_error(err):
            raise MalformedDataError(malformed_message(err)) from err
        raise
    return write_parquet_overwrite(report, _path(settings, "output"))


def run_top_customers_quarantine(spark: SparkSession, settings: Settings, k: int = 10) -> tuple[str, str]:
    """Top-customers job that sets malformed order lines aside instead of failing.

    Malformed lines go with ``arquivo, linha, texto`` to the quarantine folder;
    the report is computed from the remaining lines. Returns the output and
    quarantine paths.
    """
    header, sep = _csv_options(settings, "pedidos_csv", ";")
    parsed = parse_order_lines(load_lines(spark, settings, "pedidos"), sep, header)
    customers = scan_customers(load_lines(spark, settings, "clientes"))
    quarantine = _path(settings, "quarantine")
    # Two passes over the lines cost less than a stored copy of all of them.
    bad = parsed.where(F.col("motivo").isNotNull()).select("arquivo", "linha", "texto", "motivo")
    write_parquet_overwrite(bad, quarantine)
    orders = parsed.where(F.col("dados") & F.col("motivo").isNull()).select(*ORDER_COLUMNS)
    return write_parquet_overwrite(top_customers_report(orders, customers, k), _path(settings, "output")), quarantine


def run_declined_legitimate(spark: SparkSession, settings: Settings, year: int = 2025) -> str:
    """Declined-but-legitimate job from order CSV and payment JSON files read
    with declared schemas (orders leniently)."""
    header, sep = _csv_options(settings, "pedidos_csv", ";")
    orders = scan_orders(load_lines(spark, settings, "pedidos"), sep, header)
    payments = scan_payments(load_lines(spark, settings, "pagamentos"))
    report = declined_legitimate_report(orders, payments, year)
    return write_parquet_overwrite(report, _path(settings, "output"))


def run_bonus_declared(spark: SparkSession, settings: Settings, code: str = "101", rate: float = 0.5) -> str:
    """Bonus run over the staff CSV with codes read as text."""
    header, sep = _csv_options(settings, "funcionarios_csv", ",")
    staff = scan_staff(load_lines(spark, settings, "funcionarios"), header, sep)
    return write_parquet_overwrite(add_bonus_exact(staff, code, rate), _path(settings, "output"))


def bonus_over_inferred(
    spark: SparkSession, lines: DataFrame, code: int = 101, rate: float = 0.5, sep: str = ","
) -> DataFrame:
    """The bonus rule applied to the staff CSV with inferred column types.

    When inference makes the code column numeric, codes compare as numbers
    and zero-padded codes ('0101') are paid; when dirty codes keep the column
    text, codes compare as text. The output shows which happened.
    """
    staff = infer_csv(spark, lines, sep=sep, header=True)
    types = dict(staff.dtypes)
    if types.get("cod_bonus", "string") == "string":
        matches = F.col("cod_bonus") == F.lit(str(code))
    else:
        matches = F.col("cod_bonus") == F.lit(int(code))
    # A salary column that stayed text (an 'n/d' somewhere) is read leniently.
    salary = F.col("salario")
    if types.get("salario", "string") == "string":
        salary = salary.try_cast("double")
    return staff.withColumn("valor_bonus", F.when(matches, salary * F.lit(float(rate))).otherwise(F.lit(0.0)))


def run_bonus_inferred(spark: SparkSession, settings: Settings, code: int = 101, rate: float = 0.5) -> str:
    """Bonus run over the staff CSV with inferred column types."""
    _, sep = _csv_options(settings, "funcionarios_csv", ",")
    lines = load_lines(spark, settings, "funcionarios")
    out = bonus_over_inferred(spark, lines, code, rate, sep)
    return write_parquet_overwrite(out, _path(settings, "output"))


def run_ingest_customers(spark: SparkSession, settings: Settings) -> tuple[str, str]:
    """Raw customer lines to a typed Parquet table plus a quarantine of broken
    lines. Returns the table and quarantine paths."""
    lines = load_lines(spark, settings, "clientes")
    quarantine = write_parquet_overwrite(broken_lines(lines), _path(settings, "quarantine"))
    table = write_parquet_overwrite(customer_rows(lines), _path(settings, "output"))
    return table, quarantine


def run_ingest_payments(spark: SparkSession, settings: Settings) -> tuple[str, str]:
    """Raw payment lines to a typed Parquet table (nested fraud struct) plus a
    quarantine of broken lines."""
    lines = load_lines(spark, settings, "pagamentos")
    quarantine = write_parquet_overwrite(broken_lines(lines), _path(settings, "quarantine"))
    table = write_parquet_overwrite(payment_rows(lines), _path(settings, "output"))
    return table, quarantine


def merge_customers(spark: SparkSession, settings: Settings) -> DataFrame:
    """Merge raw customer files into the customer table at ``paths.table``,
    keyed by id; the last-arriving line (file path, then line number) wins."""
    rows = customer_rows(load_lines(spark, settings, "clientes"))
    rows = rows.where(F.col("id").isNotNull()).withColumn("_ordem", F.struct("arquivo", "linha"))
    merged = merge_files(spark, _path(settings, "table"), rows.drop("linha"), "id")
    return merged.select(*CUSTOMER_COLUMNS)


def merge_orders(spark: SparkSession, settings: Settings) -> DataFrame:
    """Merge order files into the order table at ``paths.table``, keyed by
    order id; the last-arriving valid line (file month, batch number, line
    number) wins. Malformed lines and lines without an id are left out."""
    header, sep = _csv_options(settings, "pedidos_csv", ";")
    rows = valid_order_lines(load_lines(spark, settings, "pedidos"), sep, header)
    rows = rows.where(F.col("id_pedido").isNotNull()).withColumn("_ordem", arrival())
    merged = merge_files(spark, _path(settings, "table"), rows.drop("linha"), "id_pedido")
    return merged.select(*ORDER_COLUMNS)
