"""Every version of every order, with the time it held.

The history rests on a table that only grows: each run adds one batch with the
last line of each order in each new monthly file, so earlier batches are never
rewritten and a file of an earlier month may come late. A batch counts once its
list of files is complete. A run that was stopped is simply repeated, and files
that are already in a batch are passed over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from balcao.operators.merge import ORDER_KEY, _version_path, committed_versions
from balcao.plans.jobs import Settings, _csv_options, _path, load_lines
from balcao.plans.ledger import _parsed_orders
from balcao.sources.lines import file_month
from balcao.sources.orders_csv import arrival
from balcao.sources.schemas import ORDER_COLUMNS
from balcao.sources.sinks import write_parquet_overwrite


def last_of_each_month(lines: DataFrame) -> DataFrame:
    """Per order and month of the files, the line that arrived last."""
    values = F.struct(*ORDER_COLUMNS, ORDER_KEY)
    return lines.groupBy("id_pedido", "mes").agg(F.max_by(values, ORDER_KEY).alias("_v")).select("mes", "_v.*")


def versions(months: DataFrame) -> DataFrame:
    """One row per version of an order, from the order's state in each month.

    A month that repeats the state before it gives no version of its own; an order
    that returns to an earlier state gets a new one. ``valido_ate`` is the day
    from which the next version holds, null for the current one.
    """
    by_month = Window.partitionBy("id_pedido").orderBy("mes")
    state = F.struct(*ORDER_COLUMNS)
    changed = months.withColumn("_novo", ~state.eqNullSafe(F.lag(state).over(by_month))).where("_novo")
    return changed.select(
        "id_pedido",
        F.row_number().over(by_month).cast("bigint").alias("versao"),
        F.to_date(F.concat("mes", F.lit("-01"))).alias("valido_de"),
        F.to_date(F.concat(F.lead("mes").over(by_month), F.lit("-01"))).alias("valido_ate"),
        *(c for c in ORDER_COLUMNS if c != "id_pedido"),
    )


def _batches(spark: SparkSession, table: str, part: str) -> DataFrame | None:
    paths = [f"{_version_path(table, n)}/{part}" for n in committed_versions(spark, table)]
    return spark.read.parquet(*paths) if paths else None


def add_order_files(spark: SparkSession, table: str, quarantine: str, lines: DataFrame, sep: str = ";") -> None:
    """Add the order files among ``lines`` that ``table`` does not have yet, as one batch.

    Their malformed lines go to a folder of the same number under ``quarantine``.
    Lines without an order id, and files without a month in their name, are left out.
    """
    known = _batches(spark, table, "arquivos")
    files = lines.select("arquivo").distinct()
    if known is not None:
        files = files.join(known, "arquivo", "left_anti")
        lines = lines.join(known, "arquivo", "left_anti")
        if files.isEmpty():
            return
    number = max(committed_versions(spark, table), default=0) + 1
    batch = _version_path(table, number)
    parsed = _parsed_orders(lines, sep)
    bad = parsed.where(F.col("motivo").isNotNull()).select("arquivo", "linha", F.col("original").alias("texto"), "motivo")
    write_parquet_overwrite(bad, _version_path(quarantine, number))
    rows = parsed.where("dados and motivo is null and id_pedido is not null").select(
        *ORDER_COLUMNS, file_month("arquivo").alias("mes"), arrival().alias(ORDER_KEY)
    )
    write_parquet_overwrite(last_of_each_month(rows.where("mes is not null")), f"{batch}/dados")
    write_parquet_overwrite(files, f"{batch}/arquivos")


def read_order_history(spark: SparkSession, table: str) -> DataFrame:
    """The versions of all orders taken in so far; see :func:`versions`."""
    months = _batches(spark, table, "dados")
    if months is None:
        raise FileNotFoundError(f"no order history at {table}")
    return versions(last_of_each_month(months))


def run_order_history(spark: SparkSession, settings: Settings) -> str:
    """Take new order files into ``paths.table`` and write the history to ``paths.output``."""
    _, sep = _csv_options(settings, "pedidos_csv", ";")
    table = _path(settings, "table")
    add_order_files(spark, table, _path(settings, "quarantine"), load_lines(spark, settings, "pedidos"), sep)
    return write_parquet_overwrite(read_order_history(spark, table), _path(settings, "output"))
