"""Streaming versions of the ingest and report jobs.

Each job is a Structured Streaming query with its own checkpoint folder:
stopping it at any point and starting it again with the same checkpoint
resumes from the recorded progress. Multi-output ingest uses ``foreachBatch``
with one folder per batch id, so a replayed batch rewrites its own folder
instead of appending twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from balcao.functions import VALUE_TYPE, in_year, order_value
from balcao.operators.orders import customer_totals, rank_order
from balcao.operators.payments import filter_declined, filter_legitimate
from balcao.sources.json_lines import parse_payment_lines
from balcao.sources.orders_csv import parse_order_lines
from balcao.sources.schemas import LINES_SCHEMA, ORDER_COLUMNS, ORDER_SCHEMA, PAYMENT_COLUMNS, PAYMENT_SCHEMA
from balcao.sources.lines import number_lines
from balcao.streaming.sources import read_appended, stream_parquet, stream_text_files, write_batch

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("arquivo", T.StringType()),
        T.StructField("linha", T.LongType()),
        T.StructField("texto", T.StringType()),
        T.StructField("motivo", T.StringType()),
    ]
)

ORDER_ROWS_SCHEMA = T.StructType(
    [T.StructField("arquivo", T.StringType()), T.StructField("linha", T.LongType()), *ORDER_SCHEMA.fields]
)
PAYMENT_ROWS_SCHEMA = T.StructType(
    [T.StructField("arquivo", T.StringType()), T.StructField("linha", T.LongType()), *PAYMENT_SCHEMA.fields]
)
TOTALS_SCHEMA = T.StructType(
    [T.StructField("id_cliente", T.LongType()), T.StructField("valor_total", T.DecimalType(38, 2))]
)
TOTALS_CHANGE_SCHEMA = T.StructType(TOTALS_SCHEMA.fields + [T.StructField("lote", T.LongType())])


def _line_stream(spark: SparkSession, source: str, source_format: str, max_files: int | None) -> DataFrame:
    if source_format == "text":
        return stream_text_files(spark, source, max_files)
    return stream_parquet(spark, source, LINES_SCHEMA, max_files)


def _numbered(batch: DataFrame, source_format: str) -> DataFrame:
    return number_lines(batch) if source_format == "text" else batch


def _run(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    return query


def _start(writer, checkpoint: str, once: bool):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    return writer


def ingest_order_lines(
    spark: SparkSession,
    source: str,
    table: str,
    quarantine: str,
    checkpoint: str,
    sep: str = ";",
    once: bool = True,
    max_files_per_trigger: int | None = None,
    source_format: str = "lines",
) -> StreamingQuery:
    """Order lines -> valid rows appended to ``table``, malformed lines (with
    their reason) appended to ``quarantine``.

    ``source`` holds Parquet tables of landed lines (``source_format="lines"``)
    or the raw CSV files themselves (``"text"``; each file is numbered within
    the micro-batch that brings it). Parsing is row-local (the header is line 1
    of its file), so a batch needs nothing from earlier batches. Each batch is
    parsed once and persisted while its two outputs are written.
    """
    lines = _line_stream(spark, source, source_format, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_order_lines(_numbered(batch, source_format), sep, header=True).persist()
        try:
            valid = parsed.where(F.col("dados") & F.col("motivo").isNull()).select("arquivo", "linha", *ORDER_COLUMNS)
            bad = parsed.where(F.col("motivo").isNotNull()).select("arquivo", "linha", "texto", "motivo")
            write_batch(valid, table, batch_id)
            write_batch(bad, quarantine, batch_id)
        finally:
            parsed.unpersist()

    q = _start(lines.writeStream.foreachBatch(write), checkpoint, once).start()
    return _run(q) if once else q


def ingest_payment_lines(
    spark: SparkSession,
    source: str,
    table: str,
    quarantine: str,
    checkpoint: str,
    once: bool = True,
    max_files_per_trigger: int | None = None,
    source_format: str = "lines",
) -> StreamingQuery:
    """Payment lines (landed tables or raw files, as in
    :func:`ingest_order_lines`) -> typed rows appended to ``table``, broken
    lines appended to ``quarantine``; blank lines give nothing."""
    lines = _line_stream(spark, source, source_format, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_payment_lines(_numbered(batch, source_format)).persist()
        try:
            rows = parsed.where(~F.col("vazia") & ~F.col("quebrada")).select("arquivo", "linha", *PAYMENT_COLUMNS)
            bad = parsed.where(F.col("quebrada")).select(
                "arquivo", "linha", "texto", F.lit("json").alias("motivo")
            )
            write_batch(rows, table, batch_id)
            write_batch(bad, quarantine, batch_id)
        finally:
            parsed.unpersist()

    q = _start(lines.writeStream.foreachBatch(write), checkpoint, once).start()
    return _run(q) if once else q


def running_customer_totals(
    spark: SparkSession, source: str, output: str, checkpoint: str, once: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Per-customer order totals kept in the query's state store.

    Update mode: each batch writes only the customers whose totals changed,
    with their new running totals, to its own folder. The current table is the
    latest row per customer (:func:`current_customer_totals`), so a batch costs
    in proportion to the customers it touches, not to all customers.
    """
    orders = stream_parquet(spark, source, ORDER_SCHEMA, max_files_per_trigger)
    totals = customer_totals(orders)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.withColumn("lote", F.lit(batch_id).cast("long")), output, batch_id)

    writer = totals.writeStream.outputMode("update").foreachBatch(write)
    q = _start(writer, checkpoint, once).start()
    return _run(q) if once else q


def current_customer_totals(spark: SparkSession, output: str) -> DataFrame:
    """The current totals written by :func:`running_customer_totals`: for each
    customer id (null included), its row from the latest batch that changed it."""
    changes = read_appended(spark, output, TOTALS_CHANGE_SCHEMA)
    latest = changes.groupBy("id_cliente").agg(F.max_by("valor_total", "lote").alias("valor_total"))
    return latest.select("id_cliente", F.col("valor_total").cast(VALUE_TYPE).alias("valor_total"))


def running_top_customers(
    spark: SparkSession, source: str, output: str, checkpoint: str, k: int = 10, once: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """The ``k`` largest customers by running totals.

    The state keeps every customer's total (a customer outside the top can
    enter it later, and negative quantities can push one out); each batch
    ranks the current totals with a top-k and writes it as that batch's
    snapshot.
    """
    orders = stream_parquet(spark, source, ORDER_SCHEMA, max_files_per_trigger)
    totals = customer_totals(orders)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.orderBy(*rank_order()).limit(k), output, batch_id)

    writer = totals.writeStream.outputMode("complete").foreachBatch(write)
    q = _start(writer, checkpoint, once).start()
    return _run(q) if once else q


def declined_legitimate_stream(
    spark: SparkSession, payments_source: str, orders: DataFrame, output: str, checkpoint: str,
    year: int = 2025, once: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Report rows appended as payments stream in, matched against the order
    table (a stream-static join): the order's year decides, whenever the
    payment was processed. Written by the Parquet file sink, whose log makes
    the append exactly-once."""
    payments = stream_parquet(spark, payments_source, PAYMENT_SCHEMA, max_files_per_trigger)
    p = filter_legitimate(filter_declined(payments)).select("id_pedido", "forma_pagamento")
    o = orders.where(in_year("data_criacao", year)).select(
        "id_pedido", "uf", order_value().alias("valor_total"), "data_criacao"
    )
    rows = p.join(o, "id_pedido", "inner").select("uf", "forma_pagamento", "valor_total", "data_criacao")
    writer = rows.writeStream.format("parquet").outputMode("append").option("path", output)
    q = _start(writer, checkpoint, once).start()
    return _run(q) if once else q


MONTHLY_SCHEMA = T.StructType(
    [
        T.StructField("uf", T.StringType()),
        T.StructField("inicio", T.TimestampType()),
        T.StructField("pedidos", T.LongType()),
        T.StructField("valor_total", T.DecimalType(38, 2)),
    ]
)


def monthly_order_totals(
    spark: SparkSession, source: str, output: str, checkpoint: str, lateness: str = "15 days",
    once: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Order count and value per (state, month) over the order stream.

    Event time is the start of the order's month, and the watermark trails the
    latest month by the longest month plus ``lateness``. An open month thus
    takes orders in any order; it closes, and is appended to ``output``, once
    orders arrive of a month that lies so far ahead. Orders of closed months
    are dropped.
    """
    orders = stream_parquet(spark, source, ORDER_SCHEMA, max_files_per_trigger)
    # Event time must be a TIMESTAMP; the zone-free order time is read in the
    # session zone.
    start = F.trunc(F.col("data_criacao").cast("date"), "month").cast("timestamp")
    totals = (
        orders.where(F.col("data_criacao").isNotNull())
        .select("uf", start.alias("inicio"), order_value().alias("_v"))
        .withWatermark("inicio", f"31 days {lateness}")
        .groupBy("uf", "inicio")
        .agg(F.count(F.lit(1)).alias("pedidos"), F.sum("_v").cast(VALUE_TYPE).alias("valor_total"))
    )
    writer = totals.writeStream.format("parquet").outputMode("append").option("path", output)
    q = _start(writer, checkpoint, once).start()
    return _run(q) if once else q


def closed_monthly_totals(spark: SparkSession, output: str) -> DataFrame:
    """The closed months written by :func:`monthly_order_totals`: one row per
    (state, month) with ``pedidos`` and ``valor_total`` (null when no order of
    the month had a known value)."""
    closed = spark.read.schema(MONTHLY_SCHEMA).parquet(output)
    return closed.select("uf", F.date_format("inicio", "yyyy-MM").alias("mes"), "pedidos", "valor_total")
