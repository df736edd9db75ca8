"""Orders that stay unpaid after their due time, while orders and payments stream in.

Rows may arrive in any order and months late, so nothing can be forgotten: the
query's state keeps each different order row and, per order, the first approval.
An order is reported once its due time has passed on the clock that the payments'
own times set. The output is a ledger that only grows. A payment made in time that
arrives after the report takes the order back with a line of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from balcao.functions import order_value
from balcao.sources.schemas import ORDER_SCHEMA, PAYMENT_SCHEMA
from balcao.streaming.jobs import _run, _start
from balcao.streaming.sources import batch_folder, committed_batches, stream_parquet, write_batch

ORDER = ["id_pedido", "id_cliente", "uf", "valor_total", "vencimento"]
LEDGER = "id_pedido string, id_cliente long, uf string, valor_total decimal(38,2), vencimento timestamp_ntz, linhas long"


def due_and_unpaid(state: DataFrame) -> DataFrame:
    """Order rows of the state that are due and were not paid in time, with their number ``linhas``."""
    orders = state.where("vencimento is not null").select(*ORDER, "linhas")
    paid = state.where("pago is not null").select(F.col("id_pedido").alias("_id"), "pago")
    clock = state.agg(F.max("relogio").alias("_relogio"))
    in_time = (F.col("id_pedido") == F.col("_id")) & (F.col("pago") <= F.col("vencimento"))
    return orders.join(F.broadcast(clock), F.col("vencimento") < F.col("_relogio")).join(paid, in_time, "left_anti").select(*ORDER, "linhas")


def _ledger(spark: SparkSession, output: str, before: int | None = None) -> DataFrame:
    """The order rows reported so far, or by the batches ``before`` one."""
    done = [batch_folder(output, n) for n in committed_batches(spark, output) if before is None or n < before]
    lines = spark.read.schema(LEDGER).parquet(*done) if done else spark.createDataFrame([], LEDGER)
    return lines.groupBy(*ORDER).agg(F.sum("linhas").alias("linhas")).where("linhas != 0")


def report_unpaid_orders(
    spark: SparkSession, orders_source: str, payments_source: str, output: str, checkpoint: str, days: int = 7,
    once: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the ledger of unpaid orders at ``output`` current.

    An order is due ``days`` times 24 hours after it was made. Each batch compares
    the orders due by now with those reported before, and appends the difference. It
    reads all of the state, so run it with few, large batches (a daily ``once`` run).
    """
    orders = stream_parquet(spark, orders_source, ORDER_SCHEMA, max_files_per_trigger)
    payments = stream_parquet(spark, payments_source, PAYMENT_SCHEMA, max_files_per_trigger)
    due = F.col("data_criacao") + F.make_dt_interval(F.lit(days))
    placed = orders.where("data_criacao is not null").select(
        "id_pedido", "id_cliente", "uf", order_value().alias("valor_total"), due.alias("vencimento")
    )
    approved = F.when(F.col("status"), F.col("data_processamento"))
    paid = payments.select("id_pedido", approved.alias("pago"), F.col("data_processamento").alias("relogio"))
    state = (
        placed.unionByName(paid, allowMissingColumns=True)
        .groupBy(*ORDER)
        .agg(F.count("*").alias("linhas"), F.min("pago").alias("pago"), F.max("relogio").alias("relogio"))
    )

    def write(batch: DataFrame, number: int) -> None:
        batch = batch.persist()
        try:
            reported = _ledger(spark, output, before=number).withColumn("linhas", -F.col("linhas"))
            change = due_and_unpaid(batch).union(reported).groupBy(*ORDER).agg(F.sum("linhas").alias("linhas"))
            write_batch(change.where("linhas != 0"), output, number)
        finally:
            batch.unpersist()

    query = _start(state.writeStream.outputMode("complete").foreachBatch(write), checkpoint, once).start()
    return _run(query) if once else query


def unpaid_orders(spark: SparkSession, output: str) -> DataFrame:
    """The unpaid orders of the ledger, one row per order row."""
    return _ledger(spark, output).select(*ORDER, F.explode(F.sequence(F.lit(1), "linhas"))).select(*ORDER)
