"""The streaming jobs run over one folder of tables.

Each function streams a table of the folder to completion (an available-now
trigger, which processes everything present and stops), then returns what the
job wrote, read back. Outputs and checkpoints go under the session's
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from balcao.plans.workspace import new_folder
from balcao.sources.tables import read_table, table_path
from balcao.streaming import jobs, unpaid
from balcao.streaming.sources import read_appended, read_latest_snapshot


def stream_order_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Valid order lines appended to an order table as files land."""
    base = new_folder(spark, "stream-pedidos")
    jobs.ingest_order_lines(
        spark, table_path(folder, "pedidos_csv"), f"{base}/tabela", f"{base}/quarentena", f"{base}/checkpoint"
    )
    return read_appended(spark, f"{base}/tabela", jobs.ORDER_ROWS_SCHEMA)


def stream_payment_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed payment rows appended to a payment table as files land."""
    base = new_folder(spark, "stream-pagamentos")
    jobs.ingest_payment_lines(
        spark, table_path(folder, "pagamentos_json"), f"{base}/tabela", f"{base}/quarentena", f"{base}/checkpoint"
    )
    return read_appended(spark, f"{base}/tabela", jobs.PAYMENT_ROWS_SCHEMA)


def stream_customer_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per-customer totals kept current over the order stream."""
    base = new_folder(spark, "stream-totais")
    jobs.running_customer_totals(spark, table_path(folder, "pedidos"), f"{base}/saida", f"{base}/checkpoint")
    return jobs.current_customer_totals(spark, f"{base}/saida")


def stream_top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest customers kept current over the order stream."""
    base = new_folder(spark, "stream-top")
    jobs.running_top_customers(spark, table_path(folder, "pedidos"), f"{base}/saida", f"{base}/checkpoint", 10)
    return read_latest_snapshot(spark, f"{base}/saida", jobs.TOTALS_SCHEMA)


def stream_declined_legitimate(spark: SparkSession, folder: str) -> DataFrame:
    """Declined-but-legitimate report rows produced as payments stream in."""
    base = new_folder(spark, "stream-recusados")
    orders = read_table(spark, folder, "pedidos")
    jobs.declined_legitimate_stream(
        spark, table_path(folder, "pagamentos"), orders, f"{base}/saida", f"{base}/checkpoint", 2025
    )
    return spark.read.parquet(f"{base}/saida")


def stream_monthly_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Closed months of order value per state over the order stream."""
    base = new_folder(spark, "stream-mensal")
    jobs.monthly_order_totals(spark, table_path(folder, "pedidos"), f"{base}/saida", f"{base}/checkpoint")
    return jobs.closed_monthly_totals(spark, f"{base}/saida")


def stream_unpaid_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders still unpaid seven days after they were made, as orders and payments stream in."""
    base = new_folder(spark, "stream-abertos")
    unpaid.report_unpaid_orders(
        spark, table_path(folder, "pedidos"), table_path(folder, "pagamentos"), f"{base}/saida", f"{base}/checkpoint", 7
    )
    return unpaid.unpaid_orders(spark, f"{base}/saida")


UNPAID_ORDERS_SQL = """
SELECT id_pedido, id_cliente, uf, CAST(valor_unitario * quantidade AS DECIMAL(38,2)) AS valor_total,
       data_criacao + INTERVAL 168 HOURS AS vencimento
FROM pedidos o
WHERE data_criacao + INTERVAL 168 HOURS < (SELECT MAX(data_processamento) FROM pagamentos)
  AND NOT EXISTS (SELECT 1 FROM pagamentos p
                  WHERE p.id_pedido = o.id_pedido AND status AND data_processamento <= data_criacao + INTERVAL 168 HOURS)
"""
