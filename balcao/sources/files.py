"""Readers for the raw files themselves, using Spark's own CSV and JSON
sources.

These are the plain ``spark.read`` forms of the sources: declared schemas by
default, schema inference only where asked for. The line-based parsers in
:mod:`balcao.sources.orders_csv` and :mod:`balcao.sources.json_lines` apply
stricter rules (a decimal comma is an error there, while Spark's CSV reader
reads ``359,91`` as 35991), so the jobs use :func:`balcao.sources.lines.read_lines`
plus those parsers; these readers serve quick exploration and the inference
comparison.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from balcao.sources.lines import require_paths
from balcao.sources.schemas import CUSTOMER_SCHEMA, ORDER_SCHEMA, PAYMENT_SCHEMA, STAFF_SCHEMA


def read_customers_json(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Customer JSON Lines (gzip or plain) with the declared six-field schema."""
    return spark.read.schema(CUSTOMER_SCHEMA).json(require_paths(spark, path))


def read_payments_json(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Payment JSON Lines with the nested declared schema and microsecond times."""
    return (
        spark.read.schema(PAYMENT_SCHEMA)
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        .json(require_paths(spark, path))
    )


def read_orders_csv(
    spark: SparkSession,
    path: str | list[str],
    header: bool = True,
    sep: str = ";",
    mode: str = "PERMISSIVE",
) -> DataFrame:
    """Order CSV files (a file, a folder or a glob) with the declared schema.

    ``mode="FAILFAST"`` makes a malformed row abort the action that reads it.
    The codec comes from the file extension.
    """
    return (
        spark.read.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss")
        .csv(require_paths(spark, path), schema=ORDER_SCHEMA, header=header, sep=sep, mode=mode)
    )


def read_staff_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Staff CSV with codes declared as text (leading zeros kept)."""
    return spark.read.csv(
        require_paths(spark, path), schema=STAFF_SCHEMA, header=True, sep=",", quote='"', escape='"'
    )


def read_csv_inferred(
    spark: SparkSession, path: str | list[str], header: bool = True, sep: str = ","
) -> DataFrame:
    """CSV with names from the header and types inferred (one extra pass)."""
    return spark.read.csv(require_paths(spark, path), header=header, sep=sep, inferSchema=True)


def read_json_inferred(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """JSON Lines with the schema inferred from the data (one extra pass)."""
    return spark.read.json(require_paths(spark, path))
