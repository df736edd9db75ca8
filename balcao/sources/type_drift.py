"""Which types the columns of the monthly order files would be inferred as."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from balcao.functions import strict_bigint, strict_timestamp_ntz
from balcao.sources.lines import file_month
from balcao.sources.orders_csv import order_fields
from balcao.sources.schemas import ORDER_COLUMNS

KINDS = {"inteiros": "bigint", "decimais": "decimal", "datas": "timestamp", "textos": "string"}


def order_type_drift(lines: DataFrame, sep: str = ";") -> DataFrame:
    """Per order column and month of the files: values of each type, the type that holds them all, and that of the month before.

    Fields are bound by the header of their file, malformed lines included. Each value
    counts once for its own narrowest type, so the counts of any files simply add up.
    """
    fields = order_fields(lines, sep).where("linha > 1").select(file_month("arquivo").alias("mes"), F.posexplode("campos").alias("n", "valor"))
    value = F.col("valor")
    kind = (
        F.when(strict_bigint(value).isNotNull(), "inteiros")
        .when(value.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?\z"), "decimais")
        .when(strict_timestamp_ntz(value).isNotNull(), "datas")
        .otherwise("textos")
    )
    counted = (
        fields.where("valor != '' and mes is not null")
        .select(F.get(F.array(*map(F.lit, ORDER_COLUMNS)), F.col("n")).alias("coluna"), "mes", kind.alias("tipo"))
        .groupBy("coluna", "mes")
        .agg(*(F.count_if(F.col("tipo") == name).alias(name) for name in KINDS))
    )
    numbers = (F.col("datas") == 0) & (F.col("textos") == 0)
    only_dates = (F.col("inteiros") == 0) & (F.col("decimais") == 0) & (F.col("textos") == 0)
    tipo = F.when(numbers & (F.col("decimais") == 0), "bigint").when(numbers, "decimal").when(only_dates, "timestamp").otherwise("string")
    before = F.lag("tipo").over(Window.partitionBy("coluna").orderBy("mes"))
    return counted.withColumn("tipo", tipo).withColumn("tipo_anterior", before)
