"""Declared schemas of the four sources and of the raw-line tables.

Field names are kept in Portuguese because JSON keys bind by exact,
case-sensitive name: the declared schema must use the names in the files.
"""

from pyspark.sql import types as T

CUSTOMER_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("nome", T.StringType()),
        T.StructField("data_nasc", T.DateType()),
        T.StructField("cpf", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("interesses", T.ArrayType(T.StringType())),
    ]
)

ORDER_SCHEMA = T.StructType(
    [
        T.StructField("id_pedido", T.StringType()),
        T.StructField("produto", T.StringType()),
        T.StructField("valor_unitario", T.DecimalType(12, 2)),
        T.StructField("quantidade", T.LongType()),
        T.StructField("data_criacao", T.TimestampNTZType()),
        T.StructField("uf", T.StringType()),
        T.StructField("id_cliente", T.LongType()),
    ]
)

FRAUD_SCHEMA = T.StructType(
    [
        T.StructField("fraude", T.BooleanType()),
        T.StructField("score", T.DoubleType()),
    ]
)

PAYMENT_SCHEMA = T.StructType(
    [
        T.StructField("id_pedido", T.StringType()),
        T.StructField("forma_pagamento", T.StringType()),
        T.StructField("valor_pagamento", T.DecimalType(12, 2)),
        T.StructField("status", T.BooleanType()),
        T.StructField("data_processamento", T.TimestampNTZType()),
        T.StructField("avaliacao_fraude", FRAUD_SCHEMA),
    ]
)

STAFF_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("nome", T.StringType()),
        T.StructField("cargo", T.StringType()),
        T.StructField("salario", T.DoubleType()),
        T.StructField("cod_bonus", T.StringType()),
    ]
)

# A table of raw text lines as landed from the source files: the file path,
# the 1-based line number in that file, and the line without its newline.
LINES_SCHEMA = T.StructType(
    [
        T.StructField("arquivo", T.StringType()),
        T.StructField("linha", T.LongType()),
        T.StructField("texto", T.StringType()),
    ]
)

ORDER_COLUMNS = [f.name for f in ORDER_SCHEMA.fields]
CUSTOMER_COLUMNS = [f.name for f in CUSTOMER_SCHEMA.fields]
PAYMENT_COLUMNS = [f.name for f in PAYMENT_SCHEMA.fields]
STAFF_COLUMNS = [f.name for f in STAFF_SCHEMA.fields]
