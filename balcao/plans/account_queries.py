"""Customer accounts, order histories and other views of customers over time, for one folder of tables.

Like :mod:`balcao.plans.table_queries`, each function takes a session and a
folder, runs over whole tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from balcao.operators import baskets, month_summaries, ranking, sessions
from balcao.plans import accounts, order_history
from balcao.plans.table_queries import ORDER_LINES_SQL, REBOUND_ORDER_LINES_SQL, SETTLEMENT_TABLES_SQL, _by_header, _settings
from balcao.plans.workspace import new_folder, stored
from balcao.sources import type_drift
from balcao.sources.tables import read_table


def job_customer_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """What each approved payment settles of its customer's oldest orders, what stays open and what is left over."""
    settings = _settings(folder, output=new_folder(spark, "contas"), quarantine=new_folder(spark, "quarentena-contas"))
    return spark.read.parquet(accounts.run_customer_accounts(spark, settings))


CUSTOMER_ACCOUNTS_SQL = SETTLEMENT_TABLES_SQL + """,
placed AS (
  SELECT id_cliente, id_pedido, valor, SUM(valor) OVER (PARTITION BY id_cliente ORDER BY data_criacao, id_pedido) AS ate
  FROM (SELECT *, CAST(valor_unitario * quantidade AS DECIMAL(38,2)) AS valor FROM orders)
  WHERE id_cliente IS NOT NULL AND data_criacao IS NOT NULL AND valor > 0),
approved AS (
  SELECT id_cliente, id_pedido, data_processamento, valor,
         SUM(valor) OVER (PARTITION BY id_cliente ORDER BY data_processamento, id_pedido) AS ate
  FROM (SELECT o.id_cliente, id_pedido, data_processamento, CAST(SUM(valor_pagamento) AS DECIMAL(38,2)) AS valor
        FROM payments JOIN orders o USING (id_pedido)
        WHERE status AND valor_pagamento > 0 AND data_processamento IS NOT NULL AND o.id_cliente IS NOT NULL GROUP BY ALL)),
shared AS (
  SELECT o.id_cliente, o.id_pedido, p.id_pedido AS pedido_informado, p.data_processamento,
         LEAST(o.ate, p.ate) - GREATEST(o.ate - o.valor, p.ate - p.valor) AS valor
  FROM placed o JOIN approved p ON o.id_cliente = p.id_cliente AND o.ate > p.ate - p.valor AND p.ate > o.ate - o.valor)
SELECT id_cliente, id_pedido, pedido_informado, data_processamento, CAST(valor AS DECIMAL(38,2)) AS valor FROM shared
UNION ALL
SELECT id_cliente, id_pedido, NULL, NULL, CAST(o.valor - COALESCE(s.valor, 0) AS DECIMAL(38,2))
FROM placed o LEFT JOIN (SELECT id_pedido, SUM(valor) AS valor FROM shared GROUP BY 1) s USING (id_pedido)
WHERE o.valor > COALESCE(s.valor, 0)
UNION ALL
SELECT id_cliente, NULL, p.id_pedido, p.data_processamento, CAST(p.valor - COALESCE(s.valor, 0) AS DECIMAL(38,2))
FROM approved p LEFT JOIN (SELECT pedido_informado, data_processamento, SUM(valor) AS valor FROM shared GROUP BY 1, 2) s
  ON p.id_pedido = s.pedido_informado AND p.data_processamento = s.data_processamento
WHERE p.valor > COALESCE(s.valor, 0)
"""


def job_order_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every order that the monthly files sent, with the time it held."""
    names = {name: new_folder(spark, f"historico-{name}") for name in ("table", "output", "quarantine")}
    return spark.read.parquet(order_history.run_order_history(spark, _settings(folder, **names)))


ORDER_HISTORY_SQL = _by_header(ORDER_LINES_SQL + r"""
, months AS (
  SELECT *, regexp_extract(arquivo, '([0-9]{4}-[0-9]{2})[^/]*$', 1) AS mes,
         struct_pack(a := produto, b := valor_unitario, c := quantidade, d := data_criacao, e := uf, f := id_cliente) AS estado
  FROM order_lines WHERE motivo IS NULL AND id_pedido IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id_pedido, mes
    ORDER BY TRY_CAST(regexp_extract(arquivo, '-([0-9]+)\.[^/]*$', 1) AS INTEGER) DESC, linha DESC, arquivo DESC) = 1),
changed AS (
  SELECT * FROM months
  QUALIFY estado IS DISTINCT FROM lag(estado) OVER (PARTITION BY id_pedido ORDER BY mes))
SELECT id_pedido, row_number() OVER by_month AS versao, CAST(mes || '-01' AS DATE) AS valido_de,
       CAST(lead(mes) OVER by_month || '-01' AS DATE) AS valido_ate, produto, valor_unitario, quantidade, data_criacao, uf, id_cliente
FROM changed WINDOW by_month AS (PARTITION BY id_pedido ORDER BY mes)
""")


def customer_value_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer's rank, percentile and accumulated share of sales by order value."""
    return ranking.customer_value_rank(read_table(spark, folder, "pedidos"))


CUSTOMER_VALUE_RANK_SQL = """
WITH totals AS (
  SELECT id_cliente, SUM(CAST(valor_unitario * quantidade AS DECIMAL(38,2))) AS valor_total
  FROM pedidos WHERE id_cliente IS NOT NULL GROUP BY id_cliente HAVING valor_total IS NOT NULL)
SELECT id_cliente, valor_total, RANK() OVER (ORDER BY valor_total DESC) AS posicao, CUME_DIST() OVER (ORDER BY valor_total) AS percentil,
       CAST(SUM(GREATEST(valor_total, 0)) OVER (ORDER BY valor_total DESC) AS DOUBLE)
       / NULLIF(CAST(SUM(GREATEST(valor_total, 0)) OVER () AS DOUBLE), 0) AS parte_acumulada
FROM totals
"""


def payment_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Payment attempts of each customer, grouped where no more than 24 hours lie between them."""
    return sessions.payment_sessions(read_table(spark, folder, "pagamentos"), read_table(spark, folder, "pedidos"))


PAYMENT_SESSIONS_SQL = """
WITH owners AS (SELECT id_pedido, MIN(id_cliente) AS id_cliente FROM pedidos GROUP BY 1 HAVING MIN(id_cliente) IS NOT NULL),
attempts AS (
  SELECT *, COALESCE(data_processamento > lag(data_processamento) OVER by_time + INTERVAL 24 HOURS, true) AS nova
  FROM (SELECT DISTINCT * FROM pagamentos WHERE data_processamento IS NOT NULL) JOIN owners USING (id_pedido)
  WINDOW by_time AS (PARTITION BY id_cliente ORDER BY data_processamento)),
numbered AS (
  SELECT *, COUNT(*) FILTER (WHERE nova) OVER (PARTITION BY id_cliente ORDER BY data_processamento) AS sessao FROM attempts)
SELECT id_cliente, MIN(data_processamento) AS inicio, MAX(data_processamento) AS fim, COUNT(*) AS tentativas,
       COUNT(DISTINCT id_pedido) AS pedidos, COUNT(*) FILTER (WHERE NOT status) AS recusadas, COUNT(*) FILTER (WHERE status) AS aprovadas,
       CAST(COALESCE(SUM(valor_pagamento) FILTER (WHERE status), 0) AS DECIMAL(38,2)) AS valor_aprovado
FROM numbered GROUP BY id_cliente, sessao
"""


def customers_by_month_range(spark: SparkSession, folder: str) -> DataFrame:
    """About how many customers bought in any range of months, and how large their orders were."""
    summaries = stored(month_summaries.summarise_months(read_table(spark, folder, "pedidos")), "resumos")
    return month_summaries.month_ranges(summaries)


def product_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Sets of three or more products that at least 0.5 % of all monthly baskets contain."""
    return baskets.product_sets(read_table(spark, folder, "pedidos"))


def order_type_drift(spark: SparkSession, folder: str) -> DataFrame:
    """The type each column of the order files would be inferred as, month by month."""
    return type_drift.order_type_drift(read_table(spark, folder, "pedidos_csv"))


ORDER_TYPE_DRIFT_SQL = REBOUND_ORDER_LINES_SQL.strip().rstrip(",") + r"""
, named AS (
  SELECT regexp_extract(arquivo, '([0-9]{4}-[0-9]{2})[^/]*$', 1) AS mes, coluna, f[list_position(nomes, coluna)] AS v
  FROM fields, (SELECT unnest(['id_pedido', 'produto', 'valor_unitario', 'quantidade', 'data_criacao', 'uf', 'id_cliente']) AS coluna)
  WHERE linha > 1),
typed AS (
  SELECT coluna, mes, CASE
    WHEN regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL THEN 'inteiros'
    WHEN regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?') THEN 'decimais'
    WHEN regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(v AS TIMESTAMP) IS NOT NULL THEN 'datas'
    ELSE 'textos' END AS k
  FROM named WHERE v <> '' AND mes <> ''),
counted AS (
  SELECT coluna, mes, COUNT(*) FILTER (WHERE k = 'inteiros') AS inteiros, COUNT(*) FILTER (WHERE k = 'decimais') AS decimais,
         COUNT(*) FILTER (WHERE k = 'datas') AS datas, COUNT(*) FILTER (WHERE k = 'textos') AS textos
  FROM typed GROUP BY 1, 2),
named_types AS (
  SELECT *, CASE WHEN textos + datas + decimais = 0 THEN 'bigint' WHEN textos + datas = 0 THEN 'decimal'
                 WHEN textos + decimais + inteiros = 0 THEN 'timestamp' ELSE 'string' END AS tipo
  FROM counted)
SELECT *, lag(tipo) OVER (PARTITION BY coluna ORDER BY mes) AS tipo_anterior FROM named_types
"""
