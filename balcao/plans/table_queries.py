"""Every report, check and job run over one folder of tables.

Each function takes a session and a folder holding the typed tables
(``clientes``, ``pedidos``, ``pagamentos``, ``funcionarios``) and the raw-line
tables (``clientes_json``, ``pedidos_csv``, ``pagamentos_json``,
``funcionarios_csv``), runs over the whole tables and returns a DataFrame.
Jobs that write folders put them under the session's checkpoint folder and
return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from balcao.operators import approx, checks, orders, payments, staff
from balcao.plans import jobs, ledger, reports
from balcao.plans.workspace import new_folder
from balcao.sources import json_lines, orders_csv, sinks, staff_csv
from balcao.sources.inference import infer_csv, infer_json
from balcao.sources.tables import read_table, table_path

YEAR = 2025
K = 10


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def _settings(folder: str, **paths: str) -> dict:
    base = {
        "clientes": table_path(folder, "clientes_json"),
        "pedidos": table_path(folder, "pedidos_csv"),
        "pagamentos": table_path(folder, "pagamentos_json"),
        "funcionarios": table_path(folder, "funcionarios_csv"),
    }
    base.update(paths)
    return {
        "input_format": "lines",
        "paths": base,
        "file_options": {
            "pedidos_csv": {"header": True, "sep": ";"},
            "funcionarios_csv": {"header": True, "sep": ","},
        },
    }


# Checks and analyses over the typed tables ---------------------------------


def check_join_keys(spark: SparkSession, folder: str) -> DataFrame:
    """What the inner joins of the reports lose and multiply, one row per join."""
    placed = _t(spark, folder, "pedidos")
    return checks.join_key_report(
        "pedidos.id_cliente", placed, "id_cliente", _t(spark, folder, "clientes"), "id"
    ).union(checks.join_key_report("pagamentos.id_pedido", _t(spark, folder, "pagamentos"), "id_pedido", placed, "id_pedido"))

JOIN_KEYS_SQL = """
WITH looked_up AS (
  SELECT 'pedidos.id_cliente' AS relacao, id_cliente AS chave,
         (SELECT COUNT(*) FROM clientes c WHERE c.id = p.id_cliente) AS m FROM pedidos p
  UNION ALL
  SELECT 'pagamentos.id_pedido', NULL, CASE WHEN g.id_pedido IS NOT NULL THEN COALESCE(o.m, 0) END
  FROM pagamentos g LEFT JOIN (SELECT id_pedido, COUNT(*) AS m FROM pedidos GROUP BY id_pedido) o USING (id_pedido)),
missing_payments AS (
  SELECT COUNT(DISTINCT id_pedido) AS n FROM pagamentos WHERE id_pedido NOT IN (SELECT id_pedido FROM pedidos WHERE id_pedido IS NOT NULL))
SELECT relacao, COUNT(*) AS linhas,
       CASE relacao WHEN 'pedidos.id_cliente' THEN COUNT(*) - COUNT(chave) ELSE COUNT(*) - COUNT(m) END AS nulos,
       COUNT(*) FILTER (WHERE m = 0 AND (chave IS NOT NULL OR relacao <> 'pedidos.id_cliente')) AS sem_par,
       CASE relacao WHEN 'pedidos.id_cliente' THEN COUNT(DISTINCT chave) FILTER (WHERE m = 0)
                    ELSE (SELECT n FROM missing_payments) END AS chaves_sem_par,
       COUNT(*) FILTER (WHERE m > 1) AS multiplicadas, CAST(COALESCE(SUM(m), 0) AS BIGINT) AS linhas_juntas
FROM looked_up GROUP BY relacao
"""


def product_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers bought both products of each pair, and how far that exceeds chance."""
    return orders.product_affinity(_t(spark, folder, "pedidos"))

PRODUCT_AFFINITY_SQL = """
WITH bought AS (
  SELECT DISTINCT id_cliente, upper(trim(produto)) AS produto FROM pedidos
  WHERE id_cliente IS NOT NULL AND trim(produto) <> ''),
buyers AS (SELECT produto, COUNT(*) AS n FROM bought GROUP BY produto),
pairs AS (
  SELECT a.produto AS produto_a, b.produto AS produto_b, COUNT(*) AS n
  FROM bought a JOIN bought b ON a.id_cliente = b.id_cliente AND a.produto <> b.produto GROUP BY ALL)
SELECT produto_a, produto_b, a.n AS clientes_a, b.n AS clientes_b, p.n AS clientes_ambos,
       CAST(p.n AS DOUBLE) / a.n AS confianca,
       CAST(p.n AS DOUBLE) * (SELECT COUNT(DISTINCT id_cliente) FROM bought) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs p JOIN buyers a ON a.produto = produto_a JOIN buyers b ON b.produto = produto_b
"""


# Reports over the typed tables -------------------------------------------


def report_top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Ten customers with the largest order totals, with name and email."""
    return reports.top_customers_report(_t(spark, folder, "pedidos"), _t(spark, folder, "clientes"), K)

# DuckDB statement of the same result, over views named after the tables.
TOP_CUSTOMERS_SQL = """
WITH totals AS (
  SELECT id_cliente, CAST(SUM(CAST(valor_unitario * quantidade AS DECIMAL(38,2))) AS DECIMAL(38,2)) AS valor_total
  FROM pedidos GROUP BY id_cliente),
ranked AS (
  SELECT * FROM totals ORDER BY valor_total DESC NULLS LAST, id_cliente ASC NULLS LAST LIMIT 10)
SELECT r.id_cliente, c.nome, c.email, r.valor_total
FROM ranked r JOIN clientes c ON r.id_cliente = c.id
"""


def top_customers_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Top-customers report over the orders of 2025."""
    return reports.top_customers_by_year(_t(spark, folder, "pedidos"), _t(spark, folder, "clientes"), YEAR, K)

TOP_CUSTOMERS_2025_SQL = """
WITH totals AS (
  SELECT id_cliente, CAST(SUM(CAST(valor_unitario * quantidade AS DECIMAL(38,2))) AS DECIMAL(38,2)) AS valor_total
  FROM pedidos
  WHERE data_criacao >= TIMESTAMP '2025-01-01 00:00:00' AND data_criacao < TIMESTAMP '2026-01-01 00:00:00'
  GROUP BY id_cliente),
ranked AS (
  SELECT * FROM totals ORDER BY valor_total DESC NULLS LAST, id_cliente ASC NULLS LAST LIMIT 10)
SELECT r.id_cliente, c.nome, c.email, r.valor_total
FROM ranked r JOIN clientes c ON r.id_cliente = c.id
"""


def report_declined_legitimate(spark: SparkSession, folder: str) -> DataFrame:
    """2025 orders with a declined payment judged legitimate."""
    return reports.declined_legitimate_report(_t(spark, folder, "pedidos"), _t(spark, folder, "pagamentos"), YEAR)

DECLINED_LEGITIMATE_2025_SQL = """
SELECT o.uf, p.forma_pagamento, CAST(o.valor_unitario * o.quantidade AS DECIMAL(38,2)) AS valor_total, o.data_criacao
FROM pedidos o JOIN pagamentos p ON o.id_pedido = p.id_pedido
WHERE o.data_criacao >= TIMESTAMP '2025-01-01 00:00:00' AND o.data_criacao < TIMESTAMP '2026-01-01 00:00:00'
  AND p.status = false AND p.avaliacao_fraude.fraude = false
"""


def declined_legitimate_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The declined-but-legitimate report totalled per state and method."""
    return reports.declined_legitimate_totals(report_declined_legitimate(spark, folder))

DECLINED_LEGITIMATE_TOTALS_SQL = """
SELECT uf, forma_pagamento, COUNT(*) AS linhas, CAST(SUM(valor_total) AS DECIMAL(38,2)) AS valor_total
FROM (""" + DECLINED_LEGITIMATE_2025_SQL + """) r
GROUP BY uf, forma_pagamento
"""


def order_value(spark: SparkSession, folder: str) -> DataFrame:
    """Every order row with its value."""
    return orders.add_order_value(_t(spark, folder, "pedidos"))

ORDER_VALUE_SQL = """
SELECT *, CAST(valor_unitario * quantidade AS DECIMAL(38,2)) AS valor_total FROM pedidos
"""


def customer_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Order total per customer id."""
    return orders.customer_totals(_t(spark, folder, "pedidos"))

CUSTOMER_TOTALS_SQL = """
SELECT id_cliente, CAST(SUM(CAST(valor_unitario * quantidade AS DECIMAL(38,2))) AS DECIMAL(38,2)) AS valor_total
FROM pedidos GROUP BY id_cliente
"""


def top_k_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Ten customer ids with the largest totals, ranked."""
    return orders.top_k_customers(_t(spark, folder, "pedidos"), K)

TOP_K_CUSTOMERS_SQL = CUSTOMER_TOTALS_SQL + """
ORDER BY valor_total DESC NULLS LAST, id_cliente ASC NULLS LAST LIMIT 10
"""


def enrich_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer total with name and email."""
    totals = orders.customer_totals(_t(spark, folder, "pedidos"))
    return orders.enrich_customers(totals, _t(spark, folder, "clientes"))

ENRICH_CUSTOMERS_SQL = """
SELECT t.id_cliente, c.nome, c.email, t.valor_total
FROM (""" + CUSTOMER_TOTALS_SQL + """) t JOIN clientes c ON t.id_cliente = c.id
"""


def filter_year(spark: SparkSession, folder: str) -> DataFrame:
    """Orders created in 2025."""
    return orders.filter_year(_t(spark, folder, "pedidos"), YEAR)

ORDERS_2025_SQL = """
SELECT * FROM pedidos
WHERE data_criacao >= TIMESTAMP '2025-01-01 00:00:00' AND data_criacao < TIMESTAMP '2026-01-01 00:00:00'
"""


def sort_by_value(spark: SparkSession, folder: str) -> DataFrame:
    """All order rows by value, largest first."""
    return orders.sort_by_value(_t(spark, folder, "pedidos"))

ORDERS_BY_VALUE_SQL = ORDER_VALUE_SQL + """
ORDER BY valor_total DESC NULLS LAST
"""


def top_orders_by_value(spark: SparkSession, folder: str) -> DataFrame:
    """The ten order rows with the largest value."""
    return orders.top_orders_by_value(_t(spark, folder, "pedidos"), K)

TOP_ORDERS_BY_VALUE_SQL = ORDER_VALUE_SQL + """
ORDER BY valor_total DESC NULLS LAST, id_pedido ASC LIMIT 10
"""


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Twenty unchanged order rows."""
    return orders.preview(_t(spark, folder, "pedidos"), 20)


def row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of order rows."""
    return orders.row_count(_t(spark, folder, "pedidos"))

ORDER_ROW_COUNT_SQL = """
SELECT COUNT(*) AS linhas FROM pedidos
"""


def sales_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Order count and value per state and year."""
    return orders.sales_by_state(_t(spark, folder, "pedidos"))

SALES_BY_STATE_SQL = """
SELECT uf, CAST(year(data_criacao) AS INTEGER) AS ano, COUNT(*) AS pedidos,
       CAST(SUM(CAST(valor_unitario * quantidade AS DECIMAL(38,2))) AS DECIMAL(38,2)) AS valor_total
FROM pedidos GROUP BY uf, ano
"""


def approx_top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate ten largest customers by order value."""
    return approx.approx_top_customers(_t(spark, folder, "pedidos"), K)


def filter_declined(spark: SparkSession, folder: str) -> DataFrame:
    """Declined payments."""
    return payments.filter_declined(_t(spark, folder, "pagamentos"))

DECLINED_PAYMENTS_SQL = """
SELECT * FROM pagamentos WHERE status = false
"""


def filter_legitimate(spark: SparkSession, folder: str) -> DataFrame:
    """Payments judged legitimate."""
    return payments.filter_legitimate(_t(spark, folder, "pagamentos"))

LEGITIMATE_PAYMENTS_SQL = """
SELECT * FROM pagamentos WHERE avaliacao_fraude.fraude = false
"""


def join_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Each order row paired with each payment of the same order id."""
    return payments.join_payments(_t(spark, folder, "pedidos"), _t(spark, folder, "pagamentos"))

ORDERS_WITH_PAYMENTS_SQL = """
SELECT o.id_pedido, o.produto, o.valor_unitario, o.quantidade, o.data_criacao, o.uf, o.id_cliente,
       p.forma_pagamento, p.valor_pagamento, p.status, p.data_processamento, p.avaliacao_fraude
FROM pedidos o JOIN pagamentos p ON o.id_pedido = p.id_pedido
"""


def payment_value_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Approved payments whose amount differs from the order value."""
    return payments.payment_value_mismatch(_t(spark, folder, "pedidos"), _t(spark, folder, "pagamentos"))

PAYMENT_VALUE_MISMATCH_SQL = """
SELECT o.id_pedido, p.forma_pagamento, CAST(o.valor_unitario * o.quantidade AS DECIMAL(38,2)) AS valor_total,
       p.valor_pagamento,
       CAST(p.valor_pagamento - CAST(o.valor_unitario * o.quantidade AS DECIMAL(38,2)) AS DECIMAL(38,2)) AS diferenca
FROM pedidos o JOIN pagamentos p ON o.id_pedido = p.id_pedido
WHERE p.status = true AND o.valor_unitario IS NOT NULL AND o.quantidade IS NOT NULL
  AND p.valor_pagamento IS NOT NULL
  AND p.valor_pagamento <> CAST(o.valor_unitario * o.quantidade AS DECIMAL(38,2))
"""


def bonus_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Half the salary for staff whose code is exactly '101'."""
    return staff.add_bonus_exact(_t(spark, folder, "funcionarios"), "101", 0.5)

BONUS_EXACT_SQL = """
SELECT *, CASE WHEN cod_bonus = '101' THEN salario * 0.5 ELSE 0.0 END AS valor_bonus FROM funcionarios
"""


def bonus_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """Half the salary for staff whose code reads as the integer 101."""
    return staff.add_bonus_numeric(_t(spark, folder, "funcionarios"), 101, 0.5)

BONUS_NUMERIC_SQL = """
SELECT *, CASE WHEN regexp_full_match(cod_bonus, '\\s*[+-]?[0-9]+\\s*')
                    AND TRY_CAST(trim(cod_bonus) AS BIGINT) = 101
               THEN salario * 0.5 ELSE 0.0 END AS valor_bonus
FROM funcionarios
"""


def bonus_payroll_by_title(spark: SparkSession, folder: str) -> DataFrame:
    """Bonus paid per job title under the exact-code rule."""
    return staff.bonus_payroll_by_title(_t(spark, folder, "funcionarios"), "101", 0.5)

BONUS_PAYROLL_BY_TITLE_SQL = """
SELECT cargo, COUNT(*) AS pessoas, COUNT(*) FILTER (WHERE cod_bonus = '101') AS com_bonus,
       SUM(valor_bonus) AS total_bonus
FROM (""" + BONUS_EXACT_SQL + """) b GROUP BY cargo
"""


def sales_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Order count, quantity and value per product."""
    return orders.sales_by_product(_t(spark, folder, "pedidos"))


SALES_BY_PRODUCT_SQL = """
SELECT produto, COUNT(*) AS pedidos, SUM(quantidade) AS quantidade,
       CAST(SUM(CAST(valor_unitario * quantidade AS DECIMAL(38,2))) AS DECIMAL(38,2)) AS valor_total
FROM pedidos GROUP BY produto
"""


def orders_without_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Order rows that have no payment at all."""
    return payments.orders_without_payment(_t(spark, folder, "pedidos"), _t(spark, folder, "pagamentos"))


ORDERS_WITHOUT_PAYMENT_SQL = """
SELECT * FROM pedidos o WHERE NOT EXISTS (SELECT 1 FROM pagamentos p WHERE p.id_pedido = o.id_pedido)
"""


def approval_after_decline(spark: SparkSession, folder: str) -> DataFrame:
    """Orders approved after a declined payment, with the wait."""
    return payments.approval_after_decline(_t(spark, folder, "pagamentos"))


APPROVAL_AFTER_DECLINE_SQL = """
WITH declined AS (
  SELECT id_pedido, MIN(data_processamento) AS primeira_recusa FROM pagamentos
  WHERE status = false AND data_processamento IS NOT NULL GROUP BY id_pedido)
SELECT d.id_pedido, d.primeira_recusa, MIN(p.data_processamento) AS aprovacao,
       (epoch_us(MIN(p.data_processamento)) - epoch_us(d.primeira_recusa)) / 1000000.0 AS espera_segundos
FROM declined d JOIN pagamentos p ON p.id_pedido = d.id_pedido
WHERE p.status = true AND p.data_processamento > d.primeira_recusa
GROUP BY d.id_pedido, d.primeira_recusa
"""


def payment_method_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Payments, approvals, declines and decline rate per method and month."""
    return payments.payment_method_mix(_t(spark, folder, "pagamentos"))


PAYMENT_METHOD_MIX_SQL = """
SELECT forma_pagamento, strftime(data_processamento, '%Y-%m') AS mes, COUNT(*) AS pagamentos,
       COUNT(*) FILTER (WHERE status = true) AS aprovados,
       COUNT(*) FILTER (WHERE status = false) AS recusados,
       CASE WHEN COUNT(*) FILTER (WHERE status IS NOT NULL) > 0
            THEN COUNT(*) FILTER (WHERE status = false) / COUNT(*) FILTER (WHERE status IS NOT NULL) END AS taxa_recusa,
       CAST(SUM(valor_pagamento) FILTER (WHERE status = true) AS DECIMAL(38,2)) AS valor_aprovado
FROM pagamentos GROUP BY forma_pagamento, mes
"""


def customer_recency(spark: SparkSession, folder: str) -> DataFrame:
    """Latest order time, order count and value per customer."""
    return orders.customer_recency(_t(spark, folder, "pedidos"))


CUSTOMER_RECENCY_SQL = """
SELECT id_cliente, MAX(data_criacao) AS ultimo_pedido, COUNT(*) AS pedidos,
       CAST(SUM(CAST(valor_unitario * quantidade AS DECIMAL(38,2))) AS DECIMAL(38,2)) AS valor_total
FROM pedidos GROUP BY id_cliente
"""


def monthly_sales_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Order count and value per state and calendar month."""
    return orders.monthly_sales_by_state(_t(spark, folder, "pedidos"))


MONTHLY_SALES_BY_STATE_SQL = """
SELECT uf, strftime(data_criacao, '%Y-%m') AS mes, COUNT(*) AS pedidos,
       CAST(SUM(CAST(valor_unitario * quantidade AS DECIMAL(38,2))) AS DECIMAL(38,2)) AS valor_total
FROM pedidos GROUP BY uf, mes
"""


def order_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Order ids stored in more than one distinct version."""
    return orders.order_corrections(_t(spark, folder, "pedidos"))


ORDER_CORRECTIONS_SQL = """
SELECT id_pedido, COUNT(*) AS versoes, SUM(n) AS linhas FROM (
  SELECT id_pedido, produto, valor_unitario, quantidade, data_criacao, uf, id_cliente, COUNT(*) AS n
  FROM pedidos GROUP BY ALL)
GROUP BY id_pedido HAVING COUNT(*) > 1
"""


def cohort_order_value(spark: SparkSession, folder: str) -> DataFrame:
    """Order value by first-order cohort and months since the first order."""
    return orders.cohort_order_value(_t(spark, folder, "pedidos"))


COHORT_ORDER_VALUE_SQL = """
WITH known AS (
  SELECT id_cliente, date_trunc('month', data_criacao) AS mes,
         CAST(valor_unitario * quantidade AS DECIMAL(38,2)) AS v
  FROM pedidos WHERE id_cliente IS NOT NULL AND data_criacao IS NOT NULL),
first AS (SELECT id_cliente, MIN(mes) AS coorte FROM known GROUP BY id_cliente)
SELECT strftime(f.coorte, '%Y-%m') AS coorte,
       CAST(date_diff('month', f.coorte, k.mes) AS INTEGER) AS meses,
       COUNT(DISTINCT k.id_cliente) AS clientes, COUNT(*) AS pedidos,
       CAST(SUM(k.v) AS DECIMAL(38,2)) AS valor_total
FROM known k JOIN first f ON k.id_cliente = f.id_cliente
GROUP BY 1, 2
"""


# Readers over the raw-line tables ----------------------------------------


def scan_csv_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Every order file read leniently with the declared schema."""
    return orders_csv.scan_orders(_t(spark, folder, "pedidos_csv"))


def scan_csv_typed(spark: SparkSession, folder: str) -> DataFrame:
    """The order files of 2025-01 read with the declared schema."""
    return orders_csv.scan_orders_month(_t(spark, folder, "pedidos_csv"), "2025-01")


def scan_permissive(spark: SparkSession, folder: str) -> DataFrame:
    """Lenient order read keeping the text of malformed lines."""
    return orders_csv.scan_orders_permissive(_t(spark, folder, "pedidos_csv"))


def scan_csv_by_header(spark: SparkSession, folder: str) -> DataFrame:
    """Every order file read by its own header names, whatever its column order."""
    return orders_csv.scan_orders_by_header(_t(spark, folder, "pedidos_csv"))


def scan_failfast(spark: SparkSession, folder: str) -> DataFrame:
    """Strict order read; raises on the first malformed line."""
    staging = new_folder(spark, "pedidos-validados")
    return orders_csv.scan_orders_strict(_t(spark, folder, "pedidos_csv_limpos"), staging=staging)


def scan_guarded(spark: SparkSession, folder: str) -> DataFrame:
    """Data lines per order file, warning on empty files."""
    return orders_csv.order_file_summary(jobs.load_lines(spark, _settings(folder), "pedidos"))


def quarantine_bad_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed order lines with their reason, written to a quarantine folder."""
    bad = orders_csv.malformed_order_lines(_t(spark, folder, "pedidos_csv"))
    out = sinks.write_parquet_overwrite(bad, new_folder(spark, "quarentena-pedidos"))
    return spark.read.parquet(out)


def late_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Valid and late lines per order file."""
    return orders_csv.late_order_lines(_t(spark, folder, "pedidos_csv"))


def check_order_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Each order file's header checked against the declared column order."""
    return orders_csv.check_order_headers(_t(spark, folder, "pedidos_csv"))


def scan_csv_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """Order files read with names from the header and inferred types."""
    return infer_csv(spark, _t(spark, folder, "pedidos_csv"), sep=";", header=True)


def scan_json_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Customer JSON Lines read leniently with the declared schema."""
    return json_lines.scan_customers(_t(spark, folder, "clientes_json"))


def scan_json_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """Customer JSON Lines read with an inferred schema."""
    return infer_json(spark, _t(spark, folder, "clientes_json"))


def scan_json_nested(spark: SparkSession, folder: str) -> DataFrame:
    """Payment JSON Lines read with the nested declared schema."""
    return json_lines.scan_payments(_t(spark, folder, "pagamentos_json"))


def scan_csv_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Staff CSV read with codes kept as text."""
    return staff_csv.scan_staff(_t(spark, folder, "funcionarios_csv"))


def validate_customer_file(spark: SparkSession, folder: str) -> DataFrame:
    """Validation summary per customer file."""
    return json_lines.validate_customer_files(_t(spark, folder, "clientes_json"))


def validate_payment_file(spark: SparkSession, folder: str) -> DataFrame:
    """Validation summary per payment file."""
    return json_lines.validate_payment_files(_t(spark, folder, "pagamentos_json"))


def describe_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Columns and types of the declared customer read."""
    return checks.describe_schema(spark, json_lines.scan_customers(_t(spark, folder, "clientes_json")))


def audit_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Staff text values that a numeric reading would change."""
    return staff.audit_inference(staff_csv.scan_staff(_t(spark, folder, "funcionarios_csv")))


def compare_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Customers parsed from the raw files against the typed customer table."""
    actual = json_lines.scan_customers(_t(spark, folder, "clientes_json"))
    expected = _t(spark, folder, "clientes").select(*actual.columns)
    return checks.compare_tables(actual, expected)


# Sinks --------------------------------------------------------------------


def sink_parquet_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Payments written twice to one Parquet folder, read back."""
    target = new_folder(spark, "pagamentos-parquet")
    pays = _t(spark, folder, "pagamentos")
    sinks.write_parquet_overwrite(pays, target)
    sinks.write_parquet_overwrite(pays, target)
    return spark.read.parquet(target)

PAYMENTS_SQL = """
SELECT * FROM pagamentos
"""


def inspect_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Orders written to Parquet, read back and described per column."""
    target = sinks.write_parquet_overwrite(_t(spark, folder, "pedidos"), new_folder(spark, "pedidos-parquet"))
    return sinks.inspect_parquet(spark, target)

ORDER_COLUMN_PROFILE_SQL = """
SELECT coluna, tipo, linhas, nulos FROM (
  SELECT 'id_pedido' AS coluna, 'string' AS tipo, COUNT(*) AS linhas, COUNT(*) - COUNT(id_pedido) AS nulos FROM pedidos
  UNION ALL SELECT 'produto', 'string', COUNT(*), COUNT(*) - COUNT(produto) FROM pedidos
  UNION ALL SELECT 'valor_unitario', 'decimal(12,2)', COUNT(*), COUNT(*) - COUNT(valor_unitario) FROM pedidos
  UNION ALL SELECT 'quantidade', 'bigint', COUNT(*), COUNT(*) - COUNT(quantidade) FROM pedidos
  UNION ALL SELECT 'data_criacao', 'timestamp_ntz', COUNT(*), COUNT(*) - COUNT(data_criacao) FROM pedidos
  UNION ALL SELECT 'uf', 'string', COUNT(*), COUNT(*) - COUNT(uf) FROM pedidos
  UNION ALL SELECT 'id_cliente', 'bigint', COUNT(*), COUNT(*) - COUNT(id_cliente) FROM pedidos)
"""


# Configured jobs ----------------------------------------------------------


def job_top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Strict top-customers job; fails on malformed order lines."""
    paths = {"pedidos": table_path(folder, "pedidos_csv_limpos"), "output": new_folder(spark, "top-clientes")}
    out = jobs.run_top_customers(spark, _settings(folder, **paths), K)
    return spark.read.parquet(out)


def job_top_customers_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Top-customers job that quarantines malformed order lines."""
    settings = _settings(
        folder,
        output=new_folder(spark, "top-clientes"),
        quarantine=new_folder(spark, "quarentena-pedidos"),
    )
    out, _ = jobs.run_top_customers_quarantine(spark, settings, K)
    return spark.read.parquet(out)


def job_declined_legitimate(spark: SparkSession, folder: str) -> DataFrame:
    """Declined-but-legitimate job from the raw order and payment files."""
    out = jobs.run_declined_legitimate(spark, _settings(folder, output=new_folder(spark, "recusados")), YEAR)
    return spark.read.parquet(out)


def job_bonus_declared(spark: SparkSession, folder: str) -> DataFrame:
    """Bonus run over the staff CSV with codes as text."""
    out = jobs.run_bonus_declared(spark, _settings(folder, output=new_folder(spark, "bonus")), "101", 0.5)
    return spark.read.parquet(out)


def job_bonus_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """Bonus run over the staff CSV with inferred types."""
    out = jobs.run_bonus_inferred(spark, _settings(folder, output=new_folder(spark, "bonus-inferido")), 101, 0.5)
    return spark.read.parquet(out)


def job_ingest_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Raw customer files to a typed table with quarantine."""
    settings = _settings(
        folder, output=new_folder(spark, "clientes"), quarantine=new_folder(spark, "quarentena-clientes")
    )
    table, _ = jobs.run_ingest_customers(spark, settings)
    return spark.read.parquet(table)


def job_ingest_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Raw payment files to a typed table with quarantine."""
    settings = _settings(
        folder, output=new_folder(spark, "pagamentos"), quarantine=new_folder(spark, "quarentena-pagamentos")
    )
    table, _ = jobs.run_ingest_payments(spark, settings)
    return spark.read.parquet(table)


def upsert_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Raw customer files merged into a customer table keyed by id."""
    return jobs.merge_customers(spark, _settings(folder, table=new_folder(spark, "tabela-clientes")))


def upsert_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order files merged into an order table keyed by order id."""
    return jobs.merge_orders(spark, _settings(folder, table=new_folder(spark, "tabela-pedidos")))


def job_settle_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order value against approved payments, one row per order id of either side."""
    settings = _settings(folder, output=new_folder(spark, "acerto"), quarantine=new_folder(spark, "quarentena-acerto"))
    return spark.read.parquet(ledger.run_settle_orders(spark, settings))


def job_customer_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Current details, investments, purchase and payment history of every customer."""
    return spark.read.parquet(ledger.run_customer_profile(spark, _settings(folder, output=new_folder(spark, "perfil"))))


# DuckDB statements of the raw-line readers ---------------------------------

# Order lines parsed by position, with the reason a line is malformed.
ORDER_LINES_SQL = r"""
WITH cleaned AS (
  SELECT arquivo, linha, texto, regexp_replace(texto, '\r$', '') AS t FROM pedidos_csv),
data AS (
  SELECT *, string_split(t, ';') AS f FROM cleaned WHERE linha > 1 AND t <> ''),
parsed AS (
  SELECT arquivo, linha, texto, t, len(f) AS n, f[3] AS f3, f[4] AS f4, f[5] AS f5, f[7] AS f7,
    NULLIF(f[1], '') AS id_pedido,
    NULLIF(f[2], '') AS produto,
    CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(f[3] AS DECIMAL(12,2)) END AS valor_unitario,
    CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS quantidade,
    CASE WHEN regexp_full_match(f[5], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN TRY_CAST(f[5] AS TIMESTAMP) END AS data_criacao,
    NULLIF(f[6], '') AS uf,
    CASE WHEN regexp_full_match(f[7], '[+-]?[0-9]+') THEN TRY_CAST(f[7] AS BIGINT) END AS id_cliente
  FROM data),
order_lines AS (
  SELECT *,
    CASE WHEN n <> 7 THEN 'campos'
         WHEN (f3 <> '' AND valor_unitario IS NULL) OR (f4 <> '' AND quantidade IS NULL)
           OR (f5 <> '' AND data_criacao IS NULL) OR (f7 <> '' AND id_cliente IS NULL) THEN 'tipo'
    END AS motivo
  FROM parsed)
"""

ORDER_FILE_COLUMNS_SQL = "id_pedido, produto, valor_unitario, quantidade, data_criacao, uf, id_cliente"

ORDER_FILES_SQL = ORDER_LINES_SQL + "SELECT " + ORDER_FILE_COLUMNS_SQL + " FROM order_lines"

ORDER_FILES_2025_01_SQL = (
    ORDER_LINES_SQL
    + "SELECT " + ORDER_FILE_COLUMNS_SQL
    + " FROM order_lines WHERE regexp_matches(arquivo, '2025-01[^/]*$')"
)

ORDER_FILES_PERMISSIVE_SQL = (
    ORDER_LINES_SQL
    + "SELECT " + ORDER_FILE_COLUMNS_SQL
    + ", CASE WHEN motivo IS NOT NULL THEN t END AS linha_invalida FROM order_lines"
)

MALFORMED_ORDER_LINES_SQL = ORDER_LINES_SQL + "SELECT arquivo, linha, texto, motivo FROM order_lines WHERE motivo IS NOT NULL"

ORDER_FILE_DATA_LINES_SQL = r"""
SELECT arquivo,
       COUNT(*) FILTER (WHERE linha > 1 AND regexp_replace(texto, '\r$', '') <> '') AS linhas_dados,
       COUNT(*) FILTER (WHERE linha > 1 AND regexp_replace(texto, '\r$', '') <> '') = 0 AS vazio
FROM pedidos_csv GROUP BY arquivo
"""

LATE_ORDER_LINES_SQL = ORDER_LINES_SQL + r"""
, files AS (SELECT DISTINCT arquivo FROM pedidos_csv)
SELECT f.arquivo,
       COUNT(o.linha) FILTER (WHERE o.motivo IS NULL) AS validas,
       COUNT(o.linha) FILTER (WHERE o.motivo IS NULL AND o.data_criacao <
           CAST(regexp_extract(f.arquivo, '([0-9]{4}-[0-9]{2})[^/]*$', 1) || '-01 00:00:00' AS TIMESTAMP)) AS atrasadas
FROM files f LEFT JOIN order_lines o ON o.arquivo = f.arquivo
GROUP BY f.arquivo
"""

ORDER_HEADERS_SQL = r"""
SELECT arquivo, texto AS cabecalho,
       list_transform(string_split(regexp_replace(regexp_replace(texto, '\r$', ''), '^' || chr(65279), ''), ';'),
                      lambda x: lower(trim(x)))
         = ['id_pedido', 'produto', 'valor_unitario', 'quantidade', 'data_criacao', 'uf', 'id_cliente'] AS conforme
FROM pedidos_csv WHERE linha = 1
"""

# Customer lines: blank lines skipped, broken lines all null, fields typed by
# their JSON type.
CUSTOMER_LINES_SQL = r"""
WITH nonblank AS (
  SELECT arquivo, linha, texto,
         CASE WHEN json_valid(texto) THEN json_type(texto) = 'OBJECT' ELSE false END AS ok
  FROM clientes_json WHERE NOT regexp_full_match(texto, '\s*')),
customer_lines AS (
  SELECT arquivo, linha, texto, ok,
    CASE WHEN ok AND json_type(texto, '$.id') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(texto, '$.id') AS BIGINT) END AS id,
    CASE WHEN ok AND json_type(texto, '$.nome') = 'VARCHAR' THEN json_extract_string(texto, '$.nome') END AS nome,
    CASE WHEN ok AND json_type(texto, '$.data_nasc') = 'VARCHAR'
              AND regexp_full_match(json_extract_string(texto, '$.data_nasc'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN TRY_CAST(json_extract_string(texto, '$.data_nasc') AS DATE) END AS data_nasc,
    CASE WHEN ok AND json_type(texto, '$.cpf') = 'VARCHAR' THEN json_extract_string(texto, '$.cpf') END AS cpf,
    CASE WHEN ok AND json_type(texto, '$.email') = 'VARCHAR' THEN json_extract_string(texto, '$.email') END AS email,
    CASE WHEN ok AND json_type(texto, '$.interesses') = 'ARRAY'
              AND coalesce(list_bool_and(list_transform(json_type(texto, '$.interesses[*]'),
                                                        lambda t: t IN ('VARCHAR', 'NULL'))), true)
         THEN CAST(json_extract(texto, '$.interesses') AS VARCHAR[]) END AS interesses
  FROM nonblank)
"""

CUSTOMER_FILES_SQL = CUSTOMER_LINES_SQL + "SELECT id, nome, data_nasc, cpf, email, interesses FROM customer_lines"

CUSTOMER_FILE_ROWS_SQL = (
    CUSTOMER_LINES_SQL
    + "SELECT arquivo, linha, id, nome, data_nasc, cpf, email, interesses FROM customer_lines WHERE ok"
)

PAYMENT_LINES_SQL = r"""
WITH nonblank AS (
  SELECT arquivo, linha, texto,
         CASE WHEN json_valid(texto) THEN json_type(texto) = 'OBJECT' ELSE false END AS ok
  FROM pagamentos_json WHERE NOT regexp_full_match(texto, '\s*')),
payment_lines AS (
  SELECT arquivo, linha, texto, ok,
    CASE WHEN ok AND json_type(texto, '$.id_pedido') = 'VARCHAR' THEN json_extract_string(texto, '$.id_pedido') END AS id_pedido,
    CASE WHEN ok AND json_type(texto, '$.forma_pagamento') = 'VARCHAR' THEN json_extract_string(texto, '$.forma_pagamento') END AS forma_pagamento,
    CASE WHEN ok AND json_type(texto, '$.valor_pagamento') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
         THEN TRY_CAST(CAST(json_extract(texto, '$.valor_pagamento') AS VARCHAR) AS DECIMAL(12,2)) END AS valor_pagamento,
    CASE WHEN ok AND json_type(texto, '$.status') = 'BOOLEAN' THEN CAST(json_extract(texto, '$.status') AS BOOLEAN) END AS status,
    CASE WHEN ok AND json_type(texto, '$.data_processamento') = 'VARCHAR'
              AND regexp_full_match(json_extract_string(texto, '$.data_processamento'),
                                    '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}')
         THEN TRY_CAST(json_extract_string(texto, '$.data_processamento') AS TIMESTAMP) END AS data_processamento,
    CASE WHEN ok AND json_type(texto, '$.avaliacao_fraude') = 'OBJECT' THEN struct_pack(
      fraude := CASE WHEN json_type(texto, '$.avaliacao_fraude.fraude') = 'BOOLEAN'
                     THEN CAST(json_extract(texto, '$.avaliacao_fraude.fraude') AS BOOLEAN) END,
      score := CASE WHEN json_type(texto, '$.avaliacao_fraude.score') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                    THEN CAST(json_extract(texto, '$.avaliacao_fraude.score') AS DOUBLE) END) END AS avaliacao_fraude
  FROM nonblank)
"""

PAYMENT_FILES_SQL = (
    PAYMENT_LINES_SQL
    + "SELECT id_pedido, forma_pagamento, valor_pagamento, status, data_processamento, avaliacao_fraude FROM payment_lines"
)

PAYMENT_FILE_ROWS_SQL = (
    PAYMENT_LINES_SQL
    + "SELECT arquivo, linha, id_pedido, forma_pagamento, valor_pagamento, status, data_processamento, avaliacao_fraude"
    + " FROM payment_lines WHERE ok"
)

DECLINED_LEGITIMATE_FROM_FILES_SQL = (
    ORDER_LINES_SQL.rstrip()
    + ", pay AS (" + PAYMENT_LINES_SQL.strip()
    + " SELECT * FROM payment_lines)"
    + r"""
SELECT o.uf, p.forma_pagamento, CAST(o.valor_unitario * o.quantidade AS DECIMAL(38,2)) AS valor_total, o.data_criacao
FROM order_lines o JOIN pay p ON o.id_pedido = p.id_pedido
WHERE o.data_criacao >= TIMESTAMP '2025-01-01 00:00:00' AND o.data_criacao < TIMESTAMP '2026-01-01 00:00:00'
  AND p.status = false AND p.avaliacao_fraude.fraude = false
"""
)

UPSERT_CUSTOMERS_SQL = CUSTOMER_LINES_SQL + r"""
SELECT id, nome, data_nasc, cpf, email, interesses FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY arquivo DESC, linha DESC) AS rn
  FROM customer_lines WHERE ok AND id IS NOT NULL) WHERE rn = 1
"""

UPSERT_ORDERS_SQL = ORDER_LINES_SQL + r"""
SELECT id_pedido, produto, valor_unitario, quantidade, data_criacao, uf, id_cliente FROM (
  SELECT *, row_number() OVER (
      PARTITION BY id_pedido
      ORDER BY regexp_extract(arquivo, '([0-9]{4}-[0-9]{2})[^/]*$', 1) DESC,
               TRY_CAST(regexp_extract(arquivo, '-([0-9]+)\.[^/]*$', 1) AS INTEGER) DESC,
               linha DESC, arquivo DESC) AS rn
  FROM order_lines WHERE motivo IS NULL AND id_pedido IS NOT NULL) WHERE rn = 1
"""

COMPARE_CUSTOMERS_SQL = CUSTOMER_LINES_SQL + r"""
, tagged AS (
  SELECT id, nome, data_nasc, cpf, email, interesses, 1 AS s FROM customer_lines
  UNION ALL
  SELECT id, nome, data_nasc, cpf, email, interesses, -1 AS s FROM clientes)
SELECT id, nome, data_nasc, cpf, email, interesses,
       CASE WHEN SUM(s) > 0 THEN 'actual' ELSE 'expected' END AS lado, CAST(abs(SUM(s)) AS BIGINT) AS n
FROM tagged GROUP BY ALL HAVING SUM(s) <> 0
"""

VALID_ORDER_LINES_SQL = (
    ORDER_LINES_SQL + "SELECT arquivo, linha, " + ORDER_FILE_COLUMNS_SQL + " FROM order_lines WHERE motivo IS NULL"
)

VALIDATE_CUSTOMER_FILES_SQL = r"""
WITH all_lines AS (
  SELECT arquivo, texto, regexp_full_match(texto, '\s*') AS vazia,
         CASE WHEN regexp_full_match(texto, '\s*') THEN false
              WHEN json_valid(texto) THEN json_type(texto) <> 'OBJECT' ELSE true END AS quebrada
  FROM clientes_json),
objs AS (
  SELECT arquivo,
         CASE WHEN NOT json_valid(texto) THEN NULL
              WHEN json_type(texto, '$.id') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(texto, '$.id') AS BIGINT) END AS id
  FROM all_lines WHERE NOT vazia AND NOT quebrada),
repeated AS (
  SELECT arquivo, COUNT(*) AS ids_repetidos FROM (
    SELECT arquivo, id FROM objs WHERE id IS NOT NULL GROUP BY arquivo, id HAVING COUNT(*) > 1) GROUP BY arquivo),
without_id AS (SELECT arquivo, COUNT(*) FILTER (WHERE id IS NULL) AS sem_id FROM objs GROUP BY arquivo),
base AS (
  SELECT arquivo, COUNT(*) AS linhas, COUNT(*) FILTER (WHERE vazia) AS vazias,
         COUNT(*) FILTER (WHERE quebrada) AS invalidas
  FROM all_lines GROUP BY arquivo)
SELECT b.arquivo, b.linhas, b.vazias, b.invalidas, COALESCE(w.sem_id, 0) AS sem_id,
       COALESCE(r.ids_repetidos, 0) AS ids_repetidos
FROM base b LEFT JOIN without_id w USING (arquivo) LEFT JOIN repeated r USING (arquivo)
"""

VALIDATE_PAYMENT_FILES_SQL = r"""
WITH all_lines AS (
  SELECT arquivo, texto, regexp_full_match(texto, '\s*') AS vazia,
         CASE WHEN regexp_full_match(texto, '\s*') THEN false
              WHEN json_valid(texto) THEN json_type(texto) <> 'OBJECT' ELSE true END AS quebrada
  FROM pagamentos_json),
objs AS (
  SELECT arquivo, texto,
         CASE WHEN json_valid(texto) THEN json_type(texto, '$.status') END IS DISTINCT FROM 'BOOLEAN' AS sem_status,
         CASE WHEN json_valid(texto) THEN json_type(texto, '$.avaliacao_fraude') END IS DISTINCT FROM 'OBJECT'
           OR CASE WHEN json_valid(texto) THEN json_type(texto, '$.avaliacao_fraude.fraude') END
              IS DISTINCT FROM 'BOOLEAN' AS sem_avaliacao
  FROM all_lines WHERE NOT vazia AND NOT quebrada),
obj_counts AS (
  SELECT arquivo, COUNT(*) FILTER (WHERE sem_status) AS sem_status,
         COUNT(*) FILTER (WHERE sem_avaliacao) AS sem_avaliacao,
         COUNT(*) - COUNT(DISTINCT texto) AS repetidas
  FROM objs GROUP BY arquivo),
base AS (
  SELECT arquivo, COUNT(*) AS linhas, COUNT(*) FILTER (WHERE vazia) AS vazias,
         COUNT(*) FILTER (WHERE quebrada) AS invalidas
  FROM all_lines GROUP BY arquivo)
SELECT b.arquivo, b.linhas, b.vazias, b.invalidas, COALESCE(o.sem_status, 0) AS sem_status,
       COALESCE(o.sem_avaliacao, 0) AS sem_avaliacao, COALESCE(o.repetidas, 0) AS repetidas
FROM base b LEFT JOIN obj_counts o USING (arquivo)
"""

DECLARED_CUSTOMER_COLUMNS_SQL = """
SELECT * FROM (VALUES ('id', 'bigint'), ('nome', 'string'), ('data_nasc', 'date'), ('cpf', 'string'),
                      ('email', 'string'), ('interesses', 'array<string>')) AS t(coluna, tipo)
"""

# Staff CSV lines: quoted fields may hold commas and '""' for one quote.
STAFF_LINES_SQL = r"""
WITH data AS (
  SELECT arquivo, linha, regexp_replace(texto, '\r$', '') AS t FROM funcionarios_csv WHERE linha > 1),
split AS (
  SELECT arquivo, linha, regexp_extract_all(t, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1) AS raw
  FROM data WHERE t <> ''),
fields AS (
  SELECT arquivo, linha,
         list_transform(raw, lambda x: CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END) AS f
  FROM split),
staff_lines AS (
  SELECT arquivo, linha,
    CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS id,
    NULLIF(f[2], '') AS nome,
    NULLIF(f[3], '') AS cargo,
    TRY_CAST(NULLIF(f[4], '') AS DOUBLE) AS salario,
    NULLIF(f[5], '') AS cod_bonus
  FROM fields)
"""

STAFF_FILES_SQL = STAFF_LINES_SQL + "SELECT id, nome, cargo, salario, cod_bonus FROM staff_lines"

BONUS_FROM_STAFF_FILES_SQL = STAFF_LINES_SQL + """
SELECT id, nome, cargo, salario, cod_bonus,
       CASE WHEN cod_bonus = '101' THEN salario * 0.5 ELSE 0.0 END AS valor_bonus
FROM staff_lines
"""

INFERENCE_CHANGES_SQL = STAFF_LINES_SQL + r"""
, unpivoted AS (
  SELECT id, 'nome' AS coluna, nome AS texto_declarado FROM staff_lines
  UNION ALL SELECT id, 'cargo', cargo FROM staff_lines
  UNION ALL SELECT id, 'cod_bonus', cod_bonus FROM staff_lines)
SELECT id, coluna, texto_declarado, CAST(TRY_CAST(texto_declarado AS BIGINT) AS VARCHAR) AS texto_inferido
FROM unpivoted
WHERE regexp_full_match(texto_declarado, '[+-]?[0-9]+')
  AND TRY_CAST(texto_declarado AS BIGINT) IS NOT NULL
  AND CAST(TRY_CAST(texto_declarado AS BIGINT) AS VARCHAR) <> texto_declarado
"""

TOP_CUSTOMERS_FROM_VALID_LINES_SQL = (
    ORDER_LINES_SQL.rstrip()
    + ", customers AS (" + CUSTOMER_LINES_SQL.strip() + " SELECT * FROM customer_lines)"
    + """
, totals AS (
  SELECT id_cliente, CAST(SUM(CAST(valor_unitario * quantidade AS DECIMAL(38,2))) AS DECIMAL(38,2)) AS valor_total
  FROM order_lines WHERE motivo IS NULL GROUP BY id_cliente),
ranked AS (
  SELECT * FROM totals ORDER BY valor_total DESC NULLS LAST, id_cliente ASC NULLS LAST LIMIT 10)
SELECT r.id_cliente, c.nome, c.email, r.valor_total
FROM ranked r JOIN customers c ON r.id_cliente = c.id
"""
)

# Order lines with their fields in the declared order, by the header of their file.
REBOUND_ORDER_LINES_SQL = r"""
WITH headers AS (
  SELECT arquivo, list_transform(string_split(regexp_replace(regexp_replace(texto, '\r$', ''), '^' || chr(65279), ''), ';'),
                                 lambda x: lower(trim(x))) AS nomes
  FROM pedidos_csv WHERE linha = 1),
fields AS (
  SELECT arquivo, linha, texto, nomes, string_split(regexp_replace(texto, '\r$', ''), ';') AS f
  FROM pedidos_csv LEFT JOIN headers USING (arquivo)),
rebound AS (
  SELECT arquivo, linha, CASE WHEN linha = 1 OR f = [''] THEN texto ELSE
    array_to_string(list_transform(
      ['id_pedido', 'produto', 'valor_unitario', 'quantidade', 'data_criacao', 'uf', 'id_cliente'],
      lambda name: coalesce(f[list_position(nomes, name)], '')), ';')
    || CASE WHEN len(f) = len(nomes) THEN '' ELSE ';' END END AS texto
  FROM fields),
"""


def _by_header(statement: str) -> str:
    """A statement over order lines, for lines bound by the header of their file."""
    return REBOUND_ORDER_LINES_SQL + statement.strip().removeprefix("WITH ").replace("FROM pedidos_csv", "FROM rebound", 1)


ORDER_FILES_BY_HEADER_SQL = _by_header(ORDER_FILES_SQL)

SETTLEMENT_TABLES_SQL = (
    "WITH orders AS (" + _by_header(UPSERT_ORDERS_SQL) + "), payments AS (SELECT DISTINCT * FROM (" + PAYMENT_FILES_SQL + """)
  WHERE id_pedido IS NOT NULL),
paid AS (
  SELECT id_pedido, COUNT(*) AS pagamentos, COUNT(*) FILTER (WHERE NOT status) AS recusados,
         SUM(valor_pagamento) FILTER (WHERE status) AS aprovado, MAX(data_processamento) FILTER (WHERE status) AS ultima_aprovacao
  FROM payments GROUP BY id_pedido)
"""
)

SETTLE_ORDERS_SQL = SETTLEMENT_TABLES_SQL + """
SELECT id_pedido, o.id_pedido IS NOT NULL AS tem_pedido, CAST(valor_unitario * quantidade AS DECIMAL(38,2)) AS valor_total,
       COALESCE(pagamentos, 0) AS pagamentos, COALESCE(recusados, 0) AS recusados,
       CAST(COALESCE(aprovado, 0) AS DECIMAL(38,2)) AS valor_aprovado,
       CAST(valor_unitario * quantidade - COALESCE(aprovado, 0) AS DECIMAL(38,2)) AS saldo, ultima_aprovacao
FROM orders o FULL JOIN paid p USING (id_pedido)
"""

CUSTOMER_PROFILE_SQL = SETTLEMENT_TABLES_SQL + ", customers AS (" + CUSTOMER_LINES_SQL + """
  SELECT id, nome, email, interesses, CASE WHEN json_type(texto, '$.carteira_investimentos') = 'OBJECT' THEN
    COALESCE(list_sum(list_transform(json_extract(texto, '$.carteira_investimentos.*'), lambda x: CAST(x AS DECIMAL(18,2)))), 0) END AS investido
  FROM customer_lines WHERE ok AND id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY arquivo DESC, linha DESC) = 1),
favourites AS (
  SELECT id_cliente, upper(trim(produto)) AS produto FROM orders WHERE trim(produto) <> '' GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY id_cliente ORDER BY COUNT(*) DESC, upper(trim(produto))) = 1),
history AS (
  SELECT id_cliente, COUNT(*) AS pedidos, SUM(CAST(valor_unitario * quantidade AS DECIMAL(38,2))) AS valor_total,
         MIN(data_criacao) AS primeira_compra, MAX(data_criacao) AS ultima_compra, SUM(recusados) AS recusados
  FROM orders LEFT JOIN paid USING (id_pedido) GROUP BY id_cliente)
SELECT c.id, nome, email, interesses, CAST(investido AS DECIMAL(38,2)) AS investido, COALESCE(pedidos, 0) AS pedidos, valor_total,
       primeira_compra, ultima_compra, f.produto AS produto_preferido, CAST(COALESCE(recusados, 0) AS BIGINT) AS recusados
FROM customers c LEFT JOIN history h ON c.id = h.id_cliente LEFT JOIN favourites f ON c.id = f.id_cliente
"""
