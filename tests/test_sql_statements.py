"""Each query against a DuckDB statement of its result, on a regular and an odd data set."""

import pytest

from balcao.plans import account_queries as aq
from balcao.plans import table_queries as tq
from balcao.streaming import table_streams as ts
from tests.compare import diff_multisets, duck_rows, norm

CASES = {
    "job_customer_accounts": (aq.job_customer_accounts, aq.CUSTOMER_ACCOUNTS_SQL),
    "job_order_history": (aq.job_order_history, aq.ORDER_HISTORY_SQL),
    "customer_value_rank": (aq.customer_value_rank, aq.CUSTOMER_VALUE_RANK_SQL),
    "payment_sessions": (aq.payment_sessions, aq.PAYMENT_SESSIONS_SQL),
    "order_type_drift": (aq.order_type_drift, aq.ORDER_TYPE_DRIFT_SQL),
    "stream_unpaid_orders": (ts.stream_unpaid_orders, ts.UNPAID_ORDERS_SQL),
    "check_join_keys": (tq.check_join_keys, tq.JOIN_KEYS_SQL),
    "product_affinity": (tq.product_affinity, tq.PRODUCT_AFFINITY_SQL),
    "job_settle_orders": (tq.job_settle_orders, tq.SETTLE_ORDERS_SQL),
    "job_customer_profile": (tq.job_customer_profile, tq.CUSTOMER_PROFILE_SQL),
    "scan_csv_by_header": (tq.scan_csv_by_header, tq.ORDER_FILES_BY_HEADER_SQL),
    "report_top_customers": (tq.report_top_customers, tq.TOP_CUSTOMERS_SQL),
    "top_customers_by_year": (tq.top_customers_by_year, tq.TOP_CUSTOMERS_2025_SQL),
    "report_declined_legitimate": (tq.report_declined_legitimate, tq.DECLINED_LEGITIMATE_2025_SQL),
    "declined_legitimate_totals": (tq.declined_legitimate_totals, tq.DECLINED_LEGITIMATE_TOTALS_SQL),
    "order_value": (tq.order_value, tq.ORDER_VALUE_SQL),
    "customer_totals": (tq.customer_totals, tq.CUSTOMER_TOTALS_SQL),
    "top_k_customers": (tq.top_k_customers, tq.TOP_K_CUSTOMERS_SQL),
    "enrich_customers": (tq.enrich_customers, tq.ENRICH_CUSTOMERS_SQL),
    "filter_year": (tq.filter_year, tq.ORDERS_2025_SQL),
    "sort_by_value": (tq.sort_by_value, tq.ORDERS_BY_VALUE_SQL),
    "top_orders_by_value": (tq.top_orders_by_value, tq.TOP_ORDERS_BY_VALUE_SQL),
    "row_count": (tq.row_count, tq.ORDER_ROW_COUNT_SQL),
    "sales_by_state": (tq.sales_by_state, tq.SALES_BY_STATE_SQL),
    "sales_by_product": (tq.sales_by_product, tq.SALES_BY_PRODUCT_SQL),
    "orders_without_payment": (tq.orders_without_payment, tq.ORDERS_WITHOUT_PAYMENT_SQL),
    "approval_after_decline": (tq.approval_after_decline, tq.APPROVAL_AFTER_DECLINE_SQL),
    "payment_method_mix": (tq.payment_method_mix, tq.PAYMENT_METHOD_MIX_SQL),
    "customer_recency": (tq.customer_recency, tq.CUSTOMER_RECENCY_SQL),
    "monthly_sales_by_state": (tq.monthly_sales_by_state, tq.MONTHLY_SALES_BY_STATE_SQL),
    "order_corrections": (tq.order_corrections, tq.ORDER_CORRECTIONS_SQL),
    "cohort_order_value": (tq.cohort_order_value, tq.COHORT_ORDER_VALUE_SQL),
    "filter_declined": (tq.filter_declined, tq.DECLINED_PAYMENTS_SQL),
    "filter_legitimate": (tq.filter_legitimate, tq.LEGITIMATE_PAYMENTS_SQL),
    "join_payments": (tq.join_payments, tq.ORDERS_WITH_PAYMENTS_SQL),
    "payment_value_mismatch": (tq.payment_value_mismatch, tq.PAYMENT_VALUE_MISMATCH_SQL),
    "bonus_exact": (tq.bonus_exact, tq.BONUS_EXACT_SQL),
    "bonus_inferred": (tq.bonus_inferred, tq.BONUS_NUMERIC_SQL),
    "bonus_payroll_by_title": (tq.bonus_payroll_by_title, tq.BONUS_PAYROLL_BY_TITLE_SQL),
    "sink_parquet_overwrite": (tq.sink_parquet_overwrite, tq.PAYMENTS_SQL),
    "inspect_parquet": (tq.inspect_parquet, tq.ORDER_COLUMN_PROFILE_SQL),
    "scan_csv_directory": (tq.scan_csv_directory, tq.ORDER_FILES_SQL),
    "scan_csv_typed": (tq.scan_csv_typed, tq.ORDER_FILES_2025_01_SQL),
    "scan_permissive": (tq.scan_permissive, tq.ORDER_FILES_PERMISSIVE_SQL),
    "quarantine_bad_order_lines": (tq.quarantine_bad_order_lines, tq.MALFORMED_ORDER_LINES_SQL),
    "scan_guarded": (tq.scan_guarded, tq.ORDER_FILE_DATA_LINES_SQL),
    "late_order_lines": (tq.late_order_lines, tq.LATE_ORDER_LINES_SQL),
    "check_order_headers": (tq.check_order_headers, tq.ORDER_HEADERS_SQL),
    "scan_json_typed": (tq.scan_json_typed, tq.CUSTOMER_FILES_SQL),
    "scan_json_nested": (tq.scan_json_nested, tq.PAYMENT_FILES_SQL),
    "job_ingest_customers": (tq.job_ingest_customers, tq.CUSTOMER_FILE_ROWS_SQL),
    "job_ingest_payments": (tq.job_ingest_payments, tq.PAYMENT_FILE_ROWS_SQL),
    "job_declined_legitimate": (tq.job_declined_legitimate, tq.DECLINED_LEGITIMATE_FROM_FILES_SQL),
    "job_top_customers_quarantine": (tq.job_top_customers_quarantine, tq.TOP_CUSTOMERS_FROM_VALID_LINES_SQL),
    "upsert_customers": (tq.upsert_customers, tq.UPSERT_CUSTOMERS_SQL),
    "upsert_orders": (tq.upsert_orders, tq.UPSERT_ORDERS_SQL),
    "compare_tables": (tq.compare_tables, tq.COMPARE_CUSTOMERS_SQL),
    "validate_customer_file": (tq.validate_customer_file, tq.VALIDATE_CUSTOMER_FILES_SQL),
    "describe_schema": (tq.describe_schema, tq.DECLARED_CUSTOMER_COLUMNS_SQL),
    "scan_csv_codes": (tq.scan_csv_codes, tq.STAFF_FILES_SQL),
    "job_bonus_declared": (tq.job_bonus_declared, tq.BONUS_FROM_STAFF_FILES_SQL),
    "audit_inference": (tq.audit_inference, tq.INFERENCE_CHANGES_SQL),
    "validate_payment_file": (tq.validate_payment_file, tq.VALIDATE_PAYMENT_FILES_SQL),
    "stream_order_ingest": (ts.stream_order_ingest, tq.VALID_ORDER_LINES_SQL),
    "stream_payment_ingest": (ts.stream_payment_ingest, tq.PAYMENT_FILE_ROWS_SQL),
    "stream_customer_totals": (ts.stream_customer_totals, tq.CUSTOMER_TOTALS_SQL),
    "stream_top_customers": (ts.stream_top_customers, tq.TOP_K_CUSTOMERS_SQL),
    "stream_declined_legitimate": (ts.stream_declined_legitimate, tq.DECLINED_LEGITIMATE_2025_SQL),
}

# Queries whose row order is part of the result: the sort keys to compare.
ORDERED = {
    "top_k_customers": ["valor_total", "id_cliente"],
    "top_orders_by_value": ["valor_total", "id_pedido"],
    "sort_by_value": ["valor_total"],
    "stream_top_customers": None,
    "describe_schema": ["coluna"],
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_its_sql(spark, tables, name, scale):
    query, sql = CASES[name]
    folder = tables[scale]
    df = query(spark, folder)
    rows = df.collect()
    cols, expected = duck_rows(folder, sql)
    assert df.columns == cols
    only_spark, only_duck = diff_multisets([tuple(r) for r in rows], expected)
    assert not only_spark and not only_duck, (only_spark, only_duck)
    keys = ORDERED.get(name)
    if keys:
        got = [tuple(norm(r[k]) for k in keys) for r in rows]
        want = [tuple(norm(r[cols.index(k)]) for k in keys) for r in expected]
        assert got == want
