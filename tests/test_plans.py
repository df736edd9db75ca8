"""Physical-plan properties the reports rely on at scale."""

from balcao.plans import table_queries as tq
from balcao.sources import orders_csv
from balcao.sources.tables import read_table


def plan_text(df) -> str:
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def optimized_text(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_top_customers_ranks_with_top_k_and_broadcasts_only_the_ranked_side(spark, tables):
    df = tq.report_top_customers(spark, tables["sf0.01"])
    plan = plan_text(df)
    assert "TakeOrderedAndProject" in plan
    assert "BroadcastHashJoin" in plan and "BuildLeft" in plan
    assert "partial_sum" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # Only the three order columns the report needs are read.
    assert "ReadSchema: struct<valor_unitario:decimal(12,2),quantidade:bigint,id_cliente:bigint>" in plan


def test_year_and_fraud_filters_reach_the_scan(spark, tables):
    df = tq.report_declined_legitimate(spark, tables["sf0.01"])
    plan = plan_text(df)
    assert "GreaterThanOrEqual(data_criacao,2025-01-01T00:00)" in plan
    assert "LessThan(data_criacao,2026-01-01T00:00)" in plan
    assert "Not(EqualTo(avaliacao_fraude.fraude,true))" in plan
    assert "Not(EqualTo(status,true))" in plan


def test_each_order_line_is_split_once(spark, tables):
    lines = read_table(spark, tables["sf0.001"], "pedidos_csv")
    for reader in (
        orders_csv.scan_orders,
        orders_csv.malformed_order_lines,
        orders_csv.scan_orders_permissive,
        orders_csv.valid_order_lines,
    ):
        assert optimized_text(reader(lines)).count("split(") == 1


def test_month_scan_filters_files_before_parsing(spark, tables):
    df = tq.scan_csv_typed(spark, tables["sf0.001"])
    text = optimized_text(df)
    generate = text.find("Generate")
    extract = text.rfind("regexp_extract")
    assert generate != -1 and extract > generate


def test_approximate_top_customers_sums_doubles(spark, tables):
    plan = plan_text(tq.approx_top_customers(spark, tables["sf0.01"]))
    assert "TakeOrderedAndProject" in plan and "HashAggregate" in plan and "decimal(38" not in plan
