"""Tests that every job expressible in SQL exactly matches its reference query on sample and edge-case tables."""

import pytest

from aislewise.plans import (
    demand,
    demand_sql,
    ingest,
    ingest_sql,
    live,
    live_sql,
    marts,
    marts_sql,
    quality,
    quality_sql,
    recommendations,
    recommendations_sql,
    sales,
    sales_sql,
    standing,
    stock,
    stock_sql,
    training,
    training_sql,
    workflows,
    workflows_sql,
)
from tests.odd_tables import make_edge_case_tables, write_tables
from tests.support import assert_same_rows, data_dir, run_sql

SQL_BY_JOB = {
    ingest.stream_enrich: ingest_sql.STREAM_ENRICH,
    ingest.ingest_order_files: ingest_sql.INGEST_ORDER_FILES,
    ingest.stream_wait_for_headers: ingest_sql.STREAM_WAIT_FOR_HEADERS,
    ingest.decode_order_lines: ingest_sql.DECODE_ORDER_LINES,
    ingest.product_dimension: ingest_sql.PRODUCT_DIMENSION,
    ingest.order_header_snapshot: ingest_sql.ORDER_HEADER_SNAPSHOT,
    standing.backfill_order_lines: ingest_sql.BACKFILL_ORDER_LINES,
    ingest.backfill_set_aside: ingest_sql.BACKFILL_SET_ASIDE,
    ingest.unmatched_order_lines: ingest_sql.UNMATCHED_ORDER_LINES,
    ingest.unknown_products: ingest_sql.UNKNOWN_PRODUCTS,
    ingest.ingest_reconciliation: ingest_sql.INGEST_RECONCILIATION,
    ingest.evolve_fact_schema: ingest_sql.EVOLVE_FACT_SCHEMA,
    ingest.repair_unknown_products: ingest_sql.REPAIR_UNKNOWN_PRODUCTS,
    standing.sales_dashboard: sales_sql.SALES_DASHBOARD,
    standing.filter_fact_lines: sales_sql.FILTER_FACT_LINES,
    standing.sales_kpis: sales_sql.SALES_KPIS,
    sales.top_products: sales_sql.TOP_PRODUCTS,
    standing.department_share: sales_sql.DEPARTMENT_SHARE,
    sales.top_department_share: sales_sql.TOP_DEPARTMENT_SHARE,
    sales.department_facets: sales_sql.DEPARTMENT_FACETS,
    standing.orders_by_hour: sales_sql.ORDERS_BY_HOUR,
    standing.latest_lines: sales_sql.LATEST_LINES,
    standing.fact_sql: sales_sql.FACT_SQL,
    standing.quality_report: quality_sql.QUALITY_REPORT,
    quality.quality_overview: quality_sql.QUALITY_OVERVIEW,
    quality.column_completeness: quality_sql.COLUMN_COMPLETENESS,
    quality.oversized_baskets: quality_sql.OVERSIZED_BASKETS,
    quality.hyperactive_customers: quality_sql.HYPERACTIVE_CUSTOMERS,
    quality.daily_orders: quality_sql.DAILY_ORDERS,
    standing.data_freshness: quality_sql.DATA_FRESHNESS,
    quality.replayed_lines: quality_sql.REPLAYED_LINES,
    quality.ingest_throughput: quality_sql.INGEST_THROUGHPUT,
    marts.basket_size: marts_sql.BASKET_SIZE,
    marts.customer_profiles: marts_sql.CUSTOMER_PROFILES,
    marts.product_stats: marts_sql.PRODUCT_STATS,
    marts.department_performance: marts_sql.DEPARTMENT_PERFORMANCE,
    marts.temporal_patterns: marts_sql.TEMPORAL_PATTERNS,
    marts.customer_departments: marts_sql.CUSTOMER_DEPARTMENTS,
    marts.customer_top_products: marts_sql.CUSTOMER_TOP_PRODUCTS,
    marts.top_customers: marts_sql.TOP_CUSTOMERS,
    standing.popular_products: marts_sql.POPULAR_PRODUCTS,
    marts.customer_lookup: marts_sql.CUSTOMER_LOOKUP,
    marts.profile_export: marts_sql.PROFILE_EXPORT,
    training.resolve_product_name: training_sql.RESOLVE_PRODUCT_NAME,
    training.popular_pool: training_sql.POPULAR_POOL,
    training.positive_examples: training_sql.POSITIVE_EXAMPLES,
    training.impute_medians: training_sql.IMPUTE_MEDIANS,
    training.derive_features: training_sql.DERIVE_FEATURES,
    training.standardize_features: training_sql.STANDARDIZE_FEATURES,
    recommendations.recommendation_candidates: recommendations_sql.RECOMMENDATION_CANDIDATES,
    demand.demand_features: demand_sql.DEMAND_FEATURES,
    stock.stock_kpis: stock_sql.STOCK_KPIS,
    standing.stock_on_hand: stock_sql.STOCK_ON_HAND,
    stock.stream_stockout_alerts: stock_sql.STREAM_STOCKOUT_ALERTS,
    standing.stream_dashboard_selections: sales_sql.DASHBOARD_SELECTIONS,
    standing.export_query_result: sales_sql.PURCHASE_HISTORY,
    live.stream_live_dashboard: live_sql.STREAM_LIVE_DASHBOARD,
    live.stream_recent_lines: live_sql.STREAM_RECENT_LINES,
    live.stream_top_products: live_sql.STREAM_TOP_PRODUCTS,
    live.stream_daily_kpis: live_sql.STREAM_DAILY_KPIS,
    live.stream_ingest_throughput: live_sql.STREAM_INGEST_THROUGHPUT,
    live.stream_product_stats: live_sql.STREAM_PRODUCT_STATS,
    live.stream_anomaly_alerts: live_sql.STREAM_ANOMALY_ALERTS,
    workflows.topic_to_marts: workflows_sql.TOPIC_TO_MARTS,
    standing.incremental_profile_refresh: workflows_sql.INCREMENTAL_PROFILE_REFRESH,
}


def job_name(job):
    return job.__name__


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=job_name)
def test_matches_sql_on_sample_tables(spark, job):
    assert_same_rows(
        job(spark, data_dir("sf0.001")), run_sql(SQL_BY_JOB[job], data_dir("sf0.001"))
    )


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=job_name)
def test_matches_sql_on_edge_case_tables_without_broadcast(
    spark, odd_dir, as_if_huge, job
):
    assert_same_rows(job(spark, odd_dir), run_sql(SQL_BY_JOB[job], odd_dir))


@pytest.mark.parametrize(
    "job",
    [
        standing.sales_dashboard,
        standing.quality_report,
        standing.data_freshness,
        quality.column_completeness,
        marts.customer_profiles,
        demand.demand_features,
        stock.stock_kpis,
        stock.stream_stockout_alerts,
        standing.stream_dashboard_selections,
        standing.export_query_result,
        live.stream_live_dashboard,
        recommendations.recommendation_candidates,
    ],
    ids=job_name,
)
def test_matches_sql_on_empty_tables(spark, tmp_path, job):
    empty_tables_dir = write_tables(tmp_path, {})
    assert_same_rows(
        job(spark, empty_tables_dir), run_sql(SQL_BY_JOB[job], empty_tables_dir)
    )
