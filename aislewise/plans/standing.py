"""Preset reports that wrap the generic jobs of the same names with the shop's standard parameters.

The presets cover fresh food in February and March, and the April month-end close. Use the generic jobs otherwise.
"""

import math
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from aislewise.operators.filters import NO_FILTER, Selection
from aislewise.plans import ingest, live, marts, quality, sales, stock, workflows
from aislewise.session import resolve_output_folder
from aislewise.sources.tables import Tables

FRESH_FOOD_DEPARTMENTS = ("greengrocer", "crèmerie", "baker's shelf")
PERIOD_START = date(2025, 2, 1)
PERIOD_END = date(2025, 3, 31)
FRESH_FOOD_IN_PERIOD = Selection(FRESH_FOOD_DEPARTMENTS, PERIOD_START, PERIOD_END)
MONITORED_SELECTIONS = {
    "all": NO_FILTER,
    "fresh": FRESH_FOOD_IN_PERIOD,
    "dry": Selection(["grains, pulses", "nibbles"], first_date=date(2025, 4, 10)),
    "winter": Selection(["winter market"], last_date=date(2025, 1, 20)),
}

# All times are in UTC.
APRIL_CUTOFF_TIME = datetime(2025, 5, 1)
REPORT_TIME = datetime(2025, 5, 1, 0, 30)
CHECK_TIMES = (
    datetime(2025, 5, 1, 0, 3, 30),
    datetime(2025, 5, 1, 0, 4),
    datetime(2025, 5, 1, 0, 59),
)
BACKFILL_TIME = datetime(2025, 6, 1)

DEPARTMENT_AISLES_SQL = """
SELECT aisle, order_type, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       count_if(reordered = 1) AS reorder_count
FROM order_facts
WHERE department = :department
GROUP BY aisle, order_type
"""
PURCHASE_HISTORY_SQL = """
SELECT user_id, product_id, product_name, count(*) AS line_count, max(event_time) AS last_seen,
       max(event_time) FILTER (WHERE reordered = 1) AS last_reorder_at
FROM order_facts
GROUP BY user_id, product_id, product_name
"""


def filter_fact_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fresh-food order lines in the reporting period."""
    return sales.filter_fact_lines(spark, data_dir, FRESH_FOOD_IN_PERIOD)


def sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fresh-food sales KPIs since the start of the reporting period."""
    return sales.sales_kpis(
        spark, data_dir, Selection(FRESH_FOOD_DEPARTMENTS, first_date=PERIOD_START)
    )


def department_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's share of lines through the end of the reporting period."""
    return sales.department_share(spark, data_dir, Selection(last_date=PERIOD_END))


def orders_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fresh-food orders by hour of day."""
    return sales.orders_by_hour(spark, data_dir, Selection(FRESH_FOOD_DEPARTMENTS))


def latest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest fresh-food order lines in the reporting period."""
    return sales.latest_lines(spark, data_dir, FRESH_FOOD_IN_PERIOD)


def sales_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fresh-food sales dashboard for the reporting period."""
    return sales.sales_dashboard(spark, data_dir, FRESH_FOOD_IN_PERIOD)


def popular_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1,000 best-selling fresh-food products."""
    return marts.popular_products(spark, data_dir, FRESH_FOOD_DEPARTMENTS, limit=1000)


def fact_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bakery sales by aisle and order type."""
    return sales.fact_sql(
        spark, data_dir, DEPARTMENT_AISLES_SQL, {"department": "baker's shelf"}
    )


def export_query_result(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Export every customer's full purchase history, then read it back."""
    path = (resolve_output_folder(spark, out) / "purchase_history").path
    return sales.export_query_result(spark, data_dir, PURCHASE_HISTORY_SQL, path)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data quality report evaluated 30 minutes after the April cutoff."""
    return quality.quality_report(spark, data_dir, REPORT_TIME)


def data_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three freshness checks that follow the April cutoff."""
    return quality.data_freshness(spark, data_dir, CHECK_TIMES)


def stock_on_hand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock on hand as of the April cutoff."""
    return stock.stock_on_hand(spark, data_dir, APRIL_CUTOFF_TIME)


def backfill_order_lines(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Run the May month-end backfill. Missing event times default to ``BACKFILL_TIME``."""
    return ingest.backfill_order_lines(spark, data_dir, out, now=BACKFILL_TIME)


def incremental_profile_refresh(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return the refreshed customer mart after the May month-end backfill."""
    return workflows.incremental_profile_refresh(
        spark, data_dir, out, now=BACKFILL_TIME
    )


def stream_dashboard_selections(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Run the streaming dashboards for all departments, fresh food, dry goods and the winter market."""
    return live.stream_dashboard_selections(spark, data_dir, MONITORED_SELECTIONS, out)


def stream_paced_intake(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Consume the topic backlog one fifth per batch: two batches in the first run, and the rest after a restart."""
    batch_size = max(
        1, math.ceil(Tables(spark, data_dir).read("line_messages").count() / 5)
    )
    out = resolve_output_folder(spark, out).path
    live.stream_paced_intake(spark, data_dir, batch_size, max_refreshes=2, out=out)
    return live.stream_paced_intake(spark, data_dir, batch_size, out=out)
