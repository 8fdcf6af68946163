"""Data quality checks for the fact table and its source order lines."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from aislewise.functions.times import utc_now
from aislewise.operators import quality, sales
from aislewise.operators.enrich import attach_user_id
from aislewise.operators.quality import KEY_COLUMNS, DEFAULT_THRESHOLDS, Thresholds
from aislewise.sources.tables import Tables


def quality_report(
    spark: SparkSession,
    data_dir: str,
    now: datetime | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return all data quality metrics. Use :func:`aislewise.operators.quality.report` for individual sections."""
    return quality.report(
        Tables(spark, data_dir).facts(), now or utc_now(), thresholds
    ).figures()


def quality_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table's row count, distinct key counts and time range."""
    return quality.overview(Tables(spark, data_dir).facts())


def column_completeness(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = KEY_COLUMNS,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Measure column completeness on the source lines, since the fact table replaces nulls with defaults."""
    tables = Tables(spark, data_dir)
    return quality.completeness(
        attach_user_id(tables.lines(), tables.headers()),
        columns,
        thresholds.complete_pct,
    )


def oversized_baskets(
    spark: SparkSession,
    data_dir: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    limit: int = 10,
) -> DataFrame:
    """Return the largest baskets whose line count exceeds the outlier threshold."""
    return quality.oversized_baskets(
        Tables(spark, data_dir).facts(), thresholds.basket_lines, limit
    )


def hyperactive_customers(
    spark: SparkSession,
    data_dir: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    limit: int = 10,
) -> DataFrame:
    """Return the most active customers whose order count exceeds the outlier threshold."""
    return quality.hyperactive_customers(
        Tables(spark, data_dir).facts(), thresholds.customer_orders, limit
    )


def daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct orders per ingestion date."""
    return quality.daily_orders(Tables(spark, data_dir).facts())


def data_freshness(
    spark: SparkSession,
    data_dir: str,
    check_times: Sequence[datetime] = (),
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return the age of the latest fact row at each check time (default: now)."""
    return quality.freshness(
        Tables(spark, data_dir).facts(), check_times or [utc_now()], thresholds
    )


def replayed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate order lines without removing them."""
    return quality.find_duplicate_lines(Tables(spark, data_dir).facts())


def ingest_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines ingested per minute over the table's full history."""
    return sales.compute_throughput(Tables(spark, data_dir).facts())
