"""Inventory jobs: stock on hand, stock KPIs, next week's replenishment plan and streaming stockout alerts."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from aislewise.functions.times import utc_now
from aislewise.operators import stock
from aislewise.operators.stock import DEFAULT_POLICY, RecentDays, StockPolicy
from aislewise.plans.demand import demand_week_ahead
from aislewise.session import resolve_output_folder, small_tasks
from aislewise.sources.tables import Tables
from aislewise.sources.versions import Snapshot
from aislewise.streaming.stockouts import StockoutAlerts

_INPUT_TABLES = ("order_facts", "stock_levels", "deliveries")


def stock_on_hand(
    spark: SparkSession, data_dir: str, as_of: datetime | date | None = None
) -> DataFrame:
    """Compute each product's stock at ``as_of`` (default: now) from its latest count and subsequent movements."""
    return stock.compute_stock_on_hand(
        *map(Tables(spark, data_dir).read, _INPUT_TABLES), as_of or utc_now()
    )


def stock_kpis(
    spark: SparkSession, data_dir: str, policy: StockPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return demand, stock, days of cover and warning status per product, as of the end of the last sales day."""
    facts = Tables(spark, data_dir).facts()
    lookback = RecentDays.of(facts, policy)
    return stock.compute_stock_indicators(
        facts, stock_on_hand(spark, data_dir, lookback.end), lookback, policy
    )


def replenishment_plan(
    spark: SparkSession,
    data_dir: str,
    policy: StockPolicy = DEFAULT_POLICY,
    out: str | None = None,
) -> DataFrame:
    """Forecast next week's demand, allocate it to products and write the resulting purchase plan."""
    facts = Tables(spark, data_dir).facts()
    plan_snapshot = Snapshot(resolve_output_folder(spark, out) / "purchase_plan")
    lookback = RecentDays.of(facts, policy)
    indicators = stock.compute_stock_indicators(
        facts, stock_on_hand(spark, data_dir, lookback.end), lookback, policy
    )
    plan_snapshot.replace(
        stock.build_purchase_plan(
            facts, indicators, lookback, demand_week_ahead(spark, data_dir)
        )
    )
    return plan_snapshot.read()


def stream_stockout_alerts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Stream sales, stock counts and deliveries, and return each product's stockout periods."""
    alerts = StockoutAlerts(resolve_output_folder(spark, out) / "stockouts")
    with small_tasks(spark):
        alerts.start(
            *map(Tables(spark, data_dir).stream, _INPUT_TABLES)
        ).awaitTermination()
    return alerts.read()
