"""Data-quality checks and reporting for the fact table."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_distinct,
    desc,
    explode,
    isnotnull,
    lit,
    when,
    zeroifnull,
)

from aislewise.functions.ratios import rounded_percent
from aislewise.functions.times import instant, count_minute_boundaries, utc_date
from aislewise.operators.ranking import get_top_n
from aislewise.operators.sales import count_lines
from aislewise.session import materialize

KEY_COLUMNS = ("order_id", "product_id", "user_id", "event_time")


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for the data-quality checks."""

    basket_lines: int = 50
    customer_orders: int = 100
    complete_pct: float = 95.0
    fresh_minutes: int = 5
    stale_minutes: int = 60


DEFAULT_THRESHOLDS = Thresholds()


def overview(facts: DataFrame) -> DataFrame:
    """Return a single row with the table's row count, distinct key counts and event time range."""
    return facts.agg(
        count("*").alias("line_count"),
        count_distinct("order_id").alias("order_count"),
        count_distinct("user_id").alias("customer_count"),
        count_distinct("product_id").alias("product_count"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )


def completeness(
    table: DataFrame,
    columns: Sequence[str] = KEY_COLUMNS,
    complete_pct: float = DEFAULT_THRESHOLDS.complete_pct,
) -> DataFrame:
    """Compute the non-null percentage for each of ``columns`` in a single scan. Works on any table."""
    counts = table.agg(
        count("*").alias("total_count"), *[count(name).alias(name) for name in columns]
    )
    return _evaluate_completeness(counts, complete_pct)


def _evaluate_completeness(counts: DataFrame, complete_pct: float) -> DataFrame:
    non_null_pct = rounded_percent(col("non_null_count"), col("total_count"))
    return counts.unpivot(
        "total_count", counts.columns[1:], "column_name", "non_null_count"
    ).select(
        "column_name",
        "total_count",
        "non_null_count",
        non_null_pct.alias("complete_pct"),
        (non_null_pct >= complete_pct).alias("acceptable"),
    )


def oversized_baskets(
    facts: DataFrame,
    basket_lines: int = DEFAULT_THRESHOLDS.basket_lines,
    limit: int = 10,
) -> DataFrame:
    """Return the largest baskets with more than ``basket_lines`` lines."""
    return _find_oversized_baskets(
        count_lines(facts, "order_id", "user_id"), basket_lines, limit
    )


def _find_oversized_baskets(
    baskets: DataFrame, basket_lines: int, limit: int = 10
) -> DataFrame:
    oversized = baskets.filter(col("line_count") > basket_lines)
    return get_top_n(
        oversized, [desc("line_count"), "order_id", "user_id"], limit, "size_rank"
    )


def compute_customer_activity(facts: DataFrame) -> DataFrame:
    """Count lines and distinct orders per customer."""
    return _aggregate_baskets_by_customer(count_lines(facts, "order_id", "user_id"))


def _aggregate_baskets_by_customer(baskets: DataFrame) -> DataFrame:
    return baskets.groupBy("user_id").agg(
        count("*").alias("order_count"), F.sum("line_count").alias("line_count")
    )


def hyperactive_customers(
    facts: DataFrame,
    customer_orders: int = DEFAULT_THRESHOLDS.customer_orders,
    limit: int = 10,
) -> DataFrame:
    """Return the most active customers with more than ``customer_orders`` orders."""
    return _find_high_activity_customers(
        count_lines(facts, "order_id", "user_id"), customer_orders, limit
    )


def _find_high_activity_customers(
    baskets: DataFrame, customer_orders: int, limit: int = 10
) -> DataFrame:
    customers = _aggregate_baskets_by_customer(baskets).filter(
        col("order_count") > customer_orders
    )
    return get_top_n(
        customers, [desc("order_count"), "user_id"], limit, "activity_rank"
    )


def daily_orders(facts: DataFrame) -> DataFrame:
    """Count distinct orders per ingestion date. An order that spans two days is counted on both."""
    by_day = facts.groupBy(utc_date("event_time").alias("event_date"))
    return by_day.agg(count_distinct("order_id").alias("order_count"))


def freshness(
    facts: DataFrame,
    check_times: Sequence[datetime],
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Compute the age of the latest row at each check time and classify it as fresh, warning or stale."""
    checked_at = explode(array(*map(instant, check_times))).alias("checked_at")
    age = count_minute_boundaries("last_seen", "checked_at")
    status = when(age < thresholds.fresh_minutes, "fresh").when(
        age < thresholds.stale_minutes, "warning"
    )
    latest = facts.agg(F.max("event_time").alias("last_seen"))
    return latest.select(checked_at, "last_seen").withColumns(
        {"age_minutes": age, "status": status.otherwise("stale")}
    )


def find_duplicate_lines(facts: DataFrame) -> DataFrame:
    """Find duplicate lines by order, product and cart position."""
    counts = facts.groupBy("order_id", "product_id", "add_to_cart_order").agg(
        count("*").alias("copy_count"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )
    return counts.filter(col("copy_count") > 1)


@dataclass(frozen=True)
class QualityReport:
    """Data-quality report with one DataFrame per section."""

    overview: DataFrame
    completeness: DataFrame
    oversized_baskets: DataFrame
    hyperactive_customers: DataFrame
    daily_orders: DataFrame
    freshness: DataFrame

    def figures(self) -> DataFrame:
        """Return all report metrics in long format: (section, item, amount, status)."""
        count_columns = ["line_count", "order_count", "customer_count", "product_count"]
        completeness_status = when(col("acceptable"), "ok").otherwise("low")
        basket_key = concat_ws(":", "order_id", "user_id")
        sections = [
            _format_section(
                "overview",
                self.overview.unpivot([], count_columns, "size", "amount"),
                col("size"),
                "amount",
            ),
            _format_section(
                "completeness",
                self.completeness,
                col("column_name"),
                "complete_pct",
                completeness_status,
            ),
            _format_section(
                "oversized_basket", self.oversized_baskets, basket_key, "line_count"
            ),
            _format_section(
                "hyperactive_customer",
                self.hyperactive_customers,
                col("user_id"),
                "order_count",
            ),
            _format_section(
                "daily_orders", self.daily_orders, col("event_date"), "order_count"
            ),
            _format_section(
                "freshness",
                self.freshness,
                lit("minutes"),
                "age_minutes",
                col("status"),
            ),
        ]
        return reduce(DataFrame.unionByName, sections)


def _format_section(
    name: str,
    rows: DataFrame,
    item: Column,
    amount_column: str,
    status: Column | None = None,
) -> DataFrame:
    return rows.select(
        lit(name).alias("section"),
        item.cast("string").alias("item"),
        col(amount_column).cast("double").alias("amount"),
        lit(status).cast("string").alias("status"),
    )


def report(
    facts: DataFrame, now: datetime, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> QualityReport:
    """Build the full data-quality report, with freshness as of ``now``.

    Scans the fact table twice: once for a materialized summary per basket and day, and once to count distinct products.
    """
    by_basket_and_day = facts.groupBy(
        "order_id", "user_id", utc_date("event_time").alias("event_date")
    )
    daily_baskets = materialize(
        by_basket_and_day.agg(
            count("*").alias("lines"),
            count("product_id").alias("with_product"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("event_time"),
        )
    )

    def sum_or_zero(column: Column | str, name: str) -> Column:
        return zeroifnull(F.sum(column)).alias(name)

    baskets = daily_baskets.groupBy("order_id", "user_id").agg(
        sum_or_zero("lines", "line_count")
    )
    non_null_counts = {
        name: when(isnotnull(name), col("lines")) for name in KEY_COLUMNS
    } | {"product_id": "with_product"}
    counts = daily_baskets.agg(
        sum_or_zero("lines", "total_count"),
        *[sum_or_zero(expr, name) for name, expr in non_null_counts.items()]
    )
    table_stats = daily_baskets.agg(
        sum_or_zero("lines", "line_count"),
        count_distinct("order_id").alias("order_count"),
        count_distinct("user_id").alias("customer_count"),
        F.min("first_seen").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )
    product_count = (
        facts.agg(count_distinct("product_id")).scalar().alias("product_count")
    )
    return QualityReport(
        overview=table_stats.select(
            *table_stats.columns[:3], product_count, *table_stats.columns[3:]
        ),
        completeness=_evaluate_completeness(counts, thresholds.complete_pct),
        oversized_baskets=_find_oversized_baskets(baskets, thresholds.basket_lines),
        hyperactive_customers=_find_high_activity_customers(
            baskets, thresholds.customer_orders
        ),
        daily_orders=daily_orders(daily_baskets),
        freshness=freshness(daily_baskets, [now], thresholds),
    )
