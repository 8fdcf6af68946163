"""Sales metrics and dashboard panels computed from the fact table."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    inline,
    lit,
    struct,
    window,
)

from aislewise.functions.ratios import rounded_percent, rounded_ratio
from aislewise.operators.filters import NO_FILTER, Selection
from aislewise.operators.ranking import get_top_n

LATEST_LINE_COLUMNS = (
    "event_time",
    "order_id",
    "user_id",
    "product_name",
    "department",
)
LATEST_LINE_COUNT = 100


def count_lines(facts: DataFrame, *keys: Column | str) -> DataFrame:
    """Count rows per key as ``line_count``, including duplicates."""
    return facts.groupBy(*keys).agg(count("*").alias("line_count"))


def rank_by_line_count(
    counts: DataFrame, tiebreaker: str, limit: int | None
) -> DataFrame:
    """Return the top rows by ``line_count``, with their rank in ``sales_rank``."""
    return get_top_n(counts, [desc("line_count"), tiebreaker], limit, "sales_rank")


def with_share_pct(counts: DataFrame) -> DataFrame:
    """Add ``share_pct``, each row's percentage of the total ``line_count`` in ``counts``."""
    total = counts.agg(F.sum("line_count")).scalar()
    with_total = counts.withColumn("_total", total)
    return with_total.select(
        *counts.columns,
        rounded_percent(col("line_count"), col("_total")).alias("share_pct")
    )


def kpis(facts: DataFrame) -> DataFrame:
    """Return one row with order, line and customer counts and average basket size. A basket is an order-customer pair."""
    total_lines = coalesce(F.sum("line_count"), lit(0))
    return count_lines(facts, "order_id", "user_id").agg(
        count_distinct("order_id").alias("order_count"),
        total_lines.alias("line_count"),
        count_distinct("user_id").alias("customer_count"),
        rounded_ratio(total_lines, count("*")).alias("avg_basket"),
    )


def top_products(facts: DataFrame, limit: int = 10) -> DataFrame:
    """Return the best-selling product names. Products with the same name are counted together."""
    return rank_by_line_count(count_lines(facts, "product_name"), "product_name", limit)


def count_lines_by_department(facts: DataFrame) -> DataFrame:
    """Count lines per department."""
    return count_lines(facts, "department")


def compute_department_share(facts: DataFrame) -> DataFrame:
    """Compute each department's line count and percentage of all lines."""
    return with_share_pct(count_lines_by_department(facts))


def compute_top_department_share(facts: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top departments by line count, with percentages relative to their combined total."""
    return with_share_pct(
        rank_by_line_count(count_lines_by_department(facts), "department", limit)
    )


def orders_by_hour(facts: DataFrame) -> DataFrame:
    """Count distinct orders by the hour they were placed, not the hour they were ingested."""
    return facts.groupBy("hour").agg(count_distinct("order_id").alias("order_count"))


def latest_first_ordering() -> list[Column | str]:
    """Return sort keys for descending ``event_time``, using the other columns to break ties within a second."""
    return [desc("event_time"), *LATEST_LINE_COLUMNS[1:]]


def latest_lines(facts: DataFrame, limit: int = LATEST_LINE_COUNT) -> DataFrame:
    """Return the latest lines, with their rank in ``recency_rank``."""
    return get_top_n(
        facts.select(*LATEST_LINE_COLUMNS),
        latest_first_ordering(),
        limit,
        "recency_rank",
    )


def compute_throughput(facts: DataFrame) -> DataFrame:
    """Count ingested lines per one-minute tumbling window. Supports batch and streaming DataFrames."""
    return count_lines(facts, window("event_time", "1 minute")).select(
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
        "line_count",
        (col("line_count") / 60).alias("lines_per_second"),
    )


def run_sql(
    facts: DataFrame, statement: str, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Run a SQL statement with ``facts`` registered as ``order_facts`` and ``:name`` as the parameter syntax.

    Parameters are bound, never interpolated. Spark errors from invalid statements propagate unchanged.
    """
    facts.createOrReplaceTempView("order_facts")
    return facts.sparkSession.sql(statement, args=dict(parameters or {}))


@dataclass(frozen=True)
class Dashboard:
    """Sales dashboard with one DataFrame per panel."""

    kpis: DataFrame
    top_products: DataFrame
    orders_by_hour: DataFrame
    departments: DataFrame
    latest_lines: DataFrame | None = None
    facets: DataFrame | None = None

    def figures(self) -> DataFrame:
        """Return all dashboard metrics in long format: (panel, item, amount)."""
        panels = [
            _figures(
                self.kpis, *[("kpi", lit(name), name) for name in self.kpis.columns]
            ),
            _figures(
                self.top_products, ("top_product", col("product_name"), "line_count")
            ),
            _figures(self.orders_by_hour, ("hour", col("hour"), "order_count")),
            _figures(
                self.departments,
                ("department_lines", col("department"), "line_count"),
                ("department_pct", col("department"), "share_pct"),
            ),
        ]
        if self.facets is not None:
            panels.append(
                _figures(self.facets, ("facet", col("department"), "line_count"))
            )
        return reduce(DataFrame.unionByName, panels)


def _figures(panel: DataFrame, *metrics: tuple[str, Column, str]) -> DataFrame:
    metric_structs = [
        struct(
            lit(name).alias("panel"),
            item.cast("string").alias("item"),
            (col(amount_column) * 1.0).alias("amount"),
        )
        for name, item, amount_column in metrics
    ]
    return panel.select(inline(array(*metric_structs)))


def dashboard(facts: DataFrame, fact_filter: Selection = NO_FILTER) -> Dashboard:
    """Build all dashboard panels for ``fact_filter``.

    The department panel compares departments, so only the date filter applies to it. The facets
    list the departments available for selection, so they are unfiltered.
    """
    filtered = fact_filter.apply(facts)
    return Dashboard(
        kpis=kpis(filtered),
        top_products=top_products(filtered),
        orders_by_hour=orders_by_hour(filtered),
        departments=compute_department_share(fact_filter.dates_only().apply(facts)),
        latest_lines=latest_lines(filtered),
        facets=count_lines_by_department(facts),
    )
