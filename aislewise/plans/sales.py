"""Sales reports on the fact table. Each covers all rows unless a ``selection`` filter is given."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from aislewise.operators import sales, sketches
from aislewise.operators.filters import NO_FILTER, Selection
from aislewise.session import resolve_output_folder
from aislewise.sources.exports import export_rows
from aislewise.sources.folders import Folder
from aislewise.sources.tables import Tables
from aislewise.sources.versions import Snapshot

log = logging.getLogger(__name__)


def filter_fact_lines(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTER
) -> DataFrame:
    """Filter the fact table to the selected departments and dates."""
    return selection.apply(Tables(spark, data_dir).facts())


def sales_kpis(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTER
) -> DataFrame:
    """Return order, line and customer counts and the average basket size."""
    return sales.kpis(filter_fact_lines(spark, data_dir, selection))


def top_products(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = NO_FILTER,
    limit: int = 10,
) -> DataFrame:
    """Return the best-selling products, grouped by name."""
    return sales.top_products(filter_fact_lines(spark, data_dir, selection), limit)


def department_share(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTER
) -> DataFrame:
    """Return each department's share of lines in the selected date range. The department filter is ignored."""
    return sales.compute_department_share(
        filter_fact_lines(spark, data_dir, selection.dates_only())
    )


def top_department_share(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the top departments by line count, each with its share of their combined total."""
    return sales.compute_top_department_share(Tables(spark, data_dir).facts(), limit)


def department_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the departments available as report filters, with their line counts."""
    return sales.count_lines_by_department(Tables(spark, data_dir).facts())


def orders_by_hour(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTER
) -> DataFrame:
    """Count orders by hour of day."""
    return sales.orders_by_hour(filter_fact_lines(spark, data_dir, selection))


def latest_lines(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = NO_FILTER,
    limit: int = 100,
) -> DataFrame:
    """Return the most recently ingested order lines."""
    return sales.latest_lines(filter_fact_lines(spark, data_dir, selection), limit)


def sales_dashboard(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTER
) -> DataFrame:
    """Return all dashboard metrics. Use :func:`aislewise.operators.sales.dashboard` for individual panels."""
    return sales.dashboard(Tables(spark, data_dir).facts(), selection).figures()


def fact_sql(
    spark: SparkSession,
    data_dir: str,
    statement: str,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a user-supplied SQL statement against ``order_facts``."""
    return sales.run_sql(Tables(spark, data_dir).facts(), statement, parameters)


def export_query_result(
    spark: SparkSession,
    data_dir: str,
    statement: str,
    path: str,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Export the full result of a SQL statement to a new folder at ``path``, then read it back."""
    row_count = export_rows(
        fact_sql(spark, data_dir, statement, parameters), Folder(spark, path)
    )
    log.info("wrote %d rows to %s", row_count, path)
    return spark.read.parquet(path)


def approx_top_products(
    spark: SparkSession, data_dir: str, limit: int = 200
) -> DataFrame:
    """Estimate the best-selling product names, undercounting each by at most 1/5,000 of the total line count."""
    return sketches.approx_top_products(Tables(spark, data_dir).facts(), limit)


def approx_sales_rollup(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = NO_FILTER,
    out: str | None = None,
) -> DataFrame:
    """Write sketches per department and day, then estimate distinct orders and customers from the sketches alone."""
    summaries = Snapshot(resolve_output_folder(spark, out) / "daily_summaries")
    summaries.replace(sketches.daily_summaries(Tables(spark, data_dir).facts()))
    return sketches.roll_up(summaries.read(), selection)
