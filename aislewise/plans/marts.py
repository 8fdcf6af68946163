"""Jobs that build and query the customer, product, department and time-of-week marts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from aislewise.operators import marts, sketches
from aislewise.operators.requests import look_up_customers
from aislewise.session import materialize, resolve_output_folder, tasks_sized_for
from aislewise.sources import profile_documents
from aislewise.sources.tables import Tables


def basket_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line with its order's basket size."""
    lines = (
        Tables(spark, data_dir)
        .facts()
        .select("event_time", "order_id", "user_id", "product_id")
    )
    return marts.with_basket_size(lines)


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return activity, basket size, reorder rate, departments and top products per customer."""
    return marts.customer_profiles(Tables(spark, data_dir).facts())


def product_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, customer reach, reorder rate and cart position per product."""
    return marts.product_stats(Tables(spark, data_dir).facts())


def department_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, product range, customer reach, reorder rate and basket size per department."""
    return marts.department_performance(Tables(spark, data_dir).facts())


def temporal_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, line count and basket size by day of week and hour."""
    return marts.temporal_patterns(Tables(spark, data_dir).facts())


def customer_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the departments each customer buys from, most frequent first."""
    return marts.rank_customer_departments(Tables(spark, data_dir).facts())


def customer_top_products(
    spark: SparkSession, data_dir: str, limit: int = marts.FAVOURITE_COUNT
) -> DataFrame:
    """Return each customer's most purchased product names."""
    return marts.rank_customer_products(Tables(spark, data_dir).facts(), limit)


def approx_customer_top_products(
    spark: SparkSession, data_dir: str, limit: int = marts.FAVOURITE_COUNT
) -> DataFrame:
    """Estimate each customer's top product names, undercounting by at most 1/15 of that customer's line count."""
    return sketches.approx_customer_top_products(Tables(spark, data_dir).facts(), limit)


def top_customers(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Return the customers with the most orders."""
    return marts.get_top_customers(
        marts.aggregate_customer_metrics(Tables(spark, data_dir).facts()), limit
    )


def popular_products(
    spark: SparkSession,
    data_dir: str,
    departments: Sequence[str] = (),
    limit: int | None = None,
) -> DataFrame:
    """Rank products by descending sales, optionally filtered to ``departments`` and capped at ``limit``."""
    return marts.get_popular_products(
        product_stats(spark, data_dir), departments, limit
    )


def customer_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the profile for each requested customer id. The result is materialized so that small tasks compute it."""
    tables = Tables(spark, data_dir)
    requests = tables.read("recommendation_requests")
    with tasks_sized_for(tables.facts()):
        return materialize(
            look_up_customers(requests, customer_profiles(spark, data_dir))
        )


def profile_export(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Export profiles as JSON documents, read them back, and flag lists that do not round-trip through text."""
    export_dir = resolve_output_folder(spark, out) / "profile_documents"
    profile_documents.write_documents(customer_profiles(spark, data_dir), export_dir)
    return profile_documents.read_documents(export_dir)
