"""Order header deduplication. The lookup table has no unique key, so an order can have multiple headers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct

HEADER_FIELDS = (
    "user_id",
    "eval_set",
    "order_number",
    "order_dow",
    "order_hour_of_day",
    "days_since_prior_order",
)


def _group_by_order(headers: DataFrame):
    return headers.filter(col("order_id").isNotNull()).groupBy("order_id")


def get_first_headers(headers: DataFrame) -> DataFrame:
    """Deduplicate headers per order, keeping the row with the lowest ``header_id``, including its null fields."""
    first_header = F.min(struct("header_id", *HEADER_FIELDS))
    return (
        _group_by_order(headers)
        .agg(first_header.alias("first"))
        .select("order_id", "first.*")
    )


def get_header_arrival_times(headers: DataFrame) -> DataFrame:
    """Return each order's earliest header load time as ``header_at``, when it became available for lookup."""
    return _group_by_order(headers).agg(F.min("loaded_at").alias("header_at"))


def build_header_snapshot(headers: DataFrame) -> DataFrame:
    """Return each order's first header, its header count, and whether any of its headers conflict."""
    fields = struct(*HEADER_FIELDS)
    snapshot = _group_by_order(headers).agg(
        min_by(fields, "header_id").alias("first"),
        count("*").alias("header_count"),
        (F.min(fields) != F.max(fields)).alias("conflicting"),
    )
    return snapshot.select("order_id", "first.*", "header_count", "conflicting")
