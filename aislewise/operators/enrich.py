"""Enrichment of typed order lines into rows of the wide fact table."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, when

from aislewise.functions.times import instant, truncate_to_seconds
from aislewise.operators.joins import lookup_join
from aislewise.schemas import (
    FACT_SCHEMA,
    PRODUCT_TEXT_COLUMNS,
    UNKNOWN_ORDER_TYPE,
    UNKNOWN_TEXT,
)

# Numeric fact columns that default to 0 when null, mapped to their source column in the line or header.
_ZERO_FILLED_COLUMNS = {
    "user_id": "user_id",
    "order_number": "order_number",
    "dow": "order_dow",
    "hour": "order_hour_of_day",
    "days_since_prior": "days_since_prior_order",
    "add_to_cart_order": "add_to_cart_order",
    "reordered": "reordered",
}


def attach_headers(lines: DataFrame, first_headers: DataFrame) -> DataFrame:
    """Left-join each line to its order header and add a rejection ``reason``, which is null for valid lines."""
    reason = when(
        col("order_id").isNull() | col("product_id").isNull(), "missing_id"
    ).when(col("header_id").isNull(), "no_header")
    return lookup_join(lines, first_headers, "order_id", "left").withColumn(
        "reason", reason
    )


def attach_user_id(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Add only the ``user_id`` from each order's first header; null if the order has no header."""
    order_users = headers.groupBy("order_id").agg(
        min_by("user_id", "header_id").alias("user_id")
    )
    return lookup_join(lines, order_users, "order_id", "left")


def attach_products(
    lines: DataFrame, product_dim: DataFrame, probe: DataFrame | None = None
) -> DataFrame:
    """Left-join product name, aisle and department. Unmatched lines are kept and filled with ``UNKNOWN_TEXT``."""
    enriched = lookup_join(lines, product_dim, "product_id", "left", probe)
    return enriched.fillna(UNKNOWN_TEXT, list(PRODUCT_TEXT_COLUMNS))


def to_facts(
    enriched: DataFrame, ingested_at: datetime, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the fact columns with nulls filled, followed by ``keep``. ``event_time`` defaults to ``ingested_at``."""
    columns = {
        name: coalesce(source, lit(0)).cast(FACT_SCHEMA[name].dataType)
        for name, source in _ZERO_FILLED_COLUMNS.items()
    }
    columns["event_time"] = truncate_to_seconds(
        coalesce("event_time", instant(ingested_at))
    )
    columns["order_type"] = when(col("eval_set") != "", col("eval_set")).otherwise(
        UNKNOWN_ORDER_TYPE
    )
    return enriched.withColumns(columns).select(*FACT_SCHEMA.names, *keep)


def enrich_lines(
    lines: DataFrame,
    first_headers: DataFrame,
    product_dim: DataFrame,
    ingested_at: datetime,
) -> tuple[DataFrame, DataFrame]:
    """Split lines into enriched fact rows and rejected lines with their ``reason``."""
    joined = attach_headers(lines, first_headers)
    is_valid = col("reason").isNull()
    facts = to_facts(
        attach_products(joined.filter(is_valid), product_dim, probe=lines), ingested_at
    )
    return facts, joined.filter(~is_valid).select(*lines.columns, "reason")
