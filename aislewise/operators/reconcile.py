"""Reconciliation reports for ingested, unmatched and rejected records."""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from aislewise.functions.times import utc_date
from aislewise.operators.decode import STATUS_OK, decode_messages
from aislewise.operators.headers import get_header_arrival_times
from aislewise.operators.joins import lookup_join
from aislewise.schemas import MESSAGE_KEY


def find_orders_with_unmatched_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Find orders with lines that streaming ingestion would leave unmatched due to a missing or late-arriving header."""
    joined = lookup_join(
        lines.dropna(subset=["order_id", "product_id"]),
        get_header_arrival_times(headers),
        "order_id",
        "left",
    )
    is_header_missing = col("header_at").isNull()
    is_unmatched = is_header_missing | (col("header_at") > col("event_time"))
    orders = joined.groupBy("order_id", "header_at").agg(
        count_if(is_unmatched).alias("lost_count"),
        count("*").alias("line_count"),
        F.min(when(is_unmatched, col("event_time"))).alias("first_lost_at"),
    )
    reason = (
        when(is_header_missing, "no_header").otherwise("late_header").alias("reason")
    )
    return orders.filter(col("lost_count") > 0).select(
        "order_id", reason, "lost_count", "line_count", "first_lost_at", "header_at"
    )


def count_daily_message_outcomes(
    messages: DataFrame, headers: DataFrame, product_dim: DataFrame
) -> DataFrame:
    """Count rejected, unmatched and enriched messages per day, plus enriched ones with a late header or unknown product."""
    # Detect hot keys on a sample to avoid decoding every message twice.
    probe = decode_messages(messages.sample(0.05, seed=0))
    known_products = product_dim.select("product_id", lit(True).alias("known"))
    lines = lookup_join(
        decode_messages(messages), known_products, "product_id", "left", probe
    )
    lines = lookup_join(
        lines, get_header_arrival_times(headers), "order_id", "left", probe
    )
    is_valid = col("status") == STATUS_OK
    is_enriched = col("header_at").isNotNull()
    return lines.groupBy(utc_date("msg_time").alias("message_date")).agg(
        count("*").alias("message_count"),
        count_if(~is_valid).alias("rejected_count"),
        count_if(is_valid & ~is_enriched).alias("unmatched_count"),
        count_if(is_enriched).alias("fact_count"),
        count_if(col("header_at") > col("msg_time")).alias("late_header_count"),
        count_if(is_enriched & col("known").isNull()).alias("unknown_product_count"),
    )


def summarize_ingest_runs(outputs: Sequence[tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Summarize each ingestion run's writes per topic partition, from fact and dead-letter snapshots taken after each run.

    The fact table must also include the ``partition_id`` and ``msg_offset`` columns.
    """
    snapshots = [
        dead_letters.select(*MESSAGE_KEY, "route").union(
            facts.select(*MESSAGE_KEY, lit("fact"))
        )
        for facts, dead_letters in outputs
    ]
    deltas = [snapshots[0]] + [
        after.exceptAll(before) for before, after in pairwise(snapshots)
    ]
    runs = [
        delta.withColumn("run_no", lit(run_no))
        for run_no, delta in enumerate(deltas, 1)
    ]
    by_run_and_partition = reduce(DataFrame.unionByName, runs).groupBy(
        "run_no", "partition_id"
    )
    return by_run_and_partition.agg(
        count("*").alias("message_count"),
        *[
            count_if(col("route") == route).alias(f"{route}_count")
            for route in ("fact", "unmatched", "rejected")
        ],
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )


def compute_daily_growth(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the fact table's daily line and order counts after an append, with the number of lines appended."""
    event_date = utc_date("event_time").alias("event_date")
    before_counts = before.groupBy(event_date).agg(count("*").alias("earlier_count"))
    after_counts = after.groupBy(event_date).agg(
        count("*").alias("line_count"), count_distinct("order_id").alias("order_count")
    )
    appended_count = col("line_count") - coalesce("earlier_count", lit(0))
    return after_counts.join(before_counts, "event_date", "left").select(
        "event_date",
        "line_count",
        appended_count.alias("appended_count"),
        "order_count",
    )
