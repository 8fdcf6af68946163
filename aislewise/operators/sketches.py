"""Approximate top products and distinct order and customer counts using mergeable sketches."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    desc,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    timestamp_seconds,
    unix_date,
    when,
)

from aislewise.functions.times import format_month, utc_date
from aislewise.operators import marts
from aislewise.operators.filters import NO_FILTER, Selection
from aislewise.operators.ranking import get_top_n_per_group

# Maximum undercount, as a fraction of all lines or of the customer's lines, respectively.
GLOBAL_ERROR_BOUND = 1 / 5000
CUSTOMER_ERROR_BOUND = 1 / 15
# Number of Arrow batches (10,000 rows each by default) aggregated at a time, which bounds memory per task.
BATCHES_PER_BLOCK = 100
# 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
DISTINCT_SKETCH_PRECISION = 14


def _estimate_top_products(
    facts: DataFrame, group_key: Column, limit: int, error: float
) -> DataFrame:
    """Estimate the top ``limit`` product names per group with single-pass lossy counting (Manku and Motwani, 2002).

    Each block is counted exactly and emits only a group's top ``limit`` names, plus any above the ``error`` fraction of
    its lines in that block. This bounds the undercount per block by that fraction, and pruning never shortens a top-N list.
    """
    batches_per_block = BATCHES_PER_BLOCK

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while block := list(islice(batches, batches_per_block)):
            counts = pa.Table.from_batches(block).group_by(
                ["owner", "name"], use_threads=False
            )
            counts = counts.aggregate([([], "count_all")]).rename_columns(
                ["owner", "name", "lines"]
            )
            counts = counts.sort_by([("owner", "ascending"), ("lines", "descending")])
            line_counts = counts["lines"].to_numpy()
            group_ids, offsets, sizes = np.unique(
                counts["owner"].to_numpy(), return_index=True, return_counts=True
            )
            totals = np.add.reduceat(line_counts, offsets)
            is_top_n = np.arange(len(line_counts)) - np.repeat(offsets, sizes) < limit
            yield from counts.filter(
                is_top_n | (line_counts > error * np.repeat(totals, sizes))
            ).to_batches()
            yield pa.record_batch(
                [group_ids, pa.nulls(len(group_ids), counts["name"].type), totals],
                counts.schema,
            )

    product_names = facts.select(
        group_key.cast("bigint").alias("owner"), col("product_name").alias("name")
    )
    summaries = product_names.mapInArrow(
        summarize_partition, "owner bigint, name string, lines bigint"
    )
    estimates = summaries.groupBy("owner", "name").agg(F.sum("lines").alias("lines"))
    # The row with a null name holds the group's exact total, so it always ranks first.
    ranked = get_top_n_per_group(
        estimates,
        ["owner"],
        [desc("lines"), asc_nulls_first("name")],
        limit + 1,
        "place",
    )
    with_total = ranked.withColumn(
        "total", F.max("lines").over(Window.partitionBy("owner"))
    )
    return with_total.filter(col("place") > 1).select(
        "owner", col("place") - 1, "name", "lines", "total"
    )


def approx_top_products(
    facts: DataFrame, limit: int = 200, error: float = GLOBAL_ERROR_BOUND
) -> DataFrame:
    """Estimate the best-selling product names without shuffling the long tail."""
    estimates = _estimate_top_products(facts, lit(0), limit, error).drop("owner")
    return estimates.toDF(
        "sales_rank", "product_name", "estimated_lines", "total_lines"
    )


def approx_customer_top_products(
    facts: DataFrame,
    limit: int = marts.FAVOURITE_COUNT,
    error: float = CUSTOMER_ERROR_BOUND,
) -> DataFrame:
    """Estimate each customer's most purchased product names. Each block emits at most 1 / ``error`` names per customer."""
    estimates = _estimate_top_products(facts, col("user_id"), limit, error)
    return estimates.toDF(
        "user_id", "favourite_rank", "product_name", "estimated_lines", "customer_lines"
    )


def daily_summaries(facts: DataFrame) -> DataFrame:
    """Compute exact line counts and HyperLogLog sketches of orders and customers per department and day."""
    event_date = utc_date("event_time").alias("event_date")
    return facts.groupBy("department", event_date).agg(
        count("*").alias("line_count"),
        hll_sketch_agg("order_id", DISTINCT_SKETCH_PRECISION).alias("orders"),
        hll_sketch_agg("user_id", DISTINCT_SKETCH_PRECISION).alias("customers"),
    )


def roll_up(summaries: DataFrame, fact_filter: Selection = NO_FILTER) -> DataFrame:
    """Roll up the filtered :func:`daily_summaries` to the department-month, department, month and overall grains."""
    utc_midnight = timestamp_seconds(unix_date("event_date").cast("bigint") * 86_400)
    filtered = fact_filter.apply(summaries.withColumn("event_time", utc_midnight))
    filtered = filtered.withColumn("event_month", format_month(col("event_date")))
    measures = [
        coalesce(F.sum("line_count"), lit(0)).alias("line_count"),
        *[
            hll_sketch_estimate(hll_union_agg(name)).alias(f"approx_{name}")
            for name in ("orders", "customers")
        ],
    ]
    keys = ["department", "event_month"]
    grain = when(grouping("department") == 1, "month").when(
        grouping("event_month") == 1, "department"
    )
    subtotals = filtered.groupingSets([keys, ["department"], ["event_month"]], *keys)
    subtotals = subtotals.agg(
        grain.otherwise("department_month").alias("grain"), *measures
    )
    grand_total = filtered.agg(lit("overall").alias("grain"), *measures)
    combined = subtotals.unionByName(grand_total, allowMissingColumns=True).fillna(
        "", keys
    )
    return combined.select(
        "grain", *keys, "line_count", "approx_orders", "approx_customers"
    )
