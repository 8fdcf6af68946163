"""Distributed ranking and running totals that avoid sorting a large table or group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    named_struct,
    sort_array,
    spark_partition_id,
)

from aislewise.session import materialize

Ordering = Sequence[Column | str]

# Above this limit, top-N uses distributed ranking instead of merging the results in a single task.
MAX_TAKE_ORDERED_ROWS = 10_000


def get_top_n(
    df: DataFrame, order_by: Ordering, limit: int | None, rank_column: str
) -> DataFrame:
    """Return the first ``limit`` rows by ``order_by`` (all if None), with a 1-based rank as the first column."""
    if limit is not None and limit <= MAX_TAKE_ORDERED_ROWS:
        row_number = F.row_number().over(Window.orderBy(*order_by))
        return (
            df.orderBy(*order_by)
            .limit(limit)
            .select(row_number.alias(rank_column), "*")
        )
    ranked = with_running_total(df, order_by, lit(1), rank_column).select(
        col(rank_column).cast("int"), *df.columns
    )
    return ranked if limit is None else ranked.filter(col(rank_column) <= limit)


def get_top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Ordering,
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based rank.

    Spark also applies rank limits of up to 1,000 before the shuffle, so even a skewed group shuffles only
    ``limit`` rows from each input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(col(rank_column) <= limit)


def collect_sorted_list(value: Column | str, order_by: Column | str) -> Column:
    """Collect ``value`` into an array sorted ascending by ``order_by``, then by value. Use only on groups of bounded size."""
    entry = named_struct(lit("place"), order_by, lit("value"), value)
    return sort_array(collect_list(entry))["value"]


def with_running_total(
    df: DataFrame,
    order_by: Ordering,
    amount: Column,
    output_column: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive running total of ``amount``, ordered by ``order_by`` within each ``by`` group.

    Rows are range-partitioned, and each partition's running total is offset by the sum of the preceding partitions.
    The partitioned rows are materialized because range boundaries are sampled and could change on recomputation.
    """
    partitioned = materialize(
        df.repartitionByRange(*by, *order_by).withColumn("_slice", spark_partition_id())
    )
    partition_keys = [*by, "_slice"]
    cumulative_total = F.sum("_total").over(Window.partitionBy(*by).orderBy("_slice"))
    offsets = partitioned.groupBy(*partition_keys).agg(F.sum(amount).alias("_total"))
    offsets = offsets.select(
        *partition_keys, (cumulative_total - col("_total")).alias("_before")
    )
    partition_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = col("_before") + F.sum(amount).over(partition_window)
    return partitioned.join(offsets, partition_keys).select(
        *df.columns, running_total.alias(output_column)
    )
