"""Skew-aware lookup joins and key-based pruning."""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    broadcast,
    col,
    count,
    explode,
    greatest,
    lit,
    percentile_approx,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType, TimestampType

from aislewise.session import estimate_size_bytes, get_parallelism

# A key is hot if it exceeds this fraction of the average rows per task, so there are at most two hot keys per task.
HOT_KEY_TASK_FRACTION = 0.5
# Hot keys are detected on a sample. Sampling affects only partitioning, never the join result.
PROBE_FRACTION = 0.01
MIN_PROBE_HITS = 10

# Pruning reads at most MAX_KEY_RANGES key ranges and only skips gaps wider than _MIN_RANGE_GAP.
MAX_KEY_RANGES = 16
_MIN_RANGE_GAP = 1024
_BINS_PER_LOG_UNIT = 16

_BYTES_PER_BROADCAST_KEY = 32
_SALT_COLUMN = "_salt"


def _get_broadcast_threshold(rows: DataFrame) -> int:
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def fits_in_broadcast(rows: DataFrame) -> bool:
    """Whether Spark's size estimate of ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimate_size_bytes(rows) <= _get_broadcast_threshold(rows)


def find_hot_key_hashes(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of key values, including null, that are frequent enough to overload a single task."""
    sample = rows.select(*keys).sample(PROBE_FRACTION, seed=0)
    key_counts = sample.groupBy(xxhash64(*keys).alias("key_hash")).count()
    hot_fraction = HOT_KEY_TASK_FRACTION / get_parallelism(rows.sparkSession)
    threshold = greatest(
        key_counts.agg(F.sum("count")).scalar() * hot_fraction, lit(MIN_PROBE_HITS)
    )
    return [
        row.key_hash for row in key_counts.filter(col("count") > threshold).collect()
    ]


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` with at most one row per key. Supports inner, left, left_semi and left_anti.

    A lookup within the broadcast threshold is broadcast, which avoids shuffling ``rows``. A larger one uses a shuffle
    join in which hot keys are salted by input partition and only their lookup rows are replicated. If ``rows`` is
    expensive to compute, pass a cheaper DataFrame as ``probe`` for hot key detection.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_in_broadcast(lookup):
        return rows.join(broadcast(lookup), join_keys, how)
    hot_key_hashes = find_hot_key_hashes(rows if probe is None else probe, join_keys)
    if not hot_key_hashes:
        return rows.join(lookup, join_keys, how)

    num_partitions = get_parallelism(rows.sparkSession)
    key_hash = xxhash64(
        *[col(key).cast(rows.schema[key].dataType) for key in join_keys]
    )
    is_hot = key_hash.isin(hot_key_hashes)
    base_salt = pmod(key_hash, lit(num_partitions)).cast("int")
    # Unlike a random salt, the input partition ID stays the same when a failed task is retried.
    salted = rows.withColumn(
        _SALT_COLUMN,
        when(is_hot, (base_salt + spark_partition_id()) % num_partitions).otherwise(
            base_salt
        ),
    )
    all_salts = sequence(lit(0), lit(num_partitions - 1))
    salted_lookup = lookup.withColumn(
        _SALT_COLUMN, explode(when(is_hot, all_salts).otherwise(array(base_salt)))
    )
    # Use the salt directly as the partition ID. Hashing it could send several salts of a hot key to the same partition.
    salted, salted_lookup = (
        df.repartitionById(num_partitions, _SALT_COLUMN)
        for df in (salted, salted_lookup)
    )
    return salted.join(salted_lookup, [*join_keys, _SALT_COLUMN], how).drop(
        _SALT_COLUMN
    )


def prune_to_matching_keys(table: DataFrame, rows: DataFrame, column: str) -> DataFrame:
    """Semi-join a large ``table`` to ``rows`` on ``column`` without a full scan.

    The keys are covered by a few literal range predicates, so Parquet can skip row groups and a database can use its
    index; an outlier, such as an old key, gets its own range. The remaining rows are semi-joined to the distinct keys,
    which are broadcast if they fit within the threshold.
    """
    distinct_keys = rows.select(column).dropna().distinct()
    ranges, key_count = _compute_key_ranges(distinct_keys, column)
    pruned = table.filter(
        reduce(or_, [col(column).between(*bounds) for bounds in ranges], lit(False))
    )
    if key_count * _BYTES_PER_BROADCAST_KEY <= _get_broadcast_threshold(rows):
        distinct_keys = broadcast(distinct_keys)
    return pruned.join(distinct_keys, column, "left_semi").select(*table.columns)


def _compute_key_ranges(values: DataFrame, column: str) -> tuple[list[tuple], int]:
    """Return ranges that cover all values, split at the widest gaps, along with the value count.

    Values are binned by the logarithm of their distance from the median, which bounds the bin count even with outliers.
    """
    is_numeric_or_timestamp = isinstance(
        values.schema[column].dataType, (NumericType, TimestampType)
    )
    numeric_key = col(column).cast("double") if is_numeric_or_timestamp else lit(0.0)
    distance = (
        numeric_key - values.agg(percentile_approx(numeric_key, 0.5, 100)).scalar()
    )
    binned = values.withColumns(
        {"_number": numeric_key, "_bin": F.round(asinh(distance) * _BINS_PER_LOG_UNIT)}
    )
    bound = struct("_number", column)
    bin_stats = binned.groupBy("_bin").agg(
        F.min(bound).alias("low"), F.max(bound).alias("high"), count("*").alias("n")
    )
    # Arrow returns timezone-aware timestamps; collect() would return naive local times, which can be ambiguous.
    bins = bin_stats.toArrow().sort_by("_bin").to_pylist()
    gaps = [
        (curr["low"]["_number"] - prev["high"]["_number"], i)
        for i, (prev, curr) in enumerate(pairwise(bins), 1)
    ]
    split_indices = sorted(
        i
        for gap, i in sorted(gaps, reverse=True)[: MAX_KEY_RANGES - 1]
        if gap > _MIN_RANGE_GAP
    )
    bin_spans = pairwise([0, *split_indices, len(bins)]) if bins else ()
    ranges = [
        (bins[start]["low"][column], bins[end - 1]["high"][column])
        for start, end in bin_spans
    ]
    return ranges, sum(bin_row["n"] for bin_row in bins)
