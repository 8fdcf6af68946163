"""Deterministic sampling that depends only on the keys and a seed, never on row order or partitioning.

Rows are selected by a seeded hash of their key. Unlike ``rand()``, the hash is stable across
task retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
)

SEED = 42
TRAIN, TEST = "train", "test"

# The split counts rows in 2^14 hash buckets per label and sorts only the boundary bucket.
_RANGE_BITS = 14


def sampling_hash(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a uniform 64-bit hash of the keys. Different salts give independent hashes."""
    return xxhash64(lit(f"{salt}:{seed}"), *keys)


def sample(df: DataFrame, key: str, size: int, seed: int = SEED) -> DataFrame:
    """Sample exactly ``size`` rows without replacement, or all rows if there are fewer. ``key`` must be unique."""
    return df.orderBy(sampling_hash(seed, "sample", key), key).limit(size)


def stratified_split(
    examples: DataFrame,
    keys: Sequence[str],
    test_fraction: float = 0.2,
    seed: int = SEED,
    label_col: str = "label",
) -> DataFrame:
    """Add ``split_name``, assigning ``test_fraction`` of each label's rows (to the nearest row) to the test split.

    The rows with the lowest hashes form the test split. A full ranking would put a whole label in one task, so a
    histogram first locates the hash bucket that contains the cutoff. ``keys`` must be unique.
    ``examples`` is scanned three times and never shuffled.
    """
    row_hash = sampling_hash(seed, "split", *keys)
    hashed = examples.withColumns(
        {
            "_ticket": struct(row_hash, *keys),
            "_range": shiftright(row_hash, 64 - _RANGE_BITS),
        }
    )

    label_window = Window.partitionBy(label_col)
    test_count = F.round(F.sum("count").over(label_window) * test_fraction)
    preceding_count = F.sum("count").over(label_window.orderBy("_range")) - col("count")
    buckets = (
        hashed.groupBy(label_col, "_range")
        .count()
        .withColumn("_wanted", test_count - preceding_count)
    )
    boundary_buckets = buckets.filter(col("_wanted").between(1, col("count")))

    # Both broadcast tables have only one row per label.
    boundary_rows = hashed.select(label_col, "_range", "_ticket").join(
        broadcast(boundary_buckets), [label_col, "_range"]
    )
    boundary_rows = boundary_rows.withColumn(
        "_place", row_number().over(label_window.orderBy("_ticket"))
    )
    cutoffs = boundary_rows.filter(col("_place") == col("_wanted")).select(
        label_col, col("_ticket").alias("_last_test")
    )
    split_name = when(col("_ticket") <= col("_last_test"), TEST).otherwise(TRAIN)
    return hashed.join(broadcast(cutoffs), label_col, "left").select(
        *examples.columns, split_name.alias("split_name")
    )


def repartition_deterministically(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition training rows by ``keys`` and sort within each partition.

    Random forest bootstrap sampling depends on row position, so reproducible training needs a deterministic layout.
    """
    num_partitions = max(min(8, 1 + row_count // 10_000), row_count // 500_000)
    return df.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
