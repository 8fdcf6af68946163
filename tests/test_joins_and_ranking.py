from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, desc, greatest, lit, spark_partition_id, when

from aislewise.operators.joins import (
    fits_in_broadcast,
    find_hot_key_hashes,
    lookup_join,
    prune_to_matching_keys,
)
from aislewise.operators.ranking import (
    with_running_total,
    get_top_n_per_group,
    get_top_n,
)
from aislewise.session import materialize
from tests.support import (
    assert_same_rows,
    get_query_plan,
    collect_sorted_rows,
    count_scanned_rows,
    table,
)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the rows have key 7 and a sixth have a null key."""
    key = (
        when(col("id") % 3 == 0, 7)
        .when(col("id") % 6 != 1, col("id") % 5000)
        .cast("int")
    )
    return spark.range(0, 30_000, numPartitions=8).withColumn("key", key)


@pytest.fixture
def lookup(spark):
    return spark.range(4000).select(col("id").alias("key"), (-col("id")).alias("value"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(as_if_huge, skewed, lookup, how):
    joined_df = lookup_join(skewed, lookup, "key", how)
    assert "_salt" in get_query_plan(joined_df) and "Broadcast" not in get_query_plan(
        joined_df
    )
    assert_same_rows(joined_df, skewed.join(lookup, "key", how))


def test_salted_join_balances_partitions(spark, as_if_huge, set_conf, skewed, lookup):
    set_conf("spark.sql.adaptive.enabled", "false")
    partition_sizes_df = (
        lookup_join(skewed, lookup, "key", "left").groupBy(spark_partition_id()).count()
    )
    assert max(row["count"] for row in partition_sizes_df.collect()) < 1.1 * 30_000 / 4


def test_hot_key_threshold_decreases_with_more_shuffle_partitions(
    spark, as_if_huge, set_conf
):
    df = spark.range(100_000).select(greatest("id", lit(50)).alias("key"))
    assert find_hot_key_hashes(df, ["key"]) == []
    set_conf("spark.sql.shuffle.partitions", "2000")
    assert len(find_hot_key_hashes(df, ["key"])) == 1


def test_lookup_is_broadcast_only_when_known_to_be_small(spark, skewed, lookup):
    assert "BroadcastHashJoin" in get_query_plan(lookup_join(skewed, lookup, "key"))
    assert not fits_in_broadcast(spark.range(10**9))


def test_key_pruning_pushes_down_filters_and_keeps_all_matches(spark):
    materialized_df = materialize(spark.range(1000))
    pruned_df = prune_to_matching_keys(
        materialized_df, table(spark, [(20,), (20,), (None,), (30,)], "id long"), "id"
    )
    assert "GreaterThanOrEqual(id,20), LessThanOrEqual(id,30)" in get_query_plan(
        pruned_df
    )
    assert collect_sorted_rows(pruned_df) == [(20,), (30,)]
    assert prune_to_matching_keys(
        materialized_df, materialized_df.limit(0), "id"
    ).isEmpty()


def test_key_pruning_with_outlier_key_keeps_scan_bounded_as_table_grows(
    spark, tmp_path, as_if_huge
):
    for size in (100_000, 1_000_000):
        pq.write_table(
            pa.table({"id": range(size)}), tmp_path / str(size), row_group_size=5000
        )
        keys_df = spark.range(size - 2000, size).union(spark.range(17, 18))
        pruned_df = prune_to_matching_keys(
            spark.read.parquet(str(tmp_path / str(size))), keys_df.union(keys_df), "id"
        )
        assert (
            len(pruned_df.collect()) == 2001 and count_scanned_rows(pruned_df) <= 10_000
        )


@pytest.mark.parametrize("limit", [3, 20_000, None])
def test_top_n_ranks_rows_for_any_limit(spark, limit):
    ranked_df = get_top_n(spark.range(25_000), [desc("id")], limit, "place")
    assert ranked_df.dtypes[0] == ("place", "int")
    assert (
        collect_sorted_rows(ranked_df)
        == list(enumerate(reversed(range(25_000)), 1))[:limit]
    )


def test_top_n_per_group_applies_partial_limit_before_shuffle(skewed):
    assert "Partial" in get_query_plan(
        get_top_n_per_group(skewed, ["key"], ["id"], 5, "place")
    )


def test_running_total_across_partitions(spark, set_conf):
    set_conf("spark.sql.adaptive.enabled", "false")
    df = spark.range(900).withColumn("part", col("id") >= 700)
    totals_df = with_running_total(df, ["id"], col("id") % 7, "total", by=["part"])
    amounts = [n % 7 for n in range(900)]
    expected = [*accumulate(amounts[:700]), *accumulate(amounts[700:])]
    assert collect_sorted_rows(totals_df, "id", "total") == list(enumerate(expected))
