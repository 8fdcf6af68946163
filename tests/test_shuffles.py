"""Tests for shuffle behaviour in the mart aggregations."""

import re

from aislewise.operators import marts
from aislewise.operators.joins import lookup_join
from aislewise.schemas import FACT_SCHEMA
from aislewise.session import materialize
from tests.support import (
    assert_same_rows,
    make_fact,
    get_query_plan,
    collect_sorted_rows,
    count_scanned_rows,
    table,
)


def get_shuffles(df):
    """Return the first partition key and the partition count of each shuffle in the query plan."""
    return [
        (key, int(num_partitions))
        for key, num_partitions in re.findall(
            r"hashpartitioning\((\w+)#.*?, (\d+)\)", get_query_plan(df)
        )
    ]


def test_preferences_use_one_shuffle_sized_by_line_count(spark, monkeypatch):
    monkeypatch.setattr(marts, "LINES_PER_TASK", 10)
    preferences_df = marts.aggregate_customer_preferences(
        table(spark, [make_fact(user_id=user_id) for user_id in range(90)], FACT_SCHEMA)
    )
    assert get_shuffles(preferences_df) == [("user_id", 9)]
    assert collect_sorted_rows(preferences_df) == [
        (user_id, ["produce"], ["Banana"]) for user_id in range(90)
    ]


def test_skewed_customer_is_split_across_partitions_with_exact_counts(
    spark, as_if_huge
):
    purchases = (
        [("dairy", "a")] * 9
        + [("produce", name) for name in "abcdefgh" * 2 + "hhg"]
        + [("bakery", "f")] * 4
    )
    lines = [
        make_fact(user_id=1, department=department, product_name=name)
        for department, name in purchases
    ]
    preferences_df = marts.aggregate_customer_preferences(
        table(spark, [*lines, make_fact(user_id=2)], FACT_SCHEMA)
    )
    assert len(get_shuffles(preferences_df)) == 2
    assert collect_sorted_rows(preferences_df) == [
        (1, ["produce", "dairy", "bakery"], list("afhgb")),
        (2, ["produce"], ["Banana"]),
    ]


def test_basket_size_lookup_covers_only_multi_customer_orders(spark):
    lines = [make_fact(order_id=order_id) for order_id in range(50)] + [
        make_fact(order_id=0, user_id=7)
    ] * 2
    metrics_df = marts.aggregate_customer_metrics(table(spark, lines, FACT_SCHEMA))
    assert sorted(
        (row.user_id, row.weighted_basket) for row in metrics_df.collect()
    ) == [(7, 3.0), (100, 1.04)]
    assert count_scanned_rows(metrics_df) == 51 + 1


def test_affected_profiles_avoid_line_level_join_on_order_id(
    spark, as_if_huge, monkeypatch
):
    order_user_pairs = [(1, 1), (1, 2), (2, 2), (2, 3), (3, 3)]
    facts_df = materialize(
        table(
            spark,
            [
                make_fact(order_id=order_id, user_id=user_id)
                for order_id, user_id in order_user_pairs
            ]
            * 20,
            FACT_SCHEMA,
        )
    )
    expected_df = marts.customer_profiles(facts_df).filter("user_id < 3")
    join_input_counts = []

    def lookup_join_spy(df, lookup_df, on, *args):
        if on == "order_id":
            join_input_counts.append(df.count())
        return lookup_join(df, lookup_df, on, *args)

    monkeypatch.setattr(marts, "lookup_join", lookup_join_spy)
    assert_same_rows(
        marts.build_affected_profiles(facts_df, facts_df.filter("user_id = 1")),
        expected_df,
    )
    assert max(join_input_counts) == len(order_user_pairs)


def test_skew_merge_partition_count_does_not_grow_with_line_count(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(marts, "LINES_PER_TASK", 10)
    skewed_lines = [
        make_fact(user_id=-1, product_name=name) for name in "abcdefgh" * 7 + "hhhg"
    ]
    preferences_df = marts.aggregate_customer_preferences(
        table(
            spark,
            skewed_lines + [make_fact(user_id=user_id) for user_id in range(30)],
            FACT_SCHEMA,
        )
    )
    assert sorted(get_shuffles(preferences_df)) == [
        ("user_id", spark.sparkContext.defaultParallelism),
        ("user_id", 9),
    ]
    expected_unskewed = [(user_id, ["produce"], ["Banana"]) for user_id in range(30)]
    assert collect_sorted_rows(preferences_df) == [
        (-1, ["produce"], list("hgabc")),
        *expected_unskewed,
    ]
