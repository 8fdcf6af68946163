"""Tests for customer purchase counts and rankings against a plain Python reference."""

import random
from collections import Counter

import pyarrow as pa

from aislewise.operators import marts, tallies
from tests.support import get_query_plan, collect_sorted_rows, table

TOP_K_LIMITS = {"department": None, "product_name": 5}
_rng = random.Random(0)
LINES = [
    (
        _rng.choice([None, -1, 2, 2**60]),
        _rng.choice("xyz"),
        _rng.choice([*"aBcdéf😀", ""]),
    )
    for _ in range(200)
]


def expected_rankings():
    def rank_by_frequency(user_id, column_index):
        counts = Counter(line[column_index] for line in LINES if line[0] == user_id)
        return sorted(counts, key=lambda value: (-counts[value], value))

    return {
        user_id: [rank_by_frequency(user_id, 1), rank_by_frequency(user_id, 2)[:5]]
        for user_id, *_ in LINES
    }


def test_customer_preferences_plan_has_no_aggregate_sort_or_window(spark):
    preferences_df = marts.aggregate_customer_preferences(
        table(spark, LINES, "user_id long, department string, product_name string")
    )
    assert not any(
        operator in get_query_plan(preferences_df)
        for operator in ("Aggregate", "Sort", "Window")
    )
    assert {
        user_id: rankings for user_id, *rankings in collect_sorted_rows(preferences_df)
    } == expected_rankings()


def test_rankings_are_exact_across_chunks_and_partitions(monkeypatch):
    monkeypatch.setattr(tallies, "_LINES_AT_ONCE", 10)
    lines = pa.table(list(map(list, zip(*LINES))), ["user_id", *TOP_K_LIMITS])
    partitions = [
        lines.filter([(name < "a") == is_lower_range for *_, name in LINES])
        for is_lower_range in (True, False)
    ]
    partial_rankings = [
        batch
        for partition in partitions
        for batch in tallies.rank_lines(partition.to_batches(7), TOP_K_LIMITS)
    ]
    merged = pa.Table.from_batches(
        tallies.merge_rankings(partial_rankings, TOP_K_LIMITS)
    )
    assert {
        user_id: rankings
        for user_id, *rankings in collect_sorted_rows(merged, "user_id", *TOP_K_LIMITS)
    } == expected_rankings()


def test_skewed_customer_rankings_are_merged_for_any_user_id(spark, as_if_huge):
    preferences_df = marts.aggregate_customer_preferences(
        table(spark, LINES, "user_id long, department string, product_name string")
    )
    rows = collect_sorted_rows(preferences_df)
    assert (
        len(rows) == 4
        and {user_id: rankings for user_id, *rankings in rows} == expected_rankings()
    )


def test_complete_rankings_are_yielded_before_next_batch_is_read():
    (complete_rankings,) = tallies.rank_lines(
        [pa.record_batch(list(map(list, zip(*LINES))), ["user_id", *TOP_K_LIMITS])],
        TOP_K_LIMITS,
    )
    batches = iter(
        [complete_rankings.append_column("is_share", [False] * len(complete_rankings))]
        * 3
    )
    assert next(tallies.merge_shares(batches, TOP_K_LIMITS)) == complete_rankings
    assert len(list(batches)) == 2
