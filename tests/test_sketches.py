"""Tests that sketch estimates match exact counts within their documented error bounds."""

from collections import Counter, defaultdict
from datetime import date

import pytest

from aislewise.operators import sales, sketches
from aislewise.operators.filters import Selection
from aislewise.plans.marts import approx_customer_top_products
from aislewise.plans.sales import approx_sales_rollup, approx_top_products
from aislewise.schemas import FACT_SCHEMA
from aislewise.sources.tables import Tables
from tests.odd_tables import make_edge_case_facts, write_tables
from tests.support import data_dir, make_fact, collect_sorted_rows, run_sql, table


@pytest.fixture(params=["sample", "odd", "long tail", "flat", "empty"])
def tables(request, tmp_path):
    """Return a dataset path. "long tail" mixes heavy hitters with many products sold once; "flat" is uniform."""
    if request.param == "sample":
        return data_dir("sf0.01")
    facts = make_edge_case_facts() if request.param == "odd" else []
    if request.param in ("long tail", "flat"):
        names = [
            n % 601 if request.param == "long tail" and n % 2 == 0 else n
            for n in range(120_000)
        ]
        facts = [
            make_fact(user_id=n % 7, product_name=str(name))
            for n, name in enumerate(names)
        ]
    return write_tables(tmp_path, {"order_facts": facts})


def load_purchases(tables):
    return collect_sorted_rows(
        run_sql("SELECT user_id, product_name FROM order_facts", tables)
    )


def assert_top_k_within_bounds(top_k, true_counts, length, count_error, omission_error):
    ranks, names, estimates, totals = zip(*top_k) if top_k else [()] * 4
    total = true_counts.total()
    assert list(ranks) == list(range(1, min(length, len(true_counts)) + 1)) and set(
        totals
    ) <= {total}
    assert len(set(names)) == len(names) and list(estimates) == sorted(
        estimates, reverse=True
    )
    max_omitted_count = max(
        (true_counts[name] for name in true_counts.keys() - set(names)), default=0
    )
    for name, estimate in zip(names, estimates):
        assert (
            true_counts[name]
            and abs(estimate - true_counts[name]) <= total * count_error
        )
        assert max_omitted_count - true_counts[name] <= total * omission_error


def test_top_products_within_error_bounds(spark, tables):
    true_counts = Counter(name for _, name in load_purchases(tables))
    assert_top_k_within_bounds(
        collect_sorted_rows(approx_top_products(spark, tables)),
        true_counts,
        200,
        1 / 5000,
        1 / 2500,
    )


def test_customer_top_products_within_error_bounds(spark, tables):
    true_counts = defaultdict(Counter)
    top_k_by_user = defaultdict(list)
    for user_id, name in load_purchases(tables):
        true_counts[user_id][name] += 1
    for user_id, *entry in collect_sorted_rows(
        approx_customer_top_products(spark, tables)
    ):
        top_k_by_user[user_id].append(entry)
    assert top_k_by_user.keys() == true_counts.keys()
    for user_id, entries in top_k_by_user.items():
        assert_top_k_within_bounds(entries, true_counts[user_id], 5, 1 / 15, 1 / 15)


def test_error_stays_within_bounds_with_many_small_blocks(
    spark, tables, set_conf, monkeypatch
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    monkeypatch.setattr(sketches, "BATCHES_PER_BLOCK", 2)
    top_k = collect_sorted_rows(
        sketches.approx_top_products(
            Tables(spark, tables).facts(), limit=20, error=0.005
        )
    )
    assert_top_k_within_bounds(
        top_k, Counter(name for _, name in load_purchases(tables)), 20, 0.005, 0.005
    )


def test_rollup_at_every_grain(spark):
    exact_sql = """
    SELECT ['department_month', 'department', 'month', 'overall'][grouping(department, month) + 1],
           coalesce(department, ''), coalesce(month, ''), count(*), count(DISTINCT order_id), count(DISTINCT user_id)
    FROM (SELECT *, strftime(event_time AT TIME ZONE 'UTC', '%Y-%m') AS month FROM order_facts)
    GROUP BY CUBE (department, month)"""
    exact_rows = collect_sorted_rows(run_sql(exact_sql, data_dir("sf0.01")))
    expected = [
        (*row[:4], *[pytest.approx(count, rel=0.05, abs=3) for count in row[4:]])
        for row in exact_rows
    ]
    assert (
        collect_sorted_rows(approx_sales_rollup(spark, data_dir("sf0.01"))) == expected
    )


@pytest.mark.parametrize("department", ["crèmerie", "no such department"])
def test_filtered_rollup_matches_exact_counts(spark, department):
    facts_df = table(spark, make_edge_case_facts(), FACT_SCHEMA)
    fact_filter = Selection([department], date(2025, 2, 1), date(2025, 3, 31))
    overall_df = sketches.roll_up(
        sketches.daily_summaries(facts_df), fact_filter
    ).filter("grain = 'overall'")
    exact_rows = collect_sorted_rows(
        sales.kpis(fact_filter.apply(facts_df)),
        "line_count",
        "order_count",
        "customer_count",
    )
    assert (
        collect_sorted_rows(
            overall_df, "line_count", "approx_orders", "approx_customers"
        )
        == exact_rows
    )
