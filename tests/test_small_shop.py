"""End-to-end tests from order lines to reports and marts, on a dataset small enough to verify by hand."""

from datetime import date

import pytest
from pyspark.errors import AnalysisException

from aislewise.ml.examples import positive_examples
from aislewise.operators import marts, quality, sales
from aislewise.operators.enrich import enrich_lines
from aislewise.operators.filters import Selection
from aislewise.operators.headers import get_first_headers
from aislewise.schemas import FACT_SCHEMA, HEADER_SCHEMA, LINE_SCHEMA
from aislewise.session import materialize
from tests.support import (
    utc_time,
    make_fact,
    make_header,
    make_line,
    get_query_plan,
    collect_records,
    collect_sorted_rows,
    make_small_catalog,
    table,
)

NOW = utc_time("06-01 00:00:00")


@pytest.fixture(scope="module")
def enriched(spark):
    headers = [
        make_header(1, 1),
        make_header(5, 2, user_id=999),
        make_header(2, 2, eval_set="train", order_number=2, days_since_prior_order=7.0),
        make_header(
            3,
            3,
            user_id=200,
            eval_set="",
            order_number=None,
            order_dow=6,
            order_hour_of_day=23,
        ),
        make_header(4, None),
    ]
    lines = [
        make_line(1, 10),
        make_line(1, 11),
        make_line(1, 12),
        make_line(2, 10, reordered=1, event_time=utc_time("03-02 08:00:00.999")),
    ]
    lines += [
        make_line(3, 10),
        {"order_id": 3, "product_id": 13},
        make_line(9, 10),
        make_line(None, 10),
        make_line(1, None),
    ]
    lookups = (
        get_first_headers(table(spark, headers, HEADER_SCHEMA)),
        make_small_catalog(spark).dimension(),
    )
    return enrich_lines(table(spark, lines, LINE_SCHEMA), *lookups, NOW)


@pytest.fixture(scope="module")
def facts(enriched):
    return materialize(enriched[0])


def test_every_line_is_enriched_or_quarantined(facts, enriched):
    assert facts.count() == 6
    assert collect_sorted_rows(enriched[1], "order_id", "reason") == [
        (1, "missing_id"),
        (9, "no_header"),
        (None, "missing_id"),
    ]


def test_missing_values_are_filled_with_defaults(facts):
    product_defaults = dict.fromkeys(["product_name", "aisle", "department"], "Inconnu")
    order_fields = dict(
        order_id=3, user_id=200, order_type="unknown", order_number=0, dow=6, hour=23
    )
    assert collect_records(facts.filter("product_id = 13")) == [
        make_fact(
            event_time=NOW,
            product_id=13,
            add_to_cart_order=0,
            **order_fields,
            **product_defaults,
        )
    ]


def test_uses_first_header_and_truncates_timestamps_to_seconds(facts):
    assert collect_sorted_rows(
        facts.filter("order_id = 2"), "user_id", "event_time"
    ) == [(100, utc_time("03-02 08:00:00"))]


def test_dashboard_panels(facts):
    panels = sales.dashboard(facts)
    assert collect_sorted_rows(panels.kpis) == [(3, 6, 2, 2.0)]
    assert collect_sorted_rows(panels.top_products) == [
        (1, "Banana", 4),
        (2, "Inconnu", 1),
        (3, "Milk, Whole", 1),
    ]
    assert collect_sorted_rows(panels.departments) == [
        ("Inconnu", 1, 16.67),
        ("dairy", 1, 16.67),
        ("produce", 4, 66.67),
    ]
    assert collect_sorted_rows(panels.latest_lines, "recency_rank", "order_id")[:3] == [
        (1, 3),
        (2, 2),
        (3, 1),
    ]


def test_department_panel_ignores_department_filter(facts):
    panels = sales.dashboard(facts, Selection(["dairy"], last_date=date(2025, 3, 1)))
    assert collect_sorted_rows(panels.kpis) == [(1, 1, 1, 1.0)]
    assert collect_sorted_rows(panels.departments) == [
        ("dairy", 1, 25.0),
        ("produce", 3, 75.0),
    ]
    assert panels.facets.count() == 3


def test_scan_uses_predicate_pushdown_and_column_pruning(facts):
    plan = get_query_plan(
        sales.top_products(
            Selection(["a", "b"], date(2025, 2, 1), date(2025, 3, 31)).apply(facts)
        )
    )
    assert all(
        predicate in plan
        for predicate in (
            "In(department",
            "GreaterThanOrEqual(event_time",
            "LessThan(event_time",
        )
    )
    assert (
        "ReadSchema: struct<event_time:timestamp,product_name:string,department:string>"
        in plan
    )


def test_run_sql_binds_parameters_and_raises_on_invalid_query(facts):
    statement = "SELECT count(*) FROM order_facts WHERE department = :name"
    assert collect_sorted_rows(sales.run_sql(facts, statement, {"name": "dairy"})) == [
        (1,)
    ]
    # Simulated SQL injection attempt.
    assert collect_sorted_rows(
        sales.run_sql(facts, statement, {"name": "x' OR '1' = '1"})
    ) == [(0,)]
    with pytest.raises(AnalysisException):
        sales.run_sql(facts, "SELECT no_such_column FROM order_facts")


def test_marts(facts):
    columns = [
        "user_id",
        "order_count",
        "weighted_basket",
        "reorder_pct",
        "departments",
        "top_products",
    ]
    assert collect_sorted_rows(marts.customer_profiles(facts), *columns) == [
        (100, 2, 2.5, 25.0, ["produce", "dairy"], ["Banana", "Milk, Whole"]),
        (200, 1, 2.0, 0.0, ["Inconnu", "produce"], ["Banana", "Inconnu"]),
    ]
    assert collect_sorted_rows(marts.product_stats(facts))[0] == (
        10,
        "Banana",
        "fruit",
        "produce",
        3,
        2,
        3,
        33.33,
        1.0,
    )
    assert collect_sorted_rows(marts.department_performance(facts))[1:] == [
        ("dairy", 1, 1, 1, 1, 0.0, 3.0),
        ("produce", 4, 2, 2, 3, 25.0, 2.25),
    ]
    assert collect_sorted_rows(marts.temporal_patterns(facts)) == [
        ("0_9", 0, 9, 2, 4, 2.5),
        ("6_23", 6, 23, 1, 2, 2.0),
    ]


def test_popular_products_without_limit_or_department_filter(facts):
    ranked_df = marts.get_popular_products(marts.product_stats(facts), limit=0)
    assert collect_sorted_rows(ranked_df, "sales_rank", "product_id") == [
        (1, 10),
        (2, 11),
        (3, 12),
        (4, 13),
    ]


def test_positive_examples_exclude_top_ranked_product(facts):
    examples_df = positive_examples(
        marts.customer_profiles(facts), marts.product_stats(facts)
    )
    assert collect_sorted_rows(
        examples_df, "user_id", "favourite_rank", "product_id"
    ) == [(100, 2, 11), (200, 2, 13)]


def test_quality_thresholds_are_exclusive(facts):
    report = quality.report(
        facts,
        utc_time("06-01 00:05:00"),
        quality.Thresholds(basket_lines=2, customer_orders=1),
    )
    assert collect_sorted_rows(report.oversized_baskets) == [(1, 1, 100, 3)]
    assert collect_sorted_rows(report.hyperactive_customers) == [(1, 100, 2, 4)]
    assert collect_sorted_rows(report.overview, "first_seen", "last_seen") == [
        (utc_time("03-01 12:00:00"), NOW)
    ]


def test_freshness_status_boundaries(spark):
    facts_df = table(
        spark, [make_fact(event_time=utc_time("06-01 10:00:59"))], FACT_SCHEMA
    )
    check_times = [
        utc_time(f"06-01 {time}")
        for time in ("09:59:00", "10:04:59", "10:05:00", "10:59:59", "11:00:00")
    ]
    expected = [
        (-1, "fresh"),
        (4, "fresh"),
        (5, "warning"),
        (59, "warning"),
        (60, "stale"),
    ]
    assert (
        collect_sorted_rows(
            quality.freshness(facts_df, check_times), "age_minutes", "status"
        )
        == expected
    )


def test_completeness_supports_arbitrary_schema(spark):
    df = table(spark, [(0, "a")] * 18 + [(0, None), (None, None)], "x long, y string")
    assert collect_sorted_rows(quality.completeness(df, ["x", "y"])) == [
        ("x", 20, 19, 95.0, True),
        ("y", 20, 18, 90.0, False),
    ]
