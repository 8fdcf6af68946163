"""Tests for stock indicators, the replenishment plan and stockout alerts."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from aislewise.operators.stock import (
    DEFAULT_POLICY,
    RecentDays,
    compute_stock_indicators,
)
from aislewise.plans import demand, stock, stock_sql
from aislewise.schemas import FACT_SCHEMA, TABLE_SCHEMAS
from aislewise.streaming.stockouts import StockoutAlerts
from tests.odd_tables import make_edge_case_tables, write_tables
from tests.support import (
    IncrementalFileSource,
    assert_same_rows,
    utc_time,
    data_dir,
    make_fact,
    delete_last_commit,
    collect_sorted_rows,
    run_sql,
    table,
)

INPUT_TABLES = ("order_facts", "stock_levels", "deliveries")


def compute_indicators(spark, products):
    """Compute stock indicators from per-product tuples of (daily sales up to the last day, units on hand, units on order)."""
    fact_rows = [
        make_fact(
            product_id=product_id,
            event_time=utc_time("04-30 12:00:00") - timedelta(days_ago),
        )
        for product_id, (daily_sales, *_) in enumerate(products)
        for days_ago, units_sold in enumerate(reversed(daily_sales))
        for _ in range(units_sold)
    ]
    inventory = [
        (product_id, *units) for product_id, (_, *units) in enumerate(products)
    ]
    facts_df = table(spark, fact_rows, FACT_SCHEMA)
    inventory = table(spark, inventory, "product_id long, on_hand long, on_order long")
    return compute_stock_indicators(
        facts_df, inventory, RecentDays.of(facts_df, DEFAULT_POLICY)
    )


def test_stock_warnings_require_sufficient_demand(spark):
    steady_sales = [4] * 35
    cases = [
        ("ok", steady_sales, 8, 0),
        ("reorder", steady_sales, 7, 0),
        ("ok", steady_sales, 7, 1),
        ("stockout", steady_sales, -2, 50),
        ("overstock", steady_sales, 4 * 56 + 1, 0),
        ("uncounted", steady_sales, None, 0),
        ("slow", [1] + [0] * 20, 500, 0),
        ("new", [9] * 6, 0, 0),
        ("idle", [9] + [0] * 28, 500, 0),
        ("idle", [], 500, 0),
    ]
    statuses = collect_sorted_rows(
        compute_indicators(spark, [case[1:] for case in cases]), "product_id", "status"
    )
    assert statuses == [
        (product_id, status) for product_id, (status, *_) in enumerate(cases)
    ]


def test_short_history_is_averaged_over_available_days(spark):
    assert collect_sorted_rows(compute_indicators(spark, [([3] * 10, 30, 0)])) == [
        (0, 30, 3.0, 30, 0, 6, 10.0, "ok")
    ]


def test_replenishment_plan_allocates_forecast_and_orders_shortfall(spark):
    tables = data_dir("sf0.01")
    columns = ["product_id", "recent_units", "on_hand", "on_order", "reorder_point"]
    active_products = [
        row
        for row in collect_sorted_rows(run_sql(stock_sql.STOCK_KPIS, tables), *columns)
        if row[1]
    ]
    build_since_clause = "FROM order_facts WHERE event_time >= TIMESTAMPTZ '2025-04-{:02d} 00:00:00+00'".format
    primary_department = {}
    department_units = Counter()
    forecasts = defaultdict(float)
    negated_sales_counts = run_sql(
        f"SELECT product_id, -count(*), department {build_since_clause(3)} GROUP BY ALL",
        tables,
    )
    for product_id, _, department in collect_sorted_rows(negated_sales_counts):
        primary_department.setdefault(product_id, department)
    for product_id, units_sold, *_ in active_products:
        department_units[primary_department[product_id]] += units_sold
    for department, predicted_lines in collect_sorted_rows(
        demand.demand_week_ahead(spark, tables), "department", "predicted_lines"
    ):
        forecasts[department] += predicted_lines

    plan = collect_sorted_rows(stock.replenishment_plan(spark, tables))
    for row, (product_id, units_sold, on_hand, on_order, reorder_point) in zip(
        plan, active_products, strict=True
    ):
        share = units_sold / department_units[primary_department[product_id]]
        department_forecast = forecasts[primary_department[product_id]]
        order_quantity = (
            None
            if on_hand is None
            else max(0, math.ceil(row[4] + reorder_point - on_hand - on_order))
        )
        expected_metrics = (
            share,
            department_forecast,
            share * department_forecast,
            on_hand,
            on_order,
            reorder_point,
            order_quantity,
        )
        assert row == pytest.approx(
            (product_id, primary_department[product_id], *expected_metrics)
        )
    [(last_week_units,)] = collect_sorted_rows(
        run_sql(f"SELECT count(*) {build_since_clause(24)}", tables)
    )
    assert sum(row[4] for row in plan) == pytest.approx(last_week_units, rel=0.25)


def test_replenishment_plan_is_empty_without_forecast(spark, tmp_path):
    assert stock.replenishment_plan(
        spark, write_tables(tmp_path, {"order_facts": [make_fact()]})
    ).isEmpty()


class TestStockoutAlerts:
    @pytest.fixture
    def deliver(self, folder):
        """Return a helper that appends to the three sources, runs a new job and deletes its last commit to force a replay."""
        sources = [
            IncrementalFileSource(folder / f"{name}.parquet", TABLE_SCHEMAS[name])
            for name in INPUT_TABLES
        ]

        def append_and_run(*batches):
            for source, rows in zip(sources, batches, strict=True):
                source.add(rows)
            alerts = StockoutAlerts(folder / "job")
            alerts.start(*[source.stream() for source in sources]).awaitTermination()
            delete_last_commit(folder / "job")
            return alerts

        return append_and_run

    def test_alert_is_raised_ended_then_withdrawn_by_late_arriving_delivery(
        self, deliver
    ):
        sales = [
            make_fact(event_time=utc_time(f"03-0{day} 00:00:00")) for day in (2, 3)
        ]
        deliver(sales, [(1, 10, 0, 1, utc_time("03-01 00:00:00"))], [])
        deliver([], [], [(1, 10, 5, None, utc_time("03-04 00:00:00"))])
        alerts = deliver([], [], [(2, 10, 2, None, utc_time("03-02 00:00:00"))])
        assert collect_sorted_rows(
            alerts.changes(), "batch_no", "change", "ended_at", "oversold_units"
        ) == [
            (1, "raised", None, 1),
            (2, "ended", utc_time("03-04 00:00:00"), 1),
            (3, "withdrawn", None, None),
        ]
        assert alerts.read().isEmpty()

    def test_alerts_match_reference_sql_after_each_out_of_order_batch(
        self, folder, deliver
    ):
        tables = [
            random.Random(2).sample(rows, len(rows))
            for rows in map(make_edge_case_tables().get, INPUT_TABLES)
        ]
        for batch_index in range(3):
            alerts = deliver(*[rows[batch_index::3] for rows in tables])
            assert_same_rows(
                alerts.read(), run_sql(stock_sql.STREAM_STOCKOUT_ALERTS, folder.path)
            )
        assert alerts.changes().select("change").distinct().count() == 4
