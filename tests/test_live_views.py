"""Tests that live views match batch results with out-of-order rows and a restart and replay after each micro-batch."""

from datetime import date

import pytest

from aislewise.errors import InvalidDataError
from aislewise.operators import sales
from aislewise.operators.filters import Selection
from aislewise.operators.quality import Thresholds
from aislewise.plans import live_sql
from aislewise.schemas import FACT_SCHEMA
from aislewise.sources.fact_table import FactTable
from aislewise.sources.mart_store import MartStore
from aislewise.streaming.alerts import AnomalyAlerts
from aislewise.streaming.dashboard import LiveDashboard
from aislewise.streaming.open_dashboard import AdHocDashboard
from aislewise.streaming.runner import await_all
from aislewise.streaming.totals import DailyKpis, ProductStats, Throughput, TopProducts
from tests.odd_tables import make_edge_case_facts
from tests.support import (
    IncrementalFileSource,
    assert_same_rows,
    utc_time,
    make_fact,
    delete_last_commit,
    collect_sorted_rows,
    run_sql,
    table,
)


@pytest.fixture
def feed(folder):
    return IncrementalFileSource(folder / "order_facts.parquet", FACT_SCHEMA)


def deliveries(feed, *job_folders):
    """Add the rows in three batches. After each, yield the stream, then delete each job's last commit to force a replay."""
    for batch_index in range(3):
        feed.add(make_edge_case_facts()[batch_index::3])
        yield feed.stream()
        for job_folder in job_folders:
            delete_last_commit(job_folder)


@pytest.mark.parametrize(
    ("view", "sql"),
    [
        (DailyKpis, live_sql.STREAM_DAILY_KPIS),
        (Throughput, live_sql.STREAM_INGEST_THROUGHPUT),
        (TopProducts, live_sql.STREAM_TOP_PRODUCTS),
        (AnomalyAlerts, live_sql.STREAM_ANOMALY_ALERTS),
    ],
    ids=["daily_kpis", "throughput", "top_products", "alerts"],
)
def test_view_matches_sql_after_every_batch(folder, feed, view, sql):
    for stream in deliveries(feed, folder / "job"):
        view(folder / "job").start(stream).awaitTermination()
        assert_same_rows(view(folder / "job").read(), run_sql(sql, folder.path))


def test_product_mart_matches_sql_after_every_batch(folder, feed):
    marts = MartStore(folder / "marts")
    for stream in deliveries(feed, folder / "job"):
        ProductStats(folder / "job", marts).start(stream).awaitTermination()
        assert_same_rows(
            marts.scan("product_stats"),
            run_sql(live_sql.STREAM_PRODUCT_STATS, folder.path),
        )


def test_live_dashboard_matches_batch_and_rejects_changed_filter(folder, feed):
    fact_filter = Selection(
        ["crèmerie", "greengrocer"], date(2025, 2, 1), date(2025, 3, 31)
    )
    for stream in deliveries(
        feed, folder / "job" / "tallies", folder / "job" / "latest_lines"
    ):
        view = LiveDashboard(folder / "job", fact_filter)
        await_all(*view.start(stream, every=None))
    expected = sales.dashboard(feed.read(), fact_filter)
    assert_same_rows(view.figures(), expected.figures().filter("panel <> 'facet'"))
    for panel in (
        "kpis",
        "top_products",
        "orders_by_hour",
        "departments",
        "latest_lines",
    ):
        assert_same_rows(getattr(view.panels(), panel), getattr(expected, panel))
    with pytest.raises(InvalidDataError, match="another selection"):
        LiveDashboard(folder / "job").start(feed.stream())


def test_ad_hoc_dashboard_handles_filter_changes_between_batches(folder, feed):
    fresh_food_filter = Selection(
        ["crèmerie", "greengrocer"], date(2025, 2, 1), date(2025, 3, 31)
    )
    filters_by_batch = [
        {"a": fresh_food_filter},
        {"a": Selection(), "b": fresh_food_filter},
        {"a": fresh_food_filter, "b": Selection()},
    ]
    for stream, filters in zip(deliveries(feed, folder / "job"), filters_by_batch):
        view = AdHocDashboard(folder / "job")
        view.choose(filters)
        view.start(stream, every=None).awaitTermination()
    for name, fact_filter in filters_by_batch[-1].items():
        expected = sales.dashboard(feed.read(), fact_filter)
        assert_same_rows(view.panels(name).figures(), expected.figures())
        assert_same_rows(view.panels(name).latest_lines, expected.latest_lines)


def test_running_dashboard_applies_external_filter_change_without_new_rows(
    folder, feed
):
    feed.add(make_edge_case_facts())
    client = AdHocDashboard(folder / "job")
    query = AdHocDashboard(folder / "job").start(feed.stream(), "100 milliseconds")
    try:
        query.processAllAvailable()
        client.choose({"dairy": Selection(["crèmerie"])})
        # Wait twice: the first call may return after a source poll that started before the filter changed.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        client.panels("dairy").kpis,
        sales.kpis(feed.read().filter("department = 'crèmerie'")),
    )


def test_alert_fires_when_threshold_is_crossed_and_is_backdated_by_late_row(
    spark, folder
):
    facts = FactTable(folder / "facts")
    alerts = AnomalyAlerts(folder / "job", Thresholds(basket_lines=2))
    query = alerts.start(facts.stream(folder / "job"), every="100 milliseconds")
    steps = [
        ([3, 4], []),
        ([5], [(3, utc_time("03-05 00:00:00"))]),
        ([1], [(4, utc_time("03-04 00:00:00"))]),
    ]
    try:
        for days, expected in steps:
            lines = [
                make_fact(event_time=utc_time(f"03-0{day} 00:00:00")) for day in days
            ]
            facts.append(table(spark, lines, FACT_SCHEMA), f"day-{days[0]}")
            query.processAllAvailable()
            assert (
                collect_sorted_rows(alerts.read(), "observed_count", "crossed_at")
                == expected
            )
    finally:
        query.stop()
