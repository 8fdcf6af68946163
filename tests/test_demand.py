import statistics
from datetime import date, timedelta

import pytest

from aislewise.ml.demand_model import (
    DAYS_AHEAD_SCHEMA,
    NEXT_DAY_SCHEMA,
    fit_and_backtest,
)
from aislewise.operators.demand import compute_forecast_errors
from aislewise.plans import demand, demand_sql
from aislewise.schemas import FACT_SCHEMA
from aislewise.streaming.serving import LiveDemandForecast
from aislewise.warehouse import Warehouse
from tests.odd_tables import make_edge_case_facts, write_tables
from tests.support import (
    IncrementalFileSource,
    data_dir,
    make_fact,
    delete_last_commit,
    collect_records,
    collect_sorted_rows,
    run_sql,
    table,
)

DAILY_SCHEMA = "department string, event_date date, line_count long"


def make_daily_counts(spark, counts):
    return table(
        spark,
        [
            ("dairy", date(2025, 1, 1) + timedelta(n), count)
            for n, count in enumerate(counts)
        ],
        DAILY_SCHEMA,
    )


def test_forecast_r2_exceeds_threshold_on_held_out_data(spark):
    (overall,) = collect_records(
        demand.forecast_vs_actual(spark, data_dir("sf0.01")).filter("scope = 'overall'")
    )
    assert overall["r2"] > 0.7


def test_forecast_has_no_same_day_or_future_data_leakage(spark):
    counts = [10 + 7 * (day % 7) + day for day in range(60)]
    baseline = collect_sorted_rows(
        fit_and_backtest(make_daily_counts(spark, counts))[1]
    )
    altered = collect_sorted_rows(
        fit_and_backtest(make_daily_counts(spark, counts[:50] + [1] * 10))[1]
    )
    assert [row[2] for row in baseline] == [*counts[-14:], None]
    assert [row[3] for row in baseline[:5]] == [row[3] for row in altered[:5]]
    assert [row[3] for row in baseline[5:]] != [row[3] for row in altered[5:]]


@pytest.mark.parametrize(("days", "forecasts"), [(0, 0), (21, 0), (22, 15)])
def test_forecast_requires_22_days_of_history(spark, days, forecasts):
    assert (
        fit_and_backtest(make_daily_counts(spark, [3] * days))[1].count() == forecasts
    )


def test_jobs_return_no_rows_without_model(spark, tmp_path):
    input_dir = write_tables(tmp_path, {"order_facts": [make_fact()]})
    jobs = [
        demand.demand_forecast,
        demand.forecast_vs_actual,
        demand.demand_week_ahead,
        demand.stream_demand_scoring,
    ]
    for job in jobs:
        assert job(spark, input_dir).isEmpty()


def test_recursive_forecast_uses_previous_predictions_as_features(spark, tmp_path):
    input_dir = write_tables(tmp_path, {"order_facts": make_edge_case_facts()})
    history = collect_sorted_rows(
        run_sql(demand_sql.DEMAND_FEATURES, input_dir),
        "department",
        "event_date",
        "line_count",
    )
    series_by_department = {
        name: [count for row_department, _, count in history if row_department == name]
        for name, *_ in history
    }
    forecast_df = demand.demand_week_ahead(spark, input_dir)
    assert (
        forecast_df.schema.simpleString() == DAYS_AHEAD_SCHEMA.simpleString()
        and forecast_df.count() == 7 * len(series_by_department)
    )
    for (
        department,
        days_ahead,
        forecast_date,
        *features,
        predicted,
    ) in collect_sorted_rows(forecast_df):
        series = series_by_department[department]
        assert forecast_date == history[-1][1] + timedelta(
            days_ahead
        ) and 0 <= predicted <= max(count for *_, count in history)
        assert features == pytest.approx(
            [series[-1], series[-7], statistics.mean(series[-7:])]
        )
        series.append(predicted)


def test_final_streaming_forecast_matches_batch_forecast(spark, folder):
    warehouse = Warehouse(folder)
    source = IncrementalFileSource(folder / "arriving", FACT_SCHEMA)
    batch_forecast_df = warehouse.forecast_demand(
        table(spark, make_edge_case_facts(), FACT_SCHEMA)
    ).filter("actual_lines IS NULL")
    for rows in (
        make_edge_case_facts()[::2],
        [*make_edge_case_facts()[1::2], make_fact(department="brand new")],
    ):
        source.add(rows)
        live_forecast = LiveDemandForecast(folder / "job", warehouse.demand_model())
        live_forecast.start(source.stream()).awaitTermination()
        delete_last_commit(folder / "job")
    columns = ["department", "forecast_date", "predicted_lines"]
    assert collect_sorted_rows(
        live_forecast.read().filter("department <> 'brand new'"), *columns
    ) == collect_sorted_rows(batch_forecast_df, *columns)
    assert (
        live_forecast.read()
        .filter("department = 'brand new' AND predicted_lines >= 0")
        .count()
        == 1
    )
    assert live_forecast.read().schema.simpleString() == NEXT_DAY_SCHEMA.simpleString()


def test_training_is_deterministic_across_runs(spark, tmp_path):
    input_dir = write_tables(tmp_path, {"order_facts": make_edge_case_facts()})
    columns = ["department", "predicted_lines"]
    batch_forecast_df = demand.demand_forecast(spark, input_dir).filter(
        "actual_lines IS NULL"
    )
    assert (
        collect_sorted_rows(demand.stream_demand_scoring(spark, input_dir), *columns)
        == collect_sorted_rows(batch_forecast_df, *columns)
        != []
    )


def test_forecast_errors(spark):
    rows = [("a", 1, 2.0), ("a", 5, 4.0), ("", 3, 3.0), ("", 3, 7.0), ("a", None, 9.0)]
    errors_df = compute_forecast_errors(
        table(
            spark, rows, "department string, actual_lines long, predicted_lines double"
        )
    )
    assert collect_sorted_rows(errors_df) == [
        ("department", "", 2, 6, 10.0, 2.0, 8**0.5, 0.0, None),
        ("department", "a", 2, 6, 6.0, 1.0, 1.0, 4.0, 0.75),
        (
            "overall",
            "",
            4,
            12,
            16.0,
            1.5,
            4.5**0.5,
            pytest.approx(2),
            pytest.approx(-1.25),
        ),
    ]
