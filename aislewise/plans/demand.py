"""Jobs for department-level demand features and forecasts."""

from pyspark.sql import DataFrame, SparkSession

from aislewise.ml.demand_model import (
    DAYS_AHEAD_SCHEMA,
    NEXT_DAY_SCHEMA,
    TEST_DAYS,
    DemandModel,
    fit_and_backtest,
)
from aislewise.operators import demand
from aislewise.operators.demand import DAYS_PER_WEEK, Calendar
from aislewise.session import materialize, create_empty_df, resolve_output_folder
from aislewise.sources.tables import Tables
from aislewise.streaming.serving import LiveDemandForecast
from aislewise.warehouse import Warehouse


def _materialize_daily_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(demand.count_daily_lines(Tables(spark, data_dir).facts()))


def demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily line counts per department, with day-of-week and prior-week sales features."""
    daily_lines = _materialize_daily_lines(spark, data_dir)
    return demand.features(daily_lines, Calendar.of(daily_lines))


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    test_days: int = TEST_DAYS,
    out: str | None = None,
) -> DataFrame:
    """Train and save the demand model, then return its forecasts for the holdout period and the following day."""
    return Warehouse(resolve_output_folder(spark, out)).forecast_demand(
        Tables(spark, data_dir).facts(), test_days
    )


def forecast_vs_actual(
    spark: SparkSession, data_dir: str, test_days: int = TEST_DAYS
) -> DataFrame:
    """Return forecast errors for the holdout period, per department and overall."""
    return demand.compute_forecast_errors(
        fit_and_backtest(_materialize_daily_lines(spark, data_dir), test_days)[1]
    )


def demand_week_ahead(
    spark: SparkSession, data_dir: str, days: int = DAYS_PER_WEEK
) -> DataFrame:
    """Train on the full history and forecast ``days`` days ahead recursively, using earlier predictions as inputs."""
    daily_lines = _materialize_daily_lines(spark, data_dir)
    model = DemandModel.fit(
        materialize(demand.features(daily_lines, Calendar.of(daily_lines)))
    )
    return (
        model.forecast_ahead(daily_lines, days)
        if model
        else create_empty_df(spark, DAYS_AHEAD_SCHEMA)
    )


def stream_demand_scoring(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Train and save the demand model, score the fact stream, and return the latest published forecast."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse(resolve_output_folder(spark, out))
    if warehouse.forecast_demand(tables.facts()).isEmpty():
        return create_empty_df(spark, NEXT_DAY_SCHEMA)
    live_forecast = LiveDemandForecast(
        warehouse.folder / "demand_outlook", warehouse.demand_model()
    )
    live_forecast.start(tables.stream("order_facts")).awaitTermination()
    return live_forecast.read()
