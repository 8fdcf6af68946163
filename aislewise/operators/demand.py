"""Daily demand per department, forecasting features and forecast error metrics."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    explode,
    grouping,
    lag,
    lit,
    sequence,
    sqrt,
    var_pop,
    when,
)

from aislewise.functions.times import utc_date, weekday_from_sunday
from aislewise.operators.sales import count_lines

DAYS_PER_WEEK = 7
HISTORY_COLUMNS = ("lag_1", "lag_7", "mean_7")


@dataclass(frozen=True)
class Calendar:
    """The first and last dates with demand. Both are None if there is no demand."""

    first: date | None
    last: date | None

    @classmethod
    def of(cls, daily_demand: DataFrame) -> "Calendar":
        return cls(*daily_demand.agg(F.min("event_date"), F.max("event_date")).first())


def count_daily_lines(facts: DataFrame) -> DataFrame:
    """Count lines per department and day, omitting days without lines. Supports batch and streaming input."""
    return count_lines(facts, "department", utc_date("event_time").alias("event_date"))


def features(
    daily_demand: DataFrame, calendar: Calendar, next_day: bool = False
) -> DataFrame:
    """Build a zero-filled daily series per department, with weekday, lag and 7-day rolling mean features.

    No feature uses demand from the row's own day or later. ``next_day`` appends the day after ``calendar.last``,
    with a null ``line_count``.
    """
    first_date, last_date = (
        lit(day).cast("date") for day in (calendar.first, calendar.last)
    )
    dates = explode(sequence(first_date, date_add(last_date, int(next_day)))).alias(
        "event_date"
    )
    date_spine = (
        daily_demand.select("department").distinct().select("department", dates)
    )
    series = date_spine.join(
        daily_demand, ["department", "event_date"], "left"
    ).withColumn(
        "line_count",
        when(col("event_date") <= last_date, coalesce("line_count", lit(0))),
    )
    window = Window.partitionBy("department").orderBy("event_date")
    lag_7 = lag("line_count", DAYS_PER_WEEK).over(window)
    return series.select(
        "department",
        "event_date",
        weekday_from_sunday("event_date").alias("day_of_week"),
        "line_count",
        lag("line_count").over(window).alias("lag_1"),
        lag_7.alias("lag_7"),
        when(
            lag_7.isNotNull(),
            avg("line_count").over(window.rowsBetween(-DAYS_PER_WEEK, -1)),
        ).alias("mean_7"),
    )


def compute_forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Compute MAE, RMSE and R-squared for forecasts that have an actual value, per department and overall."""
    error = col("predicted_lines") - col("actual_lines")
    error_stats = (
        forecasts.filter(col("actual_lines").isNotNull())
        .rollup("department")
        .agg(
            when(grouping("department") == 1, "overall")
            .otherwise("department")
            .alias("scope"),
            count("*").alias("point_count"),
            F.sum("actual_lines").alias("actual_lines"),
            F.sum("predicted_lines").alias("predicted_lines"),
            avg(F.abs(error)).alias("mae"),
            sqrt(avg(error * error)).alias("rmse"),
            when(
                F.min("actual_lines") < F.max("actual_lines"), var_pop("actual_lines")
            ).alias("variance"),
        )
    )
    return error_stats.select(
        "scope",
        coalesce("department", lit("")).alias("department"),
        *["point_count", "actual_lines", "predicted_lines", "mae", "rmse"],
        coalesce("variance", lit(0.0)).alias("actual_variance"),
        (1 - col("rmse") ** 2 / col("variance")).alias("r2"),
    )
