"""Random forest demand model that predicts a department's daily order line count from the previous week."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    inline,
    lit,
    struct,
    when,
)

from aislewise.functions.times import utc_now, weekday_from_sunday
from aislewise.ml.sampling import SEED, repartition_deterministically
from aislewise.operators import demand
from aislewise.operators.demand import HISTORY_COLUMNS, DAYS_PER_WEEK, Calendar
from aislewise.schemas import DATE, DOUBLE, INT, LONG, TEXT, schema
from aislewise.session import materialize
from aislewise.sources.folders import Folder
from aislewise.sources.versions import VersionStore

TEST_DAYS = 14
INPUT_COLUMNS = ("department_level", "day_of_week", *HISTORY_COLUMNS)
_FORECAST_SCHEMA = schema(
    lag_1=DOUBLE, lag_7=DOUBLE, mean_7=DOUBLE, predicted_lines=DOUBLE
)
DAYS_AHEAD_SCHEMA = schema(
    schema(department=TEXT, days_ahead=INT, forecast_date=DATE), _FORECAST_SCHEMA
)
NEXT_DAY_SCHEMA = schema(
    department=TEXT,
    forecast_date=DATE,
    lag_1=LONG,
    lag_7=LONG,
    mean_7=DOUBLE,
    predicted_lines=DOUBLE,
)
_LEVELS_SCHEMA = schema(department=TEXT, department_level=DOUBLE)


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters for the demand model."""

    trees: int = 40
    depth: int = 8
    rows_per_leaf: int = 3
    bins: int = 64
    seed: int = SEED


DEFAULT_FOREST_SETTINGS = ForestSettings()


def _feature_vector() -> Column:
    return array_to_vector(array(*[col(name).cast("double") for name in INPUT_COLUMNS]))


@dataclass(frozen=True)
class DemandModel:
    """Demand forecaster that target-encodes each department as its *level*, its mean demand over the training days.

    The encoding gives similar departments similar values and supports any cardinality. Unseen departments fall
    back to their trailing 7-day mean.
    """

    forest: RandomForestRegressionModel
    levels: DataFrame

    @classmethod
    def fit(
        cls, features: DataFrame, settings: ForestSettings = DEFAULT_FOREST_SETTINGS
    ) -> DemandModel | None:
        """Train on the rows of ``features`` that have a full week of history. Return None if there are no such rows."""
        train_df = features.dropna()
        row_count = train_df.count()
        if not row_count:
            return None
        levels = train_df.groupBy("department").agg(
            avg("line_count").alias("department_level")
        )
        inputs = repartition_deterministically(
            train_df.join(levels, "department"), ["department", "event_date"], row_count
        )
        regressor = RandomForestRegressor(
            labelCol="line_count",
            predictionCol="predicted_lines",
            numTrees=settings.trees,
            maxDepth=settings.depth,
            minInstancesPerNode=settings.rows_per_leaf,
            maxBins=settings.bins,
            featureSubsetStrategy="sqrt",
            seed=settings.seed,
        )
        return cls(
            regressor.fit(
                inputs.select("line_count", _feature_vector().alias("features"))
            ),
            levels,
        )

    def save(self, folder: Folder, **metrics: float | None) -> None:
        """Save the model to ``folder``, replacing the current version."""
        with VersionStore(folder).next_version() as version_dir:
            self.forest.save((version_dir / "forest").path)
            (version_dir / "levels").write_rows(self.levels)
            version_dir.write_json(
                "metadata.json",
                {
                    "training_date": utc_now().isoformat(),
                    "inputs": INPUT_COLUMNS,
                    **metrics,
                },
            )

    @classmethod
    def load(cls, folder: Folder) -> DemandModel:
        version_dir = VersionStore(folder).current()
        forest = RandomForestRegressionModel.load(
            (version_dir / "forest").require("forest").path
        )
        return cls(
            forest,
            (version_dir / "levels")
            .require("department levels")
            .read_rows(_LEVELS_SCHEMA),
        )

    def predict(self, features: DataFrame) -> DataFrame:
        """Add ``predicted_lines`` to the output of :func:`aislewise.operators.demand.features`."""
        return self._apply(self._with_level(features)).select(
            *features.columns, "predicted_lines"
        )

    def forecast_ahead(self, daily_demand: DataFrame, horizon: int) -> DataFrame:
        """Forecast ``horizon`` days past the end of ``daily_demand``, feeding each prediction into the next step.

        Each department is one row holding a rolling 7-day window, so the steps need no shuffle and run as one job.
        """
        last_date = lit(Calendar.of(daily_demand).last).cast("date")
        days_ago = datediff(last_date, "event_date")
        last_week_counts = [
            F.sum(when(days_ago == lag, col("line_count")).otherwise(0))
            for lag in reversed(range(DAYS_PER_WEEK))
        ]
        df = daily_demand.groupBy("department").agg(
            array(*last_week_counts).cast("array<double>").alias("week")
        )
        lag_features = {
            "lag_1": col("week")[DAYS_PER_WEEK - 1],
            "lag_7": col("week")[0],
            "mean_7": sum(col("week")[day] for day in range(DAYS_PER_WEEK))
            / DAYS_PER_WEEK,
        }
        df = self._with_level(df.withColumns(lag_features))
        for days_ahead in range(1, horizon + 1):
            date = date_add(last_date, days_ahead)
            step = struct(
                lit(days_ahead).alias("days_ahead"),
                date.alias("forecast_date"),
                *lag_features,
                "predicted_lines",
            )
            shifted_window = array_append(
                F.slice("week", 2, DAYS_PER_WEEK - 1), col("predicted_lines")
            )
            df = self._apply(
                df.withColumns(
                    {**lag_features, "day_of_week": weekday_from_sunday(date)}
                )
            )
            df = df.withColumns(
                {f"step_{days_ahead}": step, "week": shifted_window}
            ).drop("predicted_lines")
        return df.select(
            "department",
            inline(
                array(*[f"step_{days_ahead}" for days_ahead in range(1, horizon + 1)])
            ),
        )

    def forecast_next_day(self, daily_demand: DataFrame) -> DataFrame:
        """Return the first step of :meth:`forecast_ahead`, which uses only observed counts."""
        lag_counts = {name: col(name).cast("bigint") for name in ("lag_1", "lag_7")}
        return (
            self.forecast_ahead(daily_demand, 1)
            .drop("days_ahead")
            .withColumns(lag_counts)
        )

    def _with_level(self, df: DataFrame) -> DataFrame:
        encoded = df.join(self.levels, "department", "left")
        return encoded.withColumn(
            "department_level", coalesce("department_level", "mean_7")
        )

    def _apply(self, df: DataFrame) -> DataFrame:
        return self.forest.transform(df.withColumn("features", _feature_vector())).drop(
            "features"
        )


def fit_and_backtest(
    daily_demand: DataFrame,
    test_days: int = TEST_DAYS,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
) -> tuple[DemandModel | None, DataFrame]:
    """Fit on all but the last ``test_days`` days, then forecast the holdout period and the following day.

    Each forecast is one day ahead. If there is too little history to train on, return None and an empty forecast.
    """
    calendar = Calendar.of(daily_demand)
    features = materialize(demand.features(daily_demand, calendar, next_day=True))
    is_holdout = col("event_date") > date_sub(
        lit(calendar.last).cast("date"), test_days
    )
    model = DemandModel.fit(features.filter(~is_holdout), settings)
    if model:
        predictions = model.predict(features.filter(is_holdout))
    else:
        predictions = features.limit(0).withColumn("predicted_lines", lit(0.0))
    return model, predictions.select(
        "department",
        col("event_date").alias("forecast_date"),
        col("line_count").alias("actual_lines"),
        "predicted_lines",
    )
