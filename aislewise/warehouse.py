"""The warehouse's storage layout under a single root folder, and the batch jobs that populate it."""

import logging
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64

from aislewise.errors import MissingDataError
from aislewise.functions.times import utc_now
from aislewise.ml import recommend, reorder_model
from aislewise.ml.demand_model import TEST_DAYS, DemandModel, fit_and_backtest
from aislewise.ml.reorder_model import (
    DEFAULT_TRAINING_SETTINGS,
    ReorderModel,
    TrainingResult,
    TrainingSettings,
)
from aislewise.operators import demand, sales
from aislewise.operators.catalog import Catalog
from aislewise.operators.enrich import enrich_lines
from aislewise.operators.filters import NO_FILTER, Selection
from aislewise.operators.headers import get_first_headers
from aislewise.operators.joins import prune_to_matching_keys
from aislewise.operators.requests import USUAL_LIST
from aislewise.schemas import LINE_SCHEMA, TEXT, schema
from aislewise.session import materialize, materialize_concurrently
from aislewise.sources.batch_log import BatchLog
from aislewise.sources.fact_table import FactTable
from aislewise.sources.folders import Folder
from aislewise.sources.mart_store import MODEL_MARTS, MartStore
from aislewise.sources.topics import ParquetTopic
from aislewise.sources.versions import RETENTION, Snapshot

log = logging.getLogger(__name__)


def _compute_checksum(df: DataFrame) -> str:
    """Return a checksum that is independent of row order and file layout."""
    row_hash = xxhash64(*sorted(df.columns)).cast("decimal(28,0)")
    return "{} rows, hash sum {}".format(*df.agg(count("*"), F.sum(row_hash)).first())


class Warehouse:
    """Provides access to the topic, fact table, marts, models and model outputs. Each is created on first write.

    Superseded files are kept for ``retention``, which should exceed the duration of the longest read.
    """

    def __init__(self, folder: Folder, retention: timedelta = RETENTION):
        self.folder = folder
        self.spark = folder.spark
        self.facts = FactTable(folder / "facts", retention)
        self.marts = MartStore(folder / "marts", retention)
        self.recommendations = Snapshot(folder / "recommendations", retention)
        self.forecasts = Snapshot(folder / "forecasts", retention)

    @property
    def topic(self) -> ParquetTopic:
        """The built-in Parquet topic, for deployments without Kafka."""
        return ParquetTopic((self.folder / "topic").create())

    def load_history(self, facts: DataFrame, batch_id: str = "history") -> bool:
        """Append already enriched fact rows and return whether the batch was new.

        Idempotent for the same rows and batch id. Raises if the batch id is reused with different rows.
        """
        return self.facts.append(facts, batch_id, _compute_checksum(facts))

    def backfill(
        self,
        lines: DataFrame,
        headers: DataFrame,
        catalog: Catalog,
        batch_id: str,
        now: datetime | None = None,
    ) -> DataFrame:
        """Enrich lines that missed ingestion, append them under ``batch_id`` and return the stored fact rows.

        Idempotent for the same lines and batch id. Raises if the batch id is reused with different lines.
        """
        lookups = materialize_concurrently(
            get_first_headers(prune_to_matching_keys(headers, lines, "order_id")),
            catalog.dimension(),
        )
        facts, rejected_lines = enrich_lines(lines, *lookups, now or utc_now())
        self.backfill_set_aside.append(rejected_lines, batch_id)
        self.facts.append(facts, batch_id, _compute_checksum(lines))
        return self.facts.read_batch(batch_id)

    @property
    def backfill_set_aside(self) -> BatchLog:
        """Backfill lines rejected for a missing id or header, with the rejection ``reason``."""
        return BatchLog(
            self.folder / "backfill_set_aside", schema(LINE_SCHEMA, reason=TEXT)
        )

    def dashboard(self, fact_filter: Selection = NO_FILTER) -> sales.Dashboard:
        """Build the sales dashboard. Only the facets scan months outside the filter's date range."""
        panels = sales.dashboard(self.facts.read(fact_filter.dates_only()), fact_filter)
        return replace(
            panels, facets=sales.count_lines_by_department(self.facts.read())
        )

    def model_marts(self) -> list[DataFrame]:
        """Return the customer and product marts. Raises if either is missing or empty."""
        return [self.marts.scan(name) for name in MODEL_MARTS]

    def train_reorder_model(
        self, settings: TrainingSettings = DEFAULT_TRAINING_SETTINGS
    ) -> TrainingResult:
        """Train the reorder model on the stored marts and overwrite the saved model."""
        result = reorder_model.train(*self.model_marts(), settings)
        result.model.save(self.folder / "reorder_model")
        return result

    def reorder_model(self) -> ReorderModel:
        return ReorderModel.load(self.folder / "reorder_model")

    def recommend(self, length: int = USUAL_LIST) -> DataFrame:
        """Generate, store and return recommendations for every customer, using the saved model and stored marts."""
        self.recommendations.replace(
            recommend.recommend(self.reorder_model(), *self.model_marts(), length)
        )
        return self.recommendations.read()

    def recommend_for(self, user_id: int, length: int = USUAL_LIST) -> DataFrame:
        """Return one customer's recommendations without storing them. Raises if the customer is not in the mart."""
        profiles, products = self.model_marts()
        profile = profiles.filter(col("user_id") == user_id)
        if profile.isEmpty():
            raise MissingDataError(f"customer {user_id} is not in the customer mart")
        return recommend.recommend(self.reorder_model(), profile, products, length)

    def forecast_demand(
        self, facts: DataFrame, test_days: int = TEST_DAYS
    ) -> DataFrame:
        """Train and save the demand model, and store its forecasts for the held-out days and the day after."""
        model, forecasts = fit_and_backtest(
            materialize(demand.count_daily_lines(facts)), test_days
        )
        self.forecasts.replace(forecasts)
        if model:
            overall_metrics = (
                demand.compute_forecast_errors(self.forecasts.read())
                .filter(col("scope") == "overall")
                .first()
            )
            r2 = overall_metrics and overall_metrics.r2
            log.info("demand model: R² on the held-out days is %s", r2)
            model.save(self.folder / "demand_model", r2=r2)
        return self.forecasts.read()

    def demand_model(self) -> DemandModel:
        return DemandModel.load(self.folder / "demand_model")
