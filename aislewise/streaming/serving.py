"""Streaming inference with saved models: product recommendations and next-day demand forecasts."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from aislewise.ml.candidates import get_top_products_by_department
from aislewise.ml.demand_model import DemandModel
from aislewise.ml.recommend import serve_requests
from aislewise.ml.reorder_model import ReorderModel
from aislewise.operators import demand
from aislewise.operators.requests import parse_requests
from aislewise.schemas import DOUBLE, INT, LONG, TEXT, schema
from aislewise.session import cached
from aislewise.sources.folders import Folder
from aislewise.sources.mart_store import MartStore
from aislewise.sources.merging_log import CompactingLog
from aislewise.sources.versions import Snapshot
from aislewise.streaming import runner

RESPONSE_SCHEMA = schema(
    request_id=LONG,
    status=TEXT,
    user_id=LONG,
    result_count=INT,
    product_ids=ArrayType(LONG),
    probabilities=ArrayType(DOUBLE),
)


class RecommendationServer:
    """Stores one response per request, using a fixed model and the latest version of the marts.

    Customer profiles are looked up by key. Candidate products are selected once per version of the product mart.
    """

    def __init__(self, folder: Folder, model: ReorderModel, marts: MartStore):
        self._folder = folder
        self._model = model
        self._marts = marts
        self._answers = CompactingLog(
            folder / "answers", lambda: RESPONSE_SCHEMA, ["request_id"]
        )
        self._shelves = Snapshot(folder / "shelves")

    def start(self, requests: DataFrame, every: str | None = None) -> StreamingQuery:
        return runner.start(requests, self.handle, self._folder, every)

    def read(self) -> DataFrame:
        return self._answers.read().drop("batch_no")

    def handle(self, requests: DataFrame, batch_id: str) -> None:
        version = self._marts.version("product_stats")
        self._shelves.replace(
            get_top_products_by_department(self._marts.read("product_stats")), version
        )
        profiles = self._marts.look_up(
            "customer_profiles", parse_requests(requests).select("user_id").distinct()
        )
        self._answers.append(
            serve_requests(requests, self._model, profiles, self._shelves.read()),
            batch_id,
        )
        self._answers.tidy()


class LiveDemandForecast:
    """Publishes each department's forecast for the day after the latest fact row, once per micro-batch."""

    def __init__(self, folder: Folder, model: DemandModel):
        self._folder = folder
        self._model = model
        self._forecasts = Snapshot(folder / "forecasts")

    def start(self, facts: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query in complete output mode, since the state is only one count per department and day."""
        return runner.start(
            demand.count_daily_lines(facts),
            self._handle,
            self._folder,
            every,
            "complete",
        )

    def read(self) -> DataFrame:
        return self._forecasts.read()

    def _handle(self, daily_counts: DataFrame, batch_id: str) -> None:
        with cached(daily_counts):
            self._forecasts.replace(
                self._model.forecast_next_day(daily_counts), batch_id
            )
