"""A single streaming dashboard job that serves any selection of departments and dates."""

import hashlib
import json
from collections.abc import Callable, Mapping
from functools import partial, reduce
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from aislewise.errors import MissingDataError
from aislewise.functions.times import utc_day_start
from aislewise.operators import sales
from aislewise.operators.filters import Selection
from aislewise.operators.joins import prune_to_matching_keys
from aislewise.operators.ranking import get_top_n_per_group
from aislewise.schemas import INT, LONG, TEXT, TIME, schema
from aislewise.session import cached, run_concurrently
from aislewise.sources.folders import Folder
from aislewise.sources.merging_log import CompactingLog
from aislewise.sources.versions import Snapshot, VersionStore
from aislewise.streaming import runner
from aislewise.streaming.dashboard import REFRESH_INTERVAL, build_dashboard_panels

_SUMMARY_SCHEMA = schema(
    event_time=TIME,
    department=TEXT,
    hour=INT,
    order_id=LONG,
    user_id=LONG,
    product_name=TEXT,
    line_count=LONG,
    kind=TEXT,
)


class AdHocDashboard:
    """Reads the facts once, unfiltered, and pre-aggregates them by day and department to serve any selection.

    The summaries hold line counts per basket and hour, line counts per product name, and the latest lines. A new
    selection is backfilled from all summaries. Later refreshes are incremental: an order or customer is counted only
    if it is absent from that selection's earlier summaries. Results are keyed by a hash of the filter rather than its
    name, so changing a selection or restarting the job cannot mix results from different filters.
    """

    def __init__(self, folder: Folder):
        self._folder = folder
        self._summaries = CompactingLog(
            folder / "summaries",
            lambda: _SUMMARY_SCHEMA,
            ["event_time", "order_id"],
            ["kind"],
        )
        self._choices = VersionStore(folder / "selections")
        self._alarm = runner.MicroBatchTrigger(folder)
        self._answers: dict[str, Snapshot] = {}
        self._answering = Lock()

    def start(
        self, facts: DataFrame, every: str | None = REFRESH_INTERVAL
    ) -> StreamingQuery:
        self._alarm.ring()
        return runner.start(
            self._alarm.waking(facts), self._refresh, self._folder, every
        )

    def selections(self) -> dict[str, Selection]:
        return {
            name: Selection.from_notes(spec)
            for name, spec in self._choices.notes().items()
        }

    def choose(self, selections: Mapping[str, Selection]) -> None:
        """Set the selections to serve from the next refresh. Any process may call this while the job is running."""
        self._choices.publish_notes(
            {name: selection.notes() for name, selection in selections.items()}
        )
        self._alarm.ring()

    def answer(self) -> None:
        """Update the results to cover all rows read so far. The running job calls this automatically."""
        with self._answering:
            end_batch = self._summaries.last_batch()
            selections_by_hash = {
                _hash_selection(selection): selection
                for selection in self.selections().values()
            }
            tables = [("tallies", self._tallies), ("latest_lines", self._latest_lines)]
            updates = [
                partial(self._update, selection, *table, end_batch)
                for selection in selections_by_hash.values()
                for table in tables
            ]
            if updates:
                run_concurrently(self._folder.spark, *updates)

    def panels(self, name: str) -> sales.Dashboard:
        """Return the panels for the named selection, as of its last refresh."""
        selection = self.selections().get(name)
        if selection is None:
            raise MissingDataError(f"no selection is called {name!r}")
        metrics, latest_lines = (
            self._answer(selection, table).read()
            for table in ("tallies", "latest_lines")
        )
        return build_dashboard_panels(metrics, latest_lines, with_facets=True)

    def figures(self) -> DataFrame:
        """Return the metrics for all active selections as one (selection, panel, item, amount) table."""
        tables = [
            self.panels(name).figures().select(lit(name).alias("selection"), "*")
            for name in self.selections()
        ]
        if not tables:
            raise MissingDataError("no selection has been chosen")
        return reduce(DataFrame.union, tables)

    def _refresh(self, facts: DataFrame, batch_id: str) -> None:
        with cached(facts.select(*sales.LATEST_LINE_COLUMNS, "hour")) as (
            lines,
            line_count,
        ):
            if line_count:
                self._summaries.append(_summarize(lines), batch_id)
        self.answer()
        self._summaries.tidy()

    def _answer(self, selection: Selection, table: str) -> Snapshot:
        path = f"answers/{_hash_selection(selection)}/{table}"
        return self._answers.setdefault(path, Snapshot(self._folder / path))

    def _update(
        self,
        selection: Selection,
        table: str,
        compute: Callable[..., DataFrame],
        end_batch: int,
    ) -> None:
        snapshot = self._answer(selection, table)
        last_applied = snapshot.notes().get("through")
        if last_applied != end_batch:
            new_summaries = self._summaries.read(last_applied or 0, end_batch)
            snapshot.replace(
                compute(
                    selection,
                    new_summaries,
                    snapshot.read() if last_applied else None,
                    last_applied,
                ),
                through=end_batch,
            )

    def _tallies(
        self,
        selection: Selection,
        new_summaries: DataFrame,
        stored: DataFrame | None,
        last_applied: int | None,
    ) -> DataFrame:
        products = _filter_by_kind(new_summaries, "product")
        baskets = selection.apply(_filter_by_kind(new_summaries, "basket"))
        prior_baskets = (
            selection.apply(
                _filter_by_kind(self._summaries.read(0, last_applied), "basket")
            )
            if last_applied
            else None
        )
        seen_by_key = (
            {
                key: prune_to_matching_keys(prior_baskets, baskets, key)
                for key in ("order_id", "user_id")
            }
            if last_applied
            else {}
        )

        def get_new_keys(*keys: str) -> DataFrame:
            distinct_keys = (
                baskets.select(*keys).distinct().withColumn("line_count", lit(1))
            )
            return (
                distinct_keys.join(
                    seen_by_key[keys[0]].select(*keys).distinct(),
                    list(keys),
                    "left_anti",
                )
                if last_applied
                else distinct_keys
            )

        increments = [
            _format_metric("facet", col("department"), products),
            _format_metric(
                "department", col("department"), selection.dates_only().apply(products)
            ),
            _format_metric("product", col("product_name"), selection.apply(products)),
            _format_metric(
                "hour", col("hour").cast("string"), get_new_keys("order_id", "hour")
            ),
            _format_metric("kpi", lit("line_count"), selection.apply(products)),
            _format_metric("kpi", lit("order_count"), get_new_keys("order_id")),
            _format_metric("kpi", lit("customer_count"), get_new_keys("user_id")),
            _format_metric(
                "kpi", lit("basket_count"), get_new_keys("order_id", "user_id")
            ),
        ]
        metrics = reduce(
            DataFrame.union, increments if stored is None else [*increments, stored]
        )
        return metrics.groupBy("tally", "item").agg(F.sum("amount").alias("amount"))

    @staticmethod
    def _latest_lines(
        selection: Selection,
        new_summaries: DataFrame,
        stored: DataFrame | None,
        _last_applied: int | None,
    ) -> DataFrame:
        lines = selection.apply(_filter_by_kind(new_summaries, "line")).select(
            *sales.LATEST_LINE_COLUMNS
        )
        return sales.latest_lines(
            lines if stored is None else lines.union(stored.drop("recency_rank"))
        )


def _hash_selection(selection: Selection) -> str:
    return hashlib.sha256(json.dumps(selection.notes()).encode()).hexdigest()[:32]


def _filter_by_kind(summaries: DataFrame, kind: str) -> DataFrame:
    return summaries.filter(col("kind") == kind)


def _format_metric(name: str, item: Column, df: DataFrame) -> DataFrame:
    return df.select(
        lit(name).alias("tally"), item.alias("item"), col("line_count").alias("amount")
    )


def _summarize(facts: DataFrame) -> DataFrame:
    """Build daily summaries. Counts are timestamped at UTC midnight so filters apply to them as they do to lines."""
    by_day = facts.withColumn("event_time", utc_day_start("event_time"))
    lines = facts.select(
        *sales.LATEST_LINE_COLUMNS, utc_day_start("event_time").alias("day")
    )
    latest = get_top_n_per_group(
        lines,
        ["day", "department"],
        sales.latest_first_ordering(),
        sales.LATEST_LINE_COUNT,
        "place",
    )
    summaries_by_kind = {
        "basket": sales.count_lines(
            by_day, "event_time", "department", "hour", "order_id", "user_id"
        ),
        "product": sales.count_lines(
            by_day, "event_time", "department", "product_name"
        ),
        "line": latest.drop("day", "place"),
    }
    summaries = [
        df.withColumn("kind", lit(kind)) for kind, df in summaries_by_kind.items()
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), summaries)
