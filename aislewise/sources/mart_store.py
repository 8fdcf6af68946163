"""Storage for the data marts and the metadata of their last refresh."""

import logging
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from aislewise.errors import MissingDataError
from aislewise.functions.times import instant, utc_now
from aislewise.operators import marts
from aislewise.session import materialize, run_concurrently, small_tasks
from aislewise.sources.folders import Folder
from aislewise.sources.keyed_table import KeyedTable, UpsertCounts
from aislewise.sources.versions import METADATA_FILE, RETENTION, VersionStore

log = logging.getLogger(__name__)

MART_KEYS = {
    "customer_profiles": "user_id",
    "product_stats": "product_id",
    "department_performance": "department",
    "temporal_patterns": "pattern_id",
}
_BUILDERS = {
    "customer_profiles": marts.customer_profiles,
    "product_stats": marts.product_stats,
    "department_performance": marts.department_performance,
    "temporal_patterns": marts.temporal_patterns,
}
# The marts that the reorder model uses for training and recommendations.
MODEL_MARTS = ("customer_profiles", "product_stats")


class MartStore:
    """Stores the four marts, each upserted by its key. ``updated_at`` records when a row was last computed."""

    def __init__(self, folder: Folder, retention: timedelta = RETENTION):
        self._folder = folder
        self._tables = {
            name: KeyedTable(folder / name, key, retention)
            for name, key in MART_KEYS.items()
        }
        self._refreshes = VersionStore(folder / "last_refresh")

    def holds(self, mart: str) -> bool:
        return self._tables[mart].exists()

    def read(self, mart: str) -> DataFrame:
        if not self.holds(mart):
            raise MissingDataError(
                f"mart {mart} has never been refreshed in {self._folder.path}"
            )
        return self._tables[mart].read()

    def look_up(self, mart: str, keys_df: DataFrame) -> DataFrame:
        """Return the mart's rows for the keys in ``keys_df`` without a full scan."""
        return self._tables[mart].look_up(keys_df)

    def version(self, mart: str) -> str:
        return self._tables[mart].version()

    def scan(self, mart: str) -> DataFrame:
        """Read a mart as model input, without ``updated_at``. Raise ``MissingDataError`` if it is empty."""
        df = self.read(mart).drop("updated_at")
        if df.isEmpty():
            raise MissingDataError(f"mart {mart} is empty")
        return df

    def last_refresh(self) -> dict:
        """Return ``refreshed_at`` and ``row_counts``, the number of rows computed in each mart's last refresh."""
        return self._refreshes.current().read_json(METADATA_FILE)

    def refresh(
        self,
        facts: DataFrame,
        now: datetime | None = None,
        names: Sequence[str] = tuple(MART_KEYS),
    ) -> dict[str, UpsertCounts]:
        """Recompute the named marts from ``facts`` and upsert them. Empty input leaves stored rows unchanged.

        The refresh metadata is written last. A failed refresh can be completed by rerunning it.
        """
        now = now or utc_now()

        def refresh_mart(name: str) -> UpsertCounts:
            return self.upsert(name, _BUILDERS[name](facts), now)

        with small_tasks(facts.sparkSession):
            counts = dict(
                zip(
                    names,
                    run_concurrently(
                        facts.sparkSession,
                        *[partial(refresh_mart, name) for name in names],
                    ),
                )
            )
        recorded_counts = self._refreshes.notes().get("row_counts", {})
        row_counts = recorded_counts | {
            name: upserted.changed for name, upserted in counts.items()
        }
        self._refreshes.publish_notes(
            {"refreshed_at": now.isoformat(), "row_counts": row_counts}
        )
        log.info("marts refreshed: %s", counts)
        return counts

    def refresh_profiles(
        self, facts: DataFrame, new_facts: DataFrame, now: datetime | None = None
    ) -> UpsertCounts:
        """Recompute and upsert only the profiles that may be affected by ``new_facts``, a subset of ``facts``."""
        with small_tasks(facts.sparkSession):
            affected_profiles = materialize(
                marts.build_affected_profiles(facts, new_facts)
            )
        return self.upsert("customer_profiles", affected_profiles, now, few=True)

    def upsert(
        self, mart: str, df: DataFrame, now: datetime | None = None, few: bool = False
    ) -> UpsertCounts:
        return self._tables[mart].upsert(
            df.withColumn("updated_at", instant(now or utc_now())), few=few
        )

    def row_counts(self) -> DataFrame:
        """Compare each mart's stored row count with the count recorded at its last refresh.

        The difference counts stale keys no longer in the facts. A mart populated only by a stream has no recorded count.
        """
        stored_marts = list(filter(self.holds, MART_KEYS))
        if not stored_marts:
            raise MissingDataError(f"no mart is stored in {self._folder.path}")
        recorded_counts = self._refreshes.notes().get("row_counts", {})
        count_dfs = [
            self.read(name).agg(
                lit(name).alias("mart"),
                count("*").alias("stored_count"),
                lit(recorded_counts.get(name)).cast("bigint").alias("recorded_count"),
            )
            for name in stored_marts
        ]
        stale_count = col("stored_count") - col("recorded_count")
        return reduce(DataFrame.unionByName, count_dfs).withColumn(
            "stale_count", stale_count
        )

    def summary(self, upsert_counts: Mapping[str, UpsertCounts]) -> DataFrame:
        """Return each mart's upsert counts and stored totals. ``line_total`` should match across all marts."""
        summary_dfs = [
            self.read(name).agg(
                lit(name).alias("mart"),
                lit(counts.inserted).cast("bigint").alias("inserted_count"),
                lit(counts.updated).cast("bigint").alias("updated_count"),
                count("*").alias("stored_count"),
                coalesce(F.sum("line_count"), lit(0)).alias("line_total"),
                coalesce(F.sum("order_count"), lit(0)).alias("order_total"),
            )
            for name, counts in upsert_counts.items()
        ]
        return reduce(DataFrame.unionByName, summary_dfs)
