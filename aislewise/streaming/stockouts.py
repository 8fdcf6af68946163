"""Stockout alerts that stay correct when sales, deliveries and stock counts arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from aislewise.operators.joins import lookup_join
from aislewise.operators.stockouts import (
    MOVEMENT_SCHEMA,
    extract_stock_counts,
    build_movements,
    detect_stockouts,
)
from aislewise.schemas import LONG, TEXT, TIME, schema
from aislewise.session import materialize
from aislewise.sources.folders import Folder
from aislewise.sources.merging_log import CompactingLog
from aislewise.streaming import runner

_ALERT_KEY = ["product_id", "started_at"]
_CHANGELOG_SCHEMA = schema(
    product_id=LONG, started_at=TIME, ended_at=TIME, oversold_units=LONG, change=TEXT
)


class StockoutAlerts:
    """Publishes the alerts ``raised``, ``ended``, ``corrected`` or ``withdrawn`` by each micro-batch.

    A positive stock count resets the balance and ends any open stockout. Each product in a batch is therefore
    recomputed only from the last such count before its earliest new row, regardless of the length of its history.
    """

    def __init__(self, folder: Folder):
        self._folder = folder
        self._moves = CompactingLog(
            folder / "movements",
            lambda: MOVEMENT_SCHEMA,
            ["at", "product_id"],
            ["kind"],
        )
        self._changes = CompactingLog(
            folder / "changes", lambda: _CHANGELOG_SCHEMA, ["started_at", "product_id"]
        )

    def start(
        self,
        facts: DataFrame,
        stock_levels: DataFrame,
        deliveries: DataFrame,
        every: str | None = None,
    ) -> StreamingQuery:
        return runner.start(
            build_movements(facts, stock_levels, deliveries),
            self.handle,
            self._folder,
            every,
        )

    def changes(self) -> DataFrame:
        """Return the full alert changelog, with the ``change`` type and ``batch_no`` of each entry."""
        return self._changes.read()

    def read(self) -> DataFrame:
        """Return the current state of the alerts."""
        return _get_current_alerts(self.changes())

    def handle(self, movements: DataFrame, batch_id: str) -> None:
        group_keys = [
            name for name in MOVEMENT_SCHEMA.names if name not in ("sold", "received")
        ]
        sums = [F.sum(name).alias(name) for name in ("sold", "received")]
        self._moves.append(movements.groupBy(*group_keys).agg(*sums), batch_id)

        history = self._moves.read()
        replay_starts = materialize(
            _find_replay_start(self._moves.read_batch(batch_id), history)
        )
        earliest_start = lit(replay_starts.agg(F.min("since")).toArrow()[0][0].as_py())

        def filter_to_replay_range(df: DataFrame, time_column: str) -> DataFrame:
            joined = lookup_join(
                df.filter(col(time_column) >= earliest_start),
                replay_starts,
                "product_id",
            )
            return joined.filter(col(time_column) >= col("since")).drop("since")

        old_alerts = _get_current_alerts(
            filter_to_replay_range(self.changes(), "started_at")
        )
        self._changes.append(
            _diff_alerts(
                old_alerts, detect_stockouts(filter_to_replay_range(history, "at"))
            ),
            batch_id,
        )
        self._moves.tidy()
        self._changes.tidy()


def _find_replay_start(new_movements: DataFrame, history: DataFrame) -> DataFrame:
    """Return the time to recompute the balance from (``since``) for each affected product that has a stock count."""
    affected_products = new_movements.groupBy("product_id").agg(
        F.min("at").alias("first_new")
    )
    is_reset_point = (col("at") < col("first_new")) & (col("counted_units") > 0)
    counts = (
        extract_stock_counts(history)
        .join(affected_products, "product_id")
        .groupBy("product_id")
    )
    return counts.agg(
        coalesce(F.max(when(is_reset_point, col("at"))), F.min("at")).alias("since")
    )


def _get_current_alerts(changes: DataFrame) -> DataFrame:
    latest_change = max_by(
        struct("ended_at", "oversold_units", "change"), "batch_no"
    ).alias("last")
    alerts = (
        changes.groupBy(*_ALERT_KEY).agg(latest_change).select(*_ALERT_KEY, "last.*")
    )
    return alerts.filter(col("change") != "withdrawn").drop("change")


def _diff_alerts(old_alerts: DataFrame, new_alerts: DataFrame) -> DataFrame:
    def pack_values(alerts: DataFrame, struct_name: str) -> DataFrame:
        return alerts.select(
            *_ALERT_KEY, struct("ended_at", "oversold_units").alias(struct_name)
        )

    change_type = (
        when(isnull("old"), "raised")
        .when(isnull("new"), "withdrawn")
        .when(isnull("old.ended_at") & isnotnull("new.ended_at"), "ended")
        .otherwise("corrected")
    )
    joined = pack_values(old_alerts, "old").join(
        pack_values(new_alerts, "new"), _ALERT_KEY, "full_outer"
    )
    return joined.filter(~col("old").eqNullSafe(col("new"))).select(
        *_ALERT_KEY, "new.*", change_type.alias("change")
    )
