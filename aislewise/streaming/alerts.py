"""Alerts on oversized baskets and hyperactive customers, raised from the stream of fact rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    max_by,
    sort_array,
    struct,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from aislewise.operators.joins import prune_to_matching_keys
from aislewise.operators.quality import DEFAULT_THRESHOLDS, Thresholds
from aislewise.operators.ranking import get_top_n_per_group
from aislewise.operators.sales import count_lines
from aislewise.schemas import LONG, TIME, schema
from aislewise.session import materialize
from aislewise.sources.folders import Folder
from aislewise.sources.keyed_table import KeyedTable
from aislewise.sources.merging_log import CompactingLog
from aislewise.streaming import runner
from aislewise.streaming.totals import add_stored_counts, with_stored_row

_BASKET_KEY = ["order_id", "user_id"]
_BASKET_STATE_SCHEMA = schema(
    order_id=LONG, user_id=LONG, line_count=LONG, earliest=ArrayType(TIME)
)


class AnomalyAlerts:
    """Raises an alert in the micro-batch that crosses a threshold and updates it in place in later batches.

    An alert records the event time at which the threshold was crossed, which late data can move earlier. The state
    therefore holds a count and the earliest line timestamps per basket, and a count and the earliest orders per
    customer. The arrays are capped at threshold + 1 elements, since later events cannot affect the crossing time.
    Each batch looks up and appends state only for its own orders, so other baskets are neither read nor rewritten.
    """

    def __init__(self, folder: Folder, thresholds: Thresholds = DEFAULT_THRESHOLDS):
        self._folder = folder
        self._crossing_line = thresholds.basket_lines + 1
        self._crossing_order = thresholds.customer_orders + 1
        self._baskets = CompactingLog(
            folder / "baskets", lambda: _BASKET_STATE_SCHEMA, _BASKET_KEY
        )
        self._customers = KeyedTable(folder / "customers", "user_id")
        self._alerts = KeyedTable(
            folder / "alerts", ["alert_kind", "user_id", "order_id"]
        )

    def start(self, facts: DataFrame, every: str | None = None) -> StreamingQuery:
        return runner.start(
            facts.select(*_BASKET_KEY, "event_time"), self.handle, self._folder, every
        )

    def read(self) -> DataFrame:
        return self._alerts.read()

    def handle(self, lines: DataFrame, batch: str) -> None:
        """Update the alerts, customer state and basket state from one micro-batch.

        Each table is written before its upstream tables, so a retry sees unchanged inputs.
        """
        if self._baskets.batch_number(batch):
            return
        baskets = self._updated_baskets(materialize(self._summarize_baskets(lines)))
        customers = self._updated_customers(
            materialize(self._summarize_customers(baskets))
        )
        self._alerts.upsert(self._crossings(baskets, customers), batch, few=True)
        self._customers.upsert(customers, batch, few=True)
        self._baskets.append(baskets.drop("is_new"), batch)
        self._baskets.tidy()

    def _updated_baskets(self, updates: DataFrame) -> DataFrame:
        if not self._baskets.last_batch():
            return updates
        states_by_basket = prune_to_matching_keys(
            self._baskets.read(), updates, "order_id"
        ).groupBy(*_BASKET_KEY)
        latest_state = states_by_basket.agg(
            max_by(struct("line_count", "earliest"), "batch_no").alias("stored")
        )
        return materialize(
            updates.join(latest_state, _BASKET_KEY, "left")
            .withColumns(self._merged_baskets())
            .drop("stored")
        )

    def _updated_customers(self, updates: DataFrame) -> DataFrame:
        if not self._customers.exists():
            return updates
        return materialize(
            with_stored_row(updates, self._customers)
            .withColumns(self._merged_customers())
            .drop("stored")
        )

    def _summarize_baskets(self, lines: DataFrame) -> DataFrame:
        earliest_lines = get_top_n_per_group(
            lines, _BASKET_KEY, ["event_time"], self._crossing_line, "place"
        )
        event_times = earliest_lines.groupBy(*_BASKET_KEY).agg(
            sort_array(collect_list("event_time")).alias("earliest")
        )
        return (
            count_lines(lines, *_BASKET_KEY)
            .join(event_times, _BASKET_KEY)
            .withColumn("is_new", lit(True))
        )

    def _merged_baskets(self) -> dict[str, Column]:
        return {
            **add_stored_counts(["line_count"]),
            "earliest": _merge_n_smallest(
                col("earliest"), col("stored.earliest"), self._crossing_line
            ),
            "is_new": col("stored").isNull(),
        }

    def _summarize_customers(self, baskets: DataFrame) -> DataFrame:
        orders = baskets.select(
            "user_id",
            struct(col("earliest")[0].alias("began"), "order_id").alias("order"),
        )
        earliest_orders = get_top_n_per_group(
            orders, ["user_id"], ["order"], self._crossing_order, "place"
        )
        order_arrays = earliest_orders.groupBy("user_id").agg(
            sort_array(collect_list("order")).alias("earliest")
        )
        return (
            baskets.groupBy("user_id")
            .agg(count_if("is_new").alias("order_count"))
            .join(order_arrays, "user_id")
        )

    def _merged_customers(self) -> dict[str, Column]:
        unchanged_orders = F.filter(
            "stored.earliest",
            lambda order: ~array_contains("earliest.order_id", order["order_id"]),
        )
        return {
            **add_stored_counts(["order_count"]),
            "earliest": _merge_n_smallest(
                col("earliest"), unchanged_orders, self._crossing_order
            ),
        }

    def _crossings(self, baskets: DataFrame, customers: DataFrame) -> DataFrame:
        basket_alerts = baskets.filter(col("line_count") >= self._crossing_line).select(
            lit("oversized_basket"),
            "user_id",
            "order_id",
            "line_count",
            array_max("earliest"),
        )
        customer_alerts = customers.filter(
            col("order_count") >= self._crossing_order
        ).select(
            lit("hyperactive_customer"),
            "user_id",
            lit(0),
            "order_count",
            array_max("earliest.began"),
        )
        return basket_alerts.union(customer_alerts).toDF(
            "alert_kind", "user_id", "order_id", "observed_count", "crossed_at"
        )


def _merge_n_smallest(new_values: Column, stored_values: Column, n: int) -> Column:
    return F.slice(
        sort_array(coalesce(concat(new_values, stored_values), new_values)), 1, n
    )
