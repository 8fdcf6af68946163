"""Streaming aggregates over the fact stream that stay exact regardless of how late a row arrives.

Spark does not support distinct counts on a stream. Instead, each distinct key, such as an order on a date, is its
own group in a single streaming aggregation, alongside the groups that hold the sums. A micro-batch emits only the
groups it updated, and new groups increment the stored count. Unlike ``dropDuplicates``, this partially aggregates
rows before the shuffle, so a hot customer or order key does not cause task skew.

No watermark is set because late rows must still be counted. State grows with the distinct ids and is kept on disk.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    desc,
    least,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from aislewise.functions.ratios import rounded_ratio
from aislewise.functions.times import utc_date
from aislewise.operators import sales
from aislewise.operators.marts import derive_product_stats
from aislewise.operators.ranking import get_top_n_per_group
from aislewise.schemas import PRODUCT_TEXT_COLUMNS
from aislewise.session import cached
from aislewise.sources.folders import Folder
from aislewise.sources.keyed_table import KeyedTable
from aislewise.sources.mart_store import MartStore
from aislewise.sources.versions import Snapshot
from aislewise.streaming import runner


def with_batch_time(stream: DataFrame) -> DataFrame:
    """Add the micro-batch timestamp as ``batch_time``. It is checkpointed, so it is stable across retries."""
    return stream.withColumn("batch_time", current_timestamp())


def is_new_group() -> Column:
    """Return an aggregate that flags whether an updated group is new. Requires :func:`with_batch_time`."""
    return (F.min("batch_time") == F.max("batch_time")).alias("is_new")


def with_stored_row(updates: DataFrame, table: KeyedTable) -> DataFrame:
    """Add a ``stored`` struct with the existing row for each key, or null. Only the updated keys are looked up."""
    stored = table.look_up(updates) if table.exists() else updates.limit(0)
    return updates.join(
        stored.select(*table.keys, struct("*").alias("stored")), table.keys, "left"
    )


def add_stored_counts(columns: Sequence[str]) -> dict[str, Column]:
    """Return expressions that add each count column to its stored value. Requires :func:`with_stored_row`."""
    return {name: col(name) + coalesce(col("stored")[name], lit(0)) for name in columns}


class DailyKpis:
    """Order, line and customer counts and average basket size per ingestion date."""

    def __init__(self, folder: Folder):
        self._folder = folder
        self._days = KeyedTable(folder / "days", "event_date")

    def start(self, facts: DataFrame, every: str | None = None) -> StreamingQuery:
        grouping_sets = [
            ["event_date", "order_id", "user_id"],
            ["event_date", "order_id"],
            ["event_date", "user_id"],
        ]
        aggregates = (
            with_batch_time(facts)
            .withColumn("event_date", utc_date("event_time"))
            .groupingSets([*grouping_sets, ["event_date"]], *grouping_sets[0])
            .agg(count("*").alias("line_count"), is_new_group())
        )
        return runner.start(
            aggregates, self._handle, self._folder, every, "update", large_state=True
        )

    def read(self) -> DataFrame:
        avg_basket = rounded_ratio(col("line_count"), col("basket_count")).alias(
            "avg_basket"
        )
        return self._days.read().select(
            "event_date", "order_count", "line_count", "customer_count", avg_basket
        )

    def _handle(self, aggregates: DataFrame, batch_id: str) -> None:
        is_new = col("is_new")
        has_order = col("order_id").isNotNull()
        has_user = col("user_id").isNotNull()
        daily_counts = aggregates.groupBy("event_date").agg(
            F.max("line_count").alias("line_count"),
            count_if(is_new & has_order & ~has_user).alias("order_count"),
            count_if(is_new & ~has_order & has_user).alias("customer_count"),
            count_if(is_new & has_order & has_user).alias("basket_count"),
        )
        with cached(daily_counts):
            merged_columns = add_stored_counts(
                ["order_count", "customer_count", "basket_count"]
            )
            self._days.upsert(
                with_stored_row(daily_counts, self._days)
                .withColumns(merged_columns)
                .drop("stored"),
                batch_id,
            )


class ProductStats:
    """Maintains the product mart by upserting the products updated in each micro-batch."""

    # Each line updates about two groups and a task holds all its groups for a micro-batch, so keep backlog batches small.
    BATCH_BYTES_PER_TASK = 4 << 20

    _SUMS = ("line_count", "reorders", "positions")

    def __init__(self, folder: Folder, marts: MartStore):
        self._folder = folder
        self._marts = marts
        self._totals = KeyedTable(folder / "totals", "product_id")

    def start(self, facts: DataFrame, every: str | None = None) -> StreamingQuery:
        grouping_sets = [
            ["product_id", *columns]
            for columns in ([], ["user_id"], ["order_id"], PRODUCT_TEXT_COLUMNS)
        ]
        aggregates = (
            with_batch_time(facts)
            .groupingSets(
                grouping_sets,
                "product_id",
                "user_id",
                "order_id",
                *PRODUCT_TEXT_COLUMNS,
            )
            .agg(
                count("*").alias("line_count"),
                F.sum("reordered").alias("reorders"),
                F.sum("add_to_cart_order").alias("positions"),
                is_new_group(),
            )
        )
        return runner.start(
            aggregates, self._handle, self._folder, every, "update", large_state=True
        )

    def _handle(self, aggregates: DataFrame, batch_id: str) -> None:
        has_order, has_user, has_name = (
            col(name).isNotNull() for name in ("order_id", "user_id", "product_name")
        )
        # Take the minimum of the text columns in a second aggregation to avoid sorting all groups.
        text_variants = aggregates.groupBy("product_id", *PRODUCT_TEXT_COLUMNS).agg(
            *[
                F.max(when(~(has_order | has_user | has_name), col(name))).alias(name)
                for name in self._SUMS
            ],
            count_if(col("is_new") & has_user).alias("customer_count"),
            count_if(col("is_new") & has_order).alias("order_count"),
        )
        products = text_variants.groupBy("product_id").agg(
            F.min(when(has_name, struct(*PRODUCT_TEXT_COLUMNS))).alias("texts"),
            *[
                F.sum(name).alias(name)
                for name in (*self._SUMS, "customer_count", "order_count")
            ],
        )
        with cached(products):
            merged_columns = {
                "texts": least("texts", "stored.texts"),
                **add_stored_counts(["customer_count", "order_count"]),
            }
            self._totals.upsert(
                with_stored_row(products, self._totals)
                .withColumns(merged_columns)
                .drop("stored"),
                batch_id,
                few=True,
            )
            updated_totals = self._totals.look_up(products)
            self._marts.upsert(
                "product_stats", derive_product_stats(updated_totals), few=True
            )


class Throughput:
    """Lines ingested per minute."""

    def __init__(self, folder: Folder):
        self._folder = folder
        self._minutes = KeyedTable(folder / "minutes", "window_start")

    def start(self, facts: DataFrame, every: str | None = None) -> StreamingQuery:
        return runner.start(
            sales.compute_throughput(facts), self._handle, self._folder, every, "update"
        )

    def read(self) -> DataFrame:
        return self._minutes.read()

    def _handle(self, minute_counts: DataFrame, batch_id: str) -> None:
        with cached(minute_counts):
            self._minutes.upsert(minute_counts, batch_id, few=True)


class TopProducts:
    """The best-selling product names in each department."""

    def __init__(self, folder: Folder, limit: int = 10):
        self._folder = folder
        self._limit = limit
        self._ranking = Snapshot(folder / "ranking")

    def start(self, facts: DataFrame, every: str | None = None) -> StreamingQuery:
        counts = sales.count_lines(facts, "department", "product_name")
        return runner.start(counts, self._handle, self._folder, every, "update")

    def read(self) -> DataFrame:
        return self._ranking.read()

    def _handle(self, counts: DataFrame, batch_id: str) -> None:
        """Update the ranking. Counts never decrease, so only the previous top N and updated products are candidates."""
        with cached(counts):
            if self._ranking.exists():
                candidates = counts.unionByName(self._ranking.read().drop("sales_rank"))
                counts = candidates.groupBy("department", "product_name").agg(
                    F.max("line_count").alias("line_count")
                )
            order_by = [desc("line_count"), "product_name"]
            ranked = get_top_n_per_group(
                counts, ["department"], order_by, self._limit, "sales_rank"
            )
            self._ranking.replace(
                ranked.select("department", "sales_rank", "product_name", "line_count"),
                batch_id,
            )
