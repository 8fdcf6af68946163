"""Buffer order lines until their header arrives instead of dead-lettering them immediately."""

from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from aislewise.operators.joins import lookup_join, prune_to_matching_keys
from aislewise.schemas import LINE_SCHEMA, LONG, TEXT, TIME, schema
from aislewise.session import cached, materialize
from aislewise.sources.folders import Folder
from aislewise.sources.merging_log import CompactingLog
from aislewise.streaming import runner

_HEADER_COLUMNS = ("loaded_at", "header_id", "user_id")
_LOG_ENTRY_SCHEMA = schema(
    LINE_SCHEMA, loaded_at=TIME, header_id=LONG, user_id=LONG, outcome=TEXT, output=TEXT
)


def _has_output_type(*output_types: str) -> Column:
    return col("output").isin(*output_types)


class LineHeaderJoiner:
    """Joins a stream of lines to a stream of headers. Results depend only on the data's timestamps, not arrival order.

    A line is ``on_time`` if its order's earliest header was loaded by the line's event time, ``recovered`` if it
    was loaded at most ``max_wait`` later, and ``expired`` otherwise.

    A stream-stream join cannot do this because its watermark evicts old headers and drops late rows. Instead, each
    micro-batch appends to a log, tagging rows by output type: matched, expired, set_aside, waiting or header.
    If a late-arriving header invalidates earlier decisions, the order is marked reopened and its lines are
    re-evaluated in the same batch. Old batches are compacted into files sorted by order ID, so looking up
    a micro-batch's orders opens few files and skips most of their rows.
    """

    def __init__(self, folder: Folder, max_wait: timedelta = timedelta(hours=1)):
        self._folder = folder
        self._patience = max_wait
        self._log = CompactingLog(
            folder / "steps", lambda: _LOG_ENTRY_SCHEMA, ["order_id"], ["output"]
        )

    def start(
        self, lines: DataFrame, headers: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        combined = lines.unionByName(
            headers.select("order_id", *_HEADER_COLUMNS), allowMissingColumns=True
        )
        return runner.start(combined, self.handle, self._folder, every)

    def handle(self, batch_df: DataFrame, batch_id: str) -> None:
        """Process one micro-batch of lines and headers. Rows with a non-null ``header_id`` are headers."""
        if self._log.batch_number(batch_id):
            return
        with cached(batch_df):
            lines = batch_df.filter(col("header_id").isNull()).select(
                *LINE_SCHEMA.names
            )
            is_valid = (
                col("order_id").isNotNull()
                & col("product_id").isNotNull()
                & col("event_time").isNotNull()
            )
            headers = _get_earliest_headers(
                batch_df.dropna(subset=["order_id", "header_id"])
            )
            pending_lines, known_headers, reopened = (
                lines.filter(is_valid),
                headers,
                headers.select("order_id").limit(0),
            )
            if self._log.last_batch():
                headers = materialize(self._new_firsts(headers))
                reopened, reopened_lines = self._overturned_by(headers)
                pending_lines = pending_lines.unionByName(self.waiting()).unionByName(
                    reopened_lines
                )
                known_headers = _get_earliest_headers(
                    headers.unionByName(self._seen_headers(pending_lines))
                )
            max_loaded_micros = batch_df.agg(F.max(unix_micros("loaded_at"))).first()[0]
            self._append(
                batch_id,
                self._decide(
                    pending_lines,
                    known_headers,
                    timestamp_micros(lit(max_loaded_micros)),
                ),
                lines.filter(~is_valid).withColumn("output", lit("set_aside")),
                headers.withColumn("output", lit("header")),
                reopened.withColumn("output", lit("reopened")),
            )
        self._log.tidy()

    def expire_waiting(self) -> None:
        """Mark all waiting lines as expired. Call this after the streams have ended."""
        expired_columns = dict.fromkeys(["outcome", "output"], lit("expired"))
        self._append(
            f"end.{self._log.last_batch()}", self.waiting().withColumns(expired_columns)
        )

    def waiting(self) -> DataFrame:
        last_batch = self._log.last_batch()
        return (
            self._log.read(max(0, last_batch - 1), last_batch)
            .filter(_has_output_type("waiting"))
            .select(*LINE_SCHEMA.names)
        )

    def set_aside(self) -> DataFrame:
        """Return lines with a null order ID, product ID or event time."""
        return (
            self._log.read()
            .filter(_has_output_type("set_aside"))
            .select(*LINE_SCHEMA.names)
        )

    def decided(self) -> DataFrame:
        """Return matched and expired lines with their ``outcome`` and header, excluding superseded decisions."""
        return _get_current_decisions(self._log.read())

    def _deadline(self) -> Column:
        return timestamp_micros(
            unix_micros("event_time") + self._patience // timedelta(microseconds=1)
        )

    def _decide(
        self, lines: DataFrame, headers: DataFrame, latest_header_time: Column
    ) -> DataFrame:
        """Assign each line an outcome. A line with no header waits until ``latest_header_time`` passes its deadline."""
        loaded_at = col("loaded_at")
        within_deadline = loaded_at <= self._deadline()
        is_resolved = loaded_at.isNotNull() | (latest_header_time > self._deadline())
        outcome = when(loaded_at <= col("event_time"), "on_time").when(
            within_deadline, "recovered"
        )
        return lookup_join(lines, headers, "order_id", "left").withColumns(
            {
                "outcome": outcome.when(is_resolved, "expired"),
                "output": when(within_deadline, "matched")
                .when(is_resolved, "expired")
                .otherwise("waiting"),
                "loaded_at": when(within_deadline, loaded_at),
                "header_id": when(within_deadline, col("header_id")),
                "user_id": when(within_deadline, coalesce("user_id", lit(0))),
            }
        )

    def _seen_headers(self, orders: DataFrame) -> DataFrame:
        return prune_to_matching_keys(
            self._log.read().filter(_has_output_type("header")), orders, "order_id"
        ).select("order_id", *_HEADER_COLUMNS)

    def _new_firsts(self, headers: DataFrame) -> DataFrame:
        """Return the headers that precede every logged header of their order. The rest cannot affect the result."""
        seen = self._seen_headers(headers)
        return _get_earliest_headers(headers.unionByName(seen)).join(
            seen, ["order_id", "header_id"], "left_anti"
        )

    def _overturned_by(self, headers: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the orders with a decision invalidated by ``headers``, and all decided lines of those orders."""
        decisions = materialize(
            _get_current_decisions(
                prune_to_matching_keys(self._log.read(), headers, "order_id")
            )
        )
        new_headers = headers.select(
            "order_id", struct("loaded_at", "header_id").alias("newcomer")
        )
        is_stale = when(
            col("outcome") == "expired", col("newcomer.loaded_at") <= self._deadline()
        ).otherwise(col("newcomer") < struct("loaded_at", "header_id"))
        orders = (
            lookup_join(decisions, new_headers, "order_id")
            .filter(is_stale)
            .select("order_id")
            .distinct()
        )
        return orders, lookup_join(decisions, orders, "order_id", "left_semi").select(
            *LINE_SCHEMA.names
        )

    def _append(self, batch_id: str, *outputs: DataFrame) -> None:
        entries = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), outputs
        )
        self._log.append(entries, batch_id)


def _get_current_decisions(entries: DataFrame) -> DataFrame:
    last_reopened = (
        entries.filter(_has_output_type("reopened"))
        .groupBy("order_id")
        .agg(F.max("batch_no").alias("reopened_in"))
    )
    decisions = lookup_join(
        entries.filter(_has_output_type("matched", "expired")),
        materialize(last_reopened),
        "order_id",
        "left",
    )
    current_decisions = decisions.filter(
        col("batch_no") >= coalesce("reopened_in", lit(0))
    )
    return current_decisions.select(*LINE_SCHEMA.names, "outcome", *_HEADER_COLUMNS)


def _get_earliest_headers(headers: DataFrame) -> DataFrame:
    return (
        headers.groupBy("order_id")
        .agg(F.min(struct(*_HEADER_COLUMNS)).alias("first"))
        .select("order_id", "first.*")
    )
