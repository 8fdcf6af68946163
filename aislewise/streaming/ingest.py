"""Streaming ingestion from the order-line topic into the fact table."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField

from aislewise.functions.json_text import get_string_field
from aislewise.functions.times import utc_now
from aislewise.operators.catalog import Catalog
from aislewise.operators.decode import STATUS_OK, decode_messages
from aislewise.operators.enrich import to_facts, attach_headers, attach_products
from aislewise.operators.headers import get_first_headers
from aislewise.operators.joins import prune_to_matching_keys
from aislewise.schemas import (
    FACT_SCHEMA,
    LINE_FIELDS_SCHEMA,
    MESSAGE_KEY,
    MESSAGE_SCHEMA,
    TEXT,
    schema,
)
from aislewise.session import cached, materialize
from aislewise.sources.batch_log import BatchLog
from aislewise.sources.fact_table import FactTable
from aislewise.sources.folders import Folder
from aislewise.sources.topics import Topic
from aislewise.streaming.intake import start_consumer

DEAD_LETTER_SCHEMA = schema(MESSAGE_SCHEMA, LINE_FIELDS_SCHEMA, reason=TEXT, route=TEXT)
# Coalesce small micro-batches into fewer write tasks to avoid small files in the fact table.
ROWS_PER_WRITER = 30_000


class Ingest:
    """Writes each message as exactly one of: a fact row, an unmatched line or a rejected message.

    The catalog is read once, at construction. ``read_headers`` is called for every micro-batch to pick up
    headers loaded while the job is running.
    """

    def __init__(
        self,
        folder: Folder,
        facts: FactTable,
        catalog: Catalog,
        read_headers: Callable[[], DataFrame],
    ):
        self._folder = folder
        self._facts = facts
        self._dimension = materialize(catalog.dimension())
        self._read_headers = read_headers
        self._set_aside = BatchLog(folder / "set_aside", DEAD_LETTER_SCHEMA, ["route"])

    def start(
        self, topic: Topic, every: str | None = None, max_messages: int | None = None
    ) -> StreamingQuery:
        """Consume from the checkpoint, or else the earliest offset, with up to ``max_messages`` per micro-batch."""
        self._facts.create()
        return start_consumer(topic, self.handle, self._folder, every, max_messages)

    def set_aside(self) -> DataFrame:
        """Return dead-lettered messages with their ``route`` (rejected or unmatched) and ``reason``."""
        return self._set_aside.read().drop("batch")

    def handle(self, messages: DataFrame, batch_id: str) -> None:
        """Write one micro-batch.

        Dead letters are written first, and all remaining messages become fact rows. A retry therefore splits
        the batch the same way, even if the missing headers have arrived in the meantime.
        """
        with cached(decode_messages(messages)) as (lines, line_count):
            headers = get_first_headers(
                prune_to_matching_keys(self._read_headers(), lines, "order_id")
            )
            with cached(attach_headers(lines, headers)) as (joined_lines, _):
                self._set_aside.append(_select_dead_letters(joined_lines), batch_id)
                valid_lines = joined_lines.join(
                    self._set_aside.read_batch(batch_id), list(MESSAGE_KEY), "left_anti"
                )
                self._facts.append(
                    self._fact_rows(valid_lines, lines).coalesce(
                        1 + line_count // ROWS_PER_WRITER
                    ),
                    batch_id,
                )
        self._facts.tidy()

    def _fact_rows(self, valid_lines: DataFrame, lines: DataFrame) -> DataFrame:
        enriched = attach_products(
            valid_lines, self._dimension, probe=lines
        ).withColumn("event_time", col("msg_time"))
        facts = to_facts(enriched, utc_now(), keep=MESSAGE_SCHEMA.names)
        return facts.select(
            *FACT_SCHEMA.names, *map(_extract_added_column, self._facts.added_columns())
        )


def _select_dead_letters(joined_lines: DataFrame) -> DataFrame:
    is_rejected = col("status") != STATUS_OK
    routing_columns = {
        "reason": when(is_rejected, col("status")).otherwise(col("reason")),
        "route": when(is_rejected, "rejected").otherwise("unmatched"),
    }
    dead_letters = (
        joined_lines.filter(col("reason").isNotNull())
        .withColumns(routing_columns)
        .select(*DEAD_LETTER_SCHEMA.names)
    )
    # Dead letters are usually a small fraction of the batch; rebalance to avoid one small file per task.
    return dead_letters.hint("rebalance")


def _extract_added_column(field: StructField) -> Column:
    """Populate a column added to the fact table from the envelope field or JSON string field of the same name."""
    name = field.name
    value = (
        col(name)
        if name in MESSAGE_SCHEMA.names
        else get_string_field(col("payload").cast("string"), name)
    )
    return value.try_cast(field.dataType).alias(name)
