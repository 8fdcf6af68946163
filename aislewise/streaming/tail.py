"""A live view of the topic's latest raw messages."""

import logging
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, desc, lit, when
from pyspark.sql.streaming import StreamingQuery

from aislewise.functions.json_text import get_string_field
from aislewise.operators.decode import with_json_fields
from aislewise.operators.ranking import get_top_n
from aislewise.schemas import MESSAGE_KEY, MESSAGE_SCHEMA
from aislewise.session import cached, create_empty_df, repartition_if_small
from aislewise.sources.folders import Folder
from aislewise.sources.topics import Topic
from aislewise.sources.versions import Snapshot
from aislewise.streaming.intake import start_consumer

log = logging.getLogger(__name__)

NOT_AVAILABLE = "N/A"
_SORT_COLUMNS = ("msg_time", *MESSAGE_KEY)
_DISPLAY_COLUMN_NAMES = {
    "order_id": "order_text",
    "product_id": "product_text",
    "add_to_cart_order": "position_text",
    "event_time": "time_text",
}


class MessageTail:
    """Buffers the latest ``capacity`` JSON object messages. Uses its own checkpoint, so ingestion is unaffected."""

    def __init__(self, folder: Folder, capacity: int = 50, shown: int = 10):
        self._folder = folder
        self._capacity = capacity
        self._shown = shown
        self._buffer = Snapshot(folder / "buffer")
        self._writing = Lock()
        if not self._buffer.exists():
            self.clear()

    def start(
        self,
        topic: Topic,
        every: str | None = None,
        max_messages: int | None = None,
        from_latest: bool = False,
    ) -> StreamingQuery:
        return start_consumer(
            topic, self.handle, self._folder, every, max_messages, from_latest
        )

    def handle(self, messages: DataFrame, batch_id: str) -> None:
        parsed = _with_display_fields(repartition_if_small(messages, *MESSAGE_KEY))
        valid_messages = parsed.filter(col("members").isNotNull()).select(
            *MESSAGE_SCHEMA.names
        )
        with self._writing, cached(valid_messages) as (new_messages, new_count):
            if self._buffer.notes()["handled"] == batch_id:
                return
            latest_messages = self._newest(
                new_messages.unionByName(self._buffer.read())
            ).drop("recency_rank")
            buffered_count = min(self._capacity, self.counts()["buffered"] + new_count)
            self._buffer.replace(
                latest_messages,
                handled=batch_id,
                buffered=buffered_count,
                new=new_count,
            )
        log.info("message tail: %d buffered, %d new", buffered_count, new_count)

    def clear(self) -> None:
        """Empty the buffer without resetting the checkpoint."""
        empty_df = create_empty_df(self._folder.spark, MESSAGE_SCHEMA)
        with self._writing:
            self._buffer.replace(
                empty_df, handled=self._buffer.notes().get("handled"), buffered=0, new=0
            )

    def counts(self) -> dict[str, int]:
        """Return the number of ``buffered`` messages and the number that were ``new`` in the last refresh."""
        metadata = self._buffer.notes()
        return {name: metadata[name] for name in ("buffered", "new")}

    def read(self) -> DataFrame:
        """Return the buffered messages formatted for display, newest first."""
        is_non_string = get_string_field(_decode_payload(), "reordered").isNull()
        is_one = col("members.reordered").try_cast("double").eqNullSafe(1.0)
        return _with_display_fields(self._newest(self._buffer.read())).select(
            "recency_rank",
            "partition_id",
            "msg_offset",
            "msg_time",
            *[
                _format_field(field_name).alias(column_name)
                for field_name, column_name in _DISPLAY_COLUMN_NAMES.items()
            ],
            (is_non_string & is_one).alias("is_reorder"),
            (col("recency_rank") <= self._shown).alias("shown"),
        )

    def _newest(self, messages: DataFrame) -> DataFrame:
        return get_top_n(
            messages,
            [desc(name) for name in _SORT_COLUMNS],
            self._capacity,
            "recency_rank",
        )


def _decode_payload() -> Column:
    return col("payload").cast("string")


def _with_display_fields(messages: DataFrame) -> DataFrame:
    return with_json_fields(
        messages, _decode_payload(), [*_DISPLAY_COLUMN_NAMES, "reordered"]
    )


def _format_field(field_name: str) -> Column:
    """Format a JSON string or integer field as text, falling back to ``NOT_AVAILABLE`` for anything else."""
    value = col("members")[field_name]
    return coalesce(
        get_string_field(_decode_payload(), field_name),
        when(value.rlike(r"\A-?[0-9]+\z"), value),
        lit(NOT_AVAILABLE),
    )
