"""Consume a topic with a hard limit on the number of messages per refresh."""

import logging
from dataclasses import asdict, dataclass, field, replace
from itertools import count, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from aislewise.errors import InvalidDataError
from aislewise.operators.ranking import with_running_total
from aislewise.schemas import INT, LONG, MESSAGE_SCHEMA, schema
from aislewise.session import scratch_scope
from aislewise.sources.folders import Folder
from aislewise.sources.merging_log import CompactingLog
from aislewise.sources.tables import CHECKPOINT_DIR
from aislewise.sources.topics import ParquetTopic, Topic
from aislewise.sources.versions import VersionStore
from aislewise.streaming import runner

log = logging.getLogger(__name__)

_QUEUE_SCHEMA = schema(MESSAGE_SCHEMA, place=LONG)
_CONSUMED_SCHEMA = schema(MESSAGE_SCHEMA, refresh_no=INT, lag_after=LONG)


def start_consumer(
    topic: Topic,
    handler: runner.BatchHandler,
    folder: Folder,
    every: str | None,
    max_messages: int | None = None,
    from_latest: bool = False,
) -> StreamingQuery:
    """Run :func:`aislewise.streaming.runner.start` on a topic, with at most ``max_messages`` per batch."""
    messages = topic.stream(max_messages, folder / "start" if from_latest else None)
    if topic.keeps_limit:
        return runner.start(messages, handler, folder, every)
    return RateLimiter(folder, handler, max_messages).start(messages, every)


@dataclass(frozen=True)
class QueuePosition:
    """Queue progress. Messages are numbered from 1: processed up to ``taken``, in flight up to ``claimed``."""

    arrival: str = ""
    passed_on_whole: bool = False
    # Maps each queue segment that is not fully consumed to the sequence number of its last message.
    parts: dict[str, int] = field(default_factory=dict)
    queued: int = 0
    claimed: int = 0
    taken: int = 0
    refresh_no: int = 0


class RateLimiter:
    """Queues messages in offset order and releases them in fixed-size batches, since Spark only reads whole files.

    Each refresh reads only its own range of the queue. With no limit and no backlog, incoming batches are passed
    through unchanged.
    """

    def __init__(
        self, folder: Folder, handler: runner.BatchHandler, max_messages: int | None
    ):
        if max_messages is not None and max_messages < 1:
            raise InvalidDataError(
                f"a refresh must take at least one message, not {max_messages}"
            )
        self._folder = folder
        self._handle = handler
        self._max_messages = max_messages
        self._queue = folder / CHECKPOINT_DIR / "queue"
        self._positions = VersionStore(folder / CHECKPOINT_DIR / "position")
        self._alarm = runner.MicroBatchTrigger(folder)
        self._queued_here: dict[str, Folder] = {}
        self.position = QueuePosition(**self._positions.notes())

    def start(
        self, messages: DataFrame, every: str | None, max_refreshes: int | None = None
    ) -> StreamingQuery:
        """Refresh once per interval, or until the queue is empty if none is set, at most ``max_refreshes`` times."""
        refresh_quota = islice(count(), max_refreshes)

        def on_trigger(batch_df: DataFrame, batch_id: str) -> None:
            if self.position.arrival != batch_id:
                self._admit(batch_df, batch_id)
            if self.position.passed_on_whole:
                self._handle(batch_df, batch_id)
            while self._is_behind() and next(refresh_quota, None) is not None:
                with scratch_scope():
                    self._refresh()
                if every and self._is_behind():
                    self._alarm.ring()
                    break

        if self._is_behind():
            self._alarm.ring()
        return runner.start(
            self._alarm.waking(messages), on_trigger, self._folder, every
        )

    def _is_behind(self) -> bool:
        return self.position.taken < self.position.queued

    def _save(self, **changes: object) -> None:
        position = replace(self.position, **changes)
        self._positions.publish_notes(asdict(position))
        self.position = position

    def _admit(self, batch_df: DataFrame, batch_id: str) -> None:
        is_passthrough = not (self._max_messages or self._is_behind())
        segments = self.position.parts
        queued = self.position.queued
        if not (is_passthrough or batch_df.isEmpty()):
            if not (self._queue / batch_id).exists():
                numbered = with_running_total(
                    batch_df, ["msg_offset", "partition_id"], lit(1), "place"
                )
                with self._queue.draft() as staging:
                    numbered.withColumn("place", col("place") + queued).write.mode(
                        "append"
                    ).parquet(staging.path)
                    self._queued_here[batch_id] = staging.publish_as(
                        self._queue / batch_id
                    )
            queued += (self._queue / batch_id).read_rows(_QUEUE_SCHEMA).count()
            segments = segments | {batch_id: queued}
        self._save(
            arrival=batch_id,
            passed_on_whole=is_passthrough,
            parts=segments,
            queued=queued,
        )

    def _refresh(self) -> None:
        """Process the next range, saving it first so a retry reads the same messages even if the limit has changed."""
        committed = self.position.taken
        queued = self.position.queued
        if self.position.claimed == committed:
            claimed = min(queued, committed + (self._max_messages or queued))
            self._save(claimed=claimed, refresh_no=self.position.refresh_no + 1)
        position = self.position
        backlog = self._folder.spark.read.schema(_QUEUE_SCHEMA).parquet(
            *[(self._queue / segment).path for segment in position.parts]
        )
        messages = backlog.filter(
            col("place").between(committed + 1, position.claimed)
        ).drop("place")
        self._handle(
            messages,
            f"{position.arrival.rpartition('-')[0]}-refresh-{position.refresh_no:010d}",
        )
        self._save(
            taken=position.claimed,
            parts={
                segment: end
                for segment, end in position.parts.items()
                if end > position.claimed
            },
        )
        log.info(
            "refresh %d took %d messages; %d are waiting",
            position.refresh_no,
            position.claimed - committed,
            queued - position.claimed,
        )
        for segment in self._queued_here.keys() - self.position.parts.keys():
            self._queued_here.pop(segment).discard()


class RateLimitedConsumer:
    """Drains a file-based topic into a table, ``max_messages`` at a time, recording the lag after each refresh."""

    def __init__(self, folder: Folder, max_messages: int):
        self._messages = CompactingLog(
            folder / "messages",
            lambda: _CONSUMED_SCHEMA,
            ["refresh_no", "partition_id", "msg_offset"],
        )
        self._pacer = RateLimiter(folder, self._store, max_messages)

    def start(
        self,
        topic: ParquetTopic,
        every: str | None = None,
        max_refreshes: int | None = None,
    ) -> StreamingQuery:
        return self._pacer.start(topic.stream_backlog(), every, max_refreshes)

    def read(self) -> DataFrame:
        """Return the consumed messages unchanged, with the ``refresh_no`` and ``lag_after`` of their refresh."""
        return self._messages.read().drop("batch_no")

    def refreshes(self) -> DataFrame:
        """Return the consumed message count and remaining lag for each refresh."""
        return (
            self.read()
            .groupBy("refresh_no")
            .agg(F.count("*").alias("taken"), F.max("lag_after").alias("lag_after"))
        )

    def _store(self, messages: DataFrame, batch_id: str) -> None:
        position = self._pacer.position
        metadata = {
            "refresh_no": lit(position.refresh_no),
            "lag_after": lit(position.queued - position.claimed).cast("bigint"),
        }
        self._messages.append(messages.withColumns(metadata), batch_id)
        self._messages.tidy()
