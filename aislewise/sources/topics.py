"""The order-line topic, backed by Kafka or by Parquet files."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import ClassVar, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from aislewise.schemas import MESSAGE_SCHEMA
from aislewise.session import get_parallelism
from aislewise.sources.batch_log import BatchLog
from aislewise.sources.folders import Folder
from aislewise.sources.tables import stream_parquet
from aislewise.sources.versions import Snapshot

# monotonically_increasing_id() stores the row number within a partition in its lowest 33 bits.
_OFFSETS_PER_BATCH = 2**33
_UNLIMITED_FILES = 2**31 - 1


class Topic(Protocol):
    """A replayable sequence of messages, each identified by its ``partition_id`` and ``msg_offset``."""

    keeps_limit: ClassVar[bool]

    def stream(
        self, max_messages: int | None = None, start_offsets_dir: Folder | None = None
    ) -> DataFrame:
        """Stream from the earliest offset, up to ``max_messages`` per micro-batch if ``keeps_limit`` is true.

        With ``start_offsets_dir``, a folder owned by the consumer, skip messages sent before the consumer first started.
        """

    def publish(self, messages: DataFrame, batch: str) -> None:
        """Publish messages with ``msg_time`` and ``payload`` columns."""


@dataclass(frozen=True)
class ParquetTopic:
    """A topic backed by Parquet files. Publishing is idempotent per batch."""

    folder: Folder
    keeps_limit: ClassVar[bool] = False

    def stream_backlog(self) -> DataFrame:
        """Stream all pending files in one micro-batch, since all are needed to determine the earliest offsets."""
        return stream_parquet(
            self.folder.require("the topic"), MESSAGE_SCHEMA, _UNLIMITED_FILES
        )

    def stream(
        self, max_messages: int | None = None, start_offsets_dir: Folder | None = None
    ) -> DataFrame:
        """Stream whole files. With ``max_messages``, return the full backlog for the consumer to process in chunks."""
        messages = (
            self.stream_backlog()
            if max_messages
            else stream_parquet(self.folder.require("the topic"), MESSAGE_SCHEMA)
        )
        if start_offsets_dir is None:
            return messages
        start_offsets = Snapshot(start_offsets_dir)
        if not start_offsets.exists():
            start_offsets.replace(
                self.read()
                .groupBy("partition_id")
                .agg(F.max("msg_offset").alias("last_old"))
            )
        is_new = coalesce(col("msg_offset") > col("last_old"), lit(True))
        return (
            messages.join(start_offsets.read(), "partition_id", "left")
            .filter(is_new)
            .select(*MESSAGE_SCHEMA.names)
        )

    def read(self) -> DataFrame:
        return self.folder.read_rows(MESSAGE_SCHEMA).select(*MESSAGE_SCHEMA.names)

    def publish(self, messages: DataFrame, batch: str) -> None:
        """Append messages, one topic partition per task, at offsets above those of all earlier batches."""
        batch_log = BatchLog(self.folder, MESSAGE_SCHEMA)
        offset = (
            monotonically_increasing_id() % _OFFSETS_PER_BATCH
            + batch_log.batch_count() * _OFFSETS_PER_BATCH
        )
        records = messages.withColumns(
            {"partition_id": spark_partition_id().cast("bigint"), "msg_offset": offset}
        )
        batch_log.append(records.select(*MESSAGE_SCHEMA.names), batch)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka`` package; retrying a publish may produce duplicates."""

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)
    # Split reads of a high-volume partition across several tasks.
    messages_per_task: int = 500_000
    keeps_limit: ClassVar[bool] = True

    def reader_options(
        self, max_messages: int | None = None, latest: bool = False
    ) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "latest" if latest else "earliest",
            "maxRecordsPerPartition": str(self.messages_per_task),
            "maxOffsetsPerTrigger": str(
                max_messages or self.messages_per_task * get_parallelism(self.spark)
            ),
            **self.options,
        }

    def stream(
        self, max_messages: int | None = None, start_offsets_dir: Folder | None = None
    ) -> DataFrame:
        options = self.reader_options(
            max_messages, latest=start_offsets_dir is not None
        )
        return from_kafka_records(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def publish(self, messages: DataFrame, batch: str) -> None:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        messages.select(col("payload").alias("value")).write.format("kafka").options(
            **options
        ).save()


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map the Kafka source's columns to the message schema."""
    return records.select(
        col("partition").cast("bigint").alias("partition_id"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("msg_time"),
        col("value").alias("payload"),
    )
