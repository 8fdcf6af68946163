"""Route records from landed order files to the order-line topic."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from aislewise.operators.decode import STATUS_OK, encode_line
from aislewise.operators.joins import lookup_join, prune_to_matching_keys
from aislewise.operators.order_files import (
    NO_HEADER,
    is_csv_header,
    is_record,
    parse_records,
)
from aislewise.schemas import FILE_LINE_SCHEMA, LINE_FIELDS_SCHEMA, TEXT, schema
from aislewise.session import cached
from aislewise.sources.batch_log import BatchLog
from aislewise.sources.folders import Folder
from aislewise.sources.landing import stream_landed_lines, with_line_numbers
from aislewise.sources.topics import Topic
from aislewise.streaming import runner

ROUTING_LOG_SCHEMA = schema(
    FILE_LINE_SCHEMA, schema(status=TEXT), LINE_FIELDS_SCHEMA, route=TEXT
)


class FileRouter:
    """Publishes each valid record to the topic once and stores invalid records with their location and raw text.

    Every processed line is written to a routing log. The log is used to deduplicate redelivered lines and to
    look up the header of a CSV file that spans several micro-batches.
    """

    def __init__(self, folder: Folder, topic: Topic):
        self._folder = folder
        self._topic = topic
        self._log = BatchLog(folder / "routed", ROUTING_LOG_SCHEMA, ["route"])

    def start(self, file_lines: DataFrame, every: str | None = None) -> StreamingQuery:
        """Route a stream of numbered lines."""
        return runner.start(file_lines, self.handle, self._folder, every)

    def watch(
        self, landing: Folder, every: str | None = None, max_files: int | None = None
    ) -> StreamingQuery:
        """Route files as they arrive in a landing folder."""

        def handle_raw_lines(raw_lines: DataFrame, batch_id: str) -> None:
            self.handle(with_line_numbers(raw_lines), batch_id)

        return runner.start(
            stream_landed_lines(landing, max_files),
            handle_raw_lines,
            self._folder,
            every,
        )

    def records(self) -> DataFrame:
        """Return all processed records with their ``route`` (topic or failure) and parse ``status``."""
        entries = self._log.read().drop("batch")
        is_headerless = col("status") == NO_HEADER
        files_with_header = entries.filter(col("route") == "header").select("file_name")
        still_headerless = lookup_join(
            entries.filter(is_headerless), files_with_header, "file_name", "left_anti"
        )
        return entries.filter((col("route") != "header") & ~is_headerless).unionByName(
            still_headerless
        )

    def handle(self, file_lines: DataFrame, batch_id: str) -> None:
        """Log one micro-batch, then publish from the log so that a retry sends the same messages."""
        with cached(file_lines.filter(is_record() | is_csv_header()).distinct()) as (
            lines,
            _,
        ):
            if self._log.batch_count():
                with cached(self._in_light_of_log(lines)) as (pending_lines, _):
                    self._log.append(_build_routing_entries(pending_lines), batch_id)
            else:
                self._log.append(
                    _build_routing_entries(lines.withColumn("logged", lit(False))),
                    batch_id,
                )
        valid_records = self._log.read_batch(batch_id).filter(col("route") == "topic")
        messages = valid_records.select(
            col("landed_at").alias("msg_time"), encode_line().alias("payload")
        )
        self._topic.publish(messages, batch_id)

    def _in_light_of_log(self, lines: DataFrame) -> DataFrame:
        """Deduplicate against the log, then add ``logged`` headers and failed records whose header has now arrived."""
        logged_lines = prune_to_matching_keys(self._log.read(), lines, "file_name")
        new_lines = lines.join(logged_lines, ["file_name", "line_no"], "left_anti")
        headerless = logged_lines.filter(
            (col("route") == "failure") & (col("status") == NO_HEADER)
        )
        retries = lookup_join(
            headerless,
            new_lines.filter(is_csv_header()).select("file_name"),
            "file_name",
            "left_semi",
        )
        headers = logged_lines.filter(col("route") == "header")
        replayed = headers.unionByName(retries).select(
            *FILE_LINE_SCHEMA.names, (col("route") == "header").alias("logged")
        )
        return new_lines.withColumn("logged", lit(False)).unionByName(replayed)


def _build_routing_entries(lines: DataFrame) -> DataFrame:
    """Build log entries for the records in ``lines`` and for any headers not yet ``logged``."""
    headers = lines.filter(is_csv_header())
    records = parse_records(lines.filter(is_record()), headers)
    routed = records.withColumn(
        "route", when(col("status") == STATUS_OK, "topic").otherwise("failure")
    )
    new_headers = headers.filter(~col("logged")).select(
        *FILE_LINE_SCHEMA.names, lit("header").alias("route")
    )
    return routed.unionByName(new_headers, allowMissingColumns=True)
