"""Tests for streaming ingestion of files, messages and lines across micro-batches and restarts. All input is synthetic."""

import json
import math
import random
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from aislewise.operators.decode import LINE_FIELDS, decode_messages
from aislewise.plans import ingest_sql, standing
from aislewise.schemas import (
    FILE_LINE_SCHEMA,
    HEADER_SCHEMA,
    LINE_SCHEMA,
    MESSAGE_SCHEMA,
)
from aislewise.sources.fact_table import FactTable
from aislewise.sources.merging_log import CompactingLog
from aislewise.sources.topics import ParquetTopic
from aislewise.streaming.file_router import FileRouter
from aislewise.streaming.header_wait import LineHeaderJoiner
from aislewise.streaming.ingest import Ingest
from aislewise.streaming.intake import RateLimitedConsumer
from aislewise.streaming.tail import MessageTail
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    IncrementalFileSource,
    assert_same_rows,
    utc_time,
    data_dir,
    delete_last_commit,
    make_header,
    make_line,
    collect_sorted_rows,
    run_sql,
    make_small_catalog,
)


def make_message(offset, payload=None, **fields):
    return (
        0,
        offset,
        utc_time("05-01 00:00:00") + timedelta(seconds=offset),
        payload or json.dumps(fields).encode(),
    )


@pytest.fixture
def messages(folder):
    return IncrementalFileSource(folder / "line_messages.parquet", MESSAGE_SCHEMA)


@pytest.fixture
def headers(folder):
    return IncrementalFileSource(folder / "order_headers.parquet", HEADER_SCHEMA)


class TestIngest:
    @pytest.fixture
    def facts(self, folder):
        return FactTable(folder / "facts")

    @pytest.fixture
    def job(self, spark, folder, facts, headers):
        headers.add([make_header(1, 1)])
        return Ingest(folder / "job", facts, make_small_catalog(spark), headers.read)

    def test_running_job_reads_new_headers_and_quarantines_bad_records(
        self, job, facts, messages, headers
    ):
        messages.add(
            [
                make_message(1, order_id=1, product_id=10),
                make_message(2, order_id=2, product_id=10),
                make_message(3, b"{"),
            ]
        )
        query = job.start(ParquetTopic(messages.folder), every="100 milliseconds")
        try:
            query.processAllAvailable()
            headers.add([make_header(2, 2)])
            messages.add([make_message(4, order_id=2, product_id=11)])
            query.processAllAvailable()
        finally:
            query.stop()
        assert collect_sorted_rows(facts.read(), "order_id", "product_name") == [
            (1, "Banana"),
            (2, "Milk, Whole"),
        ]
        quarantined_rows = collect_sorted_rows(
            job.set_aside(), "msg_offset", "route", "reason"
        )
        assert quarantined_rows == [
            (2, "unmatched", "no_header"),
            (3, "rejected", "bad_json"),
        ]

    def test_output_is_exactly_once_after_crash_between_sinks(
        self, job, facts, folder, messages, headers, monkeypatch
    ):
        messages.add(
            [
                make_message(1, order_id=1, product_id=10),
                make_message(2, order_id=2, product_id=10),
            ]
        )
        topic = ParquetTopic(messages.folder)
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(facts, "append", None)
            job.start(topic).awaitTermination()
        headers.add([make_header(2, 2)])
        job.start(topic).awaitTermination()
        delete_last_commit(folder / "job")
        job.start(topic).awaitTermination()
        assert collect_sorted_rows(facts.read(), "order_id") == [
            (1,)
        ] and collect_sorted_rows(job.set_aside(), "order_id") == [(2,)]

    def test_rate_limit_splits_batches_and_idle_run_writes_nothing(
        self, job, facts, messages
    ):
        messages.add(
            [make_message(offset, order_id=1, product_id=10) for offset in range(6)]
        )
        job.start(ParquetTopic(messages.folder), max_messages=4).awaitTermination()
        rows_per_file_df = (
            facts.read().selectExpr("input_file_name() AS file").groupBy("file").count()
        )
        assert [
            row_count for _, row_count in collect_sorted_rows(rows_per_file_df)
        ] == [4, 2]
        files_before = set(facts.read().inputFiles())
        job.start(ParquetTopic(messages.folder)).awaitTermination()
        assert (
            set(facts.read().inputFiles()) == files_before and facts.read().count() == 6
        )


class TestPacedIntake:
    def test_splits_large_file_into_equal_refreshes_across_restart_and_crash(
        self, folder, messages, monkeypatch
    ):
        input_messages = [
            (n % 3, *make_message(7 * n)[1:])
            for n in random.Random(1).sample(range(100), 100)
        ]
        messages.add(input_messages)
        topic = ParquetTopic(messages.folder)
        RateLimitedConsumer(folder / "job", 20).start(
            topic, max_refreshes=2
        ).awaitTermination()
        assert RateLimitedConsumer(folder / "job", 20).read().count() == 40
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(CompactingLog, "tidy", None)
            RateLimitedConsumer(folder / "job", 20).start(topic).awaitTermination()
        consumer = RateLimitedConsumer(folder / "job", 20)
        consumer.start(topic).awaitTermination()
        assert collect_sorted_rows(consumer.refreshes()) == [
            (n, 20, 100 - 20 * n) for n in range(1, 6)
        ]
        assert collect_sorted_rows(consumer.read(), *MESSAGE_SCHEMA.names) == sorted(
            input_messages
        )
        refresh_numbers = [
            n
            for _, n in collect_sorted_rows(consumer.read(), "msg_offset", "refresh_no")
        ]
        assert refresh_numbers == sorted(refresh_numbers)

    def test_running_job_drains_backlog_without_new_files_then_idles(
        self, folder, messages
    ):
        messages.add([make_message(offset) for offset in range(5)])
        consumer = RateLimitedConsumer(folder / "job", 2)
        query = consumer.start(ParquetTopic(messages.folder), every="100 milliseconds")
        try:
            query.processAllAvailable()
            messages.add([make_message(9)])
            query.processAllAvailable()
        finally:
            query.stop()
        assert collect_sorted_rows(consumer.refreshes()) == [
            (1, 2, 3),
            (2, 2, 1),
            (3, 1, 0),
            (4, 1, 0),
        ]


class TestFileRouter:
    @pytest.fixture
    def topic(self, folder):
        return ParquetTopic(folder / "topic")

    def test_out_of_order_lines_are_routed_exactly_once(self, folder, topic):
        lines = make_edge_case_tables()["order_file_lines"]
        source = IncrementalFileSource(
            folder / "order_file_lines.parquet", FILE_LINE_SCHEMA
        )
        for line_numbers in ({2, 6, 7, 8}, {1, 2, 4}, range(99)):
            source.add([row for row in lines if row[1] in line_numbers])
            router = FileRouter(folder / "job", topic)
            router.start(source.stream()).awaitTermination()
            delete_last_commit(folder / "job")
        records_df = router.records().select(
            "file_name", "line_no", "route", *LINE_FIELDS
        )
        assert_same_rows(
            records_df, run_sql(ingest_sql.INGEST_ORDER_FILES, folder.path)
        )
        accepted_df = records_df.filter("route = 'topic'")
        assert collect_sorted_rows(
            decode_messages(topic.read()), *LINE_FIELDS
        ) == collect_sorted_rows(accepted_df, *LINE_FIELDS)

    def test_landing_files_are_ingested_once_with_line_numbers_across_partitions(
        self, folder, topic, tmp_path, set_conf
    ):
        set_conf("spark.sql.files.maxPartitionBytes", "1000")
        landing_dir = tmp_path / "landing"
        (landing_dir / "monday").mkdir(parents=True)
        csv_body = "".join(f"0,{order_id},5\r\n" for order_id in range(2, 600))
        (landing_dir / "monday" / "big.csv").write_bytes(
            f"order_id,order_id,product_id\r\n{csv_body}\n1,x,5".encode()
        )
        (landing_dir / "unfinished.csv.tmp").write_text("order_id,product_id\n1,1\n")
        FileRouter(folder / "job", topic).watch(folder / "landing").awaitTermination()
        (landing_dir / "small.json").write_text('{"order_id": 1, "product_id": 6}\n')
        router = FileRouter(folder / "job", topic)
        router.watch(folder / "landing").awaitTermination()

        accepted_df = router.records().filter("route = 'topic'")
        assert collect_sorted_rows(accepted_df, "line_no", "order_id") == [
            (n, n) for n in range(1, 600)
        ]
        failed_df = router.records().filter("route = 'failure'")
        assert collect_sorted_rows(failed_df, "line_no", "line_text", "status") == [
            (601, "1,x,5", "bad_number")
        ]
        assert topic.read().count() == 599


class TestHeaderWait:
    @pytest.fixture
    def lines(self, folder):
        return IncrementalFileSource(folder / "order_lines.parquet", LINE_SCHEMA)

    @pytest.fixture
    def run(self, folder, lines, headers):
        def run_new_job():
            job = LineHeaderJoiner(folder / "job")
            job.start(lines.stream(), headers.stream()).awaitTermination()
            return job

        return run_new_job

    def test_unmatched_lines_are_buffered_across_restart_for_up_to_one_hour(
        self, run, lines, headers
    ):
        lines.add(
            [
                make_line(order_id, event_time=utc_time("05-01 10:00:00"))
                for order_id in (1, 2, 3, 4, None)
            ]
        )
        headers.add([make_header(1, 1)])
        job = run()
        assert (
            collect_sorted_rows(job.waiting(), "order_id") == [(2,), (3,), (4,)]
            and job.set_aside().count() == 1
        )
        headers.add(
            [
                make_header(2, 2, loaded_at=utc_time("05-01 11:00:00")),
                make_header(3, 3, loaded_at=utc_time("05-01 11:00:00.000001")),
            ]
        )
        job = run()
        outcomes = collect_sorted_rows(
            job.decided(), "order_id", "outcome", "header_id"
        )
        assert outcomes == [
            (1, "on_time", 1),
            (2, "recovered", 2),
            (3, "expired", None),
            (4, "expired", None),
        ]
        assert job.waiting().isEmpty()

    def test_results_are_independent_of_arrival_order_and_compaction(
        self, folder, run, lines, headers, monkeypatch
    ):
        monkeypatch.setattr("aislewise.sources.merging_log.BATCHES_PER_MERGE", 2)
        tables = make_edge_case_tables()
        random.Random(5).shuffle(tables["order_lines"])
        for batch_index in range(3):
            lines.add(tables["order_lines"][batch_index::3])
            headers.add(tables["order_headers"][batch_index::3])
            job = run()
            delete_last_commit(folder / "job")
        job.expire_waiting()
        expected = run_sql(ingest_sql.STREAM_WAIT_FOR_HEADERS, folder.path)
        assert_same_rows(job.decided().select(*expected.column_names), expected)
        assert (folder / "job/steps/merged").names("merge_no=")


class TestMessageTail:
    def test_buffer_retains_latest_messages_and_can_be_cleared(self, folder, messages):
        for offsets, expected_counts in (
            ([5, 1], {"buffered": 2, "new": 2}),
            ([2, 9, 3], {"buffered": 3, "new": 3}),
        ):
            messages.add(
                [make_message(offset) for offset in offsets]
                + [make_message(99 + len(offsets), b"[]")]
            )
            tail = MessageTail(folder / "job", capacity=3, shown=2)
            tail.start(ParquetTopic(messages.folder)).awaitTermination()
            delete_last_commit(folder / "job")
            assert tail.counts() == expected_counts
        buffered_rows = collect_sorted_rows(
            tail.read(), "recency_rank", "msg_offset", "shown"
        )
        assert buffered_rows == [(1, 9, True), (2, 5, True), (3, 3, False)]
        tail.clear()
        assert tail.read().isEmpty()

    def test_starts_from_latest_offset(self, folder, messages):
        for offset in (1, 2):
            messages.add([make_message(offset)])
            tail = MessageTail(folder / "job")
            tail.start(
                ParquetTopic(messages.folder), from_latest=True
            ).awaitTermination()
        assert collect_sorted_rows(tail.read(), "msg_offset") == [(2,)]

    def test_displays_only_string_and_integer_values(self, folder, messages):
        latest_message = make_message(
            2,
            order_id=-5,
            product_id="1.5",
            add_to_cart_order=10**40,
            event_time=True,
            reordered=1,
        )
        messages.add(
            [
                latest_message,
                make_message(
                    1, order_id=1.0, product_id=None, event_time="", reordered="1"
                ),
            ]
        )
        tail = MessageTail(folder / "job")
        tail.start(ParquetTopic(messages.folder)).awaitTermination()
        assert collect_sorted_rows(
            tail.read(),
            "order_text",
            "product_text",
            "position_text",
            "time_text",
            "is_reorder",
        ) == [
            ("-5", "1.5", str(10**40), "N/A", True),
            ("N/A", "N/A", "N/A", "", False),
        ]


def test_sample_topic_is_consumed_in_five_refreshes(spark):
    consumed_df = standing.stream_paced_intake(spark, data_dir("sf0.001"))
    messages_sql = "SELECT * EXCLUDE payload, octet_length(payload)::INT AS payload_bytes FROM line_messages"
    assert_same_rows(
        consumed_df.drop("refresh_no", "lag_after"),
        run_sql(messages_sql, data_dir("sf0.001")),
    )
    total = consumed_df.count()
    lags = [
        max(0, total - refresh_no * math.ceil(total / 5)) for refresh_no in range(6)
    ]
    expected = [
        (refresh_no, lags[refresh_no], lags[refresh_no - 1] - lags[refresh_no])
        for refresh_no in range(1, 6)
    ]
    assert (
        collect_sorted_rows(consumed_df.groupBy("refresh_no", "lag_after").count())
        == expected
    )
