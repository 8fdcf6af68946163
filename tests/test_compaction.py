"""Tests for fact table compaction with concurrent readers, retries and failures."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from aislewise.operators.quality import Thresholds
from aislewise.schemas import (
    FACT_SCHEMA,
    HEADER_SCHEMA,
    MESSAGE_SCHEMA,
    PRODUCT_TEXT_COLUMNS,
    TEXT,
)
from aislewise.sources import merging_log
from aislewise.sources.batch_log import BatchLog
from aislewise.sources.fact_table import FactTable
from aislewise.sources.topics import ParquetTopic
from aislewise.sources.versions import VersionStore
from aislewise.streaming import runner
from aislewise.streaming.alerts import AnomalyAlerts
from aislewise.streaming.ingest import Ingest
from tests.odd_tables import make_edge_case_facts
from tests.support import (
    IncrementalFileSource,
    assert_same_rows,
    utc_time,
    make_fact,
    delete_last_commit,
    make_header,
    collect_sorted_rows,
    make_small_catalog,
    table,
)


@pytest.fixture
def facts(folder):
    return FactTable(folder / "facts", retention=timedelta(0))


@pytest.fixture
def append(spark, facts):
    def append_batches(*batch_indices):
        return [
            facts.append(
                table(spark, make_edge_case_facts()[index::4], FACT_SCHEMA),
                f"part-{index}",
            )
            for index in batch_indices
        ]

    return append_batches


def count_batch_partitions(root_dir):
    return len(list(root_dir.rglob("batch_no=*")))


def test_compaction_writes_fewer_sorted_files_without_affecting_reads(
    spark, folder, facts, append, tmp_path
):
    append(0, 1, 2)
    snapshot_df = facts.read()
    assert facts.compact() == 3 and facts.compact() == 0
    assert_same_rows(facts.read(), snapshot_df)
    compacted_files = [
        pq.ParquetFile(path).read()
        for path in tmp_path.glob("**/merge_no=*/**/*.parquet")
    ]
    assert (
        len(compacted_files)
        == len(facts.read().inputFiles())
        < len(snapshot_df.inputFiles())
    )
    assert all(
        rows == rows.sort_by([("event_time", "ascending"), ("order_id", "ascending")])
        for rows in compacted_files
    )

    assert FactTable(folder / "facts").remove_replaced() == []
    assert (
        len(FactTable(folder / "facts", timedelta(0)).remove_replaced())
        == count_batch_partitions(tmp_path)
        == 3
    )
    assert facts.remove_replaced() == [] and count_batch_partitions(tmp_path) == 0
    assert append(2, 3, 0) == [False, True, False]
    assert_same_rows(facts.read(), table(spark, make_edge_case_facts(), FACT_SCHEMA))
    assert_same_rows(
        facts.read_batch("part-1"),
        table(spark, make_edge_case_facts()[1::4], FACT_SCHEMA),
    )


def test_failed_compaction_leaves_table_unchanged(facts, append, monkeypatch):
    append(0, 1)
    before = facts.read().toArrow()
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(VersionStore, "publish", None)
        facts.compact()
    facts.remove_replaced()
    assert_same_rows(facts.read(), before)


def test_batches_are_retained_for_stopped_reader_and_new_reader_starts_from_compacted_data(
    folder, facts, append, tmp_path
):
    def run_reader(name):
        sink = BatchLog(folder / f"{name}_rows", FACT_SCHEMA)
        runner.start(
            facts.stream(folder / name), sink.append, folder / name, None
        ).awaitTermination()
        return sink.read().drop("batch")

    for index in (0, 1):
        append(index)
        run_reader("old")
    delete_last_commit(folder / "old")
    append(2)
    facts.compact()
    facts.remove_replaced()
    assert count_batch_partitions(tmp_path) == 2
    run_reader("new")
    append(3)
    for name in ("old", "new"):
        assert_same_rows(run_reader(name), facts.read())
    facts.remove_replaced()
    assert count_batch_partitions(tmp_path) == 1


def test_compaction_preserves_repairs_and_added_columns(spark, facts):
    unknown_product_df = table(
        spark,
        [make_fact(**dict.fromkeys(PRODUCT_TEXT_COLUMNS, "Inconnu"))],
        FACT_SCHEMA,
    )
    facts.append(unknown_product_df, "before")
    facts.repair_unknown_products(
        table(spark, [make_fact()], FACT_SCHEMA).select(
            "product_id", *PRODUCT_TEXT_COLUMNS
        )
    )
    facts.add_column("channel", TEXT, "web")
    facts.append(unknown_product_df, "after")
    facts.compact()
    facts.remove_replaced()
    assert collect_sorted_rows(facts.read(), "product_name", "channel") == [
        ("Banana", "web"),
        ("Inconnu", "web"),
    ]


def test_ingest_auto_compacts_while_streaming_view_is_running(
    spark, folder, facts, monkeypatch, tmp_path
):
    monkeypatch.setattr(merging_log, "BATCHES_PER_MERGE", 2)
    source = IncrementalFileSource(folder / "topic", MESSAGE_SCHEMA)
    source.add(
        [
            (
                0,
                offset,
                utc_time("05-01 00:00:00"),
                b'{"order_id": 1, "product_id": 10}',
            )
            for offset in range(5)
        ]
    )
    view = AnomalyAlerts(folder / "view", Thresholds(basket_lines=1))
    query = view.start(
        facts.stream(folder / "view", max_files=1), every="100 milliseconds"
    )
    try:
        ingest = Ingest(
            folder / "ingest",
            facts,
            make_small_catalog(spark),
            lambda: table(spark, [make_header(1, 1)], HEADER_SCHEMA),
        )
        ingest.start(ParquetTopic(source.folder), max_messages=1).awaitTermination()
        query.processAllAvailable()
    finally:
        query.stop()
    facts.remove_replaced()
    assert facts.read().count() == 5 and collect_sorted_rows(
        view.read(), "observed_count"
    ) == [(5,)]
    assert count_batch_partitions(tmp_path / "facts") == 1
