"""Tests that task count scales with input size while task size stays bounded."""

from threading import Lock

import pytest

from aislewise import session
from aislewise.operators import marts
from aislewise.plans import live, recommendations, stock, training
from aislewise.plans.marts import customer_lookup
from aislewise.schemas import (
    FACT_SCHEMA,
    PRODUCT_TEXT_COLUMNS,
    TABLE_SCHEMAS,
    UNKNOWN_TEXT,
)
from aislewise.sources.fact_table import FactTable
from aislewise.sources.folders import Folder
from aislewise.sources.mart_store import MartStore
from aislewise.streaming import runner, totals
from tests.support import (
    IncrementalFileSource,
    utc_time,
    make_fact,
    collect_sorted_rows,
    make_small_catalog,
)
from tests.test_shuffles import get_shuffles

NUM_FILES = 12
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def feed(folder, monkeypatch):
    """Create a source with more files than cores. Spark's 4 MiB file open cost gives each file its own task."""
    monkeypatch.setattr(session, "SMALL_TASK_BYTES", 1 << 20)
    feed = IncrementalFileSource(folder / "order_facts.parquet", FACT_SCHEMA)
    for file_index in range(NUM_FILES):
        feed.add([make_fact(order_id=file_index, user_id=file_index)] * 50)
    return feed


def record_partition_counts(monkeypatch, module, function_name, feed):
    """Record the feed's partition count each time ``module`` calls the named function."""
    partition_counts = []
    original_function = getattr(module, function_name)

    def spy(*args):
        partition_counts.append(feed.read().rdd.getNumPartitions())
        return original_function(*args)

    monkeypatch.setattr(module, function_name, spy)
    return partition_counts


def test_backlog_read_uses_small_tasks_and_preserves_session_config(
    spark, folder, feed, set_conf, monkeypatch
):
    set_conf(MAX_PARTITION_BYTES_KEY, "100m")
    partition_counts = record_partition_counts(
        monkeypatch, runner, "scratch_scope", feed
    )
    assert collect_sorted_rows(
        live.stream_product_stats(spark, folder.path), "line_count", "order_count"
    ) == [(NUM_FILES * 50, NUM_FILES)]
    assert (
        partition_counts == [NUM_FILES]
        and spark.conf.get(MAX_PARTITION_BYTES_KEY) == "100m"
    )


def test_streaming_product_mart_processes_backlog_in_bounded_batches(
    spark, folder, feed, monkeypatch, tmp_path
):
    backlog_bytes = sum(path.stat().st_size for path in tmp_path.glob("*/*.parquet"))
    monkeypatch.setattr(
        totals.ProductStats,
        "BATCH_BYTES_PER_TASK",
        backlog_bytes * 2 // 3 // session.get_parallelism(spark),
    )
    batches = record_partition_counts(monkeypatch, runner, "scratch_scope", feed)
    assert collect_sorted_rows(
        live.stream_product_stats(spark, folder.path), "line_count", "order_count"
    ) == [(NUM_FILES * 50, NUM_FILES)]
    assert len(batches) == 2


def test_stockout_alerts_are_computed_in_small_tasks(spark, folder, feed, monkeypatch):
    for table_name in ("stock_levels", "deliveries"):
        IncrementalFileSource(
            folder / f"{table_name}.parquet", TABLE_SCHEMAS[table_name]
        ).add([])
    partition_counts = record_partition_counts(
        monkeypatch, runner, "scratch_scope", feed
    )
    assert stock.stream_stockout_alerts(spark, folder.path).isEmpty()
    assert partition_counts == [NUM_FILES]


def test_large_batch_is_sorted_and_written_in_small_tasks(folder, feed):
    fact_table = FactTable(folder / "facts")
    fact_table.append(feed.read(), "history")
    assert (len(fact_table.read().inputFiles()), fact_table.read().count()) == (
        NUM_FILES,
        NUM_FILES * 50,
    )


def test_repaired_rows_are_sorted_and_written_in_small_tasks(spark, folder, feed):
    fact_table = FactTable(folder / "facts")
    replacements = dict.fromkeys(["Banana", "fruit", "produce"], UNKNOWN_TEXT)
    fact_table.append(
        feed.read().replace(replacements, subset=list(PRODUCT_TEXT_COLUMNS)), "history"
    )
    fact_table.repair_unknown_products(make_small_catalog(spark).dimension())
    assert (
        sum("/repairs/" in path for path in fact_table.read().inputFiles()) == NUM_FILES
    )
    assert (
        collect_sorted_rows(fact_table.read(), "product_name")
        == [("Banana",)] * NUM_FILES * 50
    )


def test_marts_are_refreshed_in_small_tasks(folder, feed, monkeypatch):
    partition_counts = record_partition_counts(monkeypatch, marts, "materialize", feed)
    refresh_counts = MartStore(folder / "marts").refresh(
        feed.read(), names=["customer_profiles"]
    )
    assert (
        set(partition_counts) == {NUM_FILES}
        and refresh_counts["customer_profiles"].inserted == NUM_FILES
    )


@pytest.fixture
def stored_steps(feed, monkeypatch):
    """Record the feed's scan and shuffle partition counts each time an intermediate result is written."""
    monkeypatch.setattr(
        session,
        "SMALL_TASK_BYTES",
        session.estimate_size_bytes(feed.read()) // NUM_FILES,
    )
    partition_counts = set()
    original_write_rows = Folder.write_rows
    explain_lock = Lock()

    def spy(*args):
        with explain_lock:
            ((_, shuffle_partitions),) = get_shuffles(
                feed.read().groupBy("user_id").count()
            )
        partition_counts.add((feed.read().rdd.getNumPartitions(), shuffle_partitions))
        original_write_rows(*args)

    monkeypatch.setattr(Folder, "write_rows", spy)
    return partition_counts


def test_model_mart_shuffle_partitions_scale_with_fact_table_size(
    spark, folder, feed, stored_steps
):
    profiles_df, _ = training.prepare_warehouse_with_model_marts(
        spark, folder.path
    ).model_marts()
    assert collect_sorted_rows(profiles_df, "line_count") == [(50,)] * NUM_FILES
    assert stored_steps == {(NUM_FILES, NUM_FILES)}
    assert get_shuffles(feed.read().groupBy("user_id").count()) == [("user_id", 4)]


def test_candidate_generation_partitions_scale_with_fact_table_size(
    spark, folder, stored_steps
):
    # The only product is everyone's favourite.
    assert recommendations.recommendation_candidates(spark, folder.path).isEmpty()
    assert stored_steps == {(NUM_FILES, NUM_FILES)}


def test_customer_lookup_partitions_scale_with_fact_table_size(
    spark, folder, stored_steps
):
    requests = IncrementalFileSource(
        folder / "recommendation_requests.parquet",
        TABLE_SCHEMAS["recommendation_requests"],
    )
    requests.add(
        [
            (1, utc_time("05-01 00:00:00"), "3", 5),
            (2, utc_time("05-01 00:00:00"), "99", 5),
        ]
    )
    stored_steps.clear()
    assert collect_sorted_rows(
        customer_lookup(spark, folder.path), "request_id", "line_count"
    ) == [(1, 50), (2, None)]
    assert stored_steps == {(NUM_FILES, NUM_FILES)}
