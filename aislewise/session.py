"""Spark session setup, shared scratch storage, and helpers for caching and materializing intermediate results."""

import tempfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from aislewise.errors import AislewiseError
from aislewise.sources.folders import Folder

Result = TypeVar("Result")

# Spark's default Parquet timestamp encoding has no statistics, which prevents row group pruning on time filters.
TIMESTAMP_PUSHDOWN_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

# By default, shuffle files from a completed write remain until the next garbage collection.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_DEFAULT_CONF = {
    **TIMESTAMP_PUSHDOWN_CONF,
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # A stream runs the same few dozen plans in every micro-batch. Keep their generated code cached across batches.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Capturing the Python call site of an expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Spark's default minimum file split size is 4 MiB. Below 256 KiB, a shuffle costs more than it saves.
_MIN_SPLIT_BYTES = 4 << 20
_MIN_REPARTITION_BYTES = 256 << 10

# Order lines expand to over 10x their on-disk size in a sort or hash table, so default partitions are too large.
SMALL_TASK_BYTES = 16 << 20
_PARTITION_SIZE_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_INITIAL_PARTITION_NUM_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

_scoped_scratch_folders: ContextVar[list[Folder]] = ContextVar("scoped_scratch")
_task_size_lock = Lock()


def build_session(
    app_name: str = "aislewise",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session in the UTC time zone. Resource sizing is left to ``spark-submit`` or ``settings``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_DEFAULT_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def unless_set(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings``, skipping any config keys that are already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the target size of file splits and coalesced shuffle partitions at ``SMALL_TASK_BYTES``.

    Larger inputs then produce more tasks instead of larger ones. Streaming queries must be awaited inside the block.
    """
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    with _task_size_lock:
        keys_to_cap = [
            key
            for key in _PARTITION_SIZE_KEYS
            if parse_bytes(spark.conf.get(key)) > SMALL_TASK_BYTES
        ]
        original_conf = {key: spark.conf.get(key, None) for key in keys_to_cap}
        for key in keys_to_cap:
            spark.conf.set(key, SMALL_TASK_BYTES)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def tasks_sized_for(stored: DataFrame) -> Iterator[None]:
    """Apply :func:`small_tasks` with at least one shuffle partition per ``SMALL_TASK_BYTES`` of the table's files.

    Spark coalesces small partitions in an aggregation but never splits large ones, so with a fixed partition count
    each task grows with the table until it spills.
    """
    spark = stored.sparkSession
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        estimate_size_bytes(stored) // SMALL_TASK_BYTES,
    )
    with small_tasks(spark), unless_set(
        spark, {_INITIAL_PARTITION_NUM_KEY: str(num_partitions)}
    ):
        yield


def get_shared_root(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session, whose executors share one machine, may fall back on a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise AislewiseError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="aislewise-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> Folder:
    """Create a shared folder that is deleted when the enclosing :func:`scratch_scope` or the application exits."""
    folder = Folder(spark, get_shared_root(spark)).temporary_child("aislewise-")
    _scoped_scratch_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders created in the block so they do not accumulate in long-running jobs."""
    scratch_folders: list[Folder] = []
    token = _scoped_scratch_folders.set(scratch_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in scratch_folders:
            folder.discard()


def resolve_output_folder(spark: SparkSession, path: str | None) -> Folder:
    """Return the folder at ``path``, or a temporary scratch folder if no path is given."""
    return Folder(spark, path) if path else create_scratch_folder(spark)


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of the session's default parallelism and its shuffle partition count."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. It is very large if statistics are unavailable."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_if_small(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work. Large inputs are already split."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    is_small = (
        not rows.isStreaming
        and _MIN_REPARTITION_BYTES
        <= estimate_size_bytes(rows)
        < num_cores * _MIN_SPLIT_BYTES
    )
    return rows.repartition(num_cores, *keys) if is_small else rows


def create_empty_df(spark: SparkSession, columns: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], columns).limit(0)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, so they are computed only once.

    The result survives executor loss, supports column pruning, and has a known size,
    which lets downstream joins decide whether to broadcast it.
    """
    folder = create_scratch_folder(rows.sparkSession) / "rows"
    folder.write_rows(rows)
    return folder.read_rows(rows.schema)


def materialize_steps(spark: SparkSession, steps: Callable[[], DataFrame]) -> DataFrame:
    """:func:`materialize` the result of ``steps``, then clean up its intermediate scratch folders and shuffle files."""
    folder = create_scratch_folder(spark) / "rows"
    with scratch_scope(), unless_set(spark, SHUFFLE_CLEANUP_CONF):
        rows = steps()
        folder.write_rows(rows)
    return folder.read_rows(rows.schema)


@contextmanager
def cached(rows: DataFrame) -> Iterator[tuple[DataFrame, int]]:
    """Eagerly cache ``rows``, yield the DataFrame and its row count, and unpersist it on exit."""
    rows.persist()
    try:
        yield rows, rows.count()
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent Spark jobs concurrently, so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]


def materialize_concurrently(*dfs: DataFrame) -> list[DataFrame]:
    """:func:`materialize` several independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *[partial(materialize, df) for df in dfs]
    )
