"""An append-only Parquet table whose small batches can be compacted concurrently with reads and writes."""

import hashlib
import re
from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, regexp_extract
from pyspark.sql.types import StructType

from aislewise.errors import MissingDataError, WriteConflictError
from aislewise.functions.times import utc_now
from aislewise.schemas import LONG, schema
from aislewise.session import (
    TIMESTAMP_PUSHDOWN_CONF,
    create_empty_df,
    small_tasks,
    unless_set,
)
from aislewise.sources.batch_log import validate_batch_name
from aislewise.sources.folders import Folder
from aislewise.sources.tables import CHECKPOINT_DIR, get_processed_files, stream_parquet
from aislewise.sources.versions import (
    METADATA_FILE,
    RETENTION,
    VersionStore,
    get_version_number,
)

BATCHES_PER_MERGE = 200

_BATCH_PATH_PATTERN = r"batch_no=(\d+)/.*"


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _get_or_create_record(parent: Folder, name: str, metadata: dict) -> dict:
    """Return the named metadata record, creating it first if it does not exist."""
    if not (parent / name).exists():
        with parent.draft() as staging_dir, suppress(WriteConflictError):
            staging_dir.write_json(METADATA_FILE, metadata)
            staging_dir.publish_as(parent / name)
    return (parent / name).read_json(METADATA_FILE)


class CompactingLog:
    """A log of batches numbered in commit order, so a single high-water mark identifies the compacted ones.

    Batch names are indexed separately from the data files, so appends stay idempotent after compaction.
    ``columns`` returns the current schema, including the ``partition_by`` columns.
    """

    def __init__(
        self,
        folder: Folder,
        columns: Callable[[], StructType],
        order_by: Sequence[str],
        partition_by: Sequence[str] = (),
    ):
        self.folder = folder
        self._columns = columns
        self._partition_by = partition_by
        self._order = [*partition_by, *order_by]
        self._appended = VersionStore(
            folder / "appended", retention=None, prefix="batch_no="
        )
        self._merged = VersionStore(
            folder / "merged", retention=None, prefix="merge_no="
        )
        self._appended_here: dict[int, Folder] = {}

    def last_batch(self) -> int:
        """Return the latest batch number, or 0 if there are no batches."""
        return max(get_version_number(self._appended.latest()), self._merged_through())

    def batch_number(self, batch: str) -> int | None:
        return self._notes_of(batch).get("number")

    def append(
        self,
        rows: DataFrame,
        batch: str,
        source: str | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> bool:
        """Append ``rows`` without a shuffle unless ``batch`` already exists. Return whether they were appended.

        Reusing a batch name for a different ``source`` raises ``WriteConflictError``. ``check`` validates the staged
        rows before they become visible and rejects them by raising.
        """
        if self._is_stored(batch, source):
            return False
        with self._appended.draft() as staging_dir:
            with small_tasks(rows.sparkSession):
                self._write(rows, staging_dir, {"name": batch, "source": source})
            if check:
                check(staging_dir.read_rows(self._columns()))
            while True:
                last_no = self.last_batch()
                if self._is_stored(batch, source):
                    return False
                try:
                    self._appended_here[last_no + 1] = self._appended.publish(
                        staging_dir, self._appended.numbered(last_no)
                    )
                    return True
                except WriteConflictError:
                    if self.last_batch() == last_no:
                        raise

    def read(self, after: int = 0, through: int | None = None) -> DataFrame:
        """Read the batches numbered in ``(after, through]``, all by default, with a ``batch_no`` column."""
        latest_compaction = self._merged.latest()
        compacted_through = (
            latest_compaction.read_json(METADATA_FILE)["through"]
            if latest_compaction
            else 0
        )
        through = self.last_batch() if through is None else through
        appended_df = self._read(
            self._appended, range(max(after, compacted_through) + 1, through + 1)
        )
        if after >= compacted_through:
            return appended_df
        compacted_df = self._read(
            self._merged, range(1, get_version_number(latest_compaction) + 1)
        )
        return appended_df.union(
            compacted_df.filter(col("batch_no").between(after + 1, through))
        )

    def read_batch(self, batch: str) -> DataFrame:
        batch_no = self.batch_number(batch)
        if batch_no is None:
            raise MissingDataError(f"batch {batch} is missing from {self.folder.path}")
        return self.read(batch_no - 1, batch_no)

    def stream(self, job_dir: Folder, max_files: int | None = None) -> DataFrame:
        """Stream each row once, without the partition columns, for the job that checkpoints in ``job_dir``.

        Rows compacted before the job first started are read from the compacted files, all others from the appended ones.
        """
        _get_or_create_record(
            self.folder / "readers",
            _digest(job_dir.path),
            {"path": job_dir.create().path},
        )
        latest_compaction = self._merged.latest()
        start_no = _get_or_create_record(
            job_dir, "table_start", {"merges": get_version_number(latest_compaction)}
        )["merges"]
        file_schema = StructType(
            [field for field in self._columns() if field.name not in self._partition_by]
        )
        appended_df = stream_parquet(
            self._appended.folder.create(), file_schema, max_files
        )
        if not start_no:
            return appended_df
        versions = [self._merged.numbered(number) for number in range(1, start_no + 1)]
        compacted_df = stream_parquet(
            self._merged.folder / ",".join(v.name for v in versions),
            file_schema,
            max_files,
        )
        batch_no = regexp_extract("_metadata.file_path", _BATCH_PATH_PATTERN, 1).cast(
            "bigint"
        )
        return compacted_df.union(
            appended_df.filter(
                batch_no > versions[-1].read_json(METADATA_FILE)["through"]
            ).select(*file_schema.names)
        )

    def merge(self, min_batches: int = 2) -> int:
        """Compact the pending batches into a few sorted files and return the number of batches compacted.

        Does nothing if fewer than ``min_batches`` are pending. A single rename commits the compaction, and the
        replaced files remain until :meth:`remove_replaced`.
        """
        previous_compaction = self._merged.latest()
        first_no = self._merged_through() + 1
        last_no = self.last_batch()
        if last_no - first_no + 1 < max(1, min_batches):
            return 0
        df = self._read(
            self._appended, range(first_no, last_no + 1)
        ).repartitionByRange(*self._order)
        with self._merged.draft() as staging_dir:
            self._write(df, staging_dir, {"through": last_no})
            self._merged.publish(staging_dir, previous_compaction)
        return last_no - first_no + 1

    def remove_replaced(self, retention: timedelta = RETENTION) -> list[str]:
        """Delete the batches that were compacted at least ``retention`` ago and that every streaming job has read.

        Only batches appended by this instance are deleted. The paths of the others are returned and are safe to
        delete. A stopped job blocks deletion of its unread batches for as long as its folder exists.
        """
        numbers = range(get_version_number(self._merged.latest()), 0, -1)
        compactions = (
            self._merged.numbered(number).read_json(METADATA_FILE) for number in numbers
        )
        expired = (
            entry
            for entry in compactions
            if datetime.fromisoformat(entry["written_at"]) <= utc_now() - retention
        )
        expired_through = next(expired, {"through": 0})["through"]
        replaced = [
            number for number in self._appended.numbers() if number <= expired_through
        ]
        unread = self._unread(replaced)
        deletable = [number for number in replaced if number not in unread]
        unowned_paths = [
            self._appended.numbered(number).path
            for number in deletable
            if number not in self._appended_here
        ]
        for number in self._appended_here.keys() & deletable:
            self._appended_here.pop(number).discard()
        return unowned_paths

    def tidy(self, retention: timedelta = RETENTION) -> None:
        """Compact once enough batches have accumulated, then delete expired ones. Intended for long-running writers.

        Write conflicts are ignored, since they mean another writer compacted the batches first.
        """
        with suppress(WriteConflictError):
            if self.merge(BATCHES_PER_MERGE):
                self.remove_replaced(retention)

    def _merged_through(self) -> int:
        return self._merged.notes().get("through", 0)

    def _names_like(self, batch: str) -> Folder:
        return self.folder / f"names/{_digest(validate_batch_name(batch))[:2]}"

    def _notes_of(self, batch: str) -> dict:
        """Return a batch's metadata from the name index, or an empty dict if the batch is unknown.

        Each append first indexes the previous batch, so a crash can leave only the latest batch unindexed.
        """
        self._enter_newest_name()
        entry = self._names_like(batch) / f"name={batch}"
        return entry.read_json(METADATA_FILE) if entry.exists() else {}

    def _enter_newest_name(self) -> None:
        if latest_batch := self._appended.latest():
            metadata = latest_batch.read_json(METADATA_FILE) | {
                "number": get_version_number(latest_batch)
            }
            _get_or_create_record(
                self._names_like(metadata["name"]), f"name={metadata['name']}", metadata
            )

    def _is_stored(self, batch: str, source: str | None) -> bool:
        metadata = self._notes_of(batch)
        if metadata and source and metadata["source"] != source:
            raise WriteConflictError(
                f"batch {batch!r} was stored from other rows; give these a name of their own"
            )
        return bool(metadata)

    def _write(self, rows: DataFrame, staging_dir: Folder, metadata: dict) -> None:
        self._enter_newest_name()
        with unless_set(rows.sparkSession, TIMESTAMP_PUSHDOWN_CONF):
            sorted_df = rows.sortWithinPartitions(*self._order)
            sorted_df.write.mode("append").partitionBy(*self._partition_by).parquet(
                staging_dir.path
            )
        staging_dir.write_json(
            METADATA_FILE, metadata | {"written_at": utc_now().isoformat()}
        )

    def _read(self, store: VersionStore, numbers: Sequence[int]) -> DataFrame:
        columns = schema(self._columns(), batch_no=LONG)
        if not numbers:
            return create_empty_df(self.folder.spark, columns)
        reader = self.folder.spark.read.schema(columns).option(
            "basePath", store.folder.path
        )
        return reader.parquet(
            *[store.numbered(number).path for number in numbers]
        ).select(*columns.names)

    def _unread(self, numbers: Sequence[int]) -> set[int]:
        """Return the given batch numbers that have a file some streaming job has not yet processed."""
        suffixes = [
            (re.search(_BATCH_PATH_PATTERN, path)[0],)
            for path in self._read(self._appended, numbers).inputFiles()
        ]
        files_df = self.folder.spark.createDataFrame(suffixes, "tail string")
        unread, registry = set(), self.folder / "readers"
        for name in registry.names("[0-9a-f]") if suffixes else ():
            job_dir = Folder(
                self.folder.spark, (registry / name).read_json(METADATA_FILE)["path"]
            )
            query_dirs = [
                d
                for d in (job_dir, *(job_dir / name for name in job_dir.names("")))
                if (d / CHECKPOINT_DIR).exists()
            ]
            if job_dir.exists() and not query_dirs:
                return set(numbers)
            for query_dir in query_dirs:
                processed_df = get_processed_files(query_dir).select(
                    regexp_extract("path", _BATCH_PATH_PATTERN, 0).alias("tail")
                )
                pending_df = files_df.join(processed_df, "tail", "left_anti").select(
                    regexp_extract("tail", _BATCH_PATH_PATTERN, 1)
                )
                unread |= {int(number) for (number,) in pending_df.distinct().collect()}
        return unread
