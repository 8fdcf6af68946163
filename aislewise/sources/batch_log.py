"""An append-only Parquet table with idempotent batch writes."""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from aislewise.errors import InvalidDataError
from aislewise.schemas import TEXT, schema
from aislewise.session import TIMESTAMP_PUSHDOWN_CONF, unless_set
from aislewise.sources.folders import Folder
from aislewise.sources.tables import stream_parquet

_BATCH_PREFIX = "batch="


def validate_batch_name(batch: str) -> str:
    if not re.fullmatch(r"[\w.-]+", batch, re.ASCII):
        raise InvalidDataError(
            f"a batch name may hold only letters, digits, '_', '.' and '-': {batch!r}"
        )
    return batch


class BatchLog:
    """A log with one ``batch=<name>`` partition per append, readable by any batch or streaming Parquet reader."""

    def __init__(
        self, folder: Folder, columns: StructType, partition_by: Sequence[str] = ()
    ):
        self.folder = folder.create()
        self.columns = columns
        self._partition_by = partition_by

    def _batch_folder(self, batch: str) -> Folder:
        return self.folder / f"{_BATCH_PREFIX}{validate_batch_name(batch)}"

    def batch_count(self) -> int:
        return self.folder.count(_BATCH_PREFIX)

    def append(
        self,
        df: DataFrame,
        batch: str,
        check: Callable[[DataFrame], None] | None = None,
    ) -> bool:
        """Append ``df`` unless ``batch`` already exists, and return whether it was written.

        ``check`` validates the staged rows before they are published and can raise to reject the batch.
        """
        target = self._batch_folder(batch)
        if target.exists():
            return False
        with self.folder.draft() as staging, unless_set(
            df.sparkSession, TIMESTAMP_PUSHDOWN_CONF
        ):
            df.write.mode("append").partitionBy(*self._partition_by).parquet(
                staging.path
            )
            if check:
                check(staging.read_rows(self.columns))
            staging.publish_as(target)
        return True

    def read(self) -> DataFrame:
        """Read all rows, including the ``batch`` partition column."""
        return self.folder.read_rows(schema(self.columns, batch=TEXT)).select(
            *self.columns.names, "batch"
        )

    def read_batch(self, batch: str) -> DataFrame:
        return (
            self._batch_folder(batch)
            .require(f"batch {batch}")
            .read_rows(self.columns)
            .select(*self.columns.names)
        )

    def stream(self, max_files: int | None = None) -> DataFrame:
        """Stream rows as they are appended, excluding the partition columns."""
        data_schema = StructType(
            [field for field in self.columns if field.name not in self._partition_by]
        )
        return stream_parquet(self.folder, data_schema, max_files)
