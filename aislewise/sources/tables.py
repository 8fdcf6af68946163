"""Readers for the input tables, each a Parquet file or directory with an explicit schema."""

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from aislewise.operators.catalog import Catalog
from aislewise.schemas import TABLE_SCHEMAS
from aislewise.session import create_empty_df, get_parallelism
from aislewise.sources.folders import Folder

BATCH_BYTES_PER_TASK = 64 << 20
# The subfolder that holds a streaming job's checkpoint.
CHECKPOINT_DIR = "_checkpoint"


def stream_parquet(
    folder: Folder,
    schema: StructType,
    max_files: int | None = None,
    bytes_per_task: int = BATCH_BYTES_PER_TASK,
) -> DataFrame:
    """Stream the Parquet files at or below a path, at most ``max_files`` per micro-batch.

    Without ``max_files``, micro-batches are capped by size in proportion to the cluster's parallelism.
    """
    reader = folder.spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    else:
        reader = reader.option(
            "maxBytesPerTrigger", get_parallelism(folder.spark) * bytes_per_task
        )
    # The file source requires a directory unless the path is a glob, so turn the last path segment into one.
    return reader.parquet(re.sub(r"([^/]+)$", r"{\1}", folder.path))


def get_processed_files(job_dir: Folder) -> DataFrame:
    """Return the ``path`` of every file in the micro-batches committed by the streaming job in ``job_dir``."""
    committed_ids = [
        int(name) for name in (job_dir / CHECKPOINT_DIR / "commits").names("[0-9]")
    ]
    log_schema = StructType.fromDDL("path string, batchId bigint")
    if not committed_ids:
        return create_empty_df(job_dir.spark, log_schema).select("path")
    # An offset log entry has a version line, a metadata line, then one line per source with that source's log offset.
    offsets = job_dir.spark.read.text(
        (job_dir / CHECKPOINT_DIR / f"offsets/{max(committed_ids)}").path,
        wholetext=True,
    ).first()[0]
    source_logs = [
        job_dir.spark.read.json(
            (job_dir / CHECKPOINT_DIR / f"sources/{source}").path, log_schema
        ).filter(col("batchId") <= int(offset))
        for source, line in enumerate(offsets.splitlines()[2:])
        for offset in re.findall(r'"logOffset":(\d+)', line)
    ]
    return reduce(
        DataFrame.union, source_logs, create_empty_df(job_dir.spark, log_schema)
    ).select("path")


class Tables:
    """The input tables under ``data_dir``. Accessing a missing table raises ``MissingDataError``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._folder = Folder(spark, data_dir)

    def location(self, name: str) -> Folder:
        return (self._folder / f"{name}.parquet").require(f"table {name}")

    def read(self, name: str) -> DataFrame:
        return self.location(name).read_rows(TABLE_SCHEMAS[name])

    def stream(
        self,
        name: str,
        max_files: int | None = None,
        bytes_per_task: int = BATCH_BYTES_PER_TASK,
    ) -> DataFrame:
        return stream_parquet(
            self.location(name), TABLE_SCHEMAS[name], max_files, bytes_per_task
        )

    def facts(self) -> DataFrame:
        return self.read("order_facts")

    def headers(self) -> DataFrame:
        return self.read("order_headers")

    def lines(self) -> DataFrame:
        return self.read("order_lines")

    def catalog(self) -> Catalog:
        return Catalog(
            self.read("products"), self.read("aisles"), self.read("departments")
        )
