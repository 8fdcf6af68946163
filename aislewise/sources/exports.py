"""Export complete results as files for downstream consumers."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from aislewise.errors import WriteConflictError
from aislewise.session import TIMESTAMP_PUSHDOWN_CONF, unless_set
from aislewise.sources.folders import Folder


def export_results(results: Mapping[str, DataFrame], target: Folder) -> dict[str, int]:
    """Write ``results`` to a new Parquet folder and return their row counts. Multiple results each get a subfolder.

    Parquet preserves column names, types, nulls and strings exactly. The folder is published atomically once all
    writes complete, and an existing folder is never overwritten.
    """
    if target.exists():
        raise WriteConflictError(f"{target.path} exists already")
    staging = target.parent.temporary_child("_unfinished-")
    row_counts = {}
    try:
        for name, df in results.items():
            folder = staging if len(results) == 1 else staging / name
            with unless_set(df.sparkSession, TIMESTAMP_PUSHDOWN_CONF):
                df.write.mode("append").parquet(folder.path)
            row_counts[name] = folder.read_rows(df.schema).count()
        staging.publish_as(Folder(target.spark, target.path))
    finally:
        staging.discard()
    return row_counts


def export_rows(df: DataFrame, target: Folder) -> int:
    """Export a single DataFrame with :func:`export_results` and return its row count."""
    return export_results({"result": df}, target)["result"]
