"""A Parquet table with one row per key and support for upserts."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, raise_error, struct, when

from aislewise.errors import InvalidDataError
from aislewise.operators.joins import fits_in_broadcast, prune_to_matching_keys
from aislewise.operators.ranking import get_top_n_per_group
from aislewise.sources.folders import Folder
from aislewise.sources.versions import (
    METADATA_FILE,
    RETENTION,
    VersionStore,
    read_version,
    write_version,
)

_OUTCOME_COLUMN = "_outcome"


@dataclass(frozen=True)
class UpsertCounts:
    """Counts of inserted and updated keys. A matched key counts as updated even if its values are unchanged."""

    inserted: int = 0
    updated: int = 0

    @property
    def changed(self) -> int:
        return self.inserted + self.updated


def merge_by_key(
    target_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert by key, overwriting the columns in ``updates_df`` (even with nulls) and keeping other rows and columns.

    A null or duplicate key in ``updates_df`` fails the job, because the match would be ambiguous.
    """
    # Spark keeps at most two rows per key before and after the shuffle, regardless of the number of duplicates.
    source_df = get_top_n_per_group(
        updates_df.select(*keys, struct("*").alias("new")), keys, keys, 2, "_copy"
    )
    joined_df = target_df.select(*keys, struct("*").alias("old")).join(
        source_df, list(keys), "full_outer"
    )
    has_invalid_key = reduce(or_, [col(key).isNull() for key in keys], col("_copy") > 1)
    error_message = concat(
        lit("the update holds a null or repeated key: "), struct(*keys).cast("string")
    )

    has_update = col("new").isNotNull()
    columns = {name: col("old")[name] for name in target_df.columns}
    for name in updates_df.columns:
        columns[name] = when(has_update, col("new")[name]).otherwise(columns.get(name))
    columns[_OUTCOME_COLUMN] = (
        when(~has_update, "kept")
        .when(has_invalid_key, raise_error(error_message))
        .when(col("old").isNull(), "inserted")
        .otherwise("updated")
    )
    return joined_df.select(*[expr.alias(name) for name, expr in columns.items()])


class KeyedTable:
    """A keyed table with atomic upserts and no deletes. Supports one writer at a time.

    The table is a full snapshot plus an optional patch of the rows changed since, merged on read. This lets a
    stream update a few keys every few seconds without rewriting the whole table.
    """

    def __init__(
        self,
        folder: Folder,
        keys: str | Sequence[str],
        retention: timedelta = RETENTION,
    ):
        self.keys = [keys] if isinstance(keys, str) else list(keys)
        self._copies = VersionStore(folder / "full", retention)
        self._patches = VersionStore(folder / "patch", retention)

    def exists(self) -> bool:
        return self._copies.latest() is not None

    def version(self) -> str:
        """Return a version identifier that changes whenever the data changes."""
        return "-".join(layer.name for layer in self._layers() if layer)

    def read(self, outcome: str | None = None) -> DataFrame:
        """Read the current rows. ``outcome`` names a column for the last upsert's action: inserted, updated or kept."""
        snapshot, patch = self._layers()
        df = self._patched(read_version(snapshot), patch)
        return (
            df.withColumnRenamed(_OUTCOME_COLUMN, outcome)
            if outcome
            else df.drop(_OUTCOME_COLUMN)
        )

    def look_up(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in ``keys_df``."""
        return self._having_keys(self.read(), keys_df)

    def upsert(
        self, updates_df: DataFrame, batch: str | None = None, few: bool = False
    ) -> UpsertCounts:
        """Upsert ``updates_df`` using :func:`merge_by_key`. An empty update or a replay of the last ``batch`` is a no-op.

        Set ``few`` when the updates affect a small part of the table; they are then read multiple times. The patch
        is compacted into a new snapshot once the cumulative rows written to patches reach the snapshot's row count.
        """
        if missing_keys := set(self.keys) - set(updates_df.columns):
            raise InvalidDataError(
                f"the update lacks key columns: {sorted(missing_keys)}"
            )
        if not self.exists():
            return self._write(
                self._copies, None, updates_df.limit(0), updates_df, {"batch": batch}
            )

        latest_patch = self._patches.latest()
        snapshot, patch = self._layers()
        metadata = (patch or snapshot).read_json(METADATA_FILE)
        if batch and metadata["batch"] == batch:
            return UpsertCounts()
        patch_rows_written = metadata["spent"] + metadata["rows"] if patch else 0
        if not few or patch_rows_written >= snapshot.read_json(METADATA_FILE)["rows"]:
            return self._write(
                self._copies,
                snapshot,
                self._patched(read_version(snapshot), patch),
                updates_df,
                {"batch": batch},
            )
        affected_df = self._patched(
            self._having_keys(read_version(snapshot), updates_df), patch
        )
        metadata = {"batch": batch, "over": snapshot.name, "spent": patch_rows_written}
        return self._write(
            self._patches, latest_patch, affected_df, updates_df, metadata
        )

    def _layers(self) -> tuple[Folder, Folder | None]:
        """Return the current snapshot and its patch, if any. Patches for older snapshots are already compacted."""
        patch = self._patches.latest()
        snapshot = self._copies.current()
        return snapshot, (
            patch
            if patch and patch.read_json(METADATA_FILE)["over"] == snapshot.name
            else None
        )

    def _having_keys(self, df: DataFrame, keys_df: DataFrame) -> DataFrame:
        """Filter to the keys in ``keys_df``. Files are sorted by key, so clustered keys skip most of a large table."""
        if not fits_in_broadcast(df):
            df = prune_to_matching_keys(df, keys_df, self.keys[0])
        return df.join(keys_df, self.keys, "left_semi").select(*df.columns)

    def _patched(self, df: DataFrame, patch: Folder | None) -> DataFrame:
        if patch is None:
            return df
        patch_df = read_version(patch)
        unchanged_df = df.join(patch_df, self.keys, "left_anti").withColumn(
            _OUTCOME_COLUMN, lit("kept")
        )
        return patch_df.unionByName(unchanged_df, allowMissingColumns=True)

    def _write(
        self,
        store: VersionStore,
        previous_version: Folder | None,
        target_df: DataFrame,
        updates_df: DataFrame,
        metadata: dict,
    ) -> UpsertCounts:
        merged_df = merge_by_key(target_df.drop(_OUTCOME_COLUMN), updates_df, self.keys)
        with store.draft() as staging:
            metadata |= write_version(staging, merged_df)
            outcome_counts = dict(
                staging.read_rows(merged_df.schema)
                .groupBy(_OUTCOME_COLUMN)
                .count()
                .collect()
            )
            counts = UpsertCounts(
                outcome_counts.get("inserted", 0), outcome_counts.get("updated", 0)
            )
            if counts.changed or not self.exists():
                staging.write_json(
                    METADATA_FILE, {**metadata, "rows": sum(outcome_counts.values())}
                )
                store.publish(staging, previous_version)
        return counts
