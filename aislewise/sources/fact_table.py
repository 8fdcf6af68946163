"""Storage for the order line fact table."""

import re
from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, when
from pyspark.sql.types import DataType, StructType

from aislewise.errors import InvalidDataError
from aislewise.functions.times import format_month, utc_date
from aislewise.operators.filters import NO_FILTER, Selection
from aislewise.operators.joins import lookup_join
from aislewise.schemas import (
    FACT_SCHEMA,
    PRODUCT_TEXT_COLUMNS,
    TEXT,
    UNKNOWN_TEXT,
    schema,
)
from aislewise.session import small_tasks
from aislewise.sources.folders import Folder
from aislewise.sources.merging_log import CompactingLog
from aislewise.sources.versions import METADATA_FILE, RETENTION, VersionStore

_PARTITION_SCHEMA = schema(catalog_match=TEXT, event_month=TEXT)
_SORT_COLUMNS = ("event_time", "order_id")


def _is_unknown_product() -> Column:
    name_unknown, aisle_unknown, department_unknown = (
        col(column) == UNKNOWN_TEXT for column in PRODUCT_TEXT_COLUMNS
    )
    return name_unknown & aisle_unknown & department_unknown


def _with_partition_columns(facts: DataFrame) -> DataFrame:
    catalog_match = when(_is_unknown_product(), "unknown").otherwise("known")
    return facts.withColumns(
        {
            "catalog_match": catalog_match,
            "event_month": format_month(utc_date("event_time")),
        }
    )


def _validate_no_nulls(written: DataFrame) -> None:
    """Raise if any fact column contains nulls. Null counts in the Parquet footers avoid rescanning a valid batch."""
    null_row_count = written.filter(
        " OR ".join(f"{name} IS NULL" for name in FACT_SCHEMA.names)
    ).count()
    if null_row_count:
        raise InvalidDataError(f"the batch has {null_row_count} rows with nulls")


class FactTable:
    """An append-only table of order lines. Data files are immutable and sorted by event time and order ID.

    Each batch is partitioned by month, so date filters can prune partitions, and by catalog match, so a repair
    rewrites only the lines of unknown products. Superseded files are kept for ``retention``.
    """

    def __init__(self, folder: Folder, retention: timedelta = RETENTION):
        self._retention = retention
        self._schemas = VersionStore(folder / "added_columns", retention)
        self._repairs = VersionStore(folder / "repairs", retention)
        self._log = CompactingLog(
            folder / "rows",
            lambda: schema(FACT_SCHEMA, self.added_columns(), _PARTITION_SCHEMA),
            _SORT_COLUMNS,
            _PARTITION_SCHEMA.names,
        )

    def create(self) -> None:
        """Create the table if it does not exist. Appending also creates it; reading a missing table raises."""
        self._log.folder.create()

    def added_columns(self) -> StructType:
        """Return the columns added on top of ``FACT_SCHEMA``. Each field's metadata contains its ``default``."""
        version = self._schemas.latest()
        return (
            StructType.fromJson(version.read_json(METADATA_FILE))
            if version
            else StructType()
        )

    def add_column(
        self, name: str, data_type: DataType, default: str | int | float | bool
    ) -> None:
        """Add a column that reads as ``default`` for existing rows. Adding an identical column again is a no-op."""
        previous_version = self._schemas.latest()
        added_schema = self.added_columns()
        if name in added_schema.names and (
            added_schema[name].dataType,
            added_schema[name].metadata["default"],
        ) == (data_type, default):
            return
        reserved_names = {
            *FACT_SCHEMA.names,
            *added_schema.names,
            *_PARTITION_SCHEMA.names,
            "batch_no",
            "merge_no",
        }
        if (
            name in reserved_names
            or not re.fullmatch(r"[a-z][a-z0-9_]*", name)
            or default is None
        ):
            raise InvalidDataError(
                f"column {name!r} needs an unused lower-case name and a default"
            )
        with self._schemas.draft() as staging:
            staging.write_json(
                METADATA_FILE,
                added_schema.add(
                    name, data_type, metadata={"default": default}
                ).jsonValue(),
            )
            self._schemas.publish(staging, after=previous_version)

    def append(self, facts: DataFrame, batch: str, source: str | None = None) -> bool:
        """Append ``facts`` unless ``batch`` already exists, and return whether it was written.

        Added columns that are missing or null are filled with their default. Any other schema mismatch or null is
        rejected, as is a batch name already used for a different ``source``.
        """
        added_schema = self.added_columns()
        missing_columns = {
            field.name: lit(None).cast(field.dataType)
            for field in added_schema
            if field.name not in facts.columns
        }
        facts, expected_schema = facts.withColumns(missing_columns), schema(
            FACT_SCHEMA, added_schema
        )
        if sorted(facts.dtypes) != sorted(
            (field.name, field.dataType.simpleString()) for field in expected_schema
        ):
            raise InvalidDataError(
                f"expected {expected_schema.simpleString()}, got {facts.schema.simpleString()}"
            )

        df = _with_partition_columns(_conform_to_schema(facts, added_schema))
        return self._log.append(df, batch, source, check=_validate_no_nulls)

    def read(self, fact_filter: Selection = NO_FILTER) -> DataFrame:
        """Read a snapshot of the table with repairs applied. Later appends and compactions do not affect it."""
        self._log.folder.require("the fact table")
        added_schema = self.added_columns()
        repair_version = self._repairs.latest()
        df = self._repaired(self._log.read(), repair_version)
        if fact_filter.first_date:
            df = df.filter(
                col("event_month") >= format_month(lit(fact_filter.first_date))
            )
        if fact_filter.last_date:
            df = df.filter(
                col("event_month") <= format_month(lit(fact_filter.last_date))
            )
        return _conform_to_schema(fact_filter.apply(df), added_schema)

    def read_batch(self, batch: str) -> DataFrame:
        """Read a single batch as it was appended, without repairs."""
        return _conform_to_schema(self._log.read_batch(batch), self.added_columns())

    def stream(
        self, consumer_folder: Folder, max_files: int | None = None
    ) -> DataFrame:
        """Stream each row once to the job in ``consumer_folder``. Repairs and compactions do not re-emit rows."""
        return _conform_to_schema(
            self._log.stream(consumer_folder, max_files), self.added_columns()
        )

    def compact(self) -> int:
        """Compact the batches appended since the last compaction, and return the number of batches compacted."""
        self._log.folder.require("the fact table")
        return self._log.merge()

    def remove_replaced(self) -> list[str]:
        """See :meth:`CompactingLog.remove_replaced`."""
        return self._log.remove_replaced(self._retention)

    def tidy(self) -> None:
        """See :meth:`CompactingLog.tidy`."""
        self._log.tidy(self._retention)

    def repair_unknown_products(self, product_dim: DataFrame) -> DataFrame:
        """Backfill the name, aisle and department of unknown products from the current product dimension.

        Returns one row per previously unknown product, with its line count, ``repaired`` flag and attributes.
        """
        previous_version = self._repairs.latest()
        last_batch_no = self._log.last_batch()
        facts = self._repaired(self._log.read(through=last_batch_no), previous_version)
        is_unknown = col("catalog_match") == "unknown"
        lookup_df = product_dim.withColumn("repaired", lit(True))

        def with_product_attributes(df: DataFrame) -> DataFrame:
            joined_df = lookup_join(
                df.drop(*PRODUCT_TEXT_COLUMNS), lookup_df, "product_id", "left"
            )
            return joined_df.fillna(
                {"repaired": False, **dict.fromkeys(PRODUCT_TEXT_COLUMNS, UNKNOWN_TEXT)}
            )

        prior_repairs_df = facts.filter(col("batch_no").isNull() & ~is_unknown)
        repairs_df = (
            with_product_attributes(facts.filter(is_unknown))
            .drop("repaired")
            .unionByName(prior_repairs_df)
        )
        sorted_df = _with_partition_columns(
            repairs_df.drop("batch_no")
        ).sortWithinPartitions(*_PARTITION_SCHEMA.names, *_SORT_COLUMNS)
        with self._repairs.draft() as staging, small_tasks(sorted_df.sparkSession):
            (staging / "rows").write_rows(sorted_df, _PARTITION_SCHEMA.names)
            staging.write_json(METADATA_FILE, {"through": last_batch_no})
            self._repairs.publish(staging, after=previous_version)

        line_counts = (
            facts.filter(is_unknown)
            .groupBy("product_id")
            .agg(count("*").alias("line_count"))
        )
        return with_product_attributes(line_counts).select(
            "product_id", "line_count", "repaired", *PRODUCT_TEXT_COLUMNS
        )

    @staticmethod
    def _repaired(facts: DataFrame, repair_version: Folder | None) -> DataFrame:
        """Replace the unknown-product rows covered by a repair with the repair's rows, whose ``batch_no`` is null."""
        if repair_version is None:
            return facts
        is_superseded = (col("catalog_match") == "unknown") & (
            col("batch_no") <= repair_version.read_json(METADATA_FILE)["through"]
        )
        return facts.filter(~is_superseded).unionByName(
            (repair_version / "rows").read_rows(facts.schema)
        )


def _build_default_exprs(added_schema: StructType) -> Mapping[str, Column]:
    defaults = {
        field.name: lit(field.metadata["default"]).cast(field.dataType)
        for field in added_schema
    }
    return {name: coalesce(name, default) for name, default in defaults.items()}


def _conform_to_schema(df: DataFrame, added_schema: StructType) -> DataFrame:
    return df.withColumns(_build_default_exprs(added_schema)).select(
        *FACT_SCHEMA.names, *added_schema.names
    )
