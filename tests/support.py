"""Helpers for building small tables and for comparing results."""

import io
import os
import uuid
from contextlib import redirect_stdout
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aislewise.operators.catalog import Catalog
from aislewise.schemas import (
    AISLE_SCHEMA,
    DEPARTMENT_SCHEMA,
    FACT_SCHEMA,
    HEADER_SCHEMA,
    LINE_SCHEMA,
    PRODUCT_SCHEMA,
    TABLE_SCHEMAS,
)
from aislewise.sources.folders import Folder
from aislewise.sources.tables import stream_parquet


def data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def utc_time(text: str) -> datetime:
    """Parse a string such as ``01-31 09:05:00`` as a UTC timestamp in 2025."""
    return datetime.fromisoformat(f"2025-{text}").replace(tzinfo=timezone.utc)


def arrow_table(rows: list, schema: StructType) -> pa.Table:
    """Build an Arrow table from dicts (missing columns become null) or tuples in schema order."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def table(spark: SparkSession, rows: list, schema: StructType | str) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def make_fact(**values) -> dict:
    defaults = [
        utc_time("03-01 12:00:00"),
        1,
        100,
        "prior",
        1,
        0,
        9,
        0.0,
        10,
        1,
        0,
        "Banana",
        "fruit",
        "produce",
    ]
    return dict(zip(FACT_SCHEMA.names, defaults)) | values


def make_header(header_id: int, order_id: int | None, **values) -> dict:
    return (
        dict(
            zip(
                HEADER_SCHEMA.names,
                [
                    header_id,
                    order_id,
                    100,
                    "prior",
                    1,
                    0,
                    9,
                    None,
                    utc_time("01-01 00:00:00"),
                ],
            )
        )
        | values
    )


def make_line(order_id: int | None, product_id: int | None = 10, **values) -> dict:
    return (
        dict(
            zip(
                LINE_SCHEMA.names,
                [order_id, product_id, 1, 0, utc_time("03-01 12:00:00")],
            )
        )
        | values
    )


def make_small_catalog(spark: SparkSession) -> Catalog:
    products = [
        (10, "Banana", 1, 1),
        (11, "Milk, Whole", 2, 2),
        (12, "Banana", 1, 1),
        (13, "Orphan", 99, 1),
    ]
    return Catalog(
        table(spark, products, PRODUCT_SCHEMA),
        table(spark, [(1, "fruit"), (2, "milk")], AISLE_SCHEMA),
        table(spark, [(1, "produce"), (2, "dairy")], DEPARTMENT_SCHEMA),
    )


class IncrementalFileSource:
    """A Parquet source for batch or streaming reads that is appended to one file at a time."""

    def __init__(self, folder: Folder, schema: StructType):
        self.folder = folder.create()
        self._schema = schema

    def add(self, rows: list) -> None:
        staging_path = Path(self.folder.path) / "_unfinished"
        pq.write_table(arrow_table(rows, self._schema), staging_path)
        staging_path.rename(staging_path.with_name(f"{uuid.uuid4().hex}.parquet"))

    def read(self) -> DataFrame:
        return self.folder.read_rows(self._schema)

    def stream(self) -> DataFrame:
        return stream_parquet(self.folder, self._schema)


def delete_last_commit(job_folder: Folder) -> None:
    """Delete a stopped job's last checkpoint commit to simulate a crash after the write, so the batch is replayed."""
    commits_dir = Path(job_folder.path) / "_checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_file_scans(df: DataFrame) -> list:
    """Return the Parquet scans executed for an already collected DataFrame. Reused exchanges add no scans."""

    def seq_to_list(scala_seq) -> list:
        return [scala_seq.apply(index) for index in range(scala_seq.size())]

    def find_scans(node) -> list:
        if node.nodeName() == "AdaptiveSparkPlan":
            return find_scans(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return find_scans(node.plan())
        child_scans = [
            scan
            for child in seq_to_list(node.children()) + seq_to_list(node.subqueries())
            for scan in find_scans(child)
        ]
        return [node] if node.nodeName().startswith("Scan parquet") else child_scans

    return find_scans(df._jdf.queryExecution().executedPlan())


def count_scanned_rows(df: DataFrame) -> int:
    return sum(
        scan.metrics().apply("numOutputRows").value() for scan in get_file_scans(df)
    )


def _sort_key(value) -> str:
    if isinstance(value, float):
        return f"{value + 0.0:.5e}"
    if isinstance(value, datetime):
        return value.astimezone(timezone.utc).isoformat()
    return f"{value + 2**64:025d}" if isinstance(value, int) else str(value)


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with timestamps in UTC."""
    result = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(*[result[name].to_pylist() for name in columns or result.column_names])
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def run_sql(sql: str, input_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(input_dir) / f"{name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def _normalize_type(arrow_type: pa.DataType) -> str:
    if pa.types.is_list(arrow_type):
        return f"list of {arrow_type.value_type}"
    return "timestamp" if pa.types.is_timestamp(arrow_type) else str(arrow_type)


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Doubles are compared with a tolerance."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert [(f.name, _normalize_type(f.type)) for f in actual.schema] == [
        (f.name, _normalize_type(f.type)) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(x, rel=1e-9, abs=1e-9) if isinstance(x, float) else x
                for x in expected_row
            )
