"""Read the catalog from ``products.csv``, ``aisles.csv`` and ``departments.csv``."""

import csv

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, nullif, regexp_replace
from pyspark.sql.types import StructType

from aislewise.errors import InvalidDataError
from aislewise.operators.catalog import Catalog
from aislewise.schemas import TABLE_SCHEMAS, TEXT, schema
from aislewise.sources.folders import Folder

CATALOG_FILES = ("products", "aisles", "departments")

# RFC 4180: quotes are escaped by doubling, backslashes are literal, and quoted fields may span lines.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_catalog(folder: Folder) -> Catalog:
    """Load the catalog. Missing files or columns raise immediately; malformed records raise when they are read."""
    return Catalog(
        *[
            _read_by_header(folder / f"{name}.csv", TABLE_SCHEMAS[name])
            for name in CATALOG_FILES
        ]
    )


def _read_by_header(file: Folder, expected_schema: StructType) -> DataFrame:
    """Read fields by position as strings, then map them to ``expected_schema`` by header name and cast them.

    Spark's line separator detection would also rewrite line endings inside quoted fields. Records are therefore
    split on LF, and in CRLF files the trailing carriage return is stripped from the last field.
    """
    path = file.require("catalog file").path
    options = {**CSV_OPTIONS, "lineSep": "\n", "comment": "\r", "mode": "FAILFAST"}
    first_line = file.spark.read.text(path, lineSep="\n").first()
    header = (
        next(csv.reader([first_line[0].removeprefix("\N{BYTE ORDER MARK}")]))
        if first_line
        else []
    )
    if missing_columns := [
        name for name in expected_schema.names if name not in header
    ]:
        raise InvalidDataError(f"{path} lacks the columns {missing_columns}")
    fields = [col(f"field_{index}") for index in range(len(header))]
    if first_line[0].endswith("\r"):
        fields[-1] = nullif(regexp_replace(fields[-1], r"\r\z", ""), lit(""))
    raw_schema = schema(**{f"field_{index}": TEXT for index in range(len(header))})
    raw_df = file.spark.read.options(**options).schema(raw_schema).csv(path)
    return raw_df.select(
        *[
            fields[header.index(f.name)].cast(f.dataType).alias(f.name)
            for f in expected_schema
        ]
    )
