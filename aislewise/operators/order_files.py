"""Parse order lines from landed CSV and JSON files, loaded as one row per line of text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    lit,
    nullif,
    regexp_replace,
    reverse,
    struct,
    try_element_at,
    when,
)

from aislewise.functions.text import parse_csv_line
from aislewise.operators.decode import (
    LINE_FIELDS,
    validate_fields,
    with_column_evaluated_once,
    with_line_fields,
)
from aislewise.operators.joins import lookup_join
from aislewise.schemas import FILE_LINE_SCHEMA

NO_HEADER = "no_header"


def _strip_carriage_return() -> Column:
    return regexp_replace("line_text", r"\r\z", "")


def _has_suffix(suffix: str) -> Column:
    return col("file_name").endswith(suffix)


def is_csv_header() -> Column:
    """Return a predicate that matches the header line of a CSV file."""
    return _has_suffix(".csv") & (col("line_no") == 1)


def is_record() -> Column:
    """Return a predicate for non-empty CSV and JSON data lines. Excludes other files, such as incomplete ``.tmp`` ones."""
    return (
        (_has_suffix(".csv") | _has_suffix(".json"))
        & ~col("line_text").isin("", "\r")
        & ~is_csv_header()
    )


def parse_csv_headers(header_lines: DataFrame) -> DataFrame:
    """Return each file's column count and field positions, indexed from the end so the last duplicate column is used."""
    headers = with_column_evaluated_once(
        header_lines, "names", reverse(parse_csv_line(_strip_carriage_return()))
    )
    positions = [
        nullif(array_position("names", name), lit(0)).cast("int").alias(name)
        for name in LINE_FIELDS
    ]
    column_count = coalesce(array_size("names"), lit(0))
    return headers.select(
        "file_name", column_count.alias("width"), struct(*positions).alias("from_end")
    )


def parse_records(records: DataFrame, header_lines: DataFrame) -> DataFrame:
    """Add ``status`` and the four numeric fields to each record, using the same validation as message ingestion.

    Column order varies between CSV files, so each record is joined to its file's parsed header.
    """
    is_json = _has_suffix(".json")
    df = lookup_join(records, parse_csv_headers(header_lines), "file_name", "left")
    df = with_line_fields(df, when(is_json, col("line_text")))
    df = df.withColumn("csv_line", when(~is_json, _strip_carriage_return()))
    df = with_column_evaluated_once(df, "fields", parse_csv_line(col("csv_line")))
    csv_fields = [
        nullif(try_element_at("fields", -col("from_end")[name]), lit("")).alias(name)
        for name in LINE_FIELDS
    ]
    raw_fields = when(
        array_size("fields") == col("width"), struct(*csv_fields)
    ).otherwise(col("members"))
    parse_error = (
        when(is_json, "bad_json")
        .when(col("width").isNull(), NO_HEADER)
        .otherwise("bad_csv")
    )
    validated = validate_fields(df.withColumn("members", raw_fields), parse_error)
    return validated.select(*FILE_LINE_SCHEMA.names, "status", *LINE_FIELDS)
