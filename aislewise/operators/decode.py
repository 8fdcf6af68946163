"""Decoding of raw messages into typed order lines. Malformed input never raises; it gets an error status."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    is_valid_utf8,
    lit,
    regexp_replace,
    struct,
    to_json,
    when,
)

from aislewise.functions.json_text import (
    truncate_json_values,
    get_object_fields,
    parse_json_object,
)
from aislewise.functions.text import parse_unsigned_int
from aislewise.schemas import LINE_FIELDS_SCHEMA, MESSAGE_KEY
from aislewise.session import repartition_if_small

STATUS_OK = "ok"
ID_FIELDS = ("order_id", "product_id")
OPTIONAL_FIELDS = ("add_to_cart_order", "reordered")
LINE_FIELDS = ID_FIELDS + OPTIONAL_FIELDS
MAX_OPTIONAL_VALUE = 255


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, blocking the predicate pushdown that would re-evaluate it for every reference."""
    return df.withColumn(name, expr).withColumn(name, explode(array(name)))


def with_json_fields(
    df: DataFrame, text: Column, field_names: Sequence[str]
) -> DataFrame:
    """Add ``members``, a struct of the given fields as strings; null unless ``text`` is one strict JSON object."""
    parsed = with_column_evaluated_once(
        df.withColumn("_text", text),
        "members",
        parse_json_object(col("_text"), field_names),
    )
    return parsed.withColumn("members", get_object_fields(col("members"))).drop("_text")


def with_line_fields(df: DataFrame, text: Column) -> DataFrame:
    """Extract the four numeric fields of an order line using :func:`with_json_fields`."""
    # The parser reads an unquoted -0 as 0. Rewrite it to -1 so validation rejects it like any other signed number.
    sanitized_text = when(
        is_valid_utf8(text),
        regexp_replace(truncate_json_values(text), r":(\s*+)-0(?![0-9])", ":$1-1"),
    )
    return with_json_fields(df, sanitized_text, LINE_FIELDS)


def validate_fields(df: DataFrame, parse_error_status: Column) -> DataFrame:
    """Replace ``members`` with a ``status`` and the four typed fields, which are null unless the status is ok.

    Rows with null ``members`` get ``parse_error_status``. The rest get ``missing_id``, ``bad_number`` or ``ok``.
    """
    raw_fields = col("members")
    values = {name: parse_unsigned_int(raw_fields[name]) for name in ID_FIELDS}
    values |= {
        name: parse_unsigned_int(coalesce(raw_fields[name], lit("0")))
        for name in OPTIONAL_FIELDS
    }
    df = with_column_evaluated_once(
        df, "numbers", struct(*[value.alias(name) for name, value in values.items()])
    )

    parsed_fields = col("numbers")
    ids_valid = (
        parsed_fields["order_id"].isNotNull() & parsed_fields["product_id"].isNotNull()
    )
    position_valid, reordered_valid = (
        parsed_fields[name] <= MAX_OPTIONAL_VALUE for name in OPTIONAL_FIELDS
    )
    status = (
        when(raw_fields.isNull(), parse_error_status)
        .when(
            raw_fields["order_id"].isNull() | raw_fields["product_id"].isNull(),
            "missing_id",
        )
        .when(ids_valid & position_valid & reordered_valid, STATUS_OK)
        .otherwise("bad_number")
    )
    typed_columns = {
        field.name: when(col("status") == STATUS_OK, parsed_fields[field.name]).cast(
            field.dataType
        )
        for field in LINE_FIELDS_SCHEMA
    }
    return (
        df.withColumn("status", status)
        .withColumns(typed_columns)
        .drop("members", "numbers")
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode each message's ``payload`` into order line columns and add a ``status``."""
    parsed = with_line_fields(
        repartition_if_small(messages, *MESSAGE_KEY), col("payload").cast("string")
    )
    return validate_fields(parsed, lit("bad_json"))


def encode_line() -> Column:
    """Serialize a row's order line as a binary JSON payload; the inverse of :func:`decode_messages`."""
    return to_json(struct(*LINE_FIELDS)).cast("binary")
