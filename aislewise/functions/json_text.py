"""Strict JSON object parsing with Spark's built-in parser."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    instr,
    is_valid_utf8,
    json_array_length,
    length,
    lit,
    ltrim,
    octet_length,
    regexp_replace,
    schema_of_variant,
    struct,
    when,
)
from pyspark.sql.types import VariantType

from aislewise.schemas import TEXT, schema

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# The parser rejects longer numbers. Its limit for field names is about 50 times this length.
_MAX_NUMBER_LENGTH = 1000
_JSON_CHAR_PATTERN = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u\p{XDigit}{4})'
_STRING_OR_DIGITS_PATTERN = rf'("{_JSON_CHAR_PATTERN}{{0,100}}+){_JSON_CHAR_PATTERN}*+(")|(?s:(".*))|([0-9]{{100}})[0-9]++'


def truncate_json_values(text: Column) -> Column:
    """Truncate strings and digit sequences in long JSON text to 100 characters. Use only when reading short fields.

    Validity is unchanged, because nothing is truncated from the first malformed string onward.
    """
    is_long = octet_length(text) > _MAX_NUMBER_LENGTH
    return when(
        is_long, regexp_replace(text, _STRING_OR_DIGITS_PATTERN, "$1$2$3$4")
    ).otherwise(text)


def parse_json_object(text: Column, field_names: Sequence[str]) -> Column:
    """Parse JSON text into a struct of ``parsed`` and ``single``, to be passed to :func:`get_object_fields`.

    ``from_json`` ignores anything after the first value, so the text is parsed twice: as an object field and as
    the only element of an array. No trailing content is valid in both contexts.
    The second parse is skipped in the common case of a flat object with nothing after it. The text must start with
    a brace, or it could inject fields into the wrapper object.
    """
    wrapper_schema = schema(
        value=schema(**dict.fromkeys(field_names, TEXT)), corrupt=TEXT
    )
    parsed = from_json(
        concat(lit('{"value":'), text, lit("}")), wrapper_schema, _STRICT_JSON_OPTIONS
    )
    ends_at_first_brace = instr(text, "}") == length(text)
    is_single_element = json_array_length(concat(lit("["), text, lit("]"))) == 1
    starts_with_brace = ltrim(text, lit(" \t\r\n")).startswith("{")
    is_single_object = (
        starts_with_brace
        & is_valid_utf8(text)
        & (ends_at_first_brace | is_single_element)
    )
    return struct(parsed.alias("parsed"), is_single_object.alias("single"))


def get_object_fields(parse_result: Column) -> Column:
    """Return the requested top-level fields as strings, or null unless the input was exactly one UTF-8 JSON object."""
    return when(
        parse_result["single"] & parse_result["parsed"]["corrupt"].isNull(),
        parse_result["parsed"]["value"],
    )


def get_string_field(text: Column, field_name: str) -> Column:
    """Return the value of a top-level field if it is a JSON string, otherwise null."""
    value = from_json(
        text, schema(**{field_name: VariantType()}), _STRICT_JSON_OPTIONS
    )[field_name]
    return when(schema_of_variant(value) == "STRING", value.cast("string"))
