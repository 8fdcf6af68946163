"""Parse integers, CSV records and lists from string columns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    trim,
    when,
)

# A quoted field (inner quotes doubled) or an unquoted one. Possessive quantifiers prevent backtracking on long lines.
_CSV_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|(?!")[^,]*+'


def parse_unsigned_int(text: Column) -> Column:
    """Parse 1 to 18 ASCII digits, which always fit in a bigint. Return null for any other input."""
    return when(text.rlike(r"\A[0-9]{1,18}\z"), text.try_cast("bigint"))


def parse_signed_int(text: Column) -> Column:
    """Like :func:`parse_unsigned_int`, but allow a sign and surrounding spaces, as in manually entered values."""
    return when(text.rlike(r"\A *+[+-]?[0-9]{1,18} *+\z"), text.try_cast("bigint"))


def parse_csv_line(line: Column) -> Column:
    """Split a CSV line into any number of untrimmed fields. Return null if its quoting is malformed."""
    prefixed_line = concat(lit(","), line)
    fields = regexp_extract_all(prefixed_line, lit(f",({_CSV_FIELD_PATTERN})"), 1)
    return when(
        prefixed_line.rlike(rf"\A(?:,(?:{_CSV_FIELD_PATTERN}))++\z"),
        transform(fields, _unquote),
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def split_list(text: Column) -> Column:
    """Split a comma-separated list, trimming spaces and dropping empty items."""
    return array_remove(transform(split(text, ","), lambda item: trim(item)), "")
