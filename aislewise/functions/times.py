"""UTC date and time helpers, all independent of the session time zone."""

from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    dayofweek,
    floor,
    lit,
    substring_index,
    timestamp_add,
    timestamp_seconds,
    unix_seconds,
)

SECONDS_PER_DAY = 86_400


def instant(moment: datetime | date) -> Column:
    """Return a timestamp literal. Dates become midnight, and naive datetimes are treated as UTC."""
    if not isinstance(moment, datetime):
        moment = datetime.combine(moment, time.min)
    return lit(moment if moment.tzinfo else moment.replace(tzinfo=timezone.utc))


def utc_now() -> datetime:
    return datetime.now(timezone.utc)


def utc_date(moment: Column | str) -> Column:
    """Return the UTC date of a timestamp. ``to_date`` would use the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(moment) / SECONDS_PER_DAY).cast("int")
    )


def utc_day_start(moment: Column | str) -> Column:
    """Truncate a timestamp to midnight UTC."""
    return timestamp_seconds(
        floor(unix_seconds(moment) / SECONDS_PER_DAY) * SECONDS_PER_DAY
    )


def format_utc_timestamp(moment: Column | str) -> Column:
    """Format a timestamp in UTC with second precision, e.g. ``2025-01-31 09:05:00``."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("SECOND", unix_seconds(moment), epoch).cast("string")


def format_month(date_col: Column) -> Column:
    """Format a date as year and month, e.g. ``2025-01``."""
    return substring_index(date_col.cast("string"), "-", 2)


def truncate_to_seconds(moment: Column | str) -> Column:
    """Drop the fractional seconds from a timestamp."""
    return timestamp_seconds(unix_seconds(moment))


def count_minute_boundaries(start: Column | str, end: Column | str) -> Column:
    """Count the minute boundaries crossed between two timestamps: 10:00:59 to 10:05:00 gives 5."""
    return floor(unix_seconds(end) / 60) - floor(unix_seconds(start) / 60)


def weekday_from_sunday(date_col: Column | str) -> Column:
    """Return the day of the week, with Sunday as 0."""
    return dayofweek(date_col) - 1
