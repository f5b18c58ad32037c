"""Expressions for timezone-naive dates and timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starkiln.functions.columns import ColumnOrName, as_column

WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
_SATURDAY = WEEKDAY_NAMES.index("Saturday")

# Spark's casts accept many formats as well as year 0000, so validate the format before casting.
_ISO_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_DAY_FIRST_DATE_PATTERN = r"\A(\d\d?)[-/](\d\d?)[-/](?!0000)(\d{4})\z"
_TIME_OF_DAY_PATTERN = r"\A(?:[01]?\d|2[0-3]):[0-5]\d:[0-5]\d\z"


def parse_timestamp(column: ColumnOrName, pattern: str | None = None) -> Column:
    """Parse a string as ``timestamp_ntz``, returning null unless it is valid and matches the format exactly.

    The format is ``yyyy-MM-dd HH:mm:ss`` unless ``pattern`` specifies another Spark datetime pattern.
    """
    text = as_column(column)
    if pattern is None:
        return F.when(
            text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz")
        )
    # Parse as UTC so that daylight saving gaps in the session time zone cannot shift the value.
    utc_timestamp = F.try_to_timestamp(
        F.concat(text, F.lit(" Z")), F.lit(f"{pattern} X")
    )
    return F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(utc_timestamp),
        F.lit("1970-01-01").cast("timestamp_ntz"),
    )


def parse_day_first_date(column: ColumnOrName) -> Column:
    """Parse dates such as ``5/3/2024`` or ``05-03-2024``, returning null otherwise. Never swaps day and month."""
    text = as_column(column)
    return F.when(
        text.rlike(_DAY_FIRST_DATE_PATTERN),
        F.regexp_replace(text, _DAY_FIRST_DATE_PATTERN, "$3-$2-$1").try_cast("date"),
    )


def is_time_of_day(column: ColumnOrName) -> Column:
    """Check whether a string is a time of day from ``0:00:00`` to ``23:59:59``."""
    return as_column(column).rlike(_TIME_OF_DAY_PATTERN)


def combine_date_and_time(date: ColumnOrName, time: ColumnOrName) -> Column:
    """Combine a date and a time string into a ``timestamp_ntz``, returning null if the time is invalid."""
    timestamp_str = F.concat(
        as_column(date).cast("string"), F.lit(" "), as_column(time)
    )
    return F.when(is_time_of_day(time), timestamp_str.try_cast("timestamp_ntz"))


def hour_start(column: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which converts through the session time zone."""
    timestamp = as_column(column)
    return F.timestamp_add(
        "HOUR", F.hour(timestamp), timestamp.cast("date").cast("timestamp_ntz")
    )


def year_month(column: ColumnOrName) -> Column:
    """Return the month as an integer such as 202403. Null maps to 0, so the result is always a valid partition key."""
    timestamp = as_column(column)
    return F.coalesce(F.year(timestamp) * 100 + F.month(timestamp), F.lit(0))


def date_key(column: ColumnOrName) -> Column:
    """Return the date as an integer key such as 20240305."""
    timestamp = as_column(column)
    return (
        F.year(timestamp) * 10_000 + F.month(timestamp) * 100 + F.dayofmonth(timestamp)
    )


def weekday_name(column: ColumnOrName) -> Column:
    """Return the full English name of the day of the week."""
    return F.elt(F.weekday(as_column(column)) + 1, *map(F.lit, WEEKDAY_NAMES))


def calendar_attributes(column: ColumnOrName) -> dict[str, Column]:
    """Return a timestamp's calendar attributes for grouping in reports, keyed by column name."""
    timestamp = as_column(column)
    return {
        "date": timestamp.cast("date"),
        "year": F.year(timestamp),
        "month": F.month(timestamp),
        "day": F.dayofmonth(timestamp),
        "hour": F.hour(timestamp),
        "weekday": weekday_name(timestamp),
        "is_weekend": F.weekday(timestamp) >= _SATURDAY,
    }
