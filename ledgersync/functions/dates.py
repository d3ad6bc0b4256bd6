"""Helpers for dates stored as yyyyMMdd integers and times stored as seconds since midnight.

Invalid values become null instead of raising, even in ANSI mode. All expressions are independent
of the session time zone.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    dayofmonth,
    expr,
    lit,
    regexp_replace,
    substring,
    trunc,
    when,
)

from ledgersync.functions.columns import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400
UNKNOWN_MONTH = "unknown"


def date_to_key(day: date) -> int:
    return day.year * 10_000 + day.month * 100 + day.day


def is_valid_date(date_key: str = "date_key") -> Column:
    """Check whether the key is a valid eight-digit calendar date, returning null for a null key.

    Uses only integer arithmetic to avoid per-row string parsing and exceptions.
    """
    year, month, day = _date_parts(date_key)
    is_leap = f"{year} % 4 = 0 AND ({year} % 100 != 0 OR {year} % 400 = 0)"
    last_day = (
        f"if({month} = 2, if({is_leap}, 29, 28), if({month} IN (4, 6, 9, 11), 30, 31))"
    )
    return expr(
        f"{date_key} >= 10000000 AND {date_key} <= 99999999"
        f" AND {month} >= 1 AND {month} <= 12 AND {day} >= 1 AND {day} <= {last_day}"
    )


def to_date(date_key: str = "date_key") -> Column:
    """Convert a date key to a date, returning null if it fails `is_valid_date`."""
    return when(
        is_valid_date(date_key), expr(f"make_date({', '.join(_date_parts(date_key))})")
    )


def _date_parts(date_key: str) -> tuple[str, str, str]:
    return (
        f"({date_key} div 10000)",
        f"({date_key} div 100 % 100)",
        f"({date_key} % 100)",
    )


def to_date_key(date_col: ColumnOrName) -> Column:
    return F.year(date_col) * 10_000 + F.month(date_col) * 100 + dayofmonth(date_col)


def date_key_text(date_key: ColumnOrName) -> Column:
    return as_column(date_key).cast("string")


def parse_date(text: ColumnOrName) -> Column:
    """Parse a ``yyyyMMdd`` or ``yyyy-MM-dd`` date string, returning null for any other input."""
    iso = regexp_replace(text, r"\A([0-9]{4})([0-9]{2})([0-9]{2})\z", "$1-$2-$3")
    has_valid_format = as_column(text).rlike(r"\A[1-9][0-9]{3}(-?)[0-9]{2}\1[0-9]{2}\z")
    return when(has_valid_format, iso.try_cast("date"))


def iso_date(date_col: ColumnOrName) -> Column:
    return as_column(date_col).cast("string")


def month_start(date_col: ColumnOrName) -> Column:
    return trunc(date_col, "month")


def month_number(date_col: ColumnOrName) -> Column:
    """Return a sequential month index for computing differences in calendar months."""
    return F.year(date_col) * 12 + F.month(date_col)


def month_label(date_col: ColumnOrName) -> Column:
    """Return ``yyyy-MM``, or ``unknown`` for a null date, for use as a non-null partition value."""
    return coalesce(substring(iso_date(date_col), 1, 7), lit(UNKNOWN_MONTH))


def is_valid_time(time_s: str = "time_s") -> Column:
    return col(time_s).between(0, SECONDS_PER_DAY - 1)


def event_time(date_key: str = "date_key", time_s: str = "time_s") -> Column:
    """Combine date and time into a ``timestamp_ntz``, returning null unless both are valid."""
    timestamp = to_date(date_key).cast("timestamp_ntz") + col(time_s).cast(
        "interval second"
    )
    return when(is_valid_time(time_s), timestamp)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end``, truncated toward zero."""
    return (as_column(end) - as_column(start)).cast("bigint")


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Convert a ``timestamp_ntz`` to epoch microseconds without time zone adjustment."""
    elapsed = as_column(timestamp) - expr("TIMESTAMP_NTZ '1970-01-01'")
    return (elapsed.cast("decimal(19, 6)") * 1_000_000).cast("bigint")
