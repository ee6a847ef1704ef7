"""Date and time arithmetic on naive timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import date_format, datediff, expr, floor, lit, trunc

from waymark.functions.columns import ColumnOrName, as_column

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND


def day_of(timestamp: ColumnOrName) -> Column:
    """Return the calendar date of a timestamp."""
    return as_column(timestamp).cast("date")


def start_of_week(timestamp: ColumnOrName) -> Column:
    """Return the Monday on or before the timestamp's date."""
    return trunc(day_of(timestamp), "week")


def start_of_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(day_of(timestamp), "month")


def month_label(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM``."""
    return date_format(day_of(timestamp), "yyyy-MM")


def start_of_day(day: ColumnOrName) -> Column:
    """Return midnight at the start of the date as a ``timestamp_ntz``."""
    return as_column(day).cast("timestamp_ntz")


def weeks_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the weeks between two dates, rounded down; negative if ``end`` is earlier."""
    return floor(datediff(end, start) / 7).cast("int")


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    elapsed = (as_column(end) - as_column(start)).cast("decimal(18, 6)")
    return (elapsed * MICROS_PER_SECOND).cast("long")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return micros_between(start, end) / MICROS_PER_SECOND


def interval_seconds(seconds: int) -> Column:
    """Return an interval literal of the given number of seconds."""
    return expr(f"INTERVAL {int(seconds)} SECONDS")


def time_bucket(timestamp: ColumnOrName, width_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains the timestamp."""
    elapsed = as_column(timestamp) - start_of_day(lit("0001-01-01"))
    return floor(elapsed.cast("long") / width_seconds)
