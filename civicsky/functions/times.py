"""Parsing and arithmetic for timezone-naive timestamps.

Both feeds use local times without a time zone, so everything is `timestamp_ntz`. Functions such as
`date_trunc`, `date_format` and `timestampdiff` convert via the session time zone and shift times
that fall in a daylight saving gap. The helpers here are independent of the session time zone.
"""

import calendar
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLIS_PER_HOUR = 3_600_000

_DATE_PREFIX_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d"
DATE_PATTERN = _DATE_PREFIX_PATTERN + r"\z"
TIMESTAMP_PATTERN = _DATE_PREFIX_PATTERN + r"T\d\d:\d\d:\d\d(?:\.\d{1,3})?\z"


def parse_timestamp(text: Column) -> Column:
    """Parse a timestamp like 2025-01-15T08:30:00 with up to three fractional digits. Return null if invalid."""
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_day(text: Column) -> Column:
    """Parse a date like 2025-01-15. Return null if invalid."""
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def timestamp_ntz_literal(value: date) -> Column:
    """Build a `timestamp_ntz` literal from a naive datetime or a date (at start of day)."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def millis_between(start: Column, end: Column) -> Column:
    """Return the milliseconds from `start` to `end`, negative if `end` is earlier."""
    return ((end - start).cast("decimal(15,3)") * 1000).cast("long")


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate `timestamp` to the start of the hour."""
    return F.to_date(timestamp).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def is_weekend(day: Column) -> Column:
    """Check whether `day` is a Saturday or Sunday."""
    return F.weekday(day).isin(int(calendar.SATURDAY), int(calendar.SUNDAY))


def format_display_time(timestamp: Column) -> Column:
    """Format a timestamp for the dashboard as MM/dd/yyyy HH:mm:ss, preserving nulls."""
    fields = [
        extract(timestamp)
        for extract in (F.month, F.day, F.year, F.hour, F.minute, F.second)
    ]
    return F.when(
        timestamp.isNotNull(), F.format_string("%02d/%02d/%04d %02d:%02d:%02d", *fields)
    )
