"""Date arithmetic in UTC, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    floor,
    month,
    timestamp_micros,
    trunc,
    unix_micros,
    unix_seconds,
    year,
)

SECONDS_PER_DAY = 86_400


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(instant: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_day(instant), "month")


def add_days(instant: Column | str, days: int) -> Column:
    """Add `days` of exactly 24 hours to a timestamp, even across daylight saving transitions."""
    return timestamp_micros(unix_micros(instant) + days * SECONDS_PER_DAY * 1_000_000)


def month_index(day: Column | str) -> Column:
    """Return an index that increases by one with each calendar month."""
    return year(day) * 12 + month(day)


def format_report_date(day: Column | str) -> Column:
    """Format a date for report names, e.g. `Mar_05_2024`."""
    return date_format(day, "MMM_dd_yyyy")


def format_python_report_date(day: date) -> str:
    """Format a Python date the same way as `format_report_date`."""
    return f"{day:%b_%d_%Y}"
