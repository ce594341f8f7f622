"""Helpers for export timestamps, which are stored as UTC epoch milliseconds."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    regexp_extract,
    trunc,
    try_to_timestamp,
    unix_millis,
)

MILLIS_PER_HOUR = 3_600_000
MILLIS_PER_DAY = 24 * MILLIS_PER_HOUR

# Pattern and format of the export timestamp in an archive path.
EXPORT_TIME_PATTERN = r"takeout-([0-9]{8}T[0-9]{6}Z)"
EXPORT_TIME_FORMAT = "yyyyMMdd'T'HHmmssX"


def export_time(path: Column | str) -> Column:
    """Parse the first export timestamp in a path; null if it is missing or invalid."""
    timestamp_text = regexp_extract(path, EXPORT_TIME_PATTERN, 1)
    return unix_millis(try_to_timestamp(timestamp_text, lit(EXPORT_TIME_FORMAT)))


def utc_date(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return date_from_unix_date(floor(millis / MILLIS_PER_DAY).cast("int"))


def utc_month(millis: Column) -> Column:
    """Convert epoch milliseconds to the first day of the UTC month."""
    return trunc(utc_date(millis), "month")


def start_of_day(day: date) -> int:
    """Return the epoch milliseconds of 00:00 UTC on ``day``."""
    return (day - date(1970, 1, 1)).days * MILLIS_PER_DAY
