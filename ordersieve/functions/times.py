"""Date and time expressions in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    floor,
    format_string,
    lit,
    pmod,
    replace,
    substring,
    timestamp_seconds,
    try_to_timestamp,
    unix_seconds,
    when,
)

_SECONDS_PER_DAY = 86_400


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / _SECONDS_PER_DAY))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(floor(unix_seconds(timestamp) / 3600) * 3600)


def format_month(date: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    date = col(date) if isinstance(date, str) else date
    return substring(date.cast("string"), 1, 7)


def format_run_id(timestamp: Column | str) -> Column:
    """Format a run's start timestamp as its run id: ``yyyyMMdd_HHmmss`` in UTC."""
    second_of_day = pmod(unix_seconds(timestamp), lit(_SECONDS_PER_DAY))
    date_part = replace(utc_date(timestamp).cast("string"), lit("-"))
    time_parts = [
        floor(second_of_day / 3600),
        floor(second_of_day / 60) % 60,
        second_of_day % 60,
    ]
    return format_string("%s_%02d%02d%02d", date_part, *time_parts)


def parse_run_id(run_id: Column) -> Column:
    """Parse a run id into its start timestamp, or null if the id is malformed."""
    started_at = try_to_timestamp(concat(run_id, lit("Z")), lit("yyyyMMdd_HHmmssX"))
    return when(run_id.rlike(r"^(?!0000)\d{8}_\d{6}\z"), started_at)
