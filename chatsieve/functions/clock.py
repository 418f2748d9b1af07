"""Date and time expressions in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, next_day

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000


def slot(ts: str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing `ts`, counted from the epoch."""
    return expr(f"floor(unix_seconds({ts}) / {bucket_seconds})")


def time_bucket_start(ts: str, bucket_seconds: int) -> Column:
    """Return the start timestamp of the time bucket containing `ts`."""
    return expr(
        f"timestamp_seconds(floor(unix_seconds({ts}) / {bucket_seconds}) * {bucket_seconds})"
    )


def utc_day(ts: str = "ts") -> Column:
    """Return the UTC date of a timestamp."""
    return expr(f"date_from_unix_date(int(floor(unix_seconds({ts}) / {DAY})))")


def next_monday(ts: str = "ts") -> Column:
    """Return the first Monday strictly after the UTC date of a timestamp."""
    return next_day(utc_day(ts), "Mon")
