"""Time helpers that do not depend on the session time zone.

Log texts carry ``yyyy-MM-dd HH:mm:ss`` without a zone; they are read as UTC.
Days, windows and expiry times are computed from epoch seconds, so results are
the same whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOG_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def parse_utc(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` read as UTC; null when absent or malformed."""
    parsed = F.try_to_timestamp(F.concat(text, F.lit("+0000")), F.lit("yyyy-MM-dd HH:mm:ssZ"))
    return F.when(text.rlike(LOG_TIME_PATTERN), parsed)


def utc_day(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def window_start(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned tumbling window of ``seconds`` holding ``ts``."""
    size = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / size) * size)


def plus_seconds(ts: Column, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(seconds * 1_000_000))


def next_day_at(ts: Column, hour: int) -> Column:
    """``hour``:00 UTC on the calendar day after ``ts``."""
    day = F.floor(F.unix_seconds(ts) / 86400) + 1
    return F.timestamp_seconds(day * 86400 + hour * 3600)


def utc_text(ts: Column, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Format a timestamp as UTC wall-clock text."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), pattern)


def utc_literal(text: str) -> Column:
    """A fixed instant given as UTC text, for job parameters such as ``as_of``."""
    return parse_utc(F.lit(text))
