"""Calendar days in UTC, whatever the session's time zone is."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY = 86_400_000_000


def utc_date(timestamp: Column | str) -> Column:
    """The UTC day of a timestamp."""
    at = F.col(timestamp) if isinstance(timestamp, str) else timestamp
    return F.date_from_unix_date(F.floor(F.unix_micros(at) / F.lit(_DAY)).cast("int"))


def between_days(day: Column, start: str, end: str) -> Column:
    """Whether a date lies in a period, both ends included."""
    return day.between(F.lit(start).cast("date"), F.lit(end).cast("date"))
