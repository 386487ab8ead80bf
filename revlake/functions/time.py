"""Arrival day and review event time."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Year-month-day hour:minute:second, four-digit year, zero padding optional.
REVIEW_TIME_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$"
REVIEW_TIME_PATTERN = "yyyy-M-d H:m:s"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def arrival_day(ts: Column | str) -> Column:
    """The timestamp's calendar day as ``yyyy-MM-dd`` (session zone, pinned to UTC)."""
    return F.date_format(_col(ts), "yyyy-MM-dd")


def parse_review_time(text: Column | str, source_tz: str = "UTC") -> Column:
    """Review creation time from its text, read as wall-clock time in ``source_tz``.

    Null for null, empty or any other layout; never raises.
    """
    c = _col(text)
    parsed = F.when(c.rlike(REVIEW_TIME_SHAPE), F.try_to_timestamp(c, F.lit(REVIEW_TIME_PATTERN)))
    if source_tz.upper() != "UTC":
        parsed = F.to_utc_timestamp(parsed, source_tz)
    return parsed
