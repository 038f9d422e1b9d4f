"""Zone-free time helpers for timestamp_ntz columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clock_hour(ts: Column | str) -> Column:
    """The timestamp truncated to its hour, staying timestamp_ntz (``date_trunc`` would not)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_add("HOUR", F.hour(c), c.cast("date").cast("timestamp_ntz"))


def hours_between(start: Column, end: Column) -> Column:
    """Whole hours from ``start`` to ``end`` (both hour-aligned), as a bigint."""
    return F.timestamp_diff("HOUR", start, end)


def micros_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end)


def ntz(value) -> Column:
    """A timestamp_ntz literal from a naive datetime, built from its text so no zone applies."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
