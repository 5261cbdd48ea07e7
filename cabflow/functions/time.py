"""Calendar helpers on wall-clock (timestamp_ntz) times, free of time-zone shifts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(ts: Column) -> Column:
    """First instant of the calendar month, as timestamp_ntz."""
    return F.trunc(ts.cast("date"), "month").cast("timestamp_ntz")


def pickup_date(ts: Column) -> Column:
    """Calendar date of a wall-clock time."""
    return ts.cast("date")


def weekday_monday_first(ts: Column) -> Column:
    """1 for Monday to 7 for Sunday."""
    return (F.weekday(ts.cast("date")) + 1).cast("int")


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative when ``end`` is earlier)."""
    return F.timestamp_diff("SECOND", start, end)
