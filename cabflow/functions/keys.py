"""Surrogate trip keys: MD5 over the key columns rendered as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType


def timestamp_key_text(ts: Column) -> Column:
    """Render a wall-clock time as 'YYYY-MM-DD HH:MM:SS+00' without any zone shift.

    A cast to string is independent of the session time zone for timestamp_ntz;
    the first 19 characters drop any fractional seconds.
    """
    return F.concat(F.substring(ts.cast("string"), 1, 19), F.lit("+00"))


def surrogate_key(*parts: Column, types: list | None = None) -> Column:
    """Lower-case hex MD5 of the parts as text joined by '-', NULL rendered as ''.

    Timestamps are rendered with ``timestamp_key_text``; pass ``types`` (one Spark
    DataType per part) so that times are recognised, otherwise parts are cast to text.
    """
    rendered = []
    for i, part in enumerate(parts):
        dtype = types[i] if types else None
        if isinstance(dtype, (TimestampNTZType, TimestampType)):
            text = timestamp_key_text(part)
        else:
            text = part.cast("string")
        rendered.append(F.coalesce(text, F.lit("")))
    return F.md5(F.concat_ws("-", *rendered))
