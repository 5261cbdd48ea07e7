"""Compare a Spark result with rows from DuckDB, as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal


def normalise(value, digits: int = 9):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, Decimal):
        return format(value.quantize(Decimal(1).scaleb(-digits)), "f")
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.{digits}g}")
    if isinstance(value, int):
        return value
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def normalise_rows(rows, digits: int = 9) -> Counter:
    return Counter(tuple(normalise(v, digits) for v in row) for row in rows)


def diff_rows(spark_rows, duck_rows, digits: int = 9, show: int = 5) -> str:
    """'' when equal, else a short description of rows only on one side."""
    a, b = normalise_rows(spark_rows, digits), normalise_rows(duck_rows, digits)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:show]
    only_b = list((b - a).elements())[:show]
    return (
        f"spark rows {sum(a.values())}, reference rows {sum(b.values())}\n"
        f"only in spark: {only_a}\nonly in reference: {only_b}"
    )
