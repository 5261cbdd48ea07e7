"""Exact casts used by staging, and an exactly rounded decimal mean."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabflow.config import MONEY_TYPE


def nan_to_null(c: Column) -> Column:
    """Treat a floating NaN as missing, as the landing files' producers do."""
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def round_to_long(c: Column) -> Column:
    """Round half away from zero, then cast to a 64-bit integer (NaN becomes NULL)."""
    return F.round(nan_to_null(c)).cast("long")


def to_money(c: Column) -> Column:
    """Cast a floating amount to decimal(38,9) (NaN becomes NULL)."""
    return nan_to_null(c).cast(MONEY_TYPE)


def exact_mean(total: Column, count: Column, scale: int = 9) -> Column:
    """Mean of decimal values, rounded half away from zero to ``scale`` places.

    ``total`` is the exact decimal sum (at most ``scale`` places) and ``count`` the
    number of non-null values. The quotient is computed on integers of units of
    10^-scale, so the result does not depend on an intermediate rounding:
    q = floor((2|s| + n) / 2n) * sign(s).
    """
    unit = F.lit(10**scale).cast("decimal(38,0)")
    s = (total * unit).cast("decimal(38,0)")  # exact: total has at most ``scale`` places
    n = count.cast("decimal(38,0)")
    numerator = F.abs(s) * 2 + n
    denominator = n * 2
    whole = (numerator - F.pmod(numerator, denominator)) / denominator
    q = whole.cast("decimal(38,0)") * F.signum(s).cast("decimal(38,0)")
    # decimal(29,0) / decimal(10,0) keeps nine places in Spark's division typing;
    # wider operands would round the quotient to six places.
    result = (q.cast("decimal(29,0)") / F.lit(10**scale).cast(f"decimal({scale + 1},0)")).cast(
        f"decimal(38,{scale})"
    )
    return F.when(count > 0, result)
