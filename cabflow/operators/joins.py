"""Join helpers: broadcast a side only after its size is checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fits_broadcast(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    Reads at most ``max_rows + 1`` rows, so the check stays cheap even when the
    answer is no.
    """
    return df.limit(max_rows + 1).count() <= max_rows


# Default bound for dimension-like inputs hinted as broadcasts (rows).
DEFAULT_MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` hinted for broadcast when its row count is within ``max_rows``.

    Larger inputs are returned unhinted, and Spark plans a shuffled join instead.
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df
