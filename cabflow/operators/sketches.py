"""Approximate summaries that stay cheap on very large inputs.

Quantiles use Spark's Greenwald-Khanna sketch (``percentile_approx``), merged
across tasks, so a group never has to be sorted in one place. Heavy hitters are
counted with a two-phase hash aggregate: each task pre-aggregates its rows, so a
pair holding a third of all trips still moves one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# percentile_approx accuracy: the rank error is at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_quantiles(df: DataFrame, group_cols: list, value: Column, probabilities: list[float]) -> DataFrame:
    """Per group: exact row count and approximate quantiles of ``value`` (as double)."""
    q = F.percentile_approx(value.cast("double"), probabilities, QUANTILE_ACCURACY)
    grouped = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("trips"), q.alias("_q"))
    return grouped.select(
        *[c for c in grouped.columns if c != "_q"],
        *[F.col("_q")[i].alias(f"_q{i}") for i in range(len(probabilities))],
    )


def heavy_hitters(df: DataFrame, key_cols: list[str], min_share: float) -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with their row counts.

    The count per key is exact (a two-phase aggregate). The total is a one-row
    aggregate broadcast next to the keys, so no step gathers all keys in one task.
    """
    counts = df.groupBy(*key_cols).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n").alias("_total"))
    return counts.crossJoin(F.broadcast(total)).where(F.col("_n") >= F.col("_total") * F.lit(min_share))
