"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.llm.common import stored

MAX_ROUNDS = 60


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest identifier) for every end of a link ``a``-``b``.

    Alternates two steps until nothing changes: all larger neighbours of a node are linked
    to its smallest neighbour, then its smaller ones are. The number of rounds grows with
    the logarithm of the longest path, and no node's neighbours are gathered in one place.
    """
    high, low = F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    links = stored(links.where("a <> b").select(high, low).distinct(), "links")
    known = None
    for _ in range(MAX_ROUNDS):
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first()
        if state == known:
            return links.select(F.col("high").alias("id"), F.col("low").alias("component")).union(
                links.select("low", "low").distinct()
            )
        known = state
        both = links.union(links.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))
        larger = both.where("other > node").join(least, "node").select(F.col("other").alias("node"), "least").distinct()
        least = larger.groupBy("node").agg(F.min("least").alias("root"))
        smaller = larger.join(least, "node").select(F.col("least").alias("high"), F.col("root").alias("low"))
        links = stored(smaller.where("high <> low").union(least).distinct(), "links")
    raise RuntimeError(f"components did not settle in {MAX_ROUNDS} rounds")
