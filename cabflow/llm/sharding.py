"""Shards of near-equal bytes, tokens and rows by vector bin packing of whole groups.

Equal texts form a group that stays together. Small groups are gathered in a fixed number
of lots by hash, large ones stand alone, and these few thousand items, each a vector of
bytes, tokens and rows, are placed largest first on the shard whose residual capacity has
the highest dot product with them. A last pass moves items to even out the bytes. Only item
totals reach the driver. Only a group with more bytes than a shard is split.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.llm.common import read_table, stored, text_or_empty, words

LOTS = 4096
# A group with a larger part of all bytes, tokens or rows than this stands alone.
LARGE_PART = 1 / 1024
# Rows numbered in one task.
CELL_ROWS = 20_000
MEASURES = ["size", "tokens", "rows"]


def place_items(items: np.ndarray, shards: int) -> np.ndarray:
    """The shard of every item, a row of measures that are each scaled to a total of 1."""
    residual = np.full((shards, items.shape[1]), 1 / shards)
    placed = np.zeros(len(items), np.int64)
    for i in np.argsort(-items.max(axis=1), kind="stable"):
        placed[i] = np.argmax(residual @ items[i])
        residual[placed[i]] -= items[i]
    # Even out the first measure: move what best halves the gap between the extremes.
    load = np.bincount(placed, items[:, 0], shards)
    for _ in range(4 * shards * shards):
        full, empty = int(np.argmax(load)), int(np.argmin(load))
        gap = load[full] - load[empty]
        movable = np.flatnonzero((placed == full) & (items[:, 0] > 0) & (items[:, 0] < gap))
        if not len(movable):
            break
        best = movable[np.argmin(np.abs(items[movable, 0] - gap / 2))]
        placed[best] = empty
        load[full] -= items[best, 0]
        load[empty] += items[best, 0]
    return placed


def assign_shards(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with its shard and its place there.

    Returns ``id_col``, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``, ``shard`` and
    ``slot`` (numbered from 0 in each shard without gaps). A NULL text counts as empty;
    repeated rows get a slot each; an empty table gives an empty result.
    """
    text = text_or_empty(text_col)
    rows = stored(
        docs.select(
            F.col(id_col).alias("id"),
            F.xxhash64(text, F.crc32(text)).alias("group"),
            (F.octet_length(text).cast("long") + 1).alias("size"),
            F.size(words(text)).cast("long").alias("tokens"),
            F.crc32(text).alias("text_crc32"),
        ),
        "shard-sizes",
    )
    totals = rows.agg(F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count("*").alias("rows")).first()
    total = {name: max(1, totals[name] or 0) for name in MEASURES}
    measures = [F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count("*").alias("rows")]
    groups = rows.groupBy("group").agg(*measures)
    part = F.greatest(*[F.col(name) / total[name] for name in MEASURES])
    # At most three groups for each LARGE_PART of the whole, so the list is bounded.
    size_part = F.col("size") / total["size"]
    pieces = F.when(size_part > 1 / shards, F.ceil(size_part * 2 * shards)).otherwise(1)
    large = groups.where(part > LARGE_PART).select("group", pieces.alias("pieces"))
    large = F.broadcast(stored(large, "large-groups"))
    piece = F.when(F.col("pieces") > 1, F.pmod(F.xxhash64("id"), F.col("pieces"))).otherwise(0)
    items = (
        rows.join(large, "group", "left")
        .withColumn("lot", F.when(F.col("pieces").isNull(), F.pmod("group", F.lit(LOTS))).otherwise(F.col("group")))
        .withColumn("piece", F.when(F.col("pieces").isNull(), -1).otherwise(piece))
        .drop("pieces", "group")
    )
    sums = items.groupBy("lot", "piece").agg(*measures).orderBy("lot", "piece").toPandas()
    vectors = sums[MEASURES].to_numpy(float) / [total[name] for name in MEASURES]
    sums["shard"] = place_items(vectors, shards).astype("int32")
    places = docs.sparkSession.createDataFrame(
        list(sums[["lot", "piece", "shard"]].itertuples(index=False, name=None)), "lot long, piece long, shard int"
    )
    cells = max(1, totals["rows"] // (CELL_ROWS * shards))
    placed = items.join(F.broadcast(places), ["lot", "piece"]).withColumn(
        "cell", F.pmod(F.xxhash64("id"), F.lit(cells))
    )
    counts = placed.groupBy("shard", "cell").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("cell")) - F.col("n")
    starts = counts.select("shard", "cell", before.alias("first_slot"))
    in_cell = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("id", "text_crc32", "size"))
    return (
        placed.withColumn("in_cell", in_cell)
        .join(starts, ["shard", "cell"])
        .select(
            F.col("id").alias(id_col),
            "size",
            "text_crc32",
            "shard",
            (F.col("first_slot") + F.col("in_cell") - 1).cast("long").alias("slot"),
        )
    )


def balanced_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in eight shards whose sizes in bytes are nearly equal."""
    placed = assign_shards(read_table(spark, source_dir, "documents"))
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
