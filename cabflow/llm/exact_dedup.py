"""Exact deduplication by a tree merge of sorted digest runs.

Each document becomes a short entry: its identifier and the digest of its text. The
entries start in as many runs as the session has shuffle partitions, and runs exchange
entries in rounds: in round k the k-th digit of an entry's run number is replaced by the
k-th digit of its digest's home run, so every merged run draws on ``fan_in`` earlier runs
and after the last round each digest lies in one run. At every level a run is sorted by
digest and equal neighbours are merged into one entry with the best identifier and the
summed count. Copies therefore shrink before they travel: a text that fills a third of
the corpus is one entry per run after the first level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.llm.common import read_table, stored, text_or_empty, without_ids

# What must agree before two entries are merged: the SHA-256 digest, and as a check on it
# an independent 64-bit hash and the length in bytes.
TEXT_KEY = ["digest", "check", "bytes"]


def _rounds(runs: int, fan_in: int) -> int:
    rounds = 1
    while fan_in**rounds < runs:
        rounds += 1
    return rounds


def _digit(run: Column, weight: int, fan_in: int) -> Column:
    return F.pmod(F.floor(run / weight), F.lit(fan_in))


def merge_digest_runs(leaves: DataFrame, rounds: int, fan_in: int, keep_largest: bool) -> DataFrame:
    """One row per text (``keep_id``, ``group_size``) from leaf entries spread over runs."""
    best = F.col("keep_id").desc() if keep_largest else F.col("keep_id").asc_nulls_last()
    home = F.pmod("check", F.lit(fan_in**rounds))
    level = leaves
    for k in range(rounds):
        weight = fan_in**k
        change = _digit(home, weight, fan_in) - _digit(F.col("run"), weight, fan_in)
        level = level.withColumn("run", F.col("run") + change * weight)
        same_text = Window.partitionBy("run", *TEXT_KEY)
        level = (
            level.withColumn("rank", F.row_number().over(same_text.orderBy(best)))
            .withColumn("group_size", F.sum("group_size").over(same_text))
            .where("rank = 1")
            .drop("rank")
        )
    return level.drop("run")


def find_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep_largest: bool = False,
    fan_in: int = 8,
) -> DataFrame:
    """For every document, which one of its equal texts stays.

    Returns ``id_col``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` (lower-case
    hex of the UTF-8 text) and ``n_bytes``. Texts are compared unchanged; a NULL text counts as empty. The
    smallest identifier stays, or the largest with ``keep_largest``; NULL identifiers lose
    to any other. Rows that repeat an identifier together with its text count as copies but
    share one verdict. Other columns are ignored, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    rounds = _rounds(int(spark.conf.get("spark.sql.shuffle.partitions")), fan_in)
    text = text_or_empty(text_col)
    entries = stored(
        docs.select(
            F.col(id_col).alias("id"),
            F.unhex(F.sha2(text, 256)).alias("digest"),
            F.xxhash64(text).alias("check"),
            F.octet_length(text).alias("bytes"),
        ).withColumn("run", F.pmod(F.xxhash64("id"), F.lit(fan_in**rounds))),
        "digests",
    )
    best = F.max("id") if keep_largest else F.min("id")
    leaves = entries.groupBy("run", *TEXT_KEY).agg(best.alias("keep_id"), F.count("*").alias("group_size"))
    merged = merge_digest_runs(leaves, rounds, fan_in, keep_largest).where("group_size > 1")
    # The verdict travels back through the runs, so that no task gets all copies of a text.
    verdicts = leaves.select("run", *TEXT_KEY).join(merged, TEXT_KEY)
    return (
        entries.join(verdicts, ["run", *TEXT_KEY], "left")
        .withColumn("keep_id", F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id")))
        .select(
            F.col("id").alias(id_col),
            "keep_id",
            F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
            F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
            F.col("bytes").cast("long").alias("n_bytes"),
        )
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents with one of each group of equal texts left; columns as they were.

    A document is dropped only when its identifier was found to be a copy of another one,
    so rows with a NULL identifier stay.
    """
    dropped = find_copies(docs, id_col, text_col, **options).where(~F.col("kept"))
    return without_ids(docs, id_col, dropped.select(id_col))


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of equal documents; the one with the largest identifier stays."""
    return find_copies(read_table(spark, source_dir, "documents"), keep_largest=True)
