"""Mixing of sources to target weights by Sainte-Laguë apportionment of word blocks.

Sources get shares of a word budget by weight. A source can be repeated only so often;
what it cannot fill is shared among the others by weight. The documents of a large source
are dealt over shards. The source's target is a fixed number of blocks of equal word count,
and its shards get them by highest quotients ``words / (2k - 1)`` for their k-th block; the
words that whole blocks leave over are added where there is room, so the shards' quotas add
up to the target. In a shard the documents lie on a circle in seeded order, and the words
taken run on from a seeded first block, so few documents are cut.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.llm.common import read_table, stored, text_or_empty, words


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, max_repeats: int = 2
) -> DataFrame:
    """Target words per source: ``source``, ``source_size``, ``target``.

    ``sizes`` has a ``source`` and a ``size`` per document. Sources in code-point order,
    NULL last, take the weights in turn. Targets sum to ``share`` times all words as far as
    no source exceeds ``max_repeats`` times its own. The windows run over one row per
    source.
    """
    by_code_point = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_code_point) - 1, F.lit(len(weights))) + 1
    totals = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))
        .withColumn("most", F.col("source_size") * float(max_repeats))
    )
    # Fill from the source that is full first: while one fills up at the level which those
    # after it would get, it is held at its most and the others share the rest.
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    levels = totals.withColumn("level", left / F.sum("weight").over(after)).withColumn(
        "position", F.row_number().over(filling)
    )
    # The final level is that of the first source that does not fill up at its own.
    unfilled = F.when(F.col("most") / F.col("weight") > F.col("level"), F.struct("position", "level"))
    level = F.min(unfilled)
    return levels.withColumn("final", level.over(everything)["level"]).select(
        "source",
        "source_size",
        F.coalesce(F.least("most", F.col("final") * F.col("weight")), F.col("most")).alias("target"),
    )


def shard_quotas(cells: DataFrame, block_words: int, max_repeats: int) -> DataFrame:
    """Words to take from every shard: ``source``, ``shard`` and ``cell_words``.

    ``cells`` has the words of each shard as ``cell_size``, with ``source_size`` and
    ``target`` of its source. The quotas of a source add up to its target in whole words,
    and none exceeds ``max_repeats`` times the shard. The windows run over one row per
    shard, and about five per shard for the quotients that can decide.
    """
    source = Window.partitionBy("source")
    blocks = F.floor(F.col("target") / block_words)
    ideal = F.col("blocks") * F.col("cell_size") / F.col("source_size")
    # The common divisor that gives out all blocks is within this part of the ideal one.
    slack = F.col("cell_size") / F.col("source_size") * F.count(F.lit(1)).over(source) / 2
    bounded = (
        cells.where("cell_size > 0")
        .withColumn("blocks", blocks)
        .withColumn("sure", F.greatest(F.lit(0), F.floor(ideal - slack - 0.5)).cast("long"))
        .withColumn("most", F.ceil(ideal + slack + 1.5).cast("long"))
        .withColumn("open", F.col("blocks") - F.sum("sure").over(source))
    )
    quotients = bounded.withColumn("k", F.explode(F.sequence(F.col("sure") + 1, F.col("most"))))
    highest = source.orderBy((F.col("cell_size") / (2 * F.col("k") - 1)).desc(), "shard", "k")
    given = (
        quotients.withColumn("won", (F.row_number().over(highest) <= F.col("open")).cast("long"))
        .groupBy("source", "shard")
        .agg(
            F.first("cell_size").alias("cell_size"),
            F.first("target").alias("target"),
            (F.first("sure") + F.sum("won")).alias("cell_blocks"),
        )
        .withColumn("full", F.floor(F.col("cell_size") * max_repeats))
        .withColumn("in_blocks", F.least(F.col("cell_blocks") * block_words, "full"))
        .withColumn("room", F.col("full") - F.col("in_blocks"))
    )
    left = F.round("target").cast("long") - F.sum("in_blocks").over(source)
    room_before = F.sum("room").over(source.orderBy("shard")) - F.col("room")
    added = F.greatest(F.lit(0), F.least("room", left - room_before))
    return given.select("source", "shard", (F.col("in_blocks") + added).cast("long").alias("cell_words"))


def _overlap(start: Column, end: Column, run_start: Column, run_end: Column) -> tuple[Column, Column]:
    low = F.greatest(start, run_start)
    return low, F.greatest(low, F.least(end, run_end))


def plan_mix(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    max_repeats: int = 2,
    block_words: int = 16,
    shard_rows: int = 20_000,
    seed: int = 17,
) -> DataFrame:
    """How many words the mix takes from every document.

    Returns ``id_col``, ``size`` (words), ``source_size``, ``target``, ``taken``, and the
    taken words as ``copies`` (times the whole text) and ``parts`` (spans of word numbers
    taken once more). No document is taken beyond ``max_repeats`` times its size. NULL texts
    have no words; NULL is a source of its own. The plan depends on the rows and the seed
    alone, not on their order or partitioning; rows with the same identifier and size are
    interchangeable. An empty table gives an empty plan.
    """
    sizes = stored(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).cast("string").alias("source"),
            F.size(words(text_or_empty(text_col))).cast("long").alias("size"),
        ),
        "word-counts",
    )
    targets = source_targets(sizes, weights, share, max_repeats).withColumnRenamed("source", "target_source")
    # Only sources of more than one shard are listed, so the list is short in any table.
    shards = (
        sizes.groupBy(F.col("source").alias("large_source"))
        .agg(F.ceil(F.count(F.lit(1)) / shard_rows).alias("shards"))
        .where("shards > 1")
    )
    dealt = (
        sizes.join(F.broadcast(shards), F.col("source").eqNullSafe(F.col("large_source")), "left")
        .withColumn("order", F.xxhash64("id", F.lit(seed)))
        .withColumn("shard", F.pmod(F.xxhash64("order"), F.coalesce("shards", F.lit(1))))
        .select("id", "source", "size", "order", "shard")
    )
    cells = dealt.groupBy("source", "shard").agg(F.sum("size").alias("cell_size"))
    cells = cells.join(targets, F.col("source").eqNullSafe(F.col("target_source"))).drop("target_source")
    quotas = shard_quotas(cells, block_words, max_repeats).toDF("quota_source", "quota_shard", "cell_words")
    cells = cells.join(
        quotas, F.col("source").eqNullSafe(F.col("quota_source")) & (F.col("shard") == F.col("quota_shard")), "left"
    ).select(
        F.col("source").alias("cell_source"),
        F.col("shard").alias("cell_shard"),
        "cell_size",
        "source_size",
        "target",
        F.coalesce("cell_words", F.lit(0)).alias("cell_words"),
    )
    cells = stored(cells, "mix-quotas")
    cell = Window.partitionBy("source", "shard")
    line = cell.orderBy("order", "id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = dealt.withColumn("end", F.sum("size").over(line)).withColumn("start", F.col("end") - F.col("size"))
    joined = placed.join(
        cells, F.col("source").eqNullSafe(F.col("cell_source")) & (F.col("shard") == F.col("cell_shard"))
    )
    blocks = F.greatest(F.lit(1), F.ceil(F.col("cell_size") / block_words))
    first_block = F.pmod(F.xxhash64("source", "shard", F.lit(seed)), blocks)
    cut = (
        joined.withColumn("copies", F.when(F.col("cell_size") > 0, F.floor(F.col("cell_words") / F.col("cell_size"))).otherwise(0))
        .withColumn("run_start", first_block * block_words)
        .withColumn("run_end", F.col("run_start") + F.col("cell_words") - F.col("copies") * F.col("cell_size"))
    )
    spans = []
    for lap in (0, 1):
        shift = F.col("cell_size") * lap
        low, high = _overlap(F.col("start") + shift, F.col("end") + shift, F.col("run_start"), F.col("run_end"))
        origin = F.col("start") + shift
        spans.append(F.struct((low - origin).alias("start"), (high - origin).alias("end")))
    parts = F.filter(F.array(*spans), lambda part: part["end"] > part["start"])
    part_words = F.aggregate("parts", F.lit(0).cast("long"), lambda total, part: total + part["end"] - part["start"])
    return cut.withColumn("parts", parts).select(
        F.col("id").alias(id_col),
        "size",
        "source_size",
        "target",
        (F.col("copies") * F.col("size") + part_words).cast("long").alias("taken"),
        F.col("copies").cast("int").alias("copies"),
        "parts",
    )


def mix_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The mixed corpus: documents as often as the plan takes them, columns as they were.

    A document taken in part gives a row with that part of its text, cut between words;
    ``n_chars``, where the table has it, is brought up to date.
    """
    plan = plan_mix(docs, id_col, text_col, **options).where("taken > 0")
    plan = plan.select(F.col(id_col).alias("__id"), "copies", "parts").dropDuplicates(["__id"])
    plan = plan.select(
        "__id",
        F.concat(
            F.array_repeat(F.lit(None).cast("struct<start:bigint,end:bigint>"), F.col("copies")), "parts"
        ).alias("__pieces"),
    )
    rows = docs.join(plan.hint("merge"), docs[id_col].eqNullSafe(plan["__id"])).withColumn("__piece", F.explode("__pieces"))
    # Pieces of white space and the word after it: joined again they give the text unchanged.
    chunks = F.split(F.col(text_col), r"(?<=[^ \t-\r])(?=[ \t-\r])")
    part = F.array_join(F.slice(chunks, F.col("__piece.start").cast("int") + 1, (F.col("__piece.end") - F.col("__piece.start")).cast("int")), "")
    rows = rows.withColumn(text_col, F.when(F.col("__piece").isNull(), F.col(text_col)).otherwise(part))
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.length(text_col).cast(docs.schema["n_chars"].dataType))
    return rows.select(*docs.columns)


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words taken from every document when the sources are mixed to their weights."""
    return plan_mix(read_table(spark, source_dir, "documents"))
