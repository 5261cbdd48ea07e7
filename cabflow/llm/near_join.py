"""Near-duplicate documents: a Jaccard join on word shingles with Bayesian pruning.

1. Texts with the same set of shingles are one class from the start, and only one of them
   goes on.
2. MinHash bands bring together what may be similar. Each text is linked to the smallest
   identifier of its band buckets, never to all of them, and linked texts form clusters.
3. Within a cluster texts are compared pair by pair: MinHash values are counted in steps,
   a pair is dropped once the posterior probability that it reaches the threshold falls
   below the tolerance, and what is left is verified on the shingle sets. Clusters over
   ``block_texts`` are compared block by block in separate tasks. Tasks return counts and
   one link per text, not pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm.common import read_table, stored, text_or_empty, without_ids
from cabflow.llm.components import connected_components
from cabflow.llm.shingles import min_hashes, mix, shingle_sets

BANDS, BAND_ROWS = 30, 5
# MinHash values compared between two looks at the posterior.
STEP = 25


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    places = np.random.default_rng(9).integers(1, 1 << 63, BAND_ROWS, dtype=np.uint64) | np.uint64(1)
    numbers = np.arange(BANDS, dtype=np.uint64)
    for batch in batches:
        sets = list(shingle_sets([text.as_buffer().to_pybytes() for text in batch["text"].cast(pa.large_binary())]))
        sizes = np.array([len(s) for s in sets], np.int64)
        full = np.flatnonzero(sizes)
        rows = min_hashes([sets[i] for i in full], BANDS * BAND_ROWS).reshape(-1, BANDS, BAND_ROWS)
        bands = mix((rows.astype(np.uint64) * places).sum(axis=2, dtype=np.uint64) + numbers)
        ends = np.concatenate([[0], np.cumsum(np.where(sizes > 0, BANDS, 0))]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [
                batch["id"],
                pa.array(sizes),
                pa.array(np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(bands.ravel().view(np.int64))),
            ],
            ["id", "shingles", "set_hash", "bands"],
        )


@lru_cache(maxsize=64)
def _least_matches(compared: int, threshold: float, tolerance: float) -> int:
    """Fewest of ``compared`` equal MinHash values that leave a pair in the running.

    With a uniform prior on the similarity, the posterior after ``m`` matches is a beta
    distribution, whose upper tail at the threshold is a binomial sum.
    """
    below = 0.0
    for matches in range(compared + 1):
        below += comb(compared + 1, matches) * threshold**matches * (1 - threshold) ** (compared + 1 - matches)
        if below >= tolerance:
            return matches
    return compared


def _similar(sets, values, one: int, others: np.ndarray, threshold: float, tolerance: float) -> np.ndarray:
    """Those of ``others`` whose Jaccard similarity to ``one`` reaches the threshold."""
    sizes = np.array([len(sets[i]) for i in others])
    mine = len(sets[one])
    others = others[np.minimum(sizes, mine) >= threshold * np.maximum(sizes, mine)]
    matches = np.zeros(len(others), np.int32)
    for start in range(0, values.shape[1], STEP):
        if not len(others):
            return others
        stop = min(start + STEP, values.shape[1])
        matches += (values[others, start:stop] == values[one, start:stop]).sum(axis=1, dtype=np.int32)
        running = matches >= _least_matches(stop, threshold, tolerance)
        others, matches = others[running], matches[running]
    if not len(others):
        return others
    together = np.concatenate([sets[i] for i in others])
    place = np.minimum(np.searchsorted(sets[one], together), mine - 1)
    lengths = np.array([len(sets[i]) for i in others])
    shared = np.add.reduceat((sets[one][place] == together).astype(np.int64), np.cumsum(lengths) - lengths)
    return others[shared >= threshold * (lengths + mine - shared)]


def _root(parents: list[int], i: int) -> int:
    while parents[i] != i:
        parents[i] = parents[parents[i]]
        i = parents[i]
    return i


def _compare(table: pa.Table, threshold: float, tolerance: float) -> pa.Table:
    """Links between the texts of each pair of blocks: per text their number and one end."""
    found: list[tuple[int, int, int]] = []
    keys = list(zip(*(table[name].to_pylist() for name in ("cluster", "left", "right")), strict=True))
    groups: dict[tuple, list[int]] = {}
    for row, key in enumerate(keys):
        groups.setdefault(key, []).append(row)
    all_ids, all_blocks = table["id"].to_numpy(), table["block"].to_numpy()
    for (_, left, right), rows in groups.items():
        # Repeated rows are one text.
        texts = sorted({(int(all_ids[row]), table["text"][row].as_py()): row for row in rows}.items())
        ids = np.array([own[0] for own, _ in texts])
        blocks = all_blocks[[row for _, row in texts]]
        sets = list(shingle_sets([own[1].encode() for own, _ in texts]))
        values = min_hashes(sets, BANDS * BAND_ROWS)
        links = np.zeros(len(ids), np.int64)
        parents = list(range(len(ids)))
        for i in range(len(ids)):
            if left == right:
                others = np.arange(i + 1, len(ids))
            elif blocks[i] == left:
                others = np.flatnonzero(blocks == right)
            else:
                continue
            for j in _similar(sets, values, i, others, threshold, tolerance):
                links[[i, j]] += 1
                a, b = _root(parents, i), _root(parents, int(j))
                parents[max(a, b)] = min(a, b)
        for i in np.flatnonzero(links):
            found.append((int(ids[i]), int(ids[_root(parents, int(i))]), int(links[i])))
    columns = list(zip(*found, strict=True)) or [[], [], []]
    return pa.table([pa.array(c, pa.int64()) for c in columns], ["a", "b", "links"])


def find_near_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = 0.8,
    tolerance: float = 1e-6,
    block_texts: int = 1000,
) -> DataFrame:
    """One row per document with its class of near duplicates.

    Returns ``id_col``, ``class_id`` (the smallest identifier that chains of similar texts
    lead to), ``n_links`` (other texts with a Jaccard similarity of ``threshold`` or more on
    shingles of five words; texts with equal shingle sets count as one), ``n_copies``
    (documents with an equal shingle set, itself included) and ``kept`` (whether it is its
    class's smallest identifier). Texts of fewer than five words are compared as a whole.
    Documents without words, or with a NULL text, are similar to none and stay. Identifiers
    are whole numbers. Repeated rows change no links; different texts under one identifier
    share its class and links.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), text_or_empty(text_col).alias("text"))
    schema = "id long, shingles long, set_hash long, bands array<long>"
    signatures = stored(texts.mapInArrow(_signatures, schema), "signatures")
    same_set = ["set_hash", "shingles"]
    # Equal sets have equal bands, so any row's will do.
    unique = signatures.where("shingles > 0").groupBy(*same_set).agg(
        F.min("id").alias("text_id"), F.count("*").alias("n_copies"), F.first("bands").alias("bands")
    )
    unique = stored(unique, "distinct-sets")
    banded = unique.select("text_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("text_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    candidates = banded.join(shared, "band").select(F.col("text_id").alias("a"), F.col("first").alias("b"))
    clusters = stored(connected_components(candidates), "clusters")
    links = stored(_links(texts, clusters, threshold, tolerance, block_texts), "verified-links")
    classes = connected_components(links).withColumnRenamed("id", "text_id")
    counts = links.groupBy(F.col("a").alias("text_id")).agg(F.sum("links").alias("n_links"))
    found = unique.drop("bands").join(counts, "text_id", "left").join(classes, "text_id", "left")
    return signatures.drop("bands").join(found, same_set, "left").select(
        F.col("id").alias(id_col),
        F.coalesce("component", "text_id", "id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("n_copies", F.lit(1)).alias("n_copies"),
        F.coalesce("component", "text_id", "id").eqNullSafe(F.col("id")).alias("kept"),
    )


def _links(texts: DataFrame, clusters: DataFrame, threshold: float, tolerance: float, block_texts: int) -> DataFrame:
    """Verified links within clusters: ``a``, the smallest text ``b`` it leads to, ``links``."""
    sizes = clusters.groupBy("component").agg(F.ceil(F.count("*") / block_texts).alias("blocks"))
    bins = max(1, clusters.count() // block_texts)
    block = F.pmod(F.xxhash64("id"), F.col("blocks"))
    members = clusters.join(sizes, "component").withColumn("block", block)
    # Each block meets every block of its cluster, itself included, in one task.
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    members = members.select(
        "id",
        F.col("component").alias("cluster"),
        "block",
        F.least("block", "other").alias("left"),
        F.greatest("block", "other").alias("right"),
        F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(bins))).alias("bin"),
    )
    task = F.coalesce("bin", F.xxhash64("cluster", "left", "right")).alias("task")

    def compare(table: pa.Table) -> pa.Table:
        return _compare(table, threshold, tolerance)

    # Sorted at every size, as the members grow with the corpus.
    rows = texts.join(members.hint("merge"), "id").select("id", "text", "cluster", "block", "left", "right", task)
    return rows.groupBy("task").applyInArrow(compare, "a long, b long, links long")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents with one of each class of near duplicates left; columns as they were."""
    dropped = find_near_copies(docs, id_col, text_col, **options).where(~F.col("kept"))
    return without_ids(docs, id_col, dropped.select(id_col))


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classes of near-duplicate documents over the whole table."""
    return find_near_copies(read_table(spark, source_dir, "documents"))
