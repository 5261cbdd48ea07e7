"""Near-duplicate embeddings by sorted projection passes.

Every vector gets a sketch of random projection signs. Each pass shuffles the sketch's bits in
its own way and orders all vectors by the result, so that near ones come to lie near each
other; every vector is compared with a bounded number of neighbours by their sketches. What the
passes find is joined to groups, and inside a group every pair is verified by its cosine in
double precision, so no link between members depends on how far apart they were sorted.

Sketches take 16 bytes, whatever the vectors' length, so a pass moves little data. The number
of passes follows from the number of vectors: a pair at the threshold is found with the same
probability in small and large tables.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm.common import read_table, stored
from cabflow.llm.components import connected_components
from cabflow.operators.joins import broadcast_if_small

SKETCH_BITS = 128
# Neighbours on each side that a pass compares a vector with.
NEIGHBOURS = 256
# Chance that the passes miss a pair at the threshold which no third vector connects.
MISS_RATE = 0.005
# Vectors of a group that are compared at once; larger groups are dealt to tasks in blocks.
BLOCK = 4096


def unit_vectors(column: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``column`` scaled to length 1, in double precision, and which rows have a direction.

    Vectors that are NULL or zero or hold NULL or non-finite numbers have none. Shorter
    vectors are padded with zeros.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = np.asarray(column.value_lengths().fill_null(0), dtype=np.int64)
    values = np.asarray(column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False), dtype=np.float64)
    vectors = np.zeros((len(column), length))
    vectors[np.arange(length) < sizes[:, None]] = values
    with np.errstate(all="ignore"):
        largest = np.abs(vectors).max(axis=1, initial=0.0)
        vectors /= largest[:, None]  # so that no square over- or underflows
        vectors /= np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]
    usable = np.isfinite(vectors).all(axis=1) & (largest > 0)
    vectors[~usable] = 0
    return vectors, usable


def _content(vector: np.ndarray) -> bytes:
    return hashlib.blake2b(vector.tobytes(), digest_size=16).digest()


def sketch_vectors(vectors: DataFrame, length: int) -> DataFrame:
    """(id, content, sketch): a hash of the direction and its signs; NULL where there is none."""
    planes = np.random.default_rng(17).standard_normal((length, SKETCH_BITS))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units, usable = unit_vectors(batch.column("vector"), length)
            signs = np.packbits(units @ planes > 0, axis=1)
            contents = [_content(unit) if ok else None for unit, ok in zip(units, usable, strict=True)]
            sketches = [row.tobytes() if ok else None for row, ok in zip(signs, usable, strict=True)]
            columns = [batch.column("id"), pa.array(contents, pa.binary()), pa.array(sketches, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "content", "sketch"])

    return vectors.mapInArrow(sketch, "id long, content binary, sketch binary")


def passes_needed(count: int, threshold: float) -> int:
    """Passes after which a pair at the threshold has been neighbours but for ``MISS_RATE``.

    Neighbours agree in the leading bits that tell ``count`` vectors apart but for a window's.
    """
    agree = 1 - math.acos(threshold) / math.pi
    leading = max(0.0, math.log2(max(1, count) / NEIGHBOURS))
    found = min(0.9, agree**leading)
    return math.ceil(math.log(MISS_RATE) / math.log(1 - found))


def neighbour_links(passes: np.ndarray, words: np.ndarray, ids: np.ndarray, most_different: int) -> np.ndarray:
    """Pairs of similar sketches among sorted neighbours: per row its nearest and farthest partner."""
    nearest = np.zeros(len(ids), dtype=np.int64)
    farthest = np.zeros(len(ids), dtype=np.int64)
    for step in range(1, min(NEIGHBOURS, len(ids) - 1) + 1):
        differ = np.bitwise_count(words[step:] ^ words[:-step]).sum(axis=1, dtype=np.int64)
        rows = np.flatnonzero((differ <= most_different) & (passes[step:] == passes[:-step])) + step
        farthest[rows] = step
        rows = rows[nearest[rows] == 0]
        nearest[rows] = step
    rows = np.flatnonzero(nearest)
    near, far = ids[rows - nearest[rows]], ids[rows - farthest[rows]]
    pairs = np.concatenate([np.stack([ids[rows], near], axis=1), np.stack([ids[rows], far], axis=1)])
    return np.unique(pairs, axis=0)


# What comparing a sorted partition gives: links (a, b), and the rows at its two borders.
COMPARED_DDL = "a long, b long, border long, pass int, key binary"
_COMPARED = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("border", pa.int64()), ("pass", pa.int32()), ("key", pa.binary())])


def _compared(pairs: np.ndarray) -> pa.RecordBatch:
    empty = [pa.nulls(len(pairs), field.type) for field in list(_COMPARED)[2:]]
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1]), *empty], schema=_COMPARED)


def _border_rows(rows: pa.Table, border: int) -> pa.Table:
    columns = [rows["id"], pa.nulls(len(rows), pa.int64()), pa.array([border] * len(rows), pa.int64()), rows["pass"], rows["key"]]
    return pa.table(columns, schema=_COMPARED)


def _arrays(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words = np.frombuffer(b"".join(rows["key"].to_pylist()), dtype=np.uint64).reshape(-1, SKETCH_BITS // 64)
    return rows["pass"].to_numpy(), words, rows["id"].to_numpy()


def near_sketches(sketches: DataFrame, passes: int, most_different: int) -> DataFrame:
    """Links (a, b) between vectors with similar sketches that some pass sorted near each other.

    A partition's first and last rows also meet those of the partitions beside it.
    """
    orders = [np.random.default_rng(1000 + number).permutation(SKETCH_BITS) for number in range(passes)]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            data = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), dtype=np.uint8)
            bits = np.unpackbits(data.reshape(-1, SKETCH_BITS // 8), axis=1)
            for number, order in enumerate(orders):
                keys = [row.tobytes() for row in np.packbits(bits[:, order], axis=1)]
                columns = [pa.array([number] * len(keys), pa.int32()), pa.array(keys, pa.binary()), batch.column("id")]
                yield pa.RecordBatch.from_arrays(columns, names=["pass", "key", "id"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition = TaskContext.get().partitionId()
        rows, first = None, True
        for batch in batches:
            new = pa.Table.from_batches([batch])
            rows = new if rows is None else pa.concat_tables([rows.slice(max(0, len(rows) - NEIGHBOURS)), new])
            if first and len(rows) >= NEIGHBOURS:
                yield from _border_rows(rows.slice(0, NEIGHBOURS), partition - 1).to_batches()
                first = False
            yield _compared(neighbour_links(*_arrays(rows), most_different))
        if rows is not None:
            if first:
                yield from _border_rows(rows, partition - 1).to_batches()
            yield from _border_rows(rows.slice(max(0, len(rows) - NEIGHBOURS)), partition).to_batches()

    def compare_border(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("pass", "ascending"), ("key", "ascending"), ("id", "ascending")])
        pairs = neighbour_links(*_arrays(rows), most_different)
        return pa.table([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    dealt = sketches.mapInArrow(deal, "pass int, key binary, id long")
    dealt = dealt.repartitionByRange("pass", "key", "id").sortWithinPartitions("pass", "key", "id")
    found = stored(dealt.mapInArrow(compare, COMPARED_DDL), "vector-neighbours")
    borders = found.where("border is not null").select("border", "pass", "key", F.col("a").alias("id"))
    across = borders.groupBy("border").applyInArrow(compare_border, "a long, b long")
    return found.where("border is null").select("a", "b").union(across).distinct()


def verify_block(units: np.ndarray, ids: np.ndarray, copies: np.ndarray, split: int, threshold: float):
    """Weights of the vectors linked to each row and each row's smallest connected identifier.

    With ``split`` the first so many rows are one block and the rest another, and only links
    between the two are counted.
    """
    count = len(ids)
    linked = np.zeros((count, count), dtype=bool)
    for first in range(0, count, 512):
        linked[first : first + 512] = units[first : first + 512] @ units.T >= threshold
    if split:
        linked[:split, :split] = False
        linked[split:, split:] = False
    np.fill_diagonal(linked, False)
    linked |= linked.T
    weights = np.array([copies[row].sum() for row in linked], dtype=np.int64)
    labels = ids.copy()
    while True:
        least = np.array([min(own, labels[row].min(initial=own)) for own, row in zip(labels, linked, strict=True)])
        if (least == labels).all():
            return weights, labels
        labels = least


def verified_links(members: DataFrame, length: int, threshold: float) -> DataFrame:
    """(id, weight, label) per block in which a member of a group was compared.

    ``members`` has (cluster, left, right, side, id, copies, vector); one block pair is held
    at a time.
    """
    schema = pa.schema([("id", pa.int64()), ("weight", pa.int64()), ("label", pa.int64())])

    def compare(rows: pa.Table) -> pa.RecordBatch:
        ids, sides, copies = (rows[name].to_numpy() for name in ("id", "side", "copies"))
        units, _ = unit_vectors(rows["vector"], length)
        if len(np.unique(ids)) < len(ids):  # one vector stands for a repeated identifier
            order = sorted(range(len(ids)), key=lambda k: (sides[k], ids[k], _content(units[k])))
            keep = [k for n, k in enumerate(order) if n == 0 or ids[order[n - 1]] != ids[k]]
            ids, sides, copies, units = ids[keep], sides[keep], copies[keep], units[keep]
        split = int((sides == 0).sum()) if sides.any() else 0
        weights, labels = verify_block(units, ids, copies, split, threshold)
        return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(weights), pa.array(labels)], schema=schema)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.Table] = []
        current = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            keys = np.stack([table[name].to_numpy() for name in ("cluster", "left", "right")], axis=1)
            starts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
            for start, end in zip(starts, starts[1:]):
                if start == end:
                    continue
                key = tuple(keys[start])
                if waiting and key != current:
                    yield compare(pa.concat_tables(waiting))
                    waiting = []
                current = key
                waiting.append(table.slice(start, end - start))
        if waiting:
            yield compare(pa.concat_tables(waiting))

    members = members.repartition("cluster", "left", "right").sortWithinPartitions("cluster", "left", "right", "side")
    return members.mapInArrow(verify, "id long, weight long, label long")


def near_vectors(
    embeddings: DataFrame, threshold: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """One row per row of ``embeddings``, with its links to other vectors of a cosine of ``threshold`` or more.

    Returns ``id_col``, ``n_links`` (other vectors linked directly, copies included),
    ``component_id`` (smallest identifier reachable by links) and ``kept`` (whether that is the
    vector's own). Vectors that are NULL or zero or hold NULL or non-finite numbers link with
    nothing; shorter vectors count as padded with zeros; rows that share an identifier count as
    one vector, that of one of them. Other columns are ignored.
    """
    rows = embeddings.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")).where("id is not null")
    length = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    sketched = stored(sketch_vectors(rows, max(1, length)), "vector-sketches")
    known = sketched.where("content is not null").groupBy("id").agg(F.min(F.struct("content", "sketch")).alias("own"))
    distinct = known.groupBy("own.content").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.min("own.sketch").alias("sketch")
    )
    distinct = stored(distinct, "vector-distinct")
    count = distinct.count()

    expected = SKETCH_BITS * math.acos(threshold) / math.pi
    most_different = math.ceil(expected + 3 * math.sqrt(expected))
    links = near_sketches(distinct.select("id", "sketch"), passes_needed(count, threshold), most_different)
    groups = connected_components(links).select("id", F.col("component").alias("cluster"))
    groups = stored(groups.join(distinct.select("id", "copies").hint("merge"), "id"), "vector-groups")

    blocks = groups.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    large = broadcast_if_small(stored(blocks.where("blocks > 1"), "vector-large-groups"))
    members = groups.join(large, "cluster", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    members = members.withColumn("own", own)
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    members = members.select(
        "cluster", "id", "copies", "blocks", F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right"),
        (F.col("own") > F.col("other")).cast("int").alias("side"),
    )
    verified = stored(verified_links(members.join(rows.hint("merge"), "id"), max(1, length), threshold), "vector-links")
    totals = verified.groupBy("id").agg(F.sum("weight").alias("weight"), F.min("label").alias("label"), F.count("*").alias("parts"))
    if not large.isEmpty():
        joined = connected_components(verified.select(F.col("id").alias("a"), F.col("label").alias("b")))
        totals = totals.drop("label").join(joined.withColumnRenamed("component", "label"), "id", "left")

    results = distinct.join(totals.hint("merge"), "id", "left").select(
        "content", (F.col("copies") - 1 + F.coalesce("weight", F.lit(0))).alias("n_links"), F.coalesce("label", "id").alias("component_id")
    )
    standing = known.select("id", F.col("own.content").alias("content")).join(results.hint("merge"), "content").drop("content")
    return (
        sketched.select("id").join(standing.hint("merge"), "id", "left")
        .select(
            F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
        )
        .withColumn("kept", F.col(id_col) == F.col("component_id"))
    )


def near_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate vectors of the whole table ``embeddings``; see :func:`near_vectors`."""
    return near_vectors(read_table(spark, source_dir, "embeddings"))
