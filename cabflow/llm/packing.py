"""Packing of tokenised documents into fixed-length training sequences of a set mixture.

Documents are dealt to packs of bounded text size, and each pack is packed in one task by
deficit round-robin: every source has a queue of documents and a deficit in tokens; each
new window credits all queues with their share of it, and the queues in credit take turns
to fill it, so windows follow the target proportions and what a long document takes too
much is paid back by later windows. Packs carry deficits too: a queue starts with what its
source is owed by the packs before, known from the text sizes per pack and source.
"""

from __future__ import annotations

import os
import struct
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.llm.common import read_table, stored, text_or_empty
from cabflow.llm.tokens import byte_level_encoder

# Packs that pass on their deficits to one another.
PACKS_IN_LANE = 1000

PIECES = pa.schema(
    [
        ("id", pa.int64()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids_crc32", pa.int64()),
        ("doc_tokens", pa.int64()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
        ("source", pa.string()),
    ]
)


PIECES_DDL = (
    "id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, source string"
)


def default_vocabulary() -> str:
    """The byte-level tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def fill_windows(queues: list[list[tuple[int, int]]], shares, deficits, window: int):
    """Deal documents to windows by deficit round-robin.

    ``queues`` holds per source its documents as (document, tokens). Yields
    (document, start, length, window number, offset), every token once.
    """
    credit = np.asarray(shares, dtype=float) * window
    deficits = np.asarray(deficits, dtype=float) + credit
    heads = [0] * len(queues)
    packed = [0] * len(queues)  # tokens of the first waiting document that are packed
    waiting = np.array([bool(queue) for queue in queues], dtype=bool)
    turn, number, offset = 0, 0, 0
    while waiting.any():
        owed = np.flatnonzero(waiting & (deficits > 0))
        if len(owed):
            source = int(owed[np.searchsorted(owed, turn) % len(owed)])
        else:
            source = int(np.argmax(np.where(waiting, deficits, -np.inf)))
        document, tokens = queues[source][heads[source]]
        start = packed[source]
        length = min(tokens - start, window - offset)
        yield document, start, length, number, offset
        deficits[source] -= length
        offset += length
        packed[source] += length
        if packed[source] == tokens:
            packed[source] = 0
            heads[source] += 1
            waiting[source] = heads[source] < len(queues[source])
            turn = source + 1
        if offset == window:
            number, offset = number + 1, 0
            deficits += credit


def _pack(texts: pa.Table, owed: pa.Table, vocabulary: bytes, window: int, end_id: int) -> pa.Table:
    end_mark = struct.pack("<I", end_id)
    pack = texts["pack"][0].as_py()
    ids, sources, seeds = (texts[name].to_pylist() for name in ("id", "source", "order"))
    order = sorted(range(len(ids)), key=lambda i: (seeds[i], ids[i] or 0))
    encoded = byte_level_encoder(vocabulary).encode(texts["text"].to_pylist())
    tokens = [np.frombuffer(text_ids + end_mark, dtype="<u4") for text_ids in encoded]
    n_bytes = pc.sum(pc.binary_length(texts["text"])).as_py()
    rows = sorted(owed.to_pylist(), key=lambda row: (row["source"] is None, row["source"] or ""))
    number_of = {row["source"]: k for k, row in enumerate(rows)}
    queues: list[list[tuple[int, int]]] = [[] for _ in rows]
    for i in order:
        queues[number_of[sources[i]]].append((i, len(tokens[i])))
    per_byte = sum(map(len, tokens)) / max(1, n_bytes + len(tokens))
    deficits = [row["owed_bytes"] * per_byte for row in rows]
    columns: list[list] = [[] for _ in PIECES]
    for i, start, length, number, offset in fill_windows(queues, [row["share"] for row in rows], deficits, window):
        piece = tokens[i][start : start + length]
        values = (ids[i], start, length, zlib.crc32(piece), len(tokens[i]), (pack << 32) + number, offset, sources[i])
        for column, value in zip(columns, values, strict=True):
            column.append(value)
    return pa.table(columns, schema=PIECES)


def owed_to_sources(sizes: DataFrame, total: int) -> DataFrame:
    """What every source is owed when a pack begins, from its ``bytes`` per pack.

    ``share`` is the source's part of all text. Packs follow one another in lanes of
    ``PACKS_IN_LANE``; a lane starts without debts.
    """
    lane = F.floor(F.col("pack") / PACKS_IN_LANE)
    earlier = (Window.unboundedPreceding, -1)
    packs = sizes.groupBy("pack").agg(F.sum("bytes").alias("pack_bytes"))
    before = F.sum("pack_bytes").over(Window.partitionBy(lane).orderBy("pack").rowsBetween(*earlier))
    packs = packs.select("pack", F.coalesce(before, F.lit(0)).alias("bytes_before"))
    shares = sizes.groupBy("source").agg((F.sum("bytes") / F.lit(max(1, total))).alias("share"))
    shares = shares.withColumnRenamed("source", "share_source")
    own = F.sum("bytes").over(Window.partitionBy(lane, "source").orderBy("pack").rowsBetween(*earlier))
    return (
        sizes.withColumn("own_before", F.coalesce(own, F.lit(0)))
        .join(packs, "pack")
        .join(shares, F.col("source").eqNullSafe(F.col("share_source")))
        .select("pack", "source", "share", (F.col("share") * F.col("bytes_before") - F.col("own_before")).alias("owed_bytes"))
    )


def pack_documents(
    docs: DataFrame,
    vocabulary_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    window: int = 1024,
    end_id: int = 0,
    pack_bytes: int = 4_000_000,
) -> DataFrame:
    """Sequences of ``window`` tokens holding every token of every document once.

    Returns one row per piece: ``id_col``, ``start`` (the document's tokens before it),
    ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit numbers), ``doc_tokens``
    (with the end mark), ``sequence_id``, ``offset`` and ``source``. ``vocabulary_path`` is a
    byte-level tokenizer file that the driver can read; executors get its content. All windows
    of a pack are full but its last, which alone needs padding. The mixture is that of the
    input, held level over windows and packs. A NULL or empty text is its end mark alone;
    repeated rows are packed as often as they occur; NULL is a source of its own.
    """
    with open(vocabulary_path, "rb") as file:
        vocabulary = file.read()
    rows = docs.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(source_col).cast("string").alias("source"),
        text_or_empty(text_col).alias("text"),
    )
    rows = rows.withColumn("order", F.xxhash64("id"))
    sizes = stored(rows.select("order", "source", (F.octet_length("text").cast("long") + 1).alias("bytes")), "text-sizes")
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    pack_number = F.pmod("order", F.lit(max(1, -(-total // pack_bytes))))
    per_pack = sizes.groupBy(pack_number.alias("pack"), "source").agg(F.sum("bytes").alias("bytes"))
    owed = stored(owed_to_sources(per_pack, total), "packing-debts")
    rows = rows.withColumn("pack", pack_number)

    def pack(texts: pa.Table, owed: pa.Table) -> pa.Table:
        return _pack(texts, owed, vocabulary, window, end_id)

    pieces = rows.groupBy("pack").cogroup(owed.groupBy("pack")).applyInArrow(pack, PIECES_DDL)
    return pieces.withColumnRenamed("id", id_col)


def packed_sequences(spark: SparkSession, source_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1024 tokens; see :func:`pack_documents`."""
    return pack_documents(read_table(spark, source_dir, "documents"), vocabulary_path or default_vocabulary())
