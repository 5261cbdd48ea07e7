"""Alignment of two tokenizers over the same texts, and how often their tokens meet.

Both tokenizers encode whole texts. The bytes at which a token of either ends cut a text into
stretches, each of which lies in one token of both: a link. Many texts are cut at once, as arrays.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cabflow.llm.common import read_table, stored, text_or_empty
from cabflow.llm.tokens import byte_level_encoder
from cabflow.operators.joins import broadcast_if_small

TEXTS_AT_ONCE = 500
# More than the second vocabulary's ids.
SECOND_IDS = 1 << 16
# Characters of an id and the mark after it, as groups are written.
ID_WIDTH = 8


def byte_of_character() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary entry stands for.

    Printable characters of Latin-1 stand for themselves, the other bytes in order for the
    characters from 256 on.
    """
    printable = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + k): byte for k, byte in enumerate(others)}


def piece_bytes(piece: str) -> bytes:
    """A piece in UTF-8, with its space mark as a space and a byte piece as that byte."""
    byte = re.fullmatch(r"<0x([0-9A-F]{2})>", piece)
    return bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode()


def _upto(sizes: np.ndarray) -> np.ndarray:
    """Running total of the sizes, from 0 on."""
    return np.append(0, np.cumsum(sizes))


class Aligner:
    """Aligns texts encoded by a byte-level and a sentence-piece vocabulary."""

    def __init__(self, byte_level: bytes, sentence_piece: bytes):
        self.first = byte_level_encoder(byte_level, plain_marks=True)
        self.second = SentencePieceProcessor(model_proto=sentence_piece)
        characters = byte_of_character()
        entries = [b""] * len(self.first.n_bytes)
        for entry, number in self.first.tokenizer.get_vocab().items():
            entries[number] = bytes(characters.get(c, 0) for c in entry)
        pieces = [piece_bytes(self.second.id_to_piece(k)) for k in range(self.second.get_piece_size())]
        self.tokens = [pa.array(table, pa.large_binary()) for table in (entries, pieces)]
        self.sizes = [np.array(list(map(len, table))) for table in (entries, pieces)]
        # Every id in decimal, filled up with zero bytes, and a comma.
        n_ids = max(len(entries), len(pieces))
        written = b"".join(str(k).encode().ljust(ID_WIDTH - 1, b"\0") + b"," for k in range(n_ids))
        self.written = np.frombuffer(written, dtype=np.uint64)

    def gives_back(self, vocabulary: int, ids: np.ndarray, n_ids: np.ndarray, texts: list[bytes]) -> np.ndarray:
        """Whether the tokens of each text, joined, are its bytes."""
        joined = self.tokens[vocabulary].take(pa.array(ids)).buffers()[2]
        joined = joined.to_pybytes() if joined else b""
        ends = _upto(self.sizes[vocabulary][ids])[_upto(n_ids)].tolist()
        return np.array([joined[start:end] == text for text, start, end in zip(texts, ends, ends[1:])])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts by both vocabularies, and how many each text has; none where bytes differ."""
        first = self.first.encode([" " + text for text in texts])
        second = self.second.encode(texts, num_threads=1)
        a = np.frombuffer(b"".join(first), dtype="<u4")
        b = np.fromiter(chain.from_iterable(second), dtype="<u4")
        n_a, n_b = np.array([len(ids) // 4 for ids in first]), np.array(list(map(len, second)))
        spaced = [b" " + text.encode() for text in texts]
        whole = self.gives_back(0, a, n_a, spaced) & self.gives_back(1, b, n_b, spaced) & np.array(list(map(bool, texts)))
        return a[np.repeat(whole, n_a)], b[np.repeat(whole, n_b)], n_a * whole, n_b * whole

    def write_groups(self, a: np.ndarray, b: np.ndarray, upto_a: np.ndarray, upto_b: np.ndarray) -> np.ndarray:
        """The ids of each group, first those of ``a``, with their marks; one row of characters per id.

        ``upto_a`` and ``upto_b`` count the ids up to each group's end.
        """
        n_a, n_b = np.diff(upto_a, prepend=0), np.diff(upto_b, prepend=0)
        written = np.empty(len(a) + len(b), dtype=np.uint64)
        written[np.arange(len(a)) + np.repeat(upto_b - n_b, n_a)] = self.written[a]
        written[np.arange(len(b)) + np.repeat(upto_a, n_b)] = self.written[b]
        characters = written.view(np.uint8).reshape(-1, ID_WIDTH)
        characters[upto_a + upto_b - n_b - 1, -1] = ord("|")
        characters[upto_a + upto_b - 1, -1] = ord(";")
        return characters

    def align(self, texts: list[str]) -> list[pa.Array]:
        """Per text: token counts, groups, links, hash of the groups, and linked pairs with their times."""
        a, b, n_a, n_b = self.encode(texts)
        ends_a, ends_b = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        text_ends = np.append(0, ends_a)[_upto(n_a)]
        # Which vocabularies' tokens end after so many bytes: 1 for the first, 2 for the second.
        ending = np.zeros(text_ends[-1] + 1, dtype=np.uint8)
        ending[ends_a] = 1
        ending[ends_b] += 2
        ends = np.flatnonzero(ending)
        ending = ending[ends]
        upto_a, upto_b = np.cumsum(ending != 2), np.cumsum(ending != 1)
        links = a[upto_a - (ending != 2)].astype(np.int64) * SECOND_IDS + b[upto_b - (ending != 1)]
        both = ending == 3
        links_upto = np.searchsorted(ends, text_ends, side="right")

        characters = self.write_groups(a, b, upto_a[both], upto_b[both])
        ids_upto = _upto(n_a + n_b).tolist()
        digests = [
            hashlib.sha256(characters[start:end].tobytes().translate(None, b"\0")[:-1]).hexdigest() if end > start else ""
            for start, end in zip(ids_upto, ids_upto[1:])
        ]
        # Each text's links in order, so that equal ones stand together.
        text = np.repeat(np.arange(len(texts)), np.diff(links_upto))
        order = np.sort(text << 32 | links)
        starts = np.flatnonzero(np.diff(order, prepend=-1))
        lists = pa.array(np.searchsorted(order[starts], np.arange(len(texts) + 1) << 32), pa.int32())
        pairs, times = order[starts] & 0xFFFFFFFF, np.diff(starts, append=len(order)).astype(np.int32)
        return [
            pa.array(n_a), pa.array(n_b), pa.array(np.diff(_upto(both)[links_upto])), pa.array(np.diff(links_upto)),
            pa.array(digests, pa.string()),
            pa.ListArray.from_arrays(lists, pa.array(pairs)), pa.ListArray.from_arrays(lists, pa.array(times)),
        ]


@lru_cache(maxsize=1)
def _aligner(byte_level: bytes, sentence_piece: bytes) -> Aligner:
    return Aligner(byte_level, sentence_piece)


def aligned_texts(docs: DataFrame, byte_level: bytes, sentence_piece: bytes) -> DataFrame:
    """Alignment of each text: its counts, the hash of its groups and its linked id pairs.

    ``pairs`` holds first id x 2^16 + second id, ``times`` how many links of the text have it.
    """
    schema = pa.schema(
        [("id", pa.int64()), *[(name, pa.int64()) for name in ("n_a", "n_b", "n_groups", "n_links")],
         ("groups_sha256", pa.string()), ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int32()))]
    )

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_level, sentence_piece)
        for batch in batches:
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                group = batch.slice(start, TEXTS_AT_ONCE)
                columns = [group.column("id"), *aligner.align(group.column("text").to_pylist())]
                yield pa.RecordBatch.from_arrays(columns, schema=schema)

    ddl = "id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<int>"
    return docs.mapInArrow(align, ddl)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """Links over all texts per ``pair``, and whether no other pair of its second id has more."""
    exploded = aligned.select(F.explode(F.arrays_zip("pairs", "times")).alias("link"))
    counts = exploded.groupBy(F.col("link.pairs").alias("pair")).agg(F.sum("link.times").alias("count"))
    highest = Window.partitionBy(F.col("pair") % SECOND_IDS)
    return counts.withColumn("best", F.col("count") == F.max("count").over(highest))


def align_tokenizers(
    docs: DataFrame, byte_level_path: str, sentence_piece_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """How the tokens of two vocabularies share the bytes of every document.

    The byte-level vocabulary encodes a space and the text, the sentence-piece one the text, to
    which it adds that space itself; strings of special tokens are plain text. Bytes at which
    tokens of both end cut them into groups; tokens whose bytes overlap are linked.

    Returns per document ``id_col``, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``,
    ``n_best`` (links to the first id that their second id is linked with most in all
    documents), ``count_sum`` (over the links, how many links in all documents have the same
    ids) and ``groups_sha256`` (of the groups' ids). A text that is NULL or empty, or that a
    vocabulary doesn't give back byte by byte, has no tokens. Rows with the same identifier
    are separate documents; other columns are ignored.
    """
    with open(byte_level_path, "rb") as file:
        byte_level = file.read()
    with open(sentence_piece_path, "rb") as file:
        sentence_piece = file.read()
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text_or_empty(text_col).alias("text"))
    aligned = aligned_texts(rows, byte_level, sentence_piece).withColumn("row", F.monotonically_increasing_id())
    aligned = stored(aligned, "token-alignment")
    counts = stored(pair_counts(aligned), "token-pairs")

    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
    links = links.select("row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    sums = links.join(broadcast_if_small(counts), "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("count")).alias("count_sum"),
    )
    return aligned.join(sums.hint("merge"), "row", "left").select(
        F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links",
        F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256",
    )


def aligned_documents(spark: SparkSession, source_dir: str, vocabularies: str | None = None) -> DataFrame:
    """All documents by the byte-level and the sentence-piece vocabulary of a folder.

    The folder defaults to that named by ``TOKENIZER_DIR``; see :func:`align_tokenizers`.
    """
    folder = vocabularies or os.environ["TOKENIZER_DIR"]
    paths = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    return align_tokenizers(read_table(spark, source_dir, "documents"), *paths)
