"""Removal of passages that an earlier document holds, by a depth-limited radix sort.

Two documents share a passage when a string of ``WINDOW`` bytes starts in both. Sorting all
suffixes to that depth would bring equal strings together; the sort here goes by digits,
most significant first, and follows only what can still turn out equal:

1. The first digit of a window is the 16-byte string in it with the smallest hash. Equal
   windows have equal first digits, and neighbouring windows mostly share theirs, so a
   document yields one entry for about 18 bytes. Digits that one document alone holds
   end the sort for their windows.
2. The windows of the other digits are dealt by it. Entries whose next 17 bytes on either side
   are theirs alone leave; the windows of the rest are sorted by their place around the
   digit and then by eight bytes at a time. After each pass, groups within one document leave.
3. What is left after ``WINDOW`` bytes are exactly the repeated windows, each group with its
   smallest document; the others drop the bytes that such windows cover.

Copies of whole earlier texts are settled before. The other texts are dealt to blocks of about
``BLOCK_BYTES``, and each block settles its own repeats before anything travels: a passage
that a third of the corpus holds leaves a block once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.llm.common import read_table, stored, text_or_empty
from cabflow.llm.exact_dedup import find_copies
from cabflow.llm.shingles import mix

WINDOW = 50
DIGIT = 16
# A window has at least this many bytes on one side of its first digit.
SIDE = (WINDOW - DIGIT) // 2
BLOCK_BYTES = 1 << 20
# Window starts handled at a time; positions must fit in PLACE bits.
SLICE = 1 << 15
PLACE = np.uint64(20)
# Digits travel as short hashes: two that clash cost a needless entry, never a missed one.
DIGIT_BITS = (1 << 48) - 1
RETURN_BITS = (1 << 32) - 1
FACTOR = 0x9E3779B97F4A7C15
BYTE_HASHES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(FACTOR))
LAST_ID = np.iinfo(np.int64).max


def _binary(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column end to end, and where each value starts (and the last ends)."""
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    array = pa.concat_arrays([array.cast(pa.large_binary())])
    offsets = np.frombuffer(array.buffers()[1], np.int64)[array.offset : array.offset + len(array) + 1]
    data = array.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def _block(texts: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Table]:
    """A block's bytes, text offsets and identifiers, in an order that every reading gives."""
    texts = texts.sort_by([("id", "ascending"), ("text", "ascending")])
    ids = texts["id"].fill_null(LAST_ID).to_numpy()
    return *_binary(texts["text"]), ids, texts


def first_digits(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of windows with one first digit: its hash and place, first and last window, text."""
    edges = np.concatenate([offsets[:-1], offsets[1:] - WINDOW + 1])
    for base in range(0, len(data) - WINDOW + 1, SLICE):
        hashes = BYTE_HASHES[data[base : base + SLICE + WINDOW - 1]]
        width = 1
        while width < DIGIT:
            hashes = hashes[:-width] * np.uint64(pow(FACTOR, width, 1 << 64)) + hashes[width:]
            width *= 2
        hashes = mix(hashes)
        # The place in the low bits picks the leftmost of equal hashes.
        least = (hashes >> PLACE << PLACE) | np.arange(len(hashes), dtype=np.uint64)
        span, width = WINDOW - DIGIT + 1, 1
        while 2 * width <= span:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        least = np.minimum(least[: width - span], least[span - width :])
        new = np.concatenate([[True], least[1:] != least[:-1]])
        new[edges[(edges >= base) & (edges < base + len(new))] - base] = True
        starts = np.flatnonzero(new)
        lasts = np.append(starts[1:], len(new)) - 1 + base
        places = (least[starts] & np.uint64((1 << int(PLACE)) - 1)).astype(np.int64)
        starts = starts + base
        text = np.searchsorted(offsets, starts, "right") - 1
        whole = starts + WINDOW <= offsets[text + 1]
        yield tuple(a[whole] for a in (hashes[places].view(np.int64) & DIGIT_BITS, places + base, starts, lasts, text))


def _all_digits(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    runs = list(first_digits(data, offsets)) or [(np.zeros(0, np.int64),) * 5]
    return [np.concatenate(column) for column in zip(*runs, strict=True)]


def _copied(texts: pa.Table, ids: np.ndarray, copies: pa.Table) -> np.ndarray:
    """Which texts of a block are listed as copies, by identifier and digest."""
    listed = set(zip(copies["id"].to_pylist(), copies["digest"].to_pylist(), strict=True))
    found = np.isin(ids, copies["id"].to_numpy())
    for k in np.flatnonzero(found):
        found[k] = (ids[k], hashlib.sha256(texts["text"][k].as_buffer()).digest()) in listed
    return found


def _digits(key: tuple[pa.Scalar], texts: pa.Table, copies: pa.Table) -> pa.Table:
    """Each first digit of a block once, and whether several of its documents hold it."""
    data, offsets, ids, texts = _block(texts)
    digits, _, _, _, text = _all_digits(data, offsets)
    own = ~_copied(texts, ids, copies)[text]
    digits, text = digits[own], text[own]
    order = np.argsort(digits, kind="stable")
    digits, owners = digits[order], ids[text[order]]
    heads = np.flatnonzero(np.concatenate([[True], digits[1:] != digits[:-1]])[: len(digits)])
    # Runs come in the order of identifiers, and the sort is stable.
    several = owners[heads] != owners[np.append(heads[1:], len(digits))[: len(heads)] - 1]
    block = np.full(len(heads), key[0].as_py())
    return pa.table({"digit": digits[heads], "block": block, "several": several})


def _smallest_owner(codes: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    first = np.full(count, LAST_ID)
    np.minimum.at(first, codes, ids)
    return first


def _entries(tasks: int):
    """The runs of windows whose first digit other documents share, with their bytes.

    A run that a smaller document of the block has too is repeated as a whole, and so is a
    copied text: such runs are joined and go on without bytes, dealt by block.
    Positions are those in the block.
    """

    def entries(key: tuple[pa.Scalar], texts: pa.Table, shared: pa.Table) -> pa.Table:
        data, offsets, ids, texts = _block(texts)
        digits, _, starts, lasts, text = _all_digits(data, offsets)
        is_copy = shared["digit"].is_null()
        copied = _copied(texts, ids, shared.filter(is_copy))
        found = np.isin(digits & RETURN_BITS, shared["digit"].drop_null().to_numpy()) & ~copied[text]
        digits, starts, lasts, text = (a[found] for a in (digits, starts, lasts, text))
        ends, whole = lasts + WINDOW, data.tobytes()
        runs = pa.array([whole[a:b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)], pa.binary())
        coded = runs.dictionary_encode()
        codes, owners = coded.indices.to_numpy(), ids[text]
        open_ = owners == _smallest_owner(codes, owners, len(coded.dictionary))[codes]
        a, b, t = starts[~open_], ends[~open_], text[~open_]
        heads = np.flatnonzero(np.concatenate([[True], (t[1:] != t[:-1]) | (a[1:] > b[:-1])])[: len(t)])
        a, b, t = a[heads], b[np.append(heads[1:], len(b))[: len(heads)] - 1], t[heads]
        copied = np.flatnonzero(copied)
        a, b, t = (np.concatenate(pair) for pair in ((a, offsets[copied]), (b, offsets[copied + 1]), (t, copied)))
        block, settled = key[0].as_py(), len(t)
        return pa.table(
            {
                "task": np.concatenate([digits[open_] % tasks, np.full(settled, block % tasks)]),
                "id": ids[np.concatenate([text[open_], t])],
                "start": np.concatenate([starts[open_], a]),
                "end": np.concatenate([np.zeros(open_.sum(), np.int64), b]),
                "bytes": pa.concat_arrays([runs.filter(pa.array(open_)), pa.nulls(settled, pa.binary())]),
            }
        )

    return entries


def _hash_at(data: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` bytes at each position."""
    total = np.zeros(len(at), np.uint64)
    for k in range(width):
        total = total * np.uint64(FACTOR) + BYTE_HASHES[data[at + k]]
    return mix(total)


def _met_again(keys: np.ndarray) -> np.ndarray:
    _, codes, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[codes] > 1


def repeated_windows(data: np.ndarray, offsets: np.ndarray, ids: np.ndarray) -> pd.DataFrame:
    """Runs of windows (``code``, ``first``, ``last``) that a smaller document has too.

    The entries lie end to end in ``data`` and differ from each other; all windows of one have
    the same first digit. ``ids`` are the smallest documents of the entries.
    """
    digit, lengths = np.zeros(len(ids), np.int64), np.diff(offsets)
    _, found, _, _, owner = _all_digits(data, offsets)
    digit[owner] = found
    places = digit - offsets[:-1]
    near = np.zeros(len(places), bool)
    # Equal windows agree in the digit and the SIDE bytes before it, or in those after it.
    for side, begin in ((places >= SIDE, digit - SIDE), (places + DIGIT + SIDE <= lengths, digit)):
        chosen = np.flatnonzero(side)
        near[chosen[_met_again(_hash_at(data, begin[chosen], DIGIT + SIDE))]] = True
    near = np.flatnonzero(near)
    counts = lengths[near] - WINDOW + 1
    entry = np.repeat(near, counts)
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    at = offsets[entry] + within
    alive = np.arange(len(entry))
    digits = np.zeros(len(places), np.int64)
    digits[near] = np.unique(_hash_at(data, digit[near], DIGIT), return_inverse=True)[1]
    group = digits[entry] * WINDOW + places[entry] - within
    later = np.zeros(len(entry), bool)
    for depth in range(0, WINDOW, 8):
        if not len(alive):
            break
        value = np.zeros(len(alive), np.uint64)
        for k in range(depth, min(depth + 8, WINDOW)):
            value = value << np.uint64(8) | data[at[alive] + k]
        order = np.lexsort((value, group))
        alive, group, value = alive[order], group[order], value[order]
        new = np.concatenate([[True], (group[1:] != group[:-1]) | (value[1:] != value[:-1])])
        heads = np.flatnonzero(new)
        group = np.cumsum(new) - 1
        owners = ids[entry[alive]]
        first = np.minimum.reduceat(owners, heads)
        shared = (first != np.maximum.reduceat(owners, heads))[group]
        later = owners > first[group]
        alive, group, later = alive[shared], group[shared], later[shared]
    repeated = np.sort(alive[later[: len(alive)]])
    code, window = entry[repeated], within[repeated]
    new = np.concatenate([[True], (code[1:] != code[:-1]) | (window[1:] != window[:-1] + 1)])[: len(code)]
    heads = np.flatnonzero(new)
    tails = np.append(heads[1:], len(code))[: len(heads)] - 1
    return pd.DataFrame({"code": code[heads], "first": window[heads], "last": window[tails]})


def _sort_entries(table: pa.Table) -> pa.Table:
    """Where the documents of the entries repeat smaller ones."""
    spans = table.select(["id", "start", "end"])
    has_bytes = table["bytes"].is_valid()
    settled, entries = spans.filter(pc.invert(has_bytes)), table.filter(has_bytes)
    coded = entries["bytes"].combine_chunks().dictionary_encode()
    coded = coded.combine_chunks() if isinstance(coded, pa.ChunkedArray) else coded
    codes, ids = coded.indices.to_numpy(), entries["id"].to_numpy()
    first = _smallest_owner(codes, ids, len(coded.dictionary))
    runs = repeated_windows(*_binary(coded.dictionary), first)
    # All of an entry is repeated but in its smallest document.
    whole = pa.array(ids != first[codes])
    ends = pc.add(entries["start"], pc.binary_length(entries["bytes"]).cast(pa.int64()))
    entries = entries.select(spans.column_names).set_column(2, "end", ends)
    covered, rest = entries.filter(whole), entries.filter(pc.invert(whole)).to_pandas()
    rest = rest.assign(code=codes[ids == first[codes]]).merge(runs, on="code")
    rest = rest.assign(end=rest["start"] + rest["last"] + WINDOW, start=rest["start"] + rest["first"])
    part = pa.Table.from_pandas(rest[spans.column_names], spans.schema, preserve_index=False)
    return pa.concat_tables([settled, covered, part])


def _cut(texts: pa.Table, spans: pa.Table) -> pa.Table:
    """Per document of a block, what is left without the spans."""
    data, offsets, _, texts = _block(texts)
    starts, ends = spans["start"].to_numpy(), spans["end"].to_numpy()
    order = np.argsort(starts)
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    row = np.searchsorted(offsets, starts, "right") - 1
    new = np.concatenate([[True], (row[1:] != row[:-1]) | (starts[1:] > ends[:-1])])[: len(row)]
    heads = np.flatnonzero(new)
    row, starts, ends = row[heads], starts[heads], ends[np.append(heads[1:], len(ends))[: len(heads)] - 1]
    bounds = np.searchsorted(row, np.arange(len(texts) + 1))
    removed = np.concatenate([[0], np.cumsum(ends - starts)])
    whole, digests = memoryview(data), []
    for k in range(len(texts)):
        kept, done = hashlib.sha256(), offsets[k]
        for run in range(bounds[k], bounds[k + 1]):
            kept.update(whole[done : starts[run]])
            done = ends[run]
        kept.update(whole[done : offsets[k + 1]])
        digests.append(kept.hexdigest())
    return pa.table(
        {
            "id": texts["id"],
            "n_bytes": np.diff(offsets),
            "n_removed": removed[bounds[1:]] - removed[bounds[:-1]],
            "n_spans": np.diff(bounds).astype(np.int64),
            "kept_sha256": pa.array(digests, pa.string()),
        }
    )


def find_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What every document loses when passages that an earlier one holds are removed.

    Returns ``id_col``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal runs of removed bytes) and
    ``kept_sha256`` (of the bytes left), one row per row of ``docs``. Texts are UTF-8 bytes, NULL
    is empty, and earlier means a smaller identifier; identifiers are whole numbers, and NULL
    comes after all others. Rows with one identifier do not take from each other. Strings are
    judged on the input, not on what is left of it. An empty table gives an empty result.
    """
    known = stored(find_copies(docs, id_col, text_col).withColumnRenamed(id_col, "id"), "text-digests")
    blocks = (known.agg(F.sum("n_bytes")).first()[0] or 0) // BLOCK_BYTES + 1
    order = F.coalesce(F.col("id").cast("long"), F.lit(LAST_ID))
    block = F.pmod(F.xxhash64(order), F.lit(blocks)).alias("block")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), text_or_empty(text_col).cast("binary").alias("text"))
    by_block = texts.select("id", "text", block).groupBy("block")
    copies = known.where(~F.col("kept") & (F.col("n_bytes") >= WINDOW))
    copies = copies.select(order.alias("id"), F.unhex("text_sha256").alias("digest"), block)
    digits = by_block.cogroup(copies.groupBy("block")).applyInArrow(_digits, "digit long, block long, several boolean")
    holders = F.count("*").over(Window.partitionBy("digit"))
    shared = digits.withColumn("holders", holders).where("several or holders > 1")
    shared = shared.select(F.col("digit").bitwiseAND(RETURN_BITS).alias("digit"), "block")
    settled = shared.unionByName(copies, allowMissingColumns=True).groupBy("block")
    schema = "task long, id long, start long, end long, bytes binary"
    entries = by_block.cogroup(settled).applyInArrow(_entries(blocks), schema)
    spans = entries.groupBy("task").applyInArrow(_sort_entries, "id long, start long, end long")
    spans = spans.withColumn("block", block)
    cut = by_block.cogroup(spans.groupBy("block")).applyInArrow(
        _cut, "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )
    return cut.withColumnRenamed("id", id_col)


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes of every document that repeat a passage of 50 bytes or more of an earlier one."""
    return find_repeats(read_table(spark, source_dir, "documents"))
