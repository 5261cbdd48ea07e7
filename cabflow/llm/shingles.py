"""Word-shingle hashes and MinHash values of texts, computed over whole Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

SHINGLE_WORDS = 5
# Bytes hashed at a time, so that working arrays stay in the processor's cache.
CHUNK_BYTES = 1 << 18

_SPACES = b" \t\n\x0b\x0c\r"
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(_SPACES)] = True
_rng = np.random.default_rng(20)
_BYTE_VALUES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_PLACES = _rng.integers(1, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = {base: np.ones(1, np.uint64) for base in (_BASE, _BASE_INVERSE)}


def _power_table(base: np.uint64, size: int) -> np.ndarray:
    if len(_powers[base]) < size:
        table = np.full(max(size, 2 * CHUNK_BYTES), base, np.uint64)
        table[0] = 1
        _powers[base] = np.multiply.accumulate(table)
    return _powers[base]


def mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _hash_words(chunk: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start positions and hashes of the words of ``chunk``, which ends in white space."""
    codes = np.frombuffer(chunk, np.uint8)
    space = _IS_SPACE[codes]
    edges = np.flatnonzero(np.diff(np.concatenate([[True], space])))
    starts, ends = edges[::2], edges[1::2]
    # A running polynomial over the chunk; a difference moved to position 0 is the word's own.
    running = np.cumsum(_BYTE_VALUES[codes] * _power_table(_BASE, len(codes))[: len(codes)], dtype=np.uint64)
    before = np.where(starts > 0, running[starts - 1], np.uint64(0))
    return starts, mix((running[ends - 1] - before) * _power_table(_BASE_INVERSE, len(codes))[starts])


def _parts(text: bytes) -> Iterator[bytes]:
    """``text`` in parts of about ``CHUNK_BYTES``, cut at white space only."""
    start = 0
    while len(text) - start > CHUNK_BYTES:
        cut = max(text.rfind(bytes([c]), start, start + CHUNK_BYTES) for c in _SPACES)
        if cut <= start:
            later = [at for c in _SPACES if (at := text.find(bytes([c]), start + CHUNK_BYTES)) >= 0]
            if not later:
                break
            cut = min(later)
        yield text[start : cut + 1]
        start = cut + 1
    yield text[start:]


def _word_hashes(texts: Sequence[bytes]) -> Iterator[tuple[int, np.ndarray]]:
    """(first text, word hashes of it and those after it as a list per text)."""
    pending: list[bytes] = []
    first, size = 0, 0
    for number, text in enumerate(texts):
        if len(text) > CHUNK_BYTES:
            if pending:
                yield first, _split_words(pending)
            yield number, [np.concatenate([_hash_words(part + b"\n")[1] for part in _parts(text)])]
            pending, first, size = [], number + 1, 0
            continue
        pending.append(text)
        size += len(text)
        if size >= CHUNK_BYTES:
            yield first, _split_words(pending)
            pending, first, size = [], number + 1, 0
    if pending:
        yield first, _split_words(pending)


def _split_words(texts: list[bytes]) -> list[np.ndarray]:
    starts, hashes = _hash_words(b"\n".join(texts) + b"\n")
    text_ends = np.cumsum([len(text) + 1 for text in texts])
    return np.split(hashes, np.searchsorted(starts, text_ends[:-1]))


def shingle_sets(texts: Sequence[bytes]) -> Iterator[np.ndarray]:
    """Per text the sorted, distinct hashes of its shingles of five words.

    A shorter text is one shingle of all its words; a text without words has none.
    """
    for _, group in _word_hashes(texts):
        for words in group:
            width = min(len(words), SHINGLE_WORDS)
            if not width:
                yield np.zeros(0, np.uint64)
                continue
            count = len(words) - width + 1
            total = words[:count] * _PLACES[0]
            for k in range(1, width):
                total = total + words[k : k + count] * _PLACES[k]
            yield np.unique(mix(total + np.uint64(width)))


def min_hashes(sets: Sequence[np.ndarray], count: int) -> np.ndarray:
    """``count`` MinHash values per non-empty shingle set, as a table of 32-bit numbers."""
    rng = np.random.default_rng(5)
    masks = rng.integers(0, 1 << 32, count, dtype=np.uint32)
    factors = rng.integers(0, 1 << 32, count, dtype=np.uint32) | np.uint32(1)
    values = np.zeros((count, len(sets)), np.uint32)
    done = 0
    while done < len(sets):
        size, until = 0, done
        while until < len(sets) and (until == done or size + len(sets[until]) <= CHUNK_BYTES // 4):
            size += len(sets[until])
            until += 1
        hashes = np.concatenate(sets[done:until]).astype(np.uint32)
        starts = np.concatenate([[0], np.cumsum([len(s) for s in sets[done : until - 1]])]).astype(np.int64)
        for k in range(count):
            values[k, done:until] = np.minimum.reduceat((hashes ^ masks[k]) * factors[k], starts)
        done = until
    return values.T
