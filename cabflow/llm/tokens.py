"""Token ids of texts from a byte-level vocabulary, encoding each different word once.

Byte-level tokens never reach from a word into the white space after it, so a text's ids are
those of its words joined. Texts are cut into words as one array of bytes, so only words that
differ become strings. A worker process remembers the ids of words over all the texts it sees,
and encodes new words many at a time.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Other characters that may count as white space; texts with them are not cut.
_OTHER_SPACES = "[\x1c-\x1f\x85\xa0 ᠎ -​    ⁠　﻿]"

# Words encoded as one text; and bytes of remembered words, after which the memory starts anew.
WORDS_AT_ONCE = 2000
MAX_KNOWN_BYTES = 16_000_000


def _bytes_in(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    for first, last in ranges:
        table[first : last + 1] = True
    return table


_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x41, 0x7B), *range(0xC0, 0x100)])))
_SPACE = _bytes_in((0x09, 0x0D), (0x20, 0x20))
_ASCII_LETTER = _bytes_in((0x41, 0x5A), (0x61, 0x7A))
_ASCII_MARK = _bytes_in((0x21, 0x40), (0x5B, 0x60), (0x7B, 0x7E))
# Second bytes of the letters from U+00C0 to U+00FF, which all begin with 0xC3.
_LATIN_LETTER = _bytes_in((0x80, 0x96), (0x98, 0xB6), (0xB8, 0xBF))


def _content(strings: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings, one after another, and where each begins, with the last one's end."""
    offsets = np.frombuffer(strings.buffers()[1], dtype=np.int64)[strings.offset : strings.offset + len(strings) + 1]
    data = np.frombuffer(strings.buffers()[2] or b"", dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def _letters(data: np.ndarray) -> np.ndarray:
    letter = _ASCII_LETTER[data]
    second = np.flatnonzero((data[:-1] == 0xC3) & _LATIN_LETTER[data[1:]])
    letter[second] = letter[second + 1] = True
    return letter


def cut_words(texts: pa.LargeStringArray) -> tuple[pa.LargeStringArray, np.ndarray]:
    """Words with the white space before them, and how many there are up to each text's end.

    Letters after white space and the ASCII mark or digit after them are always apart, so a word
    is cut there too. White space at the end of a text is a word of its own.
    """
    data, offsets = _content(texts)
    begins = np.zeros(len(data) + 1, dtype=bool)
    space = _SPACE[data]
    begins[1:-1] = space[1:] & ~space[:-1]
    letter = np.zeros(len(data) + 2, dtype=bool)
    letter[1:-1] = _letters(data)
    runs = np.flatnonzero(letter[1:] != letter[:-1]).reshape(-1, 2)
    runs = runs[(runs[:, 0] > 0) & (runs[:, 1] < len(data))]
    begins[runs[space[runs[:, 0] - 1] & _ASCII_MARK[data[runs[:, 1]]], 1]] = True
    for text in np.flatnonzero(pc.match_substring_regex(texts, _OTHER_SPACES).to_numpy(zero_copy_only=False)):
        begins[offsets[text] : offsets[text + 1]] = False
    begins[offsets] = True
    starts = np.flatnonzero(begins)
    words = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data))
    return words, np.searchsorted(starts, offsets[1:])


class ByteLevelEncoder:
    """Ids of whole texts as little-endian 32-bit numbers, the same as the tokenizer's own.

    With ``plain_marks`` the strings of special tokens inside a text are ordinary text.
    """

    def __init__(self, vocabulary: bytes, plain_marks: bool = False):
        self.tokenizer = Tokenizer.from_buffer(vocabulary)
        self.tokenizer.encode_special_tokens = plain_marks
        # In a byte-level vocabulary every character of an entry stands for one byte.
        entries = self.tokenizer.get_vocab()
        self.n_bytes = np.zeros(max(entries.values()) + 1, dtype=np.int64)
        for entry, number in entries.items():
            self.n_bytes[number] = len(entry)
        # One space and letters are one piece of text, which the merges take as it is, without
        # being searched for pieces first.
        self.merges = Tokenizer(self.tokenizer.model)
        self.stand_ins = {ord(c): self.tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in " " + _LETTERS}
        self._forget()

    def _forget(self) -> None:
        # Remembered words; the ids of all of them; where each word's ids begin, and how many they are.
        self.words = pa.array([], pa.large_string())
        self.ids = np.empty(0, dtype="<u4")
        self.first = np.empty(0, dtype=np.int64)
        self.n_ids = np.empty(0, dtype=np.int64)

    def encode(self, texts: list[str]) -> list[bytes]:
        if self.words.nbytes > MAX_KNOWN_BYTES:
            self._forget()
        words, words_upto = cut_words(pa.array(texts, pa.large_string()))
        word = self._places(words)
        n_ids = self.n_ids[word]
        ends = np.cumsum(n_ids)
        places = np.repeat(self.first[word] - ends + n_ids, n_ids)
        places += np.arange(len(places))
        data = self.ids[places].tobytes()
        text_ends = (4 * np.append(0, ends)[words_upto]).tolist()
        return [data[start:end] for start, end in zip([0, *text_ends], text_ends)]

    def _places(self, words: pa.LargeStringArray) -> np.ndarray:
        """Where words stand in the memory, which learns those that are new."""
        places = pc.index_in(words, value_set=self.words).fill_null(-1).to_numpy().astype(np.int64)
        new = places < 0
        if new.any():
            different = words.filter(pa.array(new)).dictionary_encode()
            places[new] = len(self.words) + different.indices.to_numpy().astype(np.int64)
            self._learn(different.dictionary)
        return places

    def _learn(self, words: pa.LargeStringArray) -> None:
        data, offsets = _content(words)
        spaced = _SPACE[data[offsets[:-1]]]
        letters = np.append(0, np.cumsum(_letters(data)))[offsets]
        plain = (data[offsets[:-1]] == 0x20) & (np.diff(letters) == np.diff(offsets) - 1)
        # Other words stay apart when joined only if they begin with white space and end without it.
        joined = spaced & ~_SPACE[data[offsets[1:] - 1]] & ~plain
        joined &= ~pc.match_substring_regex(words, _OTHER_SPACES).to_numpy(zero_copy_only=False)
        n_ids = np.empty(len(words), dtype=np.int64)
        first = np.empty(len(words), dtype=np.int64)
        known = [self.ids]
        n_known = len(self.ids)
        alone = ~plain & ~joined
        for kind, encode in (
            (plain, self._encode_plain), (joined, self._encode_joined), (alone, self._encode_alone)
        ):
            places = np.flatnonzero(kind)
            for start in range(0, len(places), WORDS_AT_ONCE):
                group = places[start : start + WORDS_AT_ONCE]
                ids, ends = encode(words.take(pa.array(group)).to_pylist())
                n_ids[group] = np.diff(ends, prepend=0)
                first[group] = n_known + ends - n_ids[group]
                known.append(ids)
                n_known += len(ids)
        self.words = pa.concat_arrays([self.words, words])
        self.ids = np.concatenate(known)
        self.first = np.append(self.first, first)
        self.n_ids = np.append(self.n_ids, n_ids)

    # Each returns the ids of all words, one after another, and where each word's ids end.

    def _encode_plain(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        pieces = "\n".join(words).translate(self.stand_ins).split("\n")
        encoded = self.merges.encode_batch_fast([pieces], is_pretokenized=True, add_special_tokens=False)[0]
        return self._with_ends(encoded.ids, words)

    def _encode_joined(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = self.tokenizer.encode_batch_fast(["".join(words)], add_special_tokens=False)[0]
        return self._with_ends(encoded.ids, words)

    def _encode_alone(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.array([i for ids in encoded for i in ids], dtype="<u4"), np.cumsum([len(ids) for ids in encoded])

    def _with_ends(self, ids: list[int], words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = np.array(ids, dtype="<u4")
        word_ends = np.cumsum([len(word.encode()) for word in words])
        return ids, np.searchsorted(np.cumsum(self.n_bytes[ids]), word_ends) + 1


@lru_cache(maxsize=2)
def byte_level_encoder(vocabulary: bytes, plain_marks: bool = False) -> ByteLevelEncoder:
    """This process's encoder for a vocabulary, with the words it remembers."""
    return ByteLevelEncoder(vocabulary, plain_marks)
