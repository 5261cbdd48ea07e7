"""Token ids of words joined must be those of whole texts."""

import random

import numpy as np
import pyarrow as pa

from cabflow.llm.packing import default_vocabulary
from cabflow.llm.tokens import ByteLevelEncoder, cut_words

# Made up for the test: characters that words may be cut at, or must not be.
PARTS = [
    " ", "  ", "\n", "\t", "\xa0", "　", "​", "\x1c", "a", "Foo", "bar", "é", "×", "÷", "Ñ", "'", "'s", "'re", ".", ",",
    "1", "23", "_", "<|endoftext|>", "endoftext", "|>", "中", "。", "😀", "́", "-", "\x00",
]


def test_ids_are_those_of_whole_texts():
    pick = random.Random(3)
    texts = ["".join(pick.choices(PARTS, k=pick.randrange(12))) for _ in range(20_000)]
    with open(default_vocabulary(), "rb") as file:
        vocabulary = file.read()
    for plain_marks in (False, True):
        encoder = ByteLevelEncoder(vocabulary, plain_marks)
        found = [ids for start in range(0, len(texts), 3000) for ids in encoder.encode(texts[start : start + 3000])]
        whole = encoder.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        assert found == [np.asarray(text.ids, dtype="<u4").tobytes() for text in whole]


def test_words_are_cut_as_one_array():
    texts = pa.array(["Ab, cd,\n\nñu. x=1 ", "", "a\xa0b c", " d"], pa.large_string())
    words, upto = cut_words(texts)
    assert words.to_pylist() == ["Ab,", " cd", ",", "\n\nñu", ".", " x", "=1", " ", "a\xa0b c", " d"]
    assert upto.tolist() == [8, 8, 9, 10]
