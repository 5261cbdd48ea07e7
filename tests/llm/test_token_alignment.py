"""Alignment of two tokenizers against overlapping byte ranges computed one by one."""

import hashlib
import os
import sys
from collections import Counter, defaultdict

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cabflow.llm import token_alignment

# Made up: accents, byte pieces, special tokens' strings, white space, one long word.
TEXTS = [
    "The thornder's erlichbelich, of course.", "naïve Größe 日本語 \U0001f642 x", "one<|endoftext|></s> two",
    "a  b\n\nc\t d ", "", None, "▁a text that holds the mark ▁", "x" * 3000, "The of the of The", "The of the of The", " lead",
]


def brute_alignment(texts):
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    counts, found = Counter(), []
    for text in texts:
        data = b" " + (text or "").encode()
        a = first.encode(" " + (text or ""), add_special_tokens=False)
        b = second.encode(text or "")
        pieces = [token_alignment.piece_bytes(second.id_to_piece(k)) for k in b]
        if not text or b"".join(pieces) != data:
            found.append(None)
            continue
        characters = token_alignment.byte_of_character()
        entries = [bytes(characters[c] for c in entry) for entry in a.tokens]
        assert b"".join(entries) == data
        spans = []
        for parts in (entries, pieces):
            ends = [sum(map(len, parts[: k + 1])) for k in range(len(parts))]
            spans.append([(end - len(part), end) for part, end in zip(parts, ends)])
        links = [
            (a.ids[i], b[j]) for i, x in enumerate(spans[0]) for j, y in enumerate(spans[1]) if x[0] < y[1] and y[0] < x[1]
        ]
        cuts = sorted({end for _, end in spans[0]} & {end for _, end in spans[1]})
        groups = []
        for start, end in zip([0, *cuts], cuts):
            sides = [
                ",".join(str(k) for k, span in zip(ids, own) if start <= span[0] < end) for ids, own in zip((a.ids, b), spans)
            ]
            groups.append("|".join(sides))
        counts.update(links)
        found.append((len(a.ids), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    highest = defaultdict(int)
    for (_, b), count in counts.items():
        highest[b] = max(highest[b], count)
    rows = []
    for own in found:
        if own is None:
            rows.append((0, 0, 0, 0, 0, 0, ""))
        else:
            n_a, n_b, n_groups, links, digest = own
            best = sum(counts[link] == highest[link[1]] for link in links)
            rows.append((n_a, n_b, n_groups, len(links), best, sum(counts[link] for link in links), digest))
    return rows


def test_alignment_equals_byte_ranges(spark):
    docs = spark.createDataFrame([(k, text, "x") for k, text in enumerate(TEXTS)], "doc_id long, text string, n_a string")
    folder = os.environ["TOKENIZER_DIR"]
    paths = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    got = token_alignment.align_tokenizers(docs.repartition(3), *paths).orderBy("doc_id").collect()
    assert [tuple(row)[1:] for row in got] == brute_alignment(TEXTS)
    assert token_alignment.align_tokenizers(docs.where("false"), *paths).count() == 0


def test_new_words_are_aligned_together():
    """Python code runs per text and batch, not per word, however many words are new."""
    folder = os.environ["TOKENIZER_DIR"]
    vocabularies = []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(os.path.join(folder, name), "rb") as file:
            vocabularies.append(file.read())
    aligner = token_alignment.Aligner(*vocabularies)
    # Made-up words, all different.
    texts = [" ".join(f"w{k * 7919:x}q" for k in range(start, start + 1000)) for start in range(0, 5000, 1000)]
    calls = Counter()

    def count(frame, event, _):
        if event == "call" and frame.f_code.co_filename == token_alignment.__file__:
            calls[frame.f_code.co_name] += 1

    sys.setprofile(count)
    try:
        n_a = aligner.align(texts)[0]
    finally:
        sys.setprofile(None)
    assert min(n_a.to_pylist()) >= 1000
    assert calls.total() < 100
