"""Text operators against brute force on small made-up tables with odd rows."""

import hashlib
import itertools
import os
import random
import re
import time
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cabflow.llm import exact_dedup, html_text, mixing, near_join, packing, quality_rules, repeated_passages
from cabflow.llm import sharding, toxicity, url_filter

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, kept string, n_chars long"


def prose(seed: int, count: int) -> str:
    return " ".join(f"w{(seed * 7919 + k * k * 31) % 997}" for k in range(count))


# Made up: copies, near copies, a shared passage, empty, NULL and long texts. The column
# ``kept`` clashes with what some operators return.
TEXTS = [
    prose(1, 80),
    prose(1, 80),
    prose(1, 80) + " and more",
    prose(2, 60) + "\n" + prose(9, 30),
    "Ünïcode " + prose(3, 20) + "\n" + prose(9, 30) + "\n" + prose(9, 30),
    None,
    "",
    "",
    " \t\n",
    "one two",
    "a" * 300_000,
    prose(5, 9000),
    "x x x x x x x x x x x x",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, [None, "a", "b", "a"][k % 4], "x", len(text or "")) for k, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


@pytest.mark.parametrize("largest", [False, True])
def test_exact_copies_match_grouping_by_text(docs, empty, largest):
    groups = defaultdict(list)
    for k, text in enumerate(TEXTS):
        groups[text or ""].append(k)
    found = by_id(exact_dedup.find_copies(docs, keep_largest=largest, fan_in=2))
    for text, ids in groups.items():
        keep = max(ids) if largest else min(ids)
        for k in ids:
            row = found[k]
            assert (row["keep_id"], row["group_size"], row["kept"]) == (keep, len(ids), k == keep)
            assert row["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert exact_dedup.find_copies(empty).count() == 0
    assert exact_dedup.drop_copies(docs).columns == docs.columns
    assert exact_dedup.drop_copies(docs).count() == len(groups)


def test_near_copies_match_pairwise_similarity(docs, empty):
    sets = {}
    for k, text in enumerate(TEXTS):
        words = WORD.findall(text or "")
        if words:
            sets[k] = frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))
    found = by_id(near_join.find_near_copies(docs))
    for k, own in sets.items():
        others = {s for s in sets.values() if s != own and len(s & own) >= 0.8 * len(s | own)}
        assert found[k]["n_links"] == len(others)
    assert [found[k]["class_id"] for k in (0, 1, 2)] == [0, 0, 0]
    assert all(found[k]["kept"] for k in (5, 6, 7, 8))
    assert near_join.find_near_copies(empty).count() == 0


def test_near_copies_are_the_same_when_clusters_are_split_in_blocks(spark):
    # Made up: thirty versions of one text, each with another word changed.
    words = prose(4, 200).split()
    rows = [(k, " ".join([*words[: 6 * k], "changed", *words[6 * k + 1 :]])) for k in range(30)]
    versions = spark.createDataFrame(rows, "doc_id long, text string")
    whole = by_id(near_join.find_near_copies(versions))
    split = by_id(near_join.find_near_copies(versions, block_texts=7))
    assert whole == split
    assert {row["n_links"] for row in whole.values()} == {29}


def test_near_copies_count_repeated_rows_once(spark):
    words = [f"w{k}" for k in range(60)]
    one, two = " ".join(words), " ".join([*words, "end"])
    # Made-up rows: identifier 1 comes three times, and once more with a text of its own.
    rows = [(1, one), (1, one), (1, one), (2, two), (1, "some other words without any likeness")]
    found = near_join.find_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["class_id"], r["n_links"], r["kept"]) for r in found) == [
        *[(1, 1, 1, True)] * 4, (2, 1, 1, False),
    ]


def test_repeated_passages_match_a_scan_of_all_windows(docs, empty):
    found = by_id(repeated_passages.find_repeats(docs))
    first = {}
    for k, text in enumerate(TEXTS):
        data = (text or "").encode()
        gone = bytearray(len(data))
        own = {data[i : i + 50]: None for i in range(len(data) - 49)}
        for i in range(len(data) - 49):
            if data[i : i + 50] in first:
                gone[i : i + 50] = b"\1" * 50
        first.update(own)
        kept = bytes(c for c, flag in zip(data, gone, strict=True) if not flag)
        runs = len([run for run in bytes(gone).split(b"\0") if run])
        row = found[k]
        assert (row["n_bytes"], row["n_removed"], row["n_spans"]) == (len(data), sum(gone), runs)
        assert row["kept_sha256"] == hashlib.sha256(kept).hexdigest()
    assert repeated_passages.find_repeats(empty).count() == 0


def test_repeated_passages_with_missing_and_repeated_identifiers(spark):
    passage, other = prose(11, 40), prose(12, 60)
    rows = [(None, f"last_{passage}"), (7, passage), (7, f"{other} {passage}"), (9, other), (9, other), (3, None)]
    found = repeated_passages.find_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    removed = sorted((row["doc_id"] or 0, row["n_bytes"], row["n_removed"]) for row in found)
    sizes = [len(text or "") for _, text in rows]
    expected = [
        (0, sizes[0], len(passage)), (3, 0, 0), (7, sizes[1], 0), (7, sizes[2], 0), (9, sizes[3], sizes[3]), (9, sizes[4], sizes[4]),
    ]
    assert removed == sorted(expected)


def test_mix_reaches_its_targets(docs, empty):
    plan = mixing.plan_mix(docs, block_words=4).collect()
    taken, target = Counter(), {}
    for row in plan:
        assert 0 <= row["taken"] <= 2 * row["size"]
        taken[row["source_size"]] += row["taken"]
        target[row["source_size"]] = row["target"]
    assert all(abs(taken[s] - target[s]) <= 4 for s in target)
    mixed = mixing.mix_documents(docs, block_words=4)
    assert mixed.columns == docs.columns
    assert sum(len(WORD.findall(row["text"])) for row in mixed.collect()) == sum(taken.values())
    assert mixing.plan_mix(empty).count() == 0


def test_mix_reaches_its_targets_over_many_small_shards(spark):
    rows = [(k, prose(k, 5 if k < 300 else 40), "short" if k < 300 else "long") for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for shard_rows in (1, 7, 1000):
        plan = mixing.plan_mix(docs, weights=(3, 1), share=0.75, shard_rows=shard_rows).collect()
        taken, target = Counter(), {}
        for row in plan:
            assert 0 <= row["taken"] <= 2 * row["size"]
            taken[row["source_size"]] += row["taken"]
            target[row["source_size"]] = row["target"]
        assert taken == {size: round(words) for size, words in target.items()}


def test_shards_get_blocks_by_highest_quotients(spark):
    sizes = [1000, 3, 410, 95, 41, 777, 8, 8]
    rows = [("a", k, size, sum(sizes), 1600.0) for k, size in enumerate(sizes)]
    cells = spark.createDataFrame(rows, "source string, shard long, cell_size long, source_size long, target double")
    quotas = {row["shard"]: row["cell_words"] for row in mixing.shard_quotas(cells, 16, 2).collect()}
    quotients = sorted(((size / (2 * k - 1), -shard) for shard, size in enumerate(sizes) for k in range(1, 101)), reverse=True)
    won = Counter(-shard for _, shard in quotients[:100])
    assert quotas == {shard: 16 * won[shard] for shard in range(len(sizes))}


def test_packing_holds_every_token_once(docs, empty):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    pieces = packing.pack_documents(docs, packing.default_vocabulary(), pack_bytes=100_000).collect()
    sequences, documents = defaultdict(list), defaultdict(list)
    for row in pieces:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
        documents[row["doc_id"]].append(row)
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end and length > 0
            end += length
        assert end <= 1024
    for k, text in enumerate(TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        end = 0
        for row in sorted(documents[k], key=lambda row: row["start"]):
            piece = ids[row["start"] : row["start"] + row["length"]]
            assert row["start"] == end and row["doc_tokens"] == len(ids)
            assert row["ids_crc32"] == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in piece))
            end += row["length"]
        assert end == len(ids)
    assert packing.pack_documents(empty, packing.default_vocabulary()).count() == 0


def test_packing_pads_only_the_last_window_of_a_pack(spark):
    rows = [(k, prose(k, 20 + k * 37 % 400), "abc"[k % 3]) for k in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    pieces = packing.pack_documents(docs, packing.default_vocabulary(), pack_bytes=60_000).collect()
    filled = Counter()
    for row in pieces:
        filled[row["sequence_id"]] += row["length"]
    packs = {number >> 32 for number in filled}
    assert len(packs) > 2
    assert sum(tokens < 1024 for tokens in filled.values()) <= len(packs)


def test_packing_encodes_marks_and_long_runs_of_spaces(spark):
    tokenizer = Tokenizer.from_file(packing.default_vocabulary())
    # Made up: the text of a special token, long runs of white space, unusual spaces.
    texts = ["one<|endoftext|> two", "a" + " " * 1_000_000 + "b", "\n" * 1_000_000, "a\u00a0 b \u3000\tc\x1c d's  e\n"]
    texts += [" it's we'll x5y caf\u00e9, n\u00bd5 (two)%% 'S\n\n  Word.<|endoftext|>! '", "'s 'll.x"]
    docs = spark.createDataFrame([(k, text, "a") for k, text in enumerate(texts)], "doc_id long, text string, source string")
    pieces = packing.pack_documents(docs, packing.default_vocabulary(), window=2_000_000).orderBy("doc_id", "start").collect()
    for k, text in enumerate(texts):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        own = [row for row in pieces if row["doc_id"] == k]
        assert sum(row["length"] for row in own) == len(ids)
        for row in own:
            piece = ids[row["start"] : row["start"] + row["length"]]
            assert row["doc_tokens"] == len(ids)
            assert row["ids_crc32"] == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in piece))


def test_windows_keep_the_mixture_level():
    queues = [[(k, 100) for k in range(300)], [(1000 + k, 700) for k in range(14)]]
    served = Counter()
    for document, _, length, number, _ in packing.fill_windows(queues, [0.75, 0.25], [0, 0], 1024):
        served[document >= 1000] += length
        if number < 35:
            assert abs(served[True] - 0.25 * (number + 1) * 1024) < 1100


def test_shards_are_whole_and_numbered_without_gaps(docs, empty):
    rows = sharding.assign_shards(docs, shards=3).collect()
    slots = defaultdict(list)
    for row in rows:
        slots[row["shard"]].append(row["slot"])
        assert row["size"] == len((TEXTS[row["doc_id"]] or "").encode()) + 1
    assert all(sorted(numbers) == list(range(len(numbers))) for numbers in slots.values())
    assert len(rows) == len(TEXTS)
    assert sharding.assign_shards(empty).count() == 0


def test_shards_balance_bytes_and_split_only_what_exceeds_a_shard(spark):
    # A text with 11% of the bytes fits a shard; one on 30% does not.
    rows = [(k, "fits a shard" if k % 10 == 0 else "is too much" if k % 3 == 1 else f"text {k:05d}") for k in range(6000)]
    placed = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts, sizes, shards = dict(rows), Counter(), defaultdict(set)
    assert sorted(r["doc_id"] for r in placed) == [k for k, _ in rows]
    for r in placed:
        text = texts[r["doc_id"]]
        assert (r["text_crc32"], r["size"]) == (zlib.crc32(text.encode()), len(text.encode()) + 1)
        sizes[r["shard"]] += r["size"]
        shards[text].add(r["shard"])
    assert max(sizes.values()) < 1.02 * min(sizes.values()) and len(sizes) == 8
    assert {text for text, own in shards.items() if len(own) > 1} == {"is too much"}


def test_quality_counts_and_rules(spark, docs, empty):
    found = by_id(quality_rules.measure(docs))
    for k, text in enumerate(TEXTS):
        words = WORD.findall(text or "")
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        times = Counter(windows)
        repeated = {i + j for i, window in enumerate(windows) if times[window] > 1 for j in range(5)}
        row = found[k]
        assert (row["n_words"], row["n_repeat_words"]) == (len(words), len(repeated))
        assert row["word_chars"] == sum(map(len, words))
    # Made up: bad texts are full of symbols.
    rows = [(k, prose(k, 40).replace(" ", " ### " if k % 3 == 0 else " "), int(k % 3 > 0)) for k in range(300)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    judged = quality_rules.judge_quality(labelled, labelled.select("doc_id", "quality")).collect()
    assert all(row["kept"] == (row["doc_id"] % 3 > 0) for row in judged)
    assert quality_rules.judge_quality(empty, labelled).count() == 0


def test_toxicity_on_held_out_documents(spark, empty):
    # Made up: "vile" words in one part of the documents.
    rows = [(k, prose(k, 50) + (" vilething vileness vilely" if k % 4 == 0 else ""), int(k % 4 == 0), k % 2) for k in range(400)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, toxic int, junk int")
    chain = toxicity.train_chain(texts, texts.where("doc_id < 200").drop("text"), ("junk", "toxic"))
    scored = texts.where("doc_id >= 200").select("toxic", chain.probabilities(F.col("text"))["toxic"].alias("p")).collect()
    assert sum((row["p"] > 0.5) == bool(row["toxic"]) for row in scored) >= 0.98 * len(scored)
    unlabelled = toxicity.train_chain(empty, texts.limit(0), ("junk", "toxic"))
    assert all(row[0] <= 0.5 for row in texts.select(unlabelled.probabilities(F.col("text"))["toxic"]).collect())


def test_url_rules_and_reputation(spark):
    cases = {
        "http://Sub.Example.NET/en/x?q": ("sub.example.net", "/en/x", "example.net/en/", "allow"),
        "https://example.net/de/": ("example.net", "/de/", "net/", "block"),
        "https://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "https://example.com/de/a#b": ("example.com", "/de/a", "example.com/de/", "block"),
        "https://bad.org": ("bad.org", "", None, "block"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(k, url) for k, url in enumerate(cases)], "page_id long, url string")
    outcomes = spark.createDataFrame(
        [("http://bad.org/", 0)] * 60 + [(f"http://fine{k % 9}.com/", 1) for k in range(200)], "url string, good int"
    )
    rows = {row["page_id"]: row for row in url_filter.filter_urls(pages, outcomes).collect()}
    for k, expected in enumerate(cases.values()):
        assert tuple(rows[k][name] for name in ("host", "path", "rule", "verdict")) == expected
    assert url_filter.filter_urls(pages, outcomes.limit(0)).count() == len(cases)


def test_main_text_leaves_out_what_surrounds_the_article():
    page = (
        "<header>Site <a href=x>Home</a></header><div class='content-with-sidebar'><article><h1>Ti&amp;tle</h1>"
        "<p>One <b>two</b>three.<p>Four<br>five<div class='comments'><p>A long comment by a reader who likes it.</div>"
        "<form>Mail <input></form></article><aside>More</aside></div><div id='cookie-notice'>We use cookies</div>"
        "<script>var t='</p>'</script><footer>c</footer>"
    )
    assert html_text.main_text(page) == "Ti&tle One twothree. Four five"
    assert html_text.main_text("") == html_text.main_text("<nav><a>x</a>") == ""
    assert html_text.main_text("<article><p>cut off <b").split() == ["cut", "off"]


def test_main_text_keeps_short_blocks_outside_boilerplate():
    page = "<nav><a href=x>Home</a></nav><div><p>Closed today.</p><p>Back on Monday.</p></div><footer>c</footer>"
    assert html_text.main_text(page) == "Closed today. Back on Monday."
    page = "<ul><li>Milk<li><a href=x>More offers</a><li>Eggs</ul>"
    assert html_text.main_text(page) == "Milk Eggs"


def test_main_text_keeps_content_beside_a_sidebar():
    story = prose(4, 200)
    for names in ("class='content has-sidebar'", "class='content sidebar-right'", "id=content class=sidebar-left", "class=with-sidebar"):
        page = f"<div {names}>{story}<div class='sidebar'>Most read</div></div><div class='main-nav'>All topics</div>"
        assert html_text.main_text(page) == story


def test_minimum_cut_follows_strong_neighbours():
    assert html_text.content_side([5.0, -0.5, 5.0, -9.0], [(0, 1, 1.0), (1, 2, 1.0), (2, 3, 1.0)]) == {0, 1, 2}


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<article>One <svg/> two <svg><text>x</text></svg>three</article>", "One two three"),
        ("<article><p data=x's>One</p><p>It's two</p></article>", "One It's two"),
        ("<p class='ad'>Buy<div>The article</div>", "The article"),
        ("<ul><li class=promo><p>Buy<li>Milk</ul>", "Milk"),
        ("<div class='ad-free'>The article</div>", "The article"),
        ("<div data-class='ad' title='class=ad'>The article</div>", "The article"),
        ("<a href=/x/><h3>Other story</h3></a><p>The article</p>", "The article"),
        ("<p>Read <a href=x>this</p><p>The article goes on</p>", "Read this The article goes on"),
    ],
)
def test_main_text_of_loosely_written_pages(page, text):
    assert html_text.main_text(page) == text


def test_minimum_cut_matches_all_labellings():
    rng = random.Random(4)
    for _ in range(400):
        n = rng.randint(1, 8)
        evidence = [rng.randint(-6, 6) / 2 for _ in range(n)]
        edges = [(a, b, rng.choice([0.5, 1.0, 2.0])) for a, b in itertools.combinations(range(n), 2) if rng.random() < 0.5]
        costs = {}
        for labels in itertools.product([False, True], repeat=n):
            cost = sum(abs(e) for e, content in zip(evidence, labels, strict=True) if content != (e > 0))
            costs[labels] = cost + sum(w for a, b, w in edges if labels[a] != labels[b])
        best = min(costs, key=lambda labels: (costs[labels], sum(labels)))
        assert html_text.content_side(evidence, edges) == {k for k in range(n) if best[k]}


def test_main_text_of_a_page_of_many_blocks():
    linked = "<p>Some words <a href=x>and a link</a></p>"
    started = time.process_time()
    # On their own such blocks are menus; between blocks of the text they belong to it.
    assert html_text.main_text("<div>" + linked * 50_000 + "</div>") == ""
    text = html_text.main_text("<div><p>The text.</p>" + (linked + "<p>The text.</p>") * 50_000 + "</div>")
    assert text == "The text." + " Some words and a link The text." * 50_000
    assert time.process_time() - started < 60
