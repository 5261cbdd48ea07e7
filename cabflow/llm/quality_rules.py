"""Quality rules learned as a decision list of threshold conjunctions.

Every text is measured once by SQL expressions. From labelled documents sequential
covering learns rules for the bad ones: a conjunction grows by the threshold that gains
most information on two thirds of the labels, is pruned to the prefix that separates best
on the last third, and the rows it covers leave the table before the next rule. The list
becomes one ordered CASE expression.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm.common import read_table, stored, text_or_empty, words

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5

# What the rules look at: rates per word or per letter, so that long texts are not worse.
FEATURES = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "letters_per_word": "word_chars / greatest(n_words, 1)",
    "exclamations_per_word": "n_exclamations / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "words": "cast(n_words as double)",
}


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row."""
    return F.transform(F.array(value), body)[0]


def _count(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _repeated_words(all_words: Column) -> Column:
    """Words inside the windows of five words that occur twice or more in the text."""
    starts = F.sequence(F.lit(0), F.size(all_words) - WINDOW_WORDS)
    windows = F.transform(starts, lambda i: F.xxhash64(*[F.get(all_words, i + k) for k in range(WINDOW_WORDS)]))

    def covered(positions: Column) -> Column:
        gaps = F.transform(
            positions, lambda at, k: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get(positions, k + 1) - at, F.lit(WINDOW_WORDS)))
        )
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    def repeated(ordered: Column) -> Column:
        alike = F.filter(
            ordered,
            lambda window, k: F.coalesce(window["hash"] == F.get(ordered, k - 1)["hash"], F.lit(False))
            | F.coalesce(window["hash"] == F.get(ordered, k + 1)["hash"], F.lit(False)),
        )
        return _let(F.sort_array(F.transform(alike, lambda window: window["at"])), covered)

    def count(hashes: Column) -> Column:
        placed = F.transform(hashes, lambda value, at: F.struct(value.alias("hash"), at.alias("at")))
        distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(distinct, 0).otherwise(_let(F.sort_array(placed), repeated))

    return F.when(F.size(all_words) <= WINDOW_WORDS, 0).otherwise(_let(windows, count))


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document the counts that the rules use; a NULL text has no words."""
    text = F.col("text")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    counts = _let(
        words(text),
        lambda found: F.struct(
            F.size(found).alias("n_words"),
            F.length(F.array_join(found, "")).alias("word_chars"),
            _repeated_words(found).alias("n_repeat_words"),
        ),
    )
    line_counts = _let(
        lines,
        lambda found: F.struct(
            F.size(found).alias("n_lines"), (F.size(found) - F.size(F.array_distinct(found))).alias("n_dup_lines")
        ),
    )
    return (
        docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
        .select(
            "id",
            counts.alias("w"),
            line_counts.alias("l"),
            _count(text, SYMBOLS).alias("n_symbols"),
            _count(text, "!").alias("n_exclamations"),
            F.length(F.regexp_replace(text, r"\P{Lu}+", "")).alias("n_capitals"),
        )
        .select(F.col("id").alias(id_col), "w.*", "l.*", "n_symbols", "n_exclamations", "n_capitals")
    )


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value > self.threshold if self.above else value <= self.threshold


def _gain(bad: float, good: float, bad_before: float, good_before: float) -> float:
    """Information gained about the bad rows by narrowing a rule to those covered."""
    if not bad:
        return 0.0
    return bad * (log2(bad / (bad + good)) - log2(bad_before / (bad_before + good_before)))


def _grow(rows: DataFrame, cuts: dict[str, list[float]], longest: int) -> list[Condition]:
    rule: list[Condition] = []
    for _ in range(longest):
        pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("f"), F.col(f"{f}_bin").alias("bin")) for f in cuts]))
        counts = rows.select(pairs.alias("at"), "bad", "n").groupBy("at.f", "at.bin")
        table: dict[str, dict[int, tuple[int, int]]] = {f: {} for f in cuts}
        for row in counts.agg(F.sum("bad").alias("bad"), F.sum("n").alias("n")).collect():
            table[row["f"]][row["bin"]] = (row["bad"], row["n"] - row["bad"])
        bad_all, good_all = (sum(c[k] for c in next(iter(table.values())).values()) for k in (0, 1))
        if not bad_all or not good_all:
            break
        best, chosen = 0.0, None
        for feature, bins in table.items():
            bad = good = 0
            for number, threshold in enumerate(cuts[feature]):
                more = bins.get(number, (0, 0))
                bad, good = bad + more[0], good + more[1]
                for above, b, g in ((False, bad, good), (True, bad_all - bad, good_all - good)):
                    gain = _gain(b, g, bad_all, good_all)
                    if gain > best + 1e-9:
                        best, chosen = gain, Condition(feature, above, threshold)
        if chosen is None:
            break
        rule.append(chosen)
        rows = rows.where(_in_bins([chosen], cuts))
    return rule


def _in_bins(rule: list[Condition], cuts: dict[str, list[float]]) -> Column:
    """The rule on the binned table; a value's bin is the number of thresholds below it."""
    held = F.lit(True)
    for condition in rule:
        number = cuts[condition.feature].index(condition.threshold)
        value = F.col(f"{condition.feature}_bin")
        held = held & (value > number if condition.above else value <= number)
    return held


def _bin(feature: str, thresholds: list[float]) -> Column:
    below = F.filter(F.array(*map(F.lit, thresholds)), lambda threshold: threshold < F.col(feature))
    return F.size(below).alias(f"{feature}_bin")


def learn_rules(
    measured: DataFrame, max_rules: int = 8, longest: int = 3, bins: int = 24, least_precision: float = 0.9
) -> list[list[Condition]]:
    """Rules that tell bad documents, most useful first.

    ``measured`` has the counts of :func:`measure` and ``bad`` (0 or 1). All labelled rows take
    part: they are counted per combination of bins, and only those counts are scanned again.
    A rule is accepted while at least ``least_precision`` of what it covers is bad.
    """
    features = measured.select(F.xxhash64("*").alias("fold"), "bad", *[F.expr(e).alias(f) for f, e in FEATURES.items()])
    points = [k / bins for k in range(1, bins)]
    found = features.agg(
        *[F.percentile_approx(F.when(F.col("bad") == kind, F.col(f)), points).alias(f"{f}_{kind}") for f in FEATURES for kind in (0, 1)]
    ).first()
    cuts = {f: sorted({*(found[f"{f}_0"] or []), *(found[f"{f}_1"] or [])}) for f in FEATURES}
    cuts = {f: thresholds for f, thresholds in cuts.items() if thresholds}
    if not cuts:
        return []
    binned = [_bin(f, thresholds) for f, thresholds in cuts.items()]
    names = [f"{f}_bin" for f in cuts]
    grown = (F.pmod("fold", F.lit(3)) > 0).alias("grown")
    rows = features.select(grown, "bad", *binned).groupBy("grown", *names)
    rows = stored(rows.agg(F.sum("bad").alias("bad"), F.count("*").alias("n")), "labelled-bins")
    rules: list[list[Condition]] = []
    for _ in range(max_rules):
        rule = _grow(rows.where("grown"), cuts, longest)
        if not rule:
            break
        prefixes = [F.when(_in_bins(rule[:k], cuts), 1).otherwise(0) for k in range(1, len(rule) + 1)]
        sums = [F.sum(held * F.col(c)) for held in prefixes for c in ("bad", "n")]
        counts = rows.where("not grown").agg(*sums).first()
        worth = [(2 * counts[2 * k] - counts[2 * k + 1]) / counts[2 * k + 1] if counts[2 * k + 1] else -1 for k in range(len(rule))]
        length = worth.index(max(worth))
        if worth[length] < 2 * least_precision - 1:
            break
        rules.append(rule[: length + 1])
        rows = rows.where(~_in_bins(rules[-1], cuts))
    return rules


def rule_number(rules: list[list[Condition]]) -> Column:
    """Number of the first rule that holds, from 1; NULL if none does."""
    decision = F.lit(None).cast("int")
    for number in range(len(rules), 0, -1):
        held = F.lit(True)
        for condition in rules[number - 1]:
            held = held & condition.column()
        decision = F.when(held, number).otherwise(decision)
    return decision


def judge_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's counts and verdict.

    ``labels`` has ``id_col`` and ``quality`` (1 good, 0 bad); other values are ignored. A document
    fails at the base when it has fewer than 10 words or more than a fifth of them in
    repeated windows; otherwise the learned list decides, and without labels keeps it.
    """
    measured = stored(measure(docs, id_col, text_col), "text-counts")
    known = labels.where("quality in (0, 1)").select(F.col(id_col), (1 - F.col("quality")).alias("bad"))
    rules = learn_rules(measured.join(known, id_col).drop(id_col))
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return measured.withColumn("rule", rule_number(rules)).select(
        id_col,
        *[F.col(name).cast("long").alias(name) for name in counts],
        base_failed.alias("base_failed"),
        (~base_failed & F.col("rule").isNull()).alias("kept"),
        "rule",
    )


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality verdict of every document, by rules learned from the labelled ones."""
    return judge_quality(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"))
