"""Toxicity by a classifier chain over labelled categories.

The categories are label columns, predicted one after the other by linear models over
word stems; every model after the first also sees the probabilities of the categories
before it. While the chain is trained, those probabilities are out-of-fold predictions,
so a later model meets them as it will on new text. Training takes a bounded number of
labelled documents; scoring runs over all texts in Arrow batches.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm.common import read_table, stored, text_or_empty

_LETTERS = re.compile(r"[^\W\d_]+")


def stem_rates(text: str) -> dict[str, float]:
    """How often each first four and first six letters of a word occur in a text.

    Stems catch inflected and compounded forms that no labelled text holds. Counts are
    divided by the square root of the number of words, about the spread that chance alone
    gives them in a text of that length.
    """
    words = _LETTERS.findall(text.lower())
    rates: Counter[str] = Counter()
    for word, count in Counter(words).items():
        rates[word[:4]] += count
        rates["+" + word[:6]] += count
    scale = len(words) ** 0.5
    return {stem: count / scale for stem, count in rates.items()}


@dataclass
class LinearModel:
    """Log-odds of one category: stem weights, weights of earlier categories, intercept."""

    stems: np.ndarray
    earlier: np.ndarray
    intercept: float

    def probability(self, stem_sums: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        odds = stem_sums + earlier @ self.earlier + self.intercept
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def fit_linear(bags: np.ndarray, earlier: np.ndarray, target: np.ndarray, penalty: float, steps: int) -> LinearModel:
    """Logistic regression with a squared penalty, by accelerated gradient steps.

    Inputs are standardised while training, so that rare stems are learned as fast as
    common ones; the returned weights apply to the inputs as they are.
    """
    inputs = np.hstack([bags, earlier]).astype(np.float32)
    middle = inputs.mean(axis=0) if len(inputs) else np.zeros(inputs.shape[1], np.float32)
    spread = np.maximum(inputs.std(axis=0), 1e-3) if len(inputs) else np.ones(inputs.shape[1], np.float32)
    inputs = np.hstack([(inputs - middle) / spread, np.ones((len(bags), 1), np.float32)])
    shrink = np.full(inputs.shape[1], penalty, np.float32)
    shrink[-1] = 0
    # The largest curvature, by a few power iterations, sets the step.
    probe = np.ones(inputs.shape[1], np.float32)
    for _ in range(10):
        probe = inputs.T @ (inputs @ probe)
        size = float(np.linalg.norm(probe)) or 1.0
        probe /= size
    step = 1 / (size / (4 * max(1, len(inputs))) + penalty)
    weights = ahead = np.zeros(inputs.shape[1], np.float32)
    for k in range(steps):
        error = 1 / (1 + np.exp(-np.clip(inputs @ ahead, -30, 30))) - target
        moved = ahead - step * (inputs.T @ error.astype(np.float32) / max(1, len(inputs)) + shrink * ahead)
        ahead = moved + k / (k + 3) * (moved - weights)
        weights = moved
    plain = weights[:-1] / spread
    split = bags.shape[1]
    return LinearModel(plain[:split], plain[split:], float(weights[-1] - plain @ middle))


@dataclass
class ToxicityChain:
    """A trained chain: the stems it knows and one model per category, in order."""

    categories: Sequence[str]
    stems: Sequence[str]
    models: Sequence[LinearModel]

    def probabilities(self, text: Column) -> Column:
        """A struct with the probability of every category, each given those before it."""
        number_of = {stem: k for k, stem in enumerate(self.stems)}
        weights = np.array([model.stems for model in self.models], dtype=float).reshape(len(self.models), -1).T
        models, categories = self.models, self.categories

        @F.pandas_udf(", ".join(f"`{name}` double" for name in categories))
        def score(texts: pd.Series) -> pd.DataFrame:
            sums = np.zeros((len(texts), len(models)))
            for row, text in enumerate(texts):
                for stem, rate in stem_rates(text).items():
                    if stem in number_of:
                        sums[row] += rate * weights[number_of[stem]]
            found = np.zeros((len(texts), 0))
            for k, model in enumerate(models):
                found = np.column_stack([found, model.probability(sums[:, k], found)])
            return pd.DataFrame(found, columns=list(categories))

        return score(text)


def _telling_stems(examples: DataFrame, categories: Sequence[str], most: int) -> list[str]:
    """For each category the ``most`` stems most associated with it, by the chi-squared statistic."""
    totals = examples.agg(F.count("*").alias("n"), *[F.sum(F.col(c).cast("double")).alias(c) for c in categories]).first()
    counts = examples.select(F.explode(F.map_keys("stems")).alias("stem"), *categories).groupBy("stem")
    counts = counts.agg(F.count("*").alias("n"), *[F.sum(F.col(c).cast("double")).alias(c) for c in categories])
    counts = stored(counts, "stem-counts")
    telling: dict[str, None] = {}
    for category in categories:
        expected = F.col("n") * F.lit((totals[category] or 0.0) / max(1, totals["n"]))
        spread = expected * (1 - F.col("n") / F.lit(totals["n"] + 1.0)) + 1e-9
        strongest = counts.orderBy(((F.col(category) - expected) ** 2 / spread).desc(), "stem").limit(most)
        telling.update((row["stem"], None) for row in strongest.select("stem").collect())
    return list(telling)


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    id_col: str = "doc_id",
    text_col: str = "text",
    max_examples: int = 10_000,
    max_stems: int = 100,
    folds: int = 3,
    penalty: float = 1e-3,
    steps: int = 200,
) -> ToxicityChain:
    """Train a chain on labelled documents.

    ``labels`` has ``id_col`` and a 0/1 column per category; rows with a NULL there are not
    used. Training takes at most ``max_examples`` labelled documents, chosen by a hash of
    their identifier, and ``max_stems`` stems per category, so what the driver holds is bounded. Without
    usable labels every probability is one half or less and nothing counts as toxic.
    """
    order = F.xxhash64(F.col(id_col))
    labelled = labels.select(F.col(id_col).alias("id"), order.alias("order"), *categories).dropna()
    labelled = labelled.orderBy("order", "id", *categories).limit(max_examples)
    texts = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    examples = texts.join(F.broadcast(labelled), "id")
    stems_column = F.udf(stem_rates, "map<string,double>", useArrow=True)("text").alias("stems")
    examples = stored(examples.select("id", "order", *categories, stems_column), "toxicity-examples")
    stems = _telling_stems(examples, categories, max_stems)
    known = F.map_filter("stems", lambda stem, _: stem.isin(stems))
    rows = examples.orderBy("order", "id").select(*categories, known.alias("stems")).toPandas()
    number_of = {stem: k for k, stem in enumerate(stems)}
    bags = np.zeros((len(rows), len(stems)), np.float32)
    for row, rates in enumerate(rows["stems"]):
        for stem, rate in rates.items():
            bags[row, number_of[stem]] = rate
    fold = np.arange(len(rows)) % folds
    earlier = np.zeros((len(rows), 0), np.float32)
    models = []
    for k, category in enumerate(categories):
        target = rows[category].to_numpy(np.float32)
        models.append(fit_linear(bags, earlier, target, penalty, steps))
        if k + 1 < len(categories):
            held_out = np.zeros(len(rows), np.float32)
            for number in range(folds):
                mine = fold == number
                model = fit_linear(bags[~mine], earlier[~mine], target[~mine], penalty, steps)
                held_out[mine] = model.probability(bags[mine] @ model.stems, earlier[mine])
            earlier = np.column_stack([earlier, held_out])
    return ToxicityChain(tuple(categories), stems, models)


# Categories of the labelled documents, from the broadest to the one that decides.
CATEGORIES = ("junk", "toxic")


def _chain(spark: SparkSession, docs: DataFrame, source_dir: str) -> ToxicityChain:
    labels = read_table(spark, source_dir, "labels")
    labels = labels.select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")
    return train_chain(docs, labels, CATEGORIES)


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str, threshold: float = 0.5) -> DataFrame:
    """The documents whose probability of being toxic is not above ``threshold``; columns as they were.

    A NULL or empty text is scored by the intercepts alone. Repeated rows get equal verdicts.
    """
    probability = _chain(spark, docs, source_dir).probabilities(text_or_empty("text"))["toxic"]
    return docs.where(probability <= threshold)


def toxic_documents(spark: SparkSession, source_dir: str, threshold: float = 0.5) -> DataFrame:
    """Every document with its category probabilities, its verdict and whether it is kept."""
    docs = read_table(spark, source_dir, "documents")
    scored = docs.select("doc_id", _chain(spark, docs, source_dir).probabilities(text_or_empty("text")).alias("p"))
    toxic = F.col("p.toxic") > threshold
    return scored.select(
        "doc_id",
        F.col("p.junk").alias("junk_probability"),
        F.col("p.toxic").alias("toxic_probability"),
        toxic.alias("toxic"),
        (~toxic).alias("kept"),
    )
