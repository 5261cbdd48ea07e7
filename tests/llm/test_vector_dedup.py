"""Near-duplicate vectors against all pairs."""

import math

import numpy as np
import pytest

from cabflow.llm import vector_dedup

SCHEMA = "vec_id long, embedding array<float>, n_links string"


def brute_links(vectors, threshold=0.95):
    """(n_links, component) per identifier of a dictionary of vectors."""
    usable = {
        k: np.array(v, dtype=np.float64) for k, v in vectors.items()
        if v and all(x is not None and math.isfinite(x) for x in v) and any(v)
    }
    ids = sorted(usable)
    units = np.stack([usable[k] / np.linalg.norm(usable[k]) for k in ids])
    linked = units @ units.T >= threshold
    np.fill_diagonal(linked, False)
    labels = np.array(ids)
    while True:
        least = np.array([min(own, labels[row].min(initial=own)) for own, row in zip(labels, linked)])
        if (least == labels).all():
            break
        labels = least
    found = {k: (int(row.sum()), int(label)) for k, row, label in zip(ids, linked, labels)}
    return {k: found.get(k, (0, k)) for k in vectors}


def made_up_vectors(count: int, spread: float):
    random = np.random.default_rng(5)
    centres = random.standard_normal((count // 8, 32))
    vectors = np.repeat(centres, 8, axis=0) + spread * random.standard_normal((len(centres) * 8, 32))
    vectors[:40] = vectors[0] + 0.05 * random.standard_normal((40, 32))
    vectors[200:230] = vectors[200]
    return {k * 7 % 100_003: row.astype(np.float32).tolist() for k, row in enumerate(vectors)}


@pytest.mark.parametrize("block", [4096, 10])
def test_links_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vector_dedup, "BLOCK", block)
    vectors = made_up_vectors(1600, 0.12)
    vectors |= {200_001: None, 200_002: [0.0] * 32, 200_003: [None] + [1.0] * 31, 200_004: [float("nan")] * 32, 200_005: []}
    rows = spark.createDataFrame([(k, v, "x") for k, v in vectors.items()], SCHEMA).repartition(6)
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in vector_dedup.near_vectors(rows).collect()}
    assert got == {k: (n, label, k == label) for k, (n, label) in brute_links(vectors).items()}


def test_repeated_identifiers_and_empty_tables(spark):
    rows = [(1, [1.0, 0.0], ""), (1, [1.0, 0.0], ""), (2, [0.0, 1.0], ""), (2, [-1.0, 0.0], ""), (3, [2.0, 0.0], "")]
    got = vector_dedup.near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(r["vec_id"] for r in got) == [1, 1, 2, 2, 3]
    assert {(r["n_links"], r["component_id"]) for r in got if r["vec_id"] != 2} == {(1, 1)}
    assert vector_dedup.near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_pairs_at_the_threshold_are_found(spark):
    random = np.random.default_rng(9)
    one = random.standard_normal((6000, 64))
    one /= np.linalg.norm(one, axis=1)[:, None]
    side = random.standard_normal(one.shape)
    side -= (side * one).sum(axis=1)[:, None] * one
    side /= np.linalg.norm(side, axis=1)[:, None]
    other = 0.951 * one + math.sqrt(1 - 0.951**2) * side
    rows = [(k, row.tolist(), "") for k, row in enumerate(np.concatenate([one, other]))]
    links = vector_dedup.near_vectors(spark.createDataFrame(rows, SCHEMA)).where("n_links > 0").count()
    assert links >= 0.97 * len(rows)
