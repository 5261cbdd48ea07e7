"""Operators without a SQL statement, checked against brute-force versions."""

import random

import numpy as np
from pyspark.sql import functions as F

from cabflow.operators.dedupe import drop_exact_duplicates, number_in_order
from cabflow.operators.graph import pagerank
from cabflow.operators.sketches import approx_quantiles, heavy_hitters
from cabflow.sources.storage import Workspace


def test_numbering_is_gap_free_in_position_order_across_buckets(spark):
    rng = random.Random(3)
    rows = []
    for f, file_name in enumerate(["a.parquet", "b.parquet"]):
        for r in range(0, 400, 1 + f):
            rows.append((f"g{r % 3}", file_name, r, rng.random()))
    df = spark.createDataFrame(rows, "grp string, _file string, _row long, x double")
    got = number_in_order(df, ["grp"], bucket_rows=16).collect()
    by_group = {}
    for row in sorted(rows, key=lambda t: (t[0], t[1], t[2])):
        by_group.setdefault(row[0], []).append((row[1], row[2]))
    expected = {(g, f, r): i + 1 for g, items in by_group.items() for i, (f, r) in enumerate(items)}
    assert {(r["grp"], r["_file"], r["_row"]): r["trip_id"] for r in got} == expected


def test_exact_duplicates_keep_first_position(spark):
    rows = [("x", 1.0, "f", 5), ("x", 1.0, "f", 2), ("y", float("nan"), "f", 3), ("y", float("nan"), "f", 1), (None, None, "f", 9), (None, None, "f", 4)]
    df = spark.createDataFrame(rows, "k string, v double, _file string, _row long")
    got = sorted((r["k"] or "", r["_row"]) for r in drop_exact_duplicates(df, ["k", "v"]).collect())
    assert got == [("", 4), ("x", 2), ("y", 1)]


def brute_pagerank(edges, damping=0.85):
    nodes = sorted({s for s, _, _ in edges} | {d for _, d, _ in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for s, d, x in edges:
        w[idx[s], idx[d]] += x
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
        r = (1 - damping) / n + damping * (p.T @ r + r[out == 0].sum() / n)
    return {node: r[idx[node]] for node in nodes}


def test_pagerank_matches_power_iteration(spark):
    # A made-up graph with a self-loop, a dangling node (5) and parallel edges.
    edges = [(1, 2, 3.0), (2, 3, 1.0), (3, 1, 2.0), (1, 1, 1.0), (2, 5, 4.0), (4, 2, 1.0), (1, 2, 1.0)]
    df = spark.createDataFrame(edges, "src long, dst long, weight double")
    scratch = Workspace.create(spark, "test-pagerank").path("pr")
    got = {r["node"]: r["rank"] for r in pagerank(df, scratch).collect()}
    expected = brute_pagerank(edges)
    assert set(got) == set(expected)
    for node, rank in expected.items():
        assert abs(got[node] - rank) / rank < 1e-6
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_heavy_hitters_exact_threshold(spark):
    rows = [(1, 1)] * 50 + [(1, 2)] * 30 + [(2, 2)] * 19 + [(3, 3)]
    df = spark.createDataFrame(rows, "a long, b long")
    got = {(r["a"], r["b"]): r["_n"] for r in heavy_hitters(df, ["a", "b"], 0.2).collect()}
    assert got == {(1, 1): 50, (1, 2): 30}


def test_quantiles_within_rank_error(spark):
    rng = random.Random(5)
    values = [rng.lognormvariate(2.5, 0.7) for _ in range(5000)]
    df = spark.createDataFrame([("z", v) for v in values], "g string, v double")
    row = approx_quantiles(df, ["g"], F.col("v"), [0.5, 0.9]).first()
    ordered = sorted(values)
    for q, got in ((0.5, row["_q0"]), (0.9, row["_q1"])):
        rank = ordered.index(got)
        assert abs(rank - q * len(values)) <= 0.01 * len(values)
    assert row["trips"] == 5000


def test_approx_distinct_trip_keys_within_five_percent(spark, sf001):
    from cabflow.plans.audits import approx_distinct_trip_keys_job
    from tests.conftest import duck_for

    got = {(r["service"], r["source_file"]): (r["rows"], r["approx_keys"]) for r in approx_distinct_trip_keys_job(spark, sf001).collect()}
    exact = duck_for(sf001).execute(
        "SELECT 'yellow', source_file, count(*), count(DISTINCT (VendorID, tpep_pickup_datetime)) FROM yellow_trips GROUP BY 2 "
        "UNION ALL SELECT 'green', source_file, count(*), count(DISTINCT (VendorID, lpep_pickup_datetime)) FROM green_trips GROUP BY 2"
    ).fetchall()
    assert len(exact) == len(got)
    for service, name, rows, keys in exact:
        got_rows, approx = got[(service, name)]
        assert got_rows == rows
        assert abs(approx - keys) <= 0.05 * keys


def test_approx_fare_quantiles_rank_error(spark, sf001):
    from cabflow.plans.core import fact_trips_from
    from cabflow.plans.reports import approx_fare_quantiles

    facts = fact_trips_from(spark, sf001)
    got = {(r["revenue_zone"], r["service_type"]): r for r in approx_fare_quantiles(facts).collect()}
    fares = {}
    for r in facts.select("pickup_zone", "service_type", "fare_amount").collect():
        fares.setdefault((r[0], r[1]), []).append(float(r[2]))
    assert set(fares) == set(got)
    for key, values in fares.items():
        values.sort()
        n = len(values)
        assert got[key]["trips"] == n
        for q, name in ((0.5, "median_fare"), (0.9, "p90_fare")):
            value = got[key][name]
            lo, hi = values.index(value), n - 1 - values[::-1].index(value)
            # Some rank holding the value lies within 1% of trips (at least one row) of q * n.
            target = q * n
            assert min(abs(r - target) for r in (lo, hi, min(max(target, lo), hi))) <= max(0.01 * n, 1)
