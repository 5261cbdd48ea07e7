"""Stored rows that do not repeat are neither sorted nor shuffled to settle those that do."""

import pytest
from pyspark.sql import functions as F

from cabflow.operators import dedupe
from cabflow.plans.incremental import resolve_survivors
from cabflow.plans.ingest import landed_rows
from cabflow.sources.landing import read_trips
from cabflow.sources.storage import Workspace


@pytest.fixture
def stored(spark):
    """Made-up rows: copies in two files, missing values, both zeros, and a frequent row."""
    nan = float("nan")
    rows = [("a", 1.0), ("a", 1.0), ("b", None), ("b", None), (None, 2.0), ("c", nan), ("c", nan), ("d", 0.0), ("d", -0.0), ("e", 5.0), ("z", -0.0)]
    rows = [(k, v, f"f{i % 2}", i) for i, (k, v) in enumerate(rows)] + [("hot", 1.0, "f1", i) for i in range(11, 300)]
    path = Workspace.create(spark, "test-repeats").path("rows")
    spark.createDataFrame(rows, "k string, v double, _file string, _row long").write.parquet(path)
    return spark.read.parquet(path)


def as_text(df):
    return sorted(str(tuple(row)) for row in df.collect())


def test_first_copies_are_those_of_a_grouping_of_all_rows(stored):
    expected = dedupe.drop_exact_duplicates(stored, ["k", "v"])
    assert as_text(dedupe.first_copies(stored, ["k", "v"])) == as_text(expected)


@pytest.mark.parametrize("max_hashes", [0, 100])
def test_every_row_is_in_one_part(stored, max_hashes):
    alone, repeated = dedupe.split_by_repeats(stored, ["k", "v"], max_hashes)
    assert as_text(alone.union(repeated)) == as_text(stored)
    assert {r["k"] for r in alone.collect()} == ({None, "e", "z"} if max_hashes else set())


def test_first_per_key_is_the_rank_over_all_rows(stored):
    expected = dedupe.rank_first(stored, ["k"], [F.col("_row")])
    assert as_text(dedupe.first_per_key(stored, ["k"], [F.col("_row")])) == as_text(expected)


def test_single_rows_pass_beside_the_grouping_and_the_ranking(spark, sf0001, stored):
    landed = landed_rows(read_trips(spark, sf0001, "yellow", with_position=True), "yellow")
    trips = stored.select(F.lit("Yellow").alias("service_type"), F.col("k").alias("tripid"), F.col("_row").alias("_order"))
    for df in (landed, resolve_survivors(trips)):
        assert "LeftAnti, BuildRight" in df._jdf.queryExecution().executedPlan().toString()


def test_bucket_sizes_are_those_of_the_first_copies(stored):
    kept, sizes = dedupe.first_copies_and_sizes(stored, ["k", "v"], ["k"])
    assert as_text(sizes) == as_text(dedupe.bucket_sizes(kept, ["k"]))


def test_landing_moves_no_file_paths_with_the_rows(spark, sf0001):
    landed = landed_rows(read_trips(spark, sf0001, "yellow", with_position=True), "yellow")
    plan = landed._jdf.queryExecution().executedPlan().toString()
    numbering = next(line for line in plan.splitlines() if " Window [" in line)
    assert "_offset" in numbering and "_file" not in numbering.replace("source_file", "")
