"""Months of a raw table are switched in one step, while readers are at work."""

import pytest
from pyspark.sql import functions as F

from cabflow.plans.raw_repair import differing_months, hash_sums
from cabflow.sources import raw_tables
from cabflow.sources.storage import Workspace


def rows_of(spark, values, month):
    rows = spark.createDataFrame([(v,) for v in values], "trip_id long")
    return rows.withColumns({"year": F.lit(2021), "month": F.lit(month)})


def held(rows):
    return sorted((r["month"], r["trip_id"]) for r in rows.collect())


def test_a_reader_sees_the_earlier_month_or_the_new_one(spark, monkeypatch):
    name, path = "raw_switch_test", Workspace.create(spark, "raw-test").path("raw")
    raw_tables.append_rows(rows_of(spark, [1, 2], 1).union(rows_of(spark, [7], 2)), name, path)
    raw_tables.append_rows(rows_of(spark, [1, 2], 1), name, path)
    doubled = [(1, 1), (1, 1), (1, 2), (1, 2), (2, 7)]
    reader = raw_tables.read_raw(spark, path)
    assert held(spark.table(name)) == doubled

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:  # the new rows are written, but not switched to
        patched.setattr(raw_tables, "_enter", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            raw_tables.replace_months(rows_of(spark, [1, 2, 3], 1), name, path, [(2021, 1)])
    assert held(spark.table(name)) == held(raw_tables.read_raw(spark, path)) == doubled

    raw_tables.replace_months(rows_of(spark, [1, 2, 3], 1), name, path, [(2021, 1)])
    assert held(reader) == doubled  # begun before the switch
    switched = [(1, 1), (1, 2), (1, 3), (2, 7)]
    assert held(spark.table(name)) == held(raw_tables.read_raw(spark, path)) == switched

    # Later rows join the month where it now is, also in a session whose catalog was empty.
    spark.sql(f"DROP TABLE {name}")
    raw_tables.append_rows(rows_of(spark, [4], 1), name, path)
    assert held(spark.table(name)) == held(raw_tables.read_raw(spark, path)) == sorted([*switched, (1, 4)])
    raw_tables.replace_months(rows_of(spark, [], 2), name, path, [(2021, 2)])
    assert held(spark.table(name)) == held(raw_tables.read_raw(spark, path)) == [(1, 1), (1, 2), (1, 3), (1, 4)]


def test_months_differ_by_copies_nulls_and_values(spark):
    ddl = "a double, b double, year int, month int"
    nan = float("nan")
    lake = [(nan, None, 2021, 1), (1.0, 2.0, 2021, 2), (None, 5.0, 2021, 3), (3.0, 3.0, 2021, 4)]
    raw = [(nan, None, 2021, 1), (1.0, 2.0, 2021, 2), (1.0, 2.0, 2021, 2), (5.0, None, 2021, 3)]
    found = differing_months(spark.createDataFrame(lake, ddl), spark.createDataFrame(raw, ddl)).collect()
    assert sorted(map(tuple, found)) == [(2021, 2, 1, 2, 0, 1), (2021, 3, 1, 1, 1, 1), (2021, 4, 1, 0, 1, 0)]


def test_sums_of_the_largest_hashes_are_exact(spark):
    # 2^63 - 1 and -2^63, which a sum of whole hashes would carry out of a long integer.
    sides = [(2**63 - 1, -(2**63), side) for side in [1] * 1000 + [-1] * 999]
    sums = spark.createDataFrame(sides, "h1 long, h2 long, side int").agg(*hash_sums("side"))
    assert {field.dataType.simpleString() for field in sums.schema} == {"bigint"}
    assert sums.first().asDict() == {
        "h1_upper": 2**31 - 1, "h1_lower": 2**32 - 1, "h2_upper": -(2**31), "h2_lower": 0
    }
