"""A lasting store taking monthly files run after run."""

import datetime

import pytest
from pyspark.sql import functions as F

from cabflow.config import LAKE_COLUMNS, SERVICES
from cabflow.plans import core, trip_ledger
from cabflow.plans.incremental import MART_COLUMNS
from cabflow.sources.landing import read_trips
from cabflow.sources.storage import Workspace


def test_two_runs_a_stopped_one_and_an_idle_one(spark, sf0001, monkeypatch):
    landing = {s: read_trips(spark, sf0001, s, with_position=True) for s in SERVICES}
    early = {s: rows.where("source_file < concat(split(source_file, '_')[0], '_tripdata_2022-03')") for s, rows in landing.items()}
    zones = core.zones_from(spark, sf0001)
    store = trip_ledger.TripStore(spark, Workspace.create(spark, "store-test").root, zones)
    n_early = store.refresh(early)
    assert 0 < n_early < 144

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:  # after the lake and raw tables, before the mart
        patched.setattr(store.ledger, "changed_trips", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            store.refresh(landing)
    assert store.refresh(landing) == store.taken_files().count() - n_early
    assert store.refresh(landing) == 0

    state = store.state(landing).collect()
    assert {row["run"] for row in state} == {1, 2} and len(state) == store.taken_files().count()
    assert all(row["lake_rows"] == row["raw_rows"] <= row["file_rows"] for row in state)
    full = core.dm_monthly_zone_revenue(core.fact_trips_from(spark, sf0001)).select(*MART_COLUMNS)
    assert sorted(map(str, store.ledger.mart().collect())) == sorted(map(str, full.collect()))
    full = core.dm_monthly_zone_revenue_fhvhv(core.fact_trips_fhvhv_from(spark, sf0001)).collect()
    assert sorted(map(str, spark.table("dm_monthly_zone_revenue_fhvhv").collect())) == sorted(map(str, full))


def test_candidates_lie_in_the_order_of_their_partitions(spark):
    day = datetime.datetime(2022, 3, 1, 8)
    # vendorid, pickup, fare_amount, total_amount, trip_id, month: made up for the test
    trips = [
        (1, day, 9.0, 9.5, 1, 4),  # late: in April's file
        (1, day, 9.0, 8.5, 2, 4),  # the same key again; its total sorts first
        (2, day + datetime.timedelta(days=40), 7.0, None, 3, 4),
        (1, day, 9.0, 9.5, 1, 3),  # the first trip in March's file too
        (None, day, 9.0, 9.5, 2, 3),
        (2, None, 9.0, 9.5, 3, 3),
        (2, day - datetime.timedelta(days=1), float("nan"), 9.5, 4, 3),
        (2, day - datetime.timedelta(days=1), 6.0, float("nan"), 5, 3),
    ]
    names = "vendorid long, pickup timestamp_ntz, fare_amount double, total_amount double, trip_id long, month int"
    rows = spark.createDataFrame(trips, names).coalesce(1).withColumn("year", F.lit(2022))
    rows = rows.withColumnRenamed("pickup", "tpep_pickup_datetime")
    layout = spark.createDataFrame([], LAKE_COLUMNS["yellow"])
    rows = layout.unionByName(rows, allowMissingColumns=True)

    found = trip_ledger.file_candidates(rows, "yellow")
    # Spark sorts rows once more, at their full width, unless it knows of this order.
    order = found._jdf.queryExecution().optimizedPlan().outputOrdering().mkString(" ")
    assert order.startswith("file_month") and "month_key" in order
    by_task = {}
    for row in found.withColumn("task", F.spark_partition_id()).collect():
        by_task.setdefault(row["task"], []).append((row["file_month"], row["month_key"]))
    assert all(months == sorted(months) for months in by_task.values())
    kept = [(r["vendorid"], r["file_month"], r["month_key"], r["total_amount"]) for r in found.collect()]
    assert sorted((v, f, m, None if t is None else float(t)) for v, f, m, t in kept) == [
        (1, 202203, 202203, 9.5), (1, 202204, 202203, 8.5), (2, 202203, 202202, None), (2, 202204, 202204, None),
    ]
