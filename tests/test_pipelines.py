"""Lake, loads, incremental merges and streams behave as one clean run would."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cabflow.plans import core, incremental
from cabflow.plans.ingest import ingest, landed_rows, listed_months, load, resume_ingest
from cabflow.sources import lake
from cabflow.sources.landing import landing_file_name, read_trips
from cabflow.sources.storage import Workspace
from tests.compare import diff_rows


def test_rerun_ingest_leaves_month_unchanged(spark, sf0001):
    ws = Workspace.create(spark, "test-rerun")
    first = ingest(spark, sf0001, "yellow", ws.lake("yellow"), [(2021, 3)]).collect()
    second = ingest(spark, sf0001, "yellow", ws.lake("yellow"), [(2021, 3)]).collect()
    assert not diff_rows(first, second)
    assert sorted(r["trip_id"] for r in second) == list(range(1, len(second) + 1))


def test_copies_in_two_files_stay_in_both_months(spark, sf0001):
    ws = Workspace.create(spark, "test-copies")
    ingest(spark, sf0001, "yellow", ws.lake("yellow"))
    raw = read_trips(spark, sf0001, "yellow").drop("source_file").dropDuplicates().count()
    landed = lake.read_lake(spark, ws.lake("yellow")).drop("trip_id", "year", "month")
    assert landed.count() >= raw  # cross-file copies are kept in each month


def test_load_twice_doubles_replace_restores(spark, sf0001):
    ws = Workspace.create(spark, "test-load")
    month = [(2021, 2)]
    ingest(spark, sf0001, "green", ws.lake("green"), month)
    n = lake.read_months(spark, ws.lake("green"), month).count()
    load(spark, "green", ws.lake("green"), ws.raw_table("green"), month)
    load(spark, "green", ws.lake("green"), ws.raw_table("green"), month)
    assert spark.read.parquet(ws.raw_table("green")).count() == 2 * n
    load(spark, "green", ws.lake("green"), ws.raw_table("green"), month, replace=True)
    raw = spark.table("green_taxi_rides")
    assert raw.count() == n
    assert raw.where(F.col("passenger_count").isNull() | F.isnan("passenger_count")).count() == 0


def test_resume_replaces_partial_month(spark, sf0001):
    clean = Workspace.create(spark, "test-clean")
    months = listed_months(spark, sf0001, "yellow")
    ingest(spark, sf0001, "yellow", clean.lake("yellow"), months)
    ws = Workspace.create(spark, "test-resume")
    ingest(spark, sf0001, "yellow", ws.lake("yellow"), months[:5])
    year, month = months[5]
    rows = read_trips(spark, sf0001, "yellow", with_position=True).where(
        F.col("source_file") == landing_file_name("yellow", year, month)
    )
    landed_rows(rows, "yellow").where(F.col("trip_id") > 3).write.mode("append").partitionBy("year", "month").parquet(
        ws.lake("yellow")
    )
    resume_ingest(spark, sf0001, "yellow", ws.lake("yellow"), months)
    resume_ingest(spark, sf0001, "yellow", ws.lake("yellow"), months)
    got = lake.read_lake(spark, ws.lake("yellow")).collect()
    assert not diff_rows(got, lake.read_lake(spark, clean.lake("yellow")).collect())


def test_incremental_merge_is_idempotent_and_keeps_untouched_months(spark, sf0001):
    ws = Workspace.create(spark, "test-upsert")
    state = incremental.TripState(spark, ws.path("state"), core.zones_from(spark, sf0001))
    rows = read_trips(spark, sf0001, "yellow")
    early = rows.where(F.col("source_file") < "yellow_tripdata_2022-01.parquet")
    late = rows.where(F.col("source_file") >= "yellow_tripdata_2022-01.parquet")
    state.merge_files({"yellow": early})
    before = {(r["revenue_zone"], r["revenue_month"]): r for r in state.mart().collect()}
    touched = state.merge_files({"yellow": late})
    after = state.mart().collect()
    touched_months = {m for _, m in touched}
    for r in after:
        key = (r["revenue_zone"], r["revenue_month"])
        month_key = r["revenue_month"].year * 100 + r["revenue_month"].month
        if month_key not in touched_months:
            assert before[key] == r
    assert state.merge_files({"yellow": late}) == []
    assert not diff_rows(state.mart().collect(), after)
    full = core.dm_monthly_zone_revenue(
        core.fact_trips(
            core.stage_taxi_trips(read_trips(spark, sf0001, "green"), "green").limit(0),
            core.stage_taxi_trips(rows, "yellow"),
            core.zones_from(spark, sf0001),
        )
    )
    assert sum(r["total_monthly_trips"] for r in after) == full.agg(F.sum("total_monthly_trips")).first()[0]


def test_merge_stopped_before_the_mart_is_made_good_by_a_rerun(spark, sf0001, monkeypatch):
    rows = read_trips(spark, sf0001, "yellow")
    early, late = F.col("source_file") < "yellow_tripdata_2022-01.parquet", F.col("source_file") >= "yellow_tripdata_2022-01.parquet"
    ws, marts = Workspace.create(spark, "test-stopped-merge"), []
    for name in ("whole", "stopped"):
        state = incremental.TripState(spark, ws.path(name), core.zones_from(spark, sf0001))
        state.merge_files({"yellow": rows.where(early)})
        if name == "stopped":
            with monkeypatch.context() as patch:
                patch.setattr(state, "rebuild_groups", lambda *_: 1 / 0)
                with pytest.raises(ZeroDivisionError):
                    state.merge_files({"yellow": rows.where(late)})
        assert state.merge_files({"yellow": rows.where(late)})
        assert state.unfinished_batch() is None
        marts.append(state.mart().collect())
    assert not diff_rows(*marts)


def _write_landing(spark, sf_dir, folder, names):
    rows = spark.read.parquet(f"{sf_dir}/yellow_trips.parquet").select("*", F.col("_metadata.row_index").alias("_o"))
    (
        rows.where(F.col("source_file").isin(names))
        .repartition("source_file")
        .sortWithinPartitions("source_file", "_o")
        .drop("_o")
        .write.mode("append")
        .partitionBy("source_file")
        .parquet(folder)
    )


def test_warehouse_error_skips_dependants(spark, sf0001):
    from cabflow.plans.warehouse import build_in_order, taxi_warehouse_models
    from cabflow.sources.zones import read_zone_lookup

    ws = Workspace.create(spark, "test-warehouse")

    def raw(service):
        rows = read_trips(spark, sf0001, service)
        if service == "green":
            # One green trip gets a made-up dropoff id missing from the lookup: an error.
            first = rows.where(F.col("vendorid").isNotNull() & (F.col("fare_amount") > 0)).limit(1)
            rows = rows.unionByName(
                first.withColumn("dolocationid", F.lit(999).cast("long")).withColumn(
                    "lpep_pickup_datetime", F.lit("2022-06-01 12:00:00").cast("timestamp_ntz")
                )
            )
        return rows

    models = taxi_warehouse_models(spark, ws, lambda: read_zone_lookup(spark, sf0001), raw)
    status = {r["node"]: r["status"] for r in build_in_order(spark, models).collect()}
    assert status["stg_green_tripdata.dropoff_locationid.relationships"] == "error"
    assert status["stg_green_tripdata"] == "built"
    assert status["stg_yellow_tripdata"] == "built"
    assert status["fact_trips"] == "skipped"
    assert status["dm_monthly_zone_revenue"] == "skipped"
    assert status["dm_monthly_zone_revenue.revenue_monthly_total_amount.not_null"] == "skipped"
    assert list(status)[:3] == ["taxi_zone_lookup", "dim_zones", "stg_green_tripdata"]


def test_landing_files_with_drifting_types_land_as_double(spark):
    ws = Workspace.create(spark, "test-drift")
    # Two made-up landing files: passenger_count is int64 in January, double in February.
    jan = spark.createDataFrame(
        [(1, dt.datetime(2021, 1, 3, 8, 0), dt.datetime(2021, 1, 3, 8, 9), 2)],
        "VendorID long, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, passenger_count long",
    )
    feb = spark.createDataFrame(
        [(2, dt.datetime(2021, 2, 4, 9, 0), dt.datetime(2021, 2, 4, 9, 5), 1.5), (2, dt.datetime(2021, 2, 4, 9, 0), dt.datetime(2021, 2, 4, 9, 5), 1.5)],
        "VendorID long, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, passenger_count double",
    )
    paths = []
    for frame, name in ((jan, "yellow_tripdata_2021-01.parquet"), (feb, "yellow_tripdata_2021-02.parquet")):
        folder = ws.path("landing-staging", name)
        frame.coalesce(1).write.parquet(folder)
        part = [f for f in spark.read.parquet(folder).inputFiles()][0]
        paths.append((part, name))
    # Landing files carry their month in their own name; copy each part under that name.
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    named = []
    for part, name in paths:
        src = jvm.org.apache.hadoop.fs.Path(part)
        dst = jvm.org.apache.hadoop.fs.Path(ws.path("landing", name))
        jvm.org.apache.hadoop.fs.FileUtil.copy(src.getFileSystem(conf), src, dst.getFileSystem(conf), dst, False, conf)
        named.append(ws.path("landing", name))
    from cabflow.plans.ingest import ingest_files

    landed = ingest_files(spark, named, "yellow", ws.lake("yellow"))
    rows = sorted((r["year"], r["month"], r["passenger_count"], r["trip_id"]) for r in landed.collect())
    assert landed.schema["passenger_count"].dataType.typeName() == "double"
    assert rows == [(2021, 1, 2.0, 1), (2021, 2, 1.5, 1)]
