"""Hand-built cases for the trip rules, on small frames made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.functions import exact_mean, round_to_long, surrogate_key
from cabflow.operators.quality import check_accepted_values, check_unique
from cabflow.plans import audits, core, staging
from cabflow.plans.ingest import landed_rows
from cabflow.sources.landing import parse_times, reconcile_frames

YELLOW_SCHEMA = T.StructType(
    [
        T.StructField("vendorid", T.LongType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("ratecodeid", T.DoubleType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("pulocationid", T.LongType()),
        T.StructField("dolocationid", T.LongType()),
        T.StructField("payment_type", T.DoubleType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("airport_fee", T.DoubleType()),
        T.StructField("source_file", T.StringType()),
    ]
)

T0 = dt.datetime(2021, 1, 1, 0, 30, 10)


def trip(vendor=1, pickup=T0, fare=10.0, pu=4, do=5, rate=1.0, passengers=1.0, tip=1.0, distance=2.0,
         payment=1.0, source="yellow_tripdata_2021-01.parquet"):
    return (vendor, pickup, pickup + dt.timedelta(minutes=10), passengers, distance, rate, "N", pu, do,
            payment, fare, 0.5, 0.5, tip, 0.0, 0.3, 12.0, 2.5, None, source)


def zones(spark):
    """A made-up lookup: ids 1-265, 264/265 unknown, 56/57 share a name."""
    rows = []
    for i in range(1, 266):
        borough = "Unknown" if i >= 264 else f"Borough {i % 6}"
        name = {264: "NV", 265: "NA", 57: "Zone 56"}.get(i, f"Zone {i}")
        rows.append((i, borough, name, "N/A" if i >= 264 else "Boro Zone"))
    return core.dim_zones(spark.createDataFrame(rows, "locationid long, borough string, zone string, service_zone string"))


def stage(spark, rows):
    return staging.stage_taxi_trips(spark.createDataFrame(rows, YELLOW_SCHEMA), "yellow")


def test_trip_key_text_and_md5(spark):
    df = spark.createDataFrame([(1, T0)], "v long, t timestamp_ntz")
    key = df.select(surrogate_key(F.col("v"), F.col("t"), types=[T.LongType(), T.TimestampNTZType()])).first()[0]
    assert key == "d2d27eed81490aa0f117482d5e176bab"


def test_trip_key_and_month_ignore_session_time_zone(spark):
    rows = [trip(pickup=dt.datetime(2023, 3, 12, 2, 30))]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        ny = stage(spark, rows).select("tripid", "pickup_datetime").first()
        month_ny = core.dm_monthly_zone_revenue(
            core.fact_trips(stage(spark, rows).limit(0), stage(spark, rows), zones(spark))
        ).first()["revenue_month"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    utc = stage(spark, rows).select("tripid", "pickup_datetime").first()
    assert ny == utc
    assert month_ny == dt.datetime(2023, 3, 1)


def test_rounding_half_away_from_zero(spark):
    df = spark.createDataFrame([(1.7,), (2.5,), (-2.5,), (float("nan"),), (None,)], "x double")
    assert [r[0] for r in df.select(round_to_long(F.col("x"))).collect()] == [2, 3, -3, None, None]


def test_pickup_bounds(spark):
    pickups = [
        dt.datetime(2008, 12, 31, 23, 59, 59),
        dt.datetime(2009, 1, 1, 0, 0, 0),
        dt.datetime(2023, 12, 31, 0, 0, 0),
        dt.datetime(2023, 12, 31, 0, 0, 1),
    ]
    staged = stage(spark, [trip(pickup=p) for p in pickups]).collect()
    assert sorted(r["pickup_datetime"] for r in staged) == pickups[1:3]


def test_fare_filter_and_nan(spark):
    fares = [-5.0, 0.0, None, float("nan"), 0.01]
    staged = stage(spark, [trip(pickup=T0 + dt.timedelta(seconds=i), fare=f) for i, f in enumerate(fares)])
    assert [r["fare_amount"] for r in staged.collect()] == [Decimal("0.010000000")]


def test_filters_run_before_dedupe(spark):
    staged = stage(spark, [trip(fare=-5.0), trip(fare=5.0)]).collect()
    assert [r["fare_amount"] for r in staged] == [Decimal("5.000000000")]


def test_null_vendor_dropped_unlisted_kept(spark):
    staged = stage(spark, [trip(vendor=None), trip(vendor=6)]).collect()
    assert [(r["vendorid"], r["vendor_name"]) for r in staged] == [(6, None)]


def test_survivor_with_unknown_zone_removes_trip_from_fact(spark):
    rows = [trip(rate=1.0, pu=264), trip(rate=2.0, pu=4)]
    staged = stage(spark, rows)
    assert [r["pickup_locationid"] for r in staged.collect()] == [264]
    assert core.fact_trips(staged.limit(0), staged, zones(spark)).count() == 0


def test_absolute_amounts_keep_distance_sign(spark):
    row = stage(spark, [trip(tip=-2.0, distance=-1.0)]).first()
    assert row["tip_amount"] == Decimal("2.000000000")
    assert row["trip_distance"] == Decimal("-1.000000000")


def test_passenger_count_rounding_and_fill(spark):
    rows = [trip(pickup=T0, passengers=1.7), trip(pickup=T0 + dt.timedelta(1), passengers=2.5),
            trip(pickup=T0 + dt.timedelta(2), passengers=None)]
    got = sorted(r["passenger_count"] for r in stage(spark, rows).collect())
    assert got == [0, 2, 3]


def test_unlisted_codes_give_null_labels(spark):
    row = stage(spark, [trip(payment=0.0, rate=99.0)]).first()
    assert row["payment_type_description"] is None
    fact = core.fact_trips(stage(spark, []), stage(spark, [trip(payment=0.0, rate=99.0)]), zones(spark)).first()
    assert fact["rate_description"] is None
    from cabflow.functions import company_name

    df = spark.createDataFrame([("HV0006",), ("HV0003",), ("hv0003",)], "l string")
    assert [r[0] for r in df.select(company_name(F.col("l"))).collect()] == [None, "Uber", None]


def test_same_key_in_both_services_gives_two_fact_rows(spark):
    yellow = stage(spark, [trip()])
    green = yellow  # same key, other service
    fact = core.fact_trips(green, yellow, zones(spark))
    rows = fact.collect()
    assert len(rows) == 2 and len({r["tripid"] for r in rows}) == 1
    assert {r["service_type"] for r in rows} == {"Green", "Yellow"}


def test_zones_sharing_a_name_merge_in_mart(spark):
    staged = stage(spark, [trip(pu=56), trip(pickup=T0 + dt.timedelta(hours=1), pu=57)])
    mart = core.dm_monthly_zone_revenue(core.fact_trips(staged.limit(0), staged, zones(spark))).collect()
    assert len(mart) == 1 and mart[0]["total_monthly_trips"] == 2


def test_unknown_and_missing_zones_leave_fact(spark):
    rows = [trip(pickup=T0 + dt.timedelta(seconds=i), pu=pu) for i, pu in enumerate([264, 999, None, 4])]
    staged = stage(spark, rows)
    assert [r["pickup_locationid"] for r in core.fact_trips(staged.limit(0), staged, zones(spark)).collect()] == [4]


def test_yellow_ehail_zero_green_null_sum(spark):
    staged = stage(spark, [trip()])
    mart = core.dm_monthly_zone_revenue(core.fact_trips(staged.limit(0), staged, zones(spark))).first()
    assert mart["revenue_monthly_ehail_fee"] == Decimal("0E-9")


def test_exact_mean_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame(
        [(Decimal("0.000000001"),), (Decimal("0.000000002"),)], "x decimal(38,9)"
    )  # mean 0.0000000015 -> 0.000000002
    got = df.agg(exact_mean(F.sum("x"), F.count("x"))).first()[0]
    assert got == Decimal("0.000000002")
    neg = spark.createDataFrame([(Decimal("-0.000000001"),), (Decimal("-0.000000002"),)], "x decimal(38,9)")
    assert neg.agg(exact_mean(F.sum("x"), F.count("x"))).first()[0] == Decimal("-0.000000002")
    thirds = spark.createDataFrame([(Decimal("1"),), (Decimal("2"),), (Decimal("2"),)], "x decimal(38,9)")
    assert thirds.agg(exact_mean(F.sum("x"), F.count("x"))).first()[0] == Decimal("1.666666667")


def test_test_run_sample_caps_at_100(spark):
    rows = [trip(pickup=T0 + dt.timedelta(minutes=i)) for i in range(150)]
    staged = stage(spark, rows)
    sample = staging.stg_test_run_sample(staged).collect()
    assert len(sample) == 100 and len({r["tripid"] for r in sample}) == 100
    assert staged.count() == 150


def test_unique_and_accepted_values_checks(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), (None,), (None,)], "v string")
    assert check_unique(df, "v").count() == 1
    pay = spark.createDataFrame([(0,), (0,), (7,), (None,), (1,)], "p long")
    assert sorted(r["p"] for r in check_accepted_values(pay, "p", [1, 2, 3, 4, 5, 6]).collect()) == [0, 7]


def test_dim_zones_relabels_only_boro(spark):
    lookup = spark.createDataFrame(
        [(1, "Brooklyn", "Borough Park", "Boro Zone"), (2, "Unknown", "NA", "N/A")],
        "locationid long, borough string, zone string, service_zone string",
    )
    rows = core.dim_zones(lookup).collect()
    assert [(r["zone"], r["service_zone"]) for r in rows] == [("Borough Park", "Green Zone"), ("NA", "N/A")]


def test_exact_copies_removed_and_numbered_in_file_order(spark):
    schema = "v long, t string, source_file string, _file string, _row long"
    name = "yellow_tripdata_2021-01.parquet"
    rows = [(1, "a", name, "f", 0), (2, "b", name, "f", 1), (1, "a", name, "f", 2), (3, "c", name, "f", 3)]
    landed = landed_rows(spark.createDataFrame(rows, schema), "yellow").orderBy("trip_id").collect()
    assert [(r["t"], r["trip_id"], r["year"], r["month"]) for r in landed] == [
        ("a", 1, 2021, 1), ("b", 2, 2021, 1), ("c", 3, 2021, 1)
    ]


def test_unparseable_time_is_an_error(spark):
    df = spark.createDataFrame([("2021-01-01 00:00:00", "x")], "tpep_pickup_datetime string, tpep_dropoff_datetime string")
    parsed = parse_times(df.limit(1).select(F.col("tpep_pickup_datetime"), F.lit(None).cast("string").alias("tpep_dropoff_datetime")), "yellow")
    assert parsed.first()[0] == dt.datetime(2021, 1, 1)
    with pytest.raises(Exception):
        parse_times(df.select(F.lit("not a time").alias("tpep_pickup_datetime")), "yellow").collect()


def test_unknown_service_is_rejected(spark):
    with pytest.raises(ValueError):
        parse_times(spark.range(1), "purple")


def test_drifting_types_reconcile_to_double(spark):
    jan = spark.createDataFrame([(1,)], "PassengerCount long")
    feb = spark.createDataFrame([(1.5,)], "passengercount double")
    merged = reconcile_frames([jan, feb])
    assert merged.schema["passengercount"].dataType == T.DoubleType()
    assert sorted(r[0] for r in merged.collect()) == [1.0, 1.5]


def test_zone_seed_csv_keeps_na_text(spark, tmp_path):
    from cabflow.sources.zones import read_zone_seed_csv

    # A made-up three-row seed in the quoted CSV layout.
    seed = tmp_path / "zones.csv"
    seed.write_text(
        '"LocationID","Borough","Zone","service_zone"\n'
        '"1","EWR","Newark Airport","EWR"\n'
        '"264","Unknown","NV","N/A"\n'
        '"265","Unknown","NA","N/A"\n'
    )
    rows = read_zone_seed_csv(spark, str(seed)).collect()
    assert [tuple(r) for r in rows] == [(1, "EWR", "Newark Airport", "EWR"), (264, "Unknown", "NV", "N/A"), (265, "Unknown", "NA", "N/A")]


def test_staged_and_rejected_rows_add_up_when_cleaning_makes_rows_equal(spark, sf0001):
    # Made up: one trip filed twice, its passenger count once missing and once 0.
    trips = spark.read.parquet(f"{sf0001}/yellow_trips.parquet").where("VendorID = 1 and fare_amount > 0").limit(1)
    trips = trips.select(*[F.col(c).alias(c.lower()) for c in trips.columns])
    twice = trips.withColumn("passenger_count", F.lit(None).cast("double")).union(trips.withColumn("passenger_count", F.lit(0.0)))
    assert staging.stage_taxi_trips(twice, "yellow").count() == 1
    assert [r["reason"] for r in audits.staging_rejects(twice, "yellow").collect()] == ["duplicate_key"]
