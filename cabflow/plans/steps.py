"""Single steps of the trip models, each applied on its own to a whole landing table.

The models compose these steps; running one alone shows exactly what it does to
real rows, which is how a step is inspected, tested and debugged. Taxi steps run
on yellow trips unless they are about both services.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.config import ACCEPTED_PAYMENT_TYPES, PICKUP_LOWER_BOUND, PICKUP_UPPER_BOUND
from cabflow.functions import (
    company_name,
    month_start,
    nan_to_null,
    payment_type_description,
    rate_description,
    round_to_long,
    surrogate_key,
    to_money,
    vendor_name,
)
from cabflow.operators.dedupe import drop_exact_duplicates
from cabflow.operators.joins import broadcast_if_small
from cabflow.operators.quality import (
    check_accepted_values,
    check_not_null,
    check_relationships,
    check_unique,
)
from cabflow.plans import core
from cabflow.plans.ingest import ingest, load, raw_table_name
from cabflow.plans.staging import (
    TAXI_MONEY_COLUMNS,
    clean_doubles,
    conform_taxi,
    fill_passenger_count,
    prepare_taxi_rows,
    rank_trip_keys,
    stage_taxi_trips,
    staging_filter,
)
from cabflow.sources import lake
from cabflow.sources.landing import parse_times, read_trips, with_file_month
from cabflow.sources.storage import Workspace
from cabflow.sources.zones import read_zone_lookup

PICKUP = "tpep_pickup_datetime"


def _yellow(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_trips(spark, source_dir, "yellow")


def _staged_pair(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return (
        stage_taxi_trips(read_trips(spark, source_dir, "green"), "green"),
        stage_taxi_trips(_yellow(spark, source_dir), "yellow"),
    )


# Sources and sinks --------------------------------------------------------------------


def scan_monthly_files_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landing rows with lower-case names and the year and month of their file."""
    return with_file_month(_yellow(spark, source_dir))


def scan_lake_job(spark: SparkSession, source_dir: str, year: int = 2021, month: int = 1) -> DataFrame:
    """Backfill the yellow lake, then read one month back through partition pruning."""
    ws = Workspace.create(spark, "scan_lake")
    ingest(spark, source_dir, "yellow", ws.lake("yellow"))
    return lake.read_months(spark, ws.lake("yellow"), [(year, month)])


def scan_table_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land and load yellow, then scan the raw table by its catalog name."""
    ws = Workspace.create(spark, "scan_table")
    ingest(spark, source_dir, "yellow", ws.lake("yellow"))
    months = [(r["year"], r["month"]) for r in lake.read_manifest(spark, ws.lake("yellow")).collect()]
    load(spark, "yellow", ws.lake("yellow"), ws.raw_table("yellow"), months)
    return spark.table(raw_table_name("yellow"))


# Projections and filters ---------------------------------------------------------------


def normalize_timestamps_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yellow rows with their time columns parsed to wall-clock timestamps."""
    return parse_times(_yellow(spark, source_dir), "yellow")


def fill_passenger_count_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yellow rows with a missing passenger count set to 0."""
    return fill_passenger_count(_yellow(spark, source_dir))


def filter_vendor_present_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yellow rows that have a vendor."""
    return _yellow(spark, source_dir).where(F.col("vendorid").isNotNull())


def filter_pickup_range_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yellow rows picked up inside the accepted date range."""
    lo = F.lit(PICKUP_LOWER_BOUND).cast("timestamp_ntz")
    hi = F.lit(PICKUP_UPPER_BOUND).cast("timestamp_ntz")
    return _yellow(spark, source_dir).where(F.col(PICKUP).between(lo, hi))


def filter_positive_fare_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yellow rows with a fare above 0."""
    return _yellow(spark, source_dir).where(nan_to_null(F.col("fare_amount")) > 0)


def conform_trip_columns_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every yellow row in the 23-column staging layout (no filter, no dedupe)."""
    return conform_taxi(prepare_taxi_rows(_yellow(spark, source_dir)), "yellow")


def default_yellow_columns_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The constant trip type and e-hail fee of staged yellow trips."""
    staged = stage_taxi_trips(_yellow(spark, source_dir), "yellow")
    return staged.select("tripid", "trip_type", "ehail_fee")


def tag_service_type_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged yellow trips tagged with their service."""
    return stage_taxi_trips(_yellow(spark, source_dir), "yellow").withColumn("service_type", F.lit("Yellow"))


def union_services_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged green and yellow trips in one frame, tagged by service."""
    green, yellow = _staged_pair(spark, source_dir)
    return green.withColumn("service_type", F.lit("Green")).unionByName(
        yellow.withColumn("service_type", F.lit("Yellow"))
    )


def filter_known_zones_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zones whose borough is known."""
    return core.known_zones(core.zones_from(spark, source_dir))


def join_pickup_zone_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged trips of both services with their known pickup zone."""
    trips = union_services_job(spark, source_dir)
    zones = core.known_zones(core.zones_from(spark, source_dir)).select(
        F.col("locationid").alias("pickup_locationid"),
        F.col("borough").alias("pickup_borough"),
        F.col("zone").alias("pickup_zone"),
    )
    return trips.join(broadcast_if_small(zones), "pickup_locationid", "inner")


def join_dropoff_zone_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged trips of both services with their known dropoff zone."""
    trips = union_services_job(spark, source_dir)
    zones = core.known_zones(core.zones_from(spark, source_dir)).select(
        F.col("locationid").alias("dropoff_locationid"),
        F.col("borough").alias("dropoff_borough"),
        F.col("zone").alias("dropoff_zone"),
    )
    return trips.join(broadcast_if_small(zones), "dropoff_locationid", "inner")


# Aggregations and windows --------------------------------------------------------------


def drop_exact_duplicates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yellow rows once per landing file, with the stored position of the first copy."""
    rows = read_trips(spark, source_dir, "yellow", with_position=True)
    data = [c for c in rows.columns if c not in ("_file", "_row")]
    return drop_exact_duplicates(rows, data).drop("_file")


def _mart(spark: SparkSession, source_dir: str) -> DataFrame:
    return core.dm_monthly_zone_revenue(core.fact_trips_from(spark, source_dir))


MART_KEYS = ["revenue_zone", "revenue_month", "service_type"]


def group_zone_month_service_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The revenue mart's groups: pickup zone name, month and service."""
    return _mart(spark, source_dir).select(*MART_KEYS)


def sum_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The revenue mart's nine money sums per group."""
    return _mart(spark, source_dir).select(*MART_KEYS, *[dst for _, dst in core.REVENUE_SUMS])


def count_trips_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The revenue mart's trip count per group."""
    return _mart(spark, source_dir).select(*MART_KEYS, "total_monthly_trips")


def average_trip_metrics_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The revenue mart's mean passenger count and trip distance per group."""
    return _mart(spark, source_dir).select(*MART_KEYS, "avg_montly_passenger_count", "avg_montly_trip_distance")


def dedupe_by_trip_key_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Filtered yellow rows, one per (vendor, pickup), with their raw values."""
    rows = prepare_taxi_rows(_yellow(spark, source_dir))
    kept = rows.where(staging_filter(rows, "yellow"))
    return rank_trip_keys(kept, "yellow").where(F.col("_key_rank") == 1).drop("_key_rank")


# Scalar functions ------------------------------------------------------------------------


def surrogate_key_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The MD5 trip key of every raw yellow row."""
    rows = _yellow(spark, source_dir)
    types = [rows.schema["vendorid"].dataType, rows.schema[PICKUP].dataType]
    return rows.select(
        "vendorid", F.col(PICKUP).alias("pickup_datetime"),
        surrogate_key(F.col("vendorid"), F.col(PICKUP), types=types).alias("tripid"),
    )


def vendor_name_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vendor codes of both taxi feeds with their names."""
    codes = _yellow(spark, source_dir).select("vendorid").unionByName(
        read_trips(spark, source_dir, "green").select("vendorid")
    ).distinct()
    return codes.select("vendorid", vendor_name(F.col("vendorid")).alias("vendor_name"))


def payment_type_description_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yellow payment codes with their descriptions."""
    codes = clean_doubles(_yellow(spark, source_dir).select("payment_type")).distinct()
    return codes.select("payment_type", payment_type_description(F.col("payment_type")).alias("payment_type_description"))


def rate_description_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rounded yellow rate codes with their descriptions."""
    codes = _yellow(spark, source_dir).select(round_to_long(F.col("ratecodeid")).alias("ratecodeid")).distinct()
    return codes.select("ratecodeid", rate_description(F.col("ratecodeid")).alias("rate_description"))


def company_name_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """High-volume licence numbers with their company names."""
    licences = read_trips(spark, source_dir, "fhvhv").select("hvfhs_license_num").distinct()
    return licences.select("hvfhs_license_num", company_name(F.col("hvfhs_license_num")).alias("company_name"))


def truncate_to_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yellow pickups with the first instant of their calendar month."""
    return _yellow(spark, source_dir).select(
        F.col(PICKUP).alias("pickup_datetime"), month_start(F.col(PICKUP)).alias("revenue_month")
    )


def cast_integer_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yellow codes and passenger counts rounded half away from zero to integers."""
    rows = _yellow(spark, source_dir)
    return rows.select(
        *[round_to_long(F.col(c)).alias(c) for c in ("vendorid", "ratecodeid", "pulocationid", "dolocationid", "passenger_count", "payment_type")]
    )


def cast_numeric_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yellow distance and money as decimal(38,9)."""
    rows = _yellow(spark, source_dir)
    return rows.select(*[to_money(F.col(c)).alias(c) for c in ["trip_distance", *TAXI_MONEY_COLUMNS] if c in rows.columns])


def cast_timestamp_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yellow pickup and dropoff times as wall-clock timestamps."""
    rows = _yellow(spark, source_dir)
    return rows.select(
        F.col(PICKUP).cast("timestamp_ntz").alias("pickup_datetime"),
        F.col("tpep_dropoff_datetime").cast("timestamp_ntz").alias("dropoff_datetime"),
    )


def absolute_amounts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yellow money columns as non-negative decimal(38,9)."""
    rows = _yellow(spark, source_dir)
    return rows.select(*[F.abs(to_money(F.col(c))).alias(c) for c in TAXI_MONEY_COLUMNS if c in rows.columns])


# Checks ------------------------------------------------------------------------------------


def _raw_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return surrogate_key_job(spark, source_dir)


def check_unique_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw yellow trip keys on more than one row (staging makes them unique)."""
    return check_unique(_raw_keys(spark, source_dir), "tripid")


def check_not_null_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw yellow rows without a vendor."""
    return check_not_null(_yellow(spark, source_dir), "vendorid")


def check_relationships_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged yellow trips whose pickup id is not in the whole lookup."""
    staged = stage_taxi_trips(_yellow(spark, source_dir), "yellow")
    return check_relationships(staged, "pickup_locationid", read_zone_lookup(spark, source_dir), "locationid")


def check_accepted_values_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged yellow payment types outside the accepted list."""
    staged = stage_taxi_trips(_yellow(spark, source_dir), "yellow")
    return check_accepted_values(staged, "payment_type", ACCEPTED_PAYMENT_TYPES)
