"""Core models: the zone dimension, trip facts and the monthly revenue marts.

The zone dimension has 265 rows whatever the data volume, so joining it is a
broadcast hash join: the trip side never shuffles for the zone lookups, and both
roles (pickup and dropoff) reuse one broadcast exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cabflow.functions import exact_mean, month_start, rate_description, relabel_service_zone
from cabflow.operators.joins import fits_broadcast
from cabflow.operators.quality import DataCheckError
from cabflow.plans.staging import stage_fhvhv_trips, stage_taxi_trips
from cabflow.sources.landing import read_trips
from cabflow.sources.storage import Workspace, publish_table
from cabflow.sources.zones import read_zone_lookup

# Upper bound on dimension rows we are willing to broadcast; the zone lookup has 265.
MAX_BROADCAST_ZONES = 100_000

FACT_COLUMNS = [
    "tripid", "vendorid", "service_type", "ratecodeid", "rate_description",
    "pickup_locationid", "pickup_borough", "pickup_zone", "dropoff_locationid",
    "dropoff_borough", "dropoff_zone", "pickup_datetime", "dropoff_datetime",
    "store_and_fwd_flag", "passenger_count", "trip_distance", "trip_type", "fare_amount",
    "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee", "improvement_surcharge",
    "total_amount", "payment_type", "payment_type_description", "congestion_surcharge",
]

REVENUE_SUMS = [
    ("fare_amount", "revenue_monthly_fare"),
    ("extra", "revenue_monthly_extra"),
    ("mta_tax", "revenue_monthly_mta_tax"),
    ("tip_amount", "revenue_monthly_tip_amount"),
    ("tolls_amount", "revenue_monthly_tolls_amount"),
    ("ehail_fee", "revenue_monthly_ehail_fee"),
    ("improvement_surcharge", "revenue_monthly_improvement_surcharge"),
    ("total_amount", "revenue_monthly_total_amount"),
    ("congestion_surcharge", "revenue_monthly_congestion_surcharge"),
]

FHVHV_REVENUE_COLUMNS = [
    "base_passenger_fare", "tolls", "bcf", "sales_tax", "congestion_surcharge",
    "airport_fee", "tips", "driver_pay", "company_pay", "total_amount",
]


def dim_zones(lookup: DataFrame) -> DataFrame:
    """The lookup with service zone 'Boro' relabelled 'Green'; all rows kept."""
    return lookup.select(
        F.col("locationid").cast("long").alias("locationid"),
        F.col("borough").cast("string").alias("borough"),
        F.col("zone").cast("string").alias("zone"),
        relabel_service_zone(F.col("service_zone")).alias("service_zone"),
    )


def known_zones(zones: DataFrame) -> DataFrame:
    """Zones with a known borough (exact text 'Unknown' and NULL are dropped)."""
    return zones.where(F.col("borough") != F.lit("Unknown"))


def _zone_side(zones: DataFrame, role: str) -> DataFrame:
    return known_zones(zones).select(
        F.col("locationid").alias(f"{role}_locationid"),
        F.col("borough").alias(f"{role}_borough"),
        F.col("zone").alias(f"{role}_zone"),
    )


def attach_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Inner-join known pickup and dropoff zones; NULL, unmatched or unknown ids drop the trip.

    The dimension is broadcast once its row count is checked against
    ``MAX_BROADCAST_ZONES``; a larger one falls back to a shuffled join.
    """
    small = fits_broadcast(zones, MAX_BROADCAST_ZONES)
    pickup, dropoff = _zone_side(zones, "pickup"), _zone_side(zones, "dropoff")
    if small:
        pickup, dropoff = F.broadcast(pickup), F.broadcast(dropoff)
    return trips.join(pickup, "pickup_locationid", "inner").join(dropoff, "dropoff_locationid", "inner")


def fact_trips(stg_green: DataFrame, stg_yellow: DataFrame, zones: DataFrame) -> DataFrame:
    """Union of both taxi services, tagged, with known zones at both ends.

    Nothing is deduplicated after the union: a trip key may appear once per service.
    """
    unioned = stg_green.withColumn("service_type", F.lit("Green")).unionByName(
        stg_yellow.withColumn("service_type", F.lit("Yellow"))
    )
    joined = attach_zones(unioned, zones).withColumn(
        "rate_description", rate_description(F.col("ratecodeid"))
    )
    return joined.select(*FACT_COLUMNS)


def fact_trips_fhvhv(stg_fhvhv: DataFrame, zones: DataFrame) -> DataFrame:
    """Staged high-volume trips with known zones at both ends, plus borough and zone names."""
    staged_columns = stg_fhvhv.columns
    joined = attach_zones(stg_fhvhv, zones)
    return joined.select(
        *staged_columns, "pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone"
    )


def dm_monthly_zone_revenue(facts: DataFrame) -> DataFrame:
    """Monthly revenue per pickup zone name, month and service (two-phase hash aggregate)."""
    grouped = facts.groupBy(
        F.col("pickup_zone").alias("revenue_zone"),
        month_start(F.col("pickup_datetime")).alias("revenue_month"),
        F.col("service_type"),
    ).agg(
        *[F.sum(src).alias(dst) for src, dst in REVENUE_SUMS],
        F.count("tripid").alias("total_monthly_trips"),
        F.sum("passenger_count").alias("_passengers"),
        F.count("passenger_count").alias("_passenger_rows"),
        F.sum("trip_distance").alias("_distance"),
        F.count("trip_distance").alias("_distance_rows"),
    )
    return grouped.select(
        "revenue_zone",
        "revenue_month",
        "service_type",
        *[dst for _, dst in REVENUE_SUMS],
        "total_monthly_trips",
        (F.col("_passengers").cast("double") / F.col("_passenger_rows").cast("double")).alias(
            "avg_montly_passenger_count"
        ),
        exact_mean(F.col("_distance"), F.col("_distance_rows")).alias("avg_montly_trip_distance"),
    )


def dm_monthly_zone_revenue_fhvhv(facts: DataFrame) -> DataFrame:
    """Monthly high-volume money sums, trips and mean miles per pickup zone name, month, company."""
    grouped = facts.groupBy(
        F.col("pickup_zone").alias("revenue_zone"),
        month_start(F.col("pickup_datetime")).alias("revenue_month"),
        F.col("company_name"),
    ).agg(
        *[F.sum(c).alias(f"revenue_monthly_fhvhv_{c}") for c in FHVHV_REVENUE_COLUMNS],
        F.count("*").alias("total_monthly_trips"),
        F.sum("trip_miles").alias("_miles"),
        F.count("trip_miles").alias("_miles_rows"),
    )
    return grouped.select(
        "revenue_zone",
        "revenue_month",
        "company_name",
        *[f"revenue_monthly_fhvhv_{c}" for c in FHVHV_REVENUE_COLUMNS],
        "total_monthly_trips",
        exact_mean(F.col("_miles"), F.col("_miles_rows")).alias("avg_monthly_trip_miles"),
    )


# Lazy builders over a folder of landing tables ----------------------------------------


def zones_from(spark: SparkSession, source_dir: str) -> DataFrame:
    return dim_zones(read_zone_lookup(spark, source_dir))


def fact_trips_from(spark: SparkSession, source_dir: str) -> DataFrame:
    """The taxi trip fact, computed from the landing tables without storing it."""
    return fact_trips(
        stage_taxi_trips(read_trips(spark, source_dir, "green"), "green"),
        stage_taxi_trips(read_trips(spark, source_dir, "yellow"), "yellow"),
        zones_from(spark, source_dir),
    )


def fact_trips_fhvhv_from(spark: SparkSession, source_dir: str) -> DataFrame:
    return fact_trips_fhvhv(
        stage_fhvhv_trips(read_trips(spark, source_dir, "fhvhv")), zones_from(spark, source_dir)
    )


# Jobs that publish tables -----------------------------------------------------------


def dim_zones_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish ``dim_zones``, rebuilt in full, and return it."""
    ws = Workspace.create(spark, "dim_zones")
    return publish_table(zones_from(spark, source_dir), "dim_zones", ws.table("dim_zones"))


def fact_trips_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish ``fact_trips``, rebuilt in full, and return it."""
    ws = Workspace.create(spark, "fact_trips")
    return publish_table(fact_trips_from(spark, source_dir), "fact_trips", ws.table("fact_trips"))


def publish_checked(df: DataFrame, name: str, path: str, not_null_column: str) -> DataFrame:
    """Publish ``df`` as table ``name``, then fail the build if ``not_null_column`` has NULLs.

    The NULL count is observed while the table is written, so the check costs no
    extra pass; as in a model build, the table is published before its test fails.
    """
    observation = Observation(f"{name}_not_null")
    observed = df.observe(observation, F.count_if(F.col(not_null_column).isNull()).alias("nulls"))
    published = publish_table(observed, name, path)
    if observation.get["nulls"]:
        raise DataCheckError(
            f"{name}.{not_null_column} has {observation.get['nulls']} NULL values; error-severity not_null check failed"
        )
    return published


def dm_monthly_zone_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish ``dm_monthly_zone_revenue``; fail if any total is NULL."""
    ws = Workspace.create(spark, "dm_monthly_zone_revenue")
    return publish_checked(
        dm_monthly_zone_revenue(fact_trips_from(spark, source_dir)),
        "dm_monthly_zone_revenue",
        ws.table("dm_monthly_zone_revenue"),
        "revenue_monthly_total_amount",
    )


def fact_trips_fhvhv_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the high-volume trip fact, rebuilt in full, and return it."""
    ws = Workspace.create(spark, "fact_trips_fhvhv")
    return publish_table(
        fact_trips_fhvhv_from(spark, source_dir), "fact_trips_fhvhv", ws.table("fact_trips_fhvhv")
    )


def dm_monthly_zone_revenue_fhvhv_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the high-volume monthly mart; fail if any total is NULL."""
    ws = Workspace.create(spark, "dm_monthly_zone_revenue_fhvhv")
    return publish_checked(
        dm_monthly_zone_revenue_fhvhv(fact_trips_fhvhv_from(spark, source_dir)),
        "dm_monthly_zone_revenue_fhvhv",
        ws.table("dm_monthly_zone_revenue_fhvhv"),
        "revenue_monthly_fhvhv_total_amount",
    )
