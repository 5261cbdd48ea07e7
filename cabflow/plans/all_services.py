"""For-hire trips staged like the other services, and one fact over all four."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.functions import round_to_long, surrogate_key, to_money
from cabflow.plans import core
from cabflow.sources.landing import read_trips
from cabflow.sources.storage import Workspace, publish_table, publish_view

ALL_SERVICES_COLUMNS = [
    "tripid", "service_type", "pickup_datetime", "dropoff_datetime", "pickup_locationid", "pickup_borough",
    "pickup_zone", "dropoff_locationid", "dropoff_borough", "dropoff_zone", "trip_distance", "total_amount",
]


def stage_fhv_trips(raw: DataFrame) -> DataFrame:
    """For-hire trips, one row per dispatching base and pickup time, zone ids as whole numbers.

    The smallest row in the order of the other columns stands for a repeated key. It is found
    by an aggregation, so a key held by very many rows is reduced before the shuffle.
    """
    rows = raw.select(
        "dispatching_base_num", "pickup_datetime",
        F.struct(
            F.col("dropoff_datetime"), round_to_long(F.col("pulocationid")).alias("pickup_locationid"),
            round_to_long(F.col("dolocationid")).alias("dropoff_locationid"), round_to_long(F.col("sr_flag")).alias("sr_flag"),
            F.col("affiliated_base_number"),
        ).alias("rest"),
    )
    trips = rows.groupBy("dispatching_base_num", "pickup_datetime").agg(F.min("rest").alias("rest"))
    key_types = [trips.schema[c].dataType for c in ("dispatching_base_num", "pickup_datetime")]
    return trips.select(
        surrogate_key(F.col("dispatching_base_num"), F.col("pickup_datetime"), types=key_types).alias("tripid"),
        "dispatching_base_num", "rest.affiliated_base_number", "pickup_datetime", "rest.dropoff_datetime",
        "rest.pickup_locationid", "rest.dropoff_locationid", "rest.sr_flag",
    )


def fact_trips_all_services(facts: DataFrame, fhvhv_facts: DataFrame, stg_fhv: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips of all four services between known zones.

    Distance and revenue are NULL for the for-hire service, which records neither.
    """
    missing = F.lit(None).cast("decimal(38,9)")
    fhv = core.attach_zones(stg_fhv, zones).withColumns(
        {"service_type": F.lit("FHV"), "trip_distance": missing, "total_amount": missing}
    )
    fhvhv = fhvhv_facts.withColumns({"service_type": F.lit("FHVHV"), "trip_distance": to_money(F.col("trip_miles"))})
    return (
        facts.select(*ALL_SERVICES_COLUMNS)
        .unionByName(fhv.select(*ALL_SERVICES_COLUMNS))
        .unionByName(fhvhv.select(*ALL_SERVICES_COLUMNS))
    )


def fhv_staging_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the staged for-hire trips as the view ``fhv_staging``."""
    return publish_view(stage_fhv_trips(read_trips(spark, source_dir, "fhv")), "fhv_staging")


def fact_trips_all_services_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the fact over all four services, rebuilt in full."""
    facts = fact_trips_all_services(
        core.fact_trips_from(spark, source_dir),
        core.fact_trips_fhvhv_from(spark, source_dir),
        stage_fhv_trips(read_trips(spark, source_dir, "fhv")),
        core.zones_from(spark, source_dir),
    )
    ws = Workspace.create(spark, "fact_trips_all_services")
    return publish_table(facts, "fact_trips_all_services", ws.table("fact_trips_all_services"))
