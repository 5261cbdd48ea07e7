"""How published revenue figures grew as landing files arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.config import TAXI_SERVICES, service_spec
from cabflow.functions import month_start, to_money
from cabflow.plans.staging import prepare_taxi_rows, staging_filter, survivor_key
from cabflow.sources.landing import read_trips, with_file_month


def trip_arrivals(rows: DataFrame, service: str) -> DataFrame:
    """Every staged trip with the month of the earliest landing file that holds its key.

    One aggregation per trip key with partial results before the shuffle, so a key repeated
    in very many rows is no burden to one task.
    """
    spec = service_spec(service)
    rows = prepare_taxi_rows(with_file_month(rows.where(F.col("fare_amount") > 0)))
    rows = rows.where(staging_filter(rows, service))
    file_month = F.make_timestamp_ntz("year", "month", *[F.lit(n) for n in (1, 0, 0, 0)])
    standing = F.struct(survivor_key(rows, service).alias("order"), F.abs(to_money(F.col("total_amount"))).alias("total"))
    trips = rows.groupBy("vendorid", spec.pickup_column).agg(
        F.min(file_month).alias("file_month"), F.min(standing).alias("standing")
    )
    return trips.select(
        F.lit(spec.service_type).alias("service_type"), month_start(F.col(spec.pickup_column)).alias("revenue_month"),
        "file_month", F.col("standing.total").alias("total_amount"),
    )


def revenue_history(arrivals: DataFrame) -> DataFrame:
    """Trips and revenue that each landing file brought to each month, and the totals so far."""
    keys = ["service_type", "revenue_month"]
    by_file = arrivals.groupBy(*keys, "file_month").agg(
        F.count("*").alias("new_trips"), F.sum("total_amount").cast("decimal(38,9)").alias("new_total")
    )
    so_far = Window.partitionBy(*keys).orderBy("file_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return by_file.select(
        *keys, "file_month", "new_trips", F.sum("new_trips").over(so_far).alias("trips_so_far"),
        "new_total", F.sum("new_total").over(so_far).cast("decimal(38,9)").alias("total_so_far"),
    )


def revenue_history_by_file_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The growth of each month's yellow and green revenue, file by file."""
    arrivals = None
    for service in TAXI_SERVICES:
        own = trip_arrivals(read_trips(spark, source_dir, service), service)
        arrivals = own if arrivals is None else arrivals.union(own)
    return revenue_history(arrivals)
