"""How many taxis are under way at once.

A trip is +1 at its pickup and -1 at its dropoff. Changes are first summed per instant, then
swept hour by hour: each hour finds its highest level above the one it begins with, and the
levels at which hours begin follow from a running total of the hours' net changes, a table
bounded by the calendar. No day or service has to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.config import TAXI_SERVICES, service_spec
from cabflow.functions import pickup_date
from cabflow.plans.staging import staging_filter
from cabflow.sources.landing import read_trips


def trips_under_way(rows: DataFrame, service: str) -> DataFrame:
    """(service_type, started, ended) of trips that pass staging's filters and last up to a day.

    Rows that are equal but for their landing file are one trip; trips that only share vendor
    and pickup time are different taxis.
    """
    spec = service_spec(service)
    started, ended = F.col(spec.pickup_column), F.col(spec.dropoff_column)
    lasting = (ended > started) & (ended <= started + F.expr("INTERVAL 24 HOURS"))
    rows = rows.where(F.col("fare_amount") > 0).where(staging_filter(rows, service) & lasting)
    trips = rows.drop("source_file").distinct()
    return trips.select(F.lit(spec.service_type).alias("service_type"), started.alias("started"), ended.alias("ended"))


def peak_concurrent(trips: DataFrame) -> DataFrame:
    """Per service and day, the most trips under way at one instant and the first such instant.

    A trip is under way from its start to just before its end. A day begins with the trips
    still under way from the day before.
    """
    changes = trips.select("service_type", F.col("started").alias("at"), F.lit(1).alias("change")).union(
        trips.select("service_type", F.col("ended").alias("at"), F.lit(-1).alias("change"))
    )
    changes = changes.groupBy("service_type", "at").agg(F.sum("change").alias("change"))
    day, hour = pickup_date(F.col("at")).alias("day"), F.hour("at").alias("hour")
    midnights = changes.select("service_type", day).distinct()
    midnights = midnights.select("service_type", F.col("day").cast("timestamp_ntz").alias("at"), F.lit(0).cast("long").alias("change"))
    changes = changes.union(midnights).groupBy("service_type", "at").agg(F.sum("change").alias("change"))

    within = Window.partitionBy("service_type", "day", "hour").orderBy("at")
    swept = changes.select("service_type", day, hour, "at", "change").withColumn("level", F.sum("change").over(within))
    hours = swept.groupBy("service_type", "day", "hour").agg(
        F.sum("change").alias("net"), F.min(F.struct((-F.col("level")).alias("below"), "at")).alias("top")
    )
    earlier = Window.partitionBy("service_type").orderBy("day", "hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.withColumn("carried", F.coalesce(F.sum("net").over(earlier), F.lit(0)))
    top = F.struct((F.col("top.below") - F.col("carried")).alias("below"), F.col("top.at").alias("at"))
    days = hours.groupBy("service_type", "day").agg(F.min(top).alias("top"))
    return days.select("service_type", "day", (-F.col("top.below")).alias("peak_trips"), F.col("top.at").alias("peak_at")).where(
        "peak_trips > 0"
    )


def peak_concurrent_trips_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most yellow and green trips under way at once on each day."""
    trips = None
    for service in TAXI_SERVICES:
        own = trips_under_way(read_trips(spark, source_dir, service), service)
        trips = own if trips is None else trips.union(own)
    return peak_concurrent(trips)
