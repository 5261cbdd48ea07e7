"""Reports over the trip facts and marts.

Each report is a DataFrame function of its inputs plus a job that computes the
inputs from a folder of landing tables. All of them are hash aggregations, which
Spark runs in two phases (a partial aggregate before the shuffle), so a hot pickup
zone is combined on the map side instead of landing whole in one task. Shares and
running totals are windows over the already aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.functions import (
    month_start,
    nan_to_null,
    pickup_date,
    seconds_between,
    vendor_name,
    weekday_monday_first,
)
from cabflow.operators.joins import fits_broadcast
from cabflow.operators.graph import pagerank
from cabflow.operators.sketches import approx_quantiles, heavy_hitters
from cabflow.plans.core import (
    MAX_BROADCAST_ZONES,
    dm_monthly_zone_revenue,
    fact_trips_fhvhv_from,
    fact_trips_from,
    known_zones,
    zones_from,
)
from cabflow.sources.landing import read_trips, with_file_month
from cabflow.sources.storage import Workspace

MONTH = "revenue_month"


def _month(df: DataFrame) -> DataFrame:
    return df.withColumn(MONTH, month_start(F.col("pickup_datetime")))


def _share(count_col: str, *partition: str) -> Column:
    """``count_col`` over its total within ``partition``, as double."""
    return (F.col(count_col) / F.sum(count_col).over(Window.partitionBy(*partition))).cast("double")


def _ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double; NULL when the denominator is 0 or NULL."""
    return F.when(denominator != 0, numerator.cast("double") / denominator.cast("double"))


def _count_if(condition: Column) -> Column:
    return F.count_if(F.coalesce(condition, F.lit(False)))


def _mean_double(c: Column) -> Column:
    """Mean of a decimal column as double (decimal average first, so no float sum)."""
    return F.avg(c).cast("double")


def _small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if fits_broadcast(df, MAX_BROADCAST_ZONES) else df


# Taxi fact reports -------------------------------------------------------------------


def revenue_by_borough_month(facts: DataFrame) -> DataFrame:
    return (
        _month(facts)
        .groupBy("pickup_borough", MONTH, "service_type")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("fare_amount").alias("fare"),
            F.sum("total_amount").alias("total"),
        )
    )


def zone_pair_trip_flows(facts: DataFrame) -> DataFrame:
    return (
        _month(facts)
        .groupBy("pickup_locationid", "dropoff_locationid", MONTH)
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("total_amount").alias("total"),
            _mean_double(F.col("trip_distance")).alias("avg_distance"),
        )
    )


def hourly_pickup_demand(facts: DataFrame) -> DataFrame:
    return facts.groupBy(
        "pickup_locationid",
        "service_type",
        weekday_monday_first(F.col("pickup_datetime")).alias("weekday"),
        F.hour("pickup_datetime").cast("int").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("trips"))


def payment_mix_monthly(facts: DataFrame) -> DataFrame:
    grouped = (
        _month(facts)
        .groupBy("service_type", MONTH, "payment_type_description")
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("total"))
    )
    return grouped.withColumn("trip_share", _share("trips", "service_type", MONTH))


def tip_share_by_payment(facts: DataFrame) -> DataFrame:
    grouped = facts.groupBy("service_type", "payment_type").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("tip_amount").alias("tips"),
        F.sum("fare_amount").alias("fares"),
    )
    return grouped.withColumn("tip_share", _ratio(F.col("tips"), F.col("fares")))


# Longest duration counted as a real trip, in seconds.
MAX_TRIP_SECONDS = 86_400


def trip_duration_by_zone(facts: DataFrame) -> DataFrame:
    seconds = seconds_between(F.col("pickup_datetime"), F.col("dropoff_datetime"))
    with_duration = _month(facts).withColumn("_seconds", seconds)
    valid = F.col("_seconds").isNotNull() & F.col("_seconds").between(0, MAX_TRIP_SECONDS)
    valid_seconds = F.when(valid, F.col("_seconds"))
    return with_duration.groupBy(
        F.col("pickup_zone").alias("revenue_zone"), MONTH, "service_type"
    ).agg(
        _count_if(valid).alias("trips"),
        _count_if(~valid).alias("excluded"),
        (F.avg(valid_seconds) / 60.0).cast("double").alias("avg_minutes"),
        (F.max(valid_seconds) / 60.0).cast("double").alias("max_minutes"),
    )


# Service zones that mark an airport.
AIRPORT_SERVICE_ZONES = ("Airports", "EWR")


def airport_trip_revenue(facts: DataFrame, zones: DataFrame) -> DataFrame:
    airports = _small(
        zones.where(F.col("service_zone").isin(*AIRPORT_SERVICE_ZONES)).select(
            F.col("locationid").alias("airport_locationid")
        )
    )
    base = _month(facts).select(
        "pickup_locationid", "dropoff_locationid", MONTH, "service_type", "total_amount", "tolls_amount"
    )
    departures = base.join(
        airports, F.col("pickup_locationid") == F.col("airport_locationid"), "inner"
    ).withColumn("direction", F.lit("from"))
    arrivals = base.join(
        airports, F.col("dropoff_locationid") == F.col("airport_locationid"), "inner"
    ).withColumn("direction", F.lit("to"))
    return (
        departures.unionByName(arrivals)
        .groupBy("airport_locationid", "direction", MONTH, "service_type")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("total_amount").alias("total"),
            F.sum("tolls_amount").alias("tolls"),
        )
    )


def vendor_monthly_share(facts: DataFrame) -> DataFrame:
    grouped = _month(facts).groupBy("service_type", MONTH, "vendorid").agg(F.count(F.lit(1)).alias("trips"))
    return grouped.select(
        "service_type",
        MONTH,
        "vendorid",
        vendor_name(F.col("vendorid")).alias("vendor_name"),
        "trips",
        _share("trips", "service_type", MONTH).alias("trip_share"),
    )


def top_zones_by_revenue(mart: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` zones by total per month and service; NULL totals rank last."""
    w = Window.partitionBy(MONTH, "service_type").orderBy(
        F.col("revenue_monthly_total_amount").desc_nulls_last(), F.col("revenue_zone").asc()
    )
    ranked = mart.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)
    return ranked.select(
        MONTH,
        "service_type",
        "rank",
        "revenue_zone",
        F.col("revenue_monthly_total_amount").alias("total"),
        F.col("total_monthly_trips").alias("trips"),
    )


def daily_revenue_running_total(facts: DataFrame) -> DataFrame:
    daily = facts.groupBy("service_type", pickup_date(F.col("pickup_datetime")).alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("total")
    )
    w = (
        Window.partitionBy("service_type", F.trunc("pickup_date", "month"))
        .orderBy("pickup_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.withColumn("month_to_date", F.sum("total").over(w))


def revenue_by_rate_code(facts: DataFrame) -> DataFrame:
    return (
        _month(facts)
        .groupBy("service_type", MONTH, "ratecodeid")
        .agg(
            F.first("rate_description", ignorenulls=True).alias("rate_description"),
            F.count(F.lit(1)).alias("trips"),
            F.sum("fare_amount").alias("fare"),
            F.sum("total_amount").alias("total"),
            _mean_double(F.col("trip_distance")).alias("avg_distance"),
        )
    )


def zone_coverage_gaps(facts: DataFrame, zones: DataFrame) -> DataFrame:
    """Known zones with no pickup of a service in a month of that service's span.

    The candidate grid is the zone dimension times each service's calendar months:
    both are bounded by the calendar and the lookup, not by trip volume.
    """
    present = _month(facts).select(
        F.col("pickup_locationid").alias("locationid"), "service_type", MONTH
    ).distinct()
    spans = present.groupBy("service_type").agg(
        F.min(MONTH).alias("_first"), F.max(MONTH).alias("_last")
    )
    months = spans.select(
        "service_type",
        F.explode(
            F.sequence(F.col("_first").cast("date"), F.col("_last").cast("date"), F.expr("INTERVAL 1 MONTH"))
        ).alias("_month"),
    ).select("service_type", F.col("_month").cast("timestamp_ntz").alias(MONTH))
    candidates = months.crossJoin(_small(known_zones(zones).select("locationid", "zone")))
    return candidates.join(present, ["locationid", "service_type", MONTH], "left_anti").select(
        "locationid", "service_type", MONTH, "zone"
    )


def zone_revenue_month_over_month(mart: DataFrame) -> DataFrame:
    w = Window.partitionBy("revenue_zone", "service_type").orderBy(MONTH)
    prior_month = F.lag(MONTH).over(w)
    prior_total = F.lag("revenue_monthly_total_amount").over(w)
    expected = F.add_months(F.col(MONTH).cast("date"), -1).cast("timestamp_ntz")
    with_prev = mart.select(
        "revenue_zone",
        MONTH,
        "service_type",
        F.col("revenue_monthly_total_amount").alias("total"),
        F.when(prior_month == expected, prior_total).alias("previous_total"),
    )
    change = (F.col("total").cast("decimal(28,9)") - F.col("previous_total").cast("decimal(28,9)")).cast(
        "decimal(38,9)"
    )
    return with_prev.withColumn("change", change)


def trip_plausibility_report(facts: DataFrame) -> DataFrame:
    seconds = seconds_between(F.col("pickup_datetime"), F.col("dropoff_datetime"))
    bad_duration = (seconds <= 0) | (seconds > MAX_TRIP_SECONDS)
    distance = F.col("trip_distance")
    bad_distance = (distance <= 0) | (distance > 500)
    mph = distance.cast("double") / (seconds.cast("double") / 3600.0)
    first_bad_duration = F.coalesce(bad_duration, F.lit(False))
    first_bad_distance = ~first_bad_duration & F.coalesce(bad_distance, F.lit(False))
    too_fast = ~first_bad_duration & ~first_bad_distance & F.coalesce(mph > 100, F.lit(False))
    return (
        _month(facts)
        .groupBy("service_type", MONTH)
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count_if(first_bad_duration).alias("bad_duration"),
            F.count_if(first_bad_distance).alias("bad_distance"),
            F.count_if(too_fast).alias("too_fast"),
        )
    )


def service_zone_revenue(facts: DataFrame, zones: DataFrame) -> DataFrame:
    lookup = _small(
        zones.select(
            F.col("locationid").alias("pickup_locationid"),
            F.col("service_zone").alias("pickup_service_zone"),
        )
    )
    return (
        _month(facts)
        .join(lookup, "pickup_locationid", "left")
        .groupBy("service_type", "pickup_service_zone", MONTH)
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("total_amount").alias("total"),
            _count_if(F.col("trip_type") == 1).alias("street_hails"),
        )
    )


def reconcile_mart_to_fact(facts: DataFrame, mart: DataFrame) -> DataFrame:
    """Per service and month, fact rows and totals next to the mart's sums."""
    fact_side = _month(facts).groupBy(F.col("service_type"), MONTH).agg(
        F.count(F.lit(1)).alias("fact_trips"), F.sum("total_amount").alias("fact_total")
    )
    mart_side = mart.groupBy("service_type", MONTH).agg(
        F.sum("total_monthly_trips").alias("mart_trips"),
        F.sum("revenue_monthly_total_amount").alias("mart_total"),
    )
    joined = fact_side.join(mart_side, ["service_type", MONTH], "full_outer")
    matches = F.coalesce(
        (F.col("fact_trips") == F.col("mart_trips")) & F.col("fact_total").eqNullSafe(F.col("mart_total")),
        F.lit(False),
    )
    return joined.select(
        "service_type",
        MONTH,
        F.col("fact_trips").cast("long").alias("fact_trips"),
        F.col("mart_trips").cast("long").alias("mart_trips"),
        F.col("fact_total").cast("decimal(38,9)").alias("fact_total"),
        F.col("mart_total").cast("decimal(38,9)").alias("mart_total"),
        matches.alias("matches"),
    )


# High-volume fact reports --------------------------------------------------------------


def fhvhv_company_monthly_share(facts: DataFrame) -> DataFrame:
    grouped = _month(facts).groupBy(MONTH, "company_name").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("total")
    )
    return grouped.withColumn("trip_share", _share("trips", MONTH))


def fhvhv_driver_pay_ratio(facts: DataFrame) -> DataFrame:
    grouped = _month(facts).groupBy("company_name", MONTH).agg(
        F.sum("base_passenger_fare").alias("fares"),
        F.sum("driver_pay").alias("driver_pay"),
        F.sum("company_pay").alias("company_pay"),
    )
    return grouped.withColumn("pay_ratio", _ratio(F.col("driver_pay"), F.col("fares")))


def _flag(name: str) -> Column:
    """A Y/N flag is yes only when it is exactly 'Y'."""
    return F.coalesce(F.col(name) == F.lit("Y"), F.lit(False))


def fhvhv_shared_ride_match_rate(facts: DataFrame) -> DataFrame:
    grouped = _month(facts).groupBy("company_name", MONTH).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(_flag("shared_request_flag")).alias("requested"),
        F.count_if(_flag("shared_request_flag") & _flag("shared_match_flag")).alias("matched"),
    )
    return grouped.withColumn("match_rate", _ratio(F.col("matched"), F.col("requested")))


def fhvhv_wav_fulfilment(facts: DataFrame) -> DataFrame:
    grouped = _month(facts).groupBy("company_name", MONTH).agg(
        F.count_if(_flag("wav_request_flag")).alias("wav_requested"),
        F.count_if(_flag("wav_request_flag") & _flag("wav_match_flag")).alias("wav_served"),
        F.count_if(~_flag("wav_request_flag") & _flag("wav_match_flag")).alias("unrequested_wav"),
    )
    return grouped.withColumn("fulfilment", _ratio(F.col("wav_served"), F.col("wav_requested")))


# Longest wait from request to pickup counted as real, in seconds.
MAX_WAIT_SECONDS = 3_600


def fhvhv_pickup_wait_times(facts: DataFrame) -> DataFrame:
    wait = seconds_between(F.col("request_datetime"), F.col("pickup_datetime"))
    valid = F.coalesce(wait.between(0, MAX_WAIT_SECONDS), F.lit(False))
    return (
        _month(facts)
        .groupBy("pickup_locationid", MONTH)
        .agg(
            F.count_if(valid).alias("trips"),
            F.count_if(~valid).alias("excluded"),
            F.avg(F.when(valid, wait)).cast("double").alias("avg_wait_seconds"),
            F.count("on_scene_datetime").alias("on_scene_known"),
        )
    )


def cross_service_zone_month(facts: DataFrame, fhvhv_facts: DataFrame) -> DataFrame:
    taxi = _month(facts).select(F.col("pickup_zone").alias("revenue_zone"), MONTH, "service_type")
    hv = _month(fhvhv_facts).select(
        F.col("pickup_zone").alias("revenue_zone"), MONTH, F.lit("FHVHV").alias("service_type")
    )
    grouped = (
        taxi.unionByName(hv)
        .groupBy("revenue_zone", MONTH)
        .agg(
            F.count_if(F.col("service_type") == "Yellow").alias("yellow_trips"),
            F.count_if(F.col("service_type") == "Green").alias("green_trips"),
            F.count_if(F.col("service_type") == "FHVHV").alias("fhvhv_trips"),
        )
    )
    all_trips = F.col("yellow_trips") + F.col("green_trips") + F.col("fhvhv_trips")
    return grouped.withColumn("all_trips", all_trips).withColumn(
        "fhvhv_share", _ratio(F.col("fhvhv_trips"), F.col("all_trips"))
    )


def congestion_surcharge_monthly(facts: DataFrame, fhvhv_facts: DataFrame) -> DataFrame:
    taxi = facts.select("service_type", "pickup_datetime", "congestion_surcharge")
    hv = fhvhv_facts.select(F.lit("FHVHV").alias("service_type"), "pickup_datetime", "congestion_surcharge")
    return (
        _month(taxi.unionByName(hv))
        .groupBy("service_type", MONTH)
        .agg(
            F.count(F.lit(1)).alias("trips"),
            _count_if(F.col("congestion_surcharge") > 0).alias("charged"),
            F.sum("congestion_surcharge").alias("collected"),
            F.count_if(F.col("congestion_surcharge").isNull()).alias("missing"),
        )
    )


def fhv_base_monthly_trips(fhv_rows: DataFrame) -> DataFrame:
    """Trips per dispatching base and landing-file month, after exact-copy removal."""
    distinct_rows = fhv_rows.dropDuplicates()
    return (
        with_file_month(distinct_rows)
        .groupBy("dispatching_base_num", "year", "month")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count(nan_to_null(F.col("pulocationid"))).alias("with_pickup_zone"),
            _count_if(F.col("sr_flag") == 1).alias("shared"),
        )
    )


# Jobs over a folder of landing tables ------------------------------------------------


def _taxi_report(fn):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return fn(fact_trips_from(spark, source_dir))

    job.__name__ = f"{fn.__name__}_job"
    job.__doc__ = f"{fn.__name__} over the taxi trip fact built from ``source_dir``."
    return job


def _taxi_zone_report(fn):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return fn(fact_trips_from(spark, source_dir), zones_from(spark, source_dir))

    job.__name__ = f"{fn.__name__}_job"
    job.__doc__ = f"{fn.__name__} over the taxi trip fact and zone dimension from ``source_dir``."
    return job


def _mart_report(fn):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return fn(dm_monthly_zone_revenue(fact_trips_from(spark, source_dir)))

    job.__name__ = f"{fn.__name__}_job"
    job.__doc__ = f"{fn.__name__} over the monthly zone revenue mart built from ``source_dir``."
    return job


def _fhvhv_report(fn):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return fn(fact_trips_fhvhv_from(spark, source_dir))

    job.__name__ = f"{fn.__name__}_job"
    job.__doc__ = f"{fn.__name__} over the high-volume trip fact built from ``source_dir``."
    return job


def _both_facts_report(fn):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return fn(fact_trips_from(spark, source_dir), fact_trips_fhvhv_from(spark, source_dir))

    job.__name__ = f"{fn.__name__}_job"
    job.__doc__ = f"{fn.__name__} over both trip facts built from ``source_dir``."
    return job


revenue_by_borough_month_job = _taxi_report(revenue_by_borough_month)
zone_pair_trip_flows_job = _taxi_report(zone_pair_trip_flows)
hourly_pickup_demand_job = _taxi_report(hourly_pickup_demand)
payment_mix_monthly_job = _taxi_report(payment_mix_monthly)
tip_share_by_payment_job = _taxi_report(tip_share_by_payment)
trip_duration_by_zone_job = _taxi_report(trip_duration_by_zone)
vendor_monthly_share_job = _taxi_report(vendor_monthly_share)
daily_revenue_running_total_job = _taxi_report(daily_revenue_running_total)
revenue_by_rate_code_job = _taxi_report(revenue_by_rate_code)
trip_plausibility_report_job = _taxi_report(trip_plausibility_report)
airport_trip_revenue_job = _taxi_zone_report(airport_trip_revenue)
zone_coverage_gaps_job = _taxi_zone_report(zone_coverage_gaps)
service_zone_revenue_job = _taxi_zone_report(service_zone_revenue)
top_zones_by_revenue_job = _mart_report(top_zones_by_revenue)
zone_revenue_month_over_month_job = _mart_report(zone_revenue_month_over_month)
fhvhv_company_monthly_share_job = _fhvhv_report(fhvhv_company_monthly_share)
fhvhv_driver_pay_ratio_job = _fhvhv_report(fhvhv_driver_pay_ratio)
fhvhv_shared_ride_match_rate_job = _fhvhv_report(fhvhv_shared_ride_match_rate)
fhvhv_wav_fulfilment_job = _fhvhv_report(fhvhv_wav_fulfilment)
fhvhv_pickup_wait_times_job = _fhvhv_report(fhvhv_pickup_wait_times)
cross_service_zone_month_job = _both_facts_report(cross_service_zone_month)
congestion_surcharge_monthly_job = _both_facts_report(congestion_surcharge_monthly)


def reconcile_mart_to_fact_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check that the revenue mart adds up to the trip fact, from one build."""
    facts = fact_trips_from(spark, source_dir)
    return reconcile_mart_to_fact(facts, dm_monthly_zone_revenue(facts))


def fhv_base_monthly_trips_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """For-hire trips per dispatching base and landing-file month."""
    return fhv_base_monthly_trips(read_trips(spark, source_dir, "fhv"))


# Approximate summaries -----------------------------------------------------------------


def approx_fare_quantiles(facts: DataFrame) -> DataFrame:
    """Approximate median and 90th-percentile fare per pickup zone name and service."""
    q = approx_quantiles(
        facts.withColumnRenamed("pickup_zone", "revenue_zone"),
        ["revenue_zone", "service_type"],
        F.col("fare_amount"),
        [0.5, 0.9],
    )
    return q.select(
        "revenue_zone", "service_type", "trips", F.col("_q0").alias("median_fare"), F.col("_q1").alias("p90_fare")
    )


# Share of all trips above which a zone pair is reported.
HEAVY_HITTER_SHARE = 0.005


def heavy_hitter_zone_pairs(facts: DataFrame, min_share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Pickup-dropoff id pairs carrying at least ``min_share`` of all taxi trips."""
    hits = heavy_hitters(facts, ["pickup_locationid", "dropoff_locationid"], min_share)
    return hits.select("pickup_locationid", "dropoff_locationid", F.col("_n").cast("double").alias("approx_trips"))


approx_fare_quantiles_job = _taxi_report(approx_fare_quantiles)
heavy_hitter_zone_pairs_job = _taxi_report(heavy_hitter_zone_pairs)


def zone_flow_rank(facts: DataFrame, zones: DataFrame, scratch_path: str) -> DataFrame:
    """PageRank of zones in the trip-flow graph (each trip an edge pickup -> dropoff)."""
    edges = facts.groupBy(
        F.col("pickup_locationid").alias("src"), F.col("dropoff_locationid").alias("dst")
    ).agg(F.count(F.lit(1)).alias("weight"))
    ranks = pagerank(edges, scratch_path)
    names = _small(zones.select(F.col("locationid").alias("node"), "zone"))
    return ranks.join(names, "node", "left").select(F.col("node").alias("locationid"), "zone", "rank")


def zone_flow_rank_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """PageRank of zones in the trip-flow graph of the taxi fact."""
    ws = Workspace.create(spark, "zone_flow_rank")
    return zone_flow_rank(fact_trips_from(spark, source_dir), zones_from(spark, source_dir), ws.path("pagerank"))


# Added reports ----------------------------------------------------------------------------

# Time-of-day bands of the pickup hour: (name, first hour, last hour), covering 0-23.
HOUR_BANDS = [
    ("night", 0, 5),
    ("morning_peak", 6, 9),
    ("midday", 10, 15),
    ("evening_peak", 16, 19),
    ("evening", 20, 23),
]


def hour_band(ts: Column) -> Column:
    hour = F.hour(ts)
    expr = None
    for name, first, last in HOUR_BANDS:
        expr = (F.when if expr is None else expr.when)(hour.between(first, last), F.lit(name))
    return expr


def zone_revenue_by_hour_band(facts: DataFrame) -> DataFrame:
    """Trips and revenue per pickup zone name, month, service and time-of-day band."""
    return (
        _month(facts)
        .groupBy(
            F.col("pickup_zone").alias("revenue_zone"),
            MONTH,
            "service_type",
            hour_band(F.col("pickup_datetime")).alias("hour_band"),
        )
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("total"))
    )


# Trips longer than this many seconds count as long trips.
LONG_TRIP_SECONDS = 3_600


def fhvhv_trip_time_by_zone(facts: DataFrame) -> DataFrame:
    """High-volume trip time and speed per pickup zone id and month.

    avg_trip_minutes averages trip_time over trips that have one; avg_mph averages
    the speed of trips with positive miles and time; long_trips counts trips over
    an hour.
    """
    timed = F.col("trip_time") > 0
    mph = F.when(timed & (F.col("trip_miles") > 0), F.col("trip_miles").cast("double") / (F.col("trip_time") / 3600.0))
    return (
        _month(facts)
        .groupBy("pickup_locationid", MONTH)
        .agg(
            F.count(F.lit(1)).alias("trips"),
            (F.avg("trip_time") / 60.0).cast("double").alias("avg_trip_minutes"),
            F.avg(mph).cast("double").alias("avg_mph"),
            _count_if(F.col("trip_time") > LONG_TRIP_SECONDS).alias("long_trips"),
        )
    )


zone_revenue_by_hour_band_job = _taxi_report(zone_revenue_by_hour_band)
fhvhv_trip_time_by_zone_job = _fhvhv_report(fhvhv_trip_time_by_zone)
