"""Staging: clean, deduplicate and conform raw trips to one layout per service.

Yellow and green trips share a 23-column layout. A row is kept when it has a
vendor, a pickup inside the accepted range and a positive fare; then one row is
kept per trip key (vendor, pickup time). High-volume for-hire trips get their own
28-column layout keyed by licence, base, request and pickup time.

The survivor for a repeated key is the first row in the order of its non-key
columns (ascending, NULL last), so the result is the same on every run and
every partitioning. The rank is a window with a ``row_number() = 1`` filter, which
Spark runs as a partial group limit before the shuffle: repeated keys, even a hot
one, are cut to one row per map task before any data moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.config import PICKUP_LOWER_BOUND, PICKUP_UPPER_BOUND, service_spec
from cabflow.functions import (
    company_name,
    nan_to_null,
    payment_type_description,
    round_to_long,
    surrogate_key,
    to_money,
    vendor_name,
)
from cabflow.operators.dedupe import first_per_key
from cabflow.sources.landing import read_trips
from cabflow.sources.storage import publish_view

STAGING_COLUMNS = [
    "tripid", "vendorid", "vendor_name", "ratecodeid", "pickup_locationid",
    "dropoff_locationid", "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag",
    "passenger_count", "trip_distance", "trip_type", "fare_amount", "extra", "mta_tax",
    "tip_amount", "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount",
    "payment_type", "payment_type_description", "congestion_surcharge",
]

# Money columns of the taxi layout, made non-negative by staging.
TAXI_MONEY_COLUMNS = [
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
    "improvement_surcharge", "total_amount", "congestion_surcharge",
]

FHVHV_STAGING_COLUMNS = [
    "tripid", "hvfhs_license_num", "company_name", "dispatching_base_num",
    "pickup_datetime", "dropoff_datetime", "request_datetime", "on_scene_datetime",
    "trip_miles", "trip_time", "originating_base_num", "pickup_locationid",
    "dropoff_locationid", "base_passenger_fare", "tolls", "bcf", "sales_tax",
    "congestion_surcharge", "airport_fee", "tips", "driver_pay", "company_pay",
    "total_amount", "shared_request_flag", "shared_match_flag", "access_a_ride_flag",
    "wav_request_flag", "wav_match_flag",
]

FHVHV_MONEY_COLUMNS = [
    "base_passenger_fare", "tolls", "bcf", "sales_tax", "congestion_surcharge",
    "airport_fee", "tips", "driver_pay",
]
FHVHV_KEY_COLUMNS = ["hvfhs_license_num", "dispatching_base_num", "request_datetime", "pickup_datetime"]


def clean_doubles(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Turn NaN into NULL in every floating column except those in ``keep``."""
    changes = {
        f.name: nan_to_null(F.col(f.name))
        for f in df.schema.fields
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)) and f.name not in keep
    }
    return df.withColumns(changes) if changes else df


def fill_passenger_count(df: DataFrame) -> DataFrame:
    """The load step's fill: a missing (NULL or NaN) passenger count becomes 0."""
    return df.withColumn(
        "passenger_count", F.coalesce(nan_to_null(F.col("passenger_count")), F.lit(0.0))
    )


def _taxi_columns(service: str) -> tuple[str, str]:
    spec = service_spec(service)
    if service not in ("yellow", "green"):
        raise ValueError(f"taxi staging covers yellow and green, not {service!r}")
    return spec.pickup_column, spec.dropoff_column


# Columns deciding which row stands for a repeated trip key, in priority order,
# with the type each is compared as. "dropoff" is the service's dropoff column.
SURVIVOR_FIELDS = [
    ("ratecodeid", "double"), ("pulocationid", "long"), ("dolocationid", "long"),
    ("dropoff", "timestamp_ntz"), ("store_and_fwd_flag", "string"), ("passenger_count", "double"),
    ("trip_distance", "double"), ("trip_type", "double"), ("fare_amount", "double"),
    ("extra", "double"), ("mta_tax", "double"), ("tip_amount", "double"), ("tolls_amount", "double"),
    ("ehail_fee", "double"), ("improvement_surcharge", "double"), ("total_amount", "double"),
    ("payment_type", "double"), ("congestion_surcharge", "double"), ("airport_fee", "double"),
    # Copies of one row in two landing files tie on every value: the earlier file wins.
    ("source_file", "string"), ("year", "int"), ("month", "int"), ("trip_id", "long"),
]


def _survivor_fields(service: str) -> list[tuple[str, str]]:
    _, dropoff = _taxi_columns(service)
    return [(dropoff if name == "dropoff" else name, dtype) for name, dtype in SURVIVOR_FIELDS]


def survivor_columns(df: DataFrame, service: str) -> list[str]:
    """Columns of ``df``, in priority order, deciding which row stands for a trip key."""
    return [name for name, _ in _survivor_fields(service) if name in df.columns]


def survivor_order(df: DataFrame, service: str) -> list[Column]:
    """Sort order whose first row per trip key survives (ascending, NULL last)."""
    return [F.col(n).asc_nulls_last() for n in survivor_columns(df, service)]


def survivor_key(df: DataFrame, service: str) -> Column:
    """The survivor order as one struct whose minimum is the surviving row.

    Each value is preceded by its is-NULL flag, so NULLs sort last as in
    ``survivor_order``. The struct has the same fields for both taxi services (a
    column a service lacks is NULL), so keys from different batches and services
    compare directly.
    """
    parts = []
    for i, (name, dtype) in enumerate(_survivor_fields(service)):
        value = F.col(name).cast(dtype) if name in df.columns else F.lit(None).cast(dtype)
        parts += [value.isNull().alias(f"n{i}"), value.alias(f"v{i}")]
    return F.struct(*parts)


def staging_filter(df: DataFrame, service: str) -> Column:
    """Vendor present, pickup in range (both bounds inclusive) and fare above 0."""
    pickup, _ = _taxi_columns(service)
    lo = F.lit(PICKUP_LOWER_BOUND).cast("timestamp_ntz")
    hi = F.lit(PICKUP_UPPER_BOUND).cast("timestamp_ntz")
    return (
        F.col("vendorid").isNotNull()
        & F.col(pickup).between(lo, hi)
        & (nan_to_null(F.col("fare_amount")) > 0)
    )


def prepare_taxi_rows(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """NaN to NULL (except in ``keep``) and the passenger fill, as the load step leaves rows."""
    return fill_passenger_count(clean_doubles(raw, keep))


def staged_input(raw: DataFrame, service: str) -> DataFrame:
    """Prepared rows that pass the staging filter."""
    # On the stored column this reaches the scan; NaN passes here and leaves with the next filter.
    rows = prepare_taxi_rows(raw.where(F.col("fare_amount") > 0))
    return rows.where(staging_filter(rows, service))


def rank_trip_keys(rows: DataFrame, service: str, rank_col: str = "_key_rank") -> DataFrame:
    """Number the rows of each trip key in survivor order; rank 1 is kept."""
    pickup, _ = _taxi_columns(service)
    w = Window.partitionBy("vendorid", pickup).orderBy(*survivor_order(rows, service))
    return rows.withColumn(rank_col, F.row_number().over(w))


def conform_taxi(rows: DataFrame, service: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Project deduplicated rows to the 23-column staging layout (plus ``extra`` columns)."""
    pickup, dropoff = _taxi_columns(service)
    is_green = service == "green"
    key_types = [rows.schema["vendorid"].dataType, rows.schema[pickup].dataType]
    money = {c: F.abs(to_money(F.col(c))) for c in TAXI_MONEY_COLUMNS if c in rows.columns}
    if not is_green:
        money["ehail_fee"] = F.lit(0).cast("decimal(38,9)")
    return rows.select(
        surrogate_key(F.col("vendorid"), F.col(pickup), types=key_types).alias("tripid"),
        round_to_long(F.col("vendorid")).alias("vendorid"),
        vendor_name(F.col("vendorid")).alias("vendor_name"),
        round_to_long(F.col("ratecodeid")).alias("ratecodeid"),
        round_to_long(F.col("pulocationid")).alias("pickup_locationid"),
        round_to_long(F.col("dolocationid")).alias("dropoff_locationid"),
        F.col(pickup).cast("timestamp_ntz").alias("pickup_datetime"),
        F.col(dropoff).cast("timestamp_ntz").alias("dropoff_datetime"),
        F.col("store_and_fwd_flag").cast("string").alias("store_and_fwd_flag"),
        round_to_long(F.col("passenger_count")).alias("passenger_count"),
        to_money(F.col("trip_distance")).alias("trip_distance"),
        (round_to_long(F.col("trip_type")) if is_green else F.lit(1).cast("long")).alias("trip_type"),
        money["fare_amount"].alias("fare_amount"),
        money["extra"].alias("extra"),
        money["mta_tax"].alias("mta_tax"),
        money["tip_amount"].alias("tip_amount"),
        money["tolls_amount"].alias("tolls_amount"),
        money["ehail_fee"].alias("ehail_fee"),
        money["improvement_surcharge"].alias("improvement_surcharge"),
        money["total_amount"].alias("total_amount"),
        round_to_long(F.col("payment_type")).alias("payment_type"),
        payment_type_description(nan_to_null(F.col("payment_type"))).alias("payment_type_description"),
        money["congestion_surcharge"].alias("congestion_surcharge"),
        *extra,
    )


def stage_taxi_trips(raw: DataFrame, service: str) -> DataFrame:
    """Staging for yellow or green: filter, keep one row per trip key, conform."""
    kept = staged_input(raw, service)
    return conform_taxi(rank_trip_keys(kept, service).where(F.col("_key_rank") == 1), service)


def stage_stored_trips(raw: DataFrame, service: str) -> DataFrame:
    """``stage_taxi_trips`` for rows that are stored, of which only repeated trip keys are shuffled.

    The result also has ``_order``, the survivor's order struct, so that survivors of separate
    batches can be compared later.
    """
    pickup, _ = _taxi_columns(service)
    kept = staged_input(raw, service)
    survivors = first_per_key(kept, ["vendorid", pickup], survivor_order(kept, service))
    return conform_taxi(survivors.withColumn("_order", survivor_key(survivors, service)), service, ("_order",))


def stage_fhvhv_trips(raw: DataFrame) -> DataFrame:
    """Staging for high-volume for-hire trips: one row per trip key, no row filter.

    The key is licence, dispatching base, request time and pickup time; NULLs form
    their own key values. Money keeps its sign. ``company_pay`` is the passenger
    fare less driver pay; ``total_amount`` adds fare, tolls, black-car fund, sales
    tax, congestion surcharge, airport fee and tips, a missing part counting as 0.
    """
    rows = clean_doubles(raw)
    order = [
        F.col(c).asc_nulls_last()
        for c in [
            "dropoff_datetime", "on_scene_datetime", "originating_base_num", "pulocationid",
            "dolocationid", "trip_miles", "trip_time", "base_passenger_fare", "tolls", "bcf",
            "sales_tax", "congestion_surcharge", "airport_fee", "tips", "driver_pay",
            "shared_request_flag", "shared_match_flag", "access_a_ride_flag",
            "wav_request_flag", "wav_match_flag",
        ]
        if c in rows.columns
    ]
    w = Window.partitionBy(*FHVHV_KEY_COLUMNS).orderBy(*order)
    survivors = rows.withColumn("_key_rank", F.row_number().over(w)).where(F.col("_key_rank") == 1)
    key_types = [survivors.schema[c].dataType for c in FHVHV_KEY_COLUMNS]
    money = {c: to_money(F.col(c)) for c in FHVHV_MONEY_COLUMNS}
    # Arithmetic on decimal(28,9) keeps nine places; on (38,9) Spark would drop to eight.
    narrow = {c: money[c].cast("decimal(28,9)") for c in FHVHV_MONEY_COLUMNS}
    zero = F.lit(0).cast("decimal(28,9)")
    total = None
    for c in ["base_passenger_fare", "tolls", "bcf", "sales_tax", "congestion_surcharge", "airport_fee", "tips"]:
        part = F.coalesce(narrow[c], zero)
        total = part if total is None else total + part
    return survivors.select(
        surrogate_key(*[F.col(c) for c in FHVHV_KEY_COLUMNS], types=key_types).alias("tripid"),
        F.col("hvfhs_license_num").cast("string").alias("hvfhs_license_num"),
        company_name(F.col("hvfhs_license_num")).alias("company_name"),
        F.col("dispatching_base_num").cast("string").alias("dispatching_base_num"),
        F.col("pickup_datetime").cast("timestamp_ntz").alias("pickup_datetime"),
        F.col("dropoff_datetime").cast("timestamp_ntz").alias("dropoff_datetime"),
        F.col("request_datetime").cast("timestamp_ntz").alias("request_datetime"),
        F.col("on_scene_datetime").cast("timestamp_ntz").alias("on_scene_datetime"),
        to_money(F.col("trip_miles")).alias("trip_miles"),
        round_to_long(F.col("trip_time")).alias("trip_time"),
        F.col("originating_base_num").cast("string").alias("originating_base_num"),
        round_to_long(F.col("pulocationid")).alias("pickup_locationid"),
        round_to_long(F.col("dolocationid")).alias("dropoff_locationid"),
        *[money[c].alias(c) for c in FHVHV_MONEY_COLUMNS[:-1]],
        money["driver_pay"].alias("driver_pay"),
        (narrow["base_passenger_fare"] - narrow["driver_pay"]).cast("decimal(38,9)").alias("company_pay"),
        total.cast("decimal(38,9)").alias("total_amount"),
        *[
            F.col(c).cast("string").alias(c)
            for c in ["shared_request_flag", "shared_match_flag", "access_a_ride_flag", "wav_request_flag", "wav_match_flag"]
        ],
    )


# Jobs over a folder of landing tables --------------------------------------------------


def stg_yellow_tripdata_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged yellow trips, published as the view ``stg_yellow_tripdata``."""
    staged = stage_taxi_trips(read_trips(spark, source_dir, "yellow"), "yellow")
    return publish_view(staged, "stg_yellow_tripdata")


def stg_green_tripdata_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged green trips, published as the view ``stg_green_tripdata``."""
    staged = stage_taxi_trips(read_trips(spark, source_dir, "green"), "green")
    return publish_view(staged, "stg_green_tripdata")


def stg_fhvhv_tripdata_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged high-volume trips, published as the view ``stg_fhvhv_tripdata``."""
    staged = stage_fhvhv_trips(read_trips(spark, source_dir, "fhvhv"))
    return publish_view(staged, "stg_fhvhv_tripdata")


def stg_test_run_sample(staged: DataFrame, limit: int = 100) -> DataFrame:
    """Test-run mode: at most ``limit`` whole staged rows (the lowest trip keys)."""
    return staged.orderBy("tripid").limit(limit)


def stg_test_run_sample_job(spark: SparkSession, source_dir: str, service: str = "yellow") -> DataFrame:
    """Staging of one service in test-run mode, capped at 100 rows."""
    staged = stage_taxi_trips(read_trips(spark, source_dir, service), service)
    return stg_test_run_sample(staged)
