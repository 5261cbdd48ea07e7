"""Audits and checks on raw trip rows, before and around staging.

They read the landing tables directly (every row, copies included, unless a check
says otherwise) and answer questions the staging layer hides: repeated keys,
missing vendors, unknown zones, unlisted payment codes, rows staging rejects and
why, late rows per landing file, and per-file row counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.config import (
    ACCEPTED_PAYMENT_TYPES,
    PICKUP_LOWER_BOUND,
    PICKUP_UPPER_BOUND,
    SERVICES,
    TAXI_SERVICES,
    service_spec,
)
from cabflow.functions import nan_to_null, round_to_long, surrogate_key
from cabflow.operators.joins import fits_broadcast
from cabflow.plans.core import MAX_BROADCAST_ZONES
from cabflow.plans.ingest import backfill_ingest_job, missing_passengers_by_month
from cabflow.plans.staging import prepare_taxi_rows, staging_filter, survivor_key
from cabflow.sources.landing import read_trips, with_file_month
from cabflow.sources.storage import Workspace, publish_table
from cabflow.sources.zones import read_zone_lookup


def _union(frames: list[DataFrame]) -> DataFrame:
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result


def _pickup(service: str) -> Column:
    return F.col(service_spec(service).pickup_column)


def distinct_within_file(rows: DataFrame) -> DataFrame:
    """Rows with exact copies inside one landing file removed (NULL = NULL, NaN = NaN)."""
    return rows.dropDuplicates()


# Per-file profiles -------------------------------------------------------------------


def profile_batch(rows: DataFrame, service: str) -> DataFrame:
    """Per landing file: rows, distinct rows, exact copies and source column count."""
    column_count = len([c for c in rows.columns if c != "source_file"])
    per_row = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_file = per_row.groupBy("source_file").agg(
        F.sum("_copies").cast("long").alias("rows_raw"), F.count(F.lit(1)).alias("rows_kept")
    )
    return with_file_month(per_file).select(
        F.lit(service).alias("service"),
        "source_file",
        "year",
        "month",
        "rows_raw",
        "rows_kept",
        (F.col("rows_raw") - F.col("rows_kept")).alias("exact_duplicates"),
        F.lit(column_count).cast("int").alias("column_count"),
    )


def audit_missing_passengers(rows: DataFrame, service: str) -> DataFrame:
    """Per landing-file month: kept rows and passenger counts missing before/after the fill."""
    kept = with_file_month(distinct_within_file(rows))
    return missing_passengers_by_month(kept, service).select(
        F.lit(service).alias("service"), "year", "month", "rows", "missing_before", "missing_after"
    )


def late_rows_by_file(rows: DataFrame, service: str) -> DataFrame:
    """Per landing file: rows before its month, after it, and outside the accepted range."""
    pickup = _pickup(service)
    file_start = F.make_timestamp_ntz(
        F.col("year"), F.col("month"), F.lit(1), F.lit(0), F.lit(0), F.lit(0)
    )
    next_start = F.add_months(file_start.cast("date"), 1).cast("timestamp_ntz")
    lo = F.lit(PICKUP_LOWER_BOUND).cast("timestamp_ntz")
    hi = F.lit(PICKUP_UPPER_BOUND).cast("timestamp_ntz")
    return (
        with_file_month(rows)
        .groupBy("source_file", "year", "month")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.coalesce(pickup < file_start, F.lit(False))).alias("before_month"),
            F.count_if(F.coalesce(pickup >= next_start, F.lit(False))).alias("after_month"),
            F.count_if(F.coalesce((pickup < lo) | (pickup > hi), F.lit(False))).alias("out_of_range"),
        )
        .select(F.lit(service).alias("service"), "source_file", "rows", "before_month", "after_month", "out_of_range")
    )


# Checks on raw taxi rows ------------------------------------------------------------


def check_unique_trip_keys(rows: DataFrame, service: str) -> DataFrame:
    """Trip keys held by more than one raw row (copies included)."""
    pickup = service_spec(service).pickup_column
    grouped = rows.groupBy("vendorid", pickup).agg(F.count(F.lit(1)).alias("occurrences")).where(
        F.col("occurrences") > 1
    )
    key_types = [rows.schema["vendorid"].dataType, rows.schema[pickup].dataType]
    return grouped.select(
        F.lit(service).alias("service"),
        surrogate_key(F.col("vendorid"), F.col(pickup), types=key_types).alias("tripid"),
        F.col("vendorid").cast("long").alias("vendorid"),
        F.col(pickup).alias("pickup_datetime"),
        "occurrences",
    )


def check_not_null_vendor(rows: DataFrame, service: str) -> DataFrame:
    """Every raw row without a vendor (copies give a row each)."""
    return rows.where(F.col("vendorid").isNull()).select(
        F.lit(service).alias("service"),
        "source_file",
        _pickup(service).alias("pickup_datetime"),
        F.col("fare_amount").cast("double").alias("fare_amount"),
    )


def check_accepted_payment_types(rows: DataFrame, service: str) -> DataFrame:
    """Rounded payment codes outside the accepted list, with their raw row counts."""
    code = round_to_long(F.col("payment_type"))
    return (
        rows.select(code.alias("payment_type"))
        .where(F.col("payment_type").isNotNull() & ~F.col("payment_type").isin(*ACCEPTED_PAYMENT_TYPES))
        .groupBy("payment_type")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(service).alias("service"), "payment_type", "rows")
    )


def check_relationships_zones(rows: DataFrame, service: str, zone_ids: DataFrame) -> DataFrame:
    """(role, id) pairs of trip rows whose non-NULL zone id is not in the lookup.

    Ids are counted first (a partial aggregate per task), so only one row per
    distinct id meets the lookup.
    """
    ids = rows.select(
        F.explode(
            F.array(
                F.struct(F.lit("pickup").alias("role"), nan_to_null(F.col("pulocationid")).cast("double").alias("locationid")),
                F.struct(F.lit("dropoff").alias("role"), nan_to_null(F.col("dolocationid")).cast("double").alias("locationid")),
            )
        ).alias("_id")
    ).select("_id.role", "_id.locationid")
    counts = ids.where(F.col("locationid").isNotNull()).groupBy("role", "locationid").agg(
        F.count(F.lit(1)).alias("rows")
    )
    known = zone_ids.select(F.col("locationid").cast("double").alias("_known"))
    if fits_broadcast(known, MAX_BROADCAST_ZONES):
        known = F.broadcast(known)
    missing = counts.join(known, F.col("locationid") == F.col("_known"), "left_anti")
    return missing.select(F.lit(service).alias("service"), "role", "locationid", "rows")


# Staging diagnostics ------------------------------------------------------------------


REJECT_REASONS = ("null_vendor", "pickup_out_of_range", "fare_not_positive", "duplicate_key")


def staging_input(rows: DataFrame) -> DataFrame:
    """Raw taxi rows as the load step leaves them: copies within a file removed, fill applied."""
    return distinct_within_file(rows)


# Copies of one reported row that are written out at once.
COPIES_AT_ONCE = 4096


def non_survivors(passing: DataFrame, service: str) -> DataFrame:
    """All rows but the one that stands for each trip key: (source_file, vendorid, pickup, _raw_fare).

    Rows that are reported alike are counted first and written out again at the end, and the
    standing one is found by an aggregation and taken off its count. So staged and rejected
    rows add up to the input, and no task holds all rows of a key.
    """
    key = ["vendorid", service_spec(service).pickup_column]
    alike = passing.withColumn("_order", survivor_key(passing, service)).groupBy(*key, "source_file", "_raw_fare").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_order").alias("_order")
    )
    standing = alike.groupBy(*key).agg(F.min(F.struct("_order", "source_file", "_raw_fare")).alias("_standing"))
    stands = (F.col("_standing.source_file") == F.col("source_file")) & (F.col("_standing._raw_fare") == F.col("_raw_fare"))
    left = alike.join(standing, key).withColumn("_rows", F.col("_rows") - stands.cast("int")).where("_rows > 0")
    left = left.withColumn("_first", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_rows") - 1, F.lit(COPIES_AT_ONCE).cast("long"))))
    copies = F.least(F.col("_rows") - F.col("_first"), F.lit(COPIES_AT_ONCE)).cast("int")
    return left.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), copies))).select("source_file", *key, "_raw_fare")


def staging_rejects(rows: DataFrame, service: str) -> DataFrame:
    """Every staging input row that staging drops, with the first reason that applies."""
    pickup = service_spec(service).pickup_column
    with_raw_fare = staging_input(rows).withColumn("_raw_fare", F.col("fare_amount"))
    prepared = prepare_taxi_rows(with_raw_fare, keep=("_raw_fare",))
    lo = F.lit(PICKUP_LOWER_BOUND).cast("timestamp_ntz")
    hi = F.lit(PICKUP_UPPER_BOUND).cast("timestamp_ntz")
    passes = F.coalesce(staging_filter(prepared, service), F.lit(False))
    filtered_out = prepared.where(~passes).withColumn(
        "reason",
        F.when(F.col("vendorid").isNull(), F.lit("null_vendor"))
        .when(~F.coalesce(F.col(pickup).between(lo, hi), F.lit(False)), F.lit("pickup_out_of_range"))
        .otherwise(F.lit("fare_not_positive")),
    )
    duplicates = non_survivors(prepared.where(passes), service).withColumn("reason", F.lit("duplicate_key"))
    reported = ["source_file", "vendorid", pickup, "_raw_fare", "reason"]
    return filtered_out.select(*reported).unionByName(duplicates.select(*reported)).select(
        F.lit(service).alias("service"),
        "source_file",
        F.col("vendorid").cast("long").alias("vendorid"),
        F.col(pickup).alias("pickup_datetime"),
        F.col("_raw_fare").cast("double").alias("fare_amount"),
        "reason",
    )


def duplicate_trip_keys(rows: DataFrame, service: str) -> DataFrame:
    """Trip keys held by several filtered staging input rows, and how many differ.

    ``distinct_rows`` above 1 marks different trips sharing a key; 1 means copies.
    """
    pickup = service_spec(service).pickup_column
    prepared = prepare_taxi_rows(staging_input(rows))
    kept = prepared.where(staging_filter(prepared, service))
    content = [c for c in kept.columns if c not in ("source_file", "year", "month", "trip_id")]
    per_content = kept.groupBy(*content).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        per_content.groupBy("vendorid", pickup)
        .agg(F.sum("_copies").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("rows") > 1)
        .select(
            F.lit(service).alias("service"),
            F.col("vendorid").cast("long").alias("vendorid"),
            F.col(pickup).alias("pickup_datetime"),
            "rows",
            "distinct_rows",
        )
    )


def approx_distinct_trip_keys(rows: DataFrame, service: str, relative_error: float = 0.01) -> DataFrame:
    """Per landing file: exact rows and a HyperLogLog++ estimate of distinct trip keys."""
    key = F.struct(F.col("vendorid"), _pickup(service))
    return rows.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(key, rsd=relative_error).cast("double").alias("approx_keys"),
    ).select(F.lit(service).alias("service"), "source_file", "rows", "approx_keys")


# Jobs over a folder of landing tables ------------------------------------------------


def _per_service(spark: SparkSession, source_dir: str, services, fn) -> DataFrame:
    return _union([fn(read_trips(spark, source_dir, s), s) for s in services])


def profile_batches_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landing file of every service: rows, distinct rows, copies and columns."""
    return _per_service(spark, source_dir, SERVICES, profile_batch)


def audit_missing_passengers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per taxi service and file month: missing passenger counts before and after the fill."""
    return _per_service(spark, source_dir, TAXI_SERVICES, audit_missing_passengers)


def late_rows_by_file_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landing file: rows before, after or outside their file's month and the accepted range."""
    return _per_service(spark, source_dir, SERVICES, late_rows_by_file)


def check_unique_trip_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw taxi trip keys held by more than one raw row."""
    return _per_service(spark, source_dir, TAXI_SERVICES, check_unique_trip_keys)


def check_not_null_vendor_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw taxi row without a vendor."""
    return _per_service(spark, source_dir, TAXI_SERVICES, check_not_null_vendor)


def check_accepted_payment_types_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw taxi payment codes outside 1-6, with their row counts."""
    return _per_service(spark, source_dir, TAXI_SERVICES, check_accepted_payment_types)


def check_relationships_zones_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trip zone ids of every service missing from the zone lookup, with row counts."""
    zones = read_zone_lookup(spark, source_dir)
    return _per_service(
        spark, source_dir, SERVICES, lambda rows, s: check_relationships_zones(rows, s, zones)
    )


def duplicate_trip_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Taxi trip keys held by several filtered rows, and how many of them differ."""
    return _per_service(spark, source_dir, TAXI_SERVICES, duplicate_trip_keys)


def approx_distinct_trip_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per taxi landing file: exact rows and estimated distinct trip keys."""
    return _per_service(spark, source_dir, TAXI_SERVICES, approx_distinct_trip_keys)


def staging_rejects_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected staging rows, written to the quarantine table ``staging_rejects``."""
    rejects = _per_service(spark, source_dir, TAXI_SERVICES, staging_rejects)
    ws = Workspace.create(spark, "staging_rejects")
    return publish_table(rejects, "staging_rejects", ws.table("staging_rejects"))


def preview_batch(lake_rows: DataFrame, rows_per_file: int = 2) -> DataFrame:
    """The first kept rows of each landed month, as the ingest log shows them."""
    return lake_rows.where(F.col("trip_id") <= rows_per_file)


def preview_batch_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill the yellow lake, then show each month's first two kept rows."""
    return preview_batch(backfill_ingest_job(spark, source_dir, "yellow"))
