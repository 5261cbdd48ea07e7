"""Reference SQL for the models, in DuckDB's dialect, used to test the Spark plans.

Each model's SELECT lives in ``sql/<model>.sql`` and reads the landing tables or
other models by name. ``reference_sql(name)`` inlines the models it reads as
common table expressions, so the statement runs over the landing tables alone.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"

# Models each reference statement reads, besides the landing tables.
DEPENDS_ON = {
    "stg_yellow_tripdata": [],
    "stg_green_tripdata": [],
    "stg_fhvhv_tripdata": [],
    "dim_zones": [],
    "fact_trips": ["stg_green_tripdata", "stg_yellow_tripdata", "dim_zones"],
    "fact_trips_fhvhv": ["stg_fhvhv_tripdata", "dim_zones"],
    "dm_monthly_zone_revenue": ["fact_trips"],
    "dm_monthly_zone_revenue_fhvhv": ["fact_trips_fhvhv"],
}
for _name in [
    "revenue_by_borough_month", "zone_pair_trip_flows", "hourly_pickup_demand",
    "payment_mix_monthly", "tip_share_by_payment", "trip_duration_by_zone",
    "vendor_monthly_share", "daily_revenue_running_total", "revenue_by_rate_code",
    "trip_plausibility_report", "heavy_hitter_zone_pairs",
]:
    DEPENDS_ON[_name] = ["fact_trips"]
for _name in ["airport_trip_revenue", "zone_coverage_gaps", "service_zone_revenue"]:
    DEPENDS_ON[_name] = ["fact_trips", "dim_zones"]
for _name in ["top_zones_by_revenue", "zone_revenue_month_over_month"]:
    DEPENDS_ON[_name] = ["dm_monthly_zone_revenue"]
DEPENDS_ON["reconcile_mart_to_fact"] = ["fact_trips", "dm_monthly_zone_revenue"]
for _name in [
    "fhvhv_company_monthly_share", "fhvhv_driver_pay_ratio", "fhvhv_shared_ride_match_rate",
    "fhvhv_wav_fulfilment", "fhvhv_pickup_wait_times",
]:
    DEPENDS_ON[_name] = ["fact_trips_fhvhv"]
for _name in ["cross_service_zone_month", "congestion_surcharge_monthly"]:
    DEPENDS_ON[_name] = ["fact_trips", "fact_trips_fhvhv"]
DEPENDS_ON["fhv_base_monthly_trips"] = []
DEPENDS_ON["yellow_lake"] = []
DEPENDS_ON["quality_report"] = [
    "stg_green_tripdata", "stg_yellow_tripdata", "stg_fhvhv_tripdata",
    "dm_monthly_zone_revenue", "dm_monthly_zone_revenue_fhvhv",
]
DEPENDS_ON["staging_rejects"] = []
for _name in [
    "ingest_month", "backfill_ingest", "resume_backfill_ingest", "load_month", "backfill_load",
    "reload_month_replace", "preview_batch",
]:
    DEPENDS_ON[_name] = ["yellow_lake"]


def model_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _closure(name: str, seen: list[str]) -> list[str]:
    for dep in DEPENDS_ON.get(name, []):
        _closure(dep, seen)
        if dep not in seen:
            seen.append(dep)
    return seen


def compose(body: str, depends_on: list[str]) -> str:
    """``body`` made self-contained: the models it reads are inlined as CTEs."""
    deps: list[str] = []
    for name in depends_on:
        _closure(name, deps)
        if name not in deps:
            deps.append(name)
    if not deps:
        return body
    ctes = ",\n".join(f"{dep} AS (\n{model_sql(dep)}\n)" for dep in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n) AS result"


def reference_sql(name: str) -> str:
    """A self-contained statement for ``name`` over the landing tables."""
    return compose(model_sql(name), DEPENDS_ON.get(name, []))


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))

DEPENDS_ON["yellow_rows"] = []
for _name in [
    "scan_monthly_files", "normalize_timestamps", "fill_passenger_count", "filter_vendor_present",
    "filter_pickup_range", "filter_positive_fare", "surrogate_key", "truncate_to_month",
    "cast_integer", "cast_timestamp", "check_not_null",
]:
    DEPENDS_ON[_name] = ["yellow_rows"]
for _name in ["vendor_name", "payment_type_description", "rate_description", "company_name"]:
    DEPENDS_ON[_name] = []
DEPENDS_ON["surrogate_key"] = ["yellow_rows"]
DEPENDS_ON["check_unique"] = ["yellow_rows", "surrogate_key"]
for _name in ["check_relationships", "check_accepted_values", "tag_service_type", "default_yellow_columns"]:
    DEPENDS_ON[_name] = ["stg_yellow_tripdata"]
for _name in ["group_zone_month_service", "sum_revenue", "count_trips", "average_trip_metrics"]:
    DEPENDS_ON[_name] = ["dm_monthly_zone_revenue"]
DEPENDS_ON["filter_known_zones"] = ["dim_zones"]
DEPENDS_ON["union_services"] = ["stg_green_tripdata", "stg_yellow_tripdata"]
for _name in ["join_pickup_zone", "join_dropoff_zone"]:
    DEPENDS_ON[_name] = ["union_services", "dim_zones"]
for _name in ["scan_lake", "scan_table"]:
    DEPENDS_ON[_name] = ["yellow_lake"]
DEPENDS_ON["cast_numeric"] = ["yellow_rows"]
DEPENDS_ON["absolute_amounts"] = ["yellow_rows", "cast_numeric"]
DEPENDS_ON["drop_exact_duplicates"] = ["yellow_rows"]
DEPENDS_ON["zone_revenue_by_hour_band"] = ["fact_trips"]
DEPENDS_ON["fhvhv_trip_time_by_zone"] = ["fact_trips_fhvhv"]
DEPENDS_ON["upsert_monthly_revenue"] = ["dm_monthly_zone_revenue"]
DEPENDS_ON["build_warehouse"] = ["quality_report"]
DEPENDS_ON["stg_test_run_sample"] = ["stg_yellow_tripdata"]
DEPENDS_ON["approx_fare_quantiles"] = ["fact_trips"]
DEPENDS_ON["peak_concurrent_trips"] = []
DEPENDS_ON["revenue_history_by_file"] = ["stg_yellow_tripdata", "stg_green_tripdata"]
DEPENDS_ON["fhv_staging"] = []
DEPENDS_ON["fact_trips_all_services"] = ["fact_trips", "fact_trips_fhvhv", "fhv_staging", "dim_zones"]
