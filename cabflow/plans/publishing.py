"""Reports published as one set over one stored snapshot of the trip facts.

The facts are stored once and every report is computed from them, so all reports describe the
same trips. The tables are pointed at the new set only when all of it is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabflow.plans import core, reports
from cabflow.sources.storage import Workspace, publish_table


def report_set(facts: DataFrame, fhvhv_facts: DataFrame, mart: DataFrame, zones: DataFrame) -> dict[str, DataFrame]:
    """Every monthly and zone report by name, over given facts and their revenue mart."""
    return {
        "revenue_by_borough_month": reports.revenue_by_borough_month(facts),
        "zone_pair_trip_flows": reports.zone_pair_trip_flows(facts),
        "hourly_pickup_demand": reports.hourly_pickup_demand(facts),
        "payment_mix_monthly": reports.payment_mix_monthly(facts),
        "tip_share_by_payment": reports.tip_share_by_payment(facts),
        "trip_duration_by_zone": reports.trip_duration_by_zone(facts),
        "airport_trip_revenue": reports.airport_trip_revenue(facts, zones),
        "vendor_monthly_share": reports.vendor_monthly_share(facts),
        "top_zones_by_revenue": reports.top_zones_by_revenue(mart),
        "daily_revenue_running_total": reports.daily_revenue_running_total(facts),
        "revenue_by_rate_code": reports.revenue_by_rate_code(facts),
        "zone_coverage_gaps": reports.zone_coverage_gaps(facts, zones),
        "zone_revenue_month_over_month": reports.zone_revenue_month_over_month(mart),
        "service_zone_revenue": reports.service_zone_revenue(facts, zones),
        "trip_plausibility_report": reports.trip_plausibility_report(facts),
        "congestion_surcharge_monthly": reports.congestion_surcharge_monthly(facts, fhvhv_facts),
        "cross_service_zone_month": reports.cross_service_zone_month(facts, fhvhv_facts),
        "fhvhv_company_monthly_share": reports.fhvhv_company_monthly_share(fhvhv_facts),
        "fhvhv_driver_pay_ratio": reports.fhvhv_driver_pay_ratio(fhvhv_facts),
        "fhvhv_shared_ride_match_rate": reports.fhvhv_shared_ride_match_rate(fhvhv_facts),
        "fhvhv_wav_fulfilment": reports.fhvhv_wav_fulfilment(fhvhv_facts),
        "fhvhv_pickup_wait_times": reports.fhvhv_pickup_wait_times(fhvhv_facts),
    }


def point_table(spark: SparkSession, name: str, path: str) -> None:
    """Let the catalog table ``name`` read the Parquet folder ``path``."""
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path=path, source="parquet")


def publish_reports(spark: SparkSession, facts: DataFrame, fhvhv_facts: DataFrame, zones: DataFrame) -> DataFrame:
    """Write every report over stored facts, then replace the tables of that name; (report, rows)."""
    ws = Workspace.create(spark, "reports")
    core.dm_monthly_zone_revenue(facts).write.parquet(ws.table("revenue_mart"))
    found = report_set(facts, fhvhv_facts, spark.read.parquet(ws.table("revenue_mart")), zones)
    for name, report in found.items():
        report.write.parquet(ws.table(name))
    for name in found:
        point_table(spark, name, ws.table(name))
    sizes = [(name, spark.read.parquet(ws.table(name)).count()) for name in found]
    return spark.createDataFrame(sizes, "report string, rows long")


def publish_reports_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish both trip facts once, then all reports from the published tables."""
    ws = Workspace.create(spark, "published-facts")
    facts = publish_table(core.fact_trips_from(spark, source_dir), "fact_trips", ws.table("fact_trips"))
    fhvhv = core.fact_trips_fhvhv_from(spark, source_dir)
    fhvhv = publish_table(fhvhv, "fact_trips_fhvhv", ws.table("fact_trips_fhvhv"))
    return publish_reports(spark, facts, fhvhv, core.zones_from(spark, source_dir))
