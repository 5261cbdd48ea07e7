"""Physical plan shape: broadcasts, pruning, no Python in the hot path, partial limits."""

from cabflow.plans import core, staging
from cabflow.sources import lake
from cabflow.sources.landing import read_trips
from cabflow.plans.ingest import ingest
from cabflow.sources.storage import Workspace


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_zone_joins_are_broadcast(spark, sf0001):
    text = plan_text(core.fact_trips_from(spark, sf0001))
    assert text.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in text


def test_staging_dedupe_limits_before_shuffle(spark, sf0001):
    text = plan_text(staging.stage_taxi_trips(read_trips(spark, sf0001, "yellow"), "yellow"))
    assert "WindowGroupLimit" in text


def test_no_python_udfs_in_core_plans(spark, sf0001):
    for df in (core.fact_trips_from(spark, sf0001), core.dm_monthly_zone_revenue(core.fact_trips_from(spark, sf0001))):
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_mart_aggregates_in_two_phases(spark, sf0001):
    text = plan_text(core.dm_monthly_zone_revenue(core.fact_trips_from(spark, sf0001)))
    assert "partial_sum" in text


def test_lake_month_reads_are_partition_pruned(spark, sf0001):
    ws = Workspace.create(spark, "test-prune")
    ingest(spark, sf0001, "yellow", ws.lake("yellow"), [(2021, 1), (2021, 2)])
    df = lake.read_months(spark, ws.lake("yellow"), [(2021, 2)])
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in text and "isnotnull(month" in text
    assert df.select("month").distinct().collect()[0][0] == 2


def test_fare_filter_reaches_the_scan(spark, sf0001):
    text = plan_text(core.stage_taxi_trips(read_trips(spark, sf0001, "yellow"), "yellow"))
    assert "GreaterThan(fare_amount,0.0)" in text


def test_scan_reads_only_needed_columns(spark, sf0001):
    df = read_trips(spark, sf0001, "yellow").groupBy("vendorid").count()
    text = plan_text(df)
    read_schema = text[text.index("ReadSchema"):].split("\n")[0]
    assert "fare_amount" not in read_schema and "vendorid" in read_schema.lower()
