"""Properties that must hold whatever the physical layout or session settings."""

from cabflow.plans import core, staging
from cabflow.sources.landing import read_trips
from tests.compare import diff_rows


def test_repartitioned_input_stages_the_same(spark, sf0001):
    raw = read_trips(spark, sf0001, "yellow")
    once = staging.stage_taxi_trips(raw, "yellow").collect()
    shuffled = staging.stage_taxi_trips(raw.repartition(7).sortWithinPartitions("fare_amount"), "yellow").collect()
    assert not diff_rows(once, shuffled)


def test_loading_twice_leaves_staging_unchanged(spark, sf0001):
    raw = read_trips(spark, sf0001, "green")
    once = staging.stage_taxi_trips(raw, "green").collect()
    twice = staging.stage_taxi_trips(raw.unionByName(raw), "green").collect()
    assert not diff_rows(once, twice)


def test_session_time_zone_changes_nothing(spark, sf0001):
    def mart():
        return core.dm_monthly_zone_revenue(core.fact_trips_from(spark, sf0001)).collect()

    utc = mart()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        new_york = mart()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert not diff_rows(utc, new_york)


def test_mart_adds_up_to_fact(spark, sf0001):
    facts = core.fact_trips_from(spark, sf0001)
    mart = core.dm_monthly_zone_revenue(facts)
    assert mart.agg({"total_monthly_trips": "sum"}).first()[0] == facts.count()
    fact_total = facts.agg({"total_amount": "sum"}).first()[0]
    assert mart.agg({"revenue_monthly_total_amount": "sum"}).first()[0] == fact_total
