"""Feeds of two services merge into one revenue mart at the same time."""

from concurrent.futures import ThreadPoolExecutor

from cabflow.plans import core, incremental
from cabflow.sources.landing import read_trips
from cabflow.sources.storage import Workspace


def test_two_feeds_at_once_equal_a_rebuild(spark, sf0001):
    name = "revenue_of_two_feeds"
    root = Workspace.create(spark, "two-feeds").root
    state = incremental.TripState(spark, root, core.zones_from(spark, sf0001), table=name)

    def feed(service):
        rows = read_trips(spark, sf0001, service)
        early = rows["source_file"] < f"{service}_tripdata_2022-07"
        state.merge({service: rows.where(early)}, 0)
        state.merge({service: rows.where(~early)}, 1)

    with ThreadPoolExecutor(2) as pool:
        list(pool.map(feed, ["yellow", "green"]))
    full = core.dm_monthly_zone_revenue(core.fact_trips_from(spark, sf0001)).select(*incremental.MART_COLUMNS)
    expected = sorted(map(str, full.collect()))
    assert sorted(map(str, state.mart().collect())) == expected
    assert sorted(map(str, spark.table(name).select(*incremental.MART_COLUMNS).collect())) == expected
