"""Reports published as a set over one snapshot of the facts."""

from cabflow.plans import core, publishing, reports


def test_reports_describe_the_stored_facts(spark, sf0001):
    for _ in range(2):  # the second run replaces the tables
        sizes = {r["report"]: r["rows"] for r in publishing.publish_reports_job(spark, sf0001).collect()}
    assert len(sizes) == 22
    assert {name: spark.table(name).count() for name in sizes} == sizes
    expected = reports.revenue_by_borough_month(core.fact_trips_from(spark, sf0001)).collect()
    assert sorted(map(str, spark.table("revenue_by_borough_month").collect())) == sorted(map(str, expected))
