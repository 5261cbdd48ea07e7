"""The passenger fill is measured, and a very common trip key is rejected but for one row."""

from pyspark.sql import functions as F

from cabflow.plans import audits, ingest
from cabflow.sources.landing import read_trips


def test_a_broken_fill_is_reported(spark, sf0001, monkeypatch):
    monkeypatch.setattr(ingest, "fill_passenger_count_for", lambda df, service: df)
    rows = audits.audit_missing_passengers(read_trips(spark, sf0001, "yellow"), "yellow").collect()
    assert sum(r["missing_after"] for r in rows) == sum(r["missing_before"] for r in rows) > 0


def test_a_common_key_keeps_one_row(spark, sf0001):
    trips = read_trips(spark, sf0001, "green").where("fare_amount > 1 and vendorid is not null").limit(1)
    # Made up: one trip's key on 9,000 different rows with three fares.
    trips = trips.withColumn("tpep", F.explode(F.sequence(F.lit(1), F.lit(9000))))
    trips = trips.withColumns({"fare_amount": F.col("tpep") % 3 + 1.0, "tip_amount": F.col("tpep") / 100, "lpep_pickup_datetime": F.expr("timestamp_ntz'2021-05-05 10:00:00'")})
    rejects = audits.staging_rejects(trips.drop("tpep"), "green")
    counts = {r["fare_amount"]: r["count"] for r in rejects.groupBy("fare_amount", "reason").count().collect()}
    assert counts == {1.0: 2999, 2.0: 3000, 3.0: 3000}
