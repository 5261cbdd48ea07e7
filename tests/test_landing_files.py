"""Landing files are chosen by name, not by taking the month out of each row's file name."""

from pyspark.sql import functions as F

from cabflow.plans import ingest
from cabflow.plans.ingest import files_before, landing_files
from cabflow.sources.storage import Workspace


def test_files_before_parts_all_rows_by_the_month_of_their_file(spark):
    names = ["yellow_tripdata_2023-06.parquet", "yellow_tripdata_2023-07.parquet", "yellow_tripdata_2022-12.parquet"]
    rows = spark.createDataFrame([(name, i) for i, name in enumerate(names * 2)], "source_file string, n int")
    early, late = files_before(rows, 202307)
    assert sorted(r["n"] for r in early.collect()) == [0, 2, 3, 5]
    assert sorted(r["n"] for r in late.collect()) == [1, 4]
    assert landing_files(rows)[names[2]] == (2022, 12)
    assert "regexp" not in early._jdf.queryExecution().optimizedPlan().toString()


def test_a_landing_takes_months_and_counts_from_what_it_stored(spark, monkeypatch, caplog):
    jan, feb, mar = (f"yellow_tripdata_2021-0{month}.parquet" for month in (1, 2, 3))
    # v, landing file, row: made up for the test
    trips = [(1, jan, 0), (1, jan, 1), (None, feb, 2), (3, feb, 3), (3, feb, 4), (5, None, 5), (6, mar, 6)]
    rows = spark.createDataFrame(trips, "v long, source_file string, _row long").withColumn("_file", F.lit("f"))

    def read_again(rows):
        raise AssertionError("the landing rows are read again for their months")

    monkeypatch.setattr(ingest, "landing_files", read_again)
    with caplog.at_level("INFO", logger=ingest.__name__):
        landed = ingest.ingest_rows(spark, rows, "yellow", Workspace.create(spark, "counts-test").lake("yellow"))
    assert sorted((r["month"], r["trip_id"], r["v"]) for r in landed.collect()) == [(1, 1, 1), (2, 1, None), (2, 2, 3), (3, 1, 6)]
    said = [record.getMessage() for record in caplog.records]
    assert [line for line in said if line.endswith(" rows")] == [f"yellow 2021-0{m}: {n} rows" for m, n in ((1, 1), (2, 2), (3, 1))]
    preview = [line for line in said if "preview" in line]
    assert len(preview) == 2 and "'v': 1," in preview[0] and "'v': None," in preview[1]
