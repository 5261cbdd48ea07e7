"""Raw tables: one Parquet table per service, partitioned by landing year and month.

Appended rows join the month's present folder. Replaced months are first written to a new
folder; then the catalog's partition of each month is pointed at it, which is one change of
the catalog. A reader therefore sees the earlier month or the new one, and a reader that is
still at work keeps the files that it began with, as no folder is removed. The folders that
stand are also listed beside the data, so that a session with an empty catalog finds them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.sources.storage import path_exists

SWITCHES_DDL = "year int, month int, number long, folder string"


def standing_folders(spark: SparkSession, path: str) -> dict[tuple[int, int], str | None]:
    """The folder of every month that was ever replaced; None for a month taken out.

    One entry per month of the calendar.
    """
    switches = f"{path}/_switches"
    if not path_exists(spark, switches):
        return {}
    latest = spark.read.schema(SWITCHES_DDL).parquet(switches).groupBy("year", "month")
    rows = latest.agg(F.max(F.struct("number", "folder")).alias("last")).collect()
    return {(r["year"], r["month"]): r["last"]["folder"] for r in rows}


def _of_months(rows: DataFrame, months: list[tuple[int, int]]) -> DataFrame:
    return rows.where((F.col("year") * 100 + F.col("month")).isin([y * 100 + m for y, m in months]))


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """The rows that stand in the raw table at ``path``, whatever the catalog knows of it."""
    folders = standing_folders(spark, path)
    rows = spark.read.parquet(path)
    if folders:
        rows = rows.where(~(F.col("year") * 100 + F.col("month")).isin([y * 100 + m for y, m in folders]))
    for folder in sorted({f for f in folders.values() if f}):
        own = spark.read.parquet(f"{path}/_replaced/{folder}")
        rows = rows.unionByName(_of_months(own, [month for month, f in folders.items() if f == folder]))
    return rows


def _point(spark: SparkSession, name: str, path: str, folders: dict[tuple[int, int], str | None]) -> None:
    for (year, month), folder in sorted(folders.items()):
        partition = f"PARTITION (year = {year}, month = {month})"
        if folder is None:
            spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {partition}")  # an external table: its files stay
            continue
        location = f"{path}/_replaced/{folder}/year={year}/month={month}"
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partition} LOCATION '{location}'")
        spark.sql(f"ALTER TABLE {name} {partition} SET LOCATION '{location}'")
    spark.catalog.refreshTable(name)


def register(spark: SparkSession, name: str, path: str) -> None:
    """Have the catalog table ``name`` stand for the raw table at ``path``; no change if it does."""
    if spark.catalog.tableExists(name):
        details = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()
        jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        if details and jvm_path(details["data_type"]).toUri().getPath() == jvm_path(path).toUri().getPath():
            return
        spark.sql(f"DROP TABLE {name}")  # an external table: its files stay
    spark.catalog.createTable(name, path=path, source="parquet")
    spark.catalog.recoverPartitions(name)
    _point(spark, name, path, standing_folders(spark, path))


def append_rows(rows: DataFrame, name: str, path: str) -> None:
    """Add rows to their months, wherever these are stored."""
    spark = rows.sparkSession
    if path_exists(spark, f"{path}/_SUCCESS"):
        register(spark, name, path)
        rows.select(*spark.table(name).columns).write.insertInto(name)
    else:
        rows.write.mode("append").partitionBy("year", "month").parquet(path)
        register(spark, name, path)


def replace_months(rows: DataFrame, name: str, path: str, months: list[tuple[int, int]]) -> None:
    """Put ``rows`` in the place of all that ``months`` held; a month without rows is taken out."""
    spark = rows.sparkSession
    if not path_exists(spark, f"{path}/_SUCCESS"):
        append_rows(rows, name, path)
        return
    register(spark, name, path)
    folder = uuid.uuid4().hex
    rows.write.partitionBy("year", "month").parquet(f"{path}/_replaced/{folder}")
    folders = {
        (year, month): folder if path_exists(spark, f"{path}/_replaced/{folder}/year={year}/month={month}") else None
        for year, month in months
    }
    _enter(spark, path, folders)
    _point(spark, name, path, folders)


def _enter(spark: SparkSession, path: str, folders: dict[tuple[int, int], str | None]) -> None:
    switches = f"{path}/_switches"
    number = 1
    if path_exists(spark, switches):
        number += spark.read.schema(SWITCHES_DDL).parquet(switches).agg(F.max("number")).first()[0] or 0
    entries = [(year, month, number, folder) for (year, month), folder in folders.items()]
    spark.createDataFrame(entries, SWITCHES_DDL).coalesce(1).write.mode("append").parquet(switches)
