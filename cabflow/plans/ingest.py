"""Landing to lake (ingest) and lake to raw tables (load).

Ingest parses a service's time columns, removes rows repeated within one landing
file, numbers the kept rows 1..n in the file's stored order (``trip_id``) and
writes each file's month as a (year, month) partition of the service's lake.
Year and month come from the landing file's name, never from pickup times, so late
rows stay in their file's month. A backfill does every listed month in one Spark
job instead of one job per month.

Load reads lake months (partition-pruned), fills a missing taxi passenger count
with 0, reports how many were missing, and appends the rows to the service's raw
table ``{service}_taxi_rides``. Appending is the default, so loading a month twice
doubles it; with ``replace`` the month is switched to its new rows in one step.
"""

from __future__ import annotations

import logging
import re
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cabflow.config import service_spec
from cabflow.functions import nan_to_null
from cabflow.operators.dedupe import bucket_offsets, first_copies_and_sizes, number_in_order
from cabflow.sources import lake, raw_tables
from cabflow.sources.landing import FILE_NAME_PATTERN, landing_file_name, parse_times, read_landing_files, read_trips, with_file_month
from cabflow.sources.storage import Workspace, path_exists

log = logging.getLogger(__name__)

POSITION_COLUMNS = ("_file", "_row")


def landed_rows(rows: DataFrame, service: str) -> DataFrame:
    """Landing rows (with ``source_file``, ``_file``, ``_row``) as the lake stores them.

    Columns: every source column except ``source_file`` (lower-case names), then
    ``trip_id``, ``year`` and ``month``. Rows lie as ``lake.write_months`` needs them: in trip
    order, a bucket of a month's rows in one task.
    """
    return landed_rows_and_buckets(rows, service)[0]


def landed_rows_and_buckets(rows: DataFrame, service: str) -> tuple[DataFrame, DataFrame]:
    """``landed_rows``, and the small stored table of their buckets with each one's landing month."""
    service_spec(service)
    parsed = parse_times(rows, service)
    data_columns = [c for c in parsed.columns if c not in ("source_file", *POSITION_COLUMNS)]
    distinct, sizes = first_copies_and_sizes(parsed, [*data_columns, "source_file"], ["source_file"])
    buckets = bucket_offsets(with_file_month(sizes), ["source_file"])
    numbered = number_in_order(distinct, ["source_file"], offsets=buckets)
    return numbered.select(*data_columns, "trip_id", "year", "month"), buckets.where("source_file IS NOT NULL")


def _files_for(spark: SparkSession, source_dir: str, service: str, months: list[tuple[int, int]] | None):
    """Landing rows of the listed months' files (every file when ``months`` is None)."""
    rows = read_trips(spark, source_dir, service, with_position=True)
    if months is None:
        return rows
    names = [landing_file_name(service, y, m) for y, m in months]
    return rows.where(F.col("source_file").isin(names))


def log_batch(df: DataFrame, counts: DataFrame, service: str) -> None:
    """The ingest log: column names and types, row count per month, first two rows.

    ``counts`` has the ``rows`` of every (year, month) of ``df``.
    """
    log.info("%s lake columns: %s", service, ", ".join(f"{n} {t}" for n, t in df.dtypes))
    counts = counts.orderBy("year", "month").collect()  # bounded by the calendar
    for row in counts:
        log.info("%s %04d-%02d: %d rows", service, row["year"], row["month"], row["rows"])
    # Every month has a row, so the first two rows are in the first two months.
    first = df.where((F.col("year") * 100 + F.col("month")).isin([r["year"] * 100 + r["month"] for r in counts[:2]]))
    for row in first.where(F.col("trip_id") <= 2).orderBy("year", "month", "trip_id").limit(2).collect():
        log.info("%s preview: %s", service, row.asDict())


def ingest(
    spark: SparkSession,
    source_dir: str,
    service: str,
    lake_root: str,
    months: list[tuple[int, int]] | None = None,
) -> DataFrame:
    """Land the listed months (all files when None) in one job; return those partitions."""
    return ingest_rows(spark, _files_for(spark, source_dir, service, months), service, lake_root, months)


def ingest_rows(
    spark: SparkSession, rows: DataFrame, service: str, lake_root: str, months: list[tuple[int, int]] | None = None
) -> DataFrame:
    """Land the rows of whole landing files, which replace their months; return those partitions.

    ``months`` are the files' months; without them they are taken from the rows' numbering.
    """
    landed, buckets = landed_rows_and_buckets(rows, service)
    lake.write_months(landed, lake_root)
    written = lake.read_months(spark, lake_root, months or file_months(buckets), landed.schema)
    counts = written.groupBy("year", "month").agg(F.count(F.lit(1)).alias("rows"))
    log_batch(written, lake.record_months(spark, lake_root, counts), service)
    return written


def file_months(rows: DataFrame) -> list[tuple[int, int]]:
    """(year, month) of every landing file that ``rows`` hold: a list bounded by the calendar."""
    if "year" not in rows.columns:
        return sorted(set(landing_files(rows).values()))
    return sorted((r["year"], r["month"]) for r in rows.select("year", "month").distinct().collect())


def landing_files(rows: DataFrame) -> dict[str, tuple[int, int]]:
    """Name and (year, month) of every landing file that ``rows`` hold: bounded by the calendar.

    Choosing rows by these names is far cheaper than taking the month out of each row's name.
    """
    names = rows.select("source_file").where(F.col("source_file").isNotNull()).distinct().collect()
    return {r["source_file"]: file_month_of(r["source_file"]) for r in names}


def files_before(rows: DataFrame, cut: int) -> tuple[DataFrame, DataFrame]:
    """Rows of landing files of months before ``cut`` (yyyymm), and rows of the other files."""
    months = landing_files(rows)
    early = [name for name, (year, month) in months.items() if year * 100 + month < cut]
    late = [name for name in months if name not in early]
    return rows.where(F.col("source_file").isin(early)), rows.where(F.col("source_file").isin(late))


def ingest_files(spark: SparkSession, paths: list[str], service: str, lake_root: str) -> DataFrame:
    """Land separate monthly landing files (named '{service}_tripdata_{YYYY}-{MM}.parquet').

    Files may differ in column types, in the case of names and in missing columns. The lake's
    layout is fixed in advance, so landing them singly, together or in any order gives the same
    lake; a value that doesn't fit it stops the job. Each file's month is replaced.
    """
    months = sorted({file_month_of(p.rstrip("/").rsplit("/", 1)[-1]) for p in paths})
    return ingest_rows(spark, read_landing_files(spark, paths, service), service, lake_root, months)


def file_month_of(name: str) -> tuple[int, int]:
    """(year, month) of a landing file name."""
    match = re.match(FILE_NAME_PATTERN, name)
    if not match:
        raise ValueError(f"not a landing file name: {name!r}")
    return int(match.group(2)), int(match.group(3))


def resume_ingest(
    spark: SparkSession,
    source_dir: str,
    service: str,
    lake_root: str,
    months: list[tuple[int, int]] | None = None,
) -> DataFrame:
    """Finish an interrupted backfill so the lake equals one clean run.

    A listed month counts as done only when the manifest records it and the lake
    folder holds exactly the recorded row count; every other listed month (missing,
    partly written, or written but unrecorded) is landed again, replacing its folder.
    """
    if months is None:
        months = listed_months(spark, source_dir, service)
    manifest = lake.read_manifest(spark, lake_root)
    done: set[tuple[int, int]] = set()
    if path_exists(spark, lake_root):
        present = spark.read.parquet(lake_root).groupBy("year", "month").agg(F.count(F.lit(1)).alias("present"))
        recorded = manifest.groupBy("year", "month").agg(F.max("rows").alias("rows"), F.min("rows").alias("min_rows"))
        complete = recorded.join(present, ["year", "month"]).where(
            (F.col("rows") == F.col("present")) & (F.col("min_rows") == F.col("present"))
        )
        # One row per month of the listed backfill: a bounded list, not trip data.
        done = {(r["year"], r["month"]) for r in complete.select("year", "month").collect()}
    todo = [ym for ym in months if ym not in done]
    if todo:
        ingest(spark, source_dir, service, lake_root, todo)
    return lake.read_months(spark, lake_root, months)


def listed_months(spark: SparkSession, source_dir: str, service: str) -> list[tuple[int, int]]:
    """Every (year, month) that has a landing file in the service's table."""
    return file_months(read_trips(spark, source_dir, service))


# Load -------------------------------------------------------------------------------


def fill_passenger_count_for(df: DataFrame, service: str) -> DataFrame:
    """The load step's only change: a NULL or NaN taxi passenger count becomes 0."""
    if not service_spec(service).fills_passenger_count:
        return df
    return df.withColumn(
        "passenger_count", F.coalesce(nan_to_null(F.col("passenger_count")), F.lit(0.0)).cast("double")
    )


def missing_passengers_by_month(df: DataFrame, service: str) -> DataFrame:
    """Per (year, month): rows, and passenger counts missing in ``df`` and after the load's fill."""
    filled = fill_passenger_count_for(df.withColumn("_before", F.col("passenger_count")), service)
    return filled.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(nan_to_null(F.col("_before")).isNull()).alias("missing_before"),
        F.count_if(nan_to_null(F.col("passenger_count")).isNull()).alias("missing_after"),
    )


def raw_table_name(service: str) -> str:
    return f"{service}_taxi_rides"


def write_raw(
    df: DataFrame, service: str, table_path: str, months: list[tuple[int, int]], replace: bool = False
) -> None:
    """Append rows to the raw table, or put them in the place of all that ``months`` held."""
    if replace:
        raw_tables.replace_months(df, raw_table_name(service), table_path, months)
    else:
        raw_tables.append_rows(df, raw_table_name(service), table_path)


def _load_counts(rows: DataFrame) -> list[Column]:
    """Rows and missing passenger counts, observed while the rows are written."""
    missing = nan_to_null(F.col("passenger_count")).isNull() if "passenger_count" in rows.columns else F.lit(False)
    return [F.count(F.lit(1)).alias("rows"), F.count_if(missing).alias("missing")]


def load(
    spark: SparkSession,
    service: str,
    lake_root: str,
    table_path: str,
    months: list[tuple[int, int]],
    replace: bool = False,
) -> tuple[DataFrame, DataFrame | None]:
    """Load lake months into the raw table in one job.

    Returns the loaded rows and, for taxi services, the per-month report of missing
    passenger counts, which is also logged.
    """
    rows = lake.read_months(spark, lake_root, months)
    before, after = Observation(f"load_{service}_before"), Observation(f"load_{service}_after")
    filled = fill_passenger_count_for(rows.observe(before, *_load_counts(rows)), service)
    write_raw(filled.observe(after, *_load_counts(filled)), service, table_path, months, replace)
    log.info(
        "%s load of %d month(s): %s rows, %s passenger counts missing before the fill, %s stored without",
        service, len(months), after.get["rows"], before.get["missing"], after.get["missing"],
    )
    report = None
    if service_spec(service).fills_passenger_count:
        report = missing_passengers_by_month(rows, service)
        for r in report.orderBy("year", "month").toLocalIterator():
            log.info(
                "%s %04d-%02d: %d passenger counts missing before the fill, %d after",
                service, r["year"], r["month"], r["missing_before"], r["missing_after"],
            )
    return fill_passenger_count_for(rows, service), report


# Jobs over a folder of landing tables --------------------------------------------------


def ingest_month_job(
    spark: SparkSession, source_dir: str, service: str = "yellow", year: int = 2021, month: int = 1
) -> DataFrame:
    """Land one monthly file in a fresh lake and return the partition as written."""
    ws = Workspace.create(spark, f"ingest-{service}")
    return ingest(spark, source_dir, service, ws.lake(service), [(year, month)])


def backfill_ingest_job(
    spark: SparkSession, source_dir: str, service: str = "yellow", months: list[tuple[int, int]] | None = None
) -> DataFrame:
    """Land every listed month (all files by default) in one job; return the lake."""
    ws = Workspace.create(spark, f"backfill-{service}")
    ingest(spark, source_dir, service, ws.lake(service), months)
    return lake.read_lake(spark, ws.lake(service))


def load_month_job(
    spark: SparkSession, source_dir: str, service: str = "yellow", year: int = 2021, month: int = 1
) -> DataFrame:
    """Ingest then load one month; return the rows appended to the raw table."""
    ws = Workspace.create(spark, f"load-{service}")
    ingest(spark, source_dir, service, ws.lake(service), [(year, month)])
    loaded, _ = load(spark, service, ws.lake(service), ws.raw_table(service), [(year, month)])
    return loaded


def backfill_load_job(
    spark: SparkSession, source_dir: str, service: str = "yellow", months: list[tuple[int, int]] | None = None
) -> DataFrame:
    """Backfill the lake, then load every listed month in one job; return the appended rows."""
    ws = Workspace.create(spark, f"backfill-load-{service}")
    ingest(spark, source_dir, service, ws.lake(service), months)
    if months is None:
        months = [(r["year"], r["month"]) for r in lake.read_manifest(spark, ws.lake(service)).select("year", "month").distinct().collect()]
    loaded, _ = load(spark, service, ws.lake(service), ws.raw_table(service), months)
    return loaded


def reload_month_replace_job(
    spark: SparkSession, source_dir: str, service: str = "yellow", year: int = 2021, month: int = 1
) -> DataFrame:
    """Load one month replacing its earlier rows; return the month's rows in the raw table."""
    ws = Workspace.create(spark, f"reload-{service}")
    ingest(spark, source_dir, service, ws.lake(service), [(year, month)])
    load(spark, service, ws.lake(service), ws.raw_table(service), [(year, month)], replace=True)
    return raw_tables.read_raw(spark, ws.raw_table(service)).where((F.col("year") == year) & (F.col("month") == month))


def resume_backfill_ingest_job(
    spark: SparkSession, source_dir: str, service: str = "yellow", months: list[tuple[int, int]] | None = None
) -> DataFrame:
    """Run the resume logic of a backfill into a fresh lake (nothing to resume: a full run)."""
    ws = Workspace.create(spark, f"resume-{service}")
    resume_ingest(spark, source_dir, service, ws.lake(service), months)
    return lake.read_lake(spark, ws.lake(service))
