"""The lake: one Parquet dataset per service, partitioned by landing year and month.

Months are written with dynamic partition overwrite, so writing a month replaces
that month's folder and leaves every other month alone. Spark stages the new files
and swaps them in at job commit, so readers never see a half-written month from a
failed job. After the data is committed, each month gets a row in the lake's
manifest (``_manifest``, ignored by readers of the data); a month present in the
folder but missing from the manifest was left by an interrupted run.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.sources.storage import path_exists

log = logging.getLogger(__name__)

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("rows", T.LongType()),
        T.StructField("run_id", T.StringType()),
    ]
)

# Rows per output file; keeps files a few hundred MB on wide trip rows.
MAX_RECORDS_PER_FILE = 5_000_000


def manifest_path(lake_root: str) -> str:
    return f"{lake_root.rstrip('/')}/_manifest"


def write_months(df: DataFrame, lake_root: str) -> None:
    """Replace the (year, month) partitions present in ``df``; keep all others.

    Numbering has dealt the rows out by runs of one month, so they are written from where they
    lie: files stay in trip order, and no month has to fit in a single task.
    """
    (
        df.sortWithinPartitions("year", "month", "trip_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy("year", "month")
        .parquet(lake_root)
    )


def record_months(spark: SparkSession, lake_root: str, months: DataFrame) -> DataFrame:
    """Append (year, month, rows) to the manifest once a write has committed; return these entries."""
    run_id = uuid.uuid4().hex
    months.select(
        F.col("year").cast("int"), F.col("month").cast("int"), F.col("rows").cast("long"), F.lit(run_id).alias("run_id")
    ).write.mode("append").parquet(manifest_path(lake_root))
    return read_manifest(spark, lake_root).where(F.col("run_id") == run_id)


def read_manifest(spark: SparkSession, lake_root: str) -> DataFrame:
    path = manifest_path(lake_root)
    if not path_exists(spark, path):
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    return spark.read.schema(MANIFEST_SCHEMA).parquet(path)


def read_lake(spark: SparkSession, lake_root: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(lake_root)


def read_months(
    spark: SparkSession, lake_root: str, months: list[tuple[int, int]], schema: T.StructType | None = None
) -> DataFrame:
    """Rows of the listed (year, month) partitions only; other folders are pruned."""
    lake = read_lake(spark, lake_root, schema)
    if not months:
        return lake.limit(0)
    cond = None
    for y, m in months:
        c = (F.col("year") == y) & (F.col("month") == m)
        cond = c if cond is None else cond | c
    return lake.where(cond)
