"""The zone lookup: 265 location ids with borough, zone name and service zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Explicit schema of the lookup as delivered (names matched case-insensitively).
ZONE_LOOKUP_SCHEMA = T.StructType(
    [
        T.StructField("LocationID", T.LongType()),
        T.StructField("Borough", T.StringType()),
        T.StructField("Zone", T.StringType()),
        T.StructField("service_zone", T.StringType()),
    ]
)


def _conform(df: DataFrame) -> DataFrame:
    return df.toDF("locationid", "borough", "zone", "service_zone")


def read_zone_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the Parquet lookup ``taxi_zones`` with an explicit schema."""
    path = f"{source_dir.rstrip('/')}/taxi_zones.parquet"
    return _conform(spark.read.schema(ZONE_LOOKUP_SCHEMA).parquet(path))


def read_zone_seed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a quoted CSV seed with a header. 'NA' and 'N/A' stay text, never NULL."""
    df = (
        spark.read.option("header", True)
        .option("quote", '"')
        .schema(ZONE_LOOKUP_SCHEMA)
        .csv(path)
    )
    return _conform(df)
