"""Find and mend months of raw tables that no longer hold what the lake gives.

A doubled, lost or broken load shows in a month's row count or in the sums of its rows'
hashes. These sums cost one scan and a shuffle of a few numbers per month. Only months whose
sums differ are compared row by row, and only they are loaded again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.plans.ingest import fill_passenger_count_for, load
from cabflow.sources import lake
from cabflow.sources.raw_tables import read_raw

REPAIRS_DDL = (
    "service string, year int, month int, expected_rows long, found_rows long, missing_rows long, surplus_rows long"
)
MONTH = ["year", "month"]


def row_hashes(columns: list[str]) -> list[Column]:
    """Two 64-bit hashes of a row. One also covers where the NULLs are, which hashes skip."""
    names = sorted(columns)
    return [
        F.xxhash64(*names).alias("h1"),
        F.xxhash64(*[F.col(c).isNull() for c in names], *reversed(names)).alias("h2"),
    ]


def hash_sums(side: str) -> list[Column]:
    """Sums of the upper and lower halves of both hashes, each row counted ``side`` times.

    Halves add up exactly as long integers for two thousand million rows of a month.
    """
    halves = {}
    for h in ("h1", "h2"):
        halves[f"{h}_upper"] = F.shiftright(h, 32)
        halves[f"{h}_lower"] = F.col(h).bitwiseAND(F.lit(0xFFFFFFFF))
    return [F.sum(half * F.col(side)).alias(name) for name, half in halves.items()]


def differing_months(expected: DataFrame, found: DataFrame) -> DataFrame:
    """Months whose rows differ, copies counted: rows expected, found, missing and surplus.

    NULL equals NULL and NaN equals NaN. A changed row is missing once and surplus once.
    """
    hashes = row_hashes([c for c in expected.columns if c not in MONTH])
    sides = expected.select(*MONTH, *hashes, F.lit(1).alias("side")).union(
        found.select(*MONTH, *hashes, F.lit(-1).alias("side"))
    )
    months = sides.groupBy(*MONTH).agg(F.sum("side").alias("n"), *hash_sums("side"))
    months = months.where(" or ".join(f"{name} <> 0" for name in months.columns if name not in MONTH))
    # Bounded by the calendar.
    months = [r["year"] * 100 + r["month"] for r in months.select(*MONTH).collect()]
    rows = sides.where((F.col("year") * 100 + F.col("month")).isin(months)).groupBy(*MONTH, "h1", "h2").agg(
        F.count_if(F.col("side") == 1).alias("expected"), F.count_if(F.col("side") == -1).alias("found")
    )
    return rows.groupBy(*MONTH).agg(
        F.sum("expected").alias("expected_rows"),
        F.sum("found").alias("found_rows"),
        F.sum(F.greatest(F.col("expected") - F.col("found"), F.lit(0))).alias("missing_rows"),
        F.sum(F.greatest(F.col("found") - F.col("expected"), F.lit(0))).alias("surplus_rows"),
    )


def repair_raw_tables(spark: SparkSession, lakes: dict[str, str], raw_tables: dict[str, str]) -> DataFrame:
    """Mend every month of the raw tables that differs from its lake; return what differed.

    ``lakes`` and ``raw_tables`` have folders by service. Sound months stay as they are stored.
    A month that the lake does not have is taken out of the raw table.
    """
    repairs = []
    for service, lake_root in lakes.items():
        expected = fill_passenger_count_for(lake.read_lake(spark, lake_root), service)
        found = differing_months(expected, read_raw(spark, raw_tables[service])).collect()
        if found:
            months = [(r["year"], r["month"]) for r in found]
            load(spark, service, lake_root, raw_tables[service], months, replace=True)
        repairs += [(service, *row) for row in found]
    return spark.createDataFrame(repairs, REPAIRS_DDL)
