"""Building the warehouse: models in dependency order, each followed by its checks.

The declared checks (sixteen in all) are graded pass, warn or error. A warning
never stops anything; an error-severity failure marks its model as failed, and
every model that reads a failed or skipped model is skipped, with its checks.
Staging models are materialised once in the run's folder so that their checks
and the fact table read stored rows instead of recomputing the deduplication.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cabflow.config import ACCEPTED_PAYMENT_TYPES
from cabflow.operators.quality import (
    REPORT_SCHEMA,
    Check,
    accepted_values_check,
    fused_failure_counts,
    grade,
    not_null_check,
    relationships_check,
    unique_check,
)
from cabflow.plans import core
from cabflow.plans.ingest import ingest, load
from cabflow.plans.staging import stage_fhvhv_trips, stage_taxi_trips
from cabflow.sources.landing import read_trips
from cabflow.sources.storage import Workspace, publish_table
from cabflow.sources.zones import read_zone_lookup

log = logging.getLogger(__name__)


def staging_checks(model: str, staged: Callable[[], DataFrame], lookup: Callable[[], DataFrame], dropoff_severity: str) -> list[Check]:
    """The five declared checks of a taxi staging model."""
    return [
        unique_check(model, "tripid", "warn", staged),
        not_null_check(model, "tripid", "warn", staged),
        relationships_check(model, "pickup_locationid", "warn", staged, lookup, "locationid"),
        relationships_check(model, "dropoff_locationid", dropoff_severity, staged, lookup, "locationid"),
        accepted_values_check(model, "payment_type", "warn", staged, ACCEPTED_PAYMENT_TYPES),
    ]


def fhvhv_staging_checks(staged: Callable[[], DataFrame], lookup: Callable[[], DataFrame]) -> list[Check]:
    model = "stg_fhvhv_tripdata"
    return [
        unique_check(model, "tripid", "warn", staged),
        not_null_check(model, "tripid", "warn", staged),
        relationships_check(model, "pickup_locationid", "warn", staged, lookup, "locationid"),
        relationships_check(model, "dropoff_locationid", "warn", staged, lookup, "locationid"),
    ]


def mart_check(model: str, column: str, mart: Callable[[], DataFrame]) -> Check:
    return not_null_check(model, column, "error", mart)


def run_checks(spark: SparkSession, checks: list[Check], quarantine_root: str | None) -> list[dict]:
    """Count violations, one pass per checked model; keep failing checks' rows if asked."""
    if not checks:
        return []
    by_model: dict[str, list[Check]] = {}
    for c in checks:
        by_model.setdefault(c.model, []).append(c)
    failures: dict[str, int] = {}
    for model_checks in by_model.values():
        frame = model_checks[0].model_frame
        if frame is None:
            failures.update({c.node: c.violations().count() for c in model_checks})
        else:
            failures.update(fused_failure_counts(frame(), model_checks))
    results = []
    for c in checks:
        result = {
            "model": c.model,
            "column_name": c.column_name,
            "check_name": c.check_name,
            "severity": c.severity,
            "failures": failures[c.node],
            "status": grade(failures[c.node], c.severity),
        }
        if result["failures"] and quarantine_root:
            c.violations().write.mode("overwrite").parquet(f"{quarantine_root}/{c.node}")
        log.info("check %s: %s (%d failures)", c.node, result["status"], result["failures"])
        results.append(result)
    return results


@dataclass
class Model:
    name: str
    depends_on: list[str]
    build: Callable[[], DataFrame]
    checks: list[Check] = field(default_factory=list)


def build_in_order(spark: SparkSession, models: list[Model], quarantine_root: str | None = None) -> DataFrame:
    """Build models in the given (dependency) order, checks right after each model.

    Returns one row per node: the model name or '<model>.<column>.<check>', its
    kind ('model' or 'check') and status ('built', 'skipped', 'pass', 'warn', 'error').
    """
    blocked: set[str] = set()
    nodes = []
    for model in models:
        if any(dep in blocked for dep in model.depends_on):
            blocked.add(model.name)
            nodes.append((model.name, "model", "skipped"))
            nodes.extend((c.node, "check", "skipped") for c in model.checks)
            log.info("model %s skipped", model.name)
            continue
        model.build()
        nodes.append((model.name, "model", "built"))
        log.info("model %s built", model.name)
        for result in run_checks(spark, model.checks, quarantine_root):
            nodes.append(
                (f"{result['model']}.{result['column_name']}.{result['check_name']}", "check", result["status"])
            )
            if result["status"] == "error":
                blocked.add(model.name)
    schema = T.StructType(
        [T.StructField("node", T.StringType()), T.StructField("kind", T.StringType()), T.StructField("status", T.StringType())]
    )
    return spark.createDataFrame(nodes, schema)


class _Built:
    """Holds a model's stored result once it is built."""

    def __init__(self):
        self.frames: dict[str, DataFrame] = {}

    def put(self, name: str, df: DataFrame) -> DataFrame:
        self.frames[name] = df
        return df

    def get(self, name: str) -> DataFrame:
        return self.frames[name]


def taxi_warehouse_models(
    spark: SparkSession, ws: Workspace, lookup_source: Callable[[], DataFrame], raw: Callable[[str], DataFrame]
) -> list[Model]:
    """The seed, dimension, two staging models, the fact and the mart, with their checks."""
    built = _Built()

    def stage(service: str):
        def run():
            name = f"stg_{service}_tripdata"
            df = publish_table(stage_taxi_trips(raw(service), service), name, ws.table(name))
            df.createOrReplaceTempView(name)
            return built.put(name, df)

        return run

    def lookup() -> DataFrame:
        return built.get("taxi_zone_lookup")

    return [
        Model(
            "taxi_zone_lookup",
            [],
            lambda: built.put(
                "taxi_zone_lookup", publish_table(lookup_source(), "taxi_zone_lookup", ws.table("taxi_zone_lookup"))
            ),
        ),
        Model(
            "dim_zones",
            ["taxi_zone_lookup"],
            lambda: built.put(
                "dim_zones", publish_table(core.dim_zones(lookup()), "dim_zones", ws.table("dim_zones"))
            ),
        ),
        Model(
            "stg_green_tripdata",
            [],
            stage("green"),
            staging_checks("stg_green_tripdata", lambda: built.get("stg_green_tripdata"), lookup, "error"),
        ),
        Model(
            "stg_yellow_tripdata",
            [],
            stage("yellow"),
            staging_checks("stg_yellow_tripdata", lambda: built.get("stg_yellow_tripdata"), lookup, "warn"),
        ),
        Model(
            "fact_trips",
            ["stg_green_tripdata", "stg_yellow_tripdata", "dim_zones"],
            lambda: built.put(
                "fact_trips",
                publish_table(
                    core.fact_trips(
                        built.get("stg_green_tripdata"), built.get("stg_yellow_tripdata"), built.get("dim_zones")
                    ),
                    "fact_trips",
                    ws.table("fact_trips"),
                ),
            ),
        ),
        Model(
            "dm_monthly_zone_revenue",
            ["fact_trips"],
            lambda: built.put(
                "dm_monthly_zone_revenue",
                publish_table(
                    core.dm_monthly_zone_revenue(built.get("fact_trips")),
                    "dm_monthly_zone_revenue",
                    ws.table("dm_monthly_zone_revenue"),
                ),
            ),
            [
                mart_check(
                    "dm_monthly_zone_revenue",
                    "revenue_monthly_total_amount",
                    lambda: built.get("dm_monthly_zone_revenue"),
                )
            ],
        ),
    ]


def build_warehouse_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land and load green and yellow, then build the warehouse models with their checks."""
    ws = Workspace.create(spark, "warehouse")
    for service in ("green", "yellow"):
        ingest(spark, source_dir, service, ws.lake(service))
        months = [
            (r["year"], r["month"])
            for r in spark.read.parquet(ws.lake(service)).select("year", "month").distinct().collect()
        ]
        load(spark, service, ws.lake(service), ws.raw_table(service), months)
    models = taxi_warehouse_models(
        spark,
        ws,
        lambda: read_zone_lookup(spark, source_dir),
        lambda service: spark.read.parquet(ws.raw_table(service)),
    )
    return build_in_order(spark, models, ws.path("quarantine"))


def quality_report(spark: SparkSession, source_dir: str, ws: Workspace) -> DataFrame:
    """Run the sixteen declared checks over uncapped staging and both marts."""
    lookup = read_zone_lookup(spark, source_dir)
    staged = {}
    for service in ("green", "yellow"):
        name = f"stg_{service}_tripdata"
        staged[name] = publish_table(
            stage_taxi_trips(read_trips(spark, source_dir, service), service), name, ws.table(name)
        )
    staged["stg_fhvhv_tripdata"] = publish_table(
        stage_fhvhv_trips(read_trips(spark, source_dir, "fhvhv")), "stg_fhvhv_tripdata", ws.table("stg_fhvhv_tripdata")
    )
    zones = core.dim_zones(lookup)
    mart = core.dm_monthly_zone_revenue(
        core.fact_trips(staged["stg_green_tripdata"], staged["stg_yellow_tripdata"], zones)
    )
    mart_hv = core.dm_monthly_zone_revenue_fhvhv(core.fact_trips_fhvhv(staged["stg_fhvhv_tripdata"], zones))
    checks = (
        staging_checks("stg_green_tripdata", lambda: staged["stg_green_tripdata"], lambda: lookup, "error")
        + staging_checks("stg_yellow_tripdata", lambda: staged["stg_yellow_tripdata"], lambda: lookup, "warn")
        + fhvhv_staging_checks(lambda: staged["stg_fhvhv_tripdata"], lambda: lookup)
        + [
            mart_check("dm_monthly_zone_revenue", "revenue_monthly_total_amount", lambda: mart),
            mart_check("dm_monthly_zone_revenue_fhvhv", "revenue_monthly_fhvhv_total_amount", lambda: mart_hv),
        ]
    )
    results = run_checks(spark, checks, ws.path("quarantine"))
    return spark.createDataFrame([tuple(r[f.name] for f in REPORT_SCHEMA.fields) for r in results], REPORT_SCHEMA)


def quality_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the sixteen declared checks and grade each pass, warn or error."""
    return quality_report(spark, source_dir, Workspace.create(spark, "quality"))
