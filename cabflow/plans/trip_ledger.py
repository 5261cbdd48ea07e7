"""A ledger of trip candidates per landing file, and the revenue mart that follows from it.

Repeated trip keys are counted once, by one standing row. When a monthly file is delivered
again with trips withdrawn, the standing row may be among them, and another file's row takes
its place. The ledger therefore keeps, for every landing file, the best row of each trip key
in it. A redelivered file replaces its own candidates only; keys whose candidates changed name
the mart groups to recompute, and everything else in the mart stays.

A delivery takes effect when it is entered in the list of deliveries, together with the mart
version that belongs to it. Whatever a stopped delivery wrote before that is not read, and is
written anew, under another name, by the next one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.config import SERVICE_SPECS, SERVICES, TAXI_SERVICES, service_spec
from cabflow.functions import month_start
from cabflow.operators.dedupe import first_per_key
from cabflow.operators.joins import broadcast_if_small
from cabflow.plans import core
from cabflow.plans.incremental import MART_COLUMNS, month_key, resolve_survivors
from cabflow.plans.ingest import file_months, files_before, ingest_rows, load
from cabflow.plans.staging import (
    conform_taxi, stage_fhvhv_trips, staged_input, survivor_key, survivor_order,
)
from cabflow.sources.landing import landing_file_name, read_trips, with_file_month
from cabflow.sources.raw_tables import read_raw
from cabflow.sources.storage import Workspace, path_exists, publish_table, publish_view

GROUP = ["revenue_zone", "revenue_month", "service_type"]
TRIP = ["service_type", "month_key", "tripid"]
DELIVERIES_DDL = "service_type string, file_month int, number long, delivery string"


def file_candidates(rows: DataFrame, service: str) -> DataFrame:
    """Lake rows that pass staging, one per trip key and landing file, in the staging layout.

    Also has ``_order`` (the row's place among candidates for its key), ``service_type``,
    ``file_month`` and ``month_key`` (the file's and the pickup's month as yyyymm). A task's rows
    lie sorted by these months, as a write into their partitions needs them. Rows are sorted as
    they landed, since in the staging layout with ``_order`` they take several times the memory.
    """
    pickup = service_spec(service).pickup_column
    rows = staged_input(rows, service)
    rows = first_per_key(rows, ["year", "month", "vendorid", pickup], survivor_order(rows, service))
    rows = rows.withColumns(
        {
            "file_month": (F.col("year") * 100 + F.col("month")).cast("int"),
            "month_key": month_key(F.col(pickup).cast("timestamp_ntz")),
        }
    ).sortWithinPartitions("file_month", "month_key")
    rows = rows.withColumn("_order", survivor_key(rows, service))
    return conform_taxi(rows, service, ("_order", "file_month", "month_key")).withColumn(
        "service_type", F.lit(SERVICE_SPECS[service].service_type)
    )


class TripLedger:
    """Candidates of all delivered taxi files under ``root``, and the revenue mart they give."""

    def __init__(self, spark: SparkSession, root: str, zones: DataFrame):
        self.spark = spark
        self.root = root.rstrip("/")
        self.zones = zones

    def deliveries(self) -> DataFrame:
        """Every delivery of a file that took effect."""
        path = f"{self.root}/deliveries"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], DELIVERIES_DDL)
        return self.spark.read.schema(DELIVERIES_DDL).parquet(path)

    def standing_deliveries(self) -> dict[tuple[str, int], str]:
        """The latest delivery of each file; one entry per service and month of the calendar."""
        latest = self.deliveries().groupBy("service_type", "file_month").agg(F.max_by("delivery", "number").alias("delivery"))
        return {(r["service_type"], r["file_month"]): r["delivery"] for r in latest.collect()}

    def candidates(self, files: dict[tuple[str, int], str]) -> DataFrame:
        """Candidates of the given deliveries; the folders of others are pruned."""
        names = [f"{service}/{month}/{delivery}" for (service, month), delivery in files.items()]
        found = self.spark.read.parquet(f"{self.root}/candidates")
        return found.where(F.concat_ws("/", "service_type", "file_month", "delivery").isin(names)).drop("delivery")

    def mart(self, delivery: str | None = None) -> DataFrame | None:
        """The revenue mart after the last delivery that took effect, or after a given one."""
        delivery = delivery or self.deliveries().agg(F.max_by("delivery", "number")).first()[0]
        if delivery is None:
            return None
        return self.spark.read.parquet(f"{self.root}/mart/delivery={delivery}").select(*MART_COLUMNS)

    def facts(self, candidates: DataFrame) -> DataFrame:
        """The standing trip of each key, with known zones and its mart group."""
        return self.with_groups(resolve_survivors(candidates))

    def with_groups(self, trips: DataFrame) -> DataFrame:
        """Trips with known zones, and the mart group of each."""
        facts = core.attach_zones(trips, self.zones)
        return facts.withColumns({"revenue_zone": F.col("pickup_zone"), "revenue_month": month_start(F.col("pickup_datetime"))})

    def deliver(self, rows: dict[str, DataFrame]) -> DataFrame:
        """Take in whole landing files as the lake holds them, new ones or replacements.

        ``rows`` has lake rows by taxi service. Returns the mart rows that changed, with the
        trips and revenue before and after.
        """
        standing = self.standing_deliveries()
        delivery = uuid.uuid4().hex
        delivered = {
            (SERVICE_SPECS[service].service_type, year * 100 + month): delivery
            for service, own in rows.items()
            for year, month in file_months(own)
        }
        for service, own in rows.items():
            # One write per service keeps the order of its rows; a union would have them sorted again.
            path = f"{self.root}/candidates/delivery={delivery}/service_type={SERVICE_SPECS[service].service_type}"
            file_candidates(own, service).drop("service_type").write.partitionBy("file_month", "month_key").parquet(path)
        replaced = {file: earlier for file, earlier in standing.items() if file in delivered}
        after = self.candidates(standing | delivered)
        mart_path = f"{self.root}/mart/delivery={delivery}"
        if not standing:
            fresh = core.dm_monthly_zone_revenue(self.facts(after)).select(*MART_COLUMNS)
            fresh.write.parquet(mart_path)
        else:
            changed = self.changed_trips(replaced, delivered)
            # Months of the changed trips: bounded by the calendar.
            months = [r["month_key"] for r in changed.select("month_key").distinct().collect()]
            after = after.where(F.col("month_key").isin(months))
            # Every group that a changed key's rows, standing or not, were or are in.
            rows = after.unionByName(self.candidates(replaced).where(F.col("month_key").isin(months)))
            touched = self.with_groups(rows.join(changed, TRIP, "left_semi")).select(*GROUP)
            path = f"{self.root}/touched/delivery={delivery}"
            touched.distinct().write.parquet(path)
            touched = broadcast_if_small(self.spark.read.parquet(path))
            facts = self.facts(after).join(touched, GROUP, "left_semi").drop("revenue_zone", "revenue_month")
            fresh = core.dm_monthly_zone_revenue(facts).select(*MART_COLUMNS)
            kept = self.mart().join(touched, GROUP, "left_anti").select(*MART_COLUMNS)
            kept.unionByName(fresh).write.parquet(mart_path)
        earlier = self.mart()
        number = (self.deliveries().agg(F.max("number")).first()[0] or 0) + 1
        entries = [(service, month, number, delivery) for service, month in delivered]
        self.spark.createDataFrame(entries, DELIVERIES_DDL).coalesce(1).write.mode("append").parquet(f"{self.root}/deliveries")
        return changed_revenue(earlier, self.mart(delivery))

    def changed_trips(self, replaced: dict, delivered: dict) -> DataFrame:
        """Trip keys with a candidate that a delivery adds, withdraws or alters."""
        if not replaced:
            return self.candidates(delivered).select(*TRIP).distinct()
        new = self.candidates(delivered).select(*TRIP, "file_month", "_order")
        old = self.candidates(replaced).select(*TRIP, "file_month", "_order")
        both = new.union(old).groupBy(*TRIP, "file_month").agg(
            F.count("*").alias("sides"), F.min("_order").alias("least"), F.max("_order").alias("most")
        )
        return both.where((F.col("sides") == 1) | (F.col("least") != F.col("most"))).select(*TRIP).distinct()


def changed_revenue(before: DataFrame | None, after: DataFrame) -> DataFrame:
    """Mart rows that changed, appeared or vanished, with trips and revenue before and after."""
    if before is None:
        before = after.limit(0)
    sides = []
    for name, mart in (("before", before), ("after", after)):
        values = F.struct(*[c for c in MART_COLUMNS if c not in GROUP]).alias(name)
        sides.append(mart.select(*GROUP, values))
    joined = sides[0].join(sides[1], GROUP, "full").where(~F.col("before").eqNullSafe(F.col("after")))
    return joined.select(
        *GROUP,
        F.coalesce("before.total_monthly_trips", F.lit(0)).alias("trips_before"),
        F.coalesce("after.total_monthly_trips", F.lit(0)).alias("trips_after"),
        F.col("before.revenue_monthly_total_amount").alias("total_before"),
        F.col("after.revenue_monthly_total_amount").alias("total_after"),
    )


FILES_DDL = "service string, year int, month int, run int, finished boolean"


class TripStore:
    """One lasting folder with the lake, the raw tables and both revenue marts.

    A run enters the files that it is about to take in a list before it writes anything, and
    enters them as finished when all that is built from them follows. Every step replaces the
    files' months, so the next run makes good a stopped one by taking its files again.
    """

    def __init__(self, spark: SparkSession, root: str, zones: DataFrame):
        self.spark = spark
        self.files = Workspace(root.rstrip("/"))
        self.zones = zones
        self.ledger = TripLedger(spark, self.files.path("ledger"), zones)

    def taken_files(self) -> DataFrame:
        """Files entered so far: the run that took each, and whether it finished."""
        path = self.files.path("files")
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], FILES_DDL)
        entries = self.spark.read.schema(FILES_DDL).parquet(path)
        return entries.groupBy("service", "year", "month").agg(F.min("run").alias("run"), F.max("finished").alias("finished"))

    def _enter(self, months: dict[str, list[tuple[int, int]]], run: int, finished: bool) -> None:
        entries = [(service, *month, run, finished) for service, own in months.items() for month in own]
        self.spark.createDataFrame(entries, FILES_DDL).coalesce(1).write.mode("append").parquet(self.files.path("files"))

    def refresh(self, landing: dict[str, DataFrame]) -> int:
        """Take every landing file that no finished run took; return how many those were.

        ``landing`` has all landing rows by service, as for ``take_files``.
        """
        entries = self.taken_files().collect()  # one row per landing file, bounded by the calendar
        done = {(r["service"], r["year"], r["month"]) for r in entries if r["finished"]}
        stopped = [r["run"] for r in entries if not r["finished"]]
        run = max(stopped) if stopped else max((r["run"] for r in entries), default=0) + 1
        fresh = {s: [m for m in file_months(rows) if (s, *m) not in done] for s, rows in landing.items()}
        fresh = {service: months for service, months in fresh.items() if months}
        if fresh:
            self._enter(fresh, run, finished=False)
            names = {s: [landing_file_name(s, *month) for month in months] for s, months in fresh.items()}
            self.take_files({s: landing[s].where(F.col("source_file").isin(own)) for s, own in names.items()})
            self._enter(fresh, run, finished=True)
        return sum(map(len, fresh.values()))

    def take_files(self, landing: dict[str, DataFrame]) -> DataFrame | None:
        """Take whole landing files into lake, raw tables and marts, in the place of earlier ones.

        ``landing`` has rows by service with ``source_file``, ``_file`` and ``_row``. Returns the
        taxi revenue figures that changed.
        """
        taxis = {}
        for service, rows in landing.items():
            months = file_months(rows)
            landed = ingest_rows(self.spark, rows, service, self.files.lake(service), months)
            load(self.spark, service, self.files.lake(service), self.files.raw_table(service), months, replace=True)
            if service in TAXI_SERVICES:
                taxis[service] = landed
        if "fhvhv" in landing:
            raw = read_raw(self.spark, self.files.raw_table("fhvhv"))
            mart = core.dm_monthly_zone_revenue_fhvhv(core.fact_trips_fhvhv(stage_fhvhv_trips(raw), self.zones))
            path = self.files.path("fhvhv_mart", f"version={uuid.uuid4().hex}")
            publish_table(mart, "dm_monthly_zone_revenue_fhvhv", path)
        if not taxis:
            return None
        changes = self.ledger.deliver(taxis)
        publish_view(self.ledger.mart(), "dm_monthly_zone_revenue_current")
        return changes

    def state(self, landing: dict[str, DataFrame]) -> DataFrame:
        """Per landing file: the run that took it and its rows in the file, the lake and the raw table."""
        found = None
        month = ["year", "month"]
        for service, rows in landing.items():
            own = with_file_month(rows.groupBy("source_file").agg(F.count("*").alias("file_rows"))).drop("source_file")
            lake_rows = self.spark.read.parquet(self.files.lake(service))
            for name, held in (("lake_rows", lake_rows), ("raw_rows", read_raw(self.spark, self.files.raw_table(service)))):
                own = own.join(held.groupBy(*month).agg(F.count("*").alias(name)), month, "left")
            own = own.withColumn("service", F.lit(service))
            found = own if found is None else found.unionByName(own)
        return found.join(self.taken_files(), ["service", *month]).select("service", *month, "run", "file_rows", "lake_rows", "raw_rows")


def monthly_refresh_job(spark: SparkSession, source_dir: str, cut: int = 202307) -> DataFrame:
    """A lasting store after two runs: one finds the files of months before ``cut`` (yyyymm), one all."""
    store = TripStore(spark, Workspace.create(spark, "trip-store").root, core.zones_from(spark, source_dir))
    landing = {service: read_trips(spark, source_dir, service, with_position=True) for service in SERVICES}
    store.refresh({service: files_before(rows, cut)[0] for service, rows in landing.items()})
    store.refresh(landing)
    return store.state(landing)
