"""Incremental upkeep of staged trips and the monthly revenue mart.

New landing rows are merged in batches. The state is the staged trips of every
batch so far (before the zone join, so a key whose survivor has an unknown zone
still counts as seen), stored by (service_type, month_key, batch_id). A trip key
fixes its pickup month, so checking whether a key was seen before only reads the
state partitions of the months the batch touches.

Each batch:

1. stages its rows (filters and one row per trip key within the batch);
2. writes the staged rows as its own ``batch_id`` partitions (rerunning the
   batch overwrites exactly those partitions, so a retry never doubles rows);
3. when the first row seen stands, leaves out keys of earlier batches (anti join on
   pruned months); otherwise readers choose among the rows of a key;
4. recomputes, from the state, the mart groups (zone, month, service) that the
   batch's new trips fall in, writes a new mart version (every other group copied
   as it is), and points the catalog table at it.

Each service has its own versions, so feeds of different services may merge at the same
time: none waits for another or loses what another wrote. A service's mart is bounded by
zones x months, not by trip volume, so a new version is cheap; readers of the table see a
service's old version or its new one, never a half-merged one. Mart rows of untouched months keep their values exactly.
Applying a batch twice changes nothing; a manifest of merged landing files makes a
repeated merge a no-op.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cabflow.config import SERVICE_SPECS, TAXI_SERVICES
from cabflow.functions import month_start
from cabflow.operators.dedupe import first_per_key, rank_first, split_by_repeats
from cabflow.operators.joins import broadcast_if_small
from cabflow.plans import core
from cabflow.plans.ingest import files_before
from cabflow.plans.staging import STAGING_COLUMNS, stage_stored_trips, staged_input
from cabflow.sources.landing import read_trips
from cabflow.sources.storage import Workspace, cut_lineage, path_exists

log = logging.getLogger(__name__)

MART_COLUMNS = [
    "revenue_zone", "revenue_month", "service_type",
    *[dst for _, dst in core.REVENUE_SUMS],
    "total_monthly_trips", "avg_montly_passenger_count", "avg_montly_trip_distance",
]

TRIP_KEY = ["service_type", "tripid"]


def month_key(ts) -> "F.Column":
    """yyyymm of a wall-clock time, used as a partition value."""
    return (F.year(ts) * 100 + F.month(ts)).cast("int")


class TripState:
    """Staged trips of all merged batches, and the mart built from them."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        zones: DataFrame,
        table: str | None = None,
        survivor: str = "best",
    ):
        """``survivor``: 'best' keeps, per trip key, the row a full rebuild would keep
        (a later batch's row replaces the stored one when it orders first);
        'first_seen' keeps the first row ever merged, so staged rows are only appended."""
        if survivor not in ("best", "first_seen"):
            raise ValueError("survivor is 'best' or 'first_seen'")
        self.spark = spark
        self.root = root.rstrip("/")
        self.zones = zones
        self.table = table
        self.best = survivor == "best"

    @property
    def state_path(self) -> str:
        return f"{self.root}/staged"

    @property
    def mart_root(self) -> str:
        return f"{self.root}/mart"

    def mart_versions(self, service_type: str) -> list[int]:
        """A service's committed mart versions, oldest first (committed once it has _SUCCESS)."""
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(f"{self.mart_root}/{service_type}")
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(root):
            return []
        versions = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                versions.append(int(name[2:]))
        return sorted(versions)

    def mart_path(self, service_type: str, version: int) -> str:
        return f"{self.mart_root}/{service_type}/v={version}"

    @property
    def files_path(self) -> str:
        return f"{self.root}/_merged_files"

    # Reading -----------------------------------------------------------------

    def staged(self, schema: StructType | None = None) -> DataFrame | None:
        """All staged rows. With ``schema`` the first ones may still be on their way."""
        if not path_exists(self.spark, self.state_path):
            return None
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.state_path)

    def mart_of(self, service_type: str) -> DataFrame | None:
        """The latest committed mart version of one service."""
        versions = self.mart_versions(service_type)
        if not versions:
            return None
        return self.spark.read.parquet(self.mart_path(service_type, versions[-1])).select(*MART_COLUMNS)

    def mart(self) -> DataFrame:
        """The latest committed mart of every service."""
        marts = [self.mart_of(SERVICE_SPECS[service].service_type) for service in TAXI_SERVICES]
        marts = [mart for mart in marts if mart is not None]
        if not marts:
            raise ValueError("no mart has been built yet")
        return reduce(DataFrame.unionByName, marts)

    @property
    def batches_path(self) -> str:
        return f"{self.root}/_batches"

    def merged_files(self) -> DataFrame | None:
        if not path_exists(self.spark, self.files_path):
            return None
        return self.spark.read.parquet(self.files_path)

    # Writing -----------------------------------------------------------------

    def current(self) -> DataFrame | None:
        """The staged trip standing for each key: one row per (service, tripid)."""
        staged = self.staged()
        if staged is None or not self.best:
            return staged
        return resolve_survivors(staged)

    def stage_batch(self, raw: DataFrame, service: str) -> DataFrame:
        staged = stage_stored_trips(raw, service)
        if not self.best:
            staged = staged.drop("_order")
        return staged.withColumns(
            {
                "service_type": F.lit(SERVICE_SPECS[service].service_type),
                "month_key": month_key(F.col("pickup_datetime")),
            }
        )

    def merge(self, batches: dict[str, DataFrame], batch_id: int) -> list[tuple[str, int]]:
        """Merge raw landing rows per service as batch ``batch_id``; return touched months."""
        candidates = None
        for service, raw in batches.items():
            if staged_input(raw, service).isEmpty():
                continue
            staged = self.stage_batch(raw, service)
            candidates = staged if candidates is None else candidates.unionByName(staged)
        if candidates is None:
            return []
        candidates = candidates.withColumn("batch_id", F.lit(batch_id).cast("long"))
        if not self.best:
            previous = self.staged(candidates.schema)
            if previous is not None:
                keys = ["service_type", "month_key", "tripid"]
                earlier = previous.where(F.col("batch_id") < batch_id)
                candidates = candidates.join(earlier.select(*keys), keys, "left_anti")
        (
            candidates.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("service_type", "month_key", "batch_id")
            .parquet(self.state_path)
        )
        # One row per (service, month) of the batch: bounded by the calendar.
        own = self.staged(candidates.schema).where(F.col("batch_id") == batch_id)
        own = own.where(F.col("service_type").isin([SERVICE_SPECS[service].service_type for service in batches]))
        touched = sorted((r["service_type"], r["month_key"]) for r in own.select("service_type", "month_key").distinct().collect())
        services = sorted({service_type for service_type, _ in touched})
        for service_type in services:
            self.rebuild_groups(service_type, [m for own, m in touched if own == service_type], batch_id)
        return touched

    def rebuild_groups(self, service_type: str, months: list[int], batch_id: int) -> None:
        """Recompute a service's mart groups with new trips of this batch; commit a new version."""
        state = self.spark.read.parquet(self.state_path)
        state = state.where((F.col("service_type") == service_type) & F.col("month_key").isin(months))
        of_batch = F.col("batch_id") == batch_id
        standing, changed = state, state.where(of_batch)
        if self.best:
            alone, repeated = split_by_repeats(state, TRIP_KEY)
            standing = alone.unionByName(rank_first(repeated, TRIP_KEY, [F.col("_order")]))
            # Earlier rows of the batch's keys: a replaced one may have been in another group.
            replaced = repeated.where(~of_batch).join(repeated.where(of_batch).select(*TRIP_KEY), TRIP_KEY, "left_semi")
            changed = changed.unionByName(replaced)
        with_groups = {"_zone": F.col("pickup_zone"), "_month": month_start(F.col("pickup_datetime"))}
        facts = core.attach_zones(standing, self.zones).withColumns(with_groups)
        # Groups the batch changed: bounded by zones x touched months x services.
        affected = cut_lineage(
            core.attach_zones(changed, self.zones)
            .withColumns(with_groups)
            .select(
                F.col("_zone").alias("a_zone"),
                F.col("_month").alias("a_month"),
                F.col("service_type").alias("a_service"),
            )
            .distinct(),
            f"{self.root}/_affected/{service_type}/batch={batch_id}",
        )
        in_affected = facts.join(
            F.broadcast(affected),
            (F.col("_zone") == F.col("a_zone"))
            & (F.col("_month") == F.col("a_month"))
            & (F.col("service_type") == F.col("a_service")),
            "left_semi",
        ).drop("_zone", "_month")
        fresh = core.dm_monthly_zone_revenue(in_affected).select(*MART_COLUMNS)
        versions = self.mart_versions(service_type)
        if versions:
            groups = affected.select(
                F.col("a_zone").alias("revenue_zone"),
                F.col("a_month").alias("revenue_month"),
                F.col("a_service").alias("service_type"),
            )
            kept = self.mart_of(service_type).join(F.broadcast(groups), ["revenue_zone", "revenue_month", "service_type"], "left_anti")
            fresh = kept.unionByName(fresh)
        version = versions[-1] + 1 if versions else 0
        fresh.write.mode("overwrite").parquet(self.mart_path(service_type, version))
        if self.table:
            self._point_table(service_type, version, fresh.schema)
        log.info("%s mart version %d committed for batch %d", service_type, version, batch_id)

    def _point_table(self, service_type: str, version: int, schema: StructType) -> None:
        """Switch the service's partition of the catalog table to a committed version."""
        columns = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in schema)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} ({columns}) USING parquet"
            f" PARTITIONED BY (service_type) LOCATION '{self.mart_root}'"
        )
        partition = f"PARTITION (service_type = '{service_type}')"
        location = self.mart_path(service_type, version)
        self.spark.sql(f"ALTER TABLE {self.table} ADD IF NOT EXISTS {partition} LOCATION '{location}'")
        self.spark.sql(f"ALTER TABLE {self.table} {partition} SET LOCATION '{location}'")
        self.spark.catalog.refreshTable(self.table)

    def merge_files(self, batches: dict[str, DataFrame]) -> list[tuple[str, int]]:
        """Merge landing rows whose files were not merged before; record the files.

        The batch is recorded before its first row is written. A merge that stopped halfway is
        done again under the same batch id, which replaces what it had written; offer it
        the same files again, alone or with newer ones.
        """
        merged = self.merged_files()
        fresh = {}
        for service, raw in batches.items():
            if merged is not None:
                raw = raw.join(broadcast_if_small(merged.select("source_file").distinct()), "source_file", "left_anti")
            fresh[service] = raw
        batch_id = self.next_batch_id()
        self._record_batch(batch_id, finished=False)
        touched = self.merge(fresh, batch_id)
        files = None
        for raw in fresh.values():
            names = raw.select("source_file").distinct()
            files = names if files is None else files.unionByName(names)
        files.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(self.files_path)
        self._record_batch(batch_id, finished=True)
        return touched

    def _record_batch(self, batch_id: int, finished: bool) -> None:
        row = self.spark.createDataFrame([(batch_id, finished)], "batch_id long, finished boolean")
        row.write.mode("append").parquet(self.batches_path)

    def unfinished_batch(self) -> int | None:
        """The batch whose merge stopped before its files were recorded."""
        if not path_exists(self.spark, self.batches_path):
            return None
        batches = self.spark.read.schema("batch_id long, finished boolean").parquet(self.batches_path)
        batches = batches.groupBy("batch_id").agg(F.max("finished").alias("finished")).where("not finished")
        merged = self.merged_files()
        if merged is not None:
            batches = batches.join(merged.select("batch_id").distinct(), "batch_id", "left_anti")
        return batches.agg(F.max("batch_id")).first()[0]

    def next_batch_id(self) -> int:
        unfinished = self.unfinished_batch()
        if unfinished is not None:
            return unfinished
        staged = self.staged()
        if staged is None:
            return 0
        latest = staged.agg(F.max("batch_id")).first()[0]
        return 0 if latest is None else int(latest) + 1


def resolve_survivors(staged: DataFrame) -> DataFrame:
    """Per (service, tripid), the stored row whose order struct is smallest."""
    return first_per_key(staged, TRIP_KEY, [F.col("_order")])


def staged_rows(state: TripState) -> DataFrame:
    """The staged trips in the 23-column staging layout, one row per trip key."""
    return state.current().select(*STAGING_COLUMNS)


# Jobs over a folder of landing tables --------------------------------------------------

# First landing month merged incrementally, as yyyymm.
DEFAULT_CUT = 202307


def upsert_monthly_revenue(
    spark: SparkSession, source_dir: str, root: str, cut: int = DEFAULT_CUT, table: str | None = None
) -> DataFrame:
    """Build the mart from files before ``cut`` (yyyymm), then merge the later files."""
    state = TripState(spark, root, core.zones_from(spark, source_dir), table=table)
    parts = {s: files_before(read_trips(spark, source_dir, s), cut) for s in ("yellow", "green")}
    state.merge_files({s: early for s, (early, _) in parts.items()})
    state.merge_files({s: late for s, (_, late) in parts.items()})
    return state.mart()


def upsert_monthly_revenue_job(spark: SparkSession, source_dir: str, cut: int = DEFAULT_CUT) -> DataFrame:
    """The monthly zone revenue mart kept current by merging the files from ``cut`` on.

    The merged mart is published as the catalog table ``dm_monthly_zone_revenue_incremental``.
    """
    ws = Workspace.create(spark, "upsert_monthly_revenue")
    return upsert_monthly_revenue(
        spark, source_dir, ws.path("revenue"), cut, table="dm_monthly_zone_revenue_incremental"
    )
