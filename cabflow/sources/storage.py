"""Where jobs keep what they write: a shared folder named by the session.

Written data lives under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never on a machine-local temporary path. Each run of a
job takes its own sub-folder, so runs never overwrite each other's files, and the
tables it publishes in the session catalog point there.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written data: ``spark.checkpoint.dir``, else the warehouse."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


@dataclass(frozen=True)
class Workspace:
    """A run's folder, with sub-folders for the lake, raw tables, marts and checkpoints."""

    root: str

    @classmethod
    def create(cls, spark: SparkSession, purpose: str) -> "Workspace":
        return cls(f"{shared_root(spark)}/cabflow/{purpose}-{uuid.uuid4().hex[:12]}")

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def lake(self, service: str) -> str:
        return self.path("lake", service)

    def raw_table(self, service: str) -> str:
        return self.path("raw", f"{service}_taxi_rides")

    def table(self, name: str) -> str:
        return self.path("tables", name)

    def checkpoint(self, name: str) -> str:
        return self.path("checkpoints", name)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def cut_lineage(df: DataFrame, fallback_path: str) -> DataFrame:
    """Materialise ``df`` and return a DataFrame with a short plan.

    Uses a reliable checkpoint in the session's checkpoint folder; without one, the
    rows are written as Parquet under ``fallback_path`` (a shared folder) instead.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir():
        return df.checkpoint(eager=True)
    df.write.mode("overwrite").parquet(fallback_path)
    return df.sparkSession.read.parquet(fallback_path)


def publish_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Rebuild a catalog table in full from ``df``, stored as Parquet at ``path``.

    Returns a DataFrame reading the published table, so that later steps read the
    stored rows instead of recomputing the plan.
    """
    spark = df.sparkSession
    df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(name)
    return spark.read.parquet(path)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a lazily evaluated result under ``name`` without storing it."""
    df.createOrReplaceTempView(name)
    return df
