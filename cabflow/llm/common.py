"""Helpers shared by the text operators: reading tables, words, stored working tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.sources.storage import Workspace

# White space that separates words: space and the five ASCII control spaces.
CONTROL_SPACES = "\t\n\x0b\x0c\r"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def text_or_empty(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def words(text: Column) -> Column:
    """The words of a text: its longest runs of characters other than white space."""
    spaced = F.translate(text, CONTROL_SPACES, " " * len(CONTROL_SPACES))
    return F.array_remove(F.split(spaced, " "), "")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to shared storage and read back.

    Cuts the plan and lets several later steps read the rows without recomputing
    them; a lost executor costs a reread, not a rerun.
    """
    spark = df.sparkSession
    path = Workspace.create(spark, f"text-{purpose}").root
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def without_ids(docs: DataFrame, id_col: str, dropped: DataFrame) -> DataFrame:
    """``docs`` but for the rows whose identifier is in the one column of ``dropped``.

    Joined by sorting at every size: the list grows with the corpus, and so the plan that
    runs on a sample is the one that runs on all of it.
    """
    ids = dropped.toDF("__dropped_id").distinct().hint("merge")
    return docs.join(ids, docs[id_col] == ids["__dropped_id"], "left_anti")
