"""Exact-duplicate removal with first-copy positions, and gap-free row numbering.

``drop_exact_duplicates`` groups rows by every data column (NULL equals NULL and
NaN equals NaN in Spark's grouping) and keeps the smallest stored position of each
group, so a repeated row counts once, at its first copy. Partial aggregation runs
before the shuffle, so even a row repeated millions of times is collapsed on the
map side.

``split_by_repeats`` parts the rows that are alone in their values from all others. It moves
hashes only, so stored rows that hardly repeat are settled without sorting or shuffling them.

``number_in_order`` numbers rows 1..n per group in stored order without sending a
whole group to one task: rows are cut into position buckets, each bucket is ranked
by a window, and a running total of bucket sizes (a small table, one row per
bucket) gives each bucket's offset. The offset also names the bucket from then on, so
that no file path is moved or compared with the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.operators.joins import broadcast_if_small
from cabflow.sources.storage import Workspace

# Rows per numbering bucket: a bucket is ranked within one task.
DEFAULT_BUCKET_ROWS = 1 << 18

# Hashes of repeated values that every executor may hold.
MAX_REPEATED_HASHES = 4_000_000


def split_by_repeats(
    df: DataFrame, columns: list[str], max_hashes: int = MAX_REPEATED_HASHES
) -> tuple[DataFrame, DataFrame]:
    """Rows that are alone in their values of ``columns``, and the other rows.

    Values are told apart by 64-bit hashes. Rows whose hashes agree by chance are among the
    others, which the caller settles by their values; so are all rows when more than
    ``max_hashes`` values repeat. ``df`` is read again for each part.
    """
    spark = df.sparkSession
    hashed = df.withColumn("_hash", F.xxhash64(*columns))
    path = Workspace.create(spark, "repeats").path("hashes")
    hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_hash").write.parquet(path)
    repeats = spark.read.schema("_hash long").parquet(path)
    if repeats.count() > max_hashes:
        return df.limit(0), df
    alone = hashed.join(F.broadcast(repeats), "_hash", "left_anti")
    return alone.drop("_hash"), hashed.join(F.broadcast(repeats), "_hash", "left_semi").drop("_hash")


def first_copies(df: DataFrame, data_columns: list[str], file_col: str = "_file", row_col: str = "_row") -> DataFrame:
    """``drop_exact_duplicates`` for stored rows: only rows that repeat are grouped."""
    return first_copies_and_sizes(df, data_columns, [], file_col, row_col)[0]


def first_copies_and_sizes(
    df: DataFrame, data_columns: list[str], group_columns: list[str], file_col: str = "_file", row_col: str = "_row"
) -> tuple[DataFrame, DataFrame]:
    """``first_copies``, and how many of them each numbering bucket has.

    The sizes come from positions alone: all rows, less those that repeat, plus their first copies.
    """
    df = df.select(*data_columns, file_col, row_col)
    alone, repeated = split_by_repeats(df, data_columns)
    path = Workspace.create(df.sparkSession, "repeats").path("rows")
    repeated.write.parquet(path)
    repeated = df.sparkSession.read.schema(df.schema).parquet(path)
    firsts = drop_exact_duplicates(repeated, data_columns, file_col, row_col)
    sizes = None
    for rows, sign in ((df, 1), (repeated, -1), (firsts, 1)):
        own = bucket_sizes(rows, group_columns, file_col, row_col).withColumn("_size", F.col("_size") * sign)
        sizes = own if sizes is None else sizes.unionByName(own)
    sizes = sizes.groupBy(*group_columns, file_col, "_bucket").agg(F.sum("_size").alias("_size")).where("_size > 0")
    # Grouping turns -0.0 into 0.0; adding zero does the same to rows that are not grouped.
    zeros = {
        f.name: F.col(f.name) + F.lit(0.0).cast(f.dataType)
        for f in df.select(*data_columns).schema
        if isinstance(f.dataType, (T.DoubleType, T.FloatType))
    }
    return alone.withColumns(zeros).unionByName(firsts), sizes


def drop_exact_duplicates(
    df: DataFrame, data_columns: list[str], file_col: str = "_file", row_col: str = "_row"
) -> DataFrame:
    """One row per distinct ``data_columns`` value, with the first copy's position."""
    return df.groupBy(*data_columns).agg(
        F.min(F.struct(F.col(file_col).alias("f"), F.col(row_col).alias("r"))).alias("_first")
    ).select(
        *data_columns,
        F.col("_first.f").alias(file_col),
        F.col("_first.r").alias(row_col),
    )


def first_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The first row of every key among stored rows: only rows whose key repeats are ranked."""
    alone, repeated = split_by_repeats(df, keys)
    return alone.unionByName(rank_first(repeated, keys, order))


def rank_first(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The first row of every key, by a window that Spark limits per task before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")


def _bucket(row_col: str, bucket_rows: int) -> Column:
    return F.floor(F.col(row_col) / F.lit(bucket_rows))


def bucket_sizes(
    df: DataFrame,
    group_columns: list[str],
    file_col: str = "_file",
    row_col: str = "_row",
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
) -> DataFrame:
    """Rows per numbering bucket."""
    bucketed = df.select(*group_columns, file_col, _bucket(row_col, bucket_rows).alias("_bucket"))
    return bucketed.groupBy(*group_columns, file_col, "_bucket").agg(F.count(F.lit(1)).alias("_size"))


def bucket_offsets(sizes: DataFrame, group_columns: list[str], file_col: str = "_file") -> DataFrame:
    """How many rows of its group come before each numbering bucket: a small stored table.

    ``sizes`` are ``bucket_sizes``; other columns in it are kept.
    """
    before = (
        Window.partitionBy(*group_columns)
        .orderBy(file_col, "_bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0))).drop("_size")
    path = Workspace.create(sizes.sparkSession, "numbering").path("offsets")
    offsets.write.parquet(path)
    return sizes.sparkSession.read.schema(offsets.schema).parquet(path)


def number_in_order(
    df: DataFrame,
    group_columns: list[str],
    file_col: str = "_file",
    row_col: str = "_row",
    out_col: str = "trip_id",
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
    offsets: DataFrame | None = None,
) -> DataFrame:
    """Add ``out_col``: 1..n within each group, in (file, row) order, without gaps.

    ``offsets`` are the ``bucket_offsets`` of ``df`` if they are known; other columns in it are
    added to the bucket's rows.
    """
    if offsets is None:
        offsets = bucket_offsets(bucket_sizes(df, group_columns, file_col, row_col, bucket_rows), group_columns, file_col)
    offsets = broadcast_if_small(offsets)
    rows = df.withColumn("_bucket", _bucket(row_col, bucket_rows)).join(offsets, [*group_columns, file_col, "_bucket"])
    # No bucket is empty, so within a group every bucket has an offset of its own.
    within = Window.partitionBy("_offset", *group_columns).orderBy(row_col)
    rank = F.row_number().over(within)
    return rows.withColumn(out_col, (F.col("_offset") + rank).cast("long")).drop("_bucket", "_offset")
