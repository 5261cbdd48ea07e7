"""Data checks. Each check returns its violations as a DataFrame; the failure
count is the number of violation rows. A report grades each check as pass, warn
or error, and only an error stops what depends on the checked model.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.operators.joins import DEFAULT_MAX_BROADCAST_ROWS, fits_broadcast


class DataCheckError(RuntimeError):
    """An error-severity check failed."""


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """One row per non-NULL value that occurs on more than one row."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """One row per row whose column is NULL."""
    return df.where(F.col(column).isNull())


def check_relationships(df: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """One row per child row whose non-NULL key has no parent row (left anti join).

    The parent is a dimension; Spark broadcasts it when small.
    """
    keys = parent.select(F.col(parent_column).alias("_parent_key")).distinct()
    return df.where(F.col(column).isNotNull()).join(
        keys, F.col(column) == F.col("_parent_key"), "left_anti"
    )


def check_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """One row per distinct non-NULL value outside ``values``, with its row count."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


@dataclass(frozen=True)
class Check:
    """A declared check on one column of one model.

    ``violations`` builds the violating rows. ``model_frame`` (the checked model)
    and ``params`` (accepted values, or the parent frame and key) let checks of one
    model be counted together in a single pass over it.
    """

    model: str
    column_name: str
    check_name: str
    severity: str  # 'warn' or 'error'
    violations: Callable[[], DataFrame]
    model_frame: Callable[[], DataFrame] | None = None
    params: tuple = ()

    @property
    def node(self) -> str:
        return f"{self.model}.{self.column_name}.{self.check_name}"


def unique_check(model, column, severity, frame) -> Check:
    return Check(model, column, "unique", severity, lambda: check_unique(frame(), column), frame)


def not_null_check(model, column, severity, frame) -> Check:
    return Check(model, column, "not_null", severity, lambda: check_not_null(frame(), column), frame)


def relationships_check(model, column, severity, frame, parent, parent_column) -> Check:
    return Check(
        model, column, "relationships", severity,
        lambda: check_relationships(frame(), column, parent(), parent_column),
        frame, (parent, parent_column),
    )


def accepted_values_check(model, column, severity, frame, values) -> Check:
    return Check(
        model, column, "accepted_values", severity,
        lambda: check_accepted_values(frame(), column, values),
        frame, (tuple(values),),
    )


def fused_failure_counts(df: DataFrame, checks: Sequence[Check]) -> dict[str, int]:
    """Failure counts of one model's checks from one scan and one grouping.

    not_null, relationships and accepted_values are counted in a single aggregate
    over the model (each parent is joined as a broadcast key set); unique needs
    its own grouping by the column. Returns {check node: failures}.
    """
    frame = df
    aggs = []
    names = []
    small_parents: dict[int, bool] = {}
    for i, c in enumerate(checks):
        col = F.col(c.column_name)
        if c.check_name == "not_null":
            aggs.append(F.count_if(col.isNull()).alias(f"_f{i}"))
        elif c.check_name == "relationships":
            parent, parent_column = c.params
            parent_frame = parent()
            keys = parent_frame.select(F.col(parent_column).alias(f"_k{i}"), F.lit(True).alias(f"_m{i}")).distinct()
            # One size check per parent frame, however many columns point at it.
            if id(parent_frame) not in small_parents:
                small_parents[id(parent_frame)] = fits_broadcast(parent_frame, DEFAULT_MAX_BROADCAST_ROWS)
            if small_parents[id(parent_frame)]:
                keys = F.broadcast(keys)
            frame = frame.join(keys, col == F.col(f"_k{i}"), "left")
            aggs.append(F.count_if(col.isNotNull() & F.col(f"_m{i}").isNull()).alias(f"_f{i}"))
        elif c.check_name == "accepted_values":
            (values,) = c.params
            outside = col.isNotNull() & ~col.isin(list(values))
            aggs.append(F.count_distinct(F.when(outside, col)).alias(f"_f{i}"))
        else:
            continue
        names.append((i, c.node))
    counts: dict[str, int] = {}
    if aggs:
        # One row of counts for the whole model.
        row = frame.agg(*aggs).first()
        counts.update({node: int(row[f"_f{i}"]) for i, node in names})
    for c in checks:
        if c.check_name == "unique":
            counts[c.node] = check_unique(df, c.column_name).count()
        elif c.node not in counts:
            counts[c.node] = c.violations().count()
    return counts


REPORT_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("failures", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)


def grade(failures: int, severity: str) -> str:
    return "pass" if failures == 0 else severity
