"""Landing trip records.

A trip table holds the rows of many monthly landing files, one row per record,
with the landing file's name in ``source_file`` ('{service}_tripdata_{YYYY}-{MM}.parquet').
Stored row order within a landing file is the file's row order. Readers lower-case
column names, so code never depends on the case the producer used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.config import LAKE_COLUMNS, service_spec

# A landing file may itself be a folder of part files.
LANDING_FILE_IN_PATH = r"/([a-z]+_tripdata_\d{4}-\d{2}\.parquet)(?:/[^/]+)?$"
FILE_NAME_PATTERN = r"^([a-z]+)_tripdata_(\d{4})-(\d{2})\.parquet$"


def trip_table_path(source_dir: str, service: str) -> str:
    service_spec(service)
    return f"{source_dir.rstrip('/')}/{service}_trips.parquet"


def lower_case_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*[c.lower() for c in df.columns])


def read_trips(spark: SparkSession, source_dir: str, service: str, with_position: bool = False) -> DataFrame:
    """Read a service's trip table with lower-case column names.

    With ``with_position`` the result has ``_file`` and ``_row``: the physical file and
    the row's index in it, which together give the stored order of the records.
    """
    df = spark.read.parquet(trip_table_path(source_dir, service))
    if with_position:
        df = df.select(
            "*",
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.row_index").alias("_row"),
        )
    return lower_case_columns(df)


def landing_file_name(service: str, year: int, month: int) -> str:
    return f"{service}_tripdata_{year:04d}-{month:02d}.parquet"


def file_year(source_file: Column) -> Column:
    return F.regexp_extract(source_file, FILE_NAME_PATTERN, 2).cast("int")


def file_month(source_file: Column) -> Column:
    return F.regexp_extract(source_file, FILE_NAME_PATTERN, 3).cast("int")


def with_file_month(df: DataFrame, source_col: str = "source_file") -> DataFrame:
    """Add ``year`` and ``month`` of the landing file a row came from."""
    return df.withColumns(
        {"year": file_year(F.col(source_col)), "month": file_month(F.col(source_col))}
    )


def parse_times(df: DataFrame, service: str) -> DataFrame:
    """Parse the service's time columns to timestamp_ntz.

    Values that are already times are kept. Text that does not parse raises an
    error instead of silently becoming NULL, whatever the session's ANSI setting.
    """
    spec = service_spec(service)
    changes = {}
    for name in spec.time_columns:
        if name not in df.columns:
            continue
        dtype = df.schema[name].dataType
        if isinstance(dtype, T.TimestampNTZType):
            continue
        if isinstance(dtype, T.TimestampType):
            # A zoned instant: render it in the session zone and keep the wall clock.
            changes[name] = F.to_timestamp_ntz(F.date_format(F.col(name), "yyyy-MM-dd HH:mm:ss.SSSSSS"))
            continue
        parsed = F.col(name).try_cast("timestamp_ntz")
        changes[name] = F.when(
            F.col(name).isNotNull() & parsed.isNull(),
            F.raise_error(F.concat(F.lit(f"unparseable time in {name}: "), F.col(name).cast("string"))),
        ).otherwise(parsed)
    return df.withColumns(changes) if changes else df


# Numeric widening used when files of one service disagree on a column's type.
_NUMERIC_RANK = {
    T.ByteType: 1,
    T.ShortType: 2,
    T.IntegerType: 3,
    T.LongType: 4,
    T.FloatType: 5,
    T.DoubleType: 6,
}


def _wider(a: T.DataType, b: T.DataType) -> T.DataType:
    if a == b or isinstance(b, T.NullType):
        return a
    if isinstance(a, T.NullType):
        return b
    ra, rb = _NUMERIC_RANK.get(type(a)), _NUMERIC_RANK.get(type(b))
    if ra and rb:
        return a if ra >= rb else b
    if isinstance(a, (T.TimestampType, T.TimestampNTZType)) and isinstance(
        b, (T.TimestampType, T.TimestampNTZType)
    ):
        return T.TimestampNTZType()
    return T.StringType()


def reconcile_frames(frames: list[DataFrame]) -> DataFrame:
    """Union frames whose column types drift, casting each column to a common type.

    Names are matched case-insensitively; a column missing from a frame is NULL there.
    Per-frame reading followed by casts works where a merged schema would fail,
    for example a column stored as int64 in one file and double in another.
    """
    frames = [lower_case_columns(f) for f in frames]
    target: dict[str, T.DataType] = {}
    for frame in frames:
        for field in frame.schema.fields:
            target[field.name] = _wider(target.get(field.name, T.NullType()), field.dataType)
    result = None
    for frame in frames:
        cols = [
            (F.col(name).cast(dtype) if name in frame.columns else F.lit(None).cast(dtype)).alias(name)
            for name, dtype in target.items()
        ]
        projected = frame.select(*cols)
        result = projected if result is None else result.unionByName(projected)
    return result


def lake_column(df: DataFrame, name: str, dtype: T.DataType) -> Column:
    """A column of ``df`` as the lake's type; a value that the type can't hold exactly is an error."""
    if name not in df.columns:
        return F.lit(None).cast(dtype).alias(name)
    value, stored = F.col(name), df.schema[name].dataType
    if stored == dtype or isinstance(stored, T.NullType):
        return value.cast(dtype).alias(name)
    cast = value.try_cast(dtype)
    lost = cast.isNull()
    if isinstance(stored, T.NumericType) and isinstance(dtype, T.NumericType):
        if isinstance(stored, (T.DoubleType, T.FloatType)) and not isinstance(dtype, (T.DoubleType, T.FloatType)):
            value = F.when(~F.isnan(value), value)  # not a number is a missing one
        lost = lost | (cast.try_cast(stored) != value)
    message = F.concat(F.lit(f"{name} can't be stored as {dtype.simpleString()}: "), value.cast("string"))
    return F.when(value.isNotNull() & lost, F.raise_error(message)).otherwise(cast).alias(name)


def conform_to_lake(df: DataFrame, service: str) -> DataFrame:
    """Landing rows in the lake's fixed layout (``LAKE_COLUMNS``), so files may arrive in any order.

    Names match whatever their case; a column missing from a file is NULL; one that the lake
    doesn't have is an error unless the file has nothing in it. Columns about the landing file
    are kept.
    """
    df = parse_times(lower_case_columns(df), service)
    layout = T.StructType.fromDDL(LAKE_COLUMNS[service])
    about_file = [c for c in ("source_file", "_file", "_row") if c in df.columns]
    unknown = set(df.columns) - set(layout.fieldNames()) - set(about_file)
    unknown = {name for name in unknown if not isinstance(df.schema[name].dataType, T.NullType)}
    if unknown:
        raise ValueError(f"columns that the {service} lake doesn't have: {', '.join(sorted(unknown))}")
    return df.select(*[lake_column(df, field.name, field.dataType) for field in layout], *about_file)


def read_landing_files(spark: SparkSession, paths: list[str], service: str | None = None) -> DataFrame:
    """Read separate landing files whose schemas may drift, as one frame.

    With ``service`` the rows have its lake's fixed layout; otherwise types are widened to what
    the files have in common.

    Files are grouped by their footer schema; each group is one scan, so a
    thousand files with two schemas give two scans. Each row carries ``source_file``
    (the file name), ``_file`` and ``_row`` (its position in the file).
    """
    groups: dict[str, list[str]] = {}
    for path in paths:
        schema = spark.read.parquet(path).schema
        groups.setdefault(schema.json(), []).append(path)
    frames = []
    for group in groups.values():
        df = spark.read.parquet(*group)
        frames.append(
            df.select(
                "*",
                F.regexp_extract(F.col("_metadata.file_path"), LANDING_FILE_IN_PATH, 1).alias("source_file"),
                F.col("_metadata.file_path").alias("_file"),
                F.col("_metadata.row_index").alias("_row"),
            )
        )
    if service is None:
        return reconcile_frames(frames)
    return reduce(DataFrame.unionByName, [conform_to_lake(frame, service) for frame in frames])
