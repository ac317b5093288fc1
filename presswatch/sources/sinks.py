"""Writing tables.

Every sink is a plain ``DataFrameWriter`` call; the layouts are what let later
reads prune: mentions and opinions are partitioned by day, events are bucketed
by event id.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def sink_append(df: DataFrame, location: str, fmt: str = "parquet", partition_by: Sequence[str] = ()) -> None:
    """Add rows without deduplication: loading a period twice stores it twice."""
    writer = df.write.mode("append").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(location)


def sink_overwrite(df: DataFrame, location: str, fmt: str = "parquet", partition_by: Sequence[str] = ()) -> None:
    """Replace a table with a query result."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(location)


def clustered(df: DataFrame, partition_col: str, sort_cols: Sequence[str] = ()) -> DataFrame:
    """Rows clustered by ``partition_col`` into reasonably sized tasks (large
    values split by adaptive execution), sorted within each task."""
    return df.hint("rebalance", partition_col).sortWithinPartitions(partition_col, *sort_cols)


def sink_by_date(
    df: DataFrame,
    location: str,
    date_col: str,
    sort_cols: Sequence[str] = (),
    mode: str = "overwrite",
    fmt: str = "parquet",
) -> None:
    """Lay a table out by day for date-range reads.

    Rows are clustered by day before the write so each day is written by few
    tasks (few files per partition), and sorted inside each file so Parquet
    statistics let readers skip row groups.  The ``rebalance`` hint lets
    adaptive execution split a day that is too large for one task into
    several, so a heavy day never becomes one huge task.  With
    ``mode="overwrite"`` the whole table is replaced; ``overwrite_days``
    replaces only some days.
    """
    laid = clustered(df, date_col, sort_cols)
    laid.write.mode(mode).format(fmt).partitionBy(date_col).save(location)


def overwrite_days(df: DataFrame, location: str, date_col: str, sort_cols: Sequence[str] = (), fmt: str = "parquet") -> None:
    """Replace only the day partitions present in ``df``; other days stay as they were."""
    laid = clustered(df, date_col, sort_cols)
    (
        laid.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .format(fmt)
        .partitionBy(date_col)
        .save(location)
    )


def overwrite_partitions(df: DataFrame, location: str, partition_col: str, fmt: str = "parquet") -> None:
    """Replace only the partitions of ``partition_col`` present in ``df``."""
    (
        clustered(df, partition_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .format(fmt)
        .partitionBy(partition_col)
        .save(location)
    )


def _sql_literal(value) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, dt.date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, str):
        return "'" + value.replace("'", "''") + "'"
    if isinstance(value, int):
        return str(value)
    raise TypeError(f"unsupported partition value {value!r}")


def clear_partitions(spark: SparkSession, location: str, partition_col: str, values: Sequence) -> None:
    """Empty the given partitions of a partitioned Parquet table.

    Dynamic partition overwrite cannot empty a partition (it replaces only
    partitions that receive rows), so each value gets a static-partition
    ``INSERT OVERWRITE`` of no rows through a temporary external table over
    ``location``; dropping that table keeps the data.
    """
    if not values:
        return
    try:
        current = spark.read.parquet(location)
    except AnalysisException as exc:
        # No table, or a table without data files: there is nothing to empty.
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return
        raise
    columns = [f for f in current.schema.fields if f.name != partition_col]
    ptype = current.schema[partition_col].dataType.simpleString()
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns) + f", `{partition_col}` {ptype}"
    name = f"presswatch_clear_{uuid.uuid4().hex}"
    view = f"{name}_rows"
    spark.createDataFrame([], ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns)).createOrReplaceTempView(view)
    escaped = location.replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE {name} ({ddl}) USING parquet PARTITIONED BY (`{partition_col}`) "
        f"LOCATION '{escaped}' OPTIONS (partitionOverwriteMode 'static')"
    )
    try:
        for value in values:
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (`{partition_col}` = {_sql_literal(value)}) SELECT * FROM {view}")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.dropTempView(view)


def sink_by_key(
    df: DataFrame,
    table: str,
    location: str,
    key: str,
    buckets: int = 64,
) -> DataFrame:
    """Save ``df`` as a table bucketed and sorted by ``key``; return it read back.

    A later join on ``key`` with another side bucketed the same way needs no
    shuffle of this table.  Rows are first rebalanced by ``key`` into
    ``buckets`` partitions, which hash like the buckets, so each bucket is
    written by one task (one file) instead of one file per input task and
    bucket; adaptive execution splits a bucket holding a hot key over several
    tasks.
    """
    (
        df.hint("rebalance", buckets, key)
        .write.mode("overwrite")
        .format("parquet")
        .bucketBy(buckets, key)
        .sortBy(key)
        .option("path", location)
        .saveAsTable(table)
    )
    return df.sparkSession.table(table)


def sink_json(df: DataFrame, location: str) -> None:
    """Save rows as JSON Lines, replacing the folder's content."""
    df.write.mode("overwrite").json(location)


def read_days(spark: SparkSession, location: str, date_col: str, start=None, end=None, fmt: str = "parquet") -> DataFrame:
    """Read a day-partitioned table, optionally only days in ``[start, end)``."""
    df = spark.read.format(fmt).load(location)
    if start is not None:
        df = df.where(F.col(date_col) >= F.lit(start))
    if end is not None:
        df = df.where(F.col(date_col) < F.lit(end))
    return df
