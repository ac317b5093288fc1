"""Analytic steps over opinion cells: per-day scales, shares, positions and the
pairing of class edges.  Each is a window function partitioned by day, so a
day's cells meet in one task; a day has at most one cell per country."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def by_day(day: str = "day") -> Window:
    return Window.partitionBy(day)


def scale_to_daily_max(count: str = "Num_Mentions", day: str = "day") -> Column:
    """A count on a linear scale from 0 to the day's largest count (bar height)."""
    return F.col(count) / F.max(count).over(by_day(day))


def share_of_day(count: str = "Num_Mentions", day: str = "day") -> Column:
    """A count's share of the day's total."""
    return F.col(count) / F.sum(count).over(by_day(day))


def position_in_day(key: str = "country", day: str = "day") -> Column:
    """1-based position of ``key`` within its day, ascending, NULL last."""
    return F.row_number().over(Window.partitionBy(day).orderBy(F.col(key).asc_nulls_last()))


def first_row(df: DataFrame, *order_by: str | Column) -> DataFrame:
    """One row of a table, made repeatable by an explicit order."""
    return df.orderBy(*order_by).limit(1)


def project_measures(cells: DataFrame, keys=("day", "country"), measures=("Num_Mentions", "AvgTone")) -> DataFrame:
    """Cells as one row per (keys, measure): ``measure`` names the column and
    ``value`` holds it as a double, so each measure can be served on its own."""
    return cells.select(*keys, *[F.col(m).cast("double").alias(m) for m in measures]).unpivot(
        list(keys), list(measures), "measure", "value"
    )


def pair_class_edges(edges: DataFrame, group: str = "day", pos: str = "i", edge: str = "edge") -> DataFrame:
    """Legend entries from ordered class edges.

    Neighbouring edges pair as ``[a, b - 1]``, the last pair as ``[a, b]``;
    the label is ``a : b``, or ``a`` when both ends are equal.
    """
    w = Window.partitionBy(group).orderBy(pos)
    nxt = F.lead(edge).over(w)
    after_next = F.lead(edge, 2).over(w)
    paired = edges.select(
        group,
        pos,
        F.col(edge).alias("low"),
        F.when(after_next.isNull(), nxt).otherwise(nxt - 1).alias("high"),
        nxt.alias("_next"),
    ).where(F.col("_next").isNotNull())
    label = F.when(
        F.col("low") == F.col("high"), F.col("low").cast("string")
    ).otherwise(F.concat_ws(" : ", F.col("low").cast("string"), F.col("high").cast("string")))
    return paired.select(group, F.col(pos).cast("int").alias(pos), F.col("low").cast("long").alias("low"), F.col("high").cast("long").alias("high"), label.alias("label"))
