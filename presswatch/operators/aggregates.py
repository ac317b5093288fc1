"""Aggregations over weighted mention rows.

Rows carry a weight ``w`` (see ``operators.joins``).  Opinion measures are kept
as three additive parts, so partial results merge exactly and map-side partial
aggregation applies everywhere:

* ``n``       sum of weights: the mention count, NULL tones included
* ``tone_sum`` sum of weight x tone over non-NULL tones
* ``tone_n``  sum of weights of non-NULL tones

and the mean tone is ``tone_sum / tone_n`` (NULL when ``tone_n`` is 0).
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presswatch import session
from presswatch.operators.joins import sized_broadcast


def weight(df: DataFrame) -> Column:
    return F.col("w") if "w" in df.columns else F.lit(1).cast("long")


def opinion_parts(df: DataFrame, keys: Sequence[str | Column], tone: str = "tone") -> DataFrame:
    """Additive parts ``n``, ``tone_sum``, ``tone_n`` per group of ``keys``."""
    w = weight(df)
    t = F.col(tone)
    return df.groupBy(*keys).agg(
        F.sum(w).cast("long").alias("n"),
        F.sum(F.when(t.isNotNull(), t * w)).alias("tone_sum"),
        F.sum(F.when(t.isNotNull(), w)).cast("long").alias("tone_n"),
    )


def merge_parts(parts: DataFrame, keys: Sequence[str | Column], factor: Column | None = None) -> DataFrame:
    """Merge additive parts over ``keys``, optionally scaling each by ``factor``."""
    f = F.lit(1) if factor is None else factor
    return parts.groupBy(*keys).agg(
        F.sum(F.col("n") * f).cast("long").alias("n"),
        F.sum(F.col("tone_sum") * f).alias("tone_sum"),
        F.sum(F.col("tone_n") * f).cast("long").alias("tone_n"),
    )


def mean_tone(tone_sum: str = "tone_sum", tone_n: str = "tone_n") -> Column:
    return F.when(F.col(tone_n) > 0, F.col(tone_sum) / F.col(tone_n))


def finish_opinions(parts: DataFrame, keys: Sequence[str], count_name: str = "Num_Mentions", tone_name: str = "AvgTone") -> DataFrame:
    """Parts to the published measures: count and mean tone."""
    return parts.select(
        *keys,
        F.col("n").alias(count_name),
        mean_tone().alias(tone_name),
    )


def agg_opinions(df: DataFrame, keys: Sequence[str], tone: str = "tone") -> DataFrame:
    """Count (weights, NULL tones included) and mean of non-NULL tones per group."""
    return finish_opinions(opinion_parts(df, keys, tone), keys)


def sliding_window(ts: str, size: str = "24 hours", step: str = "12 hours") -> Column:
    """Windows of ``size`` starting every ``step`` from the epoch (00:00 and 12:00 UTC
    for the defaults); a row belongs to every window containing it."""
    return F.window(ts, size, step)


_UNIT_SECONDS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400, "week": 604800}


def duration_seconds(text: str) -> int:
    """Seconds in a duration such as ``"24 hours"`` or ``"1 day 12 hours"``."""
    parts = re.findall(r"(\d+)\s*(second|minute|hour|day|week)s?\b", text.strip().lower())
    if not parts or re.sub(r"(\d+)\s*(second|minute|hour|day|week)s?\b", "", text.strip().lower()).strip():
        raise ValueError(f"not a duration: {text!r}")
    return sum(int(n) * _UNIT_SECONDS[u] for n, u in parts)


def slides_by_slots(size: str, step: str) -> bool:
    """Whether each window of ``size`` is a whole number of ``step`` slots."""
    return duration_seconds(size) % duration_seconds(step) == 0


def slot_start(ts: Column | str, step: str) -> Column:
    """Start of the tumbling ``step`` slot holding ``ts``, aligned as sliding
    windows of that step are (from the epoch)."""
    return F.window(ts, step).start


def slide_slots(parts: DataFrame, slot: str, keys: Sequence[str], size: str, step: str) -> DataFrame:
    """Opinion parts per sliding window from parts per tumbling slot.

    A window of ``size`` sliding by ``step`` (a multiple of it) is the union of
    the ``size / step`` slots from its start, so each slot row joins the windows
    starting at it and at the preceding slots.  Rows are aggregated per slot
    first, so the fan-out runs over aggregated rows, not over every mention.
    Adds ``window_start`` and ``window_end``; empty windows do not appear.
    """
    step_s, size_s = duration_seconds(step), duration_seconds(size)
    if size_s % step_s:
        raise ValueError(f"window {size!r} is not a multiple of the step {step!r}")
    shift = F.explode(F.sequence(F.lit(0), F.lit(size_s // step_s - 1))).alias("_i")
    fanned = parts.select("*", shift).withColumn(
        "window_start", F.timestamp_seconds(F.unix_seconds(F.col(slot)) - F.col("_i") * step_s)
    )
    merged = merge_parts(fanned, ["window_start", *keys])
    return merged.select(
        "window_start",
        F.timestamp_seconds(F.unix_seconds(F.col("window_start")) + size_s).alias("window_end"),
        *keys,
        "n",
        "tone_sum",
        "tone_n",
    )


# Bound on the (task, group) offset table of ``weighted_quantiles`` below which it
# is broadcast; it has at most one row per group plus one per task.
MAX_BROADCAST_OFFSETS = 2_000_000


def weighted_ranks(df: DataFrame, keys: Sequence[str], value: str, partitions: int | None = None) -> DataFrame:
    """Each distinct non-NULL ``value`` of a group of ``keys`` with the group's sum of
    weights ``n``, its own weight ``_w`` and the last rank it holds, ``_hi``.

    A weight is never expanded into rows.  Weights are summed per distinct
    (group, value); those rows are range-partitioned on (keys, value), so a
    group holding a large share of all rows is split over many tasks, and each
    task takes running sums of its slice.  A small table of per-(task, group)
    totals gives every slice its offset in the group, which turns the running
    sums into global ranks.  The ranked slices are checkpointed, so the input is
    computed once.
    """
    w = weight(df)
    values = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.sum(w).cast("long").alias("_w"))
    parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = values.repartitionByRange(parts, *keys, value).withColumn("_task", F.spark_partition_id())
    slices = ranged.withColumn("_cum", F.sum("_w").over(Window.partitionBy("_task", *keys).orderBy(value)))
    # Stored once: the offsets and the ranks must see the same task numbers, and
    # the joined input upstream is computed only once.
    session.checkpoint_root(df.sparkSession)
    slices = slices.checkpoint(eager=True)
    totals = slices.groupBy("_task", *keys).agg(F.max("_cum").alias("_tw"))
    in_group = Window.partitionBy(*keys)
    offsets = totals.select(
        F.col("_task").alias("_o_task"),
        *[F.col(k).alias(f"_o_{k}") for k in keys],
        (F.sum("_tw").over(in_group.orderBy("_task")) - F.col("_tw")).alias("_off"),
        F.sum("_tw").over(in_group).alias("n"),
    )
    offsets, _ = sized_broadcast(offsets, MAX_BROADCAST_OFFSETS)
    cond = slices["_task"] == offsets["_o_task"]
    for k in keys:
        cond = cond & slices[k].eqNullSafe(offsets[f"_o_{k}"])
    return slices.join(offsets, cond, "inner").select(
        *keys, value, "n", (F.col("_off") + F.col("_cum")).alias("_hi"), "_w"
    )


def weighted_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    percents: Sequence[int] = (10, 50, 90),
    partitions: int | None = None,
) -> DataFrame:
    """Exact weighted percentiles of ``value`` per group of ``keys``.

    Returns ``keys``, ``n`` (the sum of weights of non-NULL values) and one
    column ``p<N>`` per percent: the nearest-rank percentile, the value holding
    rank ``max(1, ceil(N * n / 100))`` among the ``n`` weighted values sorted
    ascending.  Groups without a non-NULL value are absent.

    Only the rows of ``weighted_ranks`` that cover a target rank are kept.
    """
    ranked = weighted_ranks(df, keys, value, partitions)

    def rank_of(pct: int) -> Column:
        # max(1, ceil(pct * n / 100)) in integer arithmetic.
        return F.greatest(F.lit(1).cast("long"), F.expr(f"(n * {int(pct)} + 99) div 100"))

    def covers(pct: int) -> Column:
        r = rank_of(pct)
        return (F.col("_hi") - F.col("_w") < r) & (r <= F.col("_hi"))

    hits = ranked.where(sum((covers(p).cast("int") for p in percents), F.lit(0)) > 0)
    return hits.groupBy(*keys).agg(
        F.max("n").cast("long").alias("n"),
        *[F.max(F.when(covers(p), F.col(value))).alias(f"p{p}") for p in percents],
    )


def nest_to_map(cells: DataFrame, outer: str, inner: str, values: dict[str, str]) -> DataFrame:
    """One row holding, for each output name in ``values``, a nested map
    ``outer -> inner -> value``.

    The inner maps are built per ``outer`` key (one group per day), then the
    per-day maps are folded into one row.  Key paths must be unique: merge
    repeated paths before nesting.  An empty input gives empty maps.
    """
    per_outer = cells.groupBy(outer).agg(
        *[
            F.map_from_entries(F.collect_list(F.struct(F.col(inner), F.col(src)))).alias(name)
            for name, src in values.items()
        ]
    )
    return per_outer.agg(
        *[
            F.map_from_entries(F.collect_list(F.struct(F.col(outer), F.col(name)))).alias(name)
            for name in values
        ]
    )


def unnest_map(df: DataFrame, col: str, outer: str, inner: str, value: str) -> DataFrame:
    """The inverse of nesting: one row per (outer, inner) path of a nested map."""
    first = df.select(F.explode(col).alias(outer, "_inner"))
    return first.select(outer, F.explode("_inner").alias(inner, value))
