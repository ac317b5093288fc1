"""Tone quantiles of any period from small summaries stored per day and country.

A summary keeps those tones at which another ``1 / POINTS`` of the day's mentions is
complete, each with the rank it reaches.  A tone left out counts as the next one kept,
so fewer than ``n / POINTS`` of a day's ``n`` tones stand for a higher one.  That share
is the same when the summaries of many days are put together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswatch import session
from presswatch.operators.aggregates import weighted_quantiles, weighted_ranks
from presswatch.operators.joins import join_events_weighted
from presswatch.plans.opinions import OPINION_KEYS, feed, listed_mentions
from presswatch.sources import sinks

POINTS = 200
PERCENTS = (0, 20, 40, 60, 80, 100)

SUMMARIES = "country string, n long, points array<struct<upto:long,tone:double>>, day date"


def tone_summaries(mentions: DataFrame, media: DataFrame, events: DataFrame, points: int = POINTS) -> DataFrame:
    """``country``, ``n``, ``points`` and ``day``: one summary per mention day and
    publisher country with a tone.  Every listing and every event row counts."""
    ranked = weighted_ranks(join_events_weighted(listed_mentions(mentions, media), events), OPINION_KEYS, "tone")
    completes = F.expr(f"_hi * {int(points)} div n > (_hi - _w) * {int(points)} div n")
    kept = ranked.where(completes).groupBy(*OPINION_KEYS).agg(
        F.max("n").alias("n"), F.sort_array(F.collect_list(F.struct(F.col("_hi").alias("upto"), "tone"))).alias("points")
    )
    return kept.select("country", "n", "points", "day")


def period_tone_quantiles(summaries: DataFrame, start: str, end: str, percents: tuple[int, ...] = PERCENTS) -> DataFrame:
    """``country, p, n, tone`` over the days ``start <= day < end``: the exact number of
    tones, and one of them whose rank is within ``1 + n / POINTS`` of ``p * n``."""
    days = summaries.where((F.col("day") >= F.lit(start).cast("date")) & (F.col("day") < F.lit(end).cast("date")))
    before = lambda i: F.coalesce(F.get("points", i - 1)["upto"], F.lit(0))
    weighted = F.transform("points", lambda point, i: F.struct(point["tone"].alias("tone"), (point["upto"] - before(i)).alias("w")))
    found = weighted_quantiles(days.select("country", F.inline(weighted)), ["country"], "tone", percents)
    each = F.inline(F.array(*[F.struct(F.lit(p / 100).alias("p"), F.col("n"), F.col(f"p{p}").alias("tone")) for p in percents]))
    return found.select("country", each)


def period_tone_quantiles_job(spark: SparkSession, tables_dir: str, start: str = "2025-10-01", end: str = "2025-11-01") -> DataFrame:
    """Store the summaries of all days, then answer the period from them alone."""
    t = feed(spark, tables_dir)
    location = f"{session.new_run_dir(spark, 'tone_summaries')}/tone_summaries"
    sinks.sink_by_date(tone_summaries(t.event_mentions, t.media_sources, t.event_export), location, "day", ["country"])
    return period_tone_quantiles(spark.read.schema(SUMMARIES).parquet(location), start, end)
