"""Opinions about every actor, from events and mentions stored for joining.

Most actors' events matter here, so the event side is too large to send to every
task.  Both tables are stored in the same buckets of the event id; the join then
reads bucket by bucket, sorts each within its task and moves no row of either.  It
costs one shuffle of each table when they are written, and none each time they are joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswatch import session
from presswatch.operators import aggregates as agg
from presswatch.plans.opinions import MENTION_DAY_SQL, OPINION_KEYS, feed, listed_mentions
from presswatch.sources import sinks

BUCKETS = 64

ACTOR_OPINIONS_SQL = f"""
SELECT e.Actor1Code, {MENTION_DAY_SQL}, s.FIPSCountryCode, COUNT(*), AVG(m.MentionDocTone)
FROM event_mentions m
JOIN media_sources s ON m.MentionSourceName = s.DomainName
JOIN event_export e ON e.GlobalEventID = m.GlobalEventID AND e.Actor1Code IS NOT NULL
WHERE m.MentionType = 1 GROUP BY 1, 2, 3
"""


def store_event_actors(events: DataFrame, table: str, location: str, buckets: int = BUCKETS) -> DataFrame:
    """Save each event's actors with how many rows name them (``GlobalEventID``,
    ``actor``, ``n_events``), bucketed by event."""
    actors = events.where(F.col("Actor1Code").isNotNull() & F.col("GlobalEventID").isNotNull())
    counted = actors.groupBy("GlobalEventID", F.col("Actor1Code").alias("actor")).agg(F.count(F.lit(1)).alias("n_events"))
    return sinks.sink_by_key(counted, table, location, "GlobalEventID", buckets)


def store_mention_parts(mentions: DataFrame, media: DataFrame, table: str, location: str, buckets: int = BUCKETS) -> DataFrame:
    """Save the additive opinion parts of listed web mentions per event, day and
    publisher country, bucketed by event.  A heavily mentioned event is a few rows."""
    parts = agg.opinion_parts(listed_mentions(mentions, media), ["GlobalEventID", *OPINION_KEYS])
    return sinks.sink_by_key(parts, table, location, "GlobalEventID", buckets)


def actor_opinions(mention_parts: DataFrame, event_actors: DataFrame) -> DataFrame:
    """``actor, day, country, Num_Mentions, AvgTone`` from the two stored tables:
    ``daily_opinions`` for each first actor.  Every listing and every event row counts."""
    joined = mention_parts.join(event_actors.hint("merge"), "GlobalEventID")
    keys = ["actor", *OPINION_KEYS]
    return agg.finish_opinions(agg.merge_parts(joined, keys, F.col("n_events")), keys)


def actor_opinions_job(spark: SparkSession, tables_dir: str, buckets: int = BUCKETS) -> DataFrame:
    t = feed(spark, tables_dir)
    run = session.new_run_dir(spark, "actor_opinions")
    suffix = run.rsplit("-", 1)[-1]
    events = store_event_actors(t.event_export, f"event_actors_{suffix}", f"{run}/event_actors", buckets)
    mentions = store_mention_parts(t.event_mentions, t.media_sources, f"mention_parts_{suffix}", f"{run}/mention_parts", buckets)
    return actor_opinions(mentions, events)
