"""How the press covers single events, and the countries they are aimed at.

Both reports start from mentions summed up per event and publisher, so an event
or publisher that holds much of the feed is a few rows in every later step.
Repeated event rows are copies and change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presswatch.functions.countries import UNKNOWN_ALPHA3
from presswatch.functions.dates import day_of_int, instant_of
from presswatch.operators import aggregates as agg
from presswatch.operators.countries import to_alpha3
from presswatch.operators.filters import filter_events
from presswatch.operators.joins import event_ids, lookup_first_country, web_mentions
from presswatch.plans.opinions import feed

HOME = "US"  # FIPS code of the actor's country

_EVENTS_CTE = "e AS (SELECT GlobalEventID, MIN(Day) AS d, MIN(EventCode) AS code, MIN(Actor2CountryCode) AS target FROM event_export WHERE Actor1Code = 'USAGOV' GROUP BY 1)"
_PUBLISHERS_CTE = "p AS (SELECT DomainName, MIN(FIPSCountryCode) AS country FROM media_sources GROUP BY 1)"

EVENT_COVERAGE_SQL = f"""
WITH {_EVENTS_CTE}, {_PUBLISHERS_CTE}, m AS (
  SELECT GlobalEventID, MentionSourceName AS source, country, MentionDocTone AS tone,
         try_strptime(CAST(MentionTimeDate AS VARCHAR), '%Y%m%d%H%M%S') AS seen
  FROM event_mentions LEFT JOIN p ON MentionSourceName = DomainName WHERE MentionType = 1
)
SELECT e.GlobalEventID, ANY_VALUE(CASE WHEN length(CAST(d AS VARCHAR)) = 8 THEN try_strptime(CAST(d AS VARCHAR), '%Y%m%d')::DATE END),
       ANY_VALUE(code), COUNT(m.GlobalEventID), COUNT(DISTINCT source), COUNT(DISTINCT country), MIN(seen), MAX(seen),
       AVG(tone), AVG(tone) FILTER (WHERE country <> '{HOME}')
FROM e LEFT JOIN m USING (GlobalEventID) GROUP BY 1
"""

AFFECTED_COUNTRY_OPINIONS_SQL = f"""
WITH {_EVENTS_CTE}, {_PUBLISHERS_CTE}, m AS (
  SELECT target, MentionDocTone AS tone, iso_alpha3 = target AS own
  FROM event_mentions JOIN e USING (GlobalEventID) JOIN p ON MentionSourceName = DomainName
  JOIN country_codes ON fips_code = regexp_replace(country, '[^A-Za-z]', '', 'g')
  WHERE MentionType = 1 AND target IS NOT NULL AND iso_alpha3 IS NOT NULL
)
SELECT target, COUNT(*) FILTER (WHERE own), AVG(tone) FILTER (WHERE own), COUNT(*) FILTER (WHERE NOT own), AVG(tone) FILTER (WHERE NOT own)
FROM m GROUP BY 1
"""


def publisher_parts(mentions: DataFrame, media: DataFrame, events: DataFrame) -> DataFrame:
    """Opinion parts of web mentions per event and publisher, with the publisher's
    first listed country and the first and last instant."""
    web = web_mentions(mentions, "GlobalEventID", "MentionTimeDate", "MentionSourceName", "MentionDocTone")
    ids, broadcast = event_ids(events)
    if broadcast:  # otherwise the caller's join with events comes early enough
        web = web.join(ids, "GlobalEventID", "left_semi")
    at, tone = instant_of("MentionTimeDate"), F.col("MentionDocTone")
    parts = web.groupBy("GlobalEventID", "MentionSourceName").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(tone).alias("tone_sum"),
        F.count(tone).alias("tone_n"),
        F.min(at).alias("first_mention"),
        F.max(at).alias("last_mention"),
    )
    return lookup_first_country(parts, media).withColumnRenamed("FIPSCountryCode", "country")


def _mean_where(condition: Column) -> Column:
    """Mean tone of the parts that meet ``condition``; NULL without tones."""
    n = F.sum(F.when(condition, F.col("tone_n")))
    return F.when(n > 0, F.sum(F.when(condition, F.col("tone_sum"))) / n)


def event_coverage(mentions: DataFrame, media: DataFrame, events: DataFrame, home: str = HOME) -> DataFrame:
    """Each of the actor's events with its mentions, publishers, countries, first and
    last mention, mean tone, and mean tone in countries other than ``home``."""
    per_event = filter_events(events).where(F.col("GlobalEventID").isNotNull()).groupBy("GlobalEventID").agg(
        F.min("Day").alias("Day"), F.min("EventCode").alias("EventCode")
    )
    by_country = (
        publisher_parts(mentions, media, events)
        .groupBy("GlobalEventID", "country")
        .agg(
            *[F.sum(c).alias(c) for c in ("n", "tone_sum", "tone_n")],
            F.count("MentionSourceName").alias("publishers"),
            F.min("first_mention").alias("first_mention"),
            F.max("last_mention").alias("last_mention"),
        )
    )
    covered = by_country.groupBy("GlobalEventID").agg(
        F.sum("n").alias("mentions"),
        F.sum("publishers").alias("publishers"),
        F.count("country").alias("countries"),
        F.min("first_mention").alias("first_mention"),
        F.max("last_mention").alias("last_mention"),
        _mean_where(F.lit(True)).alias("AvgTone"),
        _mean_where(F.col("country") != home).alias("AvgToneAbroad"),
    )
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("mentions", "publishers", "countries")]
    return per_event.join(covered, "GlobalEventID", "left").select(
        "GlobalEventID", day_of_int("Day").alias("Day"), "EventCode", *counts, "first_mention", "last_mention", "AvgTone", "AvgToneAbroad"
    )


def affected_country_opinions(mentions: DataFrame, media: DataFrame, events: DataFrame, codes: DataFrame) -> DataFrame:
    """Per country that the actor's events are aimed at: number and mean tone of its
    own press's mentions of them, and of all other countries' presses.

    Mentions from publishers without a known country are left out.
    """
    aimed = filter_events(events).where(F.col("Actor2CountryCode").isNotNull())
    targets = aimed.groupBy("GlobalEventID").agg(F.min("Actor2CountryCode").alias("target"))
    parts = to_alpha3(publisher_parts(mentions, media, aimed), codes).where(F.col("alpha3") != UNKNOWN_ALPHA3)
    told = agg.merge_parts(parts, ["GlobalEventID", "alpha3"]).join(targets, "GlobalEventID")
    own = F.col("alpha3") == F.col("target")

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0)).cast("long")

    return told.groupBy("target").agg(
        count_where(own).alias("own_mentions"),
        _mean_where(own).alias("own_tone"),
        count_where(~own).alias("other_mentions"),
        _mean_where(~own).alias("other_tone"),
    )


def event_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = feed(spark, tables_dir)
    return event_coverage(t.event_mentions, t.media_sources, t.event_export)


def affected_country_opinions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = feed(spark, tables_dir)
    return affected_country_opinions(t.event_mentions, t.media_sources, t.event_export, t.country_codes)
