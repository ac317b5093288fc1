"""How opinion and its sources evolve: per-country trends, each day's leading
countries, and how concentrated each day's coverage is among publishers.

They start from the counting join's mentions (web mentions of the
actor's events from listed publishers, every listing and event row counting).
Trends and rankings are window functions over aggregated cells (one row per
day and country), so a window partition never holds more than one row per
day or per country.  Publisher concentration aggregates mentions per (day,
domain) first, with map-side partial aggregation, so the dominant publisher is
one row per day and task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from presswatch import session
from presswatch.operators import aggregates as agg
from presswatch.operators.joins import MAX_BROADCAST_EVENT_IDS, join_listings, web_mentions
from presswatch.plans.opinions import (
    CELLS_CTE,
    MENTION_DAY_SQL,
    daily_opinions_frame,
    feed,
    listed_mentions,
    opinion_parts_of,
    opinions_of_events,
)
from presswatch.functions.dates import day_of_int, instant_of, mention_day
from presswatch.operators.filters import filter_events
from presswatch.operators.joins import sized_broadcast
from presswatch.sources.archives import stamp_of

TREND_DAYS = 7
TOP_K = 5


def opinion_trend(mentions: DataFrame, media: DataFrame, events: DataFrame, days: int = TREND_DAYS) -> DataFrame:
    """Per country and day: count and mean tone, the previous cell's tone and the
    change from it, and the mention-weighted tone over the trailing ``days`` days
    (calendar days, this one included).  A NULL country is a country of its own."""
    parts = opinion_parts_of(mentions, media, events, ["day", "country"])
    by_country = Window.partitionBy("country").orderBy("day")
    epoch_day = F.datediff(F.col("day"), F.lit("1970-01-01"))
    trailing = Window.partitionBy("country").orderBy(epoch_day).rangeBetween(-(days - 1), 0)
    tone = agg.mean_tone()
    previous = F.lag(tone).over(by_country)
    return parts.select(
        "day",
        "country",
        F.col("n").alias("Num_Mentions"),
        tone.alias("AvgTone"),
        previous.alias("PrevAvgTone"),
        (tone - previous).alias("ToneChange"),
        F.sum("n").over(trailing).cast("long").alias("TrailingMentions"),
        (F.sum("tone_sum").over(trailing) / F.sum("tone_n").over(trailing)).alias("TrailingAvgTone"),
    )


def top_countries_daily(cells: DataFrame, k: int = TOP_K) -> DataFrame:
    """Per day, the ``k`` countries with the most mentions (ties by code, the
    NULL country last) and their rank; the limit is the report."""
    w = Window.partitionBy("day").orderBy(F.col("Num_Mentions").desc(), F.col("country").asc_nulls_last())
    ranked = cells.select("day", "country", "Num_Mentions", "AvgTone", F.row_number().over(w).cast("int").alias("rank"))
    return ranked.where(F.col("rank") <= k)


def publisher_concentration(
    mentions: DataFrame, media: DataFrame, events: DataFrame, max_event_ids: int = MAX_BROADCAST_EVENT_IDS
) -> DataFrame:
    """Per mention day: the number of publishers, the leading publisher (ties by
    domain) and its share, and the Herfindahl index (sum of squared shares)."""
    web = web_mentions(mentions, "GlobalEventID", "MentionTimeDate", "MentionSourceName")
    listed = join_listings(web, media).select(
        "GlobalEventID",
        mention_day("MentionTimeDate").alias("day"),
        F.col("MentionSourceName").alias("domain"),
        F.lit(None).cast("double").alias("tone"),
        "w",
    )
    per_domain = opinions_of_events(listed, events, ["day", "domain"], None, max_event_ids).select("day", "domain", "n")
    # The smallest (-count, domain) pair is the leading publisher, ties going to the smaller domain.
    lead = F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("domain").alias("domain")))
    per_day = per_domain.groupBy("day").agg(
        F.count(F.lit(1)).alias("publishers"),
        F.sum("n").cast("long").alias("mentions"),
        lead.alias("_lead"),
        F.sum(F.col("n").cast("double") * F.col("n")).alias("_sq"),
    )
    return per_day.select(
        "day",
        "publishers",
        "mentions",
        F.col("_lead.domain").alias("top_domain"),
        (-F.col("_lead.neg_n") / F.col("mentions")).alias("top_share"),
        (F.col("_sq") / F.col("mentions") / F.col("mentions")).alias("hhi"),
    )


def event_day_opinions(
    mentions: DataFrame, media: DataFrame, events: DataFrame, max_event_ids: int = MAX_BROADCAST_EVENT_IDS
) -> DataFrame:
    """Per event day (the day the event happened, not the mention's) and
    publisher country: mention count and mean tone over the counting join.

    The event side is reduced to one row per (id, event day) with its number
    of matching rows, so the join still never multiplies mention rows.
    """
    rows = listed_mentions(mentions, media)
    per_event = (
        filter_events(events.select("GlobalEventID", "Day", "Actor1Code"))
        .groupBy("GlobalEventID", day_of_int("Day").alias("event_day"))
        .agg(F.count(F.lit(1)).alias("n_events"))
    )
    per_event, broadcast = sized_broadcast(session.stored(per_event, "event-classes"), max_event_ids)
    keys = ["event_day", "country"]
    if broadcast:
        joined = rows.join(per_event, "GlobalEventID", "inner").withColumn("w", F.col("w") * F.col("n_events"))
        return agg.agg_opinions(joined, keys)
    pre = agg.opinion_parts(rows, ["GlobalEventID", "country"]).join(per_event, "GlobalEventID", "inner")
    return agg.finish_opinions(agg.merge_parts(pre, keys, F.col("n_events")), keys)


def event_class_opinions(
    mentions: DataFrame, media: DataFrame, events: DataFrame, max_event_ids: int = MAX_BROADCAST_EVENT_IDS
) -> DataFrame:
    """Per mention day and event class, how coverage of the actor's actions sounds.

    The class is the event's ``QuadClass`` (1 verbal cooperation, 2 material
    cooperation, 3 verbal conflict, 4 material conflict).  Columns: ``day``,
    ``QuadClass``, ``Num_Mentions``, ``AvgTone`` and ``AvgGoldstein``, the
    mention-weighted mean Goldstein scale (-10 conflict to +10 cooperation) of
    the events mentioned.  It uses the counting join, so a day's classes add up
    to the same mentions as its countries in ``daily_opinions``; comparing the
    two means shows whether the press is harsher or kinder than the events.

    The event side is one row per (id, class, scale) with its number of
    matching rows; with a large event side mentions are first collapsed per
    (event, day), so a heavily mentioned event is a few rows in the join.
    """
    rows = listed_mentions(mentions, media)
    per_event = (
        filter_events(events.select("GlobalEventID", "QuadClass", "GoldsteinScale", "Actor1Code"))
        .groupBy("GlobalEventID", "QuadClass", "GoldsteinScale")
        .agg(F.count(F.lit(1)).alias("n_events"))
    )
    per_event, broadcast = sized_broadcast(session.stored(per_event, "event-classes"), max_event_ids)
    if broadcast:
        joined = rows.join(per_event, "GlobalEventID", "inner").withColumn("w", F.col("w") * F.col("n_events"))
        parts = agg.opinion_parts(joined.withColumn("_g", F.col("GoldsteinScale")), ["day", "QuadClass", "_g"])
    else:
        pre = agg.opinion_parts(rows, ["GlobalEventID", "day"]).join(per_event, "GlobalEventID", "inner")
        parts = agg.merge_parts(pre.withColumn("_g", F.col("GoldsteinScale")), ["day", "QuadClass", "_g"], F.col("n_events"))
    g = F.col("_g")
    out = parts.groupBy("day", "QuadClass").agg(
        F.sum("n").cast("long").alias("n"),
        F.sum("tone_sum").alias("tone_sum"),
        F.sum("tone_n").cast("long").alias("tone_n"),
        F.sum(F.when(g.isNotNull(), g * F.col("n"))).alias("_g_sum"),
        F.sum(F.when(g.isNotNull(), F.col("n"))).alias("_g_n"),
    )
    return out.select(
        "day",
        "QuadClass",
        F.col("n").alias("Num_Mentions"),
        agg.mean_tone().alias("AvgTone"),
        F.when(F.col("_g_n") > 0, F.col("_g_sum") / F.col("_g_n")).alias("AvgGoldstein"),
    )


# Mentions arriving later than one feed interval after their instant are late.
FEED_INTERVAL_MINUTES = 15


def arrival_delays(mentions: DataFrame) -> DataFrame:
    """Per mention day: rows, rows that arrived in a file stamped more than one
    feed interval after their instant, and the largest such delay in minutes.

    A row's delay (its file's stamp minus its own instant) bounds how late it
    can be for a stream's watermark, so the largest delay is a safe choice for
    the sliding stream's allowed delay.
    """
    delay = (
        F.unix_timestamp(instant_of(stamp_of(F.col("feed_file"))))
        - F.unix_timestamp(instant_of("MentionTimeDate"))
    ) / 60
    rows = mentions.select(mention_day("MentionTimeDate").alias("day"), delay.alias("delay"))
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(F.col("delay") > FEED_INTERVAL_MINUTES, 1).otherwise(0)).cast("long").alias("late_rows"),
        F.max("delay").cast("long").alias("max_delay_minutes"),
    )


# Expected-result SQL (DuckDB) of the trend queries over their defaults.
JOINED_SQL = f"""
SELECT {MENTION_DAY_SQL} AS day, s.FIPSCountryCode AS country, m.MentionSourceName AS domain, m.MentionDocTone AS tone
FROM event_mentions m
JOIN media_sources s ON m.MentionSourceName = s.DomainName
JOIN event_export e ON e.GlobalEventID = m.GlobalEventID AND e.Actor1Code = 'USAGOV'
WHERE m.MentionType = 1
"""

OPINION_TREND_SQL = f"""
WITH c AS (
  SELECT day, country, COUNT(*) AS n, SUM(tone) AS tone_sum, COUNT(tone) AS tone_n, AVG(tone) AS AvgTone
  FROM ({JOINED_SQL}) GROUP BY 1, 2
)
SELECT day, country, n AS Num_Mentions, AvgTone,
       LAG(AvgTone) OVER (PARTITION BY country ORDER BY day) AS PrevAvgTone,
       AvgTone - LAG(AvgTone) OVER (PARTITION BY country ORDER BY day) AS ToneChange,
       SUM(n) OVER w AS TrailingMentions,
       SUM(tone_sum) OVER w / SUM(tone_n) OVER w AS TrailingAvgTone
FROM c
WINDOW w AS (PARTITION BY country ORDER BY day RANGE BETWEEN INTERVAL {TREND_DAYS - 1} DAYS PRECEDING AND CURRENT ROW)
"""

TOP_COUNTRIES_DAILY_SQL = f"""{CELLS_CTE}
SELECT * FROM (
  SELECT day, country, Num_Mentions, AvgTone,
         CAST(row_number() OVER (PARTITION BY day ORDER BY Num_Mentions DESC, country ASC NULLS LAST) AS INTEGER) AS rank
  FROM cells
) WHERE rank <= {TOP_K}
"""

EVENT_DAY_OPINIONS_SQL = f"""
SELECT CASE WHEN length(CAST(e.Day AS VARCHAR)) = 8 THEN try_strptime(CAST(e.Day AS VARCHAR), '%Y%m%d')::DATE END AS event_day,
       s.FIPSCountryCode AS country, COUNT(*) AS Num_Mentions, AVG(m.MentionDocTone) AS AvgTone
FROM event_mentions m
JOIN media_sources s ON m.MentionSourceName = s.DomainName
JOIN event_export e ON e.GlobalEventID = m.GlobalEventID AND e.Actor1Code = 'USAGOV'
WHERE m.MentionType = 1
GROUP BY 1, 2
"""

EVENT_CLASS_OPINIONS_SQL = f"""
SELECT {MENTION_DAY_SQL} AS day, e.QuadClass,
       COUNT(*) AS Num_Mentions, AVG(m.MentionDocTone) AS AvgTone, AVG(e.GoldsteinScale) AS AvgGoldstein
FROM event_mentions m
JOIN media_sources s ON m.MentionSourceName = s.DomainName
JOIN event_export e ON e.GlobalEventID = m.GlobalEventID AND e.Actor1Code = 'USAGOV'
WHERE m.MentionType = 1
GROUP BY 1, 2
"""

ARRIVAL_DELAYS_SQL = f"""
WITH r AS (
  SELECT {MENTION_DAY_SQL} AS day,
         (epoch(try_strptime(substr(m.feed_file, 1, 14), '%Y%m%d%H%M%S'))
          - epoch(try_strptime(CAST(m.MentionTimeDate AS VARCHAR), '%Y%m%d%H%M%S'))) / 60 AS delay
  FROM event_mentions m
)
SELECT day, COUNT(*) AS rows, COUNT(*) FILTER (WHERE delay > {FEED_INTERVAL_MINUTES}) AS late_rows,
       CAST(MAX(delay) AS BIGINT) AS max_delay_minutes
FROM r GROUP BY day
"""

PUBLISHER_CONCENTRATION_SQL = f"""
WITH d AS (SELECT day, domain, COUNT(*) AS n FROM ({JOINED_SQL}) GROUP BY 1, 2)
SELECT day, COUNT(*) AS publishers, SUM(n) AS mentions,
       arg_min(domain, (-n, domain)) AS top_domain,
       MAX(n) / SUM(n) AS top_share,
       SUM(n * n) / (SUM(n) * SUM(n)) AS hhi
FROM d GROUP BY day
"""


# ---------------------------------------------------------------- stored tables


def event_day_opinions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = feed(spark, tables_dir)
    return event_day_opinions(t.event_mentions, t.media_sources, t.event_export)


def event_class_opinions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = feed(spark, tables_dir)
    return event_class_opinions(t.event_mentions, t.media_sources, t.event_export)


def arrival_delays_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return arrival_delays(feed(spark, tables_dir).event_mentions)


def opinion_trend_job(spark: SparkSession, tables_dir: str, days: int = TREND_DAYS) -> DataFrame:
    t = feed(spark, tables_dir)
    return opinion_trend(t.event_mentions, t.media_sources, t.event_export, days)


def top_countries_daily_job(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    return top_countries_daily(daily_opinions_frame(spark, tables_dir), k)


def publisher_concentration_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = feed(spark, tables_dir)
    return publisher_concentration(t.event_mentions, t.media_sources, t.event_export)
