"""Publishers: their cleaned listings, which mentions are theirs, and how their
countries' presses compare."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from presswatch import session
from presswatch.functions.dates import mention_day
from presswatch.operators.filters import filter_web_mentions
from presswatch.operators.joins import MAX_BROADCAST_LISTINGS, join_events_weighted, lookup_first_country, sized_broadcast
from presswatch.plans.opinions import MENTION_DAY_SQL, feed

CLEAN_MEDIA_SOURCES_SQL = """
WITH m AS (
  SELECT regexp_replace(lower(trim(DomainName, chr(32) || chr(9) || chr(10) || chr(13))), '^www\\.', '') AS DomainName,
         FIPSCountryCode AS code, CountryHumanName AS name
  FROM media_sources
), d AS (
  SELECT DomainName, MIN(code) AS code, COUNT(*) AS listings, COUNT(DISTINCT code) > 1 AS conflict FROM m GROUP BY 1
)
SELECT d.DomainName, d.code, (SELECT MIN(name) FROM m WHERE m.DomainName IS NOT DISTINCT FROM d.DomainName AND m.code IS NOT DISTINCT FROM d.code), listings, conflict
FROM d
"""

RELATIVE_COUNTRY_TONE_SQL = """
WITH p AS (
  SELECT DomainName, MIN(FIPSCountryCode) AS country FROM media_sources WHERE FIPSCountryCode IS NOT NULL GROUP BY 1
), m AS (
  SELECT GlobalEventID AS e, country, MentionDocTone AS tone
  FROM event_mentions JOIN p ON MentionSourceName = DomainName
  WHERE MentionType = 1 AND MentionDocTone IS NOT NULL
    AND GlobalEventID IN (SELECT GlobalEventID FROM event_export WHERE Actor1Code = 'USAGOV')
), c AS (SELECT e, country, SUM(tone) AS s, COUNT(*) AS n FROM m GROUP BY 1, 2
), t AS (SELECT e, SUM(s) AS s, SUM(n) AS n FROM c GROUP BY 1)
SELECT m.country, COUNT(*), AVG(m.tone - (t.s - c.s) / (t.n - c.n))
FROM m JOIN c USING (e, country) JOIN t USING (e) WHERE t.n > c.n GROUP BY 1
"""


# A subdomain's mentions go to the longest listed domain that its name ends in.
ATTRIBUTE_PUBLISHERS_SQL = f"""
WITH p AS ({CLEAN_MEDIA_SOURCES_SQL}), n AS (
  SELECT DISTINCT MentionSourceName, regexp_replace(lower(trim(MentionSourceName, chr(32) || chr(9) || chr(10) || chr(13))), '^www\\.', '') AS name
  FROM event_mentions WHERE MentionType = 1
), f AS (
  SELECT MentionSourceName, arg_max(DomainName, length(DomainName)) AS publisher
  FROM n JOIN p ON DomainName <> '' AND (name = DomainName OR ends_with(name, '.' || DomainName)) GROUP BY 1
)
SELECT m.GlobalEventID, {MENTION_DAY_SQL}, m.MentionSourceName, m.MentionIdentifier, m.MentionDocTone, f.publisher, p.code
FROM event_mentions m LEFT JOIN f ON m.MentionSourceName = f.MentionSourceName LEFT JOIN p ON p.DomainName = f.publisher
WHERE m.MentionType = 1
"""


def clean_domain(name: Column | str) -> Column:
    """A domain spelled as in the feed: trimmed, A-Z in lower case, without a leading ``www.``."""
    trimmed = F.regexp_replace(name, r"^[ \t\r\n]+|[ \t\r\n]+$", "")
    low = F.translate(trimmed, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_replace(low, r"^www\.", "")


def clean_media_sources(media: DataFrame) -> DataFrame:
    """One listing per domain, spelled as in the feed (see ``clean_domain``).

    The smallest country code wins, with the smallest name listed for it;
    ``listings`` counts the rows merged and ``conflict`` tells whether they had
    different codes.
    """
    rows = media.select(clean_domain("DomainName").alias("DomainName"), "FIPSCountryCode", "CountryHumanName")
    by_code = rows.groupBy("DomainName", "FIPSCountryCode").agg(F.min("CountryHumanName").alias("name"), F.count(F.lit(1)).alias("n"))
    code_last_if_null = F.struct(F.col("FIPSCountryCode").isNull(), "FIPSCountryCode")
    return by_code.groupBy("DomainName").agg(
        F.min("FIPSCountryCode").alias("FIPSCountryCode"),
        F.min(F.struct(code_last_if_null.alias("code"), "name"))["name"].alias("CountryHumanName"),
        F.sum("n").alias("listings"),
        (F.count("FIPSCountryCode") > 1).alias("conflict"),
    )


def publisher_of_names(names: DataFrame, publishers: DataFrame) -> DataFrame:
    """``publisher`` and ``CountryCode`` of each ``MentionSourceName`` that ends in a
    listed domain: the longest of ``publishers`` (``DomainName``, each once), by whole labels.

    A name is looked up by its endings, so this is an equi-join.  Endings with more
    labels than any listed domain has aren't tried.
    """
    listed = publishers.where("DomainName <> ''").select("DomainName", F.col("FIPSCountryCode").alias("CountryCode"))
    most = listed.agg(F.max(F.size(F.split("DomainName", r"\.")))).first()[0] or 0
    labels = F.split(clean_domain("MentionSourceName"), r"\.")
    tried = F.sequence(F.lit(1), F.least(F.size("labels"), F.lit(max(most, 1))))
    endings = F.transform(tried, lambda n: F.array_join(F.slice("labels", -n, n), "."))
    rows = names.select("MentionSourceName", labels.alias("labels")).where(F.col("labels").isNotNull()).select("MentionSourceName", F.explode(endings).alias("DomainName"))
    listed, _ = sized_broadcast(listed, MAX_BROADCAST_LISTINGS)
    longest = F.max_by(F.struct(F.col("DomainName").alias("publisher"), "CountryCode"), F.length("DomainName"))
    return rows.join(listed, "DomainName").groupBy("MentionSourceName").agg(longest.alias("found")).select("MentionSourceName", "found.*")


def attribute_publishers(mentions: DataFrame, media: DataFrame) -> DataFrame:
    """Every web mention with its ``publisher``, the longest listed domain that its
    source name is or is a subdomain of, and that publisher's ``CountryCode``; both
    NULL if there is none.  No mention is lost or repeated.

    Each distinct source name is looked up once, however many mentions it has.
    """
    web = filter_web_mentions(mentions).select(
        "GlobalEventID", mention_day("MentionTimeDate").alias("MentionDate"), "MentionSourceName", "MentionIdentifier", "MentionDocTone"
    )
    publishers = session.stored(clean_media_sources(media), "clean-publishers")
    found = session.stored(publisher_of_names(web.select("MentionSourceName").distinct(), publishers), "publisher-names")
    found, _ = sized_broadcast(found, MAX_BROADCAST_LISTINGS)
    return web.join(found, "MentionSourceName", "left").select(*web.columns, "publisher", "CountryCode")


def relative_country_tone(mentions: DataFrame, media: DataFrame, events: DataFrame) -> DataFrame:
    """Per publisher country: how much its mentions' tone differs from the mean tone
    of other countries' mentions of the same event, over the events that others
    mention too.

    Tones are summed per event and country first; all that follows is worked out
    from these sums, so a heavily mentioned event is a few rows.
    """
    web = filter_web_mentions(mentions).where(F.col("MentionDocTone").isNotNull()).select("GlobalEventID", "MentionSourceName", "MentionDocTone")
    placed = lookup_first_country(web, media).where(F.col("FIPSCountryCode").isNotNull())
    sums = placed.groupBy("GlobalEventID", F.col("FIPSCountryCode").alias("country")).agg(F.sum("MentionDocTone").alias("s"), F.count(F.lit(1)).alias("n"))
    event = Window.partitionBy("GlobalEventID")
    told = join_events_weighted(sums, events, semi=True).withColumn("other_s", F.sum("s").over(event) - F.col("s")).withColumn("other_n", F.sum("n").over(event) - F.col("n"))
    difference = F.col("s") - F.col("n") * F.col("other_s") / F.col("other_n")
    return told.where("other_n > 0").groupBy("country").agg(F.sum("n").alias("compared"), (F.sum(difference) / F.sum("n")).alias("AvgDifference"))


def clean_media_sources_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cleaned publisher table and return it as stored."""
    cleaned = clean_media_sources(feed(spark, tables_dir).media_sources)
    location = f"{session.new_run_dir(spark, 'clean_media_sources')}/media_sources"
    cleaned.write.parquet(location)
    return spark.read.schema(cleaned.schema).parquet(location)


def relative_country_tone_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = feed(spark, tables_dir)
    return relative_country_tone(t.event_mentions, t.media_sources, t.event_export)


def attribute_publishers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = feed(spark, tables_dir)
    return attribute_publishers(t.event_mentions, t.media_sources)
