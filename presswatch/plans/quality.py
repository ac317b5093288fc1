"""Data-quality reports: what the jobs would drop, double count or reject.

Each report runs over whole tables and returns the problem rows; the ``*_job``
forms also write the quarantine tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from presswatch import session
from presswatch.functions.dates import day_of_int, instant_of, mention_day
from presswatch.operators.filters import filter_web_mentions
from presswatch.operators.joins import MAX_BROADCAST_EVENT_IDS, MAX_BROADCAST_LISTINGS, sized_broadcast
from presswatch.operators.countries import MAX_CODES
from presswatch.plans.opinions import feed
from presswatch.sources import archives as arc
from presswatch.sources import sinks

FILE_SECONDS = 15 * 60  # between two files of the feed

# Field counts and the positions checked, per dataset.
FIELD_COUNT = {"export": 61, "mentions": 16}
TONE_FIELD = {"export": 34, "mentions": 13}


def media_domain_conflicts(media: DataFrame) -> DataFrame:
    """Domains listed with two or more distinct countries: their sorted countries
    and their number of listings (repeats and NULL countries included)."""
    per_domain = media.groupBy("DomainName").agg(
        F.sort_array(F.collect_set("FIPSCountryCode")).alias("countries"),
        F.count(F.lit(1)).alias("listings"),
    )
    return per_domain.where(F.size("countries") >= 2)


def unknown_domains(mentions: DataFrame, media: DataFrame) -> DataFrame:
    """Web mention domains that match no listing exactly, with their row counts.

    Mentions are counted per domain first (partial aggregation shrinks them to
    one row per domain and task), so the anti join sees domains, not mentions.
    """
    web = filter_web_mentions(mentions).where(F.col("MentionSourceName").isNotNull())
    per_domain = web.groupBy("MentionSourceName").agg(F.count(F.lit(1)).alias("mentions"))
    domains, _ = sized_broadcast(media.select(F.col("DomainName")).where(F.col("DomainName").isNotNull()).distinct(), MAX_BROADCAST_LISTINGS)
    return per_domain.join(domains, per_domain["MentionSourceName"] == domains["DomainName"], "left_anti")


def orphan_mentions(mentions: DataFrame, export: DataFrame) -> DataFrame:
    """Per mention day, web mentions and those whose event is in no export row.

    Mentions are pre-aggregated per (event, day) so a heavily mentioned event
    is one row per day before the join with the export's ids.
    """
    web = filter_web_mentions(mentions).select("GlobalEventID", mention_day("MentionTimeDate").alias("day"))
    per_event = web.groupBy("GlobalEventID", "day").agg(F.count(F.lit(1)).alias("n"))
    ids, _ = sized_broadcast(export.select("GlobalEventID").distinct().withColumn("_known", F.lit(True)), MAX_BROADCAST_EVENT_IDS)
    marked = per_event.join(ids, "GlobalEventID", "left")
    return marked.groupBy("day").agg(
        F.sum("n").cast("long").alias("total"),
        F.sum(F.when(F.col("_known").isNull(), F.col("n")).otherwise(0)).cast("long").alias("orphans"),
    )


def feed_gaps(tables: dict[str, DataFrame]) -> DataFrame:
    """Unbroken runs of feed files missing from each dataset: ``dataset``,
    ``first_missing`` and ``last_missing`` (their stamps) and ``files``.

    ``tables`` maps a dataset's name to its rows, whose ``feed_file`` starts with the
    file's stamp; stamps off the feed's 15 minutes are ignored.  Every dataset is
    expected from the first to the last stamp of any.  After the distinct file
    names, the work is one row a file.
    """
    present = None
    for dataset, rows in tables.items():
        names = rows.select(F.lit(dataset).alias("dataset"), "feed_file").distinct()
        present = names if present is None else present.unionByName(names)
    second = F.unix_seconds(instant_of(F.substring("feed_file", 1, 14)))
    slots = session.stored(
        present.select("dataset", second.alias("second")).where(F.col("second") % FILE_SECONDS == 0).distinct(), "feed-stamps"
    )
    # A file just before the first stamp and one just after the last bound every dataset.
    ends = slots.agg((F.min("second") - FILE_SECONDS).alias("first"), (F.max("second") + FILE_SECONDS).alias("last")).where("first IS NOT NULL")
    bounds = ends.select(F.explode(F.array(*map(F.lit, tables))).alias("dataset"), "first", "last")
    bounded = slots.union(bounds.select("dataset", F.explode(F.array("first", "last"))))
    previous = F.lag("second").over(Window.partitionBy("dataset").orderBy("second"))
    missing = ((F.col("second") - F.col("previous")) / FILE_SECONDS - 1).cast("long")
    return bounded.withColumn("previous", previous).withColumn("files", missing).where("files > 0").select(
        "dataset",
        F.timestamp_seconds(F.col("previous") + FILE_SECONDS).alias("first_missing"),
        F.timestamp_seconds(F.col("second") - FILE_SECONDS).alias("last_missing"),
        "files",
    )


def _is_integer(c) -> F.Column:
    return F.coalesce(c.rlike(r"^[+-]?[0-9]+$") & c.try_cast("long").isNotNull(), F.lit(False))


def validate_feed_archives(listing: DataFrame) -> DataFrame:
    """Problems that stop a feed file from being ingested, one row per
    (path, entry, line_no, problem): ``not_feed_name``, ``unreadable_archive``,
    ``empty_entry``, ``field_count``, ``bad_id``, ``bad_instant``, ``bad_number``."""
    name = arc.file_name("path")
    bad_names = listing.select("path").where(~name.rlike(arc.FEED_NAME_REGEX)).select(
        "path", F.lit(None).cast("string").alias("entry"), F.lit(None).cast("int").alias("line_no"), F.lit("not_feed_name").alias("problem")
    )
    feed_files = listing.where(name.rlike(arc.FEED_NAME_REGEX))
    lines = arc.unzip_lines(feed_files, on_error="mark").withColumn(
        "kind", F.regexp_extract(arc.file_name("path"), r"[.](export|mentions)[.]", 1)
    )
    parts = F.split(F.col("line"), "\t", -1)
    is_export = F.col("kind") == "export"
    expected = F.when(is_export, F.lit(FIELD_COUNT["export"])).otherwise(F.lit(FIELD_COUNT["mentions"]))

    def f(i: int):
        return F.get(parts, i)

    tone = F.when(is_export, f(TONE_FIELD["export"])).otherwise(f(TONE_FIELD["mentions"]))
    bad_instant = F.when(
        is_export, day_of_int(f(1)).isNull()
    ).otherwise(instant_of(f(1)).isNull() | instant_of(f(2)).isNull())
    checks = F.when(
        F.size(parts) != expected, F.array(F.lit("field_count"))
    ).otherwise(
        F.filter(
            F.array(
                F.when(~_is_integer(f(0)), F.lit("bad_id")),
                F.when(bad_instant, F.lit("bad_instant")),
                F.when((tone != "") & tone.try_cast("double").isNull(), F.lit("bad_number")),
            ),
            lambda p: p.isNotNull(),
        )
    )
    # One pass over the unzipped rows: markers and lines each give their own problems.
    problems = (
        F.when(F.col("entry").isNull(), F.array(F.lit("unreadable_archive")))
        .when(F.col("line_no").isNull(), F.array(F.lit("empty_entry")))
        .when(F.length("line") > 0, checks)
    )
    return bad_names.unionByName(lines.select("path", "entry", "line_no", F.explode(problems).alias("problem")))


def validate_opinion_cells(cells: DataFrame, codes: DataFrame) -> DataFrame:
    """Stored opinion cells with each problem they have: ``bad_day``,
    ``bad_country``, ``null_avg``, ``repeated_key``; a repeated row reports its
    problems again."""
    known, _ = sized_broadcast(
        codes.where(F.col("iso_alpha3").isNotNull()).select(F.col("iso_alpha3").alias("_c")).distinct().withColumn("_known", F.lit(True)),
        MAX_CODES,
    )
    # Rows per (Day, Country), counted with partial aggregation so a key holding
    # many rows is one row per task before the shuffle; then joined back.
    per_key = cells.groupBy(F.col("Day").alias("_d"), F.col("Country").alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    per_key, _ = sized_broadcast(per_key, MAX_BROADCAST_EVENT_IDS)
    marked = (
        cells.join(known, cells["Country"] == known["_c"], "left")
        .join(per_key, cells["Day"].eqNullSafe(F.col("_d")) & cells["Country"].eqNullSafe(F.col("_k")), "left")
    )
    problems = F.filter(
        F.array(
            F.when(day_of_int("Day").isNull(), F.lit("bad_day")),
            F.when((F.col("Country") != "XXX") & F.col("_known").isNull(), F.lit("bad_country")),
            F.when(F.col("Avg").isNull(), F.lit("null_avg")),
            F.when(F.col("_n") > 1, F.lit("repeated_key")),
        ),
        lambda p: p.isNotNull(),
    )
    return marked.select("Day", "Country", "Mention", "Avg", F.explode(problems).alias("problem"))


# Expected-result SQL (DuckDB) of the reports.
MEDIA_SQL = "SELECT DomainName, FIPSCountryCode, CountryHumanName FROM media_sources"

MEDIA_DOMAIN_CONFLICTS_SQL = """
SELECT DomainName, list_sort(list(DISTINCT FIPSCountryCode) FILTER (WHERE FIPSCountryCode IS NOT NULL)) AS countries,
       COUNT(*) AS listings
FROM media_sources GROUP BY DomainName
HAVING COUNT(DISTINCT FIPSCountryCode) >= 2
"""

UNKNOWN_DOMAINS_SQL = """
SELECT MentionSourceName, COUNT(*) AS mentions
FROM event_mentions m
WHERE MentionType = 1 AND MentionSourceName IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM media_sources s WHERE s.DomainName = m.MentionSourceName)
GROUP BY 1
"""

ORPHAN_MENTIONS_SQL = """
SELECT CASE WHEN length(CAST(MentionTimeDate AS VARCHAR)) = 14
            THEN try_strptime(substr(CAST(MentionTimeDate AS VARCHAR), 1, 8), '%Y%m%d')::DATE END AS day,
       COUNT(*) AS total,
       COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM event_export e WHERE e.GlobalEventID = m.GlobalEventID)) AS orphans
FROM event_mentions m WHERE MentionType = 1
GROUP BY 1
"""

FEED_GAPS_SQL = """
WITH f AS (
  SELECT 'export' AS dataset, feed_file FROM event_export UNION SELECT 'mentions', feed_file FROM event_mentions
), s AS (
  SELECT DISTINCT dataset, try_strptime(substr(feed_file, 1, 14), '%Y%m%d%H%M%S') AS stamp FROM f
), present AS (SELECT * FROM s WHERE epoch(stamp) % 900 = 0
), expected AS (
  SELECT dataset, unnest(generate_series((SELECT MIN(stamp) FROM present), (SELECT MAX(stamp) FROM present), INTERVAL 15 MINUTE)) AS stamp
  FROM (VALUES ('export'), ('mentions')) d(dataset)
), missing AS (
  SELECT dataset, stamp, stamp - INTERVAL 15 MINUTE * ROW_NUMBER() OVER (PARTITION BY dataset ORDER BY stamp) AS run
  FROM expected ANTI JOIN present USING (dataset, stamp)
)
SELECT dataset, MIN(stamp), MAX(stamp), COUNT(*) FROM missing GROUP BY dataset, run
"""

VALIDATE_OPINION_CELLS_SQL = """
WITH c AS (
  SELECT *, COUNT(*) OVER (PARTITION BY Day, Country) AS n,
         CASE WHEN length(CAST(Day AS VARCHAR)) = 8 THEN try_strptime(CAST(Day AS VARCHAR), '%Y%m%d') END AS d
  FROM opinion_cells
)
SELECT Day, Country, Mention, Avg, 'bad_day' AS problem FROM c WHERE d IS NULL
UNION ALL
SELECT Day, Country, Mention, Avg, 'bad_country' FROM c
WHERE Country <> 'XXX' AND Country NOT IN (SELECT iso_alpha3 FROM country_codes WHERE iso_alpha3 IS NOT NULL)
UNION ALL
SELECT Day, Country, Mention, Avg, 'null_avg' FROM c WHERE Avg IS NULL
UNION ALL
SELECT Day, Country, Mention, Avg, 'repeated_key' FROM c WHERE n > 1
"""

# ---------------------------------------------------------------- stored tables


def media_domain_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return media_domain_conflicts(feed(spark, tables_dir).media_sources)


def unknown_domains_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = feed(spark, tables_dir)
    return unknown_domains(t.event_mentions, t.media_sources).select("MentionSourceName", "mentions")


def orphan_mentions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = feed(spark, tables_dir)
    return orphan_mentions(t.event_mentions, t.event_export)


def feed_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = feed(spark, tables_dir)
    return feed_gaps({"export": t.event_export, "mentions": t.event_mentions})


def validate_feed_archives_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = feed(spark, tables_dir)
    location = f"{session.new_run_dir(spark, 'feed_quarantine')}/feed_quarantine"
    sinks.sink_overwrite(validate_feed_archives(t.feed_archives), location)
    return spark.read.parquet(location)


def validate_opinion_cells_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = feed(spark, tables_dir)
    location = f"{session.new_run_dir(spark, 'cell_quarantine')}/cell_quarantine"
    sinks.sink_overwrite(validate_opinion_cells(t.opinion_cells, t.country_codes), location)
    return spark.read.parquet(location)
