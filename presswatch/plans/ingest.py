"""Ingest: feed archives and typed feed tables into the events and mentions tables.

``load_events`` and ``load_mentions`` read zipped archives (see
``sources.archives``); ``events_from_export`` and ``mentions_from_feed`` build
the same tables from the already typed feed tables.  The events table keeps
nine fields of events whose first actor is the actor; the mentions table keeps
five fields of web mentions from listed publishers and is partitioned by
mention day.  Loads append: loading a period twice stores it twice (use
``plans.layout.reload_days`` or the streaming ingest for safe reruns).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presswatch import schemas, session
from presswatch.functions.dates import day_of_int, instant_of, mention_day
from presswatch.functions.lines import split_fields, typed_field
from presswatch.functions.tones import truncate_tone
from presswatch.operators.analytics import first_row
from presswatch.operators.filters import actor_code, actor_preset, filter_events, filter_web_mentions, is_web
from presswatch.operators import aggregates as agg
from presswatch.operators.joins import MAX_BROADCAST_EVENT_IDS, MAX_BROADCAST_LISTINGS, lookup_first_country, sized_broadcast
from presswatch.plans.opinions import OPINION_KEYS, feed, opinions_of_events, store_opinions
from presswatch.sources import archives as arc
from presswatch.sources import sinks
from presswatch.sources.tsv import read_events_tsv, read_mentions_tsv, unpack_archives
from presswatch.sources.media import read_media_csv

EVENT_POSITIONS = {
    "GlobalEventID": 0,
    "Day": 1,
    "Actor1Code": 5,
    "Actor1Name": 6,
    "Actor1CountryCode": 7,
    "Actor1Geo_CountryCode": 37,
    "Actor2Code": 15,
    "Actor2CountryCode": 17,
    "Actor2Geo_CountryCode": 45,
}
MENTION_POSITIONS = {
    "GlobalEventID": 0,
    "MentionTimeDate": 2,
    "MentionType": 3,
    "MentionSourceName": 4,
    "MentionIdentifier": 5,
    "MentionDocTone": 13,
}


def project_events(export: DataFrame) -> DataFrame:
    """The nine fields of the events table, ``Day`` as a date (NULL when impossible)."""
    return export.select(
        "GlobalEventID",
        day_of_int("Day").alias("Day"),
        *schemas.EVENTS_COLUMNS[2:],
    )


def events_from_export(export: DataFrame, condition: Column | None = None) -> DataFrame:
    """Events whose first actor meets ``condition`` (default: code ``USAGOV``)."""
    return project_events(filter_events(export, condition))


def events_short(export: DataFrame) -> DataFrame:
    """Every event's id, day and first-actor fields, unfiltered."""
    return export.select(
        "GlobalEventID",
        day_of_int("Day").alias("Day"),
        "Actor1Code",
        "Actor1Name",
        "Actor1CountryCode",
        "Actor1Geo_CountryCode",
    )


def _listed(web: DataFrame, media: DataFrame, max_rows: int | None) -> DataFrame:
    # Every listing of a domain is a row of the table, so join the listings themselves.
    listings = media.where(F.col("DomainName").isNotNull()).select("DomainName", "FIPSCountryCode")
    listings, _ = sized_broadcast(listings, max_rows)
    return web.join(listings, web["MentionSourceName"] == listings["DomainName"], "inner")


def shape_mentions(web: DataFrame, media: DataFrame, tone: str = "exact", max_rows: int | None = MAX_BROADCAST_LISTINGS) -> DataFrame:
    """Web mention rows joined with their listings, in the five-column shape."""
    listed = _listed(web, media, max_rows)
    t = F.col("MentionDocTone")
    if tone == "truncate":
        t = truncate_tone(t)
    elif tone != "exact":
        raise ValueError("tone must be 'exact' or 'truncate'")
    return listed.select(
        "GlobalEventID",
        "MentionIdentifier",
        t.alias("MentionDocTone"),
        mention_day("MentionTimeDate").alias("MentionDate"),
        F.col("FIPSCountryCode").alias("CountryCode"),
    )


def mentions_from_feed(mentions: DataFrame, media: DataFrame, tone: str = "exact") -> DataFrame:
    """The mentions table from typed feed rows: web mentions, one row per listing."""
    web = filter_web_mentions(mentions).select(
        "GlobalEventID", "MentionTimeDate", "MentionSourceName", "MentionIdentifier", "MentionDocTone"
    )
    return shape_mentions(web, media, tone)


def mentions_short(mentions: DataFrame, media: DataFrame) -> DataFrame:
    """Every mention with its instant, type, tone and first listing's country."""
    rows = mentions.select("GlobalEventID", "MentionTimeDate", "MentionType", "MentionSourceName", "MentionDocTone")
    looked = lookup_first_country(rows, media)
    return looked.select(
        "GlobalEventID",
        instant_of("MentionTimeDate").alias("MentionTimeDate"),
        "MentionType",
        "FIPSCountryCode",
        "MentionDocTone",
    )


def first_documents(events: DataFrame, mentions: DataFrame) -> DataFrame:
    """One row: the first of ``events`` and the first of ``mentions``, in order of
    their columns from left to right, NULLs last; NULL for an empty table."""
    rows = []
    for name, table in (("event", events), ("mention", mentions)):
        first = first_row(table, *[F.col(c).asc_nulls_last() for c in table.columns])
        rows.append(first.select(F.struct(*table.columns).alias(name)))
    found = rows[0].unionByName(rows[1], allowMissingColumns=True)
    return found.agg(*[F.first(name, ignorenulls=True).alias(name) for name in ("event", "mention")])


def parse_feed_instants(mentions: DataFrame) -> DataFrame:
    """Mention and event instants as timestamps and the mention day as a date."""
    return mentions.select(
        "GlobalEventID",
        instant_of("MentionTimeDate").alias("mention_instant"),
        mention_day("MentionTimeDate").alias("mention_day"),
        instant_of("EventTimeDate").alias("event_instant"),
    )


def dedupe_mentions(mentions: DataFrame) -> DataFrame:
    """One copy of each distinct row (all columns, NULLs equal), so a batch
    loaded twice counts once.  Partial aggregation drops copies map-side."""
    return mentions.distinct()


# ---------------------------------------------------------------- archives


def unzip_feed_lines(listing: DataFrame) -> DataFrame:
    """Every line of every entry of each ``*.CSV.zip`` archive; an unreadable
    archive gives one row with NULL entry, line number and line."""
    files = arc.select_archives_regex(listing, r"[.]CSV[.]zip$")
    lines = arc.unzip_lines(files, on_error="mark")
    return lines.where(F.col("entry").isNull() | F.col("line_no").isNotNull()).select("path", "entry", "line_no", "line")


def parse_mention_lines(listing: DataFrame) -> DataFrame:
    """Mention archive lines as all 16 typed fields, with path and line number."""
    files = arc.select_archives_regex(listing, r"[.]mentions[.]CSV[.]zip$")
    lines = arc.unzip_lines(files, on_error="mark").where(F.col("line").isNotNull())
    return arc.parse_mention_lines(lines, keep=("path", "line_no"))


def scan_feed_files_regex(listing: DataFrame, regex: str) -> DataFrame:
    """Feed files whose name matches ``regex``, described without reading content."""
    meta = listing.select("path", "modificationTime", "length")
    return arc.describe_files(arc.select_archives_regex(meta, regex))


def _typed(lines: DataFrame, positions: dict[str, int], fields: list[tuple[str, object]], keep: tuple[str, ...] = ()) -> DataFrame:
    types = dict(fields)
    parts = split_fields("line")
    return lines.select(*keep, *[typed_field(parts, i, types[name]).alias(name) for name, i in positions.items()])


def events_of_lines(lines: DataFrame, condition: Column | None = None) -> DataFrame:
    """Lines of event archives to events-table rows."""
    return events_from_export(_typed(arc.record_lines(lines), EVENT_POSITIONS, schemas.EVENT_FIELDS), condition)


def mentions_of_lines(lines: DataFrame, media: DataFrame, tone: str = "exact") -> DataFrame:
    """Lines of mention archives to mentions-table rows."""
    typed = _typed(arc.record_lines(lines), MENTION_POSITIONS, schemas.MENTION_FIELDS)
    return shape_mentions(filter_web_mentions(typed), media, tone)


def records_of_archives(archives: DataFrame) -> DataFrame:
    """The records of both tables in one pass over mixed archives.

    ``kind`` is ``event`` (of the US government), ``mention`` (on the web) or
    ``unreadable``, one row for such an archive; columns of the other kind mean nothing.
    """
    lines = arc.unzip_lines(archives, on_error="mark")
    is_export = arc.file_name("path").rlike(r"[.]export[.]CSV[.]zip$")
    kind = F.when(F.col("entry").isNull(), "unreadable").when(F.length("line") > 0, F.when(is_export, "event").otherwise("mention"))
    typed = _typed(
        lines.withColumn("kind", kind).where(F.col("kind").isNotNull()),
        EVENT_POSITIONS | MENTION_POSITIONS,
        schemas.EVENT_FIELDS + schemas.MENTION_FIELDS,
        keep=("kind", "path"),
    )
    kept = F.when(F.col("kind") == "event", actor_code()).when(F.col("kind") == "mention", is_web()).otherwise(True)
    return typed.where(kept)


def events_of_archives(listing: DataFrame, glob: str = "*", condition: Column | None = None) -> DataFrame:
    """Event archives matching ``glob`` to events-table rows.  An unreadable
    selected archive fails the job, naming it."""
    return events_of_lines(arc.unzip_lines(arc.select_archives(listing, "export", glob)), condition)


def mentions_of_archives(listing: DataFrame, media: DataFrame, glob: str = "*", tone: str = "exact") -> DataFrame:
    """Mention archives matching ``glob`` to mentions-table rows.  An unreadable
    selected archive fails the job, naming it."""
    return mentions_of_lines(arc.unzip_lines(arc.select_archives(listing, "mentions", glob)), media, tone)


def _load(files: DataFrame, unreadable_location: str | None, append: Callable[[DataFrame], None]) -> None:
    """Unzip ``files`` once and ``append`` their lines.  With a location for them,
    the paths of unreadable archives are appended there; else they fail the load
    before anything is written."""
    lines = arc.unzip_lines(files, on_error="mark").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        unreadable = lines.where(F.col("entry").isNull()).select("path")
        if unreadable_location is None and (paths := sorted(r.path for r in unreadable.collect())):
            raise RuntimeError(f"unreadable feed archives: {', '.join(paths)}")
        append(lines)
        if unreadable_location is not None:
            sinks.sink_append(unreadable, unreadable_location)
    finally:
        lines.unpersist()


def load_events(
    listing: DataFrame, events_location: str, glob: str = "*", condition: Column | None = None, unreadable_location: str | None = None
) -> None:
    """Append the events of the selected archives to the events table.

    Unreadable archives fail the load, naming them; with ``unreadable_location``
    they add no rows and their paths are appended to the table there.
    """
    files = arc.select_archives(listing, "export", glob)
    _load(files, unreadable_location, lambda lines: sinks.sink_append(events_of_lines(lines, condition), events_location))


def load_mentions(
    listing: DataFrame, media: DataFrame, mentions_location: str, glob: str = "*", tone: str = "exact", unreadable_location: str | None = None
) -> None:
    """Append the web mentions of the selected archives to the mentions table,
    partitioned by mention day.  Unreadable archives are handled as in ``load_events``."""

    def append(lines: DataFrame) -> None:
        rows = sinks.clustered(mentions_of_lines(lines, media, tone), "MentionDate", ["CountryCode"])
        sinks.sink_append(rows, mentions_location, partition_by=("MentionDate",))

    _load(arc.select_archives(listing, "mentions", glob), unreadable_location, append)


def opinions_of_tables(mentions: DataFrame, events: DataFrame) -> DataFrame:
    """Daily opinions from the stored mentions and events tables: every mention row
    counts for every event row of its id."""
    rows = mentions.select(
        "GlobalEventID", F.col("MentionDate").alias("day"), F.col("CountryCode").alias("country"), F.col("MentionDocTone").alias("tone"), F.lit(1).alias("w")
    )
    parts = opinions_of_events(rows, events, OPINION_KEYS, F.lit(True), MAX_BROADCAST_EVENT_IDS)
    return agg.finish_opinions(parts, OPINION_KEYS)


# Expected-result SQL (DuckDB) of the ingest queries over the typed feed tables.
DAY_OF_INT_SQL = "CASE WHEN length(CAST({x} AS VARCHAR)) = 8 THEN try_strptime(CAST({x} AS VARCHAR), '%Y%m%d')::DATE END"

EVENT_COLUMNS_SQL = (
    "GlobalEventID, " + DAY_OF_INT_SQL.format(x="Day") + " AS Day, Actor1Code, Actor1Name, Actor1CountryCode, "
    "Actor1Geo_CountryCode, Actor2Code, Actor2CountryCode, Actor2Geo_CountryCode"
)


def events_sql(condition: str) -> str:
    return f"SELECT {EVENT_COLUMNS_SQL} FROM event_export e WHERE {condition}"


EVENTS_FROM_EXPORT_SQL = events_sql("e.Actor1Code = 'USAGOV'")
EVENTS_ACTOR_CODE_OR_COUNTRY_SQL = events_sql("(e.Actor1Code = 'USAGOV' OR (e.Actor1Code = 'GOV' AND e.Actor1CountryCode = 'USA'))")
EVENTS_ACTOR_GEO_SQL = events_sql("(e.Actor1Code = 'GOV' AND e.Actor1Geo_CountryCode = 'US')")
EVENTS_ACTOR_NAME_GEO_SQL = events_sql("(e.Actor1Code = 'GOV' AND e.Actor1Geo_CountryCode = 'US' AND e.Actor1Name = 'PRESIDENT')")
EVENTS_ACTOR_CODE_OR_GEO_SQL = events_sql("(e.Actor1Code = 'USAGOV' OR (e.Actor1Code = 'GOV' AND e.Actor1Geo_CountryCode = 'US'))")

EVENTS_SHORT_SQL = (
    "SELECT GlobalEventID, " + DAY_OF_INT_SQL.format(x="Day") + " AS Day, Actor1Code, Actor1Name, "
    "Actor1CountryCode, Actor1Geo_CountryCode FROM event_export"
)

MENTIONS_FROM_FEED_SQL = """
SELECT m.GlobalEventID, m.MentionIdentifier, m.MentionDocTone,
       CASE WHEN length(CAST(m.MentionTimeDate AS VARCHAR)) = 14
            THEN try_strptime(substr(CAST(m.MentionTimeDate AS VARCHAR), 1, 8), '%Y%m%d')::DATE END AS MentionDate,
       s.FIPSCountryCode AS CountryCode
FROM event_mentions m JOIN media_sources s ON m.MentionSourceName = s.DomainName
WHERE m.MentionType = 1
"""

MENTIONS_SHORT_SQL = """
SELECT m.GlobalEventID, try_strptime(CAST(m.MentionTimeDate AS VARCHAR), '%Y%m%d%H%M%S') AS MentionTimeDate,
       m.MentionType, f.country AS FIPSCountryCode, m.MentionDocTone
FROM event_mentions m
LEFT JOIN (SELECT DomainName, MIN(FIPSCountryCode) AS country FROM media_sources GROUP BY DomainName) f
       ON m.MentionSourceName = f.DomainName
"""

PARSE_FEED_INSTANTS_SQL = """
SELECT GlobalEventID,
       try_strptime(CAST(MentionTimeDate AS VARCHAR), '%Y%m%d%H%M%S') AS mention_instant,
       CASE WHEN length(CAST(MentionTimeDate AS VARCHAR)) = 14
            THEN try_strptime(substr(CAST(MentionTimeDate AS VARCHAR), 1, 8), '%Y%m%d')::DATE END AS mention_day,
       try_strptime(CAST(EventTimeDate AS VARCHAR), '%Y%m%d%H%M%S') AS event_instant
FROM event_mentions
"""

DEDUPE_MENTIONS_SQL = "SELECT DISTINCT * FROM event_mentions"

# ---------------------------------------------------------------- stored tables


def _out(spark: SparkSession, name: str) -> str:
    return f"{session.new_run_dir(spark, name)}/{name}"


def events_from_export_job(spark: SparkSession, tables_dir: str, actor: str = "USAGOV") -> DataFrame:
    t = feed(spark, tables_dir)
    location = _out(spark, "events")
    sinks.sink_overwrite(events_from_export(t.event_export, actor_code(actor)), location)
    return spark.read.parquet(location)


def events_short_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = feed(spark, tables_dir)
    location = _out(spark, "events_short")
    sinks.sink_overwrite(events_short(t.event_export), location)
    return spark.read.parquet(location)


def mentions_from_feed_job(spark: SparkSession, tables_dir: str, tone: str = "exact") -> DataFrame:
    t = feed(spark, tables_dir)
    location = _out(spark, "mentions")
    sinks.sink_by_date(mentions_from_feed(t.event_mentions, t.media_sources, tone), location, "MentionDate", ["CountryCode"])
    return spark.read.schema(schemas.MENTIONS).parquet(location).select(*schemas.MENTIONS.fieldNames())


def mentions_short_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = feed(spark, tables_dir)
    location = _out(spark, "mentions_short")
    sinks.sink_overwrite(mentions_short(t.event_mentions, t.media_sources), location)
    return spark.read.parquet(location)


def first_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = feed(spark, tables_dir)
    return first_documents(events_short(t.event_export), mentions_short(t.event_mentions, t.media_sources))


def parse_feed_instants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_feed_instants(feed(spark, tables_dir).event_mentions)


def dedupe_mentions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = feed(spark, tables_dir)
    location = _out(spark, "mentions_deduplicated")
    sinks.sink_overwrite(dedupe_mentions(t.event_mentions), location)
    return spark.read.parquet(location).select(*schemas.EVENT_MENTIONS.fieldNames())


def unzip_feed_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unzip_feed_lines(feed(spark, tables_dir).feed_archives)


def parse_mention_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_mention_lines(feed(spark, tables_dir).feed_archives)


# Every event or mention archive of the feed, by name.
DEFAULT_FILE_REGEX = r"^[0-9]{14}[.](export|mentions)[.]CSV[.]zip$"


def scan_feed_files_regex_job(spark: SparkSession, tables_dir: str, regex: str = DEFAULT_FILE_REGEX) -> DataFrame:
    return scan_feed_files_regex(feed(spark, tables_dir).feed_archives, regex)


def load_events_job(spark: SparkSession, tables_dir: str, glob: str = "*") -> DataFrame:
    t = feed(spark, tables_dir)
    location = _out(spark, "events")
    load_events(t.feed_archives, location, glob)
    return spark.read.schema(schemas.EVENTS).parquet(location)


def load_mentions_job(spark: SparkSession, tables_dir: str, glob: str = "*", tone: str = "exact", strict: bool = False) -> DataFrame:
    """Load mention archives into a new mentions table and return it as stored.

    Unreadable archives are listed by path in the table ``unreadable_archives``
    beside it; with ``strict`` they fail the load, naming them.
    """
    t = feed(spark, tables_dir)
    run = session.new_run_dir(spark, "mentions")
    location = f"{run}/mentions"
    load_mentions(t.feed_archives, t.media_sources, location, glob, tone, None if strict else f"{run}/unreadable_archives")
    return spark.read.schema(schemas.MENTIONS).parquet(location).select(*schemas.MENTIONS.fieldNames())


def opinions_from_archives_job(spark: SparkSession, tables_dir: str, glob: str = "*") -> DataFrame:
    """From raw archives to stored opinions: load the events and mentions tables, then
    overwrite the opinions table.  Unreadable archives add no rows and are listed by
    path in ``unreadable_archives``, beside the other tables."""
    t = feed(spark, tables_dir)
    run = session.new_run_dir(spark, "opinions_from_archives")
    events, mentions, unreadable = (f"{run}/{name}" for name in ("events", "mentions", "unreadable_archives"))
    load_events(t.feed_archives, events, glob, unreadable_location=unreadable)
    load_mentions(t.feed_archives, t.media_sources, mentions, glob, unreadable_location=unreadable)
    cells = opinions_of_tables(spark.read.schema(schemas.MENTIONS).parquet(mentions), spark.read.schema(schemas.EVENTS).parquet(events))
    return store_opinions(cells, f"{run}/opinions")


def scan_events_tsv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpack the event archives to text files and read them typed, rejected lines included."""
    path = _out(spark, "events_tsv")
    unpack_archives(feed(spark, tables_dir).feed_archives, "export", path)
    return read_events_tsv(spark, path)


def scan_mentions_tsv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpack the mention archives to text files and read them typed, rejected lines included."""
    path = _out(spark, "mentions_tsv")
    unpack_archives(feed(spark, tables_dir).feed_archives, "mentions", path)
    return read_mentions_tsv(spark, path)


def load_media_csv(spark: SparkSession, path: str, key_col: str = "mentionsourcename") -> DataFrame:
    """The publisher table read from its CSV file (see ``sources.media``)."""
    return read_media_csv(spark, path, key_col)


def _preset_events_job(spark: SparkSession, tables_dir: str, preset: str) -> DataFrame:
    return events_from_export(feed(spark, tables_dir).event_export, actor_preset(preset))


def events_actor_code_or_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _preset_events_job(spark, tables_dir, "code_or_country")


def events_actor_geo_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _preset_events_job(spark, tables_dir, "geo")


def events_actor_name_geo_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _preset_events_job(spark, tables_dir, "name_geo")


def events_actor_code_or_geo_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _preset_events_job(spark, tables_dir, "code_or_geo")
