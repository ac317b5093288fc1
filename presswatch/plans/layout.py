"""Table layouts and safe reruns.

* Mentions partitioned by mention day: a date-range read lists and scans only
  its days (partition pruning), and rows sorted by country inside a day let
  Parquet statistics skip row groups.
* Events bucketed by event id: a join on the id with a side bucketed the same
  way needs no shuffle of the events.
* Whole-day reloads and file-level refreshes replace partitions with dynamic
  partition overwrite, so a rerun never adds rows twice and untouched days are
  never rewritten.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswatch import schemas, session
from presswatch.operators import aggregates as agg
from presswatch.operators.joins import sized_broadcast
from presswatch.plans import opinions
from presswatch.plans.ingest import events_from_export, mentions_from_feed
from presswatch.plans.opinions import daily_opinions, feed
from presswatch.sources import sinks
from presswatch.sources.archives import stamp_of

MENTIONS_SORT = ["CountryCode"]


def write_mentions_by_date(mentions: DataFrame, location: str) -> DataFrame:
    """Write the mentions table partitioned by ``MentionDate`` and sorted by
    ``CountryCode`` within each day; return it read back."""
    sinks.sink_by_date(mentions, location, "MentionDate", MENTIONS_SORT)
    return mentions.sparkSession.read.schema(schemas.MENTIONS).parquet(location).select(*schemas.MENTIONS.fieldNames())


def read_mention_days(spark: SparkSession, location: str, start, end) -> DataFrame:
    """Rows of a day-partitioned mentions table with ``start <= MentionDate < end``;
    only those days' folders are read."""
    return sinks.read_days(spark, location, "MentionDate", start, end).select(*schemas.MENTIONS.fieldNames())


def bucket_events_by_id(events: DataFrame, table: str, location: str, buckets: int = 64) -> DataFrame:
    """Save the events table bucketed and sorted by ``GlobalEventID``."""
    return sinks.sink_by_key(events, table, location, "GlobalEventID", buckets).select(*schemas.EVENTS.fieldNames())


def reload_days(spark: SparkSession, location: str, fresh: DataFrame, days: Iterable[dt.date], date_col: str = "MentionDate") -> DataFrame:
    """Replace the rows of ``days`` in a day-partitioned table with ``fresh``'s
    rows for those days; other days stay as they were.  Rerunning it changes
    nothing.  Returns the table read back."""
    wanted = sorted(set(days))
    rows = fresh.where(F.col(date_col).isin(wanted))
    present = {r[0] for r in rows.select(date_col).distinct().collect()}
    sinks.overwrite_days(rows, location, date_col, MENTIONS_SORT if date_col == "MentionDate" else ())
    sinks.clear_partitions(spark, location, date_col, [d for d in wanted if d not in present])
    # Read with the rows' schema (day column last, as partitioned tables read),
    # so a table whose every day was emptied reads as empty.
    schema = fresh.select(*[c for c in fresh.columns if c != date_col], date_col).schema
    return spark.read.schema(schema).parquet(location)


CONTRIBUTIONS = "feed_file string, day date, country string, n bigint, tone_sum double, tone_n bigint, feed_group string"

# Number of file names below which the list of loaded files is broadcast.
MAX_BROADCAST_FILES = 1_000_000

# Stamp characters naming a staging partition: 8 groups files by day, 10 by hour,
# 14 gives every file its own partition (for feeds with large files).
DEFAULT_GROUP_CHARS = 8


def _read_table(spark: SparkSession, location: str, schema) -> DataFrame | None:
    """The Parquet table at ``location`` with ``schema``, or None when none exists.

    With the schema given, opening a table runs no job."""
    try:
        return spark.read.schema(schema).parquet(location)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _read_or_empty(spark: SparkSession, location: str, schema) -> DataFrame:
    table = _read_table(spark, location, schema)
    return table if table is not None else spark.createDataFrame([], schema)


def feed_group(group_chars: int = DEFAULT_GROUP_CHARS):
    """The staging partition of a row: the leading characters of its file's stamp."""
    return F.substring(stamp_of(F.col("feed_file")), 1, group_chars)


def file_contributions(rows: DataFrame, media: DataFrame, events: DataFrame) -> DataFrame:
    """Additive opinion parts of raw mention rows per (feed_file, day, country)."""
    return opinions.opinion_parts_of(rows, media, events, ["feed_file", "day", "country"], carry=("feed_file",))


def _replace_files(spark: SparkSession, location: str, schema, fresh: DataFrame, files: DataFrame, groups: list[str]) -> None:
    """Replace the rows of ``files`` in a table partitioned by ``feed_group``.

    Files that the table doesn't hold yet are appended, and nothing else is
    written.  Otherwise the groups holding them are rebuilt from their other rows
    plus ``fresh``."""
    table = _read_table(spark, location, schema)
    if table is None:
        sinks.overwrite_partitions(fresh.select(*schema.fieldNames()), location, "feed_group")
        return
    current = table.where(F.col("feed_group").isin(groups))
    if current.select("feed_file").join(files, "feed_file", "left_semi").isEmpty():
        sinks.sink_append(sinks.clustered(fresh.select(*schema.fieldNames()), "feed_group"), location, partition_by=("feed_group",))
        return
    kept = current.join(files, "feed_file", "left_anti")
    rebuilt = kept.unionByName(fresh.select(*current.columns))
    # The rebuilt groups are read from the partitions about to be overwritten: cut the lineage first.
    session.checkpoint_root(spark)
    rebuilt = rebuilt.checkpoint(eager=True)
    present = {r.feed_group for r in rebuilt.select("feed_group").distinct().collect()}
    sinks.overwrite_partitions(rebuilt, location, "feed_group")
    sinks.clear_partitions(spark, location, "feed_group", [g for g in groups if g not in present])


def load_mention_files(
    spark: SparkSession,
    staged_location: str,
    contributions_location: str,
    opinions_location: str,
    rows: DataFrame,
    media: DataFrame,
    events: DataFrame,
    group_chars: int = DEFAULT_GROUP_CHARS,
    files: Sequence[str] | None = None,
) -> DataFrame:
    """Load whole mention files and bring the opinions table up to date.

    ``files`` names the files being loaded (default: those present in
    ``rows``); naming a file without rows replaces it with an empty version.

    * ``staged_location``: raw mention rows, partitioned by ``feed_group`` (the
      leading ``group_chars`` characters of the file stamp).  Rows already
      loaded from the given files are replaced, so a file never counts twice.
    * ``contributions_location``: each file's additive opinion parts per (day,
      country), laid out and replaced the same way.
    * ``opinions_location``: the opinions table partitioned by day.  Only the
      days the files touch, before or after the reload, are recomputed, from
      the contributions of every file, and overwritten.

    Files loaded for the first time only add files to both tables.  Reloading some
    rewrites their groups; raw mentions of other groups are never read again.
    Loading the same files twice changes nothing.  Returns the whole opinions
    table.
    """
    staged_schema = schemas.struct_of(schemas.MENTION_FIELDS + [("feed_file", schemas.S), ("feed_group", schemas.S)])
    contributions_schema = spark.createDataFrame([], CONTRIBUTIONS).schema

    named = rows.select("feed_file") if files is None else spark.createDataFrame([(n,) for n in files], "feed_file string")
    loaded, _ = sized_broadcast(session.stored(named.distinct(), "loaded-files"), MAX_BROADCAST_FILES)
    groups = sorted(r[0] for r in loaded.select(feed_group(group_chars)).distinct().collect())
    if not groups:
        return _read_or_empty(spark, opinions_location, schemas.OPINIONS).select(*schemas.OPINIONS.fieldNames())

    old = _read_or_empty(spark, contributions_location, contributions_schema).where(F.col("feed_group").isin(groups))
    touched = {r.day for r in old.join(loaded, "feed_file", "left_semi").select("day").distinct().collect()}

    fresh_rows = rows.join(loaded, "feed_file", "left_semi").withColumn("feed_group", feed_group(group_chars))
    _replace_files(spark, staged_location, staged_schema, fresh_rows, loaded, groups)
    # Contributions come from the staged rows just written (only the new files'
    # groups are read), so the source rows are computed once, not twice.
    staged = spark.read.schema(staged_schema).parquet(staged_location).where(F.col("feed_group").isin(groups))
    fresh_staged = staged.join(loaded, "feed_file", "left_semi")
    fresh = file_contributions(fresh_staged, media, events).withColumn("feed_group", feed_group(group_chars))
    _replace_files(spark, contributions_location, contributions_schema, fresh, loaded, groups)

    contributions = spark.read.schema(contributions_schema).parquet(contributions_location)
    touched |= {r.day for r in contributions.where(F.col("feed_group").isin(groups)).join(loaded, "feed_file", "left_semi").select("day").distinct().collect()}
    days = sorted(d for d in touched if d is not None)
    keys = ["day", "country"]
    in_days = F.col("day").isin(days) if days else F.lit(False)
    if None in touched:
        in_days = in_days | F.col("day").isNull()
    recomputed = agg.finish_opinions(agg.merge_parts(contributions.where(in_days), keys), keys)
    sinks.overwrite_days(recomputed, opinions_location, "day", ["country"])
    remaining = {r.day for r in contributions.where(in_days).select("day").distinct().collect()}
    sinks.clear_partitions(spark, opinions_location, "day", [d for d in touched if d not in remaining])
    return spark.read.schema(schemas.OPINIONS).parquet(opinions_location).select(*schemas.OPINIONS.fieldNames())


def export_opinions_json(cells: DataFrame, folder: str) -> DataFrame:
    """Save opinion cells as JSON Lines in ``folder`` (replacing its content) and
    read them back with their types."""
    sinks.sink_json(cells.select("day", "country", "Num_Mentions", "AvgTone"), folder)
    return cells.sparkSession.read.schema(schemas.OPINIONS).option("dateFormat", "yyyy-MM-dd").json(folder)


# ---------------------------------------------------------------- stored tables


def write_mentions_by_date_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = feed(spark, tables_dir)
    location = f"{session.new_run_dir(spark, 'mentions_by_date')}/mentions"
    return write_mentions_by_date(mentions_from_feed(t.event_mentions, t.media_sources), location)


def bucket_events_by_id_job(spark: SparkSession, tables_dir: str, buckets: int = 64) -> DataFrame:
    t = feed(spark, tables_dir)
    run = session.new_run_dir(spark, "events_by_id")
    table = "events_by_id_" + run.rsplit("-", 1)[-1]
    return bucket_events_by_id(events_from_export(t.event_export), table, f"{run}/events", buckets)


def export_opinions_json_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = feed(spark, tables_dir)
    folder = f"{session.new_run_dir(spark, 'opinions_json')}/opinions"
    return export_opinions_json(daily_opinions(t.event_mentions, t.media_sources, t.event_export), folder)
