"""Streams against their batch jobs, across restarts."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from presswatch import schemas
from presswatch.functions.dates import instant_of
from presswatch.plans import ingest, opinions
from presswatch.sources.archives import file_name, list_archives, stamp_of
from presswatch.sources.tables import FeedTables
from presswatch.streaming import ingest as stream_ingest
from presswatch.streaming import closing, matches
from presswatch.streaming import opinions as stream_opinions
from tests.compare import assert_same_rows, duck

CUT = "20251015000000"


def _finish(query):
    query.awaitTermination()
    assert query.exception() is None


def _halves(t):
    feed = t.event_mentions
    is_late = stamp_of(F.col("feed_file")) >= F.lit(CUT)
    return feed.where(~is_late), feed.where(is_late)


def test_daily_opinions_stream_equals_batch(spark, sf0001, scratch_dir):
    t = FeedTables(spark, sf0001)
    source, table, ckpt = (os.path.join(scratch_dir, n) for n in ("source", "opinions", "ckpt"))
    for part in _halves(t):
        part.write.mode("append").parquet(source)
        _finish(stream_opinions.start_daily_opinions(spark, source, t.media_sources, t.event_export, table, ckpt, max_files=2))
    expected = opinions.daily_opinions(t.event_mentions, t.media_sources, t.event_export).collect()
    assert_same_rows(stream_opinions.read_opinions(spark, table).collect(), expected)
    _finish(stream_opinions.start_daily_opinions(spark, source, t.media_sources, t.event_export, table, ckpt))
    assert_same_rows(stream_opinions.read_opinions(spark, table).collect(), expected)


def test_sliding_stream_equals_batch_once_closed(spark, sf0001, scratch_dir):
    t = FeedTables(spark, sf0001)
    source, beats, table, ckpt = (os.path.join(scratch_dir, n) for n in ("source", "beats", "windows", "ckpt"))
    stream_opinions.write_heartbeat(spark, beats, None)

    def take_arrived():
        _finish(stream_opinions.start_sliding_opinion(spark, source, t.media_sources, t.event_export, table, ckpt, heartbeat_dir=beats))

    for part in _halves(t):
        part.write.mode("append").parquet(source)
        take_arrived()
    expected = opinions.sliding_opinion_by_country(t.event_mentions, t.media_sources, t.event_export).collect()
    assert stream_opinions.read_windows(spark, table).count() < len(expected)  # the last ones are open
    last = t.event_mentions.agg(F.max(instant_of("MentionTimeDate"))).first()[0]
    stream_opinions.write_heartbeat(spark, beats, stream_opinions.closing_instant(last))
    take_arrived()
    assert_same_rows(stream_opinions.read_windows(spark, table).collect(), expected)


def test_heartbeats_close_windows_across_month_and_year_ends():
    for last in (dt.datetime(2025, 10, 31, 23), dt.datetime(2025, 12, 31, 23)):
        assert stream_opinions.closing_instant(last) - dt.timedelta(days=3) > last + dt.timedelta(days=1)


def test_small_delay_never_counts_elsewhere(spark, sf0001, scratch_dir):
    t = FeedTables(spark, sf0001)
    source, table, ckpt = (os.path.join(scratch_dir, n) for n in ("source", "windows", "ckpt"))
    for part in _halves(t):
        part.write.mode("append").parquet(source)
        _finish(stream_opinions.start_sliding_opinion(spark, source, t.media_sources, t.event_export, table, ckpt, delay="1 hour"))
    full = {(r.window_start, r.country): r.Num_Mentions for r in opinions.sliding_opinion_by_country(t.event_mentions, t.media_sources, t.event_export).collect()}
    for r in stream_opinions.read_windows(spark, table).collect():
        assert r.Num_Mentions <= full[(r.window_start, r.country)]


def test_archive_stream_loads_each_file_once(spark, sf0001, scratch_dir):
    t = FeedTables(spark, sf0001)
    source = os.path.join(scratch_dir, "source")
    events, mentions, quarantine, ckpt = (os.path.join(scratch_dir, n) for n in ("events", "mentions", "quarantine", "ckpt"))
    os.makedirs(source)
    archives = t.feed_archives.select(file_name("path").alias("name"), "content", "modificationTime").orderBy("modificationTime").collect()
    half = len(archives) // 2
    for batch in (archives[:half], archives[half:]):
        for r in batch:
            with open(os.path.join(source, r.name), "wb") as fh:
                fh.write(r.content)
        _finish(stream_ingest.start_archive_ingest(stream_ingest.read_archive_stream(spark, source, 1), t.media_sources, events, mentions, quarantine, ckpt))
    _finish(stream_ingest.start_archive_ingest(stream_ingest.read_archive_stream(spark, source, 1), t.media_sources, events, mentions, quarantine, ckpt))
    bad = {r.path for r in stream_ingest.read_quarantine(spark, quarantine).collect()}
    assert any(p.endswith("20251111210000.mentions.CSV.zip") for p in bad)
    readable = list_archives(spark, source).where(~F.col("path").isin(list(bad)))
    assert_same_rows(
        stream_ingest.read_ingested_mentions(spark, mentions).collect(),
        ingest.mentions_of_archives(readable, t.media_sources).collect(),
    )
    assert_same_rows(
        stream_ingest.read_ingested_events(spark, events).collect(),
        ingest.events_of_archives(readable).collect(),
    )


def test_matches_come_whichever_side_arrives_first(spark, sf0001, scratch_dir):
    t = FeedTables(spark, sf0001)
    names = ("mentions", "events", "matches", "pending", "ckpt")
    mentions, events, table, pending, ckpt = (os.path.join(scratch_dir, n) for n in names)
    schema, (early, late) = t.event_export.schema, _halves(t)
    early.write.parquet(mentions)
    t.event_export.where("GlobalEventID % 2 = 0").write.parquet(events)
    _finish(matches.start_matching(spark, mentions, events, schema, table, ckpt))
    late.write.mode("append").parquet(mentions)
    t.event_export.where("GlobalEventID % 2 = 1").write.mode("append").parquet(events)
    for _ in range(2):
        _finish(matches.start_matching(spark, mentions, events, schema, table, ckpt))
    assert_same_rows(matches.read_matches(spark, table).collect(), duck(sf0001).execute(matches.MATCHES_SQL).fetchall())
    matches.write_pending(spark, mentions, events, schema, pending)
    known = t.event_export.select("GlobalEventID")
    assert spark.read.parquet(pending).count() == t.event_mentions.where("MentionType = 1").join(known, "GlobalEventID", "left_anti").count()


def test_running_stream_closes_its_windows_when_the_feed_falls_quiet(spark, sf0001, scratch_dir):
    t = FeedTables(spark, sf0001)
    source, table, ckpt = (os.path.join(scratch_dir, n) for n in ("source", "windows", "ckpt"))

    def run(quiet, wait):
        query = closing.start_closing_windows(spark, source, t.media_sources, t.event_export, table, ckpt, quiet=quiet, every="1 second")
        closing.stop_when_quiet(query, wait)
        return stream_opinions.read_windows(spark, table).collect()

    early, late = _halves(t)
    early.write.parquet(source)
    first = run("1 hour", "0 seconds")  # stopped while windows are open
    late.write.mode("append").parquet(source)
    closed = run("5 seconds", "5 seconds")
    assert 0 < len(first) < len(closed)
    assert_same_rows(closed, duck(sf0001).execute(opinions.SLIDING_OPINION_BY_COUNTRY_SQL).fetchall())
    # The same mentions once more: all their windows are closed.
    late.write.mode("append").parquet(source)
    assert sorted(map(repr, run("5 seconds", "5 seconds"))) == sorted(map(repr, closed))


def test_micro_batches_join_the_stored_events(spark, sf0001, scratch_dir):
    t = FeedTables(spark, sf0001)
    source, table, ckpt = (os.path.join(scratch_dir, n) for n in ("source", "windows", "ckpt"))
    t.event_mentions.write.parquet(source)
    query = stream_opinions.start_sliding_opinion(spark, source, t.media_sources, t.event_export, table, ckpt)
    _finish(query)
    plan = query._jsq.explainInternal(True)
    assert "ReadSchema: struct<GlobalEventID:bigint,n_events:bigint>" in plan and "Actor1Code" not in plan


def test_merge_keeps_other_countries_of_the_day_without_a_date(spark, scratch_dir):
    # Made-up cells: impossible mention instants have no day.
    table = os.path.join(scratch_dir, "opinions")
    cells = spark.createDataFrame([(None, "US", 1, 1.0), (None, "FR", 2, 2.0), (None, None, 3, None)], schemas.OPINIONS)
    cells.write.partitionBy("day").parquet(table)
    changed = spark.createDataFrame([(None, "US", 5, 0.5), (None, None, 4, None)], schemas.OPINIONS)
    stream_opinions.merge_into_days(changed, table)
    assert_same_rows(stream_opinions.read_opinions(spark, table).collect(), [(None, "US", 5, 0.5), (None, "FR", 2, 2.0), (None, None, 4, None)])
