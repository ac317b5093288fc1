"""Table layouts and safe reruns: partition pruning, bucketing, whole-day
reloads, file-level refreshes, JSON export and the publisher CSV."""

from __future__ import annotations

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from presswatch.plans import ingest, layout, opinions
from presswatch.sources import sinks
from presswatch.sources.archives import stamp_of
from presswatch.sources.media import read_media_csv, write_media_csv
from presswatch.sources.tables import FeedTables
from tests.compare import assert_same_rows


def test_mentions_by_date_prune_to_their_days(spark, sf0001, scratch_dir):
    t = FeedTables(spark, sf0001)
    rows = ingest.mentions_from_feed(t.event_mentions, t.media_sources)
    location = os.path.join(scratch_dir, "mentions")
    stored = layout.write_mentions_by_date(rows, location)
    assert_same_rows(stored.collect(), rows.collect())
    lo, hi = dt.date(2025, 10, 1), dt.date(2025, 10, 8)
    ranged = layout.read_mention_days(spark, location, lo, hi)
    plan = ranged._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "MentionDate" in plan
    assert_same_rows(ranged.collect(), rows.where((F.col("MentionDate") >= lo) & (F.col("MentionDate") < hi)).collect())
    for day_dir in os.listdir(location):
        if not day_dir.startswith("MentionDate="):
            continue
        files = [f for f in os.listdir(os.path.join(location, day_dir)) if f.endswith(".parquet")]
        for f in files:
            codes = [r.CountryCode for r in spark.read.parquet(os.path.join(location, day_dir, f)).collect()]
            keyed = [(c is not None, c or "") for c in codes]
            assert keyed == sorted(keyed)


def test_events_bucketed_by_id(spark, sf0001, scratch_dir):
    t = FeedTables(spark, sf0001)
    events = ingest.events_from_export(t.event_export)
    stored = layout.bucket_events_by_id(events, "events_by_id_test", os.path.join(scratch_dir, "events"), 16)
    assert_same_rows(stored.collect(), events.collect())
    detail = {r.col_name: r.data_type for r in spark.sql("DESCRIBE TABLE EXTENDED events_by_id_test").collect()}
    assert detail.get("Num Buckets") == "16"
    assert "GlobalEventID" in detail.get("Bucket Columns", "")
    # Rebalanced by the key: each bucket's rows come from one task, not one file per input task and bucket.
    files = [f for f in os.listdir(os.path.join(scratch_dir, "events")) if f.endswith(".parquet")]
    buckets = {f.rsplit("_", 1)[-1].split(".")[0] for f in files}
    assert len(files) == len(buckets) <= 16


def test_bucketed_write_splits_a_hot_key(spark, scratch_dir):
    # Made-up rows: one id holds a third of them.
    rows = spark.range(0, 30000).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id")).alias("GlobalEventID"), F.col("id").alias("v")
    )
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    try:
        stored = sinks.sink_by_key(rows, "hot_by_id_test", os.path.join(scratch_dir, "hot"), "GlobalEventID", 8)
        assert stored.count() == 30000
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    files = [f for f in os.listdir(os.path.join(scratch_dir, "hot")) if f.endswith(".parquet")]
    hot_bucket = {r.b for r in stored.where(F.col("GlobalEventID") == 7).select(F.input_file_name().alias("f")).select(
        F.regexp_extract("f", r"_(\d+)\.c000", 1).alias("b")).collect()}
    assert len(hot_bucket) == 1
    (b,) = hot_bucket
    assert sum(1 for f in files if f"_{b}.c000" in f) > 1


def test_reload_replaces_whole_days_once(spark, sf0001, scratch_dir):
    t = FeedTables(spark, sf0001)
    rows = ingest.mentions_from_feed(t.event_mentions, t.media_sources)
    location = os.path.join(scratch_dir, "mentions")
    sinks.sink_append(rows, location, partition_by=("MentionDate",))
    sinks.sink_append(rows, location, partition_by=("MentionDate",))
    days = [dt.date(2025, 10, 5), dt.date(2025, 10, 6)]
    once = sorted(map(tuple, layout.reload_days(spark, location, rows, days).collect()), key=repr)
    twice = sorted(map(tuple, layout.reload_days(spark, location, rows, days).collect()), key=repr)
    assert once == twice
    got = spark.read.parquet(location)
    in_days = F.col("MentionDate").isin(days)
    assert got.where(in_days).count() == rows.where(in_days).count()
    assert got.where(~in_days).count() == 2 * rows.where(~in_days).count()


def test_refresh_equals_full_recompute_and_is_idempotent(spark, sf0001, scratch_dir):
    t = FeedTables(spark, sf0001)
    feed = t.event_mentions
    is_new = stamp_of(F.col("feed_file")) >= F.lit("20251015000000")
    staged, contributions, table = (os.path.join(scratch_dir, n) for n in ("staged", "contributions", "opinions"))

    def load(rows):
        return layout.load_mention_files(spark, staged, contributions, table, rows, t.media_sources, t.event_export).collect()

    old_only = load(feed.where(~is_new))
    assert_same_rows(old_only, opinions.daily_opinions(feed.where(~is_new), t.media_sources, t.event_export).collect())
    full = opinions.daily_opinions(feed, t.media_sources, t.event_export).collect()
    assert_same_rows(load(feed.where(is_new)), full)
    assert_same_rows(load(feed.where(is_new)), full)
    assert spark.read.parquet(staged).count() == feed.count()


def test_loading_new_files_leaves_stored_files_alone(spark, sf0001, scratch_dir):
    t = FeedTables(spark, sf0001)
    places = [os.path.join(scratch_dir, n) for n in ("staged", "contributions", "opinions")]
    last = t.event_mentions.agg(F.max("feed_file")).first()[0]

    def files():
        return {(p, os.stat(p).st_mtime_ns) for place in places[:2] for p in glob.glob(f"{place}/**/*.parquet", recursive=True)}

    layout.load_mention_files(spark, *places, t.event_mentions.where(F.col("feed_file") != last), t.media_sources, t.event_export)
    before = files()
    layout.load_mention_files(spark, *places, t.event_mentions.where(F.col("feed_file") == last), t.media_sources, t.event_export)
    assert before < files()


def test_export_json_reads_back_without_loss(spark, sf0001, scratch_dir):
    t = FeedTables(spark, sf0001)
    cells = opinions.daily_opinions(t.event_mentions, t.media_sources, t.event_export)
    back = layout.export_opinions_json(cells, os.path.join(scratch_dir, "json")).collect()
    assert_same_rows(back, cells.collect(), rel=0.0)
    text = spark.read.text(os.path.join(scratch_dir, "json")).first().value
    assert '"day":"20' in text


def test_media_csv_round_trip_keeps_odd_values(spark, scratch_dir):
    # Made-up publisher rows: padding, case, Unicode, commas, quotes and missing values.
    rows = [
        ("a.example", "US", "United States"),
        (" www.B.example ", "UK", "United Kingdom"),
        ("c.example", None, None),
        ("d.example", "FR", 'France, "la"'),
        ("ü.example", "GM", "Deutschland"),
        ("a.example", "US", "United States"),
    ]
    media = spark.createDataFrame(rows, "DomainName string, FIPSCountryCode string, CountryHumanName string")
    path = os.path.join(scratch_dir, "media")
    write_media_csv(media.coalesce(1), path, "Domain")
    back = read_media_csv(spark, path, "Domain").collect()
    assert_same_rows(back, rows)


def test_reload_empties_a_day_without_fresh_rows(spark, sf0001, scratch_dir):
    t = FeedTables(spark, sf0001)
    rows = ingest.mentions_from_feed(t.event_mentions, t.media_sources)
    location = os.path.join(scratch_dir, "mentions")
    sinks.sink_append(rows, location, partition_by=("MentionDate",))
    gone = dt.date(2025, 10, 5)
    fresh = rows.where(F.col("MentionDate") != gone)
    back = layout.reload_days(spark, location, fresh, [gone, dt.date(2025, 10, 6)])
    assert back.where(F.col("MentionDate") == gone).count() == 0
    assert back.count() == rows.count() - rows.where(F.col("MentionDate") == gone).count()


def test_refresh_drops_a_day_whose_files_are_replaced_by_nothing(spark, sf0001, scratch_dir):
    from presswatch.functions.dates import mention_day

    t = FeedTables(spark, sf0001)
    feed = t.event_mentions
    staged, contributions, table = (os.path.join(scratch_dir, n) for n in ("staged", "contributions", "opinions"))
    layout.load_mention_files(spark, staged, contributions, table, feed, t.media_sources, t.event_export)
    day = opinions.daily_opinions(feed, t.media_sources, t.event_export).agg(F.min("day")).first()[0]
    on_day = mention_day("MentionTimeDate") == F.lit(day)
    files = [r.feed_file for r in feed.where(on_day).select("feed_file").distinct().collect()]
    # Those files are reloaded without their rows of that day (some become empty).
    replaced = feed.where(F.col("feed_file").isin(files) & ~on_day)
    after = layout.load_mention_files(
        spark, staged, contributions, table, replaced, t.media_sources, t.event_export, files=files
    ).collect()
    kept = feed.where(~F.col("feed_file").isin(files)).unionByName(replaced)
    assert_same_rows(after, opinions.daily_opinions(kept, t.media_sources, t.event_export).collect())
    assert day not in {r.day for r in after}
    assert spark.read.parquet(staged).count() == kept.count()


def test_reload_that_empties_every_day_reads_back_empty(spark, scratch_dir):
    location = os.path.join(scratch_dir, "days")
    rows = spark.createDataFrame([(1, dt.date(2025, 1, 1)), (2, dt.date(2025, 1, 2))], "v int, day date")
    days = [dt.date(2025, 1, 1), dt.date(2025, 1, 2)]
    assert sorted(layout.reload_days(spark, location, rows, days, "day").collect()) == sorted(rows.collect())
    emptied = layout.reload_days(spark, location, rows.where(F.lit(False)), days, "day")
    assert emptied.columns == ["v", "day"] and emptied.collect() == []


def test_stored_tables_without_rows_read_back_empty(spark, sf0001, scratch_dir):
    t = FeedTables(spark, sf0001)
    none = t.event_mentions.where(F.lit(False))
    cells = opinions.store_opinions(opinions.daily_opinions(none, t.media_sources, t.event_export), os.path.join(scratch_dir, "op"))
    assert cells.columns == ["day", "country", "Num_Mentions", "AvgTone"] and cells.collect() == []
    rows = layout.write_mentions_by_date(ingest.mentions_from_feed(none, t.media_sources), os.path.join(scratch_dir, "mm"))
    assert rows.collect() == []


def test_refresh_empties_the_day_without_a_date(spark, sf0001, scratch_dir):
    t = FeedTables(spark, sf0001)
    file = t.event_mentions.where("MentionType = 1").first().feed_file
    # Made-up instants on 31 February.
    broken = t.event_mentions.withColumn("MentionTimeDate", F.when(F.col("feed_file") == file, F.lit(20250231120000)).otherwise(F.col("MentionTimeDate")))
    events = t.event_mentions.select("GlobalEventID", F.lit("USAGOV").alias("Actor1Code")).distinct()
    events = events.select("GlobalEventID", "Actor1Code", *[F.lit(None).cast("string").alias(c) for c in ("Actor1Name", "Actor1CountryCode", "Actor1Geo_CountryCode")])
    media = t.event_mentions.selectExpr("MentionSourceName AS DomainName", "'US' AS FIPSCountryCode").distinct()
    places = [os.path.join(scratch_dir, n) for n in ("staged", "contributions", "opinions")]
    before = layout.load_mention_files(spark, *places, broken, media, events)
    assert before.where("day IS NULL").count() == 1
    fixed = t.event_mentions.where(F.col("feed_file") == file)
    after = layout.load_mention_files(spark, *places, fixed, media, events).collect()
    assert_same_rows(after, opinions.daily_opinions(t.event_mentions, media, events).collect())
