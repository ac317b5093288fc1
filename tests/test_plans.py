"""Plan shape and approximate results: what the optimiser is expected to do,
and the quantile job's error bound checked against exact ranks."""

from __future__ import annotations

import bisect
import re
from collections import defaultdict

from pyspark.sql import functions as F

from presswatch.operators.joins import event_multiplicity, publisher_listings, sized_broadcast
from presswatch.plans import ingest, opinions
from presswatch.sources.tables import FeedTables
from tests import fixtures as fx
from tests.compare import duck


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_prunes_columns_pushes_filters_and_broadcasts(spark, sf001):
    t = FeedTables(spark, sf001)
    df = opinions.daily_opinions(t.event_mentions, t.media_sources, t.event_export)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    scans = [line for line in df._jdf.queryExecution().sparkPlan().toString().split("\n") if "FileScan" in line]
    mentions = [s for s in scans if "event_mentions" in s][0]
    assert not any("event_export" in s for s in scans)  # read once, when its matching ids were stored
    events = [line for line in plan_of(event_multiplicity(t.event_export)).split("\n") if "FileScan" in line][0]
    assert re.search(r"FileScan parquet \[GlobalEventID#\d+L,MentionTimeDate#\d+L,MentionType#\d+,MentionSourceName#\d+,MentionDocTone#\d+\]", mentions)
    assert "EqualTo(MentionType,1)" in mentions
    assert re.search(r"FileScan parquet \[GlobalEventID#\d+L,Actor1Code#\d+\]", events)
    assert "EqualTo(Actor1Code,USAGOV)" in events
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "MapInArrow" not in plan


def test_large_event_side_is_pre_aggregated_and_shuffled(spark, sf001):
    t = FeedTables(spark, sf001)
    big = opinions.daily_opinions(t.event_mentions, t.media_sources, t.event_export, max_event_ids=0)
    small = opinions.daily_opinions(t.event_mentions, t.media_sources, t.event_export)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = big.collect()
        plan = plan_of(big)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
    want = {(r.day, r.country): (r.Num_Mentions, r.AvgTone) for r in small.collect()}
    got = {(r.day, r.country): (r.Num_Mentions, r.AvgTone) for r in rows}
    assert want.keys() == got.keys()
    assert all(want[k][0] == got[k][0] and (want[k][1] is None) == (got[k][1] is None) for k in want)
    assert all(want[k][1] is None or abs(want[k][1] - got[k][1]) < 1e-9 for k in want)


def test_sized_broadcast_checks_the_row_count(spark):
    listings = publisher_listings(fx.media(spark))
    _, small = sized_broadcast(listings, 100)
    _, large = sized_broadcast(listings, 2)
    assert small and not large


def test_only_archive_decoding_runs_python(spark, sf001):
    t = FeedTables(spark, sf001)
    plan = plan_of(ingest.events_of_archives(t.feed_archives, glob="2025091*"))
    assert "MapInArrow" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_tone_quantiles_within_rank_error(spark, sf001):
    t = FeedTables(spark, sf001)
    got = opinions.approx_mention_tone_quantiles(t.event_mentions, t.media_sources, t.event_export).collect()
    sql = """
    SELECT try_strptime(substr(CAST(m.MentionTimeDate AS VARCHAR), 1, 8), '%Y%m%d')::DATE AS day,
           s.FIPSCountryCode AS country, m.MentionDocTone AS tone
    FROM event_mentions m
    JOIN media_sources s ON m.MentionSourceName = s.DomainName
    JOIN event_export e ON e.GlobalEventID = m.GlobalEventID AND e.Actor1Code = 'USAGOV'
    WHERE m.MentionType = 1 AND m.MentionDocTone IS NOT NULL
    """
    values = defaultdict(list)
    for day, country, tone in duck(sf001).execute(sql).fetchall():
        values[(day, country)].append(tone)
    assert len(got) == len(values)
    for r in got:
        vals = sorted(values[(r.day, r.country)])
        n = len(vals)
        assert r.n == n and r.p10 <= r.p50 <= r.p90
        for pct, v in ((10, r.p10), (50, r.p50), (90, r.p90)):
            lo, hi = bisect.bisect_left(vals, v) + 1, bisect.bisect_right(vals, v)
            assert lo <= hi, "reported value is not one of the group's values"
            slack = 1 if n <= 100 else 0.01 * n
            target = pct / 100 * n
            assert lo - slack <= target <= hi + slack


def test_first_listing_lookup_keeps_every_mention(spark, sf001):
    t = FeedTables(spark, sf001)
    short = ingest.mentions_short(t.event_mentions, t.media_sources)
    assert short.count() == t.event_mentions.count()
    assert short.where(F.col("MentionTimeDate").isNull()).count() == 0


def _same(a, b):
    from tests.compare import assert_same_rows

    assert_same_rows(a.collect(), b.collect())


def test_shuffle_paths_equal_broadcast_paths(spark, sf001):
    from presswatch.plans import trends

    t = FeedTables(spark, sf001)
    m, s, e = t.event_mentions, t.media_sources, t.event_export
    _same(opinions.daily_opinions_by_preset(m, s, e, max_event_ids=0), opinions.daily_opinions_by_preset(m, s, e))
    _same(trends.publisher_concentration(m, s, e, max_event_ids=0), trends.publisher_concentration(m, s, e))
    _same(trends.event_day_opinions(m, s, e, max_event_ids=0), trends.event_day_opinions(m, s, e))
    _same(trends.event_class_opinions(m, s, e, max_event_ids=0), trends.event_class_opinions(m, s, e))
    _same(opinions.daily_opinions_semi(m, s, e, max_event_ids=0), opinions.daily_opinions_semi(m, s, e))
    span = (20250901000000, 20251130234500)
    _same(opinions.worldwide_opinion(m, s, e, *span, max_event_ids=0), opinions.worldwide_opinion(m, s, e, *span))
    _same(opinions.country_moving_opinion(m, s, e, "US", *span, max_event_ids=0), opinions.country_moving_opinion(m, s, e, "US", *span))
    _same(
        opinions.sliding_opinion_by_country(m, s, e, max_event_ids=0),
        opinions.sliding_opinion_by_country(m, s, e),
    )


def test_event_copies_expand_only_after_the_join(spark):
    from presswatch.operators.joins import nested_events

    # Made-up event stored 500 times and a mention of it.
    events = spark.createDataFrame(
        [(1, 20170101, "USAGOV", "PRESIDENT", "USA", "US")] * 500 + [(2, 20170101, "GOV", None, None, "US")],
        "GlobalEventID long, Day int, Actor1Code string, Actor1Name string, Actor1CountryCode string, Actor1Geo_CountryCode string",
    )
    mentions = spark.createDataFrame([(1, "x"), (2, "y"), (3, "z")], "GlobalEventID long, id string")
    got = {r.id: r.events for r in nested_events(mentions, events).collect()}
    assert len(got["x"]) == 500 and got["y"] == [] and got["z"] == []


def test_event_classes_add_up_to_daily_opinions(spark, sf001):
    from presswatch.plans import trends

    t = FeedTables(spark, sf001)
    m, s, e = t.event_mentions, t.media_sources, t.event_export
    by_class = trends.event_class_opinions(m, s, e).groupBy("day").agg(F.sum("Num_Mentions").alias("n"))
    by_country = opinions.daily_opinions(m, s, e).groupBy("day").agg(F.sum("Num_Mentions").alias("n"))
    _same(by_class, by_country)


def test_sliding_windows_fan_out_aggregated_slots(spark, sf001):
    t = FeedTables(spark, sf001)
    plan = opinions.sliding_opinion_by_country(t.event_mentions, t.media_sources, t.event_export)._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    generate = next(i for i, line in enumerate(lines) if "Generate" in line)
    # No mention row is copied per window: the only fan-out sits above the per-slot aggregate.
    assert "Expand" not in plan
    assert any("HashAggregate(keys=[slot" in line for line in lines[generate + 1 :])


def test_presets_fan_out_aggregated_rows(spark, sf001):
    t = FeedTables(spark, sf001)
    plan = opinions.daily_opinions_by_preset(t.event_mentions, t.media_sources, t.event_export)._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    generate = next(i for i, line in enumerate(lines) if "Generate" in line)
    # Below the fan-out, joined mentions are aggregated per day, country and preset multiplicities.
    assert any("HashAggregate(keys=[day" in line and "_n_" in line for line in lines[generate + 1 :])


def test_day_ranges_reach_the_mention_scan(spark, sf0001):
    from presswatch.plans import map_views, opinions

    length = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        ranged = opinions.daily_opinions_frame(spark, sf0001, 20251005, 20251006)
        plan = "".join(re.findall(r"PushedFilters: (.*)", ranged._jdf.queryExecution().executedPlan().toString()))
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", length)
    assert "GreaterThanOrEqual(MentionTimeDate,20251005000000)" in plan and "LessThan(MentionTimeDate,20251006000000)" in plan
    snapshot = map_views.day_snapshot_job(spark, sf0001).collect()
    whole = map_views.day_snapshot(opinions.daily_opinions_frame(spark, sf0001), map_views.DEFAULT_DAY).collect()
    assert sorted(map(repr, snapshot)) == sorted(map(repr, whole))
