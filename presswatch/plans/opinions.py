"""Opinions: mention counts and mean tone of web mentions of the actor's events.

``daily_opinions`` is the flagship job.  Per mention day (not event day) and
publisher country it counts web mentions of events whose first actor is the
US government and averages their tone.  Its variants cover truncated tones,
other actor presets, a semi join that counts each mention once, one country's
sliding window, and every country's.

Two join semantics are offered (see ``operators.joins``): the *counting join*,
where every publisher listing and every matching event row counts, and the
*lookup join*, where a mention takes its domain's first listed country and
counts once when any matching event exists.

Plan shape (see ``operators.joins``): web mentions are pruned to four columns
at the scan, joined with the broadcast publisher listings, then with the
reduced event side.  When the event side is small it is broadcast too and the
only shuffle is the (day, country) aggregation after map-side partial
aggregation, which absorbs the dominant country.  When it is large, mentions
are first aggregated per (event, day, country) so a heavily mentioned event
collapses to a few rows before the shuffle join on the event id.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presswatch import schemas, session
from presswatch.functions.dates import instant_of, mention_day
from presswatch.functions.tones import truncate_tone
from presswatch.operators import aggregates as agg
from presswatch.operators.analytics import project_measures
from presswatch.operators.filters import (
    filter_raw_days,
    ACTOR_PRESETS,
    filter_country,
    filter_instant_range,
    holds,
)
from presswatch.operators.joins import (
    event_ids,
    join_events_weighted,
    join_listings,
    lookup_first_country,
    nested_events,
    sized_broadcast,
    web_mentions,
    MAX_BROADCAST_EVENT_IDS,
)
from presswatch.sources import sinks
from presswatch.sources.tables import FeedTables

OPINION_KEYS = ["day", "country"]
MENTION_COLUMNS = ("GlobalEventID", "MentionTimeDate", "MentionSourceName", "MentionDocTone")


def _tone(tone: str) -> Column:
    if tone == "exact":
        return F.col("MentionDocTone")
    if tone == "truncate":
        return truncate_tone("MentionDocTone")
    raise ValueError(f"tone must be 'exact' or 'truncate', got {tone!r}")


def listed_mentions(mentions: DataFrame, media: DataFrame, tone: str = "exact", carry: Sequence[str] = ()) -> DataFrame:
    """Web mentions paired with every exact publisher listing, as weighted rows:
    ``GlobalEventID``, ``MentionTimeDate``, ``day``, ``country``, ``tone``, ``w``,
    plus the ``carry`` columns."""
    web = web_mentions(mentions, *MENTION_COLUMNS, *carry)
    listed = join_listings(web, media)
    return listed.select(
        *carry,
        "GlobalEventID",
        "MentionTimeDate",
        mention_day("MentionTimeDate").alias("day"),
        F.col("FIPSCountryCode").alias("country"),
        _tone(tone).alias("tone"),
        "w",
    )


def opinions_of_events(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    condition: Column | None,
    max_rows: int,
) -> DataFrame:
    """Weighted rows joined with the events meeting ``condition``, aggregated to
    opinion parts per ``keys``; the plan depends on the event side's size."""
    ids, broadcast = event_ids(events, condition, max_rows)
    if broadcast:
        joined = rows.join(ids, "GlobalEventID", "inner").withColumn("w", F.col("w") * F.col("n_events"))
        return agg.opinion_parts(joined, keys)
    pre = agg.opinion_parts(rows, ["GlobalEventID", *keys])
    joined = pre.join(ids, "GlobalEventID", "inner")
    return agg.merge_parts(joined, keys, F.col("n_events"))


def opinion_parts_of(
    mentions: DataFrame,
    media: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    condition: Column | None = None,
    tone: str = "exact",
    carry: Sequence[str] = (),
    max_event_ids: int = MAX_BROADCAST_EVENT_IDS,
) -> DataFrame:
    """Additive opinion parts (``n``, ``tone_sum``, ``tone_n``) per ``keys`` over
    the counting join; ``keys`` may use ``day``, ``country`` and ``carry``."""
    rows = listed_mentions(mentions, media, tone, carry)
    return opinions_of_events(rows, events, keys, condition, max_event_ids)


def daily_opinions(
    mentions: DataFrame,
    media: DataFrame,
    events: DataFrame,
    condition: Column | None = None,
    tone: str = "exact",
    max_event_ids: int = MAX_BROADCAST_EVENT_IDS,
) -> DataFrame:
    """``day, country, Num_Mentions, AvgTone`` over web mentions of matching events.

    Every exact listing and every matching event row counts (the counting
    join); a NULL country forms its own row; ``tone="truncate"`` truncates each
    tone toward zero before averaging.
    """
    parts = opinion_parts_of(mentions, media, events, OPINION_KEYS, condition, tone, max_event_ids=max_event_ids)
    return agg.finish_opinions(parts, OPINION_KEYS)


def daily_opinions_semi(
    mentions: DataFrame,
    media: DataFrame,
    events: DataFrame,
    condition: Column | None = None,
    max_event_ids: int = MAX_BROADCAST_EVENT_IDS,
) -> DataFrame:
    """``daily_opinions`` where a mention-listing row counts once when any
    matching event exists, however many event rows repeat it.

    With a large event side, rows are first aggregated per (event, day,
    country), so a heavily mentioned event is a few rows in the semi join.
    """
    rows = listed_mentions(mentions, media)
    ids, broadcast = event_ids(events, condition, max_event_ids)
    ids = ids.select("GlobalEventID")
    if broadcast:
        return agg.agg_opinions(rows.join(ids, "GlobalEventID", "left_semi"), OPINION_KEYS)
    pre = agg.opinion_parts(rows, ["GlobalEventID", *OPINION_KEYS]).join(ids, "GlobalEventID", "left_semi")
    return agg.finish_opinions(agg.merge_parts(pre, OPINION_KEYS), OPINION_KEYS)


def daily_opinions_by_preset(
    mentions: DataFrame,
    media: DataFrame,
    events: DataFrame,
    presets: Sequence[str] | None = None,
    max_event_ids: int = MAX_BROADCAST_EVENT_IDS,
) -> DataFrame:
    """``daily_opinions`` for several actor presets side by side, in one pass.

    Each event id gets one multiplicity per preset in a single aggregation;
    mentions join that once and are aggregated, and only the aggregated rows
    fan out to the presets their events meet.
    """
    names = list(presets or ACTOR_PRESETS)
    counts = [F.sum(F.when(holds(ACTOR_PRESETS[p]()), 1).otherwise(0)).alias(f"_n_{p}") for p in names]
    any_preset = reduce(or_, [holds(ACTOR_PRESETS[p]()) for p in names])
    per_id = (
        events.select("GlobalEventID", "Actor1Code", "Actor1Name", "Actor1CountryCode", "Actor1Geo_CountryCode")
        .where(any_preset)  # before grouping, so only ids that count are shuffled
        .groupBy("GlobalEventID")
        .agg(*counts)
    )
    ids, broadcast = sized_broadcast(session.stored(per_id, "event-presets"), max_event_ids)
    keys = ["preset", *OPINION_KEYS]
    rows = listed_mentions(mentions, media)
    if broadcast:
        # Aggregate per (day, country, per-preset multiplicities) first, so the
        # fan-out to presets runs over a few aggregated rows, not every mention.
        pre = agg.opinion_parts(rows.join(ids, "GlobalEventID", "inner"), [*OPINION_KEYS, *[f"_n_{p}" for p in names]])
    else:
        # A large event side: collapse mentions per (event, day, country) before the shuffle join.
        pre = agg.opinion_parts(rows, ["GlobalEventID", *OPINION_KEYS]).join(ids, "GlobalEventID", "inner")
    fan = F.explode(F.array(*[F.struct(F.lit(p).alias("preset"), F.col(f"_n_{p}").alias("k")) for p in names])).alias("_p")
    fanned = pre.select(*OPINION_KEYS, "n", "tone_sum", "tone_n", fan).where(F.col("_p.k") > 0).select(
        F.col("_p.preset").alias("preset"), *OPINION_KEYS, "n", "tone_sum", "tone_n", F.col("_p.k").alias("k")
    )
    return agg.finish_opinions(agg.merge_parts(fanned, keys, F.col("k")), keys)


def lookup_mentions(mentions: DataFrame, media: DataFrame, start: int, end: int, closed: str = "both") -> DataFrame:
    """Web mentions in an instant range with the first listing's country
    (``FIPSCountryCode``); unlisted domains are kept with a NULL country."""
    web = web_mentions(mentions, "GlobalEventID", "MentionTimeDate", "MentionType", "MentionSourceName", "MentionDocTone")
    ranged = filter_instant_range(web, start, end, "MentionTimeDate", closed)
    return lookup_first_country(ranged, media)


def worldwide_opinion(
    mentions: DataFrame,
    media: DataFrame,
    events: DataFrame,
    start: int,
    end: int,
    closed: str = "both",
    condition: Column | None = None,
    max_event_ids: int = MAX_BROADCAST_EVENT_IDS,
) -> DataFrame:
    """Per publisher country (first listing), count and mean tone of web mentions
    in ``[start, end]`` that mention at least one matching event, each once.

    Whether a mention qualifies depends only on its event id, so with a large
    event side mentions are first aggregated per (event, country) and only
    those rows meet the events in the shuffle semi join.
    """
    rows = lookup_mentions(mentions, media, start, end, closed).select(
        "GlobalEventID", F.col("FIPSCountryCode").alias("country"), F.col("MentionDocTone").alias("tone")
    )
    ids, broadcast = event_ids(events, condition, max_event_ids)
    ids = ids.select("GlobalEventID")
    if broadcast:
        return agg.agg_opinions(rows.join(ids, "GlobalEventID", "left_semi"), ["country"])
    pre = agg.opinion_parts(rows, ["GlobalEventID", "country"]).join(ids, "GlobalEventID", "left_semi")
    return agg.finish_opinions(agg.merge_parts(pre, ["country"]), ["country"])


def country_mentions(
    mentions: DataFrame,
    media: DataFrame,
    events: DataFrame,
    country: str,
    start: int,
    end: int,
    closed: str = "both",
    condition: Column | None = None,
) -> DataFrame:
    """One publisher country's web mentions in range, each with the array of its
    matching events; mentions without a matching event are left out."""
    rows = filter_country(lookup_mentions(mentions, media, start, end, closed), country, "FIPSCountryCode")
    with_events = nested_events(rows, events, condition, how="inner")
    return with_events.select(
        "GlobalEventID",
        instant_of("MentionTimeDate").alias("MentionTimeDate"),
        "MentionType",
        "FIPSCountryCode",
        "MentionDocTone",
        "events",
    )


def country_moving_opinion(
    mentions: DataFrame,
    media: DataFrame,
    events: DataFrame,
    country: str,
    start: int,
    end: int,
    closed: str = "both",
    size: str = "24 hours",
    step: str = "12 hours",
    condition: Column | None = None,
    max_event_ids: int = MAX_BROADCAST_EVENT_IDS,
) -> DataFrame:
    """One publisher country's qualifying mentions per sliding window:
    ``Date`` (window start), ``NumberOfMentions``, ``AvgDocTone``.  Filtering comes
    first, so windows at the range's edges are partial.  Mentions are
    aggregated per step slot (before a shuffle join, per event and slot), then
    the slot parts are fanned out to the windows."""
    rows = filter_country(lookup_mentions(mentions, media, start, end, closed), country, "FIPSCountryCode")
    ts = instant_of("MentionTimeDate")
    if agg.slides_by_slots(size, step):
        ids, broadcast = event_ids(events, condition, max_event_ids)
        ids = ids.select("GlobalEventID")
        slots = rows.select("GlobalEventID", agg.slot_start(ts, step).alias("slot"), F.col("MentionDocTone").alias("tone"))
        slots = slots.where(F.col("slot").isNotNull())
        if broadcast:
            parts = agg.opinion_parts(slots.join(ids, "GlobalEventID", "left_semi"), ["slot"])
        else:
            pre = agg.opinion_parts(slots, ["GlobalEventID", "slot"])
            parts = agg.merge_parts(pre.join(ids, "GlobalEventID", "left_semi"), ["slot"])
        out = agg.finish_opinions(agg.slide_slots(parts, "slot", [], size, step), ["window_start"])
        out = out.withColumnRenamed("window_start", "Date")
    else:
        kept = join_events_weighted(rows, events, condition, semi=True)
        windowed = kept.select(agg.sliding_window(ts, size, step).alias("win"), F.col("MentionDocTone").alias("tone"))
        windowed = windowed.where(F.col("win").isNotNull()).select(F.col("win.start").alias("Date"), "tone")
        out = agg.agg_opinions(windowed, ["Date"])
    return out.select("Date", F.col("Num_Mentions").alias("NumberOfMentions"), F.col("AvgTone").alias("AvgDocTone"))


def sliding_opinion_by_country(
    mentions: DataFrame,
    media: DataFrame,
    events: DataFrame,
    size: str = "24 hours",
    step: str = "12 hours",
    condition: Column | None = None,
    max_event_ids: int = MAX_BROADCAST_EVENT_IDS,
) -> DataFrame:
    """Every publisher country's count and mean tone per sliding window over all
    joined mentions (the counting join): ``window_start``, ``window_end``,
    ``country``, ``Num_Mentions``, ``AvgTone``.

    When the window is a whole number of steps, mentions are aggregated once
    per (step slot, country) and the slot parts are fanned out to the windows,
    so no mention row is copied into several windows.
    """
    rows = listed_mentions(mentions, media)
    keys = ["window_start", "window_end", "country"]
    if agg.slides_by_slots(size, step):
        slotted = rows.select(
            "GlobalEventID", agg.slot_start(instant_of("MentionTimeDate"), step).alias("slot"), "country", "tone", "w"
        ).where(F.col("slot").isNotNull())
        parts = opinions_of_events(slotted, events, ["slot", "country"], condition, max_event_ids)
        return agg.finish_opinions(agg.slide_slots(parts, "slot", ["country"], size, step), keys)
    windowed = rows.select(
        "GlobalEventID",
        agg.sliding_window(instant_of("MentionTimeDate"), size, step).alias("win"),
        "country",
        "tone",
        "w",
    ).where(F.col("win").isNotNull()).select(
        "GlobalEventID",
        F.col("win.start").alias("window_start"),
        F.col("win.end").alias("window_end"),
        "country",
        "tone",
        "w",
    )
    parts = opinions_of_events(windowed, events, keys, condition, max_event_ids)
    return agg.finish_opinions(parts, keys)


def approx_mention_tone_quantiles(mentions: DataFrame, media: DataFrame, events: DataFrame, condition: Column | None = None) -> DataFrame:
    """Per day and publisher country, p10/p50/p90 of the joined mentions' tones
    and their count ``n``, over the counting join (repeats count again).

    The percentiles are exact nearest-rank values, so they meet any rank error
    bound; weights (listings x event copies) are never expanded into rows.
    """
    rows = listed_mentions(mentions, media)
    joined = join_events_weighted(rows, events, condition)
    return agg.weighted_quantiles(joined, OPINION_KEYS, "tone")


# Expected-result SQL (DuckDB, tables registered as views under their names) stating
# what each job returns; the tests compare the jobs with it.

MENTION_DAY_SQL = "CASE WHEN length(CAST(m.MentionTimeDate AS VARCHAR)) = 14 THEN try_strptime(substr(CAST(m.MentionTimeDate AS VARCHAR), 1, 8), '%Y%m%d')::DATE END"
MENTION_INSTANT_SQL = "try_strptime(CAST(m.MentionTimeDate AS VARCHAR), '%Y%m%d%H%M%S')"

DAILY_OPINIONS_SQL = f"""
SELECT {MENTION_DAY_SQL} AS day,
       s.FIPSCountryCode AS country,
       COUNT(*) AS Num_Mentions,
       AVG(m.MentionDocTone) AS AvgTone
FROM event_mentions m
JOIN media_sources s ON m.MentionSourceName = s.DomainName
JOIN event_export e ON e.GlobalEventID = m.GlobalEventID AND e.Actor1Code = 'USAGOV'
WHERE m.MentionType = 1
GROUP BY 1, 2
"""

DAILY_OPINIONS_TRUNCATED_SQL = f"""
SELECT {MENTION_DAY_SQL} AS day,
       s.FIPSCountryCode AS country,
       COUNT(*) AS Num_Mentions,
       AVG(trunc(m.MentionDocTone)) AS AvgTone
FROM event_mentions m
JOIN media_sources s ON m.MentionSourceName = s.DomainName
JOIN event_export e ON e.GlobalEventID = m.GlobalEventID AND e.Actor1Code = 'USAGOV'
WHERE m.MentionType = 1
GROUP BY 1, 2
"""

DAILY_OPINIONS_SEMI_SQL = f"""
SELECT {MENTION_DAY_SQL} AS day,
       s.FIPSCountryCode AS country,
       COUNT(*) AS Num_Mentions,
       AVG(m.MentionDocTone) AS AvgTone
FROM event_mentions m
JOIN media_sources s ON m.MentionSourceName = s.DomainName
WHERE m.MentionType = 1
  AND EXISTS (SELECT 1 FROM event_export e WHERE e.GlobalEventID = m.GlobalEventID AND e.Actor1Code = 'USAGOV')
GROUP BY 1, 2
"""

PRESET_CONDITIONS_SQL = {
    "code": "e.Actor1Code = 'USAGOV'",
    "code_or_country": "(e.Actor1Code = 'USAGOV' OR (e.Actor1Code = 'GOV' AND e.Actor1CountryCode = 'USA'))",
    "geo": "(e.Actor1Code = 'GOV' AND e.Actor1Geo_CountryCode = 'US')",
    "name_geo": "(e.Actor1Code = 'GOV' AND e.Actor1Geo_CountryCode = 'US' AND e.Actor1Name = 'PRESIDENT')",
    "code_or_geo": "(e.Actor1Code = 'USAGOV' OR (e.Actor1Code = 'GOV' AND e.Actor1Geo_CountryCode = 'US'))",
}

DAILY_OPINIONS_BY_PRESET_SQL = "\nUNION ALL\n".join(
    f"""
SELECT '{name}' AS preset, {MENTION_DAY_SQL} AS day, s.FIPSCountryCode AS country,
       COUNT(*) AS Num_Mentions, AVG(m.MentionDocTone) AS AvgTone
FROM event_mentions m
JOIN media_sources s ON m.MentionSourceName = s.DomainName
JOIN event_export e ON e.GlobalEventID = m.GlobalEventID AND {cond}
WHERE m.MentionType = 1
GROUP BY 1, 2, 3
"""
    for name, cond in PRESET_CONDITIONS_SQL.items()
)

LOOKUP_MENTIONS_SQL = """
SELECT m.*, f.country AS first_country
FROM event_mentions m
LEFT JOIN (SELECT DomainName, MIN(FIPSCountryCode) AS country FROM media_sources GROUP BY DomainName) f
       ON m.MentionSourceName = f.DomainName
WHERE m.MentionType = 1 AND m.MentionTimeDate BETWEEN {start} AND {end}
  AND EXISTS (SELECT 1 FROM event_export e WHERE e.GlobalEventID = m.GlobalEventID AND e.Actor1Code = 'USAGOV')
"""


def worldwide_opinion_sql(start: int, end: int) -> str:
    return f"""
SELECT first_country AS country, COUNT(*) AS Num_Mentions, AVG(MentionDocTone) AS AvgTone
FROM ({LOOKUP_MENTIONS_SQL.format(start=start, end=end)}) q
GROUP BY 1
"""


def country_moving_opinion_sql(country: str, start: int, end: int) -> str:
    return f"""
WITH q AS ({LOOKUP_MENTIONS_SQL.format(start=start, end=end)}),
     b AS (SELECT time_bucket(INTERVAL 12 HOUR, try_strptime(CAST(MentionTimeDate AS VARCHAR), '%Y%m%d%H%M%S')) AS b, MentionDocTone
           FROM q WHERE first_country = '{country}')
SELECT b - k * INTERVAL 12 HOUR AS Date, COUNT(*) AS NumberOfMentions, AVG(MentionDocTone) AS AvgDocTone
FROM b CROSS JOIN (VALUES (0), (1)) t(k)
GROUP BY 1
"""


SLIDING_OPINION_BY_COUNTRY_SQL = f"""
WITH j AS (
  SELECT time_bucket(INTERVAL 12 HOUR, {MENTION_INSTANT_SQL}) AS b, s.FIPSCountryCode AS country, m.MentionDocTone AS tone
  FROM event_mentions m
  JOIN media_sources s ON m.MentionSourceName = s.DomainName
  JOIN event_export e ON e.GlobalEventID = m.GlobalEventID AND e.Actor1Code = 'USAGOV'
  WHERE m.MentionType = 1
)
SELECT b - k * INTERVAL 12 HOUR AS window_start, b - k * INTERVAL 12 HOUR + INTERVAL 24 HOUR AS window_end,
       country, COUNT(*) AS Num_Mentions, AVG(tone) AS AvgTone
FROM j CROSS JOIN (VALUES (0), (1)) t(k)
GROUP BY 1, 2, 3
"""

# The cells every map view starts from.
CELLS_CTE = f"WITH cells AS ({DAILY_OPINIONS_SQL})"

# ---------------------------------------------------------------- stored tables


def feed(spark: SparkSession, tables_dir: str) -> FeedTables:
    session.prepare(spark)
    return FeedTables(spark, tables_dir)


def store_opinions(opinions: DataFrame, location: str) -> DataFrame:
    """Overwrite the opinions table (partitioned by day) and read it back."""
    sinks.sink_by_date(opinions, location, "day", ["country"])
    # With the schema given, a result without rows reads back as an empty table.
    return opinions.sparkSession.read.schema(schemas.OPINIONS).parquet(location).select("day", "country", "Num_Mentions", "AvgTone")


def daily_opinions_job(spark: SparkSession, tables_dir: str, tone: str = "exact") -> DataFrame:
    """Compute daily opinions from the stored feed tables, overwrite the opinions
    table under a fresh run folder, and return the stored table."""
    t = feed(spark, tables_dir)
    result = daily_opinions(t.event_mentions, t.media_sources, t.event_export, tone=tone)
    return store_opinions(result, f"{session.new_run_dir(spark, 'opinions')}/opinions")


OPINION_MEASURES_SQL = f"""{CELLS_CTE}
SELECT day, country, 'Frequency' AS measure, CAST(Num_Mentions AS DOUBLE) AS value FROM cells
UNION ALL SELECT day, country, 'Tone', AvgTone FROM cells
"""


def opinion_measures_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each opinion cell as two rows: its ``Frequency`` and its ``Tone``."""
    cells = daily_opinions_frame(spark, tables_dir).withColumnsRenamed({"Num_Mentions": "Frequency", "AvgTone": "Tone"})
    return project_measures(cells, measures=("Frequency", "Tone"))


def daily_opinions_truncated_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_opinions_job(spark, tables_dir, tone="truncate")


def daily_opinions_frame(spark: SparkSession, tables_dir: str, start: int | None = None, end: int | None = None) -> DataFrame:
    """Daily opinions as a DataFrame, without storing them.

    With ``start`` and ``end`` (``yyyyMMdd``), only mentions that can fall in
    ``[start, end)`` are read; callers still filter the exact days."""
    t = feed(spark, tables_dir)
    mentions = t.event_mentions
    if start is not None and end is not None:
        mentions = filter_raw_days(mentions, start, end)
    return daily_opinions(mentions, t.media_sources, t.event_export)


def daily_opinions_semi_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = feed(spark, tables_dir)
    return daily_opinions_semi(t.event_mentions, t.media_sources, t.event_export)


def daily_opinions_by_preset_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = feed(spark, tables_dir)
    return daily_opinions_by_preset(t.event_mentions, t.media_sources, t.event_export)


# The whole feed period as default instant range of the lookup-join queries.
DEFAULT_START = 20250901000000
DEFAULT_END = 20251130234500
DEFAULT_COUNTRY = "US"


WORLDWIDE_OPINION_SQL = worldwide_opinion_sql(DEFAULT_START, DEFAULT_END)
COUNTRY_MOVING_OPINION_SQL = country_moving_opinion_sql(DEFAULT_COUNTRY, DEFAULT_START, DEFAULT_END)


def worldwide_opinion_job(spark: SparkSession, tables_dir: str, start: int = DEFAULT_START, end: int = DEFAULT_END, closed: str = "both") -> DataFrame:
    t = feed(spark, tables_dir)
    return worldwide_opinion(t.event_mentions, t.media_sources, t.event_export, start, end, closed)


def country_mentions_job(spark: SparkSession, tables_dir: str, country: str = DEFAULT_COUNTRY, start: int = DEFAULT_START, end: int = DEFAULT_END) -> DataFrame:
    t = feed(spark, tables_dir)
    return country_mentions(t.event_mentions, t.media_sources, t.event_export, country, start, end)


def country_moving_opinion_job(spark: SparkSession, tables_dir: str, country: str = DEFAULT_COUNTRY, start: int = DEFAULT_START, end: int = DEFAULT_END) -> DataFrame:
    t = feed(spark, tables_dir)
    return country_moving_opinion(t.event_mentions, t.media_sources, t.event_export, country, start, end)


def sliding_opinion_by_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = feed(spark, tables_dir)
    return sliding_opinion_by_country(t.event_mentions, t.media_sources, t.event_export)


def approx_mention_tone_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = feed(spark, tables_dir)
    return approx_mention_tone_quantiles(t.event_mentions, t.media_sources, t.event_export)
