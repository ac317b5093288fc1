"""Opinions over mention files as they arrive.

``start_daily_opinions`` keeps the daily opinions table current: a stateful
aggregation holds the additive parts per (day, country) in the checkpoint's
state store, and each micro-batch merges the keys it changed into the day
partitions they belong to.  No watermark is set, because a late mention must
still count on its own day; the state is one row per day and country, so it
grows with days, not with mentions.

``start_sliding_opinion`` closes 24-hour windows (sliding by 12 hours) once
the watermark, the latest mention instant seen minus ``delay``, has passed
them, and appends each closed window once to a file sink.  A feed that has ended
or falls quiet moves no watermark; heartbeats, written to a folder of their own,
do it instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from presswatch import schemas, session
from presswatch.functions.dates import instant_of, mention_day
from presswatch.operators import aggregates as agg
from presswatch.operators.joins import event_ids, join_listings
from presswatch.sources import sinks

OPINION_KEYS = ["day", "country"]

# Rows of the sliding stream's output; given when reading, so an output
# without closed windows yet reads as empty.
WINDOWS = "window_start timestamp, window_end timestamp, country string, Num_Mentions bigint, AvgTone double"


def read_mention_stream(spark: SparkSession, source_dir: str, max_files: int | None = None) -> DataFrame:
    """Mention rows (the feed's 16 fields and ``feed_file``) from Parquet files
    arriving in ``source_dir``."""
    reader = spark.readStream.schema(schemas.EVENT_MENTIONS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return reader.parquet(source_dir)


# A heartbeat as a mention row: a web mention of an event that no feed has.
HEARTBEAT = {"GlobalEventID": -1, "MentionType": 1, "MentionSourceName": ""}


def write_heartbeat(spark: SparkSession, folder: str, instant: dt.datetime | None) -> None:
    """Tell the sliding stream that mentions up to ``instant`` have arrived.  None
    only creates the folder, which must exist when the stream starts."""
    rows = [] if instant is None else [(instant,)]
    spark.createDataFrame(rows, "ts timestamp").write.mode("append").parquet(folder)


def closing_instant(last: dt.datetime, delay: str = "3 days", size: str = "24 hours") -> dt.datetime:
    """A heartbeat that closes every window of a feed whose last mention is at ``last``."""
    return last + dt.timedelta(seconds=agg.duration_seconds(delay) + agg.duration_seconds(size) + 1)


def _with_heartbeats(timed: DataFrame, folder: str) -> DataFrame:
    beats = timed.sparkSession.readStream.schema("ts timestamp").parquet(folder)
    given = {name: F.lit(value) for name, value in HEARTBEAT.items()}
    fields = [given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in timed.schema if f.name != "ts"]
    return timed.unionByName(beats.select(*fields, "ts"))


def weighted_mentions(stream: DataFrame, media: DataFrame, events: DataFrame) -> DataFrame:
    """Web mentions of the actor's events with ``country``, ``tone`` and weight ``w``."""
    web = stream.where(F.col("MentionType") == 1).select(
        "GlobalEventID", "MentionTimeDate", "MentionSourceName", "MentionDocTone", *[c for c in ("ts",) if c in stream.columns]
    )
    listed = join_listings(web, media)
    ids, _ = event_ids(events)
    joined = listed.join(ids, "GlobalEventID", "inner").withColumn("w", F.col("w") * F.col("n_events"))
    return joined.withColumnRenamed("FIPSCountryCode", "country").withColumnRenamed("MentionDocTone", "tone")


def merge_into_days(updated: DataFrame, location: str) -> None:
    """Merge changed (day, country) rows into a day-partitioned opinions table:
    rows of the touched days that did not change are kept, changed rows
    replace their old values, other days are not rewritten."""
    spark = updated.sparkSession
    # The batch feeds two actions; keep its (small) changed rows instead of
    # running the stateful batch plan twice.
    changed = updated.select("day", "country", "Num_Mentions", "AvgTone").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        days = [r.day for r in changed.select("day").distinct().collect()]
        if not days:
            return
        in_days = F.col("day").isin([d for d in days if d is not None])
        if None in days:  # mentions with an impossible instant
            in_days = in_days | F.col("day").isNull()
        current = spark.read.schema(schemas.OPINIONS).parquet(location).where(in_days)
        kept = current.join(
            changed.select(F.col("day").alias("_d"), F.col("country").alias("_c")),
            current["day"].eqNullSafe(F.col("_d")) & current["country"].eqNullSafe(F.col("_c")),
            "left_anti",
        )
        merged = kept.unionByName(changed)
        session.checkpoint_root(spark)
        merged = merged.checkpoint(eager=True)
        sinks.overwrite_days(merged, location, "day", ["country"])
    finally:
        changed.unpersist()


def start_daily_opinions(
    spark: SparkSession,
    source_dir: str,
    media: DataFrame,
    events: DataFrame,
    opinions_location: str,
    checkpoint: str,
    max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream maintaining ``opinions_location`` from arriving mention files.

    The table is created empty on the first start, so every micro-batch merges
    into an existing table.
    """
    try:
        spark.read.schema(schemas.OPINIONS).parquet(opinions_location).limit(0).collect()
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        spark.createDataFrame([], schemas.OPINIONS).write.partitionBy("day").parquet(opinions_location)
    rows = weighted_mentions(read_mention_stream(spark, source_dir, max_files), media, events).withColumn(
        "day", mention_day("MentionTimeDate")
    )
    parts = agg.opinion_parts(rows, OPINION_KEYS)
    cells = agg.finish_opinions(parts, OPINION_KEYS)
    writer = (
        cells.writeStream.outputMode("update")
        .foreachBatch(lambda df, _batch_id: merge_into_days(df, opinions_location))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_sliding_opinion(
    spark: SparkSession,
    source_dir: str,
    media: DataFrame,
    events: DataFrame,
    output_location: str,
    checkpoint: str,
    delay: str = "3 days",
    size: str = "24 hours",
    step: str = "12 hours",
    max_files: int | None = None,
    available_now: bool = True,
    heartbeat_dir: str | None = None,
) -> StreamingQuery:
    """Start the stream appending closed sliding windows per publisher country
    (``window_start``, ``window_end``, ``country``, ``Num_Mentions``,
    ``AvgTone``) to a Parquet file sink at ``output_location``.

    ``heartbeat_dir`` (see ``write_heartbeat``) must be given from the first start
    on, or never."""
    timed = read_mention_stream(spark, source_dir, max_files).withColumn("ts", instant_of("MentionTimeDate"))
    if heartbeat_dir is not None:
        timed = _with_heartbeats(timed, heartbeat_dir)
    rows = weighted_mentions(timed.withWatermark("ts", delay), media, events)
    windowed = rows.withColumn("win", F.window("ts", size, step))
    parts = agg.opinion_parts(windowed, ["win", "country"])
    out = parts.select(
        F.col("win.start").alias("window_start"),
        F.col("win.end").alias("window_end"),
        "country",
        F.col("n").alias("Num_Mentions"),
        agg.mean_tone().alias("AvgTone"),
    )
    writer = (
        out.writeStream.outputMode("append")
        .format("parquet")
        .option("path", output_location)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_opinions(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema(schemas.OPINIONS).parquet(location).select("day", "country", "Num_Mentions", "AvgTone")


def read_windows(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema(WINDOWS).parquet(location).select("window_start", "window_end", "country", "Num_Mentions", "AvgTone")
