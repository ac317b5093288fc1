"""Match mentions with their events while both feeds arrive.

A stream-stream join keeps the rows of both sides in its state, as a mention may
come long before or after its event, and appends each pair to a file sink once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from presswatch import schemas
from presswatch.functions.dates import day_of_int, instant_of
from presswatch.operators.filters import filter_events, filter_web_mentions
from presswatch.sources import sinks

MATCHES = "GlobalEventID bigint, Day date, EventCode string, MentionTimeDate timestamp, MentionSourceName string, MentionIdentifier string, MentionDocTone double"

MATCHES_SQL = """
SELECT GlobalEventID, CASE WHEN length(CAST(Day AS VARCHAR)) = 8 THEN try_strptime(CAST(Day AS VARCHAR), '%Y%m%d')::DATE END,
       EventCode, try_strptime(CAST(MentionTimeDate AS VARCHAR), '%Y%m%d%H%M%S'), MentionSourceName, MentionIdentifier, MentionDocTone
FROM event_mentions JOIN event_export USING (GlobalEventID) WHERE MentionType = 1 AND Actor1Code = 'USAGOV'
"""


def _mentions(rows: DataFrame) -> DataFrame:
    at = instant_of("MentionTimeDate").alias("MentionTimeDate")
    return filter_web_mentions(rows).select("GlobalEventID", at, "MentionSourceName", "MentionIdentifier", "MentionDocTone")


def start_matching(
    spark: SparkSession, mentions_dir: str, events_dir: str, events_schema, matches_location: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start appending pairs of web mentions and the actor's events to
    ``matches_location``.  Repeated rows on either side pair again."""
    mentions = _mentions(spark.readStream.schema(schemas.EVENT_MENTIONS).parquet(mentions_dir))
    events = filter_events(spark.readStream.schema(events_schema).parquet(events_dir))
    events = events.select("GlobalEventID", day_of_int("Day").alias("Day"), "EventCode")
    pairs = mentions.join(events, "GlobalEventID").select("GlobalEventID", "Day", "EventCode", *mentions.columns[1:])
    writer = pairs.writeStream.outputMode("append").format("parquet").option("path", matches_location).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def write_pending(spark: SparkSession, mentions_dir: str, events_dir: str, events_schema, pending_location: str) -> None:
    """Overwrite the table of web mentions whose event has not arrived yet."""
    mentions = _mentions(spark.read.schema(schemas.EVENT_MENTIONS).parquet(mentions_dir))
    events = spark.read.schema(events_schema).parquet(events_dir).select("GlobalEventID").distinct()
    sinks.sink_overwrite(mentions.join(events, "GlobalEventID", "left_anti"), pending_location)


def read_matches(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema(MATCHES).parquet(location)
