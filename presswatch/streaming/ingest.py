"""Load feed archives as they arrive.

A stream of archives comes from the feed folder (``binaryFile``) or from a stored
listing; the checkpoint records which files each micro-batch took (bounded by
``max_files``).  Each micro-batch is
unzipped once and written three ways: events, mentions (partitioned by
mention day) and a quarantine of unreadable archives.  Every write replaces
the partitions of its own batch id (``ingest_batch``), so a micro-batch that is
re-run after a failure rewrites the same rows instead of adding them again.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from presswatch import schemas
from presswatch.plans.ingest import project_events, records_of_archives, shape_mentions
from presswatch.sources import archives as arc
from presswatch.sources import sinks


LANES = 8
# Each lane has this many batch ids to itself, so that lanes writing to the same tables never share a partition.
LANE_BATCHES = 10**12


def _overwriting(df: DataFrame) -> DataFrameWriter:
    """A writer that makes few folders and marker files: small batches spend most of
    their time on those.  Should a write stop halfway, its batch is written again."""
    return (
        df.write.mode("overwrite")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
        .option("mapreduce.fileoutputcommitter.algorithm.version", "2")
    )


def _overwrite_batch(df: DataFrame, location: str, partition_by: tuple[str, ...]) -> None:
    _overwriting(df).option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(location)


def ingest_batch(
    records: DataFrame,
    batch_id: int,
    media: DataFrame,
    events_location: str,
    mentions_location: str,
    quarantine_location: str,
) -> None:
    """Write the ``records_of_archives`` of one micro-batch to the three tables
    (idempotent per batch id).  Tables it has no rows for are left alone."""
    records = records.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        kinds = {r.kind for r in records.select("kind").distinct().collect()}
        if "event" in kinds:
            events = project_events(records.where("kind = 'event'"))
            _overwriting(events).parquet(f"{events_location}/ingest_batch={int(batch_id)}")
        if "mention" in kinds:
            # The records' size is known by now: if the publishers are more, they aren't copied to every task.
            mentions = shape_mentions(records.where("kind = 'mention'"), media, max_rows=None)
            tagged = sinks.clustered(mentions, "MentionDate", ["CountryCode"]).withColumn("ingest_batch", F.lit(int(batch_id)).cast("long"))
            _overwrite_batch(tagged, mentions_location, ("MentionDate", "ingest_batch"))
        if "unreadable" in kinds:
            bad = records.where("kind = 'unreadable'").select("path")
            _overwriting(bad).parquet(f"{quarantine_location}/ingest_batch={int(batch_id)}")
    finally:
        records.unpersist()


def read_archive_stream(spark: SparkSession, source_dir: str, max_files: int = 96) -> DataFrame:
    """Archives arriving in a folder.  Files ending in ``.tmp`` (still being copied)
    are not listed."""
    reader = spark.readStream.format("binaryFile").schema(schemas.ARCHIVE_LISTING).option("pathGlobFilter", "*.zip")
    return reader.option("maxFilesPerTrigger", int(max_files)).load(source_dir)


def read_listing_stream(spark: SparkSession, source_dir: str, max_files: int = 96) -> DataFrame:
    """Archives arriving as Parquet files of listing rows, with their own paths and times."""
    return spark.readStream.schema(schemas.ARCHIVE_LISTING).option("maxFilesPerTrigger", int(max_files)).parquet(source_dir)


def write_lanes(listing: DataFrame, source_dir: str, lanes: int = LANES) -> None:
    """Add listing rows to the folders that ``start_lane_ingests`` reads: one file an
    archive, in order of ``modificationTime`` in each lane.

    A lane holds archives of one dataset, so that each of its batches fills one table.
    """
    is_export = arc.file_name("path").rlike(arc.name_pattern("export")).cast("int")
    lane = F.pmod(F.xxhash64("path"), F.lit(lanes // 2)) * 2 + is_export if lanes > 1 else F.lit(0)
    dealt = listing.select(*schemas.ARCHIVE_LISTING.fieldNames(), lane.cast("int").alias("lane"))
    ordered = dealt.repartition(lanes, "lane").sortWithinPartitions("lane", "modificationTime")
    ordered.write.option("maxRecordsPerFile", 1).mode("append").partitionBy("lane").parquet(source_dir)


def _create_tables(spark: SparkSession, events_location: str, mentions_location: str, quarantine_location: str) -> None:
    # An overwrite of the partitions of no rows: tables with rows keep them.
    for location, schema in ((events_location, schemas.EVENTS), (mentions_location, schemas.MENTIONS), (quarantine_location, "path string")):
        none = spark.createDataFrame([], schema).withColumn("ingest_batch", F.lit(0).cast("long"))
        _overwrite_batch(none, location, ("ingest_batch",))


def _start(archives: DataFrame, media: DataFrame, locations: tuple[str, str, str], checkpoint: str, available_now: bool, first_batch: int = 0) -> StreamingQuery:
    # Defined on the stream, the records' columns are not built again for each batch.
    records = records_of_archives(archives.where(arc.file_name("path").rlike(arc.FEED_NAME_REGEX)))
    writer = records.writeStream.foreachBatch(
        lambda df, batch_id: ingest_batch(df, first_batch + batch_id, media, *locations)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_archive_ingest(
    archives: DataFrame,
    media: DataFrame,
    events_location: str,
    mentions_location: str,
    quarantine_location: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest of a stream of ``archives`` (see the readers above).

    ``available_now=True`` processes what has arrived, in the stream's batches, and
    stops (a scheduled run); otherwise it polls.
    """
    locations = (events_location, mentions_location, quarantine_location)
    _create_tables(archives.sparkSession, *locations)
    return _start(archives, media, locations, checkpoint, available_now)


def start_lane_ingests(
    spark: SparkSession,
    source_dir: str,
    media: DataFrame,
    events_location: str,
    mentions_location: str,
    quarantine_location: str,
    checkpoint: str,
    lanes: int = LANES,
    max_files: int = 96,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Ingest the folders of ``write_lanes`` side by side into the same tables.

    A stream runs one batch at a time, and a small batch keeps few cores busy; with
    many archives, several streams with batches of at most ``max_files`` archives
    each are done sooner.  Each lane has its own checkpoint, so ``lanes`` may grow
    between runs but must not shrink.
    """
    locations = (events_location, mentions_location, quarantine_location)
    _create_tables(spark, *locations)
    queries = []
    for lane in range(lanes):
        # The braces make it a pattern, which may match no folder yet.
        archives = read_listing_stream(spark, f"{source_dir}/{{lane={lane}}}", max_files)
        queries.append(_start(archives, media, locations, f"{checkpoint}/lane={lane}", available_now, lane * LANE_BATCHES))
    return queries


def read_ingested_mentions(spark: SparkSession, mentions_location: str) -> DataFrame:
    """The mentions table written by the stream, in its five columns."""
    return spark.read.schema(schemas.MENTIONS).parquet(mentions_location).select(*schemas.MENTIONS.fieldNames())


def read_ingested_events(spark: SparkSession, events_location: str) -> DataFrame:
    return spark.read.schema(schemas.EVENTS).parquet(events_location).select(*schemas.EVENTS.fieldNames())


def read_quarantine(spark: SparkSession, quarantine_location: str) -> DataFrame:
    return spark.read.schema("path string").parquet(quarantine_location)
