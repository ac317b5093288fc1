"""Reading the feed's stored tables.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``:
``event_export``, ``event_mentions``, ``media_sources``, ``country_codes``,
``feed_archives`` and ``opinion_cells``.  Reads are lazy; callers select
columns and filter so that Catalyst prunes columns and pushes predicates into
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED_TABLES = (
    "event_export",
    "event_mentions",
    "media_sources",
    "country_codes",
    "feed_archives",
    "opinion_cells",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored table of the folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_stored(spark: SparkSession, location: str, fmt: str = "parquet", schema=None, **options) -> DataFrame:
    """Read a stored collection in any format Spark has a reader for."""
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(location)


class FeedTables:
    """The stored tables of one folder, read on demand."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in FEED_TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
