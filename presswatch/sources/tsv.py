"""Headerless, unquoted tab-separated feed files that are already unzipped.

Lines are read as text and split by the library's own rules, so a field starting
with ``"`` stays ordinary text.  Spark's CSV reader is not used: it skips lines of
empty fields, and stops noticing malformed lines once a query needs few columns.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswatch import schemas
from presswatch.functions.lines import field_at, split_fields, typed_field
from presswatch.sources import archives as arc

REJECTED = "rejected"


def read_tsv(spark: SparkSession, path: str, fields: list[tuple[str, object]]) -> DataFrame:
    """Typed ``fields`` of every line, and ``rejected``: the whole line if it has
    another number of fields, or one that doesn't parse as its type; else NULL.

    Fields of a rejected line are given as far as they parse.  A CR before the line's
    end is dropped, and a line without any character gives no row.
    """
    line = F.regexp_replace("value", r"\r$", "")
    lines = spark.read.option("lineSep", "\n").text(path).select(line.alias("line")).where("line <> ''")
    parts = F.col("parts")
    rows = lines.select("line", split_fields("line").alias("parts"))
    unparsed = [field_at(parts, i).isNotNull() & typed_field(parts, i, dtype).isNull() for i, (_, dtype) in enumerate(fields) if dtype != schemas.S]
    malformed = reduce(or_, unparsed, F.size(parts) != len(fields))
    return rows.select(*[typed_field(parts, i, dtype).alias(name) for i, (name, dtype) in enumerate(fields)], F.when(malformed, F.col("line")).alias(REJECTED))


def read_events_tsv(spark: SparkSession, path: str) -> DataFrame:
    """All 61 typed event fields of unzipped event export files, and rejected lines."""
    return read_tsv(spark, path, schemas.EVENT_FIELDS)


def read_mentions_tsv(spark: SparkSession, path: str) -> DataFrame:
    """All 16 typed mention fields of unzipped mention files, and rejected lines."""
    return read_tsv(spark, path, schemas.MENTION_FIELDS)


def unpack_archives(listing: DataFrame, kind: str, path: str) -> None:
    """Write the lines of all readable archives of one dataset to text files in ``path``."""
    lines = arc.unzip_lines(arc.select_archives(listing, kind), on_error="mark")
    arc.record_lines(lines).select("line").write.text(path)
