"""A training corpus from a documents table, in five stages.

Each stage takes what the one before kept and returns the columns of documents;
the last returns where each document stands in the corpus's token files.  What a
stage takes is stored as Parquet files, so each row has a number that stays.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswatch.llm.language_models import identify_languages
from presswatch.llm.phrase_index import find_items
from presswatch.llm.shared import column, stored
from presswatch.llm.shingle_join import group_similar
from presswatch.llm.source_mix import mix_sources
from presswatch.llm.token_files import token_files_of
from presswatch.operators.joins import sized_broadcast

MAX_BROADCAST_IDS = 2_000_000  # contaminated documents; more are joined by a shuffle


READ = ("doc_id", "text", "lang", "source")  # columns that the stages work on

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keeps_columns(stage: Stage) -> Stage:
    """``stage`` with all other columns of its input set aside under names that no
    operator uses, and given back as they were."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        aside = {c: c if c in READ else f"input column {n}" for n, c in enumerate(docs.columns)}
        found = stage(spark, docs.select(*[column(c).alias(name) for c, name in aside.items()]), tables_dir)
        return found.select(*[column(name).alias(c) for c, name in aside.items()])

    return run_stage


def numbered(docs: DataFrame) -> DataFrame:
    """Stored ``docs`` with ``row_number``, unique to each row: its file's number,
    then its place in the file.  Reading the files in other parts doesn't change it."""
    placed = docs.select("*", F.col("_metadata.file_path").alias("row_file"), F.col("_metadata.row_index").alias("row_place"))
    paths = sorted(r[0] for r in placed.select("row_file").distinct().collect())
    files = docs.sparkSession.createDataFrame(list(enumerate(paths)), "file_number long, row_file string")
    number = F.shiftleft("file_number", 40) + F.col("row_place")
    return placed.join(F.broadcast(files), "row_file").select(*[column(c) for c in docs.columns], number.alias("row_number"))


@keeps_columns
def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents written in one of the languages that the labelled ones show."""
    found = identify_languages(docs, docs.select("lang", "text"))
    return found.where("NOT rejected").select(*[column(c) for c in docs.columns])


@keeps_columns
def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents that share four fifths of their five-word shingles, directly or
    through others, the one with the smallest id; one without an id only if none has
    any.  Rows that share an id but not their text are different documents."""
    rows = numbered(docs)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_number")
    groups = group_similar(rows.withColumn("order", order), size=5, numerator=8, denominator=10, key="order")
    leaders = groups.where("order = component_id").select("order.row_number")
    return rows.join(leaders, "row_number", "left_semi").select(*[column(c) for c in docs.columns])


@keeps_columns
def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without any phrase of a benchmark item."""
    rows = numbered(docs)
    found = stored(find_items(rows, spark.read.parquet(f"{tables_dir}/benchmark.parquet"), key="row_number"), "benchmark-matches")
    hit, _ = sized_broadcast(found.where("contaminated").select("row_number"), MAX_BROADCAST_IDS)
    return rows.join(hit, "row_number", "left_anti").select(*[column(c) for c in docs.columns])


@keeps_columns
def mix_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    mixed = mix_sources(docs)
    repeated = mixed.where("copies > 0").withColumn("copies", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select(*[column(c) for c in docs.columns])


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document's place, length and checksum in the corpus's token files."""
    return token_files_of(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near-duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_text),
    ("mix", mix_by_source),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``, each stage's result stored before the next."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
