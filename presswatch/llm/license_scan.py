"""Licences that documents mention, found by ordered signature rules.

A text is searched only with the rules of whose words it contains one.  Where detections
overlap, one within another is dropped; of two that overlap in part, or cover the
same words, the one whose rule stands first remains.

Each word of a searched text carries its number, so a match tells by itself where it
stands, and the time taken grows with the text's length however many matches it has.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presswatch.llm.license_signatures import RULES
from presswatch.llm.shared import column, parts_with_text

BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def parse_rules(rules: str = RULES) -> list[tuple[str, str, str]]:
    """Label, words (parted by spaces) and pattern of each rule, in order."""
    return [tuple(part.strip() for part in line.split("|", 2)) for line in rules.strip().splitlines()]


def numbered_words(text: Column) -> Column:
    """The text's words, A-Z in lower case: ``0~first 1~second``, with a space before and after."""
    words = F.split(F.trim(F.regexp_replace(F.translate(text, UPPER, LOWER), NOT_WORD, " ")), " ")
    return F.concat(F.lit(" "), F.array_join(F.transform(words, lambda word, n: F.concat(n.cast("string"), F.lit("~"), word)), " "), F.lit(" "))


NUMBER = "[0-9]+~"


def numbered_pattern(pattern: str) -> str:
    """A pattern over words parted by spaces as one over ``numbered_words``."""
    return f" {NUMBER}(?:" + re.sub(r" (\??)", lambda m: f"(?: {NUMBER})?" if m[1] else f" {NUMBER}", pattern) + ")(?= )"


def _matches(numbered: Column, pattern: Column) -> Column:
    return F.regexp_extract_all(numbered, pattern, F.lit(0))


def _first_number(match: Column) -> Column:
    return F.substring_index(F.ltrim(match), "~", 1).cast("int")


def _words_of(match: Column) -> Column:
    """The words matched, each with a space before."""
    return F.regexp_replace(match, NUMBER, "")


def scan_licenses(docs: DataFrame, rules: str = RULES, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``keep`` (all columns if None) with the licences each whole text mentions.

    Adds ``n_words``; ``n_base``, ``first_word`` and ``last_word`` (how often one of
    BASE_PHRASES stands in the text, and the first word of the first and last such
    place, else NULL); ``base_labels``; ``labels`` (those and the rules' ones, both
    distinct, sorted and joined by commas); and ``score``, which is 0 without a
    detection and nears 1 with the length of the longest.  Columns of these names
    are replaced.  A NULL or empty text has no words.  Repeated rows get equal
    results.  Each row is worked out by itself, so none needs a shuffle.
    """
    added = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
    kept = [c for c in (docs.columns if keep is None else keep) if c not in added]
    signatures = [{"rank": n, "label": label, "words": words.split(), "pattern": numbered_pattern(pattern)} for n, (label, words, pattern) in enumerate(parse_rules(rules))]
    table = F.from_json(F.lit(json.dumps(signatures)), "array<struct<rank:int,label:string,words:array<string>,pattern:string>>")
    keywords = F.split(F.lit(" ".join(sorted({"license", *(word for rule in signatures for word in rule["words"])}))), " ")

    rows = docs.select(F.struct(*[column(c) for c in kept], F.lit(True).alias("_row")).alias("row"), F.coalesce(column(text).cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumn("words", F.split(F.lower("text"), NOT_WORD))
    rows = rows.select("row", "text", parts_with_text(F.col("words")).alias("n_words"), F.array_intersect("words", keywords).alias("present"))
    rows = rows.withColumn("numbered", F.when(F.size("present") > 0, numbered_words(F.col("text"))))

    numbered = F.col("numbered")
    used = F.filter(table, lambda rule: F.arrays_overlap(F.col("present"), rule["words"]))

    def detections(rule: Column) -> Column:
        def place(match: Column) -> Column:
            last = _first_number(F.substring_index(match, " ", -1))
            return F.struct(_first_number(match).alias("at"), (-1 - last).alias("less_end"), rule["rank"].alias("rank"), F.length(_words_of(match)).alias("length"), rule["label"].alias("label"))

        return F.transform(_matches(numbered, rule["pattern"]), place)

    # From the left, the longest first.  ``last`` is the newest detection still open to a better one.
    start = F.struct(F.lit(0).alias("end"), F.lit(-1).alias("rank"), F.lit(0).alias("longest"), F.lit("").alias("last"), F.array().cast("array<string>").alias("labels"))

    def resolve(state: Column, found: Column) -> Column:
        end, apart = -found["less_end"], found["at"] >= state["end"]
        dropped = (end <= state["end"]) | (~apart & (found["rank"] > state["rank"]))
        labels = F.when(apart, F.array_union(state["labels"], F.array(state["last"]))).otherwise(state["labels"])
        longest = F.greatest(state["longest"], found["length"])
        kept_ = F.struct(end.alias("end"), found["rank"].alias("rank"), longest.alias("longest"), found["label"].alias("last"), labels.alias("labels"))
        return F.when(dropped, state).otherwise(kept_)

    def labels_of(state: Column) -> Column:
        return F.struct(state["longest"].alias("longest"), F.array_remove(F.array_union(state["labels"], F.array(state["last"])), "").alias("labels"))

    rows = rows.withColumn("base", F.when(F.array_contains("present", "license"), _matches(numbered, F.lit(numbered_pattern("|".join(BASE_PHRASES))))))
    rows = rows.withColumn("found", F.when(numbered.isNotNull(), F.aggregate(F.array_sort(F.flatten(F.transform(used, detections))), start, resolve, labels_of)))
    phrases = F.create_map(*[F.lit(x) for phrase, label in BASE_PHRASES.items() for x in (f" {phrase}", label)])
    labels_found = F.transform("base", lambda match: F.element_at(phrases, _words_of(match)))
    rows = rows.withColumn("base_labels", F.coalesce(F.array_sort(F.array_distinct(labels_found)), F.array().cast("array<string>")))
    own = F.coalesce(F.col("found.labels"), F.array().cast("array<string>"))
    longest = F.coalesce("found.longest", F.lit(0))
    return rows.select(
        *[F.col("row")[c].alias(c) for c in kept],
        "n_words",
        F.greatest(F.coalesce(F.size("base"), F.lit(0)), F.lit(0)).cast("long").alias("n_base"),
        _first_number(F.get("base", F.lit(0))).cast("long").alias("first_word"),
        _first_number(F.get("base", F.size("base") - 1)).cast("long").alias("last_word"),
        F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base_labels", own)), ",").alias("labels"),
        (longest / (longest + 10)).alias("score"),
    )


def scan_licenses_job(spark, tables_dir: str) -> DataFrame:
    """Licences mentioned in all documents."""
    return scan_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"), keep=["doc_id"])
