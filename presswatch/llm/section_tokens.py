"""Tokens of each section of a document, from one encoding of the whole document.

Encoding sections apart would change the ids at their borders.  Instead each
document is encoded once; every token covers a span of the text, and an interval
join gives it to the section that holds its first byte.  So a token that crosses
a border counts for the section where it begins, and a document's sections add
up to its tokens.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from presswatch.llm.encoder import Encoder, tokenizer_file
from presswatch.llm.shared import column, with_text_columns
from presswatch.llm.words import Texts

LINE_FEED = 0x0A
NOT_FOLLOWING = 0x80  # marks a byte that begins a character, under the mask 0xC0

SECTION = StructType([StructField("start_char", LongType()), StructField("end_char", LongType()), StructField("n_tokens", LongType())])


def count_section_tokens(docs: DataFrame, fields: Sequence[str] = ("text",), tokenizer: str | None = None, key: str = "doc_id") -> DataFrame:
    """Tokens of every line of every document.

    A document is its ``fields`` in order, one under the other.  A section is a
    line with its line feed.  Returns a row for each section: ``key``, ``field``
    (its name), ``section`` (from 0 in its field), ``start_char`` and ``end_char``
    (in the field's text) and ``n_tokens``.  A section may have none, if a token
    from the section before covers it.

    A NULL or empty field has one empty section without tokens.  Repeated rows
    are each counted.  Other columns are ignored.
    """
    with open(tokenizer_file(tokenizer), encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def compute(texts: Texts) -> list:
        encoder = Encoder.get(shared.value)
        ids, first = encoder.encode(texts)
        covers = encoder.token_bytes[ids]
        # each text's tokens cover its bytes, but for the line feed that closes it in the buffer
        token_start = np.cumsum(covers) - covers + np.repeat(np.arange(len(texts)), np.diff(first))
        data = texts.data
        borders = np.union1d(np.flatnonzero(data == LINE_FEED) + 1, texts.bounds)
        n = np.diff(np.searchsorted(token_start, borders))
        chars = np.concatenate([[0], np.cumsum((data & 0xC0) != NOT_FOLLOWING)])
        sections = np.searchsorted(borders, texts.bounds)
        base = np.repeat(chars[texts.bounds[:-1]], np.diff(sections))
        start, end = chars[borders[:-1]] - base, chars[borders[1:]] - base
        end[sections[1:] - 1] -= 1  # the closing line feed isn't text
        spans = pa.StructArray.from_arrays([pa.array(x.astype(np.int64)) for x in (start, end, n)], names=SECTION.names)
        return [pa.ListArray.from_arrays(pa.array(sections.astype(np.int32)), spans)]

    texts = [F.coalesce(column(c).cast("string"), F.lit("")) for c in fields]
    lines = [F.length(F.regexp_replace(t, "[^\n]", "")) + 1 for t in texts]
    rows = docs.select(column(key).alias("key"), F.concat_ws("\n", *texts).alias("text"), F.array(*lines).alias("lines"), F.array(*[F.length(t) + 1 for t in texts]).alias("lengths"))
    found = with_text_columns(rows, [StructField("sections", ArrayType(SECTION))], compute, keep=["key", "lines", "lengths"])
    each = found.select("key", "lines", "lengths", F.posexplode("sections").alias("at", "s"))
    if len(fields) == 1:
        place = each.select("key", F.lit(fields[0]).alias("field"), F.col("at").alias("section"), F.lit(0).alias("before"), "s")
    else:
        ends = F.transform("lines", lambda _, k: F.aggregate(F.slice("lines", 1, k + 1), F.lit(0), lambda a, x: a + x))
        number = F.size(F.filter(ends, lambda e: e <= F.col("at")))

        def total(of: str) -> Column:
            return F.aggregate(F.slice(of, 1, F.col("number")), F.lit(0), lambda a, x: a + x)

        place = each.withColumn("number", number).select(
            "key",
            F.element_at(F.array(*map(F.lit, fields)), F.col("number") + 1).alias("field"),
            (F.col("at") - total("lines")).alias("section"),
            total("lengths").alias("before"),
            "s",
        )
    return place.select(F.col("key").alias(key), "field", "section", (F.col("s.start_char") - F.col("before")).alias("start_char"), (F.col("s.end_char") - F.col("before")).alias("end_char"), "s.n_tokens")


def section_tokens_job(spark, tables_dir: str) -> DataFrame:
    """Tokens of every line of every document."""
    return count_section_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"))
