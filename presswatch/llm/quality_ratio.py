"""Which documents read like a trusted sample, by hashed word n-grams.

Words and pairs of words are hashed into a fixed number of buckets.  Two
multinomials over the buckets are counted: one over documents labelled good, one
over the whole corpus.  A document's score is the mean log ratio of the two over
its n-grams, and every document scoring at or above one threshold is kept.  The
threshold is the one that best parts good from bad labelled documents that
weren't counted as trusted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField

from presswatch.llm.shared import column, small_batches, with_text_columns
from presswatch.llm.words import WHITE_SPACE, Texts, Words, chunks, mixed, span_hashes, sums_by_text, windows, words

BUCKETS = 1 << 16
LABELLED = 20_000  # labelled documents of each kind that are learned from, at most about
CALIBRATION_SHARE = 3  # one in so many of them only sets the threshold
PRIOR = 3.0  # counts added to a bucket's expected and own ones, so that rare n-grams weigh little

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True


def buckets_of(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and of all pairs of words, and each text's bounds."""
    pair_first, pairs = windows(found, 2)
    single = (found.hash >> np.uint64(48)).astype(np.int64)
    double = (mixed(pairs) >> np.uint64(48)).astype(np.int64)
    at = np.searchsorted(pair_first, found.first)
    out = np.concatenate([single, double])
    order = np.argsort(np.concatenate([found.rows(), np.repeat(np.arange(len(at) - 1), np.diff(at))]), kind="stable")
    return out[order], found.first + at


def bucket_counts(docs: DataFrame) -> DataFrame:
    """``bucket``, ``corpus`` and ``trusted``: its n-grams in all texts of ``docs``
    and in those where ``trusted`` is true."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), dtype=np.int64)
        for batch in batches:
            trusted = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for lo, hi, texts in chunks(batch.column(0)):
                buckets, bounds = buckets_of(words(texts, WHITE_SPACE, lower=False))
                counts[0] += np.bincount(buckets, minlength=BUCKETS)
                counts[1] += np.bincount(buckets[np.repeat(trusted[lo:hi], np.diff(bounds))], minlength=BUCKETS)
        seen = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[0][seen]), pa.array(counts[1][seen])], names=["bucket", "corpus", "trusted"])

    parts = small_batches(docs).select("text", "trusted").mapInArrow(run, "bucket long, corpus long, trusted long")
    return parts.groupBy("bucket").agg(F.sum("corpus").alias("corpus"), F.sum("trusted").alias("trusted"))


def _mean_ratio(ratios: np.ndarray, found: Words) -> np.ndarray:
    buckets, bounds = buckets_of(found)
    return sums_by_text(ratios[buckets], bounds) / np.maximum(np.diff(bounds), 1)


def best_threshold(good: np.ndarray, bad: np.ndarray) -> float:
    """The score that parts the two best: the smallest sum of the share of good
    ones below it and of bad ones not below it.  Halfway to the next score, so that
    it doesn't hang on one document.  With no bad ones, or no good ones, all pass."""
    if not len(good) or not len(bad):
        return -np.inf
    scores = np.unique(np.concatenate([good, bad]))
    lost = np.searchsorted(np.sort(good), scores) / len(good)
    let_in = 1 - np.searchsorted(np.sort(bad), scores) / len(bad)
    best = int(np.argmin(lost + let_in))
    return float(scores[best] + scores[best - 1]) / 2 if best else -np.inf


def describe(texts: Texts, found: Words) -> list[np.ndarray]:
    """Of each text: characters in words, symbols, lines with a word that repeat an
    earlier line, and words in a run of three that the text has twice or more."""
    data = texts.data
    chars = sums_by_text((((data & 0xC0) != 0x80) & ~WHITE_SPACE[data]).astype(np.int64), texts.bounds)
    symbols = sums_by_text(_SYMBOL[data].astype(np.int64), texts.bounds)

    end = np.flatnonzero(data == 0x0A)
    start = np.concatenate([[0], end[:-1] + 1])
    with_word = np.searchsorted(found.start, end) > np.searchsorted(found.start, start)
    start, end = start[with_word], end[with_word]
    row = np.searchsorted(texts.bounds, start, side="right") - 1
    _, first = np.unique(mixed(span_hashes(data, start, end) + row.astype(np.uint64)), return_index=True)
    repeats = np.ones(len(start), dtype=np.int64)
    repeats[first] = 0
    dup_lines = np.bincount(row, repeats, len(texts)).astype(np.int64)

    at, runs = windows(found, 3)
    row = np.searchsorted(found.first, at, side="right") - 1
    _, which, times = np.unique(mixed(runs + row.astype(np.uint64)), return_inverse=True, return_counts=True)
    again = at[times[which] > 1]
    covered = np.zeros(len(found.hash), dtype=np.int64)
    for k in range(3):
        covered[again + k] = 1
    return [chars, symbols, dup_lines, sums_by_text(covered, found.first)]


def judge_quality(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", keep: list[str] | None = None) -> DataFrame:
    """``keep`` (all columns if None) with counts, a score and a verdict.

    ``labels`` (``key``, ``quality`` 1 or 0) names good and bad documents; about
    LABELLED of each, chosen by a hash of the key, are learned from.  Adds
    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (too few words, or too many repeated),
    ``score`` and ``kept``; columns of these names are replaced.

    A NULL or empty text has no words, score 0, and isn't kept.  Documents labelled
    twice count by their best label; labels that are NULL are ignored.  Without
    labels of both kinds the score keeps every document that the counts keep.
    """
    spark = docs.sparkSession
    known = labels.where("quality IN (0, 1)").groupBy(column(key).alias("key")).agg((F.max("quality") == 1).alias("good")).where("key IS NOT NULL")
    sizes = {r["good"]: r["count"] for r in known.groupBy("good").count().collect()}
    share = F.when(F.col("good"), LABELLED / max(1, sizes.get(True, 0))).otherwise(LABELLED / max(1, sizes.get(False, 0)))
    sample = known.where(F.pmod(F.xxhash64("key"), F.lit(1 << 30)) < share * (1 << 30))
    sample = sample.withColumn("calibrates", F.pmod(F.hash("key"), F.lit(CALIBRATION_SHARE)) == 0)
    labelled = docs.select(column(key).alias("key"), column(text).cast("string").alias("text")).join(F.broadcast(sample), "key", "left")

    counts = bucket_counts(labelled.select("text", F.coalesce(F.col("good") & ~F.col("calibrates"), F.lit(False)).alias("trusted"))).toArrow()
    at, corpus, trusted = (counts[c].to_numpy() for c in ("bucket", "corpus", "trusted"))
    log = np.zeros(BUCKETS)  # of a bucket's share in the trusted multinomial over its share in the corpus
    if trusted.any():
        log[at] = np.log((trusted + PRIOR) / (corpus * (trusted.sum() / corpus.sum()) + PRIOR))
    ratios = spark.sparkContext.broadcast(log)

    def score_only(texts: Texts) -> list:
        return [_mean_ratio(ratios.value, words(texts, WHITE_SPACE, lower=False))]

    scored = with_text_columns(labelled.where("calibrates"), [StructField("score", DoubleType())], score_only, keep=["good"]).toArrow()
    good = scored["good"].to_numpy().astype(bool)
    threshold = best_threshold(scored["score"].to_numpy()[good], scored["score"].to_numpy()[~good])

    def compute(texts: Texts) -> list:
        found = words(texts, WHITE_SPACE, lower=False)
        n = found.counts().astype(np.int64)
        chars, symbols, dup_lines, repeated = describe(texts, found)
        failed = (n < MIN_WORDS) | (100 * repeated > MAX_REPEAT_PERCENT * n)
        score = _mean_ratio(ratios.value, found)
        return [n, chars, symbols, dup_lines, repeated, failed, score, ~failed & (score >= threshold)]

    fields = [StructField(c, LongType()) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    fields += [StructField("base_failed", BooleanType()), StructField("score", DoubleType()), StructField("kept", BooleanType())]
    return with_text_columns(docs, fields, compute, text, keep)


def judge_quality_job(spark, tables_dir: str) -> DataFrame:
    """Counts and a quality verdict for every document."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "labels"))
    return judge_quality(docs, labels, keep=["doc_id"])
