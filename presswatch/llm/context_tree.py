"""Code length of texts under a context-tree-weighted byte model of the corpus.

Each byte is coded as eight binary decisions.  Its context is the bytes before
it, nearest first.  In every context, for every decision, the zeros and ones
counted over the training texts give a Krichevsky-Trofimov estimate;
context-tree weighting mixes the estimates of all depths, each weighted by how
well it codes the training texts.

The model is a table that grows with the corpus: every run of a context and a
byte that any text holds, with its probability.  Contexts that agree in their
nearest bytes form a tree of their own, so the tasks weigh such trees apart; only
what stands above them is worked out in one place.  Texts look frequent runs up
in memory and are joined with the table for all others.  The same pass that
counts runs counts words for a unigram baseline, which tells how much the model
gains.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField

from presswatch.llm.shared import remainder, small_batches, stored, with_text_columns
from presswatch.llm.words import WHITE_SPACE, Texts, chunks, sums_by_text, words

END = 0xFF  # closes every text; no UTF-8 text holds this byte

DEPTH = 5  # bytes of context
NEAR = 3  # contexts that agree in so many nearest bytes are weighed in one task

RUNS_AT_ONCE = 1 << 19  # weighed together, to bound memory

# Words with more than one in so many of all tokens, and runs with more than one
# in so many of all bytes, are looked up in memory; there can't be more of them
# than this.
FREQUENT_WORDS = 1 << 22
FREQUENT_RUNS = 1 << 22


def coded_bytes(texts: Texts) -> np.ndarray:
    """Each byte with its context: the bytes before it, nearest highest, then the
    byte.  The line feed after a text counts as its END, and so do the bytes before
    its start."""
    data = texts.data.copy()
    data[texts.bounds[1:] - 1] = END
    before = np.concatenate([np.full(DEPTH, END, np.uint8), data]).astype(np.int64)
    place = np.arange(len(data)) - np.repeat(texts.bounds[:-1], np.diff(texts.bounds))
    code = np.zeros(len(data), dtype=np.int64)
    for back in range(1, DEPTH + 1):
        code = code << 8 | np.where(place >= back, before[DEPTH - back : DEPTH - back + len(data)], END)
    return code << 8 | data


def _counted(values: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    if weights is None:
        return np.unique(values, return_counts=True)
    distinct, at = np.unique(values, return_inverse=True)
    return distinct, np.bincount(at, weights, len(distinct)).astype(np.int64)


class _Tally:
    """Counts by key, merged whenever many are waiting, so memory stays bounded."""

    def __init__(self, limit: int = 1 << 21):
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        self.waiting, self.limit = 0, limit

    def add(self, values: np.ndarray) -> None:
        self.parts.append(_counted(values))
        self.waiting += len(self.parts[-1][0])

    def take(self, all_: bool = False) -> tuple[np.ndarray, np.ndarray] | None:
        """Counts to hand on: everything at the end, or once merging no longer helps."""
        if not self.parts or not (all_ or self.waiting > self.limit):
            return None
        keys, n = _counted(np.concatenate([k for k, _ in self.parts]), np.concatenate([n for _, n in self.parts]))
        if not all_ and len(keys) < self.limit // 2:
            self.parts, self.waiting = [(keys, n)], len(keys)
            return None
        self.parts, self.waiting = [], 0
        return keys, n


def corpus_counts(docs: DataFrame, held_out: str = "held_out", text: str = "text") -> DataFrame:
    """Counts over all texts of ``docs``: ``kind`` 0 for words (``key``: hash), 1
    for bytes in context (``key``: context and byte), 2 for texts.  ``n`` counts
    training texts only; ``seen`` counts bytes in context in the others too."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned_words, learned, asked, n_texts = _Tally(), _Tally(), _Tally(), 0
        tallies = ((0, learned_words, 1), (1, learned, 1), (1, asked, 0))

        def rows(kind: int, keys: np.ndarray, n: np.ndarray, learns: int) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys.view(np.int64)), pa.array(n * learns), pa.array(n)], names=["kind", "key", "n", "seen"])

        for batch in batches:
            apart = batch.column(1)
            for runs, part in ((asked, batch.column(0).filter(apart)), (learned, batch.column(0).filter(pc.invert(apart)))):
                for lo, hi, texts in chunks(part):
                    runs.add(coded_bytes(texts))
                    if runs is learned:
                        n_texts += hi - lo
                        learned_words.add(words(texts, WHITE_SPACE).hash)
                    for kind, tally, learns in tallies:
                        if full := tally.take():
                            yield rows(kind, *full, learns)
        for kind, tally, learns in tallies:
            if rest := tally.take(all_=True):
                yield rows(kind, *rest, learns)
        if n_texts:
            yield rows(2, np.zeros(1, np.int64), np.array([n_texts]), 1)

    parts = small_batches(docs).select(F.col(text).cast("string"), held_out).mapInArrow(run, "kind int, key long, n long, seen long")
    return parts.groupBy("kind", "key").agg(F.sum("n").alias("n"), F.sum("seen").alias("seen"))


def _log_kt(counts: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Natural log of the KT probability of a sequence with these zeros and ones."""

    def log_gamma(x: np.ndarray) -> np.ndarray:  # Stirling's series, four steps up
        y = x + 4
        series = (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - (1 / y) ** 3 / 360
        return series - np.log(x * (x + 1) * (x + 2) * (x + 3))

    zeros, ones = counts
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0) - np.log(np.pi)


class Level(NamedTuple):
    """Decisions in all contexts of one depth.  ``path`` ascends: the decision (1,
    then the bits before it), then the context.  ``log_all`` is the log probability
    of the training texts under this context and all longer ones."""

    path: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_all: np.ndarray


def _deepest(runs: np.ndarray, n: np.ndarray, bit: int) -> tuple[Level, np.ndarray]:
    """The decisions on one bit of all bytes, and where each run's one stands."""
    path, at = np.unique(((1 << bit) | (runs & 255) >> (8 - bit)) << 8 * DEPTH | runs >> 8, return_inverse=True)
    one = runs >> (7 - bit) & 1
    zeros, ones = (np.bincount(at, n * (one == k), len(path)) for k in (0, 1))
    return Level(path, zeros, ones, _log_kt((zeros, ones))), at


def _weighed(level: Level, steps: int) -> tuple[list[Level], list[np.ndarray]]:
    """``level`` and so many levels of shorter contexts, and for each but the last
    where its contexts' parents stand in the next."""
    levels, parents = [level], []
    for _ in range(steps):
        path, parent = np.unique(levels[-1].path >> 8, return_inverse=True)
        zeros, ones, split = (np.bincount(parent, x, len(path)) for x in levels[-1][1:])
        levels.append(Level(path, zeros, ones, np.logaddexp(_log_kt((zeros, ones)), split) - np.log(2)))
        parents.append(parent)
    return levels, parents


def _mixed(level: Level, above: np.ndarray) -> np.ndarray:
    """What longer contexts build on: the part of the mixture settled so far, the
    weight left, and the probability of a one.  ``above`` has the same of each
    context's parent, whose mixture stands at a decision that was never met."""
    settled, left, mix = above
    n = level.zeros + level.ones
    own = (level.ones + 0.5) / (n + 1)
    share = np.where(n > 0, np.exp(_log_kt((level.zeros, level.ones)) - np.log(2) - level.log_all), 0.0)
    return np.stack([settled + left * share * own, left * (1 - share), np.where(n > 0, settled + left * own, mix)])


def _whole_trees(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Columns of rows sorted by the first, their key, many rows at a time, parted
    only where the NEAR bytes change."""
    waiting, held, limit = [], 0, RUNS_AT_ONCE
    for batch in batches:
        waiting.append(np.stack([c.to_numpy() for c in batch.columns]))
        held += batch.num_rows
        if held >= limit:
            rows = np.concatenate(waiting, axis=1)
            near = rows[0] >> 8 * (DEPTH - NEAR + 1)
            cut = np.searchsorted(near, near[-1])
            if cut:
                yield rows[:, :cut]
            waiting, held = [rows[:, cut:]], len(near) - cut
            limit = max(RUNS_AT_ONCE, 2 * held)
    if held:
        yield np.concatenate(waiting, axis=1)


def run_scores(runs: DataFrame) -> DataFrame:
    """log10 probability (``log_p``) of the last byte of each run, given its context.

    ``runs`` has each ``key`` once, with ``n``, how often the training texts hold it;
    0 for one that is only asked for.  ``seen`` is kept.
    """
    dealt = runs.select("key", "n", "seen").repartition(F.shiftright("key", 8 * (DEPTH - NEAR + 1))).sortWithinPartitions("key")

    def near_levels(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, n in _whole_trees(batches):
            for bit in range(8):
                level = _weighed(_deepest(keys, n, bit)[0], DEPTH - NEAR)[0][-1]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in level], names=list(Level._fields))

    # At most one row for each decision after NEAR bytes, however large the corpus is.
    near = dealt.select("key", "n").mapInArrow(near_levels, "path long, zeros double, ones double, log_all double").toArrow().sort_by("path")
    levels, parents = _weighed(Level(*(near[c].to_numpy() for c in Level._fields)), NEAR)
    state = np.array([[0.0], [1.0], [0.5]])
    for level, parent in zip(levels[::-1], [np.zeros(len(levels[-1].path), np.int64), *parents[::-1]]):
        state = _mixed(level, state[:, parent])
    shared = runs.sparkSession.sparkContext.broadcast((levels[0].path, state))

    def scores(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths, states = shared.value
        for keys, n, seen in _whole_trees(batches):
            log_p = np.zeros(len(keys))
            for bit in range(8):
                deepest, at = _deepest(keys, n, bit)
                levels_, parents_ = _weighed(deepest, DEPTH - NEAR)
                here = states[:, np.searchsorted(paths, levels_[-1].path)]
                for level, parent in zip(levels_[-2::-1], parents_[::-1]):
                    here = _mixed(level, here[:, parent])
                one = here[2][at]
                log_p += np.log10(np.where(keys >> (7 - bit) & 1, one, 1 - one))
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(seen), pa.array(log_p)], names=["key", "seen", "log_p"])

    return dealt.mapInArrow(scores, "key long, seen long, log_p double")


def _sorted_by_key(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The two columns of ``rows``, ordered by the first."""
    found = rows.toArrow()
    keys, values = (found.column(k).to_numpy() for k in (0, 1))
    order = np.argsort(keys)
    return keys[order], values[order]


def _looked_up(table: tuple[np.ndarray, np.ndarray], own: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Of each text: how many of its keys ``table`` holds, the sum of their values,
    and the other keys."""
    keys, values = table
    distinct, which = np.unique(own, return_inverse=True)
    at = np.minimum(np.searchsorted(keys, distinct), max(0, len(keys) - 1))
    found = keys[at] == distinct if len(keys) else np.zeros(len(distinct), dtype=bool)
    value = np.where(found, values[at], 0.0) if len(keys) else np.zeros(len(distinct))
    known = found[which]
    n = sums_by_text(known.astype(np.int64), bounds)
    rest = np.concatenate([[0], np.cumsum(np.diff(bounds) - n)]).astype(np.int32)
    return n, sums_by_text(value[which], bounds), pa.ListArray.from_arrays(pa.array(rest), pa.array(own[~known]))


def score_texts(docs: DataFrame, held_out: Column, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Every document's log10 probability, under the byte model and by word counts.

    Learns from the rows where ``held_out`` is false and scores all rows.
    Returns ``key``, ``held_out``, ``n_tokens`` (words and one end), ``n_known``
    (those met in training), ``train_tokens``, ``base_score`` (add-one unigram
    model), ``score`` (context-tree model) and ``bits_per_byte``.

    A NULL text is an empty one: only its end is scored.  Repeated rows are each
    counted and each scored.  Without training rows every byte has probability
    1/256 and no token is known.  Other columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("key"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text).cast("string").alias("text"))
    counts = stored(corpus_counts(rows), "corpus-counts")
    word_counts = counts.where("kind = 0")
    n_texts = (counts.where("kind = 2").agg(F.sum("n")).first()[0]) or 0
    n_words, distinct = word_counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    tokens, vocabulary = n_words + n_texts, distinct + (n_texts > 0)
    runs = stored(run_scores(counts.where("kind = 1")), "run-scores")
    n_bytes = runs.agg(F.sum("seen")).first()[0] or 0
    frequent_runs = _sorted_by_key(runs.where(F.col("seen").cast("double") * FREQUENT_RUNS > n_bytes).select("key", "log_p"))
    frequent_words = _sorted_by_key(word_counts.where(F.col("n").cast("double") * FREQUENT_WORDS > tokens).select("key", F.log10(F.col("n") + 1.0)))
    lookup = spark.sparkContext.broadcast((frequent_words, frequent_runs))
    end_score = float(np.log10(n_texts + 1.0))

    def compute(texts: Texts) -> list:
        w = words(texts, WHITE_SPACE)
        n, gain, rare_words = _looked_up(lookup.value[0], w.hash.view(np.int64), w.first)
        _, score, rare_runs = _looked_up(lookup.value[1], coded_bytes(texts), texts.bounds)
        return [w.counts().astype(np.int64), n, gain, rare_words, score, rare_runs, np.diff(texts.bounds)]

    fields = [
        StructField("n_words", LongType()),
        StructField("n_frequent", LongType()),
        StructField("gain", DoubleType()),
        StructField("rare_words", ArrayType(LongType())),
        StructField("run_score", DoubleType()),
        StructField("rare_runs", ArrayType(LongType())),
        StructField("n_bytes", LongType()),
    ]
    scored = stored(with_text_columns(rows.withColumn("row_id", F.monotonically_increasing_id()), fields, compute, keep=["row_id", "key", "held_out"]), "scored-texts")
    of_words = scored.select("row_id", F.explode("rare_words").alias("key")).join(word_counts, "key")
    of_runs = scored.select("row_id", F.explode("rare_runs").alias("key")).join(runs, "key")
    rare = (
        of_words.select("row_id", F.lit(1).alias("known"), F.log10(F.col("n") + 1.0).alias("gain"), F.lit(0.0).alias("log_p"))
        .union(of_runs.select("row_id", F.lit(0), F.lit(0.0), "log_p"))
        .groupBy("row_id")
        .agg(F.sum("known").alias("n_rare"), F.sum("gain").alias("rare_gain"), F.sum("log_p").alias("rare_score"))
    )
    n_tokens = F.col("n_words") + 1
    score = F.col("run_score") + F.coalesce("rare_score", F.lit(0.0))
    return scored.drop("rare_words", "rare_runs").join(rare, "row_id", "left").select(
        F.col("key").alias(key),
        "held_out",
        n_tokens.alias("n_tokens"),
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0)) + int(n_texts > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("gain") + F.coalesce("rare_gain", F.lit(0.0)) + end_score - n_tokens * float(np.log10(tokens + vocabulary + 1.0))).alias("base_score"),
        score.alias("score"),
        (-score / float(np.log10(2)) / F.col("n_bytes")).alias("bits_per_byte"),
    )


def score_texts_job(spark, tables_dir: str) -> DataFrame:
    """Score every document, holding out one in seven by its id."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return score_texts(docs, remainder(F.col("doc_id"), 7) == 2)
