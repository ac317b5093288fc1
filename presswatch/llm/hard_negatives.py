"""Hard negatives: for an anchor and a row like it, rows of other labels that score nearly as high.

Vectors are whole numbers, so scores are exact and the same everywhere.  Anchors are
taken in blocks that fit in memory; each task multiplies tiles of the candidates it
reads with a block by Strassen's method, and keeps only the best few rows of each
anchor.  These short lists are merged between tiles, then between tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presswatch.llm.shared import column, shared_path, stored

SCALE = 256
POSITIVES, NEGATIVES = 5, 3
WINDOW = (50, 95)  # a negative's score, in hundredths of the positive's

ANCHORS_AT_ONCE = 1 << 14
ANCHOR_ROWS, CANDIDATE_ROWS = 1 << 10, 1 << 12  # of a tile
LEAF = 32  # matrices with a side up to this are multiplied directly

NONE = np.iinfo(np.int64).min  # below all scores
PAIRS = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two int64 matrices, modulo 2**64 and so exact where it fits.

    Strassen's recursion: seven products of halves instead of eight, on matrices
    padded with zeros.  The innermost products go through floating point only if no
    sum in them can reach 2**53, below which doubles hold every whole number.
    """
    levels = max(0, int(np.ceil(np.log2(max(1, min(*a.shape, b.shape[1])) / LEAF))))
    step = 1 << levels
    (n, d), m = a.shape, b.shape[1]
    a, b = (np.pad(x, [(0, -s % step) for s in x.shape]) for x in (a, b))
    # Each level adds halves, which can double their values.
    largest = float(np.abs(a.astype(float)).max(initial=0)) * float(np.abs(b.astype(float)).max(initial=0)) * d * 4.0**levels
    exact = largest < 2.0**53

    def product(x: np.ndarray, y: np.ndarray, depth: int) -> np.ndarray:
        if depth == 0:
            return (x.astype(float) @ y.astype(float)).astype(np.int64) if exact else x @ y
        (i, k), j = (s // 2 for s in x.shape), y.shape[1] // 2
        x11, x12, x21, x22 = x[:i, :k], x[:i, k:], x[i:, :k], x[i:, k:]
        y11, y12, y21, y22 = y[:k, :j], y[:k, j:], y[k:, :j], y[k:, j:]
        m1 = product(x11 + x22, y11 + y22, depth - 1)
        m2 = product(x21 + x22, y11, depth - 1)
        m3 = product(x11, y12 - y22, depth - 1)
        m4 = product(x22, y21 - y11, depth - 1)
        m5 = product(x11 + x12, y22, depth - 1)
        m6 = product(x21 - x11, y11 + y12, depth - 1)
        m7 = product(x12 - x22, y21 + y22, depth - 1)
        out = np.empty((2 * i, 2 * j), dtype=np.int64)
        out[:i, :j], out[:i, j:], out[i:, :j], out[i:, j:] = m1 + m4 - m5 + m7, m3 + m5, m2 + m4, m1 - m2 + m3 + m6
        return out

    return product(a, b, levels)[:n, :m]


class Best:
    """The best few rows of each list: the highest scores, of equal ones the smallest
    ids.  Lists merge in any order."""

    def __init__(self, lists: int, size: int):
        self.score = np.full((lists, size), NONE)
        self.id = np.full((lists, size), np.iinfo(np.int64).max)

    def add(self, lists: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge in a matrix of ``scores``, one row for each of ``lists``; columns
        stand in order of their ``ids``.  NONE marks what doesn't count."""
        hopeful = (scores > NONE) & (scores >= self.score[lists, -1:])
        some = np.flatnonzero(hopeful.any(axis=1))
        lists, scores, row = lists[some], np.where(hopeful[some], scores[some], NONE), np.arange(len(some))
        found_score, found_id = [self.score[lists]], [self.id[lists]]
        for _ in range(min(self.score.shape[1], scores.shape[1])):
            at = scores.argmax(axis=1)  # the first of equal scores
            found_score.append(scores[row, at][:, None])
            found_id.append(np.where(found_score[-1] > NONE, ids[at][:, None], np.iinfo(np.int64).max))
            scores[row, at] = NONE
        score, id_ = np.hstack(found_score), np.hstack(found_id)
        order = np.lexsort((id_, ~score), axis=1)[:, : self.score.shape[1]]  # ~ turns the order without overflow
        self.score[lists], self.id[lists] = np.take_along_axis(score, order, 1), np.take_along_axis(id_, order, 1)

    def rows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number of the list, id and score of all rows kept."""
        at = np.nonzero(self.score > NONE)
        return at[0], self.id[at], self.score[at]


def _matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` numbers; shorter ones end in zeros."""
    offsets, values = vectors.offsets.to_numpy(), vectors.values.to_numpy()
    out = np.zeros((len(vectors), width), dtype=np.int64)
    size = np.minimum(np.diff(offsets), width)
    row = np.repeat(np.arange(len(vectors)), size)
    place = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
    out[row, place] = values[offsets[:-1][row] + place]
    return out


def _tiles(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids (ascending), labels and vectors of the candidates read, a tile at a time."""
    for batch in batches:
        for lo in range(0, batch.num_rows, CANDIDATE_ROWS):
            part = batch.slice(lo, CANDIDATE_ROWS)
            order = np.argsort(part["id"].to_numpy())
            yield part["id"].to_numpy()[order], part["label"].to_numpy()[order], _matrix(part["vector"], width)[order]


def _mined(points: DataFrame, anchors: pa.Table, positives: int, negatives: int, window: tuple[int, int]) -> DataFrame:
    """``PAIRS`` of a block of anchors, from two passes over all candidates."""
    context = points.sparkSession.sparkContext
    anchors = anchors.sort_by("id").combine_chunks()
    vectors = anchors["vector"].combine_chunks()
    width = int(np.diff(vectors.offsets.to_numpy()).max(initial=1))
    block = context.broadcast((anchors["id"].to_numpy(), anchors["label"].to_numpy(), _matrix(vectors, width)))

    def like(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        id_, label, vector = block.value
        best = Best(len(id_), positives)
        for ids, labels, candidates in _tiles(batches, width):
            for each in np.unique(labels):
                mine, theirs = np.flatnonzero(label == each), np.flatnonzero(labels == each)
                for lo in range(0, len(mine), ANCHOR_ROWS):
                    rows = mine[lo : lo + ANCHOR_ROWS]
                    scores = multiply(vector[rows], candidates[theirs].T)
                    scores[id_[rows][:, None] == ids[theirs]] = NONE  # the anchor itself
                    best.add(rows, scores, ids[theirs])
        row, found, score = best.rows()
        yield pa.RecordBatch.from_arrays([pa.array(id_[row]), pa.array(found), pa.array(score)], names=["anchor_id", "positive_id", "positive_score"])

    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id"))
    found = points.mapInArrow(like, "anchor_id long, positive_id long, positive_score long").withColumn("place", place).where(F.col("place") <= positives)
    pairs = found.toArrow().sort_by([("anchor_id", "ascending"), ("place", "ascending")])
    sought = context.broadcast(tuple(pairs[c].to_numpy() for c in ("anchor_id", "positive_id", "positive_score")))

    def unlike(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        id_, label, vector = block.value
        anchor, positive, high = sought.value
        row = np.searchsorted(id_, anchor)
        whole, rest = high // 100, high % 100
        least, most = whole * window[0] - (-rest * window[0] // 100), whole * window[1] + rest * window[1] // 100
        best = Best(len(anchor), negatives)
        first = np.searchsorted(row, np.arange(0, len(id_) + ANCHOR_ROWS, ANCHOR_ROWS))
        for ids, labels, candidates in _tiles(batches, width):
            for lo, (begin, end) in zip(range(0, len(id_), ANCHOR_ROWS), zip(first, first[1:])):
                scores = multiply(vector[lo : lo + ANCHOR_ROWS], candidates.T)
                scores[label[lo : lo + ANCHOR_ROWS][:, None] == labels] = NONE
                nth = np.arange(begin, end) - np.searchsorted(row, row[begin:end])
                for k in range(positives):  # one list of each anchor at a time
                    lists = begin + np.flatnonzero(nth == k)
                    near = scores[row[lists] - lo]
                    near[(near < least[lists][:, None]) | (near > most[lists][:, None])] = NONE
                    best.add(lists, near, ids)
        at, found, score = best.rows()
        columns = [anchor[at], positive[at], high[at], found, score]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    found = points.mapInArrow(unlike, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return found.withColumn("rank", rank).where(F.col("rank") <= negatives).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    key: str = "vec_id",
    label: str = "label",
    vector: str = "embedding",
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    window: tuple[int, int] = WINDOW,
) -> DataFrame:
    """``PAIRS``: for each anchor and each of its ``positives`` highest-scoring rows of
    the same label, the ``negatives`` highest-scoring rows of other labels within
    ``window``, from rank 1.

    A component x counts as ``floor(SCALE * x)``; a score is the inner product, and of
    equal scores the smaller key comes first.  Scores are exact as long as they fit in
    a long.  Rows without a key, a label or a vector, or with a component that is NULL
    or not finite, take no part.  Of rows that share a key, the one with the smallest
    label and vector counts.  Shorter vectors count as ending in zeros.  Without
    anchors, or with none that has a positive and a negative, nothing is returned.
    Other columns are ignored.
    """
    spark = rows.sparkSession
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN counts as larger
    chosen = rows.select(column(key).cast("long").alias("id"), column(label).cast("long").alias("label"), column(vector).cast("array<double>").alias("vector"), is_anchor.alias("anchor"))
    chosen = chosen.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()).where(finite)
    whole = F.transform("vector", lambda x: F.floor(x * SCALE)).alias("vector")
    points = chosen.select("id", F.struct("label", whole, "anchor").alias("row")).groupBy("id").agg(F.min("row").alias("row"))
    points = stored(points.select("id", "row.*"), "vectors")

    anchors = points.where("anchor").drop("anchor")
    blocks = -(-anchors.count() // ANCHORS_AT_ONCE)
    path = shared_path(spark, "hard-negatives")
    spark.createDataFrame([], PAIRS).write.parquet(path)
    for block in range(blocks):
        part = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow()
        if part.num_rows:
            _mined(points.drop("anchor"), part, positives, negatives, window).write.mode("append").parquet(path)
    return spark.read.schema(PAIRS).parquet(path)
