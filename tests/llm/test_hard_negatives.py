"""Hard negatives against scoring every pair by hand."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from presswatch.llm import hard_negatives
from presswatch.llm.hard_negatives import Best, mine_hard_negatives, multiply


def by_hand(rows, step):
    """All results from rows of (id, label, vector), ids being unique."""
    whole = {i: [math.floor(256 * x) for x in v] for i, l, v in rows if l is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    label = {i: l for i, l, _ in rows}
    score = lambda a, b: sum(x * y for x, y in zip(whole[a], whole[b]))
    out = []
    for a in (i for i in whole if i % step == 0):
        ranked = sorted((-score(a, i), i) for i in whole if i != a)
        for p, positive in [(-s, i) for s, i in ranked if label[i] == label[a]][:5]:
            near = [(-s, i) for s, i in ranked if label[i] != label[a] and 50 * p <= -100 * s <= 95 * p][:3]
            out += [(a, positive, rank, i, p, s) for rank, (s, i) in enumerate(near, 1)]
    return sorted(out)


@pytest.mark.parametrize("shape", [(1, 1, 1), (3, 64, 5), (70, 65, 130), (257, 96, 64)])
def test_product_equals_plain_multiplication(shape):
    rng = np.random.default_rng(1)
    n, d, m = shape
    for largest in (300, 2**40):  # beyond 2**53, sums wrap as in plain int64 arithmetic
        a, b = rng.integers(-largest, largest, (n, d)), rng.integers(-largest, largest, (d, m))
        assert (multiply(a, b) == a @ b).all()


def test_lists_merge_in_any_order():
    rng = np.random.default_rng(2)
    scores, ids = rng.integers(0, 4, (6, 50)), np.arange(50)
    for order in (range(0, 50, 10), reversed(range(0, 50, 10))):
        best = Best(6, 3)
        for lo in order:
            best.add(np.arange(6), scores[:, lo : lo + 10], ids[lo : lo + 10])
        for row in range(6):
            assert [(s, i) for s, i in zip(best.score[row], best.id[row])] == sorted(zip(scores[row], ids), key=lambda x: (-x[0], x[1]))[:3]


def test_equals_scoring_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 40))
    rows = [(int(i), int(rng.integers(0, 3)), [float(x) for x in centres[i % 4] + 0.5 * rng.normal(size=40)]) for i in range(300)]
    rows += [(300 + i, i % 2, rows[0][2]) for i in range(40)]  # ties
    rows += [(400, None, [1.0]), (410, 1, None), (420, 1, [1.0, None]), (430, 1, [float("nan")]), (440, 0, [float("inf")]), (450, 1, [0.5, -0.5]), (460, 2, [])]
    frame = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").withColumn("id", F.lit("x"))
    expected = by_hand(rows, 10)
    assert len(expected) > 100
    assert sorted(map(tuple, mine_hard_negatives(frame, F.col("vec_id") % 10 == 0).collect())) == expected
    # In several blocks of anchors, small tiles, and with every row twice.
    for name, size in (("ANCHORS_AT_ONCE", 10), ("ANCHOR_ROWS", 4), ("CANDIDATE_ROWS", 16)):
        monkeypatch.setattr(hard_negatives, name, size)
    assert sorted(map(tuple, mine_hard_negatives(frame.union(frame), F.col("vec_id") % 10 == 0).collect())) == expected
    assert mine_hard_negatives(frame.where("false"), F.col("vec_id") % 10 == 0).count() == 0
