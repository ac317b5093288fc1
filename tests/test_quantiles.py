"""Weighted nearest-rank percentiles checked against expanding every weight by hand."""

from __future__ import annotations

import math
import random
from collections import defaultdict

from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from presswatch.operators.aggregates import weighted_quantiles

SCHEMA = StructType(
    [
        StructField("day", StringType()),
        StructField("country", StringType()),
        StructField("tone", DoubleType()),
        StructField("w", LongType()),
    ]
)


def _brute(rows, percents):
    groups = defaultdict(list)
    for day, country, tone, w in rows:
        if tone is not None:
            groups[(day, country)].extend([tone] * w)
    out = {}
    for key, vals in groups.items():
        vals.sort()
        n = len(vals)
        out[key] = (n, *[vals[max(1, math.ceil(p * n / 100)) - 1] for p in percents])
    return out


def _rows():
    rng = random.Random(7)
    rows = []
    # A heavy group with many distinct values, so it spans several range partitions.
    rows += [("d1", "US", round(rng.uniform(-20, 20), 2), rng.randint(1, 5)) for _ in range(3000)]
    # Ties, a large weight, NULL tones and a NULL country group.
    rows += [("d1", "FR", 1.5, 3), ("d1", "FR", 1.5, 2), ("d1", "FR", -2.0, 1_000_000), ("d1", "FR", None, 9)]
    rows += [("d2", None, 0.0, 1), ("d2", None, 4.0, 2), ("d2", None, -1.0, 1)]
    # One value; a group with only NULL tones is absent from the result.
    rows += [("d2", "GM", -3.25, 1), ("d3", "UK", None, 4)]
    # Repeated rows count again.
    rows += [("d3", "AS", 2.0, 1)] * 5 + [("d3", "AS", 3.0, 1)] * 4
    return rows


def test_matches_expanded_weights(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA)
    percents = (0, 10, 50, 90, 100)
    for parts in (1, 4, 16):
        got = {
            (r.day, r.country): (r.n, r.p0, r.p10, r.p50, r.p90, r.p100)
            for r in weighted_quantiles(df, ["day", "country"], "tone", percents, partitions=parts).collect()
        }
        assert got == _brute(rows, percents), f"partitions={parts}"


def test_heavy_weight_is_not_expanded(spark):
    # A weight of ten billion would be ten billion rows if expanded.
    df = spark.createDataFrame([("d1", "US", 1.0, 10_000_000_000), ("d1", "US", 2.0, 1)], SCHEMA)
    (r,) = weighted_quantiles(df, ["day", "country"], "tone").collect()
    assert (r.n, r.p10, r.p50, r.p90) == (10_000_000_001, 1.0, 1.0, 1.0)


def test_plan_keeps_weights_as_columns(spark):
    df = spark.createDataFrame(_rows(), SCHEMA)
    plan = weighted_quantiles(df, ["day", "country"], "tone")._jdf.queryExecution().executedPlan().toString()
    # No row is generated per unit of weight; the ranked slices come from the checkpoint.
    assert "Generate" not in plan
    assert "ExistingRDD" in plan


def test_empty_input_and_null_keys(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert weighted_quantiles(empty, ["day", "country"], "tone").collect() == []
    rows = [(None, None, 2.0, 1), (None, None, 1.0, 1), (None, "US", None, 3)]
    got = weighted_quantiles(spark.createDataFrame(rows, SCHEMA), ["day", "country"], "tone").collect()
    assert [(r.day, r.country, r.n, r.p10, r.p50, r.p90) for r in got] == [(None, None, 2, 1.0, 1.0, 2.0)]
