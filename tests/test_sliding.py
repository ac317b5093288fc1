"""Sliding windows built from step slots agree with Spark's row-level sliding windows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

from presswatch.operators import aggregates as agg
from tests.compare import assert_same_rows

SCHEMA = StructType(
    [
        StructField("ts", TimestampType()),
        StructField("country", StringType()),
        StructField("tone", DoubleType()),
        StructField("w", LongType()),
    ]
)


def _rows():
    rng = random.Random(11)
    base = dt.datetime(2025, 9, 1)
    rows = [
        (base + dt.timedelta(minutes=rng.randint(0, 6 * 24 * 60)), rng.choice(["US", "UK", None]), rng.choice([None, round(rng.uniform(-9, 9), 3)]), rng.randint(1, 4))
        for _ in range(400)
    ]
    # Instants on slot edges, a NULL instant and repeated rows.
    rows += [(base, "US", 1.0, 1), (base + dt.timedelta(hours=12), "US", 2.0, 1), (None, "US", 5.0, 1)]
    rows += [(base + dt.timedelta(hours=36), "FR", -1.0, 2)] * 3
    return rows


def _row_windows(df, size, step):
    win = df.select(F.window("ts", size, step).alias("win"), "country", "tone", "w").where(F.col("win").isNotNull())
    win = win.select(F.col("win.start").alias("window_start"), F.col("win.end").alias("window_end"), "country", "tone", "w")
    return agg.agg_opinions(win, ["window_start", "window_end", "country"])


@pytest.mark.parametrize("size,step", [("24 hours", "12 hours"), ("1 day", "1 day"), ("3 days", "6 hours")])
def test_slots_match_row_windows(spark, size, step):
    df = spark.createDataFrame(_rows(), SCHEMA)
    slots = df.select(agg.slot_start("ts", step).alias("slot"), "country", "tone", "w").where(F.col("slot").isNotNull())
    parts = agg.opinion_parts(slots, ["slot", "country"])
    got = agg.finish_opinions(agg.slide_slots(parts, "slot", ["country"], size, step), ["window_start", "window_end", "country"])
    assert_same_rows(got.collect(), _row_windows(df, size, step).collect())


def test_durations():
    assert agg.duration_seconds("24 hours") == 86400
    assert agg.duration_seconds("1 day 12 hours") == 129600
    assert agg.slides_by_slots("24 hours", "12 hours") and not agg.slides_by_slots("24 hours", "10 hours")
    with pytest.raises(ValueError):
        agg.duration_seconds("soon")
