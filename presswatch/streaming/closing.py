"""Sliding opinions that a running stream closes by itself when its feed falls quiet.

A window closes once event time has passed its end by ``delay``, as in
``streaming.opinions``, or once no file has arrived for ``quiet``.  Both clocks concern
the whole feed, so one state holds them together with all open windows.  It gets no
mentions: each task first adds up its own per window and country, so what reaches the
state is a few rows for each task, and what stays there are the windows still open.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from presswatch.functions.dates import instant_of
from presswatch.operators.aggregates import duration_seconds
from presswatch.streaming.opinions import read_mention_stream, weighted_mentions

PARTS = ["n", "tone_sum", "tone_n"]
ROWS = "latest long, start long, country string, n long, tone_sum double, tone_n long"
CLOSED = "start long, country string, n long, tone_sum double, tone_n long"
OPEN = "latest long, closed long, windows array<struct<start:long,country:string,n:long,tone_sum:double,tone_n:long>>"


@contextmanager
def rocksdb_state(spark: SparkSession):
    """The state store that custom state needs, for queries started within."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A task's rows added up per window and country, with the latest instant of all."""
    total = None
    for batch in batches:
        rows = batch if total is None else pd.concat([total, batch])
        total = rows.groupby(["start", "country"], dropna=False, as_index=False).agg({"latest": "max"} | dict.fromkeys(PARTS, "sum"))
    if total is not None:
        yield total[["latest", "start", "country", *PARTS]]


class OpenWindows(StatefulProcessor):
    """Keeps the feed's latest instant, up to where windows are closed, and those open."""

    def __init__(self, size: int, delay: int, quiet: int):
        self.size, self.delay, self.quiet = size, delay, quiet

    def init(self, handle) -> None:
        self.handle, self.state = handle, handle.getValueState("open", OPEN)

    def _read(self) -> tuple[int | None, int | None, dict]:
        if not self.state.exists():
            return None, None, {}
        latest, closed, windows = self.state.get()
        return latest, closed, {(w[0], w[1]): tuple(w[2:]) for w in windows}

    def _close(self, latest: int | None, closed: int | None, windows: dict) -> pd.DataFrame:
        """Hand on the windows that end by ``closed`` and keep the others."""
        done = [key for key in windows if closed is not None and key[0] + self.size <= closed]
        rows = [(*key, *windows.pop(key)) for key in done]
        self.state.update((latest, closed, [(*key, *parts) for key, parts in windows.items()]))
        return pd.DataFrame(rows, columns=["start", "country", *PARTS])

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        latest, closed, windows = self._read()
        for batch in rows:
            for at, start, country, *parts in batch[["latest", "start", "country", *PARTS]].itertuples(index=False):
                if pd.notna(at):
                    latest = int(at) if latest is None else max(latest, int(at))
                if pd.isna(start) or (closed is not None and start + self.size <= closed):
                    continue  # only tells the time, or comes after its window was closed
                name = (int(start), country if isinstance(country, str) else None)
                n, tone_sum, tone_n = windows.get(name, (0, 0.0, 0))
                windows[name] = (n + int(parts[0]), tone_sum + float(parts[1]), tone_n + int(parts[2]))
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        self.handle.registerTimer(timerValues.getCurrentProcessingTimeInMs() + 1000 * self.quiet)
        if latest is not None:
            closed = latest - self.delay if closed is None else max(closed, latest - self.delay)
        yield self._close(latest, closed, windows)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        latest, closed, windows = self._read()
        ends = [start + self.size for start, _ in windows]
        yield self._close(latest, max(ends) if ends else closed, windows)

    def close(self) -> None:
        pass


def closing_windows(timed: DataFrame, media: DataFrame, events: DataFrame, delay: str, quiet: str, size: str, step: str) -> DataFrame:
    """Closed windows of a stream of mentions with their instant ``ts``."""
    mentions = weighted_mentions(timed, media, events).withColumn("win", F.window("ts", size, step))
    rated = F.col("tone").isNotNull()
    parts = mentions.select(
        F.lit(None).cast("long").alias("latest"),
        F.unix_seconds("win.start").alias("start"),
        "country",
        F.col("w").cast("long").alias("n"),
        F.when(rated, F.col("tone") * F.col("w")).otherwise(0.0).alias("tone_sum"),
        F.when(rated, F.col("w")).otherwise(0).cast("long").alias("tone_n"),
    )
    # Every mention tells the time, also one that no window counts.
    none = {"start": "long", "country": "string", "n": "long", "tone_sum": "double", "tone_n": "long"}
    clock = timed.select(F.unix_seconds("ts").alias("latest"), *[F.lit(None).cast(t).alias(c) for c, t in none.items()])
    added = clock.unionByName(parts).mapInPandas(add_up, ROWS).withColumn("feed", F.lit(0))
    processor = OpenWindows(*map(duration_seconds, (size, delay, quiet)))
    closed = added.groupBy("feed").transformWithStateInPandas(processor, CLOSED, "Append", "ProcessingTime")
    return closed.select(
        F.timestamp_seconds("start").alias("window_start"),
        F.timestamp_seconds(F.col("start") + duration_seconds(size)).alias("window_end"),
        "country",
        F.col("n").alias("Num_Mentions"),
        F.when(F.col("tone_n") > 0, F.col("tone_sum") / F.col("tone_n")).alias("AvgTone"),
    )


def start_closing_windows(
    spark: SparkSession,
    source_dir: str,
    media: DataFrame,
    events: DataFrame,
    output_location: str,
    checkpoint: str,
    delay: str = "3 days",
    quiet: str = "1 hour",
    size: str = "24 hours",
    step: str = "12 hours",
    every: str = "1 minute",
) -> StreamingQuery:
    """Start a stream that runs on and appends each (window, country) to
    ``output_location`` once, when it closes.

    It looks for files, and for silence, ``every`` so often.  Mentions that come after
    their window was closed are left out; windows still open go on filling.
    """
    timed = read_mention_stream(spark, source_dir).withColumn("ts", instant_of("MentionTimeDate"))
    closed = closing_windows(timed, media, events, delay, quiet, size, step)
    writer = closed.writeStream.outputMode("append").format("parquet").option("path", output_location).option("checkpointLocation", checkpoint)
    with rocksdb_state(spark):
        return writer.trigger(processingTime=every).start()


def stop_when_quiet(query: StreamingQuery, quiet: str) -> None:
    """Let the stream run until it has noticed the silence of ``quiet``, then stop it."""
    span, heard = dt.timedelta(seconds=duration_seconds(quiet)), None
    while query.isActive:
        batches = [(dt.datetime.fromisoformat(p["timestamp"]), p["numInputRows"]) for p in query.recentProgress]
        heard = max([at for at, rows in batches if rows], default=heard or min((at for at, _ in batches), default=None))
        if heard is not None and any(at > heard + span for at, _ in batches):
            query.stop()
        time.sleep(0.5)
    if query.exception():
        raise query.exception()
