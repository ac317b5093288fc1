"""Session settings and storage locations the jobs rely on.

Jobs never pick a machine-local folder themselves.  Tables they write go under
``spark.presswatch.output.dir`` when set, else under the session's
``spark.sql.warehouse.dir``; lineage is cut with ``checkpoint()`` into the
session's checkpoint folder (``spark.checkpoint.dir``), which is only filled in
from the warehouse when the session leaves it unset.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.presswatch.output.dir"


def use_utc(spark: SparkSession) -> None:
    """Pin the session to UTC: feed instants are UTC wall-clock values."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write the tables they own."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, so concurrent runs never collide."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%d%H%M%S")
    return f"{output_root(spark)}/{name}-{stamp}-{uuid.uuid4().hex[:8]}"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from the warehouse only when unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or f"{output_root(spark)}/_checkpoints"
    spark.sparkContext.setCheckpointDir(target)
    return spark.sparkContext.getCheckpointDir() or target


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries run inside remove their shuffle files when they end.  Otherwise these
    stay until the driver happens to collect its garbage, which a job of many steps
    may not live to see on a full disk."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet to the checkpoint folder and read back.

    Later steps start from the files, so neither a lost executor nor a second
    use of the rows computes them again, and the shuffle files behind them go.
    """
    path = f"{checkpoint_root(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    with shuffles_removed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def prepare(spark: SparkSession) -> None:
    """Settings every job expects: UTC instants and adaptive execution."""
    use_utc(spark)
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
