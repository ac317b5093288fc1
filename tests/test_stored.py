"""Stored tables leave no shuffle files behind."""

from __future__ import annotations

import time

from presswatch.session import stored

SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _shuffle_files(spark) -> set[str]:
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {name for name in disk.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in name}


def test_shuffle_files_go_once_the_table_is_written(spark):
    before, setting = _shuffle_files(spark), spark.conf.get(SETTING, None)
    counts = stored(spark.range(5000).selectExpr("id % 700 AS k").groupBy("k").count(), "counts")
    for _ in range(50):  # they are removed in the background
        if not (left := _shuffle_files(spark) - before):
            break
        time.sleep(0.2)
    assert not left
    assert spark.conf.get(SETTING, None) == setting
    assert counts.count() == 700
