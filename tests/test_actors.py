"""Opinions about every actor, from tables stored in buckets."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from presswatch.plans import actors, opinions
from tests.compare import assert_same_rows


def test_stored_tables_join_without_a_shuffle(spark, sf001):
    found = actors.actor_opinions_job(spark, sf001, buckets=8)
    plan = found._jdf.queryExecution().executedPlan().toString()
    below = plan[plan.index("SortMergeJoin") :].split("== Initial Plan ==")[0]
    assert not re.search("Exchange|Broadcast", below), plan
    ours = found.where("actor = 'USAGOV'").select("day", "country", "Num_Mentions", "AvgTone")
    assert_same_rows(ours.collect(), opinions.daily_opinions_frame(spark, sf001).collect())
    assert found.agg(F.sum("Num_Mentions")).first()[0] > ours.agg(F.sum("Num_Mentions")).first()[0]
