"""Shifts in the origin of mentions, on made-up cells."""

from __future__ import annotations

import datetime as dt

from presswatch import schemas
from presswatch.plans.origins import origin_shifts

START = dt.date(2025, 1, 1)


def cells(spark, mixes):
    rows = [(START + dt.timedelta(k), country, n, None) for k, mix in enumerate(mixes) for country, n in mix.items()]
    return spark.createDataFrame(rows, schemas.OPINIONS)


def test_a_planted_shift_is_found_on_its_day(spark):
    quiet, other = {"US": 100, "FR": 50, None: 20}, {"US": 40, "FR": 110, None: 20}
    found = origin_shifts(cells(spark, [quiet] * 20 + [other] * 20)).collect()
    assert len(found) == 40 - 7 - 6
    assert [r.day for r in found if r["shift"]] == [START + dt.timedelta(20)]
    at = next(r for r in found if r["shift"])
    assert abs(at.distance - 60 / 170) < 1e-12
    assert min(r.distance for r in found) == 0


def test_quiet_short_and_empty_feeds_have_no_shift(spark):
    mix = {"US": 100, "FR": 50}
    assert not [r for r in origin_shifts(cells(spark, [mix] * 30)).collect() if r["shift"]]
    assert {(r.score, r["shift"]) for r in origin_shifts(cells(spark, [{"US": 9}] * 20)).collect()} == {(0.0, False)}
    assert origin_shifts(cells(spark, [mix] * 13)).count() == 0
    assert origin_shifts(cells(spark, [])).count() == 0
    gap = origin_shifts(cells(spark, [mix] * 8 + [{}] * 10 + [mix] * 8)).collect()
    assert 0 < len(gap) < 26 - 13  # weeks without mentions aren't compared
