"""Properties of the opinion join on generated feeds: the weighted plan equals
a brute-force, row-by-row computation, and partitioning never changes it."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from presswatch.plans import opinions

DOMAINS = ["a.example", "b.example", "c.example", "A.example", " a.example"]
CODES = ["USAGOV", "GOV", "usagov", None]
COUNTRIES = ["US", "UK", None]

mention = st.tuples(
    st.integers(1, 6),
    st.sampled_from([20170101000000, 20170101120000, 20170102234500, 20170103000000]),
    st.sampled_from([1, 1, 1, 2]),
    st.sampled_from(DOMAINS + [None]),
    st.one_of(st.none(), st.floats(-20, 20, allow_nan=False).map(lambda x: round(x, 3))),
)
listing = st.tuples(st.sampled_from(DOMAINS[:3] + [None]), st.sampled_from(COUNTRIES))
event = st.tuples(st.integers(1, 6), st.sampled_from(CODES))


def brute_force(mentions, media, events):
    groups = defaultdict(list)
    for gid, when, kind, source, tone in mentions:
        if kind != 1 or source is None:
            continue
        for domain, country in media:
            if domain != source:
                continue
            for eid, code in events:
                if eid == gid and code == "USAGOV":
                    day = dt.date(when // 10**10, when // 10**8 % 100, when // 10**6 % 100)
                    groups[(day, country)].append(tone)
    return {
        k: (len(v), (sum(t for t in v if t is not None) / len([t for t in v if t is not None])) if any(t is not None for t in v) else None)
        for k, v in groups.items()
    }


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    st.lists(mention, min_size=0, max_size=25),
    st.lists(listing, min_size=0, max_size=6),
    st.lists(event, min_size=0, max_size=8),
    st.integers(1, 5),
)
def test_weighted_join_equals_brute_force(spark, mentions, media, events, parts):
    m = spark.createDataFrame(
        mentions, "GlobalEventID long, MentionTimeDate long, MentionType int, MentionSourceName string, MentionDocTone double"
    ).repartition(parts)
    s = spark.createDataFrame(media, "DomainName string, FIPSCountryCode string")
    e = spark.createDataFrame(
        [(i, c, None, None, None) for i, c in events],
        "GlobalEventID long, Actor1Code string, Actor1Name string, Actor1CountryCode string, Actor1Geo_CountryCode string",
    )
    want = brute_force(mentions, media, events)
    for max_ids in (1000, 0):
        got = {(r.day, r.country): (r.Num_Mentions, r.AvgTone) for r in opinions.daily_opinions(m, s, e, max_event_ids=max_ids).collect()}
        assert got.keys() == want.keys()
        for k, (n, tone) in want.items():
            assert got[k][0] == n
            assert (tone is None and got[k][1] is None) or math.isclose(got[k][1], tone, rel_tol=1e-9, abs_tol=1e-9)
