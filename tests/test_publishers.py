"""Mentions attributed to publishers by the endings of their source names."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from presswatch.plans import publishers
from tests.compare import assert_same_rows, duck

LABEL = st.sampled_from(["a", "b", "news", "www", "A", ""])
DOMAIN = st.lists(LABEL, min_size=1, max_size=4).map(".".join)


def by_hand(name, listed):
    if name is None:
        return None
    clean = name.strip(" \t\r\n").lower().removeprefix("www.")
    return max((d for d in listed if d and (clean == d or clean.endswith("." + d))), key=len, default=None)


@settings(max_examples=8, deadline=None)
@given(st.lists(DOMAIN | st.none() | DOMAIN.map(" {}\t".format), min_size=1, max_size=40), st.lists(DOMAIN, max_size=8))
def test_names_get_their_longest_listed_ending(spark, names, domains):
    listed = sorted({d.lower().removeprefix("www.") for d in domains})
    media = spark.createDataFrame([(d, "US") for d in listed], "DomainName string, FIPSCountryCode string")
    found = publishers.publisher_of_names(spark.createDataFrame([(n,) for n in set(names)], "MentionSourceName string"), media).collect()
    assert {r.MentionSourceName: r.publisher for r in found} == {n: p for n in names if (p := by_hand(n, listed)) is not None}


def test_subdomains_of_listed_sites_keep_their_mentions(spark):
    names = ["news.site.example", "mysite.example", "SITE.example ", "www.site.example", "b.news.site.example", None]
    mentions = spark.createDataFrame([(k, 20250901000000, 1, n, "u", 1.0) for k, n in enumerate(names)], "GlobalEventID long, MentionTimeDate long, MentionType int, MentionSourceName string, MentionIdentifier string, MentionDocTone double")
    media = spark.createDataFrame([("site.example", "US", None), ("News.site.example", None, None), ("", "FR", None)], "DomainName string, FIPSCountryCode string, CountryHumanName string")
    found = {r.GlobalEventID: (r.publisher, r.CountryCode) for r in publishers.attribute_publishers(mentions, media).collect()}
    site, news, none = ("site.example", "US"), ("news.site.example", None), (None, None)
    assert found == {0: news, 1: none, 2: site, 3: site, 4: news, 5: none}
