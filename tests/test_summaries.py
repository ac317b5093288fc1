"""Quantiles of a period from daily summaries, against all of its tones."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from presswatch.plans import summaries
from presswatch.sources.tables import FeedTables
from tests.compare import duck

TONES_SQL = """
SELECT s.FIPSCountryCode, m.MentionDocTone
FROM event_mentions m JOIN media_sources s ON m.MentionSourceName = s.DomainName
JOIN event_export e ON e.GlobalEventID = m.GlobalEventID AND e.Actor1Code = 'USAGOV'
WHERE m.MentionType = 1 AND m.MentionDocTone IS NOT NULL AND m.MentionTimeDate BETWEEN 20251001000000 AND 20251031235959
"""


@pytest.mark.parametrize("points", [summaries.POINTS, 4])
def test_tones_stand_near_their_rank(spark, sf001, points):
    tones = defaultdict(list)
    for country, tone in duck(sf001).execute(TONES_SQL).fetchall():
        tones[country].append(tone)
    t = FeedTables(spark, sf001)
    stored = summaries.tone_summaries(t.event_mentions, t.media_sources, t.event_export, points)
    assert all(len(r.points) <= points for r in stored.collect())
    found = summaries.period_tone_quantiles(stored, "2025-10-01", "2025-11-01").collect()
    assert len(found) == 6 * len(tones) > 0
    last = {}
    for r in sorted(found, key=lambda r: r.p):
        own = sorted(tones[r.country])
        first, until = bisect_left(own, r.tone) + 1, bisect_right(own, r.tone)
        assert r.n == len(own) and first <= until  # one of the tones
        slack = 1 + r.n / points
        assert first - slack <= r.p * r.n <= until + slack
        assert last.get(r.country, r.tone) <= r.tone
        last[r.country] = r.tone
