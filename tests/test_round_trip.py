"""Exact round trip: typed feed rows written out as zipped TSV feed files and
ingested again give the same tables as building them from the typed rows."""

from __future__ import annotations

import io
import os
import zipfile
from collections import defaultdict

from presswatch import schemas
from presswatch.plans import ingest
from presswatch.sources import archives as arc
from presswatch.sources.tables import FeedTables
from tests.compare import assert_same_rows


def _text(v) -> str:
    if v is None:
        return ""
    if isinstance(v, float):
        return repr(v)
    return str(v)


def _write_feed(rows, fields, kind: str, folder: str) -> None:
    by_file = defaultdict(list)
    for r in rows:
        stamp = r.feed_file[:14] if r.feed_file else "19700101000000"
        by_file[stamp[:10] + "0000"].append("\t".join(_text(r[name]) for name, _ in fields))
    for stamp, lines in by_file.items():
        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
            zf.writestr(f"{stamp}.{kind}.CSV", ("\n".join(lines) + "\n").encode("utf-8"))
        with open(os.path.join(folder, f"{stamp}.{kind}.CSV.zip"), "wb") as fh:
            fh.write(buf.getvalue())


def test_archives_round_trip_typed_rows(spark, sf0001, scratch_dir):
    t = FeedTables(spark, sf0001)
    folder = os.path.join(scratch_dir, "feed")
    os.makedirs(folder)
    _write_feed(t.event_mentions.collect(), schemas.MENTION_FIELDS, "mentions", folder)
    _write_feed(t.event_export.collect(), schemas.EVENT_FIELDS, "export", folder)
    listing = arc.list_archives(spark, folder)

    assert_same_rows(
        ingest.mentions_of_archives(listing, t.media_sources).collect(),
        ingest.mentions_from_feed(t.event_mentions, t.media_sources).collect(),
        rel=0.0,
    )
    assert_same_rows(
        ingest.events_of_archives(listing).collect(),
        ingest.events_from_export(t.event_export).collect(),
    )
    lines = ingest.parse_mention_lines(listing).drop("path", "line_no")
    assert_same_rows(lines.collect(), t.event_mentions.drop("feed_file").collect(), rel=0.0)
