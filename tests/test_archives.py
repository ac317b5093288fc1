"""Zipped feed archives: decoding, parsing, loading and validation on files
the test writes, including the malformed cases the feed is known to carry."""

from __future__ import annotations

import datetime as dt
import io
import os
import re
import zipfile

import pytest

from pyspark.sql import functions as F

from presswatch import schemas
from presswatch.plans import ingest, quality
from presswatch.sources import archives as arc
from presswatch.sources.tsv import read_events_tsv, read_mentions_tsv
from presswatch.streaming import ingest as stream_ingest
from tests import fixtures as fx
from tests.compare import assert_same_rows


def event_line(gid, day="20170101", code="USAGOV", tone="1.5", name="PRESIDENT"):
    fields = [""] * 61
    fields[0], fields[1], fields[5], fields[6], fields[7] = str(gid), day, code, name, "USA"
    fields[34], fields[37], fields[59], fields[60] = tone, "US", "20170101000000", f"https://site.example/{gid}"
    return "\t".join(fields)


def mention_line(gid, when="20170101120000", kind="1", source="a.example", tone="-2.5", ident=None):
    fields = [str(gid), "20170101000000", when, kind, source, ident or f"https://{source}/{gid}", "1", "-1", "-1", "-1", "1", "100", "2000", tone, "", ""]
    return "\t".join(fields)


def zip_bytes(entries: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, data in entries.items():
            zf.writestr(name, data)
    return buf.getvalue()


@pytest.fixture
def feed_dir(scratch_dir):
    """A feed folder with the odd cases (all content made up for the test)."""
    folder = os.path.join(scratch_dir, "feed")
    os.makedirs(folder)
    files = {
        # CRLF line ends, a non-ASCII name, an impossible day, and no final newline.
        "20170101000000.export.CSV.zip": zip_bytes(
            {
                "20170101000000.export.CSV": (
                    event_line(1) + "\r\n" + event_line(2, name="PRÉSIDENT") + "\r\n" + event_line(3, day="20170231") + "\r\n" + event_line(4, code="GOV")
                ).encode("utf-8")
            }
        ),
        # Two entries, an empty entry, a short row, a non-numeric tone, trailing empty fields.
        "20170101001500.export.CSV.zip": zip_bytes(
            {
                "a.CSV": (event_line(5) + "\n" + "6\t20170101\tshort" + "\n\n" + event_line(7, tone="n/a") + "\n").encode(),
                "b.CSV": (event_line(8) + "\n").encode(),
                "empty.CSV": b"",
            }
        ),
        # A source name starting with a quote, an invalid byte, a non-web mention.
        "20170101000000.mentions.CSV.zip": zip_bytes(
            {
                "m.CSV": (
                    mention_line(1) + "\n" + mention_line(2, source='"a.example') + "\n" + mention_line(1, kind="2") + "\n"
                ).encode()
                + b"1\t20170101000000\t20170102000000\t1\td.example\thttps://d.example/\xff\t1\t-1\t-1\t-1\t1\t100\t2000\t0.5\t\t\n"
            }
        ),
        "20170101001500.mentions.CSV.zip": b"PK\x03\x04 this archive is cut short",
        "20170101000000.gkg.csv.zip": zip_bytes({"g.csv": b"x\n"}),
        "20170101000000.export.CSV.zip.tmp": b"partial",
    }
    for name, data in files.items():
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(data)
    return folder


def listing(spark, folder):
    return arc.list_archives(spark, folder)


def test_unzip_lines_keeps_every_line(spark, feed_dir):
    rows = ingest.unzip_feed_lines(listing(spark, feed_dir)).collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(os.path.basename(r.path), []).append(r)
    first = sorted(by_file["20170101000000.export.CSV.zip"], key=lambda r: r.line_no)
    assert [r.line_no for r in first] == [1, 2, 3, 4]
    assert not any(r.line.endswith("\r") for r in first)
    assert "PRÉSIDENT" in first[1].line
    second = by_file["20170101001500.export.CSV.zip"]
    assert sorted((r.entry, r.line_no) for r in second) == [("a.CSV", 1), ("a.CSV", 2), ("a.CSV", 3), ("a.CSV", 4), ("b.CSV", 1)]
    assert [r.line for r in second if r.entry == "a.CSV" and r.line_no == 3] == [""]
    broken = by_file["20170101001500.mentions.CSV.zip"]
    assert [(r.entry, r.line_no, r.line) for r in broken] == [(None, None, None)]
    mention = [r.line for r in by_file["20170101000000.mentions.CSV.zip"] if r.line_no == 4][0]
    assert "�" in mention
    assert "20170101000000.gkg.csv.zip" not in by_file


def test_load_events_fails_naming_an_unreadable_archive(spark, feed_dir, scratch_dir):
    with pytest.raises(Exception, match="20170101001500.mentions.CSV.zip"):
        ingest.mentions_of_archives(listing(spark, feed_dir), fx.media(spark)).collect()


def test_load_mentions_lists_unreadable_archives_or_fails(spark, feed_dir, scratch_dir):
    files, media = listing(spark, feed_dir), fx.media(spark)
    mentions, unreadable = (os.path.join(scratch_dir, n) for n in ("mentions", "unreadable"))
    ingest.load_mentions(files, media, mentions, unreadable_location=unreadable)
    readable = ingest.mentions_of_archives(files, media, glob="20170101000000")
    assert_same_rows(spark.read.parquet(mentions).select(*readable.columns).collect(), readable.collect())
    assert [os.path.basename(r.path) for r in spark.read.parquet(unreadable).collect()] == ["20170101001500.mentions.CSV.zip"]
    cut_short = [("/feed/20170101003000.mentions.CSV.zip", bytearray(b"PK cut short as well"))]
    files = files.select("path", "content").union(spark.createDataFrame(cut_short, "path string, content binary"))
    with pytest.raises(RuntimeError, match="20170101001500.mentions.CSV.zip, .*20170101003000.mentions.CSV.zip|20170101003000.mentions.CSV.zip, .*20170101001500.mentions.CSV.zip"):
        ingest.load_mentions(files, media, os.path.join(scratch_dir, "strict"))
    assert not os.path.exists(os.path.join(scratch_dir, "strict"))


def test_opinions_of_loaded_tables_pair_every_mention_with_every_event_row(spark):
    # Made-up rows: event 1 is stored twice, a mention has no day, another no event.
    day = dt.date(2017, 1, 1)
    events = spark.createDataFrame([(1, "USAGOV"), (1, "USAGOV"), (2, "USAGOV"), (None, "USAGOV")], "GlobalEventID long, Actor1Code string")
    events = events.select("*", *[F.lit(None).cast("string").alias(c) for c in ("Actor1Name", "Actor1CountryCode", "Actor1Geo_CountryCode")])
    rows = [(1, "u", 1.0, day, "US"), (2, "v", 4.0, day, "US"), (2, "w", None, None, None), (3, "x", 9.0, day, "US"), (None, "y", 9.0, day, "US")]
    cells = ingest.opinions_of_tables(spark.createDataFrame(rows, schemas.MENTIONS), events)
    assert_same_rows(cells.collect(), [(day, "US", 3, 2.0), (None, None, 1, None)])


def test_first_documents_are_repeatable_and_null_for_empty_tables(spark):
    events = spark.createDataFrame([(2, "a"), (1, None), (1, "b"), (1, "B")], "id long, name string")
    mentions = events.where("id > 5")
    for order in ("id", "name"):
        row = ingest.first_documents(events.orderBy(order), mentions).collect()
        assert [(r.event.id, r.event.name, r.mention) for r in row] == [(1, "B", None)]


def test_events_from_archives(spark, feed_dir):
    rows = ingest.events_of_archives(listing(spark, feed_dir)).collect()
    got = sorted((r.GlobalEventID, r.Day, r.Actor1Name) for r in rows)
    assert [g[0] for g in got] == [1, 2, 3, 5, 7, 8]
    assert dict((g[0], g[1]) for g in got)[3] is None
    assert dict((g[0], g[2]) for g in got)[2] == "PRÉSIDENT"
    only_first = ingest.events_of_archives(listing(spark, feed_dir), glob="20170101000000").collect()
    assert sorted(r.GlobalEventID for r in only_first) == [1, 2, 3]


def test_mentions_from_readable_archives(spark, feed_dir):
    rows = ingest.mentions_of_archives(listing(spark, feed_dir), fx.media(spark), glob="20170101000000", tone="truncate").collect()
    got = sorted((r.GlobalEventID, r.CountryCode, r.MentionDocTone, str(r.MentionDate)) for r in rows)
    assert got == [(1, "FR", 0.0, "2017-01-02"), (1, "GM", 0.0, "2017-01-02"), (1, "US", -2.0, "2017-01-01")]


def test_parse_mention_lines_types_every_field(spark, feed_dir):
    rows = sorted(ingest.parse_mention_lines(listing(spark, feed_dir)).collect(), key=lambda r: r.line_no)
    assert [r.MentionSourceName for r in rows] == ["a.example", '"a.example', "a.example", "d.example"]
    assert rows[0].MentionDocTone == -2.5 and rows[0].MentionType == 1 and rows[0].MentionTimeDate == 20170101120000
    assert rows[0].MentionDocTranslationInfo is None and rows[0].Extras is None


def test_validate_reports_each_problem(spark, feed_dir):
    problems = {(os.path.basename(r.path), r.entry, r.line_no, r.problem) for r in quality.validate_feed_archives(listing(spark, feed_dir)).collect()}
    assert ("20170101000000.gkg.csv.zip", None, None, "not_feed_name") in problems
    assert ("20170101000000.export.CSV.zip.tmp", None, None, "not_feed_name") in problems
    assert ("20170101001500.mentions.CSV.zip", None, None, "unreadable_archive") in problems
    assert ("20170101001500.export.CSV.zip", "empty.CSV", None, "empty_entry") in problems
    assert ("20170101001500.export.CSV.zip", "a.CSV", 2, "field_count") in problems
    assert ("20170101001500.export.CSV.zip", "a.CSV", 4, "bad_number") in problems
    assert ("20170101000000.export.CSV.zip", "20170101000000.export.CSV", 3, "bad_instant") in problems
    assert len(problems) == 7


def test_scan_by_regex_reads_no_content(spark, feed_dir):
    df = ingest.scan_feed_files_regex(listing(spark, feed_dir), r"^2017010100[0-9]{4}[.]export[.]CSV[.]zip$")
    got = sorted((r.file_name, r.dataset, str(r.stamp)) for r in df.collect())
    assert got == [
        ("20170101000000.export.CSV.zip", "export", "2017-01-01 00:00:00"),
        ("20170101001500.export.CSV.zip", "export", "2017-01-01 00:15:00"),
    ]
    assert "content" not in df.columns


def test_tsv_reader_matches_line_parser(spark, feed_dir, scratch_dir):
    lines = arc.record_lines(ingest.unzip_feed_lines(listing(spark, feed_dir)).where(F.col("line").isNotNull()))
    for kind, reader, parser in (
        ("export", read_events_tsv, arc.parse_event_lines),
        ("mentions", read_mentions_tsv, arc.parse_mention_lines),
    ):
        chosen = lines.where(F.col("path").contains(f".{kind}."))
        path = os.path.join(scratch_dir, f"{kind}.tsv")
        chosen.select("line").write.text(path)
        assert_same_rows(reader(spark, path).drop("rejected").collect(), parser(chosen).collect())


def rejected_by_hand(line, fields):
    parts = line.split("\t")
    if len(parts) != len(fields):
        return True
    for part, (_, dtype) in zip(parts, fields):
        kind = dtype.simpleString()
        try:
            if part and kind in ("int", "bigint"):
                assert re.fullmatch("[+-]?[0-9]+", part) and abs(int(part)) < 2 ** (31 if kind == "int" else 63)
            elif part and kind == "double":
                float(part)
        except (ValueError, AssertionError):
            return True
    return False


@pytest.mark.parametrize("kind", ["export", "mentions"])
def test_good_and_rejected_lines_add_up(spark, sf001, kind):
    job, fields = {"export": (ingest.scan_events_tsv_job, schemas.EVENT_FIELDS), "mentions": (ingest.scan_mentions_tsv_job, schemas.MENTION_FIELDS)}[kind]
    listing_ = spark.read.parquet(f"{sf001}/feed_archives.parquet")
    lines = [r.line for r in ingest.unzip_feed_lines(arc.select_archives(listing_, kind)).collect() if r.line]
    found = job(spark, sf001)
    assert found.count() == len(lines) > 0
    expected = sorted(x for x in lines if rejected_by_hand(x, fields))
    assert sorted(r.rejected for r in found.where("rejected IS NOT NULL").select("rejected").collect()) == expected
    assert found.where("rejected IS NULL").select("GlobalEventID").count() == len(lines) - len(expected)


def test_lines_of_empty_fields_and_short_ones_are_kept(spark, scratch_dir):
    # Made-up lines, one of them with a number that is none.
    path = os.path.join(scratch_dir, "lines")
    lines = ["\t" * 15, "1\t2", "", "x" + "\t" * 15, "5" + "\t" * 15 + "\r"]
    spark.createDataFrame([(x,) for x in lines], "line string").coalesce(1).write.text(path)
    found = read_mentions_tsv(spark, path).select("GlobalEventID", "rejected").collect()
    assert [tuple(r) for r in found] == [(None, None), (1, "1\t2"), (None, lines[3]), (5, None)]


def test_scans_select_files_by_name(spark, feed_dir):
    export = arc.scan_archives(spark, feed_dir, "export", "20170101*")
    assert sorted(os.path.basename(r.path) for r in export.select("path").collect()) == [
        "20170101000000.export.CSV.zip",
        "20170101001500.export.CSV.zip",
    ]
    one = arc.scan_archives(spark, feed_dir, "mentions", "2017010100[0-9][0-9]00")
    assert sorted(os.path.basename(r.path) for r in one.select("path").collect()) == [
        "20170101000000.mentions.CSV.zip",
        "20170101001500.mentions.CSV.zip",
    ]
    regex = arc.scan_archives_regex(spark, feed_dir, r"[.]gkg[.]")
    assert [os.path.basename(r.path) for r in regex.collect()] == ["20170101000000.gkg.csv.zip"]
    assert regex.first().content is not None
    assert arc.scan_archives_regex(spark, feed_dir, r"^nothing$").count() == 0


def test_lanes_load_each_archive_once(spark, feed_dir, scratch_dir):
    files, media = listing(spark, feed_dir), fx.media(spark)
    names = ("source", "events", "mentions", "quarantine", "checkpoint")
    source, events, mentions, quarantine, checkpoint = (os.path.join(scratch_dir, n) for n in names)

    def take_arrived():
        queries = stream_ingest.start_lane_ingests(spark, source, media, events, mentions, quarantine, checkpoint, lanes=4, max_files=1)
        for query in queries:
            query.awaitTermination()
        return [p["numInputRows"] for query in queries for p in query.recentProgress if p["numInputRows"]]

    is_late = F.col("path").contains("20170101001500")
    stream_ingest.write_lanes(files.where(~is_late), source, lanes=4)
    assert take_arrived() == [1] * 4
    assert stream_ingest.read_quarantine(spark, quarantine).collect() == []
    stream_ingest.write_lanes(files.where(is_late), source, lanes=4)
    assert take_arrived() == [1] * 2
    assert take_arrived() == []  # nothing new

    first = ingest.mentions_of_archives(files, media, glob="20170101000000").collect()
    assert_same_rows(stream_ingest.read_ingested_mentions(spark, mentions).collect(), first)
    assert_same_rows(stream_ingest.read_ingested_events(spark, events).collect(), ingest.events_of_archives(files).collect())
    bad = [r.path for r in stream_ingest.read_quarantine(spark, quarantine).collect()]
    assert [os.path.basename(p) for p in bad] == ["20170101001500.mentions.CSV.zip"]


def test_small_batches_do_not_copy_many_publishers_to_every_task(spark):
    # Made-up publishers, more than Spark broadcasts by itself.
    media = spark.range(3_000_000).selectExpr("concat(id, '.example') DomainName", "'US' FIPSCountryCode")
    web = spark.createDataFrame([(1, 20170101120000, "7.example", "https://7.example/1", 0.5)], "GlobalEventID long, MentionTimeDate long, MentionSourceName string, MentionIdentifier string, MentionDocTone double")
    web.persist().count()
    rows = ingest.shape_mentions(web, media, max_rows=None)
    assert [r.CountryCode for r in rows.collect()] == ["US"]
    web.unpersist()
    assert "BuildLeft" in rows._jdf.queryExecution().toString()
