"""Zipped feed archives.

The feed publishes, every 15 minutes, ``<yyyyMMddHHmmss>.export.CSV.zip`` and
``<yyyyMMddHHmmss>.mentions.CSV.zip``: ZIP files of headerless, tab-separated
UTF-8 lines.  An archive listing is what Spark's ``binaryFile`` source returns
(``path``, ``modificationTime``, ``length``, ``content``); any DataFrame with
those columns works, so a stored listing and a live folder are handled alike.

Spark has no ZIP codec, and an archive cannot be split, so decompression is the
one step that runs Python on executors: an Arrow-batched ``mapInArrow`` that
turns each archive row into line rows.  Parallelism comes from the number of
archives; output batches are bounded so a large entry never becomes one huge
Arrow batch.  Everything after the lines (splitting, typing, filtering, joins)
is built-in Spark.
"""

from __future__ import annotations

import fnmatch
import io
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presswatch import schemas
from presswatch.functions.dates import instant_of
from presswatch.functions.lines import split_fields, typed_field

KINDS = ("export", "mentions")
FEED_NAME_REGEX = r"^[0-9]{14}[.](export|mentions)[.]CSV[.]zip$"
LINES_PER_BATCH = 8192


def file_name(path: Column | str = "path") -> Column:
    """The last path segment of a file path."""
    c = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(c, r"([^/]*)$", 1)


def glob_to_regex(glob: str) -> str:
    """An anchored regular expression for a shell glob on a file name."""
    return fnmatch.translate(glob).replace(r"\Z", "$")


def name_pattern(kind: str, glob: str = "*") -> str:
    """Regular expression selecting ``<glob>.<kind>.CSV.zip`` names."""
    if kind not in KINDS:
        raise ValueError(f"kind must be one of {KINDS}, got {kind!r}")
    return glob_to_regex(f"{glob}.{kind}.CSV.zip")


def list_archives(spark: SparkSession, root: str, glob: str = "*", recursive: bool = True) -> DataFrame:
    """A ``binaryFile`` listing of the feed files under ``root``.

    The content column is read only if a later step selects it.
    """
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", str(recursive).lower())
        .load(root)
    )


def scan_archives(spark: SparkSession, root: str, kind: str, glob: str = "*") -> DataFrame:
    """The archives of one dataset under ``root`` named ``<glob>.<kind>.CSV.zip``.

    The name filter is applied while listing (``pathGlobFilter``), so files of
    other periods are never opened; a prefix such as ``20250901*`` selects a day.
    """
    name_pattern(kind, glob)
    return list_archives(spark, root, f"{glob}.{kind}.CSV.zip")


def scan_archives_regex(spark: SparkSession, root: str, regex: str) -> DataFrame:
    """The archives under ``root`` whose file name contains a match of ``regex``.

    Names are matched on a listing that reads no content; only the matching
    files are then loaded.  The matched paths (file metadata, one string per
    file) go through the driver, as any file listing does.
    """
    listing = list_archives(spark, root).select("path", "modificationTime", "length")
    paths = [r.path for r in select_archives_regex(listing, regex).select("path").collect()]
    if not paths:
        return spark.createDataFrame([], schemas.ARCHIVE_LISTING)
    return spark.read.format("binaryFile").load(paths)


def select_archives(listing: DataFrame, kind: str, glob: str = "*") -> DataFrame:
    """Archives of one dataset whose name matches ``<glob>.<kind>.CSV.zip``."""
    return listing.where(file_name("path").rlike(name_pattern(kind, glob)))


def select_archives_regex(listing: DataFrame, regex: str) -> DataFrame:
    """Archives whose file name contains a match of ``regex`` (case matters)."""
    return listing.where(file_name("path").rlike(regex))


def describe_files(listing: DataFrame) -> DataFrame:
    """Name, stamp and dataset of each listed file, without touching its content."""
    name = file_name("path")
    parts = F.split(name, r"\.", -1)
    return listing.select(
        "path",
        name.alias("file_name"),
        instant_of(F.substring(name, 1, 14)).alias("stamp"),
        F.when(F.size(parts) >= 3, F.get(parts, 1)).alias("dataset"),
        "length",
        "modificationTime",
    )


def _unzip(on_error: str):
    """The executor-side function of ``unzip_lines``.

    Everything it calls is defined inside it, so Spark ships it by value and
    executors need only the standard library and pyarrow.
    """
    arrow_schema = pa.schema(
        [
            ("path", pa.string()),
            ("entry", pa.string()),
            ("line_no", pa.int32()),
            ("line", pa.string()),
            ("entry_size", pa.int64()),
        ]
    )
    limit = LINES_PER_BATCH

    def entry_lines(text: str) -> list[str]:
        # LF ends a line and a CR just before it is dropped; the empty rest after
        # a final LF is no line, a last line without LF is one.
        parts = text.split("\n")
        last = parts.pop()
        lines = [p[:-1] if p.endswith("\r") else p for p in parts]
        if last:
            lines.append(last)
        return lines

    def read_archive(path: str, content: bytes) -> list[tuple]:
        rows: list[tuple] = []
        with zipfile.ZipFile(io.BytesIO(content)) as zf:
            for info in zf.infolist():
                if info.is_dir():
                    continue
                data = zf.read(info)
                if not data:
                    rows.append((path, info.filename, None, None, 0))
                    continue
                text = data.decode("utf-8", errors="replace")
                for no, line in enumerate(entry_lines(text), start=1):
                    rows.append((path, info.filename, no, line, len(data)))
        return rows

    def flush(buf: list[tuple]) -> pa.RecordBatch:
        cols = list(zip(*buf))
        return pa.RecordBatch.from_arrays(
            [pa.array(list(c), type=arrow_schema.field(i).type) for i, c in enumerate(cols)],
            schema=arrow_schema,
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buf: list[tuple] = []
        for batch in batches:
            paths = batch.column("path").to_pylist()
            contents = batch.column("content")
            for i, path in enumerate(paths):
                content = contents[i].as_py() or b""
                try:
                    rows = read_archive(path, content)
                except Exception as exc:  # a truncated or corrupt archive
                    if on_error == "fail":
                        raise RuntimeError(f"unreadable feed archive {path}: {exc!r}") from exc
                    rows = [(path, None, None, None, None)]
                for row in rows:
                    buf.append(row)
                    if len(buf) >= limit:
                        yield flush(buf)
                        buf = []
        if buf:
            yield flush(buf)

    return run


def unzip_lines(archives: DataFrame, on_error: str = "fail") -> DataFrame:
    """Every line of every entry of each archive.

    Columns: ``path``, ``entry``, ``line_no`` (1-based in the entry), ``line``
    (UTF-8, invalid bytes replaced by U+FFFD, a CR before LF removed) and
    ``entry_size``.  An empty entry gives one row with NULL ``line_no``.
    ``on_error="fail"`` fails the job naming an unreadable archive;
    ``on_error="mark"`` gives it one row with NULL ``entry``.
    """
    if on_error not in ("fail", "mark"):
        raise ValueError("on_error must be 'fail' or 'mark'")
    return archives.select("path", "content").mapInArrow(_unzip(on_error), schemas.ARCHIVE_LINES)


def record_lines(lines: DataFrame) -> DataFrame:
    """Lines that carry a record: zero-length lines and markers give none."""
    return lines.where(F.col("line").isNotNull() & (F.length("line") > 0))


def parse_fields(lines: DataFrame, fields: list[tuple[str, object]], keep: tuple[str, ...] = ()) -> DataFrame:
    """Split lines on tab and type the positional ``fields``; extra fields are ignored."""
    parts = split_fields("line")
    return lines.select(
        *keep,
        *[typed_field(parts, i, dtype).alias(name) for i, (name, dtype) in enumerate(fields)],
    )


def parse_event_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """All 61 typed event fields of event export lines."""
    return parse_fields(lines, schemas.EVENT_FIELDS, keep)


def parse_mention_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """All 16 typed mention fields of mention lines."""
    return parse_fields(lines, schemas.MENTION_FIELDS, keep)


def stamp_of(path: Column | str = "path") -> Column:
    """The ``yyyyMMddHHmmss`` stamp leading a feed file name, as text."""
    return F.substring(file_name(path), 1, 14)

