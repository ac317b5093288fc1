"""How the tokens of two tokenizers correspond in a corpus.

Each text is encoded by a byte-level vocabulary and by a vocabulary of pieces; both
cover the text with a space before it.  Places where tokens of both kinds end cut the
tokens into groups, and tokens that share a byte are linked.  The links of each pair
of ids are counted over the corpus, which tells the usual counterpart of an id.

Long texts are cut into ranges of bytes, which tasks anywhere encode and turn into
fragments; these are joined in a tree (see ``fragments``).
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StringType, StructField, StructType

from presswatch.llm.encoder import Encoder, pieces_of, tokenizer_file
from presswatch.llm.fragments import NO_TOKENS, PAIR_BITS, Fragment, Spelling, closed_groups, fragment, joined
from presswatch.llm.shared import column, small_batches, stored, with_text_columns
from presswatch.llm.words import Texts, chunks
from presswatch.operators.joins import sized_broadcast

RANGE_BYTES = 1 << 16  # longer texts are cut into ranges of this size
FAN_IN = 8  # fragments joined at once

MAX_BROADCAST_PAIRS = 8_000_000  # pairs of ids; more are joined by a shuffle

SPACE = "▁"  # as pieces write it

MEASURES = [StructField(n, LongType()) for n in ("n_a", "n_b", "n_groups", "n_links")] + [
    StructField("groups_sha256", StringType()),
    StructField("links", ArrayType(StructType([StructField("pair", LongType()), StructField("n", IntegerType())]))),
]
MEASURE_NAMES = [f.name for f in MEASURES]

RANGES = "text long, place long, lead long, a binary, b binary"
FRAGMENTS = (
    "text long, place long, ok boolean, n_a long, n_b long, lead long, closed boolean, groups binary, pairs array<long>, times array<long>, "
    "head_a array<long>, head_b array<long>, tail_a array<long>, tail_b array<long>"
)


class ByteTokens(Encoder):
    """The byte-level vocabulary.  Marks such as one for the end of a text are ordinary text."""

    _loaded = {}

    def __init__(self, vocabulary: str):
        super().__init__(vocabulary)
        self.tokenizer.encode_special_tokens = True
        self.special = None
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        rest = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(0x100 + n): b for n, b in enumerate(rest)}
        names = self.tokenizer.get_vocab()
        tokens = [b""] * (max(names.values()) + 1)
        for name, id_ in names.items():
            tokens[id_] = bytes(byte_of[c] for c in name) if all(c in byte_of for c in name) else name.encode()
        self.spelling = Spelling(tokens, b"|")


def spaced_pieces(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like ``pieces_of``, but a piece ends only where spaces follow something else."""
    space = texts.data == 0x20
    cut = space & ~np.append(False, space[:-1])
    closing = texts.bounds[1:] - 1
    cut[texts.bounds[:-1]], cut[closing] = True, True
    start = np.flatnonzero(cut)
    end = np.append(start[1:], len(cut))
    real = np.ones(len(start), dtype=bool)
    real[np.searchsorted(start, closing)] = False
    start, end = start[real], end[real]
    return start, end, np.append(np.searchsorted(start, texts.bounds[:-1]), len(start))


class PieceTokens(Encoder):
    """The vocabulary of pieces, whose encoder puts a space before a text by itself.

    No piece holds a space after another character, so words with the spaces before
    them can be encoded apart.
    """

    _loaded = {}

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.processor = processor = SentencePieceProcessor(model_proto=model)
        names = [processor.id_to_piece(k) for k in range(processor.get_piece_size())]
        if any(SPACE in name.lstrip(SPACE) for name in names):
            raise ValueError("a piece holds a space within; words can't be encoded apart")
        self.space = processor.piece_to_id(SPACE)
        self.spelling = Spelling([bytes([int(name[3:5], 16)]) if processor.is_byte(k) else name.replace(SPACE, " ").encode() for k, name in enumerate(names)], b";")
        self._forget()

    def pieces(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return spaced_pieces(texts)

    def _encode_apart(self, pieces: list[str]) -> list[np.ndarray]:
        found = self.processor.encode([p[1:] for p in pieces], num_threads=1)
        return [np.array(ids or [self.space], dtype=np.uint32) for ids in found]  # a lone space reads as no text


def _same_bytes(ids: np.ndarray, first: np.ndarray, spelling: Spelling, texts: Texts) -> np.ndarray:
    """Which texts their tokens spell exactly."""
    ends = np.append(0, np.cumsum(spelling.size[ids]))[first]
    same = np.diff(ends) == np.diff(texts.bounds) - 1
    token_bytes = spelling.spell(ids)
    if same.all():
        inside = np.ones(len(texts.data), dtype=bool)
        inside[texts.bounds[1:] - 1] = False
        if (token_bytes == texts.data[inside]).all():
            return same
    for k in np.flatnonzero(same):
        same[k] = (token_bytes[ends[k] : ends[k + 1]] == texts.data[texts.bounds[k] : texts.bounds[k + 1] - 1]).all()
    return same


def _encoded(texts: Texts, a: ByteTokens, b: PieceTokens) -> tuple[np.ndarray, ...]:
    """Ids of both kinds and where each text's begin; no ids for texts that aren't
    spelled exactly, and which texts are."""
    (ids_a, first_a), (ids_b, first_b) = a.encode(texts), b.encode(texts)
    same = _same_bytes(ids_a, first_a, a.spelling, texts) & _same_bytes(ids_b, first_b, b.spelling, texts)
    out = []
    for ids, first in ((ids_a, first_a), (ids_b, first_b)):
        size = np.diff(first)
        out += [ids[np.repeat(same, size)].astype(np.int64), np.append(0, np.cumsum(size * same))]
    return *out, same


def _links(pairs: np.ndarray, times: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    links = pa.StructArray.from_arrays([pa.array(pairs), pa.array(times.astype(np.int32))], names=["pair", "n"])
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), links)


def aligned_texts(texts: Texts, a: ByteTokens, b: PieceTokens) -> list:
    """``MEASURES`` of whole texts."""
    ids_a, first_a, ids_b, first_b, _ = _encoded(texts, a, b)
    found = closed_groups(ids_a, ids_b, a.spelling, b.spelling)
    ends = np.append(0, np.cumsum(a.spelling.size[ids_a]))[first_a]
    link, group = (np.searchsorted(x, ends, side="right") for x in (found.link, found.end))
    names, first = found.names.tolist(), first_a + first_b
    sums = [hashlib.sha256(b"".join(names[lo:hi])[:-1]).hexdigest() if hi > lo else "" for lo, hi in zip(first, first[1:])]
    row = np.repeat(np.arange(len(texts)), np.diff(link))
    order = np.lexsort((found.pair, row))
    row, pair = row[order], found.pair[order]
    new = np.flatnonzero(np.append(True, (np.diff(row) != 0) | (np.diff(pair) != 0))) if len(pair) else NO_TOKENS
    links = _links(pair[new], np.diff(np.append(new, len(pair))), np.searchsorted(row[new], np.arange(len(texts) + 1)))
    return [np.diff(first_a), np.diff(first_b), np.diff(group), np.diff(link), pa.array(sums, pa.string()), links]


def _ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``RANGES`` of long texts: what each kind of tokenizer encodes of a range begins
    and ends at a place where it can be cut, so the two differ a little."""
    for batch in batches:
        for lo, hi, texts in chunks(batch.column(1), 1):
            number, end = batch.column(0)[lo].as_py(), len(texts.data) - 1
            if end <= 0:
                continue
            places = np.arange(0, end, RANGE_BYTES)
            cuts = []
            for pieces in (pieces_of, spaced_pieces):
                start = np.append(pieces(texts)[0], end)
                cuts.append(np.append(start[np.searchsorted(start, places)], end))
            data = texts.data.tobytes()
            for k in range(len(places)):
                parts = [pa.array([data[c[k] : c[k + 1]]], pa.binary()) for c in cuts]
                yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([k]), pa.array([int(cuts[0][k] - cuts[1][k])]), *parts], names=["text", "place", "lead", "a", "b"])


def _row(text: int, place: int, ok: bool, n_a: int, n_b: int, f: Fragment) -> dict:
    return {
        "text": text, "place": place, "ok": ok, "n_a": n_a, "n_b": n_b, "lead": f.lead, "closed": f.closed, "groups": f.groups, "pairs": f.pairs, "times": f.times,
        "head_a": f.head[0], "head_b": f.head[1], "tail_a": f.tail[0], "tail_b": f.tail[1],
    }


def _fragment_of(row: dict) -> Fragment:
    ids = {k: np.array(row[k], dtype=np.int64) for k in ("pairs", "times", "head_a", "head_b", "tail_a", "tail_b")}
    return Fragment(row["lead"], (ids["head_a"], ids["head_b"]), row["closed"], row["groups"], ids["pairs"], ids["times"], (ids["tail_a"], ids["tail_b"]))


def _long_texts(rows: DataFrame, load) -> DataFrame:
    """``MEASURES`` of ``text`` in ``rows`` (``number``, ``text``), worked out in ranges."""
    schema = rows.sparkSession.createDataFrame([], FRAGMENTS).schema
    arrow = pa.schema([(f.name, {"long": pa.int64(), "bigint": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary()}.get(f.dataType.simpleString(), pa.list_(pa.int64()))) for f in schema])

    def table(found: list[dict]) -> pa.Table:
        return pa.Table.from_pylist(found, schema=arrow)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = load()
        for batch in batches:
            for row in batch.to_pylist():
                ids, ok = [], True
                for kind, part in ((a, row["a"]), (b, row["b"])):
                    texts = Texts(np.frombuffer(part + b"\n", dtype=np.uint8), np.array([0, len(part) + 1]))
                    found, first = kind.encode(texts) if part else (NO_TOKENS, np.zeros(2, dtype=np.int64))
                    ok &= bool(_same_bytes(found, first, kind.spelling, texts).all())
                    ids.append(found.astype(np.int64))
                yield from table([_row(row["text"], row["place"], ok, *map(len, ids), fragment(row["lead"], *ids, a.spelling, b.spelling))]).to_batches()

    def join(rows_: pa.Table) -> pa.Table:
        a, b = load()
        found = rows_.sort_by("place").to_pylist()
        whole = _fragment_of(found[0])
        for row in found[1:]:
            whole = joined(whole, _fragment_of(row), a.spelling, b.spelling)
        return table([_row(found[0]["text"], found[0]["place"] // FAN_IN, all(r["ok"] for r in found), *(sum(r[c] for r in found) for c in ("n_a", "n_b")), whole)])

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                pairs, times = (np.array(row[c] if row["ok"] else [], dtype=np.int64) for c in ("pairs", "times"))
                counts = [row["n_a"], row["n_b"], row["groups"].count(b";"), int(times.sum())] if row["ok"] else [0] * 4
                sha = hashlib.sha256(row["groups"][:-1]).hexdigest() if row["ok"] else ""
                yield pa.RecordBatch.from_arrays([pa.array([row["text"]]), *(pa.array([n]) for n in counts), pa.array([sha]), _links(pairs, times, np.array([0, len(pairs)]))], names=["number", *MEASURE_NAMES])

    ranges = stored(rows.select("number", "text").mapInArrow(_ranges, RANGES).repartition("text", "place"), "text-ranges")
    found = ranges.mapInArrow(encode, schema)
    most = ranges.agg(F.max("place")).first()[0] or 0
    while True:
        found = found.groupBy("text", F.floor(F.col("place") / FAN_IN).alias("_above")).applyInArrow(join, schema)
        most //= FAN_IN
        if not most:
            break
    return found.mapInArrow(measure, StructType([StructField("number", LongType()), *MEASURES]))


def align_tokens(docs: DataFrame, byte_vocabulary: str | None = None, piece_model: str | None = None, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``keep`` (all columns if None) with how each whole text's tokens correspond.

    Adds ``n_a`` and ``n_b`` (tokens of the byte-level and of the piece vocabulary),
    ``n_groups``, ``n_links`` (pairs of tokens that share a byte), ``groups_sha256``
    (of all groups, written as ``a1,a2|b1;a3|b2``), ``count_sum`` (over the links, how
    many links of the corpus have the same two ids) and ``n_best`` (links whose count is
    the highest of their piece id; ties included).  Columns of these names are replaced.

    A text that is NULL, empty, or not spelled exactly by both kinds of tokens has
    none: its numbers are 0 and ``groups_sha256`` is empty.  Repeated rows count again.
    The vocabulary files default to those in the folder TOKENIZER_DIR.
    """
    added = {*MEASURE_NAMES, "count_sum", "n_best"} - {"links"}
    kept = [c for c in (docs.columns if keep is None else keep) if c not in added]
    context = docs.sparkSession.sparkContext
    piece_model = piece_model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(tokenizer_file(byte_vocabulary), encoding="utf-8") as f, open(piece_model, "rb") as g:
        files = context.broadcast((f.read(), g.read()))

    def load() -> tuple[ByteTokens, PieceTokens]:
        return ByteTokens.get(files.value[0]), PieceTokens.get(files.value[1])

    own = column(text).cast("string")
    rows = small_batches(docs).select(F.struct(*[column(c) for c in kept], F.lit(True).alias("_row")).alias("row"), F.when(own != "", F.concat(F.lit(" "), own)).alias("text"))
    is_long = F.coalesce(F.octet_length("text") > RANGE_BYTES, F.lit(False))
    measured = with_text_columns(rows.where(~is_long), MEASURES, lambda texts: aligned_texts(texts, *load()), keep=["row"])
    long_rows = stored(rows.where(is_long).withColumn("number", F.monotonically_increasing_id()), "long-texts")
    long_measured = long_rows.select("row", "number").join(_long_texts(long_rows, load), "number").select("row", *MEASURE_NAMES)
    measured = stored(measured.unionByName(long_measured).withColumn("number", F.monotonically_increasing_id()), "token-links")

    each = measured.select("number", F.explode("links").alias("link")).select("number", "link.pair", "link.n")
    counts = stored(each.groupBy("pair").agg(F.sum("n").alias("count")), "token-pairs")
    piece = F.col("pair").bitwiseAND(F.lit((1 << PAIR_BITS) - 1))
    best = F.col("count") == F.max("count").over(Window.partitionBy(piece))  # at most a row for each id of the other kind
    counts, _ = sized_broadcast(counts.select("pair", "count", best.alias("best")), MAX_BROADCAST_PAIRS)
    sums = each.join(counts, "pair").groupBy("number").agg(F.sum(F.col("n") * F.col("count")).alias("count_sum"), F.sum(F.when(F.col("best"), F.col("n"))).alias("n_best"))
    out = measured.drop("links").join(sums, "number", "left")
    zero = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")]
    return out.select(*[F.col("row")[c].alias(c) for c in kept], *[c for c in MEASURE_NAMES if c != "links"], *zero)


def align_tokens_job(spark, tables_dir: str) -> DataFrame:
    """How the tokens of all documents correspond."""
    return align_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"), keep=["doc_id"])
