"""Secrets in texts, told from examples by how many owners have them.

Patterns find what may be a credential.  The hashes of these candidates are counted
over the whole corpus: in how many repositories, and of how many owners, each stands.
A value that several owners have, or very many repositories, is an example that was
copied; one that stays with its owner looks live.  Candidates of the wider patterns count only if they look live.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from presswatch.llm.shared import column, stored, with_text_columns
from presswatch.llm.words import Texts, span_hashes
from presswatch.operators.joins import sized_broadcast

# Each pattern with its group that is the value, and how long a value must be.  Matches
# are sought from the left, without overlaps, before short values are dropped.
BASE_PATTERNS = {
    "assign": (rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    "access": (rb"AKIA[A-Z0-9]+", 0, 16),
    "hex": (rb"[0-9a-f]+", 0, 32),
}
# Formats of known services, and strings of mixed letters and digits that no word has.
WIDER_PATTERNS = {
    "service": (
        rb"gh[opsur]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{60,}|glpat-[A-Za-z0-9_-]{20,}|xox[abeoprs]-[A-Za-z0-9-]{10,}"
        rb"|AIza[A-Za-z0-9_-]{35}|[rs]k_live_[A-Za-z0-9]{16,}|npm_[A-Za-z0-9]{36}|SG\.[A-Za-z0-9_-]{22}\.[A-Za-z0-9_-]{43}"
        rb"|eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}",
        0,
        0,
    ),
    "random": (rb"[A-Za-z0-9_-]+", 0, 24),
}
KINDS = (*BASE_PATTERNS, *WIDER_PATTERNS)
WIDER = len(BASE_PATTERNS)  # the first of the wider kinds

COPIED_BY = 3  # owners of a value that is an example,
SPREAD_OVER = 50  # or repositories, even of one owner

MAX_BROADCAST_VALUES = 4_000_000  # copied values; more are joined by a shuffle

_RUNS = {"hex": np.frombuffer(b"0123456789abcdef", np.uint8), "random": np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789_-", np.uint8)}

SPAN = StructType([StructField(n, IntegerType()) for n in ("start", "kind", "end")] + [StructField("value", LongType())])


def _runs(data: np.ndarray, members: np.ndarray, least: int) -> np.ndarray:
    """Start and end of each longest run of the given bytes."""
    inside = np.zeros(256, dtype=bool)
    inside[members] = True
    change = np.flatnonzero(np.diff(inside[data].view(np.int8), prepend=0, append=0))
    runs = change.reshape(-1, 2)
    return runs[runs[:, 1] - runs[:, 0] >= least]


def _mixed(data: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Those runs that hold a capital, a small letter and three digits."""
    for first, last, times in (("A", "Z", 1), ("a", "z", 1), ("0", "9", 3)):
        seen = np.concatenate([[0], np.cumsum((data >= ord(first)) & (data <= ord(last)))])
        runs = runs[seen[runs[:, 1]] - seen[runs[:, 0]] >= times]
    return runs


def candidates(texts: Texts) -> pa.ListArray:
    """What may be a secret in each text, as ``SPAN``: characters from ``start`` to
    before ``end``, the kind's number, and a hash of the value.  Of the wider kinds,
    only what overlaps no span of a kind before."""
    data, buffer = texts.data, texts.data.tobytes()
    spans, values = [], []
    taken = np.zeros(len(data) + 1, dtype=np.int64)  # bytes within a span, summed up
    for number, (kind, (pattern, group, least)) in enumerate((BASE_PATTERNS | WIDER_PATTERNS).items()):
        if kind in _RUNS:
            runs = _runs(data, _RUNS[kind], least)
            span = value = _mixed(data, runs) if kind == "random" else runs
        else:
            found = [(*m.span(), *m.span(group)) for m in re.finditer(pattern, buffer) if m.end(group) - m.start(group) >= least]
            both = np.array(found, dtype=np.int64).reshape(-1, 4)
            span, value = both[:, :2], both[:, 2:]
        if number >= WIDER:
            free = taken[span[:, 0]] == taken[span[:, 1]]
            span, value = span[free], value[free]
        if number >= WIDER - 1:
            edges = np.zeros(len(data) + 1, dtype=np.int64)
            for earlier in (*(x[:, ::2] for x in spans), span):
                np.add.at(edges, earlier[:, 0], 1)
                np.add.at(edges, earlier[:, 1], -1)
            taken[1:] = np.cumsum(np.cumsum(edges[:-1]) > 0)
        spans.append(np.column_stack([span[:, 0], np.full(len(span), number), span[:, 1]]))
        values.append(value)
    spans, values = np.concatenate(spans), np.concatenate(values)
    order = np.lexsort((spans[:, 1], spans[:, 0]))
    spans, values = spans[order], values[order]
    row = np.searchsorted(texts.bounds, spans[:, 0], side="right") - 1
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    shift = characters[texts.bounds[row]]
    fields = [characters[spans[:, 0]] - shift, spans[:, 1], characters[spans[:, 2]] - shift]
    hashes = span_hashes(data, values[:, 0], values[:, 1]).view(np.int64)
    found = pa.StructArray.from_arrays([*(pa.array(x.astype(np.int32)) for x in fields), pa.array(hashes)], fields=[pa.field(f.name, pa.int64() if f.name == "value" else pa.int32()) for f in SPAN])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(len(texts) + 1)).astype(np.int32)), found)


def value_owners(spans: DataFrame) -> DataFrame:
    """``repositories`` and ``owners`` of each ``value``, from rows of ``value``,
    ``owner`` and ``repository``.  Rows without an owner are one owner's."""
    by_owner = spans.select("value", "owner", "repository").distinct().groupBy("value", "owner").agg(F.count(F.lit(1)).alias("repositories"))
    return by_owner.groupBy("value").agg(F.sum("repositories").alias("repositories"), F.count(F.lit(1)).alias("owners"))


def _named(spans: Column) -> Column:
    """``kind:start:end`` of each span, parted by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def scan_secrets(docs: DataFrame, repository: str = "repository", owner: str = "owner", copied_by: int = COPIED_BY, spread_over: int = SPREAD_OVER, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``keep`` (all columns if None) with the secrets in each whole text.

    Adds ``n_assign``, ``n_access`` and ``n_hex`` (matches of BASE_PATTERNS, whoever
    has them), ``base_sha256`` (of these matches, as ``spans`` writes them), ``spans``
    (those and the live-looking matches of WIDER_PATTERNS that overlap none of them,
    as ``kind:start:end`` in characters, by start), and ``n_live`` and ``n_copied``:
    how many of these spans hold a value that looks live, and how many one that at
    least ``copied_by`` owners or ``spread_over`` repositories have.  Columns of these names are replaced.

    A NULL or empty text has none.  Repeated rows get equal results and count as one
    repository.  Rows without an owner, or a repository, share an unnamed one.
    """
    added = ("n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_live", "n_copied")
    kept = [c for c in (docs.columns if keep is None else keep) if c not in added]
    rows = docs.select(
        F.struct(*[column(c) for c in kept], F.lit(True).alias("_row")).alias("row"),
        column(repository).cast("string").alias("repository"),
        column(owner).cast("string").alias("owner"),
        column(text).cast("string").alias("text"),
    )
    found = with_text_columns(rows, [StructField("found", ArrayType(SPAN))], lambda texts: [candidates(texts)], keep=["row", "repository", "owner"])
    found = stored(found.withColumn("number", F.monotonically_increasing_id()), "secret-candidates")

    each = found.select("number", "repository", "owner", F.explode("found").alias("span")).withColumn("value", F.col("span.value"))
    copied = value_owners(each).where((F.col("owners") >= copied_by) | (F.col("repositories") >= spread_over)).select("value", F.lit(True).alias("copied"))
    copied, _ = sized_broadcast(stored(copied, "copied-values"), MAX_BROADCAST_VALUES)
    judged = each.join(copied, "value", "left").groupBy("number")
    span = F.struct("span.start", "span.kind", "span.end", F.col("copied").isNotNull().alias("copied"))
    judged = judged.agg(F.filter(F.array_sort(F.collect_list(span)), lambda s: (s["kind"] < WIDER) | ~s["copied"]).alias("all"))
    none = F.array().cast(judged.schema["all"].dataType)
    out = found.select("row", "number").join(judged, "number", "left").select("row", F.coalesce("all", none).alias("all"))
    base = F.filter("all", lambda s: s["kind"] < WIDER)
    return out.select(
        *[F.col("row")[c].alias(c) for c in kept],
        *[F.size(F.filter("all", lambda s: s["kind"] == n)).cast("long").alias(f"n_{kind}") for n, kind in enumerate(BASE_PATTERNS)],
        F.sha2(_named(base), 256).alias("base_sha256"),
        _named(F.col("all")).alias("spans"),
        F.size(F.filter("all", lambda s: ~s["copied"])).cast("long").alias("n_live"),
        F.size(F.filter("all", lambda s: s["copied"])).cast("long").alias("n_copied"),
    )


def scan_secrets_job(spark, tables_dir: str) -> DataFrame:
    """Secrets in all documents.  A document stands for a repository, its source for the owner."""
    return scan_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet"), repository="doc_id", owner="source", keep=["doc_id"])
