"""Groups of documents whose word shingles are nearly the same.

Two documents link when the Jaccard similarity of their sets of shingles reaches
a given share; a group is all that links connect.  No link is missed:

1. Documents with equal sets count as one.
2. The range of shingle hashes is cut into more parts than two similar sets can
   have differences, so they agree on all of some part.  Sets that agree on a
   part, directly or through others, form a cluster: all links are within clusters.
3. Signature trees join each cluster, in blocks of a bounded size.  The sets of a
   large cluster are first joined within their own block, which also holds one set of
   the cluster that all blocks have.  Only sets that this leaves outside the cluster's
   largest group are then compared with those of other blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField

from presswatch.llm.components import connected_components
from presswatch.llm.shared import column, small_batches, stored, with_text_columns
from presswatch.llm.signature_tree import linked_sets
from presswatch.llm.words import WHITE_SPACE, Texts, chunks, mixed, windows, words
from presswatch.operators.joins import sized_broadcast

HASH_BITS = 52
CLASS_RATIO = 1.5  # sizes within this ratio are cut into equally many parts
PARTS_AT_ONCE = 1 << 21  # parts a task holds before it hands them on

COMMON_SAMPLE = 16  # common shingles are counted in one in so many texts
COMMON_TIMES = 3  # there
MAX_COMMON = 1 << 20

MAX_BROADCAST_SAMPLES = 1_000_000  # rows of three numbers; more are joined by a shuffle of the texts

BLOCK_SETS = 1000
BLOCK_SHINGLES = 1 << 20


def shingle_sets(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, ascending, and where each text's begin."""
    found = words(texts, WHITE_SPACE)
    first, hashes = windows(found, size)
    row = np.searchsorted(found.first, first, side="right") - 1
    both = np.unique(row.astype(np.uint64) << np.uint64(HASH_BITS) | hashes >> np.uint64(64 - HASH_BITS))
    bounds = np.searchsorted(both, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(HASH_BITS))
    return both & np.uint64((1 << HASH_BITS) - 1), bounds


def set_hashes(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A hash of each set; 0 for an empty one."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(shingles))])
    return mixed(sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64)


def common_shingles(texts: DataFrame, size: int) -> np.ndarray:
    """Hashes of shingles that several texts of a sample have, ascending; the most
    frequent if there are many.  They only steer which parts are compared: results
    are the same with any, or none."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, texts_ in chunks(batch.column(0)):
                found, times = np.unique(shingle_sets(texts_, size)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times)], names=["shingle", "n"])

    sample = texts.where(F.pmod(F.xxhash64("text"), F.lit(COMMON_SAMPLE)) == 0).mapInArrow(run, "shingle long, n long")
    counts = sample.groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") >= COMMON_TIMES)
    return np.sort(counts.orderBy(F.desc("n"), "shingle").limit(MAX_COMMON).select("shingle").toArrow()["shingle"].to_numpy()).view(np.uint64)


def part_hashes(shingles: np.ndarray, bounds: np.ndarray, numerator: int, denominator: int, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the parts of each set, and the row each belongs to.

    Similar sets differ in at most ``(denominator - numerator) / numerator`` of
    the smaller one's size.  A set is cut for its own class of sizes and for the
    class of the largest set it may be similar to.  First only shingles that aren't
    ``common`` are cut.  If a set has more parts with any of these than there can
    be differences, every similar set agrees on one of them.  A set that has not is
    cut again with all its shingles; if that isn't enough either, its empty parts
    count too.
    """
    size = np.diff(bounds)
    most = size * (denominator - numerator) // numerator  # differences
    log = math.log(CLASS_RATIO)
    own = np.ceil(np.log(np.maximum(size, 1)) / log - 1e-9).astype(np.int64)
    largest = np.ceil(np.log(np.maximum(size * denominator / numerator, 1)) / log + 1e-9).astype(np.int64)
    every_row = np.repeat(np.arange(len(size)), size)
    rare = np.ones(len(shingles), dtype=bool)
    if len(common):
        rare = common[np.minimum(np.searchsorted(common, shingles), len(common) - 1)] != shingles
    keys, rows = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]

    def cut(level: np.ndarray, parts: np.ndarray, chosen: np.ndarray, kind: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Adds the parts that hold any of the ``chosen`` shingles; returns how many
        each set has, and their rows and numbers."""
        row, values = every_row[chosen], shingles[chosen]
        part = ((values >> np.uint64(HASH_BITS - 32)) * parts[row].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        first = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(part, prepend=-1) != 0))
        row_, part_ = row[first], part[first]
        if len(first):
            keys.append(mixed(np.add.reduceat(mixed(values), first) + named(level[row_], part_, kind)))
            rows.append(row_)
        return np.bincount(row_, minlength=len(size)), row_, part_

    def named(level: np.ndarray, part: np.ndarray, kind: int) -> np.ndarray:
        return mixed((kind << 60 | level << 40 | part).astype(np.uint64))

    for step in range(int((largest - own).max(initial=0)) + 1):
        level = own + step
        used = (most > 0) & (level <= largest)
        parts = (1.1 * np.exp(log * level) * (denominator - numerator) / numerator).astype(np.int64) + 2
        filled, _, _ = cut(level, parts, rare & used[every_row], 0)
        few = used & (filled <= most)
        if few.any():
            filled, row, part = cut(level, parts, few[every_row], 1)
            for k in np.flatnonzero(few & (filled <= most)):
                empty = np.setdiff1d(np.arange(parts[k]), part[row == k])
                keys.append(mixed(named(level[k], empty, 1)))
                rows.append(np.full(len(empty), k))
    return np.concatenate(keys), np.concatenate(rows)


def _clustered(texts: DataFrame, size: int, numerator: int, denominator: int) -> DataFrame:
    """``node`` (a set) and ``root`` (its cluster) of sets that agree on a part."""
    common = texts.sparkSession.sparkContext.broadcast(common_shingles(texts, size))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, sets, waiting = [], [], 0

        def hand_on() -> pa.RecordBatch:
            """Each part once, with the first set that has it.  The other sets that
            have it link to that one: two rows with a part of their own."""
            key, at, which = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
            own = np.concatenate(sets)
            first = own[at]
            links = np.unique(np.stack([own, first[which]])[:, own != first[which]], axis=1)
            names = mixed(links[0].view(np.uint64) + mixed(links[1].view(np.uint64)))
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate([key, names, names]).view(np.int64)), pa.array(np.concatenate([first, *links]))], names=["part", "a"])

        for batch in batches:
            for _, _, texts_ in chunks(batch.column(0)):
                shingles, bounds = shingle_sets(texts_, size)
                key, row = part_hashes(shingles, bounds, numerator, denominator, common.value)
                keys.append(key)
                sets.append(set_hashes(shingles, bounds)[row])
                waiting += len(key)
                if waiting > PARTS_AT_ONCE:
                    yield hand_on()
                    keys, sets, waiting = [], [], 0
        if waiting:
            yield hand_on()

    parts = texts.mapInArrow(run, "part long, a long")
    # Each task names a part once, so there are at most as many rows of it as tasks.
    return connected_components(parts.selectExpr("a", "min(a) OVER (PARTITION BY part) AS b"))


def _links(dealt: DataFrame, numerator: int, denominator: int) -> DataFrame:
    """Links (``a``, ``b``) that connect the similar sets of each ``cluster``, ``i`` and
    ``j``: within block ``i`` if ``i`` is ``j``, else between the two ``block``s."""

    def join(table: pa.Table) -> pa.Table:
        node, block = table["node"].to_numpy(), table["block"].to_numpy()
        i, j = table["i"][0].as_py(), table["j"][0].as_py()
        lists = table["shingles"].combine_chunks()
        values, at = lists.values.to_numpy(), lists.offsets.to_numpy()
        _, once = np.unique(node, return_index=True)  # repeated rows of a set
        # Similar sets mostly have the same smallest shingle, so they become neighbours.
        once = once[np.lexsort((node[once], values[at[once]], block[once] != i))]
        sets_ = [values[at[k] : at[k + 1]] for k in once]
        cut = int((block[once] == i).sum())
        root = linked_sets(sets_, None, numerator, denominator) if i == j else linked_sets(sets_[:cut], sets_[cut:], numerator, denominator) if 0 < cut < len(once) else np.arange(len(once))
        linked = root != np.arange(len(root))
        return pa.table({"a": node[once][linked], "b": node[once][root[linked]]})

    return dealt.select("cluster", "node", "shingles", "block", "i", "j").groupBy("cluster", "i", "j").applyInArrow(join, "a long, b long")


def _in_blocks(sets: DataFrame, keys: list[str], name: str) -> DataFrame:
    """``sets`` of more than one set for each of ``keys``, with the number of their
    blocks as ``name``."""
    sizes = sets.groupBy(*keys).agg(F.count("node").alias("n"), F.sum(F.size("shingles")).alias("s"))
    blocks = F.greatest(F.ceil(F.col("n") / BLOCK_SETS), F.ceil(F.col("s") / BLOCK_SHINGLES), F.lit(1)).cast("int")
    return sizes.select(*keys, "n", blocks.alias(name))


def _each(count: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count) - 1))


def _joined(sets: DataFrame, numerator: int, denominator: int) -> DataFrame:
    """``node`` and ``root`` of the sets (``cluster``, ``node``, ``shingles``) that links
    connect, directly or through others."""
    blocks = _in_blocks(sets, ["cluster"], "blocks").where("n > 1").drop("n")
    dealt = sets.join(blocks, "cluster").withColumn("block", F.pmod(F.hash("node"), "blocks"))
    shared = sets.groupBy("cluster").agg(F.min("node").alias("node"))
    shared = dealt.where("blocks > 1").join(shared, ["cluster", "node"], "left_semi").withColumn("block", _each("blocks"))
    own = dealt.unionByName(shared).withColumn("i", F.col("block")).withColumn("j", F.col("block"))
    links = stored(_links(own, numerator, denominator), "block-links")
    large = dealt.where("blocks > 1").select("cluster", "node", "shingles")
    if large.isEmpty():
        return connected_components(links)

    placed = large.join(connected_components(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
    placed = stored(placed, "placed-sets")
    counts = placed.groupBy("cluster", "root").agg(F.count("node").alias("n"))
    main = counts.groupBy("cluster").agg(F.max_by("root", F.struct("n", "root")).alias("main"))
    main, _ = sized_broadcast(main, MAX_BROADCAST_SAMPLES)
    placed = placed.join(main, "cluster").withColumn("apart", F.col("root") != F.col("main"))
    sizes = _in_blocks(placed, ["cluster", "apart"], "blocks")
    sizes = sizes.groupBy("cluster").agg(F.max(F.when(F.col("apart"), F.col("blocks"))).alias("rest"), F.max(F.when(~F.col("apart"), F.col("blocks"))).alias("most"))
    sizes, _ = sized_broadcast(sizes.where("rest IS NOT NULL"), MAX_BROADCAST_SAMPLES)
    placed = placed.join(sizes, "cluster").drop("root", "main")
    place = F.hash("node")
    rest = placed.where("apart").withColumn("block", F.pmod(place, "rest"))
    among = rest.withColumn("other", _each("rest")).withColumn("i", F.least("block", "other")).withColumn("j", F.greatest("block", "other")).drop("other")
    # Blocks of the largest group are numbered after those of the rest.
    towards = rest.withColumn("i", F.col("block")).withColumn("j", _each("most")).withColumn("j", F.col("rest") + F.col("j"))
    back = placed.where("NOT apart").withColumn("block", F.col("rest") + F.pmod(place, "most")).withColumn("j", F.col("block")).withColumn("i", _each("rest"))
    more = _links(among.unionByName(towards).unionByName(back), numerator, denominator)
    return connected_components(links.unionByName(more))


def group_similar(docs: DataFrame, size: int = 5, numerator: int = 8, denominator: int = 10, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` (the smallest key of its group)
    of every document.

    A document's set: its distinct shingles of ``size`` words between white space,
    A-Z in lower case; a shorter text is one shingle; a text that is NULL or has no
    word has none and is a group of its own.  Documents link when their sets'
    Jaccard similarity is ``numerator / denominator`` or more.  Repeated rows are
    in one group.  A group without any key has none.  Other columns are ignored.
    """
    rows = small_batches(docs).select(column(key).alias("key"), column(text).cast("string").alias("text"))

    def describe(texts: Texts) -> list:
        shingles, bounds = shingle_sets(texts, size)
        return [np.diff(bounds), set_hashes(shingles, bounds)]

    fields = [StructField("n_shingles", LongType()), StructField("node", LongType())]
    described = stored(with_text_columns(rows.withColumn("sum", F.xxhash64("text")), fields, describe, keep=["key", "sum"]), "shingle-sets")

    clusters = stored(_clustered(rows.select("text"), size, numerator, denominator), "clusters")
    # One document for each set that is in a cluster; its text gives the shingles again.
    samples = described.join(clusters, "node").groupBy("node", F.col("root").alias("cluster")).agg(F.min(F.struct("key", "sum")).alias("one"))
    samples, _ = sized_broadcast(samples.select("cluster", "one.key", "one.sum"), MAX_BROADCAST_SAMPLES)
    texts_of = rows.withColumn("sum", F.xxhash64("text")).alias("d").join(samples.alias("s"), F.expr("d.key <=> s.key AND d.sum = s.sum")).select("cluster", "text")

    def spell(texts: Texts) -> list:
        shingles, bounds = shingle_sets(texts, size)
        return [set_hashes(shingles, bounds), pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(shingles.view(np.int64)))]

    sets = stored(with_text_columns(texts_of, [StructField("node", LongType()), StructField("shingles", ArrayType(LongType()))], spell, keep=["cluster"]), "clustered-sets")
    groups = _joined(sets, numerator, denominator)

    own = F.when(F.col("n_shingles") > 0, F.coalesce("root", "node"))
    placed = stored(described.join(groups, "node", "left").select("key", "n_shingles", own.alias("root")), "placed-documents")
    # Stored first, so that a group of very many documents is split over tasks in the join.
    smallest = stored(placed.where("root IS NOT NULL").groupBy("root").agg(F.min("key").alias("least")), "smallest-keys")
    return placed.join(smallest, "root", "left").select(F.col("key").alias(key), "n_shingles", F.when(F.col("root").isNull(), F.col("key")).otherwise(F.col("least")).alias("component_id"))


def group_similar_job(spark, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return group_similar(spark.read.parquet(f"{tables_dir}/documents.parquet"), size=3, numerator=9, denominator=10)
