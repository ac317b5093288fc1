"""A mix of sources with given shares of words, by systematic sampling.

Each document of a source is expected in the mix equally often: the source's
target over its size.  Documents are lined up, their expected copies are summed
from the first on, a random offset is added, and a document is taken once for
every whole number that its part of the sum crosses.  Lined up by size, long and
short documents are taken alike, so a source's words differ from its target by less
than its longest document has, times the most copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presswatch.llm.shared import column, parts_with_text, stored

WEIGHTS = (1, 2, 3)  # of the sources in order of name, over and over
MAX_COPIES = 3

SHARDS = 1024  # that documents of one source and size are dealt to


def word_count(text: Column) -> Column:
    """Words between white space; 0 for NULL."""
    return _never_null(parts_with_text(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+")), 0)


def _never_null(value: Column, instead: int | str) -> Column:
    """A join key that Spark knows to have no NULL, so it adds no filter that works it out again."""
    return F.coalesce(value, F.lit(instead))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MAX_COPIES) -> DataFrame:
    """``target`` words of each source (``source``, empty for none; ``source_size``).

    Sources share all words by weight.  None gets more than ``most`` times its own
    size; what it would get beyond goes to the others by weight.  Sources that reach
    their limit do so in order of limit over weight, so running sums in that order
    tell which do.
    """
    order = [F.col("source") == "", F.col("source")]
    place = F.row_number().over(Window.orderBy(*order)) - 1
    limit = (F.col("source_size") * most).cast("double")
    rows = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))).withColumn("limit", limit)
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), *order)
    every = Window.partitionBy()
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    share = left / F.sum("weight").over(by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    rows = rows.withColumn("share", share)  # for each unit of weight, if those before are at their limits
    level = F.min(F.when(F.col("share") * F.col("weight") <= F.col("limit"), F.struct((F.col("limit") / F.col("weight")).alias("at"), "share"))).over(every)["share"]
    return rows.withColumn("level", level).select("source", "source_size", F.least(F.col("limit"), F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))).alias("target"))


def _crossed(first: Column, last: Column) -> Column:
    """Whole numbers that the sum of expected copies crosses between two places."""
    return F.floor(F.col("expected") * last + F.col("offset")) - F.floor(F.col("expected") * first + F.col("offset"))


def mix_sources(docs: DataFrame, seed: int = 0, text: str = "text", source: str = "source", key: str = "doc_id", keep: list[str] | None = None) -> DataFrame:
    """``keep`` (all columns if None) with ``size``, ``source_size``, ``target``,
    ``copies`` (how often the mix takes the document) and ``taken`` (words taken).

    Columns of these names are replaced.  Documents without a source are a source of
    their own, named last.  A NULL text has no words and may be taken as often as
    others.  A source without words has target 0 and none of it is taken.  Equal
    rows are each placed, in any order.  The same rows and ``seed`` give the same mix.
    """
    added = ("size", "source_size", "target", "copies", "taken")
    kept = [c for c in (docs.columns if keep is None else keep) if c not in added]
    draw = F.xxhash64(column(key).cast("string"), column(text).cast("string"), F.lit(seed))
    rows = docs.select(
        F.struct(*[column(c) for c in kept], F.lit(True).alias("_row")).alias("row"),
        # Sources as keys: a mark and the name, or nothing without a source.
        _never_null(F.concat(F.lit("="), column(source).cast("string")), "").alias("source"),
        word_count(column(text).cast("string")).alias("size"),
        draw.alias("draw"),
    ).withColumn("shard", _never_null(F.pmod("draw", F.lit(SHARDS)).cast("int"), 0))

    # How many documents stand before each shard of a size, counted on shards, not documents.
    shards = stored(rows.groupBy("source", "size", "shard").agg(F.count(F.lit(1)).alias("n")), "mix-shards")
    sizes = shards.groupBy("source", "size").agg(F.sum("n").alias("n"))
    before_size = F.sum("n").over(Window.partitionBy("source").orderBy(F.desc("size"))) - F.col("n")
    before_shard = F.sum("n").over(Window.partitionBy("source", "size").orderBy("shard")) - F.col("n")
    lined_up = sizes.withColumn("before_size", before_size)
    targets = source_targets(sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size")))
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 30)) / (1 << 30)
    sources = targets.withColumn("expected", expected).withColumn("offset", offset)
    before = (F.col("before_shard") + F.col("before_size")).alias("before")
    places = (
        shards.withColumn("before_shard", before_shard)
        .join(lined_up.drop("n"), ["source", "size"])
        .join(sources, "source")
        .select("source", "size", "shard", before, "source_size", "target", "expected", "offset")
    )
    # The join and the numbering deal rows out by the same keys, so texts move once.
    keys = ["source", "size", "shard"]
    placed = rows.join(places, keys)
    within = F.row_number().over(Window.partitionBy(*keys).orderBy("draw"))
    place = F.col("before") + within
    copies = _crossed(place - 1, place)
    placed = placed.select("row", "size", "source_size", "target", copies.alias("copies"))
    return placed.select(*[F.col("row")[c].alias(c) for c in kept], "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def mix_sources_job(spark, tables_dir: str) -> DataFrame:
    """How much of every document a mix of all sources takes."""
    return mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet"), keep=["doc_id"])
