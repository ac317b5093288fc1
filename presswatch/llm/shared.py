"""What the corpus operators share: stored intermediate tables and per-text columns."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from presswatch.llm.words import Texts, chunks
from presswatch.session import checkpoint_root, stored


def shared_path(spark: SparkSession, name: str) -> str:
    """A new folder under the checkpoint folder, which every machine sees."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


TEXTS_IN_BATCH = "2000"


def small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, with texts going to Python in smaller batches than other rows do, as
    they are long.  A batch size that the session sets itself stays."""
    conf, name = docs.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if conf.get(name) == "10000":  # Spark's default
        conf.set(name, TEXTS_IN_BATCH)
    return docs


def column(name: str) -> Column:
    """The column of exactly this name, dots and all."""
    return F.col("`" + name.replace("`", "``") + "`")


def with_text_columns(
    docs: DataFrame,
    fields: Sequence[StructField],
    compute: Callable[[Texts], Sequence[np.ndarray | pa.Array]],
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """``keep`` (all columns if None) plus columns computed from each whole text.

    ``compute`` gets a few whole texts and returns one array per field.  Input
    columns that have the name of a computed one are replaced.
    """
    names = {f.name for f in fields}
    kept = [c for c in (docs.columns if keep is None else keep) if c not in names]
    # A text that is kept is sent once.
    inside = text in kept and docs.schema[text].dataType == StringType()
    own = F.lit(None).cast("string") if inside else column(text).cast("string")
    rows = small_batches(docs).select(F.struct(*[column(c) for c in kept], F.lit(True).alias("_row")).alias("row"), own.alias("text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = batch.column(0)
            for lo, hi, texts in chunks(row.field(kept.index(text)) if inside else batch.column(1)):
                found = [pa.array(x) if isinstance(x, np.ndarray) else x for x in compute(texts)]
                yield pa.RecordBatch.from_arrays([row.slice(lo, hi - lo), *found], names=["row", *(f.name for f in fields)])

    schema = StructType([rows.schema["row"], *fields])
    out = rows.mapInArrow(run, schema)
    return out.select(*[F.col("row")[c].alias(c) for c in kept], *[column(f.name) for f in fields])


def parts_with_text(parts: Column) -> Column:
    """How many parts of a split text aren't empty; only the first and last can be."""
    empty = (F.get(parts, F.lit(0)) == "").cast("long") + ((F.size(parts) > 1) & (F.get(parts, F.size(parts) - 1) == "")).cast("long")
    return F.size(parts).cast("long") - empty


def remainder(key: Column, modulus: int) -> Column:
    """crc32 of the key's text modulo ``modulus``; 0 for a NULL key."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % modulus, F.lit(0))
