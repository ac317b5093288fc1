"""Token ids of a corpus as Parquet files that can be read in parts.

A row is a document: its id, where it stands in the sequence of all ids, and its
ids as a list.  Rows ascend by document id across and within files.  Ids are
dictionary-encoded (a vocabulary is a small dictionary), the other numbers are
delta-encoded; small row groups and page indexes let a reader fetch the ids of a
few documents, or the columns without ids, and skip the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from presswatch.llm.encoder import Encoder, tokenizer_file
from presswatch.llm.shared import shared_path, small_batches
from presswatch.llm.words import chunks

END_ID = 0  # follows each document

SCHEMA = "doc_id long, part int, first long, n_tokens long, ids array<int>"

WRITE_OPTIONS = {
    "parquet.writer.version": "PARQUET_2_0",  # delta encoding where there's no dictionary
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#ids.list.element": "true",
    "parquet.dictionary.page.size": str(1 << 20),
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
    "compression": "zstd",
}


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None, text: str = "text", key: str = "doc_id") -> None:
    """Encode every whole text of ``docs`` and write the ids to ``path``.

    A NULL text is an empty one and has only the end id.  Rows that repeat an id
    stand next to each other, ordered by a hash of the text; rows without an id
    come last.  Other columns are ignored.  An empty table gives an empty file.
    """
    with open(tokenizer_file(tokenizer), encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, written = Encoder.get(vocabulary.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            for lo, hi, texts in chunks(batch.column(1)):
                ids, bounds = encoder.encode(texts)
                ids = np.insert(ids.astype(np.int32), bounds[1:], END_ID)
                bounds = bounds + np.arange(len(bounds))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(lo, hi - lo),
                        pa.array(np.full(hi - lo, part, np.int32)),
                        pa.array(written + bounds[:-1]),
                        pa.array(np.diff(bounds)),
                        pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids)),
                    ],
                    names=["doc_id", "part", "first", "n_tokens", "ids"],
                )
                written += int(bounds[-1])

    order = [F.col("doc_id").asc_nulls_last(), F.col("tie")]
    rows = small_batches(docs).select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text")).withColumn("tie", F.xxhash64("text"))
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")
    placed.mapInArrow(run, SCHEMA).write.options(**WRITE_OPTIONS).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The rows written, with ``start``: the number of ids of all documents before.

    Filters on ``doc_id`` skip row groups and pages; columns that aren't selected
    aren't read.
    """
    rows = spark.read.schema(SCHEMA).parquet(path)
    sizes = rows.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = F.sum("size").over(Window.orderBy("part")) - F.col("size")  # one row a file
    starts = sizes.select("part", before.alias("before"))
    return rows.join(F.broadcast(starts), "part").select("doc_id", (F.col("before") + F.col("first")).alias("start"), "n_tokens", "ids")


def token_checksums(rows: DataFrame) -> DataFrame:
    """``read_token_files``' rows with the CRC-32 of their ids, as little-endian
    unsigned 32-bit integers, in the ids' place."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(3)
            ids, bounds = lists.values.to_numpy().astype("<u4"), lists.offsets.to_numpy()
            sums = [zlib.crc32(ids[lo:hi]) for lo, hi in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return rows.select("doc_id", "start", "n_tokens", "ids").mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files_of(docs: DataFrame) -> DataFrame:
    """Write the documents' token files to a new shared folder, read them back and
    return where each document stands and its checksum."""
    path = shared_path(docs.sparkSession, "token-files")
    write_token_files(docs, path)
    return token_checksums(read_token_files(docs.sparkSession, path))


def token_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token files of all documents."""
    return token_files_of(spark.read.parquet(f"{tables_dir}/documents.parquet"))
