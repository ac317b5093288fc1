"""The corpus pipeline decides on each row, whatever its id."""

from __future__ import annotations

import corpus_pipeline


def test_rows_without_an_id_or_with_a_shared_one(spark, scratch_dir):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    rows = [(None, f"see {item} here"), (None, "one clean text of some words"), (None, "one clean text of some words"), (5, "red green blue white black grey"), (5, "north east south west up down"), (5, item)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(f"{scratch_dir}/documents.parquet")
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    clean = corpus_pipeline.drop_benchmark_text(spark, docs, scratch_dir)
    assert sorted(r.text for r in clean.collect()) == sorted(t for _, t in rows if item not in t)
    single = corpus_pipeline.keep_one_of_each_group(spark, docs, scratch_dir)
    assert sorted(r.text for r in single.collect()) == sorted({t for _, t in rows})


CLASHING = ["size", "score", "target", "row_number", "taken", "copies", "rejected", "row_file", "order", "source_size", "lang_pred", "input column 1"]


def test_stages_return_columns_that_operators_also_use(spark, scratch_dir):
    spark.createDataFrame([(1, "nothing of this stands anywhere in any of the documents below")], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    words = ["north", "east", "south", "west", "river", "stone", "cloud", "field"]
    rows = [(k, " ".join(words[(k * j + j) % 8] + str(k) * (j % 3 > 1) for j in range(40)), "en", "a", *[f"{c} {k}" for c in CLASHING]) for k in range(60)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "lang", "source", *CLASHING])
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    given = {r.doc_id: r for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, scratch_dir)
        assert found.columns == docs.columns, name
        kept = found.collect()
        assert kept and all(r == given[r.doc_id] for r in kept), name
