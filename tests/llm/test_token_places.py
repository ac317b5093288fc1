"""Which line each token counts for, and how token files are laid out."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from presswatch.llm.encoder import tokenizer_file
from presswatch.llm.section_tokens import count_section_tokens
from presswatch.llm.token_files import write_token_files

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def tokens_by_line(plain, text):
    """Tokens of each line, by the line feeds before a token's first byte."""
    data, at, found = text.encode(), 0, Counter()
    for token in plain.encode(text, add_special_tokens=False).tokens:
        found[data.count(b"\n", 0, at)] += 1
        at += len(token)  # a token's name has one character a byte
    assert at == len(data)
    return [found[k] for k in range(text.count("\n") + 1)]


def test_tokens_count_for_the_line_they_begin_in(spark, odd_dir):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer_file())
    # Made-up texts: tokens of several line feeds, and characters of several tokens.
    texts = ["one\n\n\ntwo  \n three", "\n\n", "a\n\n    b\n\n\n\nc", "中文字符\n𝄞 é\nend", "", "x"]
    texts += [r.text for r in spark.read.parquet(f"{odd_dir}/documents.parquet").where("text LIKE '%\n%' AND length(text) < 3000").select("text").limit(150).collect()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {k: [None] * (t.count("\n") + 1) for k, t in enumerate(texts)}
    for r in count_section_tokens(docs).collect():
        found[r.doc_id][r.section] = r.n_tokens
        assert texts[r.doc_id][r.start_char : r.end_char].rstrip("\n") == texts[r.doc_id].split("\n")[r.section]
    assert found == {k: tokens_by_line(plain, t) for k, t in enumerate(texts)}
    assert any(0 in lines for lines in found.values())  # a line that a token from before covers


def test_token_files_can_be_read_in_parts(spark, scratch_dir):
    docs = spark.createDataFrame([(k, f"some words of text {k} " * 40) for k in range(3000)], "doc_id long, text string").coalesce(1)
    path = os.path.join(scratch_dir, "tokens")
    write_token_files(docs, path)
    files = [os.path.join(path, name) for name in os.listdir(path) if name.endswith(".parquet")]
    for file in files:
        group = pq.ParquetFile(file).metadata.row_group(0)
        columns = {group.column(k).path_in_schema.split(".")[0]: group.column(k) for k in range(group.num_columns)}
        assert any("DICTIONARY" in x for x in columns["ids"].encodings)
        assert "DELTA_BINARY_PACKED" in columns["doc_id"].encodings and not any("DICTIONARY" in x for x in columns["doc_id"].encodings)
        assert all(c.has_offset_index for c in columns.values()) and columns["doc_id"].has_column_index
