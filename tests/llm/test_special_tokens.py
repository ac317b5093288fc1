"""Texts that hold the vocabulary's own marks, against the plain tokenizer."""

from __future__ import annotations

import functools
import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from presswatch.llm.encoder import Encoder, tokenizer_file
from presswatch.llm.words import chunks

# Made-up texts: whole and broken marks among odd spaces.
PARTS = st.sampled_from(["<|endoftext|>", "<|endoftext", "|>", "<", "a", "b1", " ", "  ", "\n", ".", "'s", "é"])


@functools.cache
def plain_tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_file())


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(PARTS, max_size=12).map("".join), min_size=1, max_size=5))
def test_special_tokens_encode_like_whole_texts(texts):
    texts = ["a <|endoftext|> b", *texts]
    plain = plain_tokenizer()
    with open(tokenizer_file(), encoding="utf-8") as f:
        encoder = Encoder.get(f.read())
    for lo, hi, part in chunks(pa.array(texts)):
        ids, first = encoder.encode(part)
        assert [ids[a:b].tolist() for a, b in zip(first[:-1], first[1:])] == [plain.encode(t, add_special_tokens=False).ids for t in texts[lo:hi]]
