"""Token alignment against the plain tokenizers and overlaps found one by one."""

from __future__ import annotations

import hashlib
import os
from collections import Counter
from functools import reduce

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from presswatch.llm import token_alignment
from presswatch.llm.fragments import Spelling, fragment, joined
from presswatch.llm.token_alignment import align_tokens, align_tokens_job

needs_tokenizer = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def groups_by_hand(a, b):
    """Groups and links of two lists of (id, bytes) that spell the same."""
    groups, links, open_, ends = [], [], ([], []), [0, 0]
    waiting = (list(reversed(a)), list(reversed(b)))
    while waiting[0] or waiting[1]:
        k = int(ends[0] > ends[1] or not waiting[0])  # the kind that is behind
        id_, spelled = waiting[k].pop()
        open_[k].append((id_, ends[k], ends[k] + len(spelled)))
        ends[k] += len(spelled)
        if ends[0] == ends[1]:
            groups.append("|".join(",".join(str(t[0]) for t in side) for side in open_))
            links += [(x[0], y[0]) for x in open_[0] for y in open_[1] if x[1] < y[2] and y[1] < x[2]]
            open_ = ([], [])
    return groups, links


def by_hand(texts):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders

    a = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    keys = {chr(c): c for c in [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]}
    keys |= {chr(256 + n): c for n, c in enumerate(c for c in range(256) if chr(c) not in keys)}
    out = []
    for text in texts:
        groups, links, n = [], [], (0, 0)
        if text:
            found = a.encode(" " + text, add_special_tokens=False)
            ta = [(i, bytes(keys[c] for c in t)) for i, t in zip(found.ids, found.tokens)]
            tb = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)]
            whole = (" " + text).encode()
            if b"".join(t for _, t in ta) == whole == b"".join(t for _, t in tb):
                (groups, links), n = groups_by_hand(ta, tb), (len(ta), len(tb))
        out.append((n, groups, links))
    counts = Counter(link for _, _, links in out for link in links)
    best = Counter()
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)
    return [
        (*n, len(g), len(l), hashlib.sha256(";".join(g).encode()).hexdigest() if g else "", sum(counts[x] == best[x[1]] for x in l), sum(counts[x] for x in l))
        for n, g, l in out
    ]


@st.composite
def two_splits(draw):
    size = draw(st.integers(1, 30))
    return [sorted({*draw(st.lists(st.integers(1, size), max_size=size)), size}) for _ in range(2)]


@settings(max_examples=200, deadline=None)
@given(two_splits(), st.data())
def test_fragments_join_in_any_order(splits, data):
    spell = [Spelling([b"x" * k for k in range(31)], last) for last in (b"|", b";")]
    tokens = [np.diff(s, prepend=0) for s in splits]  # a token's id is its length
    whole = fragment(0, *tokens, *spell)
    assert len(whole.head[0]) == len(whole.tail[0]) == 0 and whole.closed
    groups, links = groups_by_hand(*[[(int(t), b"x" * int(t)) for t in ts] for ts in tokens])
    assert whole.groups.decode() == "".join(g + ";" for g in groups)
    assert dict(zip(whole.pairs.tolist(), whole.times.tolist())) == Counter(x << 32 | y for x, y in links)
    # Cut both kinds at any tokens, and join the parts in any order.
    cuts = [[0, *sorted(data.draw(st.lists(st.integers(0, len(t)), min_size=3, max_size=3))), len(t)] for t in tokens]
    start = [np.append(0, np.cumsum(t)) for t in tokens]
    parts = [fragment(int(start[0][i] - start[1][j]), tokens[0][i:k], tokens[1][j:l], *spell) for i, k, j, l in zip(cuts[0], cuts[0][1:], cuts[1], cuts[1][1:])]
    while len(parts) > 1:
        k = data.draw(st.integers(0, len(parts) - 2))
        parts[k : k + 2] = [joined(parts[k], parts[k + 1], *spell)]
    (again,) = parts
    assert again.groups == whole.groups and (again.pairs == whole.pairs).all() and (again.times == whole.times).all()


# Made-up texts: odd marks, spaces, scripts, marks that look like tokens, and text not spelled by pieces.
TEXTS = [None, "", " ", "a ", "  two  words ", "<|endoftext|> <s> </s>", "a▁b", "tab\tand\nlines\n\n", "\x00\x01", "中文字符 é ß́ 𝄞", "don't stop", "x" * 300, "Same text.", "Same text."]


@needs_tokenizer
def test_equals_overlaps_found_one_by_one(spark, monkeypatch):
    long = " ".join(f"word{k} naïve中文 {'=' * (k % 50)}  end." for k in range(60)) + "y" * 500
    texts = [*TEXTS, long, long.replace(" ", ""), long + "▁"]
    docs = spark.createDataFrame([(k, t, 0, "x") for k, t in enumerate(texts)], "doc_id long, text string, n_a long, number string")
    expected = by_hand(texts)
    columns = ("n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum")
    for size in (1 << 16, 100):  # whole texts, then in many ranges
        monkeypatch.setattr(token_alignment, "RANGE_BYTES", size)
        found = {r.doc_id: tuple(r[c] for c in columns) for r in align_tokens(docs).collect()}
        assert [found[k] for k in range(len(texts))] == expected
    assert align_tokens(docs.where("false")).count() == 0


@needs_tokenizer
def test_equals_plain_tokenizers_on_tables(spark, sf0001, odd_dir):
    for folder in (sf0001, odd_dir):
        docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
        expected = sorted((str(d.doc_id), *x) for d, x in zip(docs, by_hand([d.text for d in docs])))
        assert sorted((str(r[0]), *r[1:]) for r in align_tokens_job(spark, folder).collect()) == expected
