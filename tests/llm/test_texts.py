"""Operators that work on each text, against plain re-computations."""

from __future__ import annotations

import functools
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from presswatch.llm import context_tree, language_models, license_scan, quality_ratio, section_tokens, token_files
from presswatch.llm.encoder import Encoder, tokenizer_file
from presswatch.llm.words import NOT_ALPHANUMERIC, WHITE_SPACE, chunks, words

SPACED = r"[^\x20\x09-\x0D]+"
ALNUM = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

needs_tokenizer = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")

# Made-up texts: odd marks, spaces and scripts next to each other.
TEXT = st.text(alphabet=st.sampled_from(list("ab1Z  \n\n\t.,'s!_-é×ß 　中…²½\x1c\x85€&")), max_size=40)

ODD_ROWS = [
    (1, "One two three one two three one", "a"),
    (1, "One two three one two three one", "a"),  # a repeated row
    (2, None, None),
    (3, "", "b"),
    (4, "  \n\t ", "b"),
    (5, "Line one.\nLine one.\n\nline one.\n" * 30, "a"),
    (6, "é中 ß… MIT License. mit license\r\nGNU General Public License version 3", "c"),
    (None, "no id & <tags> #1", "a"),
    (7, "word " * 50_000, "a"),
]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Rows with NULLs, repeats, an empty and a very long text, and column names
    that operators use themselves."""
    rows = [(i, t, s, i, "x") for i, t, s in ODD_ROWS]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score long, row string")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def empty(docs):
    return docs.where("false")


@settings(max_examples=200, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=5))
def test_words_match_a_regular_expression(texts):
    for table, pattern in ((WHITE_SPACE, SPACED), (NOT_ALPHANUMERIC, ALNUM)):
        for lo, hi, part in chunks(pa.array(texts)):
            found = words(part, table)
            spelled = [lower(part.data[a:b].tobytes().decode()) for a, b in zip(found.start, found.end)]
            assert spelled == [w for t in texts[lo:hi] for w in re.findall(pattern, lower(t))]


@needs_tokenizer
@settings(max_examples=300, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=5))
def test_pieces_encode_like_whole_texts(texts):
    with open(tokenizer_file(), encoding="utf-8") as f:
        encoder = Encoder.get(f.read())
    for lo, hi, part in chunks(pa.array(texts)):
        ids, first = encoder.encode(part)
        whole = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts[lo:hi]]
        assert [ids[a:b].tolist() for a, b in zip(first[:-1], first[1:])] == whole


@needs_tokenizer
def test_token_files_round_trip(spark, odd_docs):
    with open(tokenizer_file(), encoding="utf-8") as f:
        plain = Encoder.get(f.read()).tokenizer
    docs = odd_docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    found = {r.doc_id: r for r in token_files.token_files_of(docs).collect()}
    start = 0
    for doc_id, text in sorted({i: t for i, t, _ in ODD_ROWS if i is not None}.items()):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [token_files.END_ID]
        assert tuple(found[doc_id]) == (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert token_files.token_files_of(odd_docs).count() == len(ODD_ROWS)
    assert token_files.token_files_of(empty(odd_docs)).count() == 0


@needs_tokenizer
def test_section_tokens_add_up(spark, odd_docs):
    totals = section_tokens.count_section_tokens(odd_docs).groupBy("doc_id").agg(F.sum("n_tokens").alias("n"), F.max("end_char").alias("end"), F.count("*").alias("rows")).collect()
    with open(tokenizer_file(), encoding="utf-8") as f:
        plain = Encoder.get(f.read()).tokenizer
    copies, texts = Counter(i for i, _, _ in ODD_ROWS), {i: t or "" for i, t, _ in ODD_ROWS}
    assert {r.doc_id: (r.n, r.end, r.rows) for r in totals} == {
        i: (copies[i] * len(plain.encode(t, add_special_tokens=False).ids), len(t), copies[i] * (t.count("\n") + 1)) for i, t in texts.items()
    }


def described(text: str | None) -> tuple:
    text = text or ""
    found = re.findall(SPACED, text)
    lines = [x for x in text.split("\n") if re.search(SPACED, x)]
    runs = [tuple(found[k : k + 3]) for k in range(len(found) - 2)]
    times = Counter(runs)
    repeated = {k + j for k, run in enumerate(runs) if times[run] > 1 for j in range(3)}
    failed = len(found) < 50 or 100 * len(repeated) > 50 * len(found)
    return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def test_quality_counts_and_verdicts(spark, odd_docs):
    labels = spark.createDataFrame([(5, 0), (7, 1), (7, None), (None, 1)], "doc_id long, quality int")
    found = quality_ratio.judge_quality(odd_docs, labels).collect()
    assert len(found) == len(ODD_ROWS)
    texts = {i: t for i, t, _ in ODD_ROWS}
    for r in found:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == described(texts[r.doc_id])
        assert not (r.base_failed and r.kept)
    assert quality_ratio.judge_quality(empty(odd_docs), labels).count() == 0
    assert quality_ratio.judge_quality(odd_docs, empty(labels)).count() == len(ODD_ROWS)


def test_quality_parts_held_out_good_from_bad(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    learned = labels.where("doc_id % 2 = 0")
    judged = quality_ratio.judge_quality(docs, learned, keep=["doc_id"]).where("NOT base_failed")
    rates = {r.quality: r.kept for r in judged.join(labels.where("doc_id % 2 = 1"), "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert rates[1] > 0.95 and rates[0] < 0.2


def test_byte_model_is_a_distribution_and_learns(spark):
    texts = pa.array(["the cat sat on the mat", "the dog sat", None, "thé"] * 50)
    learned = Counter(np.concatenate([context_tree.coded_bytes(part) for _, _, part in chunks(texts)]).tolist())
    every = [(c << 8 | b, learned[c << 8 | b], 1) for c in {k >> 8 for k in learned} for b in range(256)]
    found = context_tree.run_scores(spark.createDataFrame(every, "key long, n long, seen long")).collect()
    sums = Counter()
    for r in found:
        sums[r.key >> 8] += 10.0**r.log_p
    assert len(found) == len(every) and np.allclose(list(sums.values()), 1, atol=1e-4)
    docs = spark.createDataFrame([(0, t) for t in texts.to_pylist()] + [(1, "the cat sat"), (2, "xqz kvw jjj")], "doc_id long, text string")
    score = {r.doc_id: r.score for r in context_tree.score_texts(docs, F.col("doc_id") > 0).collect()}
    assert score[1] > score[2] / 2


def weighted_code(texts: list[bytes], asked: bytes) -> float:
    """log10 probability of ``asked``, by the definition of context-tree weighting."""
    counts = defaultdict(lambda: [0, 0])

    def decisions(text: bytes):
        padded = b"\xff" * context_tree.DEPTH + text + b"\xff"
        for k in range(context_tree.DEPTH, len(padded)):
            for bit in range(8):
                yield padded[k - context_tree.DEPTH : k], (1 << bit) | padded[k] >> (8 - bit), padded[k] >> (7 - bit) & 1

    for text in texts:
        for context, node, one in decisions(text):
            for depth in range(context_tree.DEPTH + 1):
                counts[context[len(context) - depth :], node][one] += 1
    children = defaultdict(list)
    for context, node in counts:
        if context:
            children[context[1:], node].append((context, node))

    def own(at) -> float:
        zeros, ones = counts[at]
        return math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)

    @functools.cache
    def both(at) -> float:
        if len(at[0]) == context_tree.DEPTH:
            return own(at)
        return np.logaddexp(own(at), sum(map(both, children[at]))) - math.log(2)

    def probability(context: bytes, node: int, depth: int = 0) -> float | None:
        at = (context[len(context) - depth :], node)
        if at not in counts:
            return None
        p = (counts[at][1] + 0.5) / (sum(counts[at]) + 1)
        longer = probability(context, node, depth + 1) if depth < context_tree.DEPTH else None
        share = math.exp(own(at) - math.log(2) - both(at))
        return p if longer is None else share * p + (1 - share) * longer

    total = 0.0
    for context, node, one in decisions(asked):
        p = probability(context, node)
        p = 0.5 if p is None else p
        total += math.log10(p if one else 1 - p)
    return total


@pytest.mark.parametrize("frequent", [context_tree.FREQUENT_RUNS, 100, 1])
def test_byte_model_follows_its_definition(spark, monkeypatch, frequent):
    monkeypatch.setattr(context_tree, "FREQUENT_RUNS", frequent)
    learned, asked = ["call 12 or 13", "call 12 or 31", "é ü é", "", "call 21"], ["call 12", "13 é", "中 new"]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(learned + asked)], "doc_id long, text string")
    found = {r.doc_id: r.score for r in context_tree.score_texts(docs, F.col("doc_id") >= len(learned)).collect()}
    for k, text in enumerate(learned + asked):
        assert found[k] == pytest.approx(weighted_code([t.encode() for t in learned], text.encode()), rel=1e-4)


def test_rare_contexts_stay_in_a_large_corpus(spark):
    """Contexts met a few times in a million bytes, told apart by a digit."""
    rows = [(0, "lorem ipsum " * 1000)] * 90 + [(0, "x1b"), (0, "x2c")] * 4 + [(1, "x1b"), (2, "x1c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    score = {r.doc_id: r.score for r in context_tree.score_texts(docs, F.col("doc_id") > 0).collect()}
    assert score[1] > score[2] + 0.5


def test_scores_match_the_unigram_formula(spark, odd_docs):
    held_out = F.col("doc_id") == 6
    found = context_tree.score_texts(odd_docs, held_out).collect()
    assert len(found) == len(ODD_ROWS)

    def tokens(text):
        return re.findall(SPACED, lower(text or "")) + [None]

    counts = Counter(w for i, t, _ in ODD_ROWS if i != 6 for w in tokens(t))
    total = sum(counts.values())
    texts = {i: t for i, t, _ in ODD_ROWS}
    for r in found:
        own = tokens(texts[r.doc_id])
        base = sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(base) and r.score < 0
    assert context_tree.score_texts(empty(odd_docs), held_out).count() == 0


def test_languages_of_held_out_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = language_models.identify_languages(docs.where("doc_id % 3 = 1"), docs.where("doc_id % 3 <> 1").select("lang", "text"))
    right, rejected, n = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.sum(F.col("rejected").cast("int")), F.count("*")).first()
    assert right > 0.97 and rejected <= 0.01 * n


def test_wrong_labels_dont_let_an_unknown_language_in(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("length(text) > 200")
    english = docs.where("lang = 'en'")
    wrong = english.where(F.pmod(F.hash("text"), F.lit(language_models.CALIBRATION_SHARE)) == 0).orderBy("doc_id").limit(2)
    learn = docs.where("lang <> 'en'").select("lang", "text").union(wrong.select(F.lit("fr"), "text"))
    rejected = language_models.identify_languages(docs, learn).groupBy((F.col("lang") == "en").alias("unknown")).agg(F.avg(F.col("rejected").cast("int")).alias("share"))
    shares = {r.unknown: r.share for r in rejected.collect()}
    assert shares[True] > 0.9 and shares[False] < 0.02


def test_a_language_with_one_text_is_learned(spark, sf001):
    """Whatever its text hashes to, and however many copies it has."""
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("lang", "text")
    rare = [(f"x{k}", " ".join([f"{a}ž{a}đ{a}"] * 8)) for k, a in enumerate("абвгдежзиклм")] * 3 + [("digits", "1 2 3")]
    rare_texts = spark.createDataFrame(rare, "lang string, text string")
    assert rare_texts.where(F.pmod(F.hash("text"), F.lit(language_models.CALIBRATION_SHARE)) == 0).count()
    for others in (docs, empty(docs)):
        found = language_models.identify_languages(rare_texts, others.union(rare_texts)).where("lang <> 'digits'").collect()
        assert all(r.lang == r.lang_pred and not r.rejected for r in found)


def test_languages_of_odd_texts(spark, odd_docs):
    learn = spark.createDataFrame([("en", "the cat sat on the mat"), ("de", "die Katze saß auf der Matte"), (None, "x"), ("fr", None)] * 20, "lang string, text string")
    found = {r.doc_id: r for r in language_models.identify_languages(odd_docs, learn).collect()}
    assert [found[i].lang_pred for i in (2, 3, 4)] == ["und"] * 3 and all(0 <= r.score <= 1 for r in found.values())
    # Nothing to learn from: no language is known.
    assert {r.lang_pred for r in language_models.identify_languages(odd_docs, empty(learn)).collect()} == {"und"}


def test_license_places_and_labels(spark, odd_docs):
    rows = {r.doc_id: r for r in license_scan.scan_licenses(odd_docs).collect()}
    assert (rows[6].n_base, rows[6].first_word, rows[6].last_word, rows[6].base_labels) == (3, 2, 7, "gpl,mit")
    assert rows[6].labels == "gpl,gpl-3.0,mit"
    assert all(rows[i].n_words == 0 and rows[i].first_word is None and rows[i].score == 0 for i in (2, 3, 4))
    assert license_scan.scan_licenses(empty(odd_docs)).count() == 0


def test_every_license_rule_finds_its_own_words(spark):
    def example(pattern: str) -> str:
        """The pattern with its first choices and without optional parts."""
        pattern = pattern.replace("licen[cs]e", "license")
        while (shorter := re.sub(r"\([^()]*\)\?", "", pattern)) != pattern:
            pattern = shorter
        pattern = re.sub(r"\(([^()|]*)\|[^()]*\)", r"\1", pattern)
        pattern = re.sub(r"\(\[a-z0-9\]\+ \)\{1,3\}", "some ", pattern)
        return re.sub(r"\[([^\]])[^\]]*\]", r"\1", pattern.replace(" ?", " "))

    rules = license_scan.parse_rules()
    docs = spark.createDataFrame([(k, example(p)) for k, (_, _, p) in enumerate(rules)], "doc_id long, text string")
    found = {r.doc_id: r.labels for r in license_scan.scan_licenses(docs).collect()}
    assert not [(rules[k], example(rules[k][2])) for k in found if not found[k]]
