"""The secret scan against plain regular expressions.  All credentials here are made up for the test."""

from __future__ import annotations

import hashlib
import re
import time
from collections import defaultdict

from presswatch.llm.secret_scan import scan_secrets, scan_secrets_job

BASE = {
    "assign": (re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII), lambda m: len(m[2]) >= 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 16),
    "hex": (re.compile(r"[0-9a-f]+"), lambda m: len(m[0]) >= 32),
}
COLUMNS = ("n_assign", "n_access", "n_hex", "base_sha256")

EXAMPLE, LIVE = "gh" + "p_" + "Example0" * 5, "gh" + "p_" + "Q7zK2mT9" * 5
ROWS = [
    (1, f"é key {EXAMPLE} and {LIVE}", "a", "x"),
    (2, f"{EXAMPLE}", "b", "x"),
    (3, f"{EXAMPLE}", "c", "x"),
    (4, f"PassWord = '{EXAMPLE}' token=short token:\"abcdefgh\" toKen=secret:abcdefgh", "c", "x"),
    (4, f"PassWord = '{EXAMPLE}' token=short token:\"abcdefgh\" toKen=secret:abcdefgh", "c", "x"),
    (5, "AKIA" + "B" * 11 + " AKIA" + "B" * 12 + " " + "0af" * 11 + "g" + "0af" * 10, None, "x"),
    (6, None, "a", "x"),
    (7, "", "a", "x"),
    (None, "ſecret = abcdefghi api_Key=12345678 apiKey==", None, "x"),
]


def base_of(text):
    spans = [(m.start(), k, f"{kind}:{m.start()}:{m.end()}") for k, (kind, (pattern, passes)) in enumerate(BASE.items()) for m in pattern.finditer(text or "") if passes(m)]
    counts = [sum(k == n for _, k, _ in spans) for n in range(3)]
    return (*counts, hashlib.sha256(",".join(s for _, _, s in sorted(spans)).encode()).hexdigest())


def test_base_matches_equal_regular_expressions(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        expected = sorted((str(r.doc_id), *base_of(r.text)) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect())
        found = scan_secrets_job(spark, folder).collect()
        assert sorted((str(r.doc_id), *(r[c] for c in COLUMNS)) for r in found) == expected
        assert sum(r.n_assign for r in found) > 0


def test_copied_examples_are_told_from_live_values(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, source string, n_live string")
    found = defaultdict(list)
    for r in scan_secrets(docs, repository="doc_id", owner="source").collect():
        assert (r.n_assign, r.n_access, r.n_hex, r.base_sha256) == base_of(r.text)
        found[r.doc_id].append(r)
    start = ROWS[0][1].index(LIVE)
    assert found[1][0].spans == f"service:{start}:{start + len(LIVE)}"
    assert found[2][0].spans == "" == found[6][0].spans == found[7][0].spans
    assert len(found[4]) == 2 and found[4][0] == found[4][1]
    assert found[4][0].n_copied == 1 and found[4][0].spans.count("assign") == 2  # a base match stays, however common
    assert scan_secrets(docs.where("false"), repository="doc_id", owner="source").count() == 0


def test_long_texts_take_time_in_proportion(spark):
    text = "token=0123456789abcdef0123456789abcdef Ab1Cd2Ef3Gh4Ij5Kl6Mn7Op8Qr9 " * 15_000 + "password" + " " * 300_000
    docs = spark.createDataFrame([(1, text, "a")], "doc_id long, text string, source string")
    start = time.monotonic()
    (row,) = scan_secrets(docs, repository="doc_id", owner="source", keep=["doc_id"]).collect()
    assert row.n_assign == row.n_hex == 15_000 and row.spans.count("random") == 15_000
    assert time.monotonic() - start < 30
