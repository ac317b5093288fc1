"""Licence mentions against plain regular expressions, and long texts in little time."""

from __future__ import annotations

import re
import time

from presswatch.llm.license_scan import BASE_PHRASES, parse_rules, scan_licenses

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
RULES = [(label, re.compile(f" (?:{pattern})(?= )")) for label, _, pattern in parse_rules()]
BASE = re.compile(" (?:" + "|".join(BASE_PHRASES) + ")(?= )")


def by_hand(text):
    words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    spaced = " " + " ".join(words) + " "
    base = [(spaced.count(" ", 0, m.start()), BASE_PHRASES[m[0].strip()]) for m in BASE.finditer(spaced)]
    found = sorted((m.start(), -m.end(), rank, label) for rank, (label, rule) in enumerate(RULES) for m in rule.finditer(spaced))
    kept = []
    for at, less_end, rank, label in found:
        last = kept[-1] if kept else (0, 0, -1, "")
        if -less_end <= -last[1] or (at < -last[1] and rank > last[2]):
            continue  # within the last one, or overlapping one whose rule stands before
        if at < -last[1]:
            kept.pop()
        kept.append((at, less_end, rank, label))
    labels = {label for *_, label in kept} | {label for _, label in base}
    return (len(words), len(base), base[0][0] if base else None, base[-1][0] if base else None, ",".join(sorted({b[1] for b in base})), ",".join(sorted(labels)))


def test_places_and_labels_equal_regular_expressions(spark, sf001, odd_dir):
    mixed = [" ".join(p.replace("[cs]", "s").replace("(", "").replace(")?", "").replace(")", "").split("|")[0] for _, _, p in parse_rules()[k : k + 7]) for k in range(0, 200, 3)]
    tables = [spark.read.parquet(f"{folder}/documents.parquet").select("text") for folder in (sf001, odd_dir)]
    for docs in (*tables, spark.createDataFrame([(t,) for t in mixed], "text string")):
        found = scan_licenses(docs).collect()
        assert sum(r.n_base for r in found) > 0
        for r in found:
            assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) == by_hand(r.text)


def test_long_texts_take_time_in_proportion(spark):
    texts = ["MIT License, " * 80_000, "word " * 200_000 + "under the MIT license", "lgpl " * 200_000]
    start = time.monotonic()
    found = scan_licenses(spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string"), keep=["doc_id"]).collect()
    assert sorted((r.doc_id, r.n_base, r.last_word, r.labels) for r in found) == [(0, 80_000, 159_998, "mit"), (1, 1, 200_002, "mit"), (2, 0, None, "lgpl")]
    assert time.monotonic() - start < 30
