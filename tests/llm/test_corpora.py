"""Operators that compare documents with each other, against brute force."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from presswatch.llm import shingle_join, signature_tree, site_lines, source_mix
from presswatch.llm.components import connected_components


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def grouped(rows, size: int, numerator: int, denominator: int) -> dict:
    """Shingles and smallest linked id of each document, by comparing all that share a shingle."""
    sets, root, holders = [], {}, defaultdict(list)

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for n, (key, text) in enumerate(rows):
        found = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        own = {tuple(found[k : k + size]) for k in range(max(1, len(found) - size + 1))} if found else set()
        root[n] = n
        for other, both in Counter(o for s in own for o in holders[s]).items():
            if denominator * both >= numerator * (len(own) + len(sets[other]) - both):
                a, b = find(n), find(other)
                root[max(a, b)] = min(a, b)
        for s in own:
            holders[s].append(n)
        sets.append(own)
    least = {}
    for n, (key, _) in enumerate(rows):
        least[find(n)] = min(least.get(find(n), key), key)
    return {key: (len(sets[n]), least[find(n)]) for n, (key, _) in enumerate(rows)}


@pytest.mark.parametrize("settings", [(3, 9, 10), (5, 8, 10)])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_groups_of_similar_documents(spark, request, folder, settings):
    docs = spark.read.parquet(f"{request.getfixturevalue(folder)}/documents.parquet")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.group_similar(docs, *settings).collect()}
    assert found == grouped(docs.select("doc_id", "text").collect(), *settings)


def test_many_near_copies_and_a_shared_passage(spark, monkeypatch):
    """Made-up texts: a chain of copies that drift apart, and strangers that quote the same words."""
    monkeypatch.setattr(shingle_join, "BLOCK_SETS", 20)
    rng = np.random.default_rng(7)
    base = [f"w{k}" for k in rng.integers(0, 5000, 120)]
    rows = []
    for k in range(90):
        base[int(rng.integers(0, 120))] = f"n{k}"
        rows.append((k, " ".join(base)))
    passage = " ".join(f"p{k}" for k in range(60))
    rows += [(100 + k, passage + " " + " ".join(f"s{x}" for x in rng.integers(0, 10**6, 60))) for k in range(80)]
    rows += [(200, None), (201, ""), (202, "one"), (203, "ONE"), (204, "one two")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    for settings in ((3, 9, 10), (5, 8, 10)):
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.group_similar(docs, *settings).collect()} == grouped(rows, *settings)
    assert shingle_join.group_similar(docs.where("false")).count() == 0


def test_signature_tree_loses_no_pair():
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.integers(0, 400, rng.integers(5, 300))) for _ in range(120)]
    sets += [np.unique(np.concatenate([s[: len(s) * 9 // 10], rng.integers(400, 500, 2)])) for s in sets[:60]]
    tree = signature_tree.SignatureTree(sets)
    found = set(zip(*(x.tolist() for x in signature_tree.candidate_pairs(tree, tree, 0.7))))
    for i in range(len(sets)):
        for j in range(i + 1, len(sets)):
            both = len(np.intersect1d(sets[i], sets[j]))
            if both >= 0.7 * (len(sets[i]) + len(sets[j]) - both):
                assert (i, j) in found
    assert len(found) < len(sets) ** 2 / 8


@pytest.mark.parametrize("size", [100, 1000])
def test_signature_tree_drops_unlike_sets_above_its_leaves(monkeypatch, size):
    rng = np.random.default_rng(5)
    sets = [np.sort(rng.integers(0, 2**52, size)) for _ in range(600)]
    sets += [np.sort(np.append(s[1:], rng.integers(0, 2**52, 1))) for s in sets[:100]]  # near copies
    sets.sort(key=lambda s: s[0])
    compared, possible = [], signature_tree._possible
    monkeypatch.setattr(signature_tree, "_possible", lambda a, b, i, j, s: compared.append(len(i)) or possible(a, b, i, j, s))
    tree = signature_tree.SignatureTree(sets)
    found, _ = signature_tree.candidate_pairs(tree, tree, 0.8)
    assert len(found) == 100
    assert compared[-1] < len(sets) ** 2 / 2 / 20  # leaves


def test_large_clusters_are_copied_a_few_times_only(spark, monkeypatch):
    """Made-up sets: a thousand near copies, and a few that only share a cluster with them."""
    monkeypatch.setattr(shingle_join, "BLOCK_SETS", 20)
    base = list(range(1000, 1100))
    sets = [(1, k, sorted([*base[: k % 100], *base[k % 100 + 1 :], k])) for k in range(1000)]
    sets += [(1, 2000 + k, sorted([*base[:40], *range(5000 + k // 2 * 100, 5060 + k // 2 * 100)])) for k in range(6)]
    copies, links = [], shingle_join._links
    monkeypatch.setattr(shingle_join, "_links", lambda dealt, *a: copies.append(dealt.count()) or links(dealt, *a))
    found = shingle_join._joined(spark.createDataFrame(sets, "cluster long, node long, shingles array<long>"), 8, 10).collect()
    groups = defaultdict(set)
    for r in found:
        groups[r.root].add(r.node)
    assert sorted(map(len, groups.values())) == [2, 2, 2, 1000]
    assert sum(copies) < 3 * len(sets)  # comparing all blocks would copy each set 50 times


def test_connected_components(spark):
    edges = spark.createDataFrame([(5, 3), (3, 9), (9, 20), (7, 8), (4, 4)], "a long, b long")
    assert {r.node: r.root for r in connected_components(edges).collect()} == {3: 3, 5: 3, 9: 3, 20: 3, 7: 7, 8: 7}


def phrase_hits(docs, items, size: int = 10) -> dict:
    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    phrases = defaultdict(set)
    for item, text in items:
        found = split(text)
        for k in range(max(1, len(found) - size + 1) if found else 0):
            phrases[tuple(found[k : k + size])].add(str(item))
    out = {}
    for key, text in docs:
        found, hit, of = split(text), set(), set()
        for length in {len(p) for p in phrases}:
            for k in range(len(found) - length + 1):
                if (phrase := tuple(found[k : k + length])) in phrases:
                    hit |= set(range(k, k + length))
                    of |= phrases[phrase]
        out[key] = (len(found), len(hit), sorted(of), bool(hit))
    return out


def shared_out(sizes: dict) -> dict:
    """Targets by handing the excess on until no source is above its limit."""
    names = sorted((k for k in sizes if k is not None)) + [None] * (None in sizes)
    weight, full = {k: n % 3 + 1 for n, k in enumerate(names)}, set()
    while True:
        left, share = sum(sizes.values()) - sum(3 * sizes[k] for k in full), sum(weight[k] for k in names if k not in full)
        over = {k for k in names if k not in full and left * weight[k] > 3 * sizes[k] * share}
        if not over:
            return {k: float(3 * sizes[k]) if k in full else left * weight[k] / share for k in names}
        full |= over


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_mix_comes_close_to_its_targets(spark, request, folder):
    docs = spark.read.parquet(f"{request.getfixturevalue(folder)}/documents.parquet")
    found = source_mix.mix_sources(docs, keep=["doc_id", "source"]).collect()
    again = source_mix.mix_sources(docs.repartition(7), keep=["doc_id", "source"]).collect()
    assert sorted(map(repr, found)) == sorted(map(repr, again))
    sizes, taken, longest = Counter(), Counter(), Counter()
    for r in found:
        assert 0 <= r.taken <= 3 * r["size"]
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        longest[r.source] = max(longest[r.source], r["size"])
    assert {r.doc_id: r["size"] for r in found} == {r.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in docs.collect()}
    targets = shared_out(sizes)
    for r in found:
        assert r.target == pytest.approx(targets[r.source]) and r.source_size == sizes[r.source]
    for source, target in targets.items():
        assert abs(taken[source] - target) <= max(0.05 * target, longest[source])


def test_targets_reach_limits_in_turn(spark):
    sizes = {"a": 1000, "b": 10, "c": 1, "d": 0, "e": 70, None: 2}
    found = source_mix.source_targets(spark.createDataFrame([(k or "", n) for k, n in sizes.items()], "source string, source_size long")).collect()
    assert {r.source or None: r.target for r in found} == pytest.approx(shared_out(sizes))


def test_mix_takes_a_document_for_each_whole_number_crossed(spark):
    # All texts have two words, so where they stand in line doesn't matter: any run of
    # n documents is taken n times the expected copies, rounded up or down.
    rows = [(k, f"word w{k}", "ab"[k % 5 > 3]) for k in range(1000)] + [(2000, "only", None), (2001, "", ""), (2002, None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    copies = defaultdict(list)
    for r in source_mix.mix_sources(docs).collect():
        copies[r.source].append((r.copies, r.target / r.source_size if r.source_size else 0.0))
    for found in copies.values():
        expected = found[0][1]
        assert {c for c, _ in found} <= {int(expected), int(expected) + 1}
        assert abs(sum(c for c, _ in found) - expected * len(found)) < 1 + 1e-6
    assert {c for c, _ in copies[""]} == {0}


def test_mix_moves_texts_once_and_counts_words_outside_filters(spark, sf001):
    mixed = source_mix.mix_sources(spark.read.parquet(f"{sf001}/documents.parquet").hint("merge"))
    plan = mixed._jdf.queryExecution().executedPlan().toString()
    assert not [x for x in plan.splitlines() if "Filter" in x and "split(" in x]
    texts = plan[: plan.index("documents.parquet")]  # down to the scan of texts
    assert len([x for x in texts.splitlines() if " Exchange " in x]) <= 1


def test_site_boilerplate(spark, monkeypatch):
    def page(k):
        return f"<html><head><title>t</title></head><body><nav>Menu</nav><p>Text {k} &amp; more<br>end</p><!-- <p>no</p> --></body></html>"

    rows = [(k, f"https://Big.example/p/{k}", page(k) if k < 8 else "<p>other</p>") for k in range(50)]
    rows += [(k, f"http://small.example/{k}", page(k)) for k in range(100, 103)] + [(200, None, page(0)), (201, "http://big.example:80/x", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r for r in site_lines.drop_site_lines(pages, max_ratio=0.5).collect()}
    assert len(found) == len(rows)
    assert found[0].text == "Menu\nText 0 & more\nend" and found[0].host == "big.example" and found[0].host_pages == 51
    assert found[20].text == "" and found[20].n_dropped == 1  # on 42 of the site's 51 pages
    assert found[100].n_dropped == 0 and found[200].n_dropped == 0 and found[201].text == ""
    assert site_lines.drop_site_lines(pages.where("false")).count() == 0
    monkeypatch.setattr(site_lines, "LARGE_SITES", 0)  # all sites are joined by a shuffle
    assert {r.page_id: r for r in site_lines.drop_site_lines(pages, max_ratio=0.5).collect()} == found


def test_pipeline_keeps_what_its_stages_say(spark, odd_dir):
    import os

    import corpus_pipeline

    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, corpus_pipeline.stored(stage(spark, docs, odd_dir), "stage")
        left[name] = docs.count()
        if name != "tokens":
            assert docs.columns == before.columns
        if name == "near-duplicates":
            own = grouped(before.select("doc_id", "text").collect(), 5, 8, 10)
            assert {r.doc_id for r in docs.collect()} == {least for _, least in own.values()}
    assert left["tokens"] == left["mix"] and left["language"] > 950
    assert docs.agg(F.max(F.col("start") + F.col("n_tokens"))).first()[0] == docs.agg(F.sum("n_tokens")).first()[0]
