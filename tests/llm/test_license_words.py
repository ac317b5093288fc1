"""Every match of a licence rule holds one of the rule's words."""

from __future__ import annotations

from re import _parser

from presswatch.llm import license_scan


def spelled(tree) -> set[str]:
    """All texts that a pattern matches; ``~`` stands for any letter."""
    out = {""}
    for kind, of in tree:
        match str(kind):
            case "LITERAL":
                new = {chr(of)}
            case "IN":
                new = {chr(x) if str(k) == "LITERAL" else "~" for k, x in of}
            case "MAX_REPEAT":
                new = spelled(of[2]) | ({""} if of[0] == 0 else set())
            case "SUBPATTERN":
                new = spelled(of[3])
            case "BRANCH":
                new = set().union(*map(spelled, of[1]))
        out = {a + b for a in out for b in new}
    return out


def test_no_match_lacks_its_rules_words():
    for _, words, pattern in license_scan.parse_rules():
        assert not [x for x in spelled(_parser.parse(pattern)) if not set(words.split()) & set(x.split())], pattern


def test_short_and_rare_spellings_are_found(spark):
    texts = ["gpl3", "lgpl3", "agpl3", "mpl2", "responsible ai license", "three clause license", "llama3 community license", "released under the acme licence"]
    found = license_scan.scan_licenses(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert {r.text: r.labels for r in found} == dict(zip(texts, ["gpl-3.0", "lgpl-3.0", "agpl-3.0", "mpl-2.0", "openrail", "bsd-3-clause", "llama", "unknown"]))
