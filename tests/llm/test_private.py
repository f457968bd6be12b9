"""Personal data against plain regular expressions, also in long texts. All numbers here are made up for the test."""

from __future__ import annotations

import os
import re

from glosaflow.llm import private

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(?:\.[0-9]+){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def valid(kind: str, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    return [(kind, m.start(), m.end()) for kind, pattern in PATTERNS.items()
            for m in re.finditer(pattern, text) if valid(kind, m.group())]


def test_seeds_equal_plain_patterns(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    found = {r.doc_id: [tuple(s) for s in r.base] for r in private.found(docs).collect()}
    assert found == {i: plain_spans(text) for i, text in texts.items()}


def test_long_text_is_searched_and_redacted_whole(spark):
    text = " ".join(f"né {i}, \U0001F600 +49 30 {1000000 + i};" + "x" * (i % 200) for i in range(1500))
    docs = spark.createDataFrame([(1, text, "a"), (1, text, "a"), (2, None, "b")], "doc_id long, text string, text_key string")
    spans = plain_spans(text)
    rows = private.found(docs).where("doc_id = 1").collect()
    assert len(rows) == 2 and [tuple(s) for s in rows[0].base] == spans and len(spans) == 1500
    clean = private.redacted(docs)
    assert clean.columns == docs.columns
    added = [tuple(s) for s in rows[0].spans]
    expected, at = "", 0
    for kind, start, end in sorted(added, key=lambda s: s[1:]):
        if start >= at:
            expected += text[at:start] + f"<{kind}>"
        at = max(at, end)
    assert sorted((r.doc_id, r.text, r.text_key) for r in clean.where("doc_id = 1").collect()) == [(1, expected + text[at:], "a")] * 2
    assert clean.where("doc_id = 2").first().text is None


def test_contexts_spread_until_nothing_is_added(spark):
    # Two words stand before all numbers of a level and each before half of the next, so every level takes a round.
    levels = [[f"+49 30 {1000000 + i}" for i in range(8)]] + [[f"030{level}{20000 + i}" for i in range(8)] for level in range(1, 7)]
    texts = [f"{word}{'abcdef'[level]} {number}" for level in range(6)
             for word, half in (("left", slice(0, 4)), ("right", slice(4, 8)))
             for number in levels[level] + levels[level + 1][half]]
    other = [f"order {30000000 + i}" for i in range(8)]
    docs = spark.createDataFrame(list(enumerate(texts + other)), "doc_id long, text string")
    found = {r.doc_id for r in private.found(docs).where("size(spans) > 0").collect()}
    assert found == set(range(len(texts)))
