"""Spelling variants against a comparison of all words. All words here are made up."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from glosaflow.llm import spelling
from glosaflow.llm.spelling import Acceptor


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(a == b[:i] + b[i + 1:] for i in range(len(b)))


def expected(counts: dict[str, int], ratio: int = 2) -> dict[str, tuple]:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: v if v and counts[v] >= ratio * counts[w] else None for w, v in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    return {w: (form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


def test_acceptor_numbers_words_and_shares_states():
    words = sorted({"", "a", "ab", "abb", "b", "bb", "bbb", "cb", "cbb"})
    acceptor = Acceptor()
    start = acceptor.initial(words)
    assert acceptor.words[start] == len(words) and len(acceptor.arcs) < 7
    pairs = sorted(tuple(sorted(p)) for p in acceptor.one_edit(start, True))
    assert pairs == [(i, j) for i in range(len(words)) for j in range(i + 1, len(words)) if one_edit(words[i], words[j])]


@pytest.mark.parametrize("limit", [20_000, 3])
def test_variants_match_all_pairs(spark, monkeypatch, limit):
    monkeypatch.setattr(spelling, "PART_WORDS", limit)
    draw = random.Random(8)
    words = ["".join(draw.choice("aabé") for _ in range(draw.randint(4, 7))) for _ in range(250)]
    words += ["x" * 3000, "x" * 3001, "×÷×÷×", "×÷×÷÷"]
    texts, counts = [], Counter()
    for word in words:
        for _ in range(draw.choice([1, 3, 7, 20, 60])):
            texts.append(draw.choice([word, word.replace("a", "A")]))
            counts[word] += 1
    docs = [(i, " -1.".join(texts[i::9]), "x") for i in range(9)] + [(9, None, "x"), (10, "", None)]
    wanted = expected({w: n for w, n in counts.items() if len(w) >= 5 and n >= 3})
    found = spelling.variants(spark.createDataFrame(docs, "doc_id long, text string, word string"))
    assert {r.word: tuple(r)[1:] for r in found.collect()} == wanted
    assert any(v[0] != v[1] for v in wanted.values() if v[0])


def test_no_documents_no_words(spark):
    assert spelling.variants(spark.createDataFrame([], "doc_id long, text string")).count() == 0
