"""Source mixes: targets against a plain version, and the order of the mix. The documents are made up."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction

import pytest

from glosaflow.llm import mixing


def plain_targets(sizes: dict[str | None, int], weights=(5, 2, 1)) -> dict[str | None, Fraction]:
    """Share all words by weight; sources above three times their size stop there, and the rest is shared again."""
    order = sorted(sizes, key=lambda source: (source is None, source))
    weight = {source: weights[n % 3] for n, source in enumerate(order)}
    total, capped = sum(sizes.values()), {}
    while True:
        left = total - sum(capped.values())
        open_weight = sum(w for source, w in weight.items() if source not in capped)
        shares = {source: Fraction(left * w, open_weight) for source, w in weight.items() if source not in capped}
        above = {source: Fraction(3 * sizes[source]) for source, share in shares.items() if share > 3 * sizes[source]}
        if not above:
            return shares | capped
        capped |= above


SIZES = {"a": 400, "b": 2500, "c": 1500, "d": 30, None: 800}


def documents(spark, per_text: int = 5):
    rows = [(source, " ".join(["word"] * per_text)) for source, words in SIZES.items() for _ in range(words // per_text)]
    return spark.createDataFrame([(n, source, text, n) for n, (source, text) in enumerate(rows)],
                                 "doc_id long, source string, text string, place long")


def test_targets_match_a_plain_version(spark):
    rows = mixing.mixed_sizes(documents(spark)).collect()
    found, taken = {r.source: r.target for r in rows}, Counter()
    for r in rows:
        taken[r.source] += r.taken
    for source, target in plain_targets(SIZES).items():
        assert found[source] == pytest.approx(float(target)) and abs(taken[source] - target) <= 1


def balance(spark) -> float:
    """The largest distance of any source from its share, in documents, over stretches of the mix."""
    mixed = [r.source for r in mixing.mixed_documents(documents(spark)).collect()]
    shares = {source: n / len(mixed) for source, n in Counter(mixed).items()}
    return max(abs(mixed[at:at + 100].count(source) - 100 * share) for at in range(0, len(mixed) - 100, 7) for source, share in shares.items())


def test_every_stretch_of_the_mix_holds_each_source_near_its_share(spark, monkeypatch):
    assert balance(spark) < 12
    monkeypatch.setattr(mixing, "GOLDEN", 1e-7)  # points in order keep the sources apart
    assert balance(spark) > 40
