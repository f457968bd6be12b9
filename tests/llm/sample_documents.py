"""Documents with odd rows, all made up for the tests."""

from __future__ import annotations

import random

import pytest

SYLLABLES = ["an", "er", "tion", "the", "ou", "ing", "st", "re", "ha", "ly", "nd", "es"]


def prose(seed: int, words: int) -> str:
    """Invented text, the same for the same seed."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES, k=draw.randint(1, 3))) for _ in range(words))


def odd_texts() -> list[str | None]:
    """Null, empty, blank, tiny, repeated, non-Latin and long texts."""
    long = prose(1, 30_000)
    return [None, "", " \n\t ", "one", "One two three", "a b ▁ \U0001f600 é", "x" * 5000, long, long, long + " end"]


@pytest.fixture(scope="session")
def documents(spark):
    """Made-up documents of three sources, with odd texts and an extra column named like an inner one."""
    texts = odd_texts() + [prose(seed, 40 + seed) for seed in range(10, 60)] + [prose(10, 50)] * 3
    rows = [(i, t, None if i % 11 == 0 else "en", None if i % 7 == 0 else f"s{i % 3}", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size long").repartition(5)


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents.where("false")
