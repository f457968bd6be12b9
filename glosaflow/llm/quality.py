"""Quality rules: plain text statistics, and likeness to trusted text against the raw corpus.

The likeness of a text is the mean over its hashed character 4-grams of
``log(p_trusted / p_raw)``. Both multinomials have BUCKETS hash buckets: the
raw one counts every document, the trusted one the trusted documents, which it takes
for raw text as long as they are few. Text that
the trusted set rarely holds, such as shouting, tables or stray symbols, scores
well below zero; a fixed threshold decides.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glosaflow.llm import textbatch as tb

BUCKETS = 1 << 16
WINDOW = 5
#: Trusted documents that the target multinomial is learned from, at most.
TRUSTED_ROWS = 50_000
THRESHOLD = -0.25
SYMBOLS = bytes(c in b"#*$%&|<>" for c in range(256))


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and row of every 4-byte gram that lies within one text."""
    if len(data) < 4:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    whole = rows[:-3] == rows[3:]
    return (tb.mixed(tb.windows(data, "<u4")[:-3][whole]) >> np.uint64(48)).astype(np.int64), rows[:-3][whole]


def likeness_table(docs: DataFrame, trusted_ids: DataFrame) -> np.ndarray:
    """log(p_trusted / p_raw) per bucket; all zero without trusted text.

    ``trusted_ids`` (doc_id) may have any size; a fixed sample of at most
    TRUSTED_ROWS, by hash, is used and broadcast.
    """
    sample = (trusted_ids.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED_ROWS)
              .withColumn("trusted", F.lit(True)))

    def count(it):
        raw, trusted = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in it:
            good = batch.column(1).fill_null(False).to_numpy(zero_copy_only=False)
            for first, last, data, offsets in tb.slices(batch.column(0)):
                buckets, rows = _grams(data, offsets)
                raw += np.bincount(buckets, minlength=BUCKETS)
                trusted += np.bincount(buckets[good[first:last][rows]], minlength=BUCKETS)
        seen = np.flatnonzero(raw)
        yield pa.record_batch([pa.array(seen.astype(np.int32)), pa.array(trusted[seen]), pa.array(raw[seen])],
                              names=["bucket", "trusted", "raw"])

    counted = (docs.join(F.broadcast(sample), "doc_id", "left").select("text", "trusted")
               .mapInArrow(count, "bucket int, trusted long, raw long")
               .groupBy("bucket").agg(F.sum("trusted").alias("trusted"), F.sum("raw").alias("raw")).toPandas())
    trusted, raw = np.zeros(BUCKETS), np.zeros(BUCKETS)
    trusted[counted.bucket], raw[counted.bucket] = counted.trusted, counted.raw
    if not trusted.sum():
        return np.zeros(BUCKETS)
    chance = (raw + 1) / (raw.sum() + BUCKETS)
    return np.log((trusted + BUCKETS * chance) / (trusted.sum() + BUCKETS)) - np.log(chance)


def _repeated_words(hashes: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    """Per text, its words inside WINDOW-word windows that occur in it more than once."""
    if len(hashes) < WINDOW:
        return np.zeros(count, np.int64)
    windows = rows[:len(rows) - WINDOW + 1].astype(np.uint64)
    for k in range(WINDOW):
        windows = tb.mixed(windows) + hashes[k:len(hashes) - WINDOW + 1 + k]
    inside = np.flatnonzero(rows[:len(rows) - WINDOW + 1] == rows[WINDOW - 1:])
    _, back, times = np.unique(windows[inside], return_inverse=True, return_counts=True)
    change = np.zeros(len(hashes) + 1, np.int64)
    repeated = inside[times[back] > 1]
    change[repeated] += 1
    change[repeated + WINDOW] -= 1
    return tb.sums(rows[np.cumsum(change[:-1]) > 0], count)


def _repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _measured(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> list[np.ndarray]:
    count = len(offsets) - 1
    starts, ends, rows = tb.words(data, offsets)

    def inside(mask: np.ndarray) -> np.ndarray:
        so_far = np.concatenate([[0], np.cumsum(mask)])
        return so_far[offsets[1:]] - so_far[offsets[:-1]]

    buckets, gram_rows = _grams(data, offsets)
    likeness = tb.sums(gram_rows, count, table[buckets]) / np.maximum(tb.sums(gram_rows, count), 1)
    return [tb.sums(rows, count), inside(tb.wordlike(data) & ((data & 0xC0) != 0x80)),
            inside(np.frombuffer(data.tobytes().translate(SYMBOLS), bool)),
            np.array([_repeated_lines(data[a:b].tobytes()) for a, b in zip(offsets, offsets[1:])]),
            _repeated_words(tb.word_hashes(data, starts, ends), rows, count), likeness]


def judged(docs: DataFrame, trusted_ids: DataFrame, threshold: float | Column = THRESHOLD) -> DataFrame:
    """Text statistics, likeness and verdict of every whole text.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept and likeness. A text fails the base rules
    with under 10 words, or with over a fifth of its words in repeated windows;
    it is kept if it passes them and its likeness reaches ``threshold``. A null
    text has no words. Without trusted documents the base rules alone decide.
    Repeated rows are judged alike; an empty table gives no rows. Other columns
    are ignored.
    """
    table = likeness_table(docs, trusted_ids)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def measure(it):
        for batch in it:
            for first, last, data, offsets in tb.slices(batch.column(1)):
                *counts, likeness = _measured(data, offsets, table)
                yield pa.record_batch([batch.column(0).slice(first, last - first),
                                       *(pa.array(c.astype(np.int64)) for c in counts), pa.array(likeness)],
                                      names=["doc_id", *names, "likeness"])

    measured = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        measure, "doc_id long, " + ", ".join(f"{n} long" for n in names) + ", likeness double")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (measured.withColumn("base_failed", failed)
            .select("doc_id", *names, "base_failed", (~failed & (F.col("likeness") >= threshold)).alias("kept"), "likeness"))
