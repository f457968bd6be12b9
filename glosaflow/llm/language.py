"""Language of a text by sparse multinomial logistic regression on character n-grams.

Features are hashed n-grams of one to three lower-cased letters, with every
other character as a blank, weighted by relative frequency times inverse
document frequency. Document frequencies cover all training texts. The weights are
fitted by follow-the-regularised-leader with an elastic net, which leaves most
at zero, on a bounded sample: at most PER_LANGUAGE texts of each language. A
part of the sample is held back to fit the temperature that makes the
probabilities honest. Then every whole text is classified.
"""

from __future__ import annotations

import unicodedata

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glosaflow.llm import textbatch as tb

BUCKETS = 1 << 15
LONGEST = 3
#: Texts of each language that the weights are fitted on, at most.
PER_LANGUAGE = 1000
EPOCHS, RATE, L1, L2 = 4, 0.5, 1e-3, 1e-4
#: Scale of the relative frequencies, so that weights stay near one.
SCALE = 20.0
UNKNOWN = "und"


def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.array([unicodedata.category(chr(c))[0] == "L" for c in range(0x110000)])


def _grams(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray) -> tuple[list, np.ndarray]:
    """Buckets and rows of the n-grams with a letter, by n and in order, and which texts have a letter."""
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    starts = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    count = len(offsets) - 1
    rows = np.repeat(np.arange(count, dtype=np.int32), np.diff(starts))
    lettered = letters[points]
    points = np.where(lettered, points, 32).astype(np.uint64)
    found, grams, any_letter = [], points, lettered
    for n in range(1, LONGEST + 1):
        if n > 1:
            grams = grams[:-1] << np.uint64(21) | points[n - 1:]
            any_letter = any_letter[:-1] | lettered[n - 1:]
        good = any_letter & (rows[:len(grams)] == rows[n - 1:])
        found.append(((tb.mixed(grams[good]) >> np.uint64(49)).astype(np.int64), rows[:len(grams)][good]))
    return found, np.bincount(rows[lettered], minlength=count) > 0


def inverse_frequencies(texts: DataFrame) -> np.ndarray:
    """log of all texts over the texts with a bucket, over every row of ``text``."""
    letters = _letters()

    def count(it):
        having, total = np.zeros(BUCKETS + 1, np.int64), 0
        for batch in it:
            for first, last, data, offsets in tb.slices(batch.column(0)):
                found, _ = _grams(data, offsets, letters)
                total += last - first
                for low in range(0, last - first, 64):
                    present = np.zeros((64, BUCKETS), bool)
                    for buckets, rows in found:
                        part = slice(*np.searchsorted(rows, [low, low + 64]))
                        present[rows[part] - low, buckets[part]] = True
                    having[:BUCKETS] += np.count_nonzero(present, axis=0)
        having[BUCKETS] = total
        seen = np.flatnonzero(having)
        yield pa.record_batch([pa.array(seen.astype(np.int32)), pa.array(having[seen])], names=["bucket", "n"])

    counted = (texts.select("text").mapInArrow(count, "bucket int, n long")
               .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    having = np.zeros(BUCKETS + 1)
    having[counted.bucket] = counted.n
    return np.log((1 + having[BUCKETS]) / (1 + having[:BUCKETS])) + 1


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit_leader(examples: list[tuple[np.ndarray, np.ndarray, int]], classes: int) -> np.ndarray:
    """Weights (BUCKETS + 1 rows, the last the bias) by follow-the-regularised-leader.

    An example has its buckets, their values and its class.
    """
    z, squares = np.zeros((BUCKETS + 1, classes)), np.zeros((BUCKETS + 1, classes))

    def weights(at):
        return np.where(np.abs(z[at]) <= L1, 0.0,
                        -(z[at] - np.sign(z[at]) * L1) / ((1 + np.sqrt(squares[at])) / RATE + L2))

    order = np.random.default_rng(7)
    for _ in range(EPOCHS):
        for i in order.permutation(len(examples)):
            at, values, label = examples[i]
            w = weights(at)
            error = _softmax(values @ w)
            error[label] -= 1
            slope = values[:, None] * error
            grown = squares[at] + slope * slope
            z[at] += slope - (np.sqrt(grown) - np.sqrt(squares[at])) / RATE * w
            squares[at] = grown
    return weights(slice(None))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature, from a grid, with the highest likelihood of the labels."""
    grid = np.geomspace(0.1, 10, 81)
    loss = [-np.log(_softmax(logits / t)[np.arange(len(labels)), labels] + 1e-300).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


def _fitted(sample: DataFrame, idf: np.ndarray) -> tuple[list[str], np.ndarray, float]:
    """Languages, weights per bucket with the bias last, and temperature, from sampled texts."""
    letters = _letters()

    def fit(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["order", "doc_id"])
        languages = sorted(frame.lang.unique())
        examples = []
        for text, lang in zip(frame.text, frame.lang):
            raw = (text or "").encode()
            found, _ = _grams(np.frombuffer(raw, np.uint8), np.array([0, len(raw)]), letters)
            at, times = np.unique(np.concatenate([buckets for buckets, _ in found]), return_counts=True)
            values = SCALE * times / max(times.sum(), 1) * idf[at]
            examples.append((np.append(at, BUCKETS), np.append(values, 1.0), languages.index(lang)))
        held = examples[::5] if len(examples) >= 10 * len(languages) else examples
        weights = fit_leader([e for i, e in enumerate(examples) if i % 5 or held is examples], len(languages))
        heat = fit_temperature(np.stack([v @ weights[at] for at, v, _ in held]), np.array([y for *_, y in held]))
        return pd.DataFrame({"languages": [languages], "weights": [weights.astype("<f4").tobytes()], "heat": [heat]})

    row = (sample.withColumn("everyone", F.lit(True)).groupBy("everyone")
           .applyInPandas(fit, "languages array<string>, weights binary, heat double").first())
    if row is None:
        return [], np.zeros((BUCKETS + 1, 0), np.float32), 1.0
    return row.languages, np.frombuffer(row.weights, "<f4").reshape(BUCKETS + 1, -1), row.heat


def identified(docs: DataFrame, held_out: Column) -> DataFrame:
    """doc_id, held_out, lang_pred and its probability ``score`` for every whole text.

    Learns from text and lang of the rows that are not ``held_out`` and have a
    lang. A null text, one without letters, and every text if nothing can be
    learned, gets ``und`` with score 0. Ties go to the first language in order.
    Repeated rows are classified alike; an empty table gives no rows. Other
    columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                        F.lower("text").alias("text"), "lang")
    training = texts.where("not held_out and lang is not null")
    idf = inverse_frequencies(training)
    ranked = Window.partitionBy("lang").orderBy("order", "doc_id")
    chosen = (training.select("doc_id", "lang", F.xxhash64("doc_id").alias("order"))
              .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= PER_LANGUAGE))
    languages, weights, heat = _fitted(
        training.drop("lang").join(F.broadcast(chosen.drop("rank")), "doc_id").drop("held_out"), idf)
    table = (SCALE * idf[:, None] * weights[:-1]).astype(np.float32)
    bias, letters, names = weights[-1:], _letters(), np.array([*languages, UNKNOWN], object)

    def classify(it):
        for batch in it:
            for first, last, data, offsets in tb.slices(batch.column(2)):
                found, lettered = _grams(data, offsets, letters)
                count, best, score = last - first, np.full(last - first, -1), np.zeros(last - first)
                if languages:
                    sums, grams = np.zeros((count, len(languages))), np.zeros((count, 1))
                    for buckets, rows in found:
                        here, firsts = np.unique(rows, return_index=True)
                        if len(here):
                            sums[here] += np.add.reduceat(table[buckets], firsts, axis=0)
                            grams[here, 0] += np.diff(firsts, append=len(rows))
                    chances = _softmax((sums / np.maximum(grams, 1) + bias) / heat)
                    best = np.where(lettered, chances.argmax(axis=1), -1)
                    score = np.where(lettered, chances.max(axis=1), 0.0)
                yield pa.record_batch([batch.column(0).slice(first, count), batch.column(1).slice(first, count),
                                       pa.array(names[best], pa.string()), pa.array(score)],
                                      names=["doc_id", "held_out", "lang_pred", "score"])

    return texts.drop("lang").mapInArrow(classify, "doc_id long, held_out boolean, lang_pred string, score double")
