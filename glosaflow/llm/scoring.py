"""Score texts by a probabilistic suffix tree, beside a smoothed word model.

**Suffix tree.** The symbols are the bytes of a text's lower-cased words, a space
between words and a line feed at the end. The tree predicts the next symbol
from the longest known context of up to DEPTH symbols. A context is kept if the
next symbols seen after it diverge from those of its one-symbol-shorter suffix by
EVIDENCE, however small its share of the text, so the tree grows with the corpus.
Distributions are smoothed with the suffix, down to equal chances for every byte.

The tree is never in one place. Texts are read in blocks, and each block lists its
distinct grams (a context and its next symbol) with their counts. The lists are
dealt out by the latest KEYED symbols of the context, so all counts below such a
context meet in one group; there every gram gets its probability, which goes back to
the blocks that hold it. Only contexts shorter than KEYED, at most 256 ** 2 + 257, are
sent to every task.

**Word model.** Each token has the smoothed frequency of its exact count in all
training text. Tokens at or above FREQUENT of all are at most 1 / FREQUENT, so
they are sent to every task; the others go through a join.

Scores are log10 probabilities. Training counts are summed per task before the
shuffle, over the whole of every training text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glosaflow.llm import textbatch as tb
from glosaflow.llm.stored import stored

DEPTH = 6
KEYED = 3
#: Evidence (count times divergence, in nats) that a longer context must bring.
EVIDENCE = 20.0
#: Observations that the suffix's distribution counts for in a longer context.
PRIOR = 5.0
FREQUENT = 2e-6
END_TOKEN = 0
WORD, SHORT, GRAMS, TEXT = range(4)
#: Bytes of text in a block, and symbols or words that a task holds before it sums them up.
BLOCK_BYTES = 1 << 26
HELD = 1_000_000
#: Groups that the grams of all blocks are dealt to, as a power of two.
GROUP_BITS = 10
REMEMBERED_BITS = 22
#: Marks a gram of held-out text, which asks for a probability and counts for none.
ASKED = np.uint64(1 << 8 * (DEPTH + 1))
READ = pa.schema({"kind": pa.int32(), "block": pa.int64(), "key": pa.int64(), "n": pa.int64(), "grams": pa.binary(),
                  "counts": pa.binary(), "texts": pa.binary()})


def _symbols(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed contexts with their next symbol, for every symbol of a slice, and where each text begins.

    A gram has the next symbol in its lowest byte and the DEPTH symbols before
    it above, the latest highest, so that grams sort by their contexts' suffixes;
    line feeds stand before the start of a text.
    """
    raw = data.tobytes().lower()
    lines = [b" ".join(raw[a:b].split()) for a, b in zip(offsets, offsets[1:])]
    lengths = np.array([len(line) + 1 for line in lines])
    pad = b"\n" * DEPTH
    line = pad + (b"\n" + pad).join(lines) + b"\n"
    ahead = np.ndarray(len(line) - DEPTH, "<u8", line + bytes(7 - DEPTH), strides=(1,))
    grams = (ahead & np.uint64((1 << 8 * DEPTH) - 1)) << np.uint64(8)
    grams |= np.frombuffer(line, np.uint8)[DEPTH:]
    firsts = np.cumsum(lengths + DEPTH) - lengths - DEPTH
    content = np.ones(len(grams), bool)
    for k in range(1, DEPTH + 1):
        content[firsts[1:] - k] = False
    return grams[content], np.cumsum(lengths) - lengths


class Tally:
    """Counts of keys, summed up whenever HELD of them have come together."""

    def __init__(self) -> None:
        self.new, self.size = [], 0
        self.keys, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def add(self, keys: np.ndarray) -> None:
        self.new.append(keys)
        self.size += len(keys)
        if self.size > HELD:
            self.summed()

    def add_counts(self, keys: np.ndarray, counts: np.ndarray) -> None:
        keys = np.concatenate([self.keys, keys])
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], np.concatenate([self.counts, counts])[order]
        first = np.flatnonzero(_changes(keys))
        self.keys, self.counts = keys[first], np.add.reduceat(counts, first) if len(first) else counts

    def summed(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted distinct keys and their counts."""
        if self.new:
            keys = np.concatenate(self.new)
            self.new, self.size = [], 0
            keys.sort()
            first = np.flatnonzero(_changes(keys))
            self.add_counts(keys[first], np.diff(first, append=len(keys)))
        return self.keys, self.counts


def _changes(keys: np.ndarray) -> np.ndarray:
    """Which of the sorted keys differ from the one before."""
    out = np.ones(len(keys), bool)
    out[1:] = keys[1:] != keys[:-1]
    return out


def _rows(count: int, **columns) -> pa.RecordBatch:
    """A batch of READ whose other columns are null."""
    return pa.record_batch([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(count, f.type)
                            for f in READ], schema=READ)


def _packed(values: np.ndarray) -> bytes:
    """The values compressed, all their first bytes before all second ones, which repeat more."""
    return pa.compress(values.view(np.uint8).reshape(len(values), -1).T.tobytes(), codec="zstd", asbytes=True)


def _unpacked(table: pa.Table, name: str, kind: type) -> list[np.ndarray]:
    """Per row, the ``n`` values that were packed."""
    size = np.dtype(kind).itemsize
    return [np.frombuffer(pa.decompress(data, n * size, codec="zstd"), np.uint8).reshape(size, n).T.copy().view(kind)[:, 0]
            for data, n in zip(table[name].to_pylist(), table["n"].to_pylist())]


def _grams_of(table: pa.Table) -> np.ndarray:
    """The grams of all rows, which are packed as differences."""
    return np.concatenate([np.cumsum(steps) for steps in _unpacked(table, "grams", np.uint64)])


def _packed_texts(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def read_blocks(texts: DataFrame) -> DataFrame:
    """The texts (doc_id, held_out, text) packed in blocks, and what the blocks hold.

    TEXT rows have some texts of a block. WORD and SHORT rows have a key and its count n in training text, for words
    and for grams of KEYED - 1 context symbols. GRAMS rows have the n distinct
    grams of a block that belong to group ``key``, with their counts in training text.
    """
    def read(it):
        words, short, ends = Tally(), Tally(), 0
        block, grams, size = TaskContext.get().partitionId() << 20, Tally(), 0

        def listed():
            keys, counts = grams.summed()
            asked = np.searchsorted(keys, ASKED)
            counts[asked:] = 0
            all_of_it = Tally()
            all_of_it.add_counts(keys & (ASKED - np.uint64(1)), counts)
            keys, counts = all_of_it.summed()
            brief = (keys >> np.uint64(8 * (DEPTH - KEYED + 2))) << np.uint64(8) | keys & np.uint64(255)
            short.add_counts(brief, counts)
            group = (tb.mixed(keys >> np.uint64(8 * (DEPTH - KEYED + 1))) >> np.uint64(64 - GROUP_BITS)).astype(np.uint16)
            order = np.argsort(group, kind="stable")
            keys, counts = keys[order], counts[order].astype(np.uint32)
            groups, firsts, sizes = np.unique(group[order], return_index=True, return_counts=True)
            parts = [slice(a, a + n) for a, n in zip(firsts, sizes)]
            return _rows(len(groups), kind=np.full(len(groups), GRAMS), block=np.full(len(groups), block), key=groups,
                         n=sizes, grams=[_packed(np.diff(keys[part], prepend=np.uint64(0))) for part in parts],
                         counts=[_packed(counts[part]) for part in parts])

        for batch in it:
            held_out = batch.column(1).to_numpy(zero_copy_only=False)
            for first, last, data, offsets in tb.slices(batch.column(2)):
                starts, stops, rows = tb.words(data, offsets)
                out = held_out[first:last]
                words.add(tb.word_hashes(tb.lowered(data), starts, stops)[~out[rows]])
                ends += int((~out).sum())
                symbols, firsts = _symbols(data, offsets)
                symbols |= np.repeat(out * ASKED, np.diff(firsts, append=len(symbols)))
                grams.add(symbols)
                size += len(data)
                yield _rows(1, kind=[TEXT], block=[block], texts=[_packed_texts(batch.slice(first, last - first))])
                if size >= BLOCK_BYTES:
                    yield listed()
                    block, grams, size = block + 1, Tally(), 0
        yield listed()
        words.add_counts(np.array([END_TOKEN], np.uint64), np.array([ends]))
        for kind, tally in ((WORD, words), (SHORT, short)):
            keys, counts = tally.summed()
            for at in range(0, len(keys), 100_000):
                part = slice(at, at + 100_000)
                yield _rows(len(keys[part]), kind=np.full(len(keys[part]), kind), key=keys[part].view(np.int64),
                            n=counts[part])

    return stored(texts.mapInArrow(read, "kind int, block long, key long, n long, grams binary, counts binary, "
                                         "texts binary"), "scoring")


def refined(grams: np.ndarray, counts: np.ndarray, width: int, depths: range, chance: np.ndarray,
            expected: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of sorted distinct grams after the contexts of ``depths``, and their share in the last one.

    ``grams`` have ``width`` context symbols; ``chance`` and ``expected`` are the same two
    values for the depth before. Each kept context refines the estimate of its suffix.
    """
    for depth in depths:
        context = grams >> np.uint64(8 * (width - depth + 1))
        place = np.cumsum(_changes(context)) - 1
        total = np.bincount(place, weights=counts)[place]
        _, first, back = np.unique(context << np.uint64(8) | grams & np.uint64(255), return_index=True, return_inverse=True)
        times = np.bincount(back, weights=counts)[back]
        share = times / np.maximum(total, 1)
        kept = total > 0
        if depth:
            seen = first[times[first] > 0]
            evidence = np.bincount(place[seen], weights=times[seen] * np.log(share[seen] / expected[seen]),
                                   minlength=place[-1] + 1)
            kept &= evidence[place] >= EVIDENCE
        chance = np.where(kept, (times + PRIOR * chance) / (total + PRIOR), chance)
        expected = share
    return chance, expected


def gram_scores(read: DataFrame) -> DataFrame:
    """block, and n grams with their log10 probabilities under the tree of all training text."""
    short = read.where(F.col("kind") == SHORT).groupBy("key").agg(F.sum("n").alias("n")).orderBy("key").toPandas()
    brief, n = short.key.to_numpy().astype(np.uint64), short.n.to_numpy()
    known = (brief, *refined(brief, n, KEYED - 1, range(KEYED), np.full(len(n), 1 / 256), np.ones(len(n)))) if len(n) else None
    shared = read.sparkSession.sparkContext.broadcast(known)

    def score(table: pa.Table) -> pa.Table:
        brief, chance, expected = shared.value
        grams, back = np.unique(_grams_of(table), return_inverse=True)
        counts = np.bincount(back, weights=np.concatenate(_unpacked(table, "counts", np.uint32)))
        at = np.searchsorted(brief, (grams >> np.uint64(8 * (DEPTH - KEYED + 2))) << np.uint64(8) | grams & np.uint64(255))
        chance, _ = refined(grams, counts, DEPTH, range(KEYED, DEPTH + 1), chance[at], expected[at])
        parts = np.split(np.log10(chance).astype(np.float32)[back], np.cumsum(table["n"].to_numpy())[:-1])
        return pa.table({"block": table["block"], "n": table["n"], "grams": table["grams"],
                         "scores": pa.array([_packed(part) for part in parts], pa.binary())})

    return (read.where(F.col("kind") == GRAMS).select("key", "block", "n", "grams", "counts").groupBy("key")
            .applyInArrow(score, "block long, n long, grams binary, scores binary"))


class Scores:
    """Looks up the scores of a block's grams, most of them in one step."""

    def __init__(self, grams: np.ndarray, scores: np.ndarray) -> None:
        order = np.argsort(grams)
        self.grams, self.scores = grams[order], scores[order]
        self.slots = np.zeros(1 << REMEMBERED_BITS, np.int32)
        self.slots[self._slot(self.grams)] = np.arange(len(grams))

    @staticmethod
    def _slot(grams: np.ndarray) -> np.ndarray:
        return tb.mixed(grams) >> np.uint64(64 - REMEMBERED_BITS)

    def of(self, grams: np.ndarray) -> np.ndarray:
        at = self.slots[self._slot(grams)]
        other = np.flatnonzero(self.grams[at] != grams)
        at[other] = np.searchsorted(self.grams, grams[other])
        return self.scores[at]


def scored(docs: DataFrame, held_out: Column) -> DataFrame:
    """Both models' log10 probability of every whole text, learned from those not ``held_out``.

    Returns doc_id, held_out, n_tokens, n_known (tokens that occur in training
    text), train_tokens, base_score and score. Tokens are the words and one end;
    a null text has the end alone. Without training text every token is
    unknown and the tree gives equal chances. Repeated rows are scored alike; an
    empty table gives no rows. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    read = read_blocks(texts)
    words = stored(read.where(F.col("kind") == WORD).groupBy("key").agg(F.sum("n").alias("n")).where("n > 0"), "scoring")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    frequent = words.where(F.col("n") >= max(1.0, FREQUENT * total)).toPandas()
    keys = frequent.key.to_numpy().view(np.uint64)
    order = np.argsort(keys)
    keys, logs = keys[order], np.log10(frequent.n.to_numpy()[order] + 0.1)
    spark = docs.sparkSession
    common = spark.sparkContext.broadcast((keys, logs))

    def measure(texts: pa.Table, listed: pa.Table) -> pa.Table:
        keys, logs = common.value
        tree = Scores(_grams_of(listed), np.concatenate(_unpacked(listed, "scores", np.float32)))
        block, number, out = texts["block"][0], 0, []
        for packed in texts["texts"]:
            batch = pa.ipc.open_stream(packed.as_buffer()).read_next_batch()
            for first, last, data, offsets in tb.slices(batch.column(2)):
                count = last - first
                starts, ends, rows = tb.words(data, offsets)
                grams, firsts = _symbols(data, offsets)
                score = np.add.reduceat(tree.of(grams), firsts, dtype=float)
                tokens = np.concatenate([tb.word_hashes(tb.lowered(data), starts, ends),
                                         np.full(count, END_TOKEN, np.uint64)])
                rows = np.concatenate([rows, np.arange(count)])
                at = np.minimum(np.searchsorted(keys, tokens), max(len(keys) - 1, 0))
                found = keys[at] == tokens if len(keys) else np.zeros(len(tokens), bool)
                rare = np.flatnonzero(~found)
                rare = rare[np.argsort(rows[rare], kind="stable")]
                ends_of_rare = np.concatenate([[0], np.cumsum(tb.sums(rows[rare], count))]).astype(np.int32)
                out.append(pa.record_batch([
                    pa.repeat(block, count), pa.array(number + np.arange(count)), batch.column(0).slice(first, count),
                    batch.column(1).slice(first, count), pa.array(tb.sums(rows, count).astype(np.int64)),
                    pa.array(tb.sums(rows[found], count).astype(np.int64)),
                    pa.array(tb.sums(rows[found], count, logs[at[found]]).astype(float)), pa.array(score.astype(float)),
                    pa.ListArray.from_arrays(pa.array(ends_of_rare), pa.array(tokens[rare].view(np.int64)))],
                    names=["block", "row", "doc_id", "held_out", "n_tokens", "known", "logs", "score", "rare"]))
                number += count
        return pa.Table.from_batches(out)

    measured = stored(read.where(F.col("kind") == TEXT).select("block", "texts").groupBy("block")
                      .cogroup(gram_scores(read).groupBy("block"))
                      .applyInArrow(measure, "block long, row long, doc_id long, held_out boolean, n_tokens long, known long, "
                                             "logs double, score double, rare array<long>"), "scoring")
    rare_words = words.where(F.col("n") < max(1.0, FREQUENT * total))
    looked_up = (measured.select("block", "row", F.explode("rare").alias("key")).join(rare_words, "key", "left")
                 .groupBy("block", "row").agg(F.count("n").alias("more_known"),
                                     F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.1)).alias("more_logs")))
    norm = float(np.log10(total + 0.1 * (distinct + 1)))
    return (measured.drop("rare").join(looked_up, ["block", "row"], "left")
            .select("doc_id", "held_out", "n_tokens",
                    (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
                    F.lit(total).cast("long").alias("train_tokens"),
                    (F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) - F.col("n_tokens") * norm).alias("base_score"),
                    "score"))
