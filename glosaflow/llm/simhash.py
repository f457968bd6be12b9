"""Near-duplicate documents by SimHash fingerprints, found through Golay-code keys.

**Fingerprint.** 64 bits; each is the majority of that bit over the XXH64
hashes of a text's word shingles.

**Search.** Two fingerprints link at four or fewer differing bits. A
fingerprint is read as three segments of 22, 21 and 21 bits. The perfect
(23, 12) Golay code puts every 23-bit vector within three bits of exactly one
codeword. The codewords of a segment and of its 23 one-bit neighbours are one
or six, and two segments that differ in at most two bits share at least one of
them. With four errors in all, some segment has at most two, and at least two
of the four halves of the other segments have none (whatever the split, the
segment with the most errors up to two will do). So a key joins one codeword
of one segment with two error-free halves of the others: 33 bits, at most 108
keys per fingerprint, and no linked pair without a common key.

**Groups.** Only distinct fingerprints are compared, so exact copies cost
nothing. Fingerprints under one key are verified by counting bits, and only
the links of a spanning star leave the task, never all pairs. A key with many
fingerprints is split into blocks that are compared two by two in separate
tasks. Components come from iterated star contraction.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glosaflow.llm.components import components
from glosaflow.llm.stored import stored

MOST_BITS = 4
SEGMENTS = ((0, 22), (22, 21), (43, 21))
HALVES = (((0, 11), (11, 11)), ((22, 11), (33, 10)), ((43, 11), (54, 10)))
#: Generator polynomial of the binary Golay code.
GENERATOR = 0b101011100011
#: Words of one text that are hashed at a time, and fingerprints of one key compared in one task.
WORDS_AT_ONCE = 200_000
BLOCK = 4096


def _shingle_hashes(text: bytes, width: int) -> Iterator[np.ndarray]:
    """XXH64 (seed 42) of the word shingles of a lower-cased text, some at a time."""
    from xxhash import xxh64_intdigest

    carried, first = [], True
    while text is not None:
        parts = text.split(None, WORDS_AT_ONCE)
        text = parts.pop() if len(parts) > WORDS_AT_ONCE else None
        parts = carried + parts
        if first and text is None and 0 < len(parts) < width:
            yield np.array([xxh64_intdigest(b" ".join(parts), 42)], np.uint64)
            return
        grams = map(b" ".join, zip(*(parts[k:] for k in range(width))))
        yield np.array([xxh64_intdigest(g, 42) for g in grams], np.uint64)
        carried, first = parts[len(parts) - width + 1:] if width > 1 else [], False


def fingerprint(text: bytes, width: int) -> int:
    """The 64-bit SimHash of a text's shingles; 0 for a text without words."""
    ones, total = np.zeros(64, np.int64), 0
    for hashes in _shingle_hashes(text.lower(), width):
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, width: int = 4) -> DataFrame:
    """doc_id and fingerprint (a signed long) of every whole text; a null text has no words."""
    def batches(it):
        for batch in it:
            texts = batch.column(1).cast(pa.binary())
            yield pa.record_batch([batch.column(0), pa.array(
                [fingerprint(t.as_py() or b"", width) for t in texts], pa.int64())],
                names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        batches, "doc_id long, fingerprint long")


def _codewords(segment: np.ndarray) -> np.ndarray:
    """The index (upper 12 bits) of the codeword within three bits of each 23-bit vector."""
    patterns = [0] + [sum(1 << b for b in c) for w in (1, 2, 3) for c in combinations(range(23), w)]
    patterns = np.array(patterns, np.int64)
    nearest = np.zeros(2048, np.int64)
    nearest[_syndromes(patterns)] = patterns
    return (segment ^ nearest[_syndromes(segment)]) >> 11


def _syndromes(vectors: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit polynomials modulo the generator."""
    rest = vectors.astype(np.int64)
    for shift in range(11, -1, -1):
        rest = rest ^ (((rest >> (shift + 11)) & 1) * (GENERATOR << shift))
    return rest


def golay_keys(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of 64-bit fingerprints and, beside each, the position of its fingerprint."""
    bits = values.view(np.uint64)

    def cut(start: int, width: int) -> np.ndarray:
        return ((bits >> np.uint64(start)) & np.uint64((1 << width) - 1)).astype(np.int64)

    flips = np.array([0] + [1 << b for b in range(23)], np.int64)
    keys, owners = [], []
    for k, segment in enumerate(SEGMENTS):
        near = np.sort(_codewords(cut(*segment)[:, None] ^ flips), axis=1)
        fresh = np.ones(near.shape, bool)
        fresh[:, 1:] = near[:, 1:] != near[:, :-1]
        owner, column = np.nonzero(fresh)
        word = near[owner, column]
        others = [h for j, pair in enumerate(HALVES) if j != k for h in pair]
        for c, (one, two) in enumerate(combinations(others, 2)):
            exact = (cut(*one) << 11) | cut(*two)
            keys.append(((k * 6 + c) << 34) | (exact[owner] << 12) | word)
            owners.append(owner)
    return np.concatenate(keys), np.concatenate(owners)


def _distance(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Differing bits of signed 64-bit fingerprints."""
    return np.bitwise_count((one ^ other).view(np.uint64))


def _stars(values: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, int]]:
    """Linked fingerprints among ``values``: (members, smallest member) per group of two or more."""
    left = np.unique(values)
    while len(left) > 1:
        members, todo, left = [left[0]], [left[0]], left[1:]
        while todo and len(left):
            near = _distance(left, todo.pop()) <= bits
            if near.any():
                found = left[near]
                members.extend(found)
                todo.extend(found)
                left = left[~near]
        if len(members) > 1:
            yield np.array(members[1:]), members[0]


def _verified(bits: int):
    """Links from rows sorted by group: a batch may end within a group, which is carried on."""
    def links(groups: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        cuts = np.concatenate([[0], np.flatnonzero((groups[1:] != groups[:-1]).any(axis=1)) + 1, [len(groups)]])
        sizes = np.diff(cuts)
        two = cuts[:-1][sizes == 2]
        low, high = np.minimum(values[two], values[two + 1]), np.maximum(values[two], values[two + 1])
        good = (low != high) & (_distance(low, high) <= bits)
        source, target = [high[good]], [low[good]]
        for at in np.flatnonzero(sizes > 2):
            for members, smallest in _stars(values[cuts[at]:cuts[at + 1]], bits):
                source.append(members)
                target.append(np.full(len(members), smallest))
        pairs = np.unique(np.stack([np.concatenate(source), np.concatenate(target)], axis=1), axis=0)
        return pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    def batches(it):
        groups, values = np.zeros((0, 2), np.int64), np.zeros(0, np.int64)
        for batch in it:
            if not batch.num_rows:
                continue
            columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in range(3)]
            groups = np.concatenate([groups, np.stack(columns[:2], axis=1)])
            values = np.concatenate([values, columns[2]])
            last = np.flatnonzero((groups != groups[-1]).any(axis=1))
            if len(last):
                whole = int(last[-1]) + 1
                yield links(groups[:whole], values[:whole])
                groups, values = groups[whole:], values[whole:]
        if len(values):
            yield links(groups, values)

    return batches


def links(distinct: DataFrame, bits: int = MOST_BITS) -> DataFrame:
    """Links (a > b) that connect all ``fingerprint`` values within ``bits`` differing bits.

    Not every near pair is listed, but every near pair is connected.
    """
    if not 0 <= bits <= MOST_BITS:
        raise ValueError(f"the keys find up to {MOST_BITS} differing bits, not {bits}")

    def keyed(it):
        for batch in it:
            values = batch.column(0).to_numpy()
            for at in range(0, len(values), 2000):
                part = values[at:at + 2000]
                keys, owners = golay_keys(part)
                yield pa.record_batch([pa.array(keys), pa.array(part[owners])], names=["key", "fingerprint"])

    keys = distinct.select("fingerprint").mapInArrow(keyed, "key long, fingerprint long")
    shared = (keys.withColumn("blocks", F.ceil(F.count(F.lit(1)).over(Window.partitionBy("key")) / BLOCK).cast("int"))
              .withColumn("others", F.count(F.lit(1)).over(Window.partitionBy("key")))
              .where("others > 1"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    cells = (shared.withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("key", (F.least("own", "other").cast("long") * F.lit(1 << 31)
                             + F.greatest("own", "other")).alias("cell"), "fingerprint"))
    return (cells.repartition("key", "cell").sortWithinPartitions("key", "cell")
            .mapInArrow(_verified(bits), "a long, b long").distinct())


def near_duplicates(docs: DataFrame, width: int = 4, bits: int = MOST_BITS) -> DataFrame:
    """Each document with its fingerprint and the smallest doc_id it is linked to.

    ``fingerprint`` has 16 lower-case hex digits; ``component_id`` is the
    smallest doc_id reachable over links of at most ``bits`` differing bits,
    the document's own included. Null and empty texts have fingerprint zero
    and link like any other. Repeated rows keep a row each; an empty table
    gives no rows. Other columns are ignored.
    """
    marked = stored(fingerprints(docs, width), "simhash")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash")
    groups = components(links(distinct, bits))
    rooted = (distinct.join(groups, distinct.fingerprint == groups.node, "left")
              .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return (marked.join(named, "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))
