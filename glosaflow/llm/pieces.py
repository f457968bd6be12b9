"""Encode and decode text with the pieces of a SentencePiece model, by a batched Viterbi search.

A text is cut before every run of spaces, since no piece has a space after
another character, and wherever no piece holds the two neighbours side by side,
so text without spaces falls into short words too. The best segmentation of such
a word has the highest sum of piece scores. Words of equal length advance
together: for each end position the hashes of all substrings that end there,
taken from prefix hashes, are looked up among the sorted hashes of the pieces, and
the best predecessor is stored. Each task remembers the words it has met, so it
searches a frequent word once.

**Merge models.** The scores of a model made for merging only say which merge
goes first. There the search weighs steps instead: a piece may follow another
only if merging would not join characters across their border. One step into
each position passes, so the search gives the very pieces that merging gives.

A character that no piece covers is written as its UTF-8 bytes, so decoding
gives every text back exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glosaflow.llm import textbatch as tb

SPACE = "▁"
#: Stands for a space mark that the text itself holds; no piece has it.
LITERAL_MARK = 0x110000
BASE = np.uint64(0x9E3779B97F4A7C15)
PRESENT_SHIFT = np.uint64(44)
#: Words that a task remembers, and words searched at a time.
REMEMBERED, TOGETHER = 300_000, 2000
#: Text whose new words are searched together, about; a text is never cut.
BLOCK_BYTES = 1 << 21
#: Pairs of neighbours whose verdict a task remembers, as a power of two.
MET_BITS = 20
#: How far an uncovered character scores below the worst piece.
PENALTY = 10.0
WORDS = re.compile(" *[^ ]+| +")


class Merges:
    """Which pieces may stand side by side after merging.

    Pieces are numbered in the order of merging, single characters first.
    ``parts`` holds the two pieces that each number was last merged from.
    Undoing the merges of two neighbours, the latest first, shows every pair
    that ever met at their border; a pair that would have merged by then rules
    the two out.
    """

    def __init__(self, parts: np.ndarray, singles: int) -> None:
        self.parts, self.singles = parts, singles
        whole = np.flatnonzero(parts[:, 0] >= 0)
        keys = parts[whole, 0] << 32 | parts[whole, 1]
        order = np.argsort(keys)
        self.keys, self.merged = keys[order], whole[order]
        self.met = self.verdicts = None

    def _apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        out, todo = np.ones(len(left), bool), np.arange(len(left))
        limit = np.full(len(left), len(self.parts))
        while len(todo):
            pair = left << 32 | right
            at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
            joined = (self.keys[at] == pair) & (self.merged[at] < limit)
            out[todo[joined]] = False
            more = ~joined & (np.maximum(left, right) >= self.singles)
            todo, left, right = todo[more], left[more], right[more]
            later = left > right
            limit = np.where(later, left, right + 1)
            left, right = np.where(later, self.parts[left, 1], left), np.where(later, right, self.parts[right, 0])
        return out

    def allow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether each ``right`` may follow its ``left``; -1 on the left stands for no piece."""
        if self.met is None:  # made where it is used, so that tasks aren't sent it
            self.met, self.verdicts = np.full(1 << MET_BITS, -1, np.int64), np.zeros(1 << MET_BITS, bool)
        pair = left << 32 | right
        place = (tb.mixed(pair) >> np.uint64(64 - MET_BITS)).astype(np.int64)
        out, new = self.verdicts[place], (self.met[place] != pair) & (left >= 0)
        if new.any():
            fresh, back = np.unique(pair[new], return_inverse=True)
            verdicts = self._apart(fresh >> 32, fresh & 0xFFFFFFFF)
            out[new] = verdicts[back]
            self.met[place[new]], self.verdicts[place[new]] = pair[new], out[new]
            # Two new pairs may share a place; the one that stays must have its own verdict.
            self.verdicts[place[new]] = verdicts[np.searchsorted(fresh, self.met[place[new]])]
        return out | (left < 0)


@dataclass
class Pieces:
    """Sorted hashes of the pieces with scores and ids, the longest piece, ids of the 256 bytes, and each id's bytes.

    ``present`` tells by the upper bits of a hash whether a piece may have it, which spares most searches.
    ``beside`` tells by a hash of two characters whether some piece holds them side by side.
    A merge model also has the number of each piece in the order of merging, and its ``merges``.
    """

    keys: np.ndarray
    present: np.ndarray
    beside: np.ndarray
    scores: np.ndarray
    ids: np.ndarray
    longest: int
    byte_ids: np.ndarray
    spelled: list[bytes]
    numbers: np.ndarray
    merges: Merges | None


def _border(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A place below 2**20 for each two neighbours, given as code points; a space counts as a mark."""
    left, right = (np.where(c == 32, ord(SPACE), np.where(c == ord(SPACE), LITERAL_MARK, c)).astype(np.uint64) for c in (left, right))
    return (left * np.uint64(0x9E3779B97F4A7C15) + right * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(44)


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, BASE)]), dtype=np.uint64)


def _prefixes(points: np.ndarray) -> np.ndarray:
    """Hashes of all prefixes of equally long rows of code points."""
    out = np.zeros((len(points), points.shape[1] + 1), np.uint64)
    for k in range(points.shape[1]):
        out[:, k + 1] = out[:, k] * BASE + points[:, k] + np.uint64(1)
    return out


def merge_order(plain: list[tuple[str, float, int]]) -> tuple[list[tuple[str, float, int]], np.ndarray, int]:
    """Pieces that merging can reach, in its order, the two parts of each, and how many are single characters."""
    singles = [p for p in plain if len(p[0]) == 1]
    reached, numbers = list(singles), {p[0]: n for n, p in enumerate(singles)}
    parts, merged = [(-1, -1)] * len(singles), {}

    def apart(left: int, right: int) -> bool:
        limit = len(parts)
        while merged.get((left, right), limit) >= limit:
            if max(left, right) < len(singles):
                return True
            if left > right:
                limit, left = left, parts[left][1]
            else:
                limit, right = right + 1, parts[right][0]
        return False

    for piece in sorted((p for p in plain if len(p[0]) > 1), key=lambda p: -p[1]):
        text = piece[0]
        halves = ((numbers.get(text[:k], -1), numbers.get(text[k:], -1)) for k in range(1, len(text)))
        pair = next((h for h in halves if min(h) >= 0 and apart(*h)), None)
        if pair:
            merged[pair] = numbers[text] = len(parts)
            parts.append(pair)
            reached.append(piece)
    return reached, np.array(parts, np.int64).reshape(-1, 2), len(singles)


def load_pieces(model_file: str) -> Pieces:
    """The pieces of a SentencePiece model with byte fallback, read on the driver."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    plain, byte_ids, spelled = [], np.zeros(256, np.int32), []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(piece[3:5], 16)] = i
            spelled.append(bytes([int(piece[3:5], 16)]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            spelled.append(b"")
        else:
            spelled.append(piece.replace(SPACE, " ").encode())
            if not re.search(f"[^{SPACE}]{SPACE}", piece):
                plain.append((piece, model.get_score(i), i))
    merges = None
    if all(score == int(score) for _, score, _ in plain):
        plain, parts, singles = merge_order(plain)
        plain, merges = [(piece, 0.0, i) for piece, _, i in plain], Merges(parts, singles)
    keys = np.array([_prefixes(np.array([list(map(ord, p))], np.uint64))[0, -1] for p, _, _ in plain], np.uint64)
    order = np.argsort(keys)
    present = np.zeros(1 << 20, bool)
    present[keys >> PRESENT_SHIFT] = True
    inside = [pair for p, _, _ in plain for pair in zip(p, p[1:])]
    beside = np.zeros(1 << 20, bool)
    if inside:
        left, right = (np.array([ord(c.replace(SPACE, " ")) for c in side], np.uint32) for side in zip(*inside))
        beside[_border(left, right)] = True
    return Pieces(keys[order], present, beside, np.array([s for _, s, _ in plain])[order],
                  np.array([i for *_, i in plain], np.int32)[order], max(len(p) for p, _, _ in plain), byte_ids, spelled,
                  order, merges)


def _best(words: list[str], pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the best segmentations of equally long words, one after the other, and how many each word has."""
    length, everyone = len(words[0]), np.arange(len(words))
    spelled = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(-1, length)
    points = spelled.astype(np.uint64)
    points[points == ord(SPACE)] = LITERAL_MARK
    points[points == 32] = ord(SPACE)
    hashes, powers = _prefixes(points), _powers(pieces.longest)
    best = np.zeros((length + 1, len(words)))
    origin = np.zeros((length + 1, len(words)), np.int32)
    chosen = np.full((length + 1, len(words)), -1, np.int32)
    latest = np.full((length + 1, len(words)), -1)
    uncovered = pieces.scores.min() - PENALTY
    for end in range(1, length + 1):
        reach = min(end, pieces.longest)
        wanted = hashes[:, end:end + 1] - hashes[:, end - reach:end] * powers[reach:0:-1]
        places = np.flatnonzero(pieces.present[wanted >> PRESENT_SHIFT])
        probes = wanted.ravel()[places]
        at = np.minimum(np.searchsorted(pieces.keys, probes), len(pieces.keys) - 1)
        good = np.flatnonzero(pieces.keys[at] == probes)
        places, at = places[good], at[good]
        word, start = places // reach, end - reach + places % reach
        if pieces.merges:
            good = np.flatnonzero(pieces.merges.allow(latest[start, word], pieces.numbers[at]))
            word, start, at = word[good], start[good], at[good]
            latest[end, word] = pieces.numbers[at]
        # A character without a piece of its own may stand alone at a penalty.
        best[end], origin[end] = best[end - 1] + uncovered, end - 1
        best[end, word[start == end - 1]] = -np.inf
        if len(word):
            scores = pieces.scores[at] + best[start, word]
            first = np.flatnonzero(np.diff(word, prepend=-1))
            best[end, word[first]] = np.maximum(best[end, word[first]], np.maximum.reduceat(scores, first))
            top = np.flatnonzero(scores == best[end, word])[::-1]  # of equals, the longest piece is written last
            origin[end, word[top]], chosen[end, word[top]] = start[top], pieces.ids[at[top]]
    used, ends, open_words = np.zeros((len(words), length), bool), np.full(len(words), length), everyone
    while len(open_words):
        used[open_words, ends - 1] = True
        ends = origin[ends, open_words]
        open_words, ends = open_words[ends > 0], ends[ends > 0]
    word, last = np.nonzero(used)
    ids, sizes = chosen[last + 1, word], np.ones(len(word), np.int64)
    bare = np.flatnonzero(ids < 0)
    if len(bare):
        characters = spelled[word[bare], last[bare]]
        sizes[bare] += (characters > 0x7F).astype(int) + (characters > 0x7FF) + (characters > 0xFFFF)
        ids = np.repeat(ids, sizes)
        ids[ids < 0] = pieces.byte_ids[np.frombuffer(characters.tobytes().decode("utf-32-le").encode(), np.uint8)]
    return ids, np.bincount(word, sizes, len(words)).astype(np.int64)


def best_pieces(words: list[str], pieces: Pieces) -> list[list[int]]:
    """Ids of the best segmentation of equally long words; spaces count as marks, ties go to the longer last piece."""
    ids, counts = _best(words, pieces)
    return [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])]


class Known:
    """Words that a task has met: their number, and by number the place of their ids in ``ids``."""

    def __init__(self) -> None:
        self.numbers: dict[str, int] = {}
        self.ids, self.starts, self.counts = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, words: list[str], ids: list[np.ndarray], counts: list[np.ndarray]) -> None:
        """Remember new words whose ids follow each other."""
        self.numbers.update(zip(words, range(len(self.numbers), len(self.numbers) + len(words))))
        counts = np.concatenate(counts)
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(counts) - counts])
        self.counts = np.concatenate([self.counts, counts])
        self.ids = np.concatenate([self.ids, *ids])

    def spelled(self, words: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, one after the other, and how many each word has."""
        numbers = np.fromiter(map(self.numbers.__getitem__, words), np.int64)
        counts = self.counts[numbers]
        before = np.cumsum(counts) - counts
        return self.ids[np.repeat(self.starts[numbers] - before, counts) + np.arange(counts.sum())], counts


def _learn(words: list[str], known: Known, pieces: Pieces) -> None:
    """Search new words, cut wherever no piece could cross."""
    text, sizes = "".join(words), np.fromiter(map(len, words), np.int64)
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    cut = np.ones(len(points) + 1, bool)
    cut[1:-1] = ~pieces.beside[_border(points[:-1], points[1:])]
    starts = np.cumsum(sizes) - sizes
    cut[starts] = True
    cuts = np.flatnonzero(cut)
    parts = list(map(text.__getitem__, map(slice, cuts[:-1].tolist(), cuts[1:].tolist())))
    by_length: dict[int, list[str]] = {}
    for part in dict.fromkeys(parts):
        if part not in known.numbers:
            by_length.setdefault(len(part), []).append(part)
    done, ids, counts = [], [], []
    for length, same in by_length.items():
        step = max(1, TOGETHER * 16 // max(length, 16))
        for at in range(0, len(same), step):
            found = _best(same[at:at + step], pieces)
            done += same[at:at + step]
            ids.append(found[0])
            counts.append(found[1])
    if done:
        known.add(done, ids, counts)
    several = [n for n, word in enumerate(words) if word not in known.numbers]
    if several:
        first = np.searchsorted(cuts, starts[several])
        last = np.searchsorted(cuts, starts[several] + sizes[several])
        inner = np.repeat(first - np.cumsum(last - first) + (last - first), last - first) + np.arange((last - first).sum())
        ids, counts = known.spelled(map(parts.__getitem__, inner.tolist()))
        known.add([words[n] for n in several], [ids], [np.add.reduceat(counts, np.cumsum(last - first) - (last - first))])


def encoded(docs: DataFrame, pieces: Pieces) -> DataFrame:
    """doc_id and ``tokens`` of every whole text, with a space put before it as the model expects.

    Null and empty texts have no tokens. Repeated rows are encoded alike; an
    empty table gives no rows. Other columns are ignored.
    """
    def encode(it):
        known = Known()
        for batch in it:
            block = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)) // BLOCK_BYTES
            cuts = sorted({0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows})
            for first, last in zip(cuts, cuts[1:]):
                part = batch.slice(first, last - first)
                texts = [WORDS.findall(" " + t) if t else [] for t in part.column(1).to_pylist()]
                if len(known.numbers) > REMEMBERED:
                    known = Known()
                new = [w for w in dict.fromkeys(chain.from_iterable(texts)) if w not in known.numbers]
                if new:
                    _learn(new, known, pieces)
                ids, counts = known.spelled(chain.from_iterable(texts))
                ends = np.concatenate([[0], np.cumsum(counts)])[np.cumsum([0, *map(len, texts)])].astype(np.int32)
                yield pa.record_batch([part.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(ids))],
                                      names=["doc_id", "tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, tokens array<int>")


def decoded(tokens: DataFrame, pieces: Pieces) -> DataFrame:
    """doc_id, tokens and the ``text`` they spell; no tokens spell the empty text."""
    spelled = pieces.spelled

    def decode(it):
        for batch in it:
            lists = batch.column(1)
            ids, ends = lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0))])
            texts = [b"".join(map(spelled.__getitem__, ids[a:b].tolist()))[1:].decode("utf-8", "replace")
                     for a, b in zip(ends, ends[1:])]
            yield pa.record_batch([batch.column(0), lists, pa.array(texts, pa.string())],
                                  names=["doc_id", "tokens", "text"])

    return tokens.select("doc_id", "tokens").mapInArrow(decode, "doc_id long, tokens array<int>, text string")
