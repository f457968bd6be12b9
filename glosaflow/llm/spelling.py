r"""Group spelling variants: words one edit apart, each led to its most frequent form.

The pairs come from composing finite-state machines: the minimal acceptor of the
vocabulary, a transducer that changes exactly one character, and the acceptor
again. Words that lie one edit apart agree before and after some window, so the
composition falls into parts that start in different states of the acceptor: the
words of a part share all characters outside the window. One task enumerates the
accepted pairs of its parts, one part after the other. Since equal ends of words
share their states, two paths that meet in one state need no further search.

The first windows are the halves of a word. A window that leaves too many words
together is halved again, so no part outgrows a task and no pair is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glosaflow.llm.stored import stored

LETTERS = r"[A-Za-zÀ-ÿ]+"
#: Words that a part may hold before its window is halved, states that a task remembers, and pairs handed over together.
PART_WORDS, REMEMBERED, BATCH_ROWS = 20_000, 500_000, 20_000
PART = ("short", "start", "end")


class Acceptor:
    """Minimal acceptors of sorted word lists, which share their states.

    A state is a number; ``arcs`` gives its (character, next state, words
    passed over) in order, ``final`` whether a word may end, and ``words`` how many it
    accepts. Adding up the words passed over along a path numbers each word.
    """

    def __init__(self) -> None:
        self.known: dict[tuple, int] = {}
        self.arcs: list[tuple] = []
        self.final: list[bool] = []
        self.words: list[int] = []

    def _state(self, final: bool, arcs: list[tuple[str, int]]) -> int:
        key = (final, *arcs)
        if key not in self.known:
            self.known[key] = len(self.arcs)
            passed, full = int(final), []
            for character, target in arcs:
                full.append((character, target, passed))
                passed += self.words[target]
            self.arcs.append(tuple(full))
            self.final.append(final)
            self.words.append(passed)
        return self.known[key]

    def initial(self, words: list[str]) -> int:
        """The initial state for these sorted, distinct words."""
        path, last = [[False, []]], ""
        for word in words:
            shared = 0
            while shared < len(last) and shared < len(word) and last[shared] == word[shared]:
                shared += 1
            self._close(path, last, shared)
            path.extend([False, []] for _ in word[shared:])
            path[-1][0], last = True, word
        self._close(path, last, 0)
        return self._state(*path[0])

    def _close(self, path: list[list], word: str, depth: int) -> None:
        while len(path) > depth + 1:
            state = self._state(*path.pop())
            path[-1][1].append((word[len(path) - 1], state))

    def _equal_ends(self, todo: list[tuple[int, int, int, int]]) -> Iterator[tuple[int, int]]:
        """Numbers of the words that go on alike from two states, each given with the number reached there."""
        while todo:
            left, right, at, other = todo.pop()
            if left == right:
                yield from ((at + k, other + k) for k in range(self.words[left]))
                continue
            if self.final[left] and self.final[right]:
                yield at, other
            following = {c: (state, passed) for c, state, passed in self.arcs[right]}
            todo.extend((state, following[c][0], at + passed, other + following[c][1])
                        for c, state, passed in self.arcs[left] if c in following)

    def one_edit(self, initial: int, whole: bool) -> Iterator[tuple[int, int]]:
        """Numbers of all pairs that one replaced or (in the second) inserted character tells apart.

        A character is inserted behind its equals, so that each pair comes once.
        It comes at the very end only if ``whole``, that is, if nothing follows
        these words: the place between two windows belongs to the later one.
        """
        todo = [(initial, 0)]
        while todo:
            state, at = todo.pop()
            arcs = self.arcs[state]
            todo.extend((target, at + passed) for _, target, passed in arcs if self.words[target] > 1)
            yield from self._equal_ends([(a[1], b[1], at + a[2], at + b[2]) for a, b in combinations(arcs, 2)])
            for inserted, target, passed in arcs:
                if whole and self.final[state] and self.final[target]:
                    yield at, at + passed
                following = {c: (s, p) for c, s, p in self.arcs[target]}
                yield from self._equal_ends([(s, following[c][0], at + p, at + passed + following[c][1])
                                             for c, s, p in arcs if c != inserted and c in following])


def word_counts(docs: DataFrame, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts; A-Z count as a-z, and other letters as they are."""
    runs = docs.select(F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("run")).groupBy("run").count()
    lower = F.translate("run", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return (runs.where(F.char_length("run") >= least_length).groupBy(lower.alias("word"))
            .agg(F.sum("count").alias("n")).where(F.col("n") >= least_count))


def _cut(words: DataFrame) -> DataFrame:
    """Rows of word, n, short, low, high with what stands before, inside and after the window.

    ``short`` is the length of the shorter word of the pairs looked for, low and high are the window's bounds in it.
    """
    behind = F.col("short") - F.col("high")
    size = F.char_length("word")
    return (words.withColumn("start", F.substring("word", F.lit(1), F.col("low")))
            .withColumn("middle", F.substring("word", F.col("low") + 1, size - behind - F.col("low")))
            .withColumn("end", F.substring("word", size - behind + 1, behind)))


def _windows(low: Column, high: Column) -> Column:
    middle = F.floor((low + high) / 2).cast("int")
    return F.array(F.struct(low.alias("low"), middle.alias("high")), F.struct(middle.alias("low"), high.alias("high")))


def _parts(words: DataFrame) -> DataFrame:
    """Every word in each part where it may have a partner, parts of bounded size."""
    size = F.char_length("word")
    rows = (words.select("word", "n", F.explode(F.array(size, size - 1)).alias("short"))
            .select("*", F.explode(_windows(F.lit(0), F.col("short"))).alias("w")).select("word", "n", "short", "w.*"))
    done = None
    while True:
        cut = _cut(rows)
        large = stored(cut.groupBy(*PART).agg(F.count(F.lit(1)).alias("size"))
                       .where((F.col("size") > PART_WORDS) & (F.col("short") - F.char_length("start") - F.char_length("end") > 1))
                       .drop("size"), "large-parts")
        if large.isEmpty():
            return cut if done is None else done.unionByName(cut)
        small = cut.join(large, list(PART), "left_anti")
        done = small if done is None else done.unionByName(small)
        rows = stored(cut.join(large, list(PART), "left_semi").select("word", "n", "short", F.explode(
            _windows(F.col("low"), F.col("high"))).alias("w")).select("word", "n", "short", "w.*"), "halved-parts")


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words one edit apart, in both directions: word, near and ``near_n``, the count of near.

    ``words`` has distinct words and their n.
    """
    def part_pairs(acceptor: Acceptor, part: tuple, rows: list[tuple[str, int]]) -> Iterator[tuple]:
        short, start, end = part
        middles, width = [m for m, _ in rows], short - len(start) - len(end)
        for a, b in acceptor.one_edit(acceptor.initial(middles), not end):
            # Two words of the greater length meet in a part of their own.
            if len(middles[a]) == width:
                one, other = start + middles[a] + end, start + middles[b] + end
                yield one, other, rows[b][1]
                yield other, one, rows[a][1]

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        acceptor, part, rows = Acceptor(), None, []
        for batch in batches:
            for short, start, end, middle, n in zip(*(column.to_pylist() for column in batch.columns)):
                if (short, start, end) != part:
                    if len(rows) > 1:
                        yield from part_pairs(acceptor, part, rows)
                    if len(acceptor.arcs) > REMEMBERED:
                        acceptor = Acceptor()
                    part, rows = (short, start, end), []
                rows.append((middle, n))
        if len(rows) > 1:
            yield from part_pairs(acceptor, part, rows)

    def enumerated(batches):
        found = []
        for pair in pairs(batches):
            found.append(pair)
            if len(found) >= BATCH_ROWS:
                yield pa.record_batch([pa.array(c) for c in zip(*found)], names=["word", "near", "near_n"])
                found = []
        if found:
            yield pa.record_batch([pa.array(c) for c in zip(*found)], names=["word", "near", "near_n"])

    return (_parts(words).select(*PART, "middle", F.col("n").cast("long")).repartition(*PART)
            .sortWithinPartitions(*PART, "middle").mapInArrow(enumerated, "word string, near string, near_n long"))


def variants(docs: DataFrame, least_length: int = 5, least_count: int = 3, ratio: int = 2) -> DataFrame:
    """Every frequent word with its form and root.

    Columns: word; ``form``, the most frequent word one edit away (ties: the
    least in code-point order) if it occurs at least ``ratio`` times as often,
    else null; ``root``, where following the forms ends; n; n_near, the
    number of words one edit away; form_n. Words are runs of Latin letters in
    whole texts. A null text has none, repeated rows count again, an empty table gives
    no rows, and other columns are ignored.
    """
    words = stored(word_counts(docs, least_length, least_count), "words")
    nearest = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best"))
    strong = -F.col("best.less") >= ratio * F.col("n")
    found = stored(words.join(nearest, "word", "left").select(
        "word", F.when(strong, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(strong, -F.col("best.less")).alias("form_n")), "forms")
    return found.join(_roots(found), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(forms: DataFrame) -> DataFrame:
    """word and root of every word with a form; each round doubles the steps taken."""
    links = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = stored(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        links = ahead.select("word", "root")
        if ahead.where("next is not null").isEmpty():
            return links
