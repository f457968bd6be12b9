r"""Repair the structure of conversations with the cheapest edits.

A good conversation has the roles ``(system? (user assistant)+)?``. Going through
the turns in order, each is kept, given the other role, or deleted, and empty
turns may be inserted. The cheapest edits come from a Viterbi search over four
states: nothing yet, after the system turn, after a user turn, after an assistant
turn. Edits of equal cost are told apart by the string of their initials, the
least in ASCII order.

**Bounded memory.** The best paths into the states (the survivors) form a tree of
back pointers. Each node counts who refers to it, so branches without a survivor
vanish, and edits are given out once all survivors share them. A survivor that
costs more than catching up with another would is dropped, which lets the rest
share their past. Ties are settled on the complete unresolved edits: survivors
carry their rank in the order of these strings, from which the next ranks follow,
so no string is read again.

Turns of one conversation stream through one task in order, since results such
as the checksum of the repaired text need them so; the task sorts on disk and
holds the unresolved turns only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

START, SYSTEM, USER, ASSISTANT = range(4)
NAMES = {USER: "user", ASSISTANT: "assistant"}
LEGAL = {"su", "ua", "au"}
SPACE = " \t\n\v\f\r"
#: Unresolved turns from which on shared edits are looked for, and output rows handed over together.
LOOK, BATCH_ROWS = 64, 4096


@dataclass(frozen=True)
class Costs:
    """Prices of the edits; ``truncated`` is added for every truncated turn that stays. Only ``keep`` may be 0."""

    keep: int = 0
    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


class Node:
    """An edit in the tree of back pointers."""

    __slots__ = ("parent", "users", "edit", "turn")

    def __init__(self, parent: Node | None, edit: str, turn: tuple) -> None:
        self.parent, self.users, self.edit, self.turn = parent, 0, edit, turn
        if parent:
            parent.users += 1


class Repair:
    """The search over one conversation. ``add`` and ``finish`` return (edit, turn, role, text) as they are settled."""

    def __init__(self, costs: Costs) -> None:
        self.costs, self.root = costs, Node(None, "", ())
        self.root.users = 1
        #: Per state: cost, rank of the edits up to the last turn, inserts since, node.
        self.best = {START: (0, 0, "", self.root)}
        self.pending, self.look = 0, LOOK
        self._insert()

    def _moves(self, state: int, role: str, fault: str | None) -> Iterator[tuple[int, str, int]]:
        yield state, "D", self.costs.delete
        if fault in ("blank", "duplicate"):
            return
        extra = self.costs.truncated if fault == "truncated" else 0
        if role[:1] == "s" and state == START:
            yield SYSTEM, "K", self.costs.keep + extra
        target = ASSISTANT if state == USER else USER
        if role[:1] == NAMES[target][0]:
            yield target, "K", self.costs.keep + extra
        else:
            yield target, "R", self.costs.rerole + extra

    def _put(self, state: int, cost: int, rank: int, tail: str, node: Node) -> None:
        node.users += 1
        if state in self.best:
            self._release(self.best[state][3])
        self.best[state] = (cost, rank, tail, node)

    def _release(self, node: Node | None) -> None:
        while node:
            node.users -= 1
            node = None if node.users else node.parent

    def _insert(self) -> None:
        open_states = list(self.best)
        while open_states:
            cost, rank, tail, node = self.best[state := open_states.pop(0)]
            target = ASSISTANT if state == USER else USER
            option = (cost + self.costs.insert, rank, tail + "I")
            if target not in self.best or option < self.best[target][:3]:
                self._put(target, *option, Node(node, "I", (None, NAMES[target], "")))
                open_states.append(target)

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> list[tuple]:
        """Take the next turn in order."""
        found = {}
        for state, (cost, rank, tail, node) in self.best.items():
            for target, edit, price in self._moves(state, role, fault):
                option = (cost + price, rank, tail + edit)
                if target not in found or option < found[target][0]:
                    found[target] = (option, node)
        # Strings up to a turn hold the same number of turns, so none begins another: ranks compare them whole.
        ranks = {key: n for n, key in enumerate(sorted(option[1:] for option, _ in found.values()))}
        before, self.best = self.best, {}
        for state, (option, node) in found.items():
            edit = option[2][-1]
            shown = NAMES[state] if edit == "R" else role
            self._put(state, option[0], ranks[option[1:]], "", Node(node, edit, (turn, shown, text)))
        for *_, node in before.values():
            self._release(node)
        self._insert()
        self._drop()
        self.pending += 1
        return self._settled() if self.pending >= self.look else []

    def _drop(self) -> None:
        """Drop states that can't win: an assistant turn allows all that they do but one turn, which could be deleted."""
        least = self.best[ASSISTANT][0]
        for state, slack in ((START, self.costs.delete), (SYSTEM, 0), (USER, self.costs.delete)):
            if state in self.best and self.best[state][0] > least + slack:
                self._release(self.best.pop(state)[3])

    def _path(self, node: Node) -> list[Node]:
        path = []
        while node is not self.root:
            path.append(node)
            node = node.parent
        return path[::-1]

    def _settled(self) -> list[tuple]:
        path, out = self._path(next(iter(self.best.values()))[3]), []
        for node in path:
            if self.root.users > 1:
                break
            node.parent, self.root = None, node
            out.append((node.edit, *node.turn))
        self.pending = len(path) - len(out)
        self.look = max(LOOK, 2 * self.pending)
        return out

    def finish(self) -> tuple[list[tuple], int]:
        """The remaining edits and the cost of all."""
        cost, _, _, node = min((self.best[s] for s in (START, ASSISTANT) if s in self.best), key=lambda b: b[:3])
        return [(n.edit, *n.turn) for n in self._path(node)], cost


def with_faults(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role, text and ``fault``, with each conversation in one partition and in order.

    The first that holds: blank (nothing but white space), duplicate (role and
    text stood in an earlier turn), truncated (the last character but white
    space is none of ``.!?``); else null. Turns are ordered by turn, nulls
    first, then role and text. A null role or text is empty.
    """
    ended = F.rtrim("text", F.lit(SPACE))
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    fault = (F.when(ended == "", "blank").when(F.row_number().over(same) > 1, "duplicate")
             .when(~F.right(ended, F.lit(1)).isin(".", "!", "?"), "truncated"))
    return (turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
            .repartition("conv_id").withColumn("fault", fault)
            .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text"))


def _repairs(batches: Iterator[pa.RecordBatch], costs: Costs) -> Iterator[tuple]:
    """(conv_id, turn read or None at the end, edits settled by it, cost at the end) in order."""
    current, search = None, None
    for batch in batches:
        for conversation, *turn in zip(*(column.to_pylist() for column in batch.columns)):
            if search is None or conversation != current:
                if search:
                    yield current, None, *search.finish()
                current, search = conversation, Repair(costs)
            yield conversation, turn, search.add(*turn), None
    if search:
        yield current, None, *search.finish()


def _in_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    part = []
    for row in rows:
        part.append(row)
        if len(part) == BATCH_ROWS:
            yield pa.record_batch(list(map(pa.array, zip(*part), schema.types)), schema=schema)
            part = []
    if part:
        yield pa.record_batch(list(map(pa.array, zip(*part), schema.types)), schema=schema)


def _mapped(turns: DataFrame, rows, columns: dict[str, str], costs: Costs) -> DataFrame:
    arrow = {"bigint": pa.int64(), "string": pa.string()}
    kinds = {"conv_id": "bigint", **columns}
    schema = pa.schema([(name, arrow[kind]) for name, kind in kinds.items()])
    return (with_faults(turns).withColumn("conv_id", F.col("conv_id").cast("long"))
            .mapInArrow(lambda batches: _in_batches(rows(_repairs(batches, costs)), schema),
                        ", ".join(f"{name} {kind}" for name, kind in kinds.items())))


def repaired(turns: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """Every edit in order: conv_id, ``step`` from 1, ``edit``, turn, role and text.

    ``edit`` is K (kept), R (given this role), D (deleted) or I (inserted,
    without a turn); the repaired conversation is all but D. Turns with
    one conv_id form a conversation, nulls too. Repeated rows are duplicates, an
    empty table gives no rows, and other columns are ignored.
    """
    def rows(found):
        step = 0
        for conversation, turn, edits, _ in found:
            for edit in edits:
                step += 1
                yield conversation, step, *edit
            if turn is None:
                step = 0

    return _mapped(turns, rows, {"step": "bigint", "edit": "string", "turn": "bigint", "role": "string", "text": "string"}, costs)


def audited(turns: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """One row per conversation: its faults, the cost of the repair, and what the repair did.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and
    ``truncated`` turns by their first fault, ``illegal`` neighbouring roles
    that may not follow each other; ``audit`` holds the initials of the edits and
    ``repaired_sha256`` is the digest of the repaired ``role:text`` lines. Input
    is treated as by :func:`repaired`.
    """
    def rows(found):
        fresh = lambda: ({"blank": 0, "duplicate": 0, "truncated": 0, None: 0}, [], bytearray(), hashlib.sha256())
        (faults, numbers, audit, digest), illegal, last, lines = fresh(), 0, None, 0
        for conversation, turn, edits, cost in found:
            for edit, _, role, text in edits:
                audit += edit.encode()
                if edit != "D":
                    digest.update(f"{chr(10) if lines else ''}{role}:{text}".encode())
                    lines += 1
            if turn:
                number, role, _, fault = turn
                faults[fault] += 1
                illegal += last is not None and last + role[:1] not in LEGAL
                last = role[:1]
                if number is not None:  # first, latest and distinct turn numbers
                    numbers = [numbers[0], number, numbers[2] + (number != numbers[1])] if numbers else [number, number, 1]
            else:
                gaps = numbers[1] - numbers[0] + 1 - numbers[2] if numbers else 0
                yield (conversation, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost,
                       audit.decode(), digest.hexdigest())
                (faults, numbers, audit, digest), illegal, last, lines = fresh(), 0, None, 0

    counts = dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal", "cost"), "bigint")
    return _mapped(turns, rows, counts | {"audit": "string", "repaired_sha256": "string"}, costs)
