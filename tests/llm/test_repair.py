"""Conversation repair against every possible list of edits. All turns here are made up, faults included."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

from glosaflow.llm import repair
from glosaflow.llm.repair import Costs, Repair

TURNS = "conv_id long, turn long, role string, text string, fault string, _part long"


def cheapest(rows: list[tuple], costs: Costs) -> tuple[int, str, list]:
    """Cost, initials and repaired turns over all lists of edits with up to two inserts in a row."""
    def sound(options, pattern):
        return [o for o in options if re.fullmatch(pattern, "".join(role[:1] or "?" for role, _ in o[2]))]

    def with_inserts(options):
        more = [(cost + costs.insert * len(roles), edits + "I" * len(roles), done + [(role, "") for role in roles])
                for count in range(3) for roles in product(("user", "assistant"), repeat=count) for cost, edits, done in options]
        return sound(more, "(s?(ua)*u?)?")

    options = with_inserts([(0, "", [])])
    for role, text, fault in rows:
        after = [(cost + costs.delete, edits + "D", done) for cost, edits, done in options]
        if fault not in ("blank", "duplicate"):
            extra = costs.truncated if fault else 0
            after += [(cost + price + extra, edits + edit, done + [(name, text)]) for cost, edits, done in options
                      for edit, name, price in (("K", role, costs.keep), ("R", "user", costs.rerole), ("R", "assistant", costs.rerole))]
        options = with_inserts(sound(after, "(s?(ua)*u?)?"))
    return min(sound(options, "(s?(ua)+)?"))


def searched(rows: list[tuple], costs: Costs) -> tuple[int, str, list]:
    search, edits = Repair(costs), []
    for number, row in enumerate(rows):
        edits += search.add(number, *row)
    rest, cost = search.finish()
    return cost, "".join(e[0] for e in edits + rest), [e[2:] for e in edits + rest if e[0] != "D"]


def test_search_finds_the_least_of_all_edits(monkeypatch):
    draw = random.Random(5)
    for trial in range(600):
        monkeypatch.setattr(repair, "LOOK", draw.choice([1, 64]))
        costs = Costs() if trial % 2 else Costs(0, *(draw.randint(1, 4) for _ in range(3)), draw.randint(0, 3))
        rows = [(draw.choice(["user", "assistant", "system", "tool", ""]), str(i), draw.choice([None, None, "blank", "truncated"]))
                for i in range(draw.randint(0, 4))]
        assert searched(rows, costs) == cheapest(rows, costs)


def test_a_long_conversation_is_settled_on_the_way():
    search, most, settled = Repair(Costs()), 0, 0
    for number in range(20_000):
        settled += len(search.add(number, ("user", "assistant")[number % 2], "hello.", None))
        most = max(most, search.pending)
    assert most < 2 * repair.LOOK and settled > 19_000


def test_edits_and_audit_of_odd_conversations(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 1, "user", "Hi?"), (1, 4, "user", "Hello."), (1, 5, "user", " \t"),
        (2, None, None, None), (None, 0, "user", "One."), (None, 1, "assistant", "Two!\n"), (3, 0, "user", "Cut of"),
        (4, 0, "assistant", "A."), (4, 1, "user", "B."), (4, 2, "assistant", "C."),
    ]
    turns = spark.createDataFrame([(*r, "own", 7) for r in reversed(rows)], TURNS)  # columns named like the operator's
    found = {r.conv_id: tuple(r)[1:] for r in repair.audited(turns).collect()}
    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    # gaps, blank, duplicate, truncated, illegal, cost, audit, digest
    assert found == {
        1: (2, 1, 1, 0, 3, 5, "KKDRD", sha("system:Be kind.\nuser:Hi?\nassistant:Hello.")),
        2: (0, 1, 0, 0, 0, 2, "D", sha("")),
        None: (0, 0, 0, 0, 0, 0, "KK", sha("user:One.\nassistant:Two!\n")),
        3: (0, 0, 0, 1, 0, 2, "D", sha("")),
        4: (0, 0, 0, 0, 0, 2, "DKK", sha("user:B.\nassistant:C.")),
    }
    edits = [tuple(r) for r in repair.repaired(turns).where("conv_id = 1").orderBy("step").collect()]
    assert edits[2:4] == [(1, 3, "D", 1, "user", "Hi?"), (1, 4, "R", 4, "assistant", "Hello.")]
    assert repair.audited(turns.limit(0)).count() == repair.repaired(turns.limit(0)).count() == 0
