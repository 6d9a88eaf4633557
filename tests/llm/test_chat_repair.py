"""Chat repair against a plain shortest-path search. All chat turns here are made up for the tests."""

from __future__ import annotations

import heapq
import random

import pytest

from pointgrid.llm import chat_repair
from pointgrid.llm.chat_repair import DELETE, INSERT, KEEP, REROLE

SCHEMA = "conv_id long, turn long, role string, text string, number int, letter int, first string"


def letter(initial: str, fault: str) -> str:
    role = chat_repair.INITIALS.find(initial) if initial else 3
    return chr(ord("A") + 4 * role + chat_repair.FAULTS.index(fault))


def shortest(turns: str) -> tuple[int, str]:
    """The cheapest repair by exploring (cost, audit) in order until a whole conversation comes up."""
    steps = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
    heap, done = [(0, "", 0, "")], set()
    while True:
        cost, audit, at, last = heapq.heappop(heap)
        if at == len(turns) and last in ("", "a"):
            return cost, audit
        if (at, last) in done:
            continue
        done.add((at, last))
        ways = [(3, INSERT, at, r) for r in "ua"]
        if at < len(turns):
            initial, fault = chat_repair.describe(turns[at])
            heapq.heappush(heap, (cost + 4, audit + DELETE, at + 1, last))
            if fault in ("fine", "truncated"):
                extra = 3 if fault == "truncated" else 0
                ways += [(extra, KEEP, at + 1, initial)] + [(extra + 3, REROLE, at + 1, r) for r in "ua"]
        for more, edit, then, role in ways:
            if (last, role) in steps:
                heapq.heappush(heap, (cost + more, audit + edit, then, role))


@pytest.mark.parametrize("part", [4096, 3])
def test_repair_is_the_cheapest_and_first(monkeypatch, part):
    monkeypatch.setattr(chat_repair, "PART", part)
    r = random.Random(part)
    for _ in range(400):
        turns = "".join(letter(r.choice(["s", "u", "a", "u", "a", ""]), r.choice(["fine"] * 4 + list(chat_repair.FAULTS)))
                        for _ in range(r.randrange(14)))
        assert chat_repair.repair(turns) == shortest(turns), turns


def test_audits_compare_like_text():
    audits, r = chat_repair.Audits(), random.Random(1)
    nodes = {"": 0}
    for _ in range(300):
        text = r.choice(sorted(nodes))
        longer = text + r.choice("DK")
        nodes[longer] = audits.extend(nodes[text], longer[-1])
        assert audits.text(nodes[longer]) == longer
    for a in nodes:
        b = r.choice(sorted(nodes))
        assert audits.before(nodes[a], nodes[b]) == (a < b)


def test_audits_survive_colliding_hashes():
    audits = chat_repair.Audits()
    x, y = audits.extend(0, "D"), audits.extend(0, "K")
    audits.hash[x] = audits.hash[y] = 7  # as if the two had one hash
    assert audits.extend(x, "K") != audits.extend(y, "K")
    assert audits.text(audits.extend(y, "K")) == "KK"


def test_long_conversations_are_cut_in_parts():
    turns = (letter("u", "fine") + letter("a", "fine")) * 5000 + letter("a", "truncated")
    assert chat_repair.repair(turns) == (4, KEEP * 10000 + DELETE)


def test_repaired_turns(spark):
    rows = [(1, 2, "assistant", "Yes."), (1, 0, "user", "Is it?"), (1, 0, "user", "Is it?"), (1, 5, "user", "\t"), (1, 3, "user", "And now"),
            (2, None, None, "Hello."), (2, 7, "assistant", "Hi!"),
            (3, None, "user", None),
            (None, 1, "system", "Be kind."), (None, 2, "user", "Who?"), (None, 3, "assistant", "x " * 40000 + "end.")]
    turns = spark.createDataFrame([(*x, 5, 6, "c") for x in rows], SCHEMA)
    report, repaired = chat_repair.repair_chats(turns)
    found = {r.conv_id: r for r in report.collect()}
    facts = {k: tuple(r[c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")) for k, r in found.items()}
    assert facts == {
        # the copy and the blank turn go; "And now" goes too, which is cheaper than keeping it and putting in an answer
        1: (2, 1, 1, 1, 2, 12, "KDKDD"),
        2: (0, 0, 0, 0, 1, 3, "RK"),
        3: (0, 1, 0, 0, 0, 4, "D"),
        None: (0, 0, 0, 0, 0, 0, "KKK")}
    said = {}
    for r in repaired.orderBy("first", "place").collect():
        said.setdefault(r["first"], []).append((r["role"], r["text"][:8]))
    assert {k: said.get(r["first"]) for k, r in found.items()} == {
        1: [("user", "Is it?"), ("assistant", "Yes.")], 2: [("user", "Hello."), ("assistant", "Hi!")], 3: None,
        None: [("system", "Be kind."), ("user", "Who?"), ("assistant", "x x x x ")]}


def test_no_turns(spark):
    report, repaired = chat_repair.repair_chats(spark.createDataFrame([], SCHEMA))
    assert report.count() == repaired.count() == 0
