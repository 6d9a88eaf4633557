"""Repair of chat transcripts: the cheapest edits after which the roles take turns.

A whole conversation has an optional system turn and then pairs of a user's and an assistant's
turn. Blank and repeated turns have to go; others may stay, get another role or go, and empty
turns may be put in. Each edit has a cost, and the audit names the edits made, one letter each.

Every turn is first reduced to one letter for its role and fault, in Spark. A dynamic program
then runs over a conversation's letters. The audits of its states share their beginnings as
linked nodes. A node knows its ancestors 1, 2, 4, ... letters back, so when two audits cost the
same, their longest common beginning is found in a few jumps and the next letter decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointgrid.llm.rows import SPACE, with_row_numbers
from pointgrid.session import materialize

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
FAULTS = ("fine", "blank", "duplicate", "truncated")
INITIALS = "sua"  # of system, user and assistant; any other initial has the index 3
#: Turns whose audits are linked in memory at once; longer conversations are taken part by part.
PART = 4096

# where a conversation stands: nothing yet, after the system turn, after a user, after an assistant
START, SYSTEM, USER, ASSISTANT = range(4)
WHOLE = (START, ASSISTANT)
#: For each initial, the steps that a turn of this role can take.
STEPS = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
NEXT = STEPS["u"] | STEPS["a"]


class Audits:
    """Audits as linked nodes, each one letter longer than its parent; node 0 is the empty audit.

    A new node is looked up by the rolling hash of its letters, and what is found is compared by
    letter and parent. So equal audits are always one node, whatever the hashes do.
    """

    def __init__(self) -> None:
        self.letter, self.length, self.hash, self.back = [""], [0], [0], [[]]
        self.known: dict[int, list[int]] = {}

    def extend(self, parent: int, letter: str) -> int:
        code = (self.hash[parent] * 1_000_003 + ord(letter)) % ((1 << 61) - 1)
        same = self.known.setdefault(code, [])
        for node in same:
            if self.letter[node] == letter and self.back[node][0] == parent:
                return node
        back = [parent]
        while len(self.back[back[-1]]) >= len(back):
            back.append(self.back[back[-1]][len(back) - 1])
        self.letter.append(letter)
        self.length.append(self.length[parent] + 1)
        self.hash.append(code)
        self.back.append(back)
        same.append(len(self.letter) - 1)
        return same[-1]

    def shortened(self, node: int, length: int) -> int:
        while (over := self.length[node] - length) > 0:
            node = self.back[node][over.bit_length() - 1]
        return node

    def before(self, a: int, b: int) -> bool:
        """Whether audit a comes before audit b in ASCII order."""
        shared = min(self.length[a], self.length[b])
        x, y = self.shortened(a, shared), self.shortened(b, shared)
        if x == y:
            return self.length[a] < self.length[b]
        for k in reversed(range(len(self.back[x]))):
            if k < len(self.back[x]) and self.back[x][k] != self.back[y][k]:
                x, y = self.back[x][k], self.back[y][k]
        return self.letter[x] < self.letter[y]

    def text(self, node: int) -> str:
        letters = []
        while node:
            letters.append(self.letter[node])
            node = self.back[node][0]
        return "".join(reversed(letters))


def describe(letter: str) -> tuple[str, str]:
    """The initial ('' for other roles) and the fault that a turn's letter stands for."""
    role, fault = divmod(ord(letter) - ord("A"), len(FAULTS))
    return INITIALS[role:role + 1], FAULTS[fault]


@lru_cache(maxsize=1 << 14)
def cheapest(turns: str, start: int) -> dict[int, tuple[int, str]]:
    """For each state reachable from `start` over all of `turns`: the least cost and its first audit."""
    audits = Audits()
    best = {start: (0, 0)}

    def offer(found: dict, state: int, cost: int, parent: int, letter: str) -> None:
        if state not in found or cost <= found[state][0]:
            node = audits.extend(parent, letter)
            if state not in found or cost < found[state][0] or audits.before(node, found[state][1]):
                found[state] = (cost, node)

    def insert(found: dict) -> None:
        for state in (START, SYSTEM, ASSISTANT, USER):
            if state in found:
                offer(found, NEXT[state], found[state][0] + INSERT_COST, found[state][1], INSERT)

    for turn in turns:
        insert(best)
        initial, fault = describe(turn)
        then: dict[int, tuple[int, int]] = {}
        for state, (cost, node) in best.items():
            offer(then, state, cost + DELETE_COST, node, DELETE)
            if fault in ("blank", "duplicate"):
                continue
            cost += TRUNCATED_COST if fault == "truncated" else 0
            if state in STEPS.get(initial, {}):
                offer(then, STEPS[initial][state], cost, node, KEEP)
            offer(then, NEXT[state], cost + REROLE_COST, node, REROLE)
        best = then
    insert(best)
    return {state: (cost, audits.text(node)) for state, (cost, node) in best.items()}


def repair(turns: str) -> tuple[int, str]:
    """The cost and the audit of the cheapest repair; of equally cheap ones the first in ASCII order."""
    best = {START: (0, "")}
    for at in range(0, len(turns), PART):
        then: dict[int, tuple[int, str]] = {}
        for start, (cost, audit) in best.items():
            for state, (more, edits) in cheapest(turns[at:at + PART], start).items():
                then[state] = min(then.get(state, (cost + more, audit + edits)), (cost + more, audit + edits))
        best = then
    return min(best[state] for state in WHOLE if state in best)


def follow(turns: str, audit: str) -> Iterator[tuple[int | None, str | None]]:
    """For each turn of the repaired conversation: its place in `turns` and its new role.

    The place is None for a turn put in, the role None for a turn that stays as it is.
    """
    at, state = 0, START
    for edit in audit:
        if edit == KEEP:
            state = STEPS[describe(turns[at])[0]][state]
            yield at, None
        elif edit != DELETE:
            state = NEXT[state]
            yield None if edit == INSERT else at, "user" if state == USER else "assistant"
        at += edit != INSERT


def count_illegal(turns: str) -> int:
    """Neighbouring turns whose roles can't follow each other in a whole conversation."""
    roles = [describe(t)[0] for t in turns]
    return sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))


def judge_turns(turns: DataFrame) -> DataFrame:
    """The turns with `number`, their place in the whole table, and `letter`, for role and fault.

    Turns are taken by conv_id and turn, nulls first; those of one number by role and text. The
    first fault of a turn counts: blank, duplicate (the conversation has had its role and text
    before) or truncated (it doesn't end in a full stop, an exclamation or a question mark).
    """
    rows = turns.select("conv_id", "turn", "role", "text", F.xxhash64("conv_id", "role", "text").alias("said"))
    numbered = with_row_numbers(rows, [F.col(c) for c in ("conv_id", "turn", "role", "text")], "number")
    repeated = (numbered.groupBy("said").agg(F.min("number").alias("first_said"), F.count(F.lit(1)).alias("times"))
                .where("times > 1").drop("times"))
    words = F.btrim(F.coalesce("text", F.lit("")), F.lit(SPACE))
    fault = (F.when(words == "", 1).when(F.col("number") > F.col("first_said"), 2)
             .when(~F.right(words, F.lit(1)).isin(".", "!", "?"), 3).otherwise(0))
    role = F.coalesce(F.instr(F.lit(INITIALS), F.nullif(F.left("role", F.lit(1)), F.lit(""))), F.lit(0))
    role = F.when(role > 0, role - 1).otherwise(len(INITIALS))
    return (numbered.join(repeated, "said", "left")
            .select("conv_id", "turn", "role", "text", "number", fault.alias("fault"),
                    F.char(ord("A") + len(FAULTS) * role + fault).alias("letter")))


def repair_chats(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What was wrong with each conversation, and the repaired turns.

    turns: conv_id, turn, role, text; other columns are left out. A null text is blank, and a null
    or empty role is none of the three. Rows of a null conv_id are one conversation. An empty
    table gives two empty ones.

    First result, a row per conversation: conv_id, first (the least row number), gaps (missing
    turn numbers between the least and the largest), blank, duplicate, truncated and illegal (how
    many), cost and audit. Second result, a row per repaired turn: first, place (from 0), role and
    text. A conversation that loses all turns has no rows there.

    One task holds one letter per turn of a conversation, never its texts.
    """
    judged = materialize(judge_turns(turns), "judged-turns")
    parts = (judged.groupBy("conv_id", F.floor(F.col("number") / PART).alias("part"))
             .agg(F.min("number").alias("first"), F.array_sort(F.collect_list(F.struct("number", "letter"))).alias("letters"))
             .select("conv_id", "first", F.array_join("letters.letter", "").alias("letters")))
    whole = (parts.groupBy("conv_id").agg(F.min("first").alias("first"), F.array_sort(F.collect_list(F.struct("first", "letters"))).alias("parts"))
             .select(F.col("conv_id").alias("_id"), "first", F.array_join("parts.letters", "").alias("letters")))
    counts = judged.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == k).alias(name) for k, name in enumerate(FAULTS) if k])

    @F.pandas_udf("cost long, audit string, illegal long")
    def mend(letters: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(*repair(x), count_illegal(x)) for x in letters], columns=["cost", "audit", "illegal"])

    report = materialize(counts.join(whole, F.col("conv_id").eqNullSafe(F.col("_id"))).drop("_id")
                         .withColumn("mended", mend("letters")).select("*", "mended.*").drop("mended"), "chat-audits")

    def list_turns(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = [(first, place, None if at is None else first + at, role)
                    for first, letters, audit in zip(b["first"], b["letters"], b["audit"])
                    for place, (at, role) in enumerate(follow(letters, audit))]
            yield pd.DataFrame(rows, columns=["first", "place", "_number", "new_role"]).astype({"_number": "Int64"})

    kept = report.select("first", "letters", "audit").mapInPandas(list_turns, "first long, place long, _number long, new_role string")
    repaired = (kept.join(judged.select("number", "role", "text"), F.col("_number") == F.col("number"), "left")
                .select("first", "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")))
    return report.select("conv_id", "first", "gaps", *FAULTS[1:], "illegal", "cost", "audit"), repaired
