"""Repairing conversations whose turns were lost, emptied, cut or repeated.

A sound conversation starts with at most one system turn, after which user and
assistant take turns, the assistant having the last word. The cheapest edits
that make a conversation sound come from a table of costs: for each turn, the
cost of finishing from there in each of four states. Only the differences
between the states matter, and few different ones occur; so the step over any
block of a few turns is precomputed for each of them, and a conversation's
table is filled from its end by one lookup a block. To read off the edits,
each block is opened again from its right border, which keeps all ties.

A conversation passes through its task twice, first as one byte a turn, then
with its texts, which are hashed as they pass; they are never held together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedflat.llm.tables import BLANKS

ROLES = {"s": "system", "u": "user", "a": "assistant"}
DELETE, REROLE, INSERT, TRUNCATED = 4, 3, 3, 3

# States: nothing yet, after system, after user, after assistant. The first and
# the last may end a conversation. Each expects one role and leads to one state.
_EXPECTED, _NEXT, _FINAL = "uuau", (2, 2, 3, 2), (0, 3)
# A turn is a number: the initial of its role, and its fault.
INITIALS, FAULTS = "sua", ("", "truncated", "blank", "duplicate")
#: Turns that one lookup steps over. All blocks of this length are in the table.
BLOCK = 4
# What of a turn decides its costs: which role it has and whether it is truncated, or that it has to go.
_KINDS = 9
_KIND_OF = np.array([4 * (f % 2) + r if f < 2 else 8 for f in range(4) for r in range(4)], dtype=np.int64)


def _kept(state: int, role: int) -> int | None:
    """The state after a turn that is kept, or None where its role can't stand."""
    if role < 3 and INITIALS[role] == _EXPECTED[state]:
        return _NEXT[state]
    return 1 if (state, role) == (0, 0) else None


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    """Costs before a turn, given those without a turn inserted there."""
    for _ in range(3):
        costs = [min(c, INSERT + costs[_NEXT[s]]) for s, c in enumerate(costs)]
    return tuple(costs)


def _before(costs: tuple[int, ...], kind: int) -> tuple[int, ...]:
    """Costs of finishing from before a turn, given those from after it."""
    found = []
    for state in range(4):
        options = [DELETE + costs[state]]
        if kind < 8:
            extra, role = TRUNCATED * (kind // 4), kind % 4
            options.append(REROLE + extra + costs[_NEXT[state]])
            if (after := _kept(state, role)) is not None:
                options.append(extra + costs[after])
        found.append(min(options))
    return _with_inserts(found)


@cache
def block_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All cost differences that occur, and what one turn and each block of turns makes of them.

    Returns the differences (a row for each, least 0), and for single turns and
    for blocks the row that follows and the cost to add.
    """
    end = _with_inserts([0 if s in _FINAL else 10**6 for s in range(4)])
    rows, steps = {end: 0}, []
    for row in _growing(rows):
        for kind in range(_KINDS):
            costs = _before(row, kind)
            least = min(costs)
            steps.append((rows.setdefault(tuple(c - least for c in costs), len(rows)), least))
    one = np.array(steps, dtype=np.int64).reshape(len(rows), _KINDS, 2)
    follows, adds = one[..., 0], one[..., 1]
    many, sums = follows, adds
    for _ in range(BLOCK - 1):
        # The block's first turn is stepped over last.
        sums = (sums[:, None, :] + adds[many].transpose(0, 2, 1)).reshape(len(rows), -1)
        many = follows[many].transpose(0, 2, 1).reshape(len(rows), -1)
    return np.array(list(rows)), follows, adds, many, sums


def _growing(rows: dict) -> Iterator:
    """The keys of a dictionary, those too that are added on the way."""
    done = 0
    while done < len(rows):
        for key in list(rows)[done:]:
            done += 1
            yield key


def cheapest_edits(turns: bytes) -> tuple[int, str, list[str]]:
    """Cost and initials of the cheapest edits, and what becomes of each turn.

    ``turns`` holds a number for each turn (see :func:`_turn_code`). Of equally
    cheap edits the first in ASCII order win. What becomes of a turn is written
    as the initials of the turns inserted before it, then ``K`` if it is kept or
    the capital initial of its new role; the last item holds what is inserted
    at the end.
    """
    costs, follows, adds, many, sums = block_tables()
    kinds = _KIND_OF[np.frombuffer(turns, dtype=np.uint8)]
    whole = len(kinds) // BLOCK
    codes = kinds[:whole * BLOCK].reshape(-1, BLOCK) @ (_KINDS ** np.arange(BLOCK - 1, -1, -1))
    row, total = 0, 0
    for kind in kinds[whole * BLOCK:][::-1].tolist():
        row, total = int(follows[row, kind]), total + int(adds[row, kind])
    rights = [0] * (whole + 1)
    for n in range(whole - 1, -1, -1):
        rights[n] = row
        row, total = int(many[row, codes[n]]), total + int(sums[row, codes[n]])
    total += int(costs[row][0])

    state, edits, left = 0, [], []
    for n in range(whole + 1):
        block = kinds[n * BLOCK:(n + 1) * BLOCK].tolist()
        # Open the block from its right border: the costs before and after each of its turns.
        opened = [(rights[n], 0)]
        for kind in reversed(block):
            row, base = opened[-1]
            opened.append((int(follows[row, kind]), base + int(adds[row, kind])))
        borders = [(costs[row] + base).tolist() for row, base in reversed(opened)]
        for here, there, kind in zip(borders, borders[1:], block):
            own, extra = "", TRUNCATED * (kind // 4)
            while here[state] != DELETE + there[state] and here[state] == INSERT + here[_NEXT[state]]:
                edits.append("I")
                own, state = own + _EXPECTED[state], _NEXT[state]
            kept = _kept(state, kind % 4) if kind < 8 else None
            if here[state] == DELETE + there[state]:
                edits.append("D")
            elif kept is not None and here[state] == extra + there[kept]:
                edits.append("K")
                own, state = own + "K", kept
            else:
                edits.append("R")
                own, state = own + _EXPECTED[state].upper(), _NEXT[state]
            left.append(own)
    last = ""
    while state not in _FINAL:
        edits.append("I")
        last, state = last + _EXPECTED[state], _NEXT[state]
    return total, "".join(edits), [*left, last]


#: Most conversations are short and alike.
_SHORT = 12
_short_edits = cache(cheapest_edits)


def _turn_code(role: Column, text: Column, seen: Column) -> Column:
    """The number that stands for a turn: four times its first fault, and its role's place."""
    last = F.right(F.regexp_replace(text, f"{BLANKS}$", ""), F.lit(1))
    fault = F.when(last == "", 2).when(seen, 3).when(~last.isin(".", "!", "?"), 1).otherwise(0)
    initial = F.left(role, F.lit(1))
    place = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    return (4 * fault + place).cast("int")


_LEGAL = [4 * INITIALS.index(a) + INITIALS.index(b) for a, b in ("su", "ua", "au")]


class _Conversation:
    """What is known of one conversation while its turns pass."""

    def __init__(self) -> None:
        self.turns, self.first, self.last, self.different = bytearray(), None, None, 0
        self.edits, self.passed, self.digest, self.written = None, 0, hashlib.sha256(), False

    def count(self, code: int, number: int | None) -> None:
        self.turns.append(code)
        if number is not None:
            self.first = number if self.first is None else self.first
            self.different += number != self.last
            self.last = number

    def write(self, role: str, text: str) -> None:
        self.digest.update(f"{chr(10) * self.written}{role}:{text}".encode())
        self.written = True

    def repair(self, role: str, text: str) -> None:
        if self.edits is None:
            turns = bytes(self.turns)
            self.edits = _short_edits(turns) if len(turns) <= _SHORT else cheapest_edits(turns)
        for step in self.edits[2][self.passed]:
            self.write(role if step == "K" else ROLES[step.lower()], "" if step.islower() else text)
        self.passed += 1

    def result(self) -> tuple:
        for step in self.edits[2][-1]:
            self.write(ROLES[step], "")
        codes = np.frombuffer(bytes(self.turns), dtype=np.uint8).astype(np.int64)
        faults, roles = np.bincount(codes // 4, minlength=4).tolist(), codes % 4
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.different
        illegal = int((~np.isin(4 * roles[:-1] + roles[1:], _LEGAL)).sum())
        return gaps, faults[2], faults[3], faults[1], illegal, self.edits[0], self.edits[1], self.digest.hexdigest()


_RESULT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
           "repaired_sha256 string")
_NAMES = [part.split()[0] for part in _RESULT.split(", ")]


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Conversations in a stream of turns that holds each of them twice, one after the other."""
    name, now = None, None
    kind = None

    def rows(done: list[tuple]) -> pa.RecordBatch:
        names, results = zip(*done)
        columns = [pa.array(names, kind), *(pa.array(c) for c in zip(*results))]
        return pa.RecordBatch.from_arrays(columns, ["conv", *_NAMES])

    for batch in batches:
        done, kind = [], batch.column(0).type
        for conv, texts, number, code, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if now is None or conv != name:
                if now is not None:
                    done.append((name, now.result()))
                name, now = conv, _Conversation()
            if texts:
                now.repair(role, text)
            else:
                now.count(code, number)
        if done:
            yield rows(done)
    if now is not None:
        yield rows([(name, now.result())])


def repaired_conversations(turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id",
                           turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """What is wrong with each conversation, and what the cheapest repair makes of it.

    Returns one row per conversation: its id; ``gaps``, turn numbers missing
    between the first and the last; how many turns are ``blank``, a
    ``duplicate`` of an earlier one or ``truncated`` (only the first of these
    counts for a turn); ``illegal``, neighbours whose roles can't follow each
    other; ``cost`` and ``audit`` of the repair, where the audit holds an
    initial for each edit (Keep, Rerole, Delete, Insert); and a digest of the
    repaired turns. Blank and duplicate turns always go.

    Turns are taken by number, those without one first, and where numbers are
    equal by role and text. A null role or text counts as empty, and turns
    without a conversation's id form one conversation. With ``conversations``,
    a table of ids, those that have no turns are returned as well, with zeros.
    """
    conv = F.col(f"`{conv_col}`").alias("conv")
    own = turns.select(conv, F.col(f"`{turn_col}`").cast("long").alias("number"),
                       *[F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(n) for c, n in ((role_col, "role"), (text_col, "text"))])
    # A conversation has one digest and one audit, so that a single task has to see it pass;
    # it sorts the turns on disk where they are many.
    number = F.asc_nulls_first("number")
    seen = F.row_number().over(Window.partitionBy("conv", "role", "text").orderBy(number)) > 1
    order = Window.partitionBy("conv").orderBy(number, "role", "text", "seen")
    placed = own.repartition("conv").withColumn("seen", seen).withColumn("at", F.row_number().over(order))
    twice = placed.select("conv", F.explode(F.array(F.lit(False), F.lit(True))).alias("texts"), "number", "at", "role", "text",
                          _turn_code(F.col("role"), F.col("text"), F.col("seen")).alias("code"))
    stream = twice.sortWithinPartitions("conv", "texts", "at").select(
        "conv", "texts", "number", "code", *[F.when(F.col("texts"), F.col(c)).alias(c) for c in ("role", "text")])
    found = stream.mapInArrow(_repaired, f"conv {own.schema['conv'].dataType.simpleString()}, {_RESULT}")
    if conversations is not None:
        ids = conversations.select(F.col(f"`{conv_col}`").alias("any")).distinct()
        found = ids.join(found, F.col("any").eqNullSafe(F.col("conv")), "left").drop("conv").withColumnRenamed("any", "conv")
        found = found.fillna(0, _NAMES[:6]).fillna({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})
    return found.select(F.col("conv").alias(conv_col), *_NAMES)
