"""Conversation repair against a search through all edits, over turns made up for the tests."""

import hashlib
import heapq
import random
import re
from collections import defaultdict

from feedflat.llm.conversation_repair import FAULTS, INITIALS, cheapest_edits, repaired_conversations

SOUND = re.compile("(s?(ua)+)?")


def search(turns: list[tuple[str, str]]) -> tuple[int, str, str]:
    """Cheapest edits of (initial, fault) turns: cost, audit and roles, found by growing all edits by cost and letters."""
    heap, best = [(0, "", 0, "")], {}
    while heap:
        cost, audit, at, roles = heapq.heappop(heap)
        # Only the first and the last role decide what can follow.
        if (at, roles[:1], roles[-1:], len(roles) > 1) in best:
            continue
        if at == len(turns) and SOUND.fullmatch(roles):
            return cost, audit, roles
        best[at, roles[:1], roles[-1:], len(roles) > 1] = audit
        options = [("I", 3, at, r) for r in "ua"]
        if at < len(turns):
            role, fault = turns[at]
            options.append(("D", 4, at + 1, ""))
            if fault not in ("blank", "duplicate"):
                cut = 3 * (fault == "truncated")
                options += [("K", cut, at + 1, role), *(("R", 3 + cut, at + 1, r) for r in "ua")]
        for letter, extra, then, role in options:
            grown = roles + role
            if re.fullmatch("s?(ua)*u?", grown):
                heapq.heappush(heap, (cost + extra, audit + letter, then, grown))


def test_cheapest_edits_match_a_search(spark):
    draw = random.Random(5)
    for n in range(1500):
        turns = [(draw.choice("suaaux"), draw.choice(FAULTS if n % 2 else FAULTS[:1])) for _ in range(draw.randint(0, 11))]
        codes = bytes(4 * FAULTS.index(f) + (INITIALS + "x").index(r) for r, f in turns)
        cost, audit, left = cheapest_edits(codes)
        expected = search(turns)
        assert (cost, audit) == expected[:2], turns
        kept = [re.sub("K", turns[min(at, len(turns) - 1)][0] if turns else "", own).lower() for at, own in enumerate(left)]
        assert "".join(kept) == expected[2]


def by_rule(rows):
    """The expected result of one conversation's (turn, role, text) rows."""
    rows = sorted(((t is not None, t or 0, r or "", x or "") for t, r, x in rows))
    seen, turns = set(), []
    for _, _, role, text in rows:
        bare = text.strip(" \t\n\v\f\r")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "" if bare[-1] in ".!?" else "truncated"
        seen.add((role, text))
        turns.append((role[:1] if role[:1] in tuple("sua") else "x", fault))
    numbers = {t for known, t, _, _ in rows if known}
    cost, audit, roles = search(turns)
    lines, at, new = [], 0, iter(roles)
    for edit in audit:
        if edit != "D":
            role = {"s": "system", "u": "user", "a": "assistant"}[next(new)]
            lines.append(f"{rows[at][2] if edit == 'K' else role}:{'' if edit == 'I' else rows[at][3]}")
        at += edit != "I"
    count = lambda f: sum(x == f for _, x in turns)
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, count("blank"), count("duplicate"),
            count("truncated"), sum(a + b not in ("su", "ua", "au") for (a, _), (b, _) in zip(turns, turns[1:])), cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_repair_of_damaged_conversations(spark):
    draw = random.Random(6)
    texts = ["Yes.", "No!\n", "Why? ", "cut off", "", " \t", None, "Ünd.", "a "]
    rows = [(draw.randint(0, 60), draw.choice([None, *range(9)]), draw.choice(["system", "user", "assistant", "user", "assistant", None, "tool"]),
             draw.choice(texts)) for _ in range(500)]
    # One very long conversation, and turns without a conversation.
    rows += [(99, n, "user" if n % 2 == 0 else "assistant", f"{n}." if n % 50 else "cut") for n in range(5000)]
    rows += [(None, 1, "user", "Hm."), (None, 2, "user", "Hm.")]
    turns = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, code int")
    conversations = defaultdict(list)
    for conv, *turn in rows:
        conversations[conv].append(turn)
    found = repaired_conversations(turns.repartition(5)).collect()
    assert len(found) == len(conversations)
    for r in found:
        assert tuple(r)[1:] == by_rule(conversations[r.conv_id]), r.conv_id
    ids = spark.createDataFrame([(1,), (1,), (500,), (None,)], "conv_id long")
    with_ids = {r.conv_id: tuple(r)[1:] for r in repaired_conversations(turns, ids).collect()}
    assert set(with_ids) == {1, 500, None} and with_ids[None][2] == 1
    assert with_ids[500] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert repaired_conversations(turns.limit(0)).isEmpty()
