"""Conversation repair against a search over all edits.  The chat turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from sparktally.llm import jobs
from sparktally.llm.conversations import repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, place int, fault string"


def _plain(turns):
    """Search the cheapest edits by cost and then by their letters, in plain Python."""
    turns = sorted(((t is not None, t or 0, r or "", x or "") for t, r, x in turns))
    turns = [(t if known else None, r, x) for known, t, r, x in turns]
    faults, seen = [], set()
    for _, role, text in turns:
        last = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else
                      "truncated" if last not in ".!?" else None)
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, roles, lines = heapq.heappop(heap)
        if (at, roles[-1:]) in done:
            continue
        done.add((at, roles[-1:]))
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            break
        follows = "assistant" if roles[-1:] == "u" else "user"
        heapq.heappush(heap, (cost + 2, audit + "I", at, roles + follows[0], (*lines, follows + ":")))
        if at < len(turns):
            _, role, text = turns[at]
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, roles, lines))
            if faults[at] in (None, "truncated"):
                more = faults[at] == "truncated"
                heapq.heappush(heap, (cost + 2 + more, audit + "R", at + 1, roles + follows[0],
                                      (*lines, f"{follows}:{text}")))
                if role[:1] == follows[0] or role[:1] == "s" and not roles:
                    heapq.heappush(heap, (cost + more, audit + "K", at + 1, roles + role[0], (*lines, f"{role}:{text}")))
    numbers = [t for t, _, _ in turns if t is not None]
    initials = [r[:1] for _, r, _ in turns]
    return (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
            *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def _conversations(n, seed, length=9):
    pick = random.Random(seed)
    roles = ["user"] * 6 + ["assistant"] * 5 + ["system", "tool", None]
    texts = ["Yes.", "No!", "Why?", "cut off", "", " \t", None, "A. b ", "Ends.\n", "Ü"]
    return {i: [(pick.choice([None, *range(12)]), pick.choice(roles), pick.choice(texts) if pick.random() < .4
                 else f"Line {pick.random()}.") for _ in range(pick.randint(1, length))] for i in range(n)}


def _rows(spark, conversations):
    return spark.createDataFrame([(i, *turn, 0, "x") for i, turns in conversations.items() for turn in turns], SCHEMA)


def test_repairs_equal_a_full_search(spark):
    conversations = _conversations(400, 1)
    found = jobs.repair_audit(_rows(spark, conversations))
    assert found.columns == ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
                             "repaired_sha256"]
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == {i: _plain(t) for i, t in conversations.items()}


@pytest.mark.parametrize("roles", ["user", "user assistant", "system user tool"])
def test_chunks_of_a_long_conversation_agree(spark, roles):
    pick = random.Random(5)
    turns = [(t, pick.choice(roles.split()), f"Line {pick.randrange(60)}" + pick.choice([".", ".", ""])) for t in range(90)]
    rows = _rows(spark, {1: turns, 2: turns[:7]})
    repaired, audit = repair_conversations(rows, chunk_bits=3)
    expected = {1: _plain(turns), 2: _plain(turns[:7])}
    assert {r[0]: tuple(r)[1:] for r in audit.collect()} == {i: e[:-1] for i, e in expected.items()}
    lines = [f"{r.role}:{r.text}" for r in repaired.where("conv_id = 1").orderBy("chunk", "at").collect()]
    assert hashlib.sha256("\n".join(lines).encode()).hexdigest() == expected[1][-1]


def test_no_turns(spark):
    assert jobs.repair_audit(spark.createDataFrame([], SCHEMA)).collect() == []
