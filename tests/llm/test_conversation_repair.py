"""Conversation repair against a search over all edits, on made-up turns."""

import hashlib
import heapq
import itertools
import random

import numpy as np

from ridelake.llm import conversation_repair as R
from ridelake.llm.jobs import repaired_conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string, id int, code string, n int"


def least_edits(codes):
    """The cheapest edits of one conversation, first in the alphabet among equals, by trying all in order of cost."""
    open_ways = [(0, "", 0, R.START)]
    while True:
        cost, edits, i, state = heapq.heappop(open_ways)
        if i == len(codes) and state in (R.START, R.ASSISTANT):
            return cost, edits
        follower = R.NEXT[state]
        if edits.count("I") < 2 * len(codes) + 3:
            heapq.heappush(open_ways, (cost + 3, edits + "I", i, follower))
        if i < len(codes):
            role, fault = codes[i] % 4, codes[i] // 4
            heapq.heappush(open_ways, (cost + 4, edits + "D", i + 1, state))
            if fault in (R.NO_FAULT, R.TRUNCATED):
                extra = 3 * (fault == R.TRUNCATED)
                heapq.heappush(open_ways, (cost + 3 + extra, edits + "R", i + 1, follower))
                if (state, role) in {(0, 1), (0, 2), (1, 2), (2, 3), (3, 2)}:
                    heapq.heappush(open_ways, (cost + extra, edits + "K", i + 1, role))


def chained(conversations):
    return np.array([c for codes in conversations for c in (*codes, R.END)], np.uint8)


def test_edits_are_the_cheapest_and_first_in_the_alphabet():
    pick = random.Random(3)
    short = [codes for n in range(3) for codes in itertools.product(range(16), repeat=n)]
    longer = [[pick.randrange(16) for _ in range(pick.randrange(3, 8))] for _ in range(150)]
    cost, edits = R.cheapest_edits(chained(short + longer))
    assert [(int(c), e.decode()) for c, e in zip(cost, edits)] == [least_edits(c) for c in short + longer]


def test_long_conversations_are_searched_in_blocks(monkeypatch):
    pick = random.Random(4)
    codes = chained([[pick.randrange(16) for _ in range(n)] for n in (900, 0, 3, 2500, 1)])
    whole = R.cheapest_edits(codes)
    monkeypatch.setattr(R, "BLOCK", 64)
    blocks = R.cheapest_edits(codes)
    assert whole[1] == blocks[1] and (whole[0] == blocks[0]).all()


def expected(turns):
    """Faults, edits and repaired lines of one conversation, turn by turn; ``turns`` are in order."""
    seen, codes = set(), []
    for _, role, text in turns:
        shown = text.strip(R.WHITE)
        fault = R.BLANK if not shown else R.DUPLICATE if (role, text) in seen else R.NO_FAULT if shown[-1] in ".!?" else R.TRUNCATED
        seen.add((role, text))
        codes.append({"s": 1, "u": 2, "a": 3}.get(role[:1], 0) + 4 * fault)
    cost, audit = least_edits(codes)
    state, at, lines = R.START, 0, []
    for edit in audit:
        if edit == "K":
            lines.append(f"{turns[at][1]}:{turns[at][2]}")
            state = codes[at] % 4
        elif edit in "RI":
            state = R.NEXT[state]
            lines.append(f"{R.ROLES[state]}:{turns[at][2] if edit == 'R' else ''}")
        at += edit != "I"
    numbers = [t for t, _, _ in turns if t is not None]
    roles = "".join(r[:1] or "?" for _, r, _ in turns)
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0, "cost": cost, "audit": audit,
        "blank": sum(c // 4 == R.BLANK for c in codes), "duplicate": sum(c // 4 == R.DUPLICATE for c in codes),
        "truncated": sum(c // 4 == R.TRUNCATED for c in codes),
        "illegal": sum(roles[i:i + 2] not in ("su", "ua", "au") for i in range(len(roles) - 1)),
        "repaired_sha256": hashlib.sha256("\n".join(lines).encode()).hexdigest()}


def test_conversations_match_a_turn_by_turn_repair(spark):
    pick = random.Random(8)
    # Made-up turns, some of them damaged: missing numbers, unknown roles, blank, cut and repeated texts.
    texts = ["Yes.", "No!", "Who?", "cut off", "", " \n\t", "é 字.", "Long. " * 3000]
    conversations = {c: sorted(((pick.choice([None, *range(9)]), pick.choice(["system", "user", "assistant", "tool", ""]), pick.choice(texts))
                                for _ in range(pick.randrange(1, 7))), key=lambda t: -1 if t[0] is None else t[0]) for c in range(60)}
    # Equal numbers would leave the order open, so each number keeps its first turn and that one's copies.
    for c, turns in conversations.items():
        firsts = {}
        conversations[c] = [firsts.setdefault(t[0], t) for t in turns]
    conversations[None] = [(0, "user", "Hi."), (1, "assistant", "Hello.")]
    df = spark.createDataFrame([(c, *t, 1, "x", 2) for c, turns in conversations.items() for t in turns], SCHEMA)
    found = {r["conv_id"]: r.asDict() for r in repaired_conversations(df.repartition(5)).collect()}
    for c, turns in conversations.items():
        assert {k: v for k, v in found.pop(c).items() if k != "conv_id"} == expected(turns), (c, turns)
    assert not found


def test_null_roles_and_texts_count_as_empty(spark):
    df = spark.createDataFrame([(1, 0, None, None, 1, "x", 2), (1, 1, "user", "Hi.", 1, "x", 2)], SCHEMA)
    assert [(r["blank"], r["audit"]) for r in repaired_conversations(df).collect()] == [(1, "DKI")]


def test_one_very_long_conversation_spans_batches(spark):
    turns = [(t, ("user", "assistant")[t % 2], f"Turn {t}.") for t in range(30_000)]
    df = spark.createDataFrame([(5, *t, 1, "x", 2) for t in turns], SCHEMA)
    found = repaired_conversations(df).first()
    assert found["cost"] == 0 and found["audit"] == "K" * len(turns) and found["gaps"] == 0
    assert found["repaired_sha256"] == hashlib.sha256("\n".join(f"{r}:{x}" for _, r, x in turns).encode()).hexdigest()


def test_no_conversations(spark):
    assert repaired_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
