"""Conversation repair against a dynamic programme and by hand.  All chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

from contrail.llm.conversations import cheapest_edits, repair_conversations, summarize_repairs

START, SYSTEM, USER, ASSISTANT = range(4)


def by_dynamic_programme(codes: str) -> tuple[int, str]:
    """The cheapest repair from a table of the best way to every state after every row."""

    def with_insertions(ways: dict) -> dict:
        for _ in range(4):
            for state, (cost, edits) in list(ways.items()):
                after = ASSISTANT if state == USER else USER
                ways[after] = min(ways.get(after, (cost + 3, edits + "I")), (cost + 3, edits + "I"))
        return ways

    ways = with_insertions({START: (0, "")})
    for code in codes:
        found: dict = {}
        for state, (cost, edits) in ways.items():
            after = ASSISTANT if state == USER else USER
            steps = [(state, cost + 4, "D")]
            if code != "-":
                base = cost + 3 * code.isupper()
                steps.append((after, base + 3, "R"))
                if code.lower() == "ua"[after == ASSISTANT]:
                    steps.append((after, base, "K"))
                if code.lower() == "s" and state == START:
                    steps.append((SYSTEM, base, "K"))
            for to, total, edit in steps:
                found[to] = min(found.get(to, (total, edits + edit)), (total, edits + edit))
        ways = with_insertions(found)
    return min(way for state, way in ways.items() if state in (START, ASSISTANT))


def test_search_finds_the_first_cheapest_repair():
    rng = random.Random(2)
    for _ in range(3000):
        codes = "".join(rng.choice("suauauaxSUAX-") for _ in range(rng.randint(0, 12)))
        assert cheapest_edits(((START, 0, ""),), codes, True)[ASSISTANT] == by_dynamic_programme(codes)


def test_repairs_of_whole_conversations(spark):
    long = [("system", "Be kind."), *[(role, f"Line {i}.") for i, role in enumerate(["user", "user", "assistant"] * 150)]]
    rows = [(1, 0, "user", "Hi."), (1, 1, "user", "Hi."), (1, 3, "assistant", "Yes"), (2, None, None, None),
            (3, 5, "tool", "Out!"), (3, 5, "tool", "Out!"), (None, 0, "user", "Odd \n"), *[(4, i, *row) for i, row in enumerate(long)]]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)
    edits = repair_conversations(table.selectExpr("*", "1 as conv", "2 as edit", "3 as fault"))
    got = {row["conv"]: tuple(row)[1:] for row in summarize_repairs(edits).collect()}

    def sha(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    assert got[1] == (1, 0, 1, 1, 1, 7, "KDK", sha("user:Hi.\nassistant:Yes"))
    assert got[2] == (0, 1, 0, 0, 0, 4, "D", sha(""))
    assert got[3] == (0, 0, 1, 0, 1, 8, "DD", sha(""))
    assert got[None] == (0, 0, 0, 1, 0, 4, "D", sha(""))
    codes = "".join(role[0] for role, _ in long)
    assert got[4][5:7] == by_dynamic_programme(codes)
    kept = edits.where("conv = 4 and new_role is not null").collect()
    assert [row["new_role"] for row in kept] == ["system"] + ["user", "assistant"] * (len(kept) // 2)


def test_no_conversations(spark):
    table = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert summarize_repairs(repair_conversations(table)).collect() == []
