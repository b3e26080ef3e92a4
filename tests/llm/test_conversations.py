"""Conversation repair: the cheapest edits against a search through all of them, and whole conversations."""

from __future__ import annotations

import random
import re

from winroll.llm.conversations import cheapest_edits, repair_conversations

SCHEMA = "conv_id long, turn int, role string, text string, audit int, there string"


def all_edits(initials, faults, insertions=1):
    """Every sequence of edits as (roles, cost, letters), with few insertions."""
    if insertions:
        for roles, cost, letters in all_edits(initials, faults, insertions - 1):
            yield from ((r + roles, cost + 5, "I" + letters) for r in "ua")
    if not initials:
        yield "", 0, ""
        return
    extra = 5 if faults[0] == "t" else 0
    for roles, cost, letters in all_edits(initials[1:], faults[1:], insertions):
        yield roles, cost + 2, "D" + letters
        if faults[0] not in "bd":
            yield initials[0] + roles, cost + extra, "K" + letters
            yield from ((r + roles, cost + extra + 1, "R" + letters) for r in "ua")


def test_cheapest_edits():
    rng = random.Random(2)
    for _ in range(250):
        size = rng.randint(0, 5)
        initials, faults = "".join(rng.choices("uuaas x", k=size)), "".join(rng.choices("---tbd", k=size))
        allowed = [(cost, letters) for roles, cost, letters in all_edits(initials, faults) if re.fullmatch("(s?(ua)+)?", roles)]
        assert cheapest_edits(initials, faults) == min(allowed)


def test_long_conversation():
    assert cheapest_edits("s" + "ua" * 500 + "a", "-" * 1002) == (2, "K" * 1000 + "DK")


def test_repaired_conversations(spark):
    # Conversations made up for the test.
    rows = [
        (1, 3, "assistant", "Fine."), (1, 0, "system", "Be brief."), (1, 1, "user", "How are you?"),
        (2, 0, "user", "Hello."), (2, 0, "user", "Hello."), (2, 1, "user", "Hi!"), (2, 2, None, None),
        (3, 0, "assistant", "cut off in the"), (3, None, "user", " \n"),
        (None, 5, "user", "What?"), (None, 6, "tool", "That.\n"),
    ]
    conversations = spark.createDataFrame([(1,), (2,), (4,), (4,)], "conv_id long")
    messages = spark.createDataFrame([(*row, 1, "x") for row in rows], SCHEMA).repartition(4)
    found = {r.conv_id: (*r[1:8], [tuple(m) for m in r.repaired]) for r in repair_conversations(messages, conversations).collect()}
    assert found == {
        1: (1, 0, 0, 0, 0, 0, "KKK", [("system", "Be brief."), ("user", "How are you?"), ("assistant", "Fine.")]),
        2: (0, 1, 1, 0, 3, 5, "KDRD", [("user", "Hello."), ("assistant", "Hi!")]),
        3: (0, 1, 0, 1, 0, 4, "DD", []),
        4: (0, 0, 0, 0, 0, 0, "", []),
        None: (0, 0, 0, 0, 1, 1, "KR", [("user", "What?"), ("assistant", "That.\n")]),
    }


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert repair_conversations(empty, empty).count() == 0
