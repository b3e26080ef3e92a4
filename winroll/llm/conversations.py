"""Repair of conversations whose turns are missing, repeated, blank, cut off or out of order.

A repaired conversation may begin with a system message and then alternates between user and assistant. The
cheapest edits that get there are found over a graph: its nodes are the messages still to come and the role
that came last, its edges are edits. Every path has one whole number for a weight. The high digits add up the
costs. The low digits spell the edits' letters from the first one on, each at the same width, and end in
zeros. So the smallest number is the cheapest path, and of equally cheap ones the first in the alphabet.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
_SPACES = " \t\n\x0b\x0c\r"
_ROLES = {"s": "system", "u": "user", "a": "assistant"}
#: From the role that came last ("" at the beginning) to those that may follow; a repaired conversation ends as it begins or after "a".
_NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
_LETTERS = " DIKR"
_WIDTH = 3


@lru_cache(maxsize=1 << 16)
def cheapest_edits(initials: str, faults: str) -> tuple[int, str]:
    """Cost and letters (Keep, Rerole, Delete, Insert) of the cheapest edits.

    `initials` has the first letter of each message's role, and `faults` a "b" (blank) or "d" (duplicate) for
    messages that must go, a "t" for truncated ones, which cost more unless deleted, and a "-" for others.
    """
    digits = _WIDTH * (len(initials) + DELETE * len(initials) // INSERT + 4)  # more insertions cost more than to delete everything
    letters = (1 << digits) - 1
    far = (INSERT + TRUNCATED) * (len(initials) + 2) << digits

    def edit(letter: str, cost: int, rest: int) -> int:
        return (rest & ~letters) + (cost << digits) | _LETTERS.index(letter) << digits - _WIDTH | (rest & letters) >> _WIDTH

    def with_insertions(best: dict[str, int]) -> dict[str, int]:
        for _ in range(2):  # more in a row lead back to the same role
            best = {last: min([rest, *(edit("I", INSERT, best[role]) for role in following if role != "s")]) for last, rest, following in ((x, best[x], _NEXT[x]) for x in best)}
        return best

    best = with_insertions({"": 0, "s": far, "u": far, "a": 0})
    for initial, fault in zip(reversed(initials), reversed(faults), strict=True):
        paths = {last: [edit("D", DELETE, rest)] for last, rest in best.items()}
        if fault not in "bd":
            extra = TRUNCATED if fault == "t" else 0
            for last, following in _NEXT.items():
                if initial in following:
                    paths[last].append(edit("K", KEEP + extra, best[initial]))
                paths[last] += [edit("R", REROLE + extra, best[role]) for role in following if role != "s"]
        best = with_insertions({last: min(found) for last, found in paths.items()})
    spelt = best[""] & letters
    return best[""] >> digits, "".join(_LETTERS[spelt >> shift & 7] for shift in range(digits - _WIDTH, -1, -_WIDTH)).rstrip()


def _repair(turns: list[int | None], roles: list[str], texts: list[str]) -> tuple:
    initials = "".join(role[:1] or " " for role in roles)
    faults, seen = [], set()
    for message in zip(roles, texts, strict=True):
        end = message[1].rstrip(_SPACES)[-1:]
        faults.append("b" if not end else "d" if message in seen else "-" if end in ".!?" else "t")
        seen.add(message)
    cost, audit = cheapest_edits(initials, "".join(faults))
    length = len(audit) - audit.count("D")
    wanted = iter("s" * (length % 2) + "ua" * (length // 2))
    repaired, messages = [], deque(zip(roles, texts, strict=True))
    for letter in audit:
        role, text = ("", "") if letter == "I" else messages.popleft()
        if letter != "D":
            right = _ROLES[next(wanted)]
            repaired.append({"role": role if letter == "K" else right, "text": text})
    known = {turn for turn in turns if turn is not None}
    gaps = max(known) - min(known) + 1 - len(known) if known else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
    return gaps, *(faults.count(fault) for fault in "bdt"), illegal, cost, audit, repaired


def repair_conversations(messages: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Repair every conversation with the cheapest edits.

    `messages` has conv_id, turn, role and text. They are taken by turn, those without one first, and within a
    turn by role and text; a null role or text counts as one space. A message is blank, else duplicate (its role
    and text came before), else truncated (it ends in none of `.!?`), or without fault. Blank and duplicate
    messages must be deleted.

    Returns conv_id, gaps (missing turns), blank, duplicate, truncated, illegal (neighbouring messages whose
    roles may not follow each other), cost, audit (the edits' letters in order) and repaired, an array of role
    and text. Ids that occur only in `conversations` get zeros, an empty audit and no messages. A null conv_id
    is a conversation of its own. Other columns are ignored.

    Messages are sorted by conversation and read one conversation at a time. Each is held in memory whole, as
    it is returned whole.
    """
    found = messages.select("conv_id", F.col("turn").cast("long").alias("turn"), *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")), F.lit(True).alias("there"))
    if conversations is not None:
        ids = conversations.select("conv_id").distinct()
        found = found.unionAll(ids.select("conv_id", F.lit(None).cast("long"), F.lit(""), F.lit(""), F.lit(False)))
    order = [F.asc_nulls_first(c) for c in ("conv_id", "turn", "role", "text")]

    schema = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired array<struct<role:string,text:string>>"
    id_type = to_arrow_type(found.schema["conv_id"].dataType)
    results = pa.schema([("conv_id", id_type), *((c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string()), ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own: object = None
        waiting: list[tuple] | None = None
        for batch in batches:
            rows = []
            for conv_id, *message, there in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if waiting is None or conv_id != own:
                    if waiting is not None:
                        rows.append((own, *_repair(*(zip(*waiting, strict=True) if waiting else ([], [], [])))))
                    own, waiting = conv_id, []
                if there:
                    waiting.append(message)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), results, strict=True)], schema=results)
        if waiting is not None:
            last = (own, *_repair(*(zip(*waiting, strict=True) if waiting else ([], [], []))))
            yield pa.RecordBatch.from_arrays([pa.array([c], f.type) for c, f in zip(last, results, strict=True)], schema=results)

    sorted_messages = found.repartition("conv_id").sortWithinPartitions(*order)
    return sorted_messages.mapInArrow(repair, f"conv_id {found.schema['conv_id'].dataType.simpleString()}, {schema}")
