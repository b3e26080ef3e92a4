"""Removal of common lines against a brute-force version."""

from __future__ import annotations

import random
from collections import defaultdict

from winroll.llm.lines import drop_common_lines

SPACES = " \t\n\x0b\x0c\r"
SCHEMA = "doc_id long, text string, position int, dropped string, key int"


def key_of(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACES))


def test_common_lines(spark):
    # Lines made up for the test: shared ones in several spellings, near the least length, and many empty ones.
    rng = random.Random(7)
    shared = ["All rights reserved, " + "é" * k for k in range(15, 25)] + ["É" + "x" * 40, "é" + "x" * 40, "", "short"]
    texts = []
    for n in range(60):
        lines = [rng.choice(["", " ", "\t\r"]) + (line.upper() if line.isascii() and rng.random() < 0.5 else line) + rng.choice(["", "\x0b "]) for line in rng.choices(shared, k=rng.randint(0, 6))]
        texts.append("\n".join([*lines, f"A line that only document number {n} has in it"] * rng.randint(1, 2)))
    rows = [(n, t, 1, "x", 2) for n, t in enumerate([*texts, None, "", "\n\n", texts[0], texts[0] * 200])]
    rows += [rows[3], (4, texts[5], 1, "x", 2), (None, texts[0], 1, "x", 2)]  # a repeated row, a repeated id, no id

    holders = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(key_of(line)) >= 40:
                holders[key_of(line)].add(doc_id)
    expected = []
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc_id is None or len(holders[key_of(x)]) < 5 or max(holders[key_of(x)]) == doc_id]
        expected.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    found = drop_common_lines(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    assert sum(dropped for _, _, dropped, _ in expected) > 20


def test_empty_table(spark):
    assert drop_common_lines(spark.createDataFrame([], SCHEMA)).count() == 0
