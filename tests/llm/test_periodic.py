"""Periodic runs against a brute-force version on short sequences, and the wavelet matrix behind them."""

from __future__ import annotations

import random

import numpy as np

from winroll.llm.periodic import find_periodic_runs, periodic_runs
from winroll.llm.wavelet import WaveletMatrix

SCHEMA = "doc_id long, text string, runs int, start string"


def runs_of(words):
    """Every longest stretch with a period, tried one period after the other."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        same = [words[k] == words[k + period] for k in range(len(words) - period)] + [False]
        start = 0
        for k, alike in enumerate(same):
            if not alike:
                length = k - start + period
                smaller = any(all(words[start + i] == words[start + i + p] for i in range(length - p)) for p in range(1, period))
                if k > start and length >= max(6, 4 * period) and not smaller:
                    found.append((start, length, period))
                start = k + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def made_up_words(rng):
    words = []
    for _ in range(rng.randint(0, 6)):
        unit = [rng.randint(0, rng.choice([1, 3, 9])) for _ in range(rng.randint(1, 9))]
        words += (unit * 8)[: rng.randint(1, 7 * len(unit))] if rng.random() < 0.7 else unit
    return words


def test_runs_of_sequences():
    rng = random.Random(1)
    total = 0
    for _ in range(1500):
        words = made_up_words(rng)
        expected = runs_of(words)
        total += len(expected)
        assert list(zip(*(x.tolist() for x in periodic_runs(np.array(words, np.int64), len(words), 6)), strict=True)) == expected
    assert total > 500


def test_runs_and_collapsed_texts(spark):
    rng = random.Random(2)
    texts = [rng.choice([" ", "\n ", "\t"]).join(f"é{w}" for w in made_up_words(rng)) for _ in range(300)]
    texts += [None, "", " \n", "a " * 70_000, "one two three " * 9 + "two", texts[0], texts[0]]
    rows = find_periodic_runs(spark.createDataFrame([(n, t, 1, "x") for n, t in enumerate(texts)], SCHEMA).repartition(3)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = (texts[row.doc_id] or "").split()
        runs = [(0, 70_000, 1)] if len(words) == 70_000 else runs_of(words)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert [tuple(run) for run in row.runs] == runs
        assert row.collapsed_text == " ".join(w for k, w in enumerate(words) if k not in gone)


def test_empty_table(spark):
    assert find_periodic_runs(spark.createDataFrame([], SCHEMA)).count() == 0


def test_wavelet_matrix():
    rng = np.random.default_rng(3)
    values = rng.permutation(100)
    matrix = WaveletMatrix(values)
    low = rng.integers(0, 100, 500)
    high = low + 1 + rng.integers(0, 100 - low)
    limit = rng.integers(0, 100, 500)
    below = matrix.below(low, high, limit)
    assert below.tolist() == [int((values[a:b] < x).sum()) for a, b, x in zip(low, high, limit, strict=True)]
    n = rng.integers(0, high - low)
    assert matrix.smallest(low, high, n).tolist() == [sorted(values[a:b])[k] for a, b, k in zip(low, high, n, strict=True)]
