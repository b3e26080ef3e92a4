"""Vector searches against brute force, with ties, repeated vectors and unusable rows."""

from __future__ import annotations

import numpy as np
import pytest

from winroll.llm.exact_search import exact_top_k
from winroll.llm.near_search import ProjectionIndex, near_top_k

SCHEMA = "vec_id long, embedding array<float>, score string"


@pytest.fixture(scope="module")
def table(spark):
    rng = np.random.default_rng(2)
    rows = rng.standard_normal((600, 16)).astype(np.float32)
    rows[50:150] = rows[7]  # many equal vectors
    odd = [(600, None), (601, [None] * 16), (602, [float("nan")] * 16), (603, [float("inf")] + [0.0] * 15), (604, [1.0, 2.0]), (605, [])]
    data = [(n, row.tolist(), "x") for n, row in enumerate(rows)] + [(n, v, "x") for n, v in odd]
    return rows.astype(float), spark.createDataFrame(data, SCHEMA).repartition(4)


def best(scores, own, k):
    ids = np.delete(np.arange(len(scores)), own)
    return ids[np.lexsort((ids, -scores[ids]))][:k]


def test_exact_search(table):
    rows, df = table
    whole = np.floor(rows * 1024)
    found = exact_top_k(df, df.where("vec_id % 10 = 0"), k=10).toPandas()
    for query, part in found.groupby("query_id"):
        part, scores = part.sort_values("rank"), whole @ whole[query]
        expected = best(scores, query, 10)
        assert part.vec_id.tolist() == expected.tolist() and part.score.tolist() == scores[expected].tolist()
    assert found.query_id.nunique() == 60


def test_exact_search_of_very_large_components(spark):
    df = spark.createDataFrame([(1, [3e15, 1.0]), (2, [1.0, 5.0]), (3, [2.0, 0.0])], "vec_id long, embedding array<double>")
    found = exact_top_k(df, df.where("vec_id = 3"), k=5).collect()
    assert [(r.vec_id, r.score) for r in found] == [(1, 2**63 - 1 if 3e15 * 2 * 1024**2 > 2**63 else int(6e15) * 1024**2), (2, 2 * 1024**2)]


def test_near_search_finds_nine_tenths(table):
    rows, df = table
    found = near_top_k(df, df.where("vec_id % 20 = 0"), k=20).toPandas()
    hits = [len(set(part.vec_id) & set(best(rows @ rows[query], query, 20))) / 20 for query, part in found.groupby("query_id")]
    assert len(hits) == 30 and np.mean(hits) >= 0.9


@pytest.mark.parametrize("search", [exact_top_k, near_top_k])
def test_empty_table(spark, search):
    empty = spark.createDataFrame([], SCHEMA)
    assert search(empty, empty, 5).count() == 0


def test_near_search_verifies_a_part_of_the_rows():
    # Made-up vectors around 40 centres.
    rng = np.random.default_rng(8)
    rows = rng.standard_normal((40, 48))[rng.integers(40, size=6000)] + rng.standard_normal((6000, 48))
    index = ProjectionIndex(np.arange(6000), rows, np.sqrt((rows**2).sum(axis=1)).max())
    hits, verified = [], []
    for query in range(0, 6000, 200):
        ids, scores, tested = index.nearest(query, rows[query], 20)
        assert scores == pytest.approx(rows[ids] @ rows[query])
        hits.append(len(set(ids) & set(best(rows @ rows[query], query, 20))) / 20)
        verified.append(tested / 6000)
    assert np.mean(hits) >= 0.9 and np.mean(verified) < 0.5
