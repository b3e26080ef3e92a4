"""Approximate search for the highest inner products by counting collisions in sorted projections.

Every vector is projected on a number of random lines, and each line keeps its projections sorted. Around a
query's own projection a window opens on every line and widens step by step, which stands for hashing
again with wider buckets. A vector that lies in the windows of enough lines is verified: its true inner
product is computed. The search for a query ends once its `k`-th best result is nearer than the radius
that the windows cover.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winroll.llm.vectors import by_dimension, merge_top, query_blocks

LINES = 128
#: A window reaches as far as the radius. A vector at that distance is in it with the chance of a normal
#: variable lying within one standard deviation.
HIT = math.erf(1 / math.sqrt(2))
#: Collisions that nine tenths of the vectors at the very edge of the radius reach, and nearly all of those well within it.
COLLISIONS = math.floor(LINES * HIT - 1.28 * math.sqrt(LINES * HIT * (1 - HIT)))
#: Smallest windows: projections beyond REACH share the outermost ones.
BUCKET = 1 / 256
REACH = 6.0
FIRST_RADIUS = 0.4
WIDENING = 1.25
#: Rows of a task that are indexed together.
INDEX_ROWS = 65_536


def _buckets(projected: np.ndarray) -> np.ndarray:
    return np.floor((np.clip(projected, -REACH, REACH) + REACH) / BUCKET).astype(np.int32)


class ProjectionIndex:
    """Rows of one length in the order of their projections, for every line.

    Rows are scaled by the largest norm and get one more component that brings them to length 1. Among
    them, the nearest to a query's direction are those with the highest inner product.
    """

    def __init__(self, ids: np.ndarray, rows: np.ndarray, largest_norm: float) -> None:
        self.ids, self.rows = ids, rows
        inside = rows / largest_norm
        rest = np.sqrt(np.clip(1 - (inside**2).sum(axis=1), 0, None))
        self._lines = np.random.default_rng(rows.shape[1]).standard_normal((rows.shape[1] + 1, LINES))
        last = int(2 * REACH / BUCKET) + 1
        self._order = np.empty((LINES, len(rows)), np.int32)
        self._starts = np.empty((LINES, last + 1), np.int32)  # where each bucket begins in the order
        for k, line in enumerate(self._lines.T):
            places = _buckets(inside @ line[:-1] + rest * line[-1])
            self._order[k] = np.argsort(places, kind="stable")
            self._starts[k] = np.append(0, np.cumsum(np.bincount(places, minlength=last)))
        self._norm = largest_norm

    def nearest(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, int]:
        """Ids and inner products of the `k` best rows found, best first, ties by smaller id, and how many rows were verified."""
        length = float(np.sqrt((query**2).sum()))
        centre = (query / length) @ self._lines[:-1]
        line = np.arange(LINES)
        open_from = open_to = self._starts[line, _buckets(centre)]
        hits = np.zeros(len(self.ids), np.int64)
        tested = self.ids == own
        others = len(tested) - int(tested.sum())
        found, scores = np.zeros(0, np.int64), np.zeros(0)
        radius = FIRST_RADIUS
        while True:
            start, end = self._starts[line, _buckets(centre - radius)], self._starts[line, _buckets(centre + radius) + 1]
            start, end = np.minimum(start, open_from), np.maximum(end, open_to)
            spans = [*zip(self._order, start, open_from, strict=True), *zip(self._order, open_to, end, strict=True)]
            hits += np.bincount(np.concatenate([order[a:b] for order, a, b in spans]), minlength=len(hits))
            open_from, open_to = start, end
            due = np.flatnonzero((hits >= COLLISIONS) & ~tested)
            tested[due] = True
            found, scores = np.append(found, due), np.append(scores, self.rows[due] @ query)
            wider = radius * WIDENING
            if len(found) >= k:
                kth = np.partition(scores, len(found) - k)[len(found) - k]
                enough = math.sqrt(max(0.0, 2 - 2 * kth / (length * self._norm)))
                if enough <= radius:
                    break
                wider = min(wider, enough)  # no result beyond the k-th best so far can be among the best
            if len(found) == others:
                break
            radius = wider
        if len(found) > k:  # a matrix product can round equal rows differently, so the last ones are summed again
            last = found[scores >= kth - 1e-9 * length * self._norm]
        else:
            last = found
        scores = (self.rows[last] * query).sum(axis=1)
        best = np.lexsort((self.ids[last], -scores))[:k]
        return self.ids[last[best]], scores[best], len(found)


def _search(vectors: DataFrame, block: Broadcast, k: int, largest_norm: float) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

        def answer(size: int) -> Iterator[pa.RecordBatch]:
            ids, rows = (np.concatenate(x) for x in zip(*waiting.pop(size), strict=True))
            real = (rows != 0).any(axis=1)
            if size not in block.value or not real.any():
                return
            index = ProjectionIndex(ids[real], rows[real], largest_norm)
            found = [(own, *index.nearest(own, query, k)) for own, query in zip(*block.value[size], strict=True) if query.any()]
            columns = [np.repeat([f[0] for f in found], [len(f[1]) for f in found]).astype(np.int64)]
            columns += [np.concatenate([np.zeros(0, kind), *(f[n] for f in found)]) for n, kind in ((1, np.int64), (2, np.float64))]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

        for batch in batches:
            for ids, rows in by_dimension(batch.column("vec_id"), batch.column("embedding")):
                waiting.setdefault(rows.shape[1], []).append((ids, rows))
                if sum(len(x) for x, _ in waiting[rows.shape[1]]) >= INDEX_ROWS:
                    yield from answer(rows.shape[1])
        for size in list(waiting):
            yield from answer(size)

    return vectors.select("vec_id", "embedding").mapInArrow(search, "query_id long, vec_id long, score double")


def near_top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """About the `k` rows of `vectors` with the highest inner product for each query.

    Returns query_id, rank (from 1), vec_id and score, the inner product of the original vectors in double
    precision; ties go to the smaller vec_id. Every row is indexed, rows with the query's own id are no
    candidates, and a query with at most `k` candidates gets them all. Vectors that are null, empty, zero
    or hold a null or non-finite component take no part, and only vectors of equal length are compared.
    Each repeated row is a candidate of its own. Other columns are ignored.
    """
    size = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    norm = vectors.select(size.alias("norm")).where(F.col("norm") < float("inf")).agg(F.max("norm")).first()[0] or 1.0
    lists = [_search(vectors, block, k, norm) for block in query_blocks(queries)]
    return merge_top(reduce(DataFrame.unionAll, lists), k)
