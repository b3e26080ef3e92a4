"""Exact search for the highest inner products by tiled matrix multiplication."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from winroll.llm.vectors import by_dimension, merge_top, query_blocks

#: Rows and queries multiplied at a time. A score below EXACT and a row's place in its tile fit one integer.
TILE_ROWS = 1_024
TILE_QUERIES = 1_024
EXACT = 2**52


def quantised(matrix: np.ndarray, scale: int) -> np.ndarray:
    return np.floor(matrix * scale)


class TopLists:
    """The best `k` rows of each query so far, highest score first, ties by smaller id."""

    def __init__(self, ids: np.ndarray, matrix: np.ndarray, k: int) -> None:
        self.ids, self.matrix, self.k = ids, matrix, k
        self.found = np.full((len(ids), k), -1, np.int64)
        self.scores = np.zeros((len(ids), k), np.int64)
        self.filled = np.zeros((len(ids), k), bool)

    def add(self, ids: np.ndarray, rows: np.ndarray) -> None:
        """Score a tile of rows, sorted by id, against all queries and keep the best."""
        for start in range(0, len(self.ids), TILE_QUERIES):
            part = slice(start, start + TILE_QUERIES)
            queries = self.matrix[part]
            top = np.abs(queries).max(initial=0) * np.abs(rows).max(initial=0) * rows.shape[1]
            if top < EXACT:
                scores = (queries @ rows.T).astype(np.int64)
            else:  # whole numbers of any size, slower
                whole = [np.vectorize(int, otypes=[object])(x) for x in (queries, rows)]
                scores = whole[0] @ whole[1].T
            own = self.ids[part][:, None] == ids[None, :]
            keys = scores * TILE_ROWS + (TILE_ROWS - 1 - np.arange(len(ids)))
            keys[own] = np.iinfo(np.int64).min if top < EXACT else -(10**100)
            count = min(self.k, len(ids))
            if top < EXACT:
                best = np.argpartition(keys, len(ids) - count, axis=1)[:, len(ids) - count :]
            else:
                best = np.argsort(keys, axis=1)[:, len(ids) - count :]
            limits = np.iinfo(np.int64)
            chosen = np.clip(np.take_along_axis(scores, best, 1), limits.min + 1, limits.max).astype(np.int64)
            self._merge(part, ids[best], chosen, ~np.take_along_axis(own, best, 1))

    def _merge(self, part: slice, ids: np.ndarray, scores: np.ndarray, real: np.ndarray) -> None:
        ids, scores, real = (np.concatenate(x, axis=1) for x in ((self.found[part], ids), (self.scores[part], scores), (self.filled[part], real)))
        order = np.lexsort((ids, -scores, ~real), axis=1)[:, : self.k]
        self.found[part], self.scores[part], self.filled[part] = (np.take_along_axis(x, order, 1) for x in (ids, scores, real))

    def table(self) -> pa.RecordBatch:
        row, _ = np.nonzero(self.filled)
        return pa.RecordBatch.from_arrays([pa.array(self.ids[row]), pa.array(self.found[self.filled]), pa.array(self.scores[self.filled])], ["query_id", "vec_id", "score"])


def _search(vectors: DataFrame, block: Broadcast, k: int, scale: int) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = {size: TopLists(ids, quantised(matrix, scale), k) for size, (ids, matrix) in block.value.items()}
        for batch in batches:
            for ids, matrix in by_dimension(batch.column("vec_id"), batch.column("embedding")):
                if matrix.shape[1] in lists:
                    order = np.argsort(ids, kind="stable")
                    for start in range(0, len(order), TILE_ROWS):
                        tile = order[start : start + TILE_ROWS]
                        lists[matrix.shape[1]].add(ids[tile], quantised(matrix[tile], scale))
        for found in lists.values():
            yield found.table()

    return vectors.select("vec_id", "embedding").mapInArrow(search, "query_id long, vec_id long, score long")


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int, scale: int = 1024) -> DataFrame:
    """The `k` rows of `vectors` with the highest inner product for each query, by exact integer arithmetic.

    Each component x counts as floor(scale * x). Returns query_id, rank (from 1), vec_id and score; ties go
    to the smaller vec_id, and rows with the query's own id are no candidates. Queries with fewer
    candidates get them all. Vectors that are null, empty or hold a null or non-finite component take no
    part, and only vectors of equal length are compared. Scores beyond the range of a long are cut to it.
    Each repeated row is a candidate of its own. Other columns are ignored.
    """
    lists = [_search(vectors, block, k, scale) for block in query_blocks(queries)]
    return merge_top(reduce(DataFrame.unionAll, lists), k)
