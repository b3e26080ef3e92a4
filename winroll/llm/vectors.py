"""Vectors in tasks: Arrow lists as matrices, blocks of queries, and merging of top lists."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Queries that are broadcast at a time. More queries mean more passes over the table, not more memory.
QUERY_BLOCK = 20_000
#: First-level groups in which the tasks' top lists are merged.
MERGE_GROUPS = 64


def by_dimension(ids: pa.Array, vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The usable rows of a batch as ids and matrices, one pair for each length of vector.

    Left out are rows without an id or vector, empty vectors, and vectors that hold a null, NaN or infinity.
    """
    vectors = vectors.cast(pa.large_list(pa.float64()))
    present = np.asarray(vectors.is_valid()) & np.asarray(ids.is_valid())
    sizes = np.where(present, np.asarray(vectors.value_lengths().fill_null(0)), 0)
    values = vectors.flatten()
    flat = np.where(np.asarray(values.is_valid()), np.asarray(values.fill_null(0.0)), np.nan)
    lengths = np.asarray(vectors.value_lengths().fill_null(0))
    starts = np.cumsum(lengths) - lengths
    ids = np.asarray(ids.fill_null(0)).astype(np.int64)
    for size in np.unique(sizes[sizes > 0]).tolist():
        rows = np.flatnonzero(sizes == size)
        matrix = flat[starts[rows][:, None] + np.arange(size)]
        whole = np.isfinite(matrix).all(axis=1)
        if whole.any():
            yield ids[rows[whole]], matrix[whole]


def query_blocks(queries: DataFrame) -> Iterator[Broadcast]:
    """The queries (`vec_id`, `embedding`) in broadcast blocks of about QUERY_BLOCK rows, by length of vector.

    A query id that occurs on several rows counts once, with the smallest of its vectors.
    """
    once = queries.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    blocks = max(1, math.ceil(once.count() / QUERY_BLOCK))
    for block in range(blocks):
        rows = once.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        found = {}
        if rows.num_rows:
            for ids, matrix in by_dimension(rows["vec_id"].chunk(0), rows["embedding"].chunk(0)):
                found[matrix.shape[1]] = ids, matrix
        yield queries.sparkSession.sparkContext.broadcast(found)


def merge_top(lists: DataFrame, k: int) -> DataFrame:
    """Merge the tasks' top lists (query_id, vec_id, score) into one per query, with `rank` from 1.

    Lists meet in groups of tasks first, so no task reads the lists of all tasks for a query.
    """
    best = [F.desc("score"), F.asc("vec_id")]
    first = Window.partitionBy("query_id", "part").orderBy(*best)
    last = Window.partitionBy("query_id").orderBy(*best)
    return (
        lists.withColumn("part", F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS)))
        .withColumn("rank", F.row_number().over(first))
        .where(F.col("rank") <= k)
        .withColumn("rank", F.row_number().over(last))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
