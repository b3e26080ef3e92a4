"""Connected components of a graph kept as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winroll.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every vertex in `links` (two columns of ids): returns id and component, its smallest id.

    Each pass hangs the neighbours of every vertex on its smallest neighbour, first the larger ones, then
    the smaller ones, until only stars are left. A pass takes minima per vertex, which are combined before
    the shuffle, so a vertex with very many links costs no more than others. The number of passes grows
    with the logarithm of the longest path.
    """
    links = links.toDF("a", "b")
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        lowest = larger.groupBy("a").agg(F.min("b").alias("least"))
        hung = larger.join(lowest, "a").select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b"))
        edges = stored(hung.distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionAll(edges.select("b", "b").distinct())
