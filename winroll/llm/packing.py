"""Packing documents into training batches with little padding."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winroll.llm.numbering import with_row_numbers


def bucket_bounds(histogram: dict[int, int], buckets: int) -> list[int]:
    """The longest length of each bucket, so that padding every sequence to its bucket's bound costs least.

    `histogram` maps lengths (from 1) to their counts. Solved exactly by dynamic programming over the
    lengths; fewer bounds come back if there are fewer lengths.
    """
    lengths = np.array(sorted(histogram), np.int64)
    if not len(lengths):
        return []
    counts = np.array([histogram[n] for n in lengths.tolist()], np.float64)
    rows = np.append(0, np.cumsum(counts))
    tokens = np.append(0, np.cumsum(counts * lengths))
    buckets = min(buckets, len(lengths))
    cost = np.full(len(lengths) + 1, np.inf)
    cost[0] = 0
    cuts = []
    for _ in range(buckets):
        best, cut = np.full(len(cost), np.inf), np.zeros(len(cost), np.int64)
        for end in range(1, len(cost)):
            padded = cost[:end] + lengths[end - 1] * (rows[end] - rows[:end]) - (tokens[end] - tokens[:end])
            cut[end] = padded.argmin()
            best[end] = padded[cut[end]]
        cost = best
        cuts.append(cut)
    bounds, end = [], len(lengths)
    for cut in reversed(cuts):
        bounds.append(int(lengths[end - 1]))
        end = int(cut[end])
    return bounds[::-1]


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t\n\x0B\f\r]+")), F.lit(0))


def pack_documents(documents: DataFrame, window: int = 2048, buckets: int = 16, batch_tokens: int = 65_536, length: Column | None = None) -> DataFrame:
    """Cut documents into sequences and group them into batches of at most `batch_tokens` padded tokens.

    `length` gives a document's tokens (by default its words). A document of more than `window` tokens
    becomes several sequences, so nothing is cut off. Bucket bounds minimise the padding over the lengths
    of all sequences; the histogram has at most `window` entries. Returns one row per sequence: doc_id,
    piece, first_token, n_tokens, bucket, padded_to, batch (numbered within the bucket) and place in the
    batch. Documents without tokens, nulls included, keep one row with n_tokens 0 and no batch. Repeated
    rows are sequences of their own. Other columns are ignored.
    """
    if batch_tokens < window:
        raise ValueError("a batch must hold at least one full window")
    size = F.coalesce((word_count(F.col("text")) if length is None else length).cast("long"), F.lit(0))
    pieces = documents.select("doc_id", size.alias("size")).select(
        "doc_id", "size", F.explode(F.sequence(F.lit(0), F.greatest(F.ceil(F.col("size") / window) - 1, F.lit(0)).cast("int"))).alias("piece")
    )
    sequences = pieces.select(
        "doc_id",
        "piece",
        (F.col("piece") * F.lit(window).cast("long")).alias("first_token"),
        F.least(F.col("size") - F.col("piece") * window, F.lit(window)).cast("int").alias("n_tokens"),
    )
    histogram = {row["n_tokens"]: row["count"] for row in sequences.where("n_tokens > 0").groupBy("n_tokens").count().collect()}
    bounds = bucket_bounds(histogram, buckets) or [window]
    padded = F.array(*[F.lit(b) for b in bounds])
    bucket = F.size(F.filter(padded, lambda bound: bound < F.col("n_tokens")))
    placed = with_row_numbers(sequences.withColumn("bucket", F.when(F.col("n_tokens") > 0, bucket)), ["doc_id", "piece"], groups=["bucket"])
    padded_to = F.get(padded, F.col("bucket"))
    capacity = F.floor(F.lit(batch_tokens) / padded_to)
    real = F.col("n_tokens") > 0
    return placed.select(
        "doc_id",
        "piece",
        "first_token",
        "n_tokens",
        "bucket",
        padded_to.alias("padded_to"),
        F.when(real, F.floor(F.col("row_no") / capacity)).cast("long").alias("batch"),
        F.when(real, F.col("row_no") % capacity).cast("int").alias("place"),
    )
