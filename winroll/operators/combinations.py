"""Combination rollup: labelled counts of every observed attribute combination.

Per window and outlet, one document lists each distinct combination of the
five attributes (channel, currency, shopper location, shopper type, card
issuing country) with its row count. Null is a value of its own, so a row
with missing attributes still counts under a shorter label.

The plan is two aggregations: count per window, outlet and combination (a
hash aggregate with map-side partial counts, so a hot outlet is combined
before the shuffle), then collect the labelled counts per window and outlet.
The collected arrays grow with the number of distinct combinations, never
with rows. Grouping is always by the attribute columns, never by the label.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winroll.functions.instants import iso_instant
from winroll.functions.items import count_item, sorted_items
from winroll.functions.labels import COMBINATION_TAGS, combination_label
from winroll.sources.schema import DIMENSIONS

WINDOW_OUTLET = ("window_start", "window_end", "outlet_id")


def combination_counts(
    windowed: DataFrame,
    keys: Sequence[str] = WINDOW_OUTLET,
    dims: Sequence[str] = DIMENSIONS,
) -> DataFrame:
    """Rows per key and distinct combination of ``dims``; nulls are values."""
    return windowed.groupBy(*keys, *dims).agg(F.count(F.lit(1)).alias("count"))


def labelled(counts: DataFrame, style: str = "fold") -> DataFrame:
    """Add the combination ``label`` to rows holding the attribute columns."""
    return counts.withColumn("label", combination_label(style, COMBINATION_TAGS))


def combination_lists(
    counts: DataFrame, keys: Sequence[str] = WINDOW_OUTLET, style: str = "fold"
) -> DataFrame:
    """One row per key with ``filters``: sorted ``(name=label, count)`` items."""
    items = labelled(counts, style).select(*keys, count_item("label", "count").alias("item"))
    return items.groupBy(*keys).agg(sorted_items(F.collect_list("item")).alias("filters"))


def window_stamp(df: DataFrame, body: Sequence[str | Column]) -> DataFrame:
    """The document shape: ``outletId, startTime, endTime`` as ISO text, then the body columns."""
    return df.select(
        F.col("outlet_id").alias("outletId"),
        iso_instant("window_start").alias("startTime"),
        iso_instant("window_end").alias("endTime"),
        *body,
    )


def combination_documents(windowed: DataFrame, style: str = "fold") -> DataFrame:
    """Combination rollup documents of rows that already carry their windows."""
    lists = combination_lists(combination_counts(windowed), WINDOW_OUTLET, style)
    return window_stamp(lists, ["filters"])


def dominant_combination(windowed: DataFrame, style: str = "fold") -> DataFrame:
    """Per window and outlet, the combination with most rows and its share of the rows.

    Ties go to the smallest label. One aggregate picks it: the minimum of
    ``(-count, label)`` is the largest count with the smallest label.
    """
    counts = labelled(combination_counts(windowed, ("window_start", "outlet_id")), style)
    best = counts.groupBy("window_start", "outlet_id").agg(
        F.min(F.struct((-F.col("count")).alias("neg_count"), F.col("label"))).alias("best"),
        F.sum("count").alias("rows"),
    )
    return best.select(
        "window_start",
        "outlet_id",
        F.col("best.label").alias("label"),
        (-F.col("best.neg_count")).alias("count"),
        F.col("rows").cast("long").alias("rows"),
        ((-F.col("best.neg_count")) / F.col("rows")).cast("double").alias("share"),
    )


def combination_key(dims: Sequence[str] = DIMENSIONS) -> Column:
    """An unambiguous text key of a combination, nulls kept as JSON nulls."""
    return F.to_json(F.array(*[F.col(d) for d in dims]))


def approx_distinct_combinations(rows: DataFrame, keys: Sequence[str], precision: int = 12) -> DataFrame:
    """HyperLogLog estimate of distinct combinations per key.

    The combination is hashed as JSON text, because hashing a struct skips
    null fields and would merge combinations that differ only in where the
    nulls are. With 2 ** 12 registers the relative standard deviation is below
    2%, which keeps 99% of estimates within 5%. Keys such as (outlet, day) are
    numerous and most hold few combinations: a sketch starts as a short list
    of hashes, near exact, and takes up all its registers only once it needs
    them.
    """
    sketch = F.hll_sketch_agg(combination_key(), precision)
    return rows.groupBy(*keys).agg(F.hll_sketch_estimate(sketch).cast("double").alias("combinations"))
