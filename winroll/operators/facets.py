"""Facet rollup: per-attribute histograms for each outlet, currency and channel.

Per window, outlet, currency and channel one *entry* holds three independent
histograms ("facets"): shopper locations, card-issuing countries and shopper
types. A histogram counts the rows whose facet value is present; a facet
with no values is null, never an empty array. Entries of one window, outlet
and currency make one document.

The three histograms are built from **one scan**: the facets are unpivoted
into ``(facet, name)`` rows, nulls dropped, and counted in one aggregation;
conditional ``collect_list`` per facet then nests the counts. No join is
needed. Keys with a null part can be kept apart per facet (``'split'``, the
result of merging the three histogram tables with plain equality, where null
never equals null) or merged (``'merge'``, null-safe matching).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winroll.functions.items import count_item, empty_to_null, sorted_items
from winroll.operators.combinations import window_stamp
from winroll.sources.schema import ENTRY_KEYS, FACETS

# Facet column and the name of its histogram in a rollup entry.
HISTOGRAM_NAMES: dict[str, str] = {
    "shopper_location": "shopperLocations",
    "card_issuing_country": "cardIssuingCountries",
    "shopper_type": "shopperTypes",
}

WINDOW_KEYS = ("window_start", "window_end", *ENTRY_KEYS)
DOCUMENT_KEYS = ("window_start", "window_end", "outlet_id", "currency")


def non_null_facets(df: DataFrame, ids: Sequence[str], facets: Sequence[str] = FACETS) -> DataFrame:
    """One row per input row and facet whose value is present: ``*ids, facet, value``."""
    # Unlike unpivot, stack keeps rows that were dealt by their ids where they are.
    named = [part for facet in facets for part in (F.lit(facet), F.col(facet))]
    melted = df.select(*ids, F.stack(F.lit(len(facets)), *named).alias("facet", "value"))
    return melted.where(F.col("value").isNotNull())


def facet_counts(
    windowed: DataFrame,
    keys: Sequence[str] = WINDOW_KEYS,
    facets: Sequence[str] = FACETS,
    weight: str | None = None,
) -> DataFrame:
    """Rows per key, facet and present facet value: ``*keys, facet, name, count``.

    With ``weight`` each input row counts that many times, so facet counts can
    be built from already aggregated rows such as combination counts (facets
    are marginals of the combinations).
    """
    ids = [*keys, weight] if weight else list(keys)
    values = non_null_facets(windowed, ids, facets).withColumnRenamed("value", "name")
    total = F.sum(weight).cast("long") if weight else F.count(F.lit(1))
    return values.groupBy(*keys, "facet", "name").agg(total.alias("count"))


def facet_histograms(counts: DataFrame, keys: Sequence[str] = WINDOW_KEYS) -> DataFrame:
    """One sorted histogram per key and facet: ``*keys, facet, items``."""
    return counts.groupBy(*keys, "facet").agg(
        sorted_items(F.collect_list(count_item("name", "count"))).alias("items")
    )


def merged_histograms(
    counts: DataFrame,
    keys: Sequence[str] = WINDOW_KEYS,
    entry_keys: Sequence[str] = ENTRY_KEYS,
    null_keys: str = "split",
    facets: Sequence[str] = FACETS,
) -> DataFrame:
    """One row per key with the three histograms as columns.

    With ``null_keys='split'`` a key with a null part gives one row per facet
    (the other histograms null), because plain equality never matches null;
    with ``'merge'`` nulls match and each key gives one row.
    """
    if null_keys not in ("split", "merge"):
        raise ValueError(f"unknown null_keys {null_keys!r}; use 'split' or 'merge'")
    grouping = list(keys)
    if null_keys == "split":
        any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in entry_keys])
        counts = counts.withColumn("_split", F.when(any_null, F.col("facet")))
        grouping.append("_split")
    histograms = [
        empty_to_null(
            sorted_items(F.collect_list(F.when(F.col("facet") == facet, count_item("name", "count"))))
        ).alias(HISTOGRAM_NAMES[facet])
        for facet in facets
    ]
    merged = counts.groupBy(*grouping).agg(*histograms)
    return merged.drop("_split") if null_keys == "split" else merged


def entry_struct(facets: Sequence[str] = FACETS) -> Column:
    """The channel entry of a facet document."""
    return F.struct(
        F.col("currency"),
        F.col("channel"),
        *[F.col(HISTOGRAM_NAMES[f]) for f in facets],
    )


def channel_entries(entries: DataFrame) -> DataFrame:
    """Per window, outlet and currency, the sorted channel entries: ``..., paymentTransactions``."""
    return entries.groupBy(*DOCUMENT_KEYS).agg(
        F.sort_array(F.collect_list(entry_struct())).alias("paymentTransactions")
    )


def facet_documents(entries: DataFrame) -> DataFrame:
    """Facet rollup documents: per window, outlet and currency, the sorted channel entries."""
    return window_stamp(channel_entries(entries), ["paymentTransactions"])


def facet_rollup(windowed: DataFrame, null_keys: str = "split") -> DataFrame:
    """Facet rollup documents of rows that already carry their windows.

    Three aggregations, each after map-side partial aggregation: counts,
    per-entry histograms, per-document entries. (Hash-partitioning the counts
    once by the document key saves one shuffle but measured slower.)
    """
    return facet_documents(merged_histograms(facet_counts(windowed), null_keys=null_keys))
