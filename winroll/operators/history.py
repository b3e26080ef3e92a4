"""Daily histograms from stored facet documents, for questions about times whose transactions are purged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winroll.functions.instants import utc_date, utc_text_time
from winroll.operators.facets import HISTOGRAM_NAMES, merged_histograms

DAILY_KEYS = ("outletId", "day", "currency", "channel")


def _in_order(entries: Column) -> Column:
    """Entries with their histograms sorted, then sorted themselves, so copies are equal whatever their order was."""
    return F.sort_array(F.transform(entries, lambda e: F.when(e.isNotNull(), F.struct(e["currency"].alias("currency"), e["channel"].alias("channel"), *[F.sort_array(e[name]).alias(name) for name in HISTOGRAM_NAMES.values()]))))


def daily_facets(docs: DataFrame) -> DataFrame:
    """Histograms per outlet, UTC day of the window's start, currency and channel, summed over stored facet documents.

    Documents that are equal but for ``_id`` and the order in their arrays are copies left by reruns and
    count once. Null is a value of the keys. Null entries and items, and items without a name or count, are
    skipped. A histogram without items is null, and a key without any gives no row.
    """
    facets = docs.where(F.col("paymentTransactions").isNotNull()).withColumn("paymentTransactions", _in_order(F.col("paymentTransactions")))
    if "filters" in docs.columns:
        facets = facets.withColumn("filters", F.sort_array("filters"))
    once = facets.dropDuplicates([c for c in docs.columns if c != "_id"])
    entries = once.select("outletId", utc_date(utc_text_time(F.col("startTime"))).alias("day"), F.inline("paymentTransactions"))
    parts = [F.struct(F.lit(facet).alias("facet"), F.col(name).alias("items")) for facet, name in HISTOGRAM_NAMES.items()]
    items = entries.select(*DAILY_KEYS, F.inline(F.array(*parts))).select(*DAILY_KEYS, "facet", F.inline("items"))
    items = items.where(F.col("name").isNotNull() & F.col("count").isNotNull())
    counts = items.groupBy(*DAILY_KEYS, "facet", "name").agg(F.sum("count").alias("count"))
    return merged_histograms(counts, DAILY_KEYS, null_keys="merge")
