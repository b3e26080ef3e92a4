"""Bounded, reproducible samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo `folds`."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds))


def first_per_label(rows: DataFrame, label: str, key: str, count: int) -> DataFrame:
    """At most `count` rows of each non-null label: those whose key hashes lowest.

    The choice depends on the keys alone. Spark cuts each partition to `count` rows per label before it
    shuffles them, so a label may hold any share of the table.
    """
    order = Window.partitionBy(label).orderBy(F.xxhash64(key), key)
    return rows.where(F.col(label).isNotNull()).withColumn("place", F.row_number().over(order)).where(F.col("place") <= count).drop("place")
