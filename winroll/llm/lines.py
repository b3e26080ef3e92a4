"""Removal of lines that many documents share, such as menus, footers and licence notes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winroll.llm.storage import stored

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """What equal lines have in common: the line without space, tab and line breaks at its ends, A-Z as a-z."""
    trimmed = F.btrim(line, F.lit(" \t\n\x0b\x0c\r"))
    ascii_only = F.octet_length(trimmed) == F.length(trimmed)  # lower() is exact and much faster there
    return F.when(ascii_only, F.lower(trimmed)).otherwise(F.translate(trimmed, _UPPER, _LOWER))


def drop_common_lines(documents: DataFrame, least_length: int = 40, least_documents: int = 5) -> DataFrame:
    """Drop lines whose key is found in many documents, except in the last of them.

    A text is split at line feeds. Keys (see :func:`line_key`) of `least_length` characters or more that at
    least `least_documents` documents hold lose all their lines but those in the largest doc_id. Returns
    doc_id, n_lines (before dropping), n_dropped and kept_text, the other lines in their order.

    A null or empty text is one empty line. Rows that repeat a doc_id are one document in the counts, and each
    row is cut by itself; rows without a doc_id do not count and keep their lines. Other columns are ignored.

    Only fingerprints of lines are shuffled to count them. They are counted per line and document first, so a
    line that most documents hold is spread over many tasks.
    """
    named = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_print", F.xxhash64("text"))
    lines = named.where(F.col("doc_id").isNotNull()).select("doc_id", "text_print", F.posexplode(F.split("text", "\n")).alias("position", "line"))
    keys = lines.where(F.length("line") >= least_length).withColumn("key", line_key(F.col("line"))).where(F.length("key") >= least_length)
    prints = [F.xxhash64("key").alias("print_a"), F.xxhash64(F.lit(1), "key").alias("print_b")]
    keys = stored(keys.select("doc_id", "text_print", "position", *prints), "line-keys")

    holders = keys.groupBy("print_a", "print_b").agg(F.count_distinct("doc_id").alias("documents"), F.max("doc_id").alias("keeper"))
    common = stored(holders.where(F.col("documents") >= least_documents).drop("documents"), "common-lines")
    dropped = keys.join(common, ["print_a", "print_b"]).where("doc_id <> keeper")
    dropped = dropped.groupBy("doc_id", "text_print").agg(F.collect_set("position").alias("dropped"))

    found = named.join(dropped, ["doc_id", "text_print"], "left")
    lines = F.split("text", "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "dropped")
    kept = F.array_join(F.transform(left, lambda position: lines[position]), "\n")
    return found.select(
        "doc_id",
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(kept).alias("kept_text"),
    )
