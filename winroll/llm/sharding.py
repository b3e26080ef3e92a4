"""Reproducible global shuffle of a corpus into shards of equal row counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winroll.llm.numbering import with_row_numbers

ROUNDS = 6
#: Steps of cycle walking. A position leaves the table with a chance below 1 / sqrt(rows) per step, and a
#: table of under WALK_STEPS ** 2 rows has fewer than WALK_STEPS positions outside it.
WALK_STEPS = 64


def feistel(position: Column, height: Column, width: Column, seed: int) -> Column:
    """One pass of a Feistel network over positions 0 to `height * width - 1`, a permutation of them.

    A position is a pair (row, column) of a grid. Each round shifts one half by a hash of the other,
    so every round can be undone, whatever the hash.
    """
    row, column = F.floor(position / width).cast("long"), position % width
    for turn in range(ROUNDS):
        if turn % 2:
            column = (column + F.pmod(F.xxhash64(F.lit(seed), F.lit(turn), row), width)) % width
        else:
            row = (row + F.pmod(F.xxhash64(F.lit(seed), F.lit(turn), column), height)) % height
    return row * width + column


def shuffled_position(row_no: Column, row_count: Column, seed: int) -> Column:
    """The place of row `row_no` in a pseudo-random order of `row_count` rows; a permutation of 0 to row_count - 1.

    The network permutes a grid slightly larger than the table. A row that lands outside the table
    walks on along its cycle until it is inside.
    """
    height = F.ceil(F.sqrt(row_count.cast("double"))).cast("long")
    width = F.ceil(row_count / height).cast("long")
    halves = F.struct(feistel(row_no, height, width, seed).alias("at"), height.alias("height"), width.alias("width"))
    walked = F.aggregate(
        F.sequence(F.lit(1), F.lit(WALK_STEPS)),
        halves,
        lambda state, _: F.when(state["at"] < row_count, state).otherwise(
            F.struct(
                feistel(state["at"], state["height"], state["width"], seed).alias("at"),
                state["height"].alias("height"),
                state["width"].alias("width"),
            )
        ),
        lambda state: state["at"],
    )
    return F.when(walked < row_count, walked).otherwise(F.raise_error(F.lit("cycle walking did not end")).cast("long"))


def shard_rows(df: DataFrame, order: list[str], shards: int, seed: int = 0) -> DataFrame:
    """Deal the rows of `df` to `shards` shards in a pseudo-random order; adds `shard` and `slot`.

    Shard sizes differ by one row at most and slots are gapless from 0. The same rows, `order` and `seed`
    always give the same shards. Shard and slot follow from a row's number alone, so a reader can compute
    where any row lies. `order` lists columns that tell rows apart; rows equal in all of them may swap
    places. Nulls are values like others; an empty table stays empty. Columns of `df` named `shard`,
    `slot`, `row_no` or `row_count` are replaced.
    """
    df = df.drop(*[c for c in df.columns if c.lower() in ("shard", "slot", "row_no", "row_count")])
    place = with_row_numbers(df, order).withColumn("row_no", shuffled_position(F.col("row_no"), F.col("row_count"), seed))
    return place.select(
        *df.columns,
        (F.col("row_no") % shards).cast("int").alias("shard"),
        F.floor(F.col("row_no") / shards).cast("long").alias("slot"),
    )


def shard_documents(documents: DataFrame, shards: int = 8, seed: int = 0) -> DataFrame:
    """Shard documents (`doc_id`, `text`) by row count.

    Returns doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, law (`rows`: counts differ by one
    at most), shard, slot and grown_shard (null: adding a shard moves rows between all shards). A null
    text has no bytes. Other columns are ignored. The texts themselves are not shuffled.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = documents.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return shard_rows(sized, ["doc_id", "size", "text_crc32"], shards, seed).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
