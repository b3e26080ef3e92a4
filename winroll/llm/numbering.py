"""Gapless row numbers over a whole table without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Hash buckets that are numbered side by side; their offsets are the only thing broadcast.
BUCKETS = 4096


def with_row_numbers(df: DataFrame, order: list[str], groups: list[str] | None = None, buckets: int = BUCKETS) -> DataFrame:
    """Add `row_no` (from 0, gapless) and `row_count`, over all rows or within each group of `groups`.

    Rows are dealt to hash buckets by the columns of `order`, numbered inside their bucket in that order,
    and shifted by the sizes of the buckets before it. The numbers depend on the rows alone, not on how
    the table is partitioned. Rows equal in all of `order` take neighbouring numbers. `groups` must have
    few distinct values (they and the buckets bound the broadcast table), while one group may hold any
    share of the rows.
    """
    groups = groups or []
    keyed = df.withColumn("row_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)).cast("int"))
    sizes = keyed.groupBy(*groups, "row_bucket").agg(F.count("*").alias("rows_in_bucket"))
    within = Window.partitionBy(*groups) if groups else Window.partitionBy(F.lit(0))
    offsets = sizes.select(
        *groups,
        "row_bucket",
        (F.sum("rows_in_bucket").over(within.orderBy("row_bucket")) - F.col("rows_in_bucket")).alias("rows_before"),
        F.sum("rows_in_bucket").over(within).alias("row_count"),
    )
    in_bucket = Window.partitionBy(*groups, "row_bucket").orderBy(*order)
    same: list[Column] = [F.col(f"numbered.{c}").eqNullSafe(F.col(f"offsets.{c}")) for c in [*groups, "row_bucket"]]
    condition = same[0]
    for clause in same[1:]:
        condition = condition & clause
    return (
        keyed.withColumn("number_in_bucket", F.row_number().over(in_bucket) - 1)
        .alias("numbered")
        .join(F.broadcast(offsets).alias("offsets"), condition)
        .select(*[f"numbered.{c}" for c in df.columns], (F.col("number_in_bucket") + F.col("rows_before")).alias("row_no"), "row_count")
    )
