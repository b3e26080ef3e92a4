"""How an outlet's mix of values on one day differs from the days before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from winroll.functions.instants import utc_date

#: Holds the product of two counts exactly.
_EXACT = "decimal(38,0)"


def mix_shift(txns: DataFrame, value: str, days: int = 7) -> DataFrame:
    """Compare the shares of the values of column ``value`` per outlet and UTC day with those of the ``days`` before.

    Returns the rows of the day (``rows``) and of the days before together (``rows_before``), ``shift`` (half the
    sum of the differences between the shares: 0 for the same mix, 1 for no value in common) and ``risen`` (the
    value whose share grew most; on a tie the smallest text; null if none grew). A day is listed if it and the days before have
    rows. Rows without a time or a value are left out.

    Each day's count of a value goes to its own day and to the ``days`` after it, so nothing is joined. Shares are
    compared as whole numbers: both are brought to the denominator rows * rows_before.
    """
    known = txns.where(F.col("ts").isNotNull() & F.col(value).isNotNull())
    counts = known.groupBy("outlet_id", utc_date("ts").alias("day"), F.col(value).alias("value")).agg(F.count(F.lit(1)).alias("count"))
    later = counts.withColumn("later", F.explode(F.sequence(F.lit(0), F.lit(days))))
    own = F.col("later") == 0
    by_value = later.groupBy("outlet_id", F.date_add("day", F.col("later")).alias("day"), "value").agg(
        F.sum(F.when(own, F.col("count")).otherwise(0)).alias("now"),
        F.sum(F.when(own, 0).otherwise(F.col("count"))).alias("before"),
    )
    mix = Window.partitionBy("outlet_id", "day")
    shares = by_value.select("*", F.sum("now").over(mix).alias("rows"), F.sum("before").over(mix).alias("rows_before"))
    shares = shares.where((F.col("rows") > 0) & (F.col("rows_before") > 0))

    def product(a: str, b: str) -> Column:
        return (F.col(a).cast("decimal(19,0)") * F.col(b).cast("decimal(19,0)")).cast(_EXACT)

    grown = shares.withColumn("growth", (product("now", "rows_before") - product("before", "rows")).cast(_EXACT))
    most = F.min(F.when(F.col("growth") > 0, F.struct((-F.col("growth")).alias("fall"), "value")))
    total = F.col("rows").cast("double") * F.col("rows_before")
    return (
        grown.groupBy("outlet_id", "day", "rows", "rows_before")
        .agg(F.sum(F.abs("growth")).cast("double").alias("moved"), most.alias("most"))
        .select("outlet_id", "day", "rows", "rows_before", (F.col("moved") / total / 2).alias("shift"), F.col("most.value").alias("risen"))
    )
