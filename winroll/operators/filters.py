"""Transaction counts behind every choice of filters on an outlet's monthly dashboard."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winroll.functions.instants import utc_date


def filter_totals(txns: DataFrame, filters: Mapping[str, str], rows_per_task: int = 100_000) -> DataFrame:
    """Count the transactions per outlet, UTC month and choice of filters that at least one of them meets.

    ``filters`` maps the name of each filter to its column. A choice sets any of them, from none to all, to one
    value each; a missing value is a value like any other. ``chosen`` names the filters that are set, joined by
    commas, which tells a null that was chosen from a filter that is not set. Transactions without a time are
    left out.

    The raw rows are counted once per full combination of values. Only these counts are repeated for the
    subsets of filters, so that a busy outlet costs no more than its combinations. All counts of an outlet and
    month are added up in one task. Each task gets those of about ``rows_per_task`` transactions, because its
    totals are many times as many as the counts it reads.
    """
    names = list(filters)
    keys = ["outlet_id", "month"]
    month = F.trunc(utc_date("ts"), "month").alias("month")
    dated = txns.where(F.col("ts").isNotNull())
    counts = dated.groupBy("outlet_id", month, *[F.col(filters[n]).alias(n) for n in names]).agg(F.count(F.lit(1)).alias("rows"))
    dealt = counts.repartition(dated.count() // rows_per_task + 1, *keys)
    # Bit i of a choice says whether it sets the filter i.
    is_set = {n: F.col("choice").bitwiseAND(1 << i) != 0 for i, n in enumerate(names)}
    choices = dealt.withColumn("choice", F.explode(F.sequence(F.lit(0), F.lit(2 ** len(names) - 1))))
    chosen_values = choices.select(*keys, "choice", *[F.when(is_set[n], F.col(n)).alias(n) for n in names], "rows")
    totals = chosen_values.groupBy(*keys, "choice", *names).agg(F.sum("rows").alias("count"))
    set_names = F.concat_ws(",", *[F.when(is_set[n], F.lit(n)) for n in names])
    return totals.select(*keys, set_names.alias("chosen"), *names, "count")
