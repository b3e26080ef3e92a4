"""An outlet's traffic against its usual traffic at the same time of day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winroll.functions.instants import DAY, instant, micros
from winroll.operators.windows import ClosedWindows, assign_windows


def traffic_baseline(txns: DataFrame, windows: ClosedWindows, days: int = 7, closed: str = "both") -> DataFrame:
    """Transactions per closed window and outlet (``rows``), and their mean in the same window of the ``days`` before (``usual``).

    A day without any counts as 0. An outlet appears where it has a transaction in the window or in its
    baseline, so one that fell silent shows with 0 rows. The baseline reaches back before the first window.

    One scan counts the rows per window and outlet. Each count then goes to its own window and to the
    ``days`` later windows that it is a baseline of, so nothing is joined and a busy outlet is combined
    before the shuffle. A day must be a whole number of windows.
    """
    if DAY % windows.width_us:
        raise ValueError("a day must be a whole number of windows")
    if windows.empty:
        txns = txns.limit(0)
    first = windows.anchor_us - days * DAY
    windowed = assign_windows(txns, "ts", windows.anchor_us, windows.width_us, closed, first, windows.end_us)
    counts = windowed.groupBy("window_start", "outlet_id").agg(F.count(F.lit(1)).alias("count"))
    served = F.explode(F.sequence(F.lit(0), F.lit(days))).alias("later")
    sent = counts.select("outlet_id", "count", micros("window_start").alias("us"), served)
    sent = sent.withColumn("us", F.col("us") + F.col("later") * F.lit(DAY))
    sent = sent.where(F.col("us") >= F.lit(windows.anchor_us)).where(F.col("us") + F.lit(windows.width_us) <= F.lit(windows.end_us))
    own = F.col("later") == 0
    totals = sent.groupBy("us", "outlet_id").agg(
        F.coalesce(F.sum(F.when(own, F.col("count"))), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.when(~own, F.col("count"))), F.lit(0)).alias("before"),
    )
    return totals.select(instant(F.col("us")).alias("window_start"), "outlet_id", "rows", (F.col("before") / F.lit(days)).alias("usual"))
