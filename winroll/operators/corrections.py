"""Which rollup documents are out of date because transactions arrived after they were written.

A window is written by the first scheduled run after its end, from the transactions received by then. Rows
are counted per window, outlet and combination together with their latest time of receipt, so one scan
tells both what is outdated and what the new documents hold. Nothing is joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from winroll.functions.instants import DAY, floor_micros, instant, micros
from winroll.operators.combinations import WINDOW_OUTLET
from winroll.operators.counted import documents_of_counts
from winroll.sources.schema import DIMENSIONS


def written_at(window_end: Column | str, every_us: int = DAY) -> Column:
    """When a window is written: the first multiple of ``every_us`` (UTC midnight) strictly after its end."""
    return instant(floor_micros(micros(window_end), every_us) + F.lit(every_us))


def corrected_documents(
    windowed: DataFrame,
    received_col: str = "received",
    every_us: int = DAY,
    since: Column | None = None,
    kind: str = "combination",
    null_keys: str = "split",
) -> DataFrame:
    """New documents of every window and outlet that received a row after the window was written.

    ``windowed`` holds all rows of the windows in question, with their time of receipt. With ``since`` only
    documents with a late row received at or after that instant are returned, as later corrections need.
    Each document counts all its rows, whenever received. Rows without a time of receipt were there in time.
    """
    counts = windowed.groupBy(*WINDOW_OUTLET, *DIMENSIONS).agg(F.count(F.lit(1)).alias("count"), F.max(received_col).alias("_latest"))
    latest = F.max("_latest").over(Window.partitionBy(*WINDOW_OUTLET))
    due = written_at("window_end", every_us)
    late = counts.withColumn("_latest", latest).where(F.col("_latest") >= (due if since is None else F.greatest(due, since)))
    return documents_of_counts(late.drop("_latest"), kind, null_keys)
