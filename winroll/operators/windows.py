"""Tumbling windows on a grid anchored at any instant.

A grid is ``origin + k * width`` for every integer ``k``. Windows are closed
at both ends by default: a row exactly on a boundary belongs to the window
that ends there and to the one that starts there, so it counts twice. With
``closed='left'`` windows are half-open and every row counts once.

Assignment is arithmetic on epoch microseconds: ``r = pmod(ts - origin,
width)`` gives the start ``ts - r``, and a boundary row (``r = 0``) also
gets the previous window through a one-or-two-element ``explode``. There is
no range join against a window table and no Python; the whole step stays in
one code-generated stage.

A run processes the *closed* windows since its anchor: those starting at or
after the anchor and ending strictly before ``now``. Their rows all lie in
``[anchor, last_end]``, a range filter on the raw timestamp that reaches the
Parquet scan as a pushed filter.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from winroll.functions.instants import MINUTE, floor_micros, instant, micros, to_micros

HALF_HOUR = 30 * MINUTE


@dataclass(frozen=True)
class ClosedWindows:
    """The closed windows of a grid between an anchor and ``now``."""

    anchor_us: int
    now_us: int
    width_us: int = HALF_HOUR

    @property
    def count(self) -> int:
        """Windows ``[anchor + k*w, anchor + (k+1)*w]`` with ``k >= 0`` ending strictly before now."""
        span = self.now_us - self.anchor_us
        if span <= 0:
            return 0
        return max(0, -(-span // self.width_us) - 1)

    @property
    def end_us(self) -> int:
        """End of the last closed window; the anchor itself when none is closed."""
        return self.anchor_us + self.count * self.width_us

    @property
    def empty(self) -> bool:
        return self.count == 0


def closed_windows(anchor: int | str, now: int | str, width_us: int = HALF_HOUR) -> ClosedWindows:
    return ClosedWindows(to_micros(anchor), to_micros(now), width_us)


def window_starts(ts_us: Column, origin_us: int, width_us: int, closed: str) -> Column:
    """Array of the window starts (epoch micros) whose window holds the instant."""
    start = floor_micros(ts_us, width_us, origin_us)
    if closed == "left":
        return F.array(start)
    if closed == "both":
        return F.when(ts_us == start, F.array(start - F.lit(width_us), start)).otherwise(F.array(start))
    raise ValueError(f"unknown window closure {closed!r}; use 'both' or 'left'")


def assign_windows(
    df: DataFrame,
    ts_col: str = "ts",
    origin: int | str = 0,
    width_us: int = HALF_HOUR,
    closed: str = "both",
    first_start: int | str | None = None,
    last_end: int | str | None = None,
) -> DataFrame:
    """Add ``window_start`` and ``window_end`` for every window holding each row.

    Rows with a null time get no window. ``first_start`` and ``last_end``
    bound the windows kept (``first_start <= window_start`` and
    ``window_end <= last_end``); the matching range filter on ``ts_col`` is
    applied first so that it is pushed into the scan.
    """
    origin_us = to_micros(origin)
    ts = F.col(ts_col)
    rows = df.where(ts.isNotNull())
    lo = to_micros(first_start) if first_start is not None else None
    hi = to_micros(last_end) if last_end is not None else None
    if lo is not None:
        rows = rows.where(ts >= instant(lo))
    if hi is not None:
        rows = rows.where(ts <= instant(hi) if closed == "both" else ts < instant(hi))
    starts = window_starts(micros(ts), origin_us, width_us, closed)
    out = rows.withColumn("_window_us", F.explode(starts))
    if lo is not None:
        out = out.where(F.col("_window_us") >= F.lit(lo))
    if hi is not None:
        out = out.where(F.col("_window_us") + F.lit(width_us) <= F.lit(hi))
    return out.withColumns(
        {
            "window_start": instant(F.col("_window_us")),
            "window_end": instant(F.col("_window_us") + F.lit(width_us)),
        }
    ).drop("_window_us")


def assign_closed_windows(
    df: DataFrame, windows: ClosedWindows, ts_col: str = "ts", closed: str = "both"
) -> DataFrame:
    """Rows of the closed windows of a run, each with its window bounds."""
    if windows.empty:
        return assign_windows(df, ts_col, windows.anchor_us, windows.width_us, closed).limit(0)
    return assign_windows(
        df, ts_col, windows.anchor_us, windows.width_us, closed, windows.anchor_us, windows.end_us
    )


def window_table(spark: SparkSession, windows: ClosedWindows) -> DataFrame:
    """One row per closed window, whether or not it holds rows: ``window_start, window_end``."""
    starts = spark.range(windows.count).select(
        (F.lit(windows.anchor_us) + F.col("id") * F.lit(windows.width_us)).alias("_us")
    )
    return starts.select(
        instant(F.col("_us")).alias("window_start"),
        instant(F.col("_us") + F.lit(windows.width_us)).alias("window_end"),
    )


def time_range_filter(df: DataFrame, start: int | str, end: int | str, ts_col: str = "ts") -> DataFrame:
    """Rows with ``start <= ts <= end``; null times never match."""
    ts = F.col(ts_col)
    return df.where((ts >= instant(to_micros(start))) & (ts <= instant(to_micros(end))))


def window_row_counts(windowed: DataFrame) -> DataFrame:
    """Rows per window: ``window_start, window_end, rows``."""
    return windowed.groupBy("window_start", "window_end").agg(F.count(F.lit(1)).alias("rows"))
