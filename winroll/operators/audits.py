"""Reports that check and explain what the rollup jobs do.

* :func:`skipped_rows` counts the rows a run leaves out, by reason.
* :func:`purge_by_day` previews a retention purge per UTC day.
* :func:`flatten_documents` turns stored rollup documents of both kinds into
  one row per item.
* :func:`reconcile_combinations` compares stored combination documents with
  a fresh count of their windows' transactions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winroll.functions.instants import instant, micros, utc_date, utc_text_time
from winroll.functions.items import items_total
from winroll.operators.facets import HISTOGRAM_NAMES
from winroll.operators.windows import HALF_HOUR, ClosedWindows


def skipped_rows(txns: DataFrame, windows: ClosedWindows, ts_col: str = "ts") -> DataFrame:
    """Rows a run leaves out: ``null_ts``, ``before_anchor`` (< anchor), ``not_closed`` (> last end).

    One pass with conditional counts; all three reasons are always present.
    """
    ts = F.col(ts_col)
    counts = txns.agg(
        F.count_if(ts.isNull()).alias("null_ts"),
        F.count_if(ts < instant(windows.anchor_us)).alias("before_anchor"),
        F.count_if(ts > instant(windows.end_us)).alias("not_closed"),
    )
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(name).alias("reason"), F.col(name).cast("long").alias("rows"))
                    for name in ("null_ts", "before_anchor", "not_closed")
                ]
            )
        )
    )


def last_active_window_us(
    windowed_source: DataFrame, windows: ClosedWindows, ts_col: str = "ts", closed: str = "both"
) -> int | None:
    """Start of the last closed window holding a row, or None when no window holds one.

    Only the time column of rows inside ``[anchor, last_end]`` is read; with half-open windows
    (``closed="left"``) a row exactly at the last end lies in no window.
    """
    if windows.empty:
        return None
    ts = F.col(ts_col)
    latest = (
        windowed_source.where(ts >= instant(windows.anchor_us))
        .where(ts < instant(windows.end_us) if closed == "left" else ts <= instant(windows.end_us))
        .agg(F.max(micros(ts)))
        .first()[0]
    )
    if latest is None:
        return None
    start = windows.anchor_us + (latest - windows.anchor_us) // windows.width_us * windows.width_us
    if start + windows.width_us > windows.end_us:
        start -= windows.width_us
    return start


def purge_by_day(txns: DataFrame, cutoff_us: int, ts_col: str = "ts") -> DataFrame:
    """Rows a purge at ``cutoff`` would delete (time at or before it), per UTC day."""
    expired = txns.where(F.col(ts_col) <= instant(cutoff_us))
    return expired.groupBy(utc_date(ts_col).alias("day")).agg(F.count(F.lit(1)).alias("rows"))


def _tag_items(items: F.Column, facet: str) -> F.Column:
    """``(facet, item)`` pairs of one histogram; a null histogram gives none."""
    def tag(item: F.Column) -> F.Column:
        return F.struct(F.lit(facet).alias("facet"), item.alias("item"))

    return F.transform(F.coalesce(items, F.array()), tag)


def flatten_documents(docs: DataFrame) -> DataFrame:
    """One row per item of every stored document, facet and combination alike.

    Null arrays, null entries and null items give no rows.
    """
    base = ["_id", "outletId", "startTime"]
    entries = docs.select(*base, F.explode("paymentTransactions").alias("e")).where(F.col("e").isNotNull())
    facet_items = entries.select(
        *base,
        F.col("e.currency").alias("currency"),
        F.col("e.channel").alias("channel"),
        F.explode(
            F.flatten(
                F.array(
                    *[_tag_items(F.col(f"e.{name}"), name) for name in HISTOGRAM_NAMES.values()]
                )
            )
        ).alias("f"),
    ).select(*base, F.lit("facet").alias("kind"), "currency", "channel", "f.facet", F.col("f.item").alias("item"))
    combo_items = docs.select(
        *base,
        F.lit("combination").alias("kind"),
        F.lit(None).cast("string").alias("currency"),
        F.lit(None).cast("string").alias("channel"),
        F.lit("filters").alias("facet"),
        F.explode("filters").alias("item"),
    )
    items = facet_items.unionByName(combo_items).where(F.col("item").isNotNull())
    return items.select(
        "_id",
        "kind",
        "outletId",
        "startTime",
        "currency",
        "channel",
        "facet",
        F.col("item.name").alias("name"),
        F.col("item.count").alias("count"),
    )


def reconcile_combinations(docs: DataFrame, txns: DataFrame, width_us: int = HALF_HOUR) -> DataFrame:
    """Stored totals of combination documents against a fresh count of their windows.

    Stored documents equal in all but ``_id`` count once. A document's window
    is ``[s, s + width]`` inclusive, ``s`` its parsed start, and may start at
    any instant. The interval match is an equi-join on ``(outlet, bucket)``,
    where buckets are ``width``-long slices of time: a window touches at most
    two buckets and a row lies in exactly one, so no row is counted twice and
    no range join or cross product is needed. Null outlets match each other.
    """
    stored = (
        docs.where(F.col("filters").isNotNull())
        .drop("_id")
        .dropDuplicates()
        .groupBy("outletId", "startTime")
        .agg(F.sum(items_total("filters")).cast("long").alias("stored_total"))
        .withColumn("_s", micros(utc_text_time(F.col("startTime"))))
    )
    buckets = stored.select(
        "outletId",
        "startTime",
        "_s",
        F.explode(
            F.array_distinct(
                F.array(
                    F.floor(F.col("_s") / F.lit(width_us)),
                    F.floor((F.col("_s") + F.lit(width_us)) / F.lit(width_us)),
                )
            )
        ).alias("_bucket"),
    )
    # Only rows inside the span the documents cover can match: a pushed range filter on the scan.
    span = stored.agg(F.min("_s"), F.max("_s")).first()
    rows = txns.where(F.col("ts").isNotNull())
    if span[0] is not None:
        rows = rows.where(F.col("ts").between(instant(span[0]), instant(span[1] + width_us)))
    rows = rows.select(F.col("outlet_id"), micros("ts").alias("_t"))
    rows = rows.withColumn("_bucket", F.floor(F.col("_t") / F.lit(width_us)))
    matched = (
        buckets.join(
            rows,
            buckets["outletId"].eqNullSafe(rows["outlet_id"]) & (buckets["_bucket"] == rows["_bucket"]),
        )
        .where((F.col("_t") >= F.col("_s")) & (F.col("_t") <= F.col("_s") + F.lit(width_us)))
        .groupBy(F.col("outletId").alias("_m_outlet"), F.col("startTime").alias("_m_start"))
        .agg(F.count(F.lit(1)).alias("recomputed_total"))
    )
    joined = stored.join(
        matched,
        F.col("outletId").eqNullSafe(F.col("_m_outlet")) & (F.col("startTime") == F.col("_m_start")),
        "left",
    )
    recomputed = F.coalesce(F.col("recomputed_total"), F.lit(0).cast("long"))
    return joined.select(
        "outletId",
        "startTime",
        "stored_total",
        recomputed.alias("recomputed_total"),
        (F.col("stored_total") == recomputed).alias("matches"),
    )

