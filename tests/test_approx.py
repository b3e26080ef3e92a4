"""Approximate distinct counts against exact counts over the same rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from winroll.functions.instants import utc_date
from winroll.operators.combinations import approx_distinct_combinations, combination_key
from winroll.plans import catalog


def within(approx: dict, exact: dict) -> None:
    assert set(approx) == set(exact)
    errors = [abs(approx[k] - exact[k]) / exact[k] if exact[k] else abs(approx[k]) for k in exact]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.99 * len(errors)


def test_distinct_combinations_per_outlet_and_day(spark, sf001):
    approx = {
        (r["outlet_id"], r["day"]): r["combinations"]
        for r in catalog.approx_distinct_combinations(spark, sf001).collect()
    }
    rows = catalog.transactions(spark, sf001).where(F.col("ts").isNotNull()).withColumn("day", utc_date("ts"))
    exact = {
        (r["outlet_id"], r["day"]): r["n"]
        for r in rows.groupBy("outlet_id", "day").agg(F.countDistinct(combination_key()).alias("n")).collect()
    }
    within(approx, exact)


def test_few_combinations_take_little_memory_and_are_counted_exactly(spark):
    """A key with few combinations keeps a list of them, not the registers of a large estimate."""
    nulls = [F.lit(None).cast("string").alias(c) for c in ("currency", "shopper_location", "shopper_type", "card_issuing_country")]
    rows = spark.range(300 * 90).select((F.col("id") % 300).alias("outlet_id"), F.col("id").cast("string").alias("channel"), *nulls)
    found = approx_distinct_combinations(rows, ["outlet_id"])
    assert {r["combinations"] for r in found.collect()} == {90.0}


def test_outlets_per_window(spark, sf001):
    approx = {r["window_start"]: r["outlets"] for r in catalog.approx_outlets_per_window(spark, sf001).collect()}
    rows = catalog.pending_rows(spark, sf001)
    exact = {
        r["window_start"]: r["n"]
        for r in rows.groupBy("window_start").agg(F.countDistinct("outlet_id").alias("n")).collect()
    }
    within(approx, exact)


def test_combination_key_keeps_null_positions_apart(spark):
    df = spark.createDataFrame(
        [("A", None, None, None, None), (None, "A", None, None, None)],
        "channel string, currency string, shopper_location string, shopper_type string, card_issuing_country string",
    )
    assert df.select(combination_key().alias("k")).distinct().count() == 2
