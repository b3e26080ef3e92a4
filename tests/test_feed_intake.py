"""The feed intake over restarts and replays, and the reports on filters and mixes. All transactions are made up."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tests.conftest import spark_rows
from winroll.operators.filters import filter_totals
from winroll.operators.mixes import mix_shift
from winroll.streaming.feed_intake import FEED_SCHEMA, FeedIntake

START = datetime(2025, 4, 1, tzinfo=timezone.utc)
CODES = [("currency", "INR"), ("currency", "INR"), ("channel", "POS"), ("country", "IN"), ("shopper_type", "NEW"), ("channel", None)]
# seq, minute of receipt, _id, cur, cha, sloc
FEED = [
    [(1, 0, "a", " inr", "pos ", "in"), (2, 0, "a", "USD", "POS", "IN"), (3, 1, None, "x", None, ""), (4, 1, "A", "INR", "\tPOS", "ın")],
    [(5, 2, "b", "Inr", "POS", "GB"), (6, 3, "a", "INR", "POS", "IN"), (7, 3, None, "x", None, "")],
    [(8, 9000, "b", "INR", "POS", "IN"), (9, 9000, "c", None, "ECOM", " ")],
]
TAKEN = {1: ("INR", "POS", "IN"), 3: ("x", None, ""), 4: ("INR", "\tPOS", "ın"), 5: ("INR", "POS", "GB"), 7: ("x", None, ""), 9: (None, "ECOM", " ")}


def deliver(spark, path, rows):
    full = [(seq, START + timedelta(minutes=at), name, None, "o", cur, cha, sloc, None, "new") for seq, at, name, cur, cha, sloc in rows]
    spark.createDataFrame(full, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(path)


@pytest.fixture
def intake(spark, tmp_path):
    spark.createDataFrame(CODES, "list_name string, code string").write.parquet(str(tmp_path / "codes"))
    return FeedIntake(*[str(tmp_path / name) for name in ("feed", "table", "checkpoint", "codes")])


def taken(intake, spark):
    rows = intake.transactions(spark).collect()
    assert {r["sty"] for r in rows} == {"NEW"}
    assert len(rows) == len({r["seq"] for r in rows})
    return {r["seq"]: (r["cur"], r["cha"], r["sloc"]) for r in rows}


def test_one_batch(spark, intake):
    for rows in FEED:
        deliver(spark, intake.source_path, rows)
    assert intake.transactions(spark).count() == 0
    intake.start(spark).awaitTermination()
    assert taken(intake, spark) == TAKEN


def test_restarts_between_batches(spark, intake):
    for rows in FEED:
        deliver(spark, intake.source_path, rows)
        intake.start(spark).awaitTermination()
    intake.start(spark).awaitTermination()
    assert taken(intake, spark) == TAKEN


def test_crash_after_the_rows_were_written(spark, intake, monkeypatch):
    deliver(spark, intake.source_path, FEED[0])
    intake.start(spark).awaitTermination()
    deliver(spark, intake.source_path, FEED[1])
    take_in = FeedIntake.take_in

    def crash(self, batch, batch_id):
        take_in(self, batch, batch_id)
        raise RuntimeError("crash before the batch is committed")

    monkeypatch.setattr(FeedIntake, "take_in", crash)
    with pytest.raises(Exception, match="crash before"):
        intake.start(spark).awaitTermination()
    monkeypatch.undo()
    deliver(spark, intake.source_path, FEED[2])
    intake.start(spark).awaitTermination()
    assert taken(intake, spark) == TAKEN


def txns(spark, rows):
    return spark.createDataFrame(rows, "outlet_id string, ts timestamp, a string, b string")


def test_filter_totals_tell_null_from_not_set(spark):
    last = datetime(2025, 4, 30, 23, 59, 59, tzinfo=timezone.utc)
    rows = [(None, START, None, "x"), (None, START, None, "x"), (None, last, "y", "x"), (None, last + timedelta(seconds=1), "y", None), ("o", None, "y", "x")]
    found = filter_totals(txns(spark, rows), {"first": "a", "second": "b"})
    april = {(r["chosen"], r["first"], r["second"]): r["count"] for r in found.where(F.month("month") == 4).collect()}
    assert april == {
        ("", None, None): 3, ("first", None, None): 2, ("first", "y", None): 1, ("second", None, "x"): 3,
        ("first,second", None, "x"): 2, ("first,second", "y", "x"): 1,
    }
    assert found.count() == 10 and filter_totals(txns(spark, []), {"first": "a"}).count() == 0


def test_filter_totals_of_more_transactions_are_added_up_in_more_tasks(spark):
    rows = [(f"o{n % 20}", START, str(n % 3), None) for n in range(100)]
    found = filter_totals(txns(spark, rows), {"first": "a", "second": "b"}, rows_per_task=10)
    assert found.rdd.getNumPartitions() == 11
    assert spark_rows(found) == spark_rows(filter_totals(txns(spark, rows), {"first": "a", "second": "b"}))


def test_mix_shift(spark):
    def day(n, outlet, values):
        return [(outlet, START + timedelta(days=n), value, None) for value in values]

    rows = day(0, "o", "AAAB") + day(7, "o", "ABCC") + day(8, "o", "CCCABB") + day(16, "o", "A") + day(0, None, "A") + day(1, None, "B") + day(2, None, ["A", "B", None])
    found = mix_shift(txns(spark, rows), "a").select("outlet_id", F.dayofmonth("day"), "rows", "rows_before", F.round("shift", 9), "risen")
    assert set(spark_rows(found)) == {
        ("o", ("int", 8), ("int", 4), ("int", 4), ("num", 0.5), "C"),
        ("o", ("int", 9), ("int", 6), ("int", 4), ("num", round(1 / 12, 9)), "B"),  # of B the share grew by 1/12, of C not at all
        (None, ("int", 2), ("int", 1), ("int", 1), ("num", 1.0), "B"),
        (None, ("int", 3), ("int", 2), ("int", 2), ("num", 0.0), None),
    }
