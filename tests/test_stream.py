"""The streaming rollup: final result, restarts and late rows.

Feeds are small Parquet files of made-up transactions; each file is one
micro-batch.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import functions as F
from tests.jobs_support import MIN, T0, txn, write_source
from winroll.operators.combinations import combination_documents
from winroll.operators.windows import assign_windows
from winroll.sources.schema import field_mapping
from winroll.streaming.rollup_stream import (
    RollupStream,
    combination_rollup_stream,
    facet_rollup_stream,
    stream_late_row_drops,
)


SOURCE_SCHEMA = "_id string, _ts timestamp, or string, cur string, cha string, sloc string, cic string, sty string"


def doc_tuples(df):
    return sorted((d["outletId"], d["startTime"], tuple(map(tuple, d["filters"]))) for d in df.collect())


def test_restart_neither_loses_nor_repeats(spark, tmp_path):
    feed = str(tmp_path / "feed")
    batches = [
        [txn(T0 + 5 * MIN, "o1", "INR", "ECOM"), txn(T0 + 30 * MIN, "o1", "INR", "ECOM")],
        [txn(T0 + 95 * MIN, "o2", "AED", "POS", "IN")],
        [txn(T0 + 200 * MIN, "o1", "INR", "ECOM"), txn(T0 + 20 * MIN, "o3")],
    ]
    stream = RollupStream(feed, str(tmp_path / "state"), delay_us=60 * 60 * 1_000_000, max_files_per_trigger=1)
    write_source(spark, feed, batches[0])
    stream.start(spark).awaitTermination()
    write_source(spark, feed, batches[1], mode="append")
    # The same query restarts from its checkpoint and sees only the new file.
    stream.start(spark).awaitTermination()
    first_docs = doc_tuples(stream.documents(spark))
    # Replaying a batch that already ran changes nothing.
    replay = spark.createDataFrame([tuple(r.values()) for r in batches[1]], SOURCE_SCHEMA)
    stream.process_batch(field_mapping(replay), 1)
    assert doc_tuples(stream.documents(spark)) == first_docs
    write_source(spark, feed, batches[2], mode="append")
    stream.start(spark).awaitTermination()
    stream.finish(spark)
    rows = [row for batch in batches for row in batch]
    source = spark.createDataFrame([tuple(r.values()) for r in rows], SOURCE_SCHEMA)
    late = stream.late_rows(spark)
    assert late.count() == 1 and late.first()["outlet_id"] == "o3"
    on_time = field_mapping(source).where(F.col("outlet_id") != "o3")
    expected = combination_documents(assign_windows(on_time, "ts"))
    assert doc_tuples(stream.documents(spark)) == doc_tuples(expected)


def test_restart_after_the_end_of_the_feed_repeats_nothing(spark, tmp_path):
    feed = str(tmp_path / "feed")
    stream = RollupStream(feed, str(tmp_path / "state"), delay_us=0)
    write_source(spark, feed, [txn(T0 + 5 * MIN, "o1", "INR")])
    stream.start(spark).awaitTermination()
    stream.finish(spark)
    closed = doc_tuples(stream.documents(spark))
    assert len(closed) == 1
    write_source(spark, feed, [txn(T0 + 7 * MIN, "o1", "INR"), txn(T0 + 90 * MIN + MIN, "o1", "INR")], mode="append")
    stream.start(spark).awaitTermination()
    stream.finish(spark)
    stream.finish(spark)
    assert doc_tuples(stream.documents(spark))[:1] == closed and stream.documents(spark).count() == 2
    assert stream.late_rows(spark).count() == 1


def test_bounded_feed_in_several_batches_loses_no_row(spark, tmp_path):
    feed = str(tmp_path / "feed")
    rows = [txn(T0 + 500 * MIN, "o1", "INR"), txn(T0 + 5 * MIN, "o1", "INR"), txn(None, "o1")]
    for row in rows:
        write_source(spark, feed, [row], mode="append")
    stream = RollupStream(feed, str(tmp_path / "state"), delay_us=None, max_files_per_trigger=1)
    stream.start(spark).awaitTermination()
    assert stream.documents(spark).count() == 0
    stream.finish(spark)
    source = field_mapping(spark.createDataFrame([tuple(r.values()) for r in rows], SOURCE_SCHEMA))
    assert doc_tuples(stream.documents(spark)) == doc_tuples(combination_documents(assign_windows(source, "ts")))


def test_late_rows_of_the_stored_transactions(spark, sf0001):
    late = stream_late_row_drops(spark, sf0001).collect()
    assert late and all(r["window_end"] <= r["watermark"] for r in late)


def test_windows_are_written_once_in_order(spark, tmp_path):
    feed = str(tmp_path / "feed")
    stream = RollupStream(feed, str(tmp_path / "state"), delay_us=0, max_files_per_trigger=1)
    write_source(spark, feed, [txn(T0 + 5 * MIN, "o1", "INR")])
    write_source(spark, feed, [txn(T0 + timedelta(hours=2, minutes=1), "o1", "INR")], mode="append")
    stream.start(spark).awaitTermination()
    # The first window is final once the feed moved past it; the last one waits.
    assert [d[1] for d in doc_tuples(stream.documents(spark))] == ["2024-01-01T10:00:00Z"]
    stream.finish(spark)
    assert [d[1] for d in doc_tuples(stream.documents(spark))] == ["2024-01-01T10:00:00Z", "2024-01-01T12:00:00Z"]


def test_a_day_is_not_scattered_over_files(spark, tmp_path):
    """Counts and documents of many outlets and windows, kept in as many shuffle partitions as there are."""
    feed = str(tmp_path / "feed")
    write_source(spark, feed, [txn(T0 + (31 * n + 1) * MIN, f"o{n}", "INR", "ECOM", "IN") for n in range(20)])
    stream = RollupStream(feed, str(tmp_path / "state"), delay_us=None, kind="facet")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        stream.start(spark).awaitTermination()
        stream.finish(spark)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert stream.documents(spark).count() == 20
    for path in (stream.partials_path, stream.documents_path):
        assert len(spark.read.parquet(path).inputFiles()) == 1


def test_watermark_rollup_emits_final_windows_once(spark, tmp_path):
    from winroll.sources.schema import STORED_SCHEMA
    from winroll.streaming.rollup_stream import start_watermark_rollup

    feed, docs_path = str(tmp_path / "feed"), str(tmp_path / "docs")
    rows = [txn(T0 + 5 * MIN, "o1", "INR", "ECOM"), txn(T0 + 30 * MIN, "o1", "INR", "ECOM", "IN")]
    write_source(spark, feed, rows)
    source = field_mapping(spark.readStream.schema(STORED_SCHEMA).option("maxFilesPerTrigger", "1").parquet(feed))

    def run():
        start_watermark_rollup(source, docs_path, str(tmp_path / "cp"), "10 minutes", available_now=True).awaitTermination()

    run()
    # A later event moves the watermark past both windows; the boundary row counts in both.
    write_source(spark, feed, [txn(T0 + 180 * MIN, "o2", "AED")], mode="append")
    run()
    stored = spark.read.parquet(docs_path)
    got = doc_tuples(stored.select("outletId", "startTime", "endTime", "filters"))
    batch = field_mapping(spark.createDataFrame([tuple(r.values()) for r in rows], SOURCE_SCHEMA))
    assert got == doc_tuples(combination_documents(assign_windows(batch, "ts")))


def test_batch_without_any_time(spark, tmp_path):
    feed = str(tmp_path / "feed")
    stream = RollupStream(feed, str(tmp_path / "state"), delay_us=0)
    write_source(spark, feed, [txn(None, "o1")])
    stream.start(spark).awaitTermination()
    write_source(spark, feed, [txn(T0 + 5 * MIN, "o1")], mode="append")
    stream.start(spark).awaitTermination()
    stream.finish(spark)
    assert stream.documents(spark).count() == 1


def test_late_rows_of_the_feed_are_those_behind_the_watermark(spark, sf0001):
    """The report against the rule, followed one delivery after the other on the driver."""
    feed = [(r.received.timestamp(), r._ts and r._ts.timestamp()) for r in spark.read.parquet(f"{sf0001}/txn_feed.parquet").select("received", "_ts").collect()]
    first, last = min(feed)[0], max(feed)[0]
    span, latest, expected = ((last - first) * 1_000_000 // 8 + 1) / 1_000_000, None, 0
    for k in range(8):
        batch = [ts for received, ts in feed if first + k * span <= received < first + (k + 1) * span and ts is not None]
        for ts in batch:
            ends = {ts // 1800 * 1800 + 1800, -(-ts // 1800) * 1800}  # both windows of a row on a boundary
            expected += 0 if latest is None else sum(end <= latest - 3600 for end in ends)
        latest = max([*batch, *([latest] if latest else [])], default=None)
    assert stream_late_row_drops(spark, sf0001).count() == expected > 0
