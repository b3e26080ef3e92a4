"""Corrections after late arrivals, the job over exported JSON, traffic baselines and the daily history.

All rows are made up for the test, with the clock of the job tests.
"""

from __future__ import annotations

import json
import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.jobs_support import DAYS30, MIN, NOW, T0, combination_items, txn
from winroll.functions.instants import to_micros
from winroll.operators.baselines import traffic_baseline
from winroll.operators.history import daily_facets
from winroll.operators.windows import closed_windows
from winroll.plans import jobs
from winroll.plans.jobs import RollupJob
from winroll.sources.runlog import read_run_log
from winroll.sources.schema import STORED_SCHEMA, field_mapping
from winroll.sources.tables import store_by_event_day, store_export

DAY = timedelta(days=1)
FEED = "_id string, _ts timestamp, or string, cur string, received timestamp"


def feed_rows(spark, *rows):
    return spark.createDataFrame([(f"t{n}", ts, outlet, "INR", received) for n, (ts, outlet, received) in enumerate(rows)], FEED)


@pytest.mark.parametrize("kind", ["combination", "facet"])
def test_corrections_replace_only_documents_with_late_rows(spark, tmp_path, kind):
    job = RollupJob(str(tmp_path / "source"), str(tmp_path / "results"), str(tmp_path / "log"), kind=kind, retention_us=None)
    rows = feed_rows(spark, (T0 + 5 * MIN, "o1", T0 + 6 * MIN), (T0 + 7 * MIN, "o2", T0 + 8 * MIN), (T0 + 40 * MIN, None, T0 + 41 * MIN))
    rows = rows.withColumn("sloc", F.lit("IN"))
    store_by_event_day(rows, job.source_path)
    job.run(spark, NOW)
    before = {(d["outletId"], d["startTime"]): str(d) for d in job.read_results(spark).collect()}
    log = sorted(map(tuple, read_run_log(spark, job.run_log_path).collect()))
    assert len(before) == 3 and job.correct_late_arrivals(spark).count() == 0

    late = feed_rows(spark, (T0 + 9 * MIN, "o1", T0 + DAY), (T0 + 41 * MIN, None, T0 + DAY), (T0 + 15 * MIN, "o3", T0 + 2 * DAY))
    store_by_event_day(late.withColumn("sloc", F.lit("DE")), job.source_path, batch="late")
    new = {(d["outletId"], d["startTime"]): str(d) for d in job.correct_late_arrivals(spark).collect()}
    assert {outlet for outlet, _ in new} == {"o1", "o3", None}
    after = [((d["outletId"], d["startTime"]), str(d)) for d in job.read_results(spark).collect()]
    assert len(after) == 4 and dict(after) == before | new
    assert sorted(map(tuple, read_run_log(spark, job.run_log_path).collect())) == log
    # The next night only looks at what arrived since.
    assert [d["outletId"] for d in job.correct_late_arrivals(spark, since=T0 + 2 * DAY).collect()] == ["o3"]
    assert sorted(map(str, job.read_results(spark).collect())) == sorted(text for _, text in after)


def test_row_received_before_the_run_is_not_late(spark, tmp_path):
    # The window 10:00-10:30 is written at midnight; a row on its end also counts in the next window.
    job = RollupJob(str(tmp_path / "source"), str(tmp_path / "results"), str(tmp_path / "log"))
    midnight = T0 + 14 * 60 * MIN
    rows = feed_rows(spark, (T0, "a", midnight - MIN), (T0 + 30 * MIN, "b", midnight), (None, "c", midnight), (midnight - 30 * MIN, "d", midnight))
    store_by_event_day(rows, job.source_path)
    found = {(d["outletId"], d["startTime"][11:16]) for d in job.correct_late_arrivals(spark).collect()}
    assert found == {("b", "10:00"), ("b", "10:30"), ("d", "23:00")}


EXPORT = [
    {"_id": "a", "_ts": {"$date": "2024-01-01T10:05:00Z"}, "or": "o1", "cur": "INR", "meta": {"k": [1, 2]}},
    {"_id": "b", "_ts": {"$date": {"$numberLong": str(to_micros(T0 + 40 * MIN) // 1000)}}, "or": "o1", "cha": "POS"},
    {"_id": "c", "_ts": "2023-12-02T10:05:00Z", "or": "old"},
    {"_id": "d", "_ts": "2023-12-02T10:35:00Z", "or": "kept", "note": "unknown field"},
    {"_id": "e", "_ts": "some time", "or": "none"},
]


def json_job(spark, tmp_path, options):
    texts = [json.dumps(doc) for doc in EXPORT] + ["", "null", "[]", '{"_id":', json.dumps(EXPORT[0]).replace(",", ",\n")]
    lines = spark.createDataFrame([(n, text) for n, text in enumerate(texts)], "line_no long, doc string")
    store_export(lines, str(tmp_path / "source"), str(tmp_path / "quarantine"), options)
    return RollupJob(
        str(tmp_path / "source"), str(tmp_path / "results"), str(tmp_path / "log"),
        source_format="json", source_options=options, results_format="json", results_options=options,
    )


def test_json_job_with_a_crash_and_a_retry(spark, tmp_path, monkeypatch):
    job = json_job(spark, tmp_path, {"compression": "gzip"})
    assert sorted(r["line_no"] for r in spark.read.parquet(str(tmp_path / "quarantine")).collect()) == [5, 6, 7, 8]

    def crash(*args, **kwargs):
        raise RuntimeError("crash before commit")

    monkeypatch.setattr(jobs, "commit_checkpoint", crash)
    with pytest.raises(RuntimeError):
        job.run(spark, NOW)
    monkeypatch.undo()
    result = job.run(spark, NOW)
    assert combination_items(job.read_results(spark)) == {("10:00", "o1", "cur:INR", 2), ("10:30", "o1", "cha:POS", 1)}
    assert result.purge_cutoff_us == to_micros(T0 + 30 * MIN - DAYS30)
    # The purge keeps documents as they were, unknown fields included, and every file is compressed as asked.
    left = [json.loads(r["value"]) for r in spark.read.text(job.source_path).collect()]
    assert sorted(left, key=lambda d: d["_id"]) == [EXPORT[0], EXPORT[0], EXPORT[1], EXPORT[3], EXPORT[4]]
    files = [p.name for folder in ("source", "results") for p in (tmp_path / folder).rglob("part-*") if "_replacements" not in str(p)]
    assert files and all(name.endswith(".gz") for name in files)


def test_baseline_shows_silent_outlets(spark):
    rows = [txn(T0 + 5 * MIN, "new")] + [txn(T0 - k * DAY + 10 * MIN, "silent") for k in range(1, 9)]
    rows += [txn(T0 - 2 * DAY + 30 * MIN, None), txn(T0 + 35 * MIN, None), txn(None, "x"), txn(T0 + 61 * MIN, "open")]
    txns = field_mapping(spark.createDataFrame([tuple(r.get(c) for c in STORED_SCHEMA.names) for r in rows], STORED_SCHEMA))
    found = traffic_baseline(txns, closed_windows(T0, NOW)).collect()
    assert {(r["window_start"].strftime("%H:%M"), r["outlet_id"], r["rows"], round(r["usual"] * 7, 9)) for r in found} == {
        ("10:00", "new", 1, 0.0), ("10:00", "silent", 0, 7.0), ("10:00", None, 0, 1.0), ("10:30", None, 1, 1.0),
    }
    assert len(found) == 4
    assert traffic_baseline(txns, closed_windows(NOW, NOW)).count() == 0


def test_daily_history_does_not_depend_on_order(spark):
    items = "array<struct<name:string,count:bigint>>"
    schema = f"_id string, outletId string, startTime string, paymentTransactions array<struct<currency:string,channel:string,shopperLocations:{items},cardIssuingCountries:{items},shopperTypes:{items}>>"
    entries = [("INR", None, [("IN", 2), ("DE", 1), (None, 5), None], None, [("NEW", 3)]), ("INR", None, [("IN", 1)], [], None), None, ("USD", "POS", None, [], [(None, 1), ("x", None)])]
    rng = random.Random(1)
    rows = [("0", "o", "2024-01-01T23:30:00Z", entries), ("9", "o", "2024-01-01T10:07:00.250Z", entries[1:2]), ("10", "o", "2024-01-02T00:00:00Z", None)]
    for copy in range(1, 5):
        shuffled = [e and tuple(rng.sample(x, len(x)) if isinstance(x, list) else x for x in e) for e in entries]
        rows.append((str(copy), "o", "2024-01-01T23:30:00Z", rng.sample(shuffled, len(shuffled))))
    found = daily_facets(spark.createDataFrame(rows, schema)).collect()
    assert [(r["outletId"], str(r["day"]), r["currency"], r["channel"]) for r in found] == [("o", "2024-01-01", "INR", None)]
    assert [tuple(i) for i in found[0]["shopperLocations"]] == [("DE", 1), ("IN", 4)]
    assert found[0]["cardIssuingCountries"] is None and [tuple(i) for i in found[0]["shopperTypes"]] == [("NEW", 3)]
