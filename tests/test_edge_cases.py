"""Edge cases of windows, labels, null keys, checkpoints, purges and reruns.

All rows are made up for the test, with the clock of the job tests.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tests.jobs_support import (
    DAYS30,
    MIN,
    NOW,
    T0,
    combination_items,
    facet_entries,
    make_job,
    remaining_times,
    txn,
    write_source,
)
from winroll.functions.instants import micros_to_iso, to_micros
from winroll.functions.labels import combination_label
from winroll.operators.windows import assign_windows, closed_windows
from winroll.plans import jobs
from winroll.plans.jobs import RollupJob
from winroll.sources import tables
from winroll.sources.runlog import read_run_log
from winroll.sources.schema import TRANSACTION_SCHEMA
from winroll.sources.tables import write_run


def starts(df) -> list[str]:
    return sorted(hhmm for (hhmm,) in df.select(F.date_format("window_start", "HH:mm")).collect())


def rows_at(spark, *times):
    data = [("t", t, "o", "INR", "ECOM", "IN", "IN", "NEW") for t in times]
    return spark.createDataFrame(data, TRANSACTION_SCHEMA)


def test_boundary_row_counts_in_both_windows_unless_left_closed(spark):
    df = rows_at(spark, T0 + 30 * MIN)
    windows = closed_windows(T0, NOW)
    both = assign_windows(df, "ts", T0, closed="both", first_start=T0, last_end=windows.end_us)
    left = assign_windows(df, "ts", T0, closed="left", first_start=T0, last_end=windows.end_us)
    assert starts(both) == ["10:00", "10:30"]
    assert starts(left) == ["10:30"]


def test_row_at_the_last_end_waits_for_the_next_window(spark):
    df = rows_at(spark, T0 + 60 * MIN)
    now = closed_windows(T0, NOW)
    assert starts(assign_windows(df, "ts", T0, first_start=T0, last_end=now.end_us)) == ["10:30"]
    later = closed_windows(T0 + 60 * MIN, datetime(2024, 1, 1, 12, 0, 1, tzinfo=timezone.utc))
    assert starts(assign_windows(df, "ts", later.anchor_us, first_start=later.anchor_us, last_end=later.end_us)) == [
        "11:00"
    ]


def test_window_ending_exactly_at_now_is_open():
    windows = closed_windows(T0, datetime(2024, 1, 1, 11, 0, tzinfo=timezone.utc))
    assert windows.count == 1 and micros_to_iso(windows.end_us) == "2024-01-01T10:30:00Z"


def test_all_facets_null_counts_only_in_combinations(spark, tmp_path):
    rows = [txn(T0 + 5 * MIN, "o1", "INR", "ECOM")]
    facets = make_job(spark, tmp_path / "f", rows, kind="facet")
    facets.run(spark, NOW)
    assert facet_entries(facets.read_results(spark)) == set()
    combos = make_job(spark, tmp_path / "c", rows)
    combos.run(spark, NOW)
    assert combination_items(combos.read_results(spark)) == {("10:00", "o1", "cha:ECOM,cur:INR", 1)}


def test_null_channel_splits_or_merges_entries(spark, tmp_path):
    rows = [txn(T0 + 5 * MIN, "o1", "INR", None, "IN", "AE", "NEW")]
    split = make_job(spark, tmp_path / "s", rows, kind="facet")
    split.run(spark, NOW)
    docs = split.read_results(spark).collect()
    assert len(docs) == 1 and len(docs[0]["paymentTransactions"]) == 3
    merge = make_job(spark, tmp_path / "m", rows, kind="facet", null_keys="merge")
    merge.run(spark, NOW)
    docs = merge.read_results(spark).collect()
    assert len(docs) == 1 and len(docs[0]["paymentTransactions"]) == 1


def test_label_forms(spark):
    # channel, currency, shopper_location, shopper_type, card_issuing_country
    data = [
        ("only location", None, None, "IN", None, None),
        ("all null", None, None, None, None, None),
        ("only card", None, None, None, None, "IN"),
        ("only currency", None, "INR", None, None, "AE"),
        ("empty channel", "", None, "IN", None, None),
        ("spaces kept", " POS", "inr", None, "NEW", None),
    ]
    df = spark.createDataFrame(
        data, "case string, channel string, currency string, shopper_location string, shopper_type string, card_issuing_country string"
    )
    got = {
        r["case"]: (r["fold"], r["flat"])
        for r in df.select("case", combination_label("fold").alias("fold"), combination_label("flat").alias("flat")).collect()
    }
    assert got == {
        "only location": (",sloc:IN", "sloc:IN"),
        "all null": ("", ""),
        "only card": (",cic:IN", "cic:IN"),
        "only currency": ("cur:INR,cic:AE", "cur:INR,cic:AE"),
        "empty channel": ("cha:,sloc:IN", "cha:,sloc:IN"),
        "spaces kept": ("cha: POS,cur:inr,sty:NEW", "cha: POS,cur:inr,sty:NEW"),
    }


def test_unaligned_checkpoint_prints_milliseconds(spark, tmp_path):
    checkpoint = datetime(2024, 1, 1, 10, 7, 0, 250000, tzinfo=timezone.utc)
    job = make_job(spark, tmp_path, [txn(T0 + 20 * MIN, "o1", "INR", "ECOM")], checkpoint=checkpoint)
    job.run(spark, NOW)
    doc = job.read_results(spark).first()
    assert (doc["startTime"], doc["endTime"]) == ("2024-01-01T10:07:00.250Z", "2024-01-01T10:37:00.250Z")


def test_no_window_with_rows_means_no_purge(spark, tmp_path):
    job = make_job(spark, tmp_path, [txn(T0 - DAYS30)])
    result = job.run(spark, NOW)
    assert result.purge_cutoff_us is None
    assert len(remaining_times(spark, job.source_path)) == 1


def test_null_time_is_never_aggregated_or_purged(spark, tmp_path):
    rows = [txn(None, "o1", "INR", "ECOM", "IN"), txn(T0 + 5 * MIN, "o1", "INR", "ECOM", "IN"), txn(T0 - DAYS30)]
    job = make_job(spark, tmp_path, rows)
    job.run(spark, NOW)
    assert combination_items(job.read_results(spark)) == {("10:00", "o1", "cha:ECOM,cur:INR,sloc:IN", 1)}
    assert remaining_times(spark, job.source_path) == [T0 + 5 * MIN, None]


def test_rerun_writes_no_duplicates(spark, tmp_path):
    rows = [txn(T0 + 5 * MIN, "o1", "INR", "ECOM", "IN"), txn(T0 + 40 * MIN, "o2", "AED", "POS")]
    job = make_job(spark, tmp_path, rows)
    job.run(spark, NOW)
    once = sorted(map(tuple, job.read_results(spark).collect()))
    assert job.run(spark, NOW).windows == 0
    assert sorted(map(tuple, job.read_results(spark).collect())) == once


def test_retry_after_crash_before_commit_writes_no_duplicates(spark, tmp_path, monkeypatch):
    rows = [txn(T0 + 5 * MIN, "o1", "INR", "ECOM", "IN"), txn(T0 + 40 * MIN, "o2", "AED", "POS")]
    job = make_job(spark, tmp_path, rows, checkpoint=T0)

    def crash(*args, **kwargs):
        raise RuntimeError("crash before commit")

    monkeypatch.setattr(jobs, "commit_checkpoint", crash)
    with pytest.raises(RuntimeError):
        job.run(spark, NOW)
    assert list((tmp_path / "results").rglob("*.parquet"))
    assert job.read_results(spark).count() == 0  # readers see nothing of a run that is not committed
    monkeypatch.undo()
    retry = job.run(spark, NOW)
    assert retry.anchor_us == to_micros(T0)
    assert sorted(d["outletId"] for d in job.read_results(spark).collect()) == ["o1", "o2"]


def _files(path) -> dict:
    return {file: file.stat().st_mtime_ns for file in path.rglob("*.parquet")}


def test_a_run_leaves_files_of_earlier_runs_alone(spark, tmp_path):
    job = make_job(spark, tmp_path, [txn(T0 + 5 * MIN, "o1", "INR"), txn(T0 + 70 * MIN, "o2", "AED")])
    job.run(spark, NOW)
    first = _files(tmp_path / "results")
    job.run(spark, NOW + timedelta(hours=1))
    assert first.items() <= _files(tmp_path / "results").items()
    assert {d["outletId"] for d in job.read_results(spark).collect()} == {"o1", "o2"}


def test_retry_after_a_crash_in_the_middle_of_a_write(spark, tmp_path):
    job = make_job(spark, tmp_path, [txn(T0 + 5 * MIN, "o1", "INR"), txn(T0 + 70 * MIN, "o2", "AED"), txn(T0 + 100 * MIN, "o3")])
    job.run(spark, NOW)
    # Made up for the test: a failed attempt of the next run left one document that is whole and nothing else.
    partial = job.documents(assign_windows(job.transactions(spark).where("outlet_id = 'o2'")))
    write_run(partial, job.results_path, str(to_micros(T0 + 60 * MIN)))
    job.run(spark, NOW + timedelta(hours=1))
    assert sorted(d["outletId"] for d in job.read_results(spark).collect()) == ["o1", "o2", "o3"]


def test_backfill_repeated_after_a_crash_leaves_each_document_once(spark, tmp_path, monkeypatch):
    job = make_job(spark, tmp_path, [txn(T0 + 5 * MIN, "o1", "INR"), txn(T0 + 40 * MIN, "o2", "AED")])
    job.run(spark, NOW)
    before = sorted(map(tuple, job.read_results(spark).collect()))

    def crash(*args, **kwargs):
        raise RuntimeError("crash before earlier documents are cleared")

    monkeypatch.setattr(tables, "ThreadPoolExecutor", crash)
    with pytest.raises(RuntimeError):
        job.backfill(spark, T0, T0 + 30 * MIN)
    assert sorted(map(tuple, job.read_results(spark).collect())) == before
    monkeypatch.undo()
    job.backfill(spark, T0, T0 + 30 * MIN)
    assert sorted(map(tuple, job.read_results(spark).collect())) == before


def test_cold_start_records_its_anchor_first(spark, tmp_path):
    job = make_job(spark, tmp_path, [txn(T0 + 5 * MIN, "o1")])
    job.run(spark, NOW)
    ends = sorted(r["endTime"].replace(tzinfo=timezone.utc) for r in read_run_log(spark, job.run_log_path).collect())
    assert [to_micros(e) for e in ends] == [to_micros(T0), to_micros(T0 + 60 * MIN)]


def test_combination_source_without_card_column(spark, tmp_path):
    job = make_job(spark, tmp_path, [txn(T0 + 5 * MIN, "o1", "INR", "ECOM", "IN", None, "NEW")], drop=("cic",))
    job.run(spark, NOW)
    assert combination_items(job.read_results(spark)) == {("10:00", "o1", "cha:ECOM,cur:INR,sloc:IN,sty:NEW", 1)}


def test_catch_up_equals_one_run(spark, tmp_path):
    rows = [txn(T0 + k * 17 * MIN, f"o{k % 3}", "INR", "ECOM", "IN" if k % 2 else None) for k in range(20)]
    single = make_job(spark, tmp_path / "one", rows, checkpoint=T0)
    single.run(spark, datetime(2024, 1, 1, 16, 0, tzinfo=timezone.utc))
    daily = make_job(spark, tmp_path / "many", rows, checkpoint=T0)
    clocks = [datetime(2024, 1, 1, h, m, tzinfo=timezone.utc) for h, m in [(11, 10), (12, 45), (13, 0), (16, 0)]]
    daily.catch_up(spark, clocks)
    assert sorted(map(tuple, daily.read_results(spark).collect())) == sorted(
        map(tuple, single.read_results(spark).collect())
    )


def test_half_open_windows_count_every_row_once(spark, sf001):
    from winroll.plans import catalog

    windows = catalog.pending_windows(spark, sf001)
    txns = catalog.transactions(spark, sf001)
    in_range = txns.where(
        (F.unix_micros("ts") >= windows.anchor_us) & (F.unix_micros("ts") < windows.end_us)
    ).count()
    docs = catalog.combination_rollup_left_closed(spark, sf001)
    total = docs.select(F.explode("filters").alias("i")).agg(F.sum("i.count")).first()[0]
    assert total == in_range


def test_facet_counts_sum_to_present_values(spark, sf001):
    from winroll.plans import catalog

    rows = catalog.pending_rows(spark, sf001, closed="left")
    counts = catalog.facets.facet_counts(rows, catalog.FACET_KEYS)
    for facet in ("shopper_location", "card_issuing_country", "shopper_type"):
        got = counts.where(F.col("facet") == facet).agg(F.sum("count")).first()[0]
        assert got == rows.where(F.col(facet).isNotNull()).count()


def test_backfill_empties_days_that_lost_all_rows(spark, tmp_path):
    rows = [txn(T0 + 5 * MIN, "o1", "INR"), txn(T0 + timedelta(days=1, minutes=5), "o2", "AED")]
    job = make_job(spark, tmp_path, rows)
    job.backfill(spark, T0, T0 + timedelta(days=2))
    assert {d["outletId"] for d in job.read_results(spark).collect()} == {"o1", "o2"}
    # The second day's rows are gone from the source; backfilling the range
    # again must drop that day's documents, not keep them.
    source = str(tmp_path / "source2")
    write_source(spark, source, rows[:1])
    job.source_path = source
    job.backfill(spark, T0, T0 + timedelta(days=2))
    assert {d["outletId"] for d in job.read_results(spark).collect()} == {"o1"}


def test_command_line_run_and_backfill(spark, tmp_path):
    from winroll.plans.cli import main

    rows = [txn(T0 + 5 * MIN, "o1", "INR", "ECOM"), txn(T0 - DAYS30)]
    job = make_job(spark, tmp_path, rows)
    common = ["--source", job.source_path, "--results", job.results_path, "--run-log", job.run_log_path]
    report = main(["run", *common, "--now", "2024-01-01T11:10:00Z"], spark)
    assert report == {
        "command": "run",
        "anchor": "2024-01-01T10:00:00Z",
        "end": "2024-01-01T11:00:00Z",
        "windows": 2,
        "purge_cutoff": "2023-12-02T10:00:00Z",
    }
    again = main(["backfill", *common, "--start", "2024-01-01T10:00:00Z", "--end", "2024-01-01T11:00:00Z"], spark)
    assert again["documents"] == 1


def test_job_from_json_lines_to_json_lines_with_options(spark, tmp_path):
    from winroll.plans.cli import main

    # Made up for the test; the times are in a format that only the reader's option explains.
    day = tmp_path / "source" / "event_day=2024-01-01"
    day.mkdir(parents=True)
    (day / "part-0.json").write_text('{"_id":"a","_ts":"01/01/2024 10:05 +0000","or":"o1","cur":"INR"}\n')
    results, log = str(tmp_path / "results"), str(tmp_path / "log")
    formats = ["--source-format", "json", "--source-option", "timestampFormat=dd/MM/yyyy HH:mm Z", "--results-format", "json", "--results-option", "compression=gzip"]
    main(["run", "--source", str(tmp_path / "source"), "--results", results, "--run-log", log, *formats, "--now", "2024-01-01T11:10:00Z"], spark)
    assert list((tmp_path / "results").rglob("*.json.gz"))
    job = RollupJob(str(tmp_path / "source"), results, log, results_format="json")
    assert combination_items(job.read_results(spark)) == {("10:00", "o1", "cur:INR", 1)}


def test_job_over_a_json_lines_source(spark, tmp_path):
    # Sparse documents made up for the test: fields may be absent.
    lines = [
        '{"_id":"a","_ts":"2024-01-01T10:05:00Z","or":"o1","cur":"INR","cha":"ECOM","sloc":"IN"}',
        '{"_id":"b","_ts":"2024-01-01T10:40:00Z","or":"o1","cha":"POS"}',
        '{"_id":"c","_ts":"2023-12-02T09:00:00Z","or":"old"}',
        '{"_id":"d","or":"no-time"}',
    ]
    source = tmp_path / "source"
    for day, own in {"2024-01-01": lines[:2], "2023-12-02": lines[2:3], "__HIVE_DEFAULT_PARTITION__": lines[3:]}.items():
        (source / f"event_day={day}").mkdir(parents=True)
        (source / f"event_day={day}" / "part-0.json").write_text("\n".join(own) + "\n")
    job = RollupJob(str(source), str(tmp_path / "results"), str(tmp_path / "log"), source_format="json")
    result = job.run(spark, NOW)
    assert combination_items(job.read_results(spark)) == {
        ("10:00", "o1", "cha:ECOM,cur:INR,sloc:IN", 1),
        ("10:30", "o1", "cha:POS", 1),
    }
    assert result.purge_cutoff_us is not None
    left = spark.read.json(str(source)).select("_id").collect()
    assert sorted(r["_id"] for r in left) == ["a", "b", "d"]
