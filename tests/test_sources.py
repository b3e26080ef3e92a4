"""Sources and sinks: JSON export lines, field presence, validation, purge, run log and formatting."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tests.jobs_support import remaining_times, txn, write_source
from winroll.functions.instants import cold_start_anchor, iso_instant, to_micros, utc_date, utc_text_time
from winroll.operators.validation import validate_transactions
from winroll.sources.documents import field_presence, load_json_export, read_export_files
from winroll.sources.runlog import commit_checkpoint, latest_checkpoint, read_run_log
from winroll.sources.tables import purge_expired, store_by_event_day

# Export lines made up for the test, with every shape the exporter produces.
LINES = [
    (1, "a.jsonl", '{"_id":"x1","_ts":{"$date":"2025-03-01T03:52:24.137Z"},"or":"o\\u00e9","cur":"INR","cha":null}'),
    (2, "a.jsonl", '{"_id":"x2","_ts":{"$date":{"$numberLong":"1740808027625"}},"sloc":"IN","note":"extra"}'),
    (3, "a.jsonl", '{"_id":"x3","_ts":"2025-03-01T05:29:34Z","meta":{"k":1},"sty":" new"}'),
    (4, "a.jsonl", ""),
    (5, "b.jsonl", "null"),
    (6, "b.jsonl", "[]"),
    (7, "b.jsonl", '{"_id":"x7","_ts":'),
    (8, "b.jsonl", '{"_id":"x3","_ts":"2025-03-01T05:29:34Z","meta":{"k":1},"sty":" new"}'),
    (9, "b.jsonl", '{"_id":"x9","_ts":{"$date":1740808027625},"or":"ä"}'),
]


def test_json_export_lines(spark):
    lines = spark.createDataFrame(LINES, "line_no long, file_name string, doc string")
    rows, quarantine = load_json_export(lines)
    got = {r["line_no"]: r for r in rows.collect()}
    assert sorted(got) == [1, 2, 3, 8, 9]
    assert sorted(r["line_no"] for r in quarantine.collect()) == [4, 5, 6, 7]
    assert got[1]["outlet_id"] == "oé" and got[1]["channel"] is None and got[1]["currency"] == "INR"
    assert to_micros(got[1]["ts"].replace(tzinfo=timezone.utc)) == to_micros("2025-03-01T03:52:24.137Z")
    assert to_micros(got[2]["ts"].replace(tzinfo=timezone.utc)) == 1740808027625 * 1000
    assert got[3]["shopper_type"] == " new" and got[8]["txn_id"] == "x3"
    assert got[9]["ts"] is None and got[9]["outlet_id"] == "ä"


def test_field_presence(spark):
    lines = spark.createDataFrame(LINES, "line_no long, file_name string, doc string")
    got = {r["field"]: (r["present"], r["non_null"]) for r in field_presence(lines).collect()}
    assert got["_id"] == (5, 5)
    assert got["cha"] == (1, 0)
    assert got["meta"] == (2, 2)
    assert got["note"] == (1, 1)
    assert "x7" not in got


def test_field_presence_counts_repeated_keys_once(spark):
    # Lines made up for the test.
    docs = ['{"a":1,"a":2,"b":null,"b":null}', '{"a":null,"a":3}', "{'a':1}", '{"a":1} {"a":2}', "[]", None]
    got = field_presence(spark.createDataFrame([(d,) for d in docs], "doc string")).collect()
    assert sorted(map(tuple, got)) == [("a", 2, 2), ("b", 1, 0)]


def test_json_with_single_quotes_is_quarantined(spark):
    rows, quarantine = load_json_export(spark.createDataFrame([(1, "f", "{'_id':'x'}")], "line_no long, file_name string, doc string"))
    assert rows.count() == 0 and quarantine.count() == 1


def test_validation_reasons(spark):
    codes = spark.createDataFrame(
        [("channel", "ECOM"), ("currency", "INR"), ("country", "IN"), ("shopper_type", "NEW")],
        "list_name string, code string",
    )
    ts = datetime(2025, 3, 1, tzinfo=timezone.utc)
    rows = [
        ("ok", ts, None, "INR", "ECOM", "IN", None, "NEW"),
        ("no time", None, "o", "inr", "ECOM", "IN", "IN", "NEW"),
        ("lower channel", ts, "o", "INR", "ecom", "IN", "IN", "NEW"),
        ("empty currency", ts, "o", "", "ECOM", "IN", "IN", "NEW"),
        ("bad card and type", ts, "o", "INR", "ECOM", "IN", "GB", "new"),
        ("space location", ts, "o", "INR", "ECOM", " IN", "IN", "NEW"),
    ]
    df = spark.createDataFrame(rows, "_id string, _ts timestamp, or string, cur string, cha string, sloc string, cic string, sty string")
    got = {r["_id"]: r["reason"] for r in validate_transactions(df, codes).collect()}
    assert got == {
        "ok": None,
        "no time": "missing:_ts",
        "lower channel": "bad_code:cha",
        "empty currency": "bad_code:cur",
        "bad card and type": "bad_code:cic",
        "space location": "bad_code:sloc",
    }


def test_purge_is_inclusive_and_keeps_null_times(spark, tmp_path):
    cutoff = datetime(2025, 3, 15, 23, 0, tzinfo=timezone.utc)
    before, after = datetime(2025, 3, 1, tzinfo=timezone.utc), datetime(2025, 3, 20, tzinfo=timezone.utc)
    path = str(tmp_path / "source")
    write_source(spark, str(tmp_path / "rows"), [txn(before), txn(cutoff), txn(after), txn(after), txn(None)])
    store_by_event_day(spark.read.parquet(str(tmp_path / "rows")), path)
    assert purge_expired(spark, path, to_micros(cutoff))
    assert remaining_times(spark, path) == [after, after, None]
    assert not purge_expired(spark, path, to_micros(cutoff))


def test_run_log_upsert(spark, tmp_path):
    path = str(tmp_path / "log")
    e1, e2 = datetime(2025, 4, 2, 9, 30, tzinfo=timezone.utc), datetime(2025, 4, 14, 23, 30, tzinfo=timezone.utc)
    spark.createDataFrame([("b", e1), ("a", e1)], "id string, endTime timestamp").write.parquet(path)
    latest = latest_checkpoint(read_run_log(spark, path)).collect()
    assert [r["id"] for r in latest] == ["a"]
    commit_checkpoint(spark, path, "p", to_micros(e2))
    once = sorted(map(tuple, read_run_log(spark, path).collect()))
    commit_checkpoint(spark, path, "p", to_micros(e2))
    assert sorted(map(tuple, read_run_log(spark, path).collect())) == once
    commit_checkpoint(spark, path, "b", to_micros(e2))
    log = {r["id"]: to_micros(r["endTime"].replace(tzinfo=timezone.utc)) for r in read_run_log(spark, path).collect()}
    assert log == {"a": to_micros(e1), "b": to_micros(e2), "p": to_micros(e2)}


def test_formatting_does_not_depend_on_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = spark.createDataFrame(
            [(1742479620250999,), (1743586200000000,), (1742515199999000,)], "us long"
        ).select(F.timestamp_micros("us").alias("t"))
        got = df.select(
            iso_instant("t").alias("iso"),
            F.unix_micros(cold_start_anchor("t")).alias("anchor"),
            utc_date("t").cast("string").alias("day"),
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [r["iso"] for r in got] == [
        "2025-03-20T14:07:00.250Z",
        "2025-04-02T09:30:00Z",
        "2025-03-20T23:59:59.999Z",
    ]
    assert [r["anchor"] for r in got] == [
        to_micros("2025-03-20T13:00:00Z"),
        to_micros("2025-04-02T08:00:00Z"),
        to_micros("2025-03-20T22:00:00Z"),
    ]
    assert [r["day"] for r in got] == ["2025-03-20", "2025-04-02", "2025-03-20"]


def test_purge_by_event_day_rewrites_only_expired_days(spark, tmp_path):
    cutoff = datetime(2025, 3, 15, 23, 0, tzinfo=timezone.utc)
    times = [
        datetime(2025, 3, 1, tzinfo=timezone.utc),
        datetime(2025, 3, 15, 22, 0, tzinfo=timezone.utc),
        cutoff,
        datetime(2025, 3, 15, 23, 30, tzinfo=timezone.utc),
        datetime(2025, 3, 20, tzinfo=timezone.utc),
        None,
    ]
    live = [datetime(2025, 3, d, tzinfo=timezone.utc) for d in (16, 17, 18, 19)]
    flat = str(tmp_path / "flat")
    write_source(spark, flat, [txn(t) for t in times + live])
    path = str(tmp_path / "by_day")
    store_by_event_day(spark.read.parquet(flat), path)
    untouched = sorted(p.name for p in (tmp_path / "by_day" / "event_day=2025-03-20").glob("*.parquet"))
    assert purge_expired(spark, path, to_micros(cutoff))
    assert remaining_times(spark, path) == [times[3], *live, times[4], None]
    assert spark.read.parquet(str(tmp_path / "by_day" / "event_day=2025-03-01")).count() == 0
    assert sorted(p.name for p in (tmp_path / "by_day" / "event_day=2025-03-20").glob("*.parquet")) == untouched


def test_purge_when_most_days_expire(spark, tmp_path):
    cutoff = datetime(2025, 3, 15, 23, 0, tzinfo=timezone.utc)
    times = [datetime(2025, 3, d, tzinfo=timezone.utc) for d in range(1, 16)] + [cutoff, None]
    times += [datetime(2025, 3, 15, 23, 0, 0, 1, tzinfo=timezone.utc), datetime(2025, 3, 20, tzinfo=timezone.utc)]
    flat = str(tmp_path / "flat")
    write_source(spark, flat, [txn(t) for t in times])
    path = str(tmp_path / "by_day")
    store_by_event_day(spark.read.parquet(flat), path)
    assert purge_expired(spark, path, to_micros(cutoff))
    assert remaining_times(spark, path) == [times[-2], times[-1], None]


def test_purge_refuses_a_table_that_is_not_stored_by_day(spark, tmp_path):
    write_source(spark, str(tmp_path / "flat"), [txn(datetime(2025, 3, 1, tzinfo=timezone.utc))])
    with pytest.raises(ValueError, match="event day"):
        purge_expired(spark, str(tmp_path / "flat"), to_micros("2025-03-15T00:00:00Z"))
    assert spark.read.parquet(str(tmp_path / "flat")).count() == 1


def test_purge_keeps_columns_of_some_files_only_and_rows_of_later_days(spark, tmp_path):
    path = str(tmp_path / "source")
    plain = spark.sql("SELECT 'a' AS _id, timestamp'2025-03-15 22:00:00Z' AS _ts UNION ALL SELECT 'b', timestamp'2025-03-15 23:30:00Z'")
    store_by_event_day(plain, path)
    day = f"{path}/event_day=2025-03-15"
    spark.sql("SELECT 'c' AS _id, timestamp'2025-03-15 23:40:00Z' AS _ts, 'SE' AS cic").write.mode("append").parquet(day)
    later = f"{path}/event_day=2025-04-01"
    spark.sql("SELECT 'd' AS _id, timestamp'2025-04-01 00:00:00Z' AS _ts, 'x' AS note").write.parquet(later)
    assert purge_expired(spark, path, to_micros("2025-03-15T23:00:00Z"))
    left = spark.read.option("mergeSchema", "true").parquet(path)
    assert {(r["_id"], r["cic"], r["note"]) for r in left.collect()} == {("b", None, None), ("c", "SE", None), ("d", None, "x")}


def test_purge_keeps_a_row_without_a_time_in_an_expired_folder(spark, tmp_path):
    path = str(tmp_path / "source")
    rows = spark.sql("SELECT 'a' AS _id, timestamp'2025-03-01 22:00:00Z' AS _ts UNION ALL SELECT 'b', NULL")
    rows.write.parquet(f"{path}/event_day=2025-03-01")
    assert purge_expired(spark, path, to_micros("2025-03-15T23:00:00Z"))
    assert [tuple(r) for r in spark.read.parquet(path).select("_id", "_ts").collect()] == [("b", None)]


def _during_the_purge(spark, monkeypatch, action):
    """Call `action` once the purge has stored the rows that stay, before it empties their old folder."""
    create, waiting = type(spark).createDataFrame, [action]

    def interrupted(self, *args, **kwargs):
        if waiting:
            waiting.pop()()
        return create(self, *args, **kwargs)

    monkeypatch.setattr(type(spark), "createDataFrame", interrupted)


BOUNDARY_DAY = "SELECT 'a' AS _id, timestamp'2025-03-15 22:00:00Z' AS _ts UNION ALL SELECT 'b', timestamp'2025-03-15 23:30:00Z'"


def test_purge_that_crashes_loses_nothing_and_the_next_one_repeats_nothing(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "source")
    store_by_event_day(spark.sql(BOUNDARY_DAY), path)

    def crash():
        raise RuntimeError("crash between the two writes")

    _during_the_purge(spark, monkeypatch, crash)
    with pytest.raises(RuntimeError):
        purge_expired(spark, path, to_micros("2025-03-15T23:00:00Z"))
    assert {r["_id"] for r in spark.read.parquet(path).collect()} == {"a", "b"}
    monkeypatch.undo()
    for cutoff, left in (("2025-03-15T23:10:00Z", ["b"]), ("2025-03-15T23:20:00Z", ["b"]), ("2025-03-16T01:00:00Z", [])):
        purge_expired(spark, path, to_micros(cutoff))
        assert [r["_id"] for r in spark.read.parquet(path).collect()] == left


def test_batch_that_arrives_during_a_purge_is_kept(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "source")
    store_by_event_day(spark.sql(BOUNDARY_DAY), path)
    late = spark.sql("SELECT 'c' AS _id, timestamp'2025-03-15 23:40:00Z' AS _ts UNION ALL SELECT 'd', NULL")
    _during_the_purge(spark, monkeypatch, lambda: store_by_event_day(late, path, batch="late1"))
    purge_expired(spark, path, to_micros("2025-03-15T23:00:00Z"))
    store_by_event_day(late, path, batch="late1")  # delivered again, it replaces itself
    assert sorted(r["_id"] for r in spark.read.parquet(path).collect()) == ["b", "c", "d"]


def test_purge_of_json_lines_keeps_every_field(spark, tmp_path):
    # Documents made up for the test.
    day = tmp_path / "source" / "event_day=2025-03-15"
    day.mkdir(parents=True)
    kept = '{"_id":"b","_ts":"2025-03-15T23:30:00.000Z","note":"kept","meta":{"k":[1,2]}}'
    (day / "a.json").write_text('{"_id":"a","_ts":"2025-03-15T22:00:00.000Z"}\n' + kept + "\n")
    assert purge_expired(spark, str(tmp_path / "source"), to_micros("2025-03-15T23:00:00Z"), fmt="json")
    assert [r[0] for r in spark.read.text(str(tmp_path / "source")).collect()] == [kept]


def test_lines_that_are_more_than_one_object_are_quarantined(spark):
    # Lines made up for the test.
    docs = ['{"_id":"a"} trailing', '{"_id":"a"} {"_id":"b"}', '{"_id":"a"},{"_id":"b"}', '{"_id":"a","_ts":"2025"}', '{"_id":"b","_ts":"10:30"}', '{"_id":"c","_ts":2025}']
    rows, quarantine = load_json_export(spark.createDataFrame([(n, "f", d) for n, d in enumerate(docs)], "line_no long, file_name string, doc string"))
    assert sorted(r["line_no"] for r in quarantine.collect()) == [0, 1, 2]
    assert [r["ts"] for r in rows.collect()] == [None, None, None]


@pytest.mark.parametrize("zone", ["America/New_York", "Europe/Paris"])
def test_utc_text_in_hours_that_the_session_zone_skips(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        texts = ["2025-03-09T02:30:00Z", "2025-03-09T07:00:00Z", "2025-03-30T02:30:00.250Z", "2025-11-02T05:30:00Z"]
        df = spark.createDataFrame([(t, t[:-1]) for t in texts], "zoned string, bare string")
        for column in ("zoned", "bare"):
            assert [r[0] for r in df.select(iso_instant(utc_text_time(F.col(column)))).collect()] == texts
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_export_files(spark, tmp_path):
    # Export lines made up for the test.
    lines = [
        '{"_id":"a","_ts":{"$date":"2025-03-01T03:52:24.137Z"},"or":"o1","cur":null}',
        "",
        "null",
        "[]",
        '{"_id":"b","_ts":',
        '{"_id":"c","_ts":{"$date":{"$numberLong":"1740808027625"}},"sty":"NEW","extra":{"k":1}}',
        '{"_id":"d","_ts":"2025-03-01T05:29:34Z","or":"\\u00e4"}',
    ]
    (tmp_path / "export-2025-03-01.jsonl").write_text("\n".join(lines) + "\n")
    rows, quarantine = read_export_files(spark, str(tmp_path))
    got = {r["txn_id"]: r for r in rows.collect()}
    assert sorted(got) == ["a", "c", "d"]
    assert got["a"]["outlet_id"] == "o1" and got["a"]["currency"] is None
    assert to_micros(got["c"]["ts"].replace(tzinfo=timezone.utc)) == 1740808027625 * 1000
    assert got["c"]["shopper_type"] == "NEW" and got["d"]["outlet_id"] == "ä"
    assert {r["file_name"] for r in rows.collect()} == {"export-2025-03-01.jsonl"}
    assert sorted(r["doc"] for r in quarantine.collect()) == sorted(["", "[]", '{"_id":"b","_ts":', "null"])


def test_shared_dir_prefers_the_session_setting(spark):
    from winroll.sources.tables import new_work_dir, shared_dir

    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert configured is not None
    assert shared_dir(spark) == configured.rstrip("/")
    assert new_work_dir(spark, "x").startswith(shared_dir(spark) + "/winroll/x-")


def test_export_times_are_utc_in_any_session_zone(spark):
    from winroll.sources.documents import export_time

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        raw = spark.createDataFrame(
            [('"ignored"',), ("2025-03-01T05:29:34",), ("2025-03-01T05:29:34Z",), ("2025-03-01T07:29:34+02:00",),
             ('{"$date":"2025-03-01T05:29:34"}',), ('{"$date":{"$numberLong":"1740807000000"}}',)],
            "raw string",
        )
        got = [r[0] for r in raw.select(F.unix_micros(export_time(F.col("raw")))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    at = to_micros("2025-03-01T05:29:34Z")
    assert got == [None, at, at, at, at, 1740807000000 * 1000]
