"""Helpers for job tests: small stored tables built from rows, and result readers."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from winroll.plans.jobs import RollupJob
from winroll.sources.schema import CHECKPOINT_SCHEMA, STORED_SCHEMA
from winroll.sources.tables import store_by_event_day

# Clock of the job tests: the cold-start anchor is T = 10:00, and the closed
# windows are 10:00-10:30 and 10:30-11:00.
NOW = datetime(2024, 1, 1, 11, 10, tzinfo=timezone.utc)
T0 = datetime(2024, 1, 1, 10, 0, tzinfo=timezone.utc)
MIN = timedelta(minutes=1)
DAYS30 = timedelta(days=30)

ALL_FIELDS = [f.name for f in STORED_SCHEMA.fields]


def txn(ts, outlet=None, cur=None, cha=None, sloc=None, cic=None, sty=None, txn_id="t") -> dict:
    return {"_id": txn_id, "_ts": ts, "or": outlet, "cur": cur, "cha": cha, "sloc": sloc, "cic": cic, "sty": sty}


def write_source(
    spark: SparkSession, path: str, rows: list[dict], drop: tuple[str, ...] = (), mode: str = "errorifexists"
) -> None:
    """Write rows as a stored transaction table, leaving out the ``drop`` fields from its schema."""
    fields = [f for f in STORED_SCHEMA.fields if f.name not in drop]
    schema = T.StructType(fields)
    data = [tuple(row.get(f.name) for f in fields) for row in rows]
    spark.createDataFrame(data, schema).coalesce(1).write.mode(mode).parquet(path)


def write_log(spark: SparkSession, path: str, records: list[tuple[str, datetime]]) -> None:
    spark.createDataFrame(records, CHECKPOINT_SCHEMA).coalesce(1).write.parquet(path)


def make_job(spark, tmp_path, rows, kind="combination", drop=(), checkpoint=None, **options) -> RollupJob:
    base = str(tmp_path)
    write_source(spark, f"{base}/rows", rows, drop)
    store_by_event_day(spark.read.parquet(f"{base}/rows"), f"{base}/source")
    if checkpoint is not None:
        write_log(spark, f"{base}/log", [("cp0000000000000000000001", checkpoint)])
    return RollupJob(f"{base}/source", f"{base}/results", f"{base}/log", kind=kind, **options)


def hhmm(text: str) -> str:
    return text[11:16] if len(text) == 20 else text[11:]


def facet_entries(docs: DataFrame) -> set:
    """``(start, outlet, currency, channel, locations, countries, types)`` per channel entry."""
    out = set()
    for doc in docs.collect():
        for e in doc["paymentTransactions"]:
            hist = [
                None if e[k] is None else tuple((i["name"], i["count"]) for i in e[k])
                for k in ("shopperLocations", "cardIssuingCountries", "shopperTypes")
            ]
            out.add((hhmm(doc["startTime"]), doc["outletId"], e["currency"], e["channel"], *hist))
    return out


def combination_items(docs: DataFrame) -> set:
    """``(start, outlet, label, count)`` per combination item."""
    return {
        (hhmm(doc["startTime"]), doc["outletId"], item["name"], item["count"])
        for doc in docs.collect()
        for item in doc["filters"]
    }


def remaining_times(spark: SparkSession, path: str) -> list:
    """Event times left in a stored table, as UTC datetimes (None last)."""
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    values = [r[0] for r in spark.read.parquet(path).select(F.unix_micros("_ts")).collect()]
    times = [None if v is None else epoch + timedelta(microseconds=v) for v in values]
    return sorted(times, key=lambda t: (t is None, t or epoch))
