"""The run log: where a rollup job records how far it has processed.

A run log is an append-only Parquet table of ``(id, endTime, committed_at)``
records. Committing is an upsert by id: a commit appends a record, and the
log's view keeps, per id, the record committed last (records without
``committed_at`` are the oldest). Appending one small file is atomic under
Spark's commit protocol, so a crashed commit leaves the log as it was, and
committing the same ``(id, endTime)`` twice gives the same view.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from winroll.functions.instants import micros
from winroll.sources.schema import CHECKPOINT_SCHEMA, conform
from winroll.sources.tables import path_exists

LOG_SCHEMA = T.StructType(CHECKPOINT_SCHEMA.fields + [T.StructField("committed_at", T.LongType())])


def new_checkpoint_id() -> str:
    """A fresh 24-hex-digit record id."""
    return uuid.uuid4().hex[:24]


def run_log_view(log: DataFrame) -> DataFrame:
    """``(id, endTime)`` per id, from the record committed last."""
    records = conform(log, LOG_SCHEMA)
    latest = records.groupBy("id").agg(
        F.max_by(F.col("endTime"), F.coalesce(F.col("committed_at"), F.lit(-1))).alias("endTime")
    )
    return latest.select("id", "endTime")


def read_run_log(spark: SparkSession, path: str) -> DataFrame:
    """The run log at ``path`` as ``(id, endTime)``; empty when no log exists yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], CHECKPOINT_SCHEMA)
    return run_log_view(spark.read.schema(LOG_SCHEMA).parquet(path))


def latest_checkpoint(log: DataFrame) -> DataFrame:
    """The record a run resumes from: greatest ``endTime``; on a tie, the smallest id. Empty log, no row."""
    return log.where(F.col("endTime").isNotNull()).orderBy(F.desc("endTime"), F.asc("id")).limit(1)


def latest_end_micros(log: DataFrame) -> int | None:
    """Epoch microseconds of the latest ``endTime``, or None for an empty log."""
    return log.agg(F.max(micros("endTime"))).first()[0]


def commit_checkpoint(spark: SparkSession, path: str, checkpoint_id: str, end_us: int) -> None:
    """Upsert ``endTime`` for ``checkpoint_id`` by appending one record to the log."""
    record = spark.createDataFrame(
        [(checkpoint_id, end_us, time.time_ns() // 1_000)],
        "id string, end_us long, committed_at long",
    ).select("id", F.timestamp_micros("end_us").alias("endTime"), "committed_at")
    record.coalesce(1).write.mode("append").parquet(path)
