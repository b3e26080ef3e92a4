"""The incremental rollup job, its catch-up loop and range backfills.

One run of :class:`RollupJob`:

1. reads its run log and resumes at the latest ``endTime``; with no record
   it anchors one hour before ``now``, floored to the hour, and records that
   anchor first so that a retry reuses it;
2. plans every closed window since the anchor as **one** Spark plan (one
   scan with a pushed time-range filter, window assignment, two or three
   aggregations), however many windows are pending;
3. writes the documents to its own result table, in a folder named for the
   run's anchor. Earlier runs' files are never touched, and a retry after a
   crash has the same anchor, so it replaces what the failed attempt left;
4. commits the end of the last closed window to the run log, also when no
   window held rows, and only after the documents are written. Only then do
   readers see them (:meth:`RollupJob.read_results`);
5. purges source rows at or before the start of the last window holding rows
   minus the retention; rows without a time are never purged, and nothing is
   purged when no window held rows.

The number of Spark actions per run is constant; it does not grow with the
number of windows.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from winroll.functions.instants import DAY, HOUR, instant, micros, to_micros
from winroll.operators.audits import last_active_window_us
from winroll.operators.combinations import combination_documents
from winroll.operators.corrections import corrected_documents, written_at
from winroll.operators.facets import facet_rollup
from winroll.operators.windows import HALF_HOUR, ClosedWindows, assign_windows, window_starts
from winroll.sources.documents import read_documents
from winroll.sources.runlog import commit_checkpoint, latest_end_micros, new_checkpoint_id, read_run_log
from winroll.sources.schema import STORED_SCHEMA, TRANSACTION_SCHEMA, field_mapping
from winroll.sources.tables import (
    EVENT_DAY,
    RUN,
    event_day_range,
    purge_expired,
    read_committed,
    replace_documents,
    with_window_columns,
    write_run,
)

DOCUMENT_COLUMNS = {
    "combination": ["outletId", "startTime", "endTime", "filters"],
    "facet": ["outletId", "startTime", "endTime", "paymentTransactions"],
}


@dataclass(frozen=True)
class RunResult:
    """What one run did."""

    anchor_us: int
    end_us: int
    windows: int
    last_active_us: int | None
    purge_cutoff_us: int | None


@dataclass
class RollupJob:
    """An incremental rollup over a stored transaction table.

    ``kind`` is ``'combination'`` (labelled combination counts per outlet) or
    ``'facet'`` (histograms per outlet, currency and channel). Each job has
    its own result table and run log. A purge needs a source stored by event
    day; ``retention_us=None`` leaves the source alone.
    """

    source_path: str
    results_path: str
    run_log_path: str
    kind: str = "combination"
    width_us: int = HALF_HOUR
    retention_us: int | None = 30 * DAY
    closed: str = "both"
    null_keys: str = "split"
    source_format: str = "parquet"
    source_options: Mapping[str, str] = field(default_factory=dict)
    results_format: str = "parquet"
    results_options: Mapping[str, str] = field(default_factory=dict)
    checkpoint_id: str | None = None

    def __post_init__(self) -> None:
        if self.kind not in DOCUMENT_COLUMNS:
            raise ValueError(f"unknown rollup kind {self.kind!r}; use 'combination' or 'facet'")

    # -- plan pieces ---------------------------------------------------------

    def transactions(self, spark: SparkSession, first_us: int | None = None, last_us: int | None = None) -> DataFrame:
        """Source rows under logical names; a source stored by event day is pruned to ``[first, last]``."""
        raw = read_documents(spark, self.source_path, self.source_format, self.source_options)
        return field_mapping(event_day_range(raw, first_us, last_us))

    def documents(self, windowed: DataFrame) -> DataFrame:
        if self.kind == "combination":
            docs = combination_documents(windowed)
        else:
            docs = facet_rollup(windowed, self.null_keys)
        return with_window_columns(docs)

    def read_results(
        self, spark: SparkSession, first_us: int | None = None, last_start_us: int | None = None
    ) -> DataFrame:
        """Documents of committed runs, optionally only windows starting in ``[first, last_start]``.

        What a run in progress or a failed attempt has written does not show.
        """
        stored = read_committed(
            spark, self.results_path, self.document_schema(spark), self._committed_end(spark), first_us, last_start_us, self.results_format, self.results_options
        )
        return stored.select(DOCUMENT_COLUMNS[self.kind])

    def _committed_end(self, spark: SparkSession) -> int | None:
        return latest_end_micros(read_run_log(spark, self.run_log_path))

    def document_schema(self, spark: SparkSession):
        """Schema of stored documents, window columns included."""
        empty = spark.createDataFrame([], TRANSACTION_SCHEMA)
        return self.documents(assign_windows(empty)).schema

    # -- one run -------------------------------------------------------------

    def resume_anchor(self, spark: SparkSession, now_us: int) -> int:
        """The anchor of the next run; a cold start records its anchor before any write."""
        anchor = latest_end_micros(read_run_log(spark, self.run_log_path))
        if anchor is None:
            anchor = (now_us - HOUR) // HOUR * HOUR
            commit_checkpoint(spark, self.run_log_path, self._record_id(), anchor)
        return anchor

    def _record_id(self) -> str:
        return self.checkpoint_id or new_checkpoint_id()

    def run(self, spark: SparkSession, now: int | str) -> RunResult:
        now_us = to_micros(now)
        source = read_documents(spark, self.source_path, self.source_format, self.source_options)
        if self.retention_us is not None and EVENT_DAY not in source.columns:
            raise ValueError("the source is not stored by event day, so it cannot be purged; set retention_us=None to keep it")
        anchor = self.resume_anchor(spark, now_us)
        windows = ClosedWindows(anchor, now_us, self.width_us)
        if windows.empty:
            return RunResult(anchor, anchor, 0, None, None)
        txns = self.transactions(spark, windows.anchor_us, windows.end_us)
        windowed = assign_windows(
            txns, "ts", anchor, self.width_us, self.closed, windows.anchor_us, windows.end_us
        )
        write_run(
            self.documents(windowed), self.results_path, str(anchor), self.results_format, self.results_options
        )
        commit_checkpoint(spark, self.run_log_path, self._record_id(), windows.end_us)
        last = last_active_window_us(txns, windows, closed=self.closed)
        cutoff = None
        if last is not None and self.retention_us is not None:
            cutoff = last - self.retention_us
            purge_expired(spark, self.source_path, cutoff, fmt=self.source_format, options=self.source_options)
        return RunResult(anchor, windows.end_us, windows.count, last, cutoff)

    def catch_up(self, spark: SparkSession, clocks: list[int | str]) -> list[RunResult]:
        """Run once per clock value, in order; each run resumes where the previous one committed."""
        return [self.run(spark, now) for now in clocks]

    def backfill(self, spark: SparkSession, start: int | str, end: int | str, origin: int | str = 0) -> DataFrame:
        """Recompute the windows ``[s, s + width]`` with ``start <= s`` and ``s + width <= end``.

        Grid points are ``origin + k * width``. The stored documents of those
        windows are replaced; the run log is left unchanged. Returns the new
        documents.
        """
        start_us, end_us = to_micros(start), to_micros(end)
        windowed = assign_windows(
            self.transactions(spark, start_us, end_us), "ts", origin, self.width_us, self.closed, start_us, end_us
        )
        last_start_us = end_us - self.width_us
        replace_documents(
            spark,
            self.documents(windowed),
            self.results_path,
            (start_us, last_start_us),
            self.results_format,
            self.results_options,
            self._committed_end(spark),
        )
        return self.read_results(spark, start_us, last_start_us)

    def correct_late_arrivals(
        self, spark: SparkSession, since: int | str | None = None, received: str = "received", every_us: int = DAY, origin: int | str = 0
    ) -> DataFrame:
        """Recount the documents of windows that got rows after a run had written them, and return the new ones.

        The source tells in its column ``received`` when it took each row in, and runs write every
        ``every_us`` (see :func:`winroll.operators.corrections.written_at`). With ``since`` only rows received
        from then on call for a correction, so each night corrects what the day brought. The new documents
        take the place of those of the same window and outlet. All others and the run log stay as they are.
        """
        since_us = None if since is None else to_micros(since)
        schema = T.StructType([*STORED_SCHEMA.fields, T.StructField(received, T.TimestampType())])
        raw = read_documents(spark, self.source_path, self.source_format, self.source_options, schema)
        end = F.element_at(window_starts(micros("_ts"), to_micros(origin), self.width_us, self.closed), 1) + F.lit(self.width_us)
        late = raw.where(F.col(received) >= written_at(instant(end), every_us))  # the earliest window of each row
        if since_us is not None:
            late = late.where(F.col(received) >= instant(since_us))
        first_us, last_us = late.agg(F.min(micros("_ts")), F.max(micros("_ts"))).first()
        if first_us is None:
            return spark.createDataFrame([], self.document_schema(spark)).select(DOCUMENT_COLUMNS[self.kind])
        # All rows of the windows that hold a late one lie within a window's width of it.
        first_us, last_us = first_us - self.width_us, last_us + self.width_us
        nearby = raw.where(F.col("_ts").between(instant(first_us), instant(last_us)))
        rows = field_mapping(event_day_range(nearby, first_us, last_us), keep=[received])
        windowed = assign_windows(rows, "ts", origin, self.width_us, self.closed)
        docs = corrected_documents(windowed, received, every_us, None if since_us is None else instant(since_us), self.kind, self.null_keys)
        run = replace_documents(
            spark, with_window_columns(docs), self.results_path, None, self.results_format, self.results_options, self._committed_end(spark)
        )
        written = spark.read.options(**dict(self.results_options)).schema(self.document_schema(spark)).format(self.results_format)
        return written.load(f"{self.results_path}/{RUN}={run}").select(DOCUMENT_COLUMNS[self.kind])
