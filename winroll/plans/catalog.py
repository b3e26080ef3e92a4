"""Ready-made queries over a folder of transaction tables.

Every function takes ``(spark, data_dir)`` and reads the Parquet tables in
``data_dir``: ``txn_docs`` (stored transaction documents), ``txn_feed`` (documents
with their time of receipt), ``txn_json`` (exported JSON lines), ``aggregated_docs`` (documents written by earlier
runs), ``job_checkpoints`` (the run log) and ``code_lists`` (allowed codes).
Parameters such as the clock are keyword arguments with the values of the
standard report. Queries that write (jobs, purges, commits) work on copies
of the input in a fresh folder under the session's ``spark.checkpoint.dir``
and never modify ``data_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winroll.functions.instants import DAY, HOUR, cold_start_anchor, iso_instant, to_micros, utc_date
from winroll.functions.items import count_item
from winroll.functions.labels import COMBINATION_TAGS, combination_label, tagged_values
from winroll.operators import audits, baselines, combinations, corrections, facets, filters, history, mixes, validation, windows
from winroll.operators.windows import HALF_HOUR, ClosedWindows
from winroll.plans.jobs import RollupJob
from winroll.sources import documents, runlog
from winroll.sources.schema import ENTRY_KEYS, STORED_SCHEMA, field_mapping
from winroll.sources.tables import (
    WINDOW_US,
    copy_table,
    new_work_dir,
    purge_expired,
    read_committed,
    replace_documents,
    store_by_event_day,
    store_export,
    with_window_columns,
    write_partitions,
)

# Clock of the standard report, and the instants its queries use.
NOW = "2025-04-15T00:00:00Z"
HISTORY_START = "2025-03-01T00:00:00Z"
SCAN_RANGE = ("2025-04-02T09:30:00Z", "2025-04-02T10:00:00Z")
FILTER_RANGE = ("2025-03-10T00:00:00Z", "2025-03-11T00:00:00Z")
BACKFILL_RANGE = ("2025-03-10T00:00:00Z", "2025-03-12T00:00:00Z")
PURGE_CUTOFF = "2025-03-15T23:00:00Z"
COMMIT_RECORD = ("67c3ffff0000000000000001", "2025-04-14T23:30:00Z")
GRID_ORIGIN = "2025-03-20T14:07:00.250Z"
RETENTION = 30 * DAY
CATCHUP_CLOCKS = tuple(f"2025-04-{day:02d}T00:00:00Z" for day in range(3, 16))


# -- inputs --------------------------------------------------------------------


def stored_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored transaction documents under their stored field names, read with the explicit schema."""
    return documents.read_documents(spark, f"{data_dir}/txn_docs.parquet")


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored transactions under logical column names."""
    return field_mapping(stored_docs(spark, data_dir))


def checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run log as ``(id, endTime)``."""
    return spark.read.parquet(f"{data_dir}/job_checkpoints.parquet").select("id", "endTime")


def pending_windows(spark: SparkSession, data_dir: str, now: str = NOW) -> ClosedWindows:
    """Closed windows from the latest checkpoint to ``now``; a cold-start anchor without one."""
    now_us = to_micros(now)
    anchor = runlog.latest_end_micros(checkpoints(spark, data_dir))
    if anchor is None:
        anchor = (now_us - HOUR) // HOUR * HOUR
    return ClosedWindows(anchor, now_us, HALF_HOUR)


def pending_rows(spark: SparkSession, data_dir: str, now: str = NOW, closed: str = "both") -> DataFrame:
    """Transactions of the closed windows since the checkpoint, with their windows."""
    return windows.assign_closed_windows(
        transactions(spark, data_dir), pending_windows(spark, data_dir, now), closed=closed
    )


def _job(spark: SparkSession, data_dir: str, purpose: str, kind: str = "combination") -> RollupJob:
    """A job over working copies of the transactions and the run log."""
    work = new_work_dir(spark, purpose)
    store_by_event_day(stored_docs(spark, data_dir), f"{work}/source")
    copy_table(checkpoints(spark, data_dir), f"{work}/run_log")
    return RollupJob(f"{work}/source", f"{work}/results", f"{work}/run_log", kind=kind)


# -- jobs ------------------------------------------------------------------------


def combination_rollup_job(spark: SparkSession, data_dir: str, now: str = NOW) -> DataFrame:
    """One incremental run of the combination rollup; the documents it wrote."""
    job = _job(spark, data_dir, "combination-job")
    result = job.run(spark, now)
    return job.read_results(spark, result.anchor_us, result.end_us - job.width_us)


def incremental_job(spark: SparkSession, data_dir: str, now: str = NOW) -> DataFrame:
    """One incremental run of the facet rollup; the documents it wrote."""
    job = _job(spark, data_dir, "facet-job", kind="facet")
    result = job.run(spark, now)
    return job.read_results(spark, result.anchor_us, result.end_us - job.width_us)


def incremental_catchup(
    spark: SparkSession, data_dir: str, clocks: tuple[str, ...] = CATCHUP_CLOCKS
) -> DataFrame:
    """Daily runs with an advancing clock; every document they wrote together."""
    job = _job(spark, data_dir, "catchup")
    job.catch_up(spark, list(clocks))
    return job.read_results(spark)


def json_rollup_job(spark: SparkSession, data_dir: str, now: str = NOW) -> DataFrame:
    """One incremental run from exported JSON documents to documents in JSON Lines; what it wrote.

    The export is first taken into a source stored by event day, each document as its own text, while lines
    that are not one JSON object go to a quarantine table. The job reads, writes and purges with the same
    options as the intake.
    """
    work = new_work_dir(spark, "json-job")
    options = {"compression": "gzip"}
    lines = spark.read.parquet(f"{data_dir}/txn_json.parquet")
    store_export(lines, f"{work}/source", f"{work}/quarantine", options)
    copy_table(checkpoints(spark, data_dir), f"{work}/run_log")
    job = RollupJob(
        f"{work}/source", f"{work}/results", f"{work}/run_log",
        source_format="json", source_options=options, results_format="json", results_options=options,
    )
    result = job.run(spark, now)
    return job.read_results(spark, result.anchor_us, result.end_us - job.width_us)


def late_arrival_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrected documents of all windows that got transactions after the nightly run had written them.

    The result table starts as those runs left it: each window counted from what had been received by the
    first midnight after its end. The corrections replace its outdated documents.
    """
    work = new_work_dir(spark, "corrections")
    feed = spark.read.parquet(f"{data_dir}/txn_feed.parquet")
    store_by_event_day(feed.drop("seq"), f"{work}/source")
    job = RollupJob(f"{work}/source", f"{work}/results", f"{work}/run_log")
    windowed = windows.assign_windows(field_mapping(feed, keep=["received"]))
    in_time = windowed.where(F.col("received") < corrections.written_at("window_end"))
    replace_documents(spark, job.documents(in_time), job.results_path)
    return job.correct_late_arrivals(spark)


def range_backfill(
    spark: SparkSession, data_dir: str, start: str = BACKFILL_RANGE[0], end: str = BACKFILL_RANGE[1]
) -> DataFrame:
    """Recompute the half-hour windows in ``[start, end]`` and replace their stored documents.

    The job's result table starts as the stored combination documents; the
    run log is not touched.
    """
    work = new_work_dir(spark, "backfill")
    stored = spark.read.parquet(f"{data_dir}/aggregated_docs.parquet").where(F.col("filters").isNotNull())
    stored = with_window_columns(stored.select("outletId", "startTime", "endTime", "filters"))
    replace_documents(spark, stored, f"{work}/results")
    job = RollupJob(f"{data_dir}/txn_docs.parquet", f"{work}/results", f"{work}/run_log")
    job.backfill(spark, start, end)
    start_us, last_us = to_micros(start), to_micros(end) - HALF_HOUR
    rewritten = read_committed(spark, f"{work}/results", stored.schema, None, start_us, last_us)
    on_grid = F.pmod(F.col(WINDOW_US), F.lit(HALF_HOUR)) == 0
    return rewritten.where(on_grid).select("outletId", "startTime", "endTime", "filters")


def daily_facet_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored half-hour facet documents condensed to daily histograms, written as a table by day and read back."""
    work = new_work_dir(spark, "facet-history")
    daily = history.daily_facets(spark.read.parquet(f"{data_dir}/aggregated_docs.parquet"))
    write_partitions(daily, f"{work}/daily", ["day"])
    return spark.read.schema(daily.schema).parquet(f"{work}/daily").select(daily.columns)


def document_append(spark: SparkSession, data_dir: str, now: str = NOW, fmt: str = "json") -> DataFrame:
    """Facet documents of the pending windows written to a document table (JSON Lines), read back.

    The table is created on first write; writing the same windows again
    replaces them; a result without documents writes none. Histograms that
    are null are left out of the JSON text and read back as null.
    """
    work = new_work_dir(spark, "documents")
    pending = pending_windows(spark, data_dir, now)
    docs = with_window_columns(facets.facet_rollup(pending_rows(spark, data_dir, now)))
    path = f"{work}/documents"
    last_start = pending.end_us - pending.width_us
    replace_documents(spark, docs, path, (pending.anchor_us, last_start), fmt)
    stored = read_committed(spark, path, docs.schema, None, pending.anchor_us, last_start, fmt)
    return stored.select("outletId", "startTime", "endTime", "paymentTransactions")


def retention_purge(spark: SparkSession, data_dir: str, cutoff: str = PURGE_CUTOFF) -> DataFrame:
    """Delete stored transactions at or before ``cutoff`` from the table itself; what remains."""
    work = new_work_dir(spark, "purge")
    store_by_event_day(stored_docs(spark, data_dir), f"{work}/source")
    purge_expired(spark, f"{work}/source", to_micros(cutoff))
    return spark.read.parquet(f"{work}/source").select(STORED_SCHEMA.fieldNames())


def checkpoint_commit(
    spark: SparkSession, data_dir: str, record: tuple[str, str] = COMMIT_RECORD
) -> DataFrame:
    """Upsert ``(id, endTime)`` into a copy of the run log; the log afterwards."""
    work = new_work_dir(spark, "commit")
    copy_table(checkpoints(spark, data_dir), f"{work}/run_log")
    runlog.commit_checkpoint(spark, f"{work}/run_log", record[0], to_micros(record[1]))
    return runlog.read_run_log(spark, f"{work}/run_log")


def json_export_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the exported JSON lines; other lines go to a quarantine table."""
    work = new_work_dir(spark, "json-load")
    lines = spark.read.parquet(f"{data_dir}/txn_json.parquet")
    parsed = documents.parse_export_lines(lines)
    status = F.when(F.col("is_document"), F.lit("typed")).otherwise(F.lit("quarantine"))
    raw = F.when(~F.col("is_document"), F.col("doc"))  # typed rows need not keep their text
    written = parsed.withColumn("status", status).withColumn("doc", raw)
    written.write.partitionBy("status").parquet(work)
    typed = spark.read.schema(written.schema).parquet(work).where(F.col("status") == "typed")
    return typed.select([F.col(f.name).cast(f.dataType) for f in documents.LOADED_SCHEMA.fields])


def txn_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows failing the time or code-list checks, with the first failing check as reason.

    One pass writes passing rows to a clean table and failing rows to a
    quarantine table (two partitions of one write).
    """
    work = new_work_dir(spark, "validation")
    raw = spark.read.schema(STORED_SCHEMA).parquet(f"{data_dir}/txn_docs.parquet")
    codes = spark.read.parquet(f"{data_dir}/code_lists.parquet")
    checked = validation.validate_transactions(raw, codes)
    status = F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    written = checked.withColumn("status", status)
    written.write.partitionBy("status").parquet(work)
    stored = spark.read.schema(written.schema).parquet(work)
    return stored.where(F.col("status") == "quarantine").drop("status")


# -- transforms ----------------------------------------------------------------------


def combination_rollup(
    spark: SparkSession, data_dir: str, start: str = HISTORY_START, now: str = NOW
) -> DataFrame:
    """Combination documents of every closed half-hour window since ``start``."""
    closed = windows.closed_windows(start, now)
    rows = windows.assign_closed_windows(transactions(spark, data_dir), closed)
    return combinations.combination_documents(rows)


def combination_rollup_left_closed(spark: SparkSession, data_dir: str, now: str = NOW) -> DataFrame:
    """Combination documents since the checkpoint with half-open windows."""
    return combinations.combination_documents(pending_rows(spark, data_dir, now, closed="left"))


def daily_combination_rollup(
    spark: SparkSession, data_dir: str, start: str = HISTORY_START, now: str = NOW
) -> DataFrame:
    """Combination documents of one-day UTC windows."""
    closed = windows.closed_windows(start, now, DAY)
    rows = windows.assign_closed_windows(transactions(spark, data_dir), closed)
    return combinations.combination_documents(rows)


def facet_rollup(spark: SparkSession, data_dir: str, now: str = NOW) -> DataFrame:
    """Facet documents of the closed windows since the checkpoint."""
    return facets.facet_rollup(pending_rows(spark, data_dir, now))


def channel_entries(spark: SparkSession, data_dir: str, now: str = NOW) -> DataFrame:
    """Per closed window, outlet and currency, the channel entries of the facet rollup."""
    entries = facets.merged_histograms(facets.facet_counts(pending_rows(spark, data_dir, now)))
    nested = facets.channel_entries(entries)
    return nested.select("window_start", "outlet_id", "currency", "paymentTransactions")


def entry_structs(spark: SparkSession, data_dir: str, now: str = NOW) -> DataFrame:
    """Per closed window and entry key, the entry struct: currency, channel and the present histograms."""
    entries = facets.merged_histograms(facets.facet_counts(pending_rows(spark, data_dir, now)))
    return entries.select("window_start", "outlet_id", facets.entry_struct().alias("entry"))


def document_scan(
    spark: SparkSession, data_dir: str, start: str = SCAN_RANGE[0], end: str = SCAN_RANGE[1]
) -> DataFrame:
    """Transactions of one time range, both ends inclusive, under logical names."""
    return documents.document_scan(spark, f"{data_dir}/txn_docs.parquet", start, end)


def field_mapping_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored transaction under logical column names; ``_class`` is dropped."""
    return transactions(spark, data_dir)


def time_range_filter(
    spark: SparkSession, data_dir: str, start: str = FILTER_RANGE[0], end: str = FILTER_RANGE[1]
) -> DataFrame:
    """Transactions whose event time lies in ``[start, end]``; null times never match."""
    return windows.time_range_filter(transactions(spark, data_dir), start, end)


def non_null_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per transaction and present facet value (the empty string is a value)."""
    ids = ["txn_id", "ts", "outlet_id", "currency", "channel"]
    return facets.non_null_facets(transactions(spark, data_dir), ids)


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """A source lacking ``sloc`` and ``cic`` brought to the logical schema."""
    sparse = spark.read.parquet(f"{data_dir}/txn_docs.parquet").drop("sloc", "cic")
    return field_mapping(sparse)


def non_empty_windows(spark: SparkSession, data_dir: str, now: str = NOW) -> DataFrame:
    """Closed windows since the checkpoint that hold rows, with their row counts."""
    return windows.window_row_counts(pending_rows(spark, data_dir, now))


def window_stamp(spark: SparkSession, data_dir: str, now: str = NOW) -> DataFrame:
    """Rows per closed window and outlet, with the window bounds as ISO text."""
    counts = pending_rows(spark, data_dir, now).groupBy("window_start", "window_end", "outlet_id").agg(
        F.count(F.lit(1)).alias("rows")
    )
    return combinations.window_stamp(counts, ["rows"])


FACET_KEYS = ("window_start", *ENTRY_KEYS)
HISTOGRAM_COLUMNS = ["shopperLocations", "cardIssuingCountries", "shopperTypes"]


def facet_counts(spark: SparkSession, data_dir: str, now: str = NOW) -> DataFrame:
    """Rows per closed window, outlet, currency, channel, facet and present facet value."""
    return facets.facet_counts(pending_rows(spark, data_dir, now), FACET_KEYS)


def facet_histograms(spark: SparkSession, data_dir: str, now: str = NOW) -> DataFrame:
    """One sorted name-count histogram per closed window, entry key and facet."""
    counts = facets.facet_counts(pending_rows(spark, data_dir, now), FACET_KEYS)
    return facets.facet_histograms(counts, FACET_KEYS)


def facet_outer_join(spark: SparkSession, data_dir: str, now: str = NOW) -> DataFrame:
    """The three histograms per window and entry key, null key parts never matching (one row per facet)."""
    counts = facets.facet_counts(pending_rows(spark, data_dir, now), FACET_KEYS)
    merged = facets.merged_histograms(counts, FACET_KEYS, null_keys="split")
    return merged.select(*FACET_KEYS, *HISTOGRAM_COLUMNS)


def join_key_coalesce(spark: SparkSession, data_dir: str, now: str = NOW) -> DataFrame:
    """The three histograms per window and entry key, null matching null (one row per key)."""
    counts = facets.facet_counts(pending_rows(spark, data_dir, now), FACET_KEYS)
    merged = facets.merged_histograms(counts, FACET_KEYS, null_keys="merge")
    return merged.select(*FACET_KEYS, *HISTOGRAM_COLUMNS)


def combination_counts(spark: SparkSession, data_dir: str, now: str = NOW) -> DataFrame:
    """Rows per closed window, outlet and combination of the five attributes; nulls are values."""
    return combinations.combination_counts(pending_rows(spark, data_dir, now), ("window_start", "outlet_id"))


def combination_lists(spark: SparkSession, data_dir: str, now: str = NOW) -> DataFrame:
    """Labelled combination counts nested per closed window and outlet, sorted by label."""
    counts = combinations.combination_counts(pending_rows(spark, data_dir, now), ("window_start", "outlet_id"))
    return combinations.combination_lists(counts, ("window_start", "outlet_id"))


def count_items(spark: SparkSession, data_dir: str, now: str = NOW) -> DataFrame:
    """Per closed window and outlet, one ``(shopper type, rows)`` item per shopper type."""
    counts = pending_rows(spark, data_dir, now).groupBy("window_start", "outlet_id", "shopper_type").agg(
        F.count(F.lit(1)).alias("count")
    )
    return counts.select("window_start", "outlet_id", count_item("shopper_type", "count").alias("item"))


def dominant_combination(spark: SparkSession, data_dir: str, now: str = NOW) -> DataFrame:
    """Per closed window and outlet, the most frequent combination and its share of the rows."""
    return combinations.dominant_combination(pending_rows(spark, data_dir, now))


def outlet_traffic_baseline(spark: SparkSession, data_dir: str, now: str = NOW) -> DataFrame:
    """Per closed window since the checkpoint and outlet, its transactions and the mean of the week before at that time."""
    return baselines.traffic_baseline(transactions(spark, data_dir), pending_windows(spark, data_dir, now))


def filter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per outlet and UTC month, the transactions behind every choice of values of the five attributes."""
    return filters.filter_totals(transactions(spark, data_dir), dict(COMBINATION_TAGS))


def card_mix_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per outlet and UTC day, how far its mix of card-issuing countries is from that of the week before."""
    return mixes.mix_shift(transactions(spark, data_dir), "card_issuing_country")


def latest_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run-log record a run resumes from (latest ``endTime``)."""
    return runlog.latest_checkpoint(checkpoints(spark, data_dir))


def tagged_values_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction's five attribute values tagged with their short names; null stays null."""
    names = ["cha_tag", "cur_tag", "sloc_tag", "sty_tag", "cic_tag"]
    tags = [col.alias(name) for col, name in zip(tagged_values(), names)]
    return transactions(spark, data_dir).select("txn_id", *tags)


def combination_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction's combination label in the fold form (leading comma when channel and currency are null)."""
    return transactions(spark, data_dir).select("txn_id", combination_label("fold").alias("label"))


def combination_labels_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction's combination label in the flat form (never a leading comma)."""
    return transactions(spark, data_dir).select("txn_id", combination_label("flat").alias("label"))


def iso_instants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkpoint end times as ISO-8601 UTC text, milliseconds only when non-zero."""
    return checkpoints(spark, data_dir).select("id", "endTime", iso_instant("endTime").alias("text"))


def cold_start_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each checkpoint's ``endTime`` taken as ``now``: the anchor a run without a checkpoint would use."""
    return checkpoints(spark, data_dir).select("id", cold_start_anchor("endTime").alias("anchor"))


def tumbling_windows(spark: SparkSession, data_dir: str, origin: str = GRID_ORIGIN) -> DataFrame:
    """Each transaction's windows on the grid through ``origin``; a boundary row gets two."""
    rows = windows.assign_windows(transactions(spark, data_dir), "ts", origin, HALF_HOUR, "both")
    return rows.select("txn_id", "ts", "window_start", "window_end")


def closed_windows(spark: SparkSession, data_dir: str, now: str = NOW) -> DataFrame:
    """Every window a run must process, whether or not it holds rows."""
    return windows.window_table(spark, pending_windows(spark, data_dir, now))


def skipped_rows_report(spark: SparkSession, data_dir: str, now: str = NOW) -> DataFrame:
    """Rows a run leaves out: null time, before the anchor, or after the last closed window."""
    return audits.skipped_rows(transactions(spark, data_dir), pending_windows(spark, data_dir, now))


def purge_preview(spark: SparkSession, data_dir: str, now: str = NOW) -> DataFrame:
    """Per UTC day, the stored transactions the next run's purge would delete."""
    txns = transactions(spark, data_dir)
    last = audits.last_active_window_us(txns, pending_windows(spark, data_dir, now))
    if last is None:
        return audits.purge_by_day(txns, 0).limit(0)
    return audits.purge_by_day(txns, last - RETENTION)


def result_docs_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored documents of both kinds as one row per histogram or combination item."""
    return audits.flatten_documents(spark.read.parquet(f"{data_dir}/aggregated_docs.parquet"))


def rollup_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored combination totals per outlet and window against a fresh count of the window's rows."""
    docs = spark.read.parquet(f"{data_dir}/aggregated_docs.parquet")
    return audits.reconcile_combinations(docs, transactions(spark, data_dir))


def field_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per top-level field of the exported JSON objects: documents holding it, and holding a value."""
    return documents.field_presence(spark.read.parquet(f"{data_dir}/txn_json.parquet"))


def approx_distinct_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct attribute combinations per outlet and UTC day."""
    rows = transactions(spark, data_dir).where(F.col("ts").isNotNull()).withColumn("day", utc_date("ts"))
    return combinations.approx_distinct_combinations(rows, ["outlet_id", "day"])


def approx_outlets_per_window(spark: SparkSession, data_dir: str, now: str = NOW) -> DataFrame:
    """Estimated distinct outlets per closed window since the checkpoint."""
    rows = pending_rows(spark, data_dir, now)
    # Few groups (one per window), so a 1% relative standard deviation costs little.
    return rows.groupBy("window_start").agg(
        F.approx_count_distinct("outlet_id", 0.01).cast("double").alias("outlets")
    )

