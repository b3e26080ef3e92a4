"""The combination rollup on a stream of transactions.

The stream is read with Structured Streaming and processed in micro-batches
by ``foreachBatch``. Windows lie on a fixed grid (UTC half hours by default)
and are closed at both ends, as in the batch rollup. Each micro-batch ``b``:

1. takes the watermark ``W_b`` = latest event time of all earlier batches
   minus the allowed delay;
2. assigns its rows to windows; a row whose window already ended at or
   before ``W_b`` is *late*: it is written to the late-row table instead of
   being counted, so the report of discarded rows is exact;
3. appends its partial counts per window, outlet and combination,
   partitioned by window day and batch so that finalising reads only the
   days it closes;
4. finalises the windows that end in ``(W_b, W_{b+1}]`` by summing their
   partial counts into documents, appended once under the batch's id;
5. records its progress last.

Every table is keyed by batch id (and window day) and written with dynamic
partition overwrite, so when Spark replays a batch after a failure or a
restart it replaces its own output: no document is lost or repeated, and the
document table is append-only. When a
bounded feed has ended, :meth:`RollupStream.finish` finalises the windows
still open. A document is never changed after it is written; rows arriving
for a finalised window are reported as late.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from winroll.functions.instants import HOUR, instant, micros, utc_date
from winroll.functions.items import ITEMS
from winroll.operators.combinations import WINDOW_OUTLET
from winroll.operators.counted import documents_of_counts
from winroll.operators.facets import DOCUMENT_KEYS
from winroll.operators.windows import HALF_HOUR, assign_windows
from winroll.sources.schema import DIMENSIONS, STORED_SCHEMA, TRANSACTION_SCHEMA, field_mapping
from winroll.sources.tables import (
    WINDOW_DAY,
    day_text,
    is_folder,
    new_work_dir,
    path_exists,
    read_windows,
    with_window_columns,
    write_partitions,
)

# Partition column of stored stream documents: the micro-batch that finalised
# them; a negative one for windows closed when the feed ended.
EMITTED_BY = "emitted_by"

_STAMP = [
    T.StructField("outletId", T.StringType()),
    T.StructField("startTime", T.StringType()),
    T.StructField("endTime", T.StringType()),
]
ENTRY = T.StructType(
    [
        T.StructField("currency", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("shopperLocations", ITEMS),
        T.StructField("cardIssuingCountries", ITEMS),
        T.StructField("shopperTypes", ITEMS),
    ]
)
# Partial counts that one task nests into facet documents, from the first step to the last.
COUNTS_PER_TASK = 200_000

DOCUMENT_SCHEMAS = {
    "combination": T.StructType(_STAMP + [T.StructField("filters", ITEMS)]),
    "facet": T.StructType(_STAMP + [T.StructField("paymentTransactions", T.ArrayType(ENTRY))]),
}


@dataclass
class RollupStream:
    """A streaming rollup writing to tables under ``state_dir``.

    ``kind`` is ``'combination'`` or ``'facet'``. Both are built from the same
    partial counts per window, outlet and combination: facet histograms are
    marginals of the combination counts. With ``delay_us=None`` (a bounded
    feed) no row is late and all windows close in :meth:`finish`.
    ``file_glob`` picks files of the source folder by name.
    """

    source_path: str
    state_dir: str
    delay_us: int | None = HOUR
    width_us: int = HALF_HOUR
    origin: int | str = 0
    max_files_per_trigger: int | None = None
    kind: str = "combination"
    null_keys: str = "split"
    file_glob: str | None = None

    def __post_init__(self) -> None:
        if self.kind not in DOCUMENT_SCHEMAS:
            raise ValueError(f"unknown rollup kind {self.kind!r}; use 'combination' or 'facet'")

    @property
    def documents_path(self) -> str:
        return f"{self.state_dir}/documents"

    @property
    def late_path(self) -> str:
        return f"{self.state_dir}/late_rows"

    @property
    def partials_path(self) -> str:
        return f"{self.state_dir}/partials"

    @property
    def progress_path(self) -> str:
        return f"{self.state_dir}/progress"

    @property
    def checkpoint_path(self) -> str:
        return f"{self.state_dir}/checkpoint"

    # -- streaming ----------------------------------------------------------

    def source(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.schema(STORED_SCHEMA)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(self.max_files_per_trigger))
        if self.file_glob:
            reader = reader.option("pathGlobFilter", self.file_glob)
        return field_mapping(reader.parquet(self.source_path))

    def start(self, spark: SparkSession, available_now: bool = True):
        """Start the streaming query; with ``available_now`` it stops once the current input is processed."""
        writer = self.source(spark).writeStream.foreachBatch(self.process_batch).option(
            "checkpointLocation", self.checkpoint_path
        )
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before, watermark = self._progress_before(spark, batch_id)
        if watermark is not None:  # a second read of the batch; it is not kept in storage
            late = self._windowed(batch, batch_id).where(micros("window_end") <= F.lit(watermark))
            late = late.withColumn("watermark", instant(watermark))
            write_partitions(late, self.late_path, ["batch_id"], ["outlet_id", "ts"])
        in_time = self._windowed(batch, batch_id)
        if watermark is not None:
            in_time = in_time.where(micros("window_end") > F.lit(watermark))
        partials = (
            in_time.groupBy("batch_id", *WINDOW_OUTLET, *DIMENSIONS)
            .agg(F.count(F.lit(1)).alias("count"), F.max(micros("ts")).alias("latest_us"))
            .withColumn(WINDOW_DAY, utc_date("window_start").cast("string"))
        )
        write_partitions(partials, self.partials_path, [WINDOW_DAY, "batch_id"])
        # Read from the small partial counts instead of the batch. Late rows cannot be its latest.
        own = spark.read.schema(PARTIAL_SCHEMA).parquet(self.partials_path).where(F.col("batch_id") == batch_id)
        batch_max = own.agg(F.max("latest_us")).first()[0]
        seen = [v for v in (before, batch_max) if v is not None]
        latest = max(seen) if seen else None
        closed = watermark
        if latest is not None and self.delay_us is not None:
            closed = max(latest - self.delay_us, latest - self.delay_us if watermark is None else watermark)
            self._finalise(spark, watermark, closed, batch_id)
        self._record(spark, batch_id, latest, closed)

    def _windowed(self, batch: DataFrame, batch_id: int) -> DataFrame:
        return assign_windows(batch, "ts", self.origin, self.width_us, "both").withColumn("batch_id", F.lit(batch_id))

    # -- state -----------------------------------------------------------------

    def _record(self, spark: SparkSession, batch_id: int, latest_us: int | None, closed_us: int | None) -> None:
        """Note the latest event time seen and the time up to which windows are final."""
        progress = spark.createDataFrame([(latest_us, closed_us, batch_id)], PROGRESS_SCHEMA)
        write_partitions(progress, self.progress_path, ["batch_id"])

    def _progress_before(self, spark: SparkSession, batch_id: int | None = None) -> tuple[int | None, int | None]:
        """Latest event time, and end of the final windows, before a batch (or after all of them).

        The record of :meth:`finish` after batch ``b`` has the id ``-b - 1``.
        """
        if not path_exists(spark, self.progress_path):
            return None, None
        progress = spark.read.schema(PROGRESS_SCHEMA).parquet(self.progress_path)
        after = F.when(F.col("batch_id") < 0, -F.col("batch_id") - 1).otherwise(F.col("batch_id"))
        if batch_id is not None:
            progress = progress.where(after < batch_id)
        return tuple(progress.agg(F.max("latest_us"), F.max("closed_us")).first())

    def _finalise(self, spark: SparkSession, after_us: int | None, through_us: int | None, emitted_by: int) -> None:
        """Append documents of the windows ending in ``(after, through]`` (open bounds when None).

        Documents are stored under the batch that finalised them; rewriting
        that batch's partitions on a replay replaces exactly what it wrote.
        """
        if not path_exists(spark, self.partials_path):
            return
        partials = spark.read.schema(PARTIAL_SCHEMA).parquet(self.partials_path)
        day = F.col(WINDOW_DAY)
        end_us = micros("window_end")
        if after_us is not None:
            partials = partials.where(day >= F.lit(day_text(after_us - self.width_us)))
            partials = partials.where(end_us > F.lit(after_us))
        if through_us is not None:
            partials = partials.where(day <= F.lit(day_text(through_us)))
            partials = partials.where(end_us <= F.lit(through_us))
        docs = with_window_columns(self._documents_of(partials)).withColumn(EMITTED_BY, F.lit(emitted_by))
        write_partitions(docs, self.documents_path, [WINDOW_DAY, EMITTED_BY])

    def _documents_of(self, partials: DataFrame) -> DataFrame:
        if self.kind == "facet":  # its histograms add up the counts of all batches themselves
            by_document = partials.repartition(partials.count() // COUNTS_PER_TASK + 1, *DOCUMENT_KEYS)
            return documents_of_counts(by_document, self.kind, self.null_keys)
        counts = partials.groupBy(*WINDOW_OUTLET, *DIMENSIONS).agg(F.sum("count").cast("long").alias("count"))
        return documents_of_counts(counts, self.kind, self.null_keys)

    def watermark_us(self, spark: SparkSession) -> int | None:
        """The watermark after the last processed batch: windows that end by then are final."""
        return self._progress_before(spark)[1]

    def finish(self, spark: SparkSession) -> None:
        """The feed has ended: finalise every window still open and record it.

        Rows that arrive later for one of these windows are late.
        """
        if not path_exists(spark, self.progress_path):
            return
        progress = spark.read.schema(PROGRESS_SCHEMA).parquet(self.progress_path)
        last = progress.agg(F.max("batch_id")).first()[0]
        # The windows that a finish after the same batch closed before are written again.
        latest, closed = self._closed_by_batches(spark, last)
        self._finalise(spark, closed, None, -last - 1)
        if latest is not None:
            self._record(spark, -last - 1, latest, max(latest + self.width_us, closed or 0))

    def _closed_by_batches(self, spark: SparkSession, last: int) -> tuple[int | None, int | None]:
        """Progress up to batch ``last``, without a finish after that very batch."""
        progress = spark.read.schema(PROGRESS_SCHEMA).parquet(self.progress_path).where(F.col("batch_id") != -last - 1)
        return tuple(progress.agg(F.max("latest_us"), F.max("closed_us")).first())

    # -- results -----------------------------------------------------------------

    def documents(self, spark: SparkSession) -> DataFrame:
        doc_schema = DOCUMENT_SCHEMAS[self.kind]
        if not path_exists(spark, self.documents_path):
            return spark.createDataFrame([], doc_schema)
        schema = with_window_columns(spark.createDataFrame([], doc_schema)).schema
        schema = schema.add(T.StructField(EMITTED_BY, T.LongType()))
        return read_windows(spark, self.documents_path, schema=schema).select(doc_schema.fieldNames())

    def late_rows(self, spark: SparkSession) -> DataFrame:
        if not path_exists(spark, self.late_path):
            return spark.createDataFrame([], LATE_SCHEMA)
        return spark.read.schema(LATE_SCHEMA).parquet(self.late_path).select(LATE_SCHEMA.fieldNames())


PROGRESS_SCHEMA = "latest_us long, closed_us long, batch_id long"

PARTIAL_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.LongType())]
    + [T.StructField(name, T.TimestampType()) for name in ("window_start", "window_end")]
    + [T.StructField(name, T.StringType()) for name in ("outlet_id", *DIMENSIONS)]
    + [T.StructField(name, T.LongType()) for name in ("count", "latest_us")]
    + [T.StructField(WINDOW_DAY, T.StringType())]
)

LATE_SCHEMA = T.StructType(
    TRANSACTION_SCHEMA.fields
    + [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("watermark", T.TimestampType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def _stored_feed(spark: SparkSession, data_dir: str, state_dir: str, kind: str) -> RollupStream:
    """The stored transactions as a bounded feed, read where they lie.

    A stream reads folders only: a table of part files is one, a single file is picked from its folder by name.
    """
    table = "txn_docs.parquet"
    if is_folder(spark, f"{data_dir}/{table}"):
        return RollupStream(f"{data_dir}/{table}", state_dir, delay_us=None, kind=kind)
    return RollupStream(data_dir, state_dir, delay_us=None, kind=kind, file_glob=table)


def combination_rollup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored transactions streamed through the rollup; every final document once the feed ends."""
    stream = _stored_feed(spark, data_dir, new_work_dir(spark, "stream"), "combination")
    stream.start(spark).awaitTermination()
    stream.finish(spark)
    return stream.documents(spark)


def facet_rollup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored transactions streamed through the facet rollup; every final document once the feed ends."""
    stream = _stored_feed(spark, data_dir, new_work_dir(spark, "facet-stream"), "facet")
    stream.start(spark).awaitTermination()
    stream.finish(spark)
    return stream.documents(spark)


def stream_late_row_drops(spark: SparkSession, data_dir: str, batches: int = 8, delay_us: int = HOUR) -> DataFrame:
    """Rows of the transaction feed that the streaming rollup discards for arriving behind its watermark.

    The feed (``txn_feed``) is delivered to a folder in the order of receipt, in ``batches`` deliveries over
    equal spans of time, and streamed from there. Each delivery is one micro-batch.
    """
    work = new_work_dir(spark, "stream-late")
    feed = spark.read.parquet(f"{data_dir}/txn_feed.parquet")
    received = micros("received")
    first, last = feed.agg(F.min(received), F.max(received)).first()
    if first is None:
        return spark.createDataFrame([], LATE_SCHEMA)
    span = (last - first) // batches + 1
    files = spark.sparkContext.defaultParallelism
    for start in range(first, last + 1, span):
        delivery = feed.where(F.col("received") >= instant(start)).where(F.col("received") < instant(start + span))
        delivery.repartition(files).write.mode("append").parquet(f"{work}/feed")
    stream = RollupStream(f"{work}/feed", f"{work}/state", delay_us=delay_us, max_files_per_trigger=files)
    stream.start(spark).awaitTermination()
    return stream.late_rows(spark)


def watermark_counts(
    transactions: DataFrame, delay: str = "1 hour", width: str = "30 minutes", width_us: int = HALF_HOUR
) -> DataFrame:
    """Final per-window combination counts from Structured Streaming's own state and watermark.

    ``transactions`` is a streaming DataFrame under logical names. Windows lie
    on the UTC grid of ``width`` and are closed at both ends: a row exactly on
    a boundary also goes in as a copy one microsecond earlier, which the
    half-open ``window()`` places in the previous window. In append mode a
    window's counts are emitted once, when the watermark (latest event time
    minus ``delay``) passes its end; rows behind the watermark are dropped by
    Spark (counted in the query's progress, not reported row by row — use
    :class:`RollupStream` for that and for closing windows when a bounded
    feed ends).
    """
    us = micros("ts")
    copies = F.when(
        F.pmod(us, F.lit(width_us)) == 0, F.array(F.col("ts"), F.timestamp_micros(us - F.lit(1)))
    ).otherwise(F.array(F.col("ts")))
    rows = transactions.where(F.col("ts").isNotNull()).withColumn("event_ts", F.explode(copies))
    counts = (
        rows.withWatermark("event_ts", delay)
        .groupBy(F.window("event_ts", width).alias("window"), "outlet_id", *DIMENSIONS)
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return counts.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "outlet_id",
        *DIMENSIONS,
        "count",
    )


def start_watermark_rollup(
    transactions: DataFrame,
    documents_path: str,
    checkpoint_path: str,
    delay: str = "1 hour",
    kind: str = "combination",
    available_now: bool = False,
):
    """Stream final documents built from :func:`watermark_counts` into a window-partitioned table.

    Every count of a window is emitted in the same micro-batch, so each batch
    nests its counts into complete documents; documents are stored under the
    emitting batch, which makes a replayed batch replace its own output.
    """
    if kind not in DOCUMENT_SCHEMAS:
        raise ValueError(f"unknown rollup kind {kind!r}; use 'combination' or 'facet'")

    def write_batch(counts: DataFrame, batch_id: int) -> None:
        docs = with_window_columns(documents_of_counts(counts, kind)).withColumn(EMITTED_BY, F.lit(batch_id))
        write_partitions(docs, documents_path, [WINDOW_DAY, EMITTED_BY])

    writer = (
        watermark_counts(transactions, delay)
        .writeStream.outputMode("append")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_path)
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()
