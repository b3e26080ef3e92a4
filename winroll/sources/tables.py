"""Tables on shared storage: work areas, idempotent document writes and the retention purge.

All paths are Hadoop paths, so the same code runs on a local disk, HDFS or
an object store. Jobs keep their working tables under the folder the cluster
names in ``spark.checkpoint.dir``; only a session without that setting (a
local test) gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from winroll.functions.instants import DAY, instant, micros, micros_to_iso, utc_date, utc_text_time
from winroll.sources.documents import is_json_object, json_line_time


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Only a session without that setting, such as a local test, gets a fresh
    temporary folder, registered as the context's checkpoint directory.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="winroll-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path for one run's working tables (created on first write)."""
    return f"{shared_dir(spark)}/winroll/{purpose}-{uuid.uuid4().hex[:12]}"


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hadoop_path.getFileSystem(conf), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _filesystem(spark, path)
    return bool(fs.exists(hadoop_path))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a table is a folder of part files rather than a single file; fails if there is none."""
    fs, hadoop_path = _filesystem(spark, path)
    return bool(fs.getFileStatus(hadoop_path).isDirectory())


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created earlier in the same run (a staging copy)."""
    fs, hadoop_path = _filesystem(spark, path)
    if fs.exists(hadoop_path):
        fs.delete(hadoop_path, True)


def copy_table(df: DataFrame, path: str) -> None:
    """Write a DataFrame as a new Parquet table (for working copies of a source)."""
    df.write.mode("errorifexists").parquet(path)


def write_partitions(
    df: DataFrame,
    path: str,
    partition_cols: list[str],
    spread_cols: list[str] | None = None,
    fmt: str = "parquet",
) -> None:
    """Replace exactly the partitions present in ``df``; others are left alone.

    Writing the same partitions again replaces them instead of appending
    duplicates. Rows are shuffled by the partition columns plus
    ``spread_cols`` first, so a partition is written by a few tasks rather
    than by every task. Spark splits a partition that holds much more than others.
    """
    (
        df.hint("rebalance", *map(F.col, [*partition_cols, *(spread_cols or [])]))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .format(fmt)
        .save(path)
    )


# Partition column of a transaction table stored by event day: the UTC date of
# the event time as yyyy-MM-dd text. A later batch or a purge adds a suffix, so
# that it has folders of its own; they sort with their day. Rows without a time
# get the null partition and are never purged.
EVENT_DAY = "event_day"


def store_by_event_day(
    df: DataFrame, path: str, ts_col: str | None = "_ts", fmt: str = "parquet", batch: str | None = None,
    time: Column | None = None, options: Mapping[str, str] | None = None,
) -> None:
    """Write transactions partitioned by the UTC day of ``ts_col`` (or of the expression ``time``).

    Without ``batch`` this creates a new table. With one (letters and digits) it adds rows to a table, in
    folders of that batch alone: the same batch written again replaces its rows, and a purge that runs
    meanwhile cannot touch them.

    Rows are range-partitioned by time first, so each task writes a few
    consecutive days and a busy day is split across tasks. Rows of one time,
    or without any, are spread by their other values.
    """
    at = F.col(ts_col) if time is None else time
    day = utc_date(at).cast("string")
    spread = df.repartitionByRange(at, F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]))
    dated = spread.withColumn(EVENT_DAY, day if batch is None else F.concat(day, F.lit(f"-{batch}")))
    if batch is not None:  # rows without a time have no day that could tell batches apart
        dated = dated.withColumn(EVENT_DAY, F.coalesce(EVENT_DAY, F.lit(f"none-{batch}")))
    writer = dated.write.options(**dict(options or {})).partitionBy(EVENT_DAY).format(fmt)
    if batch is not None:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.save(path)


def store_export(
    lines: DataFrame, path: str, quarantine_path: str, options: Mapping[str, str] | None = None, doc_col: str = "doc", batch: str | None = None
) -> None:
    """Take exported documents into a JSON Lines source stored by event day; other lines go to a quarantine table.

    Each document is stored as its own text, so it keeps every field, unknown ones too. Lines that are not one
    JSON object are written with all their columns. ``batch`` adds to an existing source (see
    :func:`store_by_event_day`). ``options`` are the writer's.
    """
    sound = is_json_object(F.col(doc_col))
    docs = lines.where(sound).select(F.translate(doc_col, "\r\n", "  ").alias("value"))  # line breaks between tokens would end the line
    store_by_event_day(docs, path, fmt="text", batch=batch, time=json_line_time(F.col("value"), "_ts", options), options=options)
    rejected = lines.where(~sound).write.mode("overwrite" if batch is None else "append")
    rejected.options(**dict(options or {})).parquet(quarantine_path)


def event_day_range(df: DataFrame, first_us: int | None, last_us: int | None) -> DataFrame:
    """Prune a table stored by event day to the days holding ``[first, last]``; other tables pass through."""
    if EVENT_DAY not in df.columns:
        return df
    day = F.col(EVENT_DAY).cast("string")
    if first_us is not None:
        df = df.where(day >= F.lit(day_text(first_us)))
    if last_us is not None:
        df = df.where(day < F.lit(day_text(last_us + DAY)))
    return df


def _successor(folder: str) -> str:
    """The folder that takes the rows a purge keeps of ``folder``: 2025-03-15, 2025-03-15~1, 2025-03-15~2 ..."""
    name, mark, number = folder.rpartition("~")
    return f"{name}~{int(number) + 1}" if mark else f"{folder}~1"


def purge_expired(
    spark: SparkSession,
    path: str,
    cutoff_us: int,
    ts_col: str = "_ts",
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
    parallel_jobs: int = 8,
) -> bool:
    """Delete rows with ``ts_col <= cutoff`` from a table stored by event day; rows without a time stay.

    Only folders of expired days that hold an expired row are touched. One that holds nothing else is
    emptied without being read again. Otherwise the rows that stay are first written to a new folder (see
    :func:`_successor`), and only then is the old one emptied. So a crash at any point loses nothing. If
    it leaves rows in both folders, the next purge takes the old one for true and writes the new one again.
    Batches added meanwhile have folders of their own (see :func:`store_by_event_day`) and are safe.

    Every stored column or JSON field stays, also those found in only some files. Returns whether anything
    was deleted. A table that is not stored by event day, or in another format than Parquet or JSON Lines,
    cannot be purged without rewriting it whole and is refused. ``options`` are used by every read and write.
    """
    if fmt not in ("parquet", "json"):
        raise ValueError(f"cannot purge a source in format {fmt!r}")
    options = dict(options or {})
    text = fmt == "json"  # handled as text, which keeps every field

    def table(folder: str, merge: bool = False) -> DataFrame:
        reader = spark.read.options(**options)
        return reader.text(folder) if text else (reader.option("mergeSchema", "true") if merge else reader.schema(times)).parquet(folder)

    times = T.StructType([T.StructField(ts_col, T.TimestampType())])
    time = json_line_time(F.col("value"), ts_col, options) if text else F.col(ts_col)
    rows = table(path)
    if EVENT_DAY not in rows.columns:
        raise ValueError(f"cannot purge {path}: it is not stored by event day")
    # The partition filter keeps later days out of the scan. A row of figures per folder of an expired day.
    folder, expired = F.col(EVENT_DAY).cast("string"), time <= instant(cutoff_us)
    figures = event_day_range(rows, None, cutoff_us).groupBy(folder.alias("folder")).agg(F.count(F.lit(1)), F.count_if(expired))
    held = {name: (total, gone) for name, total, gone in figures.collect()}
    leftovers = {_successor(name) for name in held} & held.keys()

    def purge_folder(name: str) -> None:
        total, gone = held[name]
        source = f"{path}/{EVENT_DAY}={name}"
        stored = table(source, merge=True)
        if gone < total or _successor(name) in leftovers:
            kept = stored.where(~F.coalesce(expired, F.lit(False)))
            writer = kept.write.options(**options).mode("overwrite")
            writer.format("text" if text else fmt).save(f"{path}/{EVENT_DAY}={_successor(name)}")
        nothing = spark.createDataFrame([], stored.schema)
        nothing.write.options(**options).mode("overwrite").format("text" if text else fmt).save(source)

    due = [name for name, (_, gone) in held.items() if name not in leftovers and (gone or _successor(name) in leftovers)]
    # Folders are independent; they are purged by concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=max(1, min(parallel_jobs, len(due)))) as pool:
        list(pool.map(purge_folder, due))
    return bool(due)


# Columns of a window-partitioned document table: the window start in epoch
# microseconds (a data column, for exact selection) and its UTC day (the
# partition column, about 48 half-hour windows per partition).
WINDOW_US = "window_us"
WINDOW_DAY = "window_day"
# Folder of a document table that one run or backfill wrote.
RUN = "run"


def with_window_columns(docs: DataFrame, start_col: str = "startTime") -> DataFrame:
    """Add the window columns of documents whose window start is ISO text in ``start_col``."""
    start = utc_text_time(F.col(start_col))
    return docs.withColumn(WINDOW_US, micros(start)).withColumn(WINDOW_DAY, utc_date(start).cast("string"))


def day_text(us: int) -> str:
    return micros_to_iso(us // DAY * DAY)[:10]


def _day_filter(first_us: int | None, last_start_us: int | None):
    day = F.col(WINDOW_DAY).cast("string")
    cond = F.lit(True)
    if first_us is not None:
        cond = cond & (day >= F.lit(day_text(first_us)))
        cond = cond & (F.col(WINDOW_US) >= F.lit(first_us))
    if last_start_us is not None:
        cond = cond & (day <= F.lit(day_text(last_start_us)))
        cond = cond & (F.col(WINDOW_US) <= F.lit(last_start_us))
    return cond


def read_windows(
    spark: SparkSession,
    path: str,
    first_us: int | None = None,
    last_start_us: int | None = None,
    schema: T.StructType | None = None,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Documents of a window-partitioned table, optionally only windows starting in ``[first, last_start]``.

    With ``schema`` (the documents' schema including the window columns) the
    table is read without inference, so a table written by runs that found
    no rows reads as empty. The day condition prunes partitions; the exact
    condition is on the window start.
    """
    reader = spark.read.options(**dict(options or {}))
    reader = reader.schema(schema) if schema is not None else reader
    return reader.format(fmt).load(path).where(_day_filter(first_us, last_start_us))


def write_run(
    docs: DataFrame,
    path: str,
    run: str,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> None:
    """Write the documents of one run into its own folder of the table, by window day.

    ``docs`` must carry the window columns. Files of other runs are not
    touched. Writing the same run again replaces whatever an earlier attempt
    left, so a retry after a crash neither loses nor repeats documents. The
    documents count once the run is committed (see :func:`committed`).
    """
    writer = docs.hint("rebalance", F.col(WINDOW_DAY), F.col(WINDOW_US)).write.options(**dict(options or {}))
    writer = writer.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(WINDOW_DAY)
    writer.format(fmt).save(f"{path}/{RUN}={run}")


def _replacements_path(path: str) -> str:
    return f"{path}/_replacements"  # readers of the table skip names that begin with an underscore


REPLACEMENT_SCHEMA = "run string, replaced_run string, window_day string"


def committed(spark: SparkSession, stored: DataFrame, path: str, end_us: int | None) -> DataFrame:
    """Documents of the table at ``path`` that count: those of committed runs that nothing has replaced.

    A job's run is named for its anchor and counts once the run log's latest ``endTime`` (``end_us``) lies
    behind it. Other runs count from the moment the table's list of replacements names them, and the
    folders that they replace stop counting at the same moment. Both follow from partition columns alone.
    The list has one row per replaced folder, like the listing of the table that Spark itself holds.
    """
    replacements = []
    if path_exists(spark, _replacements_path(path)):
        replacements = spark.read.schema(REPLACEMENT_SCHEMA).parquet(_replacements_path(path)).distinct().collect()
    run, day = F.col(RUN).cast("string"), F.col(WINDOW_DAY).cast("string")
    counts = run.isin(sorted({r["run"] for r in replacements}))
    if end_us is not None:
        counts = counts | F.coalesce(run.try_cast("long") < F.lit(end_us), F.lit(False))
    replaced = sorted({f"{r['replaced_run']}/{r['window_day']}" for r in replacements if r["replaced_run"] is not None})
    return stored.where(counts & ~F.concat_ws("/", run, day).isin(replaced))


def read_committed(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    end_us: int | None = None,
    first_us: int | None = None,
    last_start_us: int | None = None,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Like :func:`read_windows`, for a table written in runs, without documents that do not count."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    schema_with_run = T.StructType([*schema.fields, T.StructField(RUN, T.StringType())])
    stored = read_windows(spark, path, first_us, last_start_us, schema_with_run, fmt, options)
    return committed(spark, stored, path, end_us).select(schema.fieldNames())


def replace_documents(
    spark: SparkSession,
    docs: DataFrame,
    path: str,
    windows: tuple[int, int] | None = None,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
    end_us: int | None = None,
    parallel_jobs: int = 8,
) -> str:
    """Put ``docs`` in the place of stored documents; returns the name of the run that holds them.

    With ``windows`` they become the complete content of the windows starting in ``[first, last]``. Without,
    each replaces the documents of its own window and outlet, and all others stay. ``end_us`` is the latest
    ``endTime`` of the run log that belongs to the table.

    The documents are written as a run of their own. What the folders they replace hold of other documents
    is copied to a second run. Then one small file in the list of replacements makes both count and the
    replaced folders not, all at once, so readers see the old or the new documents but never a mixture.
    Last, the replaced folders are emptied. After a crash before that they only take up space.
    """
    options = dict(options or {})
    run, rest = uuid.uuid4().hex, uuid.uuid4().hex
    write_run(docs, path, run, fmt, options)
    schema = T.StructType([*docs.schema.fields, T.StructField(RUN, T.StringType())])
    stored = committed(spark, read_windows(spark, path, None, None, schema, fmt, options), path, end_us)
    if windows is not None:
        stored = stored.where(F.col(WINDOW_DAY).between(day_text(windows[0]), day_text(windows[1])))
        outdated = F.col(WINDOW_US).between(*windows)
        stale, others = stored.where(outdated), stored.where(~outdated)
    else:
        written = spark.read.options(**options).schema(docs.schema).format(fmt).load(f"{path}/{RUN}={run}")
        keys = written.select(F.col(WINDOW_US).alias("_us"), F.col("outletId").alias("_outlet"), F.col(WINDOW_DAY).alias("_day")).distinct()
        same = (F.col(WINDOW_DAY) == F.col("_day")) & (F.col(WINDOW_US) == F.col("_us")) & F.col("outletId").eqNullSafe(F.col("_outlet"))
        stale, others = stored.join(keys, same, "left_semi"), stored.join(keys, same, "left_anti")
    held = stale.select(RUN, WINDOW_DAY).distinct()
    replaced = [tuple(row) for row in held.collect()]  # one value per folder
    if replaced:
        folders = F.concat_ws("/", RUN, WINDOW_DAY).isin([f"{r}/{d}" for r, d in replaced])
        write_run(others.where(folders).select(docs.columns), path, rest, fmt, options)
    entries = [(run, None, None), *((rest, *folder) for folder in replaced)]
    spark.createDataFrame(entries, REPLACEMENT_SCHEMA).coalesce(1).write.mode("append").parquet(_replacements_path(path))
    empty = spark.createDataFrame([], T.StructType([f for f in docs.schema.fields if f.name != WINDOW_DAY]))

    def clear(folder: tuple[str, str]) -> None:
        empty.write.options(**options).mode("overwrite").format(fmt).save(f"{path}/{RUN}={folder[0]}/{WINDOW_DAY}={folder[1]}")

    with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
        list(pool.map(clear, replaced))
    return run
