"""Taking a transaction feed into a stored table: each order once, codes in their listed spelling.

The feed is read with Structured Streaming. A redelivered order can come any time later, so the stored table
itself is the memory of the orders taken: it needs no state that grows in the executors, and no time after which
an order is forgotten. Rows are stored under the micro-batch that took them. A batch that runs again after a
failure looks at earlier batches only and replaces its own rows, so none is lost or repeated.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from winroll.operators.validation import CODE_CHECKS
from winroll.sources.tables import is_folder, new_work_dir, path_exists, write_partitions

FEED_SCHEMA = T.StructType(
    [T.StructField("seq", T.LongType()), T.StructField("received", T.TimestampType()), T.StructField("_id", T.StringType())]
    + [T.StructField("_ts", T.TimestampType())]
    + [T.StructField(name, T.StringType()) for name in ("or", "cur", "cha", "sloc", "cic", "sty")]
)
# Partition column of the stored table: the micro-batch that took the rows in.
TAKEN_BY = "taken_by"


def _spelling(code: Column) -> Column:
    """What spellings of one code have in common: no outer spaces, ASCII letters in upper case."""
    return F.translate(F.trim(code), ascii_lowercase, ascii_uppercase)


def listed_codes(txns: DataFrame, code_lists: DataFrame, fields: Sequence[tuple[str, str]] = CODE_CHECKS) -> DataFrame:
    """Replace each coded field by the code of its list that it spells; values that spell none stay as they are.

    If codes of one list differ in their spelling only, the smallest is taken.
    """
    codes = code_lists.where(F.col("code").isNotNull()).groupBy("list_name", _spelling(F.col("code")).alias("spelling")).agg(F.min("code").alias("code"))
    found = txns
    for field, name in fields:
        listed = codes.where(F.col("list_name") == name).select(F.col("spelling").alias(f"_as_{field}"), F.col("code").alias(f"_code_{field}"))
        found = found.join(listed, _spelling(F.col(f"`{field}`")) == F.col(f"_as_{field}"), "left")
    spelled = {field: F.coalesce(f"_code_{field}", F.col(f"`{field}`")).alias(field) for field, _ in fields}
    return found.select([spelled.get(c, F.col(f"`{c}`")) for c in txns.columns])


def first_deliveries(feed: DataFrame) -> DataFrame:
    """The delivery of each order (``_id``) that was received first. Rows without an id all stay."""
    unnamed = F.when(F.col("_id").isNull(), F.col("seq"))  # a group of its own for each, spread over tasks
    turn = F.row_number().over(Window.partitionBy("_id", unnamed).orderBy("received", "seq"))
    return feed.withColumn("_turn", turn).where(F.col("_turn") == 1).drop("_turn")


@dataclass
class FeedIntake:
    """A stream from the Parquet files of ``source_path`` to the table at ``table_path``.

    Files are taken in the order in which they were written, and the rows that one batch finds in the order of
    receipt. ``code_lists_path`` holds the listed codes, which are read for every batch. Table and
    ``checkpoint_path`` belong together: use both again, or neither.
    """

    source_path: str
    table_path: str
    checkpoint_path: str
    code_lists_path: str
    file_glob: str | None = None
    max_files_per_trigger: int | None = None

    def start(self, spark: SparkSession, available_now: bool = True) -> StreamingQuery:
        """Start the stream; with ``available_now`` it stops once the current files are taken in."""
        reader = spark.readStream.schema(FEED_SCHEMA)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(self.max_files_per_trigger))
        if self.file_glob:
            reader = reader.option("pathGlobFilter", self.file_glob)
        writer = reader.parquet(self.source_path).writeStream.foreachBatch(self.take_in).option("checkpointLocation", self.checkpoint_path)
        return (writer.trigger(availableNow=True) if available_now else writer).start()

    def take_in(self, batch: DataFrame, batch_id: int) -> None:
        """Append the orders of a batch that no earlier batch has taken."""
        spark = batch.sparkSession
        new = first_deliveries(batch)
        if path_exists(spark, self.table_path):
            earlier = self._stored(spark).where(F.col(TAKEN_BY) < batch_id).select("_id")
            # The stored ids are matched with the batch's few first, so that the large table is not shuffled.
            again = earlier.join(batch.select("_id"), "_id", "left_semi")
            new = new.join(again, "_id", "left_anti")
        taken = listed_codes(new.select(FEED_SCHEMA.names), spark.read.parquet(self.code_lists_path))
        write_partitions(taken.withColumn(TAKEN_BY, F.lit(batch_id)), self.table_path, [TAKEN_BY], ["seq"])

    def _stored(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(T.StructType([*FEED_SCHEMA.fields, T.StructField(TAKEN_BY, T.LongType())])).parquet(self.table_path)

    def transactions(self, spark: SparkSession) -> DataFrame:
        """The transactions taken in so far."""
        if not path_exists(spark, self.table_path):
            return spark.createDataFrame([], FEED_SCHEMA)
        return self._stored(spark).select(FEED_SCHEMA.names)


def feed_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transaction feed (``txn_feed``) streamed into a stored table; its rows once the feed ends."""
    work = new_work_dir(spark, "feed-intake")
    table = f"{data_dir}/txn_feed.parquet"
    source, glob = (table, None) if is_folder(spark, table) else (data_dir, "txn_feed.parquet")
    intake = FeedIntake(source, f"{work}/transactions", f"{work}/checkpoint", f"{data_dir}/code_lists.parquet", glob)
    intake.start(spark).awaitTermination()
    return intake.transactions(spark)
