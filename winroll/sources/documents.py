"""Reading transaction documents: stored tables and exported JSON lines.

Stored documents are read with an explicit schema through any Spark data
source (Parquet by default, JSON Lines, or a document-database connector when
one is installed), so Catalyst can push the time filter and the column
projection into the scan.

Exported JSON lines are parsed with ``from_json`` against an explicit schema.
A line counts as a document only when it is a JSON object;
``json_object_keys`` is null for empty, truncated and non-object lines, which
go to quarantine instead. The event time of an export comes in three shapes,
``{"$date": ISO}``, ``{"$date": {"$numberLong": epoch-ms}}`` or plain ISO
text; anything else yields a null time.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from winroll.functions.instants import instant, to_micros, utc_text_time
from winroll.sources.schema import STORED_SCHEMA, STORED_TO_LOGICAL, field_mapping


def read_documents(
    spark: SparkSession,
    path: str | None = None,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
    schema: T.StructType | None = STORED_SCHEMA,
) -> DataFrame:
    """Stored transaction documents under their stored names, with an explicit schema.

    ``path`` may be omitted for sources addressed by options alone (such as a
    database collection). Fields missing from the source read as nulls. Pass
    ``schema=None`` to let the source infer one instead (then conform the
    result with :func:`winroll.sources.schema.field_mapping`).

    JSON Lines (``fmt="json"``) are read like exports (:func:`parse_export_lines`): the event time may come in
    each of their shapes, and lines that are not one JSON object give rows of nulls.
    """
    if fmt == "json" and schema is not None:
        lines = spark.read.options(**dict(options or {})).text(path)
        texts = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
        found = lines.withColumn("_doc", F.when(is_json_object(F.col("value")), F.from_json("value", texts)))
        times = {f.name: json_line_time(F.col("value"), f.name, options) for f in schema.fields if isinstance(f.dataType, T.TimestampType)}
        fields = [times.get(f.name, F.col("_doc")[f.name].cast(f.dataType)).alias(f.name) for f in schema.fields]
        return found.select(*fields, *[c for c in lines.columns if c != "value"])
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if options:
        reader = reader.options(**dict(options))
    return reader.load(path) if path is not None else reader.load()


def document_scan(
    spark: SparkSession,
    path: str | None,
    start: int | str | None = None,
    end: int | str | None = None,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Transactions under logical names whose event time lies in ``[start, end]``.

    Both bounds are inclusive and optional. The filter is on the raw stored
    timestamp so that it reaches the scan as a pushed filter.
    """
    docs = read_documents(spark, path, fmt, options)
    if start is not None:
        docs = docs.where(F.col("_ts") >= instant(to_micros(start)))
    if end is not None:
        docs = docs.where(F.col("_ts") <= instant(to_micros(end)))
    return field_mapping(docs)


EXPORT_FIELDS = tuple(STORED_TO_LOGICAL)
# Every exported field is read as text; nested values such as {"$date": ...}
# arrive as their JSON text and are decoded below.
EXPORT_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in EXPORT_FIELDS])

LOADED_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("txn_id", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("outlet_id", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("shopper_location", T.StringType()),
        T.StructField("card_issuing_country", T.StringType()),
        T.StructField("shopper_type", T.StringType()),
    ]
)

_DATE_SCHEMA = T.StructType([T.StructField("$date", T.StringType())])
_LONG_SCHEMA = T.StructType([T.StructField("$numberLong", T.StringType())])


_STRICT = {"allowSingleQuotes": "false"}


def _alone(doc: Column) -> Column:
    """True when nothing follows the first JSON value of the text."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), doc, F.lit("]"))) == 1, F.lit(False))


def is_json_object(doc: Column) -> Column:
    """True when the text is one well-formed JSON object and nothing else."""
    broken = F.from_json(doc, "_corrupt_record string", _STRICT)["_corrupt_record"]
    return F.coalesce(doc.rlike(r"^[ \t\r\n]*\{") & broken.isNull(), F.lit(False)) & _alone(doc)


def export_time(raw: Column) -> Column:
    """Event time of an exported ``_ts`` value given as JSON text, or null."""
    is_object = F.ltrim(raw).startswith("{")
    date_value = F.from_json(raw, _DATE_SCHEMA)["$date"]
    date_is_object = F.ltrim(date_value).startswith("{")
    epoch_ms = F.from_json(date_value, _LONG_SCHEMA)["$numberLong"].try_cast("long")
    return (
        F.when(~is_object, utc_text_time(raw))
        .when(date_is_object, F.timestamp_millis(epoch_ms))
        .otherwise(utc_text_time(date_value))
    )


def json_line_time(line: Column, field: str = "_ts", options: Mapping[str, str] | None = None) -> Column:
    """Event time in ``field`` of a document given as JSON text, or null; for reads and purges alike.

    The shapes are those of :func:`export_time`. With a ``timestampFormat`` in ``options``, text in that format counts too.
    """
    doc = F.from_json(line, T.StructType([T.StructField(field, T.StringType())]))
    time = export_time(doc[field])
    if "timestampFormat" in (options or {}):
        typed = F.from_json(line, T.StructType([T.StructField(field, T.TimestampType())]), {"timestampFormat": options["timestampFormat"]})
        time = F.coalesce(time, typed[field])
    return F.when(is_json_object(line), time)


def parse_export_lines(lines: DataFrame, doc_col: str = "doc") -> DataFrame:
    """Split export lines into typed rows and quarantined lines.

    Returns one DataFrame with every input column, a boolean ``is_document``
    and, for documents, the logical transaction columns.
    """
    parsed = F.from_json(F.col(doc_col), EXPORT_SCHEMA)
    doc = F.col("_doc")
    typed = {
        STORED_TO_LOGICAL[name]: doc[name] for name in EXPORT_FIELDS if name != "_ts"
    }
    return (
        lines.withColumn("is_document", is_json_object(F.col(doc_col)))
        .withColumn("_doc", F.when(F.col("is_document"), parsed))
        .withColumns(typed)
        .withColumn("ts", export_time(doc["_ts"]))
        .drop("_doc")
    )


def load_json_export(lines: DataFrame, doc_col: str = "doc") -> tuple[DataFrame, DataFrame]:
    """``(rows, quarantine)`` of exported JSON lines.

    ``rows`` has the loaded schema (line number, file name and logical
    transaction columns); ``quarantine`` keeps the original columns of every
    line that is not a JSON object.
    """
    parsed = parse_export_lines(lines, doc_col)
    rows = parsed.where("is_document").select([F.col(f.name).cast(f.dataType) for f in LOADED_SCHEMA.fields])
    quarantine = parsed.where(~F.col("is_document")).select(*lines.columns)
    return rows, quarantine


def read_export_files(
    spark: SparkSession, path: str, options: Mapping[str, str] | None = None
) -> tuple[DataFrame, DataFrame]:
    """``(rows, quarantine)`` of exported JSON Lines files.

    The files are read as text lines and parsed exactly like a table of
    export lines (:func:`parse_export_lines`): ``rows`` holds ``file_name``
    and the logical transaction columns of every line that is a JSON object;
    ``quarantine`` holds ``file_name`` and the text of every other line
    (blank, truncated, ``null``, arrays).
    """
    reader = spark.read.options(**dict(options)) if options else spark.read
    lines = reader.text(path).select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("doc"))
    parsed = parse_export_lines(lines)
    columns = [f.name for f in LOADED_SCHEMA.fields if f.name != "line_no"]
    rows = parsed.where("is_document").select([F.col(c).cast(LOADED_SCHEMA[c].dataType) for c in columns])
    quarantine = parsed.where(~F.col("is_document")).select("file_name", "doc")
    return rows, quarantine


def field_presence(lines: DataFrame, doc_col: str = "doc") -> DataFrame:
    """Per top-level field of the JSON-object lines: documents holding it and holding a non-null value.

    Keys are case-sensitive; a key repeated inside one document counts once.
    """
    values = F.from_json(doc_col, T.MapType(T.StringType(), T.StringType()), _STRICT)  # null for anything but an object
    keys = F.array_distinct(F.map_keys("_values"))
    repeated = F.transform(keys, lambda key: F.struct(key.alias("key"), F.get(F.array_compact(F.transform(F.map_entries("_values"), lambda e: F.when(e["key"] == key, e["value"]))), F.lit(0)).alias("value")))
    fields = F.when(F.size(keys) < F.size("_values"), repeated).otherwise(F.map_entries("_values"))
    keyed = lines.where(_alone(F.col(doc_col))).select(values.alias("_values")).select(F.inline(fields).alias("field", "value"))
    return keyed.groupBy("field").agg(F.count(F.lit(1)).alias("present"), F.count("value").alias("non_null"))
