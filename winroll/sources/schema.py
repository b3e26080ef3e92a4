"""Transaction schema, field mapping and conforming sparse sources.

Transaction documents are stored under short field names. Every job reads
them with an explicit schema, renames them to logical names and brings any
source that lacks a field to the full schema with typed nulls, so a sparse
collection never fails analysis and never depends on schema inference.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Stored field name of each transaction attribute and its logical column name.
STORED_TO_LOGICAL: dict[str, str] = {
    "_id": "txn_id",
    "_ts": "ts",
    "or": "outlet_id",
    "cur": "currency",
    "cha": "channel",
    "sloc": "shopper_location",
    "cic": "card_issuing_country",
    "sty": "shopper_type",
}

STORED_SCHEMA = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("_ts", T.TimestampType()),
        T.StructField("or", T.StringType()),
        T.StructField("cur", T.StringType()),
        T.StructField("cha", T.StringType()),
        T.StructField("sloc", T.StringType()),
        T.StructField("cic", T.StringType()),
        T.StructField("sty", T.StringType()),
        T.StructField("_class", T.StringType()),
    ]
)

TRANSACTION_SCHEMA = T.StructType(
    [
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

# Keys of a facet-rollup entry, its facets, and the attributes of a combination.
ENTRY_KEYS = ("outlet_id", "currency", "channel")
FACETS = ("shopper_location", "card_issuing_country", "shopper_type")
DIMENSIONS = ("channel", "currency", "shopper_location", "shopper_type", "card_issuing_country")

CHECKPOINT_SCHEMA = T.StructType(
    [T.StructField("id", T.StringType()), T.StructField("endTime", T.TimestampType())]
)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns in order; absent ones become typed nulls, present ones are cast."""
    present = set(df.columns)

    def column(field: T.StructField) -> Column:
        source = F.col(f"`{field.name}`") if field.name in present else F.lit(None)
        return source.cast(field.dataType).alias(field.name)

    return df.select([column(field) for field in schema.fields])


def field_mapping(df: DataFrame, mapping: Mapping[str, str] = STORED_TO_LOGICAL, keep: Sequence[str] = ()) -> DataFrame:
    """Rename stored abbreviations to logical names and keep only the mapped fields and the columns in ``keep``.

    Absent stored fields become typed nulls, so the result always has the
    logical transaction schema first.
    """
    present = set(df.columns)
    types = {f.name: f.dataType for f in STORED_SCHEMA.fields}

    def column(source: str) -> Column:
        return (F.col(f"`{source}`") if source in present else F.lit(None)).cast(types[source])

    return df.select([column(source).alias(name) for source, name in mapping.items()] + [F.col(f"`{c}`") for c in keep])
