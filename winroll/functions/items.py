"""Name-count items, the building block of every histogram and combination list."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ITEM = T.StructType([T.StructField("name", T.StringType()), T.StructField("count", T.LongType())])
ITEMS = T.ArrayType(ITEM)


def count_item(name: Column | str, count: Column | str = "count") -> Column:
    """``struct(name, count)`` with the item field names."""
    name_col = F.col(name) if isinstance(name, str) else name
    count_col = F.col(count) if isinstance(count, str) else count
    return F.struct(name_col.cast("string").alias("name"), count_col.cast("long").alias("count"))


def sorted_items(items: Column) -> Column:
    """Items ordered by name, then count, so arrays compare equal regardless of input order."""
    return F.sort_array(items)


def empty_to_null(items: Column) -> Column:
    """A histogram with no values is null, never an empty array."""
    return F.when(F.size(items) > 0, items)


def items_total(items: Column | str) -> Column:
    """Sum of the counts of an item array; 0 for an empty array, null for a null one."""
    col = F.col(items) if isinstance(items, str) else items
    return F.aggregate(col, F.lit(0).cast("long"), lambda acc, item: acc + F.coalesce(item["count"], F.lit(0)))
