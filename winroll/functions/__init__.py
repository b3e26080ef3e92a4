"""Column expressions: instants, labels and name-count items."""

from winroll.functions.instants import (
    DAY,
    HOUR,
    MINUTE,
    cold_start_anchor,
    floor_micros,
    instant,
    iso_instant,
    micros,
    micros_to_iso,
    to_micros,
    utc_date,
    utc_text_time,
)
from winroll.functions.items import ITEM, ITEMS, count_item, empty_to_null, items_total, sorted_items
from winroll.functions.labels import (
    COMBINATION_TAGS,
    combination_label,
    flat_label,
    fold_label,
    tagged_value,
    tagged_values,
)

__all__ = [
    "COMBINATION_TAGS",
    "DAY",
    "HOUR",
    "ITEM",
    "ITEMS",
    "MINUTE",
    "cold_start_anchor",
    "combination_label",
    "count_item",
    "empty_to_null",
    "flat_label",
    "floor_micros",
    "fold_label",
    "instant",
    "iso_instant",
    "items_total",
    "micros",
    "micros_to_iso",
    "sorted_items",
    "tagged_value",
    "tagged_values",
    "to_micros",
    "utc_date",
    "utc_text_time",
]
