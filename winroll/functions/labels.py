"""Combination labels: the text name of one combination of attribute values.

A label is built from *tagged values* such as ``cha:ECOM``. Two forms exist:

* the **fold** form, which combination documents have always used: a left
  fold of ``concat_ws(',', acc, next)`` that starts from the first tagged
  value. ``concat_ws`` skips nulls but keeps empty strings, so when the first
  two values are null the accumulator becomes ``''`` and the label gets a
  leading comma (``,sloc:IN``); all values null gives ``''``;
* the **flat** form: the non-null tagged values joined by commas, never with
  a leading comma.

Values are neither trimmed nor escaped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Short tag and logical column of each combination attribute, in label order.
COMBINATION_TAGS: tuple[tuple[str, str], ...] = (
    ("cha", "channel"),
    ("cur", "currency"),
    ("sloc", "shopper_location"),
    ("sty", "shopper_type"),
    ("cic", "card_issuing_country"),
)


def tagged_value(tag: str, value: Column | str) -> Column:
    """``tag:value``; null when the value is null."""
    col = F.col(value) if isinstance(value, str) else value
    return F.concat(F.lit(f"{tag}:"), col)


def tagged_values(tags: Sequence[tuple[str, str]] = COMBINATION_TAGS) -> list[Column]:
    """One tagged-value column per attribute, in label order."""
    return [tagged_value(tag, column) for tag, column in tags]


def fold_label(parts: Sequence[Column]) -> Column:
    """Left fold of ``concat_ws(',', acc, part)`` starting from the first part."""
    if not parts:
        return F.lit("")
    label = parts[0]
    for part in parts[1:]:
        label = F.concat_ws(",", label, part)
    return label


def flat_label(parts: Sequence[Column]) -> Column:
    """Non-null parts joined by commas; ``''`` when all are null."""
    return F.concat_ws(",", *parts)


def combination_label(
    style: str = "fold", tags: Sequence[tuple[str, str]] = COMBINATION_TAGS
) -> Column:
    """Label of the attribute columns named in ``tags``, in the given style."""
    parts = tagged_values(tags)
    if style == "fold":
        return fold_label(parts)
    if style == "flat":
        return flat_label(parts)
    raise ValueError(f"unknown label style {style!r}; use 'fold' or 'flat'")
