"""Validation of stored transactions against a required time and the allowed code lists.

A row fails when its time is missing or when a coded field is present but not
exactly (case and spaces count) one of its list's codes; the empty string is
no code. The reason names the first failing check in a fixed order.

The code lists are joined one check at a time. Spark broadcasts a list while it is small and shuffles it
otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Coded stored field and the code list it must belong to, in check order.
CODE_CHECKS: tuple[tuple[str, str], ...] = (
    ("cha", "channel"),
    ("cur", "currency"),
    ("sloc", "country"),
    ("cic", "country"),
    ("sty", "shopper_type"),
)


def validate_transactions(
    txns: DataFrame,
    code_lists: DataFrame,
    ts_col: str = "_ts",
    checks: Sequence[tuple[str, str]] = CODE_CHECKS,
) -> DataFrame:
    """Every input row with a ``reason`` column: null when it passes, else ``missing:FIELD`` or ``bad_code:FIELD``."""
    codes = code_lists.select("list_name", "code").where(F.col("code").isNotNull()).distinct()
    checked = txns
    valid = {}
    for field, name in checks:
        listed = codes.where(F.col("list_name") == name).select(F.col("code").alias(f"_ok_{field}"))
        checked = checked.join(listed, F.col(f"`{field}`") == F.col(f"_ok_{field}"), "left")
        valid[field] = F.col(f"_ok_{field}").isNotNull()
    reason = F.when(F.col(f"`{ts_col}`").isNull(), F.lit(f"missing:{ts_col}"))
    for field, _ in checks:
        reason = reason.when(F.col(f"`{field}`").isNotNull() & ~valid[field], F.lit(f"bad_code:{field}"))
    return checked.select(*[F.col(f"`{c}`") for c in txns.columns], reason.alias("reason"))
