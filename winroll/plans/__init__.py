"""End-to-end plans: the incremental job, the stream-free ready-made queries and their reference SQL.

``sql/NAME.sql`` states, in DuckDB SQL over the same tables (registered as
views under their table names), what the query ``NAME`` of
:mod:`winroll.plans.catalog` returns. The SQL is written in a different form
from the Spark plan (range joins against a window table, outer joins for the
facet merge) so that comparing the two checks the plan.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL of query ``name``."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of the queries that have reference SQL."""
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))
