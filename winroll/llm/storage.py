"""Intermediate tables of a job, written to the folder that all executors share."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from winroll.sources.tables import new_work_dir, remove_own_dir

_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` as Parquet to a new folder on shared storage and return the table read back.

    This ends the lineage: what follows never recomputes `df`, also after executors are lost.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _written[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that :func:`stored` returned and that nothing reads any more; any other is left alone."""
    for table in tables:
        path = _written.pop(table, None)
        if path is not None:
            remove_own_dir(table.sparkSession, path)
