"""Shared fixtures: a local Spark session, the test tables and a DuckDB comparison helper."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import date, datetime, timezone
from decimal import Decimal
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .appName("winroll-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return str(data_root() / "sf0.001")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table of ``folder`` as a view under its name."""
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for path in sorted(Path(folder).glob("*.parquet")):
        con.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con


def _canonical(value):
    if isinstance(value, datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=timezone.utc)
        delta = value - datetime(1970, 1, 1, tzinfo=timezone.utc)
        return ("ts", (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds)
    if isinstance(value, date):
        return ("date", value.isoformat())
    if isinstance(value, float):
        return ("num", None if math.isnan(value) else round(value, 9))
    if isinstance(value, Decimal):
        return ("num", round(float(value), 9))
    if isinstance(value, bool):
        return ("bool", value)
    if isinstance(value, int):
        return ("int", value)
    if isinstance(value, dict):
        return tuple((k, _canonical(v)) for k, v in value.items())
    if isinstance(value, (list, tuple)):
        return ("list", tuple(_canonical(v) for v in value))
    return value


def spark_rows(df: DataFrame) -> Counter:
    """Rows of a Spark result as a multiset; top-level timestamps compared as epoch micros."""
    cols = []
    for field in df.schema.fields:
        col = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
            col = F.unix_micros(col.cast("timestamp"))
            cols.append(F.struct(F.lit("ts").alias("k"), col.alias("v")).alias(field.name))
        else:
            cols.append(col)
    rows = []
    for row in df.select(cols).collect():
        values = []
        for field, value in zip(df.schema.fields, row):
            if isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
                values.append(("ts", value["v"]) if value["v"] is not None else None)
            elif hasattr(value, "asDict"):
                values.append(_canonical(value.asDict(recursive=True)))
            elif isinstance(value, list):
                values.append(_canonical([v.asDict(recursive=True) if hasattr(v, "asDict") else v for v in value]))
            else:
                values.append(_canonical(value))
        rows.append(tuple(values))
    return Counter(rows)


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> Counter:
    return Counter(tuple(_canonical(v) for v in row) for row in con.sql(sql).fetchall())


def assert_same_rows(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    got, want = spark_rows(df), duck_rows(con, sql)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} unexpected; "
        f"missing e.g. {list(missing)[:3]}; unexpected e.g. {list(extra)[:3]}"
    )
