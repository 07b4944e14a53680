"""Shared fixtures: one local Spark session, table folders and a DuckDB connection."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
import time
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from shelfprice.session import build_session

# Collected timestamps are rendered in the process's zone; UTC keeps them comparable.
os.environ["TZ"] = "UTC"
time.tzset()

TABLES = ["retailers", "search_terms", "brands", "captured_pages", "card_feed", "price_history"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="shelfprice-tests-")
    session = build_session(
        "shelfprice-tests", master="local[4]",
        conf={"spark.sql.shuffle.partitions": "8",
              "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
              "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per input table of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def normalize(value):
    """A hashable, engine-neutral form of one value (floats to 9 significant digits)."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (float, Decimal)):
        f = float(value)
        if math.isnan(f):
            return "nan"
        return float(f"{f:.9g}") if f != 0 else 0.0
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def rows_bag(rows) -> Counter:
    return Counter(tuple(normalize(v) for v in row) for row in rows)


def assert_same_rows(actual_rows, expected_rows, context=""):
    got, want = rows_bag(actual_rows), rows_bag(expected_rows)
    if got != want:
        missing = list((want - got).elements())[:5]
        extra = list((got - want).elements())[:5]
        raise AssertionError(
            f"{context}: {sum(got.values())} rows vs {sum(want.values())} expected\n"
            f"missing: {missing}\nextra: {extra}")
