"""Shared fixtures: one local Spark session, DuckDB over the sample tables, comparisons."""

from __future__ import annotations

import datetime
import glob
import math
import os
import tempfile

import duckdb
import pytest

from tillsight.session import build_session


def data_dir(scale: str) -> str:
    """A sample folder under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session("tillsight-tests", master="local[4]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        "spark.ui.showConsoleProgress": "false",
    })
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
        session.conf.set("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture
def scratch_dir():
    """A fresh folder for one test's files."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def duck(scale: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with one view per table of the sample folder."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(data_dir(scale), "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    """A value in a form both engines agree on (UTC naive times, rounded floats, NaN as null)."""
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def rows(result) -> list[tuple]:
    """Rows of a DataFrame, a list of Rows or DuckDB tuples, normalised."""
    items = result.collect() if hasattr(result, "collect") else result
    return [tuple(norm(x) for x in r) for r in items]


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def same_rows(a, b, ordered: bool = False) -> bool:
    ra, rb = rows(a), rows(b)
    return ra == rb if ordered else sorted(ra, key=_key) == sorted(rb, key=_key)
