"""Shared fixtures: one local Spark session, the test-data folder and a DuckDB oracle."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from huegraph.session import build_session

TABLES = ["images", "pixels", "pixel_lines", "site_histograms", "adjacency", "adjacency_lines", "edge_log", "reshoots"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="huegraph-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="huegraph-test-")


def _norm(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 6)
    if hasattr(value, "asDict"):
        return tuple(sorted((k, _norm(v)) for k, v in value.asDict().items()))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def rows_of(rows) -> list:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def oracle(tables_dir: str, sql: str) -> list:
    """Run ``sql`` in DuckDB with each input table registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = f"{tables_dir}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return rows_of(con.execute(sql).fetchall())


def assert_same(df_or_rows, expected: list) -> None:
    got = rows_of(df_or_rows.collect() if hasattr(df_or_rows, "collect") else df_or_rows)
    assert len(got) == len(expected)
    assert got == expected
