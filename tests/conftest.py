"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import pandas as pd
import pytest

from cinemetry.session import build_session

TABLE_NAMES = ("title_basics", "title_ratings", "title_principals", "name_basics", "genres",
               "movies", "movie_genres", "users", "friendships", "comments", "ratings",
               "watch_history", "people", "movie_cast")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="cinemetry-test-")
    session = build_session("local[8]", "cinemetry-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": scratch,
        "spark.driver.memory": "8g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")


def duck_query(folder: str, sql: str) -> pd.DataFrame:
    """Run SQL in DuckDB with every table of ``folder`` registered as a view."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame) -> list[tuple]:
    rows = []
    for rec in df.itertuples(index=False):
        out = []
        for v in rec:
            if isinstance(v, (list, tuple)) or type(v).__name__ == "ndarray":
                out.append(tuple(x.item() if hasattr(x, "item") else x for x in v))
            elif v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
                out.append(None)
            elif isinstance(v, float):
                out.append(round(v, 9))
            elif isinstance(v, pd.Timestamp):
                out.append(v.to_pydatetime())
            elif hasattr(v, "item") and not isinstance(v, (str, bytes)):
                out.append(v.item())
            elif isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
                out.append(datetime.datetime(v.year, v.month, v.day))
            else:
                out.append(v)
        rows.append(tuple(out))
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same_rows(spark_df, expected: pd.DataFrame, columns: list[str] | None = None):
    """Compare a Spark result with an expected table as multisets of rows."""
    got = spark_df.toPandas()
    cols = columns or list(got.columns)
    assert list(got.columns) == cols, (list(got.columns), cols)
    expected = expected[cols]
    g, e = _normalise(got), _normalise(expected)
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    for a, b in zip(g, e):
        assert a == b, f"{a} != {b}"
