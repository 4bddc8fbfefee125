"""Shared fixtures: a local Spark session, the test table folders, and result comparison."""

from __future__ import annotations

import datetime as _dt
import decimal
import math
import os
import time

import pytest

os.environ.setdefault("TZ", "UTC")
time.tzset()


def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


def table_folder(name: str) -> str:
    return os.path.join(data_dir(), name)


def small_folders() -> list[str]:
    """The smallest scale plus the folder of odd rows (nulls, repeats), where present."""
    names = ["sf0.001", "odd"]
    return [table_folder(n) for n in names if os.path.isdir(table_folder(n))]


@pytest.fixture(scope="session")
def spark():
    from posada.session import local_session

    s = local_session(cores=4, shuffle_partitions=4, app="posada-tests")
    s.sparkContext.setLogLevel("FATAL")
    yield s


def canon(value):
    """A comparable form of a result value from Spark or DuckDB."""
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, _dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(canon(v) for v in value)
    if hasattr(value, "tolist"):
        return canon(value.tolist())
    return value


def rows_of(records, columns=None) -> list[tuple]:
    out = []
    for r in records:
        if hasattr(r, "asDict"):
            d = r.asDict()
            vals = [d[c] for c in columns] if columns else list(d.values())
        else:
            vals = list(r)
        out.append(tuple(canon(v) for v in vals))
    return sorted(out, key=repr)


def duck(folder: str):
    """A DuckDB connection with each stored table registered as a view of its name."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    return con


def assert_same_rows(spark_df, duck_rows, columns=None):
    cols = columns or spark_df.columns
    got = rows_of(spark_df.collect(), cols)
    want = rows_of(duck_rows)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    assert got == want
