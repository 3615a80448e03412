"""Shared test helpers: the test data folder, DuckDB reference runs and row comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

RACING_TABLES = (
    "circuits", "constructors", "drivers", "races", "results", "qualifying", "pit_stops",
    "lap_times",
)


def data_dir(name: str) -> str:
    """A folder of the test data set (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every racing table of ``source_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RACING_TABLES:
        con.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')"
        )
    return con


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return float(f"{value:.{digits}g}")
    if isinstance(value, decimal.Decimal):
        return float(f"{float(value):.{digits}g}")
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if hasattr(value, "asDict"):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(_norm(v, digits) for v in value.values())
    return value


def _key(row):
    return tuple((v is None, "" if v is None else str(type(v)), v) for v in row)


def normalise(rows, digits: int = 9) -> list[tuple]:
    """Rows as comparable tuples, sorted, floats rounded to ``digits`` significant digits."""
    return sorted((tuple(_norm(v, digits) for v in row) for row in rows), key=_key)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> list[tuple]:
    return con.execute(sql).fetchall()


def _close(a, b, rel: float) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    numbers = (int, float)
    if isinstance(a, numbers) and isinstance(b, numbers) and float in (type(a), type(b)):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_df, con, sql: str, digits: int = 9) -> None:
    """The Spark result and the DuckDB query hold the same multiset of rows.

    Rows are sorted with floats rounded to ``digits`` significant digits and
    compared with a relative tolerance of the same order.
    """
    got = normalise(spark_rows(spark_df), digits)
    want = normalise(duck_rows(con, sql), digits)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    raw_got = normalise(spark_rows(spark_df), 15)
    raw_want = normalise(duck_rows(con, sql), 15)
    for g, w in zip(raw_got, raw_want):
        assert _close(g, w, 10.0 ** (1 - digits)), f"first difference: {g} != {w}"
