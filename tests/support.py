"""Helpers shared by the tests: DuckDB comparison and row normalisation."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb


def normalise(value):
    if isinstance(value, decimal.Decimal):
        return ("d", format(value.normalize(), "f") if value == value.to_integral() else str(value.normalize()))
    if isinstance(value, float):
        return ("d", str(decimal.Decimal(repr(value)).normalize()))
    if isinstance(value, (dt.datetime, dt.date)):
        return ("t", value.isoformat())
    if value is None:
        return ("n", "")
    return (type(value).__name__, value)


def rows_of(df) -> list[tuple]:
    return sorted(tuple(normalise(v) for v in row) for row in df.collect())


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    result = con.execute(sql)
    cols = [d[0] for d in result.description]
    return cols, sorted(tuple(normalise(v) for v in row) for row in result.fetchall())


def assert_same_as_sql(df, folder: str, sql: str) -> None:
    cols, expected = duckdb_rows(folder, sql)
    assert df.columns == cols, (df.columns, cols)
    actual = rows_of(df)
    assert len(actual) == len(expected), (len(actual), len(expected))
    if actual != expected:
        have, want = set(actual), set(expected)
        missing = [r for r in expected if r not in have][:5]
        extra = [r for r in actual if r not in want][:5]
        raise AssertionError({"missing": missing, "extra": extra})
