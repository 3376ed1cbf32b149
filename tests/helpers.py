"""Comparison helpers: Spark results against DuckDB over the same Parquet tables, and row builders."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
from pyspark.sql import DataFrame, SparkSession


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run `sql` in DuckDB with every table under `root` registered as a view."""
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e12 else float(f"{v:.12g}")
    if isinstance(v, decimal.Decimal):
        return _norm(float(v)) if v != v.to_integral_value() else int(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), str(x)) for x in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(actual: DataFrame, expected: list[tuple], columns: list[str] | None = None, ordered: bool = False):
    got = [tuple(r) for r in actual.collect()]
    if columns is not None:
        assert actual.columns == columns, (actual.columns, columns)
    if ordered:
        a = [tuple(_norm(v) for v in r) for r in got]
        e = [tuple(_norm(v) for v in r) for r in expected]
    else:
        a, e = normalise(got), normalise(expected)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}: {a[:5]} vs {e[:5]}"
    for x, y in zip(a, e):
        assert _close(x, y), f"{x} != {y}"


def _close(x: tuple, y: tuple) -> bool:
    if len(x) != len(y):
        return False
    for a, b in zip(x, y):
        if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
            if not math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6):
                return False
        elif a != b:
            return False
    return True


def assert_matches_sql(df: DataFrame, root: str, sql: str, ordered: bool = False):
    cols, rows = duckdb_rows(root, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    assert_same_rows(df, rows, ordered=ordered)


def frame(spark: SparkSession, schema, rows: list[tuple]) -> DataFrame:
    """A DataFrame of `rows` under a declared schema (a StructType)."""
    return spark.createDataFrame(rows, schema)
