"""Row-multiset comparison of Spark results with DuckDB check queries."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

PROJECT_TABLES = ("landing_trips", "yellow_trip_lines", "catalog_products", "product_categories")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _coarse(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 3)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x)), _coarse(x) if x is not None else 0) for x in row)


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def same_multiset(got_rows, want_rows) -> list:
    """Pairs of rows that differ after sorting both sides (doubles compared with a relative tolerance)."""
    got, want = normalized(got_rows), normalized(want_rows)
    assert len(got) == len(want), (len(got), len(want))
    return [(a, b) for a, b in zip(got, want) if len(a) != len(b) or not all(_same(x, y) for x, y in zip(a, b))]


# DuckDB names of the Spark types that results use.
DUCK_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}


def assert_same_rows(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    """Spark result and SQL result hold the same multiset of rows, column names and column types."""
    rel = con.sql(sql)
    assert list(spark_df.columns) == list(rel.columns), (spark_df.columns, rel.columns)
    spark_types = [DUCK_TYPES.get(f.dataType.simpleString(), f.dataType.simpleString()) for f in spark_df.schema.fields]
    assert spark_types == [str(t) for t in rel.types], (spark_types, rel.types)
    diffs = same_multiset([tuple(r) for r in spark_df.collect()], rel.fetchall())
    assert not diffs, diffs[:5]
