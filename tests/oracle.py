"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd
from decimal import Decimal

TABLES = ["weblog_raw", "movie_titles", "movie_ratings", "employees", "departments", "profile_cells",
          "price_quotes", "text_lines", "customer", "nation", "supplier", "orders", "lineitem"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = f"{data_dir}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, Decimal):
        value = float(value) if value != value.to_integral_value() else int(value)
    if isinstance(value, float):
        return round(value, 9)
    if hasattr(value, "item"):
        return _norm(value.item())
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def rows_of(names: list[str], rows: list[tuple], columns: list[str]) -> list[tuple]:
    missing = [c for c in columns if c not in names]
    assert not missing, f"reference SQL lacks columns {missing}"
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rows]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    columns = df.columns
    return columns, [tuple(_norm(r[c]) for c in columns) for r in rows]


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_bag(df, data_dir: str, sql: str, ordered: bool = False) -> int:
    columns, got = spark_rows(df)
    expected = rows_of(*duckdb_rows(data_dir, sql), columns)
    if not ordered:
        got, expected = sorted(got, key=_key), sorted(expected, key=_key)
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    for i, (a, b) in enumerate(zip(got, expected)):
        assert a == b, f"row {i}: spark {a} != duckdb {b}"
    return len(got)
