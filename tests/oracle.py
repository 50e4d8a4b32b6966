"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("stores", "promo_types", "promos", "receipt_lines", "traffic_intervals", "coupons")


def duckdb_rows(sql: str, source_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(source_dir, f"{name}.parquet")
        con.execute(f"create view {name} as select * from read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _canon(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, Decimal):
        return value.normalize() if value == value else value
    if isinstance(value, (list, tuple)):
        return tuple(_canon(v) for v in value)
    return value


def canonical(rows) -> Counter:
    return Counter(tuple(_canon(v) for v in row) for row in rows)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, sql: str, source_dir: str, *, ordered: bool = False) -> None:
    """The Spark DataFrame and the DuckDB query give the same columns and the same rows."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, source_dir)
    assert s_cols == d_cols, f"columns differ: {s_cols} != {d_cols}"
    if ordered:
        assert [tuple(_canon(v) for v in r) for r in s_rows] == [
            tuple(_canon(v) for v in r) for r in d_rows
        ]
    a, b = canonical(s_rows), canonical(d_rows)
    if a != b:
        only_spark = list((a - b).items())[:5]
        only_duck = list((b - a).items())[:5]
        raise AssertionError(
            f"{sum((a - b).values())} rows only in Spark, {sum((b - a).values())} only in DuckDB;"
            f" e.g. Spark {only_spark} DuckDB {only_duck}"
        )
