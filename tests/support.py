"""Helpers shared by the tests: data folders and result comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

RAW_TABLES = ("cdr_feed", "change_feed", "tower_feed", "subscriber_snapshot", "bill_archive")


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.001``, ``sf0.01``, ``sf0.1``, ``odd``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_query(sql: str, tables: str, time_zone: str = "UTC", with_types: bool = False):
    """Run reference SQL in DuckDB with the raw tables registered as views."""
    con = duckdb.connect()
    con.execute(f"SET TimeZone = '{time_zone}'")
    for name in RAW_TABLES:
        path = os.path.join(tables, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    columns = list(rel.columns)
    types = [str(t) for t in rel.types]
    rows = rel.fetchall()
    return (columns, rows, types) if with_types else (columns, rows)


_SPARK_TO_DUCK = {"int": "INTEGER", "bigint": "BIGINT", "string": "VARCHAR", "double": "DOUBLE",
                  "float": "FLOAT", "timestamp": "TIMESTAMP", "date": "DATE",
                  "boolean": "BOOLEAN", "smallint": "SMALLINT", "tinyint": "TINYINT",
                  "array<string>": "VARCHAR[]"}


def type_mismatches(spark_df, columns, types) -> list[str]:
    """Columns whose Spark and DuckDB types differ."""
    duck = dict(zip(columns, types))
    out = []
    for field in spark_df.schema.fields:
        st = field.dataType.simpleString()
        want = _SPARK_TO_DUCK.get(st, st.upper())
        got = duck.get(field.name)
        if got is not None and got != want:
            out.append(f"{field.name}: spark {st} vs sql {got}")
    return out


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return float(f"{value:.6g}")
    if isinstance(value, decimal.Decimal):
        return float(f"{float(value):.10g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, bool):
        return value
    if isinstance(value, list):
        return tuple(map(_norm, value))
    return value


def normalized_rows(columns, rows, order):
    index = [columns.index(c) for c in order]
    return Counter(tuple(_norm(r[i]) for i in index) for r in rows)


def spark_rows(df):
    return list(df.columns), [tuple(r) for r in df.collect()]


def assert_same_rows(spark_df, sql: str, tables: str, time_zone: str = "UTC",
                     check_types: bool = False) -> int:
    """Spark result and reference SQL must hold the same multiset of rows."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows, d_types = duck_query(sql, tables, time_zone, with_types=True)
    if check_types:
        bad = type_mismatches(spark_df, d_cols, d_types)
        assert not bad, f"column types differ: {bad}"
    assert sorted(s_cols) == sorted(d_cols), (s_cols, d_cols)
    left = normalized_rows(s_cols, s_rows, s_cols)
    right = normalized_rows(d_cols, d_rows, s_cols)
    if left != right:
        only_spark = list((left - right).elements())[:5]
        only_sql = list((right - left).elements())[:5]
        raise AssertionError(
            f"{sum(left.values())} spark rows vs {sum(right.values())} reference rows; "
            f"only in spark {only_spark}; only in reference {only_sql}")
    return sum(left.values())
