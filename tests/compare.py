"""Comparison of a Spark result with a DuckDB reference result."""

import datetime as dt
import decimal
import math


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return v
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    return v


def normalized(rows):
    return [tuple(_norm(v) for v in r) for r in rows]


def sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(spark_df, con, sql, columns_only=None):
    got_cols = spark_df.columns
    rel = con.sql(sql)
    want_cols = list(rel.columns)
    assert got_cols == want_cols, f"columns differ: {got_cols} vs {want_cols}"
    got = sorted(normalized(spark_df.collect()), key=sort_key)
    want = sorted(normalized(rel.fetchall()), key=sort_key)
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    diff = [(a, b) for a, b in zip(got, want) if a != b]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"
    return got


def assert_sorted(rows, key):
    keys = [key(r) for r in rows]
    assert keys == sorted(keys), "rows are not in the required order"
