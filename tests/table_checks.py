"""DuckDB views over the test tables, and comparison of results with reference SQL."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import math
import os


def duck(folder: str):
    import duckdb

    con = duckdb.connect()
    for name in ("receipts", "receipt_lines", "cards", "sms_log", "mailing_tests", "shops", "offers"):
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.15g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(df_rows) -> collections.Counter:
    return collections.Counter(tuple(_norm(v) for v in r) for r in df_rows)


def assert_same_rows(spark_df, con, sql: str, columns: list[str] | None = None):
    got = spark_df.collect()
    rel = con.sql(sql)
    exp = rel.fetchall()
    if columns is not None:
        assert spark_df.columns == columns
    assert spark_df.columns == list(rel.columns), (spark_df.columns, rel.columns)
    a, b = rows_of(got), rows_of(exp)
    if a == b:
        return
    # Fall back to a sorted, tolerant comparison for float rounding noise.
    sa, sb = sorted(a.elements(), key=_sort_key), sorted(b.elements(), key=_sort_key)
    if len(sa) == len(sb) and all(_close_row(x, y) for x, y in zip(sa, sb)):
        return
    only_a = list((a - b).elements())[:5]
    only_b = list((b - a).elements())[:5]
    raise AssertionError(f"{len(got)} vs {len(exp)} rows; spark only {only_a}; sql only {only_b}")


def _sort_key(row):
    return tuple((v is None, round(v, 3) if isinstance(v, float) else v) for v in row)


def _close_row(x, y) -> bool:
    if len(x) != len(y):
        return False
    for u, v in zip(x, y):
        if isinstance(u, float) and isinstance(v, float):
            if not math.isclose(u, v, rel_tol=1e-6, abs_tol=1e-9):
                return False
        elif u != v:
            return False
    return True
