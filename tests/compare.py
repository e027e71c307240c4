"""Order-insensitive comparison of a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("dec", v.normalize() if v != 0 else decimal.Decimal(0))
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, int):
        return ("dec", decimal.Decimal(v).normalize() if v != 0 else decimal.Decimal(0))
    if isinstance(v, (dt.datetime, dt.date, str)):
        return v
    return v


def _same(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple) and a[0] == "f" and b[0] == "f":
        return math.isclose(a[1], b[1], rel_tol=1e-12, abs_tol=1e-12)
    return a == b


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_match(spark_rows, duck_rows, ordered: bool = False) -> tuple[bool, str]:
    left = [tuple(_norm(v) for v in r) for r in spark_rows]
    right = [tuple(_norm(v) for v in r) for r in duck_rows]
    if len(left) != len(right):
        return False, f"row count {len(left)} != {len(right)}"
    if not ordered:
        left.sort(key=_key)
        right.sort(key=_key)
    for i, (a, b) in enumerate(zip(left, right)):
        if len(a) != len(b) or not all(_same(x, y) for x, y in zip(a, b)):
            return False, f"row {i}: {a} != {b}"
    return True, ""


def assert_matches_sql(df, con, sql: str, ordered: bool = False) -> None:
    spark_rows = [tuple(r) for r in df.collect()]
    duck = con.execute(sql)
    duck_rows = duck.fetchall()
    spark_cols = df.columns
    duck_cols = [d[0] for d in duck.description]
    assert spark_cols == duck_cols, f"columns {spark_cols} != {duck_cols}"
    ok, why = rows_match(spark_rows, duck_rows, ordered)
    assert ok, why
