"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        if f == 0:
            return 0.0
        # Compare to `digits` significant digits.
        return float(f"{f:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalise(rows, digits: int = 9):
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str):
    return con.sql(sql).fetchall()


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v)) for v in row)


def diff(spark_df, con, sql: str, digits: int = 6, rel: float = 1e-9) -> str:
    """Empty when both sides hold the same rows, floats equal to a relative ``rel``.

    Rows are paired after sorting on values rounded to ``digits`` significant
    digits, then compared with the tolerance.
    """
    a = sorted(normalise(spark_rows(spark_df), 17).elements(), key=lambda r: _key(tuple(_norm(v, digits) for v in r)))
    b = sorted(normalise(duck_rows(con, sql), 17).elements(), key=lambda r: _key(tuple(_norm(v, digits) for v in r)))
    if len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b)):
        return ""
    ca, cb = normalise(spark_rows(spark_df), 9), normalise(duck_rows(con, sql), 9)
    only_a = list((ca - cb).elements())[:5]
    only_b = list((cb - ca).elements())[:5]
    return (
        f"spark rows {len(a)}, sql rows {len(b)}\n"
        f"only in spark: {only_a}\nonly in sql: {only_b}"
    )
