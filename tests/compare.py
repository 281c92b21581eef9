"""Order-insensitive comparison of a Spark result with expected rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pandas as pd


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, digits) if abs(value) < 1e12 else float(f"{value:.12g}")
    if isinstance(value, Decimal):
        return round(float(value), digits)
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, (list, tuple)) or hasattr(value, "tolist"):
        items = value.tolist() if hasattr(value, "tolist") else value
        return tuple(_norm(v, digits) for v in items)
    if hasattr(value, "item"):
        return _norm(value.item(), digits)
    return value


def rows_of(records, columns, digits: int) -> list[tuple]:
    out = [tuple(_norm(r[c], digits) for c in columns) for r in records]
    return sorted(out, key=lambda t: tuple((x is None, repr(x)) for x in t))


def spark_rows(df, digits: int = 6) -> list[tuple]:
    return rows_of([r.asDict() for r in df.collect()], df.columns, digits)


def duck_rows(con, sql: str, columns, digits: int = 6) -> list[tuple]:
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    records = [dict(zip(names, row)) for row in rel.fetchall()]
    return rows_of(records, columns, digits)


def assert_same_rows(actual: list[tuple], expected: list[tuple], label: str = "") -> None:
    if actual == expected:
        return
    missing = [r for r in expected if r not in set(actual)]
    extra = [r for r in actual if r not in set(expected)]
    raise AssertionError(
        f"{label}: {len(actual)} rows vs {len(expected)} expected; "
        f"missing {len(missing)} e.g. {missing[:3]}; extra {len(extra)} e.g. {extra[:3]}"
    )
