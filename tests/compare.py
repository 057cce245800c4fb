"""Multiset comparison of Spark results with DuckDB statements."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

PROJECT_TABLES = (
    "meter", "meter_validity", "series_definition", "availability_event", "planned_doc",
    "raw_series_doc", "metered_doc", "forecast", "forecast_delivery", "accuracy_published",
)


def normalize(v):
    """Nested values as plain tuples (Spark rows, DuckDB dicts and lists alike)."""
    if isinstance(v, dict):
        return tuple(normalize(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    return v


def duck_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return [normalize(tuple(r)) for r in con.execute(sql).fetchall()]


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (3, "")
        return (2, round(v, 6))
    if isinstance(v, int):
        return (2, float(v))
    if isinstance(v, (dt.datetime, dt.date)):
        return (4, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (5, tuple(_key(x) for x in v))
    return (6, str(v))


def _same(a, b, rel=1e-7) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_same(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=1e-9)
    return a == b


def spark_rows(df) -> list[tuple]:
    return [normalize(tuple(r)) for r in df.collect()]


def diff_rows(left: list[tuple], right: list[tuple], limit: int = 5) -> list[str]:
    """Differences between two multisets of rows (empty when equal)."""
    problems = []
    if len(left) != len(right):
        problems.append(f"row counts differ: {len(left)} vs {len(right)}")
    ls = sorted(left, key=lambda r: tuple(_key(v) for v in r))
    rs = sorted(right, key=lambda r: tuple(_key(v) for v in r))
    for a, b in zip(ls, rs):
        if not _same(a, b):
            problems.append(f"{a} != {b}")
            if len(problems) >= limit:
                break
    return problems
