"""Helpers to compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime, timezone

import duckdb

TABLES = ("rental_offers", "quote_requests", "tree_models", "tree_nodes")


def duckdb_connection(base_dir: str, tables=TABLES) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir.rstrip('/')}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        if v == 0:
            return 0.0
        # Relative rounding: compare significant digits, not decimals.
        mag = math.floor(math.log10(abs(v)))
        return round(v, digits - 1 - mag)
    if isinstance(v, int):
        return float(v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, float):
        return _norm(float(v), digits)
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        return v.astimezone(timezone.utc).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalise(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def _close(x, y, rel: float) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        if x == y:
            return True
        return abs(x - y) <= rel * max(abs(x), abs(y), 1e-12)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(p, q, rel) for p, q in zip(x, y))
    return x == y


def _sort_key(row):
    return tuple((0, "") if v is None else (1, str(round(v, 4)) if isinstance(v, float) else str(v)) for v in row)


def compare(spark_rows, duck_rows, digits: int = 9, rel: float = 1e-7) -> tuple[bool, str]:
    """Compare two row lists as multisets, floats within a relative tolerance."""
    a, b = normalise(spark_rows, digits), normalise(duck_rows, digits)
    if a == b:
        return True, "equal"
    ra = sorted(a.elements(), key=_sort_key)
    rb = sorted(b.elements(), key=_sort_key)
    if len(ra) == len(rb) and all(_close(x, y, rel) for x, y in zip(ra, rb)):
        return True, "close"
    only_a = list((a - b).elements())[:5]
    only_b = list((b - a).elements())[:5]
    return False, f"spark-only {len(list((a - b).elements()))}: {only_a}\nduckdb-only {len(list((b - a).elements()))}: {only_b}"
