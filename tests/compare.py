"""Helpers to compare a Spark result with the reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("log_lines", "log_sources", "word_lines")


def duckdb_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        # PySpark returns naive datetimes in the local time zone; DuckDB returns aware ones.
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def _split(row):
    exact = tuple(v for v in row if not isinstance(v, float))
    floats = tuple(v for v in row if isinstance(v, float))
    return exact, floats


def diff(spark_rows, ref_rows, limit: int = 5) -> str:
    """'' when both row multisets agree (floats within 1e-9 relative), else a short description."""
    a, b = normalise(spark_rows), normalise(ref_rows)
    if a == b:
        return ""
    left, right = sorted(a.elements(), key=repr), sorted(b.elements(), key=repr)
    if len(left) == len(right):
        by_key_a, by_key_b = {}, {}
        for r in left:
            e, f = _split(r)
            by_key_a.setdefault(e, []).append(f)
        for r in right:
            e, f = _split(r)
            by_key_b.setdefault(e, []).append(f)
        if by_key_a.keys() == by_key_b.keys() and all(
            len(fa) == len(fb)
            and all(
                all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6) for x, y in zip(ra, rb))
                for ra, rb in zip(sorted(fa), sorted(fb))
            )
            for (fa, fb) in ((by_key_a[k], by_key_b[k]) for k in by_key_a)
        ):
            return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark {sum(a.values())} rows, reference {sum(b.values())} rows; only spark: {only_a}; only reference: {only_b}"
