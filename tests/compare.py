"""Compare a Spark result with a DuckDB reference result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ["inv_active", "inv_closed", "inv_tracking", "feed_files", "embeddings"]


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, bool):
        return int(v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, (int, float)):
            out.append((1, round(float(v), 4)))
        else:
            out.append((2, str(v)))
    return tuple(out)


def same_value(a, b, rel: float = 1e-9, abs_: float = 1e-6) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, (dt.date, dt.datetime)) and isinstance(b, (dt.date, dt.datetime)):
        return a == b
    return str(a) == str(b)


def compare(left: tuple[list[str], list[tuple]], right: tuple[list[str], list[tuple]],
            rel: float = 1e-9, abs_: float = 1e-6) -> list[str]:
    """Differences between two (columns, rows) results; empty when equal."""
    (lc, lr), (rc, rr) = left, right
    if [c.lower() for c in lc] != [c.lower() for c in rc]:
        return [f"columns differ: {lc} vs {rc}"]
    problems = []
    a = sorted((tuple(_norm(v) for v in r) for r in lr), key=_sort_key)
    b = sorted((tuple(_norm(v) for v in r) for r in rr), key=_sort_key)
    if len(a) != len(b):
        problems.append(f"row counts differ: {len(a)} vs {len(b)}")
    for ra, rb in zip(a, b):
        if not all(same_value(x, y, rel, abs_) for x, y in zip(ra, rb)):
            problems.append(f"row differs: {ra} vs {rb}")
            if len(problems) > 4:
                break
    return problems
