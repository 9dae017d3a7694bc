"""Run a query's SQL in DuckDB over the same Parquet tables and compare rows."""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb

import linkrank.plans

TABLES = [
    "revisions",
    "dump_chunks",
    "tagged_blobs",
    "adjacency_lines",
    "state_lines",
    "text_lines",
    "skip_patterns",
    "page_states",
]

SQL_DIR = Path(linkrank.plans.__file__).resolve().parent


def sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def run_sql(name: str, data_dir: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute((SQL_DIR / f"{name}.sql").read_text())
    return [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, list | tuple):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime()
    return v


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def _key(row):
    return tuple((x is None, round(x, 6) if isinstance(x, float) else x) for x in row)


def compare(got: list, expected: list, rel: float = 1e-9) -> str | None:
    """None when the two row multisets agree (floats within rel); else a message."""
    g = sorted((tuple(_norm(x) for x in r) for r in got), key=lambda r: repr(_key(r)))
    e = sorted((tuple(_norm(x) for x in r) for r in expected), key=lambda r: repr(_key(r)))
    if len(g) != len(e):
        return f"row counts differ: spark {len(g)} vs sql {len(e)}"
    for a, b in zip(g, e):
        if not _close(a, b, rel):
            return f"first difference: spark {a!r} vs sql {b!r}"
    return None
