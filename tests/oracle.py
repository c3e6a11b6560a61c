"""Compare a Spark result with the analysis's plain-SQL statement in DuckDB."""

from __future__ import annotations

import math
import os

import duckdb

from quarry.plans import coverage, ingest, related, sessions, titles, trends, volume, words
from quarry.streaming import analyses

TABLES = ["query_log", "log_lines", "title_lines", "stop_words"]


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _key(row: tuple) -> tuple:
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((2, str(v)))
    return tuple(out)


def same_rows(got: list[tuple], want: list[tuple], rel_tol: float = 1e-9) -> str | None:
    """None when both are the same multiset of rows (floats within tolerance)."""
    if len(got) != len(want):
        return f"row count {len(got)} != {len(want)}"
    for a, b in zip(sorted(got, key=_key), sorted(want, key=_key)):
        if len(a) != len(b):
            return f"width {a} vs {b}"
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if x is not y:
                        return f"{a} != {b}"
                elif not math.isclose(x, y, rel_tol=rel_tol, abs_tol=1e-12):
                    return f"{a} != {b}"
            elif x != y:
                return f"{a} != {b}"
    return None
