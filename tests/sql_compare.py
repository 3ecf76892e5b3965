"""Order-insensitive comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import math

import duckdb

DUMPS = ["title_basics", "title_episode", "title_ratings", "title_crew", "name_basics", "rating_deliveries"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in DUMPS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return (0,)
    if isinstance(v, float):
        return (1,) if math.isnan(v) else (2, round(v, 9))
    if isinstance(v, (list, tuple)):
        return (3, tuple(_norm(x) for x in v))
    return (4, str(v))


def normalise(records) -> list:
    """Rows as sortable tuples, floats rounded to 9 places (for exact-ish equality)."""
    return sorted(tuple(_norm(x) for x in r) for r in records)


def _exact_part(row) -> tuple:
    return tuple(("f",) if isinstance(v, float) else _norm(v) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return _norm(a) == _norm(b)


def matching(got, want) -> tuple[list, list]:
    """Rows of each side without a partner on the other: non-float fields must be
    equal and floats equal within a relative 1e-9."""
    buckets = {}
    for row in want:
        buckets.setdefault(_exact_part(row), []).append(tuple(row))
    unmatched = []
    for row in got:
        candidates = buckets.get(_exact_part(row), [])
        for i, other in enumerate(candidates):
            if all(_close(a, b) for a, b in zip(row, other)):
                candidates.pop(i)
                break
        else:
            unmatched.append(tuple(row))
    return unmatched, [r for rows in buckets.values() for r in rows]


def same_result(df, con, sql: str) -> tuple[bool, str]:
    got = df.collect()
    res = con.execute(sql)
    want = res.fetchall()
    cols = [d[0] for d in res.description]
    if cols != df.columns:
        return False, f"columns {df.columns} != {cols}"
    if len(got) != len(want):
        return False, f"{len(got)} vs {len(want)} rows"
    only_got, only_want = matching(got, want)
    if only_got or only_want:
        return False, f"unmatched: {only_got[:2]} / {only_want[:2]}"
    return True, ""
