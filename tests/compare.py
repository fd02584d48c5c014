"""Compare a Spark result with the same result stated in DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["play_events", "landing_rows", "songs", "rec_requests", "model_configs", "tracked_runs", "playbacks"]


class Oracle:
    """An in-process DuckDB database with the tables of one folder as views."""

    def __init__(self, root: str):
        self.con = duckdb.connect()
        for name in TABLES:
            path = os.path.join(root, f"{name}.parquet")
            if os.path.exists(path):
                self.con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")

    def rows(self, sql: str) -> tuple[list[str], list[tuple]]:
        cur = self.con.execute(sql)
        names = [d[0] for d in cur.description]
        return names, cur.fetchall()


def canonical(value, places: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, places) + 0.0
    if isinstance(value, dict):
        return tuple(sorted((canonical(k, places), canonical(v, places)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(canonical(v, places) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if hasattr(value, "asDict"):
        return tuple(canonical(v, places) for v in value)
    return value


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same(df, oracle: Oracle, sql: str, places: int = 9, ordered: bool = False):
    """Rows of ``df`` equal the SQL's rows as multisets, floats to ``places``."""
    names, expected = oracle.rows(sql)
    assert list(df.columns) == names, f"columns {df.columns} != {names}"
    got = [canonical(tuple(r), places) for r in df.collect()]
    want = [canonical(tuple(r), places) for r in expected]
    if not ordered:
        got = sorted(got, key=_sort_key)
        want = sorted(want, key=_sort_key)
    assert len(got) == len(want), f"{len(got)} rows != {len(want)} expected"
    diffs = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
