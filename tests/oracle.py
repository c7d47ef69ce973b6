"""Compare a Spark result with SQL run by DuckDB over the same tables."""

from __future__ import annotations

import collections
import datetime as dt
import math
import os

import duckdb

TABLES = [
    "rover_position", "ecevent_changes", "ecuser_changes", "unit_changes",
    "move_event_changes", "che_session_changes", "rover_details_changes", "workorder_changes",
    "asset_changes", "task_changes", "reference_changes", "rover_latch", "rover_tire", "rover_tiredetail", "rover_fuel", "rover_impact",
]


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def bag(rows) -> collections.Counter:
    return collections.Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same(df, root: str, sql: str) -> int:
    """The Spark frame and the SQL give the same multiset of rows (column order of the frame)."""
    cols, expected = duckdb_rows(root, sql)
    assert [c.lower() for c in cols] == [c.lower() for c in df.columns], (cols, df.columns)
    got = bag(tuple(r) for r in df.collect())
    want = bag(expected)
    if got != want:
        missing = list((want - got).items())[:5]
        extra = list((got - want).items())[:5]
        raise AssertionError(
            f"rows differ: spark={sum(got.values())} sql={sum(want.values())}\n"
            f"missing from spark: {missing}\nextra in spark: {extra}"
        )
    return sum(got.values())
