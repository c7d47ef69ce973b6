"""Session rebuilding against a direct implementation on random event sequences.

All machines, operators and times are made up for the test.
"""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quaylake.plans import operator_sessions as ops

BASE = dt.datetime(2024, 1, 1)
HIGH_WATER = dt.datetime(2023, 12, 31)
TODAY = dt.datetime(2024, 1, 10)
USERS = [("op1", "Alice"), ("op2", "Bob"), ("op3", None), ("op4", "Alice")]


def brute_sessions(events, users):
    """The session rules applied row by row."""
    accounts = {(u, n) for u, n in users}
    marks = []
    for che, op, kind, ts in events:
        if kind not in ("LGON", "LGOF") or not (HIGH_WATER < ts < TODAY):
            continue
        if che is None or "A" <= che <= "Z":
            continue
        for user_id, name in accounts:
            if op is not None and user_id == op:
                marks.append((ts.date(), che, name, kind, ts))
    logons = {(d, c, n, t) for d, c, n, k, t in marks if k == "LGON"}
    pairs = []
    for d, c, n, t in logons:
        later = [t2 for d2, c2, n2, k2, t2 in marks
                 if k2 == "LGOF" and d2 == d and c2 == c and n is not None and n2 == n and t2 > t]
        pairs.append((d, c, n, t, min(later) if later else None))
    out = set()
    for machine in {p[1] for p in pairs}:
        rows = sorted((p for p in pairs if p[1] == machine), key=lambda p: (p[3], p[2] is None, p[2] or ""))
        for i, (d, c, n, t, off) in enumerate(rows):
            if off is None:
                if i == len(rows) - 1:
                    off = dt.datetime.combine(d + dt.timedelta(days=1), dt.time())
                else:
                    off = rows[i + 1][3] - dt.timedelta(seconds=1)
            if off < t:
                off = dt.datetime.combine(t.date() + dt.timedelta(days=1), dt.time())
            out.add((c, n, t, off))
    return out


event = st.tuples(
    st.sampled_from(["101", "102", "Z1", "RTG1", None]),
    st.sampled_from(["op1", "op2", "op3", "op4", "nobody", None]),
    st.sampled_from(["LGON", "LGON", "LGOF", "DSPT"]),
    st.integers(0, 4 * 24 * 6).map(lambda k: BASE + dt.timedelta(minutes=10 * k)),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(events=st.lists(event, min_size=1, max_size=30))
def test_sessions_match_direct_rules(spark, events):
    ev = spark.createDataFrame(
        events, "che_name string, operator_name string, type_description string, ectimestamp timestamp_ntz"
    )
    users = spark.createDataFrame(USERS, "user_id string, name string")
    got = {tuple(r) for r in ops.derive_sessions(ev, users, HIGH_WATER, TODAY).collect()}
    assert got == brute_sessions(events, USERS)


def brute_orphans(events, users):
    accounts = {(u, n) for u, n in users}
    marks = []
    for che, op, kind, ts in events:
        if kind in ("LGON", "LGOF") and HIGH_WATER < ts < TODAY and che is not None and not ("A" <= che <= "Z"):
            marks += [(ts.date(), che, name, kind, ts) for user_id, name in accounts if op is not None and user_id == op]
    logons = {(d, c, n, t) for d, c, n, k, t in marks if k == "LGON"}
    pairs = set()
    for d, c, n, t in logons:
        later = [t2 for d2, c2, n2, k2, t2 in marks
                 if k2 == "LGOF" and d2 == d and c2 == c and n is not None and n2 == n and t2 > t]
        pairs.add((d, c, n, t, min(later) if later else None))
    offs = {(d, c, n, t) for d, c, n, k, t in marks if k == "LGOF"}
    claimed = {(d, c, n, off) for d, c, n, t, off in pairs if off is not None}
    orphans = {o for o in offs if not (o[2] is not None and o in claimed)}
    out = set()
    for d, c, n, t in orphans:
        entries = sorted({(t2, n2) for d2, c2, n2, t2 in orphans | claimed if c2 == c},
                         key=lambda e: (e[0], e[1] is None, e[1] or ""))
        i = entries.index((t, n))
        out.add((c, n, entries[i - 1][0] - dt.timedelta(seconds=1) if i else None, t))
    return out


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(events=st.lists(event, min_size=1, max_size=30))
def test_orphans_match_direct_rules(spark, events):
    ev = spark.createDataFrame(
        events, "che_name string, operator_name string, type_description string, ectimestamp timestamp_ntz"
    )
    users = spark.createDataFrame(USERS, "user_id string, name string")
    marks = ops.session_events_of(ev, users, HIGH_WATER, TODAY, distinct_accounts=True)
    got = {tuple(r) for r in ops.orphans_of(marks, ops.pairs_of(marks)).collect()}
    assert got == brute_orphans(events, USERS)


def seconds(start, end):
    return int((end - start).total_seconds())


def brute_utilisation(sessions):
    pieces = {}
    for che, name, logon, logoff in sessions:
        day = logon.date()
        while day <= logoff.date():
            start = max(logon, dt.datetime.combine(day, dt.time()))
            end = min(logoff, dt.datetime.combine(day + dt.timedelta(days=1), dt.time()))
            if end > start:
                pieces.setdefault((che, day), []).append((start, end, name, logon))
            day += dt.timedelta(days=1)
    out = set()
    for (che, day), ps in pieces.items():
        covered, cur = 0, None
        for start, end, _, _ in sorted(ps, key=lambda p: (p[0], p[1])):
            if cur is None or start > cur[1]:
                if cur:
                    covered += seconds(cur[0], cur[1])
                cur = [start, end]
            else:
                cur[1] = max(cur[1], end)
        covered += seconds(cur[0], cur[1])
        out.add((che, day, covered, len({(n, lo) for _, _, n, lo in ps}), len({n for _, _, n, _ in ps if n is not None})))
    return out


session = st.tuples(
    st.sampled_from(["101", "102"]),
    st.sampled_from(["Alice", "Bob", None]),
    st.integers(0, 3 * 24 * 4).map(lambda k: BASE + dt.timedelta(minutes=15 * k)),
    st.integers(0, 2 * 24 * 4).map(lambda k: dt.timedelta(minutes=15 * k)),
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(session, min_size=1, max_size=20, unique_by=lambda r: (r[0], r[1], r[2])))
def test_utilisation_matches_interval_union(spark, rows):
    sessions = [(che, name, logon, logon + length) for che, name, logon, length in rows]
    df = spark.createDataFrame(sessions, "che_name string, name string, logon timestamp_ntz, logoff timestamp_ntz")
    got = {tuple(r) for r in ops.utilisation_of(df).collect()}
    assert got == brute_utilisation(sessions)
