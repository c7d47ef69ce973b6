"""Session rebuilding on hand-written logon/logoff events.

Machine names, operator ids and names are made up for the test.
"""

import datetime as dt

from quaylake.plans import operator_sessions as ops


def T(day, h, m=0, s=0):
    return dt.datetime(2024, 1, day, h, m, s)


ON, OFF = "LGON", "LGOF"
EVENTS = [
    # duplicate logon, nearest logoff
    ("101", "op1", ON, T(1, 8)), ("101", "op1", ON, T(1, 8)), ("101", "op1", OFF, T(1, 12)), ("101", "op1", OFF, T(1, 13)),
    # shared logoff
    ("102", "op1", ON, T(1, 8)), ("102", "op1", ON, T(1, 9)), ("102", "op1", OFF, T(1, 10)),
    # closed by the next logon, then by midnight
    ("103", "op1", ON, T(1, 8)), ("103", "op2", ON, T(1, 11)),
    # an overnight logoff is ignored; closed by a logon two days later
    ("104", "op1", ON, T(1, 22)), ("104", "op1", OFF, T(2, 6)), ("104", "op2", ON, T(3, 7)), ("104", "op2", OFF, T(3, 9)),
    # two logons at one instant: the first would end before it starts
    ("105", "op1", ON, T(1, 8)), ("105", "op2", ON, T(1, 8)),
    # a logoff at the logon instant is not later
    ("106", "op1", ON, T(1, 8)), ("106", "op1", OFF, T(1, 8)),
    # orphan logoff
    ("107", "op1", OFF, T(1, 8)),
    # an account without a name never pairs
    ("108", "op3", ON, T(1, 8)), ("108", "op3", OFF, T(1, 9)),
    # ineligible machine and unknown operator
    ("RTG1", "op1", ON, T(1, 8)), ("109", "nobody", ON, T(1, 8)),
]
USERS = [("op1", "Alice"), ("op2", "Bob"), ("op3", None)]
EXPECTED = {
    ("101", "Alice", T(1, 8), T(1, 12)),
    ("102", "Alice", T(1, 8), T(1, 10)),
    ("102", "Alice", T(1, 9), T(1, 10)),
    ("103", "Alice", T(1, 8), T(1, 10, 59, 59)),
    ("103", "Bob", T(1, 11), T(2, 0)),
    ("104", "Alice", T(1, 22), T(3, 6, 59, 59)),
    ("104", "Bob", T(3, 7), T(3, 9)),
    ("105", "Alice", T(1, 8), T(2, 0)),
    ("105", "Bob", T(1, 8), T(2, 0)),
    ("106", "Alice", T(1, 8), T(2, 0)),
    ("108", None, T(1, 8), T(2, 0)),
}
HIGH_WATER = dt.datetime(2023, 12, 31)
TODAY = dt.datetime(2024, 1, 4)


def _inputs(spark, events=EVENTS):
    ev = spark.createDataFrame(
        events, "che_name string, operator_name string, type_description string, ectimestamp timestamp_ntz"
    )
    users = spark.createDataFrame(USERS, "user_id string, name string")
    return ev, users


def test_sessions_fixture(spark):
    ev, users = _inputs(spark)
    got = {tuple(r) for r in ops.derive_sessions(ev, users, HIGH_WATER, TODAY).collect()}
    assert got == EXPECTED


def test_sessions_never_end_before_they_start(spark):
    ev, users = _inputs(spark)
    rows = ops.derive_sessions(ev, users, HIGH_WATER, TODAY).collect()
    assert all(r.logoff >= r.logon for r in rows)


def test_steps(spark):
    ev, users = _inputs(spark)
    pairs = ops.pairs_of(ops.session_events_of(ev, users, HIGH_WATER, TODAY))
    last = {tuple(r) for r in ops.close_last_of(pairs).collect()}
    assert last == {("103", "Bob", T(1, 11), T(2, 0)), ("105", "Bob", T(1, 8), T(2, 0)),
                    ("106", "Alice", T(1, 8), T(2, 0)), ("108", None, T(1, 8), T(2, 0))}
    nxt = {tuple(r) for r in ops.close_at_next_logon_of(pairs).collect()}
    assert nxt == {("103", "Alice", T(1, 8), T(1, 10, 59, 59)), ("104", "Alice", T(1, 22), T(3, 6, 59, 59)),
                   ("105", "Alice", T(1, 8), T(1, 7, 59, 59))}
    repaired = {tuple(r) for r in ops.repair_of(pairs).collect()}
    assert repaired == {("105", "Alice", T(1, 8), T(1, 7, 59, 59), T(2, 0))}


def test_orphan_logoffs(spark):
    ev, users = _inputs(spark)
    events = ops.session_events_of(ev, users, HIGH_WATER, TODAY)
    orphans = {tuple(r) for r in ops.orphans_of(events, ops.pairs_of(events)).collect()}
    # 101's 13:00 logoff follows its paired 12:00 logoff; 107's has no earlier logoff;
    # 104's overnight logoff follows nothing on that machine; 106's follows nothing;
    # 108's nameless logoff never pairs.
    assert orphans == {
        ("101", "Alice", T(1, 11, 59, 59), T(1, 13)),
        ("104", "Alice", None, T(2, 6)),
        ("106", "Alice", None, T(1, 8)),
        ("107", "Alice", None, T(1, 8)),
        ("108", None, None, T(1, 9)),
    }


def test_high_water_skips_published_logons(spark):
    ev, users = _inputs(spark)
    later = {tuple(r) for r in ops.derive_sessions(ev, users, T(1, 21), TODAY).collect()}
    assert later == {("104", "Alice", T(1, 22), T(3, 6, 59, 59)), ("104", "Bob", T(3, 7), T(3, 9))}


def test_session_table_resumes(spark, scratch):
    ev, users = _inputs(spark)
    table = f"{scratch}/sessions"
    first = ops.append_sessions(spark, ev, users, table, T(2, 0), run="1").collect()
    assert {r.che_name for r in first} >= {"101", "102", "103"}
    again = ops.append_sessions(spark, ev, users, table, T(2, 0), run="2").collect()
    assert again == []
    assert ops.high_water(spark, table) == max(r.logon for r in first)


def test_join_form_pairs_like_the_asof_form(spark):
    ev, users = _inputs(spark)
    events = ops.session_events_of(ev, users, HIGH_WATER, TODAY)
    asof = {tuple(r) for r in ops.pairs_of(events).collect()}
    join = {tuple(r) for r in ops.pairs_of(events, method="join").collect()}
    assert asof == join


def test_join_form_on_real_events(spark, sf001):
    events = ops.session_events(spark, sf001)
    assert sorted(tuple(r) for r in ops.pairs_of(events).collect()) == sorted(
        tuple(r) for r in ops.pairs_of(events, method="join").collect())


def test_utilisation_merges_overlaps_and_cuts_at_midnight(spark):
    ev, users = _inputs(spark)
    util = {(r.che_name, r.day): (r.covered_seconds, r.n_sessions, r.n_operators)
            for r in ops.utilisation_of(ops.derive_sessions(ev, users, HIGH_WATER, TODAY)).collect()}
    # Two operators logged on together from 08:00 to midnight count once.
    assert util[("105", dt.date(2024, 1, 1))] == (16 * 3600, 2, 2)
    # Overlapping 08:00-10:00 and 09:00-10:00 cover two hours.
    assert util[("102", dt.date(2024, 1, 1))] == (2 * 3600, 2, 1)
    # A session from 22:00 to two days later 06:59:59 covers the whole middle day.
    assert util[("104", dt.date(2024, 1, 2))] == (24 * 3600, 1, 1)
    assert util[("104", dt.date(2024, 1, 3))] == (6 * 3600 + 59 * 60 + 59 + 2 * 3600, 2, 2)
    assert all(v[0] <= 86400 for v in util.values())
