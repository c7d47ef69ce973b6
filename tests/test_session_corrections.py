"""Late events change published sessions to what a full rebuild gives. All events are made up for the test."""

from __future__ import annotations

import datetime as dt
import random

from quaylake.plans import operator_sessions as sessions
from quaylake.plans import session_corrections
from quaylake.sources.releases import read_released
from quaylake.streaming.sessions import keep_sessions_current, read_sessions
from tests.oracle import assert_same
from tests.test_streaming import _write_files

EVENTS = "dt date, che_name string, name string, logontime timestamp_ntz, logofftime timestamp_ntz"


def made_up_events(rnd, n):
    for _ in range(n):
        at = dt.datetime(2024, 1, rnd.randint(1, 9), rnd.randint(0, 23), rnd.randint(0, 3) * 15)
        on = rnd.random() < 0.6
        yield at.date(), rnd.choice(["101", "102"]), rnd.choice(["Ann", "Bo", None]), at if on else None, None if on else at


def test_corrections_lead_to_a_full_rebuild(spark):
    rnd = random.Random(5)
    for size, late in ((40, 3), (12, 1), (0, 6), (25, 0)):
        first = set(made_up_events(rnd, size))
        second = {e for e in first if rnd.random() < 0.95} | set(made_up_events(rnd, late))
        before, after = (spark.createDataFrame(sorted(e, key=str), EVENTS) for e in (first, second))
        found = [tuple(r) for r in session_corrections.corrections_of(before, after).collect()]
        old, new = ({tuple(r) for r in sessions.sessions_of(sessions.pairs_of(e)).collect()} for e in (before, after))
        assert sorted(map(str, found)) == sorted(map(str, [("removed", *s) for s in old - new] + [("added", *s) for s in new - old]))


def test_matches_sql_and_corrects_the_published_table(spark, sf001, scratch):
    assert assert_same(session_corrections.session_corrections(spark, sf001, scratch), sf001, session_corrections.SESSION_CORRECTIONS_SQL) > 0
    table = read_released(spark, f"{scratch}/corrected_sessions", session_corrections.TABLE).select(*sessions.SESSION_COLUMNS)
    assert_same(table, sf001, f"SELECT DISTINCT * FROM ({session_corrections._set_sql('true')})")


def test_streamed_sessions_equal_a_rebuild_after_every_stop(spark, scratch):
    rnd = random.Random(1)
    columns = ("sourcesystem string, dboperationtype string, audtdateadded timestamp_ntz, gkey long, timestamp timestamp_ntz, type long, che_id long, "
               "che_name string, operator_name string, sub_type long, type_description string, unit_id_name string, pow_name string, "
               "work_queue string, move_kind string")
    accounts = spark.createDataFrame([("u1", "Ann"), ("u1", "Ann"), ("u2", "Bo")], "user_id string, name string")

    def event():
        at = dt.datetime(2018, 4, rnd.randint(1, 5), rnd.randint(0, 23))
        return ("TERM_A", "I", at, rnd.randint(1, 90), at, 1, 1, rnd.choice(["101", "102", "RTG1"]), rnd.choice(["u1", "u2", "u3"]), 1,
                rnd.choice(["LGON", "LGON", "LGOF", "DSPT"]), None, None, None, None)

    files = [[event() for _ in range(30)] for _ in range(5)]
    schema = spark.createDataFrame([], columns).schema
    for start, stop in ((0, 2), (2, 5)):
        _write_files(spark, f"{scratch}/landing", files[start:stop], columns, start=start)
        keep_sessions_current(spark, f"{scratch}/landing", schema, accounts, scratch, buckets=2, max_files_per_trigger=2)
        everything = spark.createDataFrame([e for f in files[:stop] for e in f], columns)
        want = sessions.derive_sessions(sessions.ev.latest_events(everything), accounts, sessions.FIRST_HIGH_WATER, sessions.TODAY)
        found = [tuple(r) for r in read_sessions(spark, scratch).collect()]
        assert sorted(map(str, found)) == sorted(map(str, {tuple(r) for r in want.collect()})) and found
