"""Keep published operator sessions current while equipment events stream in, late ones included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quaylake.plans import equipment_events as ev
from quaylake.plans import operator_sessions as sessions
from quaylake.plans.session_corrections import TABLE, correct, corrections_of
from quaylake.sources.releases import Release, read_released
from quaylake.streaming.curate import StreamedTable, keep_tables_current
from quaylake.workspace import materialize

EVENTS = "session_marks"


def session_marks(changes: DataFrame) -> DataFrame:
    """Each logon and logoff event at its newest event time."""
    marks = ev.latest_events(changes).where(F.col("type_description").isin(ev.LOGON, ev.LOGOFF))
    return marks.select("gkey", "ectimestamp", "che_name", "operator_name", "type_description")


def keep_sessions_current(spark: SparkSession, landing_dir: str, schema: T.StructType, accounts: DataFrame, work_dir: str,
                          high_water: dt.datetime = sessions.FIRST_HIGH_WATER, today: dt.datetime = sessions.TODAY, **how: int) -> None:
    """Take in the event files that landed and correct the published sessions by them.

    After each batch the sessions equal a full rebuild from the events read so far: events and
    sessions are released in one step, so a replayed batch starts from the state before it.
    ``accounts`` must be the same in all runs of one ``work_dir``. ``how`` goes to ``keep_tables_current``.
    """
    def derive(release: Release) -> None:
        def events(state: Release) -> DataFrame:
            return materialize(sessions.session_events_of(state.read(EVENTS), accounts, high_water, today, distinct_accounts=True).distinct())

        after, before = events(release), Release(spark, release.base)
        correct(release, materialize(corrections_of(events(before) if EVENTS in before.tables else after.limit(0), after)))

    table = StreamedTable(landing_dir, schema, session_marks, ["gkey"], ev.ECEVENT_SPEC.summary)
    keep_tables_current(spark, {EVENTS: table}, work_dir, derive=derive, **how)


def read_sessions(spark: SparkSession, work_dir: str) -> DataFrame:
    """The last released sessions."""
    return read_released(spark, f"{work_dir}/tables", TABLE).select(*sessions.SESSION_COLUMNS)
