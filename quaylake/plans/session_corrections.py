"""Correct published operator sessions when events arrive after their sessions were published.

A late or changed event can only change the sessions of its own machine and day, and open
sessions of that machine whose next logon is another one now. Only those machine-days are
paired again; what differs from the published sessions is removed and added.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaylake.functions import ts_literal
from quaylake.plans import equipment_events as ev
from quaylake.plans import operator_sessions as sessions
from quaylake.plans.common import published_dir
from quaylake.sources.releases import Release
from quaylake.workspace import materialize

#: The published sessions know the changes loaded until this time, and reach up to it.
PUBLISHED_UNTIL = dt.datetime(2018, 9, 1)
TABLE, DAY = "operator_sessions", "logon_date"


def changed_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """Machine-days whose sessions may differ between two sets of session events, with the next logon after the day in both."""
    columns = before.columns
    both = before.withColumn("old", F.lit(True)).withColumn("new", F.lit(False)).union(
        after.withColumn("old", F.lit(False)).withColumn("new", F.lit(True)))
    events = both.groupBy(*columns).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    days = events.groupBy("che_name", "dt").agg(
        F.max(F.col("old") != F.col("new")).alias("changed"),
        F.min(F.when(F.col("old"), F.col("logontime"))).alias("first_old"), F.min(F.when(F.col("new"), F.col("logontime"))).alias("first_new"))
    later = Window.partitionBy("che_name").orderBy("dt").rowsBetween(1, Window.unboundedFollowing)
    days = days.select("che_name", "dt", "changed", *[F.first(f"first_{s}", ignorenulls=True).over(later).alias(f"next_{s}") for s in ("old", "new")])
    return days.where(F.col("changed") | ~F.col("next_old").eqNullSafe(F.col("next_new"))).drop("changed")


def sessions_of_days(events: DataFrame, days: DataFrame, next_day: str) -> DataFrame:
    """The sessions that begin on ``days``; the column ``next_day`` has each machine's next logon after the day."""
    pairs = sessions.pairs_of(events.join(days.select("che_name", "dt"), ["che_name", "dt"]))
    in_day = Window.partitionBy("che_name", "dt").orderBy("logontime", F.col("name").asc_nulls_last())
    known = pairs.withColumn("in_day", F.lead("logontime").over(in_day)).join(days.select("che_name", "dt", next_day), ["che_name", "dt"])
    return sessions.repaired_of(sessions.closed_of(known.withColumn("next_logon", F.coalesce("in_day", next_day))))


def corrections_of(before: DataFrame, after: DataFrame) -> DataFrame:
    """``(change, che_name, name, logon, logoff)``: sessions ``removed`` and ``added`` when the events change from ``before`` to ``after``."""
    days = materialize(changed_days(before, after))
    old = sessions_of_days(before, days, "next_old").withColumn("change", F.lit("removed"))
    new = sessions_of_days(after, days, "next_new").withColumn("change", F.lit("added"))
    differ = old.union(new).groupBy(*sessions.SESSION_COLUMNS).agg(F.min("change").alias("change"), F.max("change").alias("other"))
    return differ.where("change = other").select("change", *sessions.SESSION_COLUMNS)


def correct(release: Release, corrections: DataFrame) -> None:
    """Apply corrections to the session table of a release; only the days they touch are written."""
    dated = corrections.withColumn(DAY, F.to_date("logon"))
    touched = [r[0] for r in dated.select(DAY).distinct().collect()]
    removed, added = (dated.where(F.col("change") == c).drop("change") for c in ("removed", "added"))
    if TABLE in release.tables:
        old = release.read(TABLE, touched)
        same = [old[c].eqNullSafe(removed[c]) for c in sessions.SESSION_COLUMNS]
        added = old.join(removed, [old[DAY] == removed[DAY], *same], "left_anti").unionByName(added)
    release.put(TABLE, added, DAY, touched)


def session_corrections(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish the sessions known at ``PUBLISHED_UNTIL``, correct them by everything loaded since, and return the corrections."""
    def events(until: dt.datetime | None) -> DataFrame:
        logs = [ev.events(spark, root), ev.users(spark, root)]
        if until is not None:
            logs = [log.where(F.col("audtdateadded") <= ts_literal(until)) for log in logs]
        found = sessions.session_events_of(ev.latest_events(logs[0]), logs[1], sessions.FIRST_HIGH_WATER, PUBLISHED_UNTIL, distinct_accounts=True)
        return materialize(found.distinct())

    before, after = events(PUBLISHED_UNTIL), events(None)
    release = Release(spark, published_dir(spark, "corrected_sessions", out))
    published = sessions.sessions_of(materialize(sessions.pairs_of(before)))
    release.tables.pop(TABLE, None)
    release.put(TABLE, published.withColumn(DAY, F.to_date("logon")), DAY)
    release.commit()
    corrections = materialize(corrections_of(before, after))
    release = Release(spark, release.base)
    correct(release, corrections)
    release.commit()
    return corrections


# --- the same result in SQL, run by DuckDB over the raw tables in tests ---

def _set_sql(until: str) -> str:
    """The sessions from the rows of both change logs that ``until`` selects."""
    sql = sessions.operator_sessions_sql("TIMESTAMP '2018-03-03 00:00:00'", "TIMESTAMP '2018-09-01 00:00:00'")
    for table in ("ecevent_changes", "ecuser_changes"):
        sql = sql.replace(f"{table}", f"(SELECT * FROM {table} WHERE {until})")
    return sql


SESSION_CORRECTIONS_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM ({_set_sql("audtdateadded <= TIMESTAMP '2018-09-01 00:00:00'")})),
c AS (SELECT DISTINCT * FROM ({_set_sql("true")}))
SELECT 'removed' AS change, * FROM (SELECT * FROM p EXCEPT SELECT * FROM c)
UNION ALL SELECT 'added', * FROM (SELECT * FROM c EXCEPT SELECT * FROM p)
"""
