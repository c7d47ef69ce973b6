"""Operator sessions on machines, rebuilt from logon and logoff events.

The flow:

1. **Session events**: logon/logoff events of the curated event table, after
   the high-water mark and before today, on eligible machines (names outside
   ``'A'..'Z'`` in binary order), joined to every account row with that login id.
2. **Pairing**: each distinct logon takes the nearest strictly later logoff of
   the same day, machine and operator name (an as-of match, done as one sort).
3. **Closing open ends**: per machine, in logon order, the last open session
   ends at the next midnight; any other open session ends one second before
   the machine's next logon.
4. **Repair**: an end before its start (two logons under a second apart)
   becomes the next midnight.

Sessions are appended to a session table; its greatest logon is the
high-water mark of the next run, so events at or before it are skipped.
"""

from __future__ import annotations

import datetime as dt
import functools
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaylake.functions import midnight_after, minus_seconds, seconds_between, ts_literal
from quaylake.operators.sequence import next_across_days, next_strictly_later, previous_across_days
from quaylake.plans import equipment_events as ev
from quaylake.plans import moves as mv
from quaylake.plans.common import publish, published_dir
from quaylake.sources import files
from quaylake.workspace import fresh_dir, materialize, run_clock

# High-water mark used when nothing has been published yet.
FIRST_HIGH_WATER = dt.datetime(2018, 3, 3)
# The day sessions are derived up to: events before this instant are eligible.
TODAY = dt.datetime(2018, 12, 1)
# End of the first run when a derivation is split in two runs.
FIRST_RUN_TODAY = dt.datetime(2018, 7, 1)

# Machine names between these two texts (binary order) are not operator machines.
EXCLUDED_NAMES_FROM = "A"
EXCLUDED_NAMES_TO = "Z"

SESSION_COLUMNS = ["che_name", "name", "logon", "logoff"]


def _session_order() -> list[Column]:
    """Logon order of a machine's sessions: time, then name with NULL last."""
    return [F.col("logontime").asc(), F.col("name").asc_nulls_last()]


# --- 1. session events -----------------------------------------------------


def session_events_of(
    curated_events: DataFrame,
    user_rows: DataFrame,
    high_water: dt.datetime,
    today: dt.datetime,
    distinct_accounts: bool = False,
) -> DataFrame:
    """Logon/logoff events of known operators on eligible machines in ``(high_water, today)``.

    Each event is joined to every account row with its login id, so an account
    stored in many versions repeats the event. Pairing only needs distinct
    (login id, name) pairs: with ``distinct_accounts`` the join uses those, and
    its size no longer grows with the number of account loads. The account side
    is small; the planner broadcasts it when its size is under the broadcast
    threshold and shuffles otherwise.
    """
    marks = curated_events.where(
        F.col("type_description").isin(ev.LOGON, ev.LOGOFF)
        & (F.col("ectimestamp") > ts_literal(high_water))
        & (F.col("ectimestamp") < ts_literal(today))
        & ~F.col("che_name").between(EXCLUDED_NAMES_FROM, EXCLUDED_NAMES_TO)
    )
    accounts = user_rows.select(F.col("user_id").alias("__user_id"), "name")
    if distinct_accounts:
        accounts = accounts.distinct()
    joined = marks.join(accounts, marks["operator_name"] == accounts["__user_id"], "inner")
    return joined.select(
        F.to_date("ectimestamp").alias("dt"),
        "che_name",
        "name",
        F.when(F.col("type_description") == ev.LOGON, F.col("ectimestamp")).alias("logontime"),
        F.when(F.col("type_description") == ev.LOGOFF, F.col("ectimestamp")).alias("logofftime"),
    )


def session_events(spark: SparkSession, root: str) -> DataFrame:
    return session_events_of(
        ev.latest_events(ev.events(spark, root)), ev.users(spark, root), FIRST_HIGH_WATER, TODAY
    )


# --- 2. pairing ------------------------------------------------------------


def pairs_of(events: DataFrame, method: str = "asof") -> DataFrame:
    """Each distinct logon with the nearest strictly later logoff of its day, machine and name.

    Logons of a NULL name never pair. Two logons may share a logoff, and a
    logoff on a later day is not seen (the group is one day).

    ``asof`` (default) is one sort per group with a running minimum. ``join``
    is the relational form: a left join of logons to every later logoff of the
    group, then the nearest kept by ``row_number``; it builds all pairs of a
    group, so it costs more when a day has many logons and logoffs.
    """
    if method == "join":
        return _pairs_by_join(events)
    group = ["dt", "che_name", "name"]
    # One pass over the events; repeated logons and logoffs go before they are ordered.
    marks = events.select(*group, F.coalesce("logontime", "logofftime").alias("t"), F.col("logontime").isNull().alias("is_off"))
    marks = marks.where(F.col("t").isNotNull() & (~F.col("is_off") | F.col("name").isNotNull())).distinct()
    matched = next_strictly_later(marks, group, "t", F.col("is_off"), "__off")
    return matched.where(~F.col("is_off")).select(
        *group,
        F.col("t").alias("logontime"),
        F.when(F.col("name").isNotNull(), F.col("__off")).alias("logofftime"),
    )


def _pairs_by_join(events: DataFrame) -> DataFrame:
    group = ["dt", "che_name", "name"]
    logons = events.where(F.col("logontime").isNotNull()).select(*group, "logontime").distinct()
    logoffs = events.where(F.col("logofftime").isNotNull()).select(
        *[F.col(c).alias(f"__{c}") for c in group], "logofftime"
    )
    cond = [F.col(c) == F.col(f"__{c}") for c in group] + [F.col("logofftime") > F.col("logontime")]
    joined = logons.join(logoffs, functools.reduce(lambda a, b: a & b, cond), "left")
    nearest = Window.partitionBy(*group, "logontime").orderBy(
        seconds_between("logontime", "logofftime").asc_nulls_last(), F.col("logofftime").asc_nulls_last()
    )
    return (
        joined.withColumn("__rank", F.row_number().over(nearest))
        .where(F.col("__rank") == 1)
        .select(*group, "logontime", "logofftime")
    )


def pairing_events(spark: SparkSession, root: str) -> DataFrame:
    """Session events with one row per event and distinct account (all that pairing needs)."""
    return session_events_of(
        ev.latest_events(ev.events(spark, root)), ev.users(spark, root), FIRST_HIGH_WATER, TODAY,
        distinct_accounts=True,
    )


def pair_sessions(spark: SparkSession, root: str) -> DataFrame:
    return pairs_of(pairing_events(spark, root))


# --- 3 and 4. closing open ends and repairing ------------------------------


def with_next_logon(pairs: DataFrame) -> DataFrame:
    """Add ``next_logon``: the machine's next logon in session order, NULL for its last session."""
    return next_across_days(pairs, ["che_name"], "dt", _session_order(), "logontime", "next_logon")


def filled_of(pairs: DataFrame) -> DataFrame:
    """Sessions with open ends closed (not yet repaired): ``che_name, name, logon, logoff, dt, next_logon``."""
    return closed_of(with_next_logon(pairs))


def closed_of(nxt: DataFrame) -> DataFrame:
    """Close the open ends of pairs that know the machine's ``next_logon``."""
    closed = F.coalesce(
        F.col("logofftime"),
        F.when(F.col("next_logon").isNull(), midnight_after("dt")).otherwise(minus_seconds("next_logon", 1)),
    )
    return nxt.select(
        "che_name", "name", F.col("logontime").alias("logon"), closed.alias("logoff"), "dt", "next_logon",
        "logofftime",
    )


def close_last_of(pairs: DataFrame) -> DataFrame:
    """Machines whose last session is open: it ends at midnight after its day."""
    nxt = with_next_logon(pairs)
    return nxt.where(F.col("next_logon").isNull() & F.col("logofftime").isNull()).select(
        "che_name", "name", F.col("logontime").alias("logon"), midnight_after("dt").alias("logoff")
    )


def close_at_next_logon_of(pairs: DataFrame) -> DataFrame:
    """Other open sessions end one second before the machine's next logon (unrepaired)."""
    nxt = with_next_logon(pairs)
    return nxt.where(F.col("next_logon").isNotNull() & F.col("logofftime").isNull()).select(
        "che_name", "name", F.col("logontime").alias("logon"), minus_seconds("next_logon", 1).alias("logoff")
    )


def repair_of(pairs: DataFrame) -> DataFrame:
    """Sessions whose filled end precedes their start, with the end moved to the next midnight."""
    filled = filled_of(pairs)
    return filled.where(F.col("logoff") < F.col("logon")).select(
        "che_name", "name", "logon", F.col("logoff").alias("bad_logoff"), midnight_after("logon").alias("logoff")
    )


def sessions_of(pairs: DataFrame) -> DataFrame:
    """Final sessions: paired, open ends closed, inversions repaired."""
    return repaired_of(filled_of(pairs))


def repaired_of(filled: DataFrame) -> DataFrame:
    logoff = F.when(F.col("logoff") < F.col("logon"), midnight_after("logon")).otherwise(F.col("logoff"))
    return filled.select("che_name", "name", "logon", logoff.alias("logoff"))


def derive_sessions(
    curated_events: DataFrame, user_rows: DataFrame, high_water: dt.datetime, today: dt.datetime
) -> DataFrame:
    events = session_events_of(curated_events, user_rows, high_water, today, distinct_accounts=True)
    return sessions_of(materialize(pairs_of(events)))


def materialized_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Session pairs computed once: the closing steps read them twice (rows and per-day summary)."""
    return materialize(pair_sessions(spark, root))


def close_last_session(spark: SparkSession, root: str) -> DataFrame:
    return close_last_of(materialized_pairs(spark, root))


def close_at_next_logon(spark: SparkSession, root: str) -> DataFrame:
    return close_at_next_logon_of(materialized_pairs(spark, root))


def repair_inverted_sessions(spark: SparkSession, root: str) -> DataFrame:
    return repair_of(materialized_pairs(spark, root))


def rebuilt_sessions(spark: SparkSession, root: str) -> DataFrame:
    return sessions_of(materialized_pairs(spark, root))


def operator_sessions(spark: SparkSession, root: str, table_dir: str | None = None) -> DataFrame:
    """Rebuild all operator sessions and add them to the session table as one run; returns the run.

    The table is a folder of the published tables. A rebuild starts from the first high-water
    mark each time, so it replaces what an earlier rebuild added.
    """
    table_dir = table_dir or published_dir(spark, "operator_sessions")
    return append_run(rebuilt_sessions(spark, root), table_dir, run=f"since-{FIRST_HIGH_WATER:%Y%m%d}")


# --- reports over sessions -------------------------------------------------


def session_hours_of(sessions: DataFrame) -> DataFrame:
    """Per operator and day of logon: sessions, logged-on seconds and machines."""
    return sessions.groupBy("name", F.to_date("logon").alias("logon_date")).agg(
        F.count(F.lit(1)).alias("n_sessions"),
        F.sum(seconds_between("logon", "logoff")).cast("long").alias("seconds"),
        F.count_distinct("che_name").alias("n_machines"),
    )


def operator_session_hours(spark: SparkSession, root: str) -> DataFrame:
    return session_hours_of(rebuilt_sessions(spark, root))


def utilisation_of(sessions: DataFrame) -> DataFrame:
    """Per machine and day: time covered by at least one session, sessions and operators.

    Sessions are cut at midnight into one piece per day they cover; on each
    (machine, day) overlapping pieces are merged (a piece starts a new stretch
    when it begins after every earlier piece has ended), so two operators
    logged on together count once. Every window is one machine-day.
    """
    day = F.explode(F.sequence(F.to_date("logon"), F.to_date("logoff"))).alias("day")
    pieces = sessions.select("che_name", "name", "logon", "logoff", day)
    start = F.greatest(F.col("logon"), F.col("day").cast("timestamp_ntz"))
    end = F.least(F.col("logoff"), midnight_after("day"))
    pieces = pieces.select("che_name", "day", "name", "logon", start.alias("start"), end.alias("end")).where(
        F.col("end") > F.col("start")
    )
    # A total order (sessions are unique per machine, name and logon), so both
    # windows below see tied pieces in the same order.
    ordered = Window.partitionBy("che_name", "day").orderBy(
        "start", "end", F.col("name").asc_nulls_last(), "logon"
    )
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    new_stretch = F.coalesce(F.col("start") > F.max("end").over(before), F.lit(True))
    pieces = pieces.withColumn(
        "__stretch", F.sum(new_stretch.cast("int")).over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    )
    stretches = pieces.groupBy("che_name", "day", "__stretch").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    covered = stretches.groupBy("che_name", "day").agg(
        F.sum(seconds_between("start", "end")).cast("long").alias("covered_seconds")
    )
    counts = pieces.groupBy("che_name", "day").agg(
        # A session of an account without a name still counts; operators are the known names.
        F.count_distinct(F.struct("name", "logon")).alias("n_sessions"),
        F.count_distinct("name").alias("n_operators"),
    )
    return covered.join(counts, ["che_name", "day"]).select(
        "che_name", "day", "covered_seconds", "n_sessions", "n_operators"
    )


def machine_day_utilisation(spark: SparkSession, root: str) -> DataFrame:
    """Per machine and day, seconds covered by rebuilt sessions (overlaps merged)."""
    return utilisation_of(rebuilt_sessions(spark, root))


def orphans_of(events: DataFrame, pairs: DataFrame) -> DataFrame:
    """Logoffs claimed by no logon, each starting one second after the machine's previous logoff.

    Orphans and paired logoffs are ordered together per machine by time, then
    name with NULL last; the orphan's start is the previous logoff minus one
    second (NULL for the machine's first), even when that is not before it.
    """
    key = ["dt", "che_name", "name", "logofftime"]
    offs = events.where(F.col("logofftime").isNotNull()).select(*key).distinct()
    claimed = pairs.where(F.col("logofftime").isNotNull()).select(*key).distinct()
    orphans = offs.join(claimed, key, "left_anti").withColumn("__orphan", F.lit(True))
    everything = orphans.unionByName(claimed.withColumn("__orphan", F.lit(False)))
    order = [F.col("logofftime").asc(), F.col("name").asc_nulls_last()]
    prev = previous_across_days(everything, ["che_name"], "dt", order, "logofftime", "__prev")
    return prev.where(F.col("__orphan")).select(
        "che_name", "name", minus_seconds("__prev", 1).alias("logon"), F.col("logofftime").alias("logoff")
    )


def orphan_logoff_sessions(spark: SparkSession, root: str) -> DataFrame:
    events = materialize(pairing_events(spark, root))
    return orphans_of(events, materialize(pairs_of(events)))


def attribute_moves(curated_moves: DataFrame, raw_events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Each move with the sessions active on its carrying machine at fetch time.

    A machine id may carry several names; a session matches when its machine
    name is one of them and ``logon <= t_fetch < logoff``. Sessions are
    given all ids of their machine and the calendar days they cover, so the match is one
    equi-join on (machine id, day) plus a range check, never a per-machine cross product.
    A move with no match gives one row with the session columns NULL.
    """
    moves = curated_moves.select("mve_gkey", "che_carry", "t_fetch").distinct()
    names = raw_events.select(F.col("che_id").alias("__che_id"), F.col("che_name").alias("__machine")).dropna().distinct()
    days = sessions.select("che_name", "name", "logon", "logoff", F.explode(F.sequence(F.to_date("logon"), F.to_date("logoff"))).alias("__day"))
    held = days.join(names, F.col("che_name") == F.col("__machine"))
    active = ((F.col("che_carry") == F.col("__che_id")) & (F.to_date("t_fetch") == F.col("__day"))
              & (F.col("logon") <= F.col("t_fetch")) & (F.col("t_fetch") < F.col("logoff")))
    return moves.join(held, active, "left").select("mve_gkey", "che_carry", "t_fetch", "che_name", "name", "logon")


def move_operator_attribution(spark: SparkSession, root: str) -> DataFrame:
    return attribute_moves(
        mv.curated_moves(mv.moves(spark, root)), ev.events(spark, root), rebuilt_sessions(spark, root)
    )


# --- the session table: runs that resume after the last published logon ----


def read_sessions(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """All rows of a session table (one sub-folder per run), or None when empty."""
    if not files.list_dirs(spark, table_dir):
        return None
    return spark.read.parquet(table_dir).select(*SESSION_COLUMNS)


def high_water(spark: SparkSession, table_dir: str, default: dt.datetime = FIRST_HIGH_WATER) -> dt.datetime:
    """The greatest published logon, or ``default`` for an empty table (one scalar)."""
    table = read_sessions(spark, table_dir)
    if table is None:
        return default
    value = table.agg(F.max("logon")).first()[0]
    return default if value is None else value


def append_run(sessions: DataFrame, table_dir: str, run: str | None = None) -> DataFrame:
    """Append sessions to a session table as one run; returns its rows, also where there are none. A run of the same name is replaced."""
    run = run or f"{run_clock():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    rows = sessions.withColumn("run", F.lit(run))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run").parquet(table_dir)
    table = sessions.sparkSession.read.schema(rows.schema).parquet(table_dir)
    return table.where(F.col("run") == run).select(*SESSION_COLUMNS)


def append_sessions(
    spark: SparkSession,
    curated_events: DataFrame,
    user_rows: DataFrame,
    table_dir: str,
    today: dt.datetime,
    run: str | None = None,
) -> DataFrame:
    """Derive sessions after the table's high-water mark and append them as one run.

    Returns the rows appended by this run.
    """
    mark = high_water(spark, table_dir)
    sessions = derive_sessions(curated_events, user_rows, mark, today)
    return append_run(sessions, table_dir, run)


def changes_to_sessions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The whole flow: curate and publish events and accounts, then derive and append sessions.

    Sessions come from the published tables, not from the change logs, and
    the high-water mark from the session table itself.
    """
    base = out or fresh_dir(spark, "sessions-flow")
    events = publish(spark, ev.latest_events(ev.events(spark, root)), "ecevent_latest", base)
    accounts = publish(spark, ev.account_variants(ev.users(spark, root)), "ecuser_variants", base)
    return append_sessions(spark, events, accounts, published_dir(spark, "sessions", base), TODAY)


def sessions_resume(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Two runs into one session table, the second resuming after the first's last logon."""
    table_dir = published_dir(spark, "sessions", out or fresh_dir(spark, "sessions-resume"))
    events = ev.latest_events(ev.events(spark, root))
    accounts = ev.users(spark, root)
    first = append_sessions(spark, events, accounts, table_dir, FIRST_RUN_TODAY, run="1")
    return first.union(append_sessions(spark, events, accounts, table_dir, TODAY, run="2"))


# --- the same results in SQL, run by DuckDB over the raw tables in tests ---

def session_events_sql(high_water: str, today: str) -> str:
    """SQL (DuckDB) of the session events between two SQL timestamp expressions."""
    return f"""
WITH evl AS ({ev.CURATE_ECEVENT_LATEST_SQL})
SELECT CAST(e.ectimestamp AS DATE) AS dt, e.che_name, u.name,
       CASE WHEN e.type_description = 'LGON' THEN e.ectimestamp END AS logontime,
       CASE WHEN e.type_description = 'LGOF' THEN e.ectimestamp END AS logofftime
FROM evl e JOIN ecuser_changes u ON e.operator_name = u.user_id
WHERE e.type_description IN ('LGON', 'LGOF')
  AND e.ectimestamp > {high_water} AND e.ectimestamp < {today}
  AND NOT (e.che_name BETWEEN 'A' AND 'Z')
"""


def pair_sessions_sql(high_water: str, today: str) -> str:
    return f"""
WITH se AS ({session_events_sql(high_water, today)}),
lon AS (SELECT DISTINCT dt, che_name, name, logontime FROM se WHERE logontime IS NOT NULL),
lof AS (SELECT dt, che_name, name, logofftime FROM se WHERE logofftime IS NOT NULL)
SELECT lo.dt, lo.che_name, lo.name, lo.logontime,
       (SELECT min(lf.logofftime) FROM lof lf
        WHERE lf.dt = lo.dt AND lf.che_name = lo.che_name AND lf.name = lo.name
          AND lf.logofftime > lo.logontime) AS logofftime
FROM lon lo
"""


def operator_sessions_sql(high_water: str, today: str) -> str:
    return f"""
WITH o AS (
  SELECT *, lead(logontime) OVER (PARTITION BY che_name ORDER BY logontime, name NULLS LAST) AS nxt
  FROM ({pair_sessions_sql(high_water, today)})
),
f AS (
  SELECT che_name, name, logontime AS logon,
         coalesce(logofftime, CASE WHEN nxt IS NULL THEN CAST(dt + 1 AS TIMESTAMP)
                                   ELSE nxt - INTERVAL 1 SECOND END) AS logoff
  FROM o
)
SELECT che_name, name, logon,
       CASE WHEN logoff < logon THEN CAST(CAST(logon AS DATE) + 1 AS TIMESTAMP) ELSE logoff END AS logoff
FROM f
"""


_H0 = "TIMESTAMP '2018-03-03 00:00:00'"
_TODAY = "TIMESTAMP '2018-12-01 00:00:00'"

SESSION_EVENTS_SQL = session_events_sql(_H0, _TODAY)

PAIR_SESSIONS_SQL = pair_sessions_sql(_H0, _TODAY)

_ORDERED_PAIRS_SQL = f"""
WITH p AS ({PAIR_SESSIONS_SQL})
SELECT *, lead(logontime) OVER (PARTITION BY che_name ORDER BY logontime, name NULLS LAST) AS nxt FROM p
"""

CLOSE_LAST_SESSION_SQL = f"""
SELECT che_name, name, logontime AS logon, CAST(dt + 1 AS TIMESTAMP) AS logoff
FROM ({_ORDERED_PAIRS_SQL}) WHERE nxt IS NULL AND logofftime IS NULL
"""

CLOSE_AT_NEXT_LOGON_SQL = f"""
SELECT che_name, name, logontime AS logon, nxt - INTERVAL 1 SECOND AS logoff
FROM ({_ORDERED_PAIRS_SQL}) WHERE nxt IS NOT NULL AND logofftime IS NULL
"""

_FILLED_SQL = f"""
SELECT che_name, name, logontime AS logon,
       coalesce(logofftime, CASE WHEN nxt IS NULL THEN CAST(dt + 1 AS TIMESTAMP) ELSE nxt - INTERVAL 1 SECOND END)
         AS logoff
FROM ({_ORDERED_PAIRS_SQL})
"""

REPAIR_INVERTED_SESSIONS_SQL = f"""
SELECT che_name, name, logon, logoff AS bad_logoff, CAST(CAST(logon AS DATE) + 1 AS TIMESTAMP) AS logoff
FROM ({_FILLED_SQL}) WHERE logoff < logon
"""

OPERATOR_SESSIONS_SQL = operator_sessions_sql(_H0, _TODAY)

OPERATOR_SESSION_HOURS_SQL = f"""
SELECT name, CAST(logon AS DATE) AS logon_date, count(*) AS n_sessions,
       sum(date_diff('second', date_trunc('second', logon), date_trunc('second', logoff)))::BIGINT AS seconds,
       count(DISTINCT che_name) AS n_machines
FROM ({OPERATOR_SESSIONS_SQL}) GROUP BY ALL
"""

ORPHAN_LOGOFF_SESSIONS_SQL = f"""
WITH se AS ({SESSION_EVENTS_SQL}),
p AS ({PAIR_SESSIONS_SQL}),
orph AS (
  SELECT DISTINCT dt, che_name, name, logofftime FROM se s
  WHERE logofftime IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM p WHERE p.dt = s.dt AND p.che_name = s.che_name AND p.name = s.name
      AND p.logofftime = s.logofftime)
),
allo AS (
  SELECT che_name, name, logofftime, 1 AS is_orphan FROM orph
  UNION ALL SELECT che_name, name, logofftime, 0 FROM p WHERE logofftime IS NOT NULL
),
o AS (SELECT *, lag(logofftime) OVER (PARTITION BY che_name ORDER BY logofftime, name NULLS LAST) AS prev FROM allo)
SELECT che_name, name, prev - INTERVAL 1 SECOND AS logon, logofftime AS logoff FROM o WHERE is_orphan = 1
"""

MOVE_OPERATOR_ATTRIBUTION_SQL = f"""
WITH mvs AS (SELECT DISTINCT mve_gkey, che_carry, t_fetch FROM ({mv.CURATE_MOVE_EVENT_SQL})),
nm AS (SELECT DISTINCT che_id, che_name FROM ecevent_changes WHERE che_name IS NOT NULL AND che_id IS NOT NULL),
s AS ({OPERATOR_SESSIONS_SQL}),
m AS (
  SELECT x.mve_gkey, x.che_carry, x.t_fetch, s.che_name, s.name, s.logon
  FROM mvs x JOIN nm ON nm.che_id = x.che_carry
  JOIN s ON s.che_name = nm.che_name AND s.logon <= x.t_fetch AND x.t_fetch < s.logoff
)
SELECT * FROM m
UNION ALL
SELECT mve_gkey, che_carry, t_fetch, NULL, NULL, NULL FROM mvs x
WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.mve_gkey = x.mve_gkey AND m.che_carry = x.che_carry
                  AND m.t_fetch = x.t_fetch)
"""

CHANGES_TO_SESSIONS_SQL = OPERATOR_SESSIONS_SQL

SESSIONS_RESUME_SQL = f"""
WITH run1 AS ({operator_sessions_sql(_H0, "TIMESTAMP '2018-07-01 00:00:00'")}),
run2 AS ({operator_sessions_sql("(SELECT coalesce(max(logon), " + _H0 + ") FROM run1)", _TODAY)})
SELECT * FROM run1 UNION ALL SELECT * FROM run2
"""

MACHINE_DAY_UTILISATION_SQL = f"""
WITH s AS ({OPERATOR_SESSIONS_SQL}),
p0 AS (
  SELECT che_name, name, logon, logoff,
         CAST(unnest(generate_series(CAST(logon AS DATE), CAST(logoff AS DATE), INTERVAL 1 DAY)) AS DATE) AS day
  FROM s
),
p AS (
  SELECT che_name, day, name, logon, greatest(logon, CAST(day AS TIMESTAMP)) AS st,
         least(logoff, CAST(day + 1 AS TIMESTAMP)) AS en
  FROM p0
),
q AS (SELECT * FROM p WHERE en > st),
r AS (
  SELECT *, max(en) OVER (PARTITION BY che_name, day ORDER BY st, en, name NULLS LAST, logon
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
  FROM q
),
t AS (
  SELECT *, sum(CASE WHEN prev_end IS NULL OR st > prev_end THEN 1 ELSE 0 END)
              OVER (PARTITION BY che_name, day ORDER BY st, en, name NULLS LAST, logon
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS k
  FROM r
),
u AS (SELECT che_name, day, k, min(st) AS st, max(en) AS en FROM t GROUP BY ALL),
c AS (
  SELECT che_name, day, sum(date_diff('second', date_trunc('second', st), date_trunc('second', en)))::BIGINT AS covered_seconds
  FROM u GROUP BY ALL
),
n AS (
  SELECT che_name, day, count(DISTINCT (name, logon)) AS n_sessions, count(DISTINCT name) AS n_operators
  FROM q GROUP BY ALL
)
SELECT c.che_name, c.day, c.covered_seconds, n.n_sessions, n.n_operators
FROM c JOIN n ON c.che_name = n.che_name AND c.day = n.day
"""
