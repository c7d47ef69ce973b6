"""Equipment events and operator accounts: curation and account-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaylake.operators import strict
from quaylake.plans.common import publish
from quaylake.sources.sql import run_sql
from quaylake.sources.tables import ECEVENT_CHANGES, ECUSER_CHANGES, read_table
from quaylake.spec import CurationSpec, HistorySpec

# Published event columns; the event time is published as ``ectimestamp``.
EVENT_COLUMNS = [
    "sourcesystem", "gkey", "ectimestamp", "type", "che_id", "che_name", "operator_name", "sub_type",
    "type_description", "unit_id_name", "pow_name", "work_queue", "move_kind",
]
EVENT_PAYLOAD = [
    "sourcesystem", "gkey", "che_id", "che_name", "operator_name", "type_description", "unit_id_name",
    "pow_name", "deleted_dt", "is_deleted",
]
USER_PAYLOAD = ["sourcesystem", "gkey", "yard", "pkey", "name", "user_id"]

# Event type codes of operator logons and logoffs.
LOGON = "LGON"
LOGOFF = "LGOF"


def events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, ECEVENT_CHANGES)


def users(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, ECUSER_CHANGES)


# The published event table: each event at its newest event time, deletes ignored.
ECEVENT_SPEC = CurationSpec(
    table="ecevent", source=ECEVENT_CHANGES, key=("gkey",), versions=(strict("timestamp"),),
    columns=EVENT_COLUMNS, expressions={"ectimestamp": "`timestamp`"},
)


# Every distinct event payload with its latest event time, delete markers included.
ECEVENT_HISTORY_SPEC = HistorySpec(
    table="ecevent_history", source=ECEVENT_CHANGES, key=("gkey",), columns=("sourcesystem", "gkey", "ectimestamp", *EVENT_PAYLOAD[2:]),
    maxima={"ectimestamp": "max(`timestamp`)"},
)
# Every distinct account variant with the time it was last loaded, deletes included.
ECUSER_SPEC = HistorySpec(
    table="ecuser", source=ECUSER_CHANGES, key=("gkey",), columns=(*USER_PAYLOAD, "audtdateadded"), maxima={"audtdateadded": "max(audtdateadded)"},
)


def latest_events(changes: DataFrame) -> DataFrame:
    """Each event at its newest event time; deletes ignored, so tombstones stay as rows."""
    return ECEVENT_SPEC.curate(changes)


def curate_ecevent_latest(spark: SparkSession, root: str) -> DataFrame:
    return latest_events(events(spark, root))


def event_history(changes: DataFrame) -> DataFrame:
    """One row per distinct event payload with its latest event time."""
    return ECEVENT_HISTORY_SPEC.curate(changes)


def curate_ecevent_history(spark: SparkSession, root: str) -> DataFrame:
    return event_history(events(spark, root))


def account_variants(changes: DataFrame) -> DataFrame:
    """Every distinct account variant with the time it was last loaded; deletes included."""
    return ECUSER_SPEC.curate(changes)


def curate_ecuser(spark: SparkSession, root: str) -> DataFrame:
    return account_variants(users(spark, root))


# Login ids with several names or accounts, in Spark SQL over the account change log.
NAME_CONFLICTS_QUERY = """
SELECT user_id, count(DISTINCT name) AS n_names, count(DISTINCT gkey) AS n_accounts
FROM {ecuser_changes}
WHERE user_id IS NOT NULL
GROUP BY user_id
HAVING count(DISTINCT name) > 1 OR count(DISTINCT gkey) > 1
"""


def user_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Login ids that map to several names or accounts (they multiply joined sessions)."""
    return run_sql(spark, {ECUSER_CHANGES: users(spark, root)}, NAME_CONFLICTS_QUERY)


def unknown_operator(curated_events: DataFrame, user_rows: DataFrame) -> DataFrame:
    """Logon and logoff events whose operator id is NULL or matches no account."""
    marks = curated_events.where(F.col("type_description").isin(LOGON, LOGOFF))
    known = user_rows.select(F.col("user_id").alias("__user_id")).where(F.col("__user_id").isNotNull()).distinct()
    orphans = marks.join(known, marks["operator_name"] == known["__user_id"], "left_anti")
    reason = F.when(F.col("operator_name").isNull(), F.lit("missing_operator")).otherwise(F.lit("unknown_operator"))
    return orphans.select(
        "gkey", "ectimestamp", "che_name", "operator_name", "type_description", reason.alias("reason")
    )


def unknown_operator_events(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Quarantine logon/logoff events of unknown operators into their own table."""
    quarantined = unknown_operator(latest_events(events(spark, root)), users(spark, root))
    return publish(spark, quarantined, "unknown_operator_events", out)


# --- the same results in SQL, run by DuckDB over the raw tables in tests ---

CURATE_ECEVENT_LATEST_SQL = """
WITH w AS (SELECT *, max("timestamp") OVER (PARTITION BY gkey) AS m FROM ecevent_changes WHERE gkey IS NOT NULL)
SELECT DISTINCT sourcesystem, gkey, "timestamp" AS ectimestamp, type, che_id, che_name, operator_name, sub_type,
       type_description, unit_id_name, pow_name, work_queue, move_kind
FROM w WHERE "timestamp" = m
"""

CURATE_ECEVENT_HISTORY_SQL = """
SELECT sourcesystem, gkey, max("timestamp") AS ectimestamp, che_id, che_name, operator_name, type_description,
       unit_id_name, pow_name, deleted_dt, is_deleted
FROM ecevent_changes
GROUP BY sourcesystem, gkey, che_id, che_name, operator_name, type_description, unit_id_name, pow_name,
         deleted_dt, is_deleted
"""

CURATE_ECUSER_SQL = """
SELECT sourcesystem, gkey, yard, pkey, name, user_id, max(audtdateadded) AS audtdateadded
FROM ecuser_changes GROUP BY sourcesystem, gkey, yard, pkey, name, user_id
"""

USER_NAME_CONFLICTS_SQL = """
SELECT user_id, count(DISTINCT name) AS n_names, count(DISTINCT gkey) AS n_accounts
FROM ecuser_changes WHERE user_id IS NOT NULL GROUP BY user_id
HAVING count(DISTINCT name) > 1 OR count(DISTINCT gkey) > 1
"""

UNKNOWN_OPERATOR_EVENTS_SQL = f"""
WITH ev AS ({CURATE_ECEVENT_LATEST_SQL})
SELECT gkey, ectimestamp, che_name, operator_name, type_description,
       CASE WHEN operator_name IS NULL THEN 'missing_operator' ELSE 'unknown_operator' END AS reason
FROM ev
WHERE type_description IN ('LGON', 'LGOF')
  AND (operator_name IS NULL OR operator_name NOT IN (SELECT user_id FROM ecuser_changes WHERE user_id IS NOT NULL))
"""
