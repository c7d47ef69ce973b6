"""Machine login periods: curation of ``che_session_changes``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quaylake.operators import floor, strict
from quaylake.sources.tables import CHE_SESSION_CHANGES, read_table
from quaylake.spec import CurationSpec, HistorySpec

PERIOD_COLUMNS = ["sourcesystem", "gkey", "che_operator", "che", "t_login", "t_logout"]


def periods(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CHE_SESSION_CHANGES)


# The progress of every login period: the latest load, login and logout of each payload.
PROGRESS_SPEC = HistorySpec(
    table="che_session_progress", source=CHE_SESSION_CHANGES, key=("gkey",),
    columns=("sourcesystem", "audtdateadded", "gkey", "che_operator", "che", "t_login", "t_logout"), deletes="soft",
    maxima={"audtdateadded": "max(audtdateadded)", "t_login": "max(t_login)",
            "t_logout": "coalesce(max(t_logout), timestamp_ntz'1900-01-01')"},
)


def login_progress(changes: DataFrame) -> DataFrame:
    """One row per login-period payload with the latest load, login and logout.

    Soft deletes are dropped before grouping; an open period publishes the
    1900-01-01 floor as its logout.
    """
    return PROGRESS_SPEC.curate(changes)


def che_session_progress(spark: SparkSession, root: str) -> DataFrame:
    return login_progress(periods(spark, root))


# The published login-period table: newest logout (floored) and newest login.
CHE_SESSION_SPEC = CurationSpec(
    table="che_session", source=CHE_SESSION_CHANGES, key=("gkey",), versions=(floor("t_logout"), strict("t_login")),
    columns=PERIOD_COLUMNS, deletes="soft_after",
)


def curate_che_session_latest(spark: SparkSession, root: str) -> DataFrame:
    """Each login period by its newest logout (floored) and newest login; soft deletes after."""
    return CHE_SESSION_SPEC.curate(periods(spark, root))


CHE_SESSION_PROGRESS_SQL = """
SELECT sourcesystem, max(audtdateadded) AS audtdateadded, gkey, che_operator, che,
       max(t_login) AS t_login, coalesce(max(t_logout), TIMESTAMP '1900-01-01') AS t_logout
FROM che_session_changes WHERE is_deleted = false
GROUP BY sourcesystem, gkey, che_operator, che
"""

CURATE_CHE_SESSION_LATEST_SQL = """
WITH w AS (
  SELECT *,
         coalesce(max(t_logout) OVER (PARTITION BY gkey), TIMESTAMP '1900-01-01') AS m1,
         max(t_login) OVER (PARTITION BY gkey) AS m2
  FROM che_session_changes WHERE gkey IS NOT NULL
)
SELECT DISTINCT sourcesystem, gkey, che_operator, che, t_login, t_logout FROM w
WHERE coalesce(t_logout, TIMESTAMP '1900-01-01') = m1 AND t_login = m2 AND is_deleted = false
"""
