"""Maintenance work orders: id resolution, text cleaning, curation."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaylake.functions import flatten_line_breaks, resolve_long
from quaylake.operators import latest, strict
from quaylake.sources import sinks
from quaylake.sources.tables import WORKORDER_CHANGES, read_log, read_table
from quaylake.spec import CurationSpec
from quaylake.workspace import fresh_dir, run_clock

# Free-text columns whose CR LF pairs are flattened to spaces.
TEXT_COLUMNS = ["workplan", "issuemessage", "closemessage", "workdone"]
LOG_COLUMNS = [
    "sourcesystem", "dboperationtype", "audtdateadded", "workorderid", "operationalassetid", "worktypeid",
    "departmentid", "workplan", "issuemessage", "closemessage", "workdone", "estimatedstartdate",
    "createtime", "updatetime", "rowstatusid", "priority",
]
PUBLISHED_COLUMNS = [c for c in LOG_COLUMNS if c not in ("dboperationtype", "audtdateadded")]


def workorders(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, WORKORDER_CHANGES)


def resolve_workorder_id(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct id text with its 64-bit value (NULL when it does not convert) and row count."""
    return (
        workorders(spark, root)
        .groupBy("workorderid")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select("workorderid", resolve_long("workorderid").alias("workorderid_long"), "n_rows")
    )


def clean(changes: DataFrame) -> DataFrame:
    """Typed id and flattened text, in place: rows are never multiplied or lost."""
    return changes.withColumns(
        {"workorderid": resolve_long("workorderid")} | {c: flatten_line_breaks(c) for c in TEXT_COLUMNS}
    ).select(*LOG_COLUMNS)


def load_text(changes: DataFrame) -> DataFrame:
    return clean(changes).distinct()


def load_workorder_text(spark: SparkSession, root: str, log_dir: str | None = None, load: str | None = None) -> DataFrame:
    """Append the cleaned, deduplicated work orders to the work-order change log as one load.

    ``load`` names the load: running one again under its name replaces it.
    """
    log_dir = log_dir or fresh_dir(spark, "workorder-log")
    load = load or f"load-{run_clock():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    path = sinks.append_load(load_text(workorders(spark, root)), log_dir, load)
    return spark.read.parquet(path)


# The published work-order table: typed ids and flattened text, newest update, hard deletes first.
WORKORDER_SPEC = CurationSpec(
    table="workorder", source=WORKORDER_CHANGES, key=("workorderid",), versions=(strict("updatetime"),),
    columns=PUBLISHED_COLUMNS, deletes="hard_before", prepare=clean,
)


def curate_workorder_latest(spark: SparkSession, root: str) -> DataFrame:
    """Newest version by update time, hard deletes removed first (a deleted order keeps its last live row)."""
    return WORKORDER_SPEC.curate(workorders(spark, root))


def curate_workorder_multi(spark: SparkSession, root: str) -> DataFrame:
    """Rows at the maxima of update time, estimated start and load time; hard deletes first."""
    versions = [strict("updatetime"), strict("estimatedstartdate"), strict("audtdateadded")]
    return latest(clean(workorders(spark, root)), ["workorderid"], versions, PUBLISHED_COLUMNS,
                  deletes="hard_before")


def read_workorder_log(spark: SparkSession, log_dir: str) -> DataFrame:
    return read_log(spark, log_dir)


# --- the same results in SQL, run by DuckDB over the raw tables in tests ---

_ID_SQL = (
    "CASE WHEN regexp_full_match(trim(workorderid, ' '), '[+-]?[0-9]+') "
    "THEN try_cast(trim(workorderid, ' ') AS BIGINT) END"
)
_CLEAN_SQL = f"""
SELECT sourcesystem, dboperationtype, audtdateadded, {_ID_SQL} AS workorderid, operationalassetid, worktypeid,
       departmentid,
       replace(workplan, chr(13) || chr(10), ' ') AS workplan,
       replace(issuemessage, chr(13) || chr(10), ' ') AS issuemessage,
       replace(closemessage, chr(13) || chr(10), ' ') AS closemessage,
       replace(workdone, chr(13) || chr(10), ' ') AS workdone,
       estimatedstartdate, createtime, updatetime, rowstatusid, priority
FROM workorder_changes
"""
_PUBLISHED_SQL = (
    "sourcesystem, workorderid, operationalassetid, worktypeid, departmentid, workplan, issuemessage, "
    "closemessage, workdone, estimatedstartdate, createtime, updatetime, rowstatusid, priority"
)

RESOLVE_WORKORDER_ID_SQL = f"""
SELECT workorderid, {_ID_SQL} AS workorderid_long, count(*) AS n_rows FROM workorder_changes GROUP BY workorderid
"""

LOAD_WORKORDER_TEXT_SQL = f"SELECT DISTINCT * FROM ({_CLEAN_SQL})"

CURATE_WORKORDER_LATEST_SQL = f"""
WITH c AS ({_CLEAN_SQL}),
w AS (SELECT *, max(updatetime) OVER (PARTITION BY workorderid) AS m FROM c
      WHERE dboperationtype <> 'D' AND workorderid IS NOT NULL)
SELECT DISTINCT {_PUBLISHED_SQL} FROM w WHERE updatetime = m
"""

CURATE_WORKORDER_MULTI_SQL = f"""
WITH c AS ({_CLEAN_SQL}),
w AS (SELECT *, max(updatetime) OVER (PARTITION BY workorderid) AS m1,
             max(estimatedstartdate) OVER (PARTITION BY workorderid) AS m2,
             max(audtdateadded) OVER (PARTITION BY workorderid) AS m3
      FROM c WHERE dboperationtype <> 'D' AND workorderid IS NOT NULL)
SELECT DISTINCT {_PUBLISHED_SQL} FROM w WHERE updatetime = m1 AND estimatedstartdate = m2 AND audtdateadded = m3
"""
