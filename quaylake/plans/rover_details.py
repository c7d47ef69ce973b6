"""Rover and vehicle details: curation of ``rover_details_changes``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quaylake.functions import TERMINAL_ZONE
from quaylake.operators import fill, strict
from quaylake.sources.tables import ROVER_DETAILS_CHANGES, read_table
from quaylake.spec import CurationSpec, HistorySpec

ROVER_COLUMNS = [
    "sourcesystem", "mjid", "chid", "status", "softwareversion", "lastdetailtimestamp",
    "sourcesystemtimestamp", "lastplctimestamp", "vehicletypeid",
]
VEHICLE_COLUMNS = [
    "sourcesystem", "chid", "mjid", "status", "softwareversion", "lastdetailtimestamp",
    "lastplctimestamp", "vehicletypeid",
]
BATCH_COLUMNS = [
    "sourcesystem", "mjid", "chid", "status", "softwareversion", "lastdetailtimestamp",
    "lastplctimestamp", "vehicletypeid", "ipaddress",
]
TYPE_PAYLOAD = ["sourcesystem", "chid", "vehicletypeid", "status"]


def details(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, ROVER_DETAILS_CHANGES)


# Each rover unit's latest detail, with its New York local time.
ROVER_SPEC = CurationSpec(
    table="roverdetails", source=ROVER_DETAILS_CHANGES, key=("mjid",), versions=(strict("lastdetailtimestamp"),),
    columns=ROVER_COLUMNS, deletes="hard_max_only",
    expressions={"sourcesystemtimestamp": f"convert_timezone('UTC', '{TERMINAL_ZONE}', lastdetailtimestamp)"},
)
# Each vehicle's latest details, a missing controller time filled (and published) as 1900-01-01.
VEHICLE_SPEC = CurationSpec(
    table="vehicledetails", source=ROVER_DETAILS_CHANGES, key=("chid",),
    versions=(strict("lastdetailtimestamp"), fill("lastplctimestamp")), columns=VEHICLE_COLUMNS,
    deletes="hard_before",
)


# Only the newest load of the whole table, minus delete records.
BATCH_SPEC = HistorySpec(table="roverdetails_batch", source=ROVER_DETAILS_CHANGES, key=("mjid",), columns=BATCH_COLUMNS, newest_load=True)
# Every distinct vehicle, type and status with the last time it was loaded.
TYPE_SPEC = HistorySpec(
    table="vehicletype_history", source=ROVER_DETAILS_CHANGES, key=("chid",), columns=(*TYPE_PAYLOAD, "audtdateadded"),
    maxima={"audtdateadded": "max(audtdateadded)"}, deletes="hard",
)


def rover_details(changes: DataFrame) -> DataFrame:
    """Each rover unit's latest detail; deletes count only against the maximum.

    A ``D`` row carrying the newest live time still matches and is published.
    """
    return ROVER_SPEC.curate(changes)


def curate_rover_details(spark: SparkSession, root: str) -> DataFrame:
    return rover_details(details(spark, root))


def vehicle_details(changes: DataFrame) -> DataFrame:
    """Each vehicle's latest details; a missing controller time is filled with 1900-01-01."""
    return VEHICLE_SPEC.curate(changes)


def curate_vehicle_details(spark: SparkSession, root: str) -> DataFrame:
    return vehicle_details(details(spark, root))


def rover_details_latest_batch(spark: SparkSession, root: str) -> DataFrame:
    """Only the newest load of the whole table, minus delete records."""
    return BATCH_SPEC.curate(details(spark, root))


def type_history(changes: DataFrame) -> DataFrame:
    """Every distinct vehicle, type and status with the last time it was loaded."""
    return TYPE_SPEC.curate(changes)


def vehicle_type_history(spark: SparkSession, root: str) -> DataFrame:
    return type_history(details(spark, root))


# --- the same results in SQL, run by DuckDB over the raw tables in tests ---

CURATE_ROVER_DETAILS_SQL = """
WITH m AS (
  SELECT mjid, max(lastdetailtimestamp) AS m FROM rover_details_changes
  WHERE mjid IS NOT NULL AND dboperationtype <> 'D' GROUP BY mjid
)
SELECT DISTINCT r.sourcesystem, r.mjid, r.chid, r.status, r.softwareversion, r.lastdetailtimestamp,
       CAST((r.lastdetailtimestamp AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York' AS TIMESTAMP)
         AS sourcesystemtimestamp,
       r.lastplctimestamp, r.vehicletypeid
FROM rover_details_changes r JOIN m ON r.mjid = m.mjid AND r.lastdetailtimestamp = m.m
"""

CURATE_VEHICLE_DETAILS_SQL = """
WITH f AS (
  SELECT * REPLACE (coalesce(lastplctimestamp, TIMESTAMP '1900-01-01') AS lastplctimestamp)
  FROM rover_details_changes WHERE dboperationtype <> 'D' AND chid IS NOT NULL
),
w AS (
  SELECT *, max(lastdetailtimestamp) OVER (PARTITION BY chid) AS m1, max(lastplctimestamp) OVER (PARTITION BY chid) AS m2
  FROM f
)
SELECT DISTINCT sourcesystem, chid, mjid, status, softwareversion, lastdetailtimestamp, lastplctimestamp, vehicletypeid
FROM w WHERE lastdetailtimestamp = m1 AND lastplctimestamp = m2
"""

ROVER_DETAILS_LATEST_BATCH_SQL = """
SELECT DISTINCT sourcesystem, mjid, chid, status, softwareversion, lastdetailtimestamp, lastplctimestamp,
       vehicletypeid, ipaddress
FROM rover_details_changes
WHERE audtdateadded = (SELECT max(audtdateadded) FROM rover_details_changes) AND dboperationtype <> 'D'
"""

VEHICLE_TYPE_HISTORY_SQL = """
SELECT sourcesystem, chid, vehicletypeid, status, max(audtdateadded) AS audtdateadded
FROM rover_details_changes WHERE dboperationtype <> 'D'
GROUP BY sourcesystem, chid, vehicletypeid, status
"""
