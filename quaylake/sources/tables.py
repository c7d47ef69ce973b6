"""Reading change logs and published tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Change logs of the terminal operating system.
UNIT_CHANGES = "unit_changes"
MOVE_EVENT_CHANGES = "move_event_changes"
CHE_SESSION_CHANGES = "che_session_changes"
ECEVENT_CHANGES = "ecevent_changes"
ECUSER_CHANGES = "ecuser_changes"
# Vehicle telemetry: raw landing rows and the rover detail change log.
ROVER_POSITION = "rover_position"
ROVER_DETAILS_CHANGES = "rover_details_changes"
# Maintenance: work orders, assets, tasks, and the small tables that share one change log.
WORKORDER_CHANGES = "workorder_changes"
ASSET_CHANGES = "asset_changes"
TASK_CHANGES = "task_changes"
REFERENCE_CHANGES = "reference_changes"


def table_path(root: str, name: str) -> str:
    """Tables under a root folder are stored as ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A Parquet table by name under ``root``.

    Nothing is selected here: callers project what they need and Catalyst
    prunes the scan to those columns and pushes their filters into it.
    """
    return spark.read.parquet(table_path(root, name))


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """A change-log folder made of one sub-folder per load (see ``sinks.append_load``)."""
    return spark.read.option("recursiveFileLookup", "true").parquet(path)
