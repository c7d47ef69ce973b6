"""Where jobs put the tables they write, and the run clock.

Published tables, change logs and stream state live under the folder named by
the session setting ``spark.quaylake.home``, so that every application finds
what earlier ones published. Where it is unset, they live under the folder
named by ``spark.checkpoint.dir``, or else in the SQL warehouse. Checkpoints
that cut lineage go to a folder of their own for each application, which Spark
names.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for tables written by jobs; the same for every application with these settings."""
    for setting in ("spark.quaylake.home", "spark.checkpoint.dir"):
        if folder := spark.conf.get(setting, None):
            return folder.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    For a small intermediate used by several branches of a job (session events,
    session pairs): every branch then reads the checkpoint instead of
    recomputing the scans and shuffles upstream, and a lost executor does not
    send the job back to the raw change logs.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/checkpoints")
    return df.checkpoint(eager=True)


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder under the shared root, unique to this call."""
    stamp = dt.datetime.now(dt.UTC).strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark)}/quaylake/{name}-{stamp}-{uuid.uuid4().hex[:8]}"


def run_clock() -> dt.datetime:
    """The load time of a run: the current UTC time in whole seconds, read once."""
    return dt.datetime.now(dt.UTC).replace(tzinfo=None, microsecond=0)


def local_path(path: str) -> str:
    """A ``file:`` URI as a plain local path (other schemes are returned unchanged)."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path
