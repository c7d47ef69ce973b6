"""Telemetry landing rows: routing by file name, validation, stamping and typing.

Landing rows arrive as text from files. Snapshot files carry a marker in
their name; everything else is a change file whose rows bring their own
operation code.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quaylake.functions import parse_time_text, time_text_is_valid, ts_literal

# Case-sensitive marker in the path of snapshot ("initial load") files.
SNAPSHOT_MARKER = "LOAD"
# Source tag of telemetry rows.
TELEMETRY_SOURCE = "TELEM"
# Operation code given to snapshot rows.
SNAPSHOT_OPERATION = "L"

TIME_COLUMNS = ["servertimestamp", "rovertimestamp"]
READING_COLUMNS = [
    "mjid", "chid", "azimuth", "localx", "localy", "spreaderazimuth", "gpsstatustypeid", "navstatustypeid",
    "latchtypeid", "vehicletypeid", "signalstrength", "velocity", "spreaderheight", "flags",
    "workzonetypeid", "activeoridletime",
]
LANDING_COLUMNS = ["file_path", "dboperationtype", *TIME_COLUMNS, *READING_COLUMNS]
LOG_COLUMNS = ["sourcesystem", "dboperationtype", "audtdateadded", *TIME_COLUMNS, *READING_COLUMNS]


def read_landing(spark: SparkSession, path: str, schema: T.StructType, file_format: str = "csv", **options) -> DataFrame:
    """Landing files as rows with the path of the file each row came from (``file_path``).

    The path comes from the file source's hidden ``_metadata`` column, so
    routing by file name needs no listing or moving of files.
    """
    reader = spark.read.schema(schema).format(file_format).options(**options)
    return reader.load(path).withColumn("file_path", F.col("_metadata.file_path"))


def is_snapshot_file(path: str | Column = "file_path", marker: str = SNAPSHOT_MARKER) -> Column:
    """The path contains the snapshot marker (case-sensitive); a NULL path does not."""
    p = F.col(path) if isinstance(path, str) else path
    return F.coalesce(p.contains(marker), F.lit(False))


def route(df: DataFrame, marker: str = SNAPSHOT_MARKER) -> DataFrame:
    """Add ``zone``: ``initial`` for snapshot files, ``incremental`` otherwise."""
    zone = F.when(is_snapshot_file("file_path", marker), F.lit("initial")).otherwise(F.lit("incremental"))
    return df.withColumn("zone", zone)


def snapshot_rows(df: DataFrame) -> DataFrame:
    return df.where(is_snapshot_file())


def change_rows(df: DataFrame) -> DataFrame:
    return df.where(~is_snapshot_file())


def effective_operation() -> Column:
    """Snapshot rows count as ``L``; change rows keep the operation they carry."""
    return F.when(is_snapshot_file(), F.lit(SNAPSHOT_OPERATION)).otherwise(F.col("dboperationtype"))


def rejection_reason() -> Column:
    """Why a landing row is quarantined, or NULL for a clean row (first reason wins)."""
    def bad(c: str) -> Column:
        return F.col(c).isNotNull() & ~F.coalesce(time_text_is_valid(c), F.lit(False))

    return (
        F.when(bad("rovertimestamp"), F.lit("bad_rovertimestamp"))
        .when(bad("servertimestamp"), F.lit("bad_servertimestamp"))
        .when(F.col("chid").isNull(), F.lit("missing_chid"))
    )


def typed(df: DataFrame) -> DataFrame:
    """Landing rows with both time texts parsed (invalid text becomes NULL)."""
    return df.withColumns({c: parse_time_text(c) for c in TIME_COLUMNS})


def stamp(
    df: DataFrame,
    source: str = TELEMETRY_SOURCE,
    operation: str | None = None,
    load_ts: dt.datetime | None = None,
) -> DataFrame:
    """Add the change envelope: source tag, operation (kept if None) and load time."""
    cols = {"sourcesystem": F.lit(source)}
    if operation is not None:
        cols["dboperationtype"] = F.lit(operation)
    if load_ts is not None:
        cols["audtdateadded"] = ts_literal(load_ts)
    return df.withColumns(cols)


def snapshot_load(landing: DataFrame, load_ts: dt.datetime) -> DataFrame:
    """Snapshot files to change-log rows: dedup the landed text, stamp ``L``, type the times."""
    rows = snapshot_rows(landing).drop("file_path").distinct()
    return typed(stamp(rows, operation=SNAPSHOT_OPERATION, load_ts=load_ts)).select(*LOG_COLUMNS)


def change_load(landing: DataFrame, load_ts: dt.datetime | None) -> DataFrame:
    """Change files to change-log rows: no dedup, operation kept, times typed."""
    rows = stamp(change_rows(landing), load_ts=load_ts)
    cols = LOG_COLUMNS if load_ts is not None else [c for c in LOG_COLUMNS if c != "audtdateadded"]
    return typed(rows).select(*cols)
