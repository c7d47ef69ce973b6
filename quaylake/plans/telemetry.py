"""Vehicle telemetry: landing, change log, curated positions and position reports.

Positions are published with New York local time and date and partitioned by
that local date, so readers prune to the days they need.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaylake.functions import TERMINAL_ZONE, parse_time_text, seconds_between, ts_literal, utc_to_local
from quaylake.operators import latest, live_operation, strict
from quaylake.plans.common import published_dir
from quaylake.sources import landing, sinks
from quaylake.sources.landing import READING_COLUMNS, TIME_COLUMNS
from quaylake.sources.tables import ROVER_POSITION, read_log, read_table
from quaylake.workspace import fresh_dir, materialize

# Load time of the telemetry snapshot, and of the one run that loaded the change files.
SNAPSHOT_LOAD_TS = dt.datetime(2018, 3, 1, 3, 0, 0)
CHANGES_LOAD_TS = dt.datetime(2018, 12, 1, 0, 0, 0)
# Readings before this UTC instant are not published.
POSITIONS_FROM = dt.datetime(2018, 5, 1)
# A reading is late when it reached the server more than this many seconds after it was taken.
LATE_READING_SECONDS = 3_600

POSITION_COLUMNS = [
    "sourcesystem", "servertimestamp", "rovertimestamp", "sourcesystemtimestamp", "sourcesystemdate",
    *READING_COLUMNS,
]
LATEST_POSITION_COLUMNS = [
    "chid", "rovertimestamp", "sourcesystemtimestamp", "servertimestamp", "mjid", "localx", "localy", "velocity",
]
QUARANTINE_COLUMNS = ["file_path", "dboperationtype", "servertimestamp", "rovertimestamp", "mjid", "chid", "reason"]


def landed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, ROVER_POSITION)


# --- landing ---------------------------------------------------------------


def route_position_files(spark: SparkSession, root: str) -> DataFrame:
    """Every landing row with its zone (snapshot or change file); nothing moved or dropped."""
    return landing.route(landed(spark, root))


def checked(rows: DataFrame) -> DataFrame:
    """Landing rows with ``reason`` (NULL for clean rows) and ``status`` (``quarantine`` or ``clean``)."""
    reason = landing.rejection_reason()
    status = F.when(reason.isNotNull(), F.lit("quarantine")).otherwise(F.lit("clean"))
    return rows.withColumns({"reason": reason, "status": status})


def validate_position_landing(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Quarantine bad landing rows with their reason and load clean rows into a change log; returns the quarantine.

    One pass over the landing rows writes the folder ``checked``, by status;
    the clean rows go on to the change log ``log`` beside it.
    """
    base = out or fresh_dir(spark, "position-landing")
    rows = checked(landed(spark, root))
    rows.write.mode("overwrite").partitionBy("status").parquet(f"{base}/checked")
    written = spark.read.schema(rows.schema).parquet(f"{base}/checked")
    build_change_log(written.where("status = 'clean'").select(*landing.LANDING_COLUMNS), f"{base}/log")
    return written.where("status = 'quarantine'").select(*QUARANTINE_COLUMNS)


def clean_landing(spark: SparkSession, checked_dir: str) -> DataFrame:
    """The clean rows of a checked landing folder, with the landing columns only."""
    return spark.read.parquet(checked_dir).where("status = 'clean'").select(*landing.LANDING_COLUMNS)


def load_position_initial(spark: SparkSession, root: str, log_dir: str | None = None) -> DataFrame:
    """Append the snapshot files to the position change log as one load; returns that load."""
    log_dir = log_dir or fresh_dir(spark, "position-log")
    rows = landing.snapshot_load(landed(spark, root), SNAPSHOT_LOAD_TS)
    path = sinks.append_load(rows, log_dir, f"initial-{SNAPSHOT_LOAD_TS:%Y%m%dT%H%M%S}")
    return spark.read.parquet(path)


def publish_position_changes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish change files directly: a raw CSV copy (times as text) and a typed Parquet copy.

    The input is read and stamped once and persisted for both sinks.
    """
    base = out or fresh_dir(spark, "position-changes")
    stamped = landing.stamp(landing.change_rows(landed(spark, root)))
    columns = ["sourcesystem", "dboperationtype", *TIME_COLUMNS, *READING_COLUMNS]
    typed_columns = [
        "sourcesystem", "dboperationtype", *[parse_time_text(c).alias(c) for c in TIME_COLUMNS], *READING_COLUMNS
    ]
    sinks.write_fanout(
        stamped,
        [
            (columns, "csv", f"{base}/raw", {"header": "true"}),
            (typed_columns, "parquet", f"{base}/typed", {}),
        ],
    )
    return spark.read.parquet(f"{base}/typed")


def build_change_log(landing_rows: DataFrame, log_dir: str) -> None:
    """Write the snapshot load and the change-file load into one change-log folder."""
    sinks.append_load(landing.snapshot_load(landing_rows, SNAPSHOT_LOAD_TS), log_dir,
                      f"initial-{SNAPSHOT_LOAD_TS:%Y%m%dT%H%M%S}")
    sinks.append_load(landing.change_load(landing_rows, CHANGES_LOAD_TS), log_dir,
                      f"changes-{CHANGES_LOAD_TS:%Y%m%dT%H%M%S}")


def build_position_change_log(spark: SparkSession, root: str, log_dir: str | None = None) -> DataFrame:
    """The bag union of the snapshot and change loads, as stored in the change log."""
    log_dir = log_dir or fresh_dir(spark, "position-log")
    build_change_log(landed(spark, root), log_dir)
    return read_log(spark, log_dir).select(*landing.LOG_COLUMNS)


# --- curated positions -----------------------------------------------------


def curate_readings(
    changes: DataFrame,
    columns,
    time_column: str = "rovertimestamp",
    since: dt.datetime | None = None,
    zone: str = TERMINAL_ZONE,
) -> DataFrame:
    """Published readings of a telemetry change log (position, latch, tire, fuel, impact...).

    Rows whose operation is ``D`` or NULL are dropped; a ``D`` row does not
    remove the reading it repeats. Readings before ``since`` (UTC) are left
    out. ``sourcesystemtimestamp`` and ``sourcesystemdate`` are the reading
    time as local wall clock and its date. Rows are deduplicated over
    ``columns``; the UTC time stays in the row, so two instants sharing a local
    time (clocks going back) stay apart.
    """
    rows = changes.where(live_operation())
    if since is not None:
        rows = rows.where(F.col(time_column) >= ts_literal(since))
    local = utc_to_local(time_column, zone)
    rows = rows.withColumns({"sourcesystemtimestamp": local, "sourcesystemdate": F.to_date(local)})
    return rows.select(*columns).distinct()


def curated_positions(landing_rows: DataFrame, columns=POSITION_COLUMNS) -> DataFrame:
    """Published positions from landing rows: snapshot rows count as ``L``, times parsed.

    The same reading landed in two files appears once.
    """
    rows = landing.typed(landing.stamp(landing_rows)).withColumn("dboperationtype", landing.effective_operation())
    return curate_readings(rows, columns, since=POSITIONS_FROM)


def curate_position(spark: SparkSession, root: str, out: str | None = None, table: str = "position") -> DataFrame:
    """Publish positions by local date and register the partitions; returns the dates of this run.

    The table keeps its folder between runs, and only dates present in a run are replaced.
    """
    return publish_positions(landed(spark, root), published_dir(spark, "position", out), table)


def publish_positions(landing_rows: DataFrame, table_dir: str, table: str) -> DataFrame:
    spark, positions = landing_rows.sparkSession, materialize(curated_positions(landing_rows))
    sinks.write_by_date(positions, table_dir, "sourcesystemdate", table=table)
    dates = positions.select("sourcesystemdate").distinct()
    return spark.read.schema(positions.schema).parquet(table_dir).join(dates, "sourcesystemdate", "left_semi").select(*POSITION_COLUMNS)


def position_latest_per_vehicle(spark: SparkSession, root: str) -> DataFrame:
    """Each vehicle's most recent curated readings; all readings tied on the latest time.

    The per-vehicle maximum is a partial aggregate and the match a join on
    (vehicle, time), so a vehicle holding a large share of readings is not
    gathered into one task.
    """
    positions = curated_positions(landed(spark, root))
    return latest(positions, ["chid"], [strict("rovertimestamp")], LATEST_POSITION_COLUMNS)


def daily_first_last(positions: DataFrame) -> DataFrame:
    """First and last reading of each vehicle and local day, in one partial aggregation.

    Ties at the first or last time take the smallest (x, y) pair, NULLs last:
    the minimum of (time, x missing, x, y missing, y) for the first reading, and
    for the last the maximum of (time, x present, not x, y present, not y),
    where bitwise ``not`` reverses the order of x and y without overflow.
    """
    x, y = F.col("localx"), F.col("localy")
    first = F.min(F.struct(F.col("rovertimestamp").alias("t"), x.isNull().alias("xn"), x.alias("x"),
                           y.isNull().alias("yn"), y.alias("y")))
    last = F.max(F.struct(F.col("rovertimestamp").alias("t"), x.isNotNull().alias("xn"),
                          F.bitwise_not(x).alias("x"), y.isNotNull().alias("yn"), F.bitwise_not(y).alias("y")))
    grouped = positions.where(F.col("chid").isNotNull()).groupBy("chid", "sourcesystemdate").agg(
        first.alias("__first"), last.alias("__last"), F.count(F.lit(1)).alias("n_readings")
    )
    return grouped.select(
        "chid", "sourcesystemdate",
        F.col("__first.t").alias("first_ts"), F.col("__last.t").alias("last_ts"),
        F.col("__first.x").alias("first_x"), F.col("__first.y").alias("first_y"),
        F.bitwise_not("__last.x").alias("last_x"), F.bitwise_not("__last.y").alias("last_y"),
        "n_readings",
    )


def vehicle_daily_first_last(spark: SparkSession, root: str) -> DataFrame:
    return daily_first_last(curated_positions(landed(spark, root)))


def late_readings(landing_rows: DataFrame) -> DataFrame:
    """Per vehicle: readings, readings reaching the server over an hour late, and the largest lag."""
    live = landing_rows.where(F.coalesce(landing.effective_operation() != F.lit("D"), F.lit(False)))
    rows = live.drop("file_path", "dboperationtype").distinct()
    rows = landing.typed(rows).where(
        F.col("servertimestamp").isNotNull() & F.col("rovertimestamp").isNotNull() & F.col("chid").isNotNull()
    )
    late = F.col("servertimestamp") > F.col("rovertimestamp") + F.make_dt_interval(secs=F.lit(LATE_READING_SECONDS))
    return rows.groupBy("chid").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.sum(late.cast("long")).alias("n_late"),
        F.max(seconds_between("rovertimestamp", "servertimestamp")).alias("max_lag_seconds"),
    )


def late_position_readings(spark: SparkSession, root: str) -> DataFrame:
    return late_readings(landed(spark, root))


# --- the same results in SQL, run by DuckDB over the raw tables in tests ---

_PARSE = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,9}})?') "
    "THEN try_cast(substr({c}, 1, 26) AS TIMESTAMP) END"
)
_RTS = _PARSE.format(c="rovertimestamp")
_STS = _PARSE.format(c="servertimestamp")
_READINGS_SQL = (
    "mjid, chid, azimuth, localx, localy, spreaderazimuth, gpsstatustypeid, navstatustypeid, latchtypeid, "
    "vehicletypeid, signalstrength, velocity, spreaderheight, flags, workzonetypeid, activeoridletime"
)
_OP_SQL = "CASE WHEN coalesce(contains(file_path, 'LOAD'), false) THEN 'L' ELSE dboperationtype END"

ROUTE_POSITION_FILES_SQL = """
SELECT *, CASE WHEN coalesce(contains(file_path, 'LOAD'), false) THEN 'initial' ELSE 'incremental' END AS zone
FROM rover_position
"""

VALIDATE_POSITION_LANDING_SQL = f"""
WITH r AS (
  SELECT *,
    CASE WHEN rovertimestamp IS NOT NULL AND ({_RTS}) IS NULL THEN 'bad_rovertimestamp'
         WHEN servertimestamp IS NOT NULL AND ({_STS}) IS NULL THEN 'bad_servertimestamp'
         WHEN chid IS NULL THEN 'missing_chid' END AS reason
  FROM rover_position
)
SELECT file_path, dboperationtype, servertimestamp, rovertimestamp, mjid, chid, reason FROM r WHERE reason IS NOT NULL
"""

LOAD_POSITION_INITIAL_SQL = f"""
WITH s AS (SELECT DISTINCT * EXCLUDE (file_path) FROM rover_position WHERE contains(file_path, 'LOAD'))
SELECT 'TELEM' AS sourcesystem, 'L' AS dboperationtype, TIMESTAMP '2018-03-01 03:00:00' AS audtdateadded,
       {_STS} AS servertimestamp, {_RTS} AS rovertimestamp, {_READINGS_SQL}
FROM s
"""

PUBLISH_POSITION_CHANGES_SQL = f"""
SELECT 'TELEM' AS sourcesystem, dboperationtype, {_STS} AS servertimestamp, {_RTS} AS rovertimestamp, {_READINGS_SQL}
FROM rover_position WHERE NOT coalesce(contains(file_path, 'LOAD'), false)
"""

BUILD_POSITION_CHANGE_LOG_SQL = f"""
{LOAD_POSITION_INITIAL_SQL}
UNION ALL
SELECT 'TELEM', dboperationtype, TIMESTAMP '2018-12-01 00:00:00', {_STS}, {_RTS}, {_READINGS_SQL}
FROM rover_position WHERE NOT coalesce(contains(file_path, 'LOAD'), false)
"""

CURATE_POSITION_SQL = f"""
WITH r AS (
  SELECT {_STS} AS servertimestamp, {_RTS} AS rovertimestamp, {_READINGS_SQL}
  FROM rover_position WHERE {_OP_SQL} <> 'D'
),
l AS (
  SELECT *, CAST((rovertimestamp AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York' AS TIMESTAMP) AS lt
  FROM r WHERE rovertimestamp >= TIMESTAMP '2018-05-01 00:00:00'
)
SELECT DISTINCT 'TELEM' AS sourcesystem, servertimestamp, rovertimestamp, lt AS sourcesystemtimestamp,
       CAST(lt AS DATE) AS sourcesystemdate, {_READINGS_SQL}
FROM l
"""

POSITION_LATEST_PER_VEHICLE_SQL = f"""
WITH c AS ({CURATE_POSITION_SQL}),
w AS (SELECT *, max(rovertimestamp) OVER (PARTITION BY chid) AS m FROM c WHERE chid IS NOT NULL)
SELECT DISTINCT chid, rovertimestamp, sourcesystemtimestamp, servertimestamp, mjid, localx, localy, velocity
FROM w WHERE rovertimestamp = m
"""

VEHICLE_DAILY_FIRST_LAST_SQL = f"""
WITH c AS ({CURATE_POSITION_SQL}),
o AS (
  SELECT *,
    row_number() OVER (PARTITION BY chid, sourcesystemdate
                       ORDER BY rovertimestamp, localx NULLS LAST, localy NULLS LAST) AS rf,
    row_number() OVER (PARTITION BY chid, sourcesystemdate
                       ORDER BY rovertimestamp DESC, localx NULLS LAST, localy NULLS LAST) AS rl
  FROM c WHERE chid IS NOT NULL
)
SELECT chid, sourcesystemdate, min(rovertimestamp) AS first_ts, max(rovertimestamp) AS last_ts,
       max(CASE WHEN rf = 1 THEN localx END) AS first_x, max(CASE WHEN rf = 1 THEN localy END) AS first_y,
       max(CASE WHEN rl = 1 THEN localx END) AS last_x, max(CASE WHEN rl = 1 THEN localy END) AS last_y,
       count(*) AS n_readings
FROM o GROUP BY chid, sourcesystemdate
"""

LATE_POSITION_READINGS_SQL = f"""
WITH d AS (
  SELECT DISTINCT * EXCLUDE (file_path, dboperationtype) FROM rover_position WHERE {_OP_SQL} <> 'D'
),
p AS (SELECT chid, {_STS} AS sts, {_RTS} AS rts FROM d)
SELECT chid, count(*) AS n_readings,
       sum(CASE WHEN sts > rts + INTERVAL 3600 SECOND THEN 1 ELSE 0 END) AS n_late,
       max(date_diff('second', date_trunc('second', rts), date_trunc('second', sts))) AS max_lag_seconds
FROM p WHERE sts IS NOT NULL AND rts IS NOT NULL AND chid IS NOT NULL
GROUP BY chid
"""
