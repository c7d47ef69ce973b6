"""Container moves: curation rules over ``move_event_changes`` and move reports."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaylake.functions import seconds_between, utc_to_local
from quaylake.operators import fill, floor, latest, strict
from quaylake.operators.sequence import next_strictly_later
from quaylake.plans.common import publish
from quaylake.sources.tables import MOVE_EVENT_CHANGES, read_table
from quaylake.spec import CurationSpec, HistorySpec

# Published move columns; ``processed`` is published with its floor (0) applied.
MOVE_COLUMNS = [
    "sourcesystem", "mve_gkey", "move_kind", "ufv_gkey", "line_op", "fm_pos_name", "to_pos_name",
    "che_fetch", "che_carry", "che_put", "t_dispatch", "t_fetch", "t_put", "processed", "pow",
    "category", "freight_kind",
]
STRICT_MOVE_COLUMNS = [
    "sourcesystem", "mve_gkey", "move_kind", "ufv_gkey", "che_carry", "t_dispatch", "t_put", "processed", "pow",
]
MOVE_HISTORY_COLUMNS = [
    "sourcesystem", "mve_gkey", "move_kind", "ufv_gkey", "line_op", "fm_pos_name", "to_pos_name",
    "che_fetch", "che_carry", "che_put", "dist_carry", "t_dispatch", "t_fetch", "t_put", "processed",
    "pow", "che_carry_login_name", "category", "freight_kind", "deleted_dt", "is_deleted",
]
STAY_COLUMNS = ["mve_gkey", "ufv_gkey", "to_pos_name", "t_fetch", "t_put"]
LINK_COLUMNS = ["sourcesystem", "mve_gkey", "move_kind", "ufv_gkey", "che_carry", "t_dispatch", "pow"]

# Floors of the move rule: no put yet is 1900-01-01, unknown processed flag is 0.
PUT_TIME = floor("t_put")
PROCESSED = floor("processed", 0)
# A missing link is published as -1.
NO_LINK = -1


def moves(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, MOVE_EVENT_CHANGES)


# The published move table; ``processed`` is published with its floor applied.
MOVE_SPEC = CurationSpec(
    table="move_event", source=MOVE_EVENT_CHANGES, key=("mve_gkey",), versions=(PUT_TIME, PROCESSED),
    columns=MOVE_COLUMNS, deletes="soft_after", expressions={"processed": "coalesce(processed, 0)"},
)


# Every distinct move version, deleted ones included.
MOVE_HISTORY_SPEC = HistorySpec(table="move_event_history", source=MOVE_EVENT_CHANGES, key=("mve_gkey",), columns=MOVE_HISTORY_COLUMNS)


def curated_moves(changes: DataFrame, columns=MOVE_COLUMNS, method: str = "aggregate") -> DataFrame:
    """Per move, the rows at the floored maxima of put time and processed, soft deletes after."""
    expressions = {c: e for c, e in MOVE_SPEC.expressions.items() if c in columns}
    return replace(MOVE_SPEC, columns=tuple(columns), expressions=expressions).curate(changes, method)


def curate_move_event(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish the curated move table as a new snapshot version and return it."""
    return publish(spark, curated_moves(moves(spark, root)), "move_event", out)


def curate_move_event_strict(spark: SparkSession, root: str) -> DataFrame:
    """Moves by newest put time and newest load, both strict: moves never put vanish."""
    return latest(
        moves(spark, root), ["mve_gkey"], [strict("t_put"), strict("audtdateadded")],
        STRICT_MOVE_COLUMNS, deletes="soft_after",
    )


def move_event_history(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct move version, deleted ones included, without load metadata."""
    return MOVE_HISTORY_SPEC.curate(moves(spark, root))


def move_event_by_links(spark: SparkSession, root: str) -> DataFrame:
    """The version with the highest unit and carrier links, stamped with the move's latest dispatch."""
    return latest(
        moves(spark, root), ["mve_gkey"], [fill("ufv_gkey", NO_LINK), fill("che_carry", NO_LINK)],
        LINK_COLUMNS, carry={"t_dispatch": F.max("t_dispatch")},
    )


def moves_per_machine_day(spark: SparkSession, root: str) -> DataFrame:
    """Curated moves per carrying machine and New York local day of the put."""
    live = curated_moves(moves(spark, root)).where(F.col("che_carry").isNotNull() & F.col("t_put").isNotNull())
    return live.groupBy("che_carry", F.to_date(utc_to_local("t_put")).alias("put_date")).agg(
        F.count_distinct("mve_gkey").alias("n_moves"), F.count(F.lit(1)).alias("n_rows")
    )


def cycle_times(curated: DataFrame) -> DataFrame:
    """Fetch-to-put durations per carrying machine and New York local day of the put.

    Durations are whole seconds (each time truncated first). ``n_negative``
    counts moves put before they were fetched, a sign of bad machine clocks.
    Count, sum, min and max combine partially, so a busy machine-day costs one
    row per task before the shuffle.
    """
    rows = curated.where(F.col("che_carry").isNotNull() & F.col("t_fetch").isNotNull() & F.col("t_put").isNotNull())
    secs = seconds_between("t_fetch", "t_put")
    return rows.groupBy("che_carry", F.to_date(utc_to_local("t_put")).alias("put_date")).agg(
        F.count(F.lit(1)).alias("n_moves"),
        F.min(secs).alias("min_seconds"),
        F.avg(secs).alias("avg_seconds"),
        F.max(secs).alias("max_seconds"),
        F.sum((secs < 0).cast("long")).alias("n_negative"),
    )


def move_cycle_times(spark: SparkSession, root: str) -> DataFrame:
    """Cycle-time statistics of curated moves per carrying machine and local day."""
    return cycle_times(curated_moves(moves(spark, root)))


def cycle_percentiles(curated: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Median and 95th percentile of fetch-to-put seconds per carrying machine and New York local day of the put.

    Each distinct move counts once; moves put before they were fetched are left
    out. A percentile's rank is off by at most one part in ``accuracy``.
    """
    known = curated.select("mve_gkey", "che_carry", "t_fetch", "t_put").dropna().where("t_put >= t_fetch").distinct()
    secs = seconds_between("t_fetch", "t_put").cast("double")
    return known.groupBy("che_carry", F.to_date(utc_to_local("t_put")).alias("put_date")).agg(
        F.count(F.lit(1)).alias("n_moves"),
        F.percentile_approx(secs, 0.5, accuracy).alias("p50_seconds"),
        F.percentile_approx(secs, 0.95, accuracy).alias("p95_seconds"),
    )


def move_cycle_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return cycle_percentiles(curated_moves(moves(spark, root)))


def stays(curated: DataFrame) -> DataFrame:
    """Each put of a container with its next fetch and the whole seconds between; both NULL while it still stands there.

    Puts and fetches of a container are one ordered sequence, so no pairs are formed. Rows
    that ties of a move repeat go last, where all rows of a container are already together.
    """
    marks = curated.where(F.col("ufv_gkey").isNotNull()).select("ufv_gkey", F.inline(F.array(
        F.struct("mve_gkey", "to_pos_name", F.col("t_put").alias("at"), F.lit(False).alias("fetched")),
        F.struct(F.lit(None).alias("mve_gkey"), F.lit(None).alias("to_pos_name"), F.col("t_fetch").alias("at"), F.lit(True).alias("fetched")))))
    placed = next_strictly_later(marks.where(F.col("at").isNotNull()), ["ufv_gkey"], "at", F.col("fetched"), "next_fetch").where(~F.col("fetched"))
    return placed.select("ufv_gkey", "mve_gkey", "to_pos_name", F.col("at").alias("t_put"), "next_fetch",
                         seconds_between("at", "next_fetch").alias("stay_seconds")).distinct()


def container_stays(spark: SparkSession, root: str) -> DataFrame:
    """How long each container stood where it was put down."""
    return stays(curated_moves(moves(spark, root), STAY_COLUMNS))


# --- the same results in SQL, run by DuckDB over the raw tables in tests ---

CURATE_MOVE_EVENT_SQL = """
WITH w AS (
  SELECT *,
         coalesce(max(t_put) OVER (PARTITION BY mve_gkey), TIMESTAMP '1900-01-01') AS m1,
         coalesce(max(processed) OVER (PARTITION BY mve_gkey), 0) AS m2
  FROM move_event_changes WHERE mve_gkey IS NOT NULL
)
SELECT DISTINCT sourcesystem, mve_gkey, move_kind, ufv_gkey, line_op, fm_pos_name, to_pos_name,
       che_fetch, che_carry, che_put, t_dispatch, t_fetch, t_put, coalesce(processed, 0) AS processed,
       pow, category, freight_kind
FROM w
WHERE coalesce(t_put, TIMESTAMP '1900-01-01') = m1 AND coalesce(processed, 0) = m2 AND is_deleted = false
"""

CURATE_MOVE_EVENT_STRICT_SQL = """
WITH w AS (
  SELECT *, max(t_put) OVER (PARTITION BY mve_gkey) AS m1, max(audtdateadded) OVER (PARTITION BY mve_gkey) AS m2
  FROM move_event_changes WHERE mve_gkey IS NOT NULL
)
SELECT DISTINCT sourcesystem, mve_gkey, move_kind, ufv_gkey, che_carry, t_dispatch, t_put, processed, pow
FROM w WHERE t_put = m1 AND audtdateadded = m2 AND is_deleted = false
"""

MOVE_EVENT_HISTORY_SQL = """
SELECT DISTINCT sourcesystem, mve_gkey, move_kind, ufv_gkey, line_op, fm_pos_name, to_pos_name,
       che_fetch, che_carry, che_put, dist_carry, t_dispatch, t_fetch, t_put, processed, pow,
       che_carry_login_name, category, freight_kind, deleted_dt, is_deleted
FROM move_event_changes
"""

MOVE_EVENT_BY_LINKS_SQL = """
WITH f AS (
  SELECT * REPLACE (coalesce(ufv_gkey, -1) AS ufv_gkey, coalesce(che_carry, -1) AS che_carry)
  FROM move_event_changes WHERE mve_gkey IS NOT NULL
),
w AS (
  SELECT *, max(ufv_gkey) OVER (PARTITION BY mve_gkey) AS u, max(che_carry) OVER (PARTITION BY mve_gkey) AS c,
         max(t_dispatch) OVER (PARTITION BY mve_gkey) AS d
  FROM f
)
SELECT DISTINCT sourcesystem, mve_gkey, move_kind, ufv_gkey, che_carry, d AS t_dispatch, pow
FROM w WHERE ufv_gkey = u AND che_carry = c
"""

MOVES_PER_MACHINE_DAY_SQL = f"""
WITH live AS ({CURATE_MOVE_EVENT_SQL})
SELECT che_carry,
       CAST((t_put AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York' AS DATE) AS put_date,
       count(DISTINCT mve_gkey) AS n_moves, count(*) AS n_rows
FROM live WHERE che_carry IS NOT NULL AND t_put IS NOT NULL
GROUP BY ALL
"""

MOVE_CYCLE_TIMES_SQL = f"""
WITH live AS ({CURATE_MOVE_EVENT_SQL}),
d AS (
  SELECT che_carry, CAST((t_put AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York' AS DATE) AS put_date,
         date_diff('second', date_trunc('second', t_fetch), date_trunc('second', t_put)) AS s
  FROM live WHERE che_carry IS NOT NULL AND t_fetch IS NOT NULL AND t_put IS NOT NULL
)
SELECT che_carry, put_date, count(*) AS n_moves, min(s) AS min_seconds, avg(s) AS avg_seconds,
       max(s) AS max_seconds, sum(CASE WHEN s < 0 THEN 1 ELSE 0 END) AS n_negative
FROM d GROUP BY ALL
"""

CONTAINER_STAYS_SQL = f"""
WITH live AS ({CURATE_MOVE_EVENT_SQL}),
p AS (SELECT DISTINCT ufv_gkey, mve_gkey, to_pos_name, t_put FROM live WHERE ufv_gkey IS NOT NULL AND t_put IS NOT NULL),
n AS (SELECT p.*, (SELECT min(t_fetch) FROM live WHERE live.ufv_gkey = p.ufv_gkey AND live.t_fetch > p.t_put) AS next_fetch FROM p)
SELECT *, date_diff('second', date_trunc('second', t_put), date_trunc('second', next_fetch)) AS stay_seconds FROM n
"""
