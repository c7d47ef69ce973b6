"""Container units: curation rules over ``unit_changes`` and reports on them.

The main rule (``curate_unit_changed_created``) keeps, per unit ``gkey``, the
rows that hold both the newest ``changed`` (missing counts as 1900-01-01) and
the newest ``created``, then drops soft deletes. The other rules are the
variants that different consumers of the change log need; the reports explain
why a unit has several rows, no row, or a tombstone.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaylake.functions import FLOOR_TS, narrow_to_long, ts_literal
from quaylake.operators import fill, floor, floor_inside, latest, matching_rows, strict
from quaylake.operators.latest import not_soft_deleted
from quaylake.plans.common import publish
from quaylake.sources.tables import UNIT_CHANGES, read_table
from quaylake.spec import CurationSpec, HistorySpec

# Published unit columns.
UNIT_COLUMNS = [
    "sourcesystem", "gkey", "id", "category", "freight_kind", "line_op", "visit_state",
    "goods_and_ctr_wt_kg", "requires_power", "create_time", "created", "changed",
    "time_denorm_calc", "remark",
]
UNIT_HISTORY_COLUMNS = UNIT_COLUMNS + ["deleted_dt", "is_deleted"]
ACTIVE_UNIT_COLUMNS = [
    "sourcesystem", "gkey", "id", "category", "freight_kind", "line_op", "visit_state",
    "create_time", "changed",
]
FILLED_UNIT_COLUMNS = ["sourcesystem", "gkey", "id", "category", "visit_state", "created", "changed", "is_deleted"]
SITE_UNIT_COLUMNS = [
    "sourcesystem", "gkey", "id", "category", "freight_kind", "line_op", "visit_state",
    "create_time", "created", "changed",
]
AS_OF_COLUMNS = ["sourcesystem", "gkey", "id", "category", "visit_state", "create_time", "created", "changed"]

# The version rule of the main unit table: floored ``changed``, strict ``created``.
CHANGED_CREATED = (floor("changed"), strict("created"))

# Active units carry this exact visit state.
ACTIVE_VISIT_STATE = "1ACTIVE"

# Load times compared by the audit jobs.
AS_OF = dt.datetime(2018, 9, 1)
DIFF_BEFORE = dt.datetime(2018, 8, 1)
DIFF_AFTER = dt.datetime(2018, 9, 1)


def units(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, UNIT_CHANGES)


# --- curation rules -------------------------------------------------------


# The published unit table.
UNIT_SPEC = CurationSpec(
    table="unit", source=UNIT_CHANGES, key=("gkey",), versions=CHANGED_CREATED, columns=UNIT_COLUMNS,
    deletes="soft_after",
)


# Units by three independent maxima.
UNIT_MULTI_SPEC = CurationSpec(
    table="unit", source=UNIT_CHANGES, key=("gkey",), columns=UNIT_COLUMNS, deletes="soft_after",
    versions=(floor("changed"), strict("create_time"), floor("time_denorm_calc")),
)


# Every distinct unit version, deleted ones included.
UNIT_HISTORY_SPEC = HistorySpec(table="unit_history", source=UNIT_CHANGES, key=("gkey",), columns=UNIT_HISTORY_COLUMNS)


def changed_created(changes: DataFrame, columns=UNIT_COLUMNS, key=("gkey",), method: str = "aggregate") -> DataFrame:
    """Live unit state: floored ``changed`` and strict ``created`` maxima, soft deletes after."""
    return replace(UNIT_SPEC, columns=tuple(columns), key=tuple(key)).curate(changes, method)


def curate_unit_changed_created(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish the live unit table as a new snapshot version and return it."""
    return publish(spark, changed_created(units(spark, root)), "unit_changed_created", out)


def curate_unit_latest_load(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each unit's newest load, minus soft-deleted rows."""
    return latest(units(spark, root), ["gkey"], [strict("audtdateadded")], UNIT_COLUMNS, deletes="soft_after")


def curate_unit_by_load(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each unit's newest load, tombstones included and visible."""
    return latest(units(spark, root), ["gkey"], [strict("audtdateadded")], UNIT_HISTORY_COLUMNS)


def multi_version(changes: DataFrame) -> DataFrame:
    """Three independent maxima: floored ``changed``, strict ``create_time``, floored ``time_denorm_calc``."""
    return UNIT_MULTI_SPEC.curate(changes)


def curate_unit_multi_version(spark: SparkSession, root: str) -> DataFrame:
    return multi_version(units(spark, root))


def curate_active_units(spark: SparkSession, root: str) -> DataFrame:
    """Units whose newest version is active; an older active version never stands in."""
    versions = [floor_inside("changed"), floor_inside("create_time")]
    return latest(
        units(spark, root), ["gkey"], versions, ACTIVE_UNIT_COLUMNS,
        deletes="soft_after", where=F.col("visit_state") == F.lit(ACTIVE_VISIT_STATE),
    )


def curate_unit_filled(spark: SparkSession, root: str) -> DataFrame:
    """``changed`` filled with 1900-01-01 before matching, and published filled; deletes ignored."""
    return latest(units(spark, root), ["gkey"], [fill("changed"), strict("created")], FILLED_UNIT_COLUMNS)


def curate_unit_by_site(spark: SparkSession, root: str) -> DataFrame:
    """The live unit rule keyed by (site, gkey), so equal ids of two terminals never compete."""
    return changed_created(units(spark, root), SITE_UNIT_COLUMNS, key=("sourcesystem", "gkey"))


def curate_unit_history(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct unit version, deleted ones included, without load metadata."""
    return UNIT_HISTORY_SPEC.curate(units(spark, root))


def snapshot_as_of(changes: DataFrame, as_of: dt.datetime, columns=AS_OF_COLUMNS) -> DataFrame:
    """The live unit table as it stood after the load at ``as_of``.

    The load-time filter is a plain comparison, so it reaches the Parquet scan.
    """
    return changed_created(changes.where(F.col("audtdateadded") <= ts_literal(as_of)), columns)


def unit_snapshot_as_of(spark: SparkSession, root: str) -> DataFrame:
    return snapshot_as_of(units(spark, root), AS_OF)


def snapshot_diff(before: DataFrame, after: DataFrame, key: str = "gkey") -> DataFrame:
    """Keys whose row sets differ between two snapshots: added, removed or changed.

    Both sides are tagged and grouped by the whole row (NULLs group together),
    so the comparison is two aggregations and no join.
    """
    cols = before.columns
    tagged = before.select(*cols, F.lit(1).alias("__a"), F.lit(0).alias("__b")).unionByName(
        after.select(*cols, F.lit(0).alias("__a"), F.lit(1).alias("__b"))
    )
    return differing_keys(tagged, cols, key)


def differing_keys(tagged: DataFrame, cols: Sequence[str], key: str = "gkey") -> DataFrame:
    """``snapshot_diff`` of rows that say by ``__a`` and ``__b`` (0 or 1) which snapshot holds them."""
    rows = tagged.groupBy(*cols).agg(F.max("__a").alias("__a"), F.max("__b").alias("__b"))
    per_key = rows.groupBy(key).agg(
        F.sum("__a").alias("n_before"),
        F.sum("__b").alias("n_after"),
        F.sum((F.col("__a") != F.col("__b")).cast("long")).alias("__differ"),
    )
    change = (
        F.when(F.col("n_before") == 0, F.lit("added"))
        .when(F.col("n_after") == 0, F.lit("removed"))
        .otherwise(F.lit("changed"))
    )
    return per_key.where(F.col("__differ") > 0).select(
        key, change.alias("change"), F.col("n_before").cast("long"), F.col("n_after").cast("long")
    )


def changes_between(changes: DataFrame, before: dt.datetime, after: dt.datetime, columns: Sequence[str] = AS_OF_COLUMNS) -> DataFrame:
    """``snapshot_diff`` of the live unit tables after two loads, without building either table.

    One aggregation finds each unit's newest versions at both times, and one join on the key and
    the version values finds the rows that hold them.
    """
    rows = changes.where((F.col("audtdateadded") <= ts_literal(after)) & F.col("gkey").isNotNull())
    early, least = F.col("audtdateadded") <= ts_literal(before), ts_literal(FLOOR_TS)
    newest = rows.groupBy("gkey").agg(
        F.max(F.when(early, F.col("changed"))).alias("changed_a"), F.max(F.when(early, F.col("created"))).alias("created_a"),
        F.max("changed").alias("changed_b"), F.max("created").alias("created_b"))
    newest = newest.select(F.col("gkey").alias("__key"), F.inline(F.array(*[
        F.struct(F.lit(int(s == "a")).alias("__a"), F.lit(int(s == "b")).alias("__b"), F.coalesce(f"changed_{s}", least).alias("__changed"),
                 F.col(f"created_{s}").alias("__created")) for s in "ab"])))
    live = rows.where(not_soft_deleted()).groupBy(*columns).agg(F.min("audtdateadded").alias("__first"))
    held = live.join(newest, (F.col("gkey") == F.col("__key")) & (F.coalesce("changed", least) == F.col("__changed")) & (F.col("created") == F.col("__created")))
    return differing_keys(held.where((F.col("__b") == 1) | (F.col("__first") <= ts_literal(before))), columns)


def unit_snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    return changes_between(units(spark, root), DIFF_BEFORE, DIFF_AFTER)


# --- reports on the live unit table ---------------------------------------


def tied_units(spark: SparkSession, root: str) -> DataFrame:
    """Units publishing more than one row because distinct versions tie on every maximum."""
    live = changed_created(units(spark, root))
    return (
        live.groupBy("gkey").agg(F.count(F.lit(1)).alias("n_versions"))
        .where(F.col("n_versions") >= 2)
    )


def tombstoned_units(spark: SparkSession, root: str) -> DataFrame:
    """Units removed because every row holding their newest version is soft-deleted."""
    matched = matching_rows(units(spark, root), ["gkey"], CHANGED_CREATED)
    return (
        matched.groupBy("gkey")
        .agg(
            F.max("deleted_dt").alias("deleted_dt"),
            F.count(F.lit(1)).alias("n_matching"),
            F.max(F.col("is_deleted") == F.lit(False)).alias("__live"),
        )
        .where(~F.coalesce(F.col("__live"), F.lit(False)))
        .drop("__live")
    )


def vanished_units(spark: SparkSession, root: str) -> DataFrame:
    """Units with no row holding both maxima (crossed maxima or a missing ``created``)."""
    changes = units(spark, root)
    per_key = (
        changes.where(F.col("gkey").isNotNull())
        .groupBy("gkey")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.max("changed").alias("max_changed"),
            F.max("created").alias("max_created"),
        )
    )
    matched_keys = matching_rows(changes, ["gkey"], CHANGED_CREATED, columns=["gkey"])
    return per_key.join(matched_keys, "gkey", "left_anti")


def live_units_by_line(spark: SparkSession, root: str) -> DataFrame:
    """Live units and rows per line operator, category and freight kind."""
    live = changed_created(units(spark, root))
    return live.groupBy("line_op", "category", "freight_kind").agg(
        F.count_distinct("gkey").alias("n_units"), F.count(F.lit(1)).alias("n_rows")
    )


# --- change-log maintenance ----------------------------------------------


def narrow_unit_weight(spark: SparkSession, root: str) -> DataFrame:
    """Unit weight conformed from floating point to a 64-bit integer (toward zero)."""
    return units(spark, root).select(
        "gkey", "audtdateadded", narrow_to_long("goods_and_ctr_wt_kg").alias("weight_kg")
    )


def compact(changes: DataFrame) -> DataFrame:
    """A change log without byte-equal repeated rows; every distinct record kept."""
    return changes.distinct()


def compact_change_log(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the compacted unit change log as a new version and switch readers to it."""
    return publish(spark, compact(units(spark, root)), "unit_changes_compacted", out)


# --- the same results in SQL, run by DuckDB over the raw tables in tests ---

_UNIT_COLS_SQL = (
    "sourcesystem, gkey, id, category, freight_kind, line_op, visit_state, goods_and_ctr_wt_kg, "
    "requires_power, create_time, created, changed, time_denorm_calc, remark"
)

CURATE_UNIT_CHANGED_CREATED_SQL = f"""
WITH w AS (
  SELECT *,
         coalesce(max(changed) OVER (PARTITION BY gkey), TIMESTAMP '1900-01-01') AS m_changed,
         max(created) OVER (PARTITION BY gkey) AS m_created
  FROM unit_changes WHERE gkey IS NOT NULL
)
SELECT DISTINCT {_UNIT_COLS_SQL} FROM w
WHERE coalesce(changed, TIMESTAMP '1900-01-01') = m_changed AND created = m_created
  AND is_deleted = false
"""

CURATE_UNIT_LATEST_LOAD_SQL = f"""
WITH w AS (SELECT *, max(audtdateadded) OVER (PARTITION BY gkey) AS m FROM unit_changes WHERE gkey IS NOT NULL)
SELECT DISTINCT {_UNIT_COLS_SQL} FROM w WHERE audtdateadded = m AND is_deleted = false
"""

CURATE_UNIT_BY_LOAD_SQL = f"""
WITH w AS (SELECT *, max(audtdateadded) OVER (PARTITION BY gkey) AS m FROM unit_changes WHERE gkey IS NOT NULL)
SELECT DISTINCT {_UNIT_COLS_SQL}, deleted_dt, is_deleted FROM w WHERE audtdateadded = m
"""

CURATE_UNIT_MULTI_VERSION_SQL = f"""
WITH w AS (
  SELECT *,
         coalesce(max(changed) OVER (PARTITION BY gkey), TIMESTAMP '1900-01-01') AS m1,
         max(create_time) OVER (PARTITION BY gkey) AS m2,
         coalesce(max(time_denorm_calc) OVER (PARTITION BY gkey), TIMESTAMP '1900-01-01') AS m3
  FROM unit_changes WHERE gkey IS NOT NULL
)
SELECT DISTINCT {_UNIT_COLS_SQL} FROM w
WHERE coalesce(changed, TIMESTAMP '1900-01-01') = m1 AND create_time = m2
  AND coalesce(time_denorm_calc, TIMESTAMP '1900-01-01') = m3 AND is_deleted = false
"""

CURATE_ACTIVE_UNITS_SQL = """
WITH w AS (
  SELECT *,
         max(coalesce(changed, TIMESTAMP '1900-01-01')) OVER (PARTITION BY gkey) AS m1,
         max(coalesce(create_time, TIMESTAMP '1900-01-01')) OVER (PARTITION BY gkey) AS m2
  FROM unit_changes WHERE gkey IS NOT NULL
)
SELECT DISTINCT sourcesystem, gkey, id, category, freight_kind, line_op, visit_state, create_time, changed
FROM w
WHERE coalesce(changed, TIMESTAMP '1900-01-01') = m1 AND coalesce(create_time, TIMESTAMP '1900-01-01') = m2
  AND visit_state = '1ACTIVE' AND is_deleted = false
"""

CURATE_UNIT_FILLED_SQL = """
WITH f AS (SELECT * REPLACE (coalesce(changed, TIMESTAMP '1900-01-01') AS changed) FROM unit_changes),
w AS (
  SELECT *, max(changed) OVER (PARTITION BY gkey) AS m1, max(created) OVER (PARTITION BY gkey) AS m2
  FROM f WHERE gkey IS NOT NULL
)
SELECT DISTINCT sourcesystem, gkey, id, category, visit_state, created, changed, is_deleted
FROM w WHERE changed = m1 AND created = m2
"""

CURATE_UNIT_BY_SITE_SQL = """
WITH w AS (
  SELECT *,
         coalesce(max(changed) OVER (PARTITION BY sourcesystem, gkey), TIMESTAMP '1900-01-01') AS m1,
         max(created) OVER (PARTITION BY sourcesystem, gkey) AS m2
  FROM unit_changes WHERE gkey IS NOT NULL AND sourcesystem IS NOT NULL
)
SELECT DISTINCT sourcesystem, gkey, id, category, freight_kind, line_op, visit_state, create_time, created, changed
FROM w
WHERE coalesce(changed, TIMESTAMP '1900-01-01') = m1 AND created = m2 AND is_deleted = false
"""

CURATE_UNIT_HISTORY_SQL = f"""
SELECT DISTINCT {_UNIT_COLS_SQL}, deleted_dt, is_deleted FROM unit_changes
"""

UNIT_SNAPSHOT_AS_OF_SQL = """
WITH c AS (SELECT * FROM unit_changes WHERE audtdateadded <= TIMESTAMP '2018-09-01 00:00:00'),
w AS (
  SELECT *,
         coalesce(max(changed) OVER (PARTITION BY gkey), TIMESTAMP '1900-01-01') AS m1,
         max(created) OVER (PARTITION BY gkey) AS m2
  FROM c WHERE gkey IS NOT NULL
)
SELECT DISTINCT sourcesystem, gkey, id, category, visit_state, create_time, created, changed
FROM w
WHERE coalesce(changed, TIMESTAMP '1900-01-01') = m1 AND created = m2 AND is_deleted = false
"""

UNIT_SNAPSHOT_DIFF_SQL = """
WITH snap AS (
  SELECT t.as_of, u.*,
         coalesce(max(u.changed) OVER (PARTITION BY t.as_of, u.gkey), TIMESTAMP '1900-01-01') AS m1,
         max(u.created) OVER (PARTITION BY t.as_of, u.gkey) AS m2
  FROM unit_changes u
  JOIN (VALUES (TIMESTAMP '2018-08-01 00:00:00'), (TIMESTAMP '2018-09-01 00:00:00')) t(as_of)
    ON u.audtdateadded <= t.as_of
  WHERE u.gkey IS NOT NULL
),
live AS (
  SELECT DISTINCT as_of, sourcesystem, gkey, id, category, visit_state, create_time, created, changed
  FROM snap WHERE coalesce(changed, TIMESTAMP '1900-01-01') = m1 AND created = m2 AND is_deleted = false
),
a AS (SELECT * EXCLUDE (as_of) FROM live WHERE as_of = TIMESTAMP '2018-08-01 00:00:00'),
b AS (SELECT * EXCLUDE (as_of) FROM live WHERE as_of = TIMESTAMP '2018-09-01 00:00:00'),
only_a AS (SELECT * FROM a EXCEPT SELECT * FROM b),
only_b AS (SELECT * FROM b EXCEPT SELECT * FROM a),
keys AS (SELECT gkey FROM only_a UNION SELECT gkey FROM only_b)
SELECT k.gkey,
       CASE WHEN (SELECT count(*) FROM a WHERE a.gkey = k.gkey) = 0 THEN 'added'
            WHEN (SELECT count(*) FROM b WHERE b.gkey = k.gkey) = 0 THEN 'removed'
            ELSE 'changed' END AS change,
       (SELECT count(*) FROM a WHERE a.gkey = k.gkey) AS n_before,
       (SELECT count(*) FROM b WHERE b.gkey = k.gkey) AS n_after
FROM keys k
"""

TIED_UNITS_SQL = f"""
WITH live AS ({CURATE_UNIT_CHANGED_CREATED_SQL})
SELECT gkey, count(*) AS n_versions FROM live GROUP BY gkey HAVING count(*) >= 2
"""

TOMBSTONED_UNITS_SQL = """
WITH w AS (
  SELECT *,
         coalesce(max(changed) OVER (PARTITION BY gkey), TIMESTAMP '1900-01-01') AS m1,
         max(created) OVER (PARTITION BY gkey) AS m2
  FROM unit_changes WHERE gkey IS NOT NULL
),
m AS (
  SELECT DISTINCT * EXCLUDE (m1, m2) FROM w
  WHERE coalesce(changed, TIMESTAMP '1900-01-01') = m1 AND created = m2
)
SELECT gkey, max(deleted_dt) AS deleted_dt, count(*) AS n_matching
FROM m GROUP BY gkey
HAVING NOT coalesce(bool_or(is_deleted = false), false)
"""

VANISHED_UNITS_SQL = """
WITH w AS (
  SELECT *,
         coalesce(max(changed) OVER (PARTITION BY gkey), TIMESTAMP '1900-01-01') AS m1,
         max(created) OVER (PARTITION BY gkey) AS m2
  FROM unit_changes WHERE gkey IS NOT NULL
)
SELECT gkey, count(*) AS n_rows, max(changed) AS max_changed, max(created) AS max_created
FROM w GROUP BY gkey
HAVING NOT coalesce(bool_or(coalesce(changed, TIMESTAMP '1900-01-01') = m1 AND created = m2), false)
"""

LIVE_UNITS_BY_LINE_SQL = f"""
WITH live AS ({CURATE_UNIT_CHANGED_CREATED_SQL})
SELECT line_op, category, freight_kind, count(DISTINCT gkey) AS n_units, count(*) AS n_rows
FROM live GROUP BY line_op, category, freight_kind
"""

NARROW_UNIT_WEIGHT_SQL = """
SELECT gkey, audtdateadded, CAST(trunc(goods_and_ctr_wt_kg) AS BIGINT) AS weight_kg FROM unit_changes
"""

COMPACT_CHANGE_LOG_SQL = """
SELECT DISTINCT * FROM unit_changes
"""
