"""Past states of container units: every version with its time span, and moves with the state of their unit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaylake.operators.validity import valid_at, with_valid_to
from quaylake.plans import moves, units

STATE_COLUMNS = ["id", "category", "freight_kind", "line_op", "visit_state", "is_deleted"]


def versions_of(changes: DataFrame) -> DataFrame:
    """Every distinct unit version, valid from its change (or creation) until the unit's next version.

    Versions without either time are left out; deleted ones end the version before them.
    """
    rows = changes.select("sourcesystem", "gkey", *STATE_COLUMNS, F.coalesce("changed", "created").alias("valid_from"))
    spans = with_valid_to(rows.where("valid_from is not null").distinct(), ["gkey"])
    return spans.select("sourcesystem", "gkey", *STATE_COLUMNS, "valid_from", "valid_to")


def unit_versions(spark: SparkSession, root: str) -> DataFrame:
    return versions_of(units.units(spark, root))


def moves_with_unit_state(spark: SparkSession, root: str) -> DataFrame:
    """Each curated move with the state its unit had when the move was dispatched."""
    moved = moves.curated_moves(moves.moves(spark, root)).select("mve_gkey", "ufv_gkey", "t_dispatch").distinct()
    states = valid_at(moved, unit_versions(spark, root), ("ufv_gkey", "gkey"), "t_dispatch", [F.col("valid_from"), *STATE_COLUMNS])
    return states.distinct()


# --- the same results in SQL, run by DuckDB over the raw tables in tests ---

UNIT_VERSIONS_SQL = """
WITH v AS (SELECT DISTINCT sourcesystem, gkey, id, category, freight_kind, line_op, visit_state, is_deleted, coalesce(changed, created) AS valid_from
           FROM unit_changes WHERE coalesce(changed, created) IS NOT NULL),
t AS (SELECT gkey, valid_from, lead(valid_from) OVER (PARTITION BY gkey ORDER BY valid_from) AS valid_to
      FROM (SELECT DISTINCT gkey, valid_from FROM v))
SELECT v.*, t.valid_to FROM v JOIN t ON v.gkey = t.gkey AND v.valid_from = t.valid_from
"""

MOVES_WITH_UNIT_STATE_SQL = f"""
WITH m AS (SELECT DISTINCT mve_gkey, ufv_gkey, t_dispatch FROM ({moves.CURATE_MOVE_EVENT_SQL}))
SELECT DISTINCT mve_gkey, ufv_gkey, t_dispatch, valid_from, id, category, freight_kind, line_op, visit_state, is_deleted
FROM m LEFT JOIN ({UNIT_VERSIONS_SQL}) v
  ON v.gkey = m.ufv_gkey AND v.valid_from <= m.t_dispatch AND (m.t_dispatch < v.valid_to OR v.valid_to IS NULL)
"""
