"""Check that the ids in published tables lead to published records."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaylake.plans import equipment_events, machine_sessions, maintenance, moves, units, workorders
from quaylake.plans.common import publish
from quaylake.workspace import materialize

# Each link: the table and column that hold an id, and the table and column it must be found in.
LINKS = {
    "move.unit": ("move_event", "ufv_gkey", "unit", "gkey"),
    "session.user": ("che_session", "che_operator", "ecuser", "gkey"),
    "workorder.asset": ("workorder", "operationalassetid", "operationalasset", "operationalassetid"),
    "task.asset": ("task", "operationalassetid", "operationalasset", "operationalassetid"),
    "meter.asset": ("meter", "operationalassetid", "operationalasset", "operationalassetid"),
    "workorder.department": ("workorder", "departmentid", "department", "departmentid"),
    "workorder.worktype": ("workorder", "worktypeid", "worktype", "worktypeid"),
    "asset.location": ("operationalasset", "locationid", "location", "locationid"),
}


def link_ids(tables: Mapping[str, DataFrame], links: Mapping[str, tuple[str, str, str, str]]) -> DataFrame:
    """Per link and id: ``n_rows`` that hold it, and whether it is ``found`` where it leads.

    Every table is read once for all its links, and all links share one aggregation. Each link
    has a row without an id, so that links of empty tables stay.
    """
    uses = {name: [] for name in tables}
    for link, (holder, column, target, key) in links.items():
        uses[holder].append((link, column, 1))
        uses[target].append((link, key, 0))
    sides = [
        rows.select(F.inline(F.array(*[
            F.struct(F.lit(link).alias("link"), F.col(column).cast("long").alias("id"), F.lit(held).alias("held")) for link, column, held in uses[name]])))
        for name, rows in tables.items() if uses[name]
    ]
    known = reduce(DataFrame.union, sides).where(F.col("id").isNotNull())
    spark = known.sparkSession
    every = spark.createDataFrame([(link, None, 0) for link in links], "link string, id long, held int")
    return known.union(every).groupBy("link", "id").agg(F.sum("held").alias("n_rows"), F.bool_or(F.col("held") == 0).alias("found"))


def broken_links(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per link: distinct ids, those that lead nowhere, and the rows holding them. Publishes the latter ids as ``missing_links``."""
    tables = {
        "unit": units.changed_created(units.units(spark, root)), "move_event": moves.curated_moves(moves.moves(spark, root)),
        "che_session": machine_sessions.curate_che_session_latest(spark, root), "ecuser": equipment_events.curate_ecuser(spark, root),
        "workorder": workorders.curate_workorder_multi(spark, root), **maintenance.reference_tables(spark, root),
    }
    ids = materialize(link_ids(tables, LINKS))
    missing = ~F.col("found")
    publish(spark, ids.where(missing).select("link", "id", "n_rows"), "missing_links", out)
    return ids.groupBy("link").agg(
        F.count_if(F.col("n_rows") > 0).alias("n_ids"), F.count_if(missing).alias("n_missing"),
        F.coalesce(F.sum(F.when(missing, F.col("n_rows"))), F.lit(0)).alias("n_rows"))


# --- the same result in SQL, run by DuckDB over the raw tables in tests ---

_TABLES_SQL = {
    "unit": units.CURATE_UNIT_CHANGED_CREATED_SQL, "move_event": moves.CURATE_MOVE_EVENT_SQL,
    "che_session": machine_sessions.CURATE_CHE_SESSION_LATEST_SQL, "ecuser": equipment_events.CURATE_ECUSER_SQL,
    "workorder": workorders.CURATE_WORKORDER_MULTI_SQL,
} | {s.table: f"SELECT * FROM ({maintenance.MAINTENANCE_REFERENCE_TABLES_SQL}) WHERE table_name = '{s.table}'" for s in maintenance.SPECS}

BROKEN_LINKS_SQL = " UNION ALL ".join(
    f"""(WITH a AS (SELECT {column} AS i FROM ({_TABLES_SQL[holder]})), b AS (SELECT {key} AS i FROM ({_TABLES_SQL[target]}) WHERE {key} IS NOT NULL)
SELECT '{link}' AS link, count(DISTINCT i) AS n_ids, count(DISTINCT i) FILTER (i NOT IN (FROM b)) AS n_missing,
       count(i) FILTER (i NOT IN (FROM b)) AS n_rows FROM a)"""
    for link, (holder, column, target, key) in LINKS.items())
