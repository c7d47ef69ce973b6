"""Publish groups of tables, each curated by its own rule.

A group job curates, conforms and writes every table of a source system in
one application. Each table is written as a new snapshot version (and its
catalog table switched to it); telemetry positions are written by local date
with only the dates present replaced, and their partitions registered.
The job returns one row per table written, with its row count, counted by
Spark from the files just written.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaylake.functions.conform import conform, schema_of
from quaylake.plans import catalog
from quaylake.plans import maintenance
from quaylake.plans import telemetry as tm
from quaylake.plans.common import published_dir
from quaylake.plans.schemas import PUBLISHED
from quaylake.plans.workorders import CURATE_WORKORDER_MULTI_SQL, curate_workorder_multi
from quaylake.sources import sinks
from quaylake.workspace import fresh_dir


def _summary(spark: SparkSession, written: Mapping[str, DataFrame]) -> DataFrame:
    parts = [df.select(F.lit(name).alias("table_name")).groupBy("table_name").count() for name, df in written.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumnRenamed("count", "n_rows")


def _publish_all(spark: SparkSession, tables: Mapping[str, DataFrame], out: str) -> dict[str, DataFrame]:
    written = {}
    for name, df in tables.items():
        typed = conform(df, schema_of(PUBLISHED[name]))
        path = sinks.publish_snapshot(typed, published_dir(spark, name, out), table=name)
        written[name] = spark.read.parquet(path)
    return written


# Tables of the groups, each curated by its spec.
TERMINAL_SPECS = ("unit", "move_event", "che_session", "ecevent", "ecuser")
TELEMETRY_SPECS = ("roverdetails", "vehicledetails", "vehicletype_history")


def terminal_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The curated terminal tables, by published name."""
    return {name: catalog.curated(spark, root, name) for name in TERMINAL_SPECS}


def publish_terminal_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    base = out or fresh_dir(spark, "terminal")
    return _summary(spark, _publish_all(spark, terminal_tables(spark, root), base))


def publish_telemetry_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish vehicle details as new versions and positions by local date.

    The position table keeps its folder between runs and only dates present in a run are replaced, so earlier dates stay.
    """
    tables = {name: catalog.curated(spark, root, name) for name in TELEMETRY_SPECS}
    written = _publish_all(spark, tables, out or fresh_dir(spark, "telemetry"))
    written["position"] = tm.curate_position(spark, root, out)
    return _summary(spark, written)


def publish_maintenance_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish work orders and the six reference tables; returns rows, distinct ids and latest update of each, empty tables included."""
    tables = {"workorder": curate_workorder_multi(spark, root)} | maintenance.reference_tables(spark, root)
    written = _publish_all(spark, tables, out or fresh_dir(spark, "maintenance"))
    facts = [df.agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(f"{name}id").alias("n_keys"), F.max("updatetime").alias("last_update"))
             .select(F.lit(name).alias("table_name"), "*") for name, df in written.items()]
    return reduce(DataFrame.union, facts)


# --- the same result in SQL, run by DuckDB over the raw tables in tests ---

PUBLISH_MAINTENANCE_TABLES_SQL = f"""
WITH r AS ({maintenance.MAINTENANCE_REFERENCE_TABLES_SQL}), w AS ({CURATE_WORKORDER_MULTI_SQL})
SELECT 'workorder' AS table_name, count(*) AS n_rows, count(DISTINCT workorderid) AS n_keys, max(updatetime) AS last_update FROM w
""" + "".join(f"UNION ALL SELECT '{s.table}', count(*), count(DISTINCT {s.key[0]}), max(updatetime) FROM r WHERE table_name = '{s.table}'\n"
              for s in maintenance.SPECS)
