"""Maintenance tables: assets, meters, tasks, departments, locations, work types, and work orders with their names."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaylake.functions.conform import conform, names, schema_of
from quaylake.operators import strict
from quaylake.plans.schemas import PUBLISHED
from quaylake.plans.workorders import CURATE_WORKORDER_MULTI_SQL, curate_workorder_multi
from quaylake.sources.tables import ASSET_CHANGES, REFERENCE_CHANGES, TASK_CHANGES, read_table
from quaylake.spec import CurationSpec


def _spec(table: str, source: str, *more_versions: str) -> CurationSpec:
    """Newest update per id (named after the table), hard deletes removed first."""
    only = (lambda changes: changes.where(F.col("tablename") == table)) if source == REFERENCE_CHANGES else None
    return CurationSpec(
        table=table, source=source, key=(f"{table}id",), versions=tuple(map(strict, ("updatetime", *more_versions))),
        columns=names(schema_of(PUBLISHED[table])), deletes="hard_before", prepare=only,
    )


SPECS = (
    _spec("operationalasset", ASSET_CHANGES),
    _spec("meter", REFERENCE_CHANGES),
    _spec("task", TASK_CHANGES, "syncdatelastdoneutc"),
    _spec("department", REFERENCE_CHANGES),
    _spec("location", REFERENCE_CHANGES),
    _spec("worktype", REFERENCE_CHANGES),
)

# All columns of the six tables.
REFERENCE_SCHEMA = schema_of(
    "table_name string, sourcesystem string, operationalassetid bigint, meterid bigint, taskid bigint, departmentid bigint, "
    "locationid bigint, worktypeid bigint, operationalassetname string, operationalassetgroup string, "
    "operationalassetstatus string, serialno string, purchasecost double, installdate timestamp_ntz, metername string, "
    "sequence bigint, maximumusage double, averageusage double, taskname string, tasktype string, taskactive string, "
    "frequency bigint, frequencytype string, datelastdone timestamp_ntz, forecaststartdate timestamp_ntz, "
    "syncdatelastdoneutc timestamp_ntz, departmentname string, departmentdescription string, departmenttype string, "
    "locationname string, locationdescription string, gpslatitude double, gpslongitude double, locationtype string, "
    "name string, description string, category string, iscompliance boolean, isshutdown boolean, createtime timestamp_ntz, "
    "updatetime timestamp_ntz, rowstatusid tinyint"
)


def reference_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The curated maintenance tables, by published name."""
    return {s.table: s.curate(read_table(spark, root, s.source)) for s in SPECS}


def maintenance_reference_tables(spark: SparkSession, root: str) -> DataFrame:
    """Newest live versions of all six tables in one frame; columns a table lacks are NULL."""
    tagged = [conform(df.withColumn("table_name", F.lit(name)), REFERENCE_SCHEMA) for name, df in reference_tables(spark, root).items()]
    return reduce(DataFrame.union, tagged)


def workorder_details(spark: SparkSession, root: str) -> DataFrame:
    """Work orders with the names of their asset, its location, their department and their work type.

    An order without a match stays; one matching several published versions gives a row for each.
    """
    tables = reference_tables(spark, root)
    assets = tables["operationalasset"].select("operationalassetid", "operationalassetname", "locationid").distinct()
    places = tables["location"].select("locationid", "locationname").distinct()
    departments = tables["department"].select("departmentid", "departmentname").distinct()
    kinds = tables["worktype"].select("worktypeid", F.col("name").alias("worktypename"), F.col("category").alias("worktypecategory")).distinct()
    orders = curate_workorder_multi(spark, root)
    named = (orders.join(assets.join(places, "locationid", "left"), "operationalassetid", "left")
             .join(departments, "departmentid", "left").join(kinds, "worktypeid", "left"))
    return named.select(
        "workorderid", "priority", "estimatedstartdate", "updatetime", "operationalassetid", "operationalassetname", "locationname",
        "departmentid", "departmentname", "worktypeid", "worktypename", "worktypecategory",
    ).distinct()


# --- the same results in SQL, run by DuckDB over the raw tables in tests ---


def _newest_sql(spec: CurationSpec) -> str:
    key, own = spec.key[0], set(spec.columns)
    columns = ", ".join(f"'{spec.table}' AS table_name" if c == "table_name" else c if c in own else f"NULL AS {c}" for c, _ in REFERENCE_SCHEMA)
    maxima = " AND ".join(f"{v.column} = (SELECT max({v.column}) FROM live m WHERE m.{key} = live.{key})" for v in spec.versions)
    only = f" AND tablename = '{spec.table}'" if spec.source == REFERENCE_CHANGES else ""
    return f"(WITH live AS (SELECT * FROM {spec.source} WHERE dboperationtype <> 'D'{only}) SELECT DISTINCT {columns} FROM live WHERE {maxima})"


MAINTENANCE_REFERENCE_TABLES_SQL = " UNION ALL ".join(map(_newest_sql, SPECS))

WORKORDER_DETAILS_SQL = f"""
WITH r AS ({MAINTENANCE_REFERENCE_TABLES_SQL}), w AS ({CURATE_WORKORDER_MULTI_SQL})
SELECT DISTINCT w.workorderid, w.priority, w.estimatedstartdate, w.updatetime, w.operationalassetid, a.operationalassetname,
       l.locationname, w.departmentid, d.departmentname, w.worktypeid, t.name AS worktypename, t.category AS worktypecategory
FROM w
LEFT JOIN (SELECT * FROM r WHERE table_name = 'operationalasset') a ON a.operationalassetid = w.operationalassetid
LEFT JOIN (SELECT * FROM r WHERE table_name = 'location') l ON l.locationid = a.locationid
LEFT JOIN (SELECT * FROM r WHERE table_name = 'department') d ON d.departmentid = w.departmentid
LEFT JOIN (SELECT * FROM r WHERE table_name = 'worktype') t ON t.worktypeid = w.worktypeid
"""
