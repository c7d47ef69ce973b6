"""Latch, tire, fuel and impact readings of vehicles, and reports that combine them with positions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaylake.functions import parse_time_text
from quaylake.functions.conform import conform, schema_of
from quaylake.plans.common import published_dir
from quaylake.plans.telemetry import _OP_SQL, _PARSE, CURATE_POSITION_SQL, curate_readings, curated_positions, landed
from quaylake.sources import landing, sinks
from quaylake.sources.tables import read_table
from quaylake.workspace import materialize

# Landing tables by published name.
TABLES = {
    "latch": "rover_latch", "tire": "rover_tire", "tiredetail": "rover_tiredetail", "fuel": "rover_fuel", "impact": "rover_impact",
}
TIMES = ("servertimestamp", "createdtimestamp", "rovertimestamp")

# All columns of the five tables.
READINGS_SCHEMA = schema_of(
    "table_name string, sourcesystem string, servertimestamp timestamp_ntz, createdtimestamp timestamp_ntz, "
    "rovertimestamp timestamp_ntz, sourcesystemtimestamp timestamp_ntz, sourcesystemdate date, mjid bigint, chid string, "
    "spreaderazimuth bigint, spreaderheight bigint, latchtypeid bigint, containerlot string, containerrow string, "
    "containertier bigint, container1id string, vehicletypeid bigint, distancetravelled bigint, duration bigint, weight bigint, "
    "flags bigint, gpsstatustypeid bigint, navstatustypeid bigint, senttotos boolean, tiresavailableflags bigint, "
    "datasource bigint, x bigint, y bigint, dataavailable bigint, serialnumber string, pressure bigint, temperature bigint, "
    "signalstrength bigint, internalflags bigint, level1 bigint, level2 bigint, urealevel bigint, odometer bigint, "
    "sensorid1 bigint, ximpact1 bigint, yimpact1 bigint, zimpact1 bigint, sensorid2 bigint, ximpact2 bigint, yimpact2 bigint, "
    "zimpact2 bigint"
)
IMPACT_COLUMNS = [
    "createdtimestamp", "rovertimestamp", "mjid", "chid", "sensorid1", "ximpact1", "yimpact1", "zimpact1",
    "sensorid2", "ximpact2", "yimpact2", "zimpact2", "flags",
]


def curated(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Published readings of one table: live operations, times parsed, local time and date, each reading once."""
    rows = landing.stamp(read_table(spark, root, TABLES[name])).withColumn("dboperationtype", landing.effective_operation())
    rows = rows.withColumns({c: parse_time_text(c) for c in TIMES if c in rows.columns})
    own = [c for c in rows.columns if c not in ("file_path", "dboperationtype")]
    return curate_readings(rows, [*own, "sourcesystemtimestamp", "sourcesystemdate"])


def curate_telemetry_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish the five tables by local date, replacing only dates of this run; returns all their rows in one frame.

    Readings without a valid time have no date and share one partition.
    """
    tables = {name: materialize(curated(spark, root, name)) for name in TABLES}
    for name, rows in tables.items():
        sinks.write_by_date(rows, published_dir(spark, name, out), "sourcesystemdate", table=name)
    return reduce(DataFrame.union, [conform(df.withColumn("table_name", F.lit(name)), READINGS_SCHEMA) for name, df in tables.items()])


def last_positions(impacts: DataFrame, positions: DataFrame) -> DataFrame:
    """Impacts with the vehicle's newest position at or before them: ``position_time``, ``localx`` and ``localy``.

    Positions and impacts are ordered together per vehicle and day; where a day
    has no earlier position, the last one of an earlier day comes from a summary
    with one row per vehicle and day. No pairs are formed.
    """
    x, y = F.col("localx"), F.col("localy")
    place = F.struct(x.isNull().alias("xn"), x.alias("localx"), y.isNull().alias("yn"), y.alias("localy"))
    seen = (positions.where(F.col("chid").isNotNull()).groupBy(F.col("chid").alias("vehicle"), F.col("rovertimestamp").alias("at"))
            .agg(F.min(place).alias("place"))
            .select("vehicle", "at", F.struct(F.col("at").alias("position_time"), "place.localx", "place.localy").alias("seen")))
    known = F.col("chid").isNotNull() & F.col("rovertimestamp").isNotNull()
    hits = impacts.where(known).select(F.col("chid").alias("vehicle"), F.col("rovertimestamp").alias("at"), F.struct(*IMPACT_COLUMNS).alias("impact"))
    marks = seen.unionByName(hits, allowMissingColumns=True).withColumn("day", F.to_date("at"))
    so_far = Window.partitionBy("vehicle", "day").orderBy("at", F.col("impact").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier_days = Window.partitionBy("vehicle").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = marks.groupBy("vehicle", "day").agg(F.max("seen").alias("newest")).select(
        "vehicle", "day", F.last("newest", ignorenulls=True).over(earlier_days).alias("before"))
    placed = marks.withColumn("seen", F.last("seen", ignorenulls=True).over(so_far)).where(F.col("impact").isNotNull()).join(days, ["vehicle", "day"])
    placed = placed.select("impact.*", F.coalesce("seen", "before").alias("found")).select(*IMPACT_COLUMNS, "found.*")
    return placed.unionByName(impacts.where(~known).select(*IMPACT_COLUMNS), allowMissingColumns=True)


def locate_impacts(spark: SparkSession, root: str) -> DataFrame:
    """Each impact at its vehicle's last known position."""
    return last_positions(curated(spark, root, "impact"), curated_positions(landed(spark, root)))


def vehicle_day_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per vehicle and local day: positions, latches, impacts, distance driven, lowest fuel level and tire pressure.

    All readings are aggregated in one pass, with partial sums before the shuffle.
    An odometer of 0 is a restarted sensor and left out.
    """
    columns = schema_of("chid string, sourcesystemdate date, kind string, odometer bigint, level1 bigint, pressure bigint")
    tables = {"position": curated_positions(landed(spark, root))} | {n: curated(spark, root, n) for n in ("latch", "tiredetail", "fuel", "impact")}
    rows = reduce(DataFrame.union, [conform(df.withColumn("kind", F.lit(name)), columns) for name, df in tables.items()])
    driven = F.when(F.col("odometer") != 0, F.col("odometer"))
    return rows.where(F.col("chid").isNotNull() & F.col("sourcesystemdate").isNotNull()).groupBy("chid", "sourcesystemdate").agg(
        F.count_if(F.col("kind") == "position").alias("n_positions"),
        F.count_if(F.col("kind") == "latch").alias("n_latches"),
        F.count_if(F.col("kind") == "impact").alias("n_impacts"),
        (F.max(driven) - F.min(driven)).alias("distance"), F.min("level1").alias("min_fuel"), F.min("pressure").alias("min_pressure"),
    )


# --- the same results in SQL, run by DuckDB over the raw tables in tests ---

_OWN_SQL = {
    "latch": "mjid chid spreaderazimuth spreaderheight latchtypeid containerlot containerrow containertier container1id vehicletypeid "
             "distancetravelled duration weight flags gpsstatustypeid navstatustypeid senttotos servertimestamp",
    "tire": "chid tiresavailableflags flags datasource x y servertimestamp",
    "tiredetail": "chid dataavailable serialnumber pressure temperature signalstrength flags internalflags servertimestamp",
    "fuel": "mjid chid level1 level2 urealevel odometer flags createdtimestamp",
    "impact": "mjid chid sensorid1 ximpact1 yimpact1 zimpact1 sensorid2 ximpact2 yimpact2 zimpact2 flags createdtimestamp",
}


def _readings_sql(name: str) -> str:
    local = f"CAST((({_PARSE.format(c='rovertimestamp')}) AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York' AS TIMESTAMP)"
    given = {c: c for c in _OWN_SQL[name].split()}
    given |= {c: _PARSE.format(c=c) for c in TIMES if c in given or c == "rovertimestamp"}
    given |= {"table_name": f"'{name}'", "sourcesystem": "'TELEM'", "sourcesystemtimestamp": local, "sourcesystemdate": f"CAST({local} AS DATE)"}
    columns = ", ".join(f"{given.get(c, 'NULL')} AS {c}" for c, _ in READINGS_SCHEMA)
    return f"(SELECT DISTINCT {columns} FROM {TABLES[name]} WHERE {_OP_SQL} <> 'D')"


CURATE_TELEMETRY_TABLES_SQL = " UNION ALL ".join(map(_readings_sql, TABLES))

LOCATE_IMPACTS_SQL = f"""
WITH i AS (SELECT *, row_number() OVER () AS n FROM {_readings_sql("impact")}), p AS ({CURATE_POSITION_SQL}),
r AS (
  SELECT i.*, p.rovertimestamp AS position_time, p.localx, p.localy,
         row_number() OVER (PARTITION BY n ORDER BY p.rovertimestamp DESC NULLS LAST, p.localx NULLS LAST, p.localy NULLS LAST) AS nth
  FROM i LEFT JOIN p ON p.chid = i.chid AND p.rovertimestamp <= i.rovertimestamp
)
SELECT {", ".join(IMPACT_COLUMNS)}, position_time, localx, localy FROM r WHERE nth = 1
"""

VEHICLE_DAY_SUMMARY_SQL = f"""
WITH a AS (
  SELECT table_name, chid, sourcesystemdate, nullif(odometer, 0) AS o, level1, pressure FROM ({CURATE_TELEMETRY_TABLES_SQL}) WHERE table_name <> 'tire'
  UNION ALL SELECT 'position', chid, sourcesystemdate, NULL, NULL, NULL FROM ({CURATE_POSITION_SQL})
)
SELECT chid, sourcesystemdate, count(*) FILTER (table_name = 'position') AS n_positions, count(*) FILTER (table_name = 'latch') AS n_latches,
       count(*) FILTER (table_name = 'impact') AS n_impacts, max(o) - min(o) AS distance, min(level1) AS min_fuel, min(pressure) AS min_pressure
FROM a WHERE chid IS NOT NULL AND sourcesystemdate IS NOT NULL GROUP BY ALL
"""
