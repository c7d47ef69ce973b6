"""Where containers are and have been: timelines, the yard's inventory and its peak occupancy."""

from __future__ import annotations

import datetime as dt
import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaylake.functions import seconds_between, ts_literal, utc_to_local
from quaylake.functions.temporal import TERMINAL_ZONE
from quaylake.operators.sequence import previous_across_days
from quaylake.plans import equipment_events, moves, readings, units
from quaylake.sources.tables import UNIT_CHANGES, read_table

#: Containers that nobody has fetched by then are taken to stand until then.
OBSERVED_UNTIL = dt.datetime(2018, 12, 1)


def container_number(text: str) -> Column:
    """A container number as systems that differ in case and padding share it; NULL if nothing is left."""
    return F.nullif(F.translate(F.trim(F.col(text)), string.ascii_lowercase, string.ascii_uppercase), F.lit(""))


def timeline(records: DataFrame) -> DataFrame:
    """Each distinct record ``(container_id, event_time, event, machine)`` with the whole seconds since the container's previous time.

    What happened to a container at one moment is one row while times are compared, and no
    window holds more than a day of one container.
    """
    moments = records.dropna(subset=["container_id", "event_time"]).groupBy("container_id", "event_time").agg(
        F.collect_set(F.struct("event", "machine")).alias("records"))
    moments = moments.withColumn("day", F.to_date("event_time"))
    dated = previous_across_days(moments, ["container_id"], "day", [F.col("event_time")], "event_time", "previous")
    return dated.select("container_id", "event_time", F.inline("records"), seconds_between("previous", "event_time").alias("seconds_since"))


def container_timeline(spark: SparkSession, root: str) -> DataFrame:
    """What terminal systems and vehicles recorded about each container, in one timeline.

    Moves know their unit only by key, so they count for every number that the unit has had.
    """
    changes = read_table(spark, root, UNIT_CHANGES)
    numbers = changes.select(F.col("gkey").alias("ufv_gkey"), container_number("id").alias("container_id")).dropna().distinct()
    ends = F.inline(F.array(*[
        F.struct(F.lit(event).alias("event"), F.col(time).alias("event_time"), F.col(machine).cast("string").alias("machine"))
        for event, time, machine in (("fetched", "t_fetch", "che_fetch"), ("put", "t_put", "che_put"))]))
    moved = moves.curated_moves(moves.moves(spark, root), ["ufv_gkey", "t_fetch", "che_fetch", "t_put", "che_put"]).select("ufv_gkey", ends)
    columns = ["container_id", "event_time", "event", "machine"]

    def records(rows: DataFrame, event: str, number: str, time: str, machine: Column) -> DataFrame:
        return rows.select(container_number(number).alias("container_id"), F.col(time).alias("event_time"), F.lit(event).alias("event"),
                           machine.cast("string").alias("machine"))

    return timeline(reduce(DataFrame.unionByName, [
        records(changes, "created", "id", "create_time", F.lit(None)),
        moved.join(numbers, "ufv_gkey").select(columns),
        records(equipment_events.curate_ecevent_latest(spark, root), "worked", "unit_id_name", "ectimestamp", F.col("che_name")),
        records(readings.curated(spark, root, "latch"), "latched", "container1id", "rovertimestamp", F.col("chid")),
    ]))


def last_places(stays: DataFrame) -> DataFrame:
    """Per container its newest put: ``position`` (the smallest name of several), ``since`` and ``fetched``."""
    puts = stays.groupBy("ufv_gkey", "t_put").agg(F.min("to_pos_name").alias("position"), F.min("next_fetch").alias("fetched"))
    newest = puts.groupBy("ufv_gkey").agg(F.max(F.struct(F.col("t_put").alias("since"), "position", "fetched")).alias("last"))
    return newest.select(F.col("ufv_gkey").alias("gkey"), "last.position", "last.since", "last.fetched")


def yard_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Active containers with the place where each was last put down, and when it was fetched from there."""
    active = units.curate_active_units(spark, root).select("gkey", "id", "category", "freight_kind", "line_op").distinct()
    return active.join(last_places(moves.container_stays(spark, root)), "gkey", "left")


def occupancy(stays: DataFrame, until: dt.datetime) -> DataFrame:
    """Per position and New York local day: the most containers at one moment, and all that stood there.

    A container leaves a place when it is fetched or put down elsewhere. Each stay counts one
    up and one down, whatever the days it covers. Sums within a day and then over the days of
    a place give what stood there, also on days without a change.
    """
    end = ts_literal(until)
    puts = stays.where(F.col("t_put") < end).groupBy("ufv_gkey", "t_put").agg(
        F.collect_set("to_pos_name").alias("places"), F.min("next_fetch").alias("next_fetch"))
    next_put = F.lead("t_put").over(Window.partitionBy("ufv_gkey").orderBy("t_put"))
    held = puts.withColumn("left", F.least("next_fetch", next_put, end)).select(
        "ufv_gkey", F.explode("places").alias("to_pos_name"), "t_put", "left")

    def local_day(time: Column) -> Column:
        return F.to_date(utc_to_local(time))

    # The last moment of a stay is just before its end, so an end at midnight belongs to the day before.
    last_day = local_day(F.col("left") - F.expr("INTERVAL '0.000001' SECOND"))
    last_seen = F.lag(last_day).over(Window.partitionBy("ufv_gkey", "to_pos_name").orderBy("t_put"))
    returned = F.coalesce(last_seen == local_day(F.col("t_put")), F.lit(False))
    # ``seen`` counts the containers of a day: those that stand from the day before, less those that leave at midnight, and new ones.
    changes = held.withColumn("returned", returned).select("to_pos_name", F.inline(F.array(
        F.struct(F.col("t_put").alias("at"), local_day(F.col("t_put")).alias("local_date"), F.lit(1).alias("step"),
                 F.when(F.col("returned"), 0).otherwise(1).alias("seen")),
        F.struct(F.col("left").alias("at"), local_day(F.col("left")).alias("local_date"), F.lit(-1).alias("step"),
                 F.when(last_day < local_day(F.col("left")), -1).otherwise(0).alias("seen")))))

    place = ["to_pos_name", "local_date"]
    moments = changes.groupBy(*place, "at").agg(F.sum("step").alias("step"), F.sum("seen").alias("seen"))
    so_far = F.sum("step").over(Window.partitionBy(*place).orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # What stood there the day before counts as a peak unless it changed at midnight.
    unchanged = F.min(utc_to_local("at")) > F.col("local_date").cast("timestamp_ntz")
    days = moments.withColumn("so_far", so_far).groupBy(*place).agg(
        F.sum("step").alias("step"), F.sum("seen").alias("seen"), F.greatest(F.max("so_far"), F.when(unchanged, 0)).alias("top"))

    by_day = Window.partitionBy("to_pos_name").orderBy("local_date")
    standing = F.sum("step").over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    days = days.withColumns({"standing": standing, "next_change": F.lead("local_date").over(by_day)})
    before = F.col("standing") - F.col("step")
    spans = days.select("to_pos_name", F.inline(F.array(
        F.struct(F.col("local_date").alias("first"), F.col("local_date").alias("last"),
                 (before + F.col("top")).alias("peak"), (before + F.col("seen")).alias("n_containers")),
        F.struct(F.date_add("local_date", 1).alias("first"), F.date_sub("next_change", 1).alias("last"),
                 F.col("standing").alias("peak"), F.col("standing").alias("n_containers")))))
    return spans.where("peak > 0 AND first <= last").select(
        "to_pos_name", F.explode(F.sequence("first", "last")).alias("local_date"), "peak", "n_containers")


def peak_occupancy(spark: SparkSession, root: str) -> DataFrame:
    """The most containers that stood at each position at the same time, per local day."""
    return occupancy(moves.container_stays(spark, root), OBSERVED_UNTIL)


# --- the same results in SQL, run by DuckDB over the raw tables in tests ---


def _number_sql(column: str) -> str:
    return f"nullif(translate(trim({column}, ' '), '{string.ascii_lowercase}', '{string.ascii_uppercase}'), '')"


CONTAINER_TIMELINE_SQL = f"""
WITH m AS ({moves.CURATE_MOVE_EVENT_SQL}),
n AS (SELECT DISTINCT gkey, {_number_sql("id")} AS c FROM unit_changes),
r AS (
  SELECT {_number_sql("id")} AS container_id, create_time AS event_time, 'created' AS event, NULL::VARCHAR AS machine FROM unit_changes
  UNION SELECT c, t_fetch, 'fetched', che_fetch::VARCHAR FROM m JOIN n ON gkey = ufv_gkey
  UNION SELECT c, t_put, 'put', che_put::VARCHAR FROM m JOIN n ON gkey = ufv_gkey
  UNION SELECT {_number_sql("unit_id_name")}, ectimestamp, 'worked', che_name FROM ({equipment_events.CURATE_ECEVENT_LATEST_SQL})
  UNION SELECT {_number_sql("container1id")}, rovertimestamp, 'latched', chid
        FROM ({readings.CURATE_TELEMETRY_TABLES_SQL}) WHERE table_name = 'latch'
),
k AS (SELECT * FROM r WHERE container_id IS NOT NULL AND event_time IS NOT NULL),
t AS (SELECT container_id, event_time, lag(event_time) OVER (PARTITION BY container_id ORDER BY event_time) AS p
      FROM (SELECT DISTINCT container_id, event_time FROM k))
SELECT k.*, date_diff('second', date_trunc('second', p), date_trunc('second', event_time)) AS seconds_since
FROM k JOIN t USING (container_id, event_time)
"""

YARD_INVENTORY_SQL = f"""
WITH s AS ({moves.CONTAINER_STAYS_SQL}),
l AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY ufv_gkey ORDER BY t_put DESC, to_pos_name NULLS LAST) = 1)
SELECT DISTINCT gkey, id, category, freight_kind, line_op, to_pos_name AS position, t_put AS since, next_fetch AS fetched
FROM ({units.CURATE_ACTIVE_UNITS_SQL}) LEFT JOIN l ON ufv_gkey = gkey
"""

_UNTIL = f"TIMESTAMP '{OBSERVED_UNTIL}'"

PEAK_OCCUPANCY_SQL = f"""
WITH s AS ({moves.CONTAINER_STAYS_SQL}),
h AS (
  SELECT DISTINCT ufv_gkey, to_pos_name, t_put AS a,
         least(next_fetch, (SELECT min(t_put) FROM s n WHERE n.ufv_gkey = s.ufv_gkey AND n.t_put > s.t_put), {_UNTIL}) AS b
  FROM s WHERE t_put < {_UNTIL} AND to_pos_name IS NOT NULL
),
d AS (
  SELECT *, unnest(generate_series(((a AT TIME ZONE 'UTC') AT TIME ZONE '{TERMINAL_ZONE}')::DATE,
                                   (((b - INTERVAL 1 MICROSECOND) AT TIME ZONE 'UTC') AT TIME ZONE '{TERMINAL_ZONE}')::DATE, INTERVAL 1 DAY))::DATE AS local_date
  FROM h
),
m AS (SELECT DISTINCT to_pos_name, local_date,
             greatest(a, (local_date::TIMESTAMP AT TIME ZONE '{TERMINAL_ZONE}') AT TIME ZONE 'UTC') AS moment FROM d),
c AS (SELECT m.to_pos_name, local_date, moment, count(DISTINCT ufv_gkey) AS n
      FROM m JOIN h ON h.to_pos_name = m.to_pos_name AND a <= moment AND moment < b GROUP BY ALL)
SELECT to_pos_name, local_date, max(n) AS peak, any_value(k) AS n_containers
FROM c JOIN (SELECT to_pos_name, local_date, count(DISTINCT ufv_gkey) AS k FROM d GROUP BY ALL) USING (to_pos_name, local_date)
GROUP BY ALL
"""
