"""Container moves per logged-on hour of machine operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaylake.functions.temporal import epoch_seconds
from quaylake.plans import equipment_events, moves, operator_sessions
from quaylake.workspace import materialize


def logged_on_seconds(sessions: DataFrame) -> DataFrame:
    """Per ``name`` and ``logon_date``: the seconds covered by at least one session.

    Of sessions that begin in the same second only the longest matters, so a window
    holds at most one row for each second of a day.
    """
    group = ["name", "logon_date"]
    spans = sessions.groupBy("name", F.to_date("logon").alias("logon_date"), epoch_seconds("logon").alias("start")).agg(
        F.max(epoch_seconds("logoff")).alias("end"))
    before = F.max("end").over(Window.partitionBy(*group).orderBy("start").rowsBetween(Window.unboundedPreceding, -1))
    added = F.greatest(F.col("end") - F.greatest("start", "covered"), F.lit(0))
    return spans.withColumn("covered", before).groupBy(*group).agg(F.sum(added).alias("seconds"))


def productivity(sessions: DataFrame, attributed: DataFrame) -> DataFrame:
    """Logged-on seconds and distinct moves per operator and day of logon; operators without a name are one group."""
    moved = attributed.where(F.col("logon").isNotNull()).groupBy("name", F.to_date("logon").alias("logon_date")).agg(
        F.count_distinct("mve_gkey").alias("n_moves"))
    both = logged_on_seconds(sessions).unionByName(moved, allowMissingColumns=True).groupBy("name", "logon_date").agg(
        F.sum("seconds").alias("seconds"), F.coalesce(F.sum("n_moves"), F.lit(0)).alias("n_moves"))
    return both.withColumn("moves_per_hour", F.col("n_moves") * 3600 / F.nullif(F.col("seconds"), F.lit(0)))


def moves_per_operator_hour(spark: SparkSession, root: str) -> DataFrame:
    """How many containers each operator moved per hour logged on, by day of logon."""
    sessions = materialize(operator_sessions.rebuilt_sessions(spark, root))
    attributed = operator_sessions.attribute_moves(
        moves.curated_moves(moves.moves(spark, root)), equipment_events.events(spark, root), sessions)
    return productivity(sessions, attributed)


# --- the same result in SQL, run by DuckDB over the raw tables in tests ---

MOVES_PER_OPERATOR_HOUR_SQL = f"""
WITH s AS (SELECT name, logon::DATE AS d, epoch(date_trunc('second', logon))::BIGINT AS a, epoch(date_trunc('second', logoff))::BIGINT AS b
           FROM ({operator_sessions.OPERATOR_SESSIONS_SQL})),
p AS (SELECT DISTINCT name, d, unnest([a, b]) AS t FROM s),
g AS (SELECT name, d, t, lead(t) OVER (PARTITION BY name, d ORDER BY t) AS u FROM p),
c AS (
  SELECT name, d, sum(CASE WHEN EXISTS (SELECT 1 FROM s WHERE s.name IS NOT DISTINCT FROM g.name AND s.d = g.d AND s.a <= g.t AND s.b >= g.u)
                           THEN u - t ELSE 0 END)::BIGINT AS seconds
  FROM g GROUP BY ALL
),
m AS (SELECT name, logon::DATE AS d, count(DISTINCT mve_gkey) AS n
      FROM ({operator_sessions.MOVE_OPERATOR_ATTRIBUTION_SQL}) WHERE logon IS NOT NULL GROUP BY ALL)
SELECT c.name, c.d AS logon_date, seconds, coalesce(n, 0) AS n_moves, coalesce(n, 0) * 3600 / nullif(seconds, 0) AS moves_per_hour
FROM c LEFT JOIN m ON m.name IS NOT DISTINCT FROM c.name AND m.d = c.d
"""
