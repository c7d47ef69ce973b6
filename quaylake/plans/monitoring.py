"""Load monitoring across change logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaylake.sources.tables import CHE_SESSION_CHANGES, MOVE_EVENT_CHANGES, UNIT_CHANGES, read_table

# The business time each change log carries, used to measure load delay.
CHANGE_TIME = {
    UNIT_CHANGES: "changed",
    MOVE_EVENT_CHANGES: "t_put",
    CHE_SESSION_CHANGES: "t_logout",
}
# A change is late when loaded more than this many seconds after it happened.
LATE_AFTER_SECONDS = 86_400


def late_loaded(changes: dict[str, DataFrame], change_time: dict[str, str] = CHANGE_TIME) -> DataFrame:
    """Per table and load date: rows with both times, and those loaded more than a day late.

    Each table contributes only three narrow columns; the union is aggregated
    with partial aggregation, so a busy load date costs one row per task
    before the shuffle.
    """
    parts = [
        df.select(
            F.lit(name).alias("table_name"),
            F.col("audtdateadded"),
            F.col(change_time[name]).alias("__changed"),
        )
        for name, df in changes.items()
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    rows = rows.where(F.col("audtdateadded").isNotNull() & F.col("__changed").isNotNull())
    late = F.col("audtdateadded") > F.col("__changed") + F.make_dt_interval(secs=F.lit(LATE_AFTER_SECONDS))
    return rows.groupBy("table_name", F.to_date("audtdateadded").alias("load_date")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(late.cast("long")).alias("n_late")
    )


def late_loaded_changes(spark: SparkSession, root: str) -> DataFrame:
    return late_loaded({name: read_table(spark, root, name) for name in CHANGE_TIME})


LATE_LOADED_CHANGES_SQL = """
WITH r AS (
  SELECT 'unit_changes' AS table_name, audtdateadded, changed AS ct FROM unit_changes
  UNION ALL SELECT 'move_event_changes', audtdateadded, t_put FROM move_event_changes
  UNION ALL SELECT 'che_session_changes', audtdateadded, t_logout FROM che_session_changes
)
SELECT table_name, CAST(audtdateadded AS DATE) AS load_date, count(*) AS n_rows,
       sum(CASE WHEN audtdateadded > ct + INTERVAL 86400 SECOND THEN 1 ELSE 0 END) AS n_late
FROM r WHERE audtdateadded IS NOT NULL AND ct IS NOT NULL
GROUP BY ALL
"""
