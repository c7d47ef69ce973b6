"""Keep all published terminal tables current as one consistent set."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quaylake.plans import equipment_events, machine_sessions, moves, units
from quaylake.streaming.curate import StreamedTable, keep_tables_current, read_curated

#: Rule of every published table.
RULES = {
    "unit": units.UNIT_MULTI_SPEC,
    "move_event": moves.MOVE_SPEC,
    "che_session": machine_sessions.PROGRESS_SPEC,
    "ecevent": equipment_events.ECEVENT_SPEC,
    "ecuser": equipment_events.ECUSER_SPEC,
}
SOURCES = tuple(rule.source for rule in RULES.values())


def refresh(spark: SparkSession, landing_dir: str, schemas: Mapping[str, T.StructType], work_dir: str, **how: int) -> None:
    """Take in the change files that landed in ``landing_dir``, one folder for each change log, and release all tables at once.

    ``how`` goes to ``keep_tables_current``.
    """
    tables = {name: StreamedTable(f"{landing_dir}/{rule.source}", schemas[rule.source], rule.curate, rule.key, rule.summary)
              for name, rule in RULES.items()}
    keep_tables_current(spark, tables, work_dir, **how)


def describe(spark: SparkSession, work_dir: str) -> DataFrame:
    """Rows and distinct keys of each released table, empty tables included."""
    facts = [read_curated(spark, work_dir, name).agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(*rule.key).alias("n_keys"))
             .select(F.lit(name).alias("table_name"), "*") for name, rule in RULES.items()]
    return reduce(DataFrame.union, facts)
