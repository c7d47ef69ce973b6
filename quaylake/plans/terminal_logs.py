"""Load extracts of the terminal tables into typed change logs."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaylake.functions import ts_literal
from quaylake.functions.conform import conform, schema_of
from quaylake.sources import sinks
from quaylake.sources.landing import SNAPSHOT_OPERATION
from quaylake.sources.tables import CHE_SESSION_CHANGES, ECEVENT_CHANGES, ECUSER_CHANGES, MOVE_EVENT_CHANGES, UNIT_CHANGES, read_log

ENVELOPE = "sourcesystem string, dboperationtype string, audtdateadded timestamp_ntz"
DELETION = "deleted_dt timestamp_ntz, is_deleted boolean"


@dataclass(frozen=True)
class LogSpec:
    """A change log: its columns behind the envelope, its key, and when a record happened (Spark SQL)."""

    table: str
    columns: str
    key: str = "gkey"
    event_time: str = "cast(null as timestamp_ntz)"

    def load(self, extract: DataFrame, log_dir: str, load_ts: dt.datetime, snapshot: bool) -> str:
        """Append an extract, whose values may all be text, as one load; returns its folder.

        Snapshot rows count as ``L``; change rows keep the operation they carry. A load of the
        same kind and time is replaced. Nothing is deduplicated.
        """
        stamped = extract.withColumn("audtdateadded", ts_literal(load_ts))
        if snapshot:
            stamped = stamped.withColumn("dboperationtype", F.lit(SNAPSHOT_OPERATION))
        rows = conform(stamped, schema_of(f"{ENVELOPE}, {self.columns}"))
        return sinks.append_load(rows, f"{log_dir}/{self.table}", f"{'initial' if snapshot else 'changes'}-{load_ts:%Y%m%dT%H%M%S}")


LOGS = {log.table: log for log in (
    LogSpec(UNIT_CHANGES, "gkey bigint, id string, category string, freight_kind string, line_op bigint, visit_state string, "
            "goods_and_ctr_wt_kg double, requires_power bigint, create_time timestamp_ntz, created timestamp_ntz, changed timestamp_ntz, "
            f"time_denorm_calc timestamp_ntz, remark string, {DELETION}", event_time="create_time"),
    LogSpec(MOVE_EVENT_CHANGES, "mve_gkey bigint, move_kind string, ufv_gkey bigint, line_op bigint, fm_pos_name string, to_pos_name string, "
            "che_fetch bigint, che_carry bigint, che_put bigint, dist_carry bigint, t_dispatch timestamp_ntz, t_fetch timestamp_ntz, "
            "t_put timestamp_ntz, processed bigint, pow string, che_carry_login_name string, category string, freight_kind string, "
            f"{DELETION}", key="mve_gkey", event_time="t_dispatch"),
    LogSpec(CHE_SESSION_CHANGES, f"gkey bigint, che_operator bigint, che bigint, t_login timestamp_ntz, t_logout timestamp_ntz, {DELETION}",
            event_time="t_login"),
    LogSpec(ECEVENT_CHANGES, "gkey bigint, yard bigint, pkey bigint, timestamp timestamp_ntz, type bigint, che_id bigint, che_name string, "
            "operator_name string, sub_type bigint, type_description string, unit_id_name string, pow_name string, work_queue string, "
            f"travel_distance bigint, move_kind string, tran_id string, {DELETION}", event_time="`timestamp`"),
    LogSpec(ECUSER_CHANGES, "gkey bigint, yard bigint, pkey bigint, name string, user_id string"),
)}


def loaded_records(spark: SparkSession, log_dir: str) -> DataFrame:
    """One row for each row of all change logs: table, key, envelope and the time the record happened."""
    parts = [read_log(spark, f"{log_dir}/{name}").select(
        F.lit(name).alias("table_name"), F.col(log.key).alias("record_key"), "sourcesystem", "dboperationtype", "audtdateadded",
        F.expr(log.event_time).alias("event_time")) for name, log in LOGS.items()]
    return reduce(DataFrame.union, parts)
