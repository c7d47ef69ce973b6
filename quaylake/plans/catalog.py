"""Every table published by a curation spec, by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quaylake.plans.equipment_events import ECEVENT_HISTORY_SPEC, ECEVENT_SPEC, ECUSER_SPEC
from quaylake.plans.machine_sessions import CHE_SESSION_SPEC, PROGRESS_SPEC
from quaylake.plans.moves import MOVE_HISTORY_SPEC, MOVE_SPEC
from quaylake.plans.rover_details import BATCH_SPEC, ROVER_SPEC, TYPE_SPEC, VEHICLE_SPEC
from quaylake.plans.units import UNIT_HISTORY_SPEC, UNIT_SPEC
from quaylake.plans.workorders import WORKORDER_SPEC
from quaylake.sources.tables import read_table
from quaylake.spec import CurationSpec, HistorySpec

SPECS: dict[str, CurationSpec | HistorySpec] = {s.table: s for s in (
    UNIT_SPEC, UNIT_HISTORY_SPEC, MOVE_SPEC, MOVE_HISTORY_SPEC, CHE_SESSION_SPEC, PROGRESS_SPEC, ECEVENT_SPEC, ECEVENT_HISTORY_SPEC,
    ECUSER_SPEC, ROVER_SPEC, BATCH_SPEC, VEHICLE_SPEC, TYPE_SPEC, WORKORDER_SPEC,
)}


def curated(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The published rows of ``table``, curated from its change log under ``root``."""
    spec = SPECS[table]
    return spec.curate(read_table(spark, root, spec.source))
