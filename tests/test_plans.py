"""Physical plan shapes: shuffles, pushdown, pruning, and no slow paths."""

import contextlib
import importlib
import io
import os
import re

import pytest

from quaylake.plans import equipment_events, telemetry, units
from tests.conftest import data_root


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture()
def no_broadcast(spark):
    """Plan as for large inputs: no table is small enough to broadcast, no adaptive re-plan."""
    old = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    for k, v in old.items():
        spark.conf.set(k, v)


def _root():
    return os.path.join(data_root(), "sf0.01")


def test_latest_collapses_copies_before_the_shuffle_and_reuses_it_for_distinct(spark, no_broadcast):
    text = plan(units.changed_created(units.units(spark, _root())))
    assert "Window" not in text
    # Copies collapsed (map-side partial distinct); rows by (key, versions);
    # partial maxima; maxima to the join. The final distinct adds none.
    assert text.count("Exchange (") == 4
    # The full-row exchange hashes on the key and both version values, so one
    # key's rows spread over tasks by version.
    assert re.search(r"hashpartitioning\(gkey#\d+L, __v0#\d+, __v1#\d+", text)


def test_window_form_has_one_exchange(spark, no_broadcast):
    text = plan(units.changed_created(units.units(spark, _root()), method="window"))
    assert "Window" in text and text.count("Exchange (") == 1


def test_load_time_filter_reaches_the_scan(spark):
    text = plan(units.unit_snapshot_as_of(spark, _root()))
    assert "LessThanOrEqual(audtdateadded" in text


def test_scan_reads_only_needed_columns(spark):
    text = plan(equipment_events.curate_ecevent_latest(spark, _root()))
    read = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert read and all("travel_distance" not in r and "tran_id" not in r for r in read)


MODULES = ["units", "moves", "machine_sessions", "equipment_events", "rover_details", "workorders",
           "monitoring", "operator_sessions", "telemetry"]
SLOW = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
        "FlatMapGroupsInPandas", "MapInPandas"]


def _lazy_jobs():
    """Jobs that return a plan without writing anything first."""
    writers = {"curate_unit_changed_created", "compact_change_log", "curate_move_event", "unknown_operator_events",
               "load_workorder_text", "changes_to_sessions", "sessions_resume", "validate_position_landing",
               "load_position_initial", "publish_position_changes", "build_position_change_log", "curate_position"}
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"quaylake.plans.{m}")
        for name in sorted(dir(mod)):
            if name.endswith("_SQL") and not name.startswith("_") and hasattr(mod, name[:-4].lower()):
                q = name[:-4].lower()
                if q not in writers:
                    out.append((m, q))
    return out


@pytest.mark.parametrize("module,query", _lazy_jobs(), ids=[q for _, q in _lazy_jobs()])
def test_no_cross_product_or_python_rows(spark, no_broadcast, module, query):
    text = plan(getattr(importlib.import_module(f"quaylake.plans.{module}"), query)(spark, _root()))
    assert not [s for s in SLOW if s in text]


def test_daily_first_last_is_one_aggregation(spark, no_broadcast):
    text = plan(telemetry.vehicle_daily_first_last(spark, _root()))
    assert "Window" not in text and "SortMergeJoin" not in text


def test_snapshot_diff_scans_the_log_twice(spark, sf001):
    from quaylake.plans import units

    text = units.unit_snapshot_diff(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert text.count("Relation [") == 2 and text.count("Join ") == 1


def test_attribution_matches_moves_once(spark, sf001):
    from quaylake.plans import equipment_events as ev
    from quaylake.plans import moves, operator_sessions

    sessions = spark.createDataFrame([], "che_name string, name string, logon timestamp_ntz, logoff timestamp_ntz")
    found = operator_sessions.attribute_moves(moves.moves(spark, sf001), ev.events(spark, sf001), sessions)
    assert found._jdf.queryExecution().analyzed().toString().count("Join ") == 2
