"""Relations that must hold between jobs, checked on the sf0.01 tables."""

import datetime as dt

from pyspark.sql import functions as F

from quaylake.plans import moves, operator_sessions, units


def _set(df):
    return {tuple(r) for r in df.collect()}


def test_session_flow_rerun_appends_nothing(spark, sf001, scratch):
    first = operator_sessions.changes_to_sessions(spark, sf001, out=scratch)
    assert first.count() > 0
    assert _set(first) == _set(operator_sessions.operator_sessions(spark, sf001))
    again = operator_sessions.changes_to_sessions(spark, sf001, out=scratch)
    assert again.count() == 0


def test_snapshot_after_the_last_load_is_the_live_table(spark, sf001):
    changes = units.units(spark, sf001)
    late = units.snapshot_as_of(changes, dt.datetime(2100, 1, 1), units.UNIT_COLUMNS)
    assert _set(late) == _set(units.changed_created(changes))


def test_site_key_equals_plain_key_when_keys_have_one_site(spark, sf001):
    changes = units.units(spark, sf001)
    sites = changes.groupBy("gkey").agg(F.count_distinct("sourcesystem").alias("n"))
    assert sites.where("n > 1").count() == 0
    by_site = units.curate_unit_by_site(spark, sf001)
    plain = units.changed_created(changes, units.SITE_UNIT_COLUMNS)
    assert _set(by_site) == _set(plain)


def test_live_tombstoned_and_vanished_keys_are_disjoint(spark, sf001):
    live = {r.gkey for r in units.changed_created(units.units(spark, sf001)).select("gkey").collect()}
    tomb = {r.gkey for r in units.tombstoned_units(spark, sf001).select("gkey").collect()}
    gone = {r.gkey for r in units.vanished_units(spark, sf001).select("gkey").collect()}
    assert not (live & tomb) and not (live & gone) and not (tomb & gone)
    every = {r.gkey for r in units.units(spark, sf001).where("gkey IS NOT NULL").select("gkey").distinct().collect()}
    assert live | tomb | gone == every


def test_compaction_changes_no_curated_result(spark, sf001):
    raw = units.units(spark, sf001)
    compacted = units.compact(raw)
    assert compacted.count() <= raw.count()
    for rule in (units.changed_created,):
        assert _set(rule(raw)) == _set(rule(compacted))
    assert _set(moves.curated_moves(moves.moves(spark, sf001))) == _set(
        moves.curated_moves(moves.moves(spark, sf001).distinct()))
