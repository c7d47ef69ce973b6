from __future__ import annotations

from quaylake.plans import unit_states
from tests.oracle import assert_same


def test_versions_and_states_match_sql(spark, sf001, odd):
    for root in (sf001, odd):
        assert assert_same(unit_states.unit_versions(spark, root), root, unit_states.UNIT_VERSIONS_SQL) > 0
        assert assert_same(unit_states.moves_with_unit_state(spark, root), root, unit_states.MOVES_WITH_UNIT_STATE_SQL) > 0


def test_state_lookup_pairs_no_spans(spark, sf001):
    plan = unit_states.moves_with_unit_state(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
