"""A summary of a change log stands in for the log, whatever changes come later.

All rows outside the given tables are made up for the test.
"""

import os
import random

import pytest
from pyspark.sql import functions as F

from quaylake.operators import Version, deciding_rows, latest, strict
from quaylake.plans import equipment_events, machine_sessions, moves, units
from quaylake.sources.tables import read_table
from quaylake.spec import CurationSpec, HistorySpec
from quaylake.streaming.curate import StreamedTable, keep_tables_current, read_curated
from tests.test_streaming import FILES, UNIT_SCHEMA, _full, _write_files

SCHEMA = "key long, v1 long, v2 long, v3 long, op string, is_deleted boolean, payload long"


def random_load(rnd):
    """Few small values on both sides of the floor 0, so that keys meet ties, crossed maxima and missing versions."""
    value = lambda: rnd.choice([None, -2, -1, 0, 1, 2])
    return [(rnd.choice([None, *range(600)]), value(), value(), value(), rnd.choice([None, "D", "U", "U"]),
             rnd.choice([None, True, False, False]), rnd.randrange(4)) for _ in range(1500)]


@pytest.mark.parametrize(("policies", "deletes", "where"), [
    (["floor"], "soft_after", False), (["strict"], "hard_max_only", True), (["floor", "strict"], "soft_after", True),
    (["floor", "floor"], "hard_max_only", False), (["fill", "floor_inside"], "hard_before", True), (["floor", "strict", "floor"], "ignored", False)])
def test_deciding_rows_give_what_the_whole_log_gives(spark, policies, deletes, where):
    rnd = random.Random(3)
    loads = [random_load(rnd) for _ in range(3)]
    versions = [Version(f"v{i + 1}", p, None if p == "strict" else 0) for i, p in enumerate(policies)]
    how = {"deletes": deletes, "op": "op", "where": F.col("payload") > 1 if where else None}
    kept = spark.createDataFrame([], SCHEMA)
    for load in loads:
        merged = kept.union(spark.createDataFrame(load, SCHEMA))
        kept = spark.createDataFrame(deciding_rows(merged, ["key"], versions, **how).collect(), SCHEMA)
    whole = spark.createDataFrame([r for load in loads for r in load], SCHEMA)
    columns = ["key", "v1", "payload"]
    want = set(latest(whole, ["key"], versions, columns, **how).collect())
    assert len(want) > 50
    assert set(latest(kept, ["key"], versions, columns, **how).collect()) == want


@pytest.mark.parametrize("spec", [units.UNIT_SPEC, units.UNIT_MULTI_SPEC, moves.MOVE_SPEC, machine_sessions.PROGRESS_SPEC,
                                  machine_sessions.CHE_SESSION_SPEC, equipment_events.ECEVENT_SPEC, equipment_events.ECUSER_SPEC,
                                  units.UNIT_HISTORY_SPEC], ids=lambda s: s.table)
def test_published_tables_from_summaries(spark, odd, spec):
    changes = read_table(spark, odd, spec.source)
    early, late = changes.where("hash(audtdateadded) % 2 = 0"), changes.where("hash(audtdateadded) % 2 <> 0")
    first = spec.summary(early)
    kept = spec.summary(first.union(late.select(*first.columns)))
    assert sorted(map(str, spec.curate(kept).collect())) == sorted(map(str, spec.curate(changes).collect()))


def test_summary_does_not_grow_with_superseded_and_repeated_changes(spark):
    rows = [(1, v, random.Random(v).randrange(50), load) for v in range(200) for load in range(3)]
    changes = spark.createDataFrame(rows, "key long, changed long, created long, audtdateadded long")
    spec = CurationSpec("t", "log", ("key",), (strict("changed"), strict("created")), ("key", "changed", "created"))
    assert spec.summary(changes).count() <= 3


def test_summary_reads_the_log_once_for_maxima_and_once_for_rows(spark, odd):
    summary = moves.MOVE_SPEC.summary(read_table(spark, odd, moves.MOVE_SPEC.source))
    plan = summary._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("FileScan") == 2
    assert "SortAggregate" not in plan


def test_summary_keeps_a_holder_of_each_maximum_whatever_its_other_values(spark):
    rows = [(1, 2, 0, -0.0, None), (1, 2, 0, 0.0, None), (1, 0, 2, float("nan"), ""), (1, 1, 1, 5.0, "x"), (None, 9, 9, 1.0, "y")]
    changes = spark.createDataFrame(rows * 2, "key long, v1 long, v2 long, weight double, note string")
    kept = deciding_rows(changes, ["key"], [strict("v1"), strict("v2")])
    assert sorted((r.v1, r.v2) for r in kept.collect()) == [(0, 2), (2, 0)]


def test_rules_without_a_summary_are_refused(spark):
    changes = spark.createDataFrame([], "key long, audtdateadded long")
    with pytest.raises(ValueError):
        HistorySpec("t", "log", ("key",), ("key",), newest_load=True).summary(changes)
    with pytest.raises(ValueError):
        CurationSpec("t", "log", ("key",), (strict("audtdateadded"),), ("key",), prepare=lambda df: df).summary(changes)


def test_stream_with_summaries_equals_full_recompute_and_keeps_no_log(spark, scratch):
    landing, work = f"{scratch}/landing", f"{scratch}/work"
    schema = spark.createDataFrame([], UNIT_SCHEMA).schema
    unit = {"unit": StreamedTable(landing, schema, units.UNIT_SPEC.curate, ["gkey"], units.UNIT_SPEC.summary)}
    for n, files in enumerate((FILES[:2], FILES[2:])):
        _write_files(spark, landing, files, UNIT_SCHEMA, start=2 * n)
        keep_tables_current(spark, unit, work, buckets=4, max_files_per_trigger=1)
        published = {tuple(r) for r in read_curated(spark, work, "unit").select(*units.UNIT_COLUMNS).collect()}
        assert published == _full(spark, FILES[: 2 * n + 2])
    # The last batch is taken in again, as if the job had died before noting it.
    last = max(int(f) for f in os.listdir(f"{work}/checkpoint/commits") if f.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        if os.path.exists(f"{work}/checkpoint/commits/{name}"):
            os.remove(f"{work}/checkpoint/commits/{name}")
    keep_tables_current(spark, unit, work, buckets=4)
    assert {tuple(r) for r in read_curated(spark, work, "unit").select(*units.UNIT_COLUMNS).collect()} == _full(spark, FILES)
    assert not os.path.exists(f"{work}/log")
