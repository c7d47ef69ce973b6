"""Sinks: snapshots, date partitions, partition replacement, quarantine."""

import datetime as dt
import os

from quaylake.plans import telemetry
from quaylake.sources import sinks


def test_quarantine_and_clean_rows_partition_the_input(spark, sf001, scratch):
    quarantine = telemetry.validate_position_landing(spark, sf001, out=scratch)
    clean = telemetry.clean_landing(spark, f"{scratch}/checked")
    total = spark.read.parquet(os.path.join(sf001, "rover_position.parquet")).count()
    assert quarantine.count() + clean.count() == total
    assert quarantine.where("reason IS NULL").count() == 0


def test_snapshot_versions_switch_the_catalog_table(spark, scratch):
    first = spark.createDataFrame([(1, "a")], "k long, v string")
    second = spark.createDataFrame([(1, "b"), (2, "c")], "k long, v string")
    v1 = sinks.publish_snapshot(first, f"{scratch}/t", table="snapshot_switch_test")
    assert [tuple(r) for r in spark.table("snapshot_switch_test").collect()] == [(1, "a")]
    v2 = sinks.publish_snapshot(second, f"{scratch}/t", table="snapshot_switch_test")
    assert sorted(tuple(r) for r in spark.table("snapshot_switch_test").collect()) == [(1, "b"), (2, "c")]
    # The earlier version is left in place for readers that still hold it.
    assert os.path.exists(v1.replace("file:", "")) and v1 != v2
    assert sinks.current_version(spark, f"{scratch}/t") == v2


def test_write_by_date_replaces_only_dates_present(spark, scratch):
    d1, d2 = dt.date(2018, 6, 1), dt.date(2018, 6, 2)
    first = spark.createDataFrame([(1, d1), (2, d2)], "x long, day date")
    second = spark.createDataFrame([(3, d2)], "x long, day date")
    sinks.write_by_date(first, f"{scratch}/p", "day", table="by_date_test")
    sinks.write_by_date(second, f"{scratch}/p", "day", table="by_date_test")
    assert sorted(tuple(r) for r in spark.table("by_date_test").collect()) == [(1, d1), (3, d2)]
    partitions = {r[0] for r in spark.sql("SHOW PARTITIONS by_date_test").collect()}
    assert partitions == {"day=2018-06-01", "day=2018-06-02"}
