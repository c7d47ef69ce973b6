"""Jobs keep earlier rows when they run again, and give empty frames where nothing is left."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quaylake.functions import parse_time_text
from quaylake.functions.conform import resolve_long
from quaylake.plans import moves, operator_sessions, publish, telemetry, workorders
from quaylake.sources.tables import read_log
from quaylake.streaming.ingest import ingest_changes


def test_two_loads_in_one_second_both_stay(spark, sf0001, scratch):
    first = workorders.load_workorder_text(spark, sf0001, scratch).count()
    second = workorders.load_workorder_text(spark, sf0001, scratch).count()
    assert read_log(spark, scratch).count() == first + second


def test_a_stream_with_a_new_checkpoint_keeps_earlier_batches(spark, sf0001, scratch):
    rows = spark.read.parquet(f"{sf0001}/rover_position.parquet").where("file_path not like '%LOAD%'").limit(50)
    rows.write.parquet(f"{scratch}/landing")
    ingest_changes(spark, f"{scratch}/landing", rows.schema, f"{scratch}/log", f"{scratch}/one/checkpoint")
    ingest_changes(spark, f"{scratch}/landing", rows.schema, f"{scratch}/log", f"{scratch}/two/checkpoint")
    assert read_log(spark, f"{scratch}/log").count() == 100


def test_positions_of_earlier_dates_stay_in_the_table(spark, sf0001, scratch):
    landing = telemetry.landed(spark, sf0001)
    early = landing.where("rovertimestamp < '2018-08-01 12'")
    late = landing.where("rovertimestamp >= '2018-08-03'")
    runs = [telemetry.publish_positions(part, f"{scratch}/position", "position_reruns").count() for part in (early, late)]
    assert min(runs) > 0 and spark.table("position_reruns").count() == sum(runs)
    nothing = telemetry.publish_positions(landing.limit(0), f"{scratch}/none", "position_none")
    assert nothing.columns == telemetry.POSITION_COLUMNS and nothing.count() == 0


def test_clean_landing_rows_leave_an_empty_quarantine(spark, sf0001, scratch):
    clean = telemetry.checked(telemetry.landed(spark, sf0001)).where("status = 'clean'").drop("status", "reason")
    clean.write.parquet(f"{scratch}/rover_position.parquet")
    assert telemetry.validate_position_landing(spark, scratch, f"{scratch}/out").count() == 0
    loaded = read_log(spark, f"{scratch}/out/log").where("dboperationtype <> 'L' or dboperationtype is null").count()
    assert loaded == clean.where("not coalesce(contains(file_path, 'LOAD'), false)").count()


def test_a_run_without_sessions_appends_nothing(spark, sf0001, scratch):
    events, users = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("ecevent_changes", "ecuser_changes"))
    curated = operator_sessions.ev.latest_events(events)
    none = operator_sessions.append_sessions(spark, curated, users, scratch, dt.datetime(2000, 1, 1))
    assert none.columns == operator_sessions.SESSION_COLUMNS and none.count() == 0
    assert operator_sessions.append_sessions(spark, curated, users, scratch, operator_sessions.TODAY).count() > 0


def test_texts_that_end_in_a_line_break_do_not_parse(spark):
    row = spark.createDataFrame([("12\n", "2018-05-01 01:02:03\n"), ("12", "2018-05-01 01:02:03")], "id string, at string")
    assert [r[0] for r in row.select(resolve_long("id")).collect()] == [None, 12]
    assert [r[0] is None for r in row.select(parse_time_text("at")).collect()] == [True, False]


def test_telemetry_group_publishes_typed_tables_under_a_plain_folder(spark, sf0001, scratch):
    summary = {r.table_name: r.n_rows for r in publish.publish_telemetry_tables(spark, sf0001, out=f"{scratch}/plain").collect()}
    assert summary["position"] == spark.table("position").count() > 0


def test_percentiles_lie_between_their_neighbouring_ranks(spark, sf001):
    live = moves.curated_moves(moves.moves(spark, sf001)).select("mve_gkey", "che_carry", "t_fetch", "t_put").dropna().where("t_put >= t_fetch").distinct()
    found = moves.move_cycle_percentiles(spark, sf001)
    assert found.agg(F.sum("n_moves")).first()[0] == live.count()
    assert found.where("p50_seconds > p95_seconds").count() == 0


def test_text_copy_of_position_changes_reads_back(spark, sf0001, scratch):
    """The CSV copy has the landed texts, times included, of every change row."""
    telemetry.publish_position_changes(spark, sf0001, scratch)
    landed = spark.read.parquet(f"{sf0001}/rover_position.parquet").where("not coalesce(contains(file_path, 'LOAD'), false)")
    copy = spark.read.option("header", "true").csv(f"{scratch}/raw")
    columns = copy.columns[1:]
    blank = lambda rows: sorted(str([None if v in (None, "") else str(v) for v in r]) for r in rows.collect())
    assert blank(copy.select(*columns)) == blank(landed.select(*columns)) and copy.count() > 0


def test_telemetry_runs_on_other_dates_keep_earlier_ones(spark, sf0001, scratch):
    """Two runs over disjoint dates leave all dates in the position table."""
    from quaylake.plans import publish
    from quaylake.sources.tables import table_path

    home = spark.conf.get("spark.quaylake.home", None)
    spark.conf.set("spark.quaylake.home", scratch)
    try:
        rows, total = spark.read.parquet(table_path(sf0001, "rover_position")), 0
        for half, root in ((rows.where("rovertimestamp < '2018-08-01'"), f"{scratch}/one"), (rows.where("rovertimestamp >= '2018-08-02'"), f"{scratch}/two")):
            half.write.parquet(table_path(root, "rover_position"))
            spark.read.parquet(table_path(sf0001, "rover_details_changes")).write.parquet(table_path(root, "rover_details_changes"))
            total += {r.table_name: r.n_rows for r in publish.publish_telemetry_tables(spark, root).collect()}["position"]
        assert spark.table("position").select("sourcesystemdate").distinct().count() > 100
        assert total - 100 < spark.table("position").count() <= total
    finally:
        spark.conf.unset("spark.quaylake.home") if home is None else spark.conf.set("spark.quaylake.home", home)
