import datetime as dt
import os

from pyspark.sql import functions as F

from quaylake.functions import (
    flatten_line_breaks,
    midnight_after,
    minus_seconds,
    narrow_to_long,
    parse_time_text,
    resolve_long,
    seconds_between,
    time_text_is_valid,
    utc_to_local,
)
from quaylake.sources.landing import is_snapshot_file, read_landing, rejection_reason, route

T = dt.datetime


def test_utc_to_local_handles_daylight_saving(spark):
    df = spark.createDataFrame(
        [("2018-11-04 05:30:00",), ("2018-11-04 06:30:00",), ("2018-03-11 07:00:00",), ("2018-05-01 03:59:59",)],
        "s string",
    ).select(F.col("s").cast("timestamp_ntz").alias("ts"))
    rows = df.select(utc_to_local("ts").alias("l"), F.to_date(utc_to_local("ts")).alias("d")).collect()
    # Clocks go back: two UTC instants share 01:30 local time.
    assert rows[0].l == T(2018, 11, 4, 1, 30) and rows[1].l == T(2018, 11, 4, 1, 30)
    assert rows[2].l == T(2018, 3, 11, 3, 0)
    assert rows[3].d == dt.date(2018, 4, 30)


def test_parse_time_text(spark):
    texts = [
        ("2018-05-01 01:02:03.1234567", T(2018, 5, 1, 1, 2, 3, 123456)),
        ("2018-05-01 01:02:03", T(2018, 5, 1, 1, 2, 3)),
        ("2018-05-01 01:02:03.5", T(2018, 5, 1, 1, 2, 3, 500000)),
        ("2018-02-30 01:02:03", None),
        ("", None),
        ("x", None),
        ("n/a", None),
        ("2018-05-01T01:02:03", None),
        (" 2018-05-01 01:02:03", None),
        ("2018-5-01 01:02:03", None),
        ("2018-05-01 01:02:03.1234567890", None),
        (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in texts], "s string")
    got = [r[0] for r in df.select(parse_time_text("s")).collect()]
    assert got == [want for _, want in texts]
    valid = [r[0] for r in df.select(time_text_is_valid("s")).collect()]
    assert valid[:3] == [True, True, True] and valid[3:11] == [False] * 8 and valid[11] is None


def test_seconds_between_truncates_each_side(spark):
    df = spark.createDataFrame([(T(2024, 1, 1, 0, 0, 10, 900000), T(2024, 1, 1, 0, 0, 12, 100000))], "a timestamp_ntz, b timestamp_ntz")
    assert df.select(seconds_between("a", "b")).first()[0] == 2


def test_midnight_and_shift(spark):
    df = spark.createDataFrame([(T(2024, 1, 1, 8, 0),)], "t timestamp_ntz")
    row = df.select(midnight_after("t").alias("m"), minus_seconds("t", 1).alias("s")).first()
    assert row.m == T(2024, 1, 2) and row.s == T(2024, 1, 1, 7, 59, 59)


def test_resolve_long(spark):
    texts = [(" 12 ", 12), ("12.0", None), ("#ERR", None), ("", None), ("+5", 5), ("-7", -7),
             ("99999999999999999999", None), ("9223372036854775807", 9223372036854775807), (None, None)]
    df = spark.createDataFrame([(t,) for t, _ in texts], "s string")
    assert [r[0] for r in df.select(resolve_long("s")).collect()] == [w for _, w in texts]


def test_narrow_to_long_truncates_toward_zero(spark):
    df = spark.createDataFrame([(-2.9,), (12.9,), (None,), (0.0,)], "d double")
    assert [r[0] for r in df.select(narrow_to_long("d")).collect()] == [-2, 12, None, 0]


def test_flatten_line_breaks_keeps_lone_breaks(spark):
    df = spark.createDataFrame([("a\r\nb\rc\nd\r\n\r\ne",)], "s string")
    assert df.select(flatten_line_breaks("s")).first()[0] == "a b\rc\nd  e"


def test_machine_name_range_is_binary(spark):
    names = ["101", "Z1", "rtg", "", "A", "RTG1", "Z", None]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    kept = [r[0] for r in df.where(~F.col("n").between("A", "Z")).collect()]
    assert kept == ["101", "Z1", "rtg", ""]


def test_snapshot_marker_is_case_sensitive(spark):
    df = spark.createDataFrame([("a/LOAD1.csv",), ("a/load1.csv",), (None,)], "file_path string")
    assert [r[0] for r in df.select(is_snapshot_file()).collect()] == [True, False, False]


def test_rejection_reason_order(spark):
    rows = [
        ("bad", "2018-05-01 00:00:00", None),
        ("2018-05-01 00:00:00", "bad", None),
        ("2018-05-01 00:00:00", "2018-05-01 00:00:00", None),
        ("2018-05-01 00:00:00", "2018-05-01 00:00:00", "SC001"),
        (None, None, "SC001"),
    ]
    df = spark.createDataFrame(rows, "rovertimestamp string, servertimestamp string, chid string")
    got = [r[0] for r in df.select(rejection_reason()).collect()]
    assert got == ["bad_rovertimestamp", "bad_servertimestamp", "missing_chid", None, None]


def test_read_landing_adds_file_path(spark, scratch):
    # Made-up landing files: one snapshot file and one change file.
    os.makedirs(f"{scratch}/land", exist_ok=True)
    with open(f"{scratch}/land/LOAD0001.csv", "w") as f:
        f.write("a,1\n")
    with open(f"{scratch}/land/20180601-change.csv", "w") as f:
        f.write("b,2\n")
    df = route(read_landing(spark, f"{scratch}/land", "x string, y long"))
    zones = {r.x: r.zone for r in df.collect()}
    assert zones == {"a": "initial", "b": "incremental"}
