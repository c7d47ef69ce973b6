"""Releases: readers see all changes or none, and running readers are undisturbed. All rows are made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from quaylake.sources.releases import Release, pack, read_released


def rows(spark, *values):
    return spark.createDataFrame(values, "day int, x string")


def bag(df):
    return sorted((r.day, r.x) for r in df.collect())


def test_all_tables_switch_together(spark, scratch):
    first = Release(spark, scratch)
    first.put("a", rows(spark, (1, "p"), (2, "q"), (None, "r")), "day")
    first.put("b", rows(spark, (1, "old")), "day")
    first.commit()
    reader = read_released(spark, scratch, "a")
    second = Release(spark, scratch)
    second.put("a", rows(spark, (2, "new")), "day", [1, 2, None])
    second.put("b", rows(spark), "day", [1])
    before = [(1, "p"), (2, "q")]
    assert bag(read_released(spark, scratch, "a").where("day is not null")) == before
    assert bag(second.read("a")) == [(2, "new")]
    second.commit()
    assert bag(read_released(spark, scratch, "a")) == [(2, "new")]
    assert bag(read_released(spark, scratch, "b")) == [] and read_released(spark, scratch, "b").columns == ["x", "day"]
    # A reader that started earlier still finds every row it was promised.
    assert bag(reader.where("day is not null")) == before


def test_packing_keeps_rows_and_lowers_files(spark, scratch):
    for i in range(12):
        release = Release(spark, scratch)
        release.put("a", rows(spark, (1, f"x{i}"), (1, "same"), (i % 3, "y")), "day", append=True)
        release.commit()
    want, reader = bag(read_released(spark, scratch, "a")), read_released(spark, scratch, "a")
    report = {r.day: (r.n_rows, r.files_before, r.files_after) for r in pack(spark, scratch, "a").collect()}
    assert report == {0: (4, 4, 1), 1: (28, 12, 1), 2: (4, 4, 1)}
    assert bag(read_released(spark, scratch, "a")) == bag(reader) == want
    assert {r.files_before for r in pack(spark, scratch, "a").collect()} == {1}


def test_only_wanted_partitions_are_listed(spark, scratch):
    release = Release(spark, scratch)
    release.put("a", rows(spark, *[(d, "x") for d in range(6)]), "day")
    release.commit()
    some = Release(spark, scratch).read("a", [2, 4, 99])
    assert bag(some) == [(2, "x"), (4, "x")]
    assert len(some.inputFiles()) == 2
    assert some.where(F.col("day") == 2).count() == 1
