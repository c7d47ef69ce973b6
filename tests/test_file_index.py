"""Looking up few keys opens only the files that hold them. All rows are made up for the test."""

from __future__ import annotations

from quaylake.sources.file_index import find_records, index_files


def test_opens_only_files_that_hold_a_key_also_of_later_loads(spark, scratch):
    log, index = f"{scratch}/log", f"{scratch}/index"
    frame = lambda rows: spark.createDataFrame(rows, "id string, x int")
    frame([(f"K{i // 10}", i) for i in range(100)] + [(None, -1)]).repartitionByRange(10, "x").write.parquet(f"{log}/first")
    assert index_files(spark, log, index, "id") == 10
    assert index_files(spark, log, index, "id") == 0
    frame([("K3", 300), ("K3", 300), ("k3", 301)]).coalesce(1).write.parquet(f"{log}/second")
    found = find_records(spark, log, index, "id", ["K3", "absent"])
    assert sorted(r.x for r in found.collect()) == [*range(30, 40), 300, 300]
    assert len(found.inputFiles()) <= 3
    assert find_records(spark, log, index, "id", ["absent"]).count() == 0
    assert find_records(spark, log, index, "id", ["absent"]).columns == ["id", "x"]
