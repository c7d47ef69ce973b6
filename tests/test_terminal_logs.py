"""Extracts become typed change logs. The rows are made up for the test."""

from __future__ import annotations

import datetime as dt

from quaylake.plans.terminal_logs import LOGS, loaded_records
from quaylake.sources.tables import read_log


def test_both_loads_are_stamped_typed_and_kept(spark, scratch):
    for name, log in LOGS.items():
        columns = [c.split()[0] for c in log.columns.split(", ")]
        texts = spark.createDataFrame([("TERM_A", "U", *["1"] * len(columns)), ("TERM_A", None, *["1"] * len(columns))] * 2,
                                      f"sourcesystem string, dboperationtype string, {', '.join(f'`{c}` string' for c in columns)}")
        for _ in range(2):  # a repeated load replaces itself
            log.load(texts, scratch, dt.datetime(2024, 1, 1), snapshot=True)
            log.load(texts, scratch, dt.datetime(2024, 1, 2), snapshot=False)
        loaded = read_log(spark, f"{scratch}/{name}")
        assert loaded.columns == ["sourcesystem", "dboperationtype", "audtdateadded", *columns]
        assert loaded.schema[log.key].dataType.simpleString() == "bigint"
    rows = loaded_records(spark, scratch).collect()
    assert len(rows) == 8 * len(LOGS)
    assert {(r.dboperationtype, r.audtdateadded.day) for r in rows} == {("L", 1), ("U", 2), (None, 2)}


def test_times_keep_their_fractions(spark, scratch):
    log, at = LOGS["che_session_changes"], dt.datetime(2024, 3, 10, 2, 30, 1, 123456)
    log.load(spark.createDataFrame([("TERM_B", "I", 5, str(at))], "sourcesystem string, dboperationtype string, gkey long, t_login string"),
             scratch, at.replace(microsecond=0), snapshot=False)
    assert [(r.gkey, r.t_login, r.che) for r in read_log(spark, f"{scratch}/che_session_changes").collect()] == [(5, at, None)]
