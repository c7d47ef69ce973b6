"""Curation rules over a change log derived from the ``events`` table, against known counts.

The derivation gives every rule a different answer: keys repeat, ``changed``
is missing on signups, ``created`` ties except on every 13th event, errors
are tombstones and every 499th key is NULL.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from quaylake.operators import fill, floor, latest, newest_batch, strict
from tests.conftest import data_root

RULES = {
    "C1": dict(versions=[strict("load")]),
    "C2": dict(versions=[strict("load")], deletes="soft_after"),
    "C3": dict(versions=[floor("changed"), strict("created")], deletes="soft_after"),
    "C5": dict(versions=[strict("changed"), strict("created")], deletes="soft_after"),
    "C7": dict(versions=[strict("changed")], deletes="hard_before"),
    "C8": dict(versions=[strict("changed"), strict("created")], deletes="hard_before"),
    "C9": dict(versions=[strict("changed")], deletes="hard_max_only"),
    "C10": dict(versions=[fill("changed"), strict("created")]),
}
COUNTS = {
    "sf0.001": {"C1": 307, "C2": 252, "C3": 186, "C5": 182, "C7": 274, "C8": 231, "C9": 277, "C10": 246, "C12": 33},
    "sf0.01": {"C1": 3065, "C2": 2446, "C3": 1948, "C5": 1835, "C7": 2687, "C8": 2342, "C9": 2743, "C10": 2565,
               "C12": 265},
}


def change_log(spark, folder):
    events = spark.read.parquet(os.path.join(data_root(), folder, "events.parquet"))
    day = F.date_trunc("day", F.col("ts").cast("timestamp")).cast("timestamp_ntz")
    return events.select(
        "event_id",
        F.when(F.col("event_id") % 499 != 0, F.col("user_id") * 20 + F.col("event_id") % 20).alias("key"),
        F.when(F.col("event_type") == "error", "D").when(F.col("event_type") == "signup", "I").otherwise("U")
        .alias("dboperationtype"),
        day.alias("load"),
        F.when(F.col("event_type") != "signup", day).alias("changed"),
        F.when(F.col("event_id") % 13 == 0, F.lit(dt.datetime(2023, 12, 2))).otherwise(F.lit(dt.datetime(2023, 12, 1)))
        .cast("timestamp_ntz").alias("created"),
        (F.col("event_type") == "error").alias("is_deleted"),
    )


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_rule_counts(spark, folder):
    log = change_log(spark, folder)
    cols = ["event_id", "key"]
    for rule, spec in RULES.items():
        assert latest(log, ["key"], columns=cols, **spec).count() == COUNTS[folder][rule], rule
    assert newest_batch(log, "load", cols).count() == COUNTS[folder]["C12"]
