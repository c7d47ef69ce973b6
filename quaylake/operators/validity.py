"""Versions with the time span in which they were valid, and looking up the version valid at a time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_valid_to(versions: DataFrame, key: Sequence[str], start: str = "valid_from", end: str = "valid_to") -> DataFrame:
    """Add ``end``: the next greater ``start`` of the same key, NULL for the last.

    Only the distinct start times of a key are ordered in a window, not its versions.
    """
    times = versions.select(*key, start).distinct()
    times = times.withColumn(end, F.lead(start).over(Window.partitionBy(*key).orderBy(start)))
    return versions.join(times, [*key, start])


def valid_at(rows: DataFrame, versions: DataFrame, on: tuple[str, str], at: str, columns: Sequence[str | Column],
             start: str = "valid_from") -> DataFrame:
    """``rows`` with ``columns`` of the versions that were valid at the time ``at``, NULL where there is none.

    ``on`` names the key in ``rows`` and in ``versions``, whose spans must leave no gap. The span
    that holds a time is the one that started last: one sort of distinct times for each key finds
    it, and an equality join fetches its versions, so times are never paired with all spans.
    """
    key, other = on
    starts = versions.select(F.col(other).alias("__key"), F.col(start).alias("__at"), F.lit(0).alias("__wanted"))
    wanted = rows.select(F.col(key).alias("__key"), F.col(at).alias("__at"), F.lit(1).alias("__wanted")).dropna()
    # At equal times, starts come before the times looked up: a span holds its own start.
    before = Window.partitionBy("__key").orderBy("__at", "__wanted").rowsBetween(Window.unboundedPreceding, 0)
    marks = starts.union(wanted).distinct().withColumn("__start", F.max(F.when(F.col("__wanted") == 0, F.col("__at"))).over(before))
    found = marks.where("__wanted = 1 and __start is not null").drop("__wanted")
    held = versions.select(F.col(other).alias("__key"), F.col(start).alias("__start"), *columns)
    states = found.join(held, ["__key", "__start"]).withColumnsRenamed({"__key": "__of", "__at": "__then"})
    return rows.join(states, (F.col(key) == F.col("__of")) & (F.col(at) == F.col("__then")), "left").drop("__of", "__then", "__start")
