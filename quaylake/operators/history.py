"""Change-log reductions that keep payload variants instead of one row per key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaylake.operators.latest import live_operation, not_soft_deleted


def last_seen(df: DataFrame, payload: Sequence[str], ts: str, alias: str | None = None) -> DataFrame:
    """One row per distinct payload with the greatest ``ts`` seen for it.

    NULLs group together. An edited key keeps one row per payload variant.
    ``groupBy`` pre-aggregates on the map side, so a payload repeated in every
    load costs one row per task before the shuffle.
    """
    return df.groupBy(*payload).agg(F.max(ts).alias(alias or ts))


def merge_progress(
    df: DataFrame, group: Sequence[str], maxima: Mapping[str, Column]
) -> DataFrame:
    """Column-wise maxima per group, each taken independently.

    The result may combine values of different versions into a row that never
    existed; that is the intended "progress so far" view.
    """
    return df.groupBy(*group).agg(*[agg.alias(name) for name, agg in maxima.items()])


def distinct_history(df: DataFrame, payload: Sequence[str | Column]) -> DataFrame:
    """Every distinct payload version, deleted ones included."""
    return df.select(*payload).distinct()


def newest_batch(
    df: DataFrame, load_ts: str, columns: Sequence[str | Column], op: str = "dboperationtype"
) -> DataFrame:
    """Rows of the newest load of the whole table, minus ``D`` (and NULL) operations.

    The newest load time is one scalar; Spark evaluates it as an uncorrelated
    subquery, so only that single value travels to the driver.
    """
    newest = df.agg(F.max(load_ts)).scalar()
    return df.where((F.col(load_ts) == newest) & live_operation(op)).select(*columns).distinct()


def drop_hard_deletes(df: DataFrame, op: str = "dboperationtype") -> DataFrame:
    """Keep rows whose operation is neither ``D`` nor NULL."""
    return df.where(live_operation(op))


def drop_soft_deletes(df: DataFrame, flag: str = "is_deleted") -> DataFrame:
    """Keep rows whose ``is_deleted`` is false (NULL counts as deleted)."""
    return df.where(not_soft_deleted(flag))
