"""Ordered-neighbour operators that keep every window group bounded.

Session rebuilding needs, per machine, the next logon after each session and
the previous logoff before each orphan logoff, over the machine's whole
history. A window partitioned by machine alone would put every session of a
busy machine into one task. Instead the order is split by calendar day:

1. neighbours inside each (group, day) come from a window over that day only;
2. the first or last row of a day takes its neighbour from a one-row-per-day
   summary, ordered by day per group (at most one row per calendar day).

Because the order key starts with a time whose date is the day, the per-day
sequences concatenate, in day order, into the whole sequence; the result is
identical to one window over the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def next_across_days(
    df: DataFrame,
    group: Sequence[str],
    day: str,
    order: Sequence[Column],
    value: str,
    alias: str,
) -> DataFrame:
    """Add ``alias`` = ``value`` of the next row in ``order`` within ``group``; NULL for the last.

    ``order`` must begin with a time column whose date is ``day``.
    """
    in_day = Window.partitionBy(*group, day).orderBy(*order)
    rows = df.withColumn("__next_in_day", F.lead(value).over(in_day))
    days = rows.groupBy(*group, day).agg(F.min(value).alias("__first"))
    by_day = Window.partitionBy(*group).orderBy(day)
    days = days.select(*group, day, F.lead("__first").over(by_day).alias("__next_day_first"))
    joined = rows.join(days, [*group, day], "inner")
    return joined.withColumn(alias, F.coalesce("__next_in_day", "__next_day_first")).drop(
        "__next_in_day", "__next_day_first"
    )


def previous_across_days(
    df: DataFrame,
    group: Sequence[str],
    day: str,
    order: Sequence[Column],
    value: str,
    alias: str,
) -> DataFrame:
    """Add ``alias`` = ``value`` of the previous row in ``order`` within ``group``; NULL for the first.

    ``order`` must begin with a time column whose date is ``day``.
    """
    in_day = Window.partitionBy(*group, day).orderBy(*order)
    rows = df.withColumn("__prev_in_day", F.lag(value).over(in_day))
    days = rows.groupBy(*group, day).agg(F.max(value).alias("__last"))
    by_day = Window.partitionBy(*group).orderBy(day)
    days = days.select(*group, day, F.lag("__last").over(by_day).alias("__prev_day_last"))
    joined = rows.join(days, [*group, day], "inner")
    return joined.withColumn(alias, F.coalesce("__prev_in_day", "__prev_day_last")).drop(
        "__prev_in_day", "__prev_day_last"
    )


def next_strictly_later(
    marks: DataFrame,
    group: Sequence[str],
    time: str,
    is_target: Column,
    alias: str,
) -> DataFrame:
    """For every row, the smallest target ``time`` strictly later than its own within ``group``.

    An as-of join done as one sort: rows are ordered by time descending with
    non-targets before targets at equal times, and a running minimum of
    target times gives each row the nearest strictly later target. No pairs
    are formed, so the cost is one shuffle and one sort, not a join per group.
    """
    w = (
        Window.partitionBy(*group)
        .orderBy(F.col(time).desc(), is_target.cast("int").asc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return marks.withColumn(alias, F.min(F.when(is_target, F.col(time))).over(w))
