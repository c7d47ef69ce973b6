"""Reduce a change log to the rows that hold the newest version of each key.

"Newest" is not ``row_number() = 1``: for each key the maximum of *every*
version column is taken independently, and a row survives only if it equals
all of those maxima. Ties all survive, and a key whose maxima sit on different
rows vanishes. A NULL key never matches.

Each version column carries its own NULL policy:

``strict``        ``v = max(v)``; NULL never matches.
``floor``         ``coalesce(v, s) = coalesce(max(v), s)``; an all-NULL key matches.
``floor_inside``  ``coalesce(v, s) = max(coalesce(v, s))``; NULL ties with ``s``.
``fill``          ``v`` is replaced by ``coalesce(v, s)`` first (and published so),
                  then matched strictly.

Deletes are handled by one of four settings:

``ignored``        tombstones are ordinary rows.
``soft_after``     match first, then keep ``is_deleted = false`` (NULL drops).
``hard_before``    drop ``D`` (and NULL) operations before taking maxima.
``hard_max_only``  leave ``D`` rows out of the maxima, but let them match.

Two physical forms compute the same result:

``aggregate`` (default)  per-key maxima by ``groupBy`` (partial aggregation
    before the shuffle). Rows are cut down to what the rule publishes plus key
    and version values and deduplicated with map-side partial aggregation, so
    a large group of byte-equal copies collapses before any shuffle; then they
    are joined to the maxima on the key *and* the version values, so one hot
    key with many versions is spread over many tasks instead of landing in one.
``window``  ``max(v) over (partition by key)``: one exchange, but every row of a
    key goes to one task, so a hot key becomes one straggler task.
"""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.window import WindowSpec
from pyspark.sql import functions as F

from quaylake.functions.temporal import FLOOR_TS, ts_literal

POLICIES = ("strict", "floor", "floor_inside", "fill")
DELETES = ("ignored", "soft_after", "hard_before", "hard_max_only")


@dataclass(frozen=True)
class Version:
    """One version column and its NULL policy."""

    column: str
    policy: str = "strict"
    sentinel: Any = None

    def __post_init__(self) -> None:
        if self.policy not in POLICIES:
            raise ValueError(f"unknown version policy {self.policy!r}")
        if self.policy != "strict" and self.sentinel is None:
            object.__setattr__(self, "sentinel", FLOOR_TS)

    def _lit(self) -> Column:
        if isinstance(self.sentinel, dt.datetime):
            return ts_literal(self.sentinel)
        return F.lit(self.sentinel)

    def row_value(self) -> Column:
        """The value of a row that is compared with the key's maximum."""
        c = F.col(self.column)
        if self.policy in ("floor", "floor_inside"):
            return F.coalesce(c, self._lit())
        return c

    def key_maximum(self, only: Column | None = None, window: WindowSpec | None = None) -> Column:
        """The per-key aggregate the row value must equal.

        ``only`` restricts the rows that count toward the maximum; with
        ``window`` the maximum is taken over that window instead of a group.
        """
        c = F.col(self.column)
        if self.policy == "floor_inside":
            c = F.coalesce(c, self._lit())
        if only is not None:
            c = F.when(only, c)
        m = F.max(c) if window is None else F.max(c).over(window)
        if self.policy == "floor":
            return F.coalesce(m, self._lit())
        return m


def strict(column: str) -> Version:
    return Version(column, "strict")


def floor(column: str, sentinel: Any = None) -> Version:
    return Version(column, "floor", sentinel)


def floor_inside(column: str, sentinel: Any = None) -> Version:
    return Version(column, "floor_inside", sentinel)


def fill(column: str, sentinel: Any = None) -> Version:
    return Version(column, "fill", sentinel)


def live_operation(op: str = "dboperationtype") -> Column:
    """Operation is neither ``D`` nor NULL."""
    return F.coalesce(F.col(op) != F.lit("D"), F.lit(False))


def not_soft_deleted(flag: str = "is_deleted") -> Column:
    """``is_deleted`` is false; a NULL flag counts as deleted."""
    return F.coalesce(F.col(flag) == F.lit(False), F.lit(False))


def latest(
    df: DataFrame,
    key: Sequence[str],
    versions: Sequence[Version],
    columns: Sequence[str | Column],
    deletes: str = "ignored",
    where: Column | None = None,
    carry: Mapping[str, Column] | None = None,
    method: str = "aggregate",
    op: str = "dboperationtype",
    flag: str = "is_deleted",
) -> DataFrame:
    """Curate a change log; returns the distinct ``columns`` of surviving rows.

    ``columns`` are names or aliased expressions over the input columns.
    ``where`` is a business filter applied after matching, so an older row
    never stands in for a newest one that fails it. ``carry`` maps a column
    name to a per-key aggregate that replaces that column in the output (the
    key's value, not the row's own).
    """
    if deletes not in DELETES:
        raise ValueError(f"unknown delete setting {deletes!r}")
    key = list(key)
    carry = dict(carry or {})
    if deletes == "hard_before":
        df = df.where(live_operation(op))
    for v in versions:
        if v.policy == "fill":
            df = df.withColumn(v.column, F.coalesce(F.col(v.column), v._lit()))

    only = live_operation(op) if deletes == "hard_max_only" else None
    vnames = [f"__v{i}" for i in range(len(versions))]
    mnames = [f"__m{i}" for i in range(len(versions))]
    cnames = {c: f"__c_{c}" for c in carry}

    post = []
    if deletes == "soft_after":
        post.append(not_soft_deleted(flag))
    if where is not None:
        post.append(where)

    if method == "window":
        w = Window.partitionBy(*key)
        matched = df.where(_all_not_null(key)).withColumns(
            {m: v.key_maximum(only, w) for m, v in zip(mnames, versions)}
            | {cnames[c]: agg.over(w) for c, agg in carry.items()}
        )
        for m, v in zip(mnames, versions):
            matched = matched.where(v.row_value() == F.col(m))
    elif method == "aggregate":
        return _latest_by_join(df, key, versions, columns, only, post, carry, vnames, mnames, cnames)
    else:
        raise ValueError(f"unknown method {method!r}")

    for p in post:
        matched = matched.where(p)
    if carry:
        matched = matched.withColumns({c: F.col(cnames[c]) for c in carry})
    return matched.select(*columns).distinct()


def _latest_by_join(df, key, versions, columns, only, post, carry, vnames, mnames, cnames) -> DataFrame:
    """The aggregate form of ``latest`` (see the module notes)."""
    maxima = (
        df.where(_all_not_null(key))
        .groupBy(*key)
        .agg(*[v.key_maximum(only).alias(m) for m, v in zip(mnames, versions)],
             *[agg.alias(cnames[c]) for c, agg in carry.items()])
    )
    kalias = {k: f"__k_{k}" for k in key}
    maxima = maxima.withColumnsRenamed(kalias)
    # Filters after the match only read the row itself, so they may run first.
    rows = df
    for p in post:
        rows = rows.where(p)
    # Each row is cut down to what the rule publishes plus its key and version
    # values, then deduplicated with map-side partial aggregation: a group of
    # copies (or of replays differing only in unpublished columns), however
    # large, reaches the shuffle as one row per map task.
    published = [c for c in columns if not (isinstance(c, str) and c in carry)]
    names = {c for c in columns if isinstance(c, str)}
    hidden_keys = [k for k in key if k not in names]
    rows = rows.select(*published, *hidden_keys, *[v.row_value().alias(n) for n, v in zip(vnames, versions)])
    rows = rows.distinct()
    published_names = iter(rows.columns[: len(published)])
    final = [c if isinstance(c, str) and c in carry else next(published_names) for c in columns]
    cond = [F.col(k) == F.col(kalias[k]) for k in key] + [F.col(n) == F.col(m) for n, m in zip(vnames, mnames)]
    matched = rows.join(maxima, on=_conjunction(cond), how="inner")
    if carry:
        matched = matched.withColumns({c: F.col(cnames[c]) for c in carry})
    if hidden_keys:
        return matched.select(*final).distinct()
    # Rows were distinct over (published, versions); survivors' version
    # values are fixed by the key, which is published, so they stay distinct.
    return matched.select(*final)


def _conjunction(conds: Sequence[Column]) -> Column:
    return functools.reduce(lambda a, b: a & b, conds)


def _all_not_null(cols: Sequence[str]) -> Column:
    return _conjunction([F.col(c).isNotNull() for c in cols])


def matching_rows(
    df: DataFrame,
    key: Sequence[str],
    versions: Sequence[Version],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """The distinct rows (over ``columns``, default all) that hold every version maximum of their key.

    No delete filter: the raw material for reports on tombstones, ties and
    vanished keys. Rows are deduplicated with map-side partial aggregation
    before they are shuffled to the match, so a group of copies collapses first.
    """
    key = list(key)
    mnames = [f"__m{i}" for i in range(len(versions))]
    vnames = [f"__v{i}" for i in range(len(versions))]
    kalias = {k: f"__k_{k}" for k in key}
    maxima = (
        df.where(_all_not_null(key))
        .groupBy(*key)
        .agg(*[v.key_maximum().alias(m) for m, v in zip(mnames, versions)])
        .withColumnsRenamed(kalias)
    )
    wanted = list(columns) if columns is not None else df.columns
    hidden = [k for k in key if k not in wanted]
    rows = df.select(*wanted, *hidden, *[v.row_value().alias(n) for n, v in zip(vnames, versions)]).distinct()
    cond = [F.col(k) == F.col(kalias[k]) for k in key] + [
        F.col(n) == F.col(m) for n, m in zip(vnames, mnames)
    ]
    matched = rows.join(maxima, on=_conjunction(cond), how="left_semi").select(*wanted)
    # Without the key, different keys may leave equal rows behind.
    return matched.distinct() if hidden else matched


def key_maxima(df: DataFrame, key: Sequence[str], versions: Sequence[Version]) -> DataFrame:
    """Per non-NULL key, the aggregate each version must equal, named after the column."""
    return (
        df.where(_all_not_null(list(key)))
        .groupBy(*key)
        .agg(*[v.key_maximum().alias(v.column) for v in versions])
    )


def deciding_rows(
    df: DataFrame,
    key: Sequence[str],
    versions: Sequence[Version],
    deletes: str = "ignored",
    where: Column | None = None,
    op: str = "dboperationtype",
    flag: str = "is_deleted",
) -> DataFrame:
    """The distinct rows of a change log that can still decide what ``latest`` publishes.

    ``latest`` gives the same for these rows as for ``df``, also together with any later
    changes, so a job that keeps them need not read the change log again. They are the rows
    that reach every maximum of their key, and for each version column one row that holds
    its maximum; where no row counts toward a maximum yet, every row may reach it. A rule
    with ``carry`` needs more than that.
    """
    key = list(key)
    rows = df.where(_all_not_null(key))
    if deletes == "hard_before":
        rows = rows.where(live_operation(op))
    for v in versions:
        if v.policy == "fill":
            rows = rows.withColumn(v.column, F.coalesce(F.col(v.column), v._lit()))
    only = live_operation(op) if deletes == "hard_max_only" else None
    mnames = [f"__m{i}" for i in range(len(versions))]
    wnames = [f"__w{i}" for i in range(len(versions))]
    kalias = {k: f"__k_{k}" for k in key}
    row_hash = F.xxhash64(*df.columns)

    def holder(v: Version) -> Column:
        """The hash of a row that holds the maximum: hashes aggregate and travel cheaply, whole rows do not."""
        value = v.row_value() if v.policy == "floor_inside" else F.col(v.column)
        return F.max_by(row_hash, value if only is None else F.when(only, value))

    def known_maximum(v: Version) -> Column:
        """The maximum without its floor: a first value below the floor may still lower the maximum that rows must equal."""
        return (strict(v.column) if v.policy == "floor" else v).key_maximum(only)

    # One version's maximum is held by the rows that reach it.
    held = [holder(v).alias(w) for v, w in zip(versions, wnames)] if len(versions) > 1 else []
    maxima = rows.groupBy(*key).agg(*[known_maximum(v).alias(m) for m, v in zip(mnames, versions)], *held).withColumnsRenamed(kalias)
    kept = _conjunction([
        v.row_value().isNotNull() & F.coalesce(v.row_value() >= F.col(m), F.lit(True)) for v, m in zip(versions, mnames)])
    if held:
        if deletes == "soft_after":
            kept &= not_soft_deleted(flag)
        if where is not None:
            kept &= where
        kept |= row_hash.isin([F.col(w) for w in wnames])
    same_key = _conjunction([F.col(k) == F.col(kalias[k]) for k in key])
    return rows.distinct().join(maxima, same_key & kept, "left_semi")
