"""Declarative curation specs: one per published table.

A spec names the change log a table comes from, its key, its version columns
with their NULL policies, its delete setting and its published columns. Adding
a table is adding a spec: ``CurationSpec`` for tables that publish each key's newest
version, ``HistorySpec`` for those that keep variants of their records.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaylake.operators.history import distinct_history, drop_hard_deletes, drop_soft_deletes, merge_progress, newest_batch
from quaylake.operators.latest import DELETES, Version, deciding_rows, latest


def _named_columns(changes: DataFrame, names: Iterable[str], expressions: Iterable[str]) -> list[str]:
    """Columns of ``changes`` that are among ``names`` or named in Spark SQL ``expressions``."""
    used = set(names).union(*(re.findall(r"\w+", e) for e in expressions))
    return [c for c in changes.columns if c in used]


@dataclass(frozen=True)
class CurationSpec:
    """How one published table is curated from its change log.

    ``expressions`` maps a published column to a Spark SQL expression over the
    change log (a rename or a published floor); other columns are taken as
    they are. ``where`` is a business filter applied after matching.
    ``prepare`` cleans the change log before curation (typing, text cleaning).
    """

    table: str
    source: str
    key: Sequence[str]
    versions: Sequence[Version]
    columns: Sequence[str]
    deletes: str = "ignored"
    expressions: Mapping[str, str] = field(default_factory=dict)
    where: str | None = None
    prepare: Callable[[DataFrame], DataFrame] | None = None

    def __post_init__(self) -> None:
        if self.deletes not in DELETES:
            raise ValueError(f"{self.table}: unknown delete setting {self.deletes!r}")
        unknown = set(self.expressions) - set(self.columns)
        if unknown:
            raise ValueError(f"{self.table}: expressions for unpublished columns {sorted(unknown)}")

    def curate(self, changes: DataFrame, method: str = "aggregate") -> DataFrame:
        """The published rows of this table from its change log."""
        if self.prepare is not None:
            changes = self.prepare(changes)
        columns = [F.expr(self.expressions[c]).alias(c) if c in self.expressions else c for c in self.columns]
        return latest(
            changes,
            list(self.key),
            list(self.versions),
            columns,
            deletes=self.deletes,
            where=F.expr(self.where) if self.where else None,
            method=method,
        )

    def summary(self, changes: DataFrame) -> DataFrame:
        """The part of a change log that ``curate`` needs, now and together with any later changes.

        Its size follows the published table, not the number of changes. Only columns that the
        rule uses are kept, so rows that a load repeats fall together.
        """
        if self.prepare is not None:
            raise ValueError(f"{self.table}: a change log that has to be prepared can't be summed up")
        where = [self.where] if self.where else []
        names = {*self.columns} - set(self.expressions) | {*self.key, *(v.column for v in self.versions)}
        names |= {"soft_after": {"is_deleted"}, "ignored": set()}.get(self.deletes, {"dboperationtype"})
        rows = changes.select(*_named_columns(changes, names, [*self.expressions.values(), *where]))
        return deciding_rows(rows, self.key, self.versions, self.deletes, F.expr(self.where) if self.where else None)


@dataclass(frozen=True)
class HistorySpec:
    """How a table that keeps variants of its records is reduced from its change log.

    Rows are grouped by the published columns; those named in ``maxima`` are aggregates of the
    group instead (Spark SQL, such as ``max(audtdateadded)``). ``deletes`` says which rows go
    first: none (``ignored``), ``soft`` or ``hard`` deletes. With ``newest_load``, only rows of
    the newest load of the whole table count, and its hard deletes go.
    """

    table: str
    source: str
    key: Sequence[str]
    columns: Sequence[str]
    maxima: Mapping[str, str] = field(default_factory=dict)
    deletes: str = "ignored"
    newest_load: bool = False

    def __post_init__(self) -> None:
        if self.deletes not in ("ignored", "soft", "hard") or (self.newest_load and (self.maxima or self.deletes != "ignored")):
            raise ValueError(f"{self.table}: these settings do not go together")

    def curate(self, changes: DataFrame) -> DataFrame:
        """The published rows of this table from its change log."""
        if self.newest_load:
            return newest_batch(changes, "audtdateadded", self.columns)
        rows = {"ignored": lambda r: r, "soft": drop_soft_deletes, "hard": drop_hard_deletes}[self.deletes](changes)
        payload = [c for c in self.columns if c not in self.maxima]
        if not self.maxima:
            return distinct_history(rows, payload)
        return merge_progress(rows, payload, {c: F.expr(e) for c, e in self.maxima.items()}).select(*self.columns)

    def summary(self, changes: DataFrame) -> DataFrame:
        """One row per variant that ``curate`` publishes, from which it gives the same, also together with any later changes.

        The aggregates in ``maxima`` must be built from maxima.
        """
        if self.newest_load:
            raise ValueError(f"{self.table}: the newest load of a table is not known key by key")
        flag = {"ignored": [], "soft": ["is_deleted"], "hard": ["dboperationtype"]}[self.deletes]
        rows = {"ignored": lambda r: r, "soft": drop_soft_deletes, "hard": drop_hard_deletes}[self.deletes](changes)
        payload = [c for c in self.columns if c not in self.maxima]
        greatest = [c for c in _named_columns(changes, flag, self.maxima.values()) if c not in payload]
        return merge_progress(rows, payload, {c: F.max(c) for c in greatest}) if greatest else rows.select(*payload).distinct()
