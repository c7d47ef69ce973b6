"""Conforming columns to a target schema and cleaning landed values."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A whole number as text after trimming: optional sign, then decimal digits.
INTEGER_TEXT_PATTERN = r"^[+-]?[0-9]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def resolve_long(text: str | Column) -> Column:
    """Mixed-type id text to a 64-bit integer.

    Leading and trailing spaces are removed; the rest must be an optional sign
    and digits that fit a signed 64-bit integer. ``'12.0'``, ``'#ERR'`` and the
    empty text give NULL, never an error.
    """
    trimmed = F.trim(_col(text))
    return F.when(trimmed.rlike(INTEGER_TEXT_PATTERN), trimmed.try_cast("bigint"))


def narrow_to_long(value: str | Column) -> Column:
    """Floating point to a 64-bit integer, truncating toward zero; NULL if out of range."""
    return _col(value).try_cast("bigint")


def flatten_line_breaks(text: str | Column) -> Column:
    """Each CR LF pair becomes one space; a lone CR or LF is kept."""
    return F.regexp_replace(_col(text), "\r\n", " ")


def conform(df: DataFrame, schema: T.StructType | Sequence[tuple[str, str]]) -> DataFrame:
    """Select, order and type columns to a target schema.

    Columns absent from ``df`` come out as typed NULLs; present columns are
    converted with ``try_cast`` so a bad value becomes NULL instead of failing
    the job. Other columns are dropped.
    """
    if isinstance(schema, T.StructType):
        fields = [(f.name, f.dataType.simpleString()) for f in schema.fields]
    else:
        fields = list(schema)
    present = {f.name.lower(): f for f in df.schema.fields}
    out = []
    for name, type_name in fields:
        field = present.get(name.lower())
        if field is None:
            out.append(F.lit(None).cast(type_name).alias(name))
        elif field.dataType.simpleString() == type_name:
            out.append(F.col(field.name).alias(name))
        else:
            out.append(F.col(field.name).try_cast(type_name).alias(name))
    return df.select(*out)


def schema_of(columns: str) -> list[tuple[str, str]]:
    """Parse ``"a bigint, b string"`` into ``[(a, bigint), (b, string)]``."""
    out = []
    for part in columns.split(","):
        name, type_name = part.split()
        out.append((name, type_name))
    return out


def names(columns: Iterable[tuple[str, str]]) -> list[str]:
    return [c for c, _ in columns]
