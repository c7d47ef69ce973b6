"""One table over the extracts of several terminals whose schemas drift.

Each site's extract may add columns, lack columns or carry a column with a
different type (a weight landed as text at one site, a float where the other
has an integer). Every extract is conformed to one target schema first, so
the union never depends on schema merging, and tagged with its site.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quaylake.functions import conform

SITE = "site"
#: Number types by what they can hold; a wider one loses nothing that a narrower one has.
NUMBERS = ("tinyint", "smallint", "int", "bigint")


def wider(a: str, b: str) -> str:
    """The narrowest common type that keeps every value of both: text where numbers, times and texts mix."""
    if a == b or b == "void":
        return a
    if a == "void":
        return b
    if a in NUMBERS and b in NUMBERS:
        return max(a, b, key=NUMBERS.index)
    if {a, b} <= {"float", "double", *NUMBERS[:3]}:
        return "double"
    if {a, b} == {"date", "timestamp_ntz"}:
        return "timestamp_ntz"
    return "string"


def common_schema(extracts: Mapping[str, DataFrame]) -> list[tuple[str, str]]:
    """All columns of all extracts, in the order in which they first appear, each of a type that loses no value.

    Names that differ only in case are one column.
    """
    found: dict[str, tuple[str, str]] = {}
    for df in extracts.values():
        for name, kind in df.dtypes:
            first, known = found.get(name.lower(), (name, kind))
            found[name.lower()] = first, wider(known, kind)
    return list(found.values())


def combine_sites(
    extracts: Mapping[str, DataFrame],
    schema: T.StructType | Sequence[tuple[str, str]] | None = None,
    site_column: str = SITE,
) -> DataFrame:
    """Union per-site extracts conformed to ``schema`` (default: their common one), with a leading site column.

    Missing columns become typed NULLs, extra columns are dropped and other
    types are converted with ``try_cast`` (a value that does not convert
    becomes NULL rather than failing the load).
    """
    schema = schema or common_schema(extracts)
    parts = [
        conform(df, schema).select(F.lit(site).alias(site_column), "*") for site, df in extracts.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
