"""Column-level helpers built from Spark's own functions (no Python UDFs)."""

from quaylake.functions.conform import (
    conform,
    flatten_line_breaks,
    names,
    narrow_to_long,
    resolve_long,
    schema_of,
)
from quaylake.functions.temporal import (
    FLOOR_TS,
    TERMINAL_ZONE,
    epoch_seconds,
    midnight_after,
    minus_seconds,
    parse_time_text,
    seconds_between,
    time_text_is_valid,
    ts_literal,
    utc_to_local,
)

__all__ = [
    "FLOOR_TS",
    "TERMINAL_ZONE",
    "conform",
    "epoch_seconds",
    "flatten_line_breaks",
    "midnight_after",
    "minus_seconds",
    "names",
    "narrow_to_long",
    "parse_time_text",
    "resolve_long",
    "schema_of",
    "seconds_between",
    "time_text_is_valid",
    "ts_literal",
    "utc_to_local",
]
