"""Time helpers.

All timestamps are ``timestamp_ntz`` holding UTC wall-clock values, so none of
these helpers depends on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel that stands for "no time" when a version column is floored or filled.
FLOOR_TS = dt.datetime(1900, 1, 1)

# Local time zone of the terminal and its telemetry.
TERMINAL_ZONE = "America/New_York"

# A landing time text: date, space, time, and an optional 1 to 9 digit fraction.
TIME_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_literal(value: dt.datetime | dt.date | str) -> Column:
    """A ``timestamp_ntz`` literal, independent of session and process time zones."""
    if isinstance(value, (dt.datetime, dt.date)):
        value = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else value.isoformat()
    return F.lit(value).cast("timestamp_ntz")


def time_text_is_valid(text: str | Column) -> Column:
    """True when the text is ``YYYY-MM-DD HH:MM:SS[.f{1,9}]`` and a real calendar instant.

    NULL text gives NULL (missing, not bad).
    """
    t = _col(text)
    return F.when(t.isNotNull(), t.rlike(TIME_TEXT_PATTERN) & parse_time_text(t).isNotNull())


def parse_time_text(text: str | Column) -> Column:
    """Parse a landing time text to ``timestamp_ntz``; anything else gives NULL.

    The fraction is truncated to microseconds. The shape is checked first so
    that the lenient string cast never accepts other layouts (``T`` separator,
    one-digit months, surrounding spaces).
    """
    t = _col(text)
    return F.when(t.rlike(TIME_TEXT_PATTERN), t.try_cast("timestamp_ntz"))


def utc_to_local(ts: str | Column, zone: str = TERMINAL_ZONE) -> Column:
    """UTC wall clock to the zone's wall clock, daylight saving applied."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), _col(ts))


def epoch_seconds(ts: str | Column) -> Column:
    """Whole seconds since the epoch of a UTC ``timestamp_ntz`` (fraction dropped)."""
    return F.unix_timestamp(_col(ts))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in whole seconds, each side truncated to the second first."""
    return epoch_seconds(end) - epoch_seconds(start)


def minus_seconds(ts: str | Column, seconds: int) -> Column:
    return _col(ts) - F.make_dt_interval(secs=F.lit(seconds))


def midnight_after(day: str | Column) -> Column:
    """Midnight that starts the day after ``day`` (a date or timestamp)."""
    return F.date_add(F.to_date(_col(day)), 1).cast("timestamp_ntz")
