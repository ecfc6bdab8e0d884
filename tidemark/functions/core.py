"""Scalar column helpers.

All timestamps are ``timestamp_ntz`` (wall-clock, no zone).  Literals are built from
text so that the session time zone never shifts them.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The open-version sentinel and the watermark floor used when a table was never loaded.
SENTINEL_TEXT = "9999-12-31 00:00:00"
FLOOR_TEXT = "1900-01-01 00:00:00"

# Text form of history timestamps in reports: microseconds always written.
TS_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def ts_string(value: _dt.datetime | str) -> str:
    """Text of a wall-clock timestamp with microseconds, accepted by a timestamp_ntz cast."""
    if isinstance(value, _dt.datetime):
        return value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return str(value)


def ts(value: _dt.datetime | str) -> Column:
    """A ``timestamp_ntz`` literal (constant-folded by Catalyst, pushable to scans)."""
    return F.lit(ts_string(value)).cast("timestamp_ntz")


def sentinel() -> Column:
    return ts(SENTINEL_TEXT)


def ts_text(col: Column | str) -> Column:
    """Timestamp as text 'yyyy-MM-dd HH:mm:ss.SSSSSS' (null stays null)."""
    return F.date_format(F.col(col) if isinstance(col, str) else col, TS_TEXT_FORMAT)


def change_ts(update_col: str = "update_dt", create_col: str = "create_dt") -> Column:
    """Change time of a source row: update time, else creation time."""
    return F.coalesce(F.col(update_col), F.col(create_col))


def first_seen_ts(create_col: str = "create_dt", update_col: str = "update_dt") -> Column:
    """Start of a first version: creation time, else update time."""
    return F.coalesce(F.col(create_col), F.col(update_col))


def minus_seconds(col: Column, seconds: int = 1) -> Column:
    """Shift a timestamp_ntz back by whole seconds."""
    return col - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(seconds))


def differs(a: Column, b: Column) -> Column:
    """Null-safe difference: null equals null, NaN equals NaN, -0.0 equals 0.0, text exact."""
    return ~a.eqNullSafe(b)


def any_of(conditions: list[Column]) -> Column:
    """OR of a list of boolean columns; false for an empty list (key-only tables)."""
    out = F.lit(False)
    for c in conditions:
        out = out | c
    return out


def all_of(conditions: list[Column]) -> Column:
    out = F.lit(True)
    for c in conditions:
        out = out & c
    return out
