"""Column expressions shared by all operators (timestamps, change times, null-safe compares)."""

from tidemark.functions.core import (
    FLOOR_TEXT,
    SENTINEL_TEXT,
    change_ts,
    differs,
    first_seen_ts,
    minus_seconds,
    sentinel,
    ts,
    ts_text,
)

__all__ = [
    "FLOOR_TEXT",
    "SENTINEL_TEXT",
    "change_ts",
    "differs",
    "first_seen_ts",
    "minus_seconds",
    "sentinel",
    "ts",
    "ts_text",
]
