"""Incremental capture, key slice and staging.

capture:   source rows whose change time passed the watermark (strict ``>``).
key_slice: the full source key set, renamed to the history key, for delete detection.
stage:     captured rows with a complete key, renamed and cast to the history types,
           one row per key (latest change time wins).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.core import all_of, any_of, change_ts, ts
from tidemark.spec import LoadSpec, source_value

CHANGE_TS = "change_ts"


def capture(source: DataFrame, watermark: _dt.datetime, lookback: _dt.timedelta | None = None,
            update_col: str = "update_dt", create_col: str = "create_dt") -> DataFrame:
    """Rows with ``coalesce(update, create) > watermark - lookback``, all columns as stored.

    The implied ``update > w OR create > w`` is added in front: it follows from the exact
    predicate and, unlike ``coalesce``, is pushed into the Parquet scan.
    """
    bound = watermark - lookback if lookback else watermark
    w = ts(bound)
    pushable = (F.col(update_col) > w) | (F.col(create_col) > w)
    return source.where(pushable).where(change_ts(update_col, create_col) > w)


def complete_key(cols: tuple[str, ...] | list[str]) -> Column:
    return all_of([F.col(c).isNotNull() for c in cols])


def incomplete_key(cols: tuple[str, ...] | list[str]) -> Column:
    return any_of([F.col(c).isNull() for c in cols])


def key_slice(keys: DataFrame, spec: LoadSpec) -> DataFrame:
    """The source key slice renamed to the history key names: every row, nulls and repeats kept."""
    return keys.select(*[source_value(s, keys.columns).alias(t) for t, s in spec.key_pairs])


def mapped(source: DataFrame, spec: LoadSpec) -> DataFrame:
    """Project a source onto the history names, cast to the history types, keeping change times."""
    cols = []
    for t, s in spec.key_pairs + spec.business_pairs:
        c = source_value(s, source.columns)
        dtype = spec.type_of(t)
        cols.append((c.cast(dtype) if dtype is not None else c).alias(t))
    return source.select(*cols, F.col(spec.create_col), F.col(spec.update_col))


def staged_struct(spec: LoadSpec) -> Column:
    """The staged row as a struct ordered for "latest wins".

    ``max`` of it picks the greatest change time, ties by the mapped values in position
    order (nulls lowest), then creation and update time.  Because ``max`` is an
    ordinary aggregate it is combined map-side, so a key with millions of captured rows
    never lands in one task whole.
    """
    return F.struct(
        change_ts(spec.update_col, spec.create_col).alias(CHANGE_TS),
        *[F.col(c) for c in spec.business],
        F.col(spec.create_col), F.col(spec.update_col),
    )


def stage(captured: DataFrame, spec: LoadSpec) -> DataFrame:
    """Staged rows: complete keys, history names and types, one row per key."""
    rows = mapped(captured, spec).where(complete_key(spec.keys))
    return (
        rows.groupBy(*spec.keys)
        .agg(F.max(staged_struct(spec)).alias("s"))
        .select(*spec.keys, *[F.col(f"s.{c}").alias(c) for c in spec.business],
                F.col(f"s.{spec.create_col}").alias(spec.create_col),
                F.col(f"s.{spec.update_col}").alias(spec.update_col))
    )


def quarantine(captured: DataFrame, spec: LoadSpec) -> DataFrame:
    """Captured rows whose key is incomplete: set aside, unchanged, repeats kept."""
    return captured.where(any_of([source_value(s, captured.columns).isNull() for s in spec.source_keys]))
