"""Basic views of a history table: distinct versions, open, live, as-of."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.core import sentinel, ts, ts_text
from tidemark.sources.store import work_folder, write_snapshot
from tidemark.spec import LoadSpec

#: Keys that are sent to every task, so that a join with them leaves the other side where it is.
FEW = 2_000_000


def distinct_versions(history: DataFrame) -> DataFrame:
    """History with exact repeated rows once, values as stored.

    Grouped by all columns, so a key with many versions spreads over many tasks; filters on
    anything but floating-point columns are pushed below it, into the scan.  Grouping turns
    -0.0 into 0.0, so floating-point columns come back through ``max``, which doesn't.
    """
    floats = [f.name for f in history.schema.fields if f.dataType.typeName() in ("double", "float")]
    same = [F.col(c).alias(f"_same_{c}") if c in floats else F.col(c) for c in history.columns]
    if not floats:
        return history.dropDuplicates()
    return history.groupBy(*same).agg(*[F.max(c).alias(c) for c in floats]).select(*history.columns)


def settled_keys(keys: DataFrame) -> tuple[DataFrame, bool]:
    """``keys``, written once for several joins, and whether they are few.  Few keys are broadcast to the joins."""
    written = write_snapshot(keys, work_folder(keys.sparkSession, "keys"))
    few = written.count() <= FEW
    return (F.broadcast(written) if few else written), few


def repeats_apart(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``history`` as (rows that occur once, all others), so that only the others have to be compared whole.

    Rows are told apart by a hash of their values; a few that occur once may share one and be among the
    others.  With very many repeats every row is."""
    exact = [f.name for f in history.schema.fields if f.dataType.typeName() not in ("double", "float")]
    hashed = history.withColumn("_hash", F.xxhash64(*exact))
    repeated, few = settled_keys(hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_hash"))
    if not few:
        return history.limit(0), history
    return tuple(hashed.join(repeated, "_hash", how).select(*history.columns) for how in ("left_anti", "left_semi"))


def distinct_if_few_repeat(history: DataFrame) -> DataFrame:
    """:func:`distinct_versions` that looks for repeats at once and shuffles only the rows that may be some."""
    once, others = repeats_apart(history)
    return once.unionByName(distinct_versions(others))


def is_open(spec: LoadSpec) -> Column:
    return F.col(spec.to_col) == sentinel()


def is_live(spec: LoadSpec) -> Column:
    return is_open(spec) & (F.col(spec.flag_col) == F.lit("N"))


def open_versions(history: DataFrame, spec: LoadSpec) -> DataFrame:
    """Rows whose effective_to is the sentinel, live or tombstone, as stored."""
    return history.where(is_open(spec))


def live_versions(history: DataFrame, spec: LoadSpec) -> DataFrame:
    """Open versions that are not tombstones."""
    return history.where(is_live(spec))


def valid_at(spec: LoadSpec, moment: _dt.datetime | str) -> Column:
    t = ts(moment)
    return (F.col(spec.flag_col) == F.lit("N")) & (F.col(spec.from_col) <= t) & (t < F.col(spec.to_col))


def as_of(history: DataFrame, spec: LoadSpec, moment: _dt.datetime | str) -> DataFrame:
    """Live versions valid at ``moment``: from <= moment < to; null starts never match."""
    return history.where(valid_at(spec, moment))


def as_text(history: DataFrame, spec: LoadSpec) -> DataFrame:
    """History in report form: columns in order, effective_to as text."""
    return history.select(*spec.mapped, spec.from_col, ts_text(spec.to_col).alias(spec.to_col), spec.flag_col)


def from_text(history: DataFrame, spec: LoadSpec) -> DataFrame:
    """Inverse of :func:`as_text`: effective_to parsed back to a timestamp."""
    return history.withColumn(spec.to_col, F.col(spec.to_col).cast("timestamp_ntz"))
