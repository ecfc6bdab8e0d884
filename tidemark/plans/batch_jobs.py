"""Jobs of one history batch and its parts: capture, staging, change detection, apply."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.core import minus_seconds, sentinel, ts, ts_text
from tidemark.operators import batch as bt
from tidemark.operators import capture as cap
from tidemark.operators import deletes
from tidemark.operators.history import as_text
from tidemark.plans.context import ACCOUNTS, BATCH_TS, HOLDINGS, EntityBatch

LOOKBACK = _dt.timedelta(days=1)


# Capture and staging ------------------------------------------------------------------

def capture_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Account source rows changed since the stored watermark, before any cleaning."""
    return EntityBatch(spark, folder, ACCOUNTS).captured


def capture_incremental_holdings(spark: SparkSession, folder: str) -> DataFrame:
    """Holding source rows changed since the holdings watermark."""
    return EntityBatch(spark, folder, HOLDINGS).captured


def capture_with_lookback(spark: SparkSession, folder: str) -> DataFrame:
    """Capture from one day before the watermark, so rows committed late at it are not lost."""
    return EntityBatch(spark, folder, ACCOUNTS, lookback=LOOKBACK).captured


def capture_key_slice(spark: SparkSession, folder: str) -> DataFrame:
    """The full account key slice renamed to the history key."""
    return EntityBatch(spark, folder, ACCOUNTS).key_slice


def stage_mapped(spark: SparkSession, folder: str) -> DataFrame:
    """Staged account rows: one per key, history names and types."""
    return EntityBatch(spark, folder, ACCOUNTS).staged


def stage_mapped_holdings(spark: SparkSession, folder: str) -> DataFrame:
    """Staged holding rows: one per key pair, history names."""
    return EntityBatch(spark, folder, HOLDINGS).staged


# Change detection ---------------------------------------------------------------------

def _change_flags(eb: EntityBatch) -> DataFrame:
    spec = eb.spec
    st = eb.state(open_only=True).where(bt.has_staged() & bt.single_open())
    flags = [bt.column_differs(spec, c).alias(f"d_{c}") for c in spec.business]
    return st.select(*spec.keys, *flags, bt.open_is_tombstone(spec).alias("tombstone"),
                     bt.is_changed(spec).alias("changed"))


def change_detect(spark: SparkSession, folder: str) -> DataFrame:
    """Per staged account with one open version: which columns differ, and is a version due."""
    return _change_flags(EntityBatch(spark, folder, ACCOUNTS))


def holding_change_detect(spark: SparkSession, folder: str) -> DataFrame:
    """Per staged holding with one open version: which columns differ, and is a version due."""
    return _change_flags(EntityBatch(spark, folder, HOLDINGS))


def change_column_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of staged accounts changing each business column (zeros kept)."""
    eb = EntityBatch(spark, folder, ACCOUNTS)
    flags = _change_flags(eb)
    counts = flags.agg(*[F.count(F.when(F.col(f"d_{c}"), 1)).alias(c) for c in eb.spec.business])
    stack = ", ".join(f"'{c}', `{c}`" for c in eb.spec.business)
    return counts.selectExpr(f"stack({len(eb.spec.business)}, {stack}) as (column_name, keys_changed)")


def scd2_unchanged(spark: SparkSession, folder: str) -> DataFrame:
    """Staged accounts equal to their live open version: no new version is written."""
    eb = EntityBatch(spark, folder, ACCOUNTS)
    spec = eb.spec
    return eb.state(open_only=True).where(bt.is_unchanged(spec)).select(
        *spec.keys, F.col(f"s.{cap.CHANGE_TS}").alias("change_ts"), F.col(f"t.{spec.from_col}").alias("open_from"))


def scd2_inserts(spark: SparkSession, folder: str) -> DataFrame:
    """First versions for staged accounts never seen in the history (open or closed)."""
    eb = EntityBatch(spark, folder, ACCOUNTS)
    spec = eb.spec
    known = eb.history.select(*spec.keys).distinct()          # map-side combined: hot keys collapse
    new = eb.staged.join(known, list(spec.keys), "left_anti")
    return new.select(*spec.mapped,
                      F.coalesce(F.col(spec.create_col), F.col(spec.update_col)).alias(spec.from_col),
                      ts_text(sentinel()).alias(spec.to_col), F.lit("N").alias(spec.flag_col))


def _new_versions(folder: str, spark: SparkSession, start: str) -> DataFrame:
    eb = EntityBatch(spark, folder, ACCOUNTS)
    spec = eb.spec
    st = eb.state(open_only=True).where(bt.is_changed(spec))
    begin = F.col(f"s.{cap.CHANGE_TS}") if start == bt.CHANGE else F.col(f"s.{spec.create_col}")
    return st.select(*spec.keys, *[F.col(f"s.{c}").alias(c) for c in spec.business],
                     begin.alias(spec.from_col), ts_text(sentinel()).alias(spec.to_col),
                     F.lit("N").alias(spec.flag_col))


def scd2_update_versions(spark: SparkSession, folder: str) -> DataFrame:
    """New open versions for changed or revived accounts, starting at the change time."""
    return _new_versions(folder, spark, bt.CHANGE)


def scd2_update_versions_create_dt(spark: SparkSession, folder: str) -> DataFrame:
    """New versions starting at the staged creation time (may overlap or be null)."""
    return _new_versions(folder, spark, bt.CREATE)


def scd2_update_closes(spark: SparkSession, folder: str) -> DataFrame:
    """Open versions superseded by a staged change, closed one second before it."""
    eb = EntityBatch(spark, folder, ACCOUNTS)
    spec = eb.spec
    st = eb.state(open_only=True).where(bt.is_changed(spec))
    return st.select(*spec.keys, *[F.col(f"t.{c}").alias(c) for c in spec.business],
                     F.col(f"t.{spec.from_col}").alias(spec.from_col),
                     ts_text(minus_seconds(F.col(f"s.{cap.CHANGE_TS}"))).alias(spec.to_col),
                     F.col(f"t.{spec.flag_col}").alias(spec.flag_col))


def scd2_resurrections(spark: SparkSession, folder: str) -> DataFrame:
    """Tombstoned accounts staged again: revived even when their values are equal."""
    eb = EntityBatch(spark, folder, ACCOUNTS)
    spec = eb.spec
    st = eb.state(open_only=True).where(bt.has_staged() & bt.open_is_tombstone(spec))
    c = F.col(f"s.{cap.CHANGE_TS}")
    return st.select(*spec.keys, F.col(f"t.{spec.from_col}").alias("tombstone_from"),
                     ts_text(minus_seconds(c)).alias("tombstone_to"), c.alias("new_from"),
                     (~bt.values_differ(spec)).alias("same_values"))


def scd2_classify_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every account key by history state, staged state and presence in the key slice."""
    eb = EntityBatch(spark, folder, ACCOUNTS)
    spec = eb.spec
    st = eb.state(with_slice=True, with_source=True)
    return st.select(*spec.keys, bt.history_state(spec).alias("history"),
                     bt.staged_state(spec).alias("staged"), F.col("in_slice"))


# Deletes ------------------------------------------------------------------------------

def scd2_tombstones(spark: SparkSession, folder: str) -> DataFrame:
    """Tombstones for live accounts missing from the key slice, on the untouched history."""
    eb = EntityBatch(spark, folder, ACCOUNTS)
    return as_text(deletes.tombstones(eb.history, eb.key_slice, eb.spec, BATCH_TS), eb.spec)


def holding_tombstones(spark: SparkSession, folder: str) -> DataFrame:
    """Tombstones for live holdings whose key pair is missing from the key slice."""
    eb = EntityBatch(spark, folder, HOLDINGS)
    return as_text(deletes.tombstones(eb.history, eb.key_slice, eb.spec, BATCH_TS, skip_held=False), eb.spec)


def scd2_delete_closes(spark: SparkSession, folder: str) -> DataFrame:
    """Live holding versions whose key pair left the slice, closed at batch time - 1 s."""
    eb = EntityBatch(spark, folder, HOLDINGS)
    return as_text(deletes.delete_closes(eb.history, eb.key_slice, eb.spec, BATCH_TS), eb.spec)


def scd2_delete_closes_concat(spark: SparkSession, folder: str) -> DataFrame:
    """Delete closes matched by key digits written together (collisions close live keys)."""
    eb = EntityBatch(spark, folder, HOLDINGS)
    return as_text(deletes.delete_closes_by_text(eb.history, eb.key_slice, eb.spec, BATCH_TS), eb.spec)


def concat_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct holding key pairs whose digits written together are equal."""
    eb = EntityBatch(spark, folder, HOLDINGS)
    spec = eb.spec
    pairs = [eb.history.select(*spec.keys), eb.key_slice, cap.key_slice(eb.source, spec)]
    return deletes.key_text_collisions(pairs, spec.keys)


def scd2_insert_then_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts inserted by this batch and already gone from the later key slice."""
    eb = EntityBatch(spark, folder, ACCOUNTS)
    spec = eb.spec
    b = ts(BATCH_TS)
    st = eb.state(with_slice=True).where(bt.is_insert() & ~F.col("in_slice"))
    return st.select(*spec.keys,
                     F.coalesce(F.col(f"s.{spec.create_col}"), F.col(f"s.{spec.update_col}")).alias("insert_from"),
                     ts_text(minus_seconds(b)).alias("insert_to"), b.alias("tombstone_from"))


# Whole batch --------------------------------------------------------------------------

def batch_history(eb: EntityBatch, new_version_from: str = bt.CHANGE, batch_ts: str = BATCH_TS) -> DataFrame:
    """The history after the batch of ``eb``, timestamps as timestamps."""
    return bt.apply_batch(eb.history, eb.mapped, eb.key_slice, eb.spec, batch_ts, new_version_from)


def scd2_apply_batch(spark: SparkSession, folder: str) -> DataFrame:
    """One whole account batch; the full history afterwards."""
    eb = EntityBatch(spark, folder, ACCOUNTS)
    return as_text(batch_history(eb), eb.spec)


def scd2_apply_batch_holdings(spark: SparkSession, folder: str) -> DataFrame:
    """One whole holdings batch, key pair matched as a pair; the full history afterwards."""
    eb = EntityBatch(spark, folder, HOLDINGS)
    return as_text(batch_history(eb), eb.spec)


def scd2_apply_batch_create_dt(spark: SparkSession, folder: str) -> DataFrame:
    """The account batch with new versions of changed keys starting at the creation time."""
    eb = EntityBatch(spark, folder, ACCOUNTS)
    return as_text(batch_history(eb, bt.CREATE), eb.spec)


def scd2_apply_batch_lookback(spark: SparkSession, folder: str) -> DataFrame:
    """The account batch capturing from one day before the watermark."""
    eb = EntityBatch(spark, folder, ACCOUNTS, lookback=LOOKBACK)
    return as_text(batch_history(eb), eb.spec)


def batch_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each action of one account batch, as a run report."""
    eb = EntityBatch(spark, folder, ACCOUNTS)
    return bt.summary(eb.captured, eb.history, eb.mapped, eb.key_slice, eb.spec, BATCH_TS)


def batch_summary_holdings(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each action of one holdings batch (key pair), as a run report."""
    eb = EntityBatch(spark, folder, HOLDINGS)
    return bt.summary(eb.captured, eb.history, eb.mapped, eb.key_slice, eb.spec, BATCH_TS)


def concat_close_collateral(spark: SparkSession, folder: str) -> DataFrame:
    """Live holdings a key-text delete would close although their pair is still in the key
    slice: the damage of matching keys by their digits written together."""
    eb = EntityBatch(spark, folder, HOLDINGS)
    spec = eb.spec
    by_text = deletes.delete_closes_by_text(eb.history, eb.key_slice, spec, BATCH_TS)
    present = eb.key_slice.where(cap.complete_key(spec.keys)).select(*spec.keys).distinct()
    return as_text(by_text.join(present, list(spec.keys), "left_semi"), spec)
