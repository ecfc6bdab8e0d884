"""Apply a stream of changes to a history so that neither file order nor batch size matters.

A batch keeps the latest change of each key; a stream delivers every change, some of them late.
Here all changes of a key since the stream began are put in order of change time and compared
with the one before, so a late change takes its place among those that came earlier.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.core import all_of, any_of, differs, first_seen_ts, minus_seconds, sentinel
from tidemark.operators import batch as bt
from tidemark.operators.capture import CHANGE_TS, complete_key, mapped, staged_struct
from tidemark.operators.history import distinct_versions, is_open
from tidemark.operators.sequence import cut_keys, heavy_keys, ordered_scan
from tidemark.spec import LoadSpec


def _one_per_time(changes: DataFrame, spec: LoadSpec) -> DataFrame:
    """One row per key and change time, in history names: the one with the greatest values."""
    k = list(spec.keys)
    return (mapped(changes, spec).where(complete_key(k)).select(*k, staged_struct(spec).alias("s"))
            .where(F.col(f"s.{CHANGE_TS}").isNotNull())
            .groupBy(*k, F.col(f"s.{CHANGE_TS}").alias(CHANGE_TS)).agg(F.max("s").alias("s")).select(*k, "s.*"))


def change_versions(history: DataFrame, changes: DataFrame, spec: LoadSpec) -> DataFrame:
    """The versions that captured ``changes`` add to ``history``, in history columns plus change_ts.

    Of changes with the same key and time, the one with the greatest values counts.  The first
    change of an unknown key starts a version; later ones, and those of a key with one open
    version, do so when they differ from what was there or follow a tombstone.  Keys with several
    open versions, or closed ones only, get none.
    """
    k = list(spec.keys)
    rows = _one_per_time(changes, spec)
    known = bt.key_state(history, None, spec).select(*[F.col(c).alias(f"_of_{c}") for c in k], "n_rows", "n_open", "t")
    heavy = heavy_keys(mapped(changes, spec), k)
    scanned = ordered_scan(rows, k, [CHANGE_TS], lag=(*spec.business, CHANGE_TS), heavy=heavy)
    joined = scanned.join(known, [F.col(c) == F.col(f"_of_{c}") for c in k], "left")
    new_key = F.col("n_rows").isNull()
    before = any_of([differs(F.col(c), F.col(f"prev_{c}")) for c in spec.business])
    stored = any_of([differs(F.col(c), F.col(f"t.{c}")) for c in spec.business]) | (F.col(f"t.{spec.flag_col}") == "Y")
    counts = F.when(~F.col("is_first"), before).when(new_key, True).otherwise(stored)
    start = F.when(F.col("is_first") & new_key, first_seen_ts(spec.create_col, spec.update_col)).otherwise(F.col(CHANGE_TS))
    written = (joined.where((new_key | (F.col("n_open") == 1)) & counts)
               .select(*spec.mapped, start.alias(spec.from_col), CHANGE_TS))
    ended = ordered_scan(written, k, [CHANGE_TS], lag=(CHANGE_TS,), reverse=True, heavy=heavy)
    end = F.when(F.col("is_first"), sentinel()).otherwise(minus_seconds(F.col(f"prev_{CHANGE_TS}")))
    return ended.select(*spec.mapped, spec.from_col, end.alias(spec.to_col), F.lit("N").alias(spec.flag_col), CHANGE_TS)


def open_after_changes(history: DataFrame, changes: DataFrame, spec: LoadSpec) -> DataFrame:
    """What the open versions of ``history`` become after all ``changes``: closed, kept or followed
    by new versions.  Closed versions of ``history`` stay as they are and are not returned."""
    k, cols = list(spec.keys), list(spec.history_columns)
    versions = change_versions(history, changes, spec)
    first = versions.groupBy(*[F.col(c).alias(f"_of_{c}") for c in k]).agg(F.min(CHANGE_TS).alias("_first"))
    was_open = distinct_versions(history.where(is_open(spec))).join(first, [F.col(c) == F.col(f"_of_{c}") for c in k], "left")
    now = was_open.withColumn(spec.to_col, F.when(F.col("_first").isNotNull(), minus_seconds(F.col("_first"))).otherwise(F.col(spec.to_col)))
    return now.select(*cols).unionByName(versions.select(*cols))


def apply_changes(history: DataFrame, changes: DataFrame, key_slice: DataFrame, spec: LoadSpec,
                  batch_ts: _dt.datetime | str) -> DataFrame:
    """:func:`open_after_changes`, then tombstones for keys that ``key_slice`` lacks."""
    closed, touched = bt.batch_parts(open_after_changes(history, changes, spec), None, key_slice, spec, batch_ts,
                                     dedup_history=False)
    return closed.unionByName(touched)


def insert_changes(history: DataFrame, changes: DataFrame, spec: LoadSpec) -> DataFrame:
    """The whole of ``history`` with ``changes`` put in at their own times, between the versions it holds.

    A change that differs from what was in force at its time, or meets a tombstone, starts a version
    there; the one before ends a second earlier and the ones after stay.  One from before the first version
    lasts until that starts, and a version that starts at the very time of a change takes its values.
    Changes without a key or time count for nothing.  Keys whose versions leave a gap, overlap, lack a
    start or end closed are left as they are: nothing tells what was in force.  Doing it again changes
    nothing.
    """
    k, start, end = list(spec.keys), spec.from_col, spec.to_col
    rows = _one_per_time(changes, spec)
    of_changed = history.join(rows.select(*k).distinct(), k, "left_semi")
    scanned = cut_keys(of_changed.select(*k, start, end), k, [start, end], lag=(start, end))
    follows = all_of([differs(F.col(start), F.col(f"prev_{start}")), F.col(start).eqNullSafe(F.col(f"prev_{end}") + F.expr("interval 1 second"))])
    chains = scanned.groupBy(*k).agg(
        F.min(F.col(start).isNotNull() & (F.col("is_first") | follows)).alias("_chained"), F.max(F.struct(start, end)).alias("_last"))
    chains = chains.select(*k, (F.col("_chained") & F.col(f"_last.{end}").eqNullSafe(sentinel())).alias("_whole"))
    whole = chains.where("_whole").select(*k)

    # Version starts and changes in one order: what was in force at a change is the event before it.
    values = [*spec.business, spec.flag_col]
    events = (of_changed.join(whole, k, "left_semi")
              .select(*k, F.col(start).alias("_at"), F.lit(False).alias("_change"), *values, F.col(start)).unionByName(
        rows.join(chains, k, "left").where(F.coalesce("_whole", F.lit(True)))
        .select(*k, F.col(CHANGE_TS).alias("_at"), F.lit(True).alias("_change"), *spec.business, F.lit("N").alias(spec.flag_col),
                F.when(F.col("_whole").isNull(), F.least(CHANGE_TS, spec.create_col)).alias(start))))
    seen = cut_keys(events, k, ["_at", "_change"], lag=tuple(values))
    counts = F.col("is_first") | (F.col(f"prev_{spec.flag_col}") == "Y") | any_of([differs(F.col(c), F.col(f"prev_{c}")) for c in spec.business])
    begun = (seen.where(~F.col("_change") | counts)
             .withColumn(start, F.when(F.col("_change") & ~F.col("is_first"), F.col("_at")).otherwise(F.coalesce(start, "_at")))
             .select(*k, "_at", "_change", *values, start))
    ended = cut_keys(begun, k, ["_at", "_change"], lag=("_at",), reverse=True)
    placed = (ended.where(F.col("is_first") | (F.col("prev__at") != F.col("_at")))
              .withColumn(end, F.when(F.col("is_first"), sentinel()).otherwise(minus_seconds(F.col("prev__at")))))
    cols = list(spec.history_columns)
    return history.join(whole, k, "left_anti").select(*cols).unionByName(placed.select(*cols))
