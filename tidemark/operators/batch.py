"""The history batch as one key-grouped pass.

Physical form
-------------
The open and closed versions of the history, the captured rows and the key slice are
tagged and unioned, then grouped once by key (``key_state``).  Every aggregate is an
ordinary one (counts, ``max`` of structs), so Spark combines it map-side before the
shuffle: a hot key contributes one partial row per input partition, not all its rows.
From the per-key state the batch emits 0 to 3 rows per key (the open version, possibly
closed; a new version, possibly closed again; a tombstone).  Closed versions pass
through untouched and are never joined.

Rules per key (null-safe compare, NaN equals NaN, -0.0 equals 0.0, text exact):

* no history row, staged:           insert, starting at coalesce(create, update)
* one open version, staged, differs or open version is a tombstone:
                                     close it at change time - 1 s, add the staged row
* one open version, staged, equal:   nothing (no-op)
* then every live open version whose key is missing from the key slice closes at
  batch time - 1 s and gets a tombstone from batch time
* several open versions:             untouched (reported by the invariant checks)
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.core import any_of, differs, minus_seconds, sentinel, ts
from tidemark.operators.capture import CHANGE_TS, complete_key, staged_struct
from tidemark.operators.history import distinct_versions, is_live, is_open
from tidemark.spec import LoadSpec, source_value

CHANGE = "change"   # new versions start at the staged change time
CREATE = "create"   # new versions start at the staged creation time (literal variant)


def _version_struct(spec: LoadSpec) -> Column:
    return F.struct(*[F.col(c) for c in spec.business], F.col(spec.from_col), F.col(spec.flag_col))


def affected_keys(history: DataFrame, staged: DataFrame, key_slice: DataFrame, spec: LoadSpec) -> DataFrame:
    """The keys whose versions a batch may change: those with staged rows, and live ones that the key slice lacks.

    Reads and shuffles keys only.  The open versions of all other keys are the same after the batch."""
    k = list(spec.keys)
    tagged = [rows.where(complete_key(k)).select(*k, F.lit(tag).alias("_tag"))
              for tag, rows in ((1, staged), (2, history.where(is_live(spec))), (4, key_slice))]
    seen = reduce(DataFrame.unionByName, tagged).groupBy(*k).agg(F.bit_or("_tag").alias("_seen"))
    return seen.where((F.col("_seen") % 2 == 1) | (F.col("_seen") == 2)).select(*k)


def key_state(history: DataFrame | None, staged: DataFrame | None, spec: LoadSpec,
              key_slice: DataFrame | None = None, source_keys: DataFrame | None = None,
              dedup_history: bool = True, with_latest: bool = False) -> DataFrame:
    """One row per key with everything a batch decides on.

    Columns: keys; ``n_rows`` (history rows, 0 for an unknown key), ``n_open`` (open versions); ``t`` the open
    version (business values, effective_from, flag; meaningful when n_open = 1); ``s``
    the winning staged row (change_ts, business values, create and update time);
    ``n_staged`` captured rows of the key; ``in_slice``; ``in_source``.

    ``staged`` may hold several rows per key (raw mapped capture): ``max(s)`` keeps the
    same row as :func:`tidemark.operators.capture.stage`.  Rows with an incomplete key are
    ignored here.  ``with_latest`` adds ``latest``, the greatest start or end of any version of the
    key, the open end aside.
    """
    k = list(spec.keys)
    latest = ["latest"] if with_latest else []
    null_t = F.lit(None).cast(_version_struct_type(spec, history))
    parts = []
    if history is not None:
        h = history.where(complete_key(k))
        # Open versions carry their values; closed ones only tell that the key is known, so
        # repeats don't matter and their scan reads the key and effective_to columns alone.
        open_rows = h.where(is_open(spec))
        parts.append((distinct_versions(open_rows) if dedup_history else open_rows).select(
            *k, F.lit(1).alias("n_rows"), F.lit(1).alias("n_open"), _version_struct(spec).alias("t"),
            F.lit(0).alias("n_staged"), F.lit(None).cast("boolean").alias("in_slice"),
            F.lit(None).cast("boolean").alias("in_source"), *[F.col(spec.from_col).alias(c) for c in latest],
        ))
        parts.append(h.where(~is_open(spec) | F.col(spec.to_col).isNull()).select(
            *k, F.lit(1).alias("n_rows"), F.lit(0).alias("n_open"), null_t.alias("t"),
            F.lit(0).alias("n_staged"), F.lit(None).cast("boolean").alias("in_slice"),
            F.lit(None).cast("boolean").alias("in_source"), *[F.greatest(spec.from_col, spec.to_col).alias(c) for c in latest],
        ))
    s_type = None
    if staged is not None:
        st = staged.where(complete_key(k))
        s_col = staged_struct(spec)
        s_type = st.select(s_col.alias("s")).schema["s"].dataType
        parts.append(st.select(
            *k, F.lit(0).alias("n_rows"), F.lit(0).alias("n_open"), null_t.alias("t"),
            s_col.alias("s"), F.lit(1).alias("n_staged"),
            F.lit(None).cast("boolean").alias("in_slice"), F.lit(None).cast("boolean").alias("in_source"),
        ))
    if key_slice is not None:
        parts.append(key_slice.where(complete_key(k)).select(
            *k, F.lit(0).alias("n_rows"), F.lit(0).alias("n_open"), null_t.alias("t"),
            F.lit(0).alias("n_staged"), F.lit(True).alias("in_slice"), F.lit(None).cast("boolean").alias("in_source"),
        ))
    if source_keys is not None:
        parts.append(source_keys.where(complete_key(k)).select(
            *k, F.lit(0).alias("n_rows"), F.lit(0).alias("n_open"), null_t.alias("t"),
            F.lit(0).alias("n_staged"), F.lit(None).cast("boolean").alias("in_slice"), F.lit(True).alias("in_source"),
        ))
    if s_type is None:
        s_type = _staged_struct_type(spec, history)
    fixed = []
    for p in parts:
        if "s" not in p.columns:
            p = p.withColumn("s", F.lit(None).cast(s_type))
        if with_latest and "latest" not in p.columns:
            p = p.withColumn("latest", F.lit(None).cast("timestamp_ntz"))
        fixed.append(p.select(*k, "n_rows", "n_open", "t", "s", "n_staged", "in_slice", "in_source", *latest))
    tagged = fixed[0]
    for p in fixed[1:]:
        tagged = tagged.unionByName(p)
    return tagged.groupBy(*k).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_open").alias("n_open"),
        F.max("t").alias("t"),
        F.max("s").alias("s"),
        F.sum("n_staged").alias("n_staged"),
        F.coalesce(F.max("in_slice"), F.lit(False)).alias("in_slice"),
        F.coalesce(F.max("in_source"), F.lit(False)).alias("in_source"),
        *[F.max(c).alias(c) for c in latest],
    )


def _version_struct_type(spec: LoadSpec, history: DataFrame | None):
    from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

    fields = []
    for c in spec.business:
        dtype = spec.type_of(c)
        if dtype is None and history is not None:
            dtype = history.schema[c].dataType
        fields.append(StructField(c, dtype or StringType(), True))
    fields.append(StructField(spec.from_col, TimestampNTZType(), True))
    fields.append(StructField(spec.flag_col, StringType(), True))
    return StructType(fields)


def _staged_struct_type(spec: LoadSpec, history: DataFrame | None):
    from pyspark.sql.types import StructField, StructType, TimestampNTZType

    vt = _version_struct_type(spec, history)
    fields = [StructField(CHANGE_TS, TimestampNTZType(), True)]
    fields += [f for f in vt.fields if f.name in spec.business]
    fields += [StructField(spec.create_col, TimestampNTZType(), True),
               StructField(spec.update_col, TimestampNTZType(), True)]
    return StructType(fields)


# Per-key classification -------------------------------------------------------------

def column_differs(spec: LoadSpec, column: str) -> Column:
    return differs(F.col(f"s.{column}"), F.col(f"t.{column}"))


def has_staged() -> Column:
    return F.col("s").isNotNull()


def single_open() -> Column:
    return F.col("n_open") == 1


def open_is_tombstone(spec: LoadSpec) -> Column:
    return single_open() & (F.col(f"t.{spec.flag_col}") == F.lit("Y"))


def open_is_live(spec: LoadSpec) -> Column:
    return single_open() & (F.col(f"t.{spec.flag_col}") == F.lit("N"))


def values_differ(spec: LoadSpec) -> Column:
    return any_of([column_differs(spec, c) for c in spec.business])


def is_insert() -> Column:
    return has_staged() & (F.col("n_rows") == 0)


def is_changed(spec: LoadSpec) -> Column:
    """Staged key whose single open version differs or is a tombstone (a resurrection)."""
    return has_staged() & single_open() & (open_is_tombstone(spec) | values_differ(spec))


def is_unchanged(spec: LoadSpec) -> Column:
    return has_staged() & open_is_live(spec) & ~values_differ(spec)


def is_touched(spec: LoadSpec) -> Column:
    """Key whose versions a batch changes: a new version, or a live one gone from the key slice."""
    return is_insert() | is_changed(spec) | (open_is_live(spec) & ~F.col("in_slice"))


def history_state(spec: LoadSpec) -> Column:
    return (F.when(F.col("n_rows") == 0, "none")
            .when(F.col("n_open") == 0, "closed_only")
            .when(F.col("n_open") > 1, "conflict")
            .when(F.col(f"t.{spec.flag_col}") == F.lit("Y"), "tombstone")
            .otherwise("live"))


def staged_state(spec: LoadSpec) -> Column:
    return (F.when(~has_staged(), "no")
            .when(~single_open(), "yes")
            .when(values_differ(spec), "differs")
            .otherwise("equal"))


def _new_from(spec: LoadSpec, new_version_from: str) -> Column:
    first = F.coalesce(F.col(f"s.{spec.create_col}"), F.col(f"s.{spec.update_col}"))
    later = F.col(f"s.{CHANGE_TS}") if new_version_from == CHANGE else F.col(f"s.{spec.create_col}")
    return F.when(is_insert(), first).otherwise(later)


def batch_rows(state: DataFrame, spec: LoadSpec, batch_ts: _dt.datetime | str,
               new_version_from: str = CHANGE, close_gap: int = 1) -> DataFrame:
    """Rows a batch writes for keys with at most one open version.

    For each such key: its open version (kept, closed by a change, or closed by a
    delete), the new version if any (closed again when the key left the slice), and the
    tombstone if the key left the slice while live.  Columns: keys, business, from, to,
    flag, plus ``kind`` ('open', 'new', 'tombstone').  A closed version ends
    ``close_gap`` seconds before the change or batch time that closes it.
    """
    b = ts(batch_ts)
    closing = minus_seconds(b, close_gap)
    gone = ~F.col("in_slice")
    insert = is_insert()
    changed = is_changed(spec)
    new_exists = insert | changed
    live_after = new_exists | open_is_live(spec)
    s_vals = [F.col(f"s.{c}").alias(c) for c in spec.business]
    t_vals = [F.col(f"t.{c}").alias(c) for c in spec.business]

    def row(values, start, end, flag, kind):
        return F.struct(*values, start.alias(spec.from_col), end.alias(spec.to_col),
                        F.lit(flag).alias(spec.flag_col), F.lit(kind).alias("kind"))

    open_end = (F.when(changed, minus_seconds(F.col(f"s.{CHANGE_TS}"), close_gap))
                .when(open_is_live(spec) & gone, closing)
                .otherwise(sentinel()))
    open_row = F.when(single_open(), F.struct(
        *t_vals, F.col(f"t.{spec.from_col}").alias(spec.from_col), open_end.alias(spec.to_col),
        F.col(f"t.{spec.flag_col}").alias(spec.flag_col), F.lit("open").alias("kind")))
    new_row = F.when(new_exists, row(s_vals, _new_from(spec, new_version_from),
                                      F.when(gone, closing).otherwise(sentinel()), "N", "new"))
    tomb_vals = [F.when(new_exists, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in spec.business]
    tomb_row = F.when(gone & live_after, row(tomb_vals, b, sentinel(), "Y", "tombstone"))
    rows = F.filter(F.array(open_row, new_row, tomb_row), lambda x: x.isNotNull())
    return (state.where(F.col("n_open") <= 1)
            .select(*spec.keys, F.inline(rows)))


def batch_parts(history: DataFrame, staged: DataFrame, key_slice: DataFrame, spec: LoadSpec,
                batch_ts: _dt.datetime | str, new_version_from: str = CHANGE,
                dedup_history: bool = True, close_gap: int = 1,
                state: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The history after one batch, as (closed rows the batch leaves alone, every other row).

    The first part is the stored closed versions, passed through unread by any join; a
    store keeps them where they are.  The second holds the open versions after the batch
    (kept, new, tombstones, and open rows of held or incomplete keys) and the rows the
    batch closed, so a store rewrites only this part.  ``state``: the per-key state of
    these inputs when the caller already has it (for instance persisted for a summary).
    """
    h = distinct_versions(history) if dedup_history else history
    if state is None:
        state = key_state(history, staged, spec, key_slice=key_slice, dedup_history=dedup_history)
    written = batch_rows(state, spec, batch_ts, new_version_from, close_gap).drop("kind")
    closed = h.where(~is_open(spec) | F.col(spec.to_col).isNull())
    k = list(spec.keys)
    open_rows = h.where(is_open(spec))
    # Keys with several open versions, found from the open rows alone.
    held = (open_rows.where(complete_key(k)).groupBy(*k).agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > 1).select(*k))
    held_open = open_rows.join(held, k, "left_semi")
    null_key_rows = open_rows.where(~complete_key(k))
    cols = list(spec.history_columns)
    touched = (written.select(*cols)
               .unionByName(held_open.select(*cols))
               .unionByName(null_key_rows.select(*cols)))
    return closed.select(*cols), touched


def apply_batch(history: DataFrame, staged: DataFrame, key_slice: DataFrame, spec: LoadSpec,
                batch_ts: _dt.datetime | str, new_version_from: str = CHANGE,
                dedup_history: bool = True, close_gap: int = 1) -> DataFrame:
    """The full history after one batch (timestamps as timestamps).

    ``staged``: mapped captured rows (one or more per key); ``key_slice``: the full key
    slice with history key names.  Keys with several open versions are left as they are.
    """
    kept, touched = batch_parts(history, staged, key_slice, spec, batch_ts, new_version_from, dedup_history,
                                close_gap)
    return kept.unionByName(touched)


def summary(captured: DataFrame, history: DataFrame, staged: DataFrame, key_slice: DataFrame,
            spec: LoadSpec, batch_ts: _dt.datetime | str) -> DataFrame:
    """Counts of each action of a batch: one row per action, all nine always present."""
    return summary_of_state(key_state(history, staged, spec, key_slice=key_slice), captured, spec)


def summary_of_state(state: DataFrame, captured: DataFrame, spec: LoadSpec) -> DataFrame:
    """The batch summary from a per-key state already computed (with the key slice)."""
    missing = any_of([source_value(s, captured.columns).isNull() for s in spec.source_keys])
    cap_counts = captured.agg(
        F.count(F.lit(1)).alias("captured_rows"),
        F.count(F.when(missing, 1)).alias("null_key_rows"),
    )
    gone = ~F.col("in_slice")
    live_after = is_insert() | is_changed(spec) | open_is_live(spec)
    counted = state.agg(
        (F.sum("n_staged") - F.count(F.when(has_staged(), 1))).alias("duplicate_rows_dropped"),
        F.count(F.when(is_insert(), 1)).alias("inserted"),
        F.count(F.when(is_changed(spec), 1)).alias("new_versions"),
        F.count(F.when(is_unchanged(spec), 1)).alias("unchanged"),
        F.count(F.when(is_changed(spec), 1)).alias("closed_by_change"),
        F.count(F.when((F.col("n_open") <= 1) & gone & live_after, 1)).alias("tombstoned"),
        F.count(F.when(F.col("n_open") > 1, 1)).alias("held_keys"),
    )
    a = cap_counts.selectExpr("stack(2, 'captured_rows', captured_rows, 'null_key_rows', null_key_rows) as (action, n)")
    names = ["duplicate_rows_dropped", "inserted", "new_versions", "unchanged", "closed_by_change",
             "tombstoned", "held_keys"]
    b = counted.selectExpr(f"stack({len(names)}, " + ", ".join(f"'{n}', cast(coalesce({n}, 0) as bigint)" for n in names)
                           + ") as (action, n)")
    return a.select("action", F.col("n").cast("bigint").alias("n")).unionByName(b)
