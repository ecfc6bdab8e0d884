"""One incremental history batch end to end: validate, capture, stage, apply, write, commit.

The order is fixed so that a stop at any point leaves a consistent store: nothing is
written before validation passes; the history and side outputs go to fresh folders; the
control version holding the new watermark and the batch id is written last.  A batch id
already recorded for the target is refused, so a rerun cannot revive and tombstone keys
a second time.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.core import change_ts, ts
from tidemark.operators import batch as bt
from tidemark.operators import capture as cap
from tidemark.operators.changes import insert_changes
from tidemark.operators.history import distinct_if_few_repeat, distinct_versions, is_live, is_open, settled_keys
from tidemark.operators.reconcile import reconcile_state
from tidemark.operators.retention import erase_deleted
from tidemark.sources.control import FLOOR
from tidemark.sources.store import HistoryStore, Pending
from tidemark.spec import LoadSpec, missing_columns


@dataclass
class BatchOutcome:
    outcome: str              # 'applied', 'refused' or 'written' (not committed)
    history: DataFrame        # the history a reader sees after the attempt
    pending: Pending | None = None
    quarantine: DataFrame | None = None


def batch_id_of(batch_ts: _dt.datetime | str) -> str:
    if isinstance(batch_ts, _dt.datetime):
        return batch_ts.strftime("%Y-%m-%d %H:%M:%S")
    return str(batch_ts)


def _write_batch(store: HistoryStore, spec: LoadSpec, history: DataFrame, staged: DataFrame, slice_: DataFrame,
                 state: DataFrame, batch_ts: _dt.datetime | str, watermark: _dt.datetime | None, batch_id: str,
                 new_version_from: str = bt.CHANGE, close_gap: int = 1, others: DataFrame | None = None) -> Pending:
    """Write what a batch makes of the per-key state: the whole open set, or only its buckets that change.

    ``others``: versions of keys that the batch doesn't change, if ``history`` lacks them."""
    target, first = spec.target_table, not store.committed(spec.target_table)
    if store.dealt(target):
        changed = bt.batch_rows(state.where(bt.is_touched(spec)), spec, batch_ts, new_version_from, close_gap)
        return store.write_changes(target, spec.keys, changed.select(*spec.history_columns), is_open(spec), watermark, batch_id)
    kept, touched = bt.batch_parts(history, staged, slice_, spec, batch_ts, new_version_from,
                                   dedup_history=first, close_gap=close_gap, state=state)
    if others is not None:
        others = others.select(*spec.history_columns)
        touched = touched.unionByName(distinct_if_few_repeat(others) if first else others.where(is_open(spec)))
    return store.write_history(target, kept if first else None, touched, is_open(spec), watermark, batch_id)


def load_batch(store: HistoryStore, spec: LoadSpec, source: DataFrame, key_slice: DataFrame,
               initial_history: DataFrame, initial_control: DataFrame, batch_ts: _dt.datetime | str,
               lookback: _dt.timedelta | None = None, commit: bool = True,
               new_version_from: str = bt.CHANGE, with_summary: bool = False,
               close_gap: int = 1, since: _dt.datetime | None = None, batch_id: str | None = None) -> BatchOutcome:
    """Run one batch of ``spec.target_table`` against ``store``.

    ``source`` is the source snapshot, ``key_slice`` the full source key slice (source
    key names).  ``initial_history`` and ``initial_control`` seed the store the first
    time the target is loaded.  With ``commit=False`` the history is written but not
    published (the state of a batch that stopped before its control write).  ``since`` captures
    from that time instead of the stored watermark, and ``batch_id`` names the batch when several
    share a batch time.
    """
    target = spec.target_table
    missing = missing_columns(spec, source.schema, initial_history.schema)
    if missing:
        raise ValueError(f"{target}: mapped columns missing: {', '.join(missing)}")
    store.initialise(initial_control)
    version = store.version()
    batch_id = batch_id or batch_id_of(batch_ts)
    first = not store.committed(target)
    history = store.history(target, initial_history)
    if store.applied(target, batch_id):
        return BatchOutcome("refused", history)

    row = store.row(target)
    watermark = row["max_update_dt"] if row is not None and row["max_update_dt"] is not None else FLOOR
    captured = cap.capture(source, since or watermark, lookback, spec.update_col, spec.create_col)
    staged = cap.mapped(captured, spec).where(cap.complete_key(spec.keys))
    slice_ = cap.key_slice(key_slice, spec)

    # The new watermark is one scalar: the greatest change time staged, else the old one.
    high = staged.agg(F.max(change_ts(spec.update_col, spec.create_col)).alias("h")).collect()[0]["h"]
    # A look-back re-reads rows at or before the old one, so it never moves back.
    # A table without a control row gets one, at the floor if nothing was staged.
    stored = row["max_update_dt"] if row is not None else FLOOR
    new_watermark = max((w for w in (high, stored) if w is not None), default=None)

    # Versions of keys that the batch can't change go past its shuffles.  A summary counts all keys.
    own, others, k = history, None, list(spec.keys)
    if not with_summary:
        affected, few = settled_keys(bt.affected_keys(history, staged, slice_, spec))
        if few:
            own, others = (history.join(affected, k, how) for how in ("left_semi", "left_anti"))
            slice_ = slice_.join(affected, k, "left_semi")
    # The per-key state feeds both the history write and the summary: computed once.
    state = bt.key_state(own, staged, spec, key_slice=slice_, dedup_history=first)
    if with_summary:
        state = state.persist(StorageLevel.MEMORY_AND_DISK)
    pending = _write_batch(store, spec, own, staged, slice_, state, batch_ts, new_watermark, batch_id,
                           new_version_from, close_gap, others)
    # A folder of its own per attempt: a rerun never removes what an earlier one wrote.
    side = f"{store.root}/{target}/batches/{batch_id.replace(' ', 'T').replace(':', '')}/{uuid.uuid4().hex}"
    quarantine = cap.quarantine(captured, spec)
    quarantine.write.parquet(f"{side}/quarantine")
    if with_summary:
        bt.summary_of_state(state, captured, spec).write.parquet(f"{side}/summary")
        state.unpersist()
    if not commit:
        return BatchOutcome("written", history, pending, quarantine)
    store.commit(pending, version)
    store.deal_open(target, spec.keys)
    return BatchOutcome("applied", store.history(target), pending, quarantine)


def reconcile(store: HistoryStore, spec: LoadSpec, source: DataFrame, key_slice: DataFrame, initial_history: DataFrame,
              initial_control: DataFrame, batch_ts: _dt.datetime | str) -> DataFrame:
    """Repair the stored history of ``spec.target_table`` against the whole source; returns it as committed.

    The stored watermark stays as it is.  Running it again changes no row.
    """
    target = spec.target_table
    if missing := missing_columns(spec, source.schema, initial_history.schema):
        raise ValueError(f"{target}: mapped columns missing: {', '.join(missing)}")
    store.initialise(initial_control)
    version, row, first = store.version(), store.row(target), not store.committed(target)
    history = store.history(target, initial_history)
    rows, slice_ = cap.mapped(source, spec), cap.key_slice(key_slice, spec)
    state = reconcile_state(history, rows, slice_, spec, batch_ts, dedup_history=first)
    pending = _write_batch(store, spec, history, rows, slice_, state, batch_ts,
                           row["max_update_dt"] if row is not None else None, f"reconcile {batch_id_of(batch_ts)} {version}")
    store.commit(pending, version)
    store.deal_open(target, spec.keys)
    return store.history(target)


def add_mapped_columns(store: HistoryStore, spec: LoadSpec, source: DataFrame, initial_history: DataFrame,
                       initial_control: DataFrame) -> DataFrame:
    """Give the stored history of ``spec.target_table`` the mapped columns that it lacks; returns it as committed.

    A live open version takes the new values of its key's latest source row, whatever the watermark, so
    the next batch doesn't find every key changed.  All other versions hold null there, and closed segments
    that are committed already aren't rewritten.  Nothing is written if the source lacks a mapped column.
    """
    target, k = spec.target_table, list(spec.keys)
    history, first = store.history(target, initial_history), not store.committed(target)
    added = [c for c in spec.business if c not in history.columns]
    if missing := [m for m in missing_columns(spec, source.schema, history.schema) if m not in {f"history.{c}" for c in added}]:
        raise ValueError(f"{target}: mapped columns missing: {', '.join(missing)}")
    if not added:
        return history
    store.initialise(initial_control)
    version, row = store.version(), store.row(target)
    latest = (cap.mapped(source, spec).where(cap.complete_key(k)).groupBy(*k).agg(F.max(cap.staged_struct(spec)).alias("_s"))
              .select(*[F.col(c).alias(f"_of_{c}") for c in k], *[F.col(f"_s.{c}").alias(c) for c in added]))
    rows = distinct_versions(history) if first else history.where(is_open(spec))
    same_key = [F.col(c) == F.col(f"_of_{c}") for c in k]
    live = rows.where(is_live(spec)).join(latest, same_key, "left")
    others = rows.where(~F.coalesce(is_live(spec), F.lit(False))).withColumns(
        {c: F.lit(None).cast(latest.schema[c].dataType) for c in added})
    cols = list(spec.history_columns)
    pending = store.write_history(target, None, live.select(*cols).unionByName(others.select(*cols)), is_open(spec),
                                  row["max_update_dt"] if row is not None else None, f"columns {', '.join(added)}")
    store.commit(pending, version)
    return store.history(target)


def backdate(store: HistoryStore, spec: LoadSpec, changes: DataFrame) -> DataFrame:
    """Put ``changes`` into the committed history at their own times; returns it as committed.

    For changes that came after later ones were loaded.  They may touch closed versions anywhere, so the
    whole history is written anew.  The watermark stays as it is.
    """
    target, version = spec.target_table, store.version()
    row = store.row(target)
    rows = insert_changes(store.history(target), changes, spec)
    pending = store.write_history(target, None, rows, is_open(spec), row["max_update_dt"], f"backdated {version}", whole=True)
    store.commit(pending, version)
    return store.history(target)


def erase(store: HistoryStore, spec: LoadSpec, personal: tuple[str, ...], before: _dt.datetime | str,
          initial_history: DataFrame, initial_control: DataFrame) -> tuple[DataFrame, list[str]]:
    """Erase personal data of keys deleted before a time from every stored version (see
    :func:`tidemark.operators.retention.erase_deleted`); returns the history as committed.

    Earlier copies that ``store`` itself wrote are removed.  Also returns the folders of other writers
    that may still hold the data: the erasure is complete once those are gone too.  Run it while no other
    job uses the store.  The watermark stays as it is.
    """
    target = spec.target_table
    history = store.history(target, initial_history)
    store.initialise(initial_control)
    version, row = store.version(), store.row(target)
    pending = store.write_history(target, None, erase_deleted(history, spec, personal, before), is_open(spec),
                                  row["max_update_dt"] if row is not None else None, f"erased {version}", whole=True)
    store.commit(pending, version)
    return store.history(target), store.remove_unreferenced(target) + store.change_logs(target)


def load_snapshot(store: HistoryStore, table: str, snapshot: DataFrame, keys: list[str], taken: _dt.datetime) -> DataFrame:
    """Bring the history of ``table`` in line with a full snapshot taken at ``taken``; returns it as committed.

    For tables without change times: every column beside the keys is compared, what differs counts as
    changed when the snapshot was taken, and a key that the snapshot lacks as deleted then.  The columns
    are those of the snapshot.  Snapshots are taken in order of their time, each once: one that is not
    later than the last adds nothing.
    """
    pairs = lambda columns: tuple((c, c) for c in columns)
    spec = LoadSpec(table, table, pairs(keys), pairs([c for c in snapshot.columns if c not in keys]),
                    create_col="taken_dt", update_col="changed_dt").with_target_schema(snapshot.schema)
    at = ts(taken)
    source = snapshot.withColumns({"taken_dt": at, "changed_dt": F.lit(None).cast("timestamp_ntz")})
    empty = snapshot.limit(0).withColumns({spec.from_col: at, spec.to_col: at, spec.flag_col: F.lit("N")})
    control = snapshot.sparkSession.createDataFrame([], "table_name string, max_update_dt timestamp_ntz")
    row = store.row(table)
    if row is not None and row["max_update_dt"] is not None and row["max_update_dt"] >= taken:
        return store.history(table)
    return load_batch(store, spec, source, snapshot, empty, control, taken).history
