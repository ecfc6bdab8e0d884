"""End-to-end load jobs on a history store: incremental loads, reruns, restarts, the
current-state table, and the literal batch (plain key equality, creation-time starts)."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tidemark.functions.core import minus_seconds, sentinel, ts
from tidemark.operators import batch as bt
from tidemark.operators import capture as cap
from tidemark.operators.history import as_text, distinct_versions, is_live, is_open
from tidemark.plans.context import ACCOUNTS, BATCH_TS, HOLDINGS, EntityBatch
from tidemark.plans.pipeline import BatchOutcome, add_mapped_columns, backdate, erase, load_batch, reconcile
from tidemark.sources.store import HistoryStore, work_folder, write_snapshot
from tidemark.sources.tables import DELIVERIES, Inputs, read_table
from tidemark.spec import LoadSpec


def run_entity_batch(eb: EntityBatch, store: HistoryStore, batch_ts: _dt.datetime | str = BATCH_TS,
                     commit: bool = True, with_summary: bool = False,
                     source: DataFrame | None = None, keys_table: DataFrame | None = None,
                     history: DataFrame | None = None, control: DataFrame | None = None) -> BatchOutcome:
    """One committed batch of ``eb``'s target on ``store`` (inputs default to ``eb``'s tables).

    Nothing is written when a stored table lacks a mapped column: reading with the declared
    schema would fill it with nulls."""
    if missing := eb.missing_columns():
        raise ValueError(f"{eb.target}: mapped columns missing: {', '.join(missing)}")
    return load_batch(store, eb.spec,
                      source if source is not None else eb.source,
                      keys_table if keys_table is not None else eb.keys_table,
                      history if history is not None else eb.history,
                      control if control is not None else eb.inputs.load_control,
                      batch_ts, lookback=eb.lookback, commit=commit, with_summary=with_summary)


def incremental_load_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Account batch end to end: the history as written and committed."""
    eb = EntityBatch(spark, folder, ACCOUNTS)
    store = HistoryStore(spark, work_folder(spark, "accounts"))
    out = run_entity_batch(eb, store, with_summary=True)
    return as_text(out.history, eb.spec)


def incremental_load_holdings(spark: SparkSession, folder: str) -> DataFrame:
    """Holdings batch end to end (key pair matched as a pair): the history as committed."""
    eb = EntityBatch(spark, folder, HOLDINGS)
    store = HistoryStore(spark, work_folder(spark, "holdings"))
    out = run_entity_batch(eb, store)
    return as_text(out.history, eb.spec)


def history_full_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """The account history repaired against the whole source, with the changes that batches missed."""
    eb = EntityBatch(spark, folder, ACCOUNTS)
    if missing := eb.missing_columns():
        raise ValueError(f"{eb.target}: mapped columns missing: {', '.join(missing)}")
    store = HistoryStore(spark, work_folder(spark, "accounts-reconcile"))
    return as_text(reconcile(store, eb.spec, eb.source, eb.keys_table, eb.history, eb.inputs.load_control, BATCH_TS), eb.spec)


def load_with_new_column(spark: SparkSession, folder: str) -> DataFrame:
    """The account history after a batch that maps one more column, the source system of each account."""
    eb = EntityBatch(spark, folder, ACCOUNTS)
    spec = eb.spec.with_column("source_system", "src_system")
    source = read_table(spark, folder, spec.source_table, declared=False)  # a missing column must not read as null
    store = HistoryStore(spark, work_folder(spark, "accounts-new-column"))
    history = add_mapped_columns(store, spec, source, eb.history, eb.inputs.load_control)
    return as_text(load_batch(store, spec, source, eb.keys_table, history, eb.inputs.load_control, BATCH_TS).history, spec)


def history_backdated_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The account history after a batch, with the delivered changes put in at their own times."""
    eb = EntityBatch(spark, folder, ACCOUNTS)
    store = HistoryStore(spark, work_folder(spark, "accounts-backdated"))
    run_entity_batch(eb, store)
    changes = [getattr(eb.inputs, name) for name in DELIVERIES]
    return as_text(backdate(store, eb.spec, reduce(DataFrame.unionByName, changes)), eb.spec)


#: What tells who held an account, and how long it is kept after the account was deleted.
PERSONAL = ("holder_name", "email", "notes")
KEPT_UNTIL = "2021-07-02 00:00:00"  # five years before the batch time


def erase_deleted_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """The account history without the personal data of accounts deleted more than five years ago."""
    eb = EntityBatch(spark, folder, ACCOUNTS)
    store = HistoryStore(spark, work_folder(spark, "accounts-erased"))
    history, left = erase(store, eb.spec, PERSONAL, KEPT_UNTIL, eb.history, eb.inputs.load_control)
    if left:
        raise RuntimeError(f"erased data may remain in {', '.join(left)}")
    return as_text(history, eb.spec)


def load_all_mapped_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Load every history table that the mapping names, and tell how each one stands afterwards.

    One row per table named in the mapping or the control table: ``status`` is 'loaded', 'failed' (its
    source, key slice, history or a mapped column doesn't exist; nothing of it changes) or 'unmapped'.
    """
    inputs = Inputs(spark, folder)
    store = HistoryStore(spark, work_folder(spark, "all-tables"))
    store.initialise(inputs.load_control)
    targets = sorted(r[0] for r in inputs.load_mapping.select("target_table").distinct().collect())
    rows = []
    for target in targets:
        eb = EntityBatch(spark, folder, target, inputs=inputs)
        if not eb.loadable():
            rows.append((target, "failed", None, None))
            continue
        history = run_entity_batch(eb, store).history
        rows.append((target, "loaded", *history.agg(F.count("*"), F.count(F.when(is_live(eb.spec), 1))).first()))
    names = [r["table_name"] for r in store.watermarks().collect()]
    rows += [(name, "unmapped", None, None) for name in names if name not in targets]
    report = spark.createDataFrame(rows, "table_name string, status string, versions long, live long")
    return report.join(store.watermarks(), "table_name", "left")


#: Value of each position: a history of columns computed from several source columns, with its own
#: names for the technical ones.
VALUATIONS = LoadSpec(
    "valuation_history", "holding_source",
    key_pairs=(("book_id", "book_id"), ("instrument_id", "instrument_id")),
    business_pairs=(("currency", "upper(trim(ccy))"), ("position_value", "qty * avg_cost")),
    from_col="valid_from", to_col="valid_to", flag_col="removed")


_ATTEMPTS = StructType([StructField("attempt", IntegerType()), StructField("outcome", StringType()),
                        StructField("history_rows", LongType())])


def batch_rerun_refused(spark: SparkSession, folder: str) -> DataFrame:
    """The same account batch submitted twice: applied once, then refused by its batch id."""
    eb = EntityBatch(spark, folder, ACCOUNTS)
    store = HistoryStore(spark, work_folder(spark, "accounts-rerun"))
    rows = []
    for attempt in (1, 2):
        out = run_entity_batch(eb, store)
        rows.append((attempt, out.outcome, out.history.count()))
    return spark.createDataFrame(rows, _ATTEMPTS)


def restart_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """An account batch stopped between its history write and its commit, then rerun.

    The stopped attempt's folders stay unreferenced: readers keep the old history and the
    rerun starts from the unadvanced watermark, so the result equals one clean run.
    """
    eb = EntityBatch(spark, folder, ACCOUNTS)
    store = HistoryStore(spark, work_folder(spark, "accounts-restart"))
    run_entity_batch(eb, store, commit=False)
    if store.committed(eb.spec.target_table):
        raise RuntimeError("a stopped batch must not publish its history")
    out = run_entity_batch(eb, store)
    return as_text(out.history, eb.spec)


def current_snapshot_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Current-state accounts kept in step with a batch: upsert new live versions, delete
    tombstoned keys.  The merge touches only keys the batch changed."""
    eb = EntityBatch(spark, folder, ACCOUNTS)
    spec = eb.spec
    k = list(spec.keys)
    h = distinct_versions(eb.history)
    # Current table before the batch: keys with exactly one open version, live.
    open_state = bt.key_state(h.where(is_open(spec)), None, spec, dedup_history=False)
    current = open_state.where(bt.open_is_live(spec)).select(
        *k, *[F.col(f"t.{c}").alias(c) for c in spec.business])
    path = work_folder(spark, "current-accounts")
    current = write_snapshot(current, path)

    state = eb.state(with_slice=True)
    rows = bt.batch_rows(state, spec, BATCH_TS)
    changes = rows.where(F.col("kind").isin("new", "tombstone") & (F.col(spec.to_col) == sentinel()))
    upserts = changes.where(F.col("kind") == "new").select(*k, *spec.business)
    deletes = changes.where(F.col("kind") == "tombstone").select(*k)
    touched = upserts.select(*k).unionByName(deletes)
    merged = current.join(touched, k, "left_anti").unionByName(upserts)
    return write_snapshot(merged, path)


def backfill_monthly_replay(spark: SparkSession, folder: str) -> DataFrame:
    """The account history rebuilt from nothing by monthly batches up to the batch time.

    Batches run on the first day of each month from February 2015 to July 2026, then at
    the batch time; each month's key slice is the accounts first seen before it, the last
    one is the key table.  Computed in one pass (see :mod:`tidemark.operators.replay`).
    """
    from tidemark.operators.replay import month_starts, replay

    eb = EntityBatch(spark, folder, ACCOUNTS)
    times = month_starts(_dt.datetime(2015, 2, 1), _dt.datetime(2026, 7, 1)) + [
        _dt.datetime.fromisoformat(BATCH_TS)]
    return as_text(replay(eb.source, eb.key_slice, eb.spec, times), eb.spec)


# The literal batch ------------------------------------------------------------------

def null_key_rows_literal(captured: DataFrame, spec, batch_ts) -> DataFrame:
    """What plain key equality does to captured rows with a null key: each row is
    inserted (no history row ever equals it), then tombstoned (no slice key equals it)."""
    b = ts(batch_ts)
    bad = cap.mapped(captured, spec).where(cap.incomplete_key(spec.keys))
    start = F.coalesce(F.col(spec.create_col), F.col(spec.update_col))
    closed = bad.select(*spec.mapped, start.alias(spec.from_col), minus_seconds(b).alias(spec.to_col),
                        F.lit("N").alias(spec.flag_col))
    tomb = bad.select(*spec.mapped, b.alias(spec.from_col), sentinel().alias(spec.to_col),
                      F.lit("Y").alias(spec.flag_col))
    return closed.unionByName(tomb)


def null_key_literal_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows a literal batch adds for captured accounts with a null key."""
    eb = EntityBatch(spark, folder, ACCOUNTS)
    return as_text(null_key_rows_literal(eb.captured, eb.spec, BATCH_TS), eb.spec)


def scd2_apply_batch_literal(spark: SparkSession, folder: str) -> DataFrame:
    """The account batch with literal semantics: new versions of changed keys start at the
    creation time and null keys are matched by plain equality.  (With a one-column key,
    matching by key text equals matching by value.)"""
    eb = EntityBatch(spark, folder, ACCOUNTS)
    spec = eb.spec
    hist = bt.apply_batch(eb.history, eb.mapped, eb.key_slice, spec, BATCH_TS, bt.CREATE)
    return as_text(hist.unionByName(null_key_rows_literal(eb.captured, spec, BATCH_TS)), spec)
