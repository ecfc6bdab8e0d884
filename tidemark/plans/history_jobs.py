"""Jobs over a stored history: current snapshots, point-in-time views, change events,
version shapes, invariant checks, compaction and repair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import in_force
from tidemark.operators import versions as vs
from tidemark.operators.capture import capture
from tidemark.operators.history import as_of, as_text, distinct_versions, is_live, live_versions, open_versions
from tidemark.plans.batch_jobs import batch_history
from tidemark.plans.context import ACCOUNTS, BATCH_TS, HOLDINGS, EntityBatch
from tidemark.sources.store import shared_folder, write_snapshot
from tidemark.sources.tables import DELIVERIES, read_table

AS_OF = "2025-01-01 00:00:00"
PERIOD_START = "2026-01-01 00:00:00"
PERIOD_END = "2026-07-01 00:00:00"
FIRST_MONTH, LAST_MONTH = "2015-02-01", "2026-07-01"
#: Account of user 0; the accounts of the other users follow.
FIRST_ACCOUNT = 100_000_000


def current_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Open versions of the account history, live or tombstone, rows as stored."""
    eb = EntityBatch(spark, folder, ACCOUNTS)
    return as_text(open_versions(eb.history, eb.spec), eb.spec)


def current_live(spark: SparkSession, folder: str) -> DataFrame:
    """Live current accounts, written as a snapshot table that replaces the previous one.

    Consumers read it with ``read_snapshot`` from ``snapshots/current_live`` in the shared folder."""
    eb = EntityBatch(spark, folder, ACCOUNTS)
    spec = eb.spec
    rows = live_versions(eb.history, spec).select(*spec.mapped, spec.from_col)
    return write_snapshot(rows, f"{shared_folder(spark).rstrip('/')}/snapshots/current_live")


def current_live_holdings(spark: SparkSession, folder: str) -> DataFrame:
    """Live current holdings: open, not tombstoned, exact repeats once."""
    eb = EntityBatch(spark, folder, HOLDINGS)
    return as_text(distinct_versions(eb.history).where(is_live(eb.spec)), eb.spec)


def positions_by_book(spark: SparkSession, folder: str) -> DataFrame:
    """Live quantity and cost per book and currency (currency trimmed and upper-cased)."""
    eb = EntityBatch(spark, folder, HOLDINGS)
    live = distinct_versions(eb.history).where(is_live(eb.spec))
    both = F.col("quantity").isNotNull() & F.col("avg_cost").isNotNull()
    return live.groupBy("book_id", F.upper(F.trim(F.col("currency"))).alias("currency")).agg(
        F.count(F.lit(1)).alias("positions"),
        F.sum("quantity").alias("quantity"),
        F.sum(F.when(both, F.col("quantity") * F.col("avg_cost"))).alias("cost"),
    )


def history_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Account versions live at a moment (exact repeats once)."""
    eb = EntityBatch(spark, folder, ACCOUNTS)
    return as_text(as_of(distinct_versions(eb.history), eb.spec, AS_OF), eb.spec)


def history_as_of_holdings(spark: SparkSession, folder: str) -> DataFrame:
    """Holding versions live at a moment (exact repeats once)."""
    eb = EntityBatch(spark, folder, HOLDINGS)
    return as_text(as_of(distinct_versions(eb.history), eb.spec, AS_OF), eb.spec)


def history_diff_two_times(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts added, removed or changed between two moments."""
    eb = EntityBatch(spark, folder, ACCOUNTS)
    return vs.diff_two_times(eb.history, eb.spec, PERIOD_START, PERIOD_END)


def history_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Insert, update, delete and revive events of versions opened within a period."""
    eb = EntityBatch(spark, folder, ACCOUNTS)
    return vs.change_feed(eb.history, eb.spec, PERIOD_START, PERIOD_END)


def history_change_feed_holdings(spark: SparkSession, folder: str) -> DataFrame:
    """Insert, update, delete and revive events of holding versions opened within a period.

    A holding is the pair (book, instrument); its versions are ordered as one sequence per
    pair, so a book with very many instruments or a pair with a long history still spreads
    over many tasks.
    """
    eb = EntityBatch(spark, folder, HOLDINGS)
    return vs.change_feed(eb.history, eb.spec, PERIOD_START, PERIOD_END)


def history_invariants_per_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of the account history's invariants after each delivered change file."""
    eb = EntityBatch(spark, folder, ACCOUNTS)
    captured = [capture(getattr(eb.inputs, name), eb.watermark) for name in DELIVERIES]
    return vs.invariants_by_delivery(eb.history, captured, eb.spec)


def monthly_change_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Account versions opened per month and event kind."""
    eb = EntityBatch(spark, folder, ACCOUNTS)
    return vs.monthly_volume(eb.history, eb.spec)


def version_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per account: versions, open versions, tombstones, revivals, first and last start, live."""
    eb = EntityBatch(spark, folder, ACCOUNTS)
    return vs.version_counts(eb.history, eb.spec)


def history_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Account history with touching versions of equal values merged."""
    eb = EntityBatch(spark, folder, ACCOUNTS)
    return as_text(vs.compact(eb.history, eb.spec), eb.spec)


def history_repair_open_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Account history with one open version per key again."""
    eb = EntityBatch(spark, folder, ACCOUNTS)
    return as_text(vs.repair_open_versions(eb.history, eb.spec), eb.spec)


def history_invariants(spark: SparkSession, folder: str) -> DataFrame:
    """Invariant violations of the account history, one row per kind."""
    eb = EntityBatch(spark, folder, ACCOUNTS)
    return vs.invariants(eb.history, eb.spec)


def history_invariants_holdings(spark: SparkSession, folder: str) -> DataFrame:
    """Invariant violations of the holding history, one row per kind."""
    eb = EntityBatch(spark, folder, HOLDINGS)
    return vs.invariants(eb.history, eb.spec)


def history_invariants_after_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Invariant violations of the account history a batch produces."""
    eb = EntityBatch(spark, folder, ACCOUNTS)
    return vs.invariants(batch_history(eb, batch_ts=BATCH_TS), eb.spec)


def history_invariants_holdings_after_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Invariant violations of the holding history a batch produces."""
    eb = EntityBatch(spark, folder, HOLDINGS)
    return vs.invariants(batch_history(eb, batch_ts=BATCH_TS), eb.spec)


def monthly_branch_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Live accounts and their total credit limit per branch at the start of every month."""
    eb = EntityBatch(spark, folder, ACCOUNTS)
    live = in_force.at_month_starts(eb.history, eb.spec, FIRST_MONTH, LAST_MONTH, ["branch_code", "credit_limit"])
    return live.groupBy("month", "branch_code").agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("credit_limit").alias("credit_limit"))


def events_with_account_version(spark: SparkSession, folder: str) -> DataFrame:
    """Every event with the attributes that its user's account had at the time of the event."""
    eb = EntityBatch(spark, folder, ACCOUNTS)
    events = read_table(spark, folder, "events").select(
        "event_id", F.col("ts").cast("timestamp_ntz").alias("ts"), "value",
        (F.col("user_id") + FIRST_ACCOUNT).cast("long").alias("account_id"))
    return in_force.with_version(events, eb.history, eb.spec, "ts", ["branch_code", "status", "tier", "credit_limit"])
