"""Each job with reference SQL beside it equals that SQL run by DuckDB on the same tables,
as a multiset of rows, on the scale-0.01 tables and on the small tables with odd rows."""

import os

import pytest

from tidemark.plans import batch_jobs, control_jobs, history_jobs, load_jobs
from tests.oracle import assert_same

SQL_DIR = os.path.join(os.path.dirname(__file__), "..", "tidemark", "plans", "sql")

JOBS = {
    "scd2_apply_batch": batch_jobs.scd2_apply_batch,
    "scd2_apply_batch_holdings": batch_jobs.scd2_apply_batch_holdings,
    "scd2_apply_batch_create_dt": batch_jobs.scd2_apply_batch_create_dt,
    "scd2_apply_batch_lookback": batch_jobs.scd2_apply_batch_lookback,
    "scd2_classify_keys": batch_jobs.scd2_classify_keys,
    "batch_summary": batch_jobs.batch_summary,
    "capture_incremental": batch_jobs.capture_incremental,
    "capture_incremental_holdings": batch_jobs.capture_incremental_holdings,
    "capture_key_slice": batch_jobs.capture_key_slice,
    "current_versions": history_jobs.current_versions,
    "current_live": history_jobs.current_live,
    "current_live_holdings": history_jobs.current_live_holdings,
    "history_as_of": history_jobs.history_as_of,
    "history_as_of_holdings": history_jobs.history_as_of_holdings,
    "holding_change_detect": batch_jobs.holding_change_detect,
    "null_key_literal_rows": load_jobs.null_key_literal_rows,
    "scd2_apply_batch_literal": load_jobs.scd2_apply_batch_literal,
    "capture_with_lookback": batch_jobs.capture_with_lookback,
    "stage_mapped": batch_jobs.stage_mapped,
    "stage_mapped_holdings": batch_jobs.stage_mapped_holdings,
    "change_detect": batch_jobs.change_detect,
    "change_column_counts": batch_jobs.change_column_counts,
    "scd2_inserts": batch_jobs.scd2_inserts,
    "scd2_update_versions": batch_jobs.scd2_update_versions,
    "scd2_update_versions_create_dt": batch_jobs.scd2_update_versions_create_dt,
    "scd2_update_closes": batch_jobs.scd2_update_closes,
    "scd2_resurrections": batch_jobs.scd2_resurrections,
    "scd2_unchanged": batch_jobs.scd2_unchanged,
    "scd2_insert_then_delete": batch_jobs.scd2_insert_then_delete,
    "scd2_tombstones": batch_jobs.scd2_tombstones,
    "holding_tombstones": batch_jobs.holding_tombstones,
    "scd2_delete_closes": batch_jobs.scd2_delete_closes,
    "scd2_delete_closes_concat": batch_jobs.scd2_delete_closes_concat,
    "concat_key_collisions": batch_jobs.concat_key_collisions,
    "concat_close_collateral": batch_jobs.concat_close_collateral,
    "incremental_load_accounts": load_jobs.incremental_load_accounts,
    "current_snapshot_merge": load_jobs.current_snapshot_merge,
    "load_with_new_column": load_jobs.load_with_new_column,
    "erase_deleted_accounts": load_jobs.erase_deleted_accounts,
    "history_full_reconcile": load_jobs.history_full_reconcile,
    "watermark_read": control_jobs.watermark_read,
    "watermark_register": control_jobs.watermark_register,
    "watermark_advance": control_jobs.watermark_advance,
    "watermark_orphans": control_jobs.watermark_orphans,
    "history_change_feed": history_jobs.history_change_feed,
    "history_change_feed_holdings": history_jobs.history_change_feed_holdings,
    "monthly_change_volume": history_jobs.monthly_change_volume,
    "version_counts": history_jobs.version_counts,
    "history_invariants": history_jobs.history_invariants,
    "history_invariants_holdings": history_jobs.history_invariants_holdings,
    "history_compaction": history_jobs.history_compaction,
    "history_repair_open_versions": history_jobs.history_repair_open_versions,
    "history_diff_two_times": history_jobs.history_diff_two_times,
    "monthly_branch_exposure": history_jobs.monthly_branch_exposure,
    "events_with_account_version": history_jobs.events_with_account_version,
    "positions_by_book": history_jobs.positions_by_book,
}

# Jobs whose result equals another job's reference SQL.
SAME_SQL = {
    "incremental_load_accounts": "scd2_apply_batch",
    "incremental_load_holdings": "scd2_apply_batch_holdings",
    "restart_after_stop": "scd2_apply_batch",
}
JOBS.update({
    "incremental_load_holdings": load_jobs.incremental_load_holdings,
    "restart_after_stop": load_jobs.restart_after_stop,
})

WITH_SQL = sorted(n for n in JOBS if os.path.exists(os.path.join(SQL_DIR, f"{SAME_SQL.get(n, n)}.sql")))


def _sql(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{SAME_SQL.get(name, name)}.sql")) as f:
        return f.read()


@pytest.mark.parametrize("name", WITH_SQL)
def test_equals_sql_at_scale(spark, sf001, name):
    assert_same(JOBS[name](spark, sf001), _sql(name), sf001)


@pytest.mark.parametrize("name", WITH_SQL)
def test_equals_sql_on_odd_rows(spark, odd, name):
    assert_same(JOBS[name](spark, odd), _sql(name), odd)
