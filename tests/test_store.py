"""Commit protocol of the history store: nothing is visible before the commit, a batch
id is applied once, later batches append closed segments and replace the open set."""

import datetime as dt
import os
import tempfile
from concurrent.futures import ThreadPoolExecutor
from threading import Barrier

import pytest

from tidemark.operators import batch as bt
from tidemark.plans.context import ACCOUNTS, EntityBatch
from tidemark.plans.load_jobs import run_entity_batch
from tidemark.plans.pipeline import load_batch, reconcile
from tidemark.sources.store import HistoryStore, Pending, create_new, read_snapshot, work_folder, write_snapshot
from tests.test_batch_rules import HIST, SLICE, SPEC, history, key_slice

SOURCE = "k long, v string, x double, create_dt timestamp_ntz, update_dt timestamp_ntz"
CONTROL = "table_name string, max_update_dt timestamp_ntz"


def _rows(df):
    return sorted((tuple("NaN" if isinstance(v, float) and v != v else v for v in r) for r in df.collect()),
                  key=str)


def test_commit_protocol(spark):
    root = tempfile.mkdtemp(prefix="store-", dir=spark.sparkContext.getCheckpointDir().replace("file:", ""))
    store = HistoryStore(spark, os.path.join(root, "s"))
    h = spark.createDataFrame(history, HIST)
    control = spark.createDataFrame([("t", dt.datetime(2026, 6, 1))], CONTROL)
    src1 = spark.createDataFrame([(1, "n", 2.0, dt.datetime(2026, 6, 1), dt.datetime(2026, 6, 5)),
                                  (8, "b", 1.0, dt.datetime(2026, 6, 1), dt.datetime(2026, 6, 6)),
                                  (99, "old", 1.0, dt.datetime(2026, 5, 1), None)], SOURCE)
    keys = spark.createDataFrame(key_slice, SLICE)
    b1, b2 = dt.datetime(2026, 7, 2), dt.datetime(2026, 7, 3)

    stopped = load_batch(store, SPEC, src1, keys, h, control, b1, commit=False)
    assert stopped.outcome == "written"
    assert not store.committed("t")
    assert _rows(store.history("t", h)) == _rows(h)

    first = load_batch(store, SPEC, src1, keys, h, control, b1)
    assert first.outcome == "applied"
    staged1 = src1.where("create_dt > timestamp_ntz'2026-06-01 00:00:00' or update_dt > timestamp_ntz'2026-06-01 00:00:00'")
    want1 = bt.apply_batch(h, staged1.where("update_dt is not null"), keys, SPEC, b1)
    assert _rows(first.history) == _rows(want1)
    assert store.row("t")["max_update_dt"] == dt.datetime(2026, 6, 6)

    again = load_batch(store, SPEC, src1, keys, h, control, b1)
    assert again.outcome == "refused"
    assert _rows(again.history) == _rows(first.history)

    src2 = spark.createDataFrame([(8, "c", 1.0, dt.datetime(2026, 6, 1), dt.datetime(2026, 6, 20))], SOURCE)
    second = load_batch(store, SPEC, src2, keys, h, control, b2)
    want2 = bt.apply_batch(want1, src2, keys, SPEC, b2, dedup_history=False)
    assert _rows(second.history) == _rows(want2)
    row = store.row("t")
    assert len(row["closed_paths"]) == 2 and row["applied_batches"] == ["2026-07-02 00:00:00",
                                                                       "2026-07-03 00:00:00"]


def test_a_batch_groups_only_versions_that_it_may_change(spark, monkeypatch):
    h, control = spark.createDataFrame(history + history[:2], HIST), spark.createDataFrame([("t", dt.datetime(2026, 6, 1))], CONTROL)
    src = spark.createDataFrame([(8, "b", 1.0, dt.datetime(2026, 6, 1), dt.datetime(2026, 6, 6))], SOURCE)
    keys = h.select("k").where("k <> 4").union(src.select("k"))  # key 4 was deleted
    grouped, key_state = [], bt.key_state
    monkeypatch.setattr(bt, "key_state", lambda rows, *args, **kw: grouped.append(rows) or key_state(rows, *args, **kw))
    few = load_batch(HistoryStore(spark, work_folder(spark, "few")), SPEC, src, keys, h, control, "2026-07-02 00:00:00").history
    assert {r["k"] for r in grouped[0].select("k").collect()} == {4, 8}
    monkeypatch.setattr("tidemark.operators.history.FEW", 0)
    many = load_batch(HistoryStore(spark, work_folder(spark, "many")), SPEC, src, keys, h, control, "2026-07-02 00:00:00").history
    assert _rows(few) == _rows(many) == _rows(bt.apply_batch(h, src, keys, SPEC, "2026-07-02 00:00:00"))


def test_missing_mapped_column_writes_nothing(spark):
    root = tempfile.mkdtemp(prefix="store-", dir=spark.sparkContext.getCheckpointDir().replace("file:", ""))
    store = HistoryStore(spark, os.path.join(root, "s"))
    h = spark.createDataFrame(history, HIST)
    control = spark.createDataFrame([("t", dt.datetime(2026, 6, 1))], CONTROL)
    src = spark.createDataFrame([(1, 2.0, dt.datetime(2026, 6, 1), None)],
                                "k long, x double, create_dt timestamp_ntz, update_dt timestamp_ntz")
    keys = spark.createDataFrame(key_slice, SLICE)
    try:
        load_batch(store, SPEC, src, keys, h, control, dt.datetime(2026, 7, 2))
    except ValueError as e:
        assert "source.v" in str(e)
    else:
        raise AssertionError("a source without a mapped column must be refused")
    assert store.version() == -1


def test_version_without_an_end_survives_a_commit(spark):
    root = tempfile.mkdtemp(prefix="store-", dir=spark.sparkContext.getCheckpointDir().replace("file:", ""))
    store = HistoryStore(spark, os.path.join(root, "s"))
    control = spark.createDataFrame([("t", dt.datetime(2026, 6, 1))], CONTROL)
    h = spark.createDataFrame([(1, "a", -0.0, dt.datetime(2020, 1, 1), None, "N"),
                               (2, "b", -0.0, dt.datetime(2020, 1, 1), dt.datetime(9999, 12, 31), "N")], HIST)
    nothing = spark.createDataFrame([], SOURCE)
    keys = spark.createDataFrame([(1,), (2,)], SLICE)
    out = load_batch(store, SPEC, nothing, keys, h, control, dt.datetime(2026, 7, 2))
    assert _rows(out.history) == _rows(h)
    assert [str(r["x"]) for r in out.history.collect()] == ["-0.0", "-0.0"]  # stored values, not their equals


def test_snapshot_is_replaced_for_readers_of_its_place(spark):
    place = tempfile.mkdtemp(prefix="snapshot-", dir=spark.sparkContext.getCheckpointDir().replace("file:", ""))
    first = write_snapshot(spark.range(3), place)
    write_snapshot(spark.range(5), place)
    assert read_snapshot(spark, place).count() == 5
    assert first.count() == 3  # a job that still reads the earlier one is not disturbed


@pytest.mark.parametrize("table, column", [("acct_source", "remarks"), ("acct_history", "notes")])
def test_load_refuses_a_stored_table_without_a_mapped_column(spark, sf0001, table, column):
    folder = tempfile.mkdtemp(prefix="inputs-", dir=spark.sparkContext.getCheckpointDir().replace("file:", ""))
    for name in ("acct_source", "acct_history", "acct_keys", "load_control", "load_mapping"):
        path = os.path.join(sf0001, f"{name}.parquet")
        if name == table:
            spark.read.parquet(path).drop(column).write.parquet(os.path.join(folder, f"{name}.parquet"))
        else:
            os.symlink(path, os.path.join(folder, f"{name}.parquet"))
    store = HistoryStore(spark, os.path.join(folder, "store"))
    with pytest.raises(ValueError, match=column):
        run_entity_batch(EntityBatch(spark, folder, ACCOUNTS), store)
    assert store.version() == -1 and not os.path.exists(store.root)


def test_one_of_two_simultaneous_writers_commits(spark):
    store = HistoryStore(spark, work_folder(spark, "race"))
    store.initialise(spark.createDataFrame([("t", None), ("other", dt.datetime(2026, 6, 1))], CONTROL))
    for turn in range(4):
        version, together = store.version(), Barrier(2)

        def commit(writer):
            together.wait()
            try:
                return store.commit(Pending("t", f"open-{writer}", None, None, f"{turn}-{writer}"), version)
            except RuntimeError as e:
                return str(e)

        with ThreadPoolExecutor(2) as pool:
            said = list(pool.map(commit, "ab"))
        winner = said.index(version + 1)
        assert "another writer committed" in said[1 - winner]
        assert sorted(r["table_name"] for r in store.control().collect()) == ["other", "t"]
        assert store.row("t")["applied_batches"][turn:] == [f"{turn}-{'ab'[winner]}"]


def test_a_file_is_created_once(spark):
    path = f"{work_folder(spark, 'once')}/v=0"
    assert create_new(spark, path, "first") and not create_new(spark, path, "second")
    assert [r["value"] for r in spark.read.text(path).collect()] == ["first"]


def test_a_writer_that_died_in_its_commit_blocks_no_other(spark):
    store = HistoryStore(spark, work_folder(spark, "died"))
    store.initialise(spark.createDataFrame([("t", None)], CONTROL))
    control = store.control_root.removeprefix("file:")
    open(f"{control}/_draft-of-a-dead-writer", "w").close()  # made, never filled or named
    assert store.commit(Pending("t", "open", None, None, "next"), 0) == 1 and store.row("t")["open_path"] == "open"


def test_reconcile_twice_changes_nothing_and_keeps_the_watermark(spark, odd):
    eb = EntityBatch(spark, odd, ACCOUNTS)
    store = HistoryStore(spark, work_folder(spark, "reconcile"))
    args = (store, eb.spec, eb.source, eb.keys_table, eb.history, eb.inputs.load_control)
    once = _rows(reconcile(*args, "2026-07-02 00:00:00"))
    assert _rows(reconcile(*args, "2026-07-03 00:00:00")) == once
    assert _rows(store.watermarks()) == _rows(eb.inputs.load_control)


def test_maintenance_leaves_folders_of_other_writers(spark):
    store = HistoryStore(spark, work_folder(spark, "others"))
    h = spark.createDataFrame(history, HIST)
    control = spark.createDataFrame([("t", None)], CONTROL)
    src = spark.createDataFrame([(8, "b", 1.0, dt.datetime(2026, 6, 1), None)], SOURCE)
    keys = spark.createDataFrame(key_slice, SLICE)
    load_batch(store, SPEC, src, keys, h, control, dt.datetime(2026, 7, 2))
    other = HistoryStore(spark, store.root)
    stopped = load_batch(other, SPEC, src, keys, h, control, dt.datetime(2026, 7, 3), commit=False).pending
    assert store.remove_unreferenced("t") == [stopped.open_path.rsplit("/", 1)[0]]
    assert other.remove_unreferenced("t") == [] and _rows(store.history("t"))
