"""An open set in key buckets gives the same history as one written whole, and a batch rewrites only
the buckets of the keys it changes."""

import datetime as dt
import os

from tidemark.operators import batch as bt
from tidemark.plans.context import ACCOUNTS, EntityBatch
from tidemark.plans.pipeline import load_batch, reconcile
from tidemark.sources.store import HistoryStore, work_folder
from tests.test_batch_rules import END, HIST, SLICE, SPEC, T0, history, key_slice
from tests.test_store import CONTROL, SOURCE, _rows


def _store(spark, name):
    return HistoryStore(spark, work_folder(spark, name), bucket_bytes=2000)


def test_a_batch_on_one_key_rewrites_one_bucket(spark):
    store = _store(spark, "buckets")
    rows = history + [(None, "no key", -0.0, T0, END, "N"), (30, "a", -0.0, T0, END, "N")]
    h, control = spark.createDataFrame(rows, HIST), spark.createDataFrame([("t", dt.datetime(2026, 6, 1))], CONTROL)
    keys = spark.createDataFrame(key_slice + [(30,)], SLICE)
    nothing = spark.createDataFrame([], SOURCE)
    want = load_batch(store, SPEC, nothing, keys, h, control, dt.datetime(2026, 7, 2)).history
    assert store.dealt("t") and len(store.row("t")["open_buckets"]) > 2
    assert _rows(want) == _rows(bt.apply_batch(h, nothing, keys, SPEC, dt.datetime(2026, 7, 2)))

    for day, changed in ((3, 8), (4, 8), (5, 77)):  # a changed key, the same again, a new key
        before = store.row("t")["open_buckets"]
        src = spark.createDataFrame([(changed, f"day {day}", 1.0, dt.datetime(2026, 6, 1), dt.datetime(2026, 7, day))], SOURCE)
        keys, at = keys.union(src.select("k")), dt.datetime(2026, 7, day, 12)
        want = spark.createDataFrame(bt.apply_batch(want, src, keys, SPEC, at, dedup_history=False).collect(), HIST)
        got = load_batch(store, SPEC, src, keys, h, control, at).history
        assert _rows(got) == _rows(want)
        assert sum(a != b for a, b in zip(before, store.row("t")["open_buckets"], strict=True)) == 1
    assert [str(r["x"]) for r in got.where("k = 30 or k is null").collect()] == ["-0.0", "-0.0"]

    before = store.row("t")["open_buckets"]  # a batch without changes
    again = load_batch(store, SPEC, nothing, keys, h, control, dt.datetime(2026, 7, 6))
    assert _rows(again.history) == _rows(want) and store.row("t")["open_buckets"] == before

    gone = keys.where("k <> 77")  # a key that left the source
    got = load_batch(store, SPEC, nothing, gone, h, control, dt.datetime(2026, 7, 7)).history
    assert _rows(got) == _rows(bt.apply_batch(want, nothing, gone, SPEC, dt.datetime(2026, 7, 7), dedup_history=False))

    kept = _rows(got)
    store.merge_closed("t")
    assert store.remove_unreferenced("t") == [] and _rows(store.history("t")) == kept
    read = {p for p in store.row("t")["open_buckets"] if p}
    root = f"{store.root}/t".removeprefix("file:")
    on_disk = {os.path.join(d, n) for d, names, _ in os.walk(root) for n in names if n.startswith("_bucket=")}
    assert on_disk == {p.removeprefix("file:") for p in read}  # replaced buckets are gone


def test_buckets_are_dealt_anew_when_they_have_grown(spark):
    store = _store(spark, "grown")
    control = spark.createDataFrame([("t", None)], CONTROL)
    keys = spark.createDataFrame(key_slice, SLICE)
    load_batch(store, SPEC, spark.createDataFrame([], SOURCE), keys, spark.createDataFrame(history, HIST), control, "2026-07-02 00:00:00")
    few = len(store.row("t")["open_buckets"])
    many = spark.range(100, 20_000).selectExpr("id as k", "sha2(string(id), 256) as v", "1D as x",
                                               "timestamp_ntz'2026-07-02 10:00:00' as create_dt", "cast(null as timestamp_ntz) as update_dt")
    got = load_batch(store, SPEC, many, keys.union(many.select("k")), spark.createDataFrame(history, HIST), control, "2026-07-03 00:00:00")
    assert len(store.row("t")["open_buckets"]) > 2 * few
    assert got.history.where("k >= 100").count() == store.history("t").where("k >= 100").distinct().count() == 19_900


def test_buckets_change_no_row_of_loads_and_reconciles(spark, odd):
    eb = EntityBatch(spark, odd, ACCOUNTS)
    results = []
    for store in (HistoryStore(spark, work_folder(spark, "whole")), HistoryStore(spark, work_folder(spark, "dealt"), 20_000)):
        args = (store, eb.spec, eb.source, eb.keys_table, eb.history, eb.inputs.load_control)
        load_batch(*args, "2026-07-02 00:00:00")
        load_batch(store, eb.spec, eb.inputs.acct_changes_1, *args[3:], "2026-07-03 00:00:00", since=dt.datetime(2000, 1, 1))
        results.append((store.dealt(ACCOUNTS), _rows(reconcile(*args, "2026-07-04 00:00:00"))))
    assert [dealt for dealt, _ in results] == [False, True]
    assert results[0][1] == results[1][1]
