"""Streaming capture and apply over arriving files: each row once across restarts, micro-batches in order."""

import datetime as _dt
import glob
import os
import shutil
import tempfile
from collections import Counter, defaultdict

import pytest

from pyspark.sql import functions as F

from tidemark.operators.capture import capture
from tidemark.operators.history import as_text
from tidemark.plans.context import ACCOUNTS, EntityBatch
from tidemark.sources.store import HistoryStore
from tidemark.sources.tables import DELIVERIES, SCHEMAS, read_table
from tidemark.streaming import jobs
from tidemark.streaming.jobs import apply_stream, capture_stream, withdraw_delivered_file


def _write_single_file(df, path):
    tmp = tempfile.mkdtemp(prefix="part-", dir=os.path.dirname(path))
    df.coalesce(1).write.mode("overwrite").parquet(tmp + "/d")
    shutil.copy(glob.glob(tmp + "/d/part-*.parquet")[0], path)


def test_capture_survives_restart_with_new_files(spark, sf0001):
    eb = EntityBatch(spark, sf0001, ACCOUNTS)
    base = spark.sparkContext.getCheckpointDir().replace("file:", "")
    run = tempfile.mkdtemp(prefix="stream-", dir=base)
    folder = os.path.join(run, "in")
    os.makedirs(folder)
    src = eb.source.withColumn("_part", F.abs(F.hash(F.col("holder_nm"), F.col("remarks"))) % 3)
    for i in range(3):
        _write_single_file(src.where(F.col("_part") == i).drop("_part"), os.path.join(folder, f"acct_source-{i}.parquet"))
    later = os.path.join(run, "later-acct_source-3.parquet")
    _write_single_file(eb.source.limit(0).unionByName(eb.source.where(F.col("acct_id") % 2 == 0)), later)
    sink, ckpt = os.path.join(run, "sink"), os.path.join(run, "ckpt")

    q = capture_stream(spark, folder, "acct_source*.parquet", SCHEMAS["acct_source"], eb.watermark, sink, ckpt)
    q.awaitTermination()
    first = spark.read.parquet(sink).count()
    shutil.copy(later, os.path.join(folder, "acct_source-3.parquet"))
    q = capture_stream(spark, folder, "acct_source*.parquet", SCHEMAS["acct_source"], eb.watermark, sink, ckpt)
    q.awaitTermination()
    q = capture_stream(spark, folder, "acct_source*.parquet", SCHEMAS["acct_source"], eb.watermark, sink, ckpt)
    q.awaitTermination()

    everything = spark.read.schema(SCHEMAS["acct_source"]).parquet(*glob.glob(folder + "/acct_source-*.parquet"))
    want = sorted(map(str, capture(everything, eb.watermark).collect()))
    got = sorted(map(str, spark.read.schema(SCHEMAS["acct_source"]).parquet(sink).collect()))
    assert got == want
    assert first < len(got)


def _fold(spec, history, changes, slice_keys, watermark, batch):
    """The history after all changes, key by key in plain Python."""
    second, end = _dt.timedelta(seconds=1), _dt.datetime(9999, 12, 31)
    low = lambda v: tuple((x is not None, x if x is not None else 0) for x in v)
    by_key, best = defaultdict(list), {}
    for row in {tuple(r) for r in history}:
        by_key[row[0]].append(list(row))
    for r in changes:
        row, created, updated = tuple(r[s] for _, s in spec.key_pairs + spec.business_pairs), r["create_dt"], r["update_dt"]
        c = updated or created
        if row[0] is not None and c is not None and c > watermark:
            best[row[0], c] = max(best.get((row[0], c), (row, created, updated)), (row, created, updated),
                                  key=lambda x: low((*x[0], x[1], x[2])))
    for (key, c), (row, created, updated) in sorted(best.items()):
        rows = by_key[key]
        is_open = [v for v in rows if v[-2] == end]
        if not rows:
            rows.append([*row, created or updated, end, "N"])
        elif len(is_open) == 1 and (is_open[0][-1] == "Y" or tuple(is_open[0][:-3]) != row):
            is_open[0][-2] = c - second
            rows.append([*row, c, end, "N"])
    for key, rows in by_key.items():
        is_open = [v for v in rows if v[-2] == end]
        if len(is_open) == 1 and is_open[0][-1] == "N" and key not in slice_keys:
            is_open[0][-2] = batch - second
            rows.append([*is_open[0][:-3], batch, end, "Y"])
    return Counter(tuple(v) for rows in by_key.values() for v in rows)


@pytest.mark.parametrize("data", ["sf0001", "odd"])
def test_history_after_a_stream_is_the_same_however_files_are_split_or_ordered(spark, data, request):
    folder = request.getfixturevalue(data)
    base = spark.sparkContext.getCheckpointDir().replace("file:", "")
    run = tempfile.mkdtemp(prefix="stream-apply-", dir=base)
    eb = EntityBatch(spark, folder, ACCOUNTS)
    files = [os.path.join(folder, f"acct_changes_{i}.parquet") for i in (1, 2, 3)]
    everything = spark.read.schema(SCHEMAS["acct_source"]).parquet(*files)
    want = _fold(eb.spec, eb.history.select(*eb.spec.history_columns).collect(), everything.collect(),
                 {r[0] for r in eb.key_slice.collect()}, eb.watermark, _dt.datetime(2026, 7, 2))
    latest = max(c for r in everything.where("acct_id is not null").collect() if (c := r["update_dt"] or r["create_dt"]))
    merged = os.path.join(run, "merged.parquet")
    _write_single_file(everything, merged)

    for name, parts in (("one", [merged]), ("reversed", files[::-1])):
        inputs = os.path.join(run, name)
        os.makedirs(inputs)
        for table in ("acct_history", "acct_keys", "load_control", "load_mapping"):
            os.symlink(os.path.join(folder, f"{table}.parquet"), os.path.join(inputs, f"{table}.parquet"))
        streamed, store = EntityBatch(spark, inputs, ACCOUNTS), HistoryStore(spark, os.path.join(run, f"{name}-store"))
        for i, part in enumerate(parts):  # each start is a restart that finds one more file
            shutil.copyfile(part, os.path.join(inputs, f"change-{i}.parquet"))
            apply_stream(spark, streamed, store, os.path.join(run, f"{name}-checkpoint"), _dt.datetime(2026, 7, 2),
                         "change-*.parquet").awaitTermination()
        got = Counter(tuple(r) for r in store.history(ACCOUNTS).select(*eb.spec.history_columns).collect())
        assert got == want, (name, list((got - want).items())[:3], list((want - got).items())[:3])
        assert store.row(ACCOUNTS)["max_update_dt"] == latest


@pytest.fixture
def in_parts(spark, sf0001):
    """The account tables, with source and deliveries as folders of seven part files."""
    folder = tempfile.mkdtemp(prefix="stream-parts-", dir=spark.sparkContext.getCheckpointDir().replace("file:", ""))
    for name in ("acct_history", "acct_keys", "load_control", "load_mapping"):
        os.symlink(os.path.join(sf0001, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    for name in ("acct_source", *DELIVERIES):
        read_table(spark, sf0001, name).repartition(7).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_a_delivery_in_part_files_is_applied_and_withdrawn_whole(spark, sf0001, in_parts):
    rows = lambda folder: Counter(tuple(r) for r in withdraw_delivered_file(spark, folder).collect())
    before = Counter(tuple(r) for r in as_text(EntityBatch(spark, sf0001, ACCOUNTS).history, EntityBatch(spark, sf0001, ACCOUNTS).spec).collect())
    got = rows(in_parts)
    assert got == rows(sf0001) and got != before


def test_micro_batches_do_not_grow_with_the_number_of_part_files(spark, sf0001, in_parts, monkeypatch):
    commits = []
    monkeypatch.setattr(jobs, "_commit_changes", lambda *a, f=jobs._commit_changes: (commits.append(a[3]), f(*a)))
    got = Counter(tuple(r) for r in jobs.streaming_history_apply(spark, in_parts).collect())
    assert commits == [f"micro-batch {i}" for i in range(3)]
    assert got == Counter(tuple(r) for r in jobs.streaming_history_apply(spark, sf0001).collect())
