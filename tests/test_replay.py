"""The one-pass replay equals running the batches one after another."""

import datetime as dt

from pyspark.sql import functions as F

from tidemark.functions.core import change_ts, ts
from tidemark.operators import batch as bt
from tidemark.operators import capture as cap
from tidemark.operators.history import as_text
from tidemark.operators.replay import replay
from tidemark.plans.context import ACCOUNTS, EntityBatch
from tests.oracle import normalized

TIMES = [dt.datetime(2016, 1, 1), dt.datetime(2019, 6, 1), dt.datetime(2023, 3, 1),
         dt.datetime(2026, 1, 1), dt.datetime(2026, 6, 15), dt.datetime(2026, 7, 2)]


def batch_after_batch(eb, times):
    spec = eb.spec
    history = eb.history.where(F.lit(False))
    w = dt.datetime(1900, 1, 1)
    first_seen = F.coalesce(F.col("create_dt"), F.col("update_dt"))
    for i, b in enumerate(times):
        src = eb.source.where(change_ts() < ts(b))
        staged = cap.mapped(cap.capture(src, w), spec).where(cap.complete_key(spec.keys))
        if i == len(times) - 1:
            slice_ = eb.key_slice
        else:
            slice_ = cap.key_slice(eb.source.where(first_seen < ts(b)), spec)
        history = bt.apply_batch(history, staged, slice_, spec, b, dedup_history=False)
        history = history.checkpoint()
        high = staged.agg(F.max(change_ts())).collect()[0][0]
        w = high if high is not None else w
    return history


def test_replay_equals_sequential_batches(spark, sf0001):
    eb = EntityBatch(spark, sf0001, ACCOUNTS)
    fast = as_text(replay(eb.source, eb.key_slice, eb.spec, TIMES), eb.spec)
    slow = as_text(batch_after_batch(eb, TIMES), eb.spec)
    assert normalized(map(tuple, fast.collect())) == normalized(map(tuple, slow.collect()))


def test_replay_equals_sequential_batches_on_odd_rows(spark, odd):
    eb = EntityBatch(spark, odd, ACCOUNTS)
    fast = as_text(replay(eb.source, eb.key_slice, eb.spec, TIMES), eb.spec)
    slow = as_text(batch_after_batch(eb, TIMES), eb.spec)
    assert normalized(map(tuple, fast.collect())) == normalized(map(tuple, slow.collect()))
