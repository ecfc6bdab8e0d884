"""Full reconcile: bring a history in line with the whole source, whatever the watermark.

Incremental batches never see rows whose change time is missing, lies at or before the watermark, or
was passed by a later one.  A reconcile compares every source row that the key slice confirms.  What it
finds out may have changed long ago, so a new version starts at its change time only if that comes after
everything the key already holds, and at the batch time otherwise: versions never overlap.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.core import ts
from tidemark.operators.batch import key_state
from tidemark.operators.capture import CHANGE_TS
from tidemark.spec import LoadSpec


def reconcile_state(history: DataFrame, source: DataFrame, key_slice: DataFrame, spec: LoadSpec,
                    batch_ts: _dt.datetime | str, dedup_history: bool = True) -> DataFrame:
    """The per-key state from which :func:`tidemark.operators.batch.batch_parts` makes the reconcile.

    ``source``: all source rows in history names.  A key that the slice lacks counts as deleted even if
    the source still has it.  A key without an open version is added again like a new one.
    """
    b = ts(batch_ts)
    state = key_state(history, source, spec, key_slice=key_slice, dedup_history=dedup_history, with_latest=True)
    change, created, updated = (F.col(f"s.{c}") for c in (CHANGE_TS, spec.create_col, spec.update_col))
    start = F.when((change > F.col("latest")) | (change.isNotNull() & F.col("latest").isNull()), change).otherwise(b)
    again = (F.col("n_rows") > 0) & (F.col("n_open") == 0)  # closed versions only
    first = F.when(again, start).otherwise(F.coalesce(created, updated, b))
    s = F.col("s").withField(CHANGE_TS, start).withField(spec.create_col, first)
    return state.withColumns({"s": F.when(F.col("s").isNotNull() & F.col("in_slice"), s),
                              "n_rows": F.when(again, F.lit(0)).otherwise(F.col("n_rows"))})
