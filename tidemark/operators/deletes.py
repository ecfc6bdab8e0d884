"""Delete detection against the full source key slice.

A live open version whose key is missing from the slice gets a tombstone from the batch
time and is closed one second before it.  Keys are matched as tuples of values; the
text-concatenation match (digits of the key parts written together) is kept as a
separate operator because it confuses pairs such as (12, 345) and (123, 45).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.core import minus_seconds, sentinel, ts
from tidemark.operators import batch as bt
from tidemark.operators.capture import complete_key
from tidemark.operators.history import distinct_versions, is_live, is_open
from tidemark.spec import LoadSpec


def _slice_keys(key_slice: DataFrame, spec: LoadSpec) -> DataFrame:
    """Distinct complete keys of the slice (combined map-side, so repeats never pile up)."""
    return key_slice.where(complete_key(spec.keys)).select(*spec.keys).distinct()


def _gone_live(history: DataFrame, key_slice: DataFrame, spec: LoadSpec, skip_held: bool) -> DataFrame:
    """Live open versions (exact repeats once) whose key is not in the slice."""
    open_rows = distinct_versions(history.where(is_open(spec)))
    if skip_held:
        state = bt.key_state(open_rows, None, spec, key_slice=key_slice, dedup_history=False)
        st = state.where(bt.open_is_live(spec) & ~F.col("in_slice"))
        return st.select(*spec.keys, *[F.col(f"t.{c}").alias(c) for c in spec.business],
                         F.col(f"t.{spec.from_col}").alias(spec.from_col),
                         sentinel().alias(spec.to_col), F.col(f"t.{spec.flag_col}").alias(spec.flag_col))
    live = open_rows.where(is_live(spec))
    return live.join(_slice_keys(key_slice, spec), list(spec.keys), "left_anti")


def tombstones(history: DataFrame, key_slice: DataFrame, spec: LoadSpec, batch_ts: _dt.datetime | str,
               skip_held: bool = True) -> DataFrame:
    """Tombstone versions for live keys gone from the slice: their values, from the batch time, flag 'Y'.

    ``skip_held``: leave keys with several open versions out (they are held for repair).
    """
    gone = _gone_live(history, key_slice, spec, skip_held)
    return gone.select(*spec.mapped, ts(batch_ts).alias(spec.from_col), sentinel().alias(spec.to_col),
                       F.lit("Y").alias(spec.flag_col))


def delete_closes(history: DataFrame, key_slice: DataFrame, spec: LoadSpec, batch_ts: _dt.datetime | str,
                  skip_held: bool = True) -> DataFrame:
    """The live open versions closed by a delete: effective_to = batch time - 1 s."""
    gone = _gone_live(history, key_slice, spec, skip_held)
    return gone.select(*spec.mapped, spec.from_col, minus_seconds(ts(batch_ts)).alias(spec.to_col), spec.flag_col)


def key_text(cols) -> F.Column:
    """Key parts' decimal digits written together, no separator; a null part adds nothing."""
    return F.concat_ws("", *[F.col(c).cast("string") for c in cols])


def delete_closes_by_text(history: DataFrame, key_slice: DataFrame, spec: LoadSpec,
                          batch_ts: _dt.datetime | str) -> DataFrame:
    """Delete close matched by key text, on the history as stored (no tombstones).

    A live key whose text no slice key has is closed.  The result differs from
    :func:`delete_closes` in both directions: texts of different keys can be equal.
    """
    texts = key_slice.select(key_text(spec.keys).alias("_text")).distinct()
    live = history.where(is_live(spec)).withColumn("_text", key_text(spec.keys))
    gone = live.join(texts, "_text", "left_anti")
    return gone.select(*spec.mapped, spec.from_col, minus_seconds(ts(batch_ts)).alias(spec.to_col), spec.flag_col)


def key_text_collisions(pair_sets: list[DataFrame], keys: tuple[str, ...]) -> DataFrame:
    """Unordered pairs of distinct two-part keys whose key texts are equal.

    A text of n characters splits into a first and second part at most n - 1 ways, so
    at most a few dozen keys share a text and the self-join inside a text group is
    bounded whatever the data; texts held by one key are dropped before the join.
    """
    a, b = keys
    allp = pair_sets[0].select(a, b)
    for p in pair_sets[1:]:
        allp = allp.unionByName(p.select(a, b))
    pairs = allp.where(complete_key(keys)).distinct().withColumn("key_text", key_text(keys))
    # Keys per text counted in place: the rows stay partitioned by text, so both sides
    # of the join below read one shuffle of the inputs instead of re-reading them.
    per_text = Window.partitionBy("key_text")
    cand = pairs.withColumn("_n", F.count(F.lit(1)).over(per_text)).where(F.col("_n") > 1)
    left = cand.select("key_text", F.col(a).alias("book_a"), F.col(b).alias("instrument_a"))
    right = cand.select("key_text", F.col(a).alias("book_b"), F.col(b).alias("instrument_b"))
    first = (F.col("book_a") < F.col("book_b")) | (
        (F.col("book_a") == F.col("book_b")) & (F.col("instrument_a") < F.col("instrument_b")))
    return left.join(right, "key_text").where(first).select(
        "key_text", "book_a", "instrument_a", "book_b", "instrument_b")
