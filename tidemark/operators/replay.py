"""Rebuild a history from nothing by replaying a source as a sequence of batches, in one pass.

Replaying batch after batch costs one full job per batch.  The replay here is computed
at once, from two observations:

* Each batch i captures rows with ``w(i-1) < c < b(i)`` and sets ``w(i)`` to the greatest
  change time staged, so ``w(i-1)`` is the greatest change time below ``b(i-1)``.  The
  batch that loads a row therefore depends only on its own change time: the first
  batch time above it.  No watermark has to be carried from batch to batch.
* Given the rows each batch stages and the key slice of each batch, what happens to a
  key depends on that key alone.

So rows are tagged with their batch, reduced to the latest row per (key, batch) by an
ordinary aggregate (map-side first, at most one row per key and batch whatever the
skew), and each key's few events are folded in order with Spark's ``aggregate``
higher-order function, which carries the open version and emits the closed ones.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.core import any_of, change_ts, differs, minus_seconds, sentinel, ts
from tidemark.operators.capture import complete_key, mapped, staged_struct
from tidemark.spec import LoadSpec


def batch_index(c: Column, times: list[_dt.datetime]) -> Column:
    """1-based index of the batch that captures change time ``c``: 1 + number of batch
    times at or before it (a value past the last batch means never captured)."""
    return F.size(F.filter(F.array(*[ts(t) for t in times]), lambda b: b <= c)) + F.lit(1)


def replay(source: DataFrame, final_keys: DataFrame, spec: LoadSpec, times: list[_dt.datetime],
           floor: _dt.datetime = _dt.datetime(1900, 1, 1)) -> DataFrame:
    """The history after batches at ``times`` (ascending) on an empty history.

    Batch i sees the source rows with change time below ``times[i]``; its key slice is the
    keys whose first-seen time (creation, else update) lies below ``times[i]``, except the
    last batch, whose slice is ``final_keys`` (history key names).  Timestamps returned as
    timestamps.
    """
    k = list(spec.keys)
    n = len(times)
    rows = mapped(source, spec).where(complete_key(k))
    c = change_ts(spec.update_col, spec.create_col)
    tagged = rows.where(c.isNotNull() & (c > ts(floor)) & (c < ts(times[-1]))).withColumn(
        "_i", batch_index(c, times))
    per_batch = tagged.groupBy(*k, "_i").agg(F.max(staged_struct(spec)).alias("s"))

    first_seen = F.coalesce(F.col(spec.create_col), F.col(spec.update_col))
    firsts = rows.groupBy(*k).agg(F.min(first_seen).alias("_first"))
    in_final = final_keys.where(complete_key(k)).select(*k).distinct().withColumn("_in_final", F.lit(True))

    # Every key with a staged row also meets the last batch (where its slice may drop it).
    last = per_batch.select(*k).distinct().withColumn("_i", F.lit(n)).withColumn(
        "s", F.lit(None).cast(per_batch.schema["s"].dataType))
    events = per_batch.unionByName(last).groupBy(*k, "_i").agg(F.max("s").alias("s"))
    events = events.join(firsts, k, "left").join(in_final, k, "left")
    b_of = F.element_at(F.array(*[ts(t) for t in times]), F.col("_i"))
    in_slice = F.when(F.col("_i") == n, F.coalesce(F.col("_in_final"), F.lit(False))).otherwise(
        F.coalesce(F.col("_first") < b_of, F.lit(False)))
    ev = F.struct(F.col("_i").alias("i"), b_of.alias("b"), in_slice.alias("in_d"), F.col("s").alias("s"))
    per_key = events.groupBy(*k).agg(F.sort_array(F.collect_list(ev)).alias("ev"))

    values = list(spec.business)

    def version(vals: list[Column], start: Column, flag: Column) -> Column:
        return F.struct(*[v.alias(n) for v, n in zip(vals, values)], start.alias(spec.from_col),
                        flag.alias(spec.flag_col))

    def row_of(v: Column, end: Column) -> Column:
        return F.struct(*[v[c].alias(c) for c in values], v[spec.from_col].alias(spec.from_col),
                        end.alias(spec.to_col), v[spec.flag_col].alias(spec.flag_col))

    sample_s = per_batch.schema["s"].dataType
    v_type = F.struct(*[F.lit(None).cast(sample_s[c].dataType).alias(c) for c in values],
                      F.lit(None).cast("timestamp_ntz").alias(spec.from_col),
                      F.lit(None).cast("string").alias(spec.flag_col))
    empty_out = F.filter(F.array(row_of(v_type, F.lit(None).cast("timestamp_ntz"))), lambda x: F.lit(False))
    start = F.struct(F.lit(False).alias("has"), F.when(F.lit(False), v_type).alias("o"), empty_out.alias("out"))

    def step(acc: Column, e: Column) -> Column:
        s, o = e["s"], acc["o"]
        staged = s.isNotNull()
        insert = staged & ~acc["has"]
        changed = staged & acc["has"] & ((o[spec.flag_col] == "Y")
                                         | any_of([differs(s[c], o[c]) for c in values]))
        s_vals = [s[c] for c in values]
        new_o = (F.when(insert, version(s_vals, F.coalesce(s[spec.create_col], s[spec.update_col]), F.lit("N")))
                 .when(changed, version(s_vals, s["change_ts"], F.lit("N")))
                 .otherwise(o))
        gone = new_o.isNotNull() & (new_o[spec.flag_col] == "N") & ~e["in_d"]
        closed_change = F.when(changed, row_of(o, minus_seconds(s["change_ts"])))
        closed_delete = F.when(gone, row_of(new_o, minus_seconds(e["b"])))
        tomb = version([new_o[c] for c in values], e["b"], F.lit("Y"))
        out = F.concat(acc["out"], F.filter(F.array(closed_change, closed_delete), lambda x: x.isNotNull()))
        return F.struct((acc["has"] | staged).alias("has"), F.when(gone, tomb).otherwise(new_o).alias("o"),
                        out.alias("out"))

    folded = per_key.select(*k, F.aggregate("ev", start, step).alias("st"))
    final_open = F.when(F.col("st.o").isNotNull(), F.array(row_of(F.col("st.o"), sentinel())))
    all_rows = F.concat(F.col("st.out"), F.coalesce(final_open, F.filter(F.col("st.out"), lambda x: F.lit(False))))
    return folded.select(*k, F.inline(all_rows)).select(*spec.history_columns)


def month_starts(first: _dt.datetime, last: _dt.datetime) -> list[_dt.datetime]:
    """First days of the months from ``first`` to ``last`` inclusive."""
    out, y, m = [], first.year, first.month
    while (y, m) <= (last.year, last.month):
        out.append(_dt.datetime(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out
