"""Reports and repairs over a stored history: change events, version shapes, invariants,
compaction of touching equal versions, repair of keys with several open versions and the
difference between two moments.

All per-key sequence logic goes through :func:`tidemark.operators.sequence.ordered_scan`,
so a key with a very long history is spread over many tasks.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.core import any_of, differs, minus_seconds, sentinel, ts
from tidemark.operators.capture import complete_key, mapped
from tidemark.operators.changes import open_after_changes
from tidemark.operators.history import as_of, distinct_if_few_repeat, distinct_versions, is_open, repeats_apart, settled_keys
from tidemark.operators.sequence import heavy_keys, ordered_scan, together
from tidemark.sources.store import work_folder, write_snapshot
from tidemark.spec import LoadSpec

INVARIANT_KINDS = ("exact_repeats", "multiple_open", "no_open", "null_start", "negative_interval",
                   "overlap", "gap", "open_not_last")


def _order(spec: LoadSpec) -> list[str]:
    """Version order of a key: start, end, then the remaining columns to break ties."""
    return [spec.from_col, spec.to_col, *spec.business, spec.flag_col]


def _events(history: DataFrame, spec: LoadSpec) -> DataFrame:
    """Each deduplicated version with a non-null start, labelled by what opened it."""
    heavy = heavy_keys(history, list(spec.keys))
    h = distinct_versions(together(history, list(spec.keys), heavy)).where(F.col(spec.from_col).isNotNull())
    scanned = ordered_scan(h, list(spec.keys), _order(spec), lag=(spec.flag_col,), heavy=heavy)
    prev_flag = F.col(f"prev_{spec.flag_col}")
    event = (F.when(F.col("is_first"), "insert")
             .when(F.col(spec.flag_col) == "Y", "delete")
             .when(prev_flag == "Y", "revive")
             .otherwise("update"))
    return scanned.withColumn("event", event)


def change_feed(history: DataFrame, spec: LoadSpec, start: _dt.datetime | str,
                end: _dt.datetime | str) -> DataFrame:
    """Events of versions that opened in [start, end): insert, update, delete or revive."""
    ev = _events(history, spec)
    return ev.where((F.col(spec.from_col) >= ts(start)) & (F.col(spec.from_col) < ts(end))).select(
        *spec.keys, F.col(spec.from_col).alias("event_ts"), "event")


def monthly_volume(history: DataFrame, spec: LoadSpec) -> DataFrame:
    """Versions opened per calendar month and event kind (months without events absent)."""
    ev = _events(history, spec)
    return (ev.groupBy(F.trunc(F.col(spec.from_col).cast("date"), "month").alias("month"), "event")
            .agg(F.count(F.lit(1)).alias("n")))


def version_counts(history: DataFrame, spec: LoadSpec) -> DataFrame:
    """Per key: versions, open versions, tombstones, revivals, first and last start, live."""
    heavy = heavy_keys(history, list(spec.keys))
    h = distinct_versions(together(history, list(spec.keys), heavy))
    scanned = ordered_scan(h, list(spec.keys), _order(spec), lag=(spec.flag_col,), heavy=heavy)
    revival = (F.col(spec.flag_col) == "N") & (F.col(f"prev_{spec.flag_col}") == "Y")
    return scanned.groupBy(*spec.keys).agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.count(F.when(is_open(spec), 1)).alias("n_open"),
        F.count(F.when(F.col(spec.flag_col) == "Y", 1)).alias("n_tombstones"),
        F.count(F.when(revival, 1)).alias("n_revivals"),
        F.min(spec.from_col).alias("first_from"),
        F.max(spec.from_col).alias("last_from"),
        F.coalesce(F.max(is_open(spec) & (F.col(spec.flag_col) == "N")), F.lit(False)).alias("live"),
    )


def invariants(history: DataFrame, spec: LoadSpec, by: tuple[str, ...] = ()) -> DataFrame:
    """Violation counts of the history's invariants, one row per kind (zeros included).

    ``by``: columns that tell several histories in one table apart; each that has rows is counted on its own."""
    keys = [*by, *spec.keys]
    # Versions that start and end alike are alike to every check, so the values of a version count only
    # where it may be a repeat; the checks themselves read keys and times.
    times = [*keys, spec.from_col, spec.to_col]
    once, others = repeats_apart(history)
    counted = others.groupBy(*history.columns).agg((F.count(F.lit(1)) - 1).alias("_repeats"))
    h = write_snapshot(once.select(*times, F.lit(0).cast("long").alias("_repeats")).unionByName(counted.select(*times, "_repeats")),
                       work_folder(history.sparkSession, "version-times"))
    heavy = heavy_keys(h, keys)
    per_key = h.groupBy(*keys).agg(F.count(F.when(is_open(spec), 1)).alias("n_open"), F.sum("_repeats").alias("_repeats"))
    key_counts = per_key.groupBy(*by).agg(
        F.coalesce(F.sum("_repeats"), F.lit(0)).alias("exact_repeats"),
        F.count(F.when(F.col("n_open") > 1, 1)).alias("multiple_open"),
        F.count(F.when(F.col("n_open") == 0, 1)).alias("no_open"),
    )
    scanned = ordered_scan(h, keys, [spec.from_col, spec.to_col], lag=(spec.to_col,), heavy=heavy)
    prev_to = F.col(f"prev_{spec.to_col}")
    has_prev = ~F.col("is_first")
    start = F.col(spec.from_col)
    row_counts = scanned.groupBy(*by).agg(
        F.count(F.when(start.isNull(), 1)).alias("null_start"),
        F.count(F.when(F.col(spec.to_col) < start, 1)).alias("negative_interval"),
        F.count(F.when(has_prev & (start <= prev_to), 1)).alias("overlap"),
        F.count(F.when(has_prev & (start > prev_to + F.expr("interval 1 second")), 1)).alias("gap"),
        F.count(F.when(has_prev & (prev_to == sentinel()), 1)).alias("open_not_last"),
    )
    allc = key_counts.join(row_counts, list(by)) if by else key_counts.crossJoin(row_counts)  # one row each
    stack = ", ".join(f"'{k}', cast({k} as bigint)" for k in INVARIANT_KINDS)
    return allc.selectExpr(*by, f"stack({len(INVARIANT_KINDS)}, {stack}) as (kind, n)")


def invariants_by_delivery(history: DataFrame, deliveries: list[DataFrame], spec: LoadSpec) -> DataFrame:
    """Violations after each delivery of captured changes, however late its rows: ``files`` (how many had
    come), ``kind``, ``n`` and ``added``, the difference to one delivery fewer.

    The history is checked in full once.  After that only the keys that some delivery changes are checked,
    since no other key's count can differ.
    """
    k, cols = list(spec.keys), list(spec.history_columns)
    h = distinct_if_few_repeat(history.select(*cols))
    upto = [reduce(DataFrame.unionByName, deliveries[:i + 1]) for i in range(len(deliveries))]
    touched, _ = settled_keys(mapped(upto[-1], spec).where(complete_key(k)).select(*k).distinct())
    # Each state of the changed keys is read by several checks, so it is worked out once.
    base = work_folder(h.sparkSession, "deliveries")
    own = write_snapshot(h.join(touched, k, "left_semi").select(*cols), f"{base}/before")
    closed = own.where(~F.coalesce(is_open(spec), F.lit(False)))
    after = [closed.unionByName(open_after_changes(own, changes, spec)) for changes in upto]
    states = write_snapshot(reduce(DataFrame.unionByName, [s.withColumn("files", F.lit(i)) for i, s in enumerate([own, *after])]),
                            f"{base}/after")
    part = invariants(states, spec, by=("files",))
    whole = invariants(h, spec).select("kind", F.col("n").alias("_whole"))
    grid = whole.withColumn("files", F.explode(F.sequence(F.lit(0), F.lit(len(deliveries)))))
    counts = grid.join(part, ["files", "kind"], "left").withColumn("n", F.coalesce("n", F.lit(0)))
    of_kind = Window.partitionBy("kind").orderBy("files")  # as many rows as deliveries
    return (counts.select("files", "kind", (F.col("_whole") + F.col("n") - F.first("n").over(of_kind)).alias("n"),
                          (F.col("n") - F.lag("n").over(of_kind)).alias("added")).where("files > 0"))


def _same_values(spec: LoadSpec, prefix: str) -> Column:
    cols = [*spec.business, spec.flag_col]
    return ~any_of([differs(F.col(c), F.col(f"{prefix}{c}")) for c in cols])


def compact(history: DataFrame, spec: LoadSpec) -> DataFrame:
    """Merge runs of versions with equal values where each starts 1 s after the previous ends.

    A run is keyed by the start of its first version (carried forward along the key);
    rows of a run are then combined by an ordinary aggregate, map-side first.
    """
    keys = list(spec.keys)
    heavy = heavy_keys(history, keys)
    h = distinct_versions(together(history, keys, heavy))
    dated = h.where(F.col(spec.from_col).isNotNull())
    undated = h.where(F.col(spec.from_col).isNull())
    carried = (*spec.business, spec.flag_col, spec.to_col)
    scanned = ordered_scan(dated, keys, _order(spec), lag=carried, heavy=heavy)
    touches = F.col(spec.from_col) == F.col(f"prev_{spec.to_col}") + F.expr("interval 1 second")
    starts_run = F.col("is_first") | ~(touches & _same_values(spec, "prev_"))
    order_struct = F.struct(*[F.col(c) for c in _order(spec)])
    # The first row of a run identifies it (rows are distinct, so two runs never share it).
    marked = scanned.withColumn("_run_start", F.when(starts_run, order_struct))
    runs = ordered_scan(marked.drop(*[f"prev_{c}" for c in carried], "is_first"), keys, _order(spec),
                        ffill=("_run_start",), heavy=heavy)
    merged = runs.groupBy(*keys, F.col("ffill__run_start").alias("_run")).agg(
        F.max_by(F.col(spec.to_col), order_struct).alias(spec.to_col),
    )
    out = merged.select(*keys, *[F.col(f"_run.{c}").alias(c) for c in spec.business],
                        F.col(f"_run.{spec.from_col}").alias(spec.from_col), spec.to_col,
                        F.col(f"_run.{spec.flag_col}").alias(spec.flag_col))
    return out.unionByName(undated.select(*spec.history_columns))


def repair_open_versions(history: DataFrame, spec: LoadSpec) -> DataFrame:
    """Close all but the last open version of keys that hold several.

    Open versions of such keys are ordered by start (nulls first), then the other
    columns; each is closed one second before the next one starts (null if that start
    is null).  Every other row is kept as it is.
    """
    keys = list(spec.keys)
    h = distinct_versions(history)
    open_rows = h.where(is_open(spec))
    multi = open_rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(*keys)
    to_fix = open_rows.join(multi, keys, "left_semi")
    order = [spec.from_col, *spec.business, spec.flag_col, spec.to_col]
    nxt = ordered_scan(to_fix, keys, order, lag=(spec.from_col,), reverse=True)
    next_from = F.col(f"prev_{spec.from_col}")
    fixed = nxt.withColumn(spec.to_col, F.when(F.col("is_first"), F.col(spec.to_col))
                           .otherwise(minus_seconds(next_from)))
    keep = h.join(multi, keys, "left_anti").unionByName(h.where(~is_open(spec) | F.col(spec.to_col).isNull())
                                                        .join(multi, keys, "left_semi"))
    return keep.select(*spec.history_columns).unionByName(fixed.select(*spec.history_columns))


def diff_two_times(history: DataFrame, spec: LoadSpec, t1: _dt.datetime | str,
                   t2: _dt.datetime | str) -> DataFrame:
    """Keys added, removed or changed between two moments, by their live versions then.

    Keys with more than one live row at either moment are left out.  Both moments are
    read in one pass and grouped once by key.
    """
    keys = list(spec.keys)
    h = distinct_versions(history)
    vals = F.struct(*[F.col(c) for c in spec.business])
    tagged = (as_of(h, spec, t1).select(*keys, F.lit(1).alias("_at"), vals.alias("v"))
              .unionByName(as_of(h, spec, t2).select(*keys, F.lit(2).alias("_at"), vals.alias("v"))))
    g = tagged.groupBy(*keys).agg(
        F.count(F.when(F.col("_at") == 1, 1)).alias("n1"),
        F.count(F.when(F.col("_at") == 2, 1)).alias("n2"),
        F.max(F.when(F.col("_at") == 1, F.col("v"))).alias("v1"),
        F.max(F.when(F.col("_at") == 2, F.col("v"))).alias("v2"),
    ).where((F.col("n1") <= 1) & (F.col("n2") <= 1))
    changed_names = F.concat_ws(",", *[F.when(differs(F.col(f"v1.{c}"), F.col(f"v2.{c}")), F.lit(c))
                                      for c in spec.business])
    status = (F.when(F.col("n1") == 0, "added").when(F.col("n2") == 0, "removed")
              .when(changed_names != "", "changed"))
    out = g.select(*keys, status.alias("status"),
                   F.when(status == "changed", changed_names).otherwise(F.lit("")).alias("changed_columns"))
    return out.where(F.col("status").isNotNull())
