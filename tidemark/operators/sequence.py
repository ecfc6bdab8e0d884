"""Ordered scans per key that stay balanced when one key holds a large share of the rows.

``Window.partitionBy(key)`` sends every row of a key to one task, so a key holding a
third of a table becomes one task holding a third of the table.  :func:`ordered_scan` does
so only for keys of at most ``HEAVY`` rows, which takes one shuffle or none.  It cuts heavier keys
into slots, by default the days of the first order column.  Inside each
(key, slot) a window computes the local neighbour and running values; a small summary per
(key, slot) carries the last values of one slot into the first row of the next.  Every step
is an ordinary shuffle, aggregate or join; nothing gathers a heavy key whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of one key that a task may get together.
HEAVY = 5_000
SLOT = "_scan_slot"
RN = "_scan_rn"


def _sort_cols(order: list[str], reverse: bool) -> list[Column]:
    if reverse:
        return [F.col(c).desc_nulls_last() for c in order]
    return [F.col(c).asc_nulls_first() for c in order]


def heavy_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """The keys with more than ``HEAVY`` rows.  They are looked for at once, so that later steps know if there are none."""
    many = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > HEAVY).select(*keys)
    return many.limit(0) if many.isEmpty() else many


def together(df: DataFrame, keys: list[str], heavy: DataFrame) -> DataFrame:
    """``df`` with the rows of each key in one task, so that later steps by key need no shuffle of their
    own; as it is, if there are ``heavy`` keys."""
    return df.repartition(*keys) if heavy.isEmpty() else df


def ordered_scan(df: DataFrame, keys: list[str], order: list[str], lag: tuple[str, ...] = (),
                 ffill: tuple[str, ...] = (), reverse: bool = False,
                 slot: Column | None = None, heavy: DataFrame | None = None) -> DataFrame:
    """Add, per row, values of the neighbouring row of the same key in ``order``.

    * ``prev_<c>`` for each ``c`` in ``lag``: value of ``c`` on the previous row of the
      key (null on its first row).  With ``reverse=True`` the order is walked backwards,
      so ``prev_`` is the *next* row in ``order``.
    * ``ffill_<c>`` for each ``c`` in ``ffill``: the last non-null value of ``c`` at or
      before this row.
    * ``is_first``: no previous row in the key.

    ``order`` should make rows of a key distinct (append tie-breaking columns); nulls
    sort first going forwards and last going backwards.  ``slot`` is a whole number that
    never falls as the first order column rises (default: its day); it should cut a large
    key into many parts, as a task handles the rows of one (key, slot).  ``heavy``: the
    :func:`heavy_keys` of ``df`` or of a table with at least its rows, if known.
    """
    if heavy is None:
        heavy = heavy_keys(df, keys)
    if heavy.isEmpty():
        return _whole_keys(df, keys, order, lag, ffill, reverse)
    cut = cut_keys(df.join(heavy, keys, "left_semi"), keys, order, lag, ffill, reverse, slot)
    return _whole_keys(df.join(heavy, keys, "left_anti"), keys, order, lag, ffill, reverse).unionByName(cut)


def _whole_keys(df: DataFrame, keys: list[str], order: list[str], lag: tuple[str, ...], ffill: tuple[str, ...],
                reverse: bool) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*_sort_cols(order, reverse))
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.select("*", *[F.lag(c).over(w).alias(f"prev_{c}") for c in lag],
                     *[F.last(c, ignorenulls=True).over(running).alias(f"ffill_{c}") for c in ffill],
                     (F.row_number().over(w) == 1 if lag else F.lit(None).cast("boolean")).alias("is_first"))


def cut_keys(df: DataFrame, keys: list[str], order: list[str], lag: tuple[str, ...] = (), ffill: tuple[str, ...] = (),
             reverse: bool = False, slot: Column | None = None) -> DataFrame:
    """:func:`ordered_scan` with every key cut into slots."""
    sort = _sort_cols(order, reverse)
    part = slot if slot is not None else F.unix_date(F.to_date(order[0]))
    cut = df.withColumn(SLOT, F.coalesce(part.cast("long"), F.lit(-1 << 63)))

    w = Window.partitionBy(*keys, SLOT).orderBy(*sort)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = cut.withColumn(RN, F.row_number().over(w))
    for c in lag:
        local = local.withColumn(f"_lag_{c}", F.lag(c).over(w))
    for c in ffill:
        local = local.withColumn(f"_ff_{c}", F.last(c, ignorenulls=True).over(running))

    # One summary row per (key, slot): the values at its last row in scan order.
    order_struct = F.struct(*[F.col(c) for c in order])
    pick = F.min_by if reverse else F.max_by
    aggs = [pick(F.struct(*[F.col(c) for c in lag]), order_struct).alias("_last")] if lag else []
    for c in ffill:
        aggs.append(pick(F.col(c), F.when(F.col(c).isNotNull(), order_struct)).alias(f"_lastnn_{c}"))
    aggs.append(F.count(F.lit(1)).alias("_n"))
    summary = cut.groupBy(*keys, SLOT).agg(*aggs)

    # Carry into each slot what the slots before it end with: one row per (key, slot).
    ws = Window.partitionBy(*keys).orderBy(F.col(SLOT).desc() if reverse else F.col(SLOT))
    before = ws.rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = []
    if lag:
        carry_cols.append(F.lag("_last").over(ws).alias("_carry"))
    for c in ffill:
        carry_cols.append(F.last(f"_lastnn_{c}", ignorenulls=True).over(before).alias(f"_carryff_{c}"))
    carry = summary.select(*keys, SLOT, *carry_cols)

    out = local.join(carry, [*keys, SLOT], "left")
    first_here = F.col(RN) == 1
    for c in lag:
        out = out.withColumn(f"prev_{c}", F.when(first_here, F.col(f"_carry.{c}")).otherwise(F.col(f"_lag_{c}")))
    for c in ffill:
        out = out.withColumn(f"ffill_{c}", F.coalesce(F.col(f"_ff_{c}"), F.col(f"_carryff_{c}")))
    if lag:
        out = out.withColumn("is_first", first_here & F.col("_carry").isNull())
    else:
        out = out.withColumn("is_first", F.lit(None).cast("boolean"))
    drop = [SLOT, RN, "_carry"] + [f"_lag_{c}" for c in lag] + [f"_ff_{c}" for c in ffill] + [
        f"_carryff_{c}" for c in ffill]
    return out.drop(*[d for d in drop if d in out.columns])
