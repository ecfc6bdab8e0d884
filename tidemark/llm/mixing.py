"""Mixing sources to target weights with pivotal dependent rounding.

Every document of a source has the same expected number of copies, target / size of the
source.  Its whole part is certain; the fractional parts are rounded together: two
documents meet, and the mass of one moves at random to the other until one of them is
integral.  The sum of copies stays what it was, so a source's words come out near its
target instead of spreading as independent draws would.

Spark deals a source into bounded blocks of documents of similar length.  A block leaves at
most one fractional document; those meet in the next level, until one is left per source.
"""

from __future__ import annotations

from functools import reduce
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.shared import settle

#: Words are runs of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
BLOCK = 4096
#: Blocks whose left-over documents meet in one block of the next level.
FAN_IN = 256
_EPS = 1e-9


def word_count(text: Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   most: int = MOST_COPIES) -> DataFrame:
    """(source, source_size, n_rows, target) from (source, size) rows.

    Sources in code-point order, null last, take ``weights`` in turn and share the total
    size by them; no target exceeds ``most`` times its source, and the excess is shared
    among the others by weight.  The capped sources are those with the least room per
    weight, so one running sum over the sources (one row each) finds them.
    """
    per_source = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_rows"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    w = F.element_at(F.array(*[F.lit(float(x)) for x in weights]), (place % len(weights) + 1).cast("int"))
    rows = per_source.withColumn("w", w).withColumn("cap", F.lit(float(most)) * F.col("source_size"))
    everything = Window.partitionBy()
    upto = Window.orderBy(F.col("cap") / F.col("w"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    rows = rows.withColumns({
        "left": F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(upto), F.lit(0.0)),
        "w_left": F.sum("w").over(everything) - F.coalesce(F.sum("w").over(upto), F.lit(0.0))})
    # The share per weight at the first source that stays under its cap holds for all later ones.
    share = F.min(F.when(F.col("cap") >= F.col("w") * F.col("left") / F.col("w_left"),
                         F.struct((F.col("cap") / F.col("w")).alias("at"),
                                  (F.col("left") / F.col("w_left")).alias("share")))).over(everything)["share"]
    return rows.select("source", "source_size", "n_rows", F.least("cap", F.col("w") * share).alias("target"))


def pivotal(p: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Round probabilities in order, pair by pair; at most one entry stays fractional.

    When a and b meet and a + b <= 1, one of them takes the sum and the other ends at 0;
    else one ends at 1 and the other keeps the rest.  Either way each keeps its expected value.
    """
    p = p.astype(float).tolist()
    open_at = -1
    for i, u in enumerate(draws.tolist()):
        if not _EPS < p[i] < 1 - _EPS:
            p[i] = round(p[i])
            continue
        if open_at < 0:
            open_at = i
            continue
        a, b = p[open_at], p[i]
        total = a + b
        if total <= 1:
            keeps = u * total < a
            p[open_at], p[i] = (total, 0.0) if keeps else (0.0, total)
        else:
            keeps = u * (2 - total) < 1 - a  # a keeps the rest, b becomes whole
            p[open_at], p[i] = (total - 1, 1.0) if keeps else (1.0, total - 1)
        open_at = open_at if _EPS < p[open_at] < 1 - _EPS else i
        if not _EPS < p[open_at] < 1 - _EPS:
            p[open_at] = round(p[open_at])
            open_at = -1
    return np.array(p)


def _round_blocks(rows: DataFrame, seed: int, last: bool) -> DataFrame:
    """Round the fractions p of each (source, block); the last level also settles what is left."""
    def fold(g: pd.DataFrame) -> pd.DataFrame:
        g = g.sort_values(["size", "doc_id"], kind="stable")
        name = f"{seed}/{g['source'].iloc[0]}/{g['block'].iloc[0]}/{last}"
        draws = np.random.default_rng(crc32(name.encode())).random(len(g) + 1)
        p = pivotal(g["p"].to_numpy(), draws[1:])
        if last:
            p = np.where((p > _EPS) & (p < 1 - _EPS), draws[0] < p, p)
        return g.assign(p=p)

    return settle(rows.groupBy("source", "block").applyInPandas(fold, rows.schema), "mix-level")


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES,
        seed: int = 1) -> DataFrame:
    """Copies of each document in the mix: (doc_id, source, size, source_size, target, copies).

    One row per input row.  A null source is a source of its own, last in order.  A null or
    blank text has size 0 and takes no copies.  Repeated rows are rounded each for itself.
    A null id is allowed.  Draws depend on the source, the block and ``seed`` only, so reruns
    agree.  Other columns of ``docs`` are not read; an empty table gives no rows.
    """
    sized = settle(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    targets = settle(source_targets(sized, weights, most), "mix-targets").withColumnRenamed("source", "of")
    rate = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sizes_apart = F.floor(2 * F.log2(F.col("size") + 1))
    rows = sized.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of").withColumns({
        "whole": F.floor(rate + _EPS),
        # Documents of similar length share a block, so that mass moves between equals.
        "block": sizes_apart * F.ceil(F.col("n_rows") / BLOCK) + F.pmod(
            F.xxhash64("doc_id", "size"), F.ceil(F.col("n_rows") / BLOCK)),
    }).withColumn("p", F.greatest(rate - F.col("whole"), F.lit(0.0))).drop("n_rows")

    between = (F.col("p") > _EPS) & (F.col("p") < 1 - _EPS)
    done, open_rows = [rows.where(~between)], rows.where(between)
    blocks = rows.agg(F.max("block")).first()[0] or 0
    while blocks:
        level = _round_blocks(open_rows, seed, last=False)
        done.append(level.where(~between))
        blocks //= FAN_IN
        open_rows = level.where(between).withColumn("block", F.floor(F.col("block") / FAN_IN))
    done.append(_round_blocks(open_rows, seed, last=True))
    return reduce(DataFrame.unionByName, done).select(
        "doc_id", "source", "size", "source_size", "target",
        (F.col("whole") + F.round("p")).cast("long").alias("copies"))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES,
                    seed: int = 1) -> DataFrame:
    """``docs`` with every row repeated as often as the mix takes it (0 to ``most`` times).

    Columns stay as they are.  Rows are matched by doc_id; where rows share an id, each takes
    the largest number of copies given to one of them.
    """
    taken = mix(docs, weights, most, seed).groupBy(F.col("doc_id").alias("_of")).agg(
        F.max("copies").alias("_copies")).where("_copies > 0")
    return (docs.join(taken, F.col("doc_id").eqNullSafe(F.col("_of")))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
            .select(*[docs[c] for c in docs.columns]))
