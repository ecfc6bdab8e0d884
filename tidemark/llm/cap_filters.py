"""Near-duplicate vectors through spherical-cap filters.

A filter is a direction; a vector belongs to it when their inner product exceeds a bound, so
vectors close to each other share filters and others seldom do.  The directions are product
codes: a rotated vector is cut into four parts with a random codebook each, and a filter is one
code word per part.  A few sums per part find every filter of a vector among a million without
trying them all.  Vectors that meet in a filter are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.shared import settle, stream_groups

PARTS = 4
#: Independent sets of directions.  A pair at cosine 0.93 shares no filter of one set in about one
#: case in five, of all of them in about one in thirty thousand.
TURNS = 6
#: Filters of a vector in each set, on average; and at least, as some exceed the bound seldom.
PER_VECTOR, AT_LEAST = 8, 6
#: Vectors compared at once; a fuller filter is compared block by block.
BLOCK = 1024


@dataclass(frozen=True)
class CapFilters:
    """Random product codes for vectors of one length."""

    turn: np.ndarray
    codes: np.ndarray  # parts x words x part length
    bound: float

    @classmethod
    def draw(cls, length: int, words: int, seed: int) -> CapFilters:
        rng = np.random.default_rng(seed)
        wide = -(-max(length, PARTS) // PARTS) * PARTS
        turn = np.linalg.qr(rng.normal(size=(wide, wide)))[0][:length]
        codes = rng.normal(size=(PARTS, words, wide // PARTS))
        codes /= np.linalg.norm(codes, axis=2, keepdims=True)
        z = NormalDist().inv_cdf(1 - min(PER_VECTOR / words ** PARTS, 0.5))
        return cls(turn, codes, z * (PARTS / wide) ** 0.5)

    def decode(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, filter) for every filter that a row of unit vectors exceeds."""
        words = self.codes.shape[1]
        parts = (x @ self.turn).reshape(len(x), PARTS, -1)
        s = np.einsum("npd,pwd->pnw", parts, self.codes)
        left = (s[0][:, :, None] + s[1][:, None, :]).reshape(len(x), -1)
        right = (s[2][:, :, None] + s[3][:, None, :]).reshape(len(x), -1)
        # The best sums of either half hold AT_LEAST good filters; the least of them is the row's own bound.
        few = min(AT_LEAST, words * words)
        top = lambda a: -np.partition(-a, few - 1, axis=1)[:, :few]
        sums = (top(left)[:, :, None] + top(right)[:, None, :]).reshape(len(x), -1)
        bound = np.minimum(self.bound, -np.partition(-sums, few - 1, axis=1)[:, few - 1]) - 1e-12
        row, a = np.nonzero(left >= (bound - right.max(axis=1))[:, None])
        found_row, found = [], []
        for at in range(0, len(row), 4096):
            r, half = row[at:at + 4096], a[at:at + 4096]
            i, b = np.nonzero(left[r, half][:, None] + right[r] >= bound[r][:, None])
            found_row.append(r[i])
            found.append(half[i] * words * words + b)
        return np.concatenate(found_row or [row]), np.concatenate(found or [a])


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.array(vectors.tolist(), np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def near_vectors(vectors: DataFrame, at_least: float = 0.93) -> DataFrame:
    """(vec_id, n_links, component_id) for rows (vec_id, embedding, label).

    Vectors with equal labels link when their cosine, in double precision, is ``at_least`` or
    more.  n_links counts the other vectors linked directly; component_id is the smallest vec_id
    reachable.  A null label, and a vector that is null, empty, zero or holds null or non-finite
    components, links with nothing.  Vectors of different length don't link.  Repeated rows
    count as one vector and come back as often as given.  Other columns are not read.

    No pair below the threshold links; ``TURNS`` says how seldom one above it is missed.  Equal
    vectors are compared as one.
    """
    size = F.aggregate("embedding", F.lit(0.0), lambda s, v: s + v.cast("double") * v.cast("double"))
    rows = vectors.select("vec_id", "label", "embedding")
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & size.isNotNull()
                        & ~F.isnan(size) & (size > 0) & (size < float("inf")))
    distinct = settle(usable.groupBy("label", "embedding").agg(
        F.min("vec_id").alias("first"), F.count_distinct("vec_id").alias("copies")), "cap-vectors")
    n = distinct.count()
    words = 24
    while words ** PARTS < 6 * n:  # so that unrelated vectors seldom meet
        words = words * 3 // 2

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filters: dict[int, list[CapFilters]] = {}
        for batch in batches:
            for length, group in batch.groupby(batch["embedding"].map(len)):
                if length not in filters:
                    filters[length] = [CapFilters.draw(length, words, seed) for seed in range(TURNS)]
                for at in range(0, len(group), 512):
                    some = group.iloc[at:at + 512]
                    unit = _unit(some["embedding"])
                    rows_of, found_in = zip(*[f.decode(unit) for f in filters[length]])
                    row = np.concatenate(rows_of)
                    found = np.concatenate([x + t * words ** PARTS for t, x in enumerate(found_in)])
                    yield pd.DataFrame({"first": some["first"].to_numpy()[row], "label": some["label"].to_numpy()[row],
                                        "length": length, "filter": found})

    kind = dict(distinct.dtypes)["label"]
    members = settle(distinct.select("first", "label", "embedding").mapInPandas(
        assign, f"first long, label {kind}, length int, filter long"), "cap-members")
    key = ["label", "length", "filter"]
    met = members.groupBy(*key).agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"),
                                    F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    shared = settle(members.join(settle(met, "cap-met"), key), "cap-shared")
    # A pair may meet in several filters; it counts in the first that both have.
    lists = shared.groupBy("first").agg(F.sort_array(F.collect_set("filter")).alias("filters"))
    known = settle(distinct.join(lists, "first").select("first", "embedding", "copies", "filters"), "cap-known")
    own = F.pmod(F.xxhash64("first"), F.col("blocks")).cast("int")
    pairs = (shared.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}).drop("other", "blocks"))

    def compare(g: pd.DataFrame) -> pd.DataFrame | None:
        if len(g) < 2:
            return None
        x, this = _unit(g["embedding"]), g["filter"].iloc[0]
        near = x @ x.T >= at_least
        np.fill_diagonal(near, False)
        if g["low"].iloc[0] != g["high"].iloc[0]:  # pairs within a block have a group of their own
            near &= g["own"].to_numpy()[:, None] != g["own"].to_numpy()[None]
        if not near.any():
            return None
        earlier = [f[f < this] for f in g["filters"]]
        cells, at = np.unique(np.concatenate(earlier), return_inverse=True)
        has = np.zeros((len(g), len(cells)), np.float32)
        has[np.repeat(np.arange(len(g)), [len(f) for f in earlier]), at] = 1
        counted = near & (has @ has.T == 0)
        root = np.arange(len(g))
        while True:
            lower = np.minimum(root, np.where(near, root, len(g)).min(axis=1))
            if (lower == root).all():
                break
            root = lower
        first = g["first"].to_numpy()
        return pd.DataFrame({"first": first, "links": counted @ g["copies"].to_numpy(), "root": first[root]})[near.any(axis=1)]

    found = settle(stream_groups(pairs.join(known, "first"), [*key, "low", "high"], ["first"], compare,
                                 "first long, links long, root long"), "cap-links")
    roots = components(found.select(F.col("first").alias("a"), F.col("root").alias("b")))
    # The smallest id of a component is the smallest among its distinct vectors' first ids.
    least = roots.groupBy("root").agg(F.min("node").alias("component"))
    groups = roots.join(least, "root").select(F.col("node").alias("first"), "component")
    links = found.groupBy("first").agg(F.sum("links").alias("links"))
    summary = settle(distinct.join(links, "first", "left").join(groups, "first", "left").where("copies > 1 or links > 0")
                     .select("label", "embedding", "first", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                             F.coalesce("component", "first").alias("component_id")), "cap-summary")
    return rows.join(summary, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("vec_id").isNotNull(), F.coalesce("component_id", "vec_id")).alias("component_id"))
