"""Exact top-k by inner product over a pivot-distance index.

Each vector is keyed by its nearest pivot and its distance to it.  Sorted by that key, a table
falls into annuli around the pivots, stored as blocks of vectors.  A query starts in the annulus
it lies in itself, which gives a k-th score to beat; the triangle inequality then rules out every
block too near to or too far from its pivot, and only the others are multiplied.

Inner products become distances by one more coordinate that gives all vectors the same length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.shared import settle

#: Pivots, drawn from the table by a hash of the id.
PIVOTS = 64
#: Vectors of a block, and queries that are multiplied with it at once.
BLOCK, QUERIES = 512, 256
#: Results of larger size than this are not exact in double precision.
_EXACT = float(1 << 53)
_SLACK = 1e-6


def scaled_vectors(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """(vec_id, vector array<long>): floor(scale * component), the component as double.

    Rows with a null id, and vectors that are null, empty or hold null or non-finite components, are left out."""
    fine = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return (vectors.where("vec_id is not null and size(embedding) > 0").where(fine)
            .select("vec_id", F.transform("embedding", lambda v: F.floor(v.cast("double") * scale)).alias("vector")))


def _matrix(vectors, length: int) -> np.ndarray:
    out = np.zeros((len(vectors), length), np.int64)
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


def _scores(q: np.ndarray, x: np.ndarray) -> np.ndarray:
    most = float(np.abs(q).max(initial=0)) * float(np.abs(x).max(initial=0)) * q.shape[1]
    return (q.astype(float) @ x.T.astype(float)).astype(np.int64) if most < _EXACT else q @ x.T


def _apart(q: np.ndarray, q_last: np.ndarray, p: np.ndarray, p_last: np.ndarray) -> np.ndarray:
    """Distances between two sets of lengthened vectors."""
    q, p = np.column_stack([q, q_last]).astype(float), np.column_stack([p, p_last]).astype(float)
    return np.sqrt(np.maximum((q ** 2).sum(1)[:, None] + (p ** 2).sum(1)[None] - 2 * q @ p.T, 0))


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): the k highest inner products of each query, exactly.

    Both tables are (vec_id, vector array<long>).  A vector with the query's own id is not its
    result.  Ties go to the smaller vec_id; with fewer vectors than k all are returned.  Shorter
    vectors count as filled with zeros.  Repeated rows count once.  Empty tables give no rows.
    """
    queries, vectors = queries.select("vec_id", "vector").distinct(), vectors.select("vec_id", "vector").distinct()
    length_sq = F.aggregate("vector", F.lit(0.0), lambda s, v: s + v.cast("double") * v)
    everything = settle(vectors.withColumn("asks", F.lit(False)).unionByName(queries.withColumn("asks", F.lit(True)))
                        .withColumn("size_sq", length_sq), "pivot-vectors")
    span = everything.agg(F.max("size_sq").alias("sq"), F.max(F.size("vector")).alias("length")).first()
    most, length = span["sq"] or 0.0, span["length"] or 0
    pivots = _matrix([r["vector"] for r in everything.where("not asks").orderBy(F.xxhash64("vec_id"), "vec_id")
                      .limit(PIVOTS).select("vector").collect()] or [[0] * length], length)
    last = lambda x: np.sqrt(np.maximum(most - (x.astype(float) ** 2).sum(1), 0))
    pivots_last = last(pivots)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            x = _matrix(b["vector"], length)
            far = _apart(x, np.where(b["asks"], 0.0, last(x)), pivots, pivots_last)
            yield pd.DataFrame({"pivot": far.argmin(1), "distance": far.min(1), "asks": b["asks"], "vec_id": b["vec_id"],
                                "vector": [v.tobytes() for v in x]})

    keyed = settle(everything.select("vec_id", "vector", "asks").mapInPandas(
        assign, "pivot int, distance double, asks boolean, vec_id long, vector binary"), "pivot-keyed")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Blocks of neighbours on a pivot's scale; queries among them learn a score to beat."""
        for batch in batches:
            for pivot, rows in batch.groupby("pivot"):
                for at in range(0, len(rows), BLOCK):
                    g = rows.iloc[at:at + BLOCK]
                    x, ids, asks = _stack(g["vector"], length), g["vec_id"].to_numpy(), g["asks"].to_numpy()
                    here, out = g[~asks], []
                    if len(here):
                        out.append({"asks": False, "pivot": pivot, "low": here["distance"].min(), "high": here["distance"].max(),
                                    "ids": ids[~asks].tobytes(), "vectors": x[~asks].tobytes(), "to_beat": b""})
                    if asks.any():
                        s = np.where(ids[asks][:, None] == ids[~asks][None], np.iinfo(np.int64).min, _scores(x[asks], x[~asks]))
                        worst = np.full(int(asks.sum()), np.iinfo(np.int64).min)
                        if s.shape[1] >= k:
                            worst = np.partition(s, s.shape[1] - k, axis=1)[:, s.shape[1] - k]
                        out.append({"asks": True, "pivot": pivot, "low": 0.0, "high": 0.0, "ids": ids[asks].tobytes(),
                                    "vectors": x[asks].tobytes(), "to_beat": worst.tobytes()})
                    yield pd.DataFrame(out)

    packed = settle(keyed.repartitionByRange("pivot", "distance", "vec_id").sortWithinPartitions("pivot", "distance", "vec_id")
                    .mapInPandas(pack, "asks boolean, pivot int, low double, high double, ids binary, vectors binary, to_beat binary"),
                    "pivot-blocks")

    def annuli(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """For each pivot, the queries that need some of it, and the annulus that they need."""
        for b in batches:
            q = _stack([b"".join(b["vectors"])], length).reshape(-1, length)
            ids, beat = (np.frombuffer(b"".join(b[c]), np.int64) for c in ("ids", "to_beat"))
            for at in range(0, len(q), QUERIES):
                some, least = q[at:at + QUERIES], beat[at:at + QUERIES].astype(float)
                far = _apart(some, np.zeros(len(some)), pivots, pivots_last)
                # score = (|q|^2 + most - distance^2) / 2, so a score to beat is a distance to stay within.
                reach = np.sqrt(np.maximum((some.astype(float) ** 2).sum(1) + most - 2 * least, 0)) * (1 + _SLACK) + _SLACK
                yield pd.DataFrame({
                    "pivot": np.arange(len(pivots)), "inner": (far - reach[:, None]).min(0), "outer": (far + reach[:, None]).max(0),
                    "q_ids": ids[at:at + QUERIES].tobytes(), "q_vectors": some.tobytes(), "q_beat": beat[at:at + QUERIES].tobytes()})

    asked = settle(packed.where("asks").select("ids", "vectors", "to_beat").mapInPandas(
        annuli, "pivot int, inner double, outer double, q_ids binary, q_vectors binary, q_beat binary"), "pivot-queries")

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for r in b.itertuples():
                q_ids, ids, beat = (np.frombuffer(v, np.int64) for v in (r.q_ids, r.ids, r.q_beat))
                s = _scores(_stack([r.q_vectors], length).reshape(-1, length), _stack([r.vectors], length).reshape(-1, length))
                i, j = np.nonzero((s >= beat[:, None]) & (q_ids[:, None] != ids[None]))
                order = np.lexsort((ids[j], -s[i, j], i))
                i, j = i[order], j[order]
                place = np.arange(len(i)) - np.searchsorted(i, i)
                i, j = i[place < k], j[place < k]
                yield pd.DataFrame({"query_id": q_ids[i], "vec_id": ids[j], "score": s[i, j]})

    blocks = packed.where("not asks").select("pivot", "low", "high", "ids", "vectors")
    hits = (blocks.join(asked, "pivot").where("high >= inner and low <= outer")
            .select("q_ids", "q_vectors", "q_beat", "ids", "vectors")
            .mapInPandas(multiply, "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _stack(vectors, length: int) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), np.int64).reshape(-1, max(length, 1))
