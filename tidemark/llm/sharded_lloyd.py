"""Centroid clustering by Lloyd's rounds, with the dimensions dealt over shards.

Vectors are cut into blocks of columns.  A task works out the exact squared distances of its block
of some vectors to its slice of every centroid; the blocks' distances are added per vector, which
gives the nearest centroid; then each shard averages its own columns into its next slice.  So no
task needs a whole vector or a whole centroid, and wide vectors only mean more shards.
All arithmetic is in whole numbers: results don't depend on the order of rows or tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.shared import settle

#: Columns of a shard, and vectors whose blocks travel together.
WIDTH, TOGETHER = 32, 256
#: Components must be smaller than this, so that squared distances fit 64 bits.
LIMIT = 1 << 27

_TILE = "part string, shard int, n int, ids binary, values binary"


def whole_vectors(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """(vec_id, values array<long>) with values = floor(scale * component), for vectors of exactly
    ``dimensions`` components, none of them null or non-finite.  Others are left out."""
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))

    fit = (F.size("embedding") == dimensions) & F.forall("embedding", finite)
    return vectors.where(fit).select(
        F.col("vec_id").cast("long"), F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("values"))


def _starts(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The k vectors that come first by a hash of their id: one row per centroid."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    rows = vectors.select(order.alias("order"), "values").orderBy("order", "values").limit(k).collect()
    return np.array([r["values"] for r in rows], np.int64)


def _tiles(vectors: DataFrame) -> DataFrame:
    """Blocks of columns of some vectors each; the first shard's rows also hold the ids."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, n = TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, len(batch), TOGETHER):
                some = batch.iloc[at:at + TOGETHER]
                m = np.stack(some["values"].to_numpy())
                if np.abs(m).max() >= LIMIT:
                    raise ValueError(f"a vector has a scaled component of {LIMIT} or more")
                ids = some["unnamed"].to_numpy(bool).tobytes() + some["vec_id"].to_numpy(np.int64).tobytes()
                yield pd.DataFrame([(f"{task}-{n}", s, len(m), ids if s == 0 else None,
                                     np.ascontiguousarray(m[:, c:c + WIDTH], np.int32).tobytes())
                                    for s, c in enumerate(range(0, m.shape[1], WIDTH))],
                                   columns=["part", "shard", "n", "ids", "values"])
                n += 1

    # A null among whole numbers would turn them into doubles on their way to pandas.
    ids = (F.col("vec_id").isNull().alias("unnamed"), F.coalesce("vec_id", F.lit(0)).alias("vec_id"))
    return vectors.select(*ids, "values").mapInPandas(run, _TILE)


def squared_distances(block: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of every row of ``block`` to every row of ``centroids``."""
    # Products of doubles are exact while every sum stays under 2**53.
    small = max(np.abs(block).max(), np.abs(centroids).max()) < 1 << 22
    a, c = (x.astype(np.float64 if small else np.int64) for x in (block, centroids))
    return ((a * a).sum(axis=1)[:, None] - 2 * (a @ c.T) + (c * c).sum(axis=1)).astype(np.int64)


def _nearest(tiles: DataFrame, slices: DataFrame, k: int, finish, schema: str) -> DataFrame:
    """Assign every vector, then ``finish`` each task's stream of (ids, blocks by shard, cluster, distance)."""
    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            far = []
            for values, own in zip(batch["values"], batch["slice"]):
                c = np.frombuffer(own, np.int32).reshape(k, -1)
                d = squared_distances(np.frombuffer(values, np.int32).reshape(-1, c.shape[1]), c)
                far.append((d.astype(np.int32) if d.max() < 1 << 31 else d).tobytes())
            yield batch.drop(columns="slice").assign(far=far)

    def assigned(batches: Iterator[pd.DataFrame]):
        part, ids, blocks, total = None, None, {}, 0
        for batch in batches:
            for row in batch.itertuples(index=False):
                if row.part != part:
                    if blocks:
                        yield ids, blocks, total.argmin(axis=1), total.min(axis=1)
                    part, ids, blocks, total = row.part, None, {}, 0
                ids = row.ids if row.shard == 0 else ids
                total = total + np.frombuffer(row.far, np.int32 if len(row.far) == 4 * row.n * k else np.int64).reshape(row.n, k)
                blocks[row.shard] = np.frombuffer(row.values, np.int32).reshape(row.n, -1)
        if blocks:
            yield ids, blocks, total.argmin(axis=1), total.min(axis=1)

    return (tiles.join(F.broadcast(slices), "shard").mapInPandas(partial, f"{_TILE}, far binary")
            .repartition("part").sortWithinPartitions("part", "shard")
            .mapInPandas(lambda batches: finish(assigned(batches)), schema))


def _next_slices(tiles: DataFrame, slices: DataFrame, k: int) -> DataFrame:
    """Every shard's slice after one round: floors of the means; a centroid without vectors stays."""
    def sums(stream) -> Iterator[pd.DataFrame]:
        total, count = {}, np.zeros(k, np.int64)
        for _, blocks, cluster, _ in stream:
            count += np.bincount(cluster, minlength=k)
            for shard, block in blocks.items():
                mine = total.setdefault(shard, np.zeros((k, block.shape[1]), np.int64))
                np.add.at(mine, cluster, block)
        yield pd.DataFrame([(shard, t.tobytes(), count.tobytes()) for shard, t in total.items()],
                           columns=["shard", "slice", "count"])

    def update(rows: pd.DataFrame) -> pd.DataFrame:
        old = rows["count"].isna()
        before = np.frombuffer(rows["slice"][old].iloc[0], np.int32).reshape(k, -1)
        new = rows[~old]
        total = sum((np.frombuffer(s, np.int64).reshape(k, -1) for s in new["slice"]), np.zeros(before.shape, np.int64))
        count = sum((np.frombuffer(c, np.int64) for c in new["count"]), np.zeros(k, np.int64))[:, None]
        after = np.where(count > 0, total // np.maximum(count, 1), before).astype(np.int32)
        return pd.DataFrame({"shard": rows["shard"].iloc[:1], "slice": [after.tobytes()]})

    # One row per task and shard, however many vectors there are.
    summed = _nearest(tiles, slices, k, sums, "shard int, slice binary, count binary")
    return summed.unionByName(slices.withColumn("count", F.lit(None).cast("binary"))).groupBy("shard").applyInPandas(
        update, "shard int, slice binary")


def cluster(vectors: DataFrame, k: int, rounds: int, dimensions: int = 64, scale: int = 256, seed: int = 0) -> DataFrame:
    """(vec_id, cluster int, distance, cluster_inertia, inertia long, centroid_sha256) of every vector
    with ``dimensions`` finite components, after ``rounds`` rounds from k of the vectors.

    Components count as floor(scale * x).  Ties go to the smaller cluster number; distances are
    squared.  Inertia sums them, over the cluster and over all.  The digest is of the centroid's
    whole numbers, joined by commas.  Vectors that are null, of another length or hold null or
    non-finite components give no row; repeated rows and null ids each give theirs.  Fewer than k
    vectors make as many clusters; none give an empty table.  Scaled components of 2**27 and more
    are an error.  The driver holds the centroids, never vectors.
    """
    spark = vectors.sparkSession
    whole = whole_vectors(vectors, dimensions, scale)
    start = _starts(whole, k, seed)
    schema = "vec_id long, cluster int, distance long"
    if not len(start):
        return spark.createDataFrame([], f"{schema}, cluster_inertia long, inertia long, centroid_sha256 string")
    k = len(start)
    tiles = settle(_tiles(whole), "vector-blocks")
    slices = spark.createDataFrame(
        [(s, np.ascontiguousarray(start[:, c:c + WIDTH], np.int32).tobytes()) for s, c in enumerate(range(0, dimensions, WIDTH))],
        "shard int, slice binary")
    for _ in range(rounds):
        slices = settle(_next_slices(tiles, slices, k), "centroid-slices")

    def rows(stream) -> Iterator[pd.DataFrame]:
        for ids, _, cluster, distance in stream:
            n = len(cluster)
            known = pd.arrays.IntegerArray(np.frombuffer(ids, np.int64, n, n).copy(), np.frombuffer(ids, bool, n).copy())
            yield pd.DataFrame({"vec_id": known, "cluster": cluster, "distance": distance})

    found = settle(_nearest(tiles, slices, k, rows, schema), "clusters")
    final = np.hstack([np.frombuffer(r["slice"], np.int32).reshape(k, -1) for r in slices.orderBy("shard").collect()])
    inertia = {r["cluster"]: r["s"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()}
    about = spark.createDataFrame(
        [(c, s, sum(inertia.values()), hashlib.sha256(",".join(map(str, final[c].tolist())).encode()).hexdigest())
         for c, s in inertia.items()], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select(*found.columns, *about.columns[1:])
