"""Centroid clusters equal those of a plain single-process version, odd vectors included."""

import hashlib
import math

from tidemark.llm.sharded_lloyd import cluster

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain(rows, k, rounds, dimensions, scale, seed):
    kept = [(i, [math.floor(x * scale) for x in v]) for i, v, _ in rows
            if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted((hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).hexdigest(), v) for i, v in kept)
    centroids = [v for _, v in order[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids))

    for _ in range(rounds):
        of = [nearest(v)[1] for _, v in kept]
        for j in range(len(centroids)):
            mine = [v for (_, v), c in zip(kept, of) if c == j]
            if mine:
                centroids[j] = [sum(col) // len(mine) for col in zip(*mine)]
    found = [(i, *reversed(nearest(v))) for i, v in kept]
    total = sum(d for _, _, d in found)
    return sorted(((i, c, d, sum(e for _, b, e in found if b == c), total,
                    hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()) for i, c, d in found), key=str)


def test_equals_plain_rounds_with_odd_vectors(spark):
    # Coarse values, so that ties, equal vectors and empty clusters come up; 40 columns make two shards.
    value = lambda i, j: float((i * 7 + j * j * 3 + i * j) % 5 - 2) / 4
    rows = [(i, [value(i % 90, j) for j in range(40)], "x") for i in range(400)]
    rows += [(7, rows[7][1], None), (None, rows[3][1], "y"), (500, None, ""), (501, [1.0] * 39, ""), (502, [], ""),
             (503, [None] + [0.0] * 39, ""), (504, [float("nan")] + [0.0] * 39, ""), (505, [float("-inf")] * 40, ""),
             (506, [90000.0] * 40, ""), (2**60 + 1, [-90000.5] * 40, "")]
    df = spark.createDataFrame(rows, SCHEMA).coalesce(2)
    for k, rounds, scale in ((12, 3, 4), (3, 1, 256), (5, 0, 256)):
        got = sorted(map(tuple, cluster(df, k, rounds, 40, scale, 2).collect()), key=str)
        stored = [tuple(r) for r in df.collect()]
        assert got == plain(stored, k, rounds, 40, scale, 2)


def test_few_and_no_vectors(spark):
    two = spark.createDataFrame([(1, [0.5, 0.5], ""), (2, [-0.5, 0.5], "")], SCHEMA)
    assert sorted((r["vec_id"], r["distance"]) for r in cluster(two, 9, 2, 2).collect()) == [(1, 0), (2, 0)]
    assert cluster(two, 9, 2, 3).count() == 0
