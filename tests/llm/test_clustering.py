"""Clusters against plain integer arithmetic."""

import hashlib
import math
import random

import pytest

from reelsmith.llm.clustering import cluster_vectors


def plain(rows, clusters, rounds, dimensions, scale=1024, seed=3):
    limit = math.isqrt((1 << 62) // dimensions) // 2
    kept = [(i, [max(-limit, min(limit, math.floor(scale * x))) for x in v]) for i, v in rows
            if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"{seed}:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        cluster = [nearest(v)[1] for _, v in kept]
        for k in range(len(centroids)):
            own = [v for (_, v), c in zip(kept, cluster, strict=True) if c == k]
            if own:
                centroids[k] = [sum(column) // len(own) for column in zip(*own, strict=True)]
    found = [(i, *nearest(v)) for i, v in kept]
    inertia = {k: sum(d for _, d, c in found if c == k) for k in range(len(centroids))}
    return [(i, k, d, inertia[k], sum(inertia.values()), centroids[k]) for i, d, k in found]


@pytest.mark.parametrize(("kind", "dimensions"), [("float", 3), ("double", 64)])
def test_matches_plain_arithmetic(spark, kind, dimensions):
    rng = random.Random(6)
    centres = [[rng.randint(-8, 8) / 4 for _ in range(dimensions)] for _ in range(5)]
    grid = lambda x: round(x * 512) / 512  # floats hold these exactly
    rows = [(i, [grid(x + rng.gauss(0, 0.3)) for x in rng.choice(centres)]) for i in range(300)]
    good = rows[0][1]
    rows += [(400, None), (401, []), (402, good[1:]), (403, [*good, 0.0]), (404, [None, *good[1:]]),
             (405, [float("nan"), *good[1:]]), (406, [float("-inf"), *good[1:]]), (407, [2.0 ** 60, *good[1:]]),
             (408, good), (408, good), (None, good)]
    table = spark.createDataFrame([(i, v, 0, 1) for i, v in rows], f"vec_id long, embedding array<{kind}>, cluster int, distance int")
    got = cluster_vectors(table.repartition(5), clusters=6, rounds=4, dimensions=dimensions).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(plain(rows, 6, 4, dimensions), key=repr)


def test_few_and_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    rows = [(1, [0.5, 0.25]), (2, [1.5, 0.25])]
    got = cluster_vectors(spark.createDataFrame(rows, schema), dimensions=2).collect()
    assert sorted(map(tuple, got)) == sorted(plain(rows, 8, 10, 2))
    assert cluster_vectors(spark.createDataFrame([], schema), dimensions=2).count() == 0
    assert cluster_vectors(spark.createDataFrame([(1, None), (2, [1.0])], schema), dimensions=2).count() == 0
