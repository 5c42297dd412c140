"""Clusters of integer vectors against a plain loop."""

import hashlib
import math

import numpy as np

from ledgerwatch.llm import clustering

SCHEMA = "vec_id long, embedding array<float>, cluster int, distance string"


def looped(rows, clusters, rounds, size, scale, seed):
    kept = [(k, [math.floor(scale * x) for x in v]) for k, v in rows if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: (hashlib.sha256(f"{seed}:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centres = [v for _, v in first[:clusters]]

    def nearest(vector):
        return min((sum((a - b) ** 2 for a, b in zip(vector, c, strict=True)), k) for k, c in enumerate(centres))

    for _ in range(rounds):
        groups = [[] for _ in centres]
        for _, v in kept:
            groups[nearest(v)[1]].append(v)
        centres = [[sum(x) // len(g) for x in zip(*g, strict=True)] if g else c for g, c in zip(groups, centres, strict=True)]
    return [(k, nearest(v)[1], nearest(v)[0]) for k, v in kept], centres


def order(rows):
    return sorted(rows, key=lambda r: tuple((x is None, x) for x in r))


def test_clusters_match_a_plain_loop(spark):
    rng = np.random.default_rng(4)
    rows = [(k, np.float32(rng.normal(k % 5, 0.4, 6)).tolist()) for k in range(400)]
    rows += [(7, rows[7][1]), (None, rows[3][1]), (900, None), (901, []), (902, [1.0] * 5), (903, [None, *[1.0] * 5])]
    rows += [(904, [math.nan] * 6), (905, [math.inf] * 6), (906, [1e30] * 6)]
    vectors = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA).repartition(3)
    near, table = clustering.centroid_clusters(vectors, clusters=5, rounds=4, size=6)
    expected, centres = looped([r for r in rows if r[0] != 906], 5, 4, 6, 1024, 3)
    found = [tuple(r) for r in near.collect()]
    assert order(found) == order(expected)
    table = {r.cluster: r for r in table.collect()}
    assert [table[k].centroid for k in range(5)] == centres
    assert [table[k].inertia for k in range(5)] == [sum(d for _, c, d in expected if c == k) for k in range(5)]


def test_fewer_vectors_than_clusters(spark):
    few = spark.createDataFrame([(1, [0.5, 1.0], 1, "x"), (2, [0.25, 0.0], 1, "x")], SCHEMA)
    near, table = clustering.centroid_clusters(few, size=2)
    assert sorted(r.cluster for r in near.collect()) == [0, 1] and table.count() == 2
    near, table = clustering.centroid_clusters(few.limit(0), size=2)
    assert near.count() == 0 and table.count() == 0
