"""Clusters equal a plain k-means in Python integers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from tessera.llm import queries
from tessera.llm.centroid_clusters import centroid_clusters, encode


def plain_clusters(rows, dimensions, clusters=8, rounds=10):
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:clusters]]

    def near(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        own = [near(v)[1] for _, v in kept]
        for k in range(len(centroids)):
            mine = [v for (_, v), o in zip(kept, own) if o == k]
            if mine:
                centroids[k] = [sum(c) // len(mine) for c in zip(*mine)]
    return [(i, near(v)[1], near(v)[0], tuple(centroids[near(v)[1]])) for i, v in kept]


def rows_of(found):
    assigned, clusters = found
    place = {r.cluster: tuple(r.centroid) for r in clusters.collect()}
    return [(r.vec_id, r.cluster, r.distance, place[r.cluster]) for r in assigned.collect()]


def in_order(rows):
    return sorted(rows, key=lambda r: (r[0] is None, r))


def test_equals_plain_clusters(spark):
    rng = random.Random(2)
    rows = [(i, [round(rng.gauss(i % 3, 1), 1 + i % 4) for _ in range(6)]) for i in range(300)]
    rows += [rows[5], (5, rows[6][1]), (None, rows[7][1]), (400, None), (401, []), (402, [1.0] * 5), (403, [None] * 6),
             (404, [float("nan")] * 6), (405, [float("inf")] * 6), (406, [0.0] * 6), (407, [0.0] * 6), (408, [-1e-9] * 6)]
    table = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<double>, cluster int")
    got = centroid_clusters(table.repartition(7), dimensions=6)
    assert in_order(rows_of(got)) == in_order(plain_clusters(rows, 6))
    assert sum(r.n for r in got[1].collect()) == 306


def test_few_and_no_vectors(spark):
    rows = [(1, [0.5, 0.25]), (2, [0.5, 0.25]), (3, [2.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id int, embedding array<float>")
    assert in_order(rows_of(centroid_clusters(table, dimensions=2))) == in_order(plain_clusters(rows, 2))
    assert centroid_clusters(table)[0].count() == 0
    assert centroid_clusters(table.limit(0))[1].count() == 0


def test_encoding_loses_nothing():
    rng = np.random.default_rng(0)
    few = rng.integers(0, 2, (500, 4))
    vectors = np.hstack([few, rng.integers(-900, 900, (500, 5))])
    blocks = encode(vectors)
    assert (np.hstack([b.entries[b.codes] for b in blocks]) == vectors).all()
    assert len(encode(few)) == 1 < len(blocks)


def test_query(spark, small_dir):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{small_dir}/embeddings.parquet").collect()]
    expected = plain_clusters(rows, 64)
    total, own = sum(r[2] for r in expected), {}
    for _, k, distance, _ in expected:
        own[k] = own.get(k, 0) + distance
    digest = lambda c: hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()
    got = [tuple(r) for r in queries.clustered_vectors(spark, small_dir).collect()]
    assert sorted(got) == sorted((i, k, d, own[k], total, digest(c)) for i, k, d, c in expected)
