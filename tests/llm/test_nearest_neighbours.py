"""Recall and exact scores of the neighbour search against brute force."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import nearest_neighbours as nn


#: Factors that change the lengths of the vectors, all 1 in the table.
LENGTHS = {"equal": "1", "one long": "if(vec_id = 3, 5, 1)", "uneven": "1 + pmod(hash(vec_id), 100) / 50"}


@pytest.mark.parametrize("lengths", LENGTHS)
def test_recall_and_scores(spark, data_root, lengths):
    table = spark.read.parquet(os.path.join(data_root, "sf0.1", "embeddings.parquet")).select("vec_id", "embedding")
    if lengths != "equal":
        factor = F.expr(LENGTHS[lengths]).cast("double")
        table = table.select("vec_id", F.transform("embedding", lambda x: x * factor).alias("embedding"))
    rows = table.toPandas()
    x, ids = np.stack(rows.embedding).astype(float), rows.vec_id.to_numpy()
    found: dict = {}
    for r in nn.nearest_neighbours(table, table.where("vec_id % 20 = 0"), 20).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = 0
    for q in np.flatnonzero(ids % 20 == 0):
        scores = x @ x[q]
        scores[q] = -np.inf
        best = set(ids[np.argsort(-scores)[:20]].tolist())
        got = found[ids[q]]
        assert len(got) == 20 and got == sorted(got, key=lambda g: (-g[1], g[0]))
        place = {v: i for i, v in enumerate(ids.tolist())}
        assert all(abs(scores[place[v]] - s) < 1e-12 for v, s in got)
        hits += len(best & {v for v, _ in got})
    assert hits / (20 * len(found)) >= 0.9, hits / (20 * len(found))


def test_odd_vectors(spark):
    rows = [(0, [1.0, 0.0]), (20, [0.0, 2.0]), (1, [3.0, 1.0]), (2, [3.0, 1.0]), (3, None), (4, [0.0, 0.0]),
            (5, [float("nan"), 1.0]), (6, [None, 1.0]), (7, [1.0, 2.0, 3.0]), (40, [float("inf"), 1.0]), (60, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = nn.nearest_neighbours(table, table.where("vec_id % 20 = 0"), 20).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 3.0), (0, 2, 2, 3.0), (0, 3, 20, 0.0),
                                       (20, 1, 1, 2.0), (20, 2, 2, 2.0), (20, 3, 0, 0.0)]
    assert nn.nearest_neighbours(table.limit(0), table, 20).count() == 0
