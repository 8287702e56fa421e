"""Approximate nearest neighbours by inner product, with query-centred collision counting.

Every vector is projected onto a set of random lines, and each line keeps its vectors in
sorted order. A query opens a window around its own projection on every line. A vector
that falls into many of these windows at once is probably near; those above a collision
threshold are verified with exact inner products. While too few are found, all windows
widen (virtual rehashing), which only reads the newly covered ends of the sorted arrays.

Inner products are turned into distances by one extra coordinate that brings all vectors
to the same length. This only works well where it is small, so vectors of similar length
share a block, and each block is scaled by its own longest vector. Blocks have bounded size.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tessera.llm.scratch import Scratch

#: Lines with a sorted array, and how many of them a query uses: those on which it lies
#: farthest from the middle, where few vectors but its neighbours come close.
LINES, USED_LINES = 512, 32
#: Windows that a vector must share with the query to be verified.
COLLISIONS = 12
#: First half-width of the windows (projections have about unit spread) and its growth.
WIDTH, GROWTH = 0.8, 1.15
#: Windows widen until at least this share of a block, and this many vectors, are verified.
VERIFIED_SHARE, VERIFIED_LEAST = 0.07, 200
BLOCK_VECTORS, BLOCK_QUERIES = 16384, 4096
#: The longest vector of a block is at most this many times as long as the shortest.
LENGTHS = 1.05


def _matrix(table: pa.Table) -> np.ndarray:
    lists = table.column("vector").combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1).astype(np.float64)


class _Lines:
    """Sorted projections of one block of vectors."""

    def __init__(self, vectors: np.ndarray, seed: int):
        squares = np.einsum("ij,ij->i", vectors, vectors)
        longest = np.sqrt(squares.max())
        rest = 1 - squares / longest ** 2
        self.axes = np.random.default_rng(seed).standard_normal((vectors.shape[1] + 1, LINES))
        placed = vectors @ (self.axes[:-1] / longest) + np.sqrt(np.maximum(rest, 0))[:, None] * self.axes[-1]
        placed = np.ascontiguousarray(placed.T, np.float32)
        self.order = np.argsort(placed, axis=1)
        self.sorted = np.take_along_axis(placed, self.order, axis=1)
        self.n = len(vectors)

    def candidates(self, query: np.ndarray, wanted: int) -> np.ndarray:
        """At least ``wanted`` vectors that lie near the query on many of its lines."""
        centres = (query / np.linalg.norm(query) @ self.axes[:-1]).astype(np.float32)
        used = np.argpartition(-np.abs(centres), USED_LINES - 1)[:USED_LINES]
        low = high = [int(np.searchsorted(self.sorted[line], centres[line])) for line in used]
        hits, width = np.zeros(self.n, np.int64), WIDTH
        while True:
            ends = [np.searchsorted(self.sorted[line], (centres[line] - width, centres[line] + width)).tolist()
                    for line in used]
            fresh = [self.order[line, a:b] for line, (a, _), b in zip(used, ends, low)]
            fresh += [self.order[line, b:a] for line, (_, a), b in zip(used, ends, high)]
            hits += np.bincount(np.concatenate(fresh), minlength=self.n)
            near = np.flatnonzero(hits >= COLLISIONS)
            low, high = [a for a, _ in ends], [b for _, b in ends]
            if len(near) >= wanted or min(b - a for a, b in ends) == self.n:
                return near
            width *= GROWTH


def _search(k: int, seed: int):
    def search(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        out: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
        if len(vectors) and len(queries):
            ids, query_ids = vectors.column("id").to_numpy(), queries.column("id").to_numpy()
            x, q = _matrix(vectors), _matrix(queries)
            wanted = min(len(x), max(VERIFIED_LEAST, 4 * k, int(VERIFIED_SHARE * len(x))))
            lines = _Lines(x, seed) if wanted < len(x) else None
            for query_id, query in zip(query_ids, q):
                near = lines.candidates(query, wanted) if lines else np.arange(len(x))
                near = near[ids[near] != query_id]
                scores = x[near] @ query
                best = np.lexsort((ids[near], -scores))[:k]
                out["query_id"].append(np.full(len(best), query_id))
                out["vec_id"].append(ids[near[best]])
                out["score"].append(scores[best])
        flat = {name: np.concatenate(parts) if parts else np.empty(0) for name, parts in out.items()}
        return pa.table({"query_id": pa.array(flat["query_id"].astype(np.int64)),
                         "vec_id": pa.array(flat["vec_id"].astype(np.int64)), "score": pa.array(flat["score"])})
    return search


def _usable(vectors: DataFrame) -> DataFrame:
    vector = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select(F.col("vec_id").cast("long").alias("id"), vector.alias("vector")) \
        .where(F.col("id").isNotNull() & F.col("vector").isNotNull() & finite) \
        .withColumn("norm", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))).where("norm > 0") \
        .withColumn("dim", F.size("vector")).withColumn("band", F.round(F.log("norm") / math.log(LENGTHS)))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, seed: int = 7) -> DataFrame:
    """The ``k`` vectors of largest inner product with each query, as far as found.

    Both tables need vec_id (long) and embedding (array of numbers); other columns are
    ignored. Vectors that are null, zero, or hold null or non-finite components take no
    part, and vectors only meet queries of their own length. A query never finds rows of
    its own vec_id. Returns query_id, rank (from 1), vec_id and score, the inner product
    in double precision; ties go to the smaller vec_id. Fewer than ``k`` rows are
    returned only for queries with fewer candidates.
    """
    scratch = Scratch(vectors.sparkSession)
    base, asked = scratch.save(_usable(vectors), "vectors"), scratch.save(_usable(queries), "queries")
    sizes = base.groupBy("dim", F.col("band").alias("band")).agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias("blocks"))
    chunks = asked.groupBy("dim").agg(F.ceil(F.count("*") / BLOCK_QUERIES).alias("chunks"))
    shape = sizes.join(chunks, "dim")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n))
    keys = ["dim", "band", "block", "chunk"]
    left = base.join(shape, ["dim", "band"]).select(
        "dim", "band", own("blocks").alias("block"), every("chunks").alias("chunk"), "id", "vector")
    right = asked.drop("band").join(shape, "dim").select(
        "dim", "band", every("blocks").alias("block"), own("chunks").alias("chunk"), "id", "vector")
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)) \
        .applyInArrow(_search(k, seed), "query_id long, vec_id long, score double")
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return scratch.result(found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k))
