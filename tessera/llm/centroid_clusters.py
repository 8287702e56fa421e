"""k-means in whole numbers over dictionary-encoded vectors.

Rows are kept in chunks. Within a chunk neighbouring dimensions form blocks, and every
block has a dictionary of the distinct subvectors that occur there, so nothing is lost. A
round measures each dictionary entry against the centroids once; the distance of a vector is
the sum over its codes, and the sums that move the centroids come from how often each entry
is used. Only centroids and their sums travel.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from tessera.llm.scratch import Scratch

#: Components become whole multiples of 1 / SCALE, up to this size.
SCALE, LARGEST = 1024, 1 << 26
#: Neighbouring blocks merge if their joint dictionary has at most this share of the chunk's rows.
DICTIONARY_SHARE = 0.25


@dataclass
class Block:
    """The distinct subvectors of neighbouring dimensions, and for each row which one it holds."""

    entries: np.ndarray
    codes: np.ndarray


def encode(vectors: np.ndarray) -> list[Block]:
    """Dictionary-encode the columns, in blocks as wide as their dictionaries allow."""
    if vectors.shape[1] == 1:
        values, codes = np.unique(vectors, return_inverse=True)
        return [Block(values[:, None], codes.ravel())]
    half = vectors.shape[1] // 2
    left, right = encode(vectors[:, :half]), encode(vectors[:, half:])
    if len(left) == len(right) == 1:
        (a,), (b,) = left, right
        pairs, codes = np.unique(a.codes * len(b.entries) + b.codes, return_inverse=True)
        if len(pairs) <= DICTIONARY_SHARE * len(vectors):
            first, second = np.divmod(pairs, len(b.entries))
            return [Block(np.hstack([a.entries[first], b.entries[second]]), codes)]
    return left + right


def nearest(blocks: list[Block], centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid, the smaller one of equals, and its squared distance."""
    total, at = 0, 0
    for block in blocks:
        end = at + block.entries.shape[1]
        table = ((block.entries[:, None, :] - centroids[None, :, at:end]) ** 2).sum(axis=2)
        total, at = total + table[block.codes], end
    cluster = total.argmin(axis=1)
    return cluster, total[np.arange(len(total)), cluster]


def cluster_sums(blocks: list[Block], cluster: np.ndarray, clusters: int) -> np.ndarray:
    """Componentwise sums over the vectors of each cluster."""
    parts = []
    for block in blocks:
        size = len(block.entries)
        uses = np.bincount(cluster * size + block.codes, minlength=clusters * size).reshape(clusters, size)
        parts.append(uses @ block.entries)
    return np.hstack(parts)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        ids, vectors = batch.columns
        blocks = encode(vectors.flatten().to_numpy().reshape(batch.num_rows, -1).astype(np.int64))
        rows = pa.array([0, batch.num_rows], pa.int32())
        block = pa.array([(b.entries.shape[1], b.entries.ravel().tolist(), b.codes.astype("<i4").tobytes())
                          for b in blocks], pa.struct([("width", pa.int32()), ("entries", pa.list_(pa.int32())),
                                                       ("codes", pa.binary())]))
        yield pa.record_batch([pa.ListArray.from_arrays(rows, ids),
                               pa.ListArray.from_arrays(pa.array([0, len(blocks)], pa.int32()), block)],
                              names=["ids", "blocks"])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[Block]]]:
    for batch in batches:
        for ids, blocks in zip(*batch.columns):
            yield ids.values, [
                Block(b["entries"].values.to_numpy().reshape(-1, b["width"].as_py()).astype(np.int64),
                      np.frombuffer(b["codes"].as_py(), "<i4").astype(np.int64)) for b in blocks]


def _sums(centroids: np.ndarray):
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, blocks in _read(batches):
            cluster, _ = nearest(blocks, centroids)
            n = np.bincount(cluster, minlength=len(centroids))
            total = cluster_sums(blocks, cluster, len(centroids))
            yield pa.record_batch([pa.array(np.arange(len(n))), pa.array(n), pa.array(total.tolist())],
                                  names=["cluster", "n", "total"])
    return sums


def _assigned(centroids: np.ndarray):
    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, blocks in _read(batches):
            cluster, distance = nearest(blocks, centroids)
            yield pa.record_batch([ids, pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                  names=["vec_id", "cluster", "distance"])
    return assigned


def centroid_clusters(vectors: DataFrame, clusters: int = 8, rounds: int = 10, dimensions: int = 64,
                      seed: int = 3) -> tuple[DataFrame, DataFrame]:
    """Assign vectors to the nearest of ``clusters`` centroids after ``rounds`` of k-means.

    ``vectors`` needs vec_id and embedding (array of numbers); other columns are ignored. A
    component x counts as floor(1024 x). Vectors that are null, of another length than
    ``dimensions``, or hold null, non-finite or huge components (above 65,536) take no part;
    repeated rows count each. The vectors whose seeded hash of vec_id is smallest are the first
    centroids, those without vec_id last; fewer vectors than ``clusters`` give fewer clusters.
    A round moves every centroid to the rounded-down mean of its vectors; empty ones stay.

    Returns two tables: vec_id, cluster and distance (squared, in units of 1 / 1024^2) of each
    vector, and cluster, centroid, n and inertia of each cluster that has vectors.
    """
    scratch = Scratch(vectors.sparkSession)
    scaled = F.transform("embedding", lambda x: x.cast("double") * SCALE)
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= LARGEST))
    kept = vectors.select("vec_id", scaled.alias("vector")).where((F.size("vector") == dimensions) & usable) \
        .select("vec_id", F.transform("vector", lambda x: F.floor(x).cast("int")).alias("vector"))
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(rank.asc_nulls_last(), "vector").limit(clusters).collect()
    centroids = np.array([row["vector"] for row in first], np.int64).reshape(len(first), dimensions)

    vec_id = vectors.schema["vec_id"].dataType
    schema = StructType([StructField("ids", ArrayType(vec_id)), *StructType.fromDDL(
        "blocks array<struct<width:int,entries:array<int>,codes:binary>>").fields])
    chunks = scratch.save(kept.mapInArrow(_chunks, schema), "chunks")
    component = [F.sum(F.col("total")[i]).alias(f"c{i}") for i in range(dimensions)]
    for _ in range(rounds if len(centroids) else 0):
        sums = chunks.mapInArrow(_sums(centroids), "cluster bigint, n bigint, total array<bigint>")
        moved = centroids.copy()
        for row in sums.groupBy("cluster").agg(F.sum("n").alias("n"), *component).where("n > 0").collect():
            moved[row["cluster"]] = [row[f"c{i}"] // row["n"] for i in range(dimensions)]
        if (moved == centroids).all():
            break
        centroids = moved

    schema = StructType([StructField("vec_id", vec_id), *StructType.fromDDL("cluster int, distance bigint").fields])
    assigned = scratch.result(chunks.mapInArrow(_assigned(centroids), schema))
    places = vectors.sparkSession.createDataFrame(
        [(k, row) for k, row in enumerate(centroids.tolist())], "cluster int, centroid array<bigint>")
    found = assigned.groupBy("cluster").agg(F.count("*").alias("n"), F.sum("distance").alias("inertia"))
    return assigned, places.join(found, "cluster")
