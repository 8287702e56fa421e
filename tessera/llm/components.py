"""Connected components of an edge table by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.scratch import Scratch


def hooked(edges: DataFrame) -> DataFrame:
    """Every node of ``edges`` (a, b) with a smaller node that it is connected to (id, component).

    Each node hooks onto its smallest neighbour and chains are halved twice. Nodes with
    equal labels are connected; connected ones may still have different labels.
    """
    both = edges.union(edges.select("b", "a"))
    up = both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("up")).select("id", F.least("id", "up").alias("up"))
    for _ in range(2):
        up = up.join(up.toDF("up", "top"), "up", "left").select("id", F.coalesce("top", "up").alias("up"))
    return up.toDF("id", "component")


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Label every node of ``edges`` (a, b) with the smallest node it is connected to.

    Returns (id, component). Each round hooks labels onto smaller ones, and edges inside
    one label vanish; the rounds grow with the logarithm of the longest chain. Only edge
    tables are shuffled, once a round.
    """
    left = edges.select("a", "b").where("a <> b")
    steps: list[DataFrame] = []
    while not steps or not left.isEmpty():
        up = scratch.save(hooked(left), "up")
        steps.append(up)
        left = scratch.save(left.join(up.toDF("a", "a2"), "a").join(up.toDF("b", "b2"), "b").select(
            F.col("a2").alias("a"), F.col("b2").alias("b")).where("a <> b"), "edges")
    labels = steps[0]
    for up in steps[1:]:
        labels = labels.join(up.toDF("component", "next"), "component", "left") \
            .select("id", F.coalesce("next", "component").alias("component"))
    return scratch.save(labels, "labels")
