"""Mixing sources to target weights by systematic sampling.

Each source gets a target number of words. A document's expected number of copies is
its source's target divided by the source's size. Summed up along the documents of a
source and shifted by one random offset, the expected copies cross some integers; the
document is taken once for each integer that it crosses. Documents are lined up by size,
so the words taken come close to the target in every source.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tessera.llm.scratch import Scratch

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
SEED = 17


def word_count(text: str | Column) -> Column:
    """Number of words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Targets of sources (source, source_size), which together equal all sizes.

    Sources in code-point order, null last, get the weights in turn. A source stops at
    ``most`` times its size, and what it leaves over goes to the others by weight: all
    unstopped sources receive the same amount per unit of weight. One row per source is
    ordered in one task.
    """
    place = F.row_number().over(W.orderBy(F.col("source").isNull(), "source"))
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), F.pmod(place - 1, F.lit(len(weights))) + 1)
    ranked = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(most))
    order = [F.col("limit") / F.col("weight"), F.col("source").isNull(), F.col("source")]
    before = W.orderBy(*order).rowsBetween(W.unboundedPreceding, -1)
    onward = W.orderBy(*order).rowsBetween(W.currentRow, W.unboundedFollowing)
    everything = W.partitionBy(F.lit(1))
    rate = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) \
        / F.sum("weight").over(onward)
    stopped = F.col("limit") <= F.col("rate") * F.col("weight")
    shared = F.min(F.when(~stopped, F.struct(*[c.alias(f"o{i}") for i, c in enumerate(order)], "rate"))) \
        .over(everything)["rate"]
    return ranked.withColumn("rate", rate).select(
        "source", "source_size", F.when(stopped, F.col("limit")).otherwise(shared * F.col("weight")).alias("target"))


def mixing_plan(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES,
                seed: int = SEED) -> DataFrame:
    """How often the mix takes each document.

    ``documents`` needs doc_id, source and text; other columns are ignored. Null sources
    form a source of their own; null and blank texts have size 0. Returns one row per
    document: doc_id, source, size in words, source_size, the source's target in words,
    and copies (0 to ``most``). The same documents and seed give the same plan.
    """
    scratch = Scratch(documents.sparkSession)
    sizes = scratch.save(documents.select("doc_id", "source", word_count("text").alias("size")), "sizes")
    targets = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    line = sizes.repartitionByRange("source", "size", "doc_id").sortWithinPartitions("source", "size", "doc_id") \
        .withColumn("place", F.monotonically_increasing_id())
    line = scratch.save(line.withColumn("part", F.shiftright("place", 33)), "line")
    runs = line.groupBy("source", "part").agg(F.min("place").alias("start"), F.count("*").alias("n"))
    earlier = F.coalesce(F.sum("n").over(
        W.partitionBy("source").orderBy("part").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select(F.col("source").alias("s"), F.col("part").alias("p"), "start", earlier.alias("earlier")) \
        .join(targets.withColumnRenamed("source", "t"), F.col("s").eqNullSafe(F.col("t"))).drop("t")
    rank = F.col("place") - F.col("start") + F.col("earlier")
    offset = F.lit(random.Random(seed).randrange(1024) / 1024)
    expected = F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0))
    copies = F.floor((rank + 1) * expected + offset) - F.floor(rank * expected + offset)
    return scratch.result(line.join(runs, F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p")))
                          .select("doc_id", "source", "size", "source_size", "target",
                                  F.least(copies, F.lit(most)).cast("long").alias("copies")))


def mixed_documents(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES,
                    seed: int = SEED) -> DataFrame:
    """The mix itself: every document as many times as the plan takes it, with all its columns.

    Every row keeps its own copies, also where doc_id is null or repeated.
    """
    rows = Scratch(documents.sparkSession).numbered(documents, "rows")
    own = F.struct("doc_id", F.xxhash64("text").alias("digest"), "_row")
    plan = mixing_plan(rows.select(own.alias("doc_id"), "source", "text"), weights, most, seed) \
        .where("copies > 0").select("doc_id._row", "copies")
    return rows.join(plan.hint("merge"), "_row") \
        .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select(documents.columns)
