"""Held-out accuracy of the quality scores, and odd inputs."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tessera.llm import quality


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "labels"))
    held = F.pmod(F.xxhash64("doc_id", F.lit("held")), F.lit(4)) == 0
    got = quality.quality_scores(docs, labels.where(~held)).join(labels.where(held), "doc_id")
    counts = {(r.quality, r.keep): r["count"] for r in got.groupBy("quality", "keep").count().collect()}
    good, bad = (counts.get((q, True), 0) / sum(n for (k, _), n in counts.items() if k == q) for q in (1, 0))
    assert good >= 0.98 and bad <= 0.1, counts


def test_odd_rows(spark):
    rows = [(i, t, None, s, n, "x") for i, (t, s, n) in enumerate(
        [(None, None, None), ("", "a", 0), ("word " * 50_000, "a", 250_000), ("a", "b", 1), ("a", "b", 1)])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, key string")
    labels = spark.createDataFrame([(3, 1), (4, None), (None, 0)], "doc_id long, quality int")
    assert [r.score for r in quality.quality_scores(docs, labels).collect()] == [1.0] * 5
    assert quality.good_documents(docs, labels.limit(0)).columns == docs.columns
    both = labels.union(spark.createDataFrame([(1, 0)], labels.schema))
    assert quality.quality_scores(docs, both).count() == 5
    assert quality.quality_scores(docs.limit(0), both).count() == 0
