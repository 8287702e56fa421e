"""All stages in a row on the small test tables."""

from __future__ import annotations

import corpus_pipeline
from tessera.llm import pseudonyms


def test_stages_take_effect(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/documents.parquet")
    made = {r.doc_id: r for r in corpus_pipeline.run(spark, small_dir).collect()}
    assert made and list(next(iter(made.values())).asDict()) == raw.columns
    before = {r.doc_id: r for r in raw.collect()}
    poor = {r.doc_id for r in spark.read.parquet(f"{small_dir}/labels.parquet").where("quality = 0").collect()}
    assert len(poor & set(made)) <= 0.1 * len(poor)
    assert 0.2 * len(before) < len(made) < len(before)
    assert len({r.text for r in made.values()}) == len(made)
    hidden = raw.where(raw.text.rlike(pseudonyms.EMAIL)).count()
    changed = sum(made[d].text != before[d].text for d in made)
    assert hidden == 0 or changed > 0
