"""Targets against a plain water-filling loop, and copies against the targets, on made-up documents."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tessera.llm import source_mixing as sm


def filled(sizes: dict, weights=(5, 2, 1), most=3) -> dict:
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    target, left, free = dict.fromkeys(names, 0.0), float(sum(sizes.values())), set(names)
    while left > 1e-9 and free:
        total = sum(weight[s] for s in free)
        share = {s: left * weight[s] / total for s in free}
        left = 0.0
        for s in list(free):
            target[s] += share[s]
            if target[s] >= most * sizes[s]:
                left += target[s] - most * sizes[s]
                target[s] = most * sizes[s]
                free.discard(s)
    return target


def made_up_documents(seed: int):
    rng = random.Random(seed)
    rows = [(i, rng.choice(["a", "b", "b", "b", "é", "Z", None, "z"]), "w " * rng.randint(0, 60)) for i in range(900)]
    return rows + [(900, "only", "x"), (901, "none", None), (902, "none", " \t"), (5, *rows[5][1:])]


def test_targets_and_copies(spark):
    rows = made_up_documents(3)
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    plan = sm.mixing_plan(docs).collect()
    sizes: dict = {}
    for _, source, text in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    expected = filled(sizes)
    assert len(plan) == len(rows)
    for source in sizes:
        own = [r for r in plan if r.source == source]
        assert {r.source_size for r in own} == {sizes[source]}
        assert own[0].target == pytest.approx(expected[source])
        assert abs(sum(r.copies * r.size for r in own) - own[0].target) <= 2 * 60
        assert all(0 <= r.copies <= 3 for r in own)
    assert sorted(plan, key=str) == sorted(sm.mixing_plan(docs).collect(), key=str)
    mixed = sm.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r.copies for r in plan)


def test_documents_without_id_are_spread(spark):
    docs = spark.createDataFrame([(None, "a", f"w{i} " * (i % 7)) for i in range(400)],
                                 "doc_id long, source string, text string")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        parts = sm.mixed_documents(docs).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set(setting, before)
    assert sum(r["count"] for r in parts) == 400
    assert len(parts) > 1 and max(r["count"] for r in parts) < 200


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert sm.mixing_plan(docs).count() == 0
