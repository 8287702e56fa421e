"""Benchmark matches against a brute-force search of small made-up texts."""

from __future__ import annotations

import random
import re

import pytest

from tessera.llm import decontamination as dc


def words_of(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def brute_force(docs, items):
    result = {}
    for doc_id, text in docs:
        words, hit, found = words_of(text), set(), set()
        for item_id, item in items:
            own = words_of(item)
            size = min(len(own), 10)
            for q in range(len(own) - size + 1 if own else 0):
                for p in range(len(words) - size + 1):
                    if words[p:p + size] == own[q:q + size]:
                        hit |= set(range(p, p + size))
                        found.add(str(item_id))
        result[doc_id] = (len(words), hit, found)
    return result


@pytest.mark.parametrize("block_bytes", [1 << 24, 1500])
def test_equals_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(dc, "BLOCK_BYTES", block_bytes)
    rng = random.Random(5)
    vocabulary = ["the", "of", "é", "naïve", "x9", "Ab"] + [f"w{i}" for i in range(40)]
    items = [(i, " ".join(rng.choices(vocabulary, k=n))) for i, n in enumerate([30, 12, 10, 9, 3, 2, 1, 25, 40])]
    items += [(20, None), (21, ""), (22, "--"), (23, items[0][1]), (24, "the " * 30)]
    docs = [(1, None), (2, ""), (3, "w1"), (4, "the " * 50), (5, items[2][1] + "," + items[2][1])]
    for d in range(6, 60):
        words = rng.choices(vocabulary, k=rng.randint(0, 60))
        own = rng.choice(items)[1] or ""
        cut = own.split()[rng.randint(0, 3):]
        docs.append((d, " ".join(words + cut + words[::-1])))
    table = spark.createDataFrame([(d, t, "x") for d, t in docs], "doc_id long, text string, matches string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {}
    for r in dc.benchmark_matches(table, bench).collect():
        hit = {w for s in r.spans for w in range(s["first"], s["last"] + 1)}
        got[r.doc_id] = (r.n_words, hit, {m.item_id for m in r.matches})
    expected = brute_force(docs, items)
    assert got == expected
    kept = {r.doc_id for r in dc.without_benchmark_text(table, bench).collect()}
    assert kept == {d for d, (_, hit, _) in expected.items() if not hit}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = docs.limit(0).withColumnRenamed("doc_id", "item_id")
    assert [r.spans for r in dc.benchmark_matches(docs, none).collect()] == [[]]
    assert dc.benchmark_matches(docs.limit(0), docs.withColumnRenamed("doc_id", "item_id")).count() == 0
