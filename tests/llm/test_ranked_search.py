"""Ranked documents equal a plain scoring of every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tessera.llm import queries, ranked_search


def words_of(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", low)


def plain_ranking(docs, items, k):
    bags = [(doc_id, Counter(words_of(text))) for doc_id, text in docs]
    bags = [(doc_id, bag, sum(bag.values())) for doc_id, bag in bags if bag]
    count, total = len(bags), sum(n for _, _, n in bags)
    df = Counter(word for _, bag, _ in bags for word in bag)
    found = []
    for item_id, text in items:
        scores = []
        for doc_id, bag, n in bags:
            m = 100 - 50 + (50 * n * count) // total
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * df[w] + 1)))
                        * (1000000000 * bag[w] // (1000 * bag[w] + 20 * m)) for w in set(words_of(text)) if bag[w])
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        scores.sort(key=lambda s: (s[0], s[1], s[2] or 0))
        found += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(scores[:k], 1)]
    return found


def in_order(rows):
    return sorted(tuple(r) for r in rows)


@pytest.mark.parametrize("block_bytes", [1 << 22, 300])
def test_equals_plain_ranking(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", block_bytes)
    rng = random.Random(4)
    vocabulary = ["The", "of", "é", "ÉTÉ", "naïve", "x9"] + [f"w{i}" for i in range(60)]
    weights = [200 // (i + 1) for i in range(len(vocabulary))]
    docs = [(i, " ".join(rng.choices(vocabulary, weights, k=rng.randint(0, 40)))) for i in range(300)]
    docs += [(300 + i, docs[7][1] + ", other") for i in range(40)] + [(8, docs[8][1]), (500, None), (501, "--"), (502, "the " * 5000)]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(1, 12)))) for i in range(25)]
    items += [(30, None), (31, ""), (32, "unseen"), (33, docs[7][1])]
    table = spark.createDataFrame([(d, t, 1) for d, t in docs], "doc_id long, text string, score int").repartition(6)
    asked = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, rank int")
    assert in_order(ranked_search.ranked_documents(table, asked, 7).collect()) == in_order(plain_ranking(docs, items, 7))


def test_missing_and_repeated_ids(spark):
    docs = [(None, "red fox"), (2, "red fox"), (2, "red fox"), (1, "blue"), (3, "green")]
    table = spark.createDataFrame(docs, "doc_id int, text string")
    asked = spark.createDataFrame([("a", "fox"), ("a", "blue"), (None, "green")], "item_id string, text string")
    found = [(r.item_id, r["rank"], r.doc_id) for r in ranked_search.ranked_documents(table, asked).collect()]
    assert sorted(found, key=str) == sorted(
        [("a", 1, 2), ("a", 2, 2), ("a", 3, None), ("a", 1, 1), (None, 1, 3)], key=str)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    asked = docs.withColumnRenamed("doc_id", "item_id")
    assert ranked_search.ranked_documents(docs.limit(0), asked).count() == 0
    assert ranked_search.ranked_documents(docs, asked.limit(0)).count() == 0


def test_query(spark, small_dir):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{small_dir}/benchmark.parquet").collect()]
    found = queries.best_documents(spark, small_dir)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert in_order(found.collect()) == in_order(plain_ranking(docs, items, 50))
