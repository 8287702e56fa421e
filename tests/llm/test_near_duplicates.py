"""Near-duplicate components against a brute-force join of small made-up texts."""

from __future__ import annotations

import random
import re

import pytest

from tessera.llm import near_duplicates as nd


def brute_force(rows):
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    label = {d: d for d in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {d: new if x == old else x for d, x in label.items()}
    return {d: (len(sets[d]), label[d]) for d in sets}


def made_up_texts(seed: int, families: int, copies: int, length: int, edits: int):
    """Texts invented for the test: families of edited copies that share common passages."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(3000)]
    passage = rng.choices(vocabulary, k=length // 2)
    texts = []
    for f in range(families):
        base = rng.choices(vocabulary, k=length) + (passage if f % 2 else [])
        for _ in range(copies):
            words = list(base)
            for _ in range(rng.randint(0, edits)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("block", [32, 3])
def test_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(nd, "BLOCK", block)
    monkeypatch.setattr(nd, "PIVOTS", 4)
    monkeypatch.setattr(nd, "PIECE_SHINGLES", 700)
    odd = [None, "", " \t\n", "one", "One", "one two", "one two three four", "a b c d e", "A b\tc d E", "é É",
           "word " * 40, "word " * 44]
    texts = odd + made_up_texts(1, 12, 6, 60, 4) + made_up_texts(2, 2, 45, 80, 5)
    rows = [(i * 3 % 1009, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows],
                                 "doc_id long, text string, component string, n int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in nd.near_duplicate_components(docs).collect()}
    assert got == brute_force(rows)


def test_one_document_of_each_group_stays(spark):
    one, two, three = made_up_texts(5, 3, 1, 60, 0)
    rows = [(7, one), (3, one + " end"), (None, one), (None, two), (None, two + " end"), (4, three), (4, three),
            (4, "another text"), (None, None), (None, ""), (9, " "), (9, " ")]
    docs = spark.createDataFrame([(t, i, "x") for i, t in rows], "text string, doc_id long, n_shingles string")
    kept = nd.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    got = [(r.doc_id, r.text) for r in kept.collect()]
    unnamed = [t for i, t in got if i is None]
    assert len([t for t in unnamed if t and t.startswith(two)]) == 1
    assert sorted(t or "" for t in unnamed if not t) == ["", ""] and len(unnamed) == 3
    assert sorted(g for g in got if g[0] is not None) == sorted(
        [(3, one + " end"), (4, three), (4, "another text"), (9, " ")])


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert nd.near_duplicate_components(docs).count() == 0
