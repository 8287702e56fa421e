"""Packed sequences hold every document's own token ids once, without gaps, in few sequences."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessera.llm import length_patterns, packing, queries, token_ids

ODD = [None, "", " \n ", "a", "It's O'Neil's 3.14, isn't it? (YES!) -- <|endoftext|>", "naïve Éclair é Ⅷ ŒUVRE…",
       "x" * 3000, "('s) .'s ;́  y z", "日本語のテキスト。 emoji 🙂🙂!", "\x00\x01 tab\there"]


@pytest.fixture(scope="module")
def tokenizer():
    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found.encode_special_tokens = True
    return found


def made_up_texts(n, most):
    rng = random.Random(3)
    words = [w for t in ODD[3:6] for w in t.split()] + [f"w{i}," for i in range(50)]
    return ODD + ODD + [" ".join(rng.choices(words, k=rng.randint(0, most))) for _ in range(n)]


def test_whole_documents(spark, tokenizer):
    texts = made_up_texts(200, 60)
    docs = spark.createDataFrame([(i // 2 if i % 7 else None, t, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, length string").repartition(5)
    rows = packing.packed_documents(docs, capacity=64).collect()
    expected = sorted((-1 if i % 7 == 0 else i // 2, *tokenizer.encode(t or "", add_special_tokens=False).ids, 1)
                      for i, t in enumerate(texts))
    assert sum(r.length for r in rows) == sum(len(e) - 1 for e in expected)
    bins = defaultdict(list)
    for r in rows:
        assert r.length == len(r.ids) // 4 and r.start == 64 * r.piece
        bins[r.sequence_id].append((r.offset, r.length))
    for content in bins.values():
        content.sort()
        ends = np.cumsum([n for _, n in content])
        assert [at for at, _ in content] == [0, *ends[:-1]] and ends[-1] <= 64
    least = -(-sum(r.length for r in rows) // 64)
    assert len(bins) <= 1.02 * least + 1
    short = sorted((-1 if r.doc_id is None else r.doc_id, *np.frombuffer(r.ids, "<u4").tolist())
                   for r in rows if r.piece == 0 and r.length < 64)
    assert short == [e for e in expected if len(e) - 1 < 64]


def test_query_and_sequences(spark, tokenizer, small_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    packed = packing.packed_documents(spark.read.parquet(f"{small_dir}/documents.parquet"))
    whole = defaultdict(dict)
    content = {r.sequence_id: np.frombuffer(r.ids, "<u4") for r in packing.sequences(packed).collect()}
    for r in packed.drop("ids").collect():
        whole[r.doc_id][r.start] = content[r.sequence_id][r.offset:r.offset + r.length]
    assert set(whole) == set(texts)
    for doc_id, text in texts.items():
        ids = np.concatenate([part for _, part in sorted(whole[doc_id].items())])
        assert ids.tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    rows = queries.packed_sequences(spark, small_dir)
    assert rows.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    assert rows.count() == packed.count()


def test_tokeniser_that_keeps_spaces(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    found = Tokenizer.from_file(path)
    found.encode_special_tokens = True
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(ODD)], "doc_id int, text string")
    for r in packing.packed_documents(docs, path, capacity=8192).collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == found.encode(ODD[r.doc_id] or "").ids + [1]


def test_forgotten_words(monkeypatch, spark, tokenizer):
    import pyarrow as pa

    from tessera.llm import tokens
    monkeypatch.setattr(token_ids, "MOST_WORDS", 20)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        known = token_ids.TokenIds(file.read())
    for text in made_up_texts(30, 30):
        ids, first = known.ids(tokens.as_texts(pa.record_batch([pa.array([text], pa.string())], names=["text"]), "text"))
        assert ids.tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids and first.tolist() == [0, len(ids)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.packed_documents(docs).count() == 0


@pytest.mark.parametrize("seed", range(4))
def test_few_sequences(seed):
    rng = np.random.default_rng(seed)
    counts = np.zeros(1025, np.int64)
    np.add.at(counts, np.minimum(rng.lognormal(5, 1 + seed / 4, 20000).astype(int) + 1, 1024), 1)
    placed = length_patterns.placements(counts)
    total = int((counts * np.arange(1025)).sum())
    assert length_patterns._Packing(counts).sequences <= 1.002 * total / 1024 + 1
    assert len(placed.length) < 20000


def test_nonnegative_least_squares():
    rng = np.random.default_rng(1)
    for _ in range(20):
        a, b = rng.random((6, 15)), rng.normal(size=6)
        x = length_patterns.nonnegative_least_squares(a, b)
        gradient = a.T @ (b - a @ x)
        assert (x >= 0).all() and (gradient < 1e-6).all() and np.allclose(gradient[x > 0], 0, atol=1e-6)
