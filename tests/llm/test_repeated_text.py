"""Removal of repeated strings against a brute-force search of small made-up texts."""

from __future__ import annotations

import random

import pytest

from tessera.llm import repeated_text as rt


def brute_force(rows):
    seen, result = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for start in range(len(data) - 99):
            window = data[start:start + 100]
            if window in seen:
                gone[start:start + 100] = b"\1" * 100
            seen.add(window)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        result[doc_id] = (len(data), sum(gone), spans, kept)
    return result


@pytest.mark.parametrize("sorted_rows,common", [(10_000, 50_000), (3, 4)])
def test_equals_brute_force(spark, monkeypatch, sorted_rows, common):
    monkeypatch.setattr(rt, "_SORTED_ROWS", sorted_rows)
    monkeypatch.setattr(rt, "COMMON_ANCHOR", common)
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdeé ", k=rng.randint(1, 9)))
    passages = ["".join(word() for _ in range(rng.randint(15, 60))) for _ in range(8)]
    texts = [None, "", "x" * 99, "x" * 100, "x" * 101, "y" * 350, passages[0], passages[0], "ab" * 200, "é" * 120]
    for _ in range(110):
        parts = []
        for _ in range(rng.randint(1, 5)):
            passage = rng.choice(passages)
            a, b = sorted(rng.sample(range(len(passage) + 1), 2))
            parts += ["".join(word() for _ in range(rng.randint(0, 12))), passage[a:b]]
        texts.append("".join(parts))
    rows = [(i * 37 % 1009, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, spans string").repartition(5)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rt.without_repeats(docs).collect()}
    assert got == brute_force(rows)


def test_empty_table(spark):
    assert rt.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_ids_missing_or_repeated(spark):
    """Cuts belong to one text even where others share its doc_id or have none."""
    passage, own = ("".join(f"{word} {k} " for k in range(40)) for word in ("shared", "single"))
    rows = [(1, passage), (2, "short"), (2, own), (2, "before " + passage), (None, passage + "behind"), (None, own[:90]),
            (None, None)]
    found = rt.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kept = sorted((r["doc_id"] or 0, bytes(r["kept"]).decode()) for r in found)
    assert kept == sorted([(1, passage), (2, "short"), (2, own), (2, "before "), (0, "behind"), (0, own[:90]), (0, "")])
