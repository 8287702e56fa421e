"""License templates on short made-up texts, and phrase places against a plain search."""

from __future__ import annotations

import pytest

from tessera.llm import license_scan as ls


def scan(spark, texts, templates=ls.PHRASES + ls.NOTICES):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.matches for r in ls.license_matches(docs, templates).orderBy("doc_id").collect()]


def test_phrases_and_markup(spark):
    texts = [None, "", "Released under the MIT License. UNDER THE MIT LICENSE!", "under the mit licenses",
             "GNU General Public License, version 3.", "gnu general public license as published by the free "
             "software foundation either version 3", "gnu general public license of version 3",
             "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance "
             "with the License.", "CC BY-NC 4.0 and all rights reserved"]
    found = [[(m.template, m.first, m.words) for m in row] for row in scan(spark, texts)]
    assert found == [
        [], [], [("mit-phrase", 1, 4), ("mit-phrase", 5, 4)], [], [("gpl-named", 0, 6)], [("gpl-named", 0, 14)], [],
        [("apache-2-notice", 0, 20), ("apache-2-phrase", 3, 4)], [("cc-by-nc-phrase", 0, 3), ("reserved", 6, 3)]]


def test_replaceable_words(spark):
    template = ls.Template("t", "l", "copyright by <<var;words=2>> <<beginOptional>>and others<<endOptional>> end")
    texts = ["copyright by end", "copyright by a b end", "copyright by a b c end", "copyright by a and others end",
             "copyright by a and end", "copyright by"]
    assert [bool(row) for row in scan(spark, texts, [template])] == [True, True, False, True, True, False]


def test_bad_markup():
    with pytest.raises(ValueError):
        ls.Automaton(ls.Template("t", "l", "<<var;words=2>> end"))
    with pytest.raises(ValueError):
        ls.Automaton(ls.Template("t", "l", "a <<other>> end"))
