"""License notices in documents, found by matching template markup.

A template is the wording of a notice with two kinds of markup:

* ``<<beginOptional>> ... <<endOptional>>`` encloses words that may be missing;
* ``<<var;words=N>>`` stands for up to N words of any text, such as a holder's name.

Each template compiles to an automaton over words. A place in a text is accepted when
all mandatory words follow there exactly, in order, with nothing between them but what
the markup allows. Case and punctuation do not count. Texts are scanned whole, as
arrays of word hashes; automata start only where a template's opening words stand.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tessera.llm import tokens
from tessera.session import ship_package


class Template(NamedTuple):
    """A notice: its name, the license label it stands for, and its wording with markup."""

    name: str
    label: str
    wording: str


#: Short phrases that name a license.
PHRASES = (
    Template("mit-phrase", "mit", "under the mit license"),
    Template("apache-2-phrase", "apache-2", "apache license version 2"),
    Template("cc-by-nc-phrase", "cc-by-nc", "cc by nc"),
)

#: Wording of common public license notices.
NOTICES = (
    Template("gpl-named", "gpl-3", "gnu general public license <<beginOptional>>as published by the free software "
             "foundation<<endOptional>> <<beginOptional>>either<<endOptional>> version 3"),
    Template("lgpl-named", "lgpl", "gnu lesser general public license"),
    Template("cc-named", "cc-by-nc", "creative commons attribution noncommercial"),
    Template("cc-by-sa-named", "cc-by-sa", "cc by sa"),
    Template("mpl-named", "mpl-2", "mozilla public license <<beginOptional>>version<<endOptional>> "
             "<<beginOptional>>v<<endOptional>> 2"),
    Template("reserved", "all-rights-reserved", "all rights reserved"),
    Template("mit-notice", "mit",
             "permission is hereby granted free of charge to any person obtaining a copy of this software and "
             "associated documentation files the software to deal in the software without restriction including "
             "without limitation the rights to use copy modify merge publish distribute sublicense and or sell "
             "copies of the software and to permit persons to whom the software is furnished to do so subject to "
             "the following conditions the above copyright notice and this permission notice "
             "<<beginOptional>>including the next paragraph<<endOptional>> shall be included in all copies or "
             "substantial portions of the software"),
    Template("apache-2-notice", "apache-2",
             "licensed under the apache license version 2 0 <<beginOptional>>the license<<endOptional>> you may not "
             "use this <<var;words=3>> except in compliance with the license"),
    Template("gpl-notice", "gpl-3",
             "is free software you can redistribute it and or modify it under the terms of the gnu general public "
             "license as published by the free software foundation <<beginOptional>>either<<endOptional>> version 3 "
             "of the license <<beginOptional>>or at your option any later version<<endOptional>>"),
    Template("bsd-notice", "bsd",
             "redistribution and use in source and binary forms with or without modification are permitted provided "
             "that the following conditions are met"),
    Template("isc-notice", "isc",
             "permission to use copy modify and or distribute this software for any purpose with or without fee is "
             "hereby granted provided that the above copyright notice and this permission notice appear in all copies"),
)

_OPENING = 4
_ANY = None
_MATCHES = "array<struct<template:string,label:string,first:bigint,words:bigint>>"


class Automaton:
    """A template's states: one per word, and one per word of a replaceable region."""

    def __init__(self, template: Template):
        self.template = template
        self.steps: list[int | None] = []
        skips: list[tuple[int, int]] = []
        opened = None
        for part in re.split(r"(<<.*?>>)", template.wording):
            if part == "<<beginOptional>>":
                opened = len(self.steps)
            elif part == "<<endOptional>>":
                skips.append((opened, len(self.steps)))
            elif found := re.fullmatch(r"<<var;words=(\d+)>>", part):
                end = len(self.steps) + int(found[1])
                skips += [(at, end) for at in range(len(self.steps), end)]
                self.steps += [_ANY] * int(found[1])
            elif part.startswith("<<"):
                raise ValueError(f"unknown markup {part} in template {template.name}")
            else:
                self.steps += tokens.word_hash(part, tokens.LETTERS).tolist()
        fixed = min([at for at, _ in skips] + [len(self.steps)])
        if not fixed:
            raise ValueError(f"template {template.name} must begin with a mandatory word")
        self.opening = min(fixed, _OPENING)
        self.skips: dict[int, list[int]] = {}
        for at, to in skips:
            self.skips.setdefault(at, []).append(to)

    def _reach(self, states: set[int]) -> set[int]:
        """Add the states behind regions that may be left out."""
        todo = list(states)
        while todo:
            for to in self.skips.get(todo.pop(), ()):
                if to not in states:
                    states.add(to)
                    todo.append(to)
        return states

    def accepts(self, words: np.ndarray) -> int:
        """Length in words of the longest accepted run from the first word on; 0 if none."""
        end, longest = len(self.steps), 0
        states = self._reach({0})
        for n, word in enumerate(words.tolist(), start=1):
            states = self._reach({s + 1 for s in states if s < end and self.steps[s] in (_ANY, word)})
            if end in states:
                longest = n
            if not states - {end}:
                break
        return longest


def _scan(templates: Sequence[Template]):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automata = [Automaton(t) for t in templates]
        openings = [tokens.grams(np.array(a.steps[:a.opening], np.uint64), a.opening)[0] for a in automata]
        for texts in tokens.slices(batches):
            found = tokens.words(texts, tokens.LETTERS)
            rows: list[tuple[int, int, int, int]] = []
            for size in sorted({a.opening for a in automata}):
                own = tokens.grams(found.hashes, size)
                for k, automaton in enumerate(automata):
                    if automaton.opening != size:
                        continue
                    for at in np.flatnonzero(own == openings[k]).tolist():
                        text = int(np.searchsorted(found.first, at, side="right")) - 1
                        stop = min(int(found.first[text + 1]), at + len(automaton.steps))
                        if length := automaton.accepts(found.hashes[at:stop]):
                            rows.append((text, at - int(found.first[text]), k, length))
            yield pa.record_batch([texts.rows.column("doc_id"), pa.array(found.counts()),
                                   _matches(rows, len(texts), templates)], names=["doc_id", "n_words", "matches"])
    return scan


def _matches(rows: list[tuple[int, int, int, int]], n: int, templates: Sequence[Template]) -> pa.Array:
    rows.sort()
    text, first, kind, length = np.array(rows, np.int64).reshape(-1, 4).T
    names, labels = pa.array([t.name for t in templates]), pa.array([t.label for t in templates])
    fields = {"template": names.take(pa.array(kind)), "label": labels.take(pa.array(kind)),
              "first": pa.array(first), "words": pa.array(length)}
    offsets = np.searchsorted(text, np.arange(n + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets),
                                    pa.StructArray.from_arrays(list(fields.values()), list(fields)))


def license_matches(documents: DataFrame, templates: Sequence[Template] = PHRASES + NOTICES) -> DataFrame:
    """All places of each document that a template accepts.

    ``documents`` needs doc_id and text; other columns are ignored. Words are runs of
    ASCII letters and digits or of any non-ASCII characters, in lower case. Returns one
    row per document: doc_id, n_words, and ``matches`` in text order, each with the
    template's name and label, its first word (from 0) and its length in words. Null and
    empty texts have no words and no matches. Matches of different templates may overlap.
    """
    ship_package(documents.sparkSession)
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        _scan(tuple(templates)), f"doc_id {kind}, n_words bigint, matches {_MATCHES}")
