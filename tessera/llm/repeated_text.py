"""Removal of long passages that already occur earlier in the corpus, byte by byte.

Every string of 100 bytes that also starts earlier (in a document with a smaller doc_id,
or before in the same one) is removed; overlapping strings are removed together. Sorting
all suffixes of a corpus is out of reach, so the work is narrowed without losing a match:

1. Each 100-byte window is represented by an anchor, the 32-byte gram in it with the
   smallest hash. Equal windows have equal anchors at equal offsets, and neighbouring
   windows mostly share theirs, so there is about one anchor in 35 bytes.
2. Anchors that occur once cannot lie in a repeat. Where an anchor recurs with the same
   168 bytes around it, all its windows are repeats, except at the first occurrence.
3. The remaining anchors stand at the edges of repeats. Their surroundings are brought
   together by anchor, and the windows in them are sorted to find the first of each kind.
   Windows of very common anchors are grouped one by one, which no single task has to hold.

Windows are compared by 64-bit fingerprints of their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tessera.llm import tokens
from tessera.llm.scratch import Scratch

LENGTH, GRAM = 100, 32
#: Windows that contain a gram start up to so many bytes before it.
_REACH = LENGTH - GRAM
#: Bytes before and behind an anchor that its windows cover, and offsets of grams that span them.
_AROUND = _REACH + LENGTH
_OFFSETS = (-68, -36, -4, 28, 60, 68)
#: What tells documents apart and puts them in order: the id and, where it is repeated, a hash of the text.
KEY = ["doc_id", "digest"]
#: Edge anchors whose windows are sorted at a time; anchors of one kind stay together.
_SORTED_ROWS = 10_000
#: Anchors with more different surroundings than this are compared window by window instead.
COMMON_ANCHOR = 50_000

_RANDOM = np.random.default_rng(11).integers(1, 2 ** 63, 256, np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _sliding(values: np.ndarray, size: int, best) -> np.ndarray:
    """``best`` (minimum or maximum) over every run of ``size`` values."""
    width = 1
    while width * 2 <= size:
        values = best(values[:-width], values[width:])
        width *= 2
    return best(values[:width - size], values[size - width:]) if width < size else values


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[:len(data)] = data
    eight = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    hashes = np.zeros(len(data) - GRAM + 1, np.uint64)
    for k in range(0, GRAM, 8):
        hashes = (hashes ^ eight[k:k + len(hashes)]) * _BASE
        hashes ^= hashes >> np.uint64(32)
    return tokens.mix(hashes)


def anchors(texts: tokens.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of all anchors in a slice, the hashes of their grams and of their surroundings."""
    data, n = texts.data, len(texts.data)
    if n < LENGTH:
        return (np.empty(0, np.int64), *[np.empty(0, np.uint64)] * 2)
    hashes = _gram_hashes(data)
    least = _sliding(hashes, _REACH + 1, np.minimum)
    ends = texts.offsets[1:]
    crossing = (ends[:, None] - np.arange(1, LENGTH)).ravel()
    least[crossing[(crossing >= 0) & (crossing < len(least))]] = 0
    edge = np.zeros(_REACH, np.uint64)
    at = np.flatnonzero((_sliding(np.concatenate((edge, least, edge)), _REACH + 1, np.maximum) == hashes) & (hashes > 0))
    text = np.searchsorted(texts.offsets, at, side="right") - 1
    low = np.maximum(at - _REACH, texts.offsets[text])
    high = np.minimum(at + LENGTH, ends[text])
    around = tokens.mix(((at - low) << 8 | (high - at)).astype(np.uint64))
    for offset in _OFFSETS:
        around = tokens.mix(around + hashes[np.clip(at + offset, low, high - GRAM)])
    return at, hashes[at], around


def _keys(rows: pa.RecordBatch, taken: np.ndarray) -> list[pa.Array]:
    return [rows.column(name).take(pa.array(taken)) for name in KEY]


def _find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts in tokens.slices(batches):
        at, gram, around = anchors(texts)
        text = np.searchsorted(texts.offsets, at, side="right") - 1
        yield pa.record_batch([*_keys(texts.rows, text), pa.array(at - texts.offsets[text]),
                               pa.array(gram.view(np.int64)), pa.array(around.view(np.int64))],
                              names=[*KEY, "at", "gram", "around"])


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes around each edge anchor of a document, as far as the document reaches."""
    for texts in tokens.slices(batches):
        edges = texts.rows.column("edges")
        flat = edges.flatten()
        text = np.repeat(np.arange(len(edges)), edges.value_lengths().to_numpy())
        at = flat.field("at").to_numpy() + texts.offsets[text]
        low, high = np.maximum(at - _REACH, texts.offsets[text]), np.minimum(at + LENGTH, texts.offsets[text + 1])
        size = high - low
        offsets = np.concatenate(([0], np.cumsum(size)))
        place = np.arange(offsets[-1]) + np.repeat(low - offsets[:-1], size)
        around = pa.Array.from_buffers(pa.binary(), len(at), [
            None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(texts.data[place])])
        yield pa.record_batch([*_keys(texts.rows, text), flat.field("at"), flat.field("gram"),
                               pa.array(at - low), around], names=[*KEY, "at", "gram", "before", "around"])


def _windows(rows: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows around edge anchors: row, start in the document, and fingerprint."""
    at, before = (rows.column(name).to_numpy() for name in ("at", "before"))
    around = rows.column("around")
    around = around.combine_chunks() if isinstance(around, pa.ChunkedArray) else around
    offsets = np.frombuffer(around.buffers()[1], np.int32)[around.offset:around.offset + len(around) + 1].astype(np.int64)
    data = np.frombuffer(around.buffers()[2], np.uint8)
    behind = np.diff(offsets) - before
    column = np.arange(_AROUND) - _REACH
    inside = (column >= -before[:, None]) & (column < behind[:, None])
    filled = np.zeros((len(at), _AROUND), np.uint8)
    filled[inside] = data[offsets[0]:offsets[-1]]
    sums = np.zeros((_AROUND + 1, len(at)), np.uint64)
    for k in range(_AROUND):
        sums[k + 1] = sums[k] * _BASE + _RANDOM[filled[:, k]]
    power = np.uint64(pow(int(_BASE), LENGTH, 1 << 64))
    prints = (sums[LENGTH:] - sums[:_REACH + 1] * power).T
    offset = _REACH - np.arange(_REACH + 1)
    row, window = np.nonzero((offset <= before[:, None]) & (LENGTH - offset <= behind[:, None]))
    return row, at[row] - offset[window], tokens.mix(prints[row, window])


def _repeats(rows: pa.Table) -> pa.RecordBatch:
    """Stretches of windows around edge anchors that occur earlier among the same anchors."""
    doc = np.rec.fromarrays([rows.column(name).to_numpy() for name in KEY], names=KEY)
    row, start, prints = _windows(rows)
    _, number = np.unique(doc, return_inverse=True)
    when = number[row] << 40 | start
    order = np.argsort(prints)
    kinds = np.flatnonzero(np.concatenate(([True], prints[order][1:] != prints[order][:-1])))
    first = np.repeat(np.minimum.reduceat(when[order], kinds), np.diff(np.append(kinds, len(order))))
    later = np.sort(order[when[order] > first])
    row, start = row[later], start[later]
    ascending = np.lexsort((start, row))
    row, start = row[ascending], start[ascending]
    fresh = np.ones(len(row), bool)
    fresh[1:] = (row[1:] != row[:-1]) | (start[1:] > start[:-1] + LENGTH)
    opens = np.flatnonzero(fresh)
    closes = np.append(opens[1:], len(row))[:len(opens)] - 1
    return pa.record_batch([*(pa.array(doc[name][row[opens]]) for name in KEY), pa.array(start[opens]),
                            pa.array(start[closes] + LENGTH)], names=[*KEY, "first", "end"])


def _list_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, _SORTED_ROWS):
            rows = batch.slice(at, _SORTED_ROWS)
            row, start, prints = _windows(rows)
            yield pa.record_batch([*_keys(rows, row), pa.array(start), pa.array(prints.view(np.int64))],
                                  names=[*KEY, "first", "print"])


def _sort_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Handle rows sorted by gram in pieces that never part one gram."""
    waiting: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        while batch.num_rows:
            piece, batch = batch.slice(0, _SORTED_ROWS), batch.slice(_SORTED_ROWS)
            gram = piece.column("gram").to_numpy()
            if count >= _SORTED_ROWS:
                same = int(np.searchsorted(gram != waiting[-1].column("gram")[-1].as_py(), True))
                waiting.append(piece.slice(0, same))
                if same == len(gram):
                    continue
                yield _repeats(pa.Table.from_batches(waiting))
                waiting, count, piece = [], 0, piece.slice(same)
            waiting.append(piece)
            count += piece.num_rows
    if waiting:
        yield _repeats(pa.Table.from_batches(waiting))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the marked stretches from each text."""
    for texts in tokens.slices(batches):
        spans = texts.rows.column("spans")
        flat = spans.flatten()
        text = np.repeat(np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy())
        base, n = texts.offsets[text], len(texts.data)
        begin = np.maximum(flat.field("first").to_numpy(), 0) + base
        end = np.minimum(flat.field("end").to_numpy() + base, texts.offsets[text + 1])
        depth = np.bincount(begin, minlength=n + 1) - np.bincount(end, minlength=n + 1)
        gone = np.cumsum(depth)[:n] > 0
        opens = gone.copy()
        opens[1:] &= ~gone[:-1]
        starts = texts.offsets[:-1][texts.offsets[:-1] < n]
        opens[starts] = gone[starts]
        total = lambda mask: np.diff(np.concatenate(([0], np.cumsum(mask)))[texts.offsets])
        size, removed = np.diff(texts.offsets), total(gone)
        offsets = np.concatenate(([0], np.cumsum(size - removed))).astype(np.int32)
        kept = pa.Array.from_buffers(pa.binary(), len(texts), [
            None, pa.py_buffer(offsets), pa.py_buffer(texts.data[~gone])])
        yield pa.record_batch([texts.rows.column("id"), pa.array(size), pa.array(removed), pa.array(total(opens)), kept],
                              names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def _edge_texts(texts: DataFrame, edges: DataFrame) -> DataFrame:
    """One row per edge anchor (doc_id, digest, at, gram) with the text around it."""
    edges = edges.groupBy(*KEY).agg(F.collect_list(F.struct("at", "gram")).alias("edges"))
    return texts.drop("id").join(edges.hint("merge"), KEY).mapInArrow(
        _surroundings, "doc_id long, digest long, at long, gram long, before long, around binary")


def _common_repeats(texts: DataFrame, edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Windows around common anchors that are not the first of their kind."""
    windows = scratch.save(_edge_texts(texts, edges).mapInArrow(
        _list_windows, "doc_id long, digest long, first long, print long"), "windows")
    place = F.struct(*KEY, "first")
    earliest = windows.groupBy("print").agg(F.min(place).alias("earliest"))
    return windows.join(earliest, "print").where(place > F.col("earliest")) \
        .select(*KEY, "first", (F.col("first") + LENGTH).alias("end"))


def without_repeats(documents: DataFrame) -> DataFrame:
    """Cut every 100-byte string that occurs earlier out of the documents.

    ``documents`` needs doc_id (long) and text; other columns are ignored. Texts count as
    UTF-8 bytes, null as empty, and strings never cross documents. Documents without
    doc_id come last. Of different texts with one doc_id any may count as earlier; rows that
    share both doc_id (or its lack) and text are judged as one document. Returns one row per row: doc_id, n_bytes,
    n_removed, n_spans (stretches removed) and ``kept``, the remaining bytes in order; a
    cut may part a multi-byte character, so they are binary.
    """
    scratch = Scratch(documents.sparkSession)
    doc_id = F.col("doc_id").cast("long")
    texts = documents.select(doc_id.alias("id"), F.coalesce(doc_id, F.lit(2 ** 63 - 1)).alias("doc_id"),
                             F.xxhash64("text").alias("digest"), "text")
    found = texts.drop("id").mapInArrow(_find_anchors, "doc_id long, digest long, at long, gram long, around long")
    kind, same = W.partitionBy("gram"), W.partitionBy("gram", "around").orderBy(*KEY, "at")
    found = found.withColumns({
        "first": F.rank().over(same) == 1,
        "differs": F.min("around").over(kind) != F.max("around").over(kind)}).where("not first or differs")
    found = scratch.save(found.select(*KEY, "at", "gram", "first"), "anchors")
    edges = found.where("first")
    common = scratch.save(edges.groupBy("gram").count().where(F.col("count") > COMMON_ANCHOR).select("gram"), "common")
    any_common = not common.isEmpty()
    rare = edges.join(common, "gram", "left_anti") if any_common else edges
    repeats = scratch.save(_edge_texts(texts, rare).repartition("gram").sortWithinPartitions("gram").mapInArrow(
        _sort_windows, "doc_id long, digest long, first long, end long"), "repeats")
    if any_common:
        repeats = repeats.union(_common_repeats(texts, edges.join(common, "gram", "left_semi"), scratch))
    whole = found.where("not first").select(
        *KEY, (F.col("at") - _REACH).alias("first"), (F.col("at") + LENGTH).alias("end"))
    spans = repeats.union(whole).groupBy(*KEY).agg(F.collect_list(F.struct("first", "end")).alias("spans"))
    return scratch.result(texts.join(spans.hint("merge"), KEY, "left").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))
