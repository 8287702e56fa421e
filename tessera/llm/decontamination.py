"""Verbatim benchmark text inside training documents, found with suffix arrays of the documents.

Documents are handled in shards of a few megabytes. The places of a shard whose next
words open some benchmark window are sorted by the words that follow them, which gives
the part of the shard's suffix array that a benchmark can reach. Every benchmark suffix
is then looked up by binary search; all its occurrences lie in one range of the array.
No document text is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.llm import tokens
from tessera.session import ship_package

WINDOW_WORDS = 10
#: Benchmarks go to the tasks in blocks of about so many bytes of text; a larger
#: benchmark takes several passes over the documents.
BLOCK_BYTES = 16 << 20
_HEAD = 3

_SPANS = "array<struct<first:bigint,last:bigint>>"
_MATCHES = "array<struct<item_id:string,first:bigint,words:bigint>>"


def _suffixes(hashes: np.ndarray, at: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The words from ``at`` on, up to ``end``, as fixed-width keys that sort word by word."""
    place = at[:, None] + np.arange(WINDOW_WORDS)
    inside = place < end[:, None]
    found = np.where(inside, hashes[np.minimum(place, len(hashes) - 1)], np.uint64(0))
    return np.ascontiguousarray(found.astype(">u8")).view(f"S{8 * WINDOW_WORDS}").ravel()


class _Benchmark:
    """Distinct windows of some benchmark items, with the items that hold each."""

    def __init__(self, items: pa.Table):
        self.ids = items.column("item_id").to_pylist()
        lists = items.column("words").combine_chunks()
        sizes = np.diff(lists.offsets.to_numpy()).astype(np.int64)
        hashes = lists.flatten().to_numpy().view(np.uint64)
        ends = np.cumsum(sizes)
        windows = np.maximum(sizes - WINDOW_WORDS + 1, 1)
        item = np.repeat(np.arange(len(sizes)), windows)
        at = (ends - sizes)[item] + np.arange(len(item)) - (np.cumsum(windows) - windows)[item]
        size = np.minimum(sizes[item], WINDOW_WORDS)
        keys = _suffixes(hashes, at, at + size)
        self.keys, one, of = np.unique(keys, return_index=True, return_inverse=True)
        self.size, at = size[one], at[one]
        last = self.keys.view(np.uint8).reshape(-1, 8 * WINDOW_WORDS).copy()
        last[np.arange(8 * WINDOW_WORDS) >= 8 * self.size[:, None]] = 255
        self.last = last.view(self.keys.dtype).ravel()
        held = np.unique(np.stack([of.ravel(), item]), axis=1)
        self.items, self.items_from = held[1], np.searchsorted(held[0], np.arange(len(self.keys) + 1))
        self.heads = []
        for k in range(1, _HEAD + 1):
            chosen = at[self.size >= k] if k == _HEAD else at[self.size == k]
            heads = np.unique(tokens.grams(hashes, k)[chosen]) if len(chosen) else np.empty(0, np.uint64)
            self.heads.append((k, heads, _bits(heads)))

    def reachable(self, hashes: np.ndarray) -> np.ndarray:
        """Places whose next words open a window."""
        keep = np.zeros(len(hashes), bool)
        for k, heads, (shift, bits) in self.heads:
            if len(heads):
                own = tokens.grams(hashes, k)
                maybe = np.flatnonzero(bits[own >> shift])
                found = heads[np.minimum(np.searchsorted(heads, own[maybe]), len(heads) - 1)] == own[maybe]
                keep[maybe[found]] = True
        return np.flatnonzero(keep)


def _bits(values: np.ndarray) -> tuple[np.uint64, np.ndarray]:
    """A table of the leading bits in use, with at least 16 places per value."""
    size = max(16, int(16 * len(values)).bit_length())
    shift = np.uint64(64 - size)
    bits = np.zeros(1 << size, bool)
    bits[values >> shift] = True
    return shift, bits


def _expand(first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers repeated by ``count``, and first, first + 1, ... for each."""
    row = np.repeat(np.arange(len(count)), count)
    return row, first[row] + np.arange(len(row)) - (np.cumsum(count) - count)[row]


def _structs(counts: np.ndarray, **fields: pa.Array) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(list(fields.values()), list(fields)))


def _search(benchmark: _Benchmark):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in tokens.slices(batches):
            found = tokens.words(texts, tokens.LETTERS)
            owner = tokens.text_of_word(found)
            at = benchmark.reachable(found.hashes)
            ends = found.first[1:]
            suffixes = _suffixes(found.hashes, at, ends[owner[at]]) if len(at) else np.empty(0, benchmark.keys.dtype)
            order = np.argsort(suffixes, kind="stable")
            at, suffixes = at[order], suffixes[order]
            low = np.searchsorted(suffixes, benchmark.keys, side="left")
            window, place = _expand(low, np.searchsorted(suffixes, benchmark.last, side="right") - low)
            at, size = at[place], benchmark.size[window]
            yield pa.record_batch(
                [texts.rows.column("key"), texts.rows.column("text"), pa.array(found.counts()),
                 _covered(texts, found, owner, at, size), _longest(texts, found, owner, at, window, benchmark)],
                names=["key", "text", "n_words", "spans", "matches"])
    return search


def _covered(texts: tokens.Texts, found: tokens.Words, owner: np.ndarray, at: np.ndarray,
             size: np.ndarray) -> pa.Array:
    """Stretches of words inside any match, joined with those of earlier passes."""
    n = len(found.hashes)
    begins, ends = [at], [at + size]
    if "spans" in texts.rows.schema.names:
        old = texts.rows.column("spans")
        flat, text = old.flatten(), np.repeat(np.arange(len(old)), old.value_lengths().to_numpy())
        begins.append(found.first[text] + flat.field("first").to_numpy())
        ends.append(found.first[text] + flat.field("last").to_numpy() + 1)
    depth = np.bincount(np.concatenate(begins), minlength=n + 1) - np.bincount(np.concatenate(ends), minlength=n + 1)
    hit = np.cumsum(depth)[:n] > 0
    opens, closes = hit.copy(), hit.copy()
    new = np.ones(n, bool)
    new[1:] = owner[1:] != owner[:-1]
    opens[1:] &= ~hit[:-1] | new[1:]
    closes[:-1] &= ~hit[1:] | new[1:]
    first, last = np.flatnonzero(opens), np.flatnonzero(closes)
    text = owner[first]
    return _structs(np.bincount(text, minlength=len(texts)), first=pa.array(first - found.first[text]),
                    last=pa.array(last - found.first[text]))


def _longest(texts: tokens.Texts, found: tokens.Words, owner: np.ndarray, at: np.ndarray, window: np.ndarray,
             benchmark: _Benchmark) -> pa.Array:
    """For each text and item the longest stretch of the text made of the item's windows."""
    row, held = _expand(benchmark.items_from[window], np.diff(benchmark.items_from)[window])
    item, at, size = benchmark.items[held], at[row], benchmark.size[window[row]]
    text = owner[at]
    order = np.lexsort((at, item, text))
    text, item, at, end = text[order], item[order], at[order], (at + size)[order]
    fresh = np.ones(len(at), bool)
    fresh[1:] = (text[1:] != text[:-1]) | (item[1:] != item[:-1]) | (at[1:] > at[:-1] + 1)
    run = np.flatnonzero(fresh)
    words = end[np.append(run[1:], len(at)) - 1] - at[run] if len(run) else run
    order = np.lexsort((at[run], -words, item[run], text[run]))
    run, words = run[order], words[order]
    best = np.ones(len(run), bool)
    best[1:] = (text[run][1:] != text[run][:-1]) | (item[run][1:] != item[run][:-1])
    run, words = run[best], words[best]
    new = _structs(np.bincount(text[run], minlength=len(texts)),
                   item_id=pa.array([benchmark.ids[i] for i in item[run]], pa.string()),
                   first=pa.array(at[run] - found.first[text[run]]), words=pa.array(words))
    if "matches" not in texts.rows.schema.names:
        return new
    both = [a + b for a, b in zip(texts.rows.column("matches").to_pylist(), new.to_pylist())]
    return pa.array(both, new.type)


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts in tokens.slices(batches):
        found = tokens.words(texts, tokens.LETTERS)
        lists = pa.ListArray.from_arrays(pa.array(found.first.astype(np.int32)), pa.array(found.hashes.view(np.int64)))
        yield pa.record_batch([texts.rows.column("item_id"), lists], names=["item_id", "words"])


def benchmark_matches(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Where benchmark items occur verbatim in documents.

    ``documents`` needs doc_id and text, ``benchmark`` item_id and text; other columns are
    ignored. Words are runs of ASCII letters and digits or of any non-ASCII characters,
    and A-Z count as lower case. An item matches where ten of its consecutive words stand
    in a row, or all of them if it has fewer; null and empty texts match nothing.

    Returns one row per document: doc_id, n_words, ``spans`` (first and last word of each
    stretch inside matches) and ``matches`` (item_id as text with the start and length in
    words of its longest stretch). Items that share an item_id give one entry each.
    """
    found = _searched(documents.select(F.col("doc_id").alias("key"), "text"), benchmark)
    return found.select(F.col("key").alias("doc_id"), "n_words", "spans", "matches")


def without_benchmark_text(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark match, with all their columns."""
    rest = [c for c in documents.columns if c != "text"]
    found = _searched(documents.select(F.struct(*rest).alias("key"), "text"), benchmark)
    return found.where("size(spans) = 0") \
        .select(*["text" if c == "text" else F.col("key")[c].alias(c) for c in documents.columns])


def _searched(texts: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add n_words, spans and matches to (key, text), in one pass for each benchmark block."""
    ship_package(texts.sparkSession)
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // BLOCK_BYTES
    schema = StructType(texts.schema.fields + StructType.fromDDL(
        f"n_words bigint, spans {_SPANS}, matches {_MATCHES}").fields)
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        part = part.mapInArrow(_item_words, "item_id string, words array<bigint>").where("size(words) > 0").toArrow()
        texts = texts.mapInArrow(_search(_Benchmark(part)), schema)
    return texts
