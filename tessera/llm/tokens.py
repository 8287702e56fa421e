"""Words and word n-grams of Arrow text columns as 64-bit hashes, computed with numpy.

A batch of texts is handled as one byte buffer: word borders come from a table of
word bytes, and every word is hashed from eight bytes at a time, so no Python
object is made per word. All separators are ASCII, so UTF-8 texts need no decoding.
A-Z count as lower case. Two different words share a hash with a chance of 2^-64.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

#: Texts are handled in slices of about so many bytes and of so many texts at most, which
#: bounds a task's memory; a longer text forms a slice of its own.
SLICE_BYTES, SLICE_TEXTS = 2 << 20, 4096

_CODES = np.arange(256)
#: Bytes of words that end at white space: everything but blank and the controls 9-13.
NOT_SPACE = ~((_CODES == 0x20) | ((_CODES >= 0x09) & (_CODES <= 0x0D)))
#: Bytes of words made of ASCII letters, ASCII digits and any other script.
LETTERS = (((_CODES >= 0x30) & (_CODES <= 0x39)) | ((_CODES >= 0x41) & (_CODES <= 0x5A))
           | ((_CODES >= 0x61) & (_CODES <= 0x7A)) | (_CODES >= 0x80))
_LOWER = np.where((_CODES >= 0x41) & (_CODES <= 0x5A), _CODES + 32, _CODES).astype(np.uint8)

_KEEP = np.array([(1 << (8 * k)) - 1 for k in range(9)], dtype=np.uint64)
_P1, _P2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_S1, _S2 = np.uint64(32), np.uint64(29)
_LONG_WORD = 128


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one-to-one so that every input bit reaches every output bit."""
    h = (h ^ (h >> _S1)) * _P1
    h = (h ^ (h >> _S2)) * _P2
    return h ^ (h >> _S1)


@dataclass
class Texts:
    """A slice of rows with the text column as one buffer; text i is data[offsets[i]:offsets[i + 1]]."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return self.rows.num_rows


@dataclass
class Words:
    """Word hashes of a slice in text order; words of text i are [first[i]:first[i + 1]]."""

    hashes: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def as_texts(rows: pa.RecordBatch, column: str) -> Texts:
    """View a string column as bytes and offsets; null counts as the empty text."""
    values = rows.column(column)
    if values.null_count:
        values = values.fill_null("")
    kind = np.int64 if pa.types.is_large_string(values.type) else np.int32
    _, offsets, data = values.buffers()
    if not len(values):
        return Texts(rows, np.empty(0, np.uint8), np.zeros(1, np.int64))
    offsets = np.frombuffer(offsets, kind)[values.offset:values.offset + len(values) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.empty(0, np.uint8)
    return Texts(rows, data, offsets - offsets[0])


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           most: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut batches into runs of whole texts of about ``most`` bytes."""
    for batch in batches:
        offsets = as_texts(batch, column).offsets
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, side="right")) - 1)
            to = min(to, at + SLICE_TEXTS)
            yield as_texts(batch.slice(at, to - at), column)
            at = to


def words(texts: Texts, word_bytes: np.ndarray = NOT_SPACE) -> Words:
    """Hash every maximal run of ``word_bytes``; no word crosses two texts."""
    n = len(texts.data)
    if not n:
        return Words(np.empty(0, np.uint64), np.zeros(len(texts.offsets), np.int64))
    inside = word_bytes[texts.data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    borders = texts.offsets[(texts.offsets > 0) & (texts.offsets < n)]
    begins[borders] = inside[borders]
    ends[borders - 1] = inside[borders - 1]
    starts = np.flatnonzero(begins)
    lengths = np.flatnonzero(ends) + 1 - starts
    return Words(_hash_words(texts.data, starts, lengths), np.searchsorted(starts, texts.offsets))


#: Punctuation that ends a stretch of letters and digits.
MARKS = '!"(),-.:;?'
_SPACE, _MARK, _PLAIN = 1, 2, 3
_KIND = np.zeros(256, np.int8)
_KIND[~NOT_SPACE] = _SPACE
_KIND[[ord(c) for c in MARKS]] = _MARK
_KIND[(_CODES < 0x80) & LETTERS] = _PLAIN


def stretches(texts: Texts) -> tuple[np.ndarray, np.ndarray, Words]:
    """Starts, lengths and hashes of stretches that end at white space, or where an ASCII
    letter or digit meets one of ``MARKS``."""
    n = len(texts.data)
    if not n:
        return np.empty(0, np.int64), np.empty(0, np.int64), words(texts)
    kind = _KIND[texts.data]
    before, after = kind[:-1], kind[1:]
    border = np.ones(n + 1, bool)
    border[1:n] = (before == _SPACE) | (after == _SPACE) | (before + after == _MARK + _PLAIN)
    border[texts.offsets] = True
    starts = np.flatnonzero(border)
    starts, lengths = starts[:-1], np.diff(starts)
    solid = kind[starts] != _SPACE
    starts, lengths = starts[solid], lengths[solid]
    return starts, lengths, Words(_hash_words(texts.data, starts, lengths), np.searchsorted(starts, texts.offsets))


def _hash_words(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    low = np.zeros(len(data) + 8, np.uint8)
    np.take(_LOWER, data, out=low[:len(data)])
    eight = np.ndarray((len(data) + 1,), "<u8", low, strides=(1,))
    hashes = lengths.astype(np.uint64) * _P2
    at, todo, rest = starts, slice(None), lengths
    while len(at):
        part = eight[at] & _KEEP[np.minimum(rest, 8)]
        h = (hashes[todo] ^ part) * _P1
        hashes[todo] = h ^ (h >> _S1)
        more = np.flatnonzero((rest > 8) & (rest <= _LONG_WORD))
        todo = more if isinstance(todo, slice) else todo[more]
        at, rest = at[more] + 8, rest[more] - 8
    for i in np.flatnonzero(lengths > _LONG_WORD):
        hashes[i] = xxhash.xxh3_64_intdigest(low[starts[i]:starts[i] + lengths[i]].tobytes())
    return mix(hashes)


def grams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive hashes, in order; runs may cross texts."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * _P1 + hashes[k:k + n]
    return mix(out)


def text_of_word(found: Words) -> np.ndarray:
    """Index of the text that holds each word."""
    return np.repeat(np.arange(len(found.first) - 1), found.counts())


def word_hash(word: str, word_bytes: np.ndarray = NOT_SPACE) -> np.ndarray:
    """Hashes of the words of one string."""
    rows = pa.record_batch([pa.array([word])], names=["text"])
    return words(as_texts(rows, "text"), word_bytes).hashes
