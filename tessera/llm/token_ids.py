"""Token ids of whole texts, where each distinct stretch of text is tokenised once.

Tokenisers that drop white space and letter case treat words on their own, so the ids of a
text are those of its words in a row. Words repeat, tokenising is slow and looking up is
fast; ids stay known for all texts that one Python worker handles.
"""

from __future__ import annotations

import numpy as np
from tokenizers import Tokenizer

from tessera.llm import tokens

#: So many distinct words are remembered before a worker starts anew, which bounds its memory.
MOST_WORDS = 1 << 20

_KNOWN: dict[int, TokenIds] = {}


class TokenIds:
    """Ids by one tokeniser, given as the JSON text of its file.

    Special tokens that a text spells out count as ordinary text.
    """

    def __init__(self, vocabulary: str):
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.encode_special_tokens = True
        alone = self._encode([part for mark in tokens.MARKS for part in ("ab", mark, "cd", mark, "e")])
        joined = self._encode(["".join(f"Ab{mark}cD\n{mark}  E " for mark in tokens.MARKS)])
        self._by_word = joined[0] == [i for ids in alone for i in ids]
        self._forget()

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _forget(self) -> None:
        self._keys, self._slots = np.empty(0, np.uint64), np.empty(0, np.int64)
        self._first, self._ids = np.zeros(1, np.int64), np.empty(0, np.uint32)

    def ids(self, texts: tokens.Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids in text order, and the place where each text's ids begin (and the last ones end)."""
        if not self._by_word:
            found = self._encode([bytes(texts.data[a:b]).decode() for a, b in zip(texts.offsets, texts.offsets[1:])])
            return _flat(found)
        starts, lengths, words = tokens.stretches(texts)
        keys, one, of = np.unique(words.hashes, return_index=True, return_inverse=True)
        slot = self._slots_of(texts.data, keys, starts[one], lengths[one])[of]
        count = self._first[slot + 1] - self._first[slot]
        ends = np.concatenate(([0], np.cumsum(count)))
        at = np.repeat(self._first[slot] - ends[:-1], count) + np.arange(ends[-1])
        return self._ids[at], ends[words.first]

    def _slots_of(self, data: np.ndarray, keys: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        if len(self._keys) > MOST_WORDS:
            self._forget()
        at = np.searchsorted(self._keys, keys)
        new = np.ones(len(keys), bool)
        inside = at < len(self._keys)
        new[inside] = self._keys[at[inside]] != keys[inside]
        if new.any():
            ids, first = _flat(self._encode([bytes(data[a:a + n]).decode() for a, n in zip(starts[new], lengths[new])]))
            slots = len(self._first) - 1 + np.arange(len(first) - 1)
            self._first = np.concatenate((self._first, len(self._ids) + first[1:]))
            self._ids = np.concatenate((self._ids, ids))
            self._slots = np.insert(self._slots, at[new], slots)
            self._keys = np.insert(self._keys, at[new], keys[new])
        return self._slots[np.searchsorted(self._keys, keys)]


def _flat(found: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    first = np.concatenate(([0], np.cumsum([len(ids) for ids in found], dtype=np.int64)))
    return np.fromiter((i for ids in found for i in ids), np.uint32, int(first[-1])), first.astype(np.int64)


def token_ids(vocabulary: str) -> TokenIds:
    """The ids of a tokeniser, with what this Python worker already knows."""
    key = hash(vocabulary)
    if key not in _KNOWN:
        _KNOWN.clear()
        _KNOWN[key] = TokenIds(vocabulary)
    return _KNOWN[key]
