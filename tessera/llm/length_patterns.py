"""Fitting sequences of a fixed size to a histogram of piece lengths.

Everything here works on counts per length, never on single pieces, so time and memory
depend on the size of a sequence and not on the corpus. Patterns of up to three pieces
that fill a sequence are enumerated over classes of similar lengths; non-negative least
squares tells how often to repeat each of them, and what rounding leaves over goes, longest
first, where it fits best.
"""

from __future__ import annotations

import itertools
from bisect import bisect_left, insort
from dataclasses import dataclass, field

import numpy as np

#: Classes of length that patterns are made of.
CLASSES = 64


@dataclass
class Placements:
    """Where pieces go: of each length, the pieces from number ``first`` on fill sequences
    from ``sequence`` on, ``each`` of them side by side from ``offset`` on."""

    length: list[int] = field(default_factory=list)
    first: list[int] = field(default_factory=list)
    each: list[int] = field(default_factory=list)
    sequence: list[int] = field(default_factory=list)
    offset: list[int] = field(default_factory=list)

    def add(self, length: int, first: int, each: int, sequence: int, offset: int) -> None:
        for column, value in zip((self.length, self.first, self.each, self.sequence, self.offset),
                                 (length, first, each, sequence, offset)):
            column.append(value)


def filling_patterns(classes: int) -> np.ndarray:
    """Classes of one, two or three pieces, largest first, that fill a sequence; 0 stands for no piece."""
    b, c = np.meshgrid(np.arange(classes + 1), np.arange(classes + 1), indexing="ij")
    a = classes - b - c
    keep = (a >= b) & (b >= c)
    return np.stack([a[keep], b[keep], c[keep]], axis=1)


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 with the least |a x - b|, by the active sets of Lawson and Hanson."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    tolerance = 1e-9 * max(1.0, float(np.abs(b).max(initial=0.0)))
    for _ in range(6 * len(b) if a.shape[1] else 0):
        gradient = np.where(active, -np.inf, a.T @ (b - a @ x))
        enters = int(np.argmax(gradient))
        if gradient[enters] <= tolerance:
            break
        active[enters] = True
        while True:
            chosen = np.flatnonzero(active)
            wanted = np.linalg.lstsq(a[:, chosen], b, rcond=None)[0]
            if (wanted > 0).all():
                break
            low = wanted <= 0
            old = x[chosen]
            step = np.min(old[low] / np.maximum(old[low] - wanted[low], 1e-300))
            x[chosen] = old + step * (wanted - old)
            active[chosen[low & (x[chosen] <= tolerance)]] = False
            x[~active] = 0.0
            if not active.any():
                break
        x[:] = 0.0
        if active.any():
            x[chosen] = wanted
    return x


def placements(counts: np.ndarray) -> Placements:
    """Place ``counts[n]`` pieces of every length n in sequences of ``len(counts) - 1`` tokens."""
    return _Packing(counts).placed


class _Packing:
    """Sequences in runs of equal content, kept by the space they have left."""

    def __init__(self, counts: np.ndarray):
        self.size = len(counts) - 1
        self.left = [int(n) for n in counts]
        self.taken = [0] * (self.size + 1)
        self.placed = Placements()
        self.sequences = 0
        self.spaces: list[int] = []
        self.runs: dict[int, list[tuple[int, int]]] = {}
        self._repeat_patterns()
        for length in range(self.size, 0, -1):
            while self.left[length]:
                self._fit_best(length)

    def _repeat_patterns(self) -> None:
        classes = min(CLASSES, self.size)
        of = (2 * np.arange(self.size + 1) * classes + self.size) // (2 * self.size)
        supply = np.bincount(of, self.left, classes + 1)
        patterns = filling_patterns(classes)
        patterns = patterns[((supply[patterns] > 0) | (patterns == 0)).all(axis=1)]
        uses = np.zeros((classes + 1, len(patterns)))
        for slot in patterns.T:
            np.add.at(uses, (slot, np.arange(len(patterns))), 1)
        repeats = np.floor(nonnegative_least_squares(uses[1:], supply[1:]) + 1e-6).astype(np.int64)
        lengths = [np.flatnonzero(of == k).tolist() for k in range(classes + 1)]
        for at in np.argsort(-repeats, kind="stable"):
            self._repeat([lengths[k] for k in patterns[at] if k], int(repeats[at]))

    def _repeat(self, classes: list[list[int]], times: int) -> None:
        """Fill up to ``times`` new sequences to the last token with pieces of these classes.

        The last piece is the one that closes the gap, also where it is of a class beside its own.
        """
        for chosen in itertools.product(*([k for k in of if self.left[k]] for of in classes[:-1])):
            last = self.size - sum(chosen)
            if last <= 0 or not self.left[last]:
                continue
            lengths = (*chosen, last)
            n = min(times, *(self.left[k] // lengths.count(k) for k in lengths))
            if not n:
                continue
            for k, length in enumerate(lengths):
                self._place(length, n, 1, self.sequences, sum(lengths[:k]))
            self.sequences += n
            times -= n
            if not times:
                return

    def _fit_best(self, length: int) -> None:
        """Put pieces of one length into the fullest sequences that have room, or into new ones."""
        at = bisect_left(self.spaces, length)
        wanted = self.left[length]
        if at == len(self.spaces):
            each = self.size // length
            self._open(self.size, self.sequences, -(-wanted // each))
            self.sequences += -(-wanted // each)
            at = len(self.spaces) - 1
        space = self.spaces[at]
        first, n = self.runs[space].pop()
        if not self.runs[space]:
            del self.runs[space], self.spaces[at]
        each = min(space // length, wanted)
        full = min(n, wanted // each)
        self._place(length, full * each, each, first, self.size - space)
        self._open(space - each * length, first, full)
        self._open(space, first + full, n - full)

    def _place(self, length: int, n: int, each: int, sequence: int, offset: int) -> None:
        self.placed.add(length, self.taken[length], each, sequence, offset)
        self.taken[length] += n
        self.left[length] -= n

    def _open(self, space: int, first: int, n: int) -> None:
        if space and n:
            if space not in self.runs:
                self.runs[space] = []
                insort(self.spaces, space)
            self.runs[space].append((first, n))
