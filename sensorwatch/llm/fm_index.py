"""A full-text index of numbered words: which phrases occur in a text, and where.

The suffixes of the text are sorted, and the word before each suffix goes into
a wavelet tree.  A phrase is looked up from its last word to its first: two
ranks per word narrow the range of suffixes that begin with it.  Only some
suffix positions are kept; from the others the index steps back through the text to
the next one that is.
"""

from __future__ import annotations

import numpy as np

# Every so many-th text position is kept, and the first of every stretch.
SAMPLE = 8


def sorted_suffixes(text: np.ndarray) -> np.ndarray:
    """Positions of ``text`` in the order of what follows them, by prefix doubling.

    Zeros end stretches and compare by position, so the text must end with one.
    """
    n = len(text)
    key = np.where(text == 0, np.arange(n), n + text.astype(np.int64))
    order = np.argsort(key, kind="stable")
    new_group = np.diff(key[order], prepend=-1) != 0
    rank = np.empty(n, np.int64)
    slots, width = np.arange(n), 1
    rank[order] = np.maximum.accumulate(np.where(new_group, slots, 0))
    while True:
        alone = new_group & np.append(new_group[1:], True)
        slots, new_group = slots[~alone], new_group[~alone]
        if not len(slots):
            return order
        places = order[slots]
        after = rank[places + width]
        again = np.lexsort((after, rank[places]))
        places, after = places[again], after[again]
        order[slots] = places
        new_group = (np.diff(rank[places], prepend=-1) != 0) | (np.diff(after, prepend=-1) != 0)
        rank[places] = np.maximum.accumulate(np.where(new_group, slots, 0))
        width *= 2


class WaveletTree:
    """Ranks in a sequence of numbers below 2**bits, one bit a level; every level is stored in the order of the bits above."""

    def __init__(self, values: np.ndarray, bits: int):
        self.levels: list[tuple[int, np.ndarray]] = []
        for shift in range(bits - 1, -1, -1):
            zero = (values >> shift) & 1 == 0
            self.levels.append((shift, np.concatenate([[0], np.cumsum(zero)]).astype(np.int32)))
            values = np.concatenate([values[zero], values[~zero]])

    def down(self, value: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where the first ``at`` items' occurrences of ``value`` end on the lowest level."""
        for shift, zeros in self.levels:
            before = zeros[at]
            at = np.where((value >> shift) & 1, zeros[-1] + at - before, before)
        return at

    def value_at(self, at: np.ndarray) -> np.ndarray:
        value = np.zeros(len(at), np.int64)
        for shift, zeros in self.levels:
            before = zeros[at]
            one = zeros[at + 1] == before
            value |= one.astype(np.int64) << shift
            at = np.where(one, zeros[-1] + at - before, before)
        return value


class FMIndex:
    """Phrases in ``text``, numbers from 1 on in stretches that each end with 0."""

    def __init__(self, text: np.ndarray, n_words: int):
        order = sorted_suffixes(text)
        self.size = len(text)
        self.tree = WaveletTree(text[order - 1].astype(np.int64), max(1, n_words.bit_length()))
        # Where the suffixes that begin with each word start, less where its block begins in the tree.
        words = np.arange(n_words + 1)
        self.shift = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=n_words + 1))[:-1]]) - self.tree.down(words, np.zeros_like(words))
        kept = (order % SAMPLE == 0) | (text[order - 1] == 0)
        self.kept_before = np.concatenate([[0], np.cumsum(kept)]).astype(np.int32)
        self.places = order[kept]

    def _step(self, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        return self.shift[word] + self.tree.down(word, at)

    def find(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, position) of every occurrence of the phrases, rows of numbers filled up on the left."""
        open_ = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        whole: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for k in range(1, phrases.shape[1] + 1):
            word = phrases[open_, -k]
            low, high = self._step(word, low), self._step(word, high)
            found, done = low < high, lengths[open_] == k
            whole.append((open_[found & done], low[found & done], high[found & done]))
            open_, low, high = open_[found & ~done], low[found & ~done], high[found & ~done]
        phrase, low, high = (np.concatenate(x) for x in zip(*whole, strict=True))
        n = high - low
        return np.repeat(phrase, n), self._places(np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum()))

    def _places(self, at: np.ndarray) -> np.ndarray:
        """Text positions of sorted suffixes."""
        out, left, steps = np.empty(len(at), np.int64), np.arange(len(at)), 0
        while len(left):
            kept = self.kept_before[at + 1] > self.kept_before[at]
            out[left[kept]] = self.places[self.kept_before[at[kept]]] + steps
            left, at, steps = left[~kept], at[~kept], steps + 1
            at = self._step(self.tree.value_at(at), at)
        return out
