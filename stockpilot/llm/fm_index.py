"""An FM-index over sequences of word codes, searched for many patterns at a time (fewer than 2^31 words an index)."""

from __future__ import annotations

import numpy as np

#: By position in a 64-bit word: the bits before it.
_BELOW = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)

class WaveletMatrix:
    """Ranks of symbols in a sequence: one packed bit vector per bit of the symbols."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (symbols >> bit) & 1 == 1
            packed = np.packbits(np.pad(ones, (0, 64 - len(ones) % 64)), bitorder="little").view(np.uint64)
            before = np.concatenate(([0], np.cumsum(np.bitwise_count(packed), dtype=np.int32)), dtype=np.int32)
            self.levels.append((bit, packed, before, np.int32(len(ones) - int(ones.sum()))))
            symbols = np.concatenate((symbols[~ones], symbols[ones]))

    def place(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where position ``at`` goes when the sequence is sorted stably by the bits of ``symbols``."""
        for bit, packed, before, zeros in self.levels:
            word = at >> 6
            below = packed[word] & _BELOW[at & 63]
            ones = before[word] + np.bitwise_count(below)
            at = np.where(symbols & (1 << bit), zeros + ones, at - ones)
        return at


class FmIndex:
    """Index of several sequences of codes, given end to end with their lengths."""

    def __init__(self, codes: np.ndarray, lengths: np.ndarray):
        n = len(lengths)
        alphabet, symbols = np.unique(codes, return_inverse=True)
        # Each sequence ends in a mark, symbol 0, that is smaller than all codes.
        ends = np.cumsum(lengths + 1) - 1
        text = np.zeros(len(codes) + n, np.int64)
        inside = np.ones(len(text), bool)
        inside[ends] = False
        text[inside] = symbols + 1
        self.text, self.starts, self.ends = text.astype(np.int32), ends - lengths, ends
        self.suffixes = self._sorted_suffixes(text, ends, int(lengths.max()))
        last = self.text[self.suffixes - 1]
        self.tree = WaveletMatrix(last, max(1, len(alphabet).bit_length()))
        self.first = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=len(alphabet) + 1)))).astype(np.int32)
        every = np.arange(len(alphabet) + 1, dtype=np.int32)
        self.shift = self.first[every] - self.tree.place(every, np.zeros(len(every), np.int32))

    @staticmethod
    def _sorted_suffixes(text: np.ndarray, ends: np.ndarray, longest: int) -> np.ndarray:
        """By prefix doubling; end marks differ from each other, so no comparison goes past one."""
        rank = text + len(ends)
        rank[ends] = np.arange(len(ends))
        done = 1
        while True:
            following = np.zeros_like(rank)
            following[:-done] = rank[done:] + 1
            key = rank * (int(rank.max()) + 2 + len(text)) + following
            order = np.argsort(key, kind="stable")
            ordered = key[order]
            rank = np.empty_like(rank)
            rank[order] = np.concatenate(([0], np.cumsum(ordered[1:] != ordered[:-1])))
            done *= 2
            if done > longest or rank[order[-1]] == len(text) - 1:
                return order

    def search(self, starts: np.ndarray, size: int) -> np.ndarray:
        """Backward search for the ``size`` symbols from each of ``starts`` on: the first suffix that begins with them.

        Patterns are places of the indexed text itself, so each is found.
        """
        low = self.first[self.text[starts + size - 1]]
        for i in reversed(range(size - 1)):
            symbols = self.text[starts + i]
            low = self.tree.place(symbols, low) + self.shift[symbols]
        return low
