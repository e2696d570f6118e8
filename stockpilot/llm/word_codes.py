"""64-bit codes of the words of a text, computed for all of them at once."""

from __future__ import annotations

import numpy as np

from stockpilot.llm.tables import ASCII_SPACE

_BASE = 0x5851F42D4C957F2D
_MIX = np.uint64(0x9E3779B97F4A7C15)
#: Bytes hashed at a time; bounds memory for very long texts.
_PART_BYTES = 1 << 21


class WordCodes:
    """Turns UTF-8 text into one code per word.

    A word's code is a polynomial of its bytes modulo 2^64: running sums of
    the whole text give every word's part, divided by the power it starts at.
    """

    def __init__(self):
        self.space = np.isin(np.arange(256), np.frombuffer(ASCII_SPACE.encode(), np.uint8))
        self.values = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
        self.powers = self.inverses = np.zeros(0, np.uint64)

    def __call__(self, text: bytes | np.ndarray) -> np.ndarray:
        data = np.frombuffer(text, np.uint8) if isinstance(text, bytes) else text
        if len(data) <= _PART_BYTES:
            return self._codes(data)
        cuts, at = [], 0
        while len(data) - at > _PART_BYTES:
            spaces = np.flatnonzero(self.space[data[at + _PART_BYTES // 2:at + _PART_BYTES]])
            step = _PART_BYTES // 2 + int(spaces[-1]) + 1 if len(spaces) else None
            if step is None:  # a word longer than a part goes up to the next space
                later = np.flatnonzero(self.space[data[at + _PART_BYTES // 2:]])
                if not len(later):
                    break
                step = _PART_BYTES // 2 + int(later[0]) + 1
            cuts.append(data[at:at + step])
            at += step
        return np.concatenate([self._codes(part) for part in (*cuts, data[at:])])

    def _codes(self, data: np.ndarray) -> np.ndarray:
        if len(data) > len(self.powers):
            size = max(len(data), 1 << 16)
            self.powers = np.cumprod(np.full(size, _BASE, np.uint64))
            self.inverses = np.cumprod(np.full(size, pow(_BASE, -1, 1 << 64), np.uint64))
        inside = np.zeros(len(data) + 2, np.int8)
        inside[1:-1] = ~self.space[data]
        change = np.diff(inside)
        start, end = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
        if not len(start):
            return np.zeros(0, np.uint64)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * self.powers[:len(data)], out=sums[1:])
        codes = (sums[end] - sums[start]) * self.inverses[start] ^ (end - start).astype(np.uint64)
        codes ^= codes >> np.uint64(32)
        codes *= _MIX
        return codes ^ codes >> np.uint64(29)
