"""A wavelet matrix: order statistics of any range of an array, for many ranges at once."""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """Answers, for ranges [low, high) of whole numbers, how many are below a limit and which is the n-th smallest.

    The numbers are split by their highest bit, zeros before ones, then each half by the next bit, and so on.
    Every level keeps the count of ones before each place, which carries a range over to the next level.
    """

    def __init__(self, values: np.ndarray) -> None:
        self._levels: list[tuple[int, int, np.ndarray]] = []
        for bit in reversed(range(int(values.max(initial=0)).bit_length())):
            one = (values >> bit & 1).astype(bool)
            before = np.zeros(len(values) + 1, np.int32)
            np.cumsum(one, out=before[1:])
            self._levels.append((bit, len(values) - int(before[-1]), before))
            values = np.concatenate([values[~one], values[one]])

    def below(self, low: np.ndarray, high: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many numbers of each range are smaller than its limit, one that the matrix could hold."""
        count = np.zeros(len(low), np.int64)
        for bit, zeros, before in self._levels:
            one, ones_low, ones_high = limit >> bit & 1 == 1, before[low], before[high]
            count += np.where(one, high - low - (ones_high - ones_low), 0)
            low, high = np.where(one, zeros + ones_low, low - ones_low), np.where(one, zeros + ones_high, high - ones_high)
        return count

    def smallest(self, low: np.ndarray, high: np.ndarray, n: np.ndarray) -> np.ndarray:
        """The number with `n` smaller ones in each range."""
        value = np.zeros(len(low), np.int64)
        for bit, zeros, before in self._levels:
            ones_low, ones_high = before[low], before[high]
            small = high - low - (ones_high - ones_low)
            one = n >= small
            value += np.where(one, 1 << bit, 0)
            n = np.where(one, n - small, n)
            low, high = np.where(one, zeros + ones_low, low - ones_low), np.where(one, zeros + ones_high, high - ones_high)
        return value
