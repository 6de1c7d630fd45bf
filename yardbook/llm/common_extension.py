"""Longest common extensions from a difference cover (Burkhardt and Kärkkäinen, 2003).

Only suffixes whose position modulo a small number is in the cover are sampled and sorted. For any
two positions, a small shared offset shifts both onto samples. A query compares the symbols up to
that offset directly, then resolves the rest with a range minimum query over the sorted samples.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# A perfect difference set: every remainder modulo 31 is the difference of two of its members.
MODULUS = 31
DIFFERENCE_COVER = (0, 1, 3, 8, 12, 18)


class LongestCommonExtensionIndex:
    """Index for querying the longest common prefix (LCP) length of two different suffixes.

    ``symbols`` are non-negative integers. About a fifth of the positions are indexed.
    """

    def __init__(self, symbols: np.ndarray):
        # Pad with unique sentinels that never match, covering one extra period of samples.
        num_periods = len(symbols) // MODULUS + 2
        padding = -1 - np.arange((num_periods + 1) * MODULUS - len(symbols))
        self._symbols = np.concatenate((symbols, padding), dtype=np.int32)
        self._samples = (
            np.arange(num_periods)[:, None] * MODULUS + DIFFERENCE_COVER
        ).ravel()
        in_cover = sliding_window_view(
            np.isin(np.arange(2 * MODULUS) % MODULUS, DIFFERENCE_COVER), MODULUS
        )
        self._steps_to_samples = (in_cover[:, None] & in_cover[None, :]).argmax(axis=2)
        *coarser_ranks, self._rank = self._rank_by_doubling()
        self._minima = _sparse_table(self._overlaps_of_neighbours(coarser_ranks))

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        steps = self._steps_to_samples[left % MODULUS, right % MODULUS]
        lengths = self._compare(left, right, steps)
        matched = np.flatnonzero(lengths == steps)
        left_rank, right_rank = (
            self._rank_at(side[matched] + steps[matched]) for side in (left, right)
        )
        low = np.minimum(left_rank, right_rank)
        high = np.maximum(left_rank, right_rank)
        level = np.frexp(high - low)[1] - 1
        range_minima = (
            self._minima[level, low],
            self._minima[level, high - (1 << level)],
        )
        lengths[matched] += np.minimum(*range_minima)
        return lengths

    def _compare(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Compare symbol by symbol and return the match lengths, capped at ``limits``."""
        lengths = np.zeros(len(left), np.int64)
        active = np.flatnonzero(limits)
        while len(active):
            offsets = lengths[active]
            is_match = (
                self._symbols[left[active] + offsets]
                == self._symbols[right[active] + offsets]
            )
            lengths[active] += is_match
            active = active[is_match & (offsets + 1 < limits[active])]
        return lengths

    def _rank_at(self, samples: np.ndarray) -> np.ndarray:
        periods, remainders = np.divmod(samples, MODULUS)
        return self._rank[
            periods * len(DIFFERENCE_COVER)
            + np.searchsorted(DIFFERENCE_COVER, remainders)
        ]

    def _rank_by_doubling(self) -> list[np.ndarray]:
        """Rank samples by their first 1, 2, 4, ... blocks of symbols until all ranks are unique."""
        blocks = sliding_window_view(self._symbols, MODULUS)[self._samples]
        keys = blocks.view(f"S{blocks[0].nbytes}").ravel()
        levels = []
        while True:
            unique_keys, rank = np.unique(keys, return_inverse=True)
            levels.append(rank.astype(np.int32))
            if len(unique_keys) == len(rank):
                return levels
            offset = len(DIFFERENCE_COVER) << (len(levels) - 1)
            keys = rank * len(rank)
            keys[:-offset] += rank[offset:]

    def _overlaps_of_neighbours(self, levels: list[np.ndarray]) -> np.ndarray:
        """Return the LCP length of each pair of adjacent samples in sorted order."""
        order = np.empty(len(self._rank), np.int64)
        order[self._rank] = np.arange(len(order))
        left_idx, right_idx = order[:-1], order[1:]
        for level, rank in reversed(list(enumerate(levels))):
            offset = (rank[left_idx] == rank[right_idx]) * (
                len(DIFFERENCE_COVER) << level
            )
            left_idx = left_idx + offset
            right_idx = right_idx + offset
        left = self._samples[left_idx]
        right = self._samples[right_idx]
        block_match_lengths = left - self._samples[order[:-1]]
        return block_match_lengths + self._compare(
            left, right, np.full(len(left), MODULUS)
        )


def _sparse_table(values: np.ndarray) -> np.ndarray:
    """Build a sparse table whose entry ``[k, i]`` is the minimum of ``values[i : i + 2 ** k]``."""
    table = np.tile(values.astype(np.int32), (len(values).bit_length(), 1))
    for level in range(1, len(table)):
        half = 1 << (level - 1)
        prev_row = table[level - 1]
        np.minimum(prev_row[:-half], prev_row[half:], out=table[level, :-half])
    return table
