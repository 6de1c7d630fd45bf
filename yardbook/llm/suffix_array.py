"""A word-level suffix array over one shard of documents, with vectorized batch search."""

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc

from yardbook.llm.ragged import counts_to_offsets, concat_ranges
from yardbook.llm.words import Words

_NO_MATCH = -1


class Found(NamedTuple):
    """Query suffix ``suffix[i]`` matches ``order[start[i]:stop[i]]`` for ``length`` words."""

    length: int
    suffix: np.ndarray
    start: np.ndarray
    stop: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return self.stop - self.start

    def take(self, rows: np.ndarray | slice) -> "Found":
        """Return the match ranges selected by ``rows``."""
        return Found(self.length, self.suffix[rows], self.start[rows], self.stop[rows])

    def without(self, subranges: "Found") -> "Found":
        """Subtract ``subranges`` from these sorted, disjoint ranges, which must contain them."""
        start = np.sort(np.concatenate((self.start, subranges.stop)))
        stop = np.sort(np.concatenate((subranges.start, self.stop)))
        suffix = self.suffix[np.searchsorted(self.start, start, "right") - 1]
        return Found(self.length, suffix, start, stop).take(start < stop)


class SuffixArray:
    """A suffix array over ``tokens``; ``order`` holds the start positions of the sorted suffixes.

    Text ``i`` begins at ``starts[i]`` and ends with a unique sentinel, so no match spans two texts.
    """

    def __init__(self, words: Words):
        self.vocabulary = words.vocabulary
        self.starts = counts_to_offsets(words.counts + 1)
        sentinels = len(words.vocabulary) + np.arange(len(words.counts))
        self.tokens = np.insert(words.codes, np.cumsum(words.counts), sentinels)
        self.order = _sort_suffixes(self.tokens)

    def search(self, queries: Words, prune_depth: int) -> Iterator[Found]:
        """Yield the matches of every query suffix, extending them one word at a time.

        Suffixes are identified by their start index in ``queries.codes``. Beyond ``prune_depth``
        words, a suffix is pruned once all its matches only continue those of the preceding suffix.
        """
        codes = (
            pc.index_in(queries.vocabulary, self.vocabulary)
            .fill_null(_NO_MATCH)
            .to_numpy()
        )
        query = np.append(codes[queries.codes], _NO_MATCH)
        ends = np.repeat(np.cumsum(queries.counts), queries.counts)
        suffix = np.flatnonzero(query != _NO_MATCH)
        start = np.zeros_like(suffix)
        stop = np.full_like(suffix, len(self.order))
        for depth in count():
            word = np.where(
                suffix + depth < ends[suffix], query[suffix + depth], _NO_MATCH
            )
            previous_sizes = stop - start
            start = self._bisect(start, stop, depth, word)
            stop = self._bisect(start, stop, depth, word + 1)
            is_active = start < stop
            if depth >= prune_depth:
                is_active[1:] &= (np.diff(suffix) > 1) | (
                    previous_sizes[1:] != (stop - start)[:-1]
                )
            if not is_active.any():
                return
            suffix = suffix[is_active]
            start = start[is_active]
            stop = stop[is_active]
            yield Found(depth + 1, suffix, start, stop)

    def positions(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Return the concatenated token positions for the given ranges of ``order``."""
        return self.order[concat_ranges(start, stop - start)]

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each position's text index and its word offset within that text."""
        text_idx = np.searchsorted(self.starts, positions, "right") - 1
        return text_idx, positions - self.starts[text_idx]

    def _bisect(self, low: np.ndarray, high: np.ndarray, depth: int, word: np.ndarray):
        """Find the first suffix in each range whose word at ``depth`` is at least ``word``."""
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            is_less = self.tokens[self.order[middle] + depth] < word[active]
            low[active[is_less]] = middle[is_less] + 1
            high[active[~is_less]] = middle[~is_less]
            active = active[low[active] < high[active]]
        return low


def _sort_suffixes(tokens: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only ties (Larsson and Sadakane, 2007)."""
    size = len(tokens)
    bits = int(tokens.max(initial=1)).bit_length()
    depth = 63 // bits
    padded = np.append(tokens, np.zeros(depth, tokens.dtype))
    key = np.zeros(size, np.int64)
    for offset in range(depth):
        key = key << bits | padded[offset : offset + size]
    order = np.arange(size)
    rank = np.empty(size, np.int64)
    tied = np.arange(size)
    suffixes = order
    while len(tied):
        sort_idx = np.argsort(key)
        key, suffixes = key[sort_idx], suffixes[sort_idx]
        order[tied] = suffixes
        is_boundary = np.concatenate(([True], key[1:] != key[:-1], [True]))
        rank[suffixes] = np.maximum.accumulate(tied * is_boundary[:-1])
        still_tied = ~(is_boundary[:-1] & is_boundary[1:])
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        key = rank[suffixes] * size + rank[suffixes + depth]
        depth *= 2
    return order
