"""Word window (n-gram) hashing and a bounded-size Bloom filter over a benchmark's windows.

These only select candidates to search for an item. False positives cost time but never affect results.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardbook.llm.ragged import (
    mix64,
    counts_to_offsets,
    get_parent_indices,
    concat_ranges,
)
from yardbook.llm.words import Words

# Caps the filter at 16 MiB. Beyond a few million windows the false positive rate rises, but there
# are no false negatives.
MAX_CELLS = 1 << 21
_CELLS_PER_WINDOW = 4
_BITS_PER_WINDOW = 6
# The 64-bit FNV prime.
_HASH_BASE = np.uint64(0x100000001B3)


def hash_item_windows(items: Words, window_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the item index and hash of each ``window_size``-word window.

    A non-empty item with fewer words produces a single window.
    """
    widths = np.minimum(items.counts, window_size)
    window_counts = np.where(widths > 0, items.counts - widths + 1, 0)
    item_indices = get_parent_indices(window_counts)
    starts = concat_ranges(counts_to_offsets(items.counts)[:-1], window_counts)
    window_hashes = np.zeros(len(item_indices), np.uint64)
    for width, hashes in _iter_hashes_by_width(items, set(widths.tolist())):
        width_mask = widths[item_indices] == width
        window_hashes[width_mask] = hashes[starts[width_mask]]
    return item_indices, window_hashes.view(np.int64)


@dataclass(frozen=True)
class WindowFilter:
    """Blocked Bloom filter in which each window sets a few bits in one of the 64-bit ``cells``.

    ``widths`` holds the lengths of the indexed windows, in words.
    """

    cells: np.ndarray
    widths: frozenset[int]

    @classmethod
    def of(cls, windows: DataFrame) -> "WindowFilter":
        """Build a filter from a materialized DataFrame with ``hash`` and ``width`` columns."""
        counts = dict(windows.groupBy("width").count().collect())
        num_cells = min(
            1 << (sum(counts.values()) * _CELLS_PER_WINDOW).bit_length(), MAX_CELLS
        )

        def compute_cell_masks(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hashes = batch["hash"].to_numpy().view(np.uint64)
                cell_indices = _get_cell_indices(hashes, num_cells)
                masks = _get_bit_masks(hashes).view(np.int64)
                yield pa.record_batch(
                    {"cell": cell_indices.astype(np.int32), "bits": masks}
                )

        cell_masks = windows.select("hash").mapInArrow(
            compute_cell_masks, "cell int, bits bigint"
        )
        nonzero_cells = (
            cell_masks.groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow()
        )
        cells = np.zeros(num_cells, np.int64)
        cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
        return cls(cells.view(np.uint64), frozenset(counts))

    def probe(self, texts: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of each distinct candidate window, sorted by text."""
        ends = np.cumsum(texts.counts)
        candidates = [np.empty((2, 0), np.int64)]
        for width, hashes in _iter_hashes_by_width(texts, self.widths):
            cell_bits = self.cells[_get_cell_indices(hashes, len(self.cells))]
            starts = np.flatnonzero(cell_bits)
            starts = starts[_get_bit_masks(hashes[starts]) & ~cell_bits[starts] == 0]
            text_indices = np.searchsorted(ends, starts, "right")
            pairs = np.stack((text_indices, hashes[starts].view(np.int64)))
            candidates.append(pairs[:, starts + width <= ends[text_indices]])
        pairs = np.concatenate(candidates, axis=1)
        pairs = pairs[:, np.lexsort(pairs[::-1])]
        return tuple(pairs[:, np.diff(pairs, prepend=-1).any(axis=0)])


def _iter_hashes_by_width(
    words: Words, widths: set[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each width with the window hash at every position, ignoring text boundaries."""
    word_hashes = hashes = words.hashes()[words.codes]
    for width in range(1, max(widths, default=0) + 1):
        if width in widths:
            yield width, hashes
        hashes = hashes[:-1] * _HASH_BASE + word_hashes[width:]


def _get_cell_indices(hashes: np.ndarray, num_cells: int) -> np.ndarray:
    return (hashes >> np.uint64(32)).view(np.int64) & (num_cells - 1)


def _get_bit_masks(hashes: np.ndarray) -> np.ndarray:
    mixed_hashes = mix64(hashes)
    masks = np.zeros(len(hashes), np.uint64)
    for _ in range(_BITS_PER_WINDOW):
        masks |= np.uint64(1) << (mixed_hashes & np.uint64(63))
        mixed_hashes >>= np.uint64(6)
    return masks
