"""DartMinHash signatures of weighted sets (Christiani, "DartMinHash", 2020).

Each element defines a region of the plane, as wide as its weight and unbounded in rank. Darts are
the points of a unit-rate Poisson process on the plane, generated by hashing so that all sets share
the same darts. Each dart is hashed to one signature coordinate, which keeps the minimum-rank dart
inside the set's regions. Two sets match in a coordinate with probability equal to their weighted
Jaccard similarity. Only about k log k darts are needed for k coordinates, regardless of set size.
"""

import math

import numpy as np

from yardbook.llm.ragged import mix64, get_parent_indices, concat_ranges
from yardbook.llm.words import Bags

_NO_DART = np.iinfo(np.uint64).max
_DART_ID_BITS = 44
_POISSON_BITS = 16
_POISSON = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)]),
    (np.arange(2**_POISSON_BITS) + 0.5) / 2**_POISSON_BITS,
).astype(np.uint8)
_SETS_PER_BATCH = 32


def compute_signatures(bags: Bags, num_hashes: int) -> np.ndarray:
    """Return one signature of ``num_hashes`` darts per set.

    Weights must be integers. All empty sets have the same signature.
    """
    signatures = np.full((bags.size, num_hashes), _NO_DART, np.uint64)
    # Split each region of weight w into w unit-width strips.
    set_ids = np.repeat(bags.text, bags.weight)
    strip_hashes = mix64(
        np.repeat(bags.element, bags.weight)
        + concat_ranges(0, bags.weight).view(np.uint64)
    )
    total_weights = bags.totals()
    num_ranks = np.ceil(
        num_hashes * math.log(num_hashes + 1) / np.maximum(total_weights, 1)
    ).astype(int)
    start_rank = np.zeros_like(num_ranks)
    while len(set_ids):
        # Process sets in small batches so the dart arrays fit in the CPU cache.
        splits = np.searchsorted(
            set_ids, np.unique(set_ids)[_SETS_PER_BATCH::_SETS_PER_BATCH]
        )
        for batch_ids, batch_strips in zip(
            np.split(set_ids, splits), np.split(strip_hashes, splits)
        ):
            _throw_darts(
                signatures,
                batch_ids,
                batch_strips,
                start_rank[batch_ids],
                num_ranks[batch_ids],
            )
        start_rank, num_ranks = start_rank + num_ranks, np.maximum(
            (start_rank + num_ranks) // 3, 1
        )
        is_incomplete = (signatures == _NO_DART).any(axis=1)[set_ids]
        set_ids = set_ids[is_incomplete]
        strip_hashes = strip_hashes[is_incomplete]
    return signatures


def _throw_darts(
    signatures: np.ndarray,
    set_ids: np.ndarray,
    strip_hashes: np.ndarray,
    start_rank: np.ndarray,
    num_ranks: np.ndarray,
) -> None:
    """Update ``signatures`` in place with each strip's darts in ``num_ranks`` unit cells from ``start_rank``."""
    rank = concat_ranges(start_rank, num_ranks).view(np.uint64)
    cell_hashes = mix64(np.repeat(strip_hashes, num_ranks) + rank)
    dart_counts = _POISSON[
        (cell_hashes >> np.uint64(64 - _POISSON_BITS)).view(np.int64)
    ]
    cell_idx = get_parent_indices(dart_counts)
    dart_hashes = mix64(
        cell_hashes[cell_idx] + concat_ranges(0, dart_counts).view(np.uint64)
    )
    # The low bits serve as both the dart's ID and the fractional part of its rank.
    dart_ranks = rank[cell_idx] << np.uint64(_DART_ID_BITS) | dart_hashes & np.uint64(
        2**_DART_ID_BITS - 1
    )
    num_hashes = signatures.shape[1]
    coordinate = (dart_hashes >> np.uint64(_DART_ID_BITS)).view(
        np.int64
    ) * num_hashes >> 64 - _DART_ID_BITS
    np.minimum.at(
        signatures.ravel(),
        np.repeat(set_ids * num_hashes, num_ranks)[cell_idx] + coordinate,
        dart_ranks,
    )


def compute_band_keys(signatures: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Hash each LSH band of ``rows_per_band`` coordinates to a 64-bit key. No dart occurs in two bands."""
    keys = np.zeros((len(signatures), signatures.shape[1] // rows_per_band), np.uint64)
    for row in range(rows_per_band):
        keys = mix64(keys ^ signatures[:, row::rows_per_band])
    return keys.view(np.int64)
