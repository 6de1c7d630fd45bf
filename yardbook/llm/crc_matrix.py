"""Vectorized CRC-32 over arrays of byte strings.

Strings of equal length form the rows of a byte matrix, and their checksums are updated together,
one column at a time. The number of NumPy calls depends on the lengths, not the number of strings.
"""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from yardbook.llm.ragged import counts_to_offsets, get_parent_indices, concat_ranges
from yardbook.llm.words import to_byte_buffers

# The reflected generator polynomial of the CRC-32 in IEEE 802.3 and zlib.
_POLYNOMIAL = np.uint32(0xEDB88320)
# Maximum matrix width. Longer strings are split into stripes whose checksums are then combined.
_STRIPE_BYTES = 128


class Crc32:
    """Compute the unsigned CRC-32 of each value in a text or binary column, treating null as empty."""

    def __init__(self):
        self._table = np.arange(256, dtype=np.uint32)
        for _ in range(8):
            self._table = (self._table >> 1) ^ (self._table & 1) * _POLYNOMIAL
        # Precompute the effect of an all-zero stripe on every value of each of the four CRC bytes.
        byte_registers = (
            (np.arange(256) << np.arange(0, 32, 8)[:, None]).astype(np.uint32).ravel()
        )
        zeros = np.zeros((len(byte_registers), _STRIPE_BYTES), np.uint8)
        self._carried = self._advance(byte_registers, zeros).reshape(4, 256)

    def __call__(self, values: pa.Array) -> np.ndarray:
        data, offsets = to_byte_buffers(values)
        stripe_counts, head_lengths = np.divmod(np.diff(offsets), _STRIPE_BYTES)
        checksums = self._by_length(data, offsets[:-1], head_lengths)
        starts = (offsets[:-1] + head_lengths)[
            get_parent_indices(stripe_counts)
        ] + concat_ranges(0, stripe_counts) * _STRIPE_BYTES
        stripe_checksums = self._by_length(
            data, starts, np.full(len(starts), _STRIPE_BYTES)
        )
        stripe_offsets = counts_to_offsets(stripe_counts)
        active = np.flatnonzero(stripe_counts)
        for stripe_idx in range(stripe_counts.max(initial=0)):
            active = active[stripe_counts[active] > stripe_idx]
            next_checksums = stripe_checksums[stripe_offsets[active] + stripe_idx]
            checksums[active] = self._chain(checksums[active], next_checksums)
        return checksums

    def _by_length(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        checksums = np.zeros(len(starts), np.uint32)
        order = np.argsort(lengths.astype(np.uint8), kind="stable")
        widths, group_starts = np.unique(lengths[order], return_index=True)
        for width, indices in zip(widths, np.split(order, group_starts[1:])):
            matrix = sliding_window_view(data, width)[starts[indices]]
            checksums[indices] = ~self._advance(~checksums[indices], matrix)
        return checksums

    def _advance(self, registers: np.ndarray, matrix: np.ndarray) -> np.ndarray:
        for column in matrix.T:
            registers = self._table[registers.astype(np.uint8) ^ column] ^ (
                registers >> 8
            )
        return registers

    def _chain(self, checksums: np.ndarray, next_checksums: np.ndarray) -> np.ndarray:
        """Combine each prefix's checksum with that of its next stripe, using CRC linearity."""
        parts = self._carried[
            np.arange(4), checksums.astype("<u4").view(np.uint8).reshape(-1, 4)
        ]
        return np.bitwise_xor.reduce(parts, axis=1) ^ next_checksums
