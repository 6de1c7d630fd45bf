"""Vectorized tokenization of text batches that avoids creating a Python object per word."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from yardbook.llm.ragged import (
    mix64,
    counts_to_offsets,
    get_parent_indices,
    concat_ranges,
)

# Intermediate arrays are tens of times larger than the text, and Python workers cannot spill to disk.
SLICE_BYTES = 1 << 20
_ROW_BYTES = 512


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a column into row slices of about ``max_bytes``. A single text is never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES
    starts = np.unique(counts_to_offsets(sizes)[:-1] // max_bytes, return_index=True)[
        1
    ].tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``max_bytes`` in its ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"], max_bytes)
    )


def to_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offset buffers of a string or binary column, treating null as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from data and offset buffers. Inverse of :func:`to_byte_buffers`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class Words:
    """Tokenized texts, flattened and dictionary-encoded as ``codes`` into ``vocabulary``.

    ``counts`` holds the word count of each text, which is zero for a null text.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def folded(cls, texts: pa.Array) -> "Words":
        """Tokenize into runs of digits, letters and non-ASCII characters, lowercasing A-Z."""
        data, offsets = to_byte_buffers(pc.ascii_lower(texts))
        in_word = (data - ord("a") < 26) | (data - ord("0") < 10) | (data > 127)
        return cls._split(data, offsets, in_word)

    @classmethod
    def as_written(cls, texts: pa.Array) -> "Words":
        """Tokenize on ASCII whitespace, preserving case and punctuation."""
        data, offsets = to_byte_buffers(texts)
        return cls._split(data, offsets, (data != ord(" ")) & (data - ord("\t") > 4))

    @classmethod
    def _split(
        cls, data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray
    ) -> "Words":
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word > continues_word[:-1])
        ends = np.flatnonzero(in_word > continues_word[1:])
        words = from_byte_buffers(
            data[in_word], counts_to_offsets(ends - starts + 1)
        ).dictionary_encode()
        counts = np.diff(np.searchsorted(starts, offsets))
        return cls(words.dictionary, words.indices.to_numpy(), counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary word. Hashes are stable across batches."""
        hashed = map(
            xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(hashed, np.uint64, len(self.vocabulary))

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, indexed by vocabulary code, over the words of each text."""
        return np.bincount(
            get_parent_indices(self.counts), values[self.codes], len(self.counts)
        )

    def with_passages(self, width: int) -> tuple["Words", np.ndarray]:
        """Return each text followed by its passages, along with their source text indices.

        Passages have ``width`` words, overlap by at least half, and cover every longer text.
        """
        stride = width // 2
        span_counts = 1 + np.where(
            self.counts > width, (self.counts - width - 1) // stride + 2, 0
        )
        text_indices = get_parent_indices(span_counts)
        span_indices = concat_ranges(0, span_counts)
        text_lengths = self.counts[text_indices]
        counts = np.where(span_indices, width, text_lengths)
        starts = (
            np.clip((span_indices - 1) * stride, 0, text_lengths - counts)
            + counts_to_offsets(self.counts)[text_indices]
        )
        return (
            Words(self.vocabulary, self.codes[concat_ranges(starts, counts)], counts),
            text_indices,
        )

    def shingles(self, width: int) -> "Bags":
        """Count hashed ``width``-word shingles per text. A shorter non-empty text is one shingle."""
        padded = np.zeros(len(self.codes) + width * (len(self.counts) + 1), np.uint64)
        starts = counts_to_offsets(self.counts + width)[:-1]
        padded[concat_ranges(starts, self.counts)] = self.hashes()[self.codes]
        hashes = np.zeros(len(padded) - width, np.uint64)
        for offset in range(width):
            hashes = mix64(hashes ^ padded[offset : offset - width])
        shingle_counts = np.maximum(self.counts - width + 1, self.counts > 0)
        return Bags.count(
            get_parent_indices(shingle_counts),
            hashes[concat_ranges(starts, shingle_counts)],
            len(shingle_counts),
        )


@dataclass(frozen=True)
class Bags:
    """A multiset per text: ``element[i]`` occurs exactly ``weight[i]`` times in ``text[i]``.

    Entries are sorted by text. ``size`` is the number of texts, including empty ones.
    """

    text: np.ndarray
    element: np.ndarray
    weight: np.ndarray
    size: int

    @classmethod
    def count(
        cls, text_indices: np.ndarray, elements: np.ndarray, num_texts: int
    ) -> "Bags":
        """Count occurrences of each element per text. The input must be sorted by text index."""
        boundaries = np.searchsorted(text_indices, np.arange(1, num_texts))
        elements = np.concatenate(
            [np.sort(group) for group in np.split(elements, boundaries)]
        )
        is_first = np.ones(len(text_indices), bool)
        is_first[1:] = (elements[1:] != elements[:-1]) | (
            text_indices[1:] != text_indices[:-1]
        )
        run_starts = np.flatnonzero(is_first)
        return cls(
            text_indices[run_starts],
            elements[run_starts],
            np.diff(run_starts, append=len(text_indices)),
            num_texts,
        )

    def totals(self) -> np.ndarray:
        """Return the total weight of each text."""
        return np.bincount(self.text, self.weight, self.size).astype(np.int64)
