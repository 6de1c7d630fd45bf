"""A SentencePiece BPE tokenizer for Arrow columns.

The SentencePiece library loads the model file and applies its normalization rules. BPE merging and
decoding are implemented here, one batch at a time.
"""

from array import array
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from yardbook.llm.ragged import to_list_array, counts_to_offsets
from yardbook.llm.words import from_byte_buffers, to_byte_buffers

# The character that represents a space in SentencePiece vocabularies.
_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
_MAX_CACHED_SEGMENTS = 500_000
_MAX_CACHED_SEGMENT_BYTES = 32


def merge_pairs(text: str, priorities: dict[str, float]) -> list[str]:
    """Split a text into characters, then merge adjacent symbols until no pair is in the vocabulary.

    A heap holds the candidate pairs, ordered by lowest priority value and then leftmost position.
    Each merge pushes only the two pairs it creates, and stale entries are skipped when popped.
    """
    size, get_priority = len(text), priorities.get
    # A symbol is text[start:ends[start]] and starts[stop] is its start. Absorbed symbols end at 0.
    ends = [*range(1, size + 1), 0]
    starts = list(range(-1, size))
    heap = [
        (priority, start, start + 2)
        for start in range(size - 1)
        if (priority := get_priority(text[start : start + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, stop = heappop(heap)
        middle = ends[start]
        if not middle or ends[middle] != stop:
            continue
        ends[start], ends[middle], starts[stop] = stop, 0, start
        if start and (priority := get_priority(text[starts[start] : stop])) is not None:
            heappush(heap, (priority, starts[start], stop))
        if (
            stop < size
            and (priority := get_priority(text[start : ends[stop]])) is not None
        ):
            heappush(heap, (priority, start, ends[stop]))
    return [text[start:stop] for start, stop in enumerate(ends) if stop]


class PieceModel:
    """An encoder and decoder matching SentencePiece's output. Requires a byte-fallback model.

    ``segment_cache`` stores the token ids of merged segments for reuse across batches.
    """

    def __init__(self, model: bytes, segment_cache: dict[bytes, bytes]):
        self.library = processor = SentencePieceProcessor(model_proto=model)
        self._known = segment_cache
        ids = list(range(processor.get_piece_size()))
        self._byte_ids = processor.piece_to_id(
            [f"<0x{byte:02X}>" for byte in range(256)]
        )
        if not all(processor.is_byte(self._byte_ids)):
            raise ValueError("Only models that fall back to bytes are supported.")
        self._is_byte = np.array(processor.is_byte(ids))
        self._is_control = np.array(processor.is_control(ids))
        pieces = [
            piece.replace(_SPACE_MARKER, " ") for piece in processor.id_to_piece(ids)
        ]
        normal_ids = np.flatnonzero(
            ~(self._is_byte | self._is_control | processor.is_unknown(ids))
        )
        self._ids = {pieces[token_id]: token_id for token_id in normal_ids.tolist()}
        self._priorities = {
            piece: -processor.get_score(i) for piece, i in self._ids.items()
        }

        data, offsets = to_byte_buffers(pa.array(list(self._ids)))
        self._joinable = np.zeros(1 << 16, bool)
        self._joinable[np.delete(_pack_byte_pairs(data), offsets[1:-1] - 1)] = True
        self._joinable.reshape(256, 256)[:, 0x80:0xC0] = True

        decoded = [
            b"" if is_control else p.encode()
            for p, is_control in zip(pieces, self._is_control)
        ]
        decoded[processor.unk_id()] = processor.decode([processor.unk_id()]).encode()
        self._byte_values = np.zeros(len(ids), np.uint8)
        for byte, token_id in enumerate(self._byte_ids):
            decoded[token_id], self._byte_values[token_id] = bytes([byte]), byte
        decoded_at_start = decoded.copy()
        if processor.normalize("a").startswith(_SPACE_MARKER):
            for token_id in self._ids.values():
                decoded_at_start[token_id] = decoded[token_id].removeprefix(b" ")
        # Layout: mid-text surface forms, start-of-text forms, then U+FFFD for invalid bytes.
        surfaces = [*decoded, *decoded_at_start, "\N{REPLACEMENT CHARACTER}".encode()]
        self._surfaces = pa.array(surfaces, pa.large_binary())

    def encode(self, texts: pa.Array, add_bos: bool, add_eos: bool) -> pa.ListArray:
        """Encode each text as token ids, optionally adding BOS and EOS. Null is treated as empty.

        A merge cannot span two bytes that are never adjacent in any piece. Texts are split at those
        boundaries into segments, mostly words, and each distinct segment is merged only once.
        """
        normalized = pa.array(
            self.library.normalize(texts.fill_null("").to_pylist()), pa.string()
        )
        data, offsets = to_byte_buffers(
            pc.replace_substring(normalized, _SPACE_MARKER, " ")
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joinable[_pack_byte_pairs(data)]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = from_byte_buffers(data, boundaries).dictionary_encode()
        distinct = segments.dictionary.to_numpy(zero_copy_only=False)
        get_cached = self._known.get
        merged = pa.array(
            [get_cached(seg) or self._merge(seg) for seg in distinct], pa.large_binary()
        )
        id_bytes, segment_offsets = to_byte_buffers(merged.take(segments.indices))
        ids = id_bytes.view(np.int32)
        counts = (
            np.diff(segment_offsets[np.searchsorted(boundaries, offsets)])
            // ids.itemsize
        )
        if add_eos:
            ids = np.insert(ids, counts_to_offsets(counts)[1:], self.library.eos_id())
            counts = counts + 1
        if add_bos:
            ids = np.insert(ids, counts_to_offsets(counts)[:-1], self.library.bos_id())
            counts = counts + 1
        return to_list_array(counts, ids)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids. Null is treated as empty; invalid UTF-8 bytes become U+FFFD."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        vocab_size = len(self._is_byte)
        if len(ids) and not 0 <= ids.min() <= ids.max() < vocab_size:
            raise ValueError(f"The model has only the ids from 0 to {vocab_size - 1}.")
        offsets = counts_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        visible_idx = np.append(np.flatnonzero(~self._is_control[ids]), len(ids))
        first_visible = visible_idx[np.searchsorted(visible_idx, offsets[:-1])]
        surface_idx = ids.astype(np.int32)
        surface_idx[first_visible[first_visible < offsets[1:]]] += vocab_size
        surface_idx[self._stray_bytes(ids, offsets)] = 2 * vocab_size
        data, byte_offsets = to_byte_buffers(self._surfaces.take(surface_idx))
        return from_byte_buffers(data, byte_offsets[offsets]).cast(pa.string())

    def _merge(self, segment: bytes) -> bytes:
        ids = array("i")
        for piece in merge_pairs(segment.decode(), self._priorities):
            if piece in self._ids:
                ids.append(self._ids[piece])
            else:
                ids.extend(self._byte_ids[byte] for byte in piece.encode())
        if (
            len(segment) <= _MAX_CACHED_SEGMENT_BYTES
            and len(self._known) < _MAX_CACHED_SEGMENTS
        ):
            self._known[segment] = ids.tobytes()
        return ids.tobytes()

    def _stray_bytes(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the byte tokens that are not part of a valid UTF-8 sequence."""
        delimited = np.insert(self._byte_values[ids], offsets, 0)
        sanitized = (
            delimited.tobytes()
            .decode(errors="surrogateescape")
            .encode(errors="replace")
        )
        delimiter_idx = offsets + np.arange(len(offsets))
        return np.delete(np.frombuffer(sanitized, np.uint8) != delimited, delimiter_idx)


def _pack_byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]
