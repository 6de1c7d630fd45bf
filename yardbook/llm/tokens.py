"""Tokenize documents and split long ones into pieces that fit a training sequence."""

import os
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from yardbook.llm.ragged import counts_to_offsets, get_parent_indices, concat_ranges
from yardbook.llm.words import Words, from_byte_buffers, to_byte_buffers, split_batches
from yardbook.runtime import repartition_if_small

CAPACITY = 2048
END_ID = 0
ID_TYPE = np.dtype("<u4")
DEFAULT_TOKENIZER = "word_bpe_49k.json"
_MAX_CACHED_WORDS = 400_000
_MAX_CACHED_WORD_BYTES = 32
_WORDS_PER_CALL = 500
_PLAIN_WORD_PATTERN = r"^([A-Za-zÀ-ÖØ-öø-ÿ]+)([!#$%&*,.:;?]*)$"
_SEPARATOR = "\0"
_PROBE_TEXT = " One  word,\tit's\r\n12 (Ünd) more\v…\f\nend. "


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split it only if it exceeds ``capacity``.

    ``tokenizer_path`` points to a ``tokenizers`` library file, by default in ``TOKENIZER_DIR``, and
    only needs to be readable on the driver. Returns ``doc_id``, ``piece`` (zero-based), ``start``
    (token offset in the document), ``length`` and ``ids`` as little-endian unsigned 32-bit
    integers.

    Null or empty text produces only ``end_id``. Each row is a separate document, even with a null
    or duplicate ``doc_id``. Other columns are ignored. Empty input returns no rows.
    """
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    # Workers reuse a broadcast value across tasks, so the word cache persists with it.
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        (path.read_text("utf-8"), {})
    )
    schema = f"""doc_id {docs.schema["doc_id"].dataType.simpleString()},
        piece int, start bigint, length bigint, ids binary"""
    texts = repartition_if_small(docs.select("doc_id", "text"))
    return texts.mapInArrow(
        partial(_tokenize_batches, tokenizer_broadcast, capacity, end_id), schema
    )


def _tokenize_batches(
    shared: Broadcast, capacity: int, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in split_batches(batches):
        encoder = encoder or Encoder(*shared.value)
        ids, offsets = encoder.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        token_counts = np.diff(offsets) + 1
        piece_counts = -(-token_counts // capacity)
        doc_idx = get_parent_indices(piece_counts)
        piece_idx = concat_ranges(0, piece_counts)
        length = np.minimum(token_counts[doc_idx] - piece_idx * capacity, capacity)
        packed = from_byte_buffers(ids, counts_to_offsets(length) * ID_TYPE.itemsize)
        pieces = {
            "doc_id": batch["doc_id"].take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * capacity,
            "length": length,
            "ids": packed.cast(pa.binary()),
        }
        yield pa.record_batch(pieces)


class Encoder:
    """Encodes text to token ids without special tokens, padding or truncation.

    If the tokenizer drops whitespace, lowercases, and splits letters from punctuation, a text can
    be encoded word by word. Each distinct word is then encoded once and cached in ``self.known``,
    which is several times faster.
    """

    def __init__(self, tokenizer_json: str, word_cache: dict[bytes, bytes]):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.known = word_cache
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.separator, probe_ids = self._each([_SEPARATOR, _PROBE_TEXT])
        self.by_word = (
            len(self.separator) == ID_TYPE.itemsize
            and self._word_by_word(pa.array([_PROBE_TEXT]))[0].as_py() == probe_ids
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        if self.by_word:
            data, offsets = to_byte_buffers(self._word_by_word(texts))
        else:
            data, offsets = to_byte_buffers(
                pa.array(self._each(texts.fill_null("").to_pylist()))
            )
        return data.view(ID_TYPE), offsets // ID_TYPE.itemsize

    def _word_by_word(self, texts: pa.Array) -> pa.Array:
        raw_words = Words.as_written(texts)
        vocab = raw_words.vocabulary.cast(pa.string())
        split_vocab = pc.replace_substring_regex(vocab, _PLAIN_WORD_PATTERN, r"\1 \2")
        normalized = Words.as_written(
            pc.if_else(pc.equal(split_vocab, vocab), vocab, pc.ascii_lower(split_vocab))
        )
        ids = self._remembered(
            normalized.vocabulary.to_numpy(zero_copy_only=False).tolist()
        )
        return _concat_word_ids(
            raw_words, _concat_word_ids(normalized, pa.array(ids, pa.large_binary()))
        )

    def _remembered(self, words: list[bytes]) -> list[bytes]:
        encoded = list(map(self.known.get, words))
        cache_misses = [idx for idx, ids in enumerate(encoded) if ids is None]
        for indices in batched(cache_misses, _WORDS_PER_CALL):
            cache_has_space = len(self.known) < _MAX_CACHED_WORDS
            for idx, ids in zip(
                indices, self._in_one_call([words[i] for i in indices])
            ):
                encoded[idx] = ids
                if cache_has_space and len(words[idx]) <= _MAX_CACHED_WORD_BYTES:
                    self.known[words[idx]] = ids
        return encoded

    def _in_one_call(self, words: list[bytes]) -> list[bytes]:
        """Encode words as one delimited string, or individually if any contains the separator."""
        [ids] = self._each(
            [f" {_SEPARATOR} ".encode().join([b"", *words, b""]).decode()]
        )
        split_points = np.flatnonzero(
            np.frombuffer(ids, ID_TYPE) == np.frombuffer(self.separator, ID_TYPE)
        )
        if len(split_points) != len(words) + 1:
            return self._each([word.decode() for word in words])
        size = ID_TYPE.itemsize
        return [
            ids[start + size : stop]
            for start, stop in pairwise((split_points * size).tolist())
        ]

    def _each(self, texts: list[str]) -> list[bytes]:
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings]


def _concat_word_ids(words: Words, ids: pa.Array) -> pa.Array:
    """Build each text's packed token ids from the ``ids`` of each vocabulary word."""
    data, offsets = to_byte_buffers(ids.take(words.codes))
    return from_byte_buffers(data, offsets[counts_to_offsets(words.counts)])
