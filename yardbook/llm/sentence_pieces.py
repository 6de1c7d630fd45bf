"""Encode documents to SentencePiece ids and decode ids to text, verified against the library.

``model_path`` defaults to a model file in ``TOKENIZER_DIR`` and only needs to be readable on the
driver. With ``verify``, every Arrow batch is compared with the sentencepiece library's output, and
a mismatch fails the job. Verification takes longer than the encoding or decoding itself, so disable
it once a model has passed on a representative corpus.

Rows are processed independently, without a shuffle. Null and duplicate ids are preserved, other
columns are ignored, and empty input returns no rows.
"""

import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from yardbook.llm.piece_model import PieceModel
from yardbook.llm.ragged import to_list_array
from yardbook.llm.words import from_byte_buffers, to_byte_buffers, iter_slices
from yardbook.runtime import repartition_if_small

DEFAULT_MODEL = "piece_bpe_32k.model"
_ID_TYPE = np.dtype("<u4")


class LibraryMismatchError(ValueError):
    """Raised when output differs from the sentencepiece library's, e.g. for a non-BPE model."""


def encode_texts(
    docs: DataFrame,
    model_path: str | None = None,
    begin: bool = True,
    end: bool = True,
    decoded: bool = False,
    verify: bool = True,
) -> DataFrame:
    """Encode each text without truncation, returning ``doc_id``, ``n_tokens`` and ``ids``.

    Ids are little-endian unsigned 32-bit integers. ``begin`` and ``end`` add the BOS and EOS ids;
    null or empty text produces no other ids. Ties in merge score are resolved left to right. If
    ``decoded`` is set, a ``decoded`` column contains the round-tripped text.
    """

    def encode(model: PieceModel, texts: pa.Array) -> dict[str, pa.Array]:
        id_lists = model.encode(texts, begin, end)
        if verify:
            raw_texts = texts.fill_null("").to_pylist()
            expected = model.library.encode(
                raw_texts, add_bos=begin, add_eos=end, num_threads=1
            )
            _require_equal(id_lists, expected)
        ids = id_lists.values.to_numpy()
        offsets = id_lists.offsets.to_numpy().astype(np.int64)
        packed = from_byte_buffers(ids.astype(_ID_TYPE), offsets * _ID_TYPE.itemsize)
        columns = {
            "n_tokens": pa.array(np.diff(offsets)),
            "ids": packed.cast(pa.binary()),
        }
        if decoded:
            columns["decoded"] = model.decode(id_lists)
            if verify:
                _require_equal(
                    columns["decoded"], model.library.decode(expected, num_threads=1)
                )
        return columns

    output_schema = "n_tokens bigint, ids binary" + (
        ", decoded string" if decoded else ""
    )
    return _map_with_model(docs, "text", model_path, encode, output_schema)


def decode_ids(
    encoded: DataFrame, model_path: str | None = None, verify: bool = True
) -> DataFrame:
    """Decode ``ids`` packed as by :func:`encode_texts`, returning ``doc_id`` and ``text``.

    Null ids decode to empty text. BOS and EOS ids are skipped, and each byte token that is invalid
    UTF-8 decodes to U+FFFD. An id outside the model's vocabulary fails the job.
    """

    def decode(model: PieceModel, packed: pa.Array) -> dict[str, pa.Array]:
        data, offsets = to_byte_buffers(packed)
        counts = np.diff(offsets) // _ID_TYPE.itemsize
        id_lists = to_list_array(counts, data.view(_ID_TYPE).astype(np.int64))
        texts = model.decode(id_lists)
        if verify:
            _require_equal(
                texts, model.library.decode(id_lists.to_pylist(), num_threads=1)
            )
        return {"text": texts}

    return _map_with_model(encoded, "ids", model_path, decode, "text string")


def _map_with_model(
    df: DataFrame,
    column: str,
    model_path: str | None,
    transform: Callable,
    output_schema: str,
) -> DataFrame:
    path = Path(model_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    # Workers reuse a broadcast value across tasks, so the merged-segment cache persists with it.
    model_broadcast = df.sparkSession.sparkContext.broadcast((path.read_bytes(), {}))

    def transform_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        model = None
        for chunk in (
            batch[rows] for batch in batches for rows in iter_slices(batch[column])
        ):
            model = model or PieceModel(*model_broadcast.value)
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"]} | transform(model, chunk[column])
            )

    input_df = repartition_if_small(df.select("doc_id", column))
    return input_df.mapInArrow(
        transform_batches, f"doc_id {input_df.dtypes[0][1]}, {output_schema}"
    )


def _require_equal(actual: pa.Array, expected: list) -> None:
    if not actual.equals(pa.array(expected, actual.type)):
        actual_row, expected_row = next(
            pair for pair in zip(actual.to_pylist(), expected) if pair[0] != pair[1]
        )
        pos = len(os.path.commonprefix([actual_row, expected_row]))
        raise LibraryMismatchError(
            f"At place {pos} the library gives {expected_row[pos : pos + 8]!r}, not {actual_row[pos : pos + 8]!r}."
        )
