"""Tests for encoding and decoding against SentencePiece, independent of built-in verification."""

import hashlib
import os
import struct
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from tests.llm import corpus
from tests.support.compare import assert_rows
from yardbook.llm.piece_model import PieceModel, merge_pairs
from yardbook.llm.queries import sentence_piece_round_trip
from yardbook.llm.sentence_pieces import DEFAULT_MODEL, decode_ids, encode_texts

TEXT_FRAGMENTS = [
    " ",
    "   ",
    "▁",
    "\r",
    "\n",
    ");",
    "the",
    "ing",
    "1",
    "é",
    "😀",
    "\0",
    "<s>",
    "<0x41>",
    "═",
]
TEXT = st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join)
TOKEN_IDS = st.lists(
    st.integers(0, 270) | st.integers(0, 31_999) | st.just(28_705), max_size=12
)


@pytest.fixture(scope="module")
def model_path() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


@pytest.fixture(scope="module")
def pieces(model_path) -> PieceModel:
    return PieceModel(model_path.read_bytes(), {})


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def test_merges_best_ranked_pair_first_and_leftmost_on_ties():
    assert merge_pairs("abc", {"ab": 2, "bc": 1}) == ["a", "bc"]
    assert merge_pairs("aaaaa", {"aa": 1, "aaa": 2}) == ["aa", "aaa"]
    assert merge_pairs("", {}) == []


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.lists(TEXT, min_size=1, max_size=5), st.booleans(), st.booleans())
def test_encoding_matches_sentencepiece(pieces, texts, add_bos, add_eos):
    expected = pieces.library.encode(
        texts, add_bos=add_bos, add_eos=add_eos, num_threads=1
    )
    assert pieces.encode(pa.array(texts), add_bos, add_eos).to_pylist() == expected


@settings(max_examples=500, deadline=None, derandomize=True)
@given(st.lists(TOKEN_IDS, min_size=1, max_size=5))
def test_decoding_arbitrary_ids_matches_sentencepiece(pieces, id_lists):
    actual = pieces.decode(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist()
    assert actual == [pieces.library.decode(ids) if ids else "" for ids in id_lists]


@pytest.mark.parametrize("verify", [False, True])
def test_edge_case_rows_round_trip(spark, pieces, verify):
    rows = [
        (1, None),
        (2, ""),
        *[(3, "  twice,\r\nwith 😀 ")] * 2,
        (None, " " * 100),
        (5, "ab" * 100_000),
        (6, corpus.prose(6, 200_000)),
    ]
    encoded_df = encode_texts(
        corpus.create_docs_df(spark, rows), begin=False, end=False, verify=verify
    )
    expected = [(doc_id, pieces.library.encode(text or "")) for doc_id, text in rows]
    assert_rows(
        encoded_df,
        [(doc_id, len(ids), pack_token_ids(ids)) for doc_id, ids in expected],
    )
    assert_rows(
        decode_ids(encoded_df, verify=verify),
        [(doc_id, text or "") for doc_id, text in rows],
    )
    null_ids_df = spark.createDataFrame([(1, None)], "doc_id bigint, ids binary")
    assert_rows(decode_ids(null_ids_df, verify=verify), [(1, "")])
    assert_rows(
        encode_texts(corpus.create_docs_df(spark, []), decoded=True, verify=verify), []
    )


def test_verification_rejects_non_bpe_model(spark, model_path, tmp_path):
    # Build a synthetic model by appending a trainer setting that sets the model type to unigram.
    (tmp_path / "unigram.model").write_bytes(
        model_path.read_bytes() + b"\x12\x02\x18\x01"
    )
    docs_df = corpus.create_docs_df(spark, [(1, corpus.prose(1, 500))])
    with pytest.raises(PythonException, match="the library gives"):
        encode_texts(docs_df, str(tmp_path / "unigram.model")).collect()


def test_round_trip_query_hashes_match_sentencepiece(spark, pieces, corpus_dir):
    expected = []
    for row in pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist():
        ids = pieces.library.encode(row["text"] or "", add_bos=True, add_eos=True)
        payloads = pack_token_ids(ids), pieces.library.decode(ids).encode()
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(p).hexdigest() for p in payloads),
            )
        )
    assert_rows(sentence_piece_round_trip(spark, corpus_dir), expected)
