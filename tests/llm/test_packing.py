"""Tests for token chunking and sequence packing against the tokenizer and best-fit decreasing."""

import bisect
import os
import random
import zlib
from itertools import accumulate, batched, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import create_docs_df, prose, with_colliding_columns
from tests.support.compare import assert_rows, collect_rows
from yardbook.llm.packing import pack_pieces, build_sequences
from yardbook.llm.queries import packed_pieces
from yardbook.llm.tokens import Encoder, tokenize_into_pieces


def get_tokenizer_path(filename: str = "word_bpe_49k.json") -> Path:
    return Path(os.environ["TOKENIZER_DIR"], filename)


def reference_chunks(rows) -> list[tuple]:
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path()))
    return [
        (
            doc_id,
            chunk_index,
            chunk_index * 2048,
            len(ids),
            np.array(ids, "<u4").tobytes(),
        )
        for doc_id, text in rows
        for doc_token_ids in [
            tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        ]
        for chunk_index, ids in enumerate(batched(doc_token_ids, 2048))
    ]


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        i = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(i) if i < len(free_space) else capacity) - length,
        )
    return len(free_space)


def assert_well_packed(rows: list[dict], capacity: int) -> None:
    rows = sorted(rows, key=lambda row: (row["sequence_id"], row["offset"]))
    bins = [list(group) for _, group in groupby(rows, lambda row: row["sequence_id"])]
    for chunks in bins:
        *offsets, total = accumulate((chunk["length"] for chunk in chunks), initial=0)
        assert [chunk["offset"] for chunk in chunks] == offsets and total <= capacity
    assert len(bins) <= 1 + 1.01 * best_fit_decreasing(
        [row["length"] for row in rows], capacity
    )


def create_chunks_df(spark, lengths: list):
    rows = [(None, 0, length) for length in lengths]
    return with_colliding_columns(
        spark.createDataFrame(rows, "doc_id long, piece int, length long")
    )


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_reference_tokenizer(name, by_word):
    rng = random.Random(0)
    tokenizer_json = get_tokenizer_path(name).read_text("utf-8")
    parts = [*" \t\n\r\v\f\x1c\x85\xa0 \0'sS.!12eΣİ̸́=😀한", "<|endoftext|>", "'re"]
    parts += ["<|ENDOFTEXT|>", "J\u030c", " Été, ", " ÿß?! ", "×"]
    encoder = Encoder(tokenizer_json, {})
    tokenizer = Tokenizer.from_str(tokenizer_json)
    assert encoder.by_word == by_word
    for _ in range(200):
        texts = ["".join(rng.choices(parts, k=rng.randrange(15))) for _ in range(3)]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


def test_splits_only_documents_exceeding_capacity(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "a"),
        (3, "a " * 2047),
        (4, "a " * 2048),
        (5, "b"),
        (5, "b"),
    ]
    rows.append((6, prose(1, 100_000)))
    assert_rows(
        tokenize_into_pieces(create_docs_df(spark, rows)), reference_chunks(rows)
    )


def test_sample_corpus_packing_efficiency_matches_best_fit_decreasing(
    spark, corpus_dir
):
    docs = pq.read_table(f"{corpus_dir}/documents.parquet").to_pydict()
    chunks = reference_chunks(zip(docs["doc_id"], docs["text"]))
    rows = collect_rows(packed_pieces(spark, corpus_dir))
    actual = sorted(tuple(row.values())[:5] for row in rows)
    assert actual == sorted((*metadata, zlib.crc32(ids)) for *metadata, ids in chunks)
    assert_well_packed(rows, 2048)


def test_packs_all_equal_length_and_tiny_chunks(spark):
    lengths = [1] * 3000 + [100] * 5 + [51] * 40 + [33] * 300 + [49] * 7
    rows = collect_rows(pack_pieces(create_chunks_df(spark, lengths), capacity=100))
    assert sorted(row["length"] for row in rows) == sorted(lengths)
    assert {row["size"] for row in rows} == {"size"}
    assert_well_packed(rows, 100)


def test_assigns_each_chunk_to_best_fit_sequence(spark):
    rows = collect_rows(
        pack_pieces(create_chunks_df(spark, [8, 7, 6, 4, 3, 2]), capacity=10)
    )
    seq_ids = {row["length"]: row["sequence_id"] for row in rows}
    assert [seq_ids[length] for length in (8, 7, 6)] == [
        seq_ids[length] for length in (2, 3, 4)
    ]


def test_sequences_contain_chunk_token_ids_at_their_offsets(spark):
    rows = [(doc_id, prose(doc_id, 20)) for doc_id in range(4)]
    [sequence] = collect_rows(
        build_sequences(pack_pieces(tokenize_into_pieces(create_docs_df(spark, rows))))
    )
    ids_by_doc = {doc_id: ids for doc_id, *_, ids in reference_chunks(rows)}
    assert len(sequence["ids"]) == sum(map(len, ids_by_doc.values()))
    for chunk in sequence["pieces"]:
        assert sequence["ids"][4 * chunk["offset"] :].startswith(
            ids_by_doc[chunk["doc_id"]]
        )


def test_rejects_invalid_chunk_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces have no length from 1 to 10"):
        pack_pieces(create_chunks_df(spark, [5, 0, 11, None]), capacity=10)


def test_empty_input_returns_no_rows(spark):
    assert pack_pieces(tokenize_into_pieces(create_docs_df(spark, []))).collect() == []
