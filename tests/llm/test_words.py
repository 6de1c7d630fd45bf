"""Tests for batched word splitting and shingling against a pure Python reference."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import words_of
from yardbook.llm.words import Words, iter_slices

TEXTS = st.lists(
    st.none() | st.text("aAzZ09 \t\n\x00_`{é😀\xa0.", max_size=30), min_size=1
)


def to_word_lists(words: Words) -> list[list[bytes]]:
    codes_per_text = np.split(words.codes, np.cumsum(words.counts)[:-1])
    return [words.vocabulary.take(codes).to_pylist() for codes in codes_per_text]


@given(TEXTS)
@settings(deadline=None, database=None)
def test_batched_splitting_matches_per_text_splitting(texts):
    column = pa.array(["before", *texts, "after"], pa.string())[1:-1]
    assert to_word_lists(Words.folded(column)) == [
        [w.encode() for w in words_of(text)] for text in texts
    ]
    assert to_word_lists(Words.as_written(column)) == [
        (text or "").encode().split() for text in texts
    ]


@given(TEXTS)
@settings(deadline=None, database=None)
def test_shingles_are_counted_within_each_text(texts):
    bags = Words.folded(pa.array(texts, pa.string())).shingles(2)
    for text_index, words in enumerate(map(words_of, texts)):
        expected = Counter(zip(words, words[1:])) or Counter(words)
        assert sorted(bags.weight[bags.text == text_index]) == sorted(expected.values())


def test_slices_cover_all_rows_without_splitting_texts():
    texts = pa.array(["a" * 5000, None, "", "b" * 600, "c"])
    batches = [texts[row_slice].to_pylist() for row_slice in iter_slices(texts, 2000)]
    assert len(batches) > 1 and sum(batches, []) == texts.to_pylist()
    assert list(iter_slices(texts[:0])) == []
