"""Tests for importance resampling against a feature-by-feature reference implementation."""

import hashlib
import math
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpus
from tests.support.compare import assert_rows, collect_rows
from yardbook.llm.crc_matrix import Crc32
from yardbook.llm.importance import Features, draw, fit_importance, resample
from yardbook.llm.queries import importance_draw

TARGET = [(1, "the quick brown fox " * 8), (2, None), (None, "Lazy DOGS, É é 😀!")]
DOCUMENTS = [
    *((doc_id, corpus.prose(doc_id, 3 + doc_id)) for doc_id in range(40)),
    *[(50, "The quick brown fox. " * 6)] * 3,
    (51, None),
    (52, ""),
    (53, "?! ..."),
    (None, "lazy dogs É é 😀 " * 9),
    (-(2**63), "x" * 70_000 + " " + corpus.prose("long", 200_000)),
]


def reference_sample(
    docs, target, features: Features, percent: int, min_words: int
) -> list[tuple]:
    def hash_ngrams(text: str | None) -> list[int]:
        words = corpus.words_of(text)
        ngram_sizes = range(1, features.max_words + 1)
        ngrams = (
            words[i : i + n] for n in ngram_sizes for i in range(len(words) - n + 1)
        )
        return [
            zlib.crc32(" ".join(ngram).encode()) % features.buckets for ngram in ngrams
        ]

    source_counts, target_counts = (
        Counter(b for _, t in dataset for b in hash_ngrams(t))
        for dataset in (docs, target)
    )
    source_total, target_total = (
        counts.total() + features.buckets for counts in (source_counts, target_counts)
    )
    rows = []
    for doc_id, text in docs:
        buckets = hash_ngrams(text)
        ratios = (
            (target_counts[b] + 1)
            * source_total
            / ((source_counts[b] + 1) * target_total)
            for b in buckets
        )
        weight = sum(math.floor(1000 * math.log(ratio)) for ratio in ratios) // max(
            len(buckets), 1
        )
        digest = hashlib.sha256(
            f"2024:{'' if doc_id is None else doc_id}".encode()
        ).hexdigest()
        noise = math.floor(
            -1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32))
        )
        rows.append(
            [
                doc_id,
                len(corpus.words_of(text)),
                len(buckets),
                weight,
                weight + noise,
                None,
            ]
        )
    eligible = [row for row in rows if row[1] >= min_words]
    eligible.sort(key=lambda row: (-row[4], row[0] is None, row[0]))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], 1):
        row[5] = rank
    return list(map(tuple, rows))


@settings(max_examples=200, deadline=None, derandomize=True)
@given(
    st.lists(st.none() | st.binary(max_size=9) | st.binary(min_size=120, max_size=600))
)
def test_matrix_crc32_matches_zlib(values):
    actual = Crc32()(pa.array(values, pa.binary()))
    assert actual.tolist() == [zlib.crc32(value or b"") for value in values]


@pytest.mark.parametrize(
    "documents, target, features, percent, min_words",
    [
        (DOCUMENTS, TARGET, Features(), 10, 20),
        (DOCUMENTS, TARGET, Features(max_words=3, buckets=97), 100, 0),
        (DOCUMENTS, [], Features(), 50, 1),
        (DOCUMENTS[:3], TARGET, Features(), 10, 1),
        ([(1, None), (2, "")], TARGET, Features(max_words=2), 50, 20),
        ([], [], Features(), 10, 20),
    ],
    ids=["usual", "trigrams", "no target", "too few", "no words", "empty"],
)
def test_sample_matches_reference(
    spark, documents, target, features, percent, min_words
):
    docs = corpus.create_docs_df(spark, documents)
    model = fit_importance(
        docs, corpus.create_table_df(spark, "benchmark", target), features
    )
    ranked_df = draw(model.weigh(docs), percent, min_words)
    assert_rows(
        ranked_df.select("doc_id", "n_words", "n_features", "weight", "score", "rank"),
        reference_sample(documents, target, features, percent, min_words),
    )


def test_score_ties_are_broken_by_lowest_id(spark):
    documents = [(doc_id, "one and the same text") for doc_id in range(3000)]
    docs = corpus.create_docs_df(spark, documents)
    ranked_df = draw(fit_importance(docs, docs).weigh(docs), percent=50, min_words=1)
    rows = collect_rows(ranked_df.filter("rank IS NOT NULL").orderBy("rank"))
    sort_keys = [(-row["score"], row["doc_id"]) for row in rows]
    assert [row["rank"] for row in rows] == list(range(1, 1501))
    assert sort_keys == sorted(sort_keys) and len({row["score"] for row in rows}) < len(
        rows
    )


def test_resample_selects_rows_similar_to_target_and_preserves_columns(spark):
    similar_rows = [
        (doc_id, f"the quick brown fox {doc_id} " * 6) for doc_id in range(10)
    ]
    other_rows = [(doc_id, corpus.prose(doc_id, 30)) for doc_id in range(10, 100)]
    target = corpus.create_table_df(
        spark, "benchmark", [(1, "the quick brown fox " * 100_000)]
    )
    sampled_df = resample(
        corpus.create_docs_df(spark, similar_rows + other_rows), target, percent=5
    )
    actual = [tuple(row.values()) for row in collect_rows(sampled_df)]
    assert len(actual) == 5 and set(actual) < set(
        corpus.with_colliding_values(similar_rows)
    )


def test_query_matches_sql(spark, corpus_dir):
    corpus.assert_matches_sql(importance_draw, spark, corpus_dir)
