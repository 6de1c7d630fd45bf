"""Tests for DartMinHash signatures and near-duplicate clusters against an all-pairs reference."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    create_docs_df,
    prose,
    weighted_jaccard,
    with_colliding_values,
    words_of,
)
from tests.support.compare import assert_rows
from yardbook.llm import darts
from yardbook.llm.near_duplicates import (
    NearDedupConfig,
    drop_near_duplicates,
    find_duplicate_clusters,
)
from yardbook.llm.queries import near_duplicate_classes
from yardbook.llm.words import Words


def brute_force_clusters(rows: list[tuple]) -> list[tuple]:
    def count_shingles(words: list[str]) -> Counter:
        return Counter(
            tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))
        )

    bags = {doc_id: count_shingles(words_of(text)) for doc_id, text in rows}
    clusters = {doc_id: {doc_id} for doc_id in bags}
    for (id_a, text_a), (id_b, text_b) in combinations(rows, 2):
        has_overlap = not bags[id_a].keys().isdisjoint(bags[id_b])
        if (
            text_a == text_b
            or has_overlap
            and weighted_jaccard(bags[id_a], bags[id_b]) >= 0.8
        ):
            merged = clusters[id_a] | clusters[id_b]
            clusters |= dict.fromkeys(merged, merged)
    return [
        (doc_id, min(ids), len(ids), doc_id == min(ids))
        for doc_id, ids in clusters.items()
    ]


def compute_text_signatures(texts: list[str], num_hashes: int) -> np.ndarray:
    return darts.compute_signatures(
        Words.folded(pa.array(texts)).shingles(1), num_hashes
    )


def test_signature_match_rate_approximates_weighted_jaccard():
    texts = [
        "a",
        "a a a a",
        "a " * 30 + "b " * 10,
        "a b " * 10,
        prose(1, 9000),
        prose(1, 6000),
    ]
    signatures = compute_text_signatures(texts, 4000)
    for i, j in combinations(range(len(texts)), 2):
        exact = weighted_jaccard(Counter(texts[i].split()), Counter(texts[j].split()))
        assert np.mean(signatures[i] == signatures[j]) == pytest.approx(exact, abs=0.03)


def test_signatures_are_independent_of_batching():
    texts = [prose(size, size) for size in range(80)]
    assert (
        compute_text_signatures(texts, 64)
        == np.concatenate([compute_text_signatures([text], 64) for text in texts])
    ).all()


@pytest.mark.parametrize("block_weight", [600, 200_000])
def test_clusters_match_brute_force_regardless_of_block_weight(spark, block_weight):
    rng = random.Random(3)

    def mutate_text(text: str, num_edits: int) -> str:
        words = text.split()
        for index in rng.sample(range(len(words)), num_edits):
            words[index] = prose(rng.random(), 1)
        return " ".join(words)

    variants = [mutate_text(prose("family", 100), rng.randrange(5)) for _ in range(60)]
    chain = [prose("chain", 100)]
    for _ in range(25):
        chain.append(mutate_text(chain[-1], rng.choice([2, 2, 2, 4])))
    same_prefix = [f"{prose('passage', 80)} {prose(n, 1 + n)}" for n in range(50)]
    at_threshold = [prose("edge", size) for size in (104, 84, 67)]
    texts = [
        *variants,
        *(mutate_text(text, 1) for text in variants[:20]),
        *chain,
        *same_prefix,
        *at_threshold,
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    clusters_df = find_duplicate_clusters(
        create_docs_df(spark, rows), NearDedupConfig(block_weight=block_weight)
    )
    assert_rows(clusters_df, brute_force_clusters(rows))


def test_sample_corpus_clusters_match_brute_force(spark, small_dir):
    docs = pq.read_table(f"{small_dir}/documents.parquet").to_pydict()
    expected = brute_force_clusters(list(zip(docs["doc_id"], docs["text"])))
    assert_rows(near_duplicate_classes(spark, small_dir), expected)


def test_keeps_exactly_one_row_per_cluster(spark):
    long_text = prose("long", 150_000)
    expected = [
        (1, None),
        (3, "?!"),
        (4, "..."),
        (5, "Two words"),
        (5, "two"),
        (None, "alone"),
    ]
    expected += [(7, long_text), (9, "thrice")]
    duplicates = [
        (2, ""),
        (6, "two, WORDS"),
        (None, "two"),
        (8, f"{long_text} x"),
        *[(9, "thrice")] * 2,
    ]
    assert_rows(
        drop_near_duplicates(create_docs_df(spark, duplicates + expected)),
        with_colliding_values(expected),
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_docs_df(spark, [])).collect() == []
