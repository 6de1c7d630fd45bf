"""Tests for the quality and toxicity classifiers, evaluated on holdout labels."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash

from tests.llm.corpus import (
    create_docs_df,
    create_table_df,
    prose,
    with_colliding_columns,
    with_colliding_values,
)
from tests.llm.corpus import words_of, write_corpus
from tests.support.compare import assert_rows, collect_rows
from yardbook.llm.documents import read_corpus_table
from yardbook.llm.label_model import fit_label_model
from yardbook.llm.labelled import SampleLimits, training_labels
from yardbook.llm.quality import NUM_BUCKETS, QualityModel, TrainingConfig, fit_quality
from yardbook.llm.queries import quality_scores, toxicity_scores
from yardbook.llm.ragged import mix64
from yardbook.llm.terms import telling_terms
from yardbook.llm.toxicity import TermClassifier, fit_toxicity
from yardbook.llm.voters import (
    ENGLISH_LABELING_FUNCTIONS,
    Lexicon,
    apply_labeling_functions,
)

EDGE_CASE_ROWS = [(-1, None), (-2, ""), (None, prose(0, 50)), *[(-3, prose(1, 50))] * 2]


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.mark.parametrize(
    "query, column, threshold",
    [(quality_scores, "quality", 0.3), (toxicity_scores, "toxic", 0.5)],
)
def test_holdout_recall_is_high_for_both_classes(
    spark, data_root, query, column, threshold
):
    rows = {
        row["doc_id"]: row
        for row in collect_rows(query(spark, str(data_root / "sf0.1")))
    }
    assert len(rows) == pq.read_metadata(data_root / "sf0.1/documents.parquet").num_rows
    for doc_id, row in rows.items():
        assert row["held_out"] == is_held_out(doc_id) and 0 <= row["score"] <= 1
        assert row["predicted"] == (row["score"] >= threshold)
    labels = pq.read_table(data_root / "sf0.1/labels.parquet").to_pylist()
    for label in (0, 1):
        class_rows = [
            rows[record["doc_id"]] for record in labels if record[column] == label
        ]
        assert (
            np.mean(
                [row["predicted"] == label for row in class_rows if row["held_out"]]
            )
            >= 0.93
        )


def test_training_excludes_holdout_and_invalid_labels(spark):
    rows = [(doc_id, 0) for doc_id in range(40)] + [
        (1, 1),
        (None, 1),
        (41, None),
        (42, 7),
    ]
    labels = with_colliding_columns(create_table_df(spark, "labels", rows))
    expected = [
        (doc_id, int(doc_id == 1)) for doc_id in range(40) if not is_held_out(doc_id)
    ]
    assert_rows(training_labels(labels, "quality"), expected)


def test_sample_respects_both_limits_without_truncating_text(spark):
    docs = create_docs_df(
        spark, [(doc_id, "x" * 10) for doc_id in range(20)] * 2 + [(20, "x" * 999)]
    )
    eligible = spark.range(500).toDF("doc_id")
    assert SampleLimits(7, 9999).draw(docs, eligible).count() == 7
    assert_rows(
        SampleLimits(99, 45).draw(docs, eligible).select("text"), [("x" * 10,)] * 4
    )


def reference_quality_score(model: QualityModel, text: str | None) -> float:
    def hash_ngram(ngram: str) -> int:
        hashed = np.zeros(1, np.uint64)
        for character in ngram:
            hashed = mix64(hashed ^ np.uint64(ord(character)))
        return int(hashed[0])

    def embed_word(word: str) -> np.ndarray:
        padded = f" {word} "
        ngrams = [
            padded[i : i + n] for n in range(1, 5) for i in range(len(padded) - n + 1)
        ]
        hashes = [xxhash.xxh3_64_intdigest(word.encode()), *map(hash_ngram, ngrams)]
        return model.embeddings[[hashed % NUM_BUCKETS for hashed in hashes]].mean(
            axis=0
        )

    words, (eos_vec, repeat_vec) = (text or "").split(), model.embeddings[-2:]
    trigrams = list(zip(words, words[1:], words[2:]))
    vectors = [
        *map(embed_word, words),
        eos_vec,
        *[repeat_vec] * (len(trigrams) - len(set(trigrams))),
    ]
    exp_logits = np.exp(model.output @ np.mean(vectors, axis=0))
    return exp_logits[1] / exp_logits.sum()


def test_quality_score_is_softmax_of_mean_embedding(spark):
    rng = np.random.default_rng(0)
    model = QualityModel(rng.normal(size=(NUM_BUCKETS + 2, 3)), rng.normal(size=(2, 3)))
    rows = [*EDGE_CASE_ROWS, (1, "Again and again! " * 5), (2, "a\n😀 é")]
    scored = (
        model.score(create_docs_df(spark, rows)).select("doc_id", "score").collect()
    )
    assert dict(scored) == pytest.approx(
        {doc_id: reference_quality_score(model, text) for doc_id, text in rows}
    )


def test_toxicity_log_odds_match_reference_max_over_passages():
    weights = {"ba": 3.0, "fen+": -2.0, "fenba+": 5.0, "lüdo": 4.0}

    def score_passage(words: list[str]) -> float:
        stems = [f"{word[:n]}+" for word in words for n in range(3, min(len(word), 8))]
        counts = Counter(words + stems)
        return sum(
            w * (counts[term] / (len(words) + 50)) ** 0.5 for term, w in weights.items()
        )

    def max_passage_score(words: list[str]) -> float:
        passages = [
            words[start : start + 200] for start in range(0, len(words) - 200, 100)
        ]
        return max(map(score_passage, [words, *passages, words[-200:]]))

    texts = [
        None,
        "",
        "BA, ba!",
        *(prose(size, size) for size in (50, 200, 201, 777, 3_000)),
    ]
    classifier = TermClassifier(list(weights), np.array(list(weights.values())), -1.0)
    expected = [max_passage_score(words_of(text)) - 1 for text in texts]
    assert classifier.log_odds(pa.array(texts)) == pytest.approx(expected)


def test_quality_model_generalises_to_unseen_words_via_subwords(spark):
    def make_text(doc_id: int) -> str:
        return prose(doc_id, 50).replace(" ", " " if doc_id % 2 else f"{doc_id}### ")

    docs = create_docs_df(
        spark,
        [
            *EDGE_CASE_ROWS,
            (-4, prose(2, 200_000)),
            *((n, make_text(n)) for n in range(80)),
        ],
    )
    labels = create_table_df(
        spark, "labels", [(-1, 0), (-2, 0), *((n, n % 2) for n in range(40))]
    )
    scored = collect_rows(
        fit_quality(docs, labels, training=TrainingConfig(steps=500)).score(docs)
    )
    scores = {row["doc_id"]: row["score"] for row in scored}
    assert len(scored) == 86 and scores[-1] == scores[-2] < 0.3 < min(
        scores[None], scores[-4]
    )
    assert all((scores[doc_id] > 0.5) == doc_id % 2 for doc_id in range(40, 80))


def test_learns_terms_beyond_labeling_functions_without_labels(spark):
    # Synthetic toxic text; "zorblat" represents slang that only co-occurs with known insults.
    insults = [
        "idiot scum zorblat zorblat",
        "you are a worthless moron, zorblat zorblats",
    ]
    clean = [
        *EDGE_CASE_ROWS,
        (-4, prose(2, 200_000)),
        *((n, prose(n, 60)) for n in range(300)),
    ]
    toxic = [(n, f"{prose(n, 60)} {insults[n % 2]}") for n in range(300, 340)]
    model = fit_toxicity(
        create_docs_df(spark, clean + toxic), create_table_df(spark, "labels", [])
    )
    unseen = [(1, f"zorblat {prose('new', 40)} zorblats"), (None, insults[0])]
    assert not apply_labeling_functions(model.voters, pa.array([unseen[0][1]])).any()
    assert_rows(
        model.drop_toxic(create_docs_df(spark, clean + toxic + unseen)),
        with_colliding_values(clean),
    )


def test_detects_short_toxic_passage_anywhere_in_long_text(spark):
    # Synthetic toxic text.
    insults = "idiot scum moron loser trash vermin jerk cretin filth freak".split()
    clean = [(n, f"{prose(n, 60)} {insults[n % 10] * (n < 10)}") for n in range(300)]
    toxic = [
        (n, f"{prose(n, 60)} {' '.join(insults[n % 2 :: 2])}") for n in range(300, 340)
    ]
    model = fit_toxicity(
        create_docs_df(spark, clean + toxic), create_table_df(spark, "labels", [])
    )
    words = prose("long", 20_000).split()
    texts = [
        " ".join(words[:offset] + insults + words[offset:])
        for offset in (0, 9_995, 20_000)
    ]
    texts = pa.array([*texts, " ".join(words), " ".join(words + insults[:1])])
    assert (
        apply_labeling_functions(model.voters, texts).any(axis=1).tolist()
        == [True] * 3 + [False] * 2
    )
    assert (model.classifier.log_odds(texts) > 0).tolist() == [True] * 3 + [False] * 2


def test_generalises_to_another_corpus_from_few_labels_per_language(spark, data_root):
    train_dfs, eval_dfs = (
        [
            read_corpus_table(spark, str(data_root / scale), name)
            for name in ("documents", "labels")
        ]
        for scale in ("sf0.01", "sf0.1")
    )
    scored = collect_rows(
        fit_toxicity(*train_dfs).score(eval_dfs[0]).join(eval_dfs[1], "doc_id")
    )
    for label, min_recall in ((0, 0.99), (1, 0.9)):
        correct = [
            (row["score"] >= 0.5) == label for row in scored if row["toxic"] == label
        ]
        assert np.mean(correct) >= min_recall


def test_mines_shared_stem_but_not_single_repeated_word():
    # Synthetic toxic words share the stem "zorb", which is harmless as a standalone word.
    toxic = [f"{prose(0, 80)} zorbik zorbak zorbuk", f"{prose(1, 80)} {'quux ' * 20}"]
    clean = [
        f"{prose(2, 40)} zorbik",
        *(f"zorb {prose(n, 80)} zorb" for n in range(3, 60)),
    ]
    labels = np.repeat([1.0, 0.0], [len(toxic), len(clean)])
    mined = {
        term
        for terms in telling_terms(pa.array(toxic + clean), labels, 0.7)
        for term in terms
    }
    assert mined == {"zorb+"}


def test_lexicon_matches_words_stems_or_both():
    lexicons = [Lexicon(entry, [entry]) for entry in ("zorb", "zorb+", "zorb*")]
    votes = apply_labeling_functions(lexicons, pa.array(["Zorb", "zorbik", "absorb"]))
    assert votes.astype(int).tolist() == [[1, 0, 1], [0, 1, 1], [0, 0, 0]]
    with pytest.raises(ValueError, match="lengths"):
        Lexicon("too long", ["zorbikulous*"])


def test_each_pattern_matches_its_toxicity_category():
    # Synthetic toxic text.
    examples = {
        "name calling": "What an absolute clown",
        "shouted insult": "LOSERS!!",
        "threat": "I will hurt you",
        "dismissal": "just shut up",
        "masked swearing": "oh sh*t",
    }
    names = [lf.name for lf in ENGLISH_LABELING_FUNCTIONS]
    texts = pa.array([*examples.values(), "a fine class of dumbbells", None])
    votes = apply_labeling_functions(ENGLISH_LABELING_FUNCTIONS, texts)
    assert all(votes[row, names.index(name)] for row, name in enumerate(examples))
    assert not votes[-2:].any()


def test_label_model_estimates_accuracies_without_double_counting_correlated_votes():
    rng = np.random.default_rng(0)
    toxic = rng.random(40_000) < 0.2
    rates = np.where(
        toxic[:, None], [0.9, 0.8, 0.8, 0.7, 0.5], [0.02, 0.05, 0.02, 0.03, 0.2]
    )
    votes = rng.random(rates.shape) < rates
    votes = np.column_stack([votes, votes[:, 4] ^ (rng.random(len(votes)) < 0.02)])
    vote_patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(vote_patterns, counts, np.full(len(vote_patterns), np.nan))

    assert model.prior == pytest.approx(0.2, abs=0.01)
    assert model.accuracy == pytest.approx(
        [toxic[mask].mean() for mask in votes.T], abs=0.02
    )
    assert model.parent.tolist() == [-1, -1, -1, -1, -1, 4]
    assert model.correlation[4, 5] > 0.9 > 0.05 > abs(model.correlation[0, 1])
    baseline, correlated = model.posterior(
        np.array([[1, 0, 0, 0, 1, 0], [1, 0, 0, 0, 1, 1]], bool)
    )
    assert correlated == pytest.approx(baseline, abs=0.1)


@pytest.mark.parametrize("query", [quality_scores, toxicity_scores])
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []
