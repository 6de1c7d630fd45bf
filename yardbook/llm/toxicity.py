"""A toxicity classifier trained by weak supervision.

1. Labeling functions (hand-written lexicons and patterns, and lexicons mined from the labels) vote
   on every document.
2. A generative label model is fitted to the whole corpus's votes to weight the labeling functions.
3. A linear classifier over words and stems is trained on that model's posterior labels. Only this
   classifier is used for scoring, so it generalizes to terms that no labeling function covers.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardbook.llm.documents import filter_texts, map_texts, sigmoid, score_documents
from yardbook.llm.label_model import LabelModel, fit_label_model
from yardbook.llm.labelled import SampleLimits, fit_on_sample, held_out, training_labels
from yardbook.llm.terms import count_terms, telling_terms
from yardbook.llm.voters import (
    ENGLISH_LABELING_FUNCTIONS,
    PASSAGE_WORDS,
    LabelingFunction,
    apply_labeling_functions,
    mine_lexicons,
)
from yardbook.llm.words import Words, iter_slices, split_batches
from yardbook.operators.joins import join_summary
from yardbook.runtime import materialize

DEFAULT_SAMPLE_BOUND = SampleLimits(rows=8_000, text_bytes=20 << 20)
THRESHOLD = 0.5
MAX_LABELING_FUNCTIONS = 18
_FEATURE_PURITY = 0.7
_LENGTH_OFFSET = 50
_L2_PENALTY = 0.01
_TRAINING_STEPS = 400


@dataclass(frozen=True)
class TermClassifier:
    """Logistic regression on the square root of length-normalized term frequencies.

    The score is the maximum over the full text and its passages, so length does not dilute abuse.
    """

    terms: list[str]
    weights: np.ndarray
    bias: float

    def log_odds(self, texts: pa.Array) -> np.ndarray:
        text_idx, span_idx, term_idx, values = _extract_features(texts, self.terms)
        return self.bias + _max_score_per_text(
            text_idx,
            np.bincount(span_idx, values * self.weights[term_idx], len(text_idx)),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A ``classifier`` and the labeling functions and ``label_model`` used to train it."""

    voters: list[LabelingFunction]
    label_model: LabelModel
    classifier: TermClassifier

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``key`` and ``score``, the probability that the full text is toxic.

        Null or empty text has no terms and gets the baseline score. Returns one row per input row,
        including duplicates, and ignores other columns.
        """
        return score_documents(docs, self.classifier.log_odds)

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below ``threshold``, with all columns unchanged."""
        log_odds = self.classifier.log_odds
        return filter_texts(docs, lambda texts: sigmoid(log_odds(texts)) < threshold)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    voters: Sequence[LabelingFunction] = ENGLISH_LABELING_FUNCTIONS,
    limits: SampleLimits = DEFAULT_SAMPLE_BOUND,
) -> ToxicityModel:
    """Train on a corpus and on ``labels.toxic``, which may be empty. Holdout labels are not used.

    Votes are aggregated over all documents. Lexicon mining and classifier training use samples
    within ``limits``. Mining adds up to six labeling functions, and the total may not exceed
    ``MAX_LABELING_FUNCTIONS``, which bounds the number of distinct vote patterns. An empty corpus
    produces a model that rejects nothing.
    """
    train_labels = training_labels(labels, "toxic")
    voters = [*voters, *mine_lexicons(limits.draw(docs, train_labels))]
    if len(voters) > MAX_LABELING_FUNCTIONS:
        raise ValueError(
            f"Expected at most {MAX_LABELING_FUNCTIONS} voters, the mined ones included."
        )

    weak_labels = map_texts(docs, partial(_label_batches, voters), "ballot bigint")
    doc_votes = weak_labels.select("key.doc_id", "ballot")
    doc_votes = materialize(join_summary(doc_votes, train_labels, ["doc_id"], "left"))
    pattern_counts = doc_votes.groupBy("ballot", "label").count().toArrow()
    pattern_counts = pattern_counts.sort_by(
        [("ballot", "ascending"), ("label", "ascending")]
    )
    votes = (
        pattern_counts["ballot"].to_numpy()[:, None] >> np.arange(len(voters)) & 1
    ).astype(bool)
    label = pattern_counts["label"].to_numpy().astype(float)
    label_model = fit_label_model(votes, pattern_counts["count"].to_numpy(), label)

    posterior = np.where(np.isnan(label), label_model.posterior(votes), label)
    posteriors = docs.sparkSession.createDataFrame(
        pattern_counts.append_column("posterior", [posterior])
    )
    sample = _draw_balanced_sample(
        docs, doc_votes, posteriors, label_model.prior, limits
    )
    classifier = TermClassifier(
        *fit_on_sample(sample, partial(_fit_logistic_regression, label_model.prior))
    )
    return ToxicityModel(voters, label_model, classifier)


def _fit_logistic_regression(
    prior: float, texts: pa.Array, label: np.ndarray
) -> tuple[list, np.ndarray, float]:
    """Fit soft labels with Adam, reweighting the classes to a toxic rate of ``prior``.

    Weights are regularized towards a shared value, so rare terms are not underweighted.
    """
    terms = [
        term for group in telling_terms(texts, label, _FEATURE_PURITY) for term in group
    ]
    text_idx, span_idx, term_idx, values = _extract_features(texts, terms)
    toxic_rate = (label.sum() + prior) / (len(label) + 1)
    pos_weight = label * prior / toxic_rate
    neg_weight = (1 - label) * (1 - prior) / (1 - toxic_rate)

    params = np.append(np.zeros(len(terms) + 1), np.log(prior / (1 - prior)))
    term_weights = params[:-2]
    shared_weight = params[-2:-1]
    bias = params[-1:]
    moment1 = np.zeros_like(params)
    moment2 = np.zeros_like(params)
    for step in range(_TRAINING_STEPS):
        span_scores = np.bincount(
            span_idx, values * (term_weights + shared_weight)[term_idx], len(text_idx)
        )
        max_scores = _max_score_per_text(text_idx, span_scores)
        probability = sigmoid(bias + max_scores)
        error = neg_weight * probability - pos_weight * (1 - probability)
        is_max = span_scores == max_scores[text_idx]
        span_grad = is_max * (error / np.bincount(text_idx, is_max))[text_idx]
        term_grad = np.bincount(term_idx, values * span_grad[span_idx], len(terms))
        gradient = np.append(
            term_grad + _L2_PENALTY * term_weights, [term_grad.sum(), error.sum()]
        )
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.9 * moment2 + 0.1 * gradient**2
        params -= (1 - step / _TRAINING_STEPS) * moment1 / (np.sqrt(moment2) + 1e-3)
    return terms, term_weights + shared_weight, bias.item()


def _extract_features(texts: pa.Array, terms: Sequence[str]) -> list[np.ndarray]:
    """Return the text index of each span (a full text or a passage) and a sparse feature matrix.

    The matrix is in COO format: span indices, term indices and values.
    """
    parts, span_offset = [np.empty((4, 0), int)], 0
    for rows in iter_slices(texts):
        words, text_idx = Words.folded(texts[rows]).with_passages(PASSAGE_WORDS)
        term_counts = count_terms(words, terms)
        frequency = term_counts.weight / (
            words.counts[term_counts.text] + _LENGTH_OFFSET
        )
        parts.append(
            (
                text_idx + rows.start,
                term_counts.text + span_offset,
                term_counts.element,
                np.sqrt(frequency),
            )
        )
        span_offset += len(text_idx)
    return [np.concatenate(column) for column in zip(*parts)]


def _max_score_per_text(text_idx: np.ndarray, span_scores: np.ndarray) -> np.ndarray:
    """Return the maximum span score for each text."""
    return np.maximum.reduceat(
        span_scores, np.flatnonzero(np.diff(text_idx, prepend=-1))
    )


def _label_batches(
    voters: list[LabelingFunction], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        vote_bitmask = apply_labeling_functions(voters, batch["text"]) @ (
            1 << np.arange(len(voters))
        )
        yield pa.record_batch({"key": batch["key"], "ballot": vote_bitmask})


def _draw_balanced_sample(
    docs: DataFrame,
    doc_votes: DataFrame,
    posteriors: DataFrame,
    prior: float,
    limits: SampleLimits,
) -> pa.Table:
    """Sample documents with their posterior as ``label``, oversampling the minority class."""
    join_key = F.struct("ballot", "label").alias("outcome")
    train_votes = doc_votes.filter(F.isnotnull("doc_id") & ~held_out()).select(
        "doc_id", join_key
    )
    train_votes = train_votes.join(
        F.broadcast(posteriors.select(join_key, "posterior")), "outcome"
    )
    label = F.col("label")
    sample_weight = label / prior + (1 - label) / (1 - prior)
    sample_key = F.shiftrightunsigned(F.xxhash64("doc_id"), 1) / sample_weight
    soft_labels = train_votes.groupBy("doc_id").agg(F.max("posterior").alias("label"))
    return limits.draw(docs, soft_labels, sample_key)
