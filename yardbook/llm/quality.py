"""A quality classifier based on supervised subword embeddings.

Hashed words and their character n-grams each have a learned embedding. A document is represented by
the mean of its word embeddings and classified by a softmax layer (Joulin et al., "Bag of tricks for
efficient text classification", 2017). Case and punctuation are preserved because they help identify
low-quality text. Two special tokens capture what averaging would lose: the end of the text, and
repetition of an earlier phrase.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from yardbook.llm.documents import score_documents
from yardbook.llm.labelled import SampleLimits, fit_on_sample, training_labels
from yardbook.llm.ragged import (
    mix64,
    counts_to_offsets,
    get_parent_indices,
    concat_ranges,
)
from yardbook.llm.words import Bags, Words, to_byte_buffers, iter_slices

DEFAULT_SAMPLE_BOUND = SampleLimits(rows=6_000, text_bytes=24 << 20)
NUM_BUCKETS = 1 << 18
NGRAM_SIZES = (1, 2, 3, 4)
_END, _REPEAT = NUM_BUCKETS, NUM_BUCKETS + 1
_PHRASE_WORDS = 3
_WORD_BOUNDARY = ord(" ")


@dataclass(frozen=True)
class TrainingConfig:
    """SGD hyperparameters. The step count is fixed, so smaller samples train for more epochs."""

    dimensions: int = 8
    steps: int = 24_000
    learning_rate: float = 2.0
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """``embeddings`` has a vector per hash bucket and special token, ``output`` one per class."""

    embeddings: np.ndarray
    output: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``key`` and ``score``, the probability of label 1 given the full text.

        Null text is treated as empty and scored on the end token alone. Returns one row per input
        row, including duplicates, and ignores other columns. Requires no shuffle.
        """
        # Averaging commutes with the output layer, and binary softmax needs only the logit margin.
        margins = self.embeddings @ (self.output[1] - self.output[0])
        return score_documents(docs, lambda texts: _Subwords.of(texts).average(margins))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = DEFAULT_SAMPLE_BOUND,
    training: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Train on ``labels.quality`` using a sample within ``limits`` that excludes holdout ids.

    With no labelled documents, the model scores every document 0.5.
    """
    sample = limits.draw(docs, training_labels(labels, "quality"))
    return QualityModel(*fit_on_sample(sample, partial(_train_sgd, training)))


def _train_sgd(
    training: TrainingConfig, texts: pa.Array, classes: np.ndarray
) -> list[np.ndarray]:
    examples = [
        example
        for rows in iter_slices(texts)
        for example in _Subwords.of(texts[rows]).examples()
    ]
    rng = np.random.default_rng(training.seed)
    dimensions = training.dimensions
    embeddings = np.zeros((NUM_BUCKETS + 2, dimensions), np.float32)
    output = rng.normal(size=(2, dimensions)).astype(np.float32)
    for step, example_idx in zip(
        range(training.steps), _iter_shuffled_indices(len(examples), rng)
    ):
        buckets, weights = examples[example_idx]
        vectors = embeddings.take(buckets, axis=0)
        hidden = weights @ vectors
        logits = output @ hidden
        error = np.exp(logits - np.logaddexp.reduce(logits))
        error[classes[example_idx]] -= 1
        error *= training.learning_rate * (1 - step / training.steps)
        embeddings[buckets] = vectors - np.outer(weights, error @ output)
        output -= np.outer(error, hidden) / (1 + hidden @ hidden)
    return [embeddings, output]


def _iter_shuffled_indices(size: int, rng: np.random.Generator) -> Iterable[int]:
    while size:
        yield from rng.permutation(size)


@dataclass(frozen=True)
class _Subwords:
    """Subword features. Distinct word ``i`` has ``sizes[i]`` consecutive entries in ``buckets``."""

    words: Words
    buckets: np.ndarray
    sizes: np.ndarray
    repeats: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Subwords":
        words = Words.as_written(texts)
        hashes, sizes = _hash_character_ngrams(words.vocabulary)
        hashes = np.insert(hashes, counts_to_offsets(sizes)[:-1], words.hashes())
        shingles = words.shingles(_PHRASE_WORDS)
        repeats = np.bincount(shingles.text, shingles.weight - 1, shingles.size)
        return cls(
            words,
            (hashes & np.uint64(NUM_BUCKETS - 1)).view(np.int64),
            sizes + 1,
            repeats,
        )

    def average(self, values: np.ndarray) -> np.ndarray:
        """Average bucket values per word, then over each text's words and special tokens."""
        word_sums = np.bincount(
            get_parent_indices(self.sizes), values[self.buckets], len(self.sizes)
        )
        total = self.words.sum_by_text(word_sums / self.sizes)
        return (total + values[_END] + self.repeats * values[_REPEAT]) / self._lengths()

    def examples(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's distinct buckets and their weights in :meth:`average`."""
        words = self.words
        offsets = counts_to_offsets(self.sizes)
        bags = Bags.count(
            get_parent_indices(words.counts), words.codes, len(words.counts)
        )
        split_points = np.searchsorted(bags.text, np.arange(1, bags.size))
        text_bags = zip(
            np.split(bags.element, split_points), np.split(bags.weight, split_points)
        )
        for (codes, counts), repeats, length in zip(
            text_bags, self.repeats, self._lengths()
        ):
            sizes = self.sizes[codes]
            buckets, inverse = np.unique(
                self.buckets[concat_ranges(offsets[codes], sizes)], return_inverse=True
            )
            weights = np.append(
                np.bincount(inverse, np.repeat(counts / sizes, sizes)), [1, repeats]
            )
            yield np.append(buckets, [_END, _REPEAT]).astype("i4"), (
                weights / length
            ).astype("f4")

    def _lengths(self) -> np.ndarray:
        return self.words.counts + 1 + self.repeats


def _hash_character_ngrams(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hashes of each boundary-padded word, and the n-gram count per word."""
    data, offsets = to_byte_buffers(vocabulary)
    boundaries = np.concatenate((offsets[:-1], offsets[1:]))
    padded = (
        np.insert(data, boundaries, _WORD_BOUNDARY).tobytes().decode(errors="replace")
    )
    characters = np.frombuffer(padded.encode("utf-32-le"), np.uint32).astype(np.uint64)
    first, last = np.flatnonzero(characters == _WORD_BOUNDARY).reshape(-1, 2).T
    lengths = last - first + 1
    remaining_chars = np.repeat(last + 1, lengths) - np.arange(len(characters))

    hashes_by_size = [np.zeros_like(characters)]
    for shift in range(max(NGRAM_SIZES)):
        hashes_by_size.append(mix64(hashes_by_size[-1] ^ np.roll(characters, -shift)))
    hashes = np.column_stack([hashes_by_size[size] for size in NGRAM_SIZES])
    counts = sum(np.maximum(lengths - size + 1, 0) for size in NGRAM_SIZES)
    return hashes[remaining_chars[:, None] >= NGRAM_SIZES], counts
