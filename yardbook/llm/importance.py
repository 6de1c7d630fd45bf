"""Select the subset of a corpus that best matches a target, using importance resampling.

Word n-grams are hashed into buckets, and each bucket gets the log ratio of its relative frequency
in the target to that in the corpus. A document's log weight is the mean over its n-grams. Gumbel
top-k selection then samples without replacement in proportion to the weights (Xie et al., "Data
Selection for Language Models via Importance Resampling", 2023). Logarithms are stored as integer
thousandths, so sums are exact and the sample does not depend on partitioning.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardbook.llm.crc_matrix import Crc32
from yardbook.llm.documents import join_document_results, map_texts
from yardbook.llm.ragged import counts_to_offsets, concat_ranges
from yardbook.llm.words import Words, split_batches
from yardbook.operators.ordered import number_rows
from yardbook.runtime import collect_small, materialize_table, run_concurrently

# Only per-bucket statistics are collected to the driver and sent back to the tasks.
MAX_BUCKETS = 1 << 22
_SCORE_SCALE = 1000
# With 64-bit counts, a log ratio lies in [-88, 88] and the noise in [-4, 23].
_MAX_DISTINCT_SCORES = 203 * _SCORE_SCALE


@dataclass(frozen=True)
class Features:
    """Space-joined n-grams of 1 to ``max_words`` words, hashed into ``buckets``.

    A word is a sequence of digits, letters and non-ASCII characters, with A-Z lowercased.
    """

    max_words: int = 1
    buckets: int = 10_000

    def __post_init__(self):
        if self.max_words < 1 or not 0 < self.buckets <= MAX_BUCKETS:
            raise ValueError(
                f"Features need a word or more, and 1 to {MAX_BUCKETS} buckets."
            )

    def of(self, words: Words, crc32: Crc32) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram size, yield the flattened bucket ids and the n-gram count per text.

        Only distinct n-grams are built as strings and hashed.
        """
        ngrams, codes = words.vocabulary, words.codes
        yield (crc32(ngrams) % self.buckets)[codes], words.counts
        ngram_codes = codes.astype(np.int64)
        vocab_size = max(len(words.vocabulary), 1)
        space = pa.scalar(b" ", ngrams.type)
        for last_offset in range(1, self.max_words):
            counts = np.maximum(words.counts - last_offset, 0)
            starts = concat_ranges(counts_to_offsets(words.counts)[:-1], counts)
            pairs = ngram_codes[starts] * vocab_size + words.codes[starts + last_offset]
            distinct, codes = np.unique(pairs, return_inverse=True)
            parts = ngrams.take(distinct // vocab_size), words.vocabulary.take(
                distinct % vocab_size
            )
            ngrams, ngram_codes[starts] = (
                pc.binary_join_element_wise(*parts, space),
                codes,
            )
            yield (crc32(ngrams) % self.buckets)[codes], counts

    def count(self, texts: DataFrame) -> list[int]:
        """Count the features in each bucket across the ``text`` of all rows."""

        def count_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            crc32 = Crc32()
            totals = np.zeros(self.buckets, np.int64)
            for batch in split_batches(batches):
                for buckets, _ in self.of(Words.folded(batch["text"]), crc32):
                    totals += np.bincount(buckets, minlength=self.buckets)
            nonempty_buckets = np.flatnonzero(totals)
            yield pa.record_batch(
                {"bucket": nonempty_buckets, "features": totals[nonempty_buckets]}
            )

        partials = texts.select("text").mapInArrow(
            count_partition, "bucket bigint, features bigint"
        )
        sums = dict(
            collect_small(
                partials.groupBy("bucket").sum("features"), self.buckets, "sums"
            )
        )
        return [sums.get(bucket, 0) for bucket in range(self.buckets)]


@dataclass(frozen=True)
class ImportanceModel:
    """A model whose ``gains`` are per-bucket log target-to-corpus frequency ratios, times 1000."""

    features: Features
    gains: np.ndarray

    def weigh(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``key``, ``n_words``, ``n_features`` and ``weight``.

        The weight is the mean log ratio of the row's features, rounded down. Null or empty text has
        no features and a weight of 0. Text is never truncated.
        """

        def compute_weights(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            crc32 = Crc32()
            for batch in split_batches(batches):
                words = Words.folded(batch["text"])
                total_gain = 0
                n_features = 0
                for buckets, counts in self.features.of(words, crc32):
                    total_gain += np.diff(
                        counts_to_offsets(self.gains[buckets])[
                            counts_to_offsets(counts)
                        ]
                    )
                    n_features += counts
                count_columns = {"n_words": words.counts, "n_features": n_features}
                weight = total_gain // np.maximum(n_features, 1)
                yield pa.record_batch(
                    {"key": batch["key"], **count_columns, "weight": weight}
                )

        return map_texts(
            docs, compute_weights, "n_words bigint, n_features bigint, weight bigint"
        )


def fit_importance(
    corpus: DataFrame, target: DataFrame, features: Features = Features()
) -> ImportanceModel:
    """Fit per-bucket log ratios to the corpus and target feature counts, with add-one smoothing.

    Duplicate rows are counted each time. An empty input has a uniform distribution over buckets.
    """
    bucket_counts = run_concurrently(
        corpus.sparkSession,
        lambda: features.count(corpus),
        lambda: features.count(target),
    )
    corpus_total, target_total = (
        float(sum(counts) + features.buckets) for counts in bucket_counts
    )
    log_ratios = [
        math.floor(
            _SCORE_SCALE
            * math.log((n_target + 1) * corpus_total / ((n_corpus + 1) * target_total))
        )
        for n_corpus, n_target in zip(*bucket_counts)
    ]
    return ImportanceModel(features, np.array(log_ratios, np.int32))


def draw(
    weights: DataFrame, percent: int = 10, min_words: int = 20, seed: int = 2024
) -> DataFrame:
    """Add ``doc_id``, ``score`` and ``rank`` to the output of :meth:`ImportanceModel.weigh`.

    Among rows with at least ``min_words`` words, the top ``percent`` by score (rounded down) are
    ranked from 1; all other rows have a null rank. Ties are broken by ascending id, nulls last. A
    null id gets the same noise as an empty id. Duplicate rows get consecutive ranks. Empty input
    returns no rows.
    """
    scored = weights.withColumn("doc_id", F.col("key.doc_id"))
    scored = materialize_table(
        scored.withColumn("score", F.col("weight") + _gumbel_noise(seed))
    )
    is_eligible = F.col("n_words") >= min_words
    sample_size, min_score = _compute_score_cutoff(scored.filter(is_eligible), percent)
    is_candidate = (
        is_eligible & (F.col("score") >= min_score) if sample_size else F.lit(False)
    )
    order = [F.desc("score"), F.asc_nulls_last("doc_id"), "key.text_hash"]
    ranked = number_rows(
        scored.filter(is_candidate), order, sample_size
    ).withColumnRenamed("place", "rank")
    sampled = ranked.withColumn(
        "rank", F.when(F.col("rank") <= sample_size, F.col("rank"))
    )
    return sampled.unionByName(scored.filter(~is_candidate), allowMissingColumns=True)


def resample(
    docs: DataFrame, target: DataFrame, features: Features = Features(), **options: int
) -> DataFrame:
    """Return the documents that :func:`draw` samples with ``options``, keeping all input columns.

    If a row is sampled, all of its duplicates are kept too.
    """
    ranked = draw(fit_importance(docs, target, features).weigh(docs), **options)
    sampled_keys = materialize_table(
        ranked.filter(F.col("rank").isNotNull()).select("key").distinct()
    )
    return join_document_results(docs, sampled_keys, "left_semi").select("document.*")


def _gumbel_noise(seed: int) -> Column:
    """Return Gumbel noise that depends only on the seed and the document id."""
    digest = F.sha2(
        F.concat_ws("", F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256
    )
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-_SCORE_SCALE * F.ln(-F.ln(uniform)))


def _compute_score_cutoff(eligible: DataFrame, percent: int) -> tuple[int, int | None]:
    """Return the sample size and its minimum score, so that lower scores need not be sorted."""
    score_counts = collect_small(
        eligible.groupBy("score").count(), _MAX_DISTINCT_SCORES, "scores"
    )
    sample_size = sum(count for _, count in score_counts) * min(percent, 100) // 100
    running_count = 0
    for score, count in sorted(score_counts, reverse=True):
        running_count += count
        if running_count >= sample_size:
            return sample_size, score
    return 0, None
