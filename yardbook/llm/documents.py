"""Shared helpers for document DataFrames, which have at least ``doc_id`` and ``text`` columns."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.llm.words import SLICE_BYTES, iter_slices, split_batches
from yardbook.operators.joins import join_summary
from yardbook.runtime import repartition_if_small

_MAX_FILTER_WORDS = 1 << 21
_KEYS_PER_WORD, _MAX_KEYS_PER_WORD = 4, 32

LogOdds = Callable[[pa.Array], np.ndarray]


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(column, F.lit("")).alias(column)


def document_key() -> Column:
    """Build a compact join ``key`` that distinguishes documents even with null or duplicate IDs."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key")


def map_texts(docs: DataFrame, func: Callable, result_schema: str) -> DataFrame:
    """Map Arrow batches of ``key`` and ``text`` to batches of ``key`` and the ``result_schema`` columns."""
    keyed = repartition_if_small(docs.select("doc_id", "text")).select(
        document_key(), "text"
    )
    return keyed.mapInArrow(func, f"key {keyed.dtypes[0][1]}, {result_schema}")


def filter_texts(
    docs: DataFrame,
    predicate: Callable[[pa.Array], np.ndarray],
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Filter rows by applying ``predicate`` to ``max_bytes`` of text at a time.

    The filter itself requires no shuffle.
    """

    def filter_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["document"].field("text")
            yield from (
                batch[rows].filter(predicate(texts[rows]))
                for rows in iter_slices(texts, max_bytes)
            )

    packed = repartition_if_small(docs).select(F.struct("*").alias("document"))
    return packed.mapInArrow(filter_batches, packed.schema).select("document.*")


def join_document_results(
    docs: DataFrame, results: DataFrame, how: str, key: Column | None = None
) -> DataFrame:
    """Join documents to materialized results on ``key``, which defaults to :func:`document_key`.

    Document columns are nested in a ``document`` struct to avoid name collisions. Only documents
    that pass a Bloom filter are joined, so most texts are not shuffled. If there are too many
    results for a bounded-size filter to be selective, all documents are joined.
    """
    keyed = docs.select(
        document_key() if key is None else key, F.struct("*").alias("document")
    )
    # Results grow with the corpus, so only their Bloom filter is ever broadcast.
    num_results = results.count()
    results = results.hint("merge")
    if num_results > _MAX_FILTER_WORDS * _MAX_KEYS_PER_WORD:
        return join_summary(keyed, results, ["key"], how)

    num_filter_words = min(num_results // _KEYS_PER_WORD + 1, _MAX_FILTER_WORDS)
    word_idx = F.pmod(F.xxhash64("key"), F.lit(num_filter_words)).alias("word")
    key_mask = F.expr(
        "shiftleft(1L, hash(key, 1) & 63) | shiftleft(1L, hash(key, 2) & 63)"
    )
    bloom = results.groupBy(word_idx).agg(F.bit_or(key_mask).alias("bits"))
    probed = keyed.select("*", word_idx).join(F.broadcast(bloom), "word", "left")
    might_match = F.col("bits").bitwiseAND(key_mask).eqNullSafe(key_mask)
    candidates, unmatched = (
        probed.filter(cond).select(*keyed.columns)
        for cond in (might_match, ~might_match)
    )
    joined = join_summary(candidates, results, ["key"], how)
    keep_unmatched = how in ("left", "left_anti")
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if keep_unmatched
        else joined
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def score_documents(docs: DataFrame, predict_log_odds: LogOdds) -> DataFrame:
    """Score each row's text with a model, returning ``doc_id``, ``key`` and a ``score`` in [0, 1]."""

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            scores = sigmoid(predict_log_odds(batch["text"]))
            yield pa.record_batch({"key": batch["key"], "score": scores})

    return map_texts(docs, score_batches, "score double").select(
        "key.doc_id", "key", "score"
    )
