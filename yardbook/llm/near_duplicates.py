"""Near-duplicate clustering with DartMinHash signatures, LSH banding and exact verification.

Each text is represented by its word shingles, weighted by frequency. Two texts are linked if their
weighted Jaccard similarity is at least the threshold, and each connected component is a cluster.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardbook.llm import darts
from yardbook.llm.documents import join_document_results, text_or_empty
from yardbook.llm.linking import BLOCK_WEIGHT, link_candidates
from yardbook.llm.ragged import to_list_array
from yardbook.llm.words import Words, split_batches
from yardbook.operators.joins import join_summary
from yardbook.runtime import materialize, materialize_table, repartition_if_small


@dataclass(frozen=True)
class NearDedupConfig:
    """Similarity and candidate generation settings for near-duplicate detection.

    A signature has ``bands`` times ``rows`` values. ``miss_rate`` bounds the probability that two
    texts exactly at the threshold are never compared; it drops sharply for more similar texts.
    """

    width: int = 5
    threshold: float = 0.8
    bands: int = 48
    rows: int = 4
    miss_rate: float = 1e-5
    block_weight: int = BLOCK_WEIGHT

    def spare_bands(self) -> int:
        """Return the largest k such that near duplicates share over k bands, up to the miss rate."""
        band_prob = self.threshold**self.rows
        match_count_probs = [
            math.comb(self.bands, k)
            * band_prob**k
            * (1 - band_prob) ** (self.bands - k)
            for k in range(self.bands + 1)
        ]
        return max(
            int(np.searchsorted(np.cumsum(match_count_probs), self.miss_rate)) - 1, 0
        )


def find_duplicate_clusters(
    docs: DataFrame, settings: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return each ``doc_id`` with its cluster's ``class_id`` and ``class_size``, and a ``kept`` flag.

    The kept document has the smallest ``doc_id`` in its cluster, which is also the ``class_id``.
    Identical texts always share a cluster. A text shorter than the shingle width is a single
    shingle; a text with no words matches only its exact duplicates, and null is treated as empty.
    Rows with the same ``doc_id`` and text produce one row. Null ids sort last, and other columns
    are ignored. Texts are never truncated, and empty input returns no rows.
    """
    return _cluster_documents(docs, settings).select(
        "key.doc_id", "class_id", "class_size", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Keep exactly one row per cluster from :func:`find_duplicate_clusters`, with all its columns."""
    duplicate_keys = (
        _cluster_documents(docs, settings)
        .filter("NOT kept OR repeats > 1")
        .select("key", "kept")
    )
    duplicate_keys = materialize_table(duplicate_keys)
    deduplicated = join_document_results(
        docs, duplicate_keys, "left_anti", _build_document_key()
    )
    if not (repeated_keys := duplicate_keys.filter("kept")).isEmpty():
        repeated_rows = join_document_results(
            docs, repeated_keys, "left_semi", _build_document_key()
        )
        deduplicated = deduplicated.unionByName(repeated_rows.dropDuplicates(["key"]))
    return deduplicated.select("document.*")


def _build_document_key() -> Column:
    digest = F.unhex(F.sha2(text_or_empty(), 256)).substr(1, 16)
    return F.struct("doc_id", digest.alias("digest")).alias("key")


def _cluster_documents(docs: DataFrame, settings: NearDedupConfig) -> DataFrame:
    keyed_docs = repartition_if_small(docs.select("doc_id", "text")).select(
        _build_document_key(), "text"
    )
    nodes = _build_distinct_text_nodes(keyed_docs, settings)
    candidates = _find_candidates(nodes, settings.spare_bands())
    candidate_keys = materialize_table(
        nodes.join(candidates, "node", "left_semi").select("key", "node")
    )
    texts = join_document_results(
        docs.select("doc_id", "text"), candidate_keys, "inner", _build_document_key()
    )
    components = link_candidates(
        candidates.select("node", "weight", F.explode("buckets").alias("bucket")),
        materialize_table(texts.select("node", "document.text").distinct()),
        settings.width,
        settings.threshold,
        settings.block_weight,
    )
    component_by_digest = nodes.join(components, "node", "left").select(
        "key.digest", F.coalesce("component", "node").alias("component")
    )
    documents = keyed_docs.groupBy("key").agg(F.count("*").alias("repeats"))
    documents = join_summary(
        documents.select("*", "key.digest"), component_by_digest, ["digest"]
    )
    documents = materialize(documents.drop("digest"))
    clusters = documents.groupBy("component").agg(
        F.min(F.struct(F.isnull("key.doc_id"), "key"))["key"].alias("first"),
        F.count("*").alias("class_size"),
    )
    return join_summary(documents, clusters, ["component"]).withColumns(
        {"class_id": F.col("first.doc_id"), "kept": F.col("key") == F.col("first")}
    )


def _build_distinct_text_nodes(
    keyed_docs: DataFrame, settings: NearDedupConfig
) -> DataFrame:
    """Return a ``node`` id per distinct text, with its smallest ``key``, ``weight`` and ``buckets``."""
    schema = f"key {keyed_docs.schema['key'].dataType.simpleString()}, weight long, buckets array<long>"
    sketches = keyed_docs.mapInArrow(partial(_sketch_batches, settings), schema)
    grouped_by_text = sketches.groupBy("key.digest", "weight", "buckets")
    nodes = grouped_by_text.agg(F.min("key.doc_id").alias("doc_id"))
    node_id = F.monotonically_increasing_id().alias("node")
    key = F.struct("doc_id", "digest").alias("key")
    return materialize_table(nodes.select(node_id, key, "weight", "buckets"))


def _sketch_batches(
    settings: NearDedupConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        shingles = Words.folded(batch["text"]).shingles(settings.width)
        weights = shingles.totals()
        signatures = darts.compute_signatures(shingles, settings.bands * settings.rows)[
            weights > 0
        ]
        band_keys = darts.compute_band_keys(signatures, settings.rows).ravel()
        buckets = to_list_array((weights > 0) * settings.bands, band_keys)
        yield pa.record_batch(
            {"key": batch["key"], "weight": weights, "buckets": buckets}
        )


def _find_candidates(nodes: DataFrame, bands_to_skip: int) -> DataFrame:
    """Return the candidate nodes, each with its ``weight`` and the ``buckets`` to search.

    This is prefix filtering: two texts that share more than ``bands_to_skip`` buckets still collide
    if each skips that many of its largest. It prunes texts that only share a common passage.
    """
    memberships = nodes.select("node", F.explode("buckets").alias("bucket"))
    bucket_sizes = memberships.groupBy("bucket").count().filter(F.col("count") > 1)
    sorted_buckets = F.sort_array(F.collect_list(F.struct("count", "bucket")))["bucket"]
    candidates = (
        join_summary(memberships, bucket_sizes, ["bucket"])
        .groupBy("node")
        .agg(sorted_buckets.alias("buckets"))
    )
    prefix_len = F.size("buckets") - bands_to_skip
    candidates = candidates.filter(prefix_len > 0).withColumn(
        "buckets", F.slice("buckets", 1, prefix_len)
    )
    return materialize(candidates.join(nodes.select("node", "weight"), "node"))
