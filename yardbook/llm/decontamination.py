"""Find and remove training documents that overlap with a benchmark.

One suffix array is built per shard of documents, and every suffix of the benchmark items is looked
up in it by binary search. Words are compared exactly, not by hash. To keep the cost additive rather
than multiplicative in corpus and benchmark size, an item is routed only to shards that contain one
of its window hashes, and documents with no such hash are not shuffled. Items are joined to shards
and streamed in blocks, so neither the driver nor any task holds the whole benchmark in memory.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardbook.llm.documents import join_document_results, map_texts, text_or_empty
from yardbook.llm.ragged import (
    to_list_array,
    counts_to_offsets,
    get_parent_indices,
    concat_ranges,
)
from yardbook.llm.suffix_array import Found, SuffixArray
from yardbook.llm.window_filter import WindowFilter, hash_item_windows
from yardbook.llm.words import SLICE_BYTES, Words, split_batches
from yardbook.operators.joins import join_summary
from yardbook.runtime import materialize_with_metrics, materialize_table

WINDOW = 10
BLOCK_BYTES = SLICE_BYTES
SHARD_BYTES = 2 << 20
_SHARDS_PER_TASK = 4
_ROW_BYTES = 64
_POSITIONS_PER_BATCH = 1 << 19
_MATCH_FIELDS = ["item_id", "length", "start", "item_start"]
_PROBE_SCHEMA = "n_words bigint, hashes array<bigint>, text string"
_FINDINGS_SCHEMA = """n_words bigint, spans array<struct<start: bigint, stop: bigint>>,
    matches array<struct<item_id: string, length: bigint, start: bigint, item_start: bigint>>"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Search whole documents for benchmark items, given as ``item_id`` and ``text`` columns.

    A match is ``window`` consecutive words of an item, or all the words of a shorter item. For each
    document, returns ``doc_id``, ``key``, ``n_words``, ``n_hit`` (the number of words covered by
    any match) and ``matches``. For each matched item, ``matches`` holds the ``item_id`` as a string
    and the ``length``, ``start`` and ``item_start`` of its longest verbatim match, measured in
    words with zero-based offsets. Ties are broken by earliest position in the document.

    Null or empty documents and items have no words and never match. Texts are never truncated, and
    each position is visited once per item, even in highly repetitive text. A null ``item_id`` is
    treated as the empty string. Rows are deduplicated on ``doc_id`` and text; other columns are
    ignored. An empty corpus returns no rows, and an empty benchmark produces no hits.
    """
    word_counts, contaminated = _find_matches(docs, benchmark, window, block_bytes)
    results = contaminated.unionByName(word_counts, allowMissingColumns=True).groupBy(
        "key", "n_words"
    )
    results = results.agg(
        _merge_block_results("spans"), _merge_block_results("matches")
    )
    return results.select(
        "key.doc_id",
        "key",
        "n_words",
        _count_covered_words("spans").alias("n_hit"),
        "matches",
    )


def longest_matches(contamination: DataFrame) -> DataFrame:
    """Aggregate :func:`find_contamination` output to each matched item's longest match across shards."""
    matches = contamination.select("doc_id", "key", F.inline("matches"))
    longest = F.max(F.struct("length", "doc_id", "start", "item_start")).alias(
        "longest"
    )
    per_item = matches.groupBy("item_id").agg(
        F.count_distinct("key").alias("n_docs"), longest
    )
    return per_item.select("item_id", "n_docs", "longest.*")


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows in which :func:`find_contamination` finds no match, keeping all columns."""
    _, contaminated = _find_matches(docs, benchmark, window, block_bytes)
    contaminated_keys = materialize_table(contaminated.select("key").distinct())
    return join_document_results(docs, contaminated_keys, "left_anti").select(
        "document.*"
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, window: int, block_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return every row's ``key`` and ``n_words``, and the results per document and matching item block."""
    sc = docs.sparkSession.sparkContext
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id")
    items = benchmark.select(item_id, text_or_empty()).distinct()
    items = items.withColumn("item", F.xxhash64("item_id", "text"))
    windows = items.mapInArrow(
        partial(_hash_item_windows, window), "item bigint, hash bigint, width bigint"
    )
    windows = materialize_table(windows)

    probed = map_texts(
        docs, partial(_probe, sc.broadcast(WindowFilter.of(windows))), _PROBE_SCHEMA
    )
    candidate_bytes = F.sum(F.octet_length("text") + _ROW_BYTES)
    probed, metrics = materialize_with_metrics(
        probed, materialize_table, size=candidate_bytes
    )
    num_shards = metrics["size"] // SHARD_BYTES + 1
    candidates = probed.filter(F.isnotnull("text"))
    candidates = candidates.withColumn(
        "shard", F.pmod(F.xxhash64("key"), F.lit(num_shards))
    )

    shard_hashes = candidates.select(
        "shard", F.explode("hashes").alias("hash")
    ).distinct()
    routes = (
        join_summary(shard_hashes, windows, ["hash"]).select("shard", "item").distinct()
    )
    shard_items = join_summary(routes, items, ["item"]).drop("item")
    shard_docs = candidates.select("shard", "key", "text").distinct()
    shard_rows = shard_docs.unionByName(shard_items, allowMissingColumns=True)
    shard_rows = shard_rows.repartition(
        max(num_shards // _SHARDS_PER_TASK, sc.defaultParallelism), "shard"
    )
    shard_rows = shard_rows.sortWithinPartitions("shard", F.asc_nulls_first("item_id"))
    search = partial(_search_shards, window, block_bytes)
    contaminated = shard_rows.mapInArrow(
        search, f"key {probed.dtypes[0][1]}, {_FINDINGS_SCHEMA}"
    )
    return probed.select("key", "n_words"), contaminated


def _hash_item_windows(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = Words.folded(batch["text"])
        row_idx, hashes = hash_item_windows(words, window)
        widths = np.minimum(words.counts, window)[row_idx]
        windows = pa.table(
            {"item": batch["item"].take(row_idx), "hash": hashes, "width": widths}
        )
        yield from windows.group_by(windows.column_names, use_threads=False).aggregate(
            []
        ).to_batches()


def _probe(
    known: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's window hashes that pass the filter, nulling its text if none do."""
    for batch in split_batches(batches):
        words = Words.folded(batch["text"])
        row_idx, hashes = known.value.probe(words)
        counts = np.bincount(row_idx, minlength=len(batch))
        columns = {
            "key": batch["key"],
            "n_words": words.counts,
            "hashes": to_list_array(counts, hashes),
            "text": batch["text"].take(
                pa.array(np.arange(len(batch)), mask=counts == 0)
            ),
        }
        yield pa.record_batch(columns)


def _search_shards(
    window: int, block_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search each shard for its items. Rows must be grouped by shard, with documents before items."""
    for (_, is_item_group), group in groupby(
        _group_by_shard_and_kind(batches), itemgetter(0)
    ):
        group_batches = map(itemgetter(1), group)
        if not is_item_group:
            shard = pa.concat_batches(list(group_batches))
            words = Words.folded(shard["text"])
            index = SuffixArray(words)
            continue
        for block in split_batches(group_batches, block_bytes):
            hit_mask, matches = _search(index, Words.folded(block["text"]), window)
            columns = {
                "key": shard["key"],
                "n_words": words.counts,
                "spans": _spans(index, hit_mask),
                "matches": _longest_per_item(index, matches, block["item_id"]),
            }
            yield pa.record_batch(columns).take(np.unique(matches[:, 0]))


def _group_by_shard_and_kind(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    for batch in batches:
        group_keys = 2 * batch["shard"].to_numpy() + np.asarray(
            batch["item_id"].is_valid()
        )
        for start, stop in pairwise(
            [*np.flatnonzero(np.diff(group_keys, prepend=-1)), len(batch)]
        ):
            yield divmod(int(group_keys[start]), 2), batch[start:stop]


def _search(
    index: SuffixArray, items: Words, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of matched positions and (document, item, length, start, item start) rows."""
    item_idx = get_parent_indices(items.counts)
    item_start = concat_ranges(0, items.counts)
    min_length = np.minimum(items.counts, window)[item_idx]
    num_tokens = len(index.tokens)

    def get_item_ranges(ranges: Found) -> Found:
        """Return each item's sorted, distinct match ranges, offset so that items never overlap."""
        ranges = ranges.take(min_length[ranges.suffix] <= ranges.length)
        offset = item_idx[ranges.suffix] * num_tokens
        ranges = ranges._replace(start=ranges.start + offset, stop=ranges.stop + offset)
        return ranges.take(np.unique(ranges.start, return_index=True)[1])

    hit_mask = np.zeros(num_tokens, bool)
    matches = [np.empty((0, 5), np.int64)]
    sentinel = Found(0, *np.empty((3, 0), np.int64))
    for ranges, longer_ranges in pairwise(
        chain(map(get_item_ranges, index.search(items, window)), [sentinel])
    ):
        if ranges.length <= window:
            window_ranges = ranges.take(min_length[ranges.suffix] == ranges.length)
            start, first_idx = np.unique(
                window_ranges.start % num_tokens, return_index=True
            )
            positions = index.positions(start, start + window_ranges.sizes[first_idx])
            hit_mask[positions[:, None] + np.arange(ranges.length)] = True
        # Report each position only at its maximal match length for the item.
        maximal_ranges = ranges.without(
            longer_ranges.take(min_length[longer_ranges.suffix] <= ranges.length)
        )
        for batch in _batch_matches(maximal_ranges):
            positions = index.positions(
                batch.start % num_tokens, batch.start % num_tokens + batch.sizes
            )
            suffix_idx, (doc_idx, start) = np.repeat(
                batch.suffix, batch.sizes
            ), index.locate(positions)
            columns = [
                doc_idx,
                item_idx[suffix_idx],
                np.full_like(doc_idx, batch.length),
                start,
                item_start[suffix_idx],
            ]
            matches.append(_keep_longest_matches(np.column_stack(columns)))
    return hit_mask, np.concatenate(matches)


def _batch_matches(ranges: Found) -> Iterator[Found]:
    """Split match ranges into batches whose expanded positions fit in memory."""
    batch_ids = counts_to_offsets(ranges.sizes)[:-1] // _POSITIONS_PER_BATCH
    boundaries = [*np.flatnonzero(np.diff(batch_ids, prepend=-1)), len(batch_ids)]
    return (ranges.take(slice(start, stop)) for start, stop in pairwise(boundaries))


def _keep_longest_matches(matches: np.ndarray) -> np.ndarray:
    """Return the longest match for each (document, item) pair, sorted by document."""
    doc_idx, item_idx, length, start, _ = matches.T
    matches = matches[np.lexsort((start, -length, item_idx, doc_idx))]
    return matches[np.diff(matches[:, :2], axis=0, prepend=-1).any(axis=1)]


def _longest_per_item(
    index: SuffixArray, matches: np.ndarray, item_ids: pa.Array
) -> pa.Array:
    doc_idx, item_idx, *span_columns = _keep_longest_matches(matches).T
    fields = [item_ids.take(item_idx), *map(pa.array, span_columns)]
    return _group_by_text(
        index, doc_idx, pa.StructArray.from_arrays(fields, _MATCH_FIELDS)
    )


def _spans(index: SuffixArray, hit_mask: np.ndarray) -> pa.Array:
    doc_idx, boundaries = index.locate(np.flatnonzero(np.diff(hit_mask, prepend=False)))
    spans = pa.StructArray.from_arrays(
        [boundaries[::2], boundaries[1::2]], ["start", "stop"]
    )
    return _group_by_text(index, doc_idx[::2], spans)


def _group_by_text(
    index: SuffixArray, doc_idx: np.ndarray, values: pa.Array
) -> pa.Array:
    return to_list_array(np.bincount(doc_idx, minlength=len(index.starts) - 1), values)


def _merge_block_results(column: str) -> Column:
    """Merge a document's results from all benchmark blocks into one sorted array."""
    return F.sort_array(F.flatten(F.collect_set(column))).alias(column)


def _count_covered_words(spans_col: str) -> Column:
    """Count the words covered by sorted spans. Spans from different blocks may overlap."""

    def add_span(acc: Column, span: Column) -> Column:
        max_stop = F.greatest(acc["reach"], span["stop"])
        word_count = acc["words"] + max_stop - F.greatest(acc["reach"], span["start"])
        return F.struct(word_count.alias("words"), max_stop.alias("reach"))

    initial = F.expr("named_struct('words', 0L, 'reach', 0L)")
    return F.aggregate(spans_col, initial, add_span, lambda acc: acc["words"])
