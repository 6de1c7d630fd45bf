"""Detect and collapse consecutive repetitions, which are common in generated and spam text.

A *run* is a maximal periodic span of words that is at least twice as long as its smallest period.
A run of period ``q`` covers a position that is a multiple of ``q`` and the position ``q`` words
later. Only those pairs are compared, a harmonic number of them per word, and each matching pair is
extended in both directions in constant time.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardbook.llm.common_extension import LongestCommonExtensionIndex
from yardbook.llm.ragged import (
    to_list_array,
    counts_to_offsets,
    get_parent_indices,
    concat_ranges,
)
from yardbook.llm.words import Words, iter_slices
from yardbook.runtime import repartition_if_small

MIN_WORDS = 12
_RESULT_COLUMN_TYPES = {
    "runs": "array<struct<start: bigint, length: bigint, period: bigint>>",
    "n_words": "bigint",
    "n_dropped": "bigint",
    "collapsed": "string",
}
_PAIRS_PER_BATCH = 1 << 17


class Runs(NamedTuple):
    """Runs sorted by ``text``, ``start`` and ``period``. Word indices are relative to each text."""

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


def find_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Return each row as a ``document`` struct, with all its ``runs`` of at least ``min_words``.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run has a ``start``,
    a ``length`` and its smallest ``period``; runs may overlap, and are sorted by start and then
    period. ``collapsed`` is the space-joined text after dropping the words beyond the first period
    of each run. ``n_dropped`` counts the dropped words, out of ``n_words`` in total.

    A null or empty text has no words and collapses to an empty string. Texts of any length are
    searched in full, in O(n log n) time. Rows are processed independently, so the search needs no
    shuffle, and duplicate rows and null ids are preserved. Input column names cannot collide with
    the result columns. Empty input returns no rows.
    """

    def search_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["document"].field("text")
            for row_slice in iter_slices(texts):
                results = _build_result_arrays(
                    Words.as_written(texts[row_slice]), min_words
                )
                yield pa.record_batch(
                    [batch["document"][row_slice], *results],
                    ["document", *_RESULT_COLUMN_TYPES],
                )

    nested_docs = repartition_if_small(docs).select(F.struct("*").alias("document"))
    typed_nulls = {
        name: F.lit(None).cast(data_type)
        for name, data_type in _RESULT_COLUMN_TYPES.items()
    }
    return nested_docs.mapInArrow(
        search_batches, nested_docs.withColumns(typed_nulls).schema
    )


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Replace each text that has a run with its collapsed form, keeping all rows and columns."""
    text = F.when(F.col("n_dropped") > 0, F.col("collapsed")).otherwise(
        F.col("document.text")
    )
    collapsed_doc = F.col("document").withField("text", text).alias("document")
    return find_runs(docs, min_words).select(collapsed_doc).select("document.*")


def build_run_report(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Report each row's run count, longest run, and digests of its runs and collapsed text.

    Ties for the longest run go to the first. ``exponent_milli`` is its length divided by its
    period, in thousandths. The four columns that describe it are null if the row has no runs.
    """
    longest_run = F.get(
        "runs", F.array_position("runs.length", F.array_max("runs.length")) - 1
    )
    run_lines = F.transform(
        "runs",
        lambda run: F.format_string("%d,%d,%d\n", run.start, run.length, run.period),
    )
    docs_with_runs = find_runs(docs.select("doc_id", "text"), min_words)
    return docs_with_runs.withColumn("longest", longest_run).select(
        "document.doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.*",
        F.expr("1000 * longest.length DIV longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(run_lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
        "n_words",
        "n_dropped",
    )


def compute_runs(words: Words, min_words: int) -> Runs:
    """Find all runs in a batch of texts, concatenated with unique sentinels around each text."""
    text_starts = counts_to_offsets(words.counts + 1) + 1
    symbols = np.empty(text_starts[-1], np.int32)
    symbols[text_starts - 1] = len(words.vocabulary) + np.arange(len(text_starts))
    symbols[concat_ranges(text_starts[:-1], words.counts)] = words.codes
    forward_lce = LongestCommonExtensionIndex(symbols)
    backward_lce = LongestCommonExtensionIndex(symbols[::-1])

    candidates = [np.empty((3, 0), np.int64)]
    for anchor, period, step in _find_matching_grid_pairs(
        symbols, text_starts[:-1], words.counts, min_words
    ):
        reversed_anchor = len(symbols) - anchor
        left_len = backward_lce(reversed_anchor, reversed_anchor - period)
        # Keep only the first anchor of each run to avoid duplicates.
        anchor, period, step, left_len = np.stack((anchor, period, step, left_len))[
            :, left_len < step
        ]
        match_len = left_len + forward_lce(anchor, anchor + period)
        candidates.append(
            np.stack((anchor - left_len, match_len + period, period))[
                :, match_len >= step
            ]
        )

    start, length, period = _deduplicate_runs(np.concatenate(candidates, axis=1))
    text_idx = np.searchsorted(text_starts, start, side="right") - 1
    return Runs(text_idx, start - text_starts[text_idx], length, period)


def _find_matching_grid_pairs(
    symbols: np.ndarray,
    text_starts: np.ndarray,
    word_counts: np.ndarray,
    min_words: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the grid points whose word repeats one period later, with the period and grid step.

    The step is the minimum number of consecutive words that must repeat for a run to qualify.
    """
    max_periods = np.where(word_counts >= min_words, word_counts // 2, 0)
    text_idx = get_parent_indices(max_periods)
    period = concat_ranges(1, max_periods)
    step = np.maximum(period, min_words - period)
    point_counts = (word_counts[text_idx] - period) // step
    batch_bounds = (
        np.flatnonzero(
            np.diff(counts_to_offsets(point_counts)[:-1] // _PAIRS_PER_BATCH)
        )
        + 1
    )
    for batch_grids in np.split(np.arange(len(text_idx)), batch_bounds):
        grid_idx = np.repeat(batch_grids, point_counts[batch_grids])
        anchor = np.repeat(
            text_starts[text_idx[batch_grids]] - 1, point_counts[batch_grids]
        )
        anchor += concat_ranges(1, point_counts[batch_grids]) * step[grid_idx]
        matches = np.flatnonzero(symbols[anchor] == symbols[anchor + period[grid_idx]])
        yield anchor[matches], period[grid_idx[matches]], step[grid_idx[matches]]


def _deduplicate_runs(candidates: np.ndarray) -> np.ndarray:
    """Deduplicate runs by start and length, keeping the smallest period.

    A run is detected once for each multiple of its period that fits in it twice. Of two runs with
    the same start, the longer has the longer period, so the result is also sorted by period.
    """
    candidates = candidates[:, np.lexsort(candidates[::-1])]
    return candidates[:, np.diff(candidates[:2], prepend=-1).any(axis=0)]


def _build_result_arrays(words: Words, min_words: int) -> list[pa.Array]:
    runs = compute_runs(words, min_words)
    num_texts = len(words.counts)
    run_starts = counts_to_offsets(words.counts)[runs.text] + runs.start
    drop_starts, drop_ends = (
        np.bincount(run_starts + offset, minlength=len(words.codes) + 1)
        for offset in (runs.period, runs.length)
    )
    is_kept = np.cumsum(drop_starts - drop_ends)[:-1] == 0
    kept_counts = np.diff(counts_to_offsets(is_kept)[counts_to_offsets(words.counts)])
    kept_words = to_list_array(
        kept_counts, words.vocabulary.cast(pa.string()).take(words.codes[is_kept])
    )
    run_structs = pa.StructArray.from_arrays(runs[1:], Runs._fields[1:])
    return [
        to_list_array(np.bincount(runs.text, minlength=num_texts), run_structs),
        pa.array(words.counts),
        pa.array(words.counts - kept_counts),
        pc.binary_join(kept_words, " "),
    ]
