"""Term extraction and selection. Terms are lowercased words and their prefix stems.

A stem is written ``stem+`` and matches only longer words with that prefix, so a benign short word
does not affect the statistics of the words that start with it.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike

from yardbook.llm.ragged import get_parent_indices
from yardbook.llm.words import Bags, Words, iter_slices

PREFIX_STEM_LENGTHS = (3, 4, 5, 6, 7)
_FULL_RATE = 0.01
_SINGLETON_EVIDENCE = 0.25
_REPEAT_SUPPORT = 0.5
_MIN_SUPPORT, _MAX_SUPPORT_OF_TEXT = 3, 4
_TERM_STATS_SCHEMA = pa.schema(
    {"term": pa.string(), "support": pa.float64(), "surplus": pa.float64()}
)


def count_terms(words: Words, terms: Sequence[str]) -> Bags:
    """Count term occurrences per text. ``terms`` must be distinct and are identified by index."""
    term_array = pa.array(terms, pa.string())
    text_idx = get_parent_indices(words.counts)
    term_lookup = np.array(
        [
            pc.index_in(form, term_array).fill_null(-1)
            for form in _iter_word_forms(words)
        ],
        int,
    )
    match_positions = np.flatnonzero((term_lookup >= 0).any(axis=0)[words.codes])
    term_idx = term_lookup.T[words.codes[match_positions]]
    match_idx, _ = np.nonzero(term_idx >= 0)
    return Bags.count(
        text_idx[match_positions[match_idx]], term_idx[term_idx >= 0], len(words.counts)
    )


def telling_terms(texts: pa.Array, label: np.ndarray, purity: float) -> list[list[str]]:
    """Select terms predictive of ``label`` near 1: a list of words, then one per stem length.

    The positive fraction of a term's evidence must exceed ``purity``, and it needs support from
    three texts or three distinct words with the same stem; repeating a word adds little support. A
    term that occurs only once in a text, or sparsely in a long one, is weak evidence either way.
    """
    term_stats = [_TERM_STATS_SCHEMA.empty_table()] * (1 + len(PREFIX_STEM_LENGTHS))
    for rows in iter_slices(texts):
        batch_stats = _compute_term_stats(
            Words.folded(texts[rows]), label[rows], purity
        )
        term_stats = list(map(_merge_term_stats, term_stats, batch_stats))
    is_predictive = (pc.field("support") >= _MIN_SUPPORT) & (pc.field("surplus") > 0)
    return [
        sorted(stats.filter(is_predictive)["term"].drop_null().to_pylist())
        for stats in term_stats
    ]


def _compute_term_stats(
    words: Words, label: np.ndarray, purity: float
) -> Iterator[pa.Table]:
    """Yield term ``support`` and ``surplus`` (evidence above ``purity``) for each word form."""
    bags = Bags.count(get_parent_indices(words.counts), words.codes, len(words.counts))
    for form in _iter_word_forms(words):
        encoded = form.dictionary_encode("encode")
        terms = encoded.dictionary
        word_to_term = encoded.indices.to_numpy()
        pairs, pair_idx = np.unique(
            bags.text * len(terms) + word_to_term[bags.element], return_inverse=True
        )
        (text_idx, term_idx), count = np.divmod(pairs, len(terms)), np.bincount(
            pair_idx, bags.weight
        )
        density = np.minimum(count / (words.counts[text_idx] * _FULL_RATE), 1)
        raw_support = np.bincount(pair_idx, 1 + _REPEAT_SUPPORT * (bags.weight > 1))
        support = (
            np.minimum(raw_support, _MAX_SUPPORT_OF_TEXT)
            * np.sqrt(density)
            * label[text_idx]
        )
        evidence = density**2 * np.where(count > 1, 1, _SINGLETON_EVIDENCE)
        yield _sum_by_term(
            terms, term_idx, support, evidence * (label[text_idx] - purity)
        )


def _merge_term_stats(so_far: pa.Table, more: pa.Table) -> pa.Table:
    terms, support, surplus = pa.concat_tables([so_far, more]).columns
    encoded = terms.combine_chunks().dictionary_encode("encode")
    return _sum_by_term(encoded.dictionary, encoded.indices, support, surplus)


def _sum_by_term(terms: pa.Array, term_idx: ArrayLike, *metrics: ArrayLike) -> pa.Table:
    return pa.table(
        [terms, *(np.bincount(term_idx, metric) for metric in metrics)],
        schema=_TERM_STATS_SCHEMA,
    )


def _iter_word_forms(words: Words) -> Iterator[pa.Array]:
    """Yield the vocabulary, then its stems of each length (null unless the word is longer)."""
    vocabulary = words.vocabulary.cast(pa.string())
    lengths = pc.utf8_length(vocabulary)
    yield vocabulary
    for length in PREFIX_STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(vocabulary, 0, length), "+", ""
        )
        yield pc.if_else(pc.greater(lengths, length), stems, None)
