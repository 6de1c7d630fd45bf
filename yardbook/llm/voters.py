"""Weak supervision labeling functions for toxicity. Each casts a noisy toxic vote or abstains."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from yardbook.llm.labelled import fit_on_sample
from yardbook.llm.terms import PREFIX_STEM_LENGTHS, count_terms, telling_terms
from yardbook.llm.words import Words

PASSAGE_WORDS = 200
_MIN_PASSAGE_HITS = 5
_MINED_PURITY = 0.8


@dataclass(frozen=True)
class Lexicon:
    """Labeling function that votes toxic when term matches reach ``min_hits`` and ``min_rate``.

    A single passage with enough matches triggers a vote, regardless of the total text length.
    An entry is an exact ``word``, ``stem+`` for longer words with that prefix, or ``stem*`` for both.
    """

    name: str
    entries: Sequence[str]
    min_hits: int = 1
    min_rate: float = 0.002

    def __post_init__(self):
        for entry in self.entries:
            if entry.endswith(("+", "*")) and len(entry) - 1 not in PREFIX_STEM_LENGTHS:
                raise ValueError(
                    f"The stem {entry!r} must have one of the lengths {PREFIX_STEM_LENGTHS}."
                )

    @property
    def terms(self) -> set[str]:
        """The terms to count, with each ``stem*`` entry expanded to ``stem`` and ``stem+``."""
        expanded = {
            entry[:-1] + suffix
            for entry in self.entries
            if entry.endswith("*")
            for suffix in ("", "+")
        }
        return expanded | {entry for entry in self.entries if not entry.endswith("*")}


@dataclass(frozen=True)
class Pattern:
    """Labeling function that votes toxic when a case-insensitive RE2 regex matches anywhere."""

    name: str
    expression: str


LabelingFunction = Lexicon | Pattern

# Common abusive English terms by category. Other languages and corpus-specific slang are mined
# from labeled data.
_STUPIDITY_TERMS = "cretin* dimwit* dumb idiot* imbecil* moron* stupid*".split()
_CONTEMPT_TERMS = (
    "clown clowns freak jerk loser losers pathetic useless worthless".split()
)
_DISGUST_TERMS = "disgust* filth* garbage repulsive scum* trash vermin vile".split()
_PROFANITY_TERMS = (
    "asshole* bastard* bitch* bullshit crap damn fuck* shit shitty".split()
)
_INSULT_PATTERN = "|".join(
    term.rstrip("*") for term in _STUPIDITY_TERMS + _CONTEMPT_TERMS + _DISGUST_TERMS
)

ENGLISH_LABELING_FUNCTIONS: tuple[LabelingFunction, ...] = (
    Lexicon("stupidity", _STUPIDITY_TERMS),
    Lexicon("contempt", _CONTEMPT_TERMS),
    Lexicon("disgust", _DISGUST_TERMS),
    Lexicon("profanity", _PROFANITY_TERMS),
    Lexicon(
        "sustained abuse",
        _STUPIDITY_TERMS + _CONTEMPT_TERMS + _DISGUST_TERMS + _PROFANITY_TERMS,
        min_hits=2,
    ),
    Pattern(
        "name calling",
        rf"\b(you|you're|you are|such an?|what an?) (\w+ )?({_INSULT_PATTERN})",
    ),
    Pattern("shouted insult", rf"\b({_INSULT_PATTERN})\w*!"),
    Pattern(
        "threat",
        r"\b(i will|i'll|gonna|going to) (beat|destroy|hurt|kill) (you|them)\b",
    ),
    Pattern(
        "dismissal", r"\b(drop dead|get lost|go to hell|nobody likes you|shut up)\b"
    ),
    Pattern("masked swearing", r"\b(f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole)"),
)


def mine_lexicons(sample: DataFrame) -> list[Lexicon]:
    """Mine lexicons of terms that predict label 1: one for whole words and one per stem length."""
    names = [
        "mined words",
        *(f"mined stems of {length}" for length in PREFIX_STEM_LENGTHS),
    ]
    mined = zip(
        names, fit_on_sample(sample, partial(telling_terms, purity=_MINED_PURITY))
    )
    return [
        Lexicon(name, terms, min_hits=2, min_rate=0.005)
        for name, terms in mined
        if terms
    ]


def apply_labeling_functions(
    labeling_functions: Sequence[LabelingFunction], texts: pa.Array
) -> np.ndarray:
    """Return a boolean vote matrix of shape (texts, functions). Null texts get no votes."""
    words, text_indices = Words.folded(texts).with_passages(PASSAGE_WORDS)
    # Long texts have many passages, so one or two isolated hits in a passage must not trigger a vote.
    min_passage_hits = np.where(np.diff(text_indices, prepend=-1), 0, _MIN_PASSAGE_HITS)
    all_terms = sorted(
        {
            term
            for lf in labeling_functions
            if isinstance(lf, Lexicon)
            for term in lf.terms
        }
    )
    term_counts = count_terms(words, all_terms)
    term_to_index = {term: i for i, term in enumerate(all_terms)}

    def compute_votes(lf: LabelingFunction) -> np.ndarray:
        if isinstance(lf, Pattern):
            matches = pc.match_substring_regex(texts, lf.expression, ignore_case=True)
            return matches.fill_null(False).to_numpy(zero_copy_only=False)
        in_lexicon = np.isin(
            term_counts.element, [term_to_index[term] for term in lf.terms]
        )
        hits = np.bincount(
            term_counts.text[in_lexicon],
            term_counts.weight[in_lexicon],
            term_counts.size,
        )
        thresholds = np.maximum(
            min_passage_hits, np.maximum(lf.min_hits, lf.min_rate * words.counts)
        )
        return np.bincount(text_indices[hits >= thresholds], minlength=len(texts)) > 0

    return (
        np.array([compute_votes(lf) for lf in labeling_functions], bool)
        .reshape(-1, len(texts))
        .T
    )
