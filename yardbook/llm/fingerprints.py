"""Text fingerprints by consistent weighted sampling, using only native Spark expressions.

Each text is a set of words weighted by term frequency. Two texts match in a sample with
probability equal to their generalised Jaccard similarity: the sum of the smaller weights over the
sum of the larger (Ioffe, "Improved consistent sampling, weighted minhash and L1 sketching", 2010).
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardbook.functions.arrays import bind
from yardbook.llm.documents import text_or_empty
from yardbook.llm.ring import get_next_value

SAMPLES = 64
_SAMPLE_BYTES = 2
# Approximate number of distinct words per text below the pruning bound. Affects performance only.
_EARLY_WORDS = 10
_X_BITS = 28
_WORD_SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def compute_fingerprints(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), num_samples: int = SAMPLES
) -> DataFrame:
    """Return ``keys`` and the ``fingerprint`` of each whole text: four hex digits per sample.

    Words are counted within their row and sampled by a partial aggregate, so only fingerprints
    are shuffled. No shuffle is needed if the rows are already partitioned by one of the keys.

    Identical texts have identical fingerprints, as do all texts without words, including null and
    empty ones. Null keys are kept, rows are deduplicated on keys and text, and other columns are
    ignored. Texts are never truncated, and a word is pruned only when another is guaranteed to
    score lower. Empty input returns no rows.
    """
    min_scores = F.array(
        *(
            F.expr(f"min(_score) FILTER (WHERE _sample = {n})")
            for n in range(num_samples)
        )
    )
    # A score depends only on the word and its sampled step, so it identifies that pair.
    hex_digits = F.lit(2 * _SAMPLE_BYTES)
    sample_hashes = F.transform(
        min_scores, lambda score: F.right(F.hex(F.xxhash64(score)), hex_digits)
    )
    grouped = _score_candidates(
        _weighted_words(docs, keys, num_samples), num_samples
    ).groupBy(*keys, "_text")
    return grouped.agg(F.array_join(sample_hashes, "").alias("fingerprint")).drop(
        "_text"
    )


def fingerprint_similarity(
    left: Column | str, right: Column | str, num_samples: int = SAMPLES
) -> Column:
    """Return the fraction of samples in which two fingerprints match, from 0 to 1."""
    left, right = F.unhex(left), F.unhex(right)
    width = F.lit(_SAMPLE_BYTES)
    starts = F.sequence(F.lit(1), F.lit(num_samples * _SAMPLE_BYTES), width)
    matches = F.filter(
        starts, lambda pos: left.substr(pos, width) == right.substr(pos, width)
    )
    return F.size(matches) / num_samples


def compare_edits(ring: DataFrame) -> DataFrame:
    """Measure each text's similarity to its ``edited`` version, using the next text as a baseline.

    Expects the output of :func:`ring.build_ring` plus an ``edited`` column, treating null as empty.
    Returns one row per document, including duplicates, with its length, the edited text's digest,
    both fingerprints, and the :func:`fingerprint_similarity` scores ``near_edited`` and
    ``near_next``. Requires no additional shuffle.
    """
    digest = F.sha2(text_or_empty("edited"), 256)
    docs = ring.withColumns(
        {"n_chars": F.length("text").cast("long"), "edited_sha256": digest}
    )
    metadata_cols = ["doc_id", "n_chars", "edited_sha256"]
    keys = ["block", "place", "lent", *metadata_cols]
    versions = docs.select(
        *keys, F.posexplode(F.array("text", "edited")).alias("version", "text")
    )
    fingerprints = compute_fingerprints(versions, [*keys, "version"]).groupBy(*keys)
    fingerprints = fingerprints.agg(
        F.min_by("fingerprint", "version").alias("fingerprint"),
        F.max_by("fingerprint", "version").alias("edited_fingerprint"),
    )
    with_next = fingerprints.withColumn(
        "following", get_next_value("fingerprint")
    ).filter(~F.col("lent"))
    return with_next.select(
        *metadata_cols,
        "fingerprint",
        "edited_fingerprint",
        fingerprint_similarity("fingerprint", "edited_fingerprint").alias(
            "near_edited"
        ),
        fingerprint_similarity("fingerprint", "following").alias("near_next"),
    )


def _weighted_words(
    docs: DataFrame, keys: Sequence[str], num_samples: int
) -> DataFrame:
    """Explode each text into one row per distinct ``_word``, with ``_weight`` and ``_deadlines``.

    ``_deadlines`` holds the pruning bounds. A text without words produces one placeholder row.
    """
    tokens = F.array_remove(F.split(F.lower(text_or_empty()), _WORD_SEPARATOR), "")
    sorted_hashes = F.sort_array(F.transform(tokens, lambda word: F.xxhash64(word)))
    tokenized = docs.select(
        *keys, F.xxhash64(text_or_empty()).alias("_text"), sorted_hashes.alias("_words")
    )

    words = F.col("_words")
    size = F.greatest(F.size("_words"), F.lit(1))
    run_ends = F.filter(
        F.sequence(F.lit(1), size),
        lambda end: F.coalesce(F.get(words, end - 1) != F.get(words, end), F.lit(True)),
    )
    distinct_words = F.transform(
        "_ends", lambda end: F.coalesce(F.get(words, end - 1), F.lit(0))
    )
    tokenized = tokenized.withColumn("_ends", run_ends).withColumn(
        "_distinct", distinct_words
    )
    runs = tokenized.withColumn(
        "_deadlines", _score_upper_bounds(F.col("_distinct"), num_samples)
    ).select("*", F.posexplode_outer("_distinct").alias("_run", "_word"))
    weight = F.get("_ends", "_run") - F.coalesce(
        F.get("_ends", F.col("_run") - 1), F.lit(0)
    )
    # Non-nullable columns let Spark skip the null checks for every sample.
    return runs.select(
        *keys,
        "_text",
        "_deadlines",
        F.coalesce("_word", F.lit(0)).alias("_word"),
        F.coalesce(weight.cast("double"), F.lit(1.0)).alias("_weight"),
    )


def _score_upper_bounds(words: Column, num_samples: int) -> Column:
    """Return an upper bound on each sample's minimum arrival time, or infinity if none is found.

    A word's score never exceeds its uniform draw x, so x < d / (1 + d) guarantees an arrival time
    below d. The search short-circuits at the first such word.
    """
    upper_bound = _EARLY_WORDS / F.size(words)

    def build_bounds(threshold: Column) -> Column:
        def get_sample_bound(sample: Column) -> Column:
            bound_holds = F.exists(
                words, lambda word: _random_bits(word, sample, 0, _X_BITS) < threshold
            )
            return F.when(bound_holds, upper_bound).otherwise(math.inf)

        return F.transform(
            F.sequence(F.lit(0).cast("long"), F.lit(num_samples - 1)), get_sample_bound
        )

    return bind(F.floor(upper_bound / (1 + upper_bound) * 2**_X_BITS), build_bounds)


def _score_candidates(words: DataFrame, num_samples: int) -> DataFrame:
    """Compute each word's ``_score`` for every ``_sample`` in which it could be the minimum.

    With r and c from Gamma(2, 1) and b uniform, a word's step is t = floor(ln(weight) / r + b) and
    its arrival time is a = c / exp(r (t - b + 1)). Its score is 1 - exp(-a), which preserves order.

    All three derive from uniforms x, y and z: c = -ln((1 - x)(1 - y)); the fraction of c due
    to x, p = -ln(1 - x) / c, is uniform and independent of c; r = -ln(p z) and b = -ln(z) / r. Then
    a = -ln(1 - x) (p z)^t. Two bounds avoid logarithms for nearly all words: one shows that the
    step is 0, so the score is x, and the other that the arrival time exceeds the pruning bound.
    """
    word_samples = words.withColumn(
        "_sample", F.explode(F.sequence(F.lit(0), F.lit(num_samples - 1)))
    )
    x = _uniform(0, _X_BITS)
    y = _uniform(_X_BITS, 18)
    z = _uniform(_X_BITS + 18, 18)
    weight = F.col("_weight")
    decay = z * F.ln(1 - x) / F.ln((1 - x) * (1 - y))
    step = F.floor(F.ln(z / weight) / F.ln(decay))
    is_step_zero = (weight == 1) | (x * (weight - 1) < y * (1 - x))
    score = F.when(is_step_zero, x).otherwise(1 - F.pow(1 - x, F.pow(decay, step)))
    scaled_lower_bound = x * F.when(is_step_zero, weight).otherwise(z)
    # A nullable bound would make Spark infer a filter that re-tokenizes the text for each word.
    is_candidate = (
        scaled_lower_bound
        < F.coalesce(F.get("_deadlines", "_sample"), F.lit(math.inf)) * weight
    )
    return word_samples.filter(is_candidate).withColumn("_score", score)


def _uniform(shift: int, num_bits: int) -> Column:
    """Return a deterministic uniform draw in the open interval (0, 1) for the row's word and sample."""
    return (
        _random_bits(F.col("_word"), F.col("_sample"), shift, num_bits) + 0.5
    ) * 2.0**-num_bits


def _random_bits(word: Column, sample: Column, shift: int, num_bits: int) -> Column:
    hashed = F.xxhash64(word.bitwiseXOR(sample))
    return (F.shiftright(hashed, shift) if shift else hashed).bitwiseAND(
        2**num_bits - 1
    )
