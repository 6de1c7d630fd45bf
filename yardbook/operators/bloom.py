"""Prefilter join candidates with a bounded-size Bloom filter, without shuffling the rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum filter size in 64-bit words, regardless of the number of keys.
MAX_WORDS = 1 << 22
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 3


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, key_col: str, key_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches with ``keys`` on ``key_col``.

    ``key_count`` is the approximate number of keys. The false positive rate is below 1% up to
    16 million keys and rises beyond that. There are no false negatives.
    """
    num_words = min(key_count // _KEYS_PER_WORD + 1, MAX_WORDS)
    word_index = F.pmod(F.xxhash64(key_col), F.lit(num_words)).alias("_word")
    bit_exprs = (
        f"shiftleft(1L, hash(`{key_col}`, {n}) & 63)" for n in range(_BITS_PER_KEY)
    )
    key_mask = F.expr(" | ".join(bit_exprs))
    bloom_filter = keys.groupBy(word_index).agg(F.bit_or(key_mask).alias("_bits"))
    joined = rows.select("*", word_index).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    might_match = F.col("_bits").bitwiseAND(key_mask).eqNullSafe(key_mask)
    return joined.filter(might_match).select(*rows.columns), joined.filter(
        ~might_match
    ).select(*rows.columns)
