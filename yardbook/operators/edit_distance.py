"""An exact edit distance similarity join that avoids comparing all pairs.

If a string is split into ``k + 1`` segments, ``k`` edits must leave one segment intact and near
its original position (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2012). Candidate pairs can
therefore be generated with an equi-join on segments.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardbook.functions.arrays import nested_literal
from yardbook.operators.expand import repeat_rows
from yardbook.operators.joins import join_summary
from yardbook.runtime import materialize

MAX_BUCKET_TEXTS = 500
_REFINEMENTS = 2


def find_similar_pairs(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    text_col: str,
    max_edits: int,
    max_bucket_texts: int = MAX_BUCKET_TEXTS,
) -> DataFrame:
    """Return distinct ``keys``, ``left``, ``right`` and ``edits`` for pairs within ``max_edits``.

    When many strings share a segment, their remainders are segmented again, since the remainders
    of a true match are within the same edit distance. Buckets that remain skewed are salted to
    spread them across tasks.
    """
    join_keys = [*keys, "bucket"]
    initial_cols = [F.col(text_col).alias("rest"), F.lit(0).alias("bucket")]
    probes = left.select(*keys, F.col(text_col).alias("left"), *initial_cols)
    index = right.select(*keys, F.col(text_col).alias("right"), *initial_cols)
    candidates = []
    for _ in range(1 + _REFINEMENTS):
        probes = _hash_segments(probes, max_edits, _enumerate_segment_shifts(max_edits))
        index = _hash_segments(
            index,
            max_edits,
            [(0, segment_index, 0) for segment_index in range(max_edits + 1)],
        )
        salt_counts = index.groupBy(*join_keys).agg(
            F.ceil(F.count("*") / max_bucket_texts).alias("shares")
        )
        skewed_buckets = materialize(salt_counts.filter(F.col("shares") > 1))
        if skewed_buckets.isEmpty():
            candidates.append(probes.join(index, join_keys))
            break
        candidates.append(
            probes.join(
                join_summary(index, skewed_buckets, join_keys, "anti"), join_keys
            )
        )
        probes, index = (
            materialize(join_summary(df, skewed_buckets, join_keys))
            for df in (probes, index)
        )
    else:
        salted_index = index.withColumn(
            "share", F.pmod(F.xxhash64("right"), F.col("shares"))
        )
        replicated_probes = repeat_rows(probes, F.col("shares"), "share")
        candidates.append(replicated_probes.join(salted_index, [*join_keys, "share"]))
    distance = F.levenshtein("left", "right", max_edits).alias("edits")
    pairs = reduce(
        DataFrame.union, (df.select(*keys, "left", "right") for df in candidates)
    )
    return pairs.select("*", distance).filter(F.col("edits") >= 0).distinct()


def _enumerate_segment_shifts(max_edits: int) -> list[tuple[int, int, int]]:
    """List each ``(length_diff, segment_index, shift)`` where an indexed segment can match a probe.

    At least one intact segment has no more edits than segments on each side of it.
    """
    return [
        (length_diff, segment_index, shift)
        for length_diff in range(-max_edits, max_edits + 1)
        for segment_index in range(max_edits + 1)
        for shift in range(-segment_index, segment_index + 1)
        if abs(length_diff - shift) <= max_edits - segment_index
    ]


def _hash_segments(
    texts: DataFrame, max_edits: int, segment_specs: list[tuple[int, int, int]]
) -> DataFrame:
    """For each segment spec, remove that segment from ``rest`` and hash it into ``bucket``."""
    spec_structs = [
        dict(zip(("growth", "part", "shift"), spec)) for spec in segment_specs
    ]
    exploded_specs = F.inline(
        nested_literal(spec_structs, "array<struct<growth int, part int, shift int>>")
    )
    remainder = F.col("rest")
    segment_index = F.col("part")
    indexed_length = F.col("length") - F.col("growth")

    def get_boundary(boundary_index: Column) -> Column:
        return F.floor(boundary_index * indexed_length / (max_edits + 1)).cast(
            "int"
        ) + F.col("shift")

    start, end = F.col("start"), F.col("end")
    segment = F.substr(remainder, start + 1, end - start)
    updated_cols = {
        "bucket": F.xxhash64("bucket", indexed_length, segment_index, segment),
        "rest": F.concat(F.left(remainder, start), F.substr(remainder, end + 1)),
    }
    return (
        texts.withColumn("length", F.length(remainder))
        .select("*", exploded_specs)
        .withColumns(
            {
                "start": get_boundary(segment_index),
                "end": get_boundary(segment_index + 1),
            }
        )
        .filter((indexed_length >= 0) & (start >= 0) & (end <= F.col("length")))
        .withColumns(updated_cols)
        .select(*texts.drop("shares").columns)
    )
