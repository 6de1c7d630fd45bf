"""Bulk-synchronous best-fit packing of pieces into training sequences of a fixed capacity.

Each pass range-sorts the pending pieces together with the gaps (free space) of all open sequences
by descending size. A sweep matches each piece to the smallest gap that fits it; pieces competing
for a gap are resolved by rank, and the rest take the next smallest. The gaps are then updated, and
unassigned pieces carry over to the next pass. A few passes suffice at any scale, and any piece can
be matched to any gap in the corpus. Only counts per size and partition are collected to the driver.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yardbook.llm.tokens import CAPACITY
from yardbook.runtime import materialize, materialize_table

_ROWS_PER_RANGE = 250_000
_GAP, _PIECE = 1, -1


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each row of ``doc_id``, ``piece`` and ``length``.

    Pieces are contiguous from offset 0 and no sequence exceeds ``capacity``. The placement of
    equal-length pieces depends on input order; the number of sequences does not. Existing
    ``sequence_id`` and ``offset`` columns are overwritten, and all others are preserved. Duplicate
    rows and null ids are packed like any other row. A length that is null or not between 1 and
    ``capacity`` raises ``ValueError``. Empty input returns no rows.
    """
    indexed = materialize_table(
        pieces.select(
            F.monotonically_increasing_id().alias("id"), F.struct("*").alias("row")
        )
    )
    sizes = indexed.select("id", F.col("row.length").cast("int").alias("size"))
    assigned = indexed.join(_with_offsets(_place(sizes, capacity)), "id")
    row = F.col("row").withField("sequence_id", F.col("sequence_id"))
    return assigned.select(
        row.withField("offset", F.col("offset")).alias("row")
    ).select("row.*")


def build_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per ``sequence_id``, with its ``ids`` and ``pieces``."""
    piece = F.struct("offset", "doc_id", "piece", "length", "ids")
    grouped = packed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(piece)).alias("all")
    )
    return grouped.select(
        "sequence_id",
        F.aggregate("all", F.lit(b""), lambda acc, x: F.concat(acc, x["ids"])).alias(
            "ids"
        ),
        F.transform("all", lambda x: x.dropFields("ids")).alias("pieces"),
    )


def _place(sizes: DataFrame, capacity: int) -> DataFrame:
    """Return the ``id``, ``size`` and assigned ``sequence_id`` of every piece.

    Between passes, each row of ``state`` is a pending piece, or a gap whose ``id`` is its sequence.
    """
    state = sizes.withColumn("kind", F.lit(_PIECE))
    assignments = [sizes.limit(0).withColumn("sequence_id", F.col("id"))]
    num_sequences = 0
    while True:
        piece_counts, gap_counts = _count_by_size(state, capacity)
        if not piece_counts.any():
            return reduce(DataFrame.unionByName, assignments)
        num_new = _min_additional_sequences(piece_counts, gap_counts)
        new_gaps = sizes.sparkSession.range(num_sequences, num_sequences + num_new)
        new_gaps = new_gaps.withColumns({"size": F.lit(capacity), "kind": F.lit(_GAP)})
        num_sequences += num_new

        min_size, max_size = np.flatnonzero(piece_counts)[[0, -1]].tolist()
        eligible = state.unionByName(new_gaps).filter(F.col("size") >= min_size)
        num_partitions = (
            int(piece_counts.sum() + gap_counts.sum() + num_new) // _ROWS_PER_RANGE + 2
        )
        matches = materialize(
            _match_pieces_to_gaps(
                eligible.withColumn("size", _split_gap_into_slots(max_size)),
                num_partitions,
            )
        )

        is_assigned = F.isnotnull("sequence_id")
        assignments.append(matches.filter(is_assigned).drop("kind"))
        state = matches.filter((F.col("kind") == _PIECE) & ~is_assigned).drop(
            "sequence_id"
        )
        state = state.unionByName(_get_remaining_gaps(matches))


def _count_by_size(state: DataFrame, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Count the pieces and the gaps of each size up to ``capacity``."""
    size_col = F.when(F.col("size").between(1, capacity), F.col("size")).otherwise(0)
    counts = {kind: np.zeros(capacity + 1, np.int64) for kind in (_PIECE, _GAP)}
    for kind, size, count in state.groupBy("kind", size_col).count().collect():
        counts[kind][size] = count
    if counts[_PIECE][0]:
        raise ValueError(
            f"{counts[_PIECE][0]} pieces have no length from 1 to {capacity}."
        )
    return counts[_PIECE], counts[_GAP]


def _min_additional_sequences(piece_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on the additional sequences needed, so none is opened unnecessarily.

    For every size, the pieces at least that long must fit both by total length and by count.
    """
    capacity = len(piece_counts) - 1
    sizes = np.arange(len(piece_counts))
    length_bound = -(
        -np.cumsum(((piece_counts - gap_counts) * sizes)[::-1]).max() // capacity
    )
    count_bounds = [
        -(
            (gap_counts @ (sizes // size) - piece_counts[size:].sum())
            // (capacity // size)
        )
        for size in np.flatnonzero(piece_counts)
    ]
    return int(max(0, length_bound, *count_bounds))


def _split_gap_into_slots(max_size: int) -> Column:
    """Explode a gap that fits the largest pending piece several times into that many slots."""
    size = F.col("size")
    extra_slots = F.greatest(F.floor(size / max_size).cast("int") - 1, F.lit(0))
    return F.explode(
        F.array_append(
            F.array_repeat(F.lit(max_size), extra_slots), size - extra_slots * max_size
        )
    )


def _match_pieces_to_gaps(df: DataFrame, num_partitions: int) -> DataFrame:
    """Add to each piece the ``sequence_id`` of its matching gap, if any.

    This works like bracket matching: in descending size order, each gap is pushed onto a stack and
    each piece pops the top one. The stack height is derived from a row's rank, and a piece matches
    the previous row at the same height if that row is a gap. Each height has at most two rows per
    size, so the window has no hot keys.
    """
    order = [F.desc("size"), F.desc("kind"), F.asc("id")]
    ranked = df.repartitionByRange(num_partitions, *order).sortWithinPartitions(*order)
    # Range boundaries are sampled, so materialize to give both uses below the same partitions.
    ranked = materialize(
        ranked.withColumns(
            {"range": F.spark_partition_id(), "rank": F.monotonically_increasing_id()}
        )
    )
    with_base = ranked.join(
        F.broadcast(_compute_run_base_heights(ranked)), ["range", "size", "kind"]
    )
    height = F.col("base") + F.col("kind") * (F.col("rank") - F.col("first_rank"))
    height_window = Window.partitionBy(height).orderBy(*order)
    prev_gap_id = F.lag(F.when(F.col("kind") == _GAP, F.col("id"))).over(height_window)
    sequence_id = F.when(F.col("kind") == _PIECE, prev_gap_id).alias("sequence_id")
    return with_base.select("id", "size", "kind", sequence_id)


def _compute_run_base_heights(ranked: DataFrame) -> DataFrame:
    """Compute the ``base`` stack height of each run of rows with the same partition, size and kind.

    There are at most two runs per size plus one per partition.
    """
    runs = ranked.groupBy("range", "size", "kind")
    runs = runs.agg(F.count("*").alias("rows"), F.min("rank").alias("first_rank"))
    runs = runs.toArrow().sort_by("first_rank")
    kind = runs["kind"].to_numpy()
    height_delta = kind * runs["rows"].to_numpy()
    base = np.cumsum(height_delta) - height_delta + (kind == _GAP)
    return ranked.sparkSession.createDataFrame(
        runs.append_column("base", pa.array(base))
    )


def _get_remaining_gaps(matches: DataFrame) -> DataFrame:
    sequence_id = F.when(F.col("kind") == _GAP, F.col("id")).otherwise(
        F.col("sequence_id")
    )
    free_space = F.sum(F.col("kind") * F.col("size")).cast("int").alias("size")
    gaps = (
        matches.filter(sequence_id.isNotNull())
        .groupBy(sequence_id.alias("id"))
        .agg(free_space)
    )
    return gaps.filter(F.col("size") > 0).withColumn("kind", F.lit(_GAP))


def _with_offsets(assignments: DataFrame) -> DataFrame:
    sequence_window = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "id")
    offset = F.sum("size").over(sequence_window) - F.col("size")
    return assignments.select("id", "sequence_id", offset.alias("offset"))
