"""Replicate rows by a count without generating all copies in a single array or task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LARGE_STEP, _SMALL_STEP = 100_000, 100


def repeat_rows(df: DataFrame, count: Column, index_col: str) -> DataFrame:
    """Repeat each row ``count`` times, adding a 0-based copy index as ``index_col``.

    Rows with a count that is null or below 1 are dropped. Small counts are exploded without a
    shuffle. Large counts are exploded in stages, with partitions rebalanced between stages based
    on the rows produced so far. ``df`` is read twice, so materialize it if it is expensive.
    """

    def explode_range(
        range_starts: DataFrame, span: Column | int, step: int
    ) -> DataFrame:
        last_index = F.least(F.col(index_col) + span, count) - 1
        return range_starts.withColumn(
            index_col, F.explode(F.sequence(F.col(index_col), last_index, F.lit(step)))
        )

    df = df.withColumn(index_col, F.lit(0).cast("long"))
    large_ranges = explode_range(
        df.filter(count > _SMALL_STEP), count, _LARGE_STEP
    ).hint("rebalance")
    large_ranges = explode_range(large_ranges, _LARGE_STEP, _SMALL_STEP).hint(
        "rebalance"
    )
    return explode_range(
        df.filter(count.between(1, _SMALL_STEP)).unionByName(large_ranges),
        _SMALL_STEP,
        1,
    )
