"""Joins that tolerate skewed keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_summary(
    df: DataFrame, summary_df: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a table with few rows per key, allowing Spark to split skewed partitions.

    Adaptive query execution (AQE) splits a skewed join, or broadcasts a side that is small at
    runtime, only if both sides come directly from a shuffle and no downstream operator relies on
    the join's partitioning. An aggregation on the same keys before or after the join would prevent
    both. A redundant join key gives the join a distinct partitioning that nothing else can reuse.
    """
    left, right = (
        side.withColumn("_own_key", F.hash(*keys)) for side in (df, summary_df)
    )
    return left.join(right, [*keys, "_own_key"], how).drop("_own_key")
