"""Deduplicate rows, keeping the latest per key."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yardbook.operators.bloom import split_by_bloom_filter
from yardbook.operators.joins import join_summary
from yardbook.runtime import materialize_with_metrics, materialize_table


def latest(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Return the full row with the greatest ``order`` values for each key.

    Partial aggregation means each task shuffles only one row per key, regardless of skew. Select
    the required columns first, because Spark cannot prune columns through this aggregation.
    """
    payload = F.struct(*(name for name in rows.columns if name not in keys))
    latest_rows = rows.groupBy(*keys).agg(
        F.max_by(payload, F.struct(*order)).alias("_newest")
    )
    return latest_rows.select(
        *(name if name in keys else f"_newest.{name}" for name in rows.columns)
    )


def get_latest_wide_rows(
    rows: DataFrame, keys: list[str], order: list[str]
) -> DataFrame:
    """Deduplicate like :func:`latest`, for wide rows where later steps may use only some columns.

    Spark also applies the window group limit before the shuffle, and can prune columns through it.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*map(F.desc, order))
    )
    return (
        rows.withColumn("_place", row_number)
        .filter(F.col("_place") == 1)
        .drop("_place")
    )


def get_latest_mostly_unique_rows(
    rows: DataFrame, keys: list[str], order: list[str]
) -> DataFrame:
    """Deduplicate like :func:`latest`, for large rows whose keys are mostly unique.

    The last ``order`` column must be an ID shared only by exact duplicates. Superseded and
    duplicate IDs are identified from the narrow columns. Only rows that pass a Bloom filter of
    those IDs are joined with them and shuffled; all others avoid the shuffle. ``rows`` is scanned
    three times, so it should be no more expensive than a filtered table scan.
    """
    id_col = order[-1]
    # Grouping sets give both the latest ID per key and the row count per ID in a single scan.
    grouped = rows.withColumn("_order", F.struct(*order)).groupingSets(
        [keys, [id_col]], *keys, id_col
    )
    grouped = grouped.agg(
        F.max("_order")[id_col].alias("_newest"),
        (F.grouping(id_col) == 1).alias("_wins"),
        F.when(F.grouping(id_col) == 0, F.count("*")).alias("_copies"),
    )
    id_stats = grouped.groupBy(F.col("_newest").alias(id_col))
    id_stats = id_stats.agg(
        F.bool_or("_wins").alias("_wins"), F.max("_copies").alias("_copies")
    )
    stale_or_duplicate_ids, metrics = materialize_with_metrics(
        id_stats.filter(~F.col("_wins") | (F.col("_copies") > 1)),
        materialize_table,
        ids=F.count("*"),
    )
    if not metrics["ids"]:
        return rows
    candidates, passthrough_rows = split_by_bloom_filter(
        rows, stale_or_duplicate_ids, id_col, metrics["ids"]
    )
    current_rows = join_summary(
        candidates, stale_or_duplicate_ids.filter(~F.col("_wins")), [id_col], "anti"
    )
    return passthrough_rows.unionByName(
        get_latest_wide_rows(current_rows, [id_col], order)
    )


def reduce_duplicate_keys(
    rows: DataFrame, keys: list[str], reducer: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Reduce rows by key with ``reducer``, which must leave rows with a unique key unchanged.

    Duplicate keys are found by shuffling only their hashes, so the remaining rows avoid the
    shuffle. ``rows`` is scanned three times, so it should be materialized.
    """
    hashed = rows.withColumn("_repeat", F.xxhash64(*keys))
    duplicate_hashes = (
        hashed.groupBy("_repeat").count().filter(F.col("count") > 1).select("_repeat")
    )
    duplicate_hashes, metrics = materialize_with_metrics(
        duplicate_hashes, materialize_table, keys=F.count("*")
    )
    if not metrics["keys"]:
        return rows
    candidates, unique_rows = split_by_bloom_filter(
        hashed, duplicate_hashes, "_repeat", metrics["keys"]
    )
    return unique_rows.drop("_repeat").unionByName(reducer(candidates.drop("_repeat")))
