"""Ordered window functions over groups of any size.

A regular window sorts an entire group in one task, so group sizes are checked first. If all groups
fit, regular windows are used. Otherwise, large groups are numbered with a range-partitioned sort,
and subsequent windows run over blocks of consecutive rows. Both paths give the same results.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from yardbook.operators.joins import join_summary
from yardbook.runtime import materialize, max_group_rows


@dataclass(frozen=True)
class OrderedGroups:
    """``rows`` with a ``place`` column holding the 1-based row number within each ``keys`` group."""

    rows: DataFrame
    keys: list[str]
    block_rows: int | None

    def with_nearby(
        self, max_offset: int, build_columns: Callable[[WindowSpec], dict[str, Column]]
    ) -> "OrderedGroups":
        """Add window columns that read at most ``max_offset`` preceding or following rows."""
        if self.block_rows is None:
            return replace(
                self, rows=self.rows.withColumns(build_columns(self._window()))
            )
        # Temporarily replicate rows near a block boundary into the blocks whose windows need them.
        row_number = F.col("place")
        target_blocks = F.sequence(
            self._block(F.greatest(row_number - max_offset, F.lit(1))),
            self._block(row_number + max_offset),
        )
        replicated = self.rows.withColumn("_block", F.explode(target_blocks))
        rows = replicated.withColumns(build_columns(self._window("_block")))
        return replace(
            self,
            rows=rows.filter(F.col("_block") == self._block(row_number)).drop("_block"),
        )

    def with_running_total(self, output_col: str, value: Column) -> "OrderedGroups":
        """Add the cumulative sum of a non-null ``value`` per group, including the current row."""
        if self.block_rows is None:
            return replace(
                self,
                rows=self.rows.withColumn(
                    output_col, F.sum(value).over(self._window())
                ),
            )
        blocks = self.rows.withColumn("_block", self._block(F.col("place")))
        block_totals = blocks.groupBy(*self.keys, "_block").agg(
            F.sum(value).alias("_total")
        )
        block_offsets = block_totals.withColumn(
            "_total", _sum_preceding("_total", self.keys, "_block")
        )
        rows = blocks.join(block_offsets, [*self.keys, "_block"]).withColumn(
            output_col, F.col("_total") + F.sum(value).over(self._window("_block"))
        )
        return replace(self, rows=rows.drop("_block", "_total"))

    def _window(self, *block_cols: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, *block_cols).orderBy("place")

    def _block(self, row_number: Column) -> Column:
        return F.floor((row_number - 1) / self.block_rows)


def order_groups(
    df: DataFrame,
    keys: list[str],
    order: list[Column | str],
    keep: Callable[[DataFrame], DataFrame] = materialize,
) -> OrderedGroups:
    """Number the rows in each group. ``keys`` must be non-null and ``order`` must have no ties.

    The input is scanned more than once, so it is first materialized with ``keep``.
    """
    max_rows = max_group_rows(df.sparkSession)
    df = keep(df)
    row_number = (
        F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("long")
    )
    large_groups = (
        df.groupBy(*keys)
        .agg(F.count("*").alias("_rows"))
        .filter(F.col("_rows") > max_rows)
    )
    large_group_row_count = large_groups.agg(F.sum("_rows")).first()[0]
    if large_group_row_count is None:
        return OrderedGroups(df.withColumn("place", row_number), keys, None)
    large_groups = materialize(large_groups)
    small_group_rows, large_group_rows = (
        join_summary(df, large_groups, keys, how) for how in ("anti", "semi")
    )
    numbered = _number_by_ranges(large_group_rows, keys, order, large_group_row_count)
    df = small_group_rows.withColumn("place", row_number).unionByName(numbered)
    return OrderedGroups(df, keys, block_rows=max(max_rows // 10, 1))


def number_rows(
    df: DataFrame, order: list[Column | str], approx_row_count: int
) -> DataFrame:
    """Add a global 1-based row number as ``place``. ``approx_row_count`` sizes the partitions."""
    return _number_by_ranges(df, [], order, approx_row_count)


def _number_by_ranges(
    df: DataFrame, keys: list[str], order: list, approx_row_count: int
) -> DataFrame:
    spark = df.sparkSession
    num_partitions = max(
        approx_row_count // (10 * max_group_rows(spark)),
        spark.sparkContext.defaultParallelism,
    )
    ordered = df.repartitionByRange(num_partitions, *keys, *order).sortWithinPartitions(
        *keys, *order
    )
    # Range boundaries are sampled, so materialize to give both uses below the same partitioning.
    ordered = materialize(
        ordered.withColumns(
            {"_range": F.spark_partition_id(), "place": F.monotonically_increasing_id()}
        )
    )
    partition_stats = ordered.groupBy(*keys, "_range").agg(
        F.count("*").alias("_rows"), F.min("place").alias("_first")
    )
    offset = _sum_preceding("_rows", keys, "_range") - F.col("_first") + 1
    offsets = partition_stats.select(*keys, "_range", offset.alias("_shift"))
    with_offsets = join_summary(ordered, offsets, [*keys, "_range"])
    return with_offsets.withColumn("place", F.col("place") + F.col("_shift")).drop(
        "_range", "_shift"
    )


def _sum_preceding(value_col: str, keys: list[str], order: str) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(value_col).over(window), F.lit(0))


def collapse_consecutive_rows(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    continues_run: Callable[[Column], Column],
) -> DataFrame:
    """Collapse each group's consecutive rows into runs (gaps and islands).

    ``continues_run`` takes the previous row as a struct and returns whether the current row belongs
    to the same run. Each run has the ``keys``, a 1-based ``run_no``, ``row_count``, and structs for
    its ``first`` and ``last`` rows and the ``following`` row, which is null for the final run.
    """
    row = F.struct(*(name for name in df.columns if name not in keys))
    starts_run = F.when(continues_run(F.col("_previous")), 0).otherwise(1)
    numbered = (
        order_groups(df, keys, order)
        .with_nearby(
            1, lambda w: {"_previous": F.lag(row).over(w), "_next": F.lead(row).over(w)}
        )
        .with_running_total("run_no", starts_run)
    )
    return numbered.rows.groupBy(*keys, "run_no").agg(
        F.count("*").alias("row_count"),
        F.min_by(row, "place").alias("first"),
        F.max_by(row, "place").alias("last"),
        F.max_by("_next", "place").alias("following"),
    )


def same_value(col_name: str) -> Callable[[Column], Column]:
    """Return a :func:`collapse_consecutive_rows` predicate that holds while a column is unchanged."""
    return lambda previous: previous[col_name] == F.col(col_name)


def rank_by_score(
    df: DataFrame, keys: list[str], score_col: str, output_col: str
) -> DataFrame:
    """Add a rank: 1 plus the number of higher-scoring rows in the group. Scores must be non-null."""
    df = materialize(df)
    score_counts = df.groupBy(*keys, score_col).agg(F.count("*").alias("_tied"))
    cumulative_counts = order_groups(
        score_counts, keys, [F.desc(score_col)]
    ).with_running_total("_so_far", F.col("_tied"))
    rank = (F.col("_so_far") - F.col("_tied") + 1).alias(output_col)
    return join_summary(
        df, cumulative_counts.rows.select(*keys, score_col, rank), [*keys, score_col]
    )
