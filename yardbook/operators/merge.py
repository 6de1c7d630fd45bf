"""Natural full outer join of multiple tables in a single shuffle.

A full outer join has unknown output partitioning, so chaining them causes a shuffle at every step.
However, rows can only match if they are equal on the columns common to all tables. The tables are
therefore unioned and grouped by those columns once, and the whole chain runs within each group.
"""

from functools import reduce
from operator import and_, mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardbook.operators.expand import repeat_rows
from yardbook.operators.joins import join_summary
from yardbook.runtime import (
    materialize_with_metrics,
    materialize,
    materialize_table,
    max_group_rows,
)


def merge_on_shared_columns(*tables: DataFrame) -> DataFrame:
    """Full outer join the tables from left to right on all columns shared by both sides.

    Matching is null-safe, and ``m`` and ``n`` rows with equal keys produce ``m * n`` rows. Group
    sizes are checked first using a hash of the key. Groups that could produce too many rows for one
    task fall back to regular joins, as do all rows if no column is common to all tables.
    """
    # Page labels such as ``YD.1`` are not valid column references, so use temporary aliases.
    labels = list(dict.fromkeys(label for table in tables for label in table.columns))
    aliases = [f"c{i}" for i in range(len(labels))]
    aliased_tables = [
        table.toDF(*(aliases[labels.index(label)] for label in table.columns))
        for table in tables
    ]
    keys_per_step = _get_join_keys_per_step(aliased_tables)
    common_keys = [
        name
        for name in aliases
        if all(name in join_keys for join_keys in keys_per_step)
    ]
    if not common_keys:
        return (
            _merge_by_joins(aliased_tables, keys_per_step)
            .select(*aliases)
            .toDF(*labels)
        )

    tagged_tables = [
        table.withColumn("_table", F.lit(i)) for i, table in enumerate(aliased_tables)
    ]
    unioned = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged_tables
    )
    hashed = unioned.withColumn("_group", F.xxhash64(*common_keys))
    oversized_groups, metrics = materialize_with_metrics(
        _find_oversized_groups(hashed, len(aliased_tables)),
        materialize_table,
        groups=F.count("*"),
    )
    if not metrics["groups"]:
        return (
            _merge_in_groups(unioned, common_keys, keys_per_step)
            .select(*aliases)
            .toDF(*labels)
        )

    regular_rows, skewed_rows = (
        join_summary(hashed, oversized_groups, ["_group"], how)
        for how in ("anti", "semi")
    )
    skewed_tables = [
        skewed_rows.filter(F.col("_table") == i).select(*table.columns)
        for i, table in enumerate(aliased_tables)
    ]
    merged = _merge_in_groups(regular_rows.drop("_group"), common_keys, keys_per_step)
    return (
        merged.unionByName(_merge_by_joins(skewed_tables, keys_per_step))
        .select(*aliases)
        .toDF(*labels)
    )


def _get_join_keys_per_step(tables: list[DataFrame]) -> list[list[str]]:
    keys_per_step = []
    seen_cols = set(tables[0].columns)
    for table in tables[1:]:
        keys_per_step.append([name for name in table.columns if name in seen_cols])
        seen_cols.update(table.columns)
    if not all(keys_per_step):
        raise ValueError("The tables to merge have no column in common.")
    return keys_per_step


def _find_oversized_groups(hashed: DataFrame, table_count: int) -> DataFrame:
    """Return the groups whose merged output could exceed the row limit.

    Each merged row uses at most one row per table, which gives an upper bound on the output size.
    """
    choice_counts = (F.count_if(F.col("_table") == i) + 1.0 for i in range(table_count))
    size_bounds = hashed.groupBy("_group").agg(
        (reduce(mul, choice_counts) - 1).alias("_most")
    )
    return size_bounds.filter(
        F.col("_most") > max_group_rows(hashed.sparkSession)
    ).select("_group")


def _merge_in_groups(
    unioned: DataFrame, common_keys: list[str], keys_per_step: list[list[str]]
) -> DataFrame:
    payload_cols = [name for name in unioned.columns if name not in common_keys]
    row_arrays = [
        F.collect_list(F.when(F.col("_table") == i, F.struct(*payload_cols))).alias(
            f"_rows{i}"
        )
        for i in range(len(keys_per_step) + 1)
    ]
    groups = (
        unioned.groupBy(*common_keys)
        .agg(*row_arrays)
        .withColumnRenamed("_rows0", "_merged")
    )
    for i, join_keys in enumerate(keys_per_step, 1):
        remaining_keys = [name for name in join_keys if name not in common_keys]
        merged = _merge_lists(
            F.col("_merged"), F.col(f"_rows{i}"), remaining_keys, payload_cols
        )
        groups = groups.withColumn("_merged", merged)
    return groups.select(*common_keys, F.inline_outer("_merged")).drop("_table")


def _merge_lists(
    left: Column, right: Column, keys: list[str], fields: list[str]
) -> Column:
    """Full outer join two struct arrays. Both have all ``fields``, null where a table lacks one."""

    def find_matches(row: Column, candidates: Column) -> Column:
        def keys_match(other: Column) -> Column:
            return reduce(and_, (row[key].eqNullSafe(other[key]) for key in keys))

        return F.filter(candidates, keys_match) if keys else candidates

    def join_row(row: Column) -> Column:
        def coalesce_fields(other: Column) -> Column:
            return F.struct(
                *(F.coalesce(row[name], other[name]).alias(name) for name in fields)
            )

        return F.transform(find_matches(row, right), coalesce_fields)

    def find_unmatched(rows: Column, candidates: Column) -> Column:
        return F.filter(rows, lambda row: F.size(find_matches(row, candidates)) == 0)

    matched = F.flatten(F.transform(left, join_row))
    return F.concat(matched, find_unmatched(left, right), find_unmatched(right, left))


def _merge_by_joins(
    tables: list[DataFrame], keys_per_step: list[list[str]]
) -> DataFrame:
    """Join deduplicated rows carrying a count, then expand the duplicates across many tasks."""
    merged, *remaining = (table.groupBy(*table.columns).count() for table in tables)
    for right, join_keys in zip(remaining, keys_per_step):
        right_aliases = {name: f"_right_{name}" for name in [*join_keys, "count"]}
        join_conditions = [
            F.col(name).eqNullSafe(F.col(right_aliases[name])) for name in join_keys
        ]
        merged_cols = {
            name: F.coalesce(name, right_aliases[name]) for name in join_keys
        }
        merged_cols["count"] = F.coalesce("count", F.lit(1)) * F.coalesce(
            right_aliases["count"], F.lit(1)
        )
        joined = merged.join(
            right.withColumnsRenamed(right_aliases), join_conditions, "full"
        )
        merged = joined.withColumns(merged_cols).drop(*right_aliases.values())
    return repeat_rows(materialize(merged), F.col("count"), "_copy").drop(
        "count", "_copy"
    )
