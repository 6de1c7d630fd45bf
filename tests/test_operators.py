"""Edge-case tests for generic operators, with size limits lowered to exercise large-input paths."""

import random
from itertools import product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import brute_force
from tests.support.compare import assert_rows, collect_rows
from tests.support.page_by_page import group_rows
from yardbook.operators.components import connected_components
from yardbook.operators.edit_distance import find_similar_pairs
from yardbook.operators.expand import repeat_rows
from yardbook.operators.joins import join_summary
from yardbook.operators.merge import merge_on_shared_columns
from yardbook.operators.neighbors import find_nearest_neighbors
from yardbook.operators.ordered import order_groups
from yardbook.operators.tiers import assign_tiers
from yardbook.runtime import MAX_GROUP_ROWS_SETTING, collect_small


def test_merge_matches_null_keys_and_joins_duplicates_many_to_many(spark):
    left_df = spark.createDataFrame(
        [("a", None, 1)] * 2 + [("b", "QB", 2)], "id string, pos string, x int"
    )
    right_df = spark.createDataFrame(
        [("a", None, 7)] * 3 + [("b", "qb", 8)], "id string, pos string, y int"
    )
    merged_df = merge_on_shared_columns(left_df, right_df)
    assert merged_df.columns == ["id", "pos", "x", "y"]
    assert_rows(
        merged_df,
        [("a", None, 1, 7)] * 6 + [("b", "QB", 2, None), ("b", "qb", None, 8)],
    )


@pytest.mark.parametrize(
    "shapes, limit",
    [
        (["kab", "kbc", "dck"], 100_000),
        (["kab", "kbc", "dck"], 30),
        (["ab", "bc", "cd"], 100_000),
    ],
    ids=["in groups", "with crowded groups", "no common column"],
)
def test_merge_matches_reference_outer_join(spark, set_conf, shapes, limit):
    set_conf({MAX_GROUP_ROWS_SETTING: str(limit)})
    rng = random.Random(4)
    values = {"k": [*[0] * 6, *range(12), None]}
    tables = [
        [
            {name: rng.choice(values.get(name, [1, 2, None])) for name in columns}
            for _ in range(25)
        ]
        for columns in shapes
    ]
    expected, output_columns = tables[0], list(shapes[0])
    for rows, columns in zip(tables[1:], shapes[1:]):
        join_keys = [name for name in columns if name in output_columns]
        sides = expected, rows
        left, right = (
            group_rows(side, lambda row: tuple(map(row.get, join_keys)))
            for side in sides
        )
        pair_groups = (
            product(left.get(key, [{}]), right.get(key, [{}]))
            for key in {*left, *right}
        )
        expected = [a | b for pairs in pair_groups for a, b in pairs]
        output_columns += [name for name in columns if name not in join_keys]
    dfs = [
        spark.createDataFrame(rows, ", ".join(f"{name} int" for name in columns))
        for rows, columns in zip(tables, shapes)
    ]
    assert_rows(merge_on_shared_columns(*dfs), expected, output_columns)


def test_merge_supports_dots_and_spaces_in_column_names(spark):
    left_df = spark.createDataFrame([(1, 2)], ["YD.1", "Pass Yd"])
    merged_df = merge_on_shared_columns(
        left_df, spark.createDataFrame([(3, 1)], ["TD.1", "YD.1"])
    )
    assert collect_rows(merged_df) == [{"YD.1": 1, "Pass Yd": 2, "TD.1": 3}]


def test_merge_raises_without_shared_columns(spark):
    with pytest.raises(ValueError, match="no column in common"):
        merge_on_shared_columns(spark.range(1), spark.range(1).toDF("other"))


def test_repeat_rows_partitions_large_counts_and_skips_null_or_nonpositive(
    spark, set_conf
):
    size_settings = [
        "advisoryPartitionSizeInBytes",
        "coalescePartitions.minPartitionSize",
    ]
    set_conf({f"spark.sql.adaptive.{setting}": "1k" for setting in size_settings})
    counts_df = spark.createDataFrame(
        [(None,), (-2,), (0,), (1,), (100,), (195_001,)], "n int"
    )
    repeated_df = repeat_rows(counts_df, F.col("n"), "at").withColumn(
        "task", F.spark_partition_id()
    )
    summary_df = repeated_df.groupBy("n").agg(
        F.count("*"), F.count_distinct("at"), F.max("at"), F.count_distinct("task") > 1
    )
    assert_rows(summary_df, [(n, n, n, n - 1, n > 100) for n in (1, 100, 195_001)])


def test_skew_join_applies_between_aggregations_on_join_key(spark, set_conf):
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    skewed_df = spark.range(60_000, numPartitions=8).withColumn(
        "key", F.greatest("id", F.lit(55_000))
    )
    joined_df = join_summary(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    aggregated_df = joined_df.groupBy("key", "id").sum("count")
    assert len(aggregated_df.collect()) == 60_000
    assert "skew=true" in aggregated_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("limit", [1, 70, 1000])
def test_ordered_windows_match_native_windows_at_any_block_size(spark, set_conf, limit):
    set_conf({MAX_GROUP_ROWS_SETTING: str(limit)})
    value = F.nullif(F.pmod(F.hash("id"), F.lit(9)), F.lit(0))
    df = spark.range(200).withColumns(
        {"key": F.greatest(F.col("id") % 40, F.lit(25)), "value": value}
    )
    order_by = [F.desc_nulls_first("value"), "id"]

    def build_window_columns(window):
        rolling_sum = F.sum("id").over(window.rowsBetween(-3, 2))
        return {"around": rolling_sum, "next": F.lead("id").over(window)}

    ordered_groups = order_groups(df, ["key"], order_by)
    actual = ordered_groups.with_nearby(3, build_window_columns).with_running_total(
        "sum", F.col("id")
    )
    native_window = Window.partitionBy("key").orderBy(*order_by)
    running_totals = {
        "place": F.row_number().over(native_window),
        "sum": F.sum("id").over(native_window),
    }
    assert (actual.block_rows is None) == (limit == 1000)
    assert_rows(
        actual.rows,
        collect_rows(
            df.withColumns(running_totals | build_window_columns(native_window))
        ),
    )


@pytest.mark.parametrize(
    "max_edits, max_bucket_texts", [(1, 500), (3, 500), (2, 3), (3, 12)]
)
def test_edit_distance_join_finds_all_pairs_within_threshold(
    spark, max_edits, max_bucket_texts
):
    rng = random.Random(max_edits)

    def generate_word_rows():
        short_words = {
            "".join(rng.choices("abé😀", k=rng.randrange(9))) for _ in range(70)
        }
        long_words = {
            "x" * 40 + "".join(rng.choices("ab", k=rng.randrange(6))) + "y" * 9
            for _ in range(20)
        }
        return [(rng.randrange(2), word) for word in sorted(short_words | long_words)]

    left = generate_word_rows()
    right = generate_word_rows()
    dfs = [
        spark.createDataFrame(rows, "key int, word string") for rows in (left, right)
    ]
    all_pairs = [
        (left_key, a, b, brute_force.edit_distance(a, b, max_edits))
        for (left_key, a), (right_key, b) in product(left, right)
        if left_key == right_key
    ]
    pairs_df = find_similar_pairs(*dfs, ["key"], "word", max_edits, max_bucket_texts)
    assert_rows(pairs_df, [pair for pair in all_pairs if pair[3] <= max_edits])


@pytest.mark.parametrize("limit", [10, 10_000])
def test_connected_components_on_chain_star_and_random_graphs(spark, set_conf, limit):
    set_conf({MAX_GROUP_ROWS_SETTING: str(limit)})
    rng = random.Random(1)
    graphs = {
        "chain": {(n, n + 1) for n in range(200)},
        "star": {(50, n) for n in range(40)},
        "scattered": {tuple(rng.sample(range(150), 2)) for _ in range(70)},
    }
    edges = [(name, a, b) for name, pairs in graphs.items() for a, b in pairs]
    labels_df = connected_components(
        spark.createDataFrame(edges, "g string, left int, right int"), ["g"]
    )
    components = group_rows(
        collect_rows(labels_df), lambda row: (row["g"], row["component"])
    )
    expected = [
        (name, sorted(nodes))
        for name, pairs in graphs.items()
        for nodes in brute_force.find_connected_components(
            set().union(*pairs), lambda a, b: {(a, b), (b, a)} & pairs
        )
    ]
    actual = [
        (name, sorted(row["node"] for row in rows))
        for (name, _), rows in components.items()
    ]
    assert sorted(actual) == sorted(expected)


def _assert_neighbors(spark, points, max_leaf_points):
    rows = [
        (n, group_id, float(x), float(y)) for n, (group_id, x, y) in enumerate(points)
    ]
    df = spark.createDataFrame(rows, "n int, family string, x double, y double")
    actual = collect_rows(
        find_nearest_neighbors(df, ["n"], ["x", "y"], "family", 3, max_leaf_points)
    )
    brute_force.assert_nearest_neighbors(
        [
            (row["n"], row["neighbor_no"], row["other"]["n"], row["distance"])
            for row in actual
        ],
        {n: (group_id, vector) for n, group_id, *vector in rows},
        k=3,
    )


def test_neighbors_are_exact_with_duplicates_clusters_and_outliers(spark):
    rng = random.Random(2)
    random_points = [
        (f"f{n % 90}", rng.gauss(0, 5), rng.randrange(6)) for n in range(300)
    ]
    duplicate_points = [(f"spot{n}", 1, 1) for n in range(40)] + [("copies", 2, 2)] * 40
    same_group_points = [
        ("cluster", 40 + rng.random(), rng.random()) for _ in range(60)
    ]
    _assert_neighbors(
        spark,
        [*random_points, *duplicate_points, *same_group_points, ("far", 1e12, -1e9)],
        25,
    )


def test_neighbor_search_handles_fewer_than_k_candidates(spark):
    _assert_neighbors(spark, [("a", 0, 0), ("a", 1, 0), ("b", 5, 5)], 1000)


def test_tiers_of_large_groups_are_nearly_optimal_despite_outliers(spark):
    rng = random.Random(3)
    groups = {
        "bell": [round(rng.gauss(12, 5), 3) for _ in range(1500)],
        "outliers": [round(rng.random() * 30, 3) for _ in range(1500)] + [900.0, 1e6],
        "far apart": [base + rng.random() for base in (0, 1000) for _ in range(600)],
        "absurd": [1.0, 1.1, 5.0, 5.2, 9.0, 9.1, 20.0, 20.3, 1e12],
        "few": [1.0, 1.0, -2.0],
        "equal": [4.0] * 9,
    }
    df = spark.createDataFrame(
        [(g, v) for g, values in groups.items() for v in values], ["g", "v"]
    )
    tiered_groups = group_rows(
        collect_rows(assign_tiers(df, ["g"], "v", 5)), lambda row: row["g"]
    )
    assert {name: len(group) for name, group in tiered_groups.items()} == {
        g: len(v) for g, v in groups.items()
    }
    for group in tiered_groups.values():
        brute_force.assert_near_optimal_tiers(group, "v", tolerance=0.001)
        means = {row["tier_mean"] for row in group}
        assert all(
            row["tier_mean"] == min(means, key=lambda m: abs(m - row["v"]))
            for row in group
        )


def test_collect_small_raises_when_row_limit_is_exceeded(spark):
    assert len(collect_small(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 3 rows"):
        collect_small(spark.range(4), 3, "rows")
