"""Exact k-nearest-neighbor search in low dimensions, without comparing all pairs.

Space is recursively partitioned into boxes until each leaf holds few points. Each point is first
compared with its own leaf to bound the search radius, and then only with the leaves within that
radius. Each level of boxes is a DataFrame. Levels with few boxes are broadcast, since each box
would be a hot key; larger levels use a shuffle join.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from yardbook.operators.joins import join_summary
from yardbook.runtime import materialize

MAX_LEAF_POINTS = 4_000
# A box's ID encodes its path from the root: the side taken at each split.
_ROOT_BOX = ""
_MAX_BROADCAST_BOXES = 50_000
_PROBES_PER_SEARCH = 20_000
_SEARCHES_PER_TASK = 16
_PROBES_PER_STEP = 32
# Spark and NumPy may round a squared distance differently, so borderline boxes are searched too.
_TOLERANCE_FACTOR = 1 + 1e-9


def find_nearest_neighbors(
    items: DataFrame,
    id_cols: list[str],
    dims: list[str],
    family: str,
    k: int,
    max_leaf_points: int = MAX_LEAF_POINTS,
) -> DataFrame:
    """Find each item's ``k`` nearest neighbors with a different value in the ``family`` column.

    Returns the ``id_cols``, a 1-based ``neighbor_no``, the neighbor's IDs as the struct ``other``,
    and the Euclidean ``distance`` over ``dims``. Input values must not be null.
    """
    items = materialize(items).select(F.struct(*id_cols).alias("id"), family, *dims)
    # Cap items with identical coordinates, keeping enough to give any family k neighbors.
    points = _top_n_per_key(
        _top_n_per_key(items, [*dims, family], ["id"], k), dims, ["id"], 2 * k
    ).drop("place")
    points, levels = _partition_space(
        points, dims, family, k, max(max_leaf_points, 2 * k)
    )
    leaf_assignments = points.select(*dims, "box", "reach").distinct()
    initial_probes = join_summary(
        items.select(*dims, family).distinct(), leaf_assignments, dims
    )
    search = partial(_search_boxes, points=points, dims=dims, family=family, k=k)
    own_leaf_results = materialize(
        search(initial_probes).withColumns(
            {"home": F.col("box"), "box": F.lit(_ROOT_BOX)}
        )
    )

    probes = own_leaf_results.drop("found")
    for boxes in levels:
        is_within_radius = (
            _squared_distance_to_box(dims) <= F.col("reach") * _TOLERANCE_FACTOR
        )
        children = join_summary(
            probes.withColumnRenamed("box", "parent"), boxes, ["parent"]
        )
        probes = children.filter(is_within_radius).select(*probes.columns)
    other_leaf_results = search(
        materialize(probes.filter(F.col("box") != F.col("home")).drop("home"))
    )

    candidates = (
        own_leaf_results.drop("home")
        .unionByName(other_leaf_results)
        .select(*dims, family, F.inline("found"))
    )
    nearest = _top_n_per_key(candidates, [*dims, family], ["squared", "other"], k)
    return join_summary(items, nearest, [*dims, family]).select(
        "id.*",
        F.col("place").alias("neighbor_no"),
        "other",
        F.sqrt("squared").alias("distance"),
    )


def _top_n_per_key(
    df: DataFrame, keys: list[str], order: list[str], n: int
) -> DataFrame:
    """Keep the first ``n`` rows per key. Spark also limits before the shuffle, so skew is safe."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def _squared_distance_to_box(dims: list[str]) -> Column:
    axis_distances = [
        F.greatest(
            F.col(f"low_{dim}") - F.col(dim),
            F.col(dim) - F.col(f"high_{dim}"),
            F.lit(0.0),
        )
        for dim in dims
    ]
    return sum(distance * distance for distance in axis_distances)


def _partition_space(
    points: DataFrame, dims: list[str], family: str, k: int, max_leaf_points: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Assign each point a leaf ``box`` and a squared radius ``reach`` covering at least k neighbors.

    Also returns the boxes of each level below the root. An oversized box is split at the mean of
    each high-variance dimension; any other box carries over to the next level as a single child.
    """
    agg_funcs = {"low": F.min, "high": F.max, "mean": F.avg, "spread": F.stddev_pop}
    agg_exprs = [
        func(dim).alias(f"{name}_{dim}")
        for name, func in agg_funcs.items()
        for dim in dims
    ]
    min_family_count = F.expr(
        f"bit_count(bit_or(shiftleft(1L, pmod(hash(`{family}`), 64))))"
    )
    is_oversized = F.col("population") > max_leaf_points
    max_stddev = F.array_max(F.array(*(f"spread_{dim}" for dim in dims)))
    sq_diagonal = (
        sum((F.col(f"high_{dim}") - F.col(f"low_{dim}")) ** 2 for dim in dims)
        * _TOLERANCE_FACTOR
    )

    def get_split_side(dim: str) -> Column:
        value = F.col(dim)
        low = F.col(f"low_{dim}")
        high = F.col(f"high_{dim}")
        # Always separate the min from the max, even if the mean rounds to one of them.
        is_upper = (value > low) & (value >= F.least(F.col(f"mean_{dim}"), high))
        return F.when(
            is_oversized & (F.col(f"spread_{dim}") * 2 >= max_stddev) & is_upper, "1"
        ).otherwise("0")

    root_cols = {
        "parent": F.lit(_ROOT_BOX),
        "box": F.lit(_ROOT_BOX),
        "reach": F.lit(float("inf")),
    }
    points = materialize(points.withColumns(root_cols))
    levels = []
    while True:
        boxes = points.groupBy("parent", "box").agg(
            F.count("*").alias("population"),
            min_family_count.alias("families"),
            *agg_exprs,
        )
        boxes = materialize(boxes)
        box_count, any_oversized = boxes.agg(
            F.count("*"), F.bool_or(is_oversized)
        ).first()
        levels.append(_broadcast_if_small(boxes, box_count))
        if not any_oversized:
            return points, levels[1:]
        child_cols = {
            "parent": F.col("box"),
            "box": F.concat("box", *map(get_split_side, dims)),
            "reach": F.when(F.col("families") > k, sq_diagonal).otherwise(
                F.col("reach")
            ),
        }
        points_with_stats = join_summary(
            points.drop("parent"), levels[-1].drop("parent"), ["box"]
        )
        points = materialize(
            points_with_stats.withColumns(child_cols).select(*points.columns)
        )


def _broadcast_if_small(boxes: DataFrame, box_count: int) -> DataFrame:
    return F.broadcast(boxes) if box_count <= _MAX_BROADCAST_BOXES else boxes


def _search_boxes(
    probes: DataFrame, points: DataFrame, dims: list[str], family: str, k: int
) -> DataFrame:
    """Search each probe's ``box``, adding candidate neighbors as ``found`` and shrinking ``reach``."""
    salt_counts = probes.groupBy("box").agg(
        F.ceil(F.count("*") / _PROBES_PER_SEARCH).alias("shares")
    )
    salt_counts = materialize(salt_counts)
    box_count, search_count = salt_counts.agg(
        F.count("*"), F.zeroifnull(F.sum("shares"))
    ).first()
    salt_counts = _broadcast_if_small(salt_counts, box_count)
    # Searches cost far more than their input size suggests, so size partitions by search count.
    num_partitions = max(
        search_count // _SEARCHES_PER_TASK,
        probes.sparkSession.sparkContext.defaultParallelism,
    )
    salt = F.pmod(F.xxhash64(*dims, family), F.col("shares")).alias("share")
    salted_probes = join_summary(probes, salt_counts, ["box"]).select(
        "box", salt, *dims, family, "reach"
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share")
    replicated_points = join_summary(points, salt_counts, ["box"]).select(
        "box", all_salts, *dims, family, "id"
    )
    found_type = f"array<struct<squared double, other {points.schema['id'].dataType.simpleString()}>>"
    schema = salted_probes.withColumn("found", F.lit(None).cast(found_type)).schema

    def search_leaf(leaf_probes: pa.Table, leaf_points: pa.Table) -> pa.Table:
        return _search_leaf(leaf_probes, leaf_points, dims, family, k)

    def group_by_leaf(df: DataFrame) -> GroupedData:
        # Re-alias the columns to avoid ambiguous references, since both sides share a lineage.
        return (
            df.toDF(*df.columns)
            .repartition(num_partitions, "box", "share")
            .groupBy("box", "share")
        )

    return (
        group_by_leaf(salted_probes)
        .cogroup(group_by_leaf(replicated_points))
        .applyInArrow(search_leaf, schema)
        .drop("share")
    )


def _search_leaf(
    probes: pa.Table, points: pa.Table, dims: list[str], family: str, k: int
) -> pa.Table:
    families = pa.chunked_array(
        probes[family].chunks + points[family].chunks
    ).combine_chunks()
    probe_families, point_families = np.split(
        families.dictionary_encode().indices.to_numpy(), [len(probes)]
    )
    coordinates = [(probes[dim].to_numpy(), points[dim].to_numpy()) for dim in dims]
    sq_radii = probes["reach"].to_numpy().copy()
    match_counts = [[0]]
    match_sq_distances = []
    match_indices = []
    for start in range(0, len(probes), _PROBES_PER_STEP):
        batch = slice(start, start + _PROBES_PER_STEP)
        sq_distances = sum(
            np.subtract.outer(probe_coords[batch], point_coords) ** 2
            for probe_coords, point_coords in coordinates
        )
        is_eligible = probe_families[batch, None] != point_families
        if len(points) >= k:
            kth_sq_distance = np.partition(
                np.where(is_eligible, sq_distances, np.inf), k - 1
            )[:, k - 1]
            sq_radii[batch] = np.minimum(sq_radii[batch], kth_sq_distance)
        is_match = is_eligible & (sq_distances <= sq_radii[batch, None])
        match_counts.append(is_match.sum(axis=1))
        match_sq_distances.append(sq_distances[is_match])
        match_indices.append(is_match.nonzero()[1])
    matches = pa.StructArray.from_arrays(
        [
            np.concatenate(match_sq_distances),
            points["id"].combine_chunks().take(np.concatenate(match_indices)),
        ],
        ["squared", "other"],
    )
    matches_per_probe = pa.ListArray.from_arrays(
        np.concatenate(match_counts).cumsum(dtype=np.int32), matches
    )
    return (
        probes.drop_columns("reach")
        .append_column("reach", [sq_radii])
        .append_column("found", matches_per_probe)
    )
