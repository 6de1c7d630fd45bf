"""Cluster near-duplicate candidates by exact similarity without enumerating candidate pairs.

Candidates that share a bucket are compared on their full text in tiles of bounded size, and each
tile emits only enough edges to connect its matches. The first pass is linear: a tile is a block of
likely similar texts plus the leader of each of their buckets. This resolves duplicate groups of any
size. The second pass makes the result exact by comparing blocks wherever a bucket still spans
multiple components. Its cost is quadratic only in texts that are similar but not duplicates.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardbook.llm.ragged import mix64, concat_ranges
from yardbook.llm.words import Bags, Words
from yardbook.operators.components import connected_components
from yardbook.operators.joins import join_summary
from yardbook.runtime import materialize

BLOCK_WEIGHT = 200_000
_TEXT_WEIGHT = 100
_BLOCKS_PER_LIST = 1024


def link_candidates(
    members: DataFrame,
    texts: DataFrame,
    shingle_size: int,
    threshold: float,
    block_weight: int,
) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that has a near duplicate.

    ``members`` has ``bucket``, ``node`` and the node's ``weight``; ``texts`` has ``node`` and
    ``text``.
    """

    def find_edges(assignments: DataFrame) -> DataFrame:
        def find_tile_edges(tile: pa.Table) -> pa.Table:
            bags = Words.folded(tile["text"].combine_chunks()).shingles(shingle_size)
            nodes = tile["node"].to_numpy()
            roots = find_component_roots(bags, threshold)
            is_non_root = roots != np.arange(len(roots))
            return pa.table(
                {"left": nodes[is_non_root], "right": nodes[roots[is_non_root]]}
            )

        tiles = join_summary(
            assignments.select("tile", "node").distinct(), texts, ["node"]
        )
        return materialize(
            tiles.groupBy("tile").applyInArrow(
                find_tile_edges, "left bigint, right bigint"
            )
        )

    members = materialize(_assign_blocks(members, block_weight))
    edges = find_edges(_assign_leader_tiles(members))
    clustered = join_summary(members, _find_components(edges), ["node"], "left")
    clustered = materialize(
        clustered.withColumn("component", F.coalesce("component", "node"))
    )
    return _find_components(
        edges.unionByName(find_edges(_assign_cross_class_tiles(clustered)))
    )


def find_component_roots(bags: Bags, threshold: float) -> np.ndarray:
    """Return the lowest index in each bag's component, linking at similarity >= ``threshold``."""
    # Numbering each occurrence of an element reduces weighted Jaccard to set Jaccard.
    text_ids = np.repeat(bags.text, bags.weight)
    totals = bags.totals()
    hashes = mix64(
        np.repeat(bags.element, bags.weight)
        + concat_ranges(0, bags.weight).view(np.uint64)
    )
    codes = pa.array(hashes).dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(codes)[codes] > 1
    # Prune sets that have too few shared elements to reach the threshold.
    unvisited = (
        np.bincount(text_ids[is_shared], minlength=bags.size) / np.maximum(totals, 1)
        >= threshold
    )
    text_ids, codes = (
        text_ids[is_shared & unvisited[text_ids]],
        codes[is_shared & unvisited[text_ids]],
    )
    codes_by_text = np.split(codes, np.searchsorted(text_ids, np.arange(1, bags.size)))

    roots = np.arange(bags.size)
    marked_by = np.full(len(hashes), -1)
    for start in np.flatnonzero(unvisited):
        frontier = [start] if unvisited[start] else []
        unvisited[start] = False
        while frontier and unvisited.any():
            current = frontier.pop()
            marked_by[codes_by_text[current]] = current
            overlap = np.bincount(
                text_ids[marked_by[codes] == current], minlength=bags.size
            )
            is_match = unvisited & (
                overlap / (totals + totals[current] - overlap) >= threshold
            )
            if is_match.any():
                roots[is_match], unvisited[is_match] = start, False
                frontier += np.flatnonzero(is_match).tolist()
                text_ids, codes = (
                    text_ids[unvisited[text_ids]],
                    codes[unvisited[text_ids]],
                )
    return roots


def _assign_blocks(members: DataFrame, block_weight: int) -> DataFrame:
    """Add each bucket's ``leader`` and each node's ``block``, dropping singleton buckets."""
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.count("*").alias("n")
    )
    with_leader = join_summary(
        members, buckets.filter(F.col("n") > 1).drop("n"), ["bucket"]
    )
    nodes = with_leader.groupBy("node", "weight").agg(
        F.min("leader").alias("home"),
        F.collect_list(F.struct("bucket", "leader")).alias("buckets"),
    )
    n_parts = F.ceil(F.sum(F.col("weight") + _TEXT_WEIGHT) / block_weight).alias(
        "parts"
    )
    nodes = materialize(nodes)
    nodes = join_summary(nodes, nodes.groupBy("home").agg(n_parts), ["home"])
    block = F.struct("home", F.pmod(F.xxhash64("node"), "parts").alias("part"))
    return nodes.select("node", block.alias("block"), F.inline("buckets"))


def _assign_leader_tiles(members: DataFrame) -> DataFrame:
    tiled = members.withColumn("tile", F.xxhash64("block"))
    return tiled.unionByName(tiled.withColumn("node", F.col("leader")))


def _assign_cross_class_tiles(members: DataFrame) -> DataFrame:
    """Assign two nodes to a common tile if they share a bucket but neither block nor component.

    At least one node of such a pair is outside its bucket's largest component and is flagged
    ``stray``. All members are therefore paired with the blocks that contain flagged nodes, and only
    flagged nodes are paired with the other blocks.
    """
    component_sizes = members.groupBy("bucket", "component").count().groupBy("bucket")
    largest = F.max(F.struct("count", "component"))["component"].alias("largest")
    mixed_buckets = component_sizes.agg(largest, F.count("*").alias("classes")).filter(
        F.col("classes") > 1
    )
    members = join_summary(members, mixed_buckets, ["bucket"])
    members = materialize(
        members.withColumn("stray", F.col("component") != F.col("largest"))
    )

    blocks = members.groupBy("bucket", "block").agg(F.max("stray").alias("has_strays"))
    list_no = F.floor(F.col("block.part") / _BLOCKS_PER_LIST).alias("list_no")
    block_lists = blocks.groupBy("bucket", "has_strays", list_no)
    block_lists = block_lists.agg(F.collect_list(F.xxhash64("block")).alias("others"))
    pairs = join_summary(members, block_lists, ["bucket"]).filter("stray OR has_strays")
    # Deduplicate, since a node can be paired with the same block through many buckets.
    other_blocks = F.array_distinct(F.flatten(F.collect_list("others"))).alias("others")
    pairs = pairs.groupBy("node", "list_no", F.xxhash64("block").alias("own")).agg(
        other_blocks
    )
    pairs = pairs.withColumn("other", F.explode("others")).filter("own != other")
    return pairs.withColumn("tile", F.col("own").bitwiseXOR(F.col("other")))


def _find_components(edges: DataFrame) -> DataFrame:
    return connected_components(edges.withColumn("graph", F.lit(0)), ["graph"]).drop(
        "graph"
    )
