"""Build a single template for a host whose pages were aligned in separate cohorts.

Each cohort reports the outline of its slots and digests of the article content in them. Outlines
are aligned like pages and merged hierarchically in small groups to match slots across cohorts.
The rules of :class:`wrapper.Slot` are then applied to counts aggregated over the whole host.
"""

import json
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from yardbook.llm.page_tree import Node
from yardbook.llm.wrapper import (
    CONSTANT_SHARE,
    FIELD_MIN_VALUES,
    BOILERPLATE_MIN_VALUES,
    BOILERPLATE_SHARE,
)
from yardbook.llm.wrapper import Slot, Wrapper, get_entries, get_field_prefix, is_signed
from yardbook.operators.joins import join_summary
from yardbook.runtime import materialize_table

_DIGEST = pa.int64()
_LEAF = pa.struct(
    {
        "place": pa.int32(),
        "value": _DIGEST,
        "blocks": pa.list_(_DIGEST),
        "opening": _DIGEST,
    }
)
_SLOT = pa.struct(
    {
        "several": pa.bool_(),
        "signed": pa.bool_(),
        "prose": pa.int64(),
        "nodes": pa.int64(),
    }
)
_PAGE = pa.struct({"article": _DIGEST, "leaves": pa.list_(_LEAF)})
_REPORT = pa.schema(
    {
        "host": pa.string(),
        "cohort": pa.int64(),
        "outline": pa.string(),
        "slots": pa.list_(_SLOT),
        "pages": pa.list_(_PAGE),
    }
)
_MEMBER = pa.struct({"outline": pa.string(), "places": pa.list_(pa.int32())})
_MERGED = pa.schema(
    {
        "host": pa.string(),
        "is_whole": pa.bool_(),
        "outline": pa.string(),
        "members": pa.list_(_MEMBER),
    }
)
REPORT_SCHEMA = from_arrow_schema(_REPORT)


@dataclass(eq=False)
class HostSlotStats:
    """Slot statistics over all pages of a host, usable in place of a :class:`wrapper.Slot`.

    ``usual_prose`` is the mean prose score of the slot's nodes, used to select the article slot.
    """

    is_field: bool
    is_thread: bool
    constants: set[int]
    stock_blocks: set[int]
    usual_prose: float

    def varying_blocks(self, node: Node) -> list[str]:
        """Return a leaf's text blocks with template boilerplate removed."""
        if self.constants and _digest(*node.blocks) in self.constants:
            return []
        return [
            block for block in node.blocks if _digest(block) not in self.stock_blocks
        ]


def build_cohort_report(
    host: str,
    cohort: int,
    wrapper: Wrapper,
    articles: dict[Node, str],
    prose_scores: dict[Slot, list[float]],
) -> pa.Table:
    """Summarize a cohort's pages in one row. Slots are identified by ``place``, their outline index.

    ``prose`` is stored in integer thousandths so that its sum is independent of cohort order.
    """
    slot_to_idx = {slot: idx for idx, slot in enumerate(wrapper.root.walk())}
    slot_stats = [{"several": False, "signed": True} for _ in slot_to_idx]
    for slot, scores in prose_scores.items():
        slot_stats[slot_to_idx[slot]] |= {
            "prose": round(1000 * sum(scores)),
            "nodes": len(scores),
        }
    pages = []
    for page, article in articles.items():
        leaves = []
        for node in page.walk():
            idx, entries = slot_to_idx[wrapper.slot_of[node]], get_entries(node)
            slot_stats[idx]["several"] |= len(entries) > 1
            slot_stats[idx]["signed"] = slot_stats[idx]["signed"] and all(
                map(is_signed, entries)
            )
            if node.blocks:
                blocks = sorted(set(map(_digest, node.blocks)))
                prefix = get_field_prefix(node)
                leaves.append(
                    (idx, _digest(*node.blocks), blocks, prefix and _digest(prefix))
                )
        pages.append((_digest(article), leaves))
    outline = json.dumps(_build_outline(wrapper.root, _common_first_block))
    return _single_row_table(_REPORT, host, cohort, outline, slot_stats, pages)


def align_outlines(outlines: DataFrame, outlines_per_task: int) -> DataFrame:
    """Return each distinct ``host`` and ``outline`` with the host-wide ``ids`` of its slots.

    Each task merges about ``outlines_per_task`` outlines (at least two) into one. If a host spans
    several tasks, their outputs are aligned recursively, so no task gets all of a large host's outlines.
    """
    outlines = outlines.select("host", "outline").distinct()
    group_counts = outlines.groupBy("host").agg(
        F.ceil(F.count("*") / max(outlines_per_task, 2)).alias("groups")
    )
    group = F.pmod(F.xxhash64("outline"), F.col("groups"))
    bucketed = join_summary(outlines, group_counts, ["host"]).withColumn("group", group)
    merged = materialize_table(
        bucketed.groupBy("host", "group").applyInArrow(
            _merge_outlines, from_arrow_schema(_MERGED)
        )
    )

    def explode_members(
        groups: DataFrame, get_slot_id: Callable[[Column], Column]
    ) -> DataFrame:
        members = groups.drop("outline").select("*", F.inline("members"))
        return members.select(
            "host", "outline", F.transform("places", get_slot_id).alias("ids")
        )

    aligned = explode_members(
        merged.where("is_whole"), lambda idx: F.xxhash64("host", idx)
    )
    partial = merged.where("NOT is_whole")
    if partial.isEmpty():
        return aligned
    partial = join_summary(
        partial, align_outlines(partial, outlines_per_task), ["host", "outline"]
    )
    return materialize_table(
        aligned.union(explode_members(partial, lambda idx: F.get("ids", idx)))
    )


def aggregate_slot_stats(reports: DataFrame, outlines_at_once: int) -> DataFrame:
    """Compute the :class:`HostSlotStats` fields for each ``host``, ``cohort`` and ``place``.

    Articles are deduplicated within and across cohorts. Each cohort receives only the constants
    that occur in its own pages, so no task needs all the constants of a host.
    """
    reports = materialize_table(reports)
    reports = join_summary(
        reports, align_outlines(reports, outlines_at_once), ["host", "outline"]
    )

    slot = F.get("ids", "place").alias("slot")
    cohort_slots = reports.select(
        "host", "cohort", "ids", F.posexplode("slots").alias("place", "own")
    )
    cohort_slots = cohort_slots.select("host", "cohort", "place", slot, "own.*")
    leaves = reports.select("cohort", "ids", F.inline("pages")).select(
        "*", F.inline("leaves")
    )
    leaves = leaves.select("cohort", slot, "article", "value", "blocks", "opening")

    content = F.min(F.struct("value", "blocks", "opening")).alias("content")
    value_counts = (
        leaves.groupBy("slot", "article")
        .agg(content)
        .groupBy("slot", "content")
        .count()
    )
    value_counts = materialize_table(value_counts.select("slot", "content.*", "count"))
    value_stats = materialize_table(_summarize_slot_values(value_counts))

    constants = join_summary(
        value_counts.where("count > 1"), value_stats.where("is_constant"), ["slot"]
    )
    cohort_constants = leaves.select("cohort", "slot", "value").distinct()
    cohort_constants = join_summary(
        cohort_constants, constants.select("slot", "value"), ["slot", "value"]
    )
    cohort_constants = cohort_constants.groupBy("slot", "cohort").agg(
        F.collect_list("value").alias("constants")
    )

    block_counts = value_counts.select("slot", F.explode("blocks").alias("block"))
    block_counts = join_summary(
        block_counts.groupBy("slot", "block").count(), value_stats, ["slot"]
    )
    count = F.col("count")
    boilerplate = block_counts.where(
        (count >= BOILERPLATE_MIN_VALUES)
        & (count >= BOILERPLATE_SHARE * F.col("values"))
    )
    boilerplate = boilerplate.groupBy("slot").agg(
        F.collect_list("block").alias("stock_blocks")
    )

    node_stats = cohort_slots.groupBy("slot").agg(
        (F.max("several") & F.min("signed")).alias("is_thread"),
        (F.sum("prose") / F.sum("nodes")).alias("usual_prose"),
    )
    for summary in (node_stats, value_stats.select("slot", "is_field"), boilerplate):
        cohort_slots = join_summary(cohort_slots, summary, ["slot"], "left")
    return cohort_slots.join(cohort_constants, ["slot", "cohort"], "left").drop(
        "slot", *_SLOT.names
    )


def map_nodes_to_slots(
    wrapper: Wrapper, slot_stats: pa.Table
) -> dict[Node, HostSlotStats]:
    """Map each node to its slot's statistics, given its cohort's rows from :func:`aggregate_slot_stats`."""
    slots = list(wrapper.root.walk())
    stats_by_slot = {
        slots[row["place"]]: HostSlotStats(
            bool(row["is_field"]),
            row["is_thread"],
            set(row["constants"] or ()),
            set(row["stock_blocks"] or ()),
            row["usual_prose"] or 0,
        )
        for row in slot_stats.to_pylist()
    }
    return {node: stats_by_slot[slot] for node, slot in wrapper.slot_of.items()}


def _summarize_slot_values(value_counts: DataFrame) -> DataFrame:
    """Count each slot's distinct ``values`` and flag whether it is constant or a field."""
    count, num_distinct = F.col("count"), F.count("*")
    num_recurring = F.sum(F.when(count > 1, count).otherwise(0))
    has_common_prefix = (F.count("opening") == num_distinct) & (
        F.min("opening") == F.max("opening")
    )
    return value_counts.groupBy("slot").agg(
        num_distinct.alias("values"),
        (num_recurring > CONSTANT_SHARE * F.sum(count)).alias("is_constant"),
        (has_common_prefix & (num_distinct >= FIELD_MIN_VALUES)).alias("is_field"),
    )


def _build_outline(slot: Slot, get_first_block: Callable[[Slot], list[str]]) -> list:
    """Return a slot's tag, names, common first block (if any) and child outlines as a nested list."""
    children = [_build_outline(child, get_first_block) for child in slot.children]
    return [slot.tag, sorted(slot.names), get_first_block(slot), children]


def _common_first_block(slot: Slot) -> list[str]:
    first_block_counts = Counter(
        node.blocks[0] for node in slot.nodes.values() if node.blocks
    )
    threshold = max(1, len(slot.nodes) / 2)
    return [
        str(_digest(block))
        for block, count in first_block_counts.items()
        if count > threshold
    ]


def _outline_to_tree(outline: list) -> Node:
    tag, names, blocks, children = outline
    return Node(
        tag, frozenset(names), [_outline_to_tree(child) for child in children], blocks
    )


def _merge_outlines(group: pa.Table) -> pa.Table:
    """Merge a group's outlines into one, recording each member's merged slot indices in ``places``."""
    wrapper = Wrapper()
    trees = {
        member: _outline_to_tree(json.loads(member))
        for member in sorted(group["outline"].to_pylist())
    }
    for tree in trees.values():
        wrapper.add(tree, article=None)
    slot_to_idx = {slot: idx for idx, slot in enumerate(wrapper.root.walk())}
    members = [
        (member, [slot_to_idx[wrapper.slot_of[node]] for node in tree.walk()])
        for member, tree in trees.items()
    ]
    outline = json.dumps(
        _build_outline(wrapper.root, lambda slot: slot.nodes[None].blocks)
    )
    is_fully_merged = group["groups"][0].as_py() == 1
    return _single_row_table(
        _MERGED, group["host"][0].as_py(), is_fully_merged, outline, members
    )


def _single_row_table(schema: pa.Schema, *values: object) -> pa.Table:
    return pa.table(
        {name: [value] for name, value in zip(schema.names, values)}, schema=schema
    )


def _digest(*blocks: str) -> int:
    return xxhash.xxh3_64_intdigest("\n".join(blocks).encode()) - (1 << 63)
