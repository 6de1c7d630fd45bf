"""Tests for single-pass and hierarchical alignment of a host's cohort outlines."""

import json
from itertools import combinations

import pytest

from yardbook.llm.host_template import align_outlines

CONTAINER_TAGS = ["nav", "aside", "figure", "form", "footer"]


def make_outline(nonempty: tuple[str, ...]) -> tuple[str, list[str]]:
    """Return an outline with a paragraph in each ``nonempty`` container, and its slot names."""
    containers = [
        [tag, [], [], [["p", [], [], []]] * (tag in nonempty)] for tag in CONTAINER_TAGS
    ]
    names = [
        name
        for tag in CONTAINER_TAGS
        for name in [tag, f"{tag} p"][: 1 + (tag in nonempty)]
    ]
    return json.dumps(["html", [], [], containers]), ["html", *names]


@pytest.mark.parametrize("at_once", [4, 100])
def test_each_slot_has_one_id_regardless_of_task_count(spark, at_once):
    names = dict(
        make_outline(tags)
        for size in range(6)
        for tags in combinations(CONTAINER_TAGS, size)
    )
    rows = [("large", outline) for outline in names] + [("small", min(names))]
    outlines = spark.createDataFrame(rows * 2, "host string, outline string")
    aligned = align_outlines(outlines, at_once).collect()
    assert sorted((row.host, row.outline) for row in aligned) == sorted(rows)
    pairs = {
        ((row.host, name), slot_id)
        for row in aligned
        for name, slot_id in zip(names[row.outline], row.ids, strict=True)
    }
    slots, ids = map(set, zip(*pairs))
    assert len(pairs) == len(slots) == len(ids)
