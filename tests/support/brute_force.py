"""Brute-force reference implementations for operators that avoid all-pairs comparison."""

import math
from statistics import fmean

import numpy as np
import pytest

from tests.support.page_by_page import group_rows


def edit_distance(a: str, b: str, max_distance: int) -> int:
    """Return the Levenshtein distance. Results above ``max_distance`` may not be exact."""
    if abs(len(a) - len(b)) > max_distance or len(set(a) - set(b)) > max_distance:
        return max_distance + 1
    prev_row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
        prev_row = row
    return prev_row[-1]


def find_connected_components(nodes, has_edge) -> list[set]:
    components: list[set] = []
    for node in nodes:
        adjacent = [c for c in components if any(has_edge(node, other) for other in c)]
        components = [c for c in components if c not in adjacent] + [
            {node}.union(*adjacent)
        ]
    return components


def assert_nearest_neighbors(actual: list[tuple], items: dict, k: int) -> None:
    """Assert that ``actual`` lists each item's ``k`` nearest neighbors outside its own group.

    ``actual`` holds (id, rank, neighbor id, distance); ``items`` maps ids to (group, vector).
    """
    rows_by_id = group_rows(sorted(actual), lambda row: row[0])
    assert rows_by_id.keys() <= items.keys()
    for item_id, (group, vector) in items.items():
        distances = {
            i: math.dist(vector, v) for i, (g, v) in items.items() if g != group
        }
        nearest, rows = sorted(distances.values())[:k], rows_by_id[item_id]
        assert [rank for _, rank, _, _ in rows] == list(range(1, len(nearest) + 1))
        assert len({neighbor_id for _, _, neighbor_id, _ in rows}) == len(rows)
        assert [distance for *_, distance in rows] == pytest.approx(nearest)
        assert [
            distances[neighbor_id] for _, _, neighbor_id, _ in rows
        ] == pytest.approx(nearest)


def least_squared_error(values: list[float], tier_count: int) -> float:
    x = np.sort(values)
    min_sse = np.array([0] + [np.inf] * len(x))
    for _ in range(tier_count):
        for end in range(len(x), 0, -1):
            deltas = x[end - 1] - x[end - 1 :: -1]
            tier_sse = (deltas**2).cumsum() - deltas.cumsum() ** 2 / np.arange(
                1, end + 1
            )
            min_sse[end] = min(min_sse[end], (min_sse[:end] + tier_sse[::-1]).min())
    return min_sse[-1]


def assert_near_optimal_tiers(
    rows: list[dict], value_col: str, tolerance: float
) -> None:
    values = [row[value_col] for row in rows]
    tiers = [
        [row[value_col] for row in rows if row["tier"] == tier] for tier in range(1, 6)
    ]
    tiers = tiers[: min(5, len(set(values)))]
    assert all(tiers) and sum(map(len, tiers)) == len(values)
    assert all(min(higher) > max(lower) for higher, lower in zip(tiers, tiers[1:]))
    means = [fmean(tier) for tier in tiers]
    assert [row["tier_mean"] for row in rows] == pytest.approx(
        [means[r["tier"] - 1] for r in rows]
    )
    sse = sum((row[value_col] - row["tier_mean"]) ** 2 for row in rows)
    assert sse <= least_squared_error(values, 5) * (1 + tolerance) + 1e-9
