"""Salary-cap lineup optimization for each page of the site that lists salaries.

This is a knapsack problem with a quota per position, solved exactly. Spark reads the candidates
and prunes those that an optimal lineup never needs. Each page's remaining candidates are solved by
dynamic programming over the Pareto frontier of partial lineups, which holds at most one lineup per
total salary.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yardbook.functions.arrays import nested_literal, index_of
from yardbook.functions.spans import text_at
from yardbook.functions.text import to_double, to_integer
from yardbook.keys import LEAGUE_WEEK
from yardbook.operators.latest import get_latest_wide_rows
from yardbook.sites import sheets, single

SALARY_CAP = 42_000
LINEUP_SLOTS = {"QB": 1, "RB": 2, "WR": 3, "TE": 1}
# Maps each candidate field to its leaf-level header label.
_COLUMN_LABELS = {
    "name": "PLAYER",
    "pos": "POS",
    "team": "TEAM",
    "salary": "SALARY",
    "fpt": "FP",
}


def extract_candidates(tables: DataFrame, positions: list[str]) -> DataFrame:
    """Extract the sheet rows that have a name, one of ``positions``, a salary and a projection.

    Rows are deduplicated by name, position and team within each page, keeping the first.
    """
    leaf_labels = F.transform("labels", lambda label: F.substring_index(label, "_", -1))
    col_indices = F.transform(
        F.lit(list(_COLUMN_LABELS.values())), lambda label: index_of(leaf_labels, label)
    )
    rows = tables.withColumn("columns", col_indices).select(
        "page_id", "columns", F.inline("rows")
    )
    texts = F.transform("columns", lambda col_idx: text_at(F.col("stretches"), col_idx))
    fields = (F.col("texts")[i].alias(name) for i, name in enumerate(_COLUMN_LABELS))
    casts = {"salary": to_integer(F.col("salary")), "fpt": to_double(F.col("fpt"))}
    parsed = (
        rows.withColumn("texts", texts)
        .select("page_id", "row_no", *fields)
        .withColumns(casts)
    )
    valid_rows = parsed.dropna(subset=["name", "fpt"])
    valid_rows = valid_rows.filter(
        F.col("pos").isin(positions) & (F.col("salary") >= 0)
    )
    # All downstream steps operate within a page, so this is the only shuffle of the candidates.
    by_page = valid_rows.repartition("page_id").withColumn(
        "earliness", -F.col("row_no")
    )
    return get_latest_wide_rows(
        by_page, ["page_id", "name", "pos", "team"], ["earliness"]
    ).drop("earliness")


def optimize_lineups(
    candidates: DataFrame, cap: int, places: Mapping[str, int]
) -> DataFrame:
    """Return ``candidate_count`` and the best ``lineup`` (null if infeasible) per ``page_id``."""

    def solve_batch(pools: pa.Array) -> pa.Array:
        selected_rows = [
            _select_optimal_rows(pool, cap, places) for pool in pools.to_pylist()
        ]
        return pa.array(selected_rows, pa.list_(pa.int32()))

    # Among players with the same position and salary, only the top `quota` can be needed.
    salary_window = Window.partitionBy("page_id", "pos", "salary").orderBy(
        F.desc("fpt"), "row_no"
    )
    quota = nested_literal(dict(places), "map<string, int>")[F.col("pos")]
    is_eligible = (F.row_number().over(salary_window) <= quota) & (
        F.col("salary") <= cap
    )
    entry = F.when(F.col("needed"), F.struct("row_no", "name", "pos", "salary", "fpt"))
    pools = (
        candidates.withColumn("needed", is_eligible)
        .groupBy("page_id")
        .agg(
            F.count("*").alias("candidate_count"),
            F.sort_array(F.collect_list(entry)).alias("pool"),
        )
    )
    solutions = pools.withColumn(
        "chosen", F.arrow_udf(solve_batch, "array<int>")("pool")
    )
    lineup = F.filter(
        "pool", lambda player: F.array_contains("chosen", player["row_no"])
    )
    return solutions.select(
        "page_id",
        "candidate_count",
        F.when(F.isnotnull("chosen"), lineup).alias("lineup"),
    )


def _select_optimal_rows(
    pool: list[dict], cap: int, places: Mapping[str, int]
) -> list[int] | None:
    """Return the row numbers of the optimal lineup, or None if no lineup is feasible.

    Lineups on a frontier increase in both salary and points. ``states[n]`` is the frontier of
    partial lineups with ``n`` players at the current position.
    """
    lineup_size = sum(places.values())
    frontier = np.zeros(
        1, [("salary", "i8"), ("fpt", "f8"), ("rows", "i4", (lineup_size,))]
    )
    slot_offset = 0
    for position, quota in places.items():
        states, top_points = [frontier, *[frontier[:0]] * quota], []
        players = [player for player in pool if player["pos"] == position]
        for player in sorted(players, key=lambda p: (p["salary"], -p["fpt"])):
            if sum(points >= player["fpt"] for points in top_points) >= quota:
                continue
            top_points = sorted([*top_points, player["fpt"]])[-quota:]
            for count in reversed(range(quota)):
                extended = states[count][
                    states[count]["salary"] <= cap - player["salary"]
                ]
                extended["salary"] += player["salary"]
                extended["fpt"] += player["fpt"]
                extended["rows"][:, slot_offset + count] = player["row_no"]
                states[count + 1] = _get_pareto_frontier(
                    np.concatenate((states[count + 1], extended))
                )
        frontier = states[quota]
        slot_offset = slot_offset + quota
    return frontier["rows"][-1].tolist() if len(frontier) else None


def _get_pareto_frontier(lineups: np.ndarray) -> np.ndarray:
    lineups = lineups[np.lexsort((-lineups["fpt"], lineups["salary"]))]
    return lineups[
        np.unique(np.maximum.accumulate(lineups["fpt"]), return_index=True)[1]
    ]


def salary_cap_lineups(
    spark: SparkSession,
    data_dir: str,
    cap: int = SALARY_CAP,
    places: Mapping[str, int] = LINEUP_SLOTS,
) -> DataFrame:
    """Select the lineup that maximizes projected points under a salary cap for each week.

    Returns one row per valid current page of site ``single``. ``places`` maps each position to its
    number of lineup slots. The four lineup columns are null if no lineup is feasible.
    """
    pages = sheets.keep_current_pages(spark, data_dir, single.reader())
    tables = sheets.explode_sheets(pages.filter(sheets.is_valid()))
    lineups = optimize_lineups(extract_candidates(tables, list(places)), cap, places)
    return (
        tables.select(*LEAGUE_WEEK, "page_id")
        .join(lineups, "page_id", "left")
        .select(
            *LEAGUE_WEEK,
            "page_id",
            F.zeroifnull("candidate_count").cast("int").alias("candidate_count"),
            F.aggregate("lineup.fpt", F.lit(0.0), lambda acc, x: acc + x).alias(
                "lineup_fpt"
            ),
            F.aggregate("lineup.salary", F.expr("0L"), lambda acc, x: acc + x).alias(
                "lineup_salary"
            ),
            F.col("lineup.row_no").alias("row_nos"),
            F.col("lineup.name").alias("player_names"),
        )
    )


JOBS = [salary_cap_lineups]
