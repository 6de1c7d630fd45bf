"""Test career histories against a row-by-row merge and lineups against exact reference solvers."""

import random
from itertools import combinations, product
from operator import itemgetter

import numpy as np
import pytest

from tests.support import dom
from tests.support.compare import assert_rows, collect_rows
from tests.support.inputs import at, make_box_row, make_fetch, read_rows
from tests.support.markup import make_game_page, make_index_page, make_single_page
from tests.support.page_by_page import crawl_of, group_rows
from tests.support.shapes import get_expected_columns
from tests.test_archive import get_latest_files
from yardbook.plans.forecasts.lineups import (
    LINEUP_SLOTS,
    SALARY_CAP,
    salary_cap_lineups,
)
from yardbook.plans.pages.quarantine import quarantine_table
from yardbook.plans.results.careers import player_career_history
from yardbook.plans.results.final_rows import STATISTICS

SCORING_RATES = dict(zip(STATISTICS, [0, 4, 400, -200, 0, 10, 600, 0, 100, 10, 600]))
LABELS = ["PLAYER", "POS", "TEAM", "SALARY", "FP"]


def iter_stat_lines(data_dir: str):
    crawl = crawl_of(data_dir)
    week_key = itemgetter("league_id", "season", "week_no")
    for page in (page for page in crawl.linked_games() if not page["fault"]):
        for row in crawl.players(page, "player_offense"):
            pos = crawl.positions(page).get(row["player_id"], {}).get("pos")
            overrides = {"source": "pages", "week_no": row["saved_week"], "pos": pos}
            yield row | overrides | {"rank": (3, row["page_id"], row["row_no"])}
    box_rows = read_rows(data_dir, "box_rows")
    for scrapes in group_rows(
        box_rows, lambda r: (week_key(r), r["game_id"], r["player_id"])
    ).values():
        row = max(scrapes, key=itemgetter("scraped_at", "row_id"))
        yield row | {"source": "rows", "rank": (2, row["row_id"])}
    labels = {
        c["out_column"]: c["out_label"] for c in crawl.layouts["box", "player_offense"]
    }
    labels |= {"player_name": "Name", "player_id": "ID", "team": "Team", "pos": "Pos"}
    for file in (file for file in get_latest_files(data_dir) if file["site"] == "box"):
        for record_index, record in enumerate(file["records"]):
            if len(record) == len(file["header"]):
                fields = dict(zip(file["header"][::-1], record[::-1]))
                row = {name: fields.get(label) for name, label in labels.items()}
                row = {
                    name: None if text in ("", "-") else text
                    for name, text in row.items()
                }
                row |= {
                    stat: dom.number(row[stat], integer=True) for stat in STATISTICS
                }
                yield file | row | {
                    "source": "archive",
                    "rank": (1, file["file_id"], record_index),
                }


def test_career_history_matches_reference_merge(spark, data_dir):
    clubs, expected = crawl_of(data_dir).clubs, []
    stat_lines = [
        line
        for line in iter_stat_lines(data_dir)
        if any(line[s] is not None for s in STATISTICS)
    ]
    for (_, player_id), player_lines in group_rows(
        stat_lines, itemgetter("league_id", "player_id")
    ).items():
        lines_by_week = group_rows(
            player_lines * (player_id is not None), itemgetter("season", "week_no")
        )
        total = 0
        for career_weeks, week in enumerate(sorted(lines_by_week), 1):
            line = max(lines_by_week[week], key=itemgetter("rank"))
            total += (
                points := sum(
                    rate * (line[stat] or 0) for stat, rate in SCORING_RATES.items()
                )
            )
            name = dom.normalize_whitespace(line["player_name"] or "") or None
            line |= {
                "player_name": name,
                "club": clubs.get(line["team"]),
                "points": points / 100,
            }
            expected.append(
                line | {"career_weeks": career_weeks, "career_points": total / 100}
            )
    assert {line["source"] for line in expected} == {"pages", "rows", "archive"}
    assert_rows(
        player_career_history(spark, data_dir),
        expected,
        get_expected_columns(player_career_history),
    )


def test_deduplicates_weeks_by_source_priority_then_last_record(
    spark, make_tables, layouts, tmp_path
):
    csv_text = "ID,Rec,Rec\nal,7,0\nal,8,0\nal,-,9\nal\n"
    file = {"league_id": 1, "written_at": at(0), "csv_text": csv_text}
    game = make_game_page(
        layouts, tables={"player_offense": [("al", 1), ("al", 2), ("al", "")]}
    )
    data_dir = make_tables(
        export_files=[
            file | {"file_id": week, "file_name": f"historical_2021_{week}_box.csv"}
            for week in (1, 2, 3)
        ],
        box_rows=[
            make_box_row("al", rec=5),
            make_box_row("al", rec=6, week_no=2),
            make_box_row("al", week_no=3),
        ],
        stored_pages=[make_index_page("g"), game, make_fetch("box", "", league_id=2)],
    )
    history_df = player_career_history(spark, data_dir, str(tmp_path))
    assert_rows(
        history_df.select("week_no", "source", "rec", "career_weeks", "career_points"),
        [
            (1, "pages", 2, 1, 30.48),
            (2, "rows", 6, 2, 36.48),
            (3, "archive", 8, 3, 44.48),
        ],
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/malformed_records").select("text"),
        [("al",)] * 3,
    )
    assert_rows(
        quarantine_table(spark, str(tmp_path)).read().select("fault"), [("table",)]
    )


def get_lineup_candidates(page: dict, places: dict) -> dict[int, tuple]:
    table = page["tables"][page["pos_code"]]
    candidates = {}
    leaf_labels = [label.rpartition("_")[2] for label in table.labels]
    for row_no, row in enumerate(table.rows, 1):
        name, pos, team, salary, fpt = map(
            dict(zip(leaf_labels[::-1], row[::-1])).get, LABELS
        )
        salary = dom.number(salary, integer=True)
        fpt = dom.number(fpt)
        if None not in (name, salary, fpt) and pos in places and salary >= 0:
            candidates.setdefault((name, pos, team), (row_no, (name, pos, salary, fpt)))
    return dict(candidates.values())


def by_trying_all(players: list[tuple], cap: int, places: dict) -> float | None:
    choices = (
        combinations([p for p in players if p[1] == pos], n)
        for pos, n in places.items()
    )
    lineups = (sum(position_groups, ()) for position_groups in product(*choices))
    feasible = (
        lineup for lineup in lineups if sum(player[2] for player in lineup) <= cap
    )
    return max(
        (sum(player[3] for player in lineup) for lineup in feasible), default=None
    )


def by_every_budget(players: list[tuple], cap: int, places: dict) -> float | None:
    best_by_budget = np.zeros(cap + 1)
    for position, slot_count in places.items():
        dp = np.vstack([best_by_budget, np.full((slot_count, cap + 1), -np.inf)])
        for _, _, salary, fpt in (
            p for p in players if p[1] == position and p[2] <= cap
        ):
            points_with_player = dp[:-1, : cap + 1 - salary] + fpt
            dp[1:, salary:] = np.maximum(dp[1:, salary:], points_with_player)
        best_by_budget = dp[-1]
    return best_by_budget[-1] if best_by_budget[-1] > -np.inf else None


def assert_optimal_lineups(
    spark, data_dir: str, cap: int, places: dict, solver
) -> set[bool]:
    pages = {
        page["page_id"]: page
        for page in crawl_of(data_dir).of("single")
        if not page["fault"]
    }
    rows = collect_rows(salary_cap_lineups(spark, data_dir, cap, places))
    assert sorted(row["page_id"] for row in rows) == sorted(pages)
    for row in rows:
        players = get_lineup_candidates(pages[row["page_id"]], places)
        max_points = solver(list(players.values()), cap, places)
        assert row["candidate_count"] == len(players)
        if max_points is None:
            assert list(row.values())[-4:] == [None] * 4
            continue
        names, positions, salaries, points = zip(*map(players.get, row["row_nos"]))
        assert row["row_nos"] == sorted(set(row["row_nos"])) and row[
            "player_names"
        ] == list(names)
        assert {pos: positions.count(pos) for pos in places} == places
        assert row["lineup_salary"] == sum(salaries) <= cap
        assert [row["lineup_fpt"], sum(points)] == pytest.approx(
            [max_points, max_points]
        )
    return {row["row_nos"] is not None for row in rows}


def test_lineups_from_stored_pages_are_optimal(spark, data_dir):
    assert True in assert_optimal_lineups(
        spark, data_dir, SALARY_CAP, LINEUP_SLOTS, by_every_budget
    )


def test_lineups_are_optimal_with_dirty_data_and_custom_constraints(spark, make_tables):
    rng = random.Random(9)

    def make_random_player() -> list:
        name_and_pos = rng.choice(["", *"ABCDEFGH"]), rng.choice(
            ["QB", "WR", "WR", "K", "qb"]
        )
        salary = rng.choice([*range(9), -1, "2.0", "1,000", "-"])
        return [
            *name_and_pos,
            rng.choice(["KN", ""]),
            salary,
            rng.choice([*range(-2, 6), 2.5, "N/A"]),
        ]

    labels = ["Info_PLAYER", *LABELS[1:]]
    pages = [
        make_single_page(
            labels, *(make_random_player() for _ in range(league)), league_id=league
        )
        for league in range(45)
    ]
    pages.append(make_single_page(LABELS[:3], ["Al", "QB", "KN"], league_id=99))
    data_dir = make_tables(stored_pages=pages)
    places = {"QB": 1, "WR": 3, "K": 0}
    assert assert_optimal_lineups(spark, data_dir, 12, places, by_trying_all) == {
        True,
        False,
    }
