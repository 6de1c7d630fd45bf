"""Validate fitted models and estimates against brute-force references or held-out seasons."""

import math
from collections import Counter
from statistics import mean

import numpy as np
import pytest

from tests.support.brute_force import (
    assert_near_optimal_tiers,
    assert_nearest_neighbors,
)
from tests.support.compare import assert_rows, collect_rows, sql_rows
from tests.support.inputs import make_box_row, make_forecast, read_rows
from tests.support.page_by_page import group_rows
from tests.support.shapes import get_expected_columns
from yardbook.keys import PLAYER_GAME, PLAYER_WEEK
from yardbook.plans.forecasts import accuracy, agreement, consensus, quality
from yardbook.plans.forecasts.usable import PROJECTED_STATS
from yardbook.plans.results import models, teams
from yardbook.plans.results.final_rows import STATISTICS

SITES = ["single", "bypos", "paged", "grid"]
SKILL_POSITIONS_SQL = "('QB', 'RB', 'WR', 'TE')"
PLAYER_WEEK_JOIN_SQL = "USING (league_id, season, week_no, name_key, club)"
LATEST_SEASON_SQL = "(SELECT max(season) FROM box_rows)"


def make_key_getter(*columns):
    return lambda row: tuple(row[column] for column in columns)


def rmse(errors) -> float:
    return math.sqrt(mean(float(error) ** 2 for error in errors))


def test_team_ratings_match_iterative_reference(spark, data_dir):
    defenses = sql_rows(data_dir, "FROM final_defenses")
    games = group_rows(
        defenses, make_key_getter("league_id", "season", "week_no", "game_id")
    ).values()
    games = [
        game
        for game in games
        if len(game) == 2 and all(row["def_yd"] is not None for row in game)
    ]
    expected = []
    for key, season_games in group_rows(
        games, lambda game: make_key_getter("league_id", "season")(game[0])
    ).items():
        matchups = [
            (d["club"], o["club"], d["def_yd"])
            for game in season_games
            for d, o in (game, game[::-1])
        ]
        mean_yards, game_counts = mean(y for *_, y in matchups), Counter(
            club for club, *_ in matchups
        )
        defense = dict.fromkeys(game_counts, 0.0)
        for _ in range(20):
            offense = {
                club: sum(
                    y - mean_yards - defense[d] for d, o, y in matchups if o == club
                )
                / (n + 1)
                for club, n in game_counts.items()
            }
            defense = {
                club: sum(
                    y - mean_yards - offense[o] for d, o, y in matchups if d == club
                )
                / (n + 1)
                for club, n in game_counts.items()
            }
        expected += [
            (*key, c, n, mean_yards + offense[c], mean_yards + defense[c])
            for c, n in game_counts.items()
        ]
    assert_rows(teams.team_strength_ratings(spark, data_dir), expected)


def test_site_weights_match_iterative_reference(spark, data_dir):
    player_weeks = group_rows(
        sql_rows(data_dir, "FROM latest_forecasts"), make_key_getter(*PLAYER_WEEK)
    ).values()
    weeks_by_season = group_rows(
        (week for week in player_weeks if len(week) >= 3),
        lambda week: week[0]["season"],
    )
    expected = []
    for season, season_weeks in weeks_by_season.items():
        weights = {row["site"]: 1.0 for week in season_weeks for row in week}
        for _ in range(10):
            squared_errors = {site: [] for site in weights}
            for week in season_weeks:
                total_weight = sum(weights[row["site"]] for row in week)
                weighted_mean = (
                    sum(weights[row["site"]] * row["fpt"] for row in week)
                    / total_weight
                )
                for row in week:
                    squared_errors[row["site"]].append(
                        (row["fpt"] - weighted_mean) ** 2
                    )
            raw_weights = {
                site: 1 / (np.mean(errors) + 1)
                for site, errors in squared_errors.items()
            }
            weights = {
                site: weight / sum(raw_weights.values())
                for site, weight in raw_weights.items()
            }
        expected += [
            (season, s, len(e), np.mean(e), weights[s])
            for s, e in squared_errors.items()
        ]
    assert_rows(agreement.site_reliability_weights(spark, data_dir), expected)


def test_site_blend_matches_reference_ridge_regression(spark, data_dir):
    pivot_sql = ", ".join(
        f"max(fpt) FILTER (site = '{site}') AS {site}" for site in SITES
    )
    examples = sql_rows(
        data_dir,
        f"""SELECT o.row_id, o.pos, points, season = {LATEST_SEASON_SQL} AS is_test, {pivot_sql}
        FROM pregame JOIN outcomes o {PLAYER_WEEK_JOIN_SQL} WHERE o.pos IN {SKILL_POSITIONS_SQL}
        GROUP BY o.row_id, o.pos, points, season""",
    )
    expected = []
    for (pos,), rows in group_rows(
        (e for e in examples if None not in e.values()), make_key_getter("pos")
    ).items():
        x = np.array([[1, *make_key_getter(*SITES)(row)] for row in rows])
        y, is_test = (
            np.array([row[name] for row in rows]) for name in ("points", "is_test")
        )
        coefs = np.linalg.solve(
            x[~is_test].T @ x[~is_test] + np.diag([0, 1, 1, 1, 1]),
            x[~is_test].T @ y[~is_test],
        )
        test_rmses = rmse(x[is_test] @ coefs - y[is_test]), rmse(
            x[is_test, 1:].mean(axis=1) - y[is_test]
        )
        expected.append(
            (pos, int((~is_test).sum()), int(is_test.sum()), *coefs, *test_rmses)
        )
    assert_rows(accuracy.learned_site_blend(spark, data_dir), expected)


def test_infers_site_scoring_rules_from_noisy_forecasts(spark, make_tables):
    scoring_systems = {"grid": (1.0, 4.0), "paged": (0.5, 6.0)}
    rng = np.random.default_rng(4)
    rows = []
    for site, (per_rec, per_pass_td) in scoring_systems.items():
        for player in range(40):
            stat_line = rng.random(8) * rng.integers(0, 9, 8)
            points = stat_line @ [0.04, per_pass_td, -2, 0.1, 6, per_rec, 0.1, 6]
            stats = {
                stat: value or None for stat, value in zip(PROJECTED_STATS, stat_line)
            }
            rows.append(
                make_forecast(
                    site, f"p{player}", points + rng.choice([-0.2, 0.2]), **stats
                )
            )
    rules_df = agreement.site_scoring_rules(
        spark, make_tables(forecast_rows=rows + rows[:5])
    )
    expected = [
        (site, 2021, 40, *rates, 0.2) for site, rates in scoring_systems.items()
    ]
    assert_rows(rules_df.drop("runner_up_rmse"), expected)


def test_outcome_quantile_rank_error_is_within_one_percent(spark, data_dir):
    groups = sql_rows(
        data_dir,
        f"""SELECT site, o.pos, (floor(fpt / 5) * 5)::BIGINT AS fpt_band, list(points) AS points
        FROM latest_forecasts JOIN outcomes o {PLAYER_WEEK_JOIN_SQL} WHERE o.pos IN {SKILL_POSITIONS_SQL}
        GROUP BY ALL""",
    )
    get_key = make_key_getter("site", "pos", "fpt_band")
    actual = {
        get_key(row): row
        for row in collect_rows(accuracy.approx_outcome_ranges(spark, data_dir))
    }
    assert actual.keys() == set(map(get_key, groups))
    for group in groups:
        row, points = actual[get_key(group)], np.array(group["points"])
        assert row["forecast_count"] == len(points)
        for name, quantile in {"p10": 0.1, "p50": 0.5, "p90": 0.9}.items():
            assert (points < row[name]).mean() <= quantile + 0.01
            assert (points <= row[name]).mean() >= quantile - 0.01


def test_coverage_estimates_are_within_five_percent(spark, data_dir):
    exact_counts = sql_rows(
        data_dir,
        """SELECT coalesce(site, 'ALL') AS site, season, count(*) AS row_count,
            count(DISTINCT (league_id, name_key, club)) AS players,
            count(DISTINCT (league_id, week_no, name_key, club)) AS player_weeks
        FROM usable_forecasts GROUP BY GROUPING SETS ((site, season), (season))""",
    )
    get_key = make_key_getter("site", "season")
    actual = {
        get_key(row): row
        for row in collect_rows(quality.approx_player_coverage(spark, data_dir))
    }
    assert actual.keys() == set(map(get_key, exact_counts))
    for row in exact_counts:
        assert actual[get_key(row)]["row_count"] == row["row_count"]
        for name in ("players", "player_weeks"):
            assert actual[get_key(row)][name] == pytest.approx(
                row[name], rel=0.05, abs=2
            )


def test_player_tiers_are_optimal(spark, data_dir):
    tiers_df = consensus.player_tiers(spark, data_dir)
    players_sql = f"""SELECT {", ".join(PLAYER_WEEK)}, m.pos, round(avg(fpt), 4) AS fpt
        FROM latest_forecasts JOIN majority_positions m {PLAYER_WEEK_JOIN_SQL}
        WHERE m.pos IN {SKILL_POSITIONS_SQL} GROUP BY ALL"""
    assert_rows(tiers_df.drop("tier", "tier_mean"), sql_rows(data_dir, players_sql))
    for group in group_rows(
        collect_rows(tiers_df), make_key_getter(*consensus.POSITION_WEEK_KEYS)
    ).values():
        assert_near_optimal_tiers(group, "fpt", tolerance=1e-9)


def test_similar_seasons_are_exact_nearest_neighbors(spark, data_dir):
    means_sql = ", ".join(
        f"avg(coalesce({name}, 0))" for name in models.PROFILE_FEATURES
    )
    profiles = sql_rows(
        data_dir,
        f"""SELECT league_id, season, player_id, [{means_sql}] AS vector
        FROM final_players GROUP BY ALL HAVING count(*) >= 2""",
    )
    get_key = make_key_getter(*models.PLAYER_SEASON_KEY)
    get_neighbor_key = make_key_getter(
        *(f"other_{n}" for n in models.PLAYER_SEASON_KEY)
    )
    rows = collect_rows(models.similar_player_seasons(spark, data_dir))
    actual = [
        (get_key(row), row["neighbor_no"], get_neighbor_key(row), row["distance"])
        for row in rows
    ]
    assert_nearest_neighbors(
        actual, {get_key(p): (p["player_id"], p["vector"]) for p in profiles}, k=5
    )


def test_points_model_beats_mean_baseline_on_latest_season(spark, data_dir):
    predictions_df = models.next_game_points_model(spark, data_dir)
    history_sql = f"""SELECT f.*, count(*) AS history_games
        FROM final_players f JOIN final_players e USING (league_id, player_id)
        WHERE f.season = {LATEST_SEASON_SQL} AND (e.season, e.week_no) < (f.season, f.week_no) GROUP BY ALL"""
    observed_columns = [
        name
        for name in get_expected_columns(models.next_game_points_model)
        if "predicted" not in name
    ]
    assert_rows(
        predictions_df.drop("predicted_points"),
        sql_rows(data_dir, history_sql),
        observed_columns,
    )
    baseline = sql_rows(
        data_dir,
        f"SELECT avg(points) AS m FROM final_players WHERE season < {LATEST_SEASON_SQL}",
    )
    rows = collect_rows(predictions_df)
    model_rmse = rmse(row["predicted_points"] - row["points"] for row in rows)
    assert model_rmse <= 0.92 * rmse(baseline[0]["m"] - row["points"] for row in rows)


def test_predictions_have_no_leakage_from_current_or_future_weeks(
    spark, small_dir, make_tables
):
    rows = read_rows(small_dir, "box_rows")
    last_week = max(map(make_key_getter("season", "week_no"), rows))
    perturbed_rows = [
        (
            r | {"rec_yd": 999}
            if make_key_getter("season", "week_no")(r) == last_week
            else r
        )
        for r in rows
    ]
    expected = collect_rows(
        models.next_game_points_model(spark, small_dir).drop("points")
    )
    assert_rows(
        models.next_game_points_model(spark, make_tables(box_rows=perturbed_rows)).drop(
            "points"
        ),
        expected,
    )


def test_imputes_positions_from_statistics(spark, data_dir):
    imputed_df = models.position_imputation(spark, data_dir)
    expected = sql_rows(
        data_dir,
        f"FROM final_players WHERE pos IS NULL OR season = {LATEST_SEASON_SQL}",
    )
    assert_rows(imputed_df.select(*PLAYER_GAME, "pos"), expected, [*PLAYER_GAME, "pos"])
    actual = {
        make_key_getter(*PLAYER_GAME)(row): row for row in collect_rows(imputed_df)
    }
    for row in actual.values():
        assert (
            row["filled_pos"] == row["predicted_pos" if row["pos"] is None else "pos"]
        )
    for same_stats_rows in group_rows(
        expected, lambda row: tuple(row[stat] or 0 for stat in STATISTICS)
    ).values():
        assert (
            len(
                {
                    actual[make_key_getter(*PLAYER_GAME)(row)]["predicted_pos"]
                    for row in same_stats_rows
                }
            )
            == 1
        )
    labeled_rows = [
        row for row in actual.values() if row["pos"] in ("QB", "RB", "WR", "TE")
    ]
    assert mean(row["pos"] == row["predicted_pos"] for row in labeled_rows) >= 0.78


def test_models_handle_single_season(spark, make_tables):
    data_dir = make_tables(
        box_rows=[
            make_box_row("a", rec=3, pos=None),
            make_box_row("a", rec=9, week_no=2),
        ]
    )
    predictions_df = models.next_game_points_model(spark, data_dir)
    assert_rows(
        predictions_df.select("history_games", "points", "predicted_points"),
        [(1, 9.0, 3.0)],
    )
    assert_rows(
        models.position_imputation(spark, data_dir).select("filled_pos"),
        [("WR",), ("QB",)],
    )
