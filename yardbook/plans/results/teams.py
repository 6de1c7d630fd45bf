"""Club-level aggregates: points allowed by position and team strength ratings."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.functions.scoring import SKILL_POSITIONS, is_skill_position
from yardbook.keys import GAME
from yardbook.plans.results.final_rows import (
    get_latest_player_rows,
    build_matchups,
    read_box_rows,
)
from yardbook.sources.clubs import read_clubs

RATING_ITERATIONS = 20


def points_allowed_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the points each club's defence allowed to each position, for matchup analysis.

    Returns one row per league, season, club and skill position, using only games that have defence
    rows for both clubs.
    """
    box_rows = read_box_rows(spark, data_dir, read_clubs(spark, data_dir))
    points_by_position = (
        get_latest_player_rows(box_rows, "club", "pos", "hundredths")
        .filter(is_skill_position())
        .groupBy(*GAME, F.col("club").alias("opponent"), "pos")
        .agg(F.count("*").alias("players"), F.sum("hundredths").alias("hundredths"))
    )
    return (
        build_matchups(box_rows)
        .withColumn("pos", F.explode(F.lit(SKILL_POSITIONS)))
        .join(points_by_position, [*GAME, "opponent", "pos"], "left")
        .groupBy("league_id", "season", "club", "pos")
        .agg(
            F.count("*").alias("games"),
            F.zeroifnull(F.sum("players")).alias("player_rows"),
            (F.zeroifnull(F.sum("hundredths")) / 100).alias("points_allowed"),
        )
        .withColumn("points_per_game", F.col("points_allowed") / F.col("games"))
    )


def team_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each club's opponent-adjusted offence and defence ratings, in yards per game.

    The fit needs only game and yard totals per pair of clubs. Its input is bounded by the number of
    pairs rather than games, so the iterations run within a single task without a shuffle.
    """
    matchups = build_matchups(
        read_box_rows(spark, data_dir, read_clubs(spark, data_dir))
    )
    pair_totals = F.struct("club", "opponent", "games", "yards")
    seasons = (
        matchups.dropna(subset=["def_yd", "opponent_def_yd"])
        .groupBy("league_id", "season", "club", "opponent")
        .agg(
            F.count("*").alias("games"),
            F.sum(F.col("def_yd").cast("double")).alias("yards"),
        )
        .groupBy("league_id", "season")
        .agg(F.sort_array(F.collect_list(pair_totals)).alias("met"))
    )
    ratings_schema = (
        "array<struct<club string, games bigint, offense_yd double, defense_yd double>>"
    )
    return seasons.select(
        "league_id",
        "season",
        F.inline_outer(F.arrow_udf(_fit_ratings, ratings_schema)("met")),
    )


def _fit_ratings(seasons: pa.Array) -> pa.Array:
    """Fit ratings for a batch of league seasons, giving each a disjoint range of club indices."""
    club, opponent, games, yards = seasons.flatten().flatten()
    games, yards = games.to_numpy(), yards.to_numpy()
    season_idx = np.repeat(np.arange(len(seasons)), seasons.value_lengths().to_numpy())
    encoded_names = pa.concat_arrays([club, opponent]).dictionary_encode()
    club_keys = (
        np.tile(season_idx, 2) * len(encoded_names.dictionary)
        + encoded_names.indices.to_numpy()
    )
    unique_club_keys, club_idx = np.unique(club_keys, return_inverse=True)
    club_season_idx, club_name_idx = np.divmod(
        unique_club_keys, len(encoded_names.dictionary)
    )
    defense_idx, offense_idx = np.split(club_idx, 2)

    mean_yards = np.bincount(season_idx, yards) / np.bincount(season_idx, games)
    residuals = yards - games * mean_yards[season_idx]
    games_played = np.bincount(defense_idx, games)
    offense = defense = np.zeros(len(unique_club_keys))
    for _ in range(RATING_ITERATIONS):
        # Add one to the game count to shrink small-sample ratings towards the mean.
        offense = np.bincount(offense_idx, residuals - games * defense[defense_idx]) / (
            games_played + 1
        )
        defense = np.bincount(defense_idx, residuals - games * offense[offense_idx]) / (
            games_played + 1
        )

    ratings = {
        "club": encoded_names.dictionary.take(club_name_idx),
        "games": games_played.astype(np.int64),
        "offense_yd": mean_yards[club_season_idx] + offense,
        "defense_yd": mean_yards[club_season_idx] + defense,
    }
    offsets = np.searchsorted(club_season_idx, np.arange(len(seasons) + 1)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(ratings.values(), list(ratings))
    )


JOBS = [points_allowed_by_position, team_strength_ratings]
