"""Player-level aggregates: season totals, rolling form and club stints."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from yardbook.functions.text import blank_to_null
from yardbook.keys import GAME, PLAYER_GAME
from yardbook.operators.joins import join_summary
from yardbook.operators.ordered import (
    order_groups,
    rank_by_score,
    collapse_consecutive_rows,
    same_value,
)
from yardbook.plans.results.final_rows import (
    STATISTICS,
    get_latest_player_rows,
    read_box_rows,
)
from yardbook.sources.clubs import read_clubs

CAREER_KEY = ["league_id", "player_id"]
GAME_ORDER = ["season", "week_no", "game_id"]
RECENT_GAMES = 4


def player_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each player's games into season totals, ranked by points within the league.

    Totals for traded players cover all their clubs. The latest non-blank player name is used.
    """
    box_rows = read_box_rows(spark, data_dir)
    games = get_latest_player_rows(box_rows, "player_name", *STATISTICS, "hundredths")
    has_name = blank_to_null(F.col("player_name")).isNotNull()
    latest_named_row = F.max(
        F.when(has_name, F.struct("week_no", "row_id", "player_name"))
    )
    totals = games.groupBy("league_id", "season", "player_id").agg(
        latest_named_row["player_name"].alias("player_name"),
        F.count("*").alias("games"),
        *(F.sum(stat).alias(stat) for stat in STATISTICS),
        (F.sum("hundredths") / 100).alias("points"),
    )
    ranked = rank_by_score(totals, ["league_id", "season"], "points", "league_rank")
    return ranked.select(*totals.columns, F.col("league_rank").cast("int"))


def rolling_player_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's average points and team target share over the previous four games.

    The current game is excluded, so the columns can be used as features without leakage.
    """
    box_rows = read_box_rows(spark, data_dir, read_clubs(spark, data_dir)).fillna(
        0, ["rec_tgt"]
    )
    games = get_latest_player_rows(box_rows, "club", "rec_tgt", "points")
    team_totals = games.groupBy(*GAME, "club").agg(
        F.sum("rec_tgt").alias("team_targets")
    )
    with_team_totals = join_summary(games, team_totals, [*GAME, "club"], "left")

    def build_rolling_metrics(career_window: WindowSpec) -> dict[str, Column]:
        recent_window = career_window.rowsBetween(-RECENT_GAMES, -1)
        targets = F.sum(F.when(F.col("club").isNotNull(), F.col("rec_tgt"))).over(
            recent_window
        )
        return {
            "recent_games": F.count("*").over(recent_window).cast("int"),
            "recent_points": F.avg("points").over(recent_window),
            "recent_target_share": F.try_divide(
                targets, F.sum("team_targets").over(recent_window)
            ),
        }

    with_metrics = (
        order_groups(with_team_totals, CAREER_KEY, GAME_ORDER)
        .with_nearby(RECENT_GAMES, build_rolling_metrics)
        .rows
    )
    return with_metrics.select(
        *PLAYER_GAME, "points", "recent_games", "recent_points", "recent_target_share"
    )


def player_team_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each player's consecutive games with the same club into stints.

    A trade starts a new stint, including a return to a former club. Renamed team codes, missed
    weeks and season boundaries do not.
    """
    box_rows = read_box_rows(spark, data_dir, read_clubs(spark, data_dir))
    games = (
        get_latest_player_rows(box_rows, "club")
        .select(*PLAYER_GAME, "club")
        .dropna(subset=["club"])
    )
    return collapse_consecutive_rows(
        games, CAREER_KEY, GAME_ORDER, same_value("club")
    ).select(
        *CAREER_KEY,
        F.col("run_no").cast("int").alias("stint_no"),
        "first.club",
        F.col("first.season").alias("first_season"),
        F.col("first.week_no").alias("first_week"),
        F.col("last.season").alias("last_season"),
        F.col("last.week_no").alias("last_week"),
        F.col("row_count").alias("games"),
    )


JOBS = [player_season_totals, rolling_player_form, player_team_stints]
