"""Models built from box scores alone. Training uses all seasons except the latest."""

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yardbook.functions.arrays import index_of
from yardbook.functions.scoring import SKILL_POSITIONS, is_skill_position
from yardbook.keys import PLAYER_GAME
from yardbook.operators.joins import join_summary
from yardbook.operators.neighbors import find_nearest_neighbors
from yardbook.operators.regression import compute_moments_by_group
from yardbook.plans.results.final_rows import (
    STATISTICS,
    get_latest_player_rows,
    get_latest_season,
    read_box_rows,
)
from yardbook.runtime import materialize

PLAYER_SEASON_KEY = ["league_id", "season", "player_id"]
PROFILE_FEATURES = ["pass_att", "rush_att", "rec_tgt", "rec", "points"]
USAGE_FEATURES = ["pass_att", "rush_att", "rec_tgt"]
NUM_COMPARABLES = 5
MOST_COMMON_POSITION = "WR"


def similar_player_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most similar seasons of other players, in any league, by per-game averages.

    Uses exact nearest-neighbor search with Euclidean distance. Single-game seasons are excluded.
    """
    games = get_latest_player_rows(
        read_box_rows(spark, data_dir), *USAGE_FEATURES, "rec", "hundredths"
    ).fillna(0)
    profiles = games.groupBy(*PLAYER_SEASON_KEY).agg(
        F.count("*").alias("games"),
        *(F.avg(stat).alias(stat) for stat in [*USAGE_FEATURES, "rec"]),
        (F.avg("hundredths") / 100).alias("points"),
    )
    neighbors = find_nearest_neighbors(
        profiles.filter(F.col("games") >= 2),
        PLAYER_SEASON_KEY,
        PROFILE_FEATURES,
        "player_id",
        NUM_COMPARABLES,
    )
    neighbor_keys = [
        F.col("other")[name].alias(f"other_{name}") for name in PLAYER_SEASON_KEY
    ]
    return neighbors.select(
        *PLAYER_SEASON_KEY, "neighbor_no", *neighbor_keys, "distance"
    )


def next_game_points_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict points for the latest season's games by ridge regression on a player's prior weeks.

    The features are career and recent averages of points and usage. Each is smoothed by adding one
    to the game count, which lets the model shrink short histories towards the average player.
    """
    box_rows = read_box_rows(spark, data_dir)
    games = materialize(
        get_latest_player_rows(box_rows, *USAGE_FEATURES, "points").fillna(0)
    )
    player_week_key = [*PLAYER_SEASON_KEY, "week_no"]
    sums = [F.sum(name).alias(name) for name in [*USAGE_FEATURES, "points"]]
    weekly_totals = games.groupBy(*player_week_key).agg(
        F.count("*").alias("games"), *sums
    )
    # Aggregating to one row per week bounds the size of each window partition.
    career_window = Window.partitionBy("league_id", "player_id").orderBy(
        "season", "week_no"
    )
    prior_window = career_window.rowsBetween(Window.unboundedPreceding, -1)
    recent_window = career_window.rowsBetween(-3, -1)
    history_games = F.sum("games").over(prior_window)
    features = {
        "newness": 1 / (history_games + 1),
        "recent_points": F.sum("points").over(recent_window)
        / (F.sum("games").over(recent_window) + 1),
        **{
            f"career_{name}": F.sum(name).over(prior_window) / (history_games + 1)
            for name in [*USAGE_FEATURES, "points"]
        },
    }
    weekly_features = weekly_totals.withColumns(
        features | {"history_games": history_games.cast("int")}
    )
    weekly_features = weekly_features.filter(F.col("history_games") > 0).select(
        *player_week_key, "history_games", *features
    )
    examples = join_summary(games, weekly_features, player_week_key)

    is_latest_season = F.col("season") == F.lit(get_latest_season(box_rows))
    train_moments = compute_moments_by_group(
        examples.filter(~is_latest_season), [], list(features), "points"
    ).get(())
    career_average = F.col("career_points") / (1 - F.col("newness"))
    prediction = (
        train_moments.fit(penalty=1.0).predict(list(features))
        if train_moments
        else career_average
    )
    return examples.filter(is_latest_season).select(
        *PLAYER_GAME, "history_games", "points", prediction.alias("predicted_points")
    )


def position_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute positions missing from the snap counts with a decision tree on game statistics.

    The latest season is also scored, so the model can be evaluated on held-out games.
    """
    box_rows = read_box_rows(spark, data_dir)
    games = materialize(get_latest_player_rows(box_rows, "pos", *STATISTICS).fillna(0))
    is_latest_season = F.col("season") == F.lit(get_latest_season(box_rows))
    positions = F.lit(SKILL_POSITIONS)
    features = array_to_vector(F.array(*STATISTICS))
    train_rows = games.filter(~is_latest_season & is_skill_position()).select(
        features.alias("features"),
        index_of(positions, F.col("pos")).alias(
            "label", metadata={"ml_attr": {"type": "nominal", "vals": SKILL_POSITIONS}}
        ),
    )
    inference_rows = games.filter(is_latest_season | F.col("pos").isNull())
    if train_rows.isEmpty():
        predictions = inference_rows.withColumn(
            "predicted_pos", F.lit(MOST_COMMON_POSITION)
        )
    else:
        model = DecisionTreeClassifier(maxDepth=6, seed=1).fit(train_rows)
        predictions = model.transform(
            inference_rows.withColumn("features", features)
        ).withColumn("predicted_pos", F.get(positions, F.col("prediction").cast("int")))
    filled_pos = F.coalesce("pos", "predicted_pos").alias("filled_pos")
    return predictions.select(*PLAYER_GAME, "pos", "predicted_pos", filled_pos)


JOBS = [similar_player_seasons, next_game_points_model, position_imputation]
