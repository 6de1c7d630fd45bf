"""Forecast accuracy. Sites are evaluated on forecasts made before any result was known."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.functions.scoring import SKILL_POSITIONS, is_skill_position
from yardbook.keys import LEAGUE_WEEK, PLAYER_WEEK
from yardbook.operators.joins import join_summary
from yardbook.operators.regression import LinearModel, compute_moments_by_group
from yardbook.plans.forecasts.usable import (
    FORECAST_KEYS,
    PROJECTION_SITES,
    latest_forecasts,
    get_site_points,
    read_with_results,
)
from yardbook.plans.results.final_rows import get_latest_player_rows, get_latest_season

BAND_WIDTH = 5
# The approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def get_actual_points(box_rows: DataFrame) -> DataFrame:
    """Return ``player_id``, ``pos`` and ``points`` for player weeks with exactly one final row."""
    result_cols = ["player_id", "pos", "points"]
    return (
        get_latest_player_rows(box_rows, "name_key", "club", "pos", "points")
        .groupBy(*PLAYER_WEEK)
        .agg(
            F.count("*").alias("fits"),
            *(F.max(name).alias(name) for name in result_cols),
        )
        .filter(F.col("fits") == 1)
        .drop("fits")
    )


def get_pregame_forecasts(usable_rows: DataFrame, box_rows: DataFrame) -> DataFrame:
    """Return each site's latest forecast scraped before ``results_at``.

    ``results_at`` is the scrape time of the first box score for the league and week.
    """
    cutoffs = box_rows.groupBy(*LEAGUE_WEEK).agg(
        F.min("scraped_at").alias("results_at")
    )
    joined = join_summary(usable_rows, cutoffs, LEAGUE_WEEK)
    return latest_forecasts(
        joined.filter(F.col("scraped_at") < F.col("results_at")), "results_at"
    )


def pregame_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each pregame forecast to the actual points, where the player match is unambiguous.

    ``player_id`` and ``points`` are null unless exactly one box-score row matches the name and
    club.
    """
    usable_rows, box_rows = read_with_results(spark, data_dir)
    joined = get_pregame_forecasts(usable_rows, box_rows).join(
        get_actual_points(box_rows), PLAYER_WEEK, "left"
    )
    return joined.select(
        *FORECAST_KEYS,
        "row_id",
        "scraped_at",
        "results_at",
        "fpt",
        "player_id",
        "points",
    )


def site_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each site's pregame forecasts by season and position, plus an ``ALL`` position rollup.

    Positions come from the box score; all but the four skill positions are grouped as ``OTHER``.
    """
    usable_rows, box_rows = read_with_results(spark, data_dir)
    pos_groups = F.array(
        F.when(is_skill_position(), F.col("pos")).otherwise("OTHER"), F.lit("ALL")
    )
    error = F.col("fpt") - F.col("points")
    return (
        get_pregame_forecasts(usable_rows, box_rows)
        .join(get_actual_points(box_rows), PLAYER_WEEK)
        .withColumn("pos", F.explode(pos_groups))
        .groupBy("site", "season", "pos")
        .agg(
            F.count("*").alias("forecast_count"),
            F.avg("fpt").alias("mean_fpt"),
            F.avg("points").alias("mean_points"),
            F.avg(F.abs(error)).alias("mae"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
        )
    )


def approx_outcome_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of actual points, bucketed by the latest forecast.

    Returns one row per site, position and band of five projected points, with the 10th, 50th and
    90th percentiles (floor, median and ceiling).
    """
    usable_rows, box_rows = read_with_results(spark, data_dir)
    band = (F.floor(F.col("fpt") / BAND_WIDTH) * BAND_WIDTH).alias("fpt_band")
    quantiles = F.percentile_approx("points", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return (
        latest_forecasts(usable_rows)
        .join(get_actual_points(box_rows).filter(is_skill_position()), PLAYER_WEEK)
        .groupBy("site", "pos", band)
        .agg(
            F.count("*").alias("forecast_count"),
            *(
                quantiles[idx].alias(name)
                for idx, name in enumerate(["p10", "p50", "p90"])
            ),
        )
    )


def learned_site_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a blend of the four sites' forecasts per position and evaluate it on the latest season.

    Uses ridge regression on the player weeks with a pregame forecast from all four sites.
    ``mean_rmse`` is the baseline error, from the unweighted mean of their forecasts.
    """
    usable_rows, box_rows = read_with_results(spark, data_dir)
    examples = (
        get_pregame_forecasts(usable_rows, box_rows)
        .groupBy(*PLAYER_WEEK)
        .agg(*(get_site_points(site).alias(site) for site in PROJECTION_SITES))
        .dropna(subset=PROJECTION_SITES)
        .join(get_actual_points(box_rows).filter(is_skill_position()), PLAYER_WEEK)
        .withColumn("is_test", F.col("season") == F.lit(get_latest_season(box_rows)))
    )
    moments = compute_moments_by_group(
        examples, ["pos", "is_test"], PROJECTION_SITES, "points"
    )
    baseline = LinearModel(0.0, [1 / len(PROJECTION_SITES)] * len(PROJECTION_SITES))
    blends = []
    for pos in SKILL_POSITIONS:
        if train := moments.get((pos, False)):
            blend, test = train.fit(penalty=1.0), moments.get((pos, True))
            errors = [test.rmse(model) if test else None for model in (blend, baseline)]
            counts = [train.count, test.count if test else 0]
            blends.append((pos, *counts, blend.intercept, *blend.weights, *errors))
    doubles = [
        "intercept",
        *(f"w_{site}" for site in PROJECTION_SITES),
        "blend_rmse",
        "mean_rmse",
    ]
    schema = "pos string, train_count bigint, test_count bigint"
    return spark.createDataFrame(
        blends, ", ".join([schema, *(f"{name} double" for name in doubles)])
    )


JOBS = [pregame_forecasts, site_accuracy, approx_outcome_ranges, learned_site_blend]
