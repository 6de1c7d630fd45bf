"""Cross-site forecast comparisons that do not require actual results."""

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.functions.scoring import fantasy_points_x100
from yardbook.keys import PLAYER_WEEK
from yardbook.plans.forecasts.usable import (
    PROJECTED_STATS,
    latest_forecasts,
    read_valid_forecasts,
)
from yardbook.runtime import materialize

MIN_SITES = 3
WEIGHT_PASSES = 10
# Rates that differ between the common scoring systems, in hundredths of a point.
RECEPTION_RATES = [0, 50, 100]
PASS_TD_RATES = [400, 600]


def _build_site_pairs(usable_rows: DataFrame) -> DataFrame:
    """Return all forecast pairs (``a``, ``b``) for each player week, including self-pairs.

    A player week has one latest forecast per site, so four sites produce at most ten rows.
    """
    forecasts = F.sort_array(F.collect_list(F.struct("site", "fpt"))).alias("forecasts")
    weekly = latest_forecasts(usable_rows).groupBy(*PLAYER_WEEK).agg(forecasts)
    pairs = weekly.withColumn("a", F.explode("forecasts")).withColumn(
        "b", F.explode("forecasts")
    )
    return pairs.where(F.col("a.site") <= F.col("b.site")).select(
        "season",
        F.col("forecasts.site").alias("sites"),
        F.col("a.site").alias("site_a"),
        F.col("b.site").alias("site_b"),
        F.col("a.fpt").alias("a"),
        F.col("b.fpt").alias("b"),
    )


def site_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure pairwise agreement between sites on projected points and player coverage.

    Returns one row per season and site pair. ``only_a`` and ``only_b`` count the player weeks
    covered by only one of the two sites.
    """
    both_vary = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    correlation = F.try_divide(
        F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b")
    )
    pair_stats = (
        _build_site_pairs(read_valid_forecasts(spark, data_dir))
        .groupBy("season", "site_a", "site_b")
        .agg(
            F.count("*").alias("common_count"),
            F.avg(F.abs(F.col("a") - F.col("b"))).alias("mean_abs_gap"),
            F.when(both_vary, correlation).alias("correlation"),
        )
    )
    pair_stats = materialize(pair_stats)
    # A self-pair's common_count is the total number of player weeks the site covers.
    self_pairs = pair_stats.where(F.col("site_a") == F.col("site_b"))
    comparisons = pair_stats.where(F.col("site_a") < F.col("site_b"))
    for side in "ab":
        coverage = self_pairs.select(
            "season", f"site_{side}", F.col("common_count").alias("covered")
        )
        comparisons = comparisons.join(coverage, ["season", f"site_{side}"])
        exclusive_count = F.col("covered") - F.col("common_count")
        comparisons = comparisons.withColumn(f"only_{side}", exclusive_count).drop(
            "covered"
        )
    return comparisons.select(
        "season",
        "site_a",
        "site_b",
        "common_count",
        "only_a",
        "only_b",
        "mean_abs_gap",
        "correlation",
    )


def site_reliability_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively weight each site, per season, by its closeness to the weighted consensus.

    A site's squared distance from any weighted mean can be derived from the pairwise squared
    differences between sites. These are pre-aggregated for each distinct set of sites, so the
    iterations never rescan the forecast rows.
    """
    squared_diffs = (
        _build_site_pairs(read_valid_forecasts(spark, data_dir))
        .where(F.size("sites") >= MIN_SITES)
        .groupBy("season", F.to_json("sites").alias("sites"), "site_a", "site_b")
        .agg(
            F.count("*").alias("weeks"),
            F.sum((F.col("a") - F.col("b")) ** 2).alias("squared"),
        )
    )
    schema = "season int, site string, forecast_count bigint, mse double, weight double"
    return squared_diffs.groupBy("season").applyInPandas(_compute_site_weights, schema)


def _compute_site_weights(gaps: pd.DataFrame) -> pd.DataFrame:
    sites, a_idx = np.unique(gaps["site_a"], return_inverse=True)
    b_idx = np.searchsorted(sites, gaps["site_b"])
    set_idx, site_sets = pd.factorize(gaps["sites"])
    squared_diffs = np.zeros((len(site_sets), len(sites), len(sites)))
    squared_diffs[set_idx, a_idx, b_idx] = squared_diffs[set_idx, b_idx, a_idx] = gaps[
        "squared"
    ]
    week_counts = np.zeros(squared_diffs.shape[:2], np.int64)
    week_counts[set_idx, a_idx] = gaps["weeks"]
    forecast_counts = week_counts.sum(axis=0)

    weights = np.ones(len(sites))
    for _ in range(WEIGHT_PASSES):
        set_weights = (week_counts > 0) * weights
        set_weights /= set_weights.sum(axis=1, keepdims=True)
        pairwise_sse = np.einsum("sij,sj->si", squared_diffs, set_weights)
        consensus_sse = (
            pairwise_sse - (pairwise_sse * set_weights).sum(axis=1, keepdims=True) / 2
        )
        mse = consensus_sse.sum(axis=0, where=week_counts > 0) / forecast_counts
        weights = 1 / (mse + 1) / (1 / (mse + 1)).sum()
    season = gaps["season"].iloc[0]
    return pd.DataFrame(
        dict(
            season=season,
            site=sites,
            forecast_count=forecast_counts,
            mse=mse,
            weight=weights,
        )
    )


def site_scoring_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer which common scoring system best fits each site's points, per season.

    Averaging points across sites is only valid if they use the same scoring system, and none of
    them publishes its rules. The further ``rmse`` is below ``runner_up_rmse``, the more reliable
    the result.
    """

    def evaluate_fit(per_rec: int, per_pass_td: int) -> Column:
        error = (
            F.col("fpt") - fantasy_points_x100(rec=per_rec, pass_td=per_pass_td) / 100
        )
        return F.struct(
            F.sqrt(F.avg(error * error)).alias("rmse"),
            F.lit(per_rec / 100).alias("per_rec"),
            F.lit(per_pass_td / 100).alias("per_pass_td"),
        )

    fits = F.sort_array(
        F.array(
            *(evaluate_fit(*rates) for rates in product(RECEPTION_RATES, PASS_TD_RATES))
        )
    )
    forecasts = latest_forecasts(
        read_valid_forecasts(spark, data_dir), *PROJECTED_STATS
    )
    return forecasts.groupBy("site", "season").agg(
        F.count("*").alias("forecast_count"),
        *(fits[0][name].alias(name) for name in ("per_rec", "per_pass_td", "rmse")),
        fits[1]["rmse"].alias("runner_up_rmse"),
    )


JOBS = [site_agreement, site_reliability_weights, site_scoring_rules]
