"""Consensus forecasts per player week, weighting sites equally regardless of scrape frequency."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yardbook.functions.arrays import median, most_frequent
from yardbook.functions.scoring import is_skill_position
from yardbook.keys import LEAGUE_WEEK, PLAYER_WEEK
from yardbook.operators.tiers import assign_tiers
from yardbook.plans.forecasts.usable import (
    PROJECTED_STATS,
    PROJECTION_SITES,
    latest_forecasts,
    get_site_points,
    read_valid_forecasts,
)

POSITION_WEEK_KEYS = [*LEAGUE_WEEK, "pos"]
TOP_RANKS = 10
TIER_COUNT = 5


def _majority_position() -> Column:
    # With one value per site, collecting a short list is much cheaper than a counting aggregate.
    return most_frequent(F.collect_list("pos")).alias("pos")


def consensus_projections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the sites' latest forecasts per player week, with one points column per site.

    Each statistic is averaged over the sites that report it. The position is the most frequent one.
    """
    forecasts = latest_forecasts(
        read_valid_forecasts(spark, data_dir), "pos", *PROJECTED_STATS
    )
    return forecasts.groupBy(*PLAYER_WEEK).agg(
        _majority_position(),
        F.count("*").cast("int").alias("site_count"),
        *(F.avg(stat).alias(stat) for stat in PROJECTED_STATS),
        F.avg("fpt").alias("fpt_mean"),
        median(F.collect_list("fpt")).alias("fpt_median"),
        F.min("fpt").alias("fpt_min"),
        F.max("fpt").alias("fpt_max"),
        *(get_site_points(site).alias(f"fpt_{site}") for site in PROJECTION_SITES),
    )


def compute_consensus_points(usable_rows: DataFrame) -> DataFrame:
    """Return ``pos``, ``site_count`` and mean ``fpt`` for each player week at a skill position.

    The mean is rounded so that floating-point summation order cannot break ties.
    """
    by_player_week = latest_forecasts(usable_rows, "pos").groupBy(*PLAYER_WEEK)
    return by_player_week.agg(
        _majority_position(),
        F.count("*").cast("int").alias("site_count"),
        F.round(F.avg("fpt"), 4).alias("fpt"),
    ).filter(is_skill_position())


def weekly_position_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten players per position and league week by consensus points, including ties."""
    rank = F.rank().over(Window.partitionBy(*POSITION_WEEK_KEYS).orderBy(F.desc("fpt")))
    # Spark also applies the rank limit before the shuffle, so this scales to large leagues.
    return (
        compute_consensus_points(read_valid_forecasts(spark, data_dir))
        .select(
            *POSITION_WEEK_KEYS,
            "name_key",
            "club",
            rank.alias("pos_rank"),
            "site_count",
            "fpt",
        )
        .filter(F.col("pos_rank") <= TOP_RANKS)
    )


def player_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster players into five tiers by consensus points, per position and league week.

    Tier 1 is the best. Tier boundaries fall at natural breaks, so players within a tier are
    roughly interchangeable.
    """
    players = compute_consensus_points(read_valid_forecasts(spark, data_dir)).drop(
        "site_count"
    )
    tiered = assign_tiers(players, POSITION_WEEK_KEYS, "fpt", TIER_COUNT)
    return tiered.select(
        *POSITION_WEEK_KEYS, "name_key", "club", "fpt", "tier", "tier_mean"
    )


JOBS = [consensus_projections, weekly_position_ranks, player_tiers]
