"""Data quality checks and coverage metrics for scraped forecasts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.keys import LEAGUE_WEEK, PLAYER_WEEK
from yardbook.operators.joins import join_summary
from yardbook.plans.forecasts.usable import (
    FORECAST_KEYS,
    with_identity_keys,
    read_valid_forecasts,
)
from yardbook.plans.results.final_rows import build_matchups, read_box_rows
from yardbook.runtime import new_scratch_path
from yardbook.sources.clubs import ClubLookup, read_clubs
from yardbook.sources.tables import read_table, write_table

# HyperLogLog sketches with 2**15 buckets have a standard error of about 0.6%.
SKETCH_BITS = 15


def _parse_opponent(clubs: ClubLookup) -> Column:
    """Resolve ``opp`` to a club, stripping the leading ``@`` that marks an away game."""
    return clubs.of(F.regexp_replace("opp", r"\A@", ""))


def team_lookup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resolve each forecast's team and opponent to clubs, and quarantine rows with unknown teams.

    Returns one row per distinct forecast row; ``status`` is ``ok``, ``unknown`` or ``missing``.
    """
    out_dir = out_dir or new_scratch_path(spark, "teams")
    clubs = read_clubs(spark, data_dir)
    rows = read_table(spark, data_dir, "forecast_rows")
    team = F.col("team")
    club = clubs.of(F.col("team"))
    is_unknown = team.isNotNull() & club.isNull()
    write_table(rows.filter(is_unknown).distinct(), f"{out_dir}/quarantine")
    status = (
        F.when(team.isNull(), "missing").when(is_unknown, "unknown").otherwise("ok")
    )
    codes = rows.select("row_id", "site", "team", "opp").distinct()
    resolved = codes.withColumns(
        {"club": club, "opp_club": _parse_opponent(clubs), "status": status}
    )
    return resolved.select(
        "row_id", "site", "team", "club", "opp", "opp_club", "status"
    )


def forecast_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, incomplete and conflicting forecast rows per site and season.

    Rows conflict when one scrape has multiple valid rows for the same name and club, for example
    when two players share a name.
    """
    rows = with_identity_keys(
        read_table(spark, data_dir, "forecast_rows"), read_clubs(spark, data_dir)
    )
    key_counts = rows.groupBy(
        *FORECAST_KEYS, "scraped_at", F.col("fpt").isNull().alias("no_fpt")
    ).agg(F.count("*").alias("copies"), F.count_distinct("row_id").alias("rows"))
    no_name = F.col("name_key").isNull()
    no_club = F.col("club").isNull()
    no_fpt = F.col("no_fpt")
    is_valid = ~(no_name | no_club | no_fpt)
    metric_conditions = {
        "no_name_rows": no_name,
        "no_club_rows": no_club,
        "no_fpt_rows": no_fpt,
        "usable_rows": is_valid,
        "clashing_rows": is_valid & (F.col("rows") > 1),
    }
    return key_counts.groupBy("site", "season").agg(
        F.sum("copies").alias("input_rows"),
        F.sum(F.col("copies") - F.col("rows")).alias("repeated_rows"),
        *(
            F.sum(F.when(condition, F.col("rows")).otherwise(0)).alias(name)
            for name, condition in metric_conditions.items()
        ),
    )


def approx_player_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct players and player weeks per season, by site and overall (``ALL``).

    HyperLogLog sketches are merged across sites, so the rows are read once and never shuffled.
    """
    metric_keys = {
        "players": ["league_id", "name_key", "club"],
        "player_weeks": PLAYER_WEEK,
    }
    sketches = (
        read_valid_forecasts(spark, data_dir)
        .groupBy("site", "season")
        .agg(
            F.count("*").alias("row_count"),
            *(
                F.hll_sketch_agg(F.xxhash64(*keys), SKETCH_BITS).alias(name)
                for name, keys in metric_keys.items()
            ),
        )
    )
    return (
        sketches.groupingSets([["site", "season"], ["season"]], "site", "season")
        .agg(
            F.sum("row_count").alias("row_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in metric_keys
            ),
        )
        .fillna("ALL", ["site"])
    )


def scrape_schedule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag scrapes in which most matchups differ from the games played in the recorded week.

    Some sites return the current week regardless of the week requested, with no indication on the
    page. Only clubs whose game appears in the box scores are checked.
    """
    clubs = read_clubs(spark, data_dir)
    scrape_keys = ["site", *LEAGUE_WEEK, "scraped_at"]
    matchup_cols = [
        clubs.of(F.col("team")).alias("club"),
        _parse_opponent(clubs).alias("opponent"),
    ]
    rows = read_table(spark, data_dir, "forecast_rows")
    scraped_matchups = rows.select(*scrape_keys, *matchup_cols).dropna().distinct()
    # The opponent set is bounded by the small number of clubs, regardless of games per week.
    actual_matchups = build_matchups(read_box_rows(spark, data_dir, clubs)).groupBy(
        *LEAGUE_WEEK, "club"
    )
    actual_matchups = actual_matchups.agg(F.collect_set("opponent").alias("met"))
    return (
        join_summary(scraped_matchups, actual_matchups, [*LEAGUE_WEEK, "club"])
        .groupBy(*scrape_keys)
        .agg(
            F.count("*").alias("matchups"),
            F.count_if(F.array_contains("met", F.col("opponent"))).alias("confirmed"),
        )
        .withColumn("suspect", F.col("confirmed") * 2 < F.col("matchups"))
    )


JOBS = [
    team_lookup,
    forecast_quality_report,
    approx_player_coverage,
    scrape_schedule_check,
]
