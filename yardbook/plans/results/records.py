"""Maintain box-score records: upsert corrections, report changes and export weekly CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.functions.text import blank_to_dash
from yardbook.keys import GAME, LEAGUE_WEEK, PLAYER_GAME, SCRAPE_ORDER
from yardbook.operators.joins import join_summary
from yardbook.operators.merge import merge_on_shared_columns
from yardbook.plans.results.final_rows import STATISTICS
from yardbook.runtime import materialize_with_metrics, materialize, new_scratch_path
from yardbook.sources.keyed_table import KeyedTable
from yardbook.sources.layouts import FIXED_LABELS
from yardbook.sources.tables import read_table
from yardbook.sources.weekly_csv import WeeklyCsv

EXPORT_COLUMNS = [
    "game_id",
    "player_name",
    "player_id",
    "team",
    "pos",
    *STATISTICS,
    "def_yd",
    "def_to",
]


class BoxScoreStore:
    """Stores the full latest row per game and player, along with its first scrape timestamp."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"""league_id bigint, season int, week_no int, game_id string, player_id string,
            row_id bigint, first_scraped_at timestamp, scraped_at timestamp, player_name string,
            team string, pos string, {", ".join(f"{stat} bigint" for stat in STATISTICS)}"""
        self.rows = KeyedTable(spark, path, schema, PLAYER_GAME)

    def merge(self, box_rows: DataFrame) -> None:
        """Upsert a batch of new and corrected rows. Handles late-arriving and replayed rows."""
        player_rows = box_rows.filter(F.col("player_id").isNotNull())
        self.rows.upsert(
            player_rows.withColumn("first_scraped_at", F.col("scraped_at")),
            _deduplicate_player_games,
        )


def _deduplicate_player_games(rows: DataFrame) -> DataFrame:
    record = F.struct(*SCRAPE_ORDER, "player_name", "team", "pos", *STATISTICS)
    deduplicated = rows.groupBy(*PLAYER_GAME).agg(
        F.min("first_scraped_at").alias("first_scraped_at"),
        F.max(record).alias("winner"),
    )
    return deduplicated.select(*PLAYER_GAME, "first_scraped_at", "winner.*")


def box_stat_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the player statistics that changed between the first and the latest scrape of a game.

    Returns one row per game, player and changed statistic, including changes to or from null.
    """
    stat_line = F.struct(*SCRAPE_ORDER, *STATISTICS)
    changes = [
        F.struct(
            F.lit(stat).alias("stat"),
            F.col(f"first.{stat}").alias("old_value"),
            F.col(f"final.{stat}").alias("new_value"),
        )
        for stat in STATISTICS
    ]
    return (
        read_table(spark, data_dir, "box_rows")
        .filter(F.col("player_id").isNotNull())
        .groupBy(*PLAYER_GAME)
        .agg(F.min(stat_line).alias("first"), F.max(stat_line).alias("final"))
        .filter(F.col("first.row_id") != F.col("final.row_id"))
        .select(
            *PLAYER_GAME,
            F.inline(F.array(*changes)),
            F.col("final.scraped_at").alias("corrected_at"),
        )
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )


def box_csv_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export each league week's latest scrape as CSV and read it back.

    Rows are sorted by position and name before blanks and nulls are replaced with dashes, so rows
    without a position come last. ``line_no`` is not written; it is derived from file order on read.
    """
    weekly_csv = WeeklyCsv(spark, out_dir or new_scratch_path(spark, "export"))
    rows = read_table(spark, data_dir, "box_rows")
    latest_scrape_times = rows.groupBy(*LEAGUE_WEEK).agg(
        F.max("scraped_at").alias("scraped_at")
    )
    latest_rows = join_summary(
        rows, latest_scrape_times, [*LEAGUE_WEEK, "scraped_at"], "semi"
    ).distinct()
    formatted_columns = {
        f"shown_{name}": blank_to_dash(F.col(name)) for name in EXPORT_COLUMNS
    }
    labels = {
        column: FIXED_LABELS.get(name, name)
        for column, name in zip(formatted_columns, EXPORT_COLUMNS)
    }
    playoffs_flag = {"playoffs": F.lit(False)}
    materialized, metrics = materialize_with_metrics(
        latest_rows, materialize, records=F.count("*")
    )
    export_rows = materialized.withColumns(formatted_columns | playoffs_flag)
    sort_columns = ["pos", "player_name", "row_id"]
    weekly_csv.write(export_rows, export_rows, labels, sort_columns, metrics["records"])
    return weekly_csv.read_in_order(labels.values()).select(
        "league_id",
        "season",
        F.col("saved_week").alias("week_no"),
        F.col("place").cast("int").alias("line_no"),
        *(
            F.col(label).alias(name)
            for label, name in zip(labels.values(), EXPORT_COLUMNS)
        ),
    )


def natural_outer_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outer-join the passing, rushing and receiving tables on their shared columns.

    The join is null-safe, so a player with a null position is not split across multiple rows.
    """
    rows = read_table(spark, data_dir, "box_rows")
    player_columns = [*GAME, "scraped_at", "player_name", "player_id", "team", "pos"]
    return merge_on_shared_columns(
        rows.filter(F.col("pass_att") > 0).select(
            *player_columns, "pass_yd", "rush_yd"
        ),
        rows.filter(F.col("rush_att") > 0).select(
            *player_columns, "rush_yd", "rush_td"
        ),
        rows.filter(F.col("rec_tgt") > 0).select(*player_columns, "rec_yd"),
    )


JOBS = [box_csv_export, box_stat_corrections, natural_outer_merge]
