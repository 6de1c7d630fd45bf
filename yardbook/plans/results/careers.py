"""Build a weekly history for each player by merging all sources of game results.

A *stat line* is one player's statistics for one league week, as reported by one source. Within a
source, lines are ordered by ``version`` (page, row or file id), then ``line_no`` (position in it).
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yardbook.functions.arrays import index_of
from yardbook.functions.scoring import fantasy_points_x100
from yardbook.functions.seasons import saved_week
from yardbook.functions.text import blank_to_null, clean_text, to_integer
from yardbook.keys import LEAGUE_WEEK
from yardbook.operators.latest import latest
from yardbook.plans.archive import legacy_files as archive
from yardbook.plans.pages.publishing import box_job
from yardbook.plans.pages.quarantine import quarantine
from yardbook.plans.results.final_rows import STATISTICS, get_latest_player_rows
from yardbook.runtime import materialize, new_scratch_path, run_concurrently
from yardbook.sites import box_scores, sheets
from yardbook.sites.catalog import BOX
from yardbook.sources.clubs import ClubLookup, read_clubs
from yardbook.sources.layouts import Layouts, read_layouts
from yardbook.sources.tables import read_table, write_table

# Ordered from lowest to highest priority.
SOURCES = ["archive", "rows", "pages"]
_STAT_LINE_COLUMNS = ["player_name", "team", "pos", *STATISTICS]


def stat_lines_from_pages(
    checked_pages: DataFrame, layouts: Layouts, clubs: ClubLookup
) -> DataFrame:
    """Extract stat lines from valid, linked game pages.

    Playoff week numbers continue from the regular season.
    """
    rows = box_scores.extract_offense_rows(checked_pages, layouts, clubs).withColumn(
        "week_no", saved_week()
    )
    return _select_stat_lines(rows, "pages", F.col("page_id"), F.col("row_no"))


def stat_lines_from_box_rows(box_rows: DataFrame) -> DataFrame:
    """Return the latest scraped stat line for each game and player."""
    return _select_stat_lines(
        get_latest_player_rows(box_rows, *_STAT_LINE_COLUMNS),
        "rows",
        F.col("row_id"),
        F.lit(0),
    )


def stat_lines_from_archive(files: DataFrame, layouts: Layouts) -> DataFrame:
    """Parse the well-formed records of the latest box files, resolving columns by header label."""
    names = ["player_id", *_STAT_LINE_COLUMNS]
    labels = layouts.out_labels(BOX.name)
    column_indices = F.array(
        *(index_of(F.col("header"), labels[name]) for name in names)
    )
    records = archive.explode_records(files.withColumn("places", column_indices))

    def parse_field(index: int, name: str) -> Column:
        field = F.get("fields", F.col("places")[index])
        return (
            to_integer(field)
            if name in STATISTICS
            else F.when(archive.is_value(field), field)
        )

    parsed_columns = {
        name: parse_field(index, name) for index, name in enumerate(names)
    }
    rows = records.filter(archive.is_well_formed()).withColumns(parsed_columns)
    return _select_stat_lines(rows, "archive", F.col("file_id"), F.col("record_no"))


def _select_stat_lines(
    rows: DataFrame, source: str, version: Column, line_no: Column
) -> DataFrame:
    lineage_columns = (
        F.lit(source).alias("source"),
        version.alias("version"),
        line_no.alias("line_no"),
    )
    return rows.select(*LEAGUE_WEEK, "player_id", *lineage_columns, *_STAT_LINE_COLUMNS)


def careers(stat_lines: DataFrame, clubs: ClubLookup) -> DataFrame:
    """Deduplicate stat lines by league week and player id, then add running career totals.

    Lines need a player id and at least one statistic. The latest line from the highest-priority
    source is kept. Deduplicating first keeps window partitions small, at one row per week.
    """
    valid_lines = stat_lines.dropna(subset=["player_id"]).dropna(
        "all", subset=STATISTICS
    )
    prioritized = valid_lines.withColumn(
        "trust", F.array_position(F.lit(SOURCES), F.col("source"))
    )
    player_weeks = latest(
        prioritized, [*LEAGUE_WEEK, "player_id"], ["trust", "version", "line_no"]
    )
    career_window = Window.partitionBy("league_id", "player_id").orderBy(
        "season", "week_no"
    )
    return player_weeks.select(
        *LEAGUE_WEEK,
        "player_id",
        "source",
        blank_to_null(clean_text(F.col("player_name"))).alias("player_name"),
        clubs.of(F.col("team")).alias("club"),
        "pos",
        *STATISTICS,
        (fantasy_points_x100() / 100).alias("points"),
        F.row_number().over(career_window).alias("career_weeks"),
        (F.sum(fantasy_points_x100()).over(career_window) / 100).alias("career_points"),
    )


def player_career_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the CSV archive, the stored box rows and the game pages into one history per player.

    Returns one row per league week and player id, with cumulative career weeks and points. It is
    written to ``out_dir``, partitioned by season, alongside quarantined pages and malformed records.
    """
    out_dir = out_dir or new_scratch_path(spark, "careers")
    layouts = read_layouts(spark, data_dir)
    clubs = read_clubs(spark, data_dir)
    box_files = archive.get_latest_files(
        read_table(spark, data_dir, "export_files"), [BOX]
    )
    checked_pages, files = run_concurrently(
        spark,
        partial(
            sheets.keep_current_pages, spark, data_dir, *box_job(layouts, clubs).readers
        ),
        partial(materialize, box_files),
    )
    lines_by_source = [
        stat_lines_from_pages(checked_pages, layouts, clubs),
        stat_lines_from_box_rows(read_table(spark, data_dir, "box_rows")),
        stat_lines_from_archive(files, layouts),
    ]
    history = careers(reduce(DataFrame.unionByName, lines_by_source), clubs)
    malformed = archive.malformed_records(archive.explode_records(files))
    written_history, *_ = run_concurrently(
        spark,
        partial(write_table, history, f"{out_dir}/history", "season"),
        partial(write_table, malformed, f"{out_dir}/malformed_records"),
        partial(quarantine, checked_pages, out_dir),
    )
    return written_history


JOBS = [player_career_history]
