"""Jobs that extract individual parts of a box score.

These jobs validate only the tables they read, and process game pages whether or not an index
links to them, so they still produce output for games that the full weekly box score has to drop.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.functions.arrays import bind, drop_first
from yardbook.functions.elements import selected_elements
from yardbook.functions.readings import filled_header, filled_rows
from yardbook.functions.spans import expand_row
from yardbook.functions.text import clean_text, split_packed, to_integer
from yardbook.keys import CRAWL_WEEK, GAME, LEAGUE_WEEK
from yardbook.operators.cells import unnest
from yardbook.operators.html import Reading, parse_pages
from yardbook.operators.joins import join_summary
from yardbook.plans.pages.quarantine import quarantine
from yardbook.runtime import new_scratch_path, run_concurrently
from yardbook.sites import box, box_scores, sheets
from yardbook.sites.catalog import BOX
from yardbook.sites.wide import wide_table
from yardbook.sources.clubs import read_clubs
from yardbook.sources.layouts import read_layouts
from yardbook.sources.tables import read_table, write_table

# Maps each player statistic that sums to a team total to that total's column in the team layout.
TEAM_TOTAL_COLUMN_MAP = {
    "pass_comp": "def_pass_comp",
    "pass_att": "def_pass_att",
    "pass_yd": "def_pass_yd_gross",
    "pass_td": "def_pass_td",
    "pass_int": "def_int",
    "rush_att": "def_rush_att",
    "rush_yd": "def_rush_yd",
    "rush_td": "def_rush_td",
}


def game_link_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the game links from each week's index page and join them to the stored game pages.

    Returns one row per game summary with a link. ``game_page_id`` is null for unfetched games.
    """
    fetches = read_table(spark, data_dir, "stored_pages").filter(BOX.owns_row())
    links = box_scores.extract_game_links(
        sheets.check_current_pages(fetches, box.index_reader())
    )
    game_pages = sheets.get_latest_fetches(
        sheets.filter_successful_fetches(fetches).drop("html")
    ).filter(box.is_game_page())
    game_pages = game_pages.withColumnsRenamed(
        {"url": "game_url", "page_id": "game_page_id"}
    )
    return join_summary(links, game_pages, [*CRAWL_WEEK, "game_url"], "left").select(
        *LEAGUE_WEEK,
        "index_page_id",
        "summary_no",
        "games_listed",
        "game_url",
        "game_page_id",
    )


def player_sections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a wide table for each of the four player sections, and return them in long format.

    Returns one row per player row and statistic. Each section is validated independently, so
    schema drift in a kicking table does not drop the game's offence rows.
    """
    out_dir = out_dir or new_scratch_path(spark, "sections")
    layouts = read_layouts(spark, data_dir)
    reader = box.game_reader(box.sections(layouts))
    sections = sheets.explode_sheets(sheets.keep_current_pages(spark, data_dir, reader))
    rows = box_scores.extract_section_rows(sections)
    writes = [
        partial(
            write_table,
            box_scores.build_section_table(rows, layouts, name),
            f"{out_dir}/{name}",
        )
        for name in box.SECTIONS
    ]
    run_concurrently(spark, partial(quarantine, sections, out_dir), *writes)
    id_columns = [*GAME, "page_id", "section", "row_no", *box_scores.PLAYER]
    section_rows = rows.withColumn("section", F.col("layout_code"))
    return wide_table(layouts, BOX, [], box.SECTIONS).melt(section_rows, *id_columns)


def team_defense(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Derive what each team's defence allowed in each game from its opponent's totals.

    Returns two rows per game page with a valid team table; the other game pages are quarantined.
    """
    layouts = read_layouts(spark, data_dir)
    clubs = read_clubs(spark, data_dir)
    reader = box.game_reader(box.team_stats(layouts, clubs))
    checked = sheets.keep_current_pages(spark, data_dir, reader)
    quarantine(checked, out_dir or new_scratch_path(spark, "defense"))
    return box_scores.defenses(checked, layouts, clubs).drop("playoffs")


def player_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive one position per game and player id from the home and visitor snap counts.

    The statistics tables have no positions, and a player's position may change between games.
    """
    checked = sheets.read_current_pages(
        spark, data_dir, box.game_reader(box.snap_counts())
    )
    return box_scores.positions(checked).drop("playoffs")


def team_game_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's own totals in long format, including statistics not in any layout.

    There is one row per team, statistic and part of a hyphen-delimited value. Only the table's
    shape is validated, so the result also includes the contents of rejected pages.
    """
    fetches = read_table(spark, data_dir, "stored_pages").filter(BOX.owns_row())
    game_pages = sheets.current_pages(fetches).filter(box.is_game_page())
    table = F.get(selected_elements(), 0)
    max_columns = F.lit(4)
    table_struct = F.struct(
        filled_header(table, max_columns)["labels"].alias("labels"),
        F.transform(
            filled_rows(table, max_columns), lambda row: expand_row(row, max_columns)
        ).alias("rows"),
    )
    parsed = parse_pages(game_pages, {f"table#{box.TEAM_STATS}": Reading.FILLED})
    tables = parsed.select(*GAME, "page_id", F.inline(F.array(table_struct)))

    def keep_first_row_per_label(row_labels: Column) -> Column:
        return F.filter(
            "rows", lambda row, i: F.array_position(row_labels, row[0]) == i + 1
        )

    deduplicated_rows = bind(
        F.transform("rows", lambda row: row[0]), keep_first_row_per_label
    )
    team_values = F.arrays_zip(
        drop_first(F.col("labels"), 1).alias("team"),
        drop_first(F.col("row"), 1).alias("value"),
    )
    stats = (
        tables.filter(F.size("labels") == 3)
        .withColumn("row", F.explode(deduplicated_rows))
        .select(
            *GAME, "page_id", F.col("row")[0].alias("stat_label"), F.inline(team_values)
        )
        .select(
            *GAME,
            "page_id",
            "team",
            "stat_label",
            split_packed(F.col("value")).alias("pieces"),
        )
    )
    stat_parts = unnest(stats, "pieces", "piece_no", "piece_text")
    return stat_parts.withColumn("piece_value", to_integer(F.col("piece_text")))


def box_score_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the team totals that differ from the sum over the team's players on the same page.

    A mismatch indicates a missing, duplicate or misparsed player row, which header validation
    cannot detect.
    """
    layouts = read_layouts(spark, data_dir)
    clubs = read_clubs(spark, data_dir)
    reader = box.game_reader(
        box.sections(layouts, (box.OFFENSE,)), box.team_stats(layouts, clubs)
    )
    valid_pages = sheets.read_current_pages(spark, data_dir, reader).filter(
        sheets.is_valid()
    )
    rows = sheets.explode_sheet_rows(sheets.explode_sheets(valid_pages))
    combined_table = wide_table(layouts, BOX, [], [box.OFFENSE, box.TEAM_STATS])
    wide_rows = combined_table.only(
        "team", *TEAM_TOTAL_COLUMN_MAP, *TEAM_TOTAL_COLUMN_MAP.values()
    ).fill(rows, *GAME, "page_id")
    comparisons = [
        F.struct(
            F.lit(stat).alias("stat"),
            F.max(total).alias("team_total"),
            F.coalesce(F.sum(stat), F.lit(0)).alias("player_sum"),
        )
        for stat, total in TEAM_TOTAL_COLUMN_MAP.items()
    ]
    by_team = wide_rows.groupBy(
        *GAME, "page_id", clean_text(F.col("team")).alias("team")
    )
    return (
        by_team.agg(F.array(*comparisons).alias("compared"))
        .select(*GAME, "page_id", "team", F.inline("compared"))
        .withColumn("difference", F.col("player_sum") - F.col("team_total"))
        .filter(F.col("difference") != 0)
    )


JOBS = [
    game_link_discovery,
    player_sections,
    team_defense,
    player_positions,
    team_game_totals,
    box_score_reconciliation,
]
