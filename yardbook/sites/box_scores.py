"""Transform validated ``box`` pages into one row per player or team defence per game."""

from dataclasses import replace
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardbook.functions.arrays import nested_literal, index_of
from yardbook.functions.text import blank_to_null
from yardbook.keys import CRAWL_WEEK
from yardbook.operators.cells import unnest
from yardbook.sites import box, sheets
from yardbook.sites.catalog import BOX
from yardbook.sites.wide import WideTable, wide_table
from yardbook.sources.clubs import ClubLookup
from yardbook.sources.layouts import Layouts

GAME_PAGE_KEY = [*CRAWL_WEEK, "game_id", "page_id"]
PLAYER = ["player_name", "player_id", "team"]
_ALL_SECTIONS = "all_sections"


def extract_game_links(checked: DataFrame) -> DataFrame:
    """Return one row per game link on each index page, keeping duplicates."""
    index_pages = sheets.explode_sheets(
        checked.filter(BOX.owns_row() & ~box.is_game_page())
    )
    return sheets.explode_sheet_rows(index_pages).select(
        *CRAWL_WEEK,
        F.col("page_id").alias("index_page_id"),
        F.col("row_no").alias("summary_no"),
        F.col("total").alias("games_listed"),
        F.col("cells")[0].alias("game_url"),
    )


def linked_games(checked: DataFrame) -> DataFrame:
    """Return the valid game pages linked from an index page of the same week, once each."""
    links = extract_game_links(checked).select(
        *CRAWL_WEEK, F.col("game_url").alias("url")
    )
    games = checked.filter(BOX.owns_row() & box.is_game_page() & sheets.is_valid())
    return games.join(links, [*CRAWL_WEEK, "url"], "semi")


def _player_identity_columns() -> dict[str, Column]:
    """Return a section row's player name, id and team, with blanks converted to null."""
    raw_values = [F.get("cells", 0), F.col("player_id"), F.get("cells", 1)]
    return {name: blank_to_null(text) for name, text in zip(PLAYER, raw_values)}


def extract_section_rows(game_sheets: DataFrame) -> DataFrame:
    """Return the player rows of the valid sections."""
    valid_sections = game_sheets.filter(
        F.col("layout_code").isin(box.SECTIONS) & sheets.is_valid()
    )
    return sheets.explode_sheet_rows(valid_sections).withColumns(
        _player_identity_columns()
    )


def build_section_table(rows: DataFrame, layouts: Layouts, section: str) -> DataFrame:
    """Build a wide, typed table from one section of :func:`extract_section_rows`."""
    stats_table = wide_table(layouts, BOX, [], [section]).statistics_only()
    section_rows = rows.filter(F.col("layout_code") == section)
    return stats_table.fill(section_rows, *GAME_PAGE_KEY, "row_no", *PLAYER)


def _snap_count_entries() -> Column:
    """Return ``player_id``, ``pos`` and ``side`` for a page's snap-count rows, visitors last."""
    sides = nested_literal(box.SNAP_SIDES, "map<string, string>")

    def extract_entries(sheet: Column) -> Column:
        def build_entry(row: Column) -> Column:
            pos = blank_to_null(row["pos"])
            side = sides[sheet["layout_code"]].alias("side")
            return F.struct(row["player_id"].alias("player_id"), pos.alias("pos"), side)

        return F.transform(sheet["rows"], build_entry)

    snap_sheets = F.filter(
        "sheets", lambda sheet: F.map_contains_key(sides, sheet["layout_code"])
    )
    return F.flatten(F.transform(snap_sheets, extract_entries))


def positions(checked: DataFrame) -> DataFrame:
    """Return one position per player id and valid page, taken from the last snap-count entry."""
    entries = unnest(
        checked.filter(sheets.is_valid()).withColumn("all", _snap_count_entries()),
        "all",
        "number",
        "one",
    )
    last_entries = entries.groupBy(*GAME_PAGE_KEY, "one.player_id").agg(
        F.max_by("one", "number").alias("last"),
        F.count("*").cast("int").alias("listings"),
    )
    return last_entries.select(*GAME_PAGE_KEY, "last.*", "listings")


def _swap_opponent_values(teams: Column) -> Column:
    """Swap the two teams' values. Both rows are in one array, so there is no shuffle."""
    return F.zip_with(
        teams,
        F.reverse(teams),
        lambda team, opponent: team.withField("stretches", opponent["stretches"]),
    )


@cache
def defense_table(layouts: Layouts) -> WideTable:
    """Return the table definition for team defence statistics."""
    return wide_table(layouts, BOX, [], [box.TEAM_STATS])


def defenses(checked: DataFrame, layouts: Layouts, clubs: ClubLookup) -> DataFrame:
    """Return two rows per valid page: each team's totals allowed, i.e. its opponent's totals."""
    totals = sheets.explode_sheets(checked.filter(sheets.is_valid()))
    totals = totals.filter(F.col("layout_code") == box.TEAM_STATS)
    rows = sheets.explode_sheet_rows(
        totals.withColumn("rows", _swap_opponent_values(F.col("rows")))
    )
    defense_rows = rows.withColumns(
        {"club": clubs.of(F.col("team")), "pos": F.lit("DST")}
    )
    return defense_table(layouts).fill(
        defense_rows, *GAME_PAGE_KEY, "club", "team", "pos"
    )


@cache
def table(layouts: Layouts) -> WideTable:
    """Return the weekly output's definition. A player's cells concatenate the four sections."""
    codes = [box.OFFENSE, box.DEFENSE, box.TEAM_STATS, box.KICKING, box.RETURNS]
    base_table = wide_table(layouts, BOX, [*PLAYER, "pos"], codes)
    section_columns = [
        None if name in PLAYER else name
        for s in box.SECTIONS
        for name in base_table.places[s]
    ]
    return replace(
        base_table, places=base_table.places | {_ALL_SECTIONS: section_columns}
    )


def weekly_rows(checked: DataFrame, layouts: Layouts, clubs: ClubLookup) -> DataFrame:
    """Return the players and both team defences of each valid game linked from its week's index.

    This is a full outer join of the sections on the player, implemented as a single aggregation.
    Each group holds one player's entries on one page, and exploding each section in turn pairs
    duplicate entries just as the joins would. ``checked`` is read twice, so materialize it first.
    """
    output_table = table(layouts)
    codes = [*box.SECTIONS, box.TEAM_STATS]
    layout_cells = [
        F.when(F.col("layout_code") == code, F.col("cells")) for code in codes
    ]
    merged = (
        _rows_with_player_identity(linked_games(checked), codes, clubs)
        .groupBy(*GAME_PAGE_KEY, *PLAYER, "pos")
        .agg(
            *(
                F.collect_list(cells).alias(code)
                for code, cells in zip(codes, layout_cells)
            )
        )
    )
    for code in codes:
        merged = merged.withColumn(code, F.explode_outer(code))
    padded_sections = [
        F.coalesce(
            section,
            nested_literal([None] * len(output_table.places[section]), "array<string>"),
        )
        for section in box.SECTIONS
    ]
    aligned_columns = {
        "layout_code": F.nvl2(
            box.TEAM_STATS, F.lit(box.TEAM_STATS), F.lit(_ALL_SECTIONS)
        ),
        "cells": F.coalesce(box.TEAM_STATS, F.concat(*padded_sections)),
    }
    return output_table.fill(merged.withColumns(aligned_columns), *GAME_PAGE_KEY)


def extract_offense_rows(
    checked: DataFrame, layouts: Layouts, clubs: ClubLookup
) -> DataFrame:
    """Return the offence rows that feed :func:`weekly_rows`, each with its source ``row_no``."""
    offense_rows = _rows_with_player_identity(
        linked_games(checked), [box.OFFENSE], clubs
    )
    stats_table = wide_table(layouts, BOX, [], [box.OFFENSE]).statistics_only()
    return stats_table.fill(offense_rows, *GAME_PAGE_KEY, "row_no", *PLAYER, "pos")


def _rows_with_player_identity(
    games: DataFrame, codes: list[str], clubs: ClubLookup
) -> DataFrame:
    """Return the rows of the given layouts with player name, id, team and position added."""
    is_team = F.col("layout_code") == box.TEAM_STATS
    # Reverse the entries so that a first-match lookup returns a player's last entry.
    with_snaps = games.withColumn("snaps", F.reverse(_snap_count_entries()))
    with_snaps = with_snaps.withColumns(
        {"snap_ids": F.col("snaps.player_id"), "snaps": F.col("snaps.pos")}
    )
    game_sheets = sheets.explode_sheets(with_snaps).filter(
        F.col("layout_code").isin(codes)
    )
    adjusted_rows = F.when(is_team, _swap_opponent_values(F.col("rows"))).otherwise(
        F.col("rows")
    )

    player = _player_identity_columns()
    player["pos"] = F.get("snaps", index_of(F.col("snap_ids"), player["player_id"]))
    team = {
        "player_name": clubs.of(F.col("team")),
        "team": F.col("team"),
        "pos": F.lit("DST"),
    }
    identity_columns = {
        name: F.when(is_team, team.get(name)).otherwise(player[name]) for name in player
    }
    return sheets.explode_sheet_rows(
        game_sheets.withColumn("rows", adjusted_rows)
    ).withColumns(identity_columns)
