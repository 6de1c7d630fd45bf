"""Parsers for the ``box`` site, whose weekly index page links to one results page per game."""

from collections.abc import Callable, Sequence
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from yardbook.functions import elements as E
from yardbook.functions import readings, spans
from yardbook.functions.arrays import bind, nested_literal, index_of, drop_first
from yardbook.functions.headers import equals
from yardbook.functions.text import split_packed
from yardbook.operators.html import Reading
from yardbook.sites import sheets
from yardbook.sites.catalog import BOX
from yardbook.sources.clubs import ClubLookup
from yardbook.sources.layouts import Layouts

# HTML ids of the tables on a game page.
OFFENSE = "player_offense"
DEFENSE = "player_defense"
KICKING = "kicking"
RETURNS = "returns"
SECTIONS = [OFFENSE, DEFENSE, KICKING, RETURNS]
SNAP_SIDES = {"home_snap_counts": "home", "vis_snap_counts": "visitor"}
TEAM_STATS = "team_stats"

SUMMARIES_SELECTOR = "div.game_summaries"
SUMMARY_SELECTOR = f"{SUMMARIES_SELECTOR} div.game_summary"
GAME_LINK_SELECTOR = f"{SUMMARY_SELECTOR} td.gamelink a[href]"


def is_game_page() -> Column:
    """Return a predicate that is true for game pages and false for index pages."""
    return F.col("game_id").isNotNull()


def index_reader(root: str | None = None) -> sheets.PageReader:
    """Build an index page reader whose sheet has one row per linked game, containing its URL.

    Only the first summary block belongs to the page's week. ``total`` counts all games in that
    block, including those without a link.
    """
    return _index_reader(root or BOX.root)


@cache
def _index_reader(root: str) -> sheets.PageReader:
    elements = E.selected_elements()

    def parse_summary(summary: Column, index: Column) -> Column:
        href = E.get_attribute(
            E.first_match(E.filter_descendants(elements, summary), GAME_LINK_SELECTOR),
            "href",
        )
        url_row = spans.row_from_texts(F.array(F.concat(F.lit(root), href)))
        return F.when(href.isNotNull(), sheets.sheet_row(index, url_row))

    block = E.first_match(elements, SUMMARIES_SELECTOR)
    summaries = E.filter_by_selector(
        E.filter_descendants(elements, block), SUMMARY_SELECTOR
    )
    rows = F.array_compact(F.transform(summaries, parse_summary))
    content = sheets.table_content(sheets.plain_header(F.lit(["game_url"])), rows)
    missing_block_fault = sheets.fault(
        "table", block.isNull(), f"no '{SUMMARIES_SELECTOR}'"
    )
    sheet = sheets.build_sheet(
        F.lit(None), content, lambda *_: [missing_block_fault], F.array_size(summaries)
    )
    selectors = dict.fromkeys(
        [SUMMARIES_SELECTOR, SUMMARY_SELECTOR, GAME_LINK_SELECTOR], Reading.TEXT
    )
    return sheets.PageReader(BOX, selectors, F.array(sheet), only=~is_game_page())


class GameTableGroup(NamedTuple):
    """Game page tables that share parsing logic. ``read`` is the array of their parsed sheets."""

    ids: Sequence[str]
    reading: Reading
    read: Column
    parts: Sequence[sheets.TablePart] = ()
    columns: int = 0


def game_reader(*groups: GameTableGroup) -> sheets.PageReader:
    """Build a reader that parses and validates only the given table groups."""
    selectors = {
        f"table#{table_id}": group.reading for group in groups for table_id in group.ids
    }
    parsed_sheets = F.concat(*(group.read for group in groups))
    parts = [part for group in groups for part in group.parts]
    max_columns = max(group.columns for group in groups)
    return sheets.PageReader(
        BOX, selectors, parsed_sheets, parts, max_columns, is_game_page()
    )


def whole_game_reader(layouts: Layouts, clubs: ClubLookup) -> sheets.PageReader:
    """Build a reader that parses and validates all seven game page tables."""
    return game_reader(sections(layouts), snap_counts(), team_stats(layouts, clubs))


def _table_selector(table_id: Column) -> Column:
    return F.concat(F.lit("table#"), table_id)


def _table(table_id: Column) -> Column:
    return E.first_match(E.selected_elements(), _table_selector(table_id))


def _build_table_group(
    ids: Sequence[str],
    read_mode: Reading,
    parse_content: Callable[[Column], Column],
    validate: Callable[[Column, Column, Column], list[Column]],
) -> GameTableGroup:
    """Build a table group from parsing and validation functions.

    All tables are required except the returns table, which is absent from games with no returns.
    """

    def parse_table(table_id: Column) -> Column:
        missing_table_fault = sheets.fault(
            "table", _table(table_id).isNull(), "no table", table_id
        )
        return sheets.build_sheet(
            table_id,
            parse_content(table_id),
            lambda header, rows: [
                missing_table_fault,
                *validate(table_id, header, rows),
            ],
        )

    expected_ids = F.filter(
        F.lit(list(ids)),
        lambda table_id: (table_id != RETURNS) | _table(table_id).isNotNull(),
    )
    return GameTableGroup(ids, read_mode, F.transform(expected_ids, parse_table))


def _player_rows(table: Column) -> Column:
    def parse_row(row: Column, index: Column) -> Column:
        player_id = E.player_id(E.first_cell(row))
        return sheets.sheet_row(index, readings.raw_row(row), player_id=player_id)

    return F.transform(F.filter(readings.body_rows(table), E.is_player_row), parse_row)


def _player_fault(table_id: Column, header: Column, rows: Column) -> Column:
    return sheets.row_fault(
        table_id, rows, header, lambda row: row["player_id"].isNull(), "an id"
    )


@cache
def sections(
    layouts: Layouts, ids: tuple[str, ...] = tuple(SECTIONS)
) -> GameTableGroup:
    """Build the player statistics table group. Header labels must match the layout exactly."""

    def parse_content(table_id: Column) -> Column:
        header = sheets.get_table_part(_table_selector(table_id), readings.raw_header)
        return sheets.table_content(header, _player_rows(_table(table_id)))

    def validate(table_id: Column, header: Column, rows: Column) -> list[Column]:
        expected_labels = layouts.page_labels(BOX.name, table_id)
        header_fault = sheets.header_fault(table_id, header, expected_labels, equals)
        return [header_fault, _player_fault(table_id, header, rows)]

    group = _build_table_group(ids, Reading.RAW, parse_content, validate)
    return group._replace(parts=[readings.raw_header], columns=layouts.widest(BOX.name))


@cache
def snap_counts() -> GameTableGroup:
    """Build the group for the two snap count tables, which provide each row's ``pos``.

    Only the player and position columns are required. Labels are recorded only where a header cell
    starts, so other columns may have any label or colspan.
    """

    def parse_content(table_id: Column) -> Column:
        table = _table(table_id)

        def build_content(levels: Column) -> Column:
            width = readings.header_width(levels)
            label_starts = F.when(width.isNotNull(), readings.label_starts(levels))
            return bind(
                label_starts, lambda starts: _with_positions(table, width, starts)
            )

        return bind(readings.header_levels(table), build_content)

    def validate(table_id: Column, header: Column, rows: Column) -> list[Column]:
        labels = header["labels"]
        has_required_labels = F.array_contains(labels, "_Player") & F.array_contains(
            labels, "_Pos"
        )
        detail = (
            table_id,
            "needs the labels _Player and _Pos but got",
            F.to_json(labels),
        )
        header_fault = sheets.fault(
            "header", ~has_required_labels.eqNullSafe(True), *detail
        )
        return [header_fault, _player_fault(table_id, header, rows)]

    return _build_table_group(list(SNAP_SIDES), Reading.RAW, parse_content, validate)


def _with_positions(table: Column, width: Column, label_starts: Column) -> Column:
    pos_index = F.get(label_starts["column"], index_of(label_starts["label"], "_Pos"))
    rows = F.transform(
        _player_rows(table),
        lambda row: row.withField("pos", spans.text_at(row.stretches, pos_index)),
    )
    return sheets.table_content(readings.header(width, label_starts["label"]), rows)


@cache
def team_stats(layouts: Layouts, clubs: ClubLookup) -> GameTableGroup:
    """Build the group for the team statistics table, transposed to one row per team.

    Each row holds that team's values in layout order, with packed values split into separate
    cells.
    """
    layout_columns = nested_literal(
        [column._asdict() for column in layouts.of(BOX.name)[TEAM_STATS]],
        "array<struct<page_label string, piece_no int>>",
    )
    parts = readings.filled_header, readings.filled_rows

    def parse_content(table_id: Column) -> Column:
        header, stat_rows = (
            sheets.get_table_part(_table_selector(table_id), part) for part in parts
        )
        teams = drop_first(header["labels"], 1)
        expanded_rows = F.transform(
            stat_rows, lambda row: spans.expand_row(row, F.lit(3))
        )
        rows = bind(expanded_rows, lambda grid: _transpose(grid, teams, layout_columns))
        return sheets.table_content(
            sheets.plain_header(layout_columns["page_label"]), rows
        )

    def validate(table_id: Column, header: Column, rows: Column) -> list[Column]:
        teams = F.to_json(rows["team"])
        has_unknown_team = F.exists(rows["team"], lambda team: clubs.of(team).isNull())
        values = F.flatten(F.flatten(rows["stretches"])["texts"])
        has_missing_value = F.exists(values, lambda value: value.isNull())
        return [
            sheets.fault(
                "header", F.size(rows) != 2, table_id, "needs two teams, not", teams
            ),
            sheets.fault(
                "row", has_unknown_team, table_id, "has an unknown team code in", teams
            ),
            sheets.fault(
                "row",
                has_missing_value,
                table_id,
                "lacks a row, value or piece of its layout",
            ),
        ]

    return _build_table_group(
        [TEAM_STATS], Reading.FILLED, parse_content, validate
    )._replace(parts=parts)


def _transpose(grid: Column, teams: Column, layout_columns: Column) -> Column:
    def build_team_rows(row_labels: Column) -> Column:
        def get_value(column: Column, team_index: Column) -> Column:
            row = F.get(grid, index_of(row_labels, column["page_label"]))
            raw_value = F.get(row, team_index + 1)
            piece_no = column["piece_no"]
            piece = F.get(split_packed(raw_value), piece_no - 1)
            return F.when(piece_no.isNull(), raw_value).otherwise(piece)

        def build_team_row(team: Column, team_index: Column) -> Column:
            cells = F.transform(
                layout_columns, lambda column: get_value(column, team_index)
            )
            return sheets.sheet_row(team_index, spans.row_from_texts(cells), team=team)

        return F.transform(teams, build_team_row)

    return bind(F.transform(grid, lambda row: F.get(row, 0)), build_team_rows)
