"""Parse site ``grid``: one page per position and team, with header, name and statistics tables."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardbook.functions import elements as E
from yardbook.functions.arrays import bind
from yardbook.functions.elements import get_attribute, children, first_match, has_class
from yardbook.functions.headers import contains_in_any_case
from yardbook.functions.readings import filled_header
from yardbook.functions.spans import row_from_texts
from yardbook.operators.html import Reading
from yardbook.sites import sheets
from yardbook.sites.catalog import GRID
from yardbook.sites.wide import WideTable, wide_table
from yardbook.sources.layouts import Layouts

_CONTAINER_SELECTOR = (
    "section.fantasy-stats-section div.stats-grid-container div.k-display-block"
)
HEADER_SELECTOR = "div.k-grid-header table[role=grid]"
STATISTICS_SELECTOR = f"{_CONTAINER_SELECTOR} div.k-grid-content table[role=grid]"
NAMES_SELECTOR = f"{_CONTAINER_SELECTOR} div.k-grid-content-locked table"
PLAYER_TABLES = {STATISTICS_SELECTOR: Reading.RAW, NAMES_SELECTOR: Reading.RAW}
NAME_LINK_STYLE = "font-weight:bold;"


def player_rows(elements: Column, selector: str) -> Column:
    """Return the player rows of the table matching ``selector``, or null if it is missing."""
    return F.filter(
        first_match(elements, selector)["rows"], lambda row: has_class(row, "ng-scope")
    )


def is_masked(row: Column) -> Column:
    """Return whether a statistics row is behind the paywall, which scrambles its numbers."""
    return get_attribute(row, "class").contains("scrambled")


def names(elements: Column) -> Column:
    """Return the player name in each row of the names table, or null where it is missing."""

    def extract_name(row: Column) -> Column:
        name_cells = F.filter(
            row["runs"], lambda c: (c["tag"] == "td") & has_class(c, "align-left")
        )
        links = F.flatten(F.transform(name_cells, lambda cell: children(cell, "a")))
        return E.first_text(
            F.filter(links, lambda a: get_attribute(a, "style") == NAME_LINK_STYLE)
        )

    return F.transform(player_rows(elements, NAMES_SELECTOR), extract_name)


def _unmasked_rows(elements: Column) -> Column:
    """Return the unmasked rows, matching names by index before filtering to keep them aligned."""

    def is_data_cell(cell: Column) -> Column:
        return (cell["tag"] == "td") & (get_attribute(cell, "role") == "gridcell")

    def zip_with_names(player_names: Column) -> Column:
        def parse_row(row: Column, index: Column) -> Column:
            name = F.get(player_names, index)
            parsed_row = sheets.sheet_row(
                index, row_from_texts(E.cell_texts(row, is_data_cell)), player_name=name
            )
            return F.when(~is_masked(row), parsed_row)

        return F.array_compact(
            F.transform(player_rows(elements, STATISTICS_SELECTOR), parse_row)
        )

    return bind(names(elements), zip_with_names)


@cache
def reader(layouts: Layouts) -> sheets.PageReader:
    """Build a reader that requires all three tables and a name for every unmasked row."""
    elements = E.selected_elements()
    code = F.col("pos_code")
    expected_labels = layouts.page_labels(GRID.name, code)
    required_tables = {
        "header": HEADER_SELECTOR,
        "statistics": STATISTICS_SELECTOR,
        "names": NAMES_SELECTOR,
    }
    content = sheets.table_content(
        sheets.get_table_part(HEADER_SELECTOR, filled_header), _unmasked_rows(elements)
    )

    def validate(header: Column, rows: Column) -> list[Column]:
        return [
            sheets.layout_fault(expected_labels),
            *(
                sheets.fault(
                    "table",
                    first_match(elements, selector).isNull(),
                    f"no {name} table",
                )
                for name, selector in required_tables.items()
            ),
            sheets.header_fault(code, header, expected_labels, contains_in_any_case),
            sheets.row_fault(
                code, rows, header, lambda row: row["player_name"].isNull(), "a name"
            ),
        ]

    page_sheets = F.array(sheets.build_sheet(code, content, validate))
    selectors = {HEADER_SELECTOR: Reading.FILLED} | PLAYER_TABLES
    return sheets.PageReader(
        GRID, selectors, page_sheets, [filled_header], layouts.widest(GRID.name)
    )


@cache
def table(layouts: Layouts) -> WideTable:
    """Return the table definition for the weekly output."""
    return wide_table(layouts, GRID, ["player_name"])


def weekly_rows(checked: DataFrame, layouts: Layouts) -> DataFrame:
    """Return one wide row per unmasked row of the valid pages."""
    valid_pages = checked.filter(GRID.owns_row() & sheets.is_valid())
    rows = sheets.explode_sheet_rows(sheets.explode_sheets(valid_pages))
    return table(layouts).fill(rows, *sheets.ROW_LINEAGE_COLUMNS)
