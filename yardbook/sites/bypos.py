"""Parse site ``bypos``, which has five pages a week, one per position group."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardbook.functions import readings, spans
from yardbook.functions.arrays import nested_literal, drop_first_and_last
from yardbook.functions.elements import selected_elements
from yardbook.functions.headers import equals_in_upper_case
from yardbook.operators.html import Reading
from yardbook.sites import sheets
from yardbook.sites.catalog import BYPOS
from yardbook.sites.wide import WideTable, wide_table
from yardbook.sources.layouts import Layouts

TABLE_SELECTOR = "table.table.data"
# Pages that list a single position have no position column.
IMPLIED_POSITIONS = {"qb": "QB", "pk": "K", "td": "DST"}


@cache
def reader(layouts: Layouts) -> sheets.PageReader:
    """Build a single-table reader that drops the first (row number) and last (empty) columns."""
    tables = selected_elements()
    code = F.col("pos_code")
    expected_labels = layouts.page_labels(BYPOS.name, code)
    implied_pos = nested_literal(IMPLIED_POSITIONS, "map<string, string>")[code]
    parts = readings.filled_header, readings.filled_rows
    full_header, rows = (sheets.get_table_part(TABLE_SELECTOR, part) for part in parts)

    def parse_row(row: Column, index: Column) -> Column:
        return sheets.sheet_row(
            index, spans.between(row, 1, full_header["width"] - 1), pos=implied_pos
        )

    def validate(header: Column, rows: Column) -> list[Column]:
        return [
            sheets.layout_fault(expected_labels),
            sheets.table_count_fault(tables, TABLE_SELECTOR),
            sheets.header_fault(code, header, expected_labels, equals_in_upper_case),
        ]

    trimmed_header = readings.header(
        F.greatest(full_header["width"] - 2, F.lit(0)),
        drop_first_and_last(full_header["labels"]),
    )
    sheet = sheets.build_sheet(
        code,
        sheets.table_content(trimmed_header, F.transform(rows, parse_row)),
        validate,
    )
    max_columns = layouts.widest(BYPOS.name)
    return sheets.PageReader(
        BYPOS, {TABLE_SELECTOR: Reading.FILLED}, F.array(sheet), parts, max_columns
    )


@cache
def table(layouts: Layouts) -> WideTable:
    """Return the table definition for the weekly output."""
    return wide_table(layouts, BYPOS, ["player_name", "team", "opp", "pos"])


def weekly_rows(checked: DataFrame, layouts: Layouts) -> DataFrame:
    """Return one wide row per data row of the valid pages."""
    valid_pages = checked.filter(BYPOS.owns_row() & sheets.is_valid())
    rows = sheets.explode_sheet_rows(sheets.explode_sheets(valid_pages))
    return table(layouts).fill(rows, *sheets.ROW_LINEAGE_COLUMNS)
