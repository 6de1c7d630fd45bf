"""Parse site ``paged``, which has three lists a week, paginated at 25 players per page."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardbook.functions import elements as E
from yardbook.functions.elements import child_text, first_cell, filter_by_selector
from yardbook.functions.headers import contains_in_any_case
from yardbook.functions.readings import body_rows, raw_header, raw_row
from yardbook.functions.text import dash_to_zero, to_integer
from yardbook.functions.urls import url_parameter
from yardbook.keys import CRAWL_WEEK
from yardbook.operators.html import Reading
from yardbook.operators.joins import join_summary
from yardbook.sites import sheets
from yardbook.sites.catalog import PAGED
from yardbook.sites.wide import WideTable, wide_table
from yardbook.sources.layouts import Layouts

TABLE_SELECTOR = "table"
TITLE_SELECTOR = "span.paginationTitle"
PAGE_SIZE = 25
LIST_KEY = [*CRAWL_WEEK, "pos_code"]
DEFENSE_CODE = "8"
FREE_AGENT = "FA"


def list_total(title: Column) -> Column:
    """Parse the total from a pagination title (312 in ``1 - 25 of 312``), or return null."""
    total_text = F.regexp_extract(title, r"(?s) of (.*)", 1)
    return to_integer(F.regexp_extract(total_text, r"\A[0-9]+(?:,[0-9]{3})*", 0), "int")


def page_offset() -> Column:
    """Return the one-based offset of a page's first player, parsed from its URL."""
    return to_integer(url_parameter(F.col("url"), "offset"))


def split_pos_team(text: Column) -> tuple[Column, Column]:
    """Split text such as ``QB - KN`` into position and team.

    A missing team defaults to ``FREE_AGENT``. Both are null if there are more than two parts.
    """
    parts = F.split(text, " - ")
    is_parsable = F.array_size(parts) <= 2
    team = F.coalesce(F.get(parts, 1), F.lit(FREE_AGENT))
    return F.when(is_parsable, F.get(parts, 0)), F.when(is_parsable, team)


def _parse_row(row: Column, index: Column) -> Column:
    is_defense = F.col("pos_code") == DEFENSE_CODE
    pos, team = split_pos_team(child_text(first_cell(row), "em"))
    return sheets.sheet_row(
        index,
        raw_row(row),
        player_name=child_text(first_cell(row), "a", "playerName"),
        pos=F.when(is_defense, "DST").otherwise(pos),
        team=F.when(~is_defense, team),
    )


def _is_missing_player(row: Column) -> Column:
    return row["player_name"].isNull() | row["pos"].isNull()


@cache
def reader(layouts: Layouts) -> sheets.PageReader:
    """Build a single-table reader that parses name, position and team from a row's first cell."""
    elements = E.selected_elements()
    code = F.col("pos_code")
    expected_labels = layouts.page_labels(PAGED.name, code)
    body = F.transform(body_rows(E.first_match(elements, TABLE_SELECTOR)), _parse_row)
    content = sheets.table_content(
        sheets.get_table_part(TABLE_SELECTOR, raw_header), body
    )

    def validate(header: Column, rows: Column) -> list[Column]:
        return [
            sheets.layout_fault(expected_labels),
            sheets.table_count_fault(
                filter_by_selector(elements, TABLE_SELECTOR), TABLE_SELECTOR
            ),
            sheets.header_fault(code, header, expected_labels, contains_in_any_case),
            sheets.row_fault(
                code, rows, header, _is_missing_player, "a name or a position"
            ),
        ]

    sheet = sheets.build_sheet(
        code,
        content,
        validate,
        list_total(E.first_text(filter_by_selector(elements, TITLE_SELECTOR))),
    )
    selectors = {TABLE_SELECTOR: Reading.RAW, TITLE_SELECTOR: Reading.TEXT}
    max_columns = layouts.widest(PAGED.name)
    return sheets.PageReader(
        PAGED, selectors, F.array(sheet), [raw_header], max_columns
    )


def get_list_totals(pages: DataFrame) -> DataFrame:
    """Return each list's ``total`` as reported by its first page, even if that page is invalid."""
    return (
        pages.filter(page_offset() == 1)
        .groupBy(*LIST_KEY)
        .agg(F.max("total").alias("total"))
    )


@cache
def table(layouts: Layouts) -> WideTable:
    """Return the table definition for the weekly output."""
    return wide_table(layouts, PAGED, ["player_name", "pos", "team", "opp"])


def get_in_range_sheets(checked: DataFrame) -> DataFrame:
    """Return the sheets of valid pages that start on a page boundary within the list's ``total``.

    ``checked`` is read twice, so materialize it first.
    """
    pages = sheets.explode_sheets(checked.filter(PAGED.owns_row()))
    valid_pages = pages.filter(sheets.is_valid()).drop("total")
    is_in_range = (page_offset() % PAGE_SIZE == 1) & (page_offset() <= F.col("total"))
    return join_summary(valid_pages, get_list_totals(pages), LIST_KEY).filter(
        is_in_range
    )


def weekly_rows(checked: DataFrame, layouts: Layouts) -> DataFrame:
    """Return one wide row per body row of :func:`get_in_range_sheets`.

    This site displays zero as a dash, so dashes are converted to zero.
    """
    in_range_sheets = get_in_range_sheets(checked)
    normalized_details = {
        name: dash_to_zero(F.col(name)) for name in sheets.ROW_DETAIL_COLUMNS
    }
    rows = sheets.explode_sheet_rows(in_range_sheets).withColumns(
        normalized_details | {"cells": F.transform("cells", dash_to_zero)}
    )
    return table(layouts).fill(rows, *sheets.ROW_LINEAGE_COLUMNS)
