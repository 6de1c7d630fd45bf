"""Parse site ``single``, which has one page a week containing one table with no fixed schema."""

from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardbook.functions.elements import selected_elements
from yardbook.functions.readings import filled_header, filled_rows
from yardbook.functions.spans import MAX_COLUMNS
from yardbook.keys import CRAWL_WEEK
from yardbook.operators.cells import explode_typed_rows
from yardbook.operators.html import Reading
from yardbook.sites import sheets
from yardbook.sites.catalog import SINGLE

TABLE_SELECTOR = "table"


@cache
def reader() -> sheets.PageReader:
    """Build a reader that requires exactly one table, with at most ``MAX_COLUMNS`` columns.

    Nested tables are included in the table count.
    """
    parts = filled_header, filled_rows
    header, rows = (sheets.get_table_part(TABLE_SELECTOR, part) for part in parts)
    too_wide_detail = (
        header["width"],
        f"columns exceed the {MAX_COLUMNS} that a record can have",
    )
    faults = [
        sheets.table_count_fault(selected_elements(), TABLE_SELECTOR),
        sheets.fault("table", header["width"] > MAX_COLUMNS, *too_wide_detail),
    ]
    numbered_rows = F.transform(rows, lambda row, index: sheets.sheet_row(index, row))
    sheet = sheets.build_sheet(
        F.lit(None), sheets.table_content(header, numbered_rows), lambda *_: faults
    )
    return sheets.PageReader(
        SINGLE, {TABLE_SELECTOR: Reading.FILLED}, F.array(sheet), parts, MAX_COLUMNS
    )


def weekly_rows(checked: DataFrame) -> DataFrame:
    """Return valid pages' data rows as ``cells``, with their table's ``labels`` and ``types``."""
    valid_sheets = sheets.explode_sheets(
        checked.filter(SINGLE.owns_row() & sheets.is_valid())
    )
    return explode_typed_rows(
        valid_sheets.withColumn("rows", F.col("rows.stretches")), *CRAWL_WEEK, "page_id"
    )
