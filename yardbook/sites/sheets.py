"""Parse every site's pages into a common schema and validate them.

A *sheet* is one table of a page, parsed according to its site's rules: labels, rows of text, and a
fault if it fails validation. Rows stay run-length encoded and are validated by the sum of their
spans, and labels are expanded only slightly beyond the layout's width. As a result, parsing never
raises, and one malformed page cannot fail a run over millions.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache, cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.functions import readings, spans
from yardbook.functions.arrays import bind, nested_literal, evaluate_once
from yardbook.functions.elements import first_match, selected_elements
from yardbook.functions.headers import LabelMatcher, all_labels_match
from yardbook.keys import CRAWL_WEEK, FETCH_ORDER, PAGE
from yardbook.operators.html import Reading, parse_pages, selectors_to_column
from yardbook.operators.joins import join_summary
from yardbook.operators.latest import (
    get_latest_mostly_unique_rows,
    get_latest_wide_rows,
)
from yardbook.runtime import is_small, materialize, materialize_by, repartition_if_small
from yardbook.sites.catalog import SITES, Site, is_known_site
from yardbook.sources.tables import read_table

MAX_BROADCAST_WEEKS = 500_000
# In order of precedence: the first type found anywhere on a page is reported as its fault.
FAULT_TYPES = ["layout", "table", "header", "row"]
# Optional row attributes derived from cell markup or from the page, rather than from cell text.
ROW_DETAIL_COLUMNS = ["player_name", "player_id", "pos", "team"]
# Columns that trace a projection row back to its source.
ROW_LINEAGE_COLUMNS = [*CRAWL_WEEK, "url", "pos_code", "page_id", "row_no"]

# Maximum number of labels expanded beyond the layout's width, for reporting and repair.
MAX_EXTRA_LABELS = 256

_DETAILS_SCHEMA = ", ".join(f"{name} string" for name in ROW_DETAIL_COLUMNS)
ROW_SCHEMA = f"row_no int, cells array<string>, {_DETAILS_SCHEMA}"
SHEET_SCHEMA = f"""layout_code string, width bigint, labels array<string>,
    rows array<struct<row_no int, stretches {spans.ROW_TYPE}, {_DETAILS_SCHEMA}>>,
    total int, problem struct<fault string, detail string>"""

# A function from ``functions.readings`` that takes a table and a column limit (``reach``).
TablePart = Callable[[Column, Column], Column]


@dataclass(frozen=True, eq=False)
class PageReader:
    """Parser configuration for a site. ``sheets`` is an array built from ``selectors`` matches.

    ``parts`` lists the parts requested through :func:`get_table_part`, and ``columns`` is the
    maximum column count of a valid table. ``only`` is an extra filter for sites with several page
    types. The expressions are large and slow to build, so reader factory functions are cached.
    """

    site: Site
    selectors: dict[str, Reading]
    sheets: Column
    parts: Sequence[TablePart] = ()
    columns: Column | int = 0
    only: Column | None = None

    @cached_property
    def applies(self) -> Column:
        return (
            self.site.owns_row()
            if self.only is None
            else self.site.owns_row() & self.only
        )


def get_table_part(selector: Column | str, part: TablePart) -> Column:
    """Return the header or rows of the first table matching ``selector``.

    All readers in a run share one expression per part, which keeps the query plan small.
    """
    return F.col(part.__name__)[selector]


@cache
def _parts_by_selector(part: TablePart) -> Column:
    tables = F.transform_values(
        "selectors", lambda css, _: first_match(selected_elements(), css)
    )
    return F.transform_values(tables, lambda _, table: part(table, F.col("reach")))


def fault(name: str, condition: Column, *detail: Column | str) -> Column:
    """Return a struct of ``fault`` and ``detail`` where ``condition`` is true, otherwise null."""
    message_parts = [
        F.lit(part) if isinstance(part, str) else part.cast("string") for part in detail
    ]
    fault_struct = F.struct(
        F.lit(name).alias("fault"), F.concat_ws(" ", *message_parts).alias("detail")
    )
    return F.when(condition, fault_struct)


def layout_fault(expected_labels: Column) -> Column:
    """Return a fault if the site has no layout for the page's position code."""
    code = F.coalesce("pos_code", F.lit("(none)"))
    return fault(
        "layout", expected_labels.isNull(), "no layout for position code", code
    )


def table_count_fault(tables: Column, selector: str) -> Column:
    """Return a fault if the page does not have exactly one matching table."""
    count = F.size(tables)
    return fault("table", count != 1, f"expected one '{selector}' but found", count)


def header_fault(
    code: Column, header: Column, expected_labels: Column, matcher: LabelMatcher
) -> Column:
    """Return a fault if the header labels do not match the layout."""
    labels = header["labels"]
    actual_text = F.coalesce(F.to_json(labels), F.lit("header levels of unequal width"))
    truncation_note = F.concat(
        F.lit("and "), F.nullifzero(header["width"] - F.size(labels)), F.lit(" more")
    )
    detail = (
        "layout",
        code,
        "expects",
        F.to_json(expected_labels),
        "but got",
        actual_text,
        truncation_note,
    )
    return fault("header", ~all_labels_match(labels, expected_labels, matcher), *detail)


def row_fault(
    code: Column,
    rows: Column,
    header: Column,
    is_incomplete: Callable[[Column], Column],
    field_description: str,
) -> Column:
    """Return a fault if any row's width differs from the header's or it lacks a required field."""

    def is_invalid(row: Column) -> Column:
        return (spans.width_of(row["stretches"]) != header["width"]) | is_incomplete(
            row
        )

    row_no = F.get(F.filter(rows, is_invalid), 0)["row_no"]
    message = f"is not as wide as the header or lacks {field_description}"
    return fault("row", row_no.isNotNull(), "layout", code, "row", row_no, message)


def sheet_row(index: Column, encoded_cells: Column, **details: Column) -> Column:
    """Build a row from a zero-based index, run-length cells and any ``ROW_DETAIL_COLUMNS``."""
    detail_columns = [
        (
            details[name].alias(name)
            if name in details
            else F.expr(f"CAST(NULL AS STRING) AS {name}")
        )
        for name in ROW_DETAIL_COLUMNS
    ]
    return F.struct(
        (index + 1).alias("row_no"), encoded_cells.alias("stretches"), *detail_columns
    )


def table_content(header: Column, rows: Column) -> Column:
    """Combine a table's header and its rows, each a :func:`sheet_row`, into a struct."""
    return F.struct(header.alias("header"), rows.alias("rows"))


def plain_header(labels: Column) -> Column:
    """Build a header with one column per label."""
    return readings.header(F.size(labels), labels)


def build_sheet(
    code: Column,
    content: Column,
    validate: Callable[[Column, Column], list[Column]],
    total: Column | None = None,
) -> Column:
    """Build a validated sheet from :func:`table_content`.

    ``validate`` returns the fault checks for the header and rows. ``total`` is the list size
    reported by the page. An invalid sheet keeps any rows that could be parsed; they are used for
    repair and never published.
    """

    def to_sheet(parsed: Column) -> Column:
        header, rows = parsed["header"], parsed["rows"]
        return F.struct(
            code.cast("string").alias("layout_code"),
            header["width"].alias("width"),
            header["labels"].alias("labels"),
            rows.alias("rows"),
            F.lit(total).cast("int").alias("total"),
            F.coalesce(*validate(header, rows)).alias("problem"),
        )

    return bind(content, to_sheet)


def filter_successful_fetches(fetches: DataFrame) -> DataFrame:
    """Return the fetches with non-null HTML."""
    return fetches.filter(F.col("html").isNotNull())


def get_latest_fetches(fetches: DataFrame) -> DataFrame:
    """Return each page's latest fetch. Extract fields from the HTML first to avoid shuffling it."""
    return get_latest_wide_rows(fetches, PAGE, FETCH_ORDER)


def current_pages(fetches: DataFrame) -> DataFrame:
    """Return each page's latest successful fetch, partitioned for parallel parsing.

    A small input must be repartitioned to use all cores, and is deduplicated in the same shuffle.
    For a large input, only the HTML of superseded and duplicate fetches is shuffled.
    """
    successful = filter_successful_fetches(fetches)
    parallelism = fetches.sparkSession.sparkContext.defaultParallelism
    if is_small(successful):
        return get_latest_fetches(successful.repartition(parallelism, *PAGE))
    return get_latest_mostly_unique_rows(successful, PAGE, FETCH_ORDER)


def check_pages(
    pages: DataFrame, *readers: PageReader, spare_labels: int = MAX_EXTRA_LABELS
) -> DataFrame:
    """Add ``sheets`` and the page's ``fault`` and ``detail``, which are both null if it is valid.

    Each page is parsed once by its matching reader; a page without one gets a layout fault.
    ``html`` is retained for invalid pages only.
    """
    selectors = F.coalesce(
        *(F.when(r.applies, selectors_to_column(r.selectors)) for r in readers)
    )
    sheets = F.coalesce(
        *(F.when(r.applies, r.sheets) for r in readers), _no_reader_sheets()
    )
    column_limit = (
        F.coalesce(*(F.when(r.applies, r.columns) for r in readers)) + spare_labels
    )
    parser_input = pages.withColumns({"selectors": selectors, "reach": column_limit})
    parsed = parse_pages(parser_input, F.col("selectors"))
    for part in dict.fromkeys(part for reader in readers for part in reader.parts):
        parsed = parsed.withColumn(part.__name__, _parts_by_selector(part))
    parsed = parsed.select(*pages.columns, evaluate_once(sheets).alias("sheets"))
    checked = parsed.select("*", F.inline(F.array(_most_severe_fault())))
    html_if_invalid = F.when(F.col("fault").isNotNull(), F.col("html"))
    return checked.withColumn("html", html_if_invalid)


@cache
def _no_reader_sheets() -> Column:
    null = F.lit(None)
    no_reader_fault = fault("layout", F.lit(True), "no rules for site", F.col("site"))
    content = table_content(readings.header(null, null), null)
    return F.array(build_sheet(null, content, lambda *_: [no_reader_fault]))


@cache
def _most_severe_fault() -> Column:
    precedence = nested_literal(
        {name: rank for rank, name in enumerate(FAULT_TYPES)}, "map<string, int>"
    )
    ranked = F.transform(
        F.array_compact("sheets.problem"),
        lambda problem, index: F.struct(
            precedence[problem["fault"]].alias("rank"),
            index.alias("index"),
            problem.alias("it"),
        ),
    )
    return F.array_min(ranked)["it"]


def check_fetches(
    fetches: DataFrame, *readers: PageReader, **options: int
) -> DataFrame:
    """Run :func:`check_pages` on all successful fetches matching a reader, even superseded ones."""
    matching_fetches = filter_by_reader_sites(
        filter_successful_fetches(fetches), readers
    ).filter(_should_check_page(readers))
    return check_pages(repartition_if_small(matching_fetches), *readers, **options)


def check_current_pages(
    fetches: DataFrame, *readers: PageReader, weeks: DataFrame | None = None
) -> DataFrame:
    """Run :func:`check_pages` on the current pages that match a reader. No others are parsed.

    If the readers cover all sites, pages from unknown sites are also kept and reported as invalid.
    If ``weeks`` is given, pages are semi-joined to it on all of its columns. The join runs before
    parsing if it has at most ``MAX_BROADCAST_WEEKS`` rows, and after parsing otherwise.
    """
    if weeks is not None:
        if weeks.count() > MAX_BROADCAST_WEEKS:
            checked = check_current_pages(fetches, *readers)
            return join_summary(checked, weeks, weeks.columns, "semi")
        fetches = fetches.join(F.broadcast(weeks), weeks.columns, "semi")
    # The latest fetch determines a page's type, so only the site filter can precede deduplication.
    pages = current_pages(filter_by_reader_sites(fetches, readers))
    return check_pages(pages.filter(_should_check_page(readers)), *readers)


def filter_by_reader_sites(
    fetches: DataFrame, readers: Sequence[PageReader]
) -> DataFrame:
    """Filter fetches to the readers' sites, plus unknown sites if the readers cover all five."""
    sites = sorted({reader.site.name for reader in readers})
    return fetches.filter(
        F.col("site").isin(sites) | _is_included_unknown_site(readers)
    )


def _is_included_unknown_site(readers: Sequence[PageReader]) -> Column:
    return (
        ~is_known_site()
        if {reader.site for reader in readers} == set(SITES)
        else F.lit(False)
    )


def _should_check_page(readers: Sequence[PageReader]) -> Column:
    return reduce(
        or_, (reader.applies for reader in readers), _is_included_unknown_site(readers)
    )


def keep_checked(checked: DataFrame, readers: Sequence[PageReader]) -> DataFrame:
    """Materialize checked pages in the shared folder so downstream steps do not reparse them."""
    has_multiple_sites = len({reader.site for reader in readers}) > 1
    return (
        materialize_by(checked, "site") if has_multiple_sites else materialize(checked)
    )


def check_and_materialize(
    fetches: DataFrame, *readers: PageReader, weeks: DataFrame | None = None
) -> DataFrame:
    """Run :func:`check_current_pages` and materialize the result with :func:`keep_checked`."""
    return keep_checked(check_current_pages(fetches, *readers, weeks=weeks), readers)


def read_current_pages(
    spark: SparkSession, data_dir: str, *readers: PageReader
) -> DataFrame:
    """Run :func:`check_current_pages` on the stored_pages table."""
    return check_current_pages(read_table(spark, data_dir, "stored_pages"), *readers)


def keep_current_pages(
    spark: SparkSession, data_dir: str, *readers: PageReader
) -> DataFrame:
    """Run :func:`check_and_materialize` on the stored_pages table."""
    return check_and_materialize(read_table(spark, data_dir, "stored_pages"), *readers)


def is_valid() -> Column:
    """Return whether a checked page, or a row from :func:`explode_sheets`, has no fault."""
    return F.col("fault").isNull()


def explode_sheets(checked: DataFrame) -> DataFrame:
    """Return one row per sheet, replacing the page's ``fault`` and ``detail`` with the sheet's."""
    sheets = (
        checked.drop("fault", "detail").select("*", F.inline("sheets")).drop("sheets")
    )
    return sheets.select("*", "problem.*").drop("problem")


def explode_sheet_rows(sheets: DataFrame) -> DataFrame:
    """Explode sheets into rows with ``row_no``, ``stretches``, ``cells`` and ``ROW_DETAIL_COLUMNS``.

    ``cells`` holds one string per column. For an invalid sheet, it is truncated at
    ``MAX_EXTRA_LABELS`` columns beyond the sheet's labels.
    """
    column_limit = F.zeroifnull(F.array_size("labels")) + MAX_EXTRA_LABELS
    rows = sheets.drop("html").select("*", F.inline("rows")).drop("rows")
    return rows.withColumn("cells", spans.expand_row(F.col("stretches"), column_limit))
