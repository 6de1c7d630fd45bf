"""Data quality reports on page validation failures and header drift."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.functions import headers
from yardbook.functions.arrays import evaluate_once
from yardbook.functions.elements import selected_elements
from yardbook.functions.spans import MAX_COLUMNS
from yardbook.keys import LEAGUE_WEEK
from yardbook.operators.html import parse_pages
from yardbook.operators.latest import get_latest_wide_rows
from yardbook.plans.pages.publishing import all_jobs, get_job_readers
from yardbook.plans.pages.quarantine import quarantine
from yardbook.runtime import materialize, new_scratch_path
from yardbook.sites import box, bypos, grid, paged, sheets
from yardbook.sites.catalog import GRID, per_site
from yardbook.sources.layouts import Layouts, read_layouts
from yardbook.sources.tables import read_table


def layout_readers(layouts: Layouts) -> list[sheets.PageReader]:
    """Return readers for every table whose header is validated against a layout."""
    game_reader = box.game_reader(box.sections(layouts))
    return [
        bypos.reader(layouts),
        paged.reader(layouts),
        grid.reader(layouts),
        game_reader,
    ]


def _has_header() -> Column:
    return sheets.is_valid() | F.col("fault").isin("header", "row")


def page_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate every current page, quarantine the invalid ones and return them with the reason.

    ``fault`` is the first failed check out of layout, table, header and row. ``detail`` describes
    the expected and actual values.
    """
    readers = get_job_readers(all_jobs(spark, data_dir))
    checked = materialize(
        sheets.read_current_pages(spark, data_dir, *readers).drop("sheets")
    )
    quarantine(checked, out_dir or new_scratch_path(spark, "checks"))
    invalid_pages = checked.filter(~sheets.is_valid())
    return invalid_pages.select(
        "page_id", "site", *LEAGUE_WEEK, "url", "fault", "detail"
    )


def header_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare headers with their layouts at all three levels of strictness.

    Returns one row per current page and table that has a layout. A header that passes only the
    looser checks is an early sign of a redesign. ``first_difference`` is the first position at
    which even the substring match fails.
    """
    layouts = read_layouts(spark, data_dir)
    checked = sheets.read_current_pages(spark, data_dir, *layout_readers(layouts))
    layout_labels = per_site(
        lambda site: layouts.page_labels(site.name, F.col("layout_code"))
    )
    tables = (
        sheets.explode_sheets(checked)
        .filter(_has_header())
        .withColumn("expected", layout_labels)
    )
    labels = F.col("labels")
    expected = F.col("expected")
    first_mismatch = headers.find_first_mismatch(
        labels, expected, headers.contains_in_any_case
    )
    return tables.select(
        "page_id",
        "site",
        "layout_code",
        F.col("width").try_cast("int").alias("label_count"),
        headers.all_labels_match(labels, expected, headers.equals).alias("exact_ok"),
        headers.all_labels_match(labels, expected, headers.equals_in_upper_case).alias(
            "upper_ok"
        ),
        headers.all_labels_match(labels, expected, headers.contains_in_any_case).alias(
            "contains_ok"
        ),
        F.nullifzero(first_mismatch).alias("first_difference"),
    )


def header_drift_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each site's distinct headers, with when and how often they appeared, to spot redesigns.

    Includes all fetches, not only current ones. A header is ``accepted`` if it passes its site's
    validation. Its key lists up to ``MAX_COLUMNS`` labels beyond those in the layout, followed by
    a count of any remaining labels.
    """
    fetches = read_table(spark, data_dir, "stored_pages")
    readers = layout_readers(read_layouts(spark, data_dir))
    checked = sheets.check_fetches(fetches, *readers, spare_labels=MAX_COLUMNS)
    overflow_suffix = F.concat(
        F.lit("+"), F.nullifzero(F.col("width") - F.size("labels"))
    )
    return (
        sheets.explode_sheets(
            get_latest_wide_rows(checked, ["page_id"], ["fetched_at"])
        )
        .filter(_has_header() & F.col("labels").isNotNull())
        .groupBy(
            "site",
            "layout_code",
            F.concat_ws("|", "labels", overflow_suffix).alias("header_key"),
        )
        .agg(
            F.count("*").alias("fetch_count"),
            F.count_distinct("league_id").alias("league_count"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            F.every(~F.col("fault").eqNullSafe("header")).alias("accepted"),
        )
    )


def grid_masked_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the visible and paywalled rows on each ``grid`` page.

    A page is ``misaligned`` if a masked row precedes a visible one. Its ``leading_names`` (the name
    list truncated to the visible row count) would then pair some names with the wrong statistics.
    """
    fetches = read_table(spark, data_dir, "stored_pages").filter(GRID.owns_row())
    elements = selected_elements()
    masks = F.col("masks")
    stat_rows = grid.player_rows(elements, grid.STATISTICS_SELECTOR)
    pages = (
        parse_pages(sheets.current_pages(fetches), grid.PLAYER_TABLES)
        .withColumn("masks", evaluate_once(F.transform(stat_rows, grid.is_masked)))
        .withColumn("names", evaluate_once(grid.names(elements)))
        .filter(masks.isNotNull() & F.col("names").isNotNull())
    )
    visible_count = F.size(F.array_remove(masks, True))
    return pages.select(
        "page_id",
        *LEAGUE_WEEK,
        "pos_code",
        visible_count.alias("visible_rows"),
        (F.size(masks) - visible_count).alias("masked_rows"),
        F.slice("names", 1, visible_count).alias("leading_names"),
        F.array_contains(F.slice(masks, 1, visible_count), True).alias("misaligned"),
    )


def paged_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each paginated list's total with the players on its published pages.

    If a list is re-sorted during the crawl, some players are duplicated and an equal number are
    missed, even though every page is valid.
    """
    reader = paged.reader(read_layouts(spark, data_dir))
    checked = sheets.keep_current_pages(spark, data_dir, reader)
    player_key = F.struct("player_name", "pos", "team")
    counts = sheets.explode_sheet_rows(paged.get_in_range_sheets(checked)).groupBy(
        *paged.LIST_KEY
    )
    counts = counts.agg(
        F.count("*").alias("row_count"), F.count_distinct(player_key).alias("players")
    )
    list_totals = paged.get_list_totals(sheets.explode_sheets(checked)).dropna()
    discrepancies = {
        "repeated_rows": F.col("row_count") - F.col("players"),
        "missing_players": F.greatest(F.col("total") - F.col("players"), F.lit(0)),
    }
    return (
        list_totals.join(counts, paged.LIST_KEY, "left")
        .fillna(0)
        .withColumns(discrepancies)
    )


JOBS = [
    page_quarantine,
    header_checks,
    header_drift_history,
    grid_masked_row_counts,
    paged_list_audit,
]
