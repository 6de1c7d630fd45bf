"""Page manifest, crawl coverage and output file names for each requested week."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yardbook.functions.arrays import nested_literal
from yardbook.functions.elements import first_text, selected_elements
from yardbook.functions.seasons import saved_week, season_type, was_played
from yardbook.functions.urls import fill_template
from yardbook.keys import PAGE, SITE_WEEK
from yardbook.operators.expand import repeat_rows
from yardbook.operators.html import Reading, parse_pages
from yardbook.runtime import materialize, new_scratch_path
from yardbook.sites import paged
from yardbook.sites.catalog import PAGED, is_known_site, per_site
from yardbook.sites.sheets import current_pages
from yardbook.sources.tables import read_table, write_table

DEFAULT_TEAM_COUNT = 32


def expected_pages(requests: DataFrame) -> DataFrame:
    """Return one row per page the requests need, with its ``url``, ``pos_code`` and ``team_no``."""
    weeks = (
        requests.filter(is_known_site() & was_played())
        .groupBy(*SITE_WEEK)
        .agg(
            F.max(F.coalesce("team_count", F.lit(DEFAULT_TEAM_COUNT))).alias(
                "team_count"
            )
        )
    )
    has_team_pages = per_site(lambda site: F.lit(site.has_team_pages))
    pos_codes = per_site(
        lambda site: nested_literal(list(site.pos_codes), "array<string>")
    )
    url = per_site(
        lambda site: fill_template(site.root + site.path, season_type=season_type())
    )
    return (
        repeat_rows(
            weeks, F.when(has_team_pages, F.col("team_count")).otherwise(1), "team_no"
        )
        .withColumn("team_no", F.when(has_team_pages, F.col("team_no").cast("int")))
        .withColumn("pos_code", F.explode_outer(pos_codes))
        .select(*SITE_WEEK, url.alias("url"), "pos_code", "team_no")
    )


def page_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the requested weeks into the pages to fetch.

    Subsequent pages of a paginated list and a week's games can only be discovered once the first
    pages are stored; see ``page_offsets`` and ``game_link_discovery``.
    """
    return expected_pages(read_table(spark, data_dir, "scrape_runs"))


def crawl_coverage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count each requested week's stored, failed and missing pages, and list those to refetch.

    The refetch list is written to ``out_dir``. Content is not validated, so a stored error page
    counts as present.
    """
    fetch_status = (
        read_table(spark, data_dir, "stored_pages")
        .groupBy(*PAGE)
        .agg(
            F.when(F.count("html") > 0, "present").otherwise("failed").alias("state"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )
    expected = page_manifest(spark, data_dir)
    pages = materialize(
        expected.join(fetch_status, PAGE, "left").fillna("missing", ["state"])
    )
    state = F.col("state")
    write_table(
        pages.filter(state != "present"), out_dir or new_scratch_path(spark, "refetch")
    )
    return pages.groupBy(*SITE_WEEK).agg(
        F.count("*").alias("expected_pages"),
        *(
            F.count_if(state == name).alias(f"{name}_pages")
            for name in ("present", "failed", "missing")
        ),
        F.max("last_fetched_at").alias("last_fetched_at"),
    )


def page_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pages needed to cover each paginated list's total row count, marking missing ones.

    Returns one row per list and offset (1, 26, 51, ...). ``page_id`` is null for pages that still
    need to be fetched.
    """
    fetches = read_table(spark, data_dir, "stored_pages").filter(PAGED.owns_row())
    # Only first pages need parsing, so replace the HTML of the others with an empty string.
    html = F.when(paged.page_offset() == 1, F.col("html")).when(
        F.col("html").isNotNull(), ""
    )
    current = current_pages(fetches.withColumn("html", html)).filter(
        F.col("pos_code").isNotNull()
    )
    parsed = parse_pages(current, {paged.TITLE_SELECTOR: Reading.TEXT})
    total = paged.list_total(first_text(selected_elements())).alias("total")
    pages = materialize(parsed.select(*paged.LIST_KEY, "url", "page_id", total))
    stored = pages.groupBy(
        *paged.LIST_KEY, paged.page_offset().alias("page_offset")
    ).agg(F.max("page_id").alias("page_id"))
    preceding_rows = (F.col("page_no") * paged.PAGE_SIZE).cast("int")
    page_count = F.ceil(F.col("total") / paged.PAGE_SIZE)
    expected = repeat_rows(paged.get_list_totals(pages), page_count, "page_no").select(
        *paged.LIST_KEY,
        (preceding_rows + 1).alias("page_offset"),
        "total",
        F.least(F.col("total") - preceding_rows, F.lit(paged.PAGE_SIZE)).alias(
            "expected_rows"
        ),
    )
    return expected.join(stored, [*paged.LIST_KEY, "page_offset"], "left")


def output_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each requested week's file name and flag requests that would overwrite each other.

    Before 2021, regular-season week 18 collides with the first playoff week, which has the same
    week number.
    """
    requests = read_table(spark, data_dir, "scrape_runs").filter(is_known_site())
    file_names = (
        requests.select(*SITE_WEEK)
        .distinct()
        .withColumns(
            {
                "saved_week": saved_week(),
                "season_type": season_type(),
                "file_name": per_site(
                    lambda site: fill_template(site.file_name, week=saved_week())
                ),
            }
        )
    )
    # At most two rows share a file name: one regular-season week and one playoff week.
    name_count = F.count("*").over(Window.partitionBy("league_id", "file_name"))
    return file_names.withColumn("clashes", name_count > 1)


JOBS = [page_manifest, crawl_coverage, page_offsets, output_file_names]
