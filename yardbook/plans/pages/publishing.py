"""Weekly pipeline that validates stored pages, publishes CSV files and quarantines invalid pages.

One run handles any number of sites, leagues and weeks. Each current page is parsed and validated
once, and the result is materialized in the shared directory for all outputs to reuse. Row counts
are collected in the same pass, so later steps need no extra scan to size their tasks.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import Enum
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.functions.seasons import saved_week
from yardbook.keys import FETCH_ORDER, LEAGUE_WEEK, SCAN_ORDER, SITE_WEEK
from yardbook.operators.cells import explode_typed_cells
from yardbook.operators.key_sets import materialize_keys
from yardbook.plans.pages.quarantine import quarantine
from yardbook.runtime import (
    materialize_with_metrics,
    materialize_table,
    new_scratch_path,
    run_concurrently,
)
from yardbook.sites import box, box_scores, bypos, catalog, grid, paged, sheets, single
from yardbook.sites.wide import WideTable
from yardbook.sources.clubs import ClubLookup, read_clubs
from yardbook.sources.layouts import Layouts, read_layouts
from yardbook.sources.tables import read_table, build_pruning_filter
from yardbook.sources.weekly_csv import WeeklyCsv


class OnFault(Enum):
    """How much output an invalid page blocks. The page is quarantined under every policy."""

    SKIP_PAGE = "only its own rows"
    HOLD_WEEK = "its site's whole league week, whose earlier output stays as it is"
    FAIL = "the whole run, which raises before it writes any CSV"


class FaultyPageError(ValueError):
    """Raised when a page fails validation under ``OnFault.FAIL``."""


@dataclass(frozen=True)
class SiteJob:
    """Configuration for transforming one site's pages into weekly rows.

    Without a ``table``, each page has its own schema. ``joins_pages`` means that a page's rows
    depend on other pages from the same week.
    """

    site: catalog.Site
    readers: list[sheets.PageReader]
    weekly_rows: Callable[[DataFrame], DataFrame]
    table: WideTable | None = None
    order: Sequence[str] = ("page_id", "row_no")
    joins_pages: bool = False

    def files(self, spark: SparkSession, out_dir: str) -> WeeklyCsv:
        """Return this site's weekly CSV dataset under ``out_dir``."""
        return WeeklyCsv(spark, f"{out_dir}/{self.site.name}")

    def write(self, checked: DataFrame, out_dir: str, estimated_rows: int) -> DataFrame:
        """Overwrite this site's CSV files for the weeks in ``checked`` and return the rows.

        Rows that only unnest the materialized pages are not materialized again unless they are
        read twice.
        """
        files = self.files(checked.sparkSession, out_dir)
        rows = self.weekly_rows(checked)
        if (
            self.joins_pages
            or self.table is not None
            and files.reads_twice(estimated_rows)
        ):
            rows = materialize_table(rows)
        self.write_rows(
            rows, checked.filter(self.site.owns_row()), out_dir, estimated_rows
        )
        return rows

    def write_rows(
        self, rows: DataFrame, weeks: DataFrame, out_dir: str, estimated_rows: int
    ) -> None:
        """Overwrite the CSV files for ``weeks`` with ``rows``."""
        files = self.files(rows.sparkSession, out_dir)
        if self.table is None:
            files.write_with_own_columns(rows, weeks, estimated_rows)
        else:
            files.write(rows, weeks, self.table.labels, self.order, estimated_rows)


class PublishResult(NamedTuple):
    """A run's checked pages and written rows by site. Reading them does not reparse the pages."""

    checked: DataFrame
    rows: dict[str, DataFrame]


def single_job() -> SiteJob:
    """Build the job for the ``single`` site, which needs no layout."""
    return SiteJob(catalog.SINGLE, [single.reader()], single.weekly_rows)


def bypos_job(layouts: Layouts) -> SiteJob:
    """Build the job for the ``bypos`` site, with output in page order."""
    rows = partial(bypos.weekly_rows, layouts=layouts)
    return SiteJob(catalog.BYPOS, [bypos.reader(layouts)], rows, bypos.table(layouts))


def paged_job(layouts: Layouts) -> SiteJob:
    """Build the job for the ``paged`` site, with output in page order."""
    rows = partial(paged.weekly_rows, layouts=layouts)
    readers = [paged.reader(layouts)]
    return SiteJob(catalog.PAGED, readers, rows, paged.table(layouts), joins_pages=True)


def grid_job(layouts: Layouts) -> SiteJob:
    """Build the job for the ``grid`` site, with output in page order."""
    rows = partial(grid.weekly_rows, layouts=layouts)
    return SiteJob(catalog.GRID, [grid.reader(layouts)], rows, grid.table(layouts))


def box_job(layouts: Layouts, clubs: ClubLookup, root: str | None = None) -> SiteJob:
    """Build the job for the ``box`` site, with output sorted by position and name.

    Game links are resolved against ``root``.
    """
    readers = [box.index_reader(root), box.whole_game_reader(layouts, clubs)]
    rows = partial(box_scores.weekly_rows, layouts=layouts, clubs=clubs)
    sort_columns = ("pos", "player_name", "game_id", "player_id")
    return SiteJob(
        catalog.BOX,
        readers,
        rows,
        box_scores.table(layouts),
        sort_columns,
        joins_pages=True,
    )


def fixed_layout_jobs(layouts: Layouts) -> list[SiteJob]:
    """Build the jobs for the projection sites that have a fixed schema."""
    return [bypos_job(layouts), paged_job(layouts), grid_job(layouts)]


def all_jobs(
    spark: SparkSession, data_dir: str, box_root: str | None = None
) -> list[SiteJob]:
    """Build the jobs for all five sites from the layouts and team codes in ``data_dir``."""
    layouts = read_layouts(spark, data_dir)
    clubs = read_clubs(spark, data_dir)
    return [
        single_job(),
        *fixed_layout_jobs(layouts),
        box_job(layouts, clubs, box_root),
    ]


def get_job_readers(jobs: Sequence[SiteJob]) -> list[sheets.PageReader]:
    """Return the readers of all ``jobs`` so they can share a single pass over the pages."""
    return [reader for job in jobs for reader in job.readers]


def summarize_faults_by_week(checked: DataFrame) -> DataFrame:
    """Return the page count, invalid page count and first invalid page per site and week."""
    invalid_page = F.when(~sheets.is_valid(), F.struct(*FETCH_ORDER, "fault"))
    return checked.groupBy(*SITE_WEEK).agg(
        F.count("*").alias("page_count"),
        F.count("fault").alias("faulty_pages"),
        (F.count("fault") == 0).alias("published"),
        F.min(invalid_page)["page_id"].alias("first_page_id"),
        F.min(invalid_page)["fault"].alias("first_fault"),
    )


def check_and_count(
    fetches: DataFrame, jobs: Sequence[SiteJob], weeks: DataFrame | None = None
) -> tuple[DataFrame, dict[str, int]]:
    """Validate the current pages and return them with each site's row count.

    The checked pages are materialized in the shared directory.
    """
    readers = get_job_readers(jobs)
    page_row_count = F.array_size(F.flatten("sheets.rows"))
    row_counts = {
        job.site.name: F.sum(F.when(job.site.owns_row(), page_row_count))
        for job in jobs
    }
    checked = sheets.check_current_pages(fetches, *readers, weeks=weeks)
    return materialize_with_metrics(
        checked, partial(sheets.keep_checked, readers=readers), **row_counts
    )


def publish(
    fetches: DataFrame,
    jobs: Sequence[SiteJob],
    out_dir: str,
    on_fault: OnFault = OnFault.SKIP_PAGE,
    weeks: DataFrame | None = None,
) -> PublishResult:
    """Write ``out_dir/<site>`` and ``out_dir/quarantine``.

    Only weeks with a current page in ``fetches`` are overwritten. Pass ``weeks`` to restrict
    them further.
    """
    checked, row_counts = check_and_count(fetches, jobs, weeks)
    publishable = checked
    if on_fault is OnFault.HOLD_WEEK:
        blocked_weeks = materialize_keys(checked.filter(~sheets.is_valid()), SITE_WEEK)
        publishable = blocked_weeks.join(checked, "anti")
    elif on_fault is OnFault.FAIL:
        if (
            page := checked.filter(~sheets.is_valid())
            .select("page_id", "url", "detail")
            .first()
        ):
            quarantine(checked, out_dir)
            raise FaultyPageError(f"Page {page.page_id} ({page.url}): {page.detail}")
    write_tasks = [
        partial(job.write, publishable, out_dir, row_counts[job.site.name])
        for job in jobs
    ]
    *rows, _ = run_concurrently(
        fetches.sparkSession, *write_tasks, partial(quarantine, checked, out_dir)
    )
    return PublishResult(
        checked, {job.site.name: site_rows for job, site_rows in zip(jobs, rows)}
    )


def publish_requested_weeks(
    requests: DataFrame, fetches: DataFrame, jobs: Sequence[SiteJob], out_dir: str
) -> DataFrame:
    """Deduplicate the requests, publish their weeks and return the status of each request."""
    requested_weeks = materialize_table(requests.select(*SITE_WEEK).distinct())
    has_job = F.col("site").isin([job.site.name for job in jobs])
    candidates = fetches.filter(
        has_job & build_pruning_filter(requested_weeks, SCAN_ORDER)
    )
    checked, rows = publish(
        candidates, jobs, out_dir, weeks=requested_weeks.filter(has_job)
    )
    written_keys = [
        df.withColumn("site", F.lit(site)).select(*SITE_WEEK)
        for site, df in rows.items()
    ]
    row_counts = reduce(DataFrame.union, written_keys).groupBy(*SITE_WEEK).count()
    status = (
        F.when(~has_job, "unknown_site")
        .when(F.col("page_count").isNull(), "no_pages")
        .otherwise("done")
    )
    return (
        requested_weeks.join(summarize_faults_by_week(checked), SITE_WEEK, "left")
        .join(row_counts, SITE_WEEK, "left")
        .select(
            *SITE_WEEK,
            status.alias("status"),
            F.col("count").alias("row_count"),
            "faulty_pages",
        )
        .fillna(0, ["row_count", "faulty_pages"])
    )


def all_sites_weekly_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish every week in scrape_runs for all five sites and return each request's status.

    The status is ``done``, ``no_pages`` or ``unknown_site``. Completed requests report the number
    of rows written and the week's invalid page count. Pages that were not requested are skipped.
    """
    return publish_requested_weeks(
        read_table(spark, data_dir, "scrape_runs"),
        read_table(spark, data_dir, "stored_pages"),
        all_jobs(spark, data_dir),
        out_dir or new_scratch_path(spark, "weekly"),
    )


def strict_week_publish(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish only the weeks in which every page is valid, and report what blocked the others.

    Returns one row per site and week that has a page. A blocked week keeps its previous output.
    Pages that were never stored do not block publishing; ``crawl_coverage`` reports those.
    """
    fetches = read_table(spark, data_dir, "stored_pages")
    out_dir = out_dir or new_scratch_path(spark, "weekly")
    result = publish(fetches, all_jobs(spark, data_dir), out_dir, OnFault.HOLD_WEEK)
    return summarize_faults_by_week(result.checked)


def _publish_site(
    spark: SparkSession, data_dir: str, out_dir: str | None, job: SiteJob
) -> DataFrame:
    fetches = read_table(spark, data_dir, "stored_pages")
    return publish(fetches, [job], out_dir or new_scratch_path(spark, "weekly")).rows[
        job.site.name
    ]


def single_table_projections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the ``single`` site's table as is and return its cells with inferred types.

    The site has no layout, so any labels are accepted and types are inferred per page.
    """
    rows = _publish_site(spark, data_dir, out_dir, single_job())
    return explode_typed_cells(rows, *LEAGUE_WEEK, "page_id")


def position_projections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each week's five ``bypos`` position pages as one wide table.

    Returns one row per listed player. Statistics missing from a row's position page are null.
    """
    job = bypos_job(read_layouts(spark, data_dir))
    return _publish_site(spark, data_dir, out_dir, job).drop(
        "playoffs", "url", "pos_code"
    )


def paged_projections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each week's three paginated lists from the ``paged`` site as one wide table.

    Returns one row per player listed within the page range implied by the list's total. Dashes
    are parsed as zero; statistics missing from a row's list are null.
    """
    job = paged_job(read_layouts(spark, data_dir))
    return _publish_site(spark, data_dir, out_dir, job).drop(
        "playoffs", "url", "pos_code"
    )


def grid_projections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each week's ``grid`` pages as one wide table, excluding paywalled rows.

    Returns one row per visible player. ``saved_week`` continues the regular season's numbering
    through the playoffs, while ``page_week`` is the week exactly as shown on the page.
    """
    job = grid_job(read_layouts(spark, data_dir))
    rows = _publish_site(spark, data_dir, out_dir, job)
    week = saved_week().alias("saved_week")
    return rows.select(
        "league_id", "season", week, "page_id", "row_no", *job.table.types
    )


def weekly_box_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish all players and team defences from each week's games as one wide table.

    Returns one row per player and game, with the columns of all four sections and the position
    from the snap counts. A game is included if its week's index links to it and all of its tables
    are valid.
    """
    job = box_job(read_layouts(spark, data_dir), read_clubs(spark, data_dir))
    return _publish_site(spark, data_dir, out_dir, job).drop("playoffs")


JOBS = [
    single_table_projections,
    position_projections,
    paged_projections,
    grid_projections,
    weekly_box_scores,
    all_sites_weekly_run,
    strict_week_publish,
]
