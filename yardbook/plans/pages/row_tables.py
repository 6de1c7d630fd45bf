"""Transform pages into rows for forecast_rows and box_rows, the source tables for the analyses.

Appending the results to those tables includes the newly crawled week in the consensus, the
accuracy scores and the models.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yardbook.functions.arrays import bind
from yardbook.functions.headers import get_value_by_label
from yardbook.functions.seasons import saved_week
from yardbook.functions.text import to_type
from yardbook.keys import CRAWL_WEEK, FETCH_ORDER, SITE_WEEK
from yardbook.operators.joins import join_summary
from yardbook.plans.pages.publishing import (
    SiteJob,
    box_job,
    fixed_layout_jobs,
    get_job_readers,
)
from yardbook.runtime import materialize
from yardbook.sites import box, box_scores, sheets, single
from yardbook.sites.catalog import BOX, SINGLE
from yardbook.sites.wide import column_type
from yardbook.sources.clubs import read_clubs
from yardbook.sources.layouts import read_layouts
from yardbook.sources.tables import conform_to_schema, read_table, row_id

# Usual labels of the "single" site, which has no layout and labels every touchdown column TD.
SINGLE_LABELS = {
    "player_name": "PLAYER",
    "pos": "POS",
    "team": "TEAM",
    "opp": "GAME INFO",
    "fpt": "FP",
    "pass_yd": "PASSYD",
    "pass_td": "TD",
    "rush_yd": "RUSHYD",
    "rush_td": "TD.1",
    "rec": "REC",
    "rec_yd": "RECYD",
    "rec_td": "TD.2",
}
# Matches a label's upper header levels, or the whole label if its lowest level is blank.
_UPPER_HEADER_PATTERN = r"^.*Unnamed: \d+(_level_\d+)?$|^.*_"


def _to_scrape_rows(rows: DataFrame, pages: DataFrame, table: str) -> DataFrame:
    """Add scrape timestamps and row IDs, and conform the rows to the schema of ``table``.

    Each site and week is one scrape, timestamped with the latest fetch of its ``pages`` to avoid
    look-ahead bias. A late-arriving page creates a new scrape with new IDs, while reloading the
    same pages produces exact duplicates.
    """
    scrape_times = pages.groupBy(*SITE_WEEK).agg(
        F.max("fetched_at").alias("scraped_at")
    )
    scrape_row_id = row_id(*map(F.col, ("page_id", "scraped_at", "row_no")))
    timestamped = join_summary(rows, scrape_times, SITE_WEEK)
    return conform_to_schema(
        timestamped.withColumns({"row_id": scrape_row_id, "week_no": saved_week()}),
        table,
    )


def _single_labels() -> Column:
    """Return the lowest header level, treating a blank label after the team as the opponent."""

    def fill_opponent_label(labels: Column) -> Column:
        def resolve_label(label: Column, index: Column) -> Column:
            follows_team = F.get(labels, index - 1) == SINGLE_LABELS["team"]
            return F.when((label == "") & follows_team, SINGLE_LABELS["opp"]).otherwise(
                label
            )

        return F.transform(labels, resolve_label)

    return bind(
        F.transform(
            "labels", lambda label: F.regexp_replace(label, _UPPER_HEADER_PATTERN, "")
        ),
        fill_opponent_label,
    )


def _single_rows(checked: DataFrame) -> DataFrame:
    typed_columns = {
        name: to_type(
            get_value_by_label(F.col("labels"), F.col("cells"), label),
            column_type(SINGLE, name),
        )
        for name, label in SINGLE_LABELS.items()
    }
    rows = (
        single.weekly_rows(checked)
        .withColumn("labels", _single_labels())
        .withColumns(typed_columns)
    )
    return rows.select(*CRAWL_WEEK, "page_id", "row_no", *typed_columns)


def scraped_forecast_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform the current pages of the four projection sites into rows for forecast_rows."""
    jobs = fixed_layout_jobs(read_layouts(spark, data_dir))
    readers = [single.reader(), *get_job_readers(jobs)]
    checked = sheets.keep_current_pages(spark, data_dir, *readers)
    rows_by_site = {SINGLE: _single_rows(checked)} | {
        job.site: job.weekly_rows(checked) for job in jobs
    }
    site_dfs = [
        rows.withColumn("site", F.lit(site.name)) for site, rows in rows_by_site.items()
    ]
    all_rows = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), site_dfs
    )
    return _to_scrape_rows(all_rows, checked, "forecast_rows")


def scraped_box_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform the linked games' offensive players and team defences into rows for box_rows.

    Each week produces a scrape of its current pages and an earlier scrape of the first result
    fetched. The earlier scrape records when results first became available, which determines
    which forecasts arrived too late.
    """
    job = box_job(read_layouts(spark, data_dir), read_clubs(spark, data_dir))
    fetches = read_table(spark, data_dir, "stored_pages")
    checked = materialize(sheets.check_fetches(fetches, *job.readers).drop("html"))
    current_pages = materialize(sheets.get_latest_fetches(checked))
    index_pages = current_pages.filter(~box.is_game_page())
    game_fetches = box_scores.linked_games(
        index_pages.unionByName(checked.filter(box.is_game_page()))
    )
    fetch_rank = F.row_number().over(
        Window.partitionBy(*CRAWL_WEEK).orderBy(*FETCH_ORDER)
    )
    first_fetches = materialize(
        game_fetches.withColumn("place", fetch_rank).filter("place = 1").drop("place")
    )

    current_scrape = _to_scrape_rows(
        _box_rows(job, current_pages), current_pages, "box_rows"
    )
    first_scrape = _to_scrape_rows(
        _box_rows(job, index_pages.unionByName(first_fetches)),
        first_fetches,
        "box_rows",
    )
    # Deduplicate: the two scrapes coincide if the first result is also the week's last page.
    return current_scrape.unionByName(first_scrape).distinct()


def _box_rows(job: SiteJob, pages: DataFrame) -> DataFrame:
    rows = job.weekly_rows(pages).dropna(
        "all", subset=["pass_att", "rush_att", "rec", "def_yd"]
    )
    row_no = F.row_number().over(
        Window.partitionBy("page_id").orderBy(*job.table.types)
    )
    return rows.withColumns({"row_no": row_no, "site": F.lit(BOX.name)})


JOBS = [scraped_forecast_rows, scraped_box_rows]
