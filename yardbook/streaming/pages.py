"""Streaming jobs that parse pages as the crawler writes them."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.keys import CRAWL_WEEK, CRAWL_WEEK_SCHEMA, FETCH_ORDER
from yardbook.operators.latest import latest, get_latest_wide_rows
from yardbook.plans.pages.publishing import (
    fixed_layout_jobs,
    get_job_readers,
    single_job,
)
from yardbook.plans.pages.quarantine import quarantine_table
from yardbook.runtime import materialize, run_concurrently, repartition_if_small
from yardbook.sites import box, box_scores, sheets
from yardbook.sites.catalog import BOX
from yardbook.sources.clubs import ClubLookup
from yardbook.sources.layouts import Layouts
from yardbook.streaming.job import StreamJob


class PageIngest(StreamJob):
    """Validates and ingests every fetch from the projection sites, including superseded ones.

    Rows from valid fetches are written to ``rows``, invalid fetches to ``quarantine``, and the
    status of each fetch to ``result``. A fetch that already has a status is never reprocessed.
    """

    def __init__(self, spark: SparkSession, out_dir: str, layouts: Layouts):
        super().__init__(spark, out_dir)
        self._readers = get_job_readers([single_job(), *fixed_layout_jobs(layouts)])
        key_schema = (
            "page_id bigint, site string, league_id bigint, season int, week_no int"
        )
        self.rows = self._table(
            "rows",
            key_schema,
            f"layout_code string, labels array<string>, {sheets.ROW_SCHEMA}",
        )
        self.quarantine = quarantine_table(spark, out_dir, self.rows.key)
        self.result = self._table(
            "fetches", key_schema, "fetched_at timestamp, status string, row_count int"
        )

    def prepare(self, fetches_df: DataFrame) -> DataFrame:
        return fetches_df.filter(
            F.col("site").isin([reader.site.name for reader in self._readers])
        )

    def apply(self, batch_df: DataFrame) -> None:
        flagged_df = repartition_if_small(batch_df).withColumn(
            "failed", F.col("html").isNull()
        )
        deduped_df = get_latest_wide_rows(
            sheets.check_pages(flagged_df, *self._readers), ["page_id"], ["fetched_at"]
        )
        new_pages_df = materialize(
            deduped_df.join(self.result.lookup(batch_df), "page_id", "anti")
        )
        is_failed = F.col("failed")
        is_valid = sheets.is_valid()
        run_concurrently(
            self.spark,
            partial(
                self.rows.replace,
                sheets.explode_sheet_rows(
                    sheets.explode_sheets(new_pages_df.filter(is_valid))
                ),
            ),
            partial(
                self.quarantine.replace, new_pages_df.filter(~is_failed & ~is_valid)
            ),
        )
        status_columns = {
            "status": F.when(is_failed, "failed")
            .when(is_valid, "sound")
            .otherwise(F.col("fault")),
            "row_count": F.when(is_valid, F.size(F.col("sheets")[0]["rows"])).otherwise(
                0
            ),
        }
        # Write statuses last so that an interrupted batch is reprocessed on restart.
        self.result.replace(new_pages_df.withColumns(status_columns))


class TeamDefense(StreamJob):
    """Computes the stats allowed by each defense in games linked from an index page.

    Index and game pages may arrive in any order. Each page is parsed and validated once and the
    result is stored, so a late index page or a correction only needs that week's compact records.
    """

    def __init__(
        self, spark: SparkSession, out_dir: str, layouts: Layouts, clubs: ClubLookup
    ):
        super().__init__(spark, out_dir)
        self._layouts, self._clubs = layouts, clubs
        self._readers = [
            box.index_reader(),
            box.game_reader(box.team_stats(layouts, clubs)),
        ]
        self._pages = self._table(
            "pages",
            f"site string, {CRAWL_WEEK_SCHEMA}, url string",
            f"""game_id string, page_id bigint, fetched_at timestamp, fault string,
            sheets array<struct<{sheets.SHEET_SCHEMA}>>""",
        )
        defense_schema = box_scores.defense_table(layouts).schema
        self.result = self._table(
            "defenses",
            CRAWL_WEEK_SCHEMA,
            f"game_id string, page_id bigint, team string, club string, {defense_schema}",
        )

    def prepare(self, fetches_df: DataFrame) -> DataFrame:
        return fetches_df.filter(BOX.owns_row())

    def apply(self, batch_df: DataFrame) -> None:
        checked_df = sheets.check_current_pages(batch_df, *self._readers)
        upserted_df = self._pages.upsert(
            checked_df, partial(latest, keys=self._pages.key, order=FETCH_ORDER)
        )
        games_df = box_scores.linked_games(
            materialize(self._pages.lookup(upserted_df, CRAWL_WEEK))
        )
        affected_weeks_df = upserted_df.select(*CRAWL_WEEK).distinct()
        self.result.replace(
            box_scores.defenses(games_df, self._layouts, self._clubs), affected_weeks_df
        )
