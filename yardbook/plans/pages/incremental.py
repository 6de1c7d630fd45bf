"""Incremental loading of a site's rows into a table without parsing any page twice."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.functions.seasons import saved_week, was_played
from yardbook.keys import CRAWL_WEEK, CRAWL_WEEK_SCHEMA, FETCH_ORDER, LEAGUE_WEEK, PAGE
from yardbook.plans.pages.publishing import SiteJob
from yardbook.plans.pages.quarantine import quarantine
from yardbook.runtime import collect_small, materialize, run_concurrently
from yardbook.sites import sheets
from yardbook.sources.keyed_table import SEASON_PARTITIONING, KeyedTable

_MAX_SEASONS = 1_000


class Backfill:
    """Resumable backfill of whole seasons for a fixed-layout site.

    A season's weeks are marked ``finished`` only after its rows are written, so a partially
    written week is reprocessed and overwritten. A week with no stored pages yet stays pending.
    """

    def __init__(self, spark: SparkSession, job: SiteJob, out_dir: str):
        self._job, self._out_dir = job, out_dir
        self.rows = KeyedTable(
            spark,
            f"{out_dir}/rows",
            f"{CRAWL_WEEK_SCHEMA}, saved_week int, run_no int, page_id bigint, {job.table.schema}",
            key=[*CRAWL_WEEK, "saved_week"],
            partitions={"season": "season", "saved_week": "saved_week"}
            | SEASON_PARTITIONING,
        )
        self.finished = KeyedTable(
            spark,
            f"{out_dir}/finished",
            CRAWL_WEEK_SCHEMA,
            CRAWL_WEEK,
            SEASON_PARTITIONING,
        )

    def run(self, requests: DataFrame, fetches: DataFrame, run_no: int) -> None:
        """Load the requested weeks that are not yet finished, oldest season first."""
        requested_weeks = requests.filter(
            self._job.site.owns_row() & was_played()
        ).select(*CRAWL_WEEK)
        pending_weeks = materialize(
            requested_weeks.distinct().join(self.finished.read(), CRAWL_WEEK, "anti")
        )
        seasons = collect_small(
            pending_weeks.select("season").distinct(), _MAX_SEASONS, "seasons"
        )
        for (season,) in sorted(seasons):
            in_season = F.col("season") == season
            self._store(
                fetches.filter(in_season), pending_weeks.filter(in_season), run_no
            )

    def _store(self, fetches: DataFrame, pending_weeks: DataFrame, run_no: int) -> None:
        checked = sheets.check_and_materialize(
            fetches, *self._job.readers, weeks=pending_weeks
        )
        if checked.isEmpty():
            return
        quarantine(checked, self._out_dir)
        metadata_columns = {"saved_week": saved_week(), "run_no": F.lit(run_no)}
        weeks = checked.select(*CRAWL_WEEK).distinct()
        self.rows.replace(
            self._job.weekly_rows(checked).withColumns(metadata_columns),
            weeks.withColumns(metadata_columns),
        )
        self.finished.replace(weeks, weeks)


class PageRefresher:
    """Incrementally updates stored rows as retried or changed pages arrive.

    Only pages whose current fetch has changed are replaced. A newer fetch that fails validation
    deletes its page's rows; an unsuccessful or older fetch is ignored.
    """

    def __init__(self, spark: SparkSession, job: SiteJob, out_dir: str):
        if job.table is None or job.joins_pages:
            raise ValueError(
                "Only fixed-layout sites whose pages stand alone can be refreshed."
            )
        self._job, self._out_dir = job, out_dir
        key = [*CRAWL_WEEK, "url"]
        schema = f"{CRAWL_WEEK_SCHEMA}, url string, page_id bigint"
        self.rows = KeyedTable(
            spark, f"{out_dir}/rows", f"{schema}, row_no int, {job.table.schema}", key
        )
        self._loaded = KeyedTable(
            spark, f"{out_dir}/loaded", f"{schema}, fetched_at timestamp", key
        )

    def refresh(self, new_fetches: DataFrame) -> DataFrame:
        """Ingest a batch of fetches and return the league weeks that it changed."""
        fetches = new_fetches.filter(self._job.site.owns_row())
        key = self._loaded.key
        version = F.struct(*FETCH_ORDER)
        loaded_versions = self._loaded.lookup(fetches).select(
            *key, version.alias("loaded")
        )
        checked = materialize(
            sheets.check_current_pages(fetches, *self._job.readers)
            .join(loaded_versions, key, "left")
            .filter(F.col("loaded").isNull() | (version > F.col("loaded")))
            .drop("loaded")
        )
        run_concurrently(
            checked.sparkSession,
            lambda: self.rows.replace(self._job.weekly_rows(checked), checked),
            lambda: quarantine(checked, self._out_dir, PAGE),
        )
        # Record the loaded versions last, so that an interrupted batch is reprocessed on retry.
        self._loaded.replace(checked, checked)
        return checked.select(*LEAGUE_WEEK).distinct()
