"""Incrementally update the weekly output by reprocessing only the weeks whose pages changed."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yardbook.functions.seasons import saved_week, playoff_week_offset
from yardbook.functions.text import DASH
from yardbook.keys import CRAWL_WEEK, CRAWL_WEEK_SCHEMA, FETCH_ORDER, PAGE, SITE_WEEK
from yardbook.operators.joins import join_summary
from yardbook.operators.key_sets import materialize_keys
from yardbook.operators.latest import latest
from yardbook.plans.archive.legacy_files import sum_numeric_fields
from yardbook.plans.pages.named_files import write_site_files
from yardbook.plans.pages.publishing import SiteJob, check_and_count, get_job_readers
from yardbook.plans.pages.quarantine import quarantine
from yardbook.runtime import materialize_table, run_concurrently
from yardbook.sites import sheets
from yardbook.sites.catalog import GRID, is_known_site
from yardbook.sources.keyed_table import SEASON_PARTITIONING, KeyedTable

# Identifies a week as a site's consumers see it. The grid site continues its week numbering
# through the playoffs; the other sites restart it.
OUTPUT_WEEK_KEY = ["site", "league_id", "season", "out_week"]


class WeeklyOutput:
    """Manages the weekly CSV files, named files and quarantine of given sites under ``out_dir``.

    A lineage table records the fetches each week was last built from and is used to detect stale
    weeks. It is written last, so an interrupted run can safely be retried.
    """

    def __init__(
        self,
        spark: SparkSession,
        jobs: Sequence[SiteJob],
        out_dir: str,
        file_names: Mapping[str, str] | None = None,
    ):
        self._spark = spark
        self._jobs = jobs
        self._out_dir = out_dir
        self._file_names = file_names or {}
        schema = f"site string, {CRAWL_WEEK_SCHEMA}, page_id bigint"
        self._sources = KeyedTable(
            spark, f"{out_dir}/sources", schema, SITE_WEEK, SEASON_PARTITIONING
        )

    def update(self, fetches: DataFrame) -> DataFrame:
        """Reprocess the output weeks whose current pages differ from those they were built from.

        ``fetches`` must contain every fetch for each output week it covers. Returns those weeks,
        each with a ``rerun`` flag.
        """
        fetches = sheets.filter_by_reader_sites(fetches, get_job_readers(self._jobs))
        successful_fetches = sheets.filter_successful_fetches(fetches).select(
            *PAGE, *FETCH_ORDER
        )
        pages = materialize_table(
            latest(successful_fetches, PAGE, FETCH_ORDER).select(*SITE_WEEK, "page_id")
        )
        weeks = materialize_table(self._compare(pages))
        stale_weeks, required_weeks = (
            weeks.filter(flag).select(*SITE_WEEK) for flag in ("rerun", "needed")
        )
        if not stale_weeks.isEmpty():
            self._redo(fetches, stale_weeks, required_weeks)
            self._sources.replace(
                join_summary(pages, stale_weeks, SITE_WEEK, "semi"), stale_weeks
            )
        return (
            weeks.filter(is_known_site()).select(*OUTPUT_WEEK_KEY, "rerun").distinct()
        )

    def totals(self) -> DataFrame:
        """Return each output week's row count (``records``) and numeric total (``number_sum``).

        Reads every CSV file and nothing else, as a downstream consumer would.
        """

        def read_records(job: SiteJob) -> DataFrame:
            labels = job.table and job.table.labels.values()
            site_records = job.files(self._spark, self._out_dir).read_fields(labels)
            return site_records.withColumn("site", F.lit(job.site.name))

        records = reduce(DataFrame.union, map(read_records, self._jobs))
        with_week_no = records.withColumn(
            "week_no", F.col("saved_week") - playoff_week_offset()
        )
        number_sum = F.sum(sum_numeric_fields(F.array_remove("fields", DASH)))
        return (
            with_week_no.withColumn("out_week", _output_week())
            .groupBy(*OUTPUT_WEEK_KEY)
            .agg(F.count("*").alias("records"), number_sum.alias("number_sum"))
        )

    def _compare(self, pages: DataFrame) -> DataFrame:
        """Flag whether each crawl week must be ``rerun`` and whether its rows are ``needed``.

        A week's rows are needed if it is rerun or shares a named file with a week that is.
        """
        page_counts = (
            pages.unionByName(self._sources.lookup(pages))
            .groupBy(*SITE_WEEK, "page_id")
            .count()
        )
        weeks = page_counts.groupBy(*SITE_WEEK).agg(
            F.bool_or(F.col("count") == 1).alias("changed")
        )
        file_window = Window.partitionBy("site", "league_id", "season", saved_week())
        return (
            weeks.withColumn("out_week", _output_week())
            .withColumn(
                "rerun", F.bool_or("changed").over(Window.partitionBy(*OUTPUT_WEEK_KEY))
            )
            .withColumn("needed", F.bool_or("rerun").over(file_window))
        )

    def _redo(
        self, fetches: DataFrame, stale_weeks: DataFrame, required_weeks: DataFrame
    ) -> None:
        checked, row_counts = check_and_count(fetches, self._jobs, required_weeks)
        spark, out_dir = self._spark, self._out_dir

        def write_site(job: SiteJob) -> None:
            rows = materialize_table(job.weekly_rows(checked))
            weeks = stale_weeks.filter(job.site.owns_row())
            rerun_rows = materialize_keys(weeks, CRAWL_WEEK).join(rows, "semi")
            run_concurrently(
                spark,
                partial(
                    job.write_rows,
                    rerun_rows,
                    weeks,
                    out_dir,
                    row_counts[job.site.name],
                ),
                partial(
                    write_site_files, rows, checked, job, out_dir, self._file_names
                ),
            )

        write_tasks = (partial(write_site, job) for job in self._jobs)
        run_concurrently(spark, *write_tasks, partial(quarantine, checked, out_dir))


def _output_week() -> Column:
    return F.when(GRID.owns_row(), saved_week()).otherwise(F.col("week_no"))
