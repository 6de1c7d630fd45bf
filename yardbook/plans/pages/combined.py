"""Jobs that combine multiple sites into one table directly from their stored pages."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.functions.seasons import saved_week
from yardbook.functions.text import clean_text, name_key
from yardbook.keys import LEAGUE_WEEK, PLAYER_WEEK
from yardbook.plans.pages.publishing import (
    SiteJob,
    box_job,
    bypos_job,
    fixed_layout_jobs,
    get_job_readers,
)
from yardbook.plans.pages.quarantine import quarantine
from yardbook.runtime import new_scratch_path, run_concurrently
from yardbook.sites import sheets
from yardbook.sources.clubs import ClubLookup, read_clubs
from yardbook.sources.layouts import read_layouts
from yardbook.sources.tables import write_table

# Maps site-specific statistic names to their canonical names.
CANONICAL_STAT_NAMES = {
    "def_fr": "def_fum_rec",
    "fg_made_total": "fg_made",
    "def_qbhit": "tkl_qbhit",
    "def_tkl": "tkl_solo",
    "def_ast": "tkl_ast",
    "fum_lost": "off_fum_lost",
}
YARDAGE_STATS = ["pass_yd", "rush_yd", "rec_yd"]


def _unpivot_stats(pages: DataFrame, job: SiteJob, clubs: ClubLookup) -> DataFrame:
    players = job.weekly_rows(pages).select(
        F.lit(job.site.name).alias("site"),
        "league_id",
        "season",
        saved_week().alias("saved_week"),
        "page_id",
        "row_no",
        clean_text(F.col("player_name")).alias("player_name"),
        clubs.of(F.col("team")).alias("club"),
        "pos",
        F.array(*job.table.statistics).alias("values"),
    )
    stat_names = F.lit(
        [CANONICAL_STAT_NAMES.get(name, name) for name in job.table.statistics]
    )
    stats = players.select(
        "*", F.posexplode("values").alias("stat", "stat_value")
    ).drop("values")
    return stats.filter(F.col("stat_value").isNotNull()).withColumn(
        "stat", F.get(stat_names, "stat")
    )


def unified_projections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Union the three fixed-layout sites in long format, with canonical statistic and club names.

    Returns one row per projected player and non-null statistic. The result is written as Parquet
    under ``out_dir``, where invalid pages are also quarantined.
    """
    out_dir = out_dir or new_scratch_path(spark, "unified")
    jobs = fixed_layout_jobs(read_layouts(spark, data_dir))
    clubs = read_clubs(spark, data_dir)
    pages = sheets.keep_current_pages(spark, data_dir, *get_job_readers(jobs))
    projections = reduce(
        DataFrame.union, (_unpivot_stats(pages, job, clubs) for job in jobs)
    )
    write_projections = partial(write_table, projections, f"{out_dir}/projections")
    result, _ = run_concurrently(
        spark, write_projections, partial(quarantine, pages, out_dir)
    )
    return result


def projected_vs_actual_yards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare yards projected by site ``bypos`` with actual yards from the same week's box scores.

    Returns one row per player week in either source, with total passing, rushing and receiving
    yards averaged over each source's rows.
    """
    layouts = read_layouts(spark, data_dir)
    clubs = read_clubs(spark, data_dir)
    jobs_by_source = {
        "projected": bypos_job(layouts),
        "actual": box_job(layouts, clubs),
    }
    readers = get_job_readers(list(jobs_by_source.values()))
    pages = sheets.keep_current_pages(spark, data_dir, *readers)

    def get_total_yards(source: str) -> DataFrame:
        rows = (
            jobs_by_source[source]
            .weekly_rows(pages)
            .dropna("all", subset=YARDAGE_STATS)
        )
        return rows.select(
            *LEAGUE_WEEK,
            name_key(F.col("player_name")).alias("name_key"),
            clubs.of(F.col("team")).alias("club"),
            sum(
                F.zeroifnull(F.col(name).cast("double")) for name in YARDAGE_STATS
            ).alias(source),
        )

    combined = get_total_yards("projected").unionByName(
        get_total_yards("actual"), allowMissingColumns=True
    )
    return (
        combined.dropna(subset=["name_key", "club"])
        .groupBy(*PLAYER_WEEK)
        .agg(
            *(F.count(source).alias(f"{source}_rows") for source in jobs_by_source),
            *(F.avg(source).alias(f"{source}_yd") for source in jobs_by_source),
        )
    )


JOBS = [unified_projections, projected_vs_actual_yards]
