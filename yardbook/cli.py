"""Command-line interface. Run ``python -m yardbook --help`` for usage."""

import argparse
import inspect

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.plans.archive import legacy_files
from yardbook.plans.crawl import audit, manifest
from yardbook.plans.crawl.saved import publish_saved_crawl
from yardbook.plans.crawl.store import ingest_files
from yardbook.plans.forecasts import (
    accuracy,
    agreement,
    consensus,
    identity,
    lineups,
    quality,
    revisions,
)
from yardbook.plans.pages import (
    combined,
    extraction,
    games,
    named_files,
    publishing,
    repair,
    row_tables,
    validation,
)
from yardbook.plans.pages.incremental import Backfill
from yardbook.plans.pages.reruns import WeeklyOutput
from yardbook.plans.results import careers, models, players, records, teams
from yardbook.session import build_session
from yardbook.sites.catalog import SINGLE, SITES
from yardbook.sources.clubs import read_clubs
from yardbook.sources.layouts import read_layouts
from yardbook.sources.tables import read_table
from yardbook.streaming.crawl import FetchHealth, WeekCompleteness
from yardbook.streaming.forecasts import Consensus, ForecastMoves
from yardbook.streaming.job import read_stream
from yardbook.streaming.pages import PageIngest, TeamDefense

_JOB_MODULES = [
    publishing,
    named_files,
    validation,
    repair,
    games,
    combined,
    row_tables,
    extraction,
    manifest,
    audit,
    legacy_files,
    records,
    players,
    careers,
    teams,
    models,
    quality,
    revisions,
    consensus,
    agreement,
    accuracy,
    identity,
    lineups,
]
JOBS = {job.__name__: job for module in _JOB_MODULES for job in module.JOBS}
# Streaming job name -> (job class, lookup table readers, source tables).
STREAMS = {
    "page_ingest": (PageIngest, [read_layouts], ["stored_pages"]),
    "team_defense": (TeamDefense, [read_layouts, read_clubs], ["stored_pages"]),
    "fetch_health": (FetchHealth, [], ["stored_pages"]),
    "week_completeness": (WeekCompleteness, [], ["scrape_runs", "stored_pages"]),
    "consensus": (Consensus, [read_clubs], ["forecast_rows"]),
    "forecast_moves": (ForecastMoves, [read_clubs], ["forecast_rows"]),
}


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = JOBS[args.job]
    writes_files = "out_dir" in inspect.signature(job).parameters
    return job(spark, args.data, args.out) if writes_files else job(spark, args.data)


def _read_selected_rows(
    spark: SparkSession, args: argparse.Namespace, table: str
) -> DataFrame:
    df = read_table(spark, args.data, table)
    for column in ("league_id", "season", "week_no"):
        if filter_values := getattr(args, column):
            df = df.filter(F.col(column).isin(filter_values))
    return df


def _publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    jobs = [
        job
        for job in publishing.all_jobs(spark, args.data)
        if job.site.name in args.site
    ]
    on_fault = publishing.OnFault[args.on_fault.upper()]
    published = publishing.publish(
        _read_selected_rows(spark, args, "stored_pages"), jobs, args.out, on_fault
    )
    summary_df = publishing.summarize_faults_by_week(published.checked)
    # Page faults only determine whether a week is published under the HOLD_WEEK policy.
    return (
        summary_df
        if on_fault is publishing.OnFault.HOLD_WEEK
        else summary_df.drop("published")
    )


def _update(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    jobs = [
        job
        for job in publishing.all_jobs(spark, args.data)
        if job.site.name in args.site
    ]
    return WeeklyOutput(spark, jobs, args.out).update(
        _read_selected_rows(spark, args, "stored_pages")
    )


def _publish_saved(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return publish_saved_crawl(spark, args.crawl, dict(args.root), args.data, args.out)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    (job,) = (
        job
        for job in publishing.all_jobs(spark, args.data)
        if job.site.name == args.site
    )
    backfill = Backfill(spark, job, args.out)
    requests_df, fetches_df = (
        _read_selected_rows(spark, args, table)
        for table in ("scrape_runs", "stored_pages")
    )
    backfill.run(requests_df, fetches_df, args.run_no)
    return backfill.rows.read().groupBy("season", "saved_week", "run_no").count()


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return ingest_files(spark, args.data, args.out)


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job_class, lookup_readers, tables = STREAMS[args.job]
    job = job_class(
        spark, args.out, *(read(spark, args.data) for read in lookup_readers)
    )
    streams = [read_stream(spark, f"{args.inbox}/{table}", table) for table in tables]
    job.start(*streams, interval=args.interval).awaitTermination()
    return job.result.read()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("yardbook")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the batch jobs and what they do")

    def add_command(
        name: str, action, summary: str, needs_out: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=action)
        subparser.add_argument("--data", required=True, help="the folder to read")
        subparser.add_argument(
            "--out", required=needs_out, help="the folder for what the job writes"
        )
        subparser.add_argument(
            "--result", help="save the result here as Parquet instead of showing it"
        )
        return subparser

    run = add_command("run", _run, "run one batch job", needs_out=False)
    run.add_argument("job", choices=JOBS, metavar="job", help="a name from 'list'")

    site_names = [site.name for site in SITES]
    publish = add_command("publish", _publish, "turn stored pages into weekly CSV")
    publish.add_argument("--site", nargs="+", choices=site_names, default=site_names)
    policies = [policy.name.lower() for policy in publishing.OnFault]
    publish.add_argument("--on-fault", choices=policies, default=policies[0])

    update = add_command(
        "update", _update, "redo the weeks whose pages changed since the last update"
    )
    update.add_argument("--site", nargs="+", choices=site_names, default=site_names)
    update.add_argument("--season", type=int, nargs="+", help="only these")
    update.set_defaults(league_id=None, week_no=None)

    saved = add_command(
        "publish-saved", _publish_saved, "turn a folder of saved pages into weekly CSV"
    )
    saved.add_argument(
        "--crawl", required=True, help="the folder with the files and their log"
    )
    saved.add_argument(
        "--root", nargs=2, action="append", default=[], metavar=("SITE", "URL")
    )

    backfill = add_command(
        "backfill", _backfill, "store the requested weeks that are not finished"
    )
    backfill.add_argument(
        "site", choices=[name for name in site_names if name != SINGLE.name]
    )
    backfill.add_argument(
        "--run-no", type=int, default=1, help="recorded with the rows"
    )
    filters = {"--league": "league_id", "--season": "season", "--week": "week_no"}
    for command_parser in (publish, backfill):
        for flag, column in filters.items():
            command_parser.add_argument(
                flag, dest=column, type=int, nargs="+", help="only these"
            )

    add_command("ingest", _ingest, "load a folder of saved HTML files into a table")

    stream = add_command("stream", _stream, "follow arriving files")
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--inbox", required=True, help="has a folder of Parquet files per table"
    )
    stream.add_argument(
        "--interval", help="keep running, as in '1 minute', instead of catching up"
    )
    return parser


def main(argv: list[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in JOBS.items():
            print(f"{name:28} {inspect.getdoc(job).splitlines()[0]}")
        return
    result_df = args.action(build_session(), args)
    if result_df is None:
        return
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show(truncate=40)
