"""Build the weekly output from a folder of saved pages crawled under arbitrary site root URLs.

The folder contains the HTML files and a Parquet table, ``log``, that records what was fetched and
when for each file's relative ``path``. All other page metadata is derived from the URL.
"""

import uuid
import warnings
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.functions.urls import url_parameter
from yardbook.keys import CRAWL_WEEK, CRAWL_WEEK_SCHEMA
from yardbook.plans.pages.publishing import all_jobs, publish
from yardbook.sites.catalog import BOX, SITES, is_known_site
from yardbook.sources.html_files import read_listed_files
from yardbook.sources.tables import conform_to_schema, write_table

LOG_SCHEMA = f"path string, page_id bigint, {CRAWL_WEEK_SCHEMA}, fetched_at timestamp, url string"
UNKNOWN_SITE = "unknown"
_GAME_URL_PATTERN = r"/boxscores/([^/]+)\.htm\z"


def load_saved_crawl(
    spark: SparkSession, crawl_dir: str, roots: Mapping[str, str]
) -> DataFrame:
    """Read the logged files with the ``stored_pages`` columns plus ``path`` and ``is_absent``."""
    return read_listed_files(_read_log(spark, crawl_dir, roots), crawl_dir)


def _read_log(
    spark: SparkSession, crawl_dir: str, roots: Mapping[str, str]
) -> DataFrame:
    log = spark.read.schema(LOG_SCHEMA).parquet(f"{crawl_dir}/log")
    url = F.col("url")
    site_matches = [
        F.when(url.startswith(f"{root}/"), name) for name, root in roots.items()
    ]
    metadata = {
        "site": F.coalesce(*site_matches, F.lit(UNKNOWN_SITE)),
        "pos_code": url_parameter(url, "pos", "position"),
        "game_id": F.nullif(F.regexp_extract(url, _GAME_URL_PATTERN, 1), F.lit("")),
    }
    return log.withColumns(metadata)


def publish_saved_crawl(
    spark: SparkSession,
    crawl_dir: str,
    roots: Mapping[str, str],
    data_dir: str,
    out_dir: str,
) -> DataFrame:
    """Load a saved crawl into a page table under ``out_dir/pages``, and publish all its weeks.

    ``roots`` overrides the default root URL per site, for example ``https://box.mirror.test``.
    ``data_dir`` contains the layouts and team codes. Files whose URL matches no known root are
    quarantined. A logged file that is missing counts as a failed fetch and triggers a warning with
    the path of a table listing all such entries. Returns each current page of the five sites with
    its ``fault`` and the ``row_count`` it contributed to the weekly output.
    """
    roots = {site.name: roots.get(site.name, site.root).rstrip("/") for site in SITES}
    crawl = load_saved_crawl(spark, crawl_dir, roots)
    partition = f"load={uuid.uuid4().hex}"
    fetches = write_table(
        conform_to_schema(crawl, "stored_pages"), f"{out_dir}/pages/{partition}"
    )
    failed = fetches.filter(F.isnull("html"))
    report_path = f"{out_dir}/absent_files/{partition}"
    if count := failed.count():
        log = _read_log(spark, crawl_dir, roots)
        failed_entries = log.join(
            failed, log["page_id"].eqNullSafe(failed["page_id"]), "semi"
        )
        missing_files = read_listed_files(failed_entries, crawl_dir).filter("is_absent")
        missing_files.drop("html", "is_absent").write.parquet(report_path)
        warnings.warn(
            f"{count} of the logged files cannot be found; see {report_path}.",
            stacklevel=2,
        )
    validated, outputs = publish(
        fetches, all_jobs(spark, data_dir, roots[BOX.name]), out_dir
    )
    records = reduce(DataFrame.union, (df.select("page_id") for df in outputs.values()))
    pages = validated.filter(is_known_site())
    return pages.join(records.groupBy("page_id").count(), "page_id", "left").select(
        "page_id",
        "site",
        *CRAWL_WEEK,
        *("url", "pos_code", "game_id", "fetched_at", "fault"),
        F.zeroifnull("count").alias("row_count"),
    )
