"""Ingestion of pages into tables from standalone HTML files and from batches of fetches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.functions.elements import selected_elements
from yardbook.keys import CRAWL_WEEK_SCHEMA, FETCH_ORDER, LEAGUE_WEEK, PAGE
from yardbook.operators.html import Reading, parse_pages
from yardbook.operators.latest import latest
from yardbook.runtime import materialize
from yardbook.sources.html_files import read_html_files
from yardbook.sources.keyed_table import KeyedTable
from yardbook.sources.tables import SCHEMAS, write_table


def ingest_files(spark: SparkSession, input_dir: str, out_dir: str) -> DataFrame:
    """Load saved pages into a table and return each page's size, hash and HTML table count."""
    pages = write_table(read_html_files(spark, input_dir), out_dir)
    return parse_pages(pages, {"table": Reading.TEXT}).select(
        "page_id",
        *LEAGUE_WEEK,
        "byte_count",
        F.sha2("html", 256).alias("html_sha256"),
        F.size(selected_elements()).alias("table_count"),
    )


class PageStore:
    """Stores each page's latest successful fetch, regardless of batching, order or duplicates.

    A page whose fetches all failed has null ``page_id``, ``fetched_at`` and ``html``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.pages = KeyedTable(
            spark,
            f"{path}/pages",
            f"{SCHEMAS['stored_pages']}, fetch_count bigint",
            PAGE,
        )
        # Store one row per fetch id, as a count cannot distinguish replayed fetches from new ones.
        self._fetch_ids = KeyedTable(
            spark,
            f"{path}/fetch_ids",
            f"site string, {CRAWL_WEEK_SCHEMA}, url string, page_id bigint",
            [*PAGE, "page_id"],
        )

    def merge(self, fetches: DataFrame) -> None:
        """Upsert a batch of fetches. The batch becomes visible to readers atomically."""
        ids = materialize(fetches.select(*self._fetch_ids.key).distinct())
        self._fetch_ids.replace(ids, ids)
        by_page = self._fetch_ids.lookup(ids, PAGE).groupBy(*PAGE)
        counts = by_page.agg(F.count("*").alias("fetch_count"))
        # Null the ordering columns of failed fetches so they rank below every successful fetch.
        succeeded = F.col("html").isNotNull()
        updates = fetches.withColumns(
            {name: F.when(succeeded, F.col(name)) for name in FETCH_ORDER}
        )
        candidates = self.pages.lookup(ids).drop("fetch_count").unionByName(updates)
        self.pages.replace(
            latest(candidates, PAGE, FETCH_ORDER).join(counts, PAGE), ids
        )
