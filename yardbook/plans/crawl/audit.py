"""Crawl audits: storage usage, page change history and mismatches between URLs and metadata."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.functions.seasons import season_type
from yardbook.functions.urls import url_parameter
from yardbook.keys import FETCH_ORDER, PAGE, SITE_WEEK
from yardbook.operators.ordered import collapse_consecutive_rows, same_value
from yardbook.sources.tables import read_table


def page_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise page counts, fetch counts, and current and superseded bytes per site and week."""
    size = F.octet_length("html").alias("size")
    stored_pages = read_table(spark, data_dir, "stored_pages")
    fetches = stored_pages.select(*PAGE, *FETCH_ORDER, size).distinct()
    successful_fetch = F.when(F.col("size").isNotNull(), F.struct(*FETCH_ORDER, "size"))
    page_stats = fetches.groupBy(*PAGE).agg(
        F.count("*").alias("fetches"),
        F.count_if(F.col("size").isNull()).alias("failed"),
        F.sum("size").alias("stored"),
        F.max(successful_fetch)["size"].alias("current"),
    )
    return page_stats.groupBy(*SITE_WEEK).agg(
        F.count("*").alias("page_count"),
        F.count("current").alias("current_pages"),
        F.sum("fetches").alias("fetch_count"),
        F.sum("failed").alias("failed_fetches"),
        F.zeroifnull(F.sum("current")).alias("current_bytes"),
        F.zeroifnull(F.sum(F.col("stored") - F.col("current"))).alias(
            "superseded_bytes"
        ),
    )


def page_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each URL's version history across weeks, showing when its content changed.

    Returns one row per league, URL and run of consecutive fetches with identical content. Only a
    digest of each page is shuffled.
    """
    fetches = read_table(spark, data_dir, "stored_pages").filter(
        F.col("html").isNotNull()
    )
    digest = F.unhex(F.sha2("html", 256)).alias("digest")
    url_keys = ["league_id", "url"]
    digests = fetches.select(*url_keys, *FETCH_ORDER, digest).distinct()
    return collapse_consecutive_rows(
        digests, url_keys, FETCH_ORDER, same_value("digest")
    ).select(
        *url_keys,
        F.col("run_no").cast("int").alias("version_no"),
        F.col("first.page_id").alias("first_page_id"),
        F.col("first.fetched_at").alias("valid_from"),
        F.col("following.fetched_at").alias("valid_to"),
        F.col("row_count").alias("fetch_count"),
    )


def url_context_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fetches whose recorded season, week or position does not match their URL parameters.

    Returns one row per fetch and mismatched parameter. Content validation cannot catch these pages.
    """
    context = {
        "season": F.col("season"),
        "week": F.col("week_no"),
        "seasontype": season_type(),
        "pos": F.col("pos_code"),
        "position": F.col("pos_code"),
    }
    comparisons = [
        F.struct(
            F.lit(name).alias("param"),
            url_parameter(F.col("url"), name).alias("url_value"),
            value.cast("string").alias("context_value"),
        )
        for name, value in context.items()
    ]
    url_value = F.col("url_value")
    context_value = F.col("context_value")
    return (
        read_table(spark, data_dir, "stored_pages")
        .select("page_id", "site", "url", F.inline(F.array(*comparisons)))
        .filter(url_value.isNotNull() & ~url_value.eqNullSafe(context_value))
        .distinct()
    )


JOBS = [page_scan, page_change_history, url_context_audit]
