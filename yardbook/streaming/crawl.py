"""Streaming jobs that monitor crawl health and completeness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.functions.seasons import was_played
from yardbook.keys import CRAWL_WEEK, CRAWL_WEEK_SCHEMA
from yardbook.plans.crawl.manifest import expected_pages
from yardbook.runtime import materialize
from yardbook.sites.catalog import GRID
from yardbook.streaming.job import StreamJob

_HOUR_SECONDS = 3600


class FetchHealth(StreamJob):
    """Aggregate fetches, failures and bytes per site and UTC hour from a stream of stored pages."""

    def __init__(self, spark: SparkSession, out_dir: str):
        super().__init__(spark, out_dir)
        key_schema = "site string, hour bigint, page_id bigint"
        month_partitioning = {"month": "hour DIV 720"}
        self._sizes = self._table(
            "sizes", key_schema, "size bigint", partitions=month_partitioning
        )
        self.result = self._table(
            "hours",
            "site string, hour_start timestamp",
            "fetch_count bigint, failed_count bigint, html_bytes bigint, largest_bytes bigint",
            partitions={
                "hundred_days": f"unix_seconds(hour_start) DIV {2400 * _HOUR_SECONDS}"
            },
        )

    def prepare(self, fetches_df: DataFrame) -> DataFrame:
        hour = F.floor(F.unix_seconds("fetched_at") / _HOUR_SECONDS).alias("hour")
        return fetches_df.select(
            "site", hour, "page_id", F.octet_length("html").alias("size")
        )

    def apply(self, batch_df: DataFrame) -> None:
        fetches_df = materialize(batch_df.distinct())
        self._sizes.replace(fetches_df, fetches_df)
        hour_start = F.timestamp_seconds(F.col("hour") * _HOUR_SECONDS).alias(
            "hour_start"
        )
        grouped_by_hour = self._sizes.lookup(fetches_df, ["site", "hour"]).groupBy(
            "site", hour_start
        )
        self.result.replace(
            grouped_by_hour.agg(
                F.count("*").alias("fetch_count"),
                F.count_if(F.col("size").isNull()).alias("failed_count"),
                F.zeroifnull(F.sum("size")).alias("html_bytes"),
                F.max("size").alias("largest_bytes"),
            )
        )


class WeekCompleteness(StreamJob):
    """Count expected and received pages per requested grid week from request and page streams.

    A page may arrive before its request, and a later request may increase the team count.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        super().__init__(spark, out_dir)
        self._urls = self._table(
            "urls",
            f"{CRAWL_WEEK_SCHEMA}, url string",
            "requested boolean, received_at timestamp",
        )
        self.result = self._table(
            "weeks",
            CRAWL_WEEK_SCHEMA,
            "expected_pages bigint, received_pages bigint, completed_at timestamp",
        )

    def prepare(self, requests_df: DataFrame, fetches_df: DataFrame) -> DataFrame:
        requested_df = requests_df.filter(GRID.owns_row() & was_played()).select(
            "site", *CRAWL_WEEK, "team_count"
        )
        received_df = fetches_df.filter(GRID.owns_row() & F.col("html").isNotNull())
        received_df = received_df.select(
            *CRAWL_WEEK, "url", F.col("fetched_at").alias("received_at")
        )
        return requested_df.unionByName(received_df, allowMissingColumns=True)

    def apply(self, batch_df: DataFrame) -> None:
        is_request = F.col("received_at").isNull()
        batch_df = materialize(batch_df)
        # Keep each request as a row with an empty URL so that a week without teams is still reported.
        updates_df = batch_df.fillna("", ["url"]).unionByName(
            expected_pages(batch_df.filter(is_request)), allowMissingColumns=True
        )
        upserted_df = self._urls.upsert(
            updates_df.withColumn("requested", is_request), self._per_url
        )

        is_expected = F.col("requested") & (F.col("url") != "")
        received_at = F.when(is_expected, F.col("received_at"))
        is_complete = F.count(received_at) == F.count_if(is_expected)
        grouped_by_week = (
            self._urls.lookup(upserted_df, CRAWL_WEEK)
            .filter("requested")
            .groupBy(*CRAWL_WEEK)
        )
        self.result.replace(
            grouped_by_week.agg(
                F.count_if(is_expected).alias("expected_pages"),
                F.count(received_at).alias("received_pages"),
                F.when(is_complete, F.max(received_at)).alias("completed_at"),
            )
        )

    @staticmethod
    def _per_url(updates_df: DataFrame) -> DataFrame:
        return updates_df.groupBy(*CRAWL_WEEK, "url").agg(
            F.bool_or("requested").alias("requested"),
            F.min("received_at").alias("received_at"),
        )
