"""Streaming jobs that track each site's forecasts as scraped rows arrive.

Each micro-batch is merged with the existing rows by league week. There are few league weeks, so
existing rows are looked up without a shuffle and are only shuffled to be merged and written.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.keys import LEAGUE_WEEK, PLAYER_WEEK, PLAYER_WEEK_SCHEMA, SCRAPE_ORDER
from yardbook.operators.key_sets import materialize_keys
from yardbook.operators.latest import reduce_duplicate_keys
from yardbook.plans.forecasts.revisions import find_large_revisions
from yardbook.plans.forecasts.usable import (
    FORECAST_KEYS,
    with_identity_keys,
    latest_forecasts,
    observations,
    filter_valid_forecasts,
)
from yardbook.runtime import materialize_table, run_concurrently
from yardbook.sources.clubs import ClubLookup
from yardbook.sources.keyed_table import KeyedTable
from yardbook.streaming.job import StreamJob


class _ForecastJob(StreamJob):
    def __init__(self, spark: SparkSession, out_dir: str, clubs: ClubLookup):
        super().__init__(spark, out_dir)
        self._clubs = clubs

    def prepare(self, forecasts_df: DataFrame) -> DataFrame:
        return filter_valid_forecasts(
            with_identity_keys(forecasts_df, self._clubs)
        ).select(*FORECAST_KEYS, *SCRAPE_ORDER, "fpt")

    def _weekly_table(
        self, name: str, key_schema: str, value_schema: str
    ) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.out_dir}/{name}",
            f"{key_schema}, {value_schema}",
            LEAGUE_WEEK,
        )


class Consensus(_ForecastJob):
    """Maintain the latest forecast per site, and their consensus, for each player week.

    Both are stored in one row, so they update together. Only a newer row replaces a site's forecast.
    """

    def __init__(self, spark: SparkSession, out_dir: str, clubs: ClubLookup):
        super().__init__(spark, out_dir, clubs)
        self.result = self._weekly_table(
            "consensus",
            PLAYER_WEEK_SCHEMA,
            """
            site_count int, fpt_mean double, fpt_min double, fpt_max double, updated_at timestamp,
            forecasts array<struct<site string, scraped_at timestamp, row_id bigint, fpt double>>
            """,
        )

    def apply(self, batch_df: DataFrame) -> None:
        updates_df = materialize_table(batch_df)
        week_keys = materialize_keys(updates_df, LEAGUE_WEEK)
        existing_df = self.result.lookup(week_keys).select(
            *PLAYER_WEEK, F.inline("forecasts")
        )
        grouped_by_player_week = latest_forecasts(
            existing_df.unionByName(updates_df)
        ).groupBy(*PLAYER_WEEK)
        self.result.replace(
            grouped_by_player_week.agg(
                F.count("*").alias("site_count"),
                F.avg("fpt").alias("fpt_mean"),
                F.min("fpt").alias("fpt_min"),
                F.max("fpt").alias("fpt_max"),
                F.max("scraped_at").alias("updated_at"),
                F.collect_list(F.struct("site", *SCRAPE_ORDER, "fpt")).alias(
                    "forecasts"
                ),
            ),
            week_keys,
        )


class ForecastMoves(_ForecastJob):
    """Emit an alert for each large change between two consecutive scrapes of a forecast.

    Scrapes are ordered by event time. A late-arriving scrape that falls between two others retracts
    their alert, so all of a forecast's alerts are recomputed whenever it is updated.
    """

    def __init__(self, spark: SparkSession, out_dir: str, clubs: ClubLookup):
        super().__init__(spark, out_dir, clubs)
        key_schema = f"site string, {PLAYER_WEEK_SCHEMA}"
        self._seen = self._weekly_table(
            "seen", key_schema, "scraped_at timestamp, row_id bigint, fpt double"
        )
        self.result = self._weekly_table(
            "alerts",
            key_schema,
            """scraped_at timestamp, previous_at timestamp, old_fpt double, new_fpt double,
            fpt_change double""",
        )

    def apply(self, batch_df: DataFrame) -> None:
        updates_df = materialize_table(batch_df)
        week_keys = materialize_keys(updates_df, LEAGUE_WEEK)
        combined_df = self._seen.lookup(week_keys).unionByName(updates_df)
        history_df = materialize_table(
            reduce_duplicate_keys(
                combined_df, [*FORECAST_KEYS, "scraped_at"], observations
            )
        )
        run_concurrently(
            self.spark,
            partial(self._seen.replace, history_df, week_keys),
            lambda: self.result.replace(find_large_revisions(history_df), week_keys),
        )
