"""Forecast snapshots and revision tracking across repeated scrapes within a week."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from yardbook.keys import LEAGUE_WEEK
from yardbook.operators.bloom import split_by_bloom_filter
from yardbook.operators.joins import join_summary
from yardbook.operators.key_sets import materialize_keys
from yardbook.operators.latest import reduce_duplicate_keys
from yardbook.operators.ordered import order_groups, collapse_consecutive_rows
from yardbook.plans.forecasts.usable import (
    FORECAST_KEYS,
    with_identity_keys,
    observations,
    filter_valid_forecasts,
)
from yardbook.runtime import materialize_with_metrics, materialize_table
from yardbook.sources.clubs import read_clubs
from yardbook.sources.keyed_table import WEEK_PARTITIONING, KeyedTable
from yardbook.sources.tables import SCHEMAS, read_table

SNAPSHOT_KEYS = ["site", *LEAGUE_WEEK]
LARGE_REVISION_THRESHOLD = 3


class WeeklySnapshots:
    """Snapshot table with one scrape per site and league week.

    A rerun fully overwrites the weeks it contains and leaves all others unchanged.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{SCHEMAS['forecast_rows']}, run_no int"
        # A partition value cannot be an empty string, so the site is also kept as a data column.
        partitioning = {
            "of_site": "coalesce(nullif(site, ''), '-')"
        } | WEEK_PARTITIONING
        self.rows = KeyedTable(spark, path, schema, SNAPSHOT_KEYS, partitioning)

    def store(self, scrapes: DataFrame, run_no: int) -> None:
        """Deduplicate and store forecast rows. Expects one scrape per site and league week."""
        staged = materialize_table(scrapes)
        deduped = reduce_duplicate_keys(
            staged, staged.columns, lambda duplicates: duplicates.distinct()
        )
        self.rows.replace(
            deduped.withColumn("run_no", F.lit(run_no)),
            materialize_keys(staged, SNAPSHOT_KEYS),
        )


def find_large_revisions(observation_rows: DataFrame) -> DataFrame:
    """Return the observations that differ from the previous one by at least three points.

    The input is scanned more than once, so it should be a materialized table.
    """

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "previous_at": F.lag("scraped_at").over(window),
            "old_fpt": F.lag("fpt").over(window),
        }

    series = order_groups(
        _filter_revision_candidates(observation_rows),
        FORECAST_KEYS,
        ["scraped_at"],
        keep=materialize_table,
    )
    lagged = series.with_nearby(1, build_lag_columns).rows
    change = F.round(F.col("fpt") - F.col("old_fpt"), 2)
    return lagged.filter(F.abs(change) >= LARGE_REVISION_THRESHOLD).select(
        *FORECAST_KEYS,
        "scraped_at",
        "previous_at",
        "old_fpt",
        F.col("fpt").alias("new_fpt"),
        change.alias("fpt_change"),
    )


def _filter_revision_candidates(observation_rows: DataFrame) -> DataFrame:
    """Keep all observations of forecasts whose ``fpt`` range reaches the revision threshold.

    The result may include false positives from hash collisions or the Bloom filter.
    """
    hashed = observation_rows.withColumn("_forecast", F.xxhash64(*FORECAST_KEYS))
    spread = F.round(F.max("fpt") - F.min("fpt"), 2).alias("spread")
    candidate_keys = (
        hashed.groupBy("_forecast")
        .agg(spread)
        .filter(F.col("spread") >= LARGE_REVISION_THRESHOLD)
    )
    candidate_keys, metrics = materialize_with_metrics(
        candidate_keys, materialize_table, forecasts=F.count("*")
    )
    candidates, _ = split_by_bloom_filter(
        hashed, candidate_keys, "_forecast", metrics["forecasts"]
    )
    return candidates.drop("_forecast")


def forecast_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each forecast from repeated scrapes, including withdrawals.

    A version ends at the site's next scrape of that week in which the value differs (``changed``)
    or is missing (``withdrawn``). Current versions have a null ``valid_to``.
    """
    rows = read_table(spark, data_dir, "forecast_rows")
    scrape_keys = [*SNAPSHOT_KEYS, "scraped_at"]
    scrapes = order_groups(
        rows.select(*scrape_keys).distinct(), SNAPSHOT_KEYS, ["scraped_at"]
    ).with_nearby(
        1, lambda window: {"next_scrape_at": F.lead("scraped_at").over(window)}
    )
    observation_rows = observations(
        filter_valid_forecasts(with_identity_keys(rows, read_clubs(spark, data_dir)))
    )
    with_next_scrape = join_summary(observation_rows, scrapes.rows, scrape_keys).drop(
        "row_id", "place"
    )

    def is_unchanged(prev: Column) -> Column:
        return (prev["fpt"] == F.col("fpt")) & (
            prev["next_scrape_at"] == F.col("scraped_at")
        )

    valid_to = F.col("last.next_scrape_at")
    is_superseded = F.col("following.scraped_at") == valid_to
    return collapse_consecutive_rows(
        with_next_scrape, FORECAST_KEYS, ["scraped_at"], is_unchanged
    ).select(
        *FORECAST_KEYS,
        F.col("run_no").cast("int").alias("version_no"),
        "first.fpt",
        F.col("first.scraped_at").alias("valid_from"),
        valid_to.alias("valid_to"),
        F.when(is_superseded, "changed")
        .when(valid_to.isNotNull(), "withdrawn")
        .alias("ended_by"),
    )


JOBS = [forecast_revision_history]
