"""Read, normalize, validate and deduplicate forecast rows for comparison across sites."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.functions.text import name_key
from yardbook.jvm import scanned_bytes
from yardbook.keys import PLAYER_WEEK, SCRAPE_ORDER
from yardbook.operators.latest import latest
from yardbook.plans.results.final_rows import read_box_rows
from yardbook.sources.clubs import ClubLookup, read_clubs
from yardbook.sources.tables import read_table

PROJECTION_SITES = ["single", "bypos", "paged", "grid"]
PROJECTED_STATS = [
    "pass_yd",
    "pass_td",
    "pass_int",
    "rush_yd",
    "rush_td",
    "rec",
    "rec_yd",
    "rec_td",
]
FORECAST_KEYS = ["site", *PLAYER_WEEK]

# Forecasts expand to about 20x their on-disk size when sorted, so limit the input per task.
_STORED_BYTES_PER_TASK = 4 << 20


def with_identity_keys(forecast_rows: DataFrame, clubs: ClubLookup) -> DataFrame:
    """Add ``name_key`` and ``club``, which normalize player and team names across sites."""
    identity_keys = F.struct(
        name_key(F.col("player_name")).alias("name_key"),
        clubs.of(F.col("team")).alias("club"),
    )
    # Use a generator so that downstream filters do not re-evaluate both expressions.
    return forecast_rows.select("*", F.inline(F.array(identity_keys)))


def filter_valid_forecasts(forecasts: DataFrame) -> DataFrame:
    """Keep rows with non-null ``fpt``, ``name_key`` and ``club``."""
    return forecasts.dropna(subset=["fpt", "name_key", "club"])


def read_valid_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid rows of the ``forecast_rows`` table."""
    rows = read_table(spark, data_dir, "forecast_rows")
    return filter_valid_forecasts(with_identity_keys(rows, read_clubs(spark, data_dir)))


def read_with_results(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the valid forecast rows and the box-score rows, with normalized names and clubs."""
    rows = read_table(spark, data_dir, "forecast_rows")
    clubs = read_clubs(spark, data_dir)
    return filter_valid_forecasts(with_identity_keys(rows, clubs)), read_box_rows(
        spark, data_dir, clubs
    )


def get_site_points(site: str) -> Column:
    """Aggregate a player week's latest forecasts to the given site's ``fpt``, or null if absent."""
    return F.max(F.when(F.col("site") == site, F.col("fpt")))


def latest_forecasts(usable_rows: DataFrame, *columns: str) -> DataFrame:
    """Return the latest row per site and player week, with ``fpt`` and any extra ``columns``."""
    rows = usable_rows.select(*FORECAST_KEYS, *SCRAPE_ORDER, "fpt", *columns)
    return latest(_repartition_by_player_week(rows), FORECAST_KEYS, SCRAPE_ORDER)


def observations(usable_rows: DataFrame) -> DataFrame:
    """Deduplicate to one row per scrape and player week, keeping the highest ``row_id``."""
    rows = usable_rows.select(*FORECAST_KEYS, *SCRAPE_ORDER, "fpt")
    return latest(rows, [*FORECAST_KEYS, "scraped_at"], ["row_id"])


def _repartition_by_player_week(rows: DataFrame) -> DataFrame:
    """Repartition by player week before sorting, scaling the partition count with the input size.

    A player week has one row per site and scrape. Downstream steps keyed by player week need no
    further shuffle.
    """
    num_partitions = scanned_bytes(rows) // _STORED_BYTES_PER_TASK
    if num_partitions > rows.sparkSession.sparkContext.defaultParallelism:
        return rows.repartition(num_partitions, *PLAYER_WEEK)
    return rows.repartition(*PLAYER_WEEK)
