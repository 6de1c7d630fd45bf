"""Read and deduplicate box-score rows, keeping the latest corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.functions.scoring import fantasy_points_x100
from yardbook.functions.text import name_key
from yardbook.keys import GAME, PLAYER_GAME, SCRAPE_ORDER
from yardbook.operators.latest import latest
from yardbook.sources.clubs import ClubLookup
from yardbook.sources.tables import read_table

STATISTICS = """pass_att pass_yd pass_td pass_int rush_att rush_yd rush_td
    rec_tgt rec rec_yd rec_td""".split()


def read_box_rows(
    spark: SparkSession, data_dir: str, clubs: ClubLookup | None = None
) -> DataFrame:
    """Read the box_rows table and add ``hundredths``, ``points`` and ``name_key``.

    Also adds ``club`` if a ``clubs`` lookup is provided.
    """
    rows = read_table(spark, data_dir, "box_rows").withColumn(
        "hundredths", fantasy_points_x100()
    )
    derived_columns = {
        "points": F.col("hundredths") / 100,
        "name_key": name_key(F.col("player_name")),
    }
    return rows.withColumns(
        derived_columns | ({"club": clubs.of(F.col("team"))} if clubs else {})
    )


def get_latest_player_rows(box_rows: DataFrame, *columns: str) -> DataFrame:
    """Return the latest row per game and player id, with its keys, scrape order and ``columns``."""
    player_rows = box_rows.filter(F.col("player_id").isNotNull())
    return latest(
        player_rows.select(*PLAYER_GAME, *SCRAPE_ORDER, *columns),
        PLAYER_GAME,
        SCRAPE_ORDER,
    )


def build_matchups(box_rows: DataFrame) -> DataFrame:
    """Return one row per game and club, using each club's latest defence row.

    Only games with defence rows for exactly two clubs are included.
    ``club`` allowed ``def_yd`` yards to ``opponent``, which allowed ``opponent_def_yd``.
    """
    is_defense = (
        (F.col("pos") == "DST")
        & F.col("player_id").isNull()
        & F.col("club").isNotNull()
    )
    defenses = box_rows.filter(is_defense).select(
        *GAME, "club", *SCRAPE_ORDER, "def_yd"
    )
    club_defense = F.struct("club", "def_yd")
    games = (
        latest(defenses, [*GAME, "club"], SCRAPE_ORDER)
        .groupBy(*GAME)
        .agg(
            F.count("*").alias("clubs"),
            F.min(club_defense).alias("a"),
            F.max(club_defense).alias("b"),
        )
    )
    symmetric_pairs = F.stack(F.lit(2), "a", "b", "b", "a").alias("own", "other")
    return (
        games.filter(F.col("clubs") == 2)
        .select(*GAME, symmetric_pairs)
        .select(
            *GAME,
            "own.*",
            F.col("other.club").alias("opponent"),
            F.col("other.def_yd").alias("opponent_def_yd"),
        )
    )


def get_latest_season(box_rows: DataFrame) -> int | None:
    """Return the latest season, used as the holdout set for models trained on earlier seasons."""
    return box_rows.agg(F.max("season")).first()[0]
