"""Player entity resolution. Projection sites provide no player IDs and spell names differently."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.operators.components import connected_components
from yardbook.operators.edit_distance import find_similar_pairs
from yardbook.operators.joins import join_summary
from yardbook.plans.forecasts.usable import read_valid_forecasts, read_with_results
from yardbook.plans.results.final_rows import get_latest_player_rows
from yardbook.runtime import materialize

ROSTER_KEYS = ["league_id", "season", "club"]
MAX_MATCH_EDITS = 3
MAX_CLUSTER_EDITS = 2


def _get_named_players(box_rows: DataFrame) -> DataFrame:
    return get_latest_player_rows(box_rows, "name_key", "club").dropna(
        subset=["name_key", "club"]
    )


def player_id_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match projected player names to box-score player IDs.

    Returns one row per site, season, name and club, with a ``status`` of ``matched``,
    ``ambiguous`` (several players share the name) or ``unmatched``.
    """
    forecasts, box_rows = read_with_results(spark, data_dir)
    join_keys = ["league_id", "season", "name_key", "club"]
    week_count = F.count_distinct("week_no").cast("int").alias("forecast_weeks")
    projected = forecasts.groupBy("site", *join_keys).agg(week_count)
    players = (
        _get_named_players(box_rows)
        .groupBy(*join_keys)
        .agg(
            F.count_distinct("player_id").alias("ids"),
            F.min("player_id").alias("player_id"),
        )
    )
    id_count = F.zeroifnull("ids").cast("int")
    status = (
        F.when(id_count == 0, "unmatched")
        .when(id_count == 1, "matched")
        .otherwise("ambiguous")
    )
    return projected.join(players, join_keys, "left").select(
        *projected.columns,
        id_count.alias("candidate_count"),
        status.alias("status"),
        F.when(id_count == 1, F.col("player_id")).alias("player_id"),
    )


def fuzzy_player_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match names that have no exact match because of typos, accents or suffixes.

    Selects the player on the same roster whose name has the smallest edit distance, up to three.
    """
    forecasts, box_rows = read_with_results(spark, data_dir)
    join_keys = [*ROSTER_KEYS, "name_key"]
    by_name = _get_named_players(box_rows).groupBy(*join_keys)
    players = materialize(by_name.agg(F.min("player_id").alias("player_id")))
    projected = forecasts.select(*join_keys).distinct()
    unmatched = materialize(projected.join(players, join_keys, "anti"))
    closest = F.min(F.struct("edits", F.col("right").alias("matched_key"))).alias(
        "closest"
    )
    best_matches = (
        find_similar_pairs(unmatched, players, ROSTER_KEYS, "name_key", MAX_MATCH_EDITS)
        .groupBy(*ROSTER_KEYS, F.col("left").alias("name_key"))
        .agg(closest)
        .select(*join_keys, "closest.*")
    )
    id_lookup = players.withColumnRenamed("name_key", "matched_key")
    matched = unmatched.join(
        join_summary(best_matches, id_lookup, [*ROSTER_KEYS, "matched_key"]),
        join_keys,
        "left",
    )
    return matched.select(*join_keys, "matched_key", "player_id", "edits")


def player_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster similar name spellings within each club, using the most frequent as canonical.

    Clusters are the connected components formed by linking spellings at most two edits apart.
    No box scores are required, so this can run before a season's first game.
    """
    club_keys = ["league_id", "club"]
    by_name = read_valid_forecasts(spark, data_dir).groupBy(*club_keys, "name_key")
    spellings = materialize(by_name.agg(F.count_distinct("row_id").alias("row_count")))
    edges = find_similar_pairs(
        spellings, spellings, club_keys, "name_key", MAX_CLUSTER_EDITS
    )
    components = connected_components(
        edges.filter(F.col("left") < F.col("right")), club_keys
    )
    labels = components.withColumnRenamed("node", "name_key")
    labelled = spellings.join(labels, [*club_keys, "name_key"], "left")
    labelled = materialize(
        labelled.withColumn("component", F.coalesce("component", "name_key"))
    )
    clusters = labelled.groupBy(*club_keys, "component").agg(
        F.min(F.struct(-F.col("row_count"), "name_key"))["name_key"].alias(
            "canonical_key"
        ),
        F.count("*").alias("cluster_size"),
    )
    clustered = join_summary(labelled, clusters, [*club_keys, "component"])
    return clustered.select(
        *club_keys, "name_key", "canonical_key", "row_count", "cluster_size"
    )


JOBS = [player_id_matching, fuzzy_player_matching, player_name_clusters]
