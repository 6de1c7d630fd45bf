"""Input tables, stored as ``<name>.parquet`` in one directory and read with explicit schemas."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

_MAX_FILTERED_VALUES = 1_000

SCHEMAS = {
    # One row per page fetch; html is null if the fetch failed.
    "stored_pages": """page_id bigint, url string, site string, league_id bigint, season int,
        week_no int, playoffs boolean, pos_code string, game_id string, fetched_at timestamp,
        html string""",
    # Pages from sites that have no layout yet.
    "other_pages": "page_id bigint, url string, html string",
    # One row per request to scrape a week.
    "scrape_runs": """run_id bigint, site string, league_id bigint, season int, week_no int,
        playoffs boolean, team_count int, requested_at timestamp""",
    # One row per expected column of a page's table.
    "layouts": """site string, layout_code string, col_no int, page_label string, piece_no int,
        out_label string, out_column string""",
    # One row per team code, including aliases and former codes.
    "team_codes": "team string, club string",
    # One row per CSV file from a legacy weekly run.
    "export_files": """file_id bigint, league_id bigint, file_name string, written_at timestamp,
        csv_text string""",
    # One row per site, player and scrape.
    "forecast_rows": """row_id bigint, site string, league_id bigint, season int, week_no int,
        scraped_at timestamp, player_name string, team string, opp string, pos string,
        pass_yd double, pass_td double, pass_int double, rush_yd double, rush_td double,
        rec double, rec_yd double, rec_td double, fpt double""",
    # One row per player or team defence, game and scrape.
    "box_rows": """row_id bigint, league_id bigint, season int, week_no int, game_id string,
        scraped_at timestamp, player_name string, player_id string, team string, pos string,
        pass_att bigint, pass_yd bigint, pass_td bigint, pass_int bigint, rush_att bigint,
        rush_yd bigint, rush_td bigint, rec_tgt bigint, rec bigint, rec_yd bigint, rec_td bigint,
        def_yd bigint, def_to bigint""",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table, which may be a single file or a partitioned directory."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def conform_to_schema(rows: DataFrame, table_name: str) -> DataFrame:
    """Project and cast ``rows`` to an input table's schema, filling missing columns with null."""
    return rows.to(DataType.fromDDL(SCHEMAS[table_name]))


def row_id(source_id: Column, scraped_at: Column, row_no: Column) -> Column:
    """Build a positive row id that increases with ``row_no`` within a scrape of a page or file.

    Ids are deterministic, so reloads produce exact duplicates. Hashing avoids imposing a limit on
    source ids or row counts.
    """
    return F.shiftrightunsigned(F.xxhash64(source_id, scraped_at), 2) + row_no


def build_pruning_filter(rows: DataFrame, columns: list[str]) -> Column:
    """Build a predicate matching at least the values in ``rows``, so scans can prune the rest.

    If there are too many distinct values to list, only the leading ``columns`` are filtered.
    """
    if not columns:
        return F.lit(True)
    distinct_rows = (
        rows.select(*columns).distinct().limit(_MAX_FILTERED_VALUES + 1).collect()
    )
    if len(distinct_rows) > _MAX_FILTERED_VALUES:
        return build_pruning_filter(rows, columns[:-1])
    return reduce(
        and_,
        (F.col(name).isin({row[name] for row in distinct_rows}) for name in columns),
    )


def write_table(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a new Parquet table and read it back. An existing table is never overwritten."""
    # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
    output_df = rows.hint("rebalance", *partition_by) if partition_by else rows
    output_df.write.partitionBy(*partition_by).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )
