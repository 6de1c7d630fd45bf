"""Import of legacy weekly CSV files, whose schemas vary by site and have drifted over time."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.functions.arrays import (
    nested_literal,
    evaluate_once,
    index_of,
    drop_first,
)
from yardbook.functions.csv_text import split_fields, split_records
from yardbook.functions.text import DASH, to_double, to_type, type_name, type_width
from yardbook.functions.urls import template_to_regex
from yardbook.keys import LEAGUE_WEEK
from yardbook.operators.cells import unnest
from yardbook.operators.latest import latest
from yardbook.operators.ordered import order_groups
from yardbook.plans.forecasts.usable import PROJECTED_STATS
from yardbook.runtime import (
    materialize,
    new_scratch_path,
    run_concurrently,
    repartition_if_small,
)
from yardbook.sites.catalog import BYPOS, GRID, PAGED, SITES, Site
from yardbook.sites.wide import column_type
from yardbook.sources.layouts import read_layouts
from yardbook.sources.tables import conform_to_schema, read_table, row_id, write_table

FILE_KEYS = ["file_id", "site", *LEAGUE_WEEK]
_SOURCE_COLUMNS = ["file_id", "league_id", "file_name"]


def _parse_file_name(site: Site) -> Column:
    pattern = template_to_regex(site.file_name, season="[0-9]{4}", week="[0-9]{1,2}")
    groups = (
        (1, 2)
        if site.file_name.index("{season") < site.file_name.index("{week")
        else (2, 1)
    )
    season, week = (
        F.regexp_extract("file_name", pattern, n).try_cast("int") for n in groups
    )
    metadata = F.struct(
        F.lit(site.name).alias("site"), season.alias("season"), week.alias("week_no")
    )
    return F.when(F.col("file_name").rlike(pattern), metadata)


def with_file_metadata(files: DataFrame, sites: Sequence[Site] = SITES) -> DataFrame:
    """Add ``site``, ``season`` and ``week_no`` parsed from the file name; null if unrecognised."""
    return files.select(
        "*", F.inline(F.array(F.coalesce(*map(_parse_file_name, sites))))
    )


def get_latest_files(files: DataFrame, sites: Sequence[Site] = SITES) -> DataFrame:
    """Return each weekly file's latest readable version as a ``header`` and raw ``records``."""
    readable = with_file_metadata(files, sites).dropna(subset=["site", "csv_text"])
    deduped = latest(readable, ["league_id", "file_name"], ["written_at", "file_id"])
    split = repartition_if_small(deduped).withColumn(
        "all", evaluate_once(split_records(F.col("csv_text")))
    )
    with_header = split.withColumn(
        "header", evaluate_once(split_fields(F.get("all", 0)))
    )
    records = drop_first(F.col("all"), 1).alias("records")
    return with_header.select(*FILE_KEYS, "file_name", "written_at", "header", records)


def explode_records(files: DataFrame) -> DataFrame:
    """Explode :func:`get_latest_files` output to ``record``, ``record_no`` and ``fields`` rows."""
    records = unnest(files, "records", "record_no", "record")
    return records.withColumn("fields", evaluate_once(split_fields(F.col("record"))))


def is_well_formed() -> Column:
    """Return whether a record has the same number of fields as its header."""
    return F.size("fields") == F.size("header")


def malformed_records(records: DataFrame) -> DataFrame:
    """Return records whose field count differs from the header's, as quarantine rows."""
    error_cols = (
        F.lit("field_count").alias("fault"),
        F.col("record").alias("text"),
        "record_no",
    )
    return records.filter(~is_well_formed()).select(*_SOURCE_COLUMNS, *error_cols)


def sum_numeric_fields(fields: Column | str) -> Column:
    """Sum the numeric fields, returning 0 if there are none."""
    return F.aggregate(
        fields, F.lit(0.0), lambda acc, x: acc + F.zeroifnull(to_double(x))
    )


def is_value(field: Column) -> Column:
    """Return whether a field is neither empty nor the dash placeholder for a missing value."""
    # Avoid ``isin``: inside a lambda it is slow on a match, and most fields of a wide file match.
    return (field != DASH) & (field != "")


def legacy_csv_import(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import the archive in long format, quarantining unrecognised files and malformed records.

    Returns one row per non-missing field in the latest version of each weekly file. A record is
    malformed if its field count differs from the header's.
    """
    out_dir = out_dir or new_scratch_path(spark, "archive")
    files = read_table(spark, data_dir, "export_files")
    records = explode_records(materialize(get_latest_files(files)))

    fields = unnest(records.filter(is_well_formed()), "fields", "col_no", "cell_text")
    cells = fields.filter(is_value(F.col("cell_text"))).select(
        *FILE_KEYS,
        "record_no",
        "col_no",
        F.element_at("header", F.col("col_no")).alias("label"),
        "cell_text",
        to_double(F.col("cell_text")).alias("cell_number"),
    )
    unmatched_files = with_file_metadata(files).filter(F.col("site").isNull())
    unmatched_files = unmatched_files.select(
        *_SOURCE_COLUMNS,
        F.lit("file_name").alias("fault"),
        F.col("csv_text").alias("text"),
    )
    rejected = malformed_records(records).unionByName(
        unmatched_files, allowMissingColumns=True
    )
    imported, _ = run_concurrently(
        spark,
        partial(write_table, cells, f"{out_dir}/cells", "site", "season"),
        partial(write_table, rejected, f"{out_dir}/quarantine"),
    )
    return imported


def legacy_schema_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer one merged schema per site, with column labels in order of first appearance.

    A column is ``long`` or ``double`` only if all its values across the files parse as that type.
    """
    valid_rows = F.filter(
        F.transform("records", split_fields),
        lambda row: F.size(row) == F.size("header"),
    )

    def profile_column(label: Column, idx: Column) -> Column:
        values = F.filter(F.transform("rows", lambda row: row[idx]), is_value)
        return F.struct(
            label.alias("label"),
            (F.array_position("header", label) == idx + 1).alias("is_first"),
            F.transform(values, type_width).alias("widths"),
        )

    files = get_latest_files(read_table(spark, data_dir, "export_files"))
    profiled = files.withColumn("rows", evaluate_once(valid_rows)).select(
        *FILE_KEYS, F.transform("header", profile_column).alias("columns")
    )
    archive_order = F.struct("season", "week_no", "league_id", "file_id", "col_no")
    label_stats = (
        unnest(profiled, "columns", "col_no", "column")
        .groupBy("site", "column.label")
        .agg(
            F.min(archive_order).alias("first_seen"),
            F.count_if("column.is_first").alias("file_count"),
            F.sum(F.size("column.widths")).alias("value_count"),
            type_name(F.zeroifnull(F.max(F.array_max("column.widths")))).alias(
                "column_type"
            ),
        )
    )
    column_no = F.col("place").cast("int").alias("column_no")
    ranked = order_groups(label_stats, ["site"], ["first_seen"]).rows
    return ranked.select(
        "site", "label", column_no, "file_count", "value_count", "column_type"
    )


def archived_forecast_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert archived files from fixed-layout projection sites to the ``forecast_rows`` schema.

    Columns are resolved by label because their positions vary between years. Row ids are negative
    to avoid collisions with rows parsed from pages.
    """
    layouts = read_layouts(spark, data_dir)
    files = read_table(spark, data_dir, "export_files")
    target_cols = ["player_name", "team", "opp", "pos", *PROJECTED_STATS, "fpt"]
    labels_by_site = {
        site.name: list(map(layouts.out_labels(site.name).get, target_cols))
        for site in (BYPOS, PAGED, GRID)
    }
    site_labels = nested_literal(labels_by_site, "map<string, array<string>>")[
        F.col("site")
    ]
    indices = F.transform(site_labels, lambda label: index_of(F.col("header"), label))
    projections = get_latest_files(files).filter(
        F.col("site").isin(list(labels_by_site))
    )
    records = explode_records(projections.withColumn("places", indices)).filter(
        is_well_formed()
    )

    def parse_field(idx: int, name: str) -> Column:
        field = F.get("fields", F.col("places")[idx])
        return to_type(F.when(is_value(field), field), column_type(GRID, name))

    columns = {name: parse_field(idx, name) for idx, name in enumerate(target_cols)}
    columns["row_id"] = -row_id(
        F.col("file_id"), F.col("written_at"), F.col("record_no")
    )
    columns["scraped_at"] = F.col("written_at")
    return conform_to_schema(records.withColumns(columns), "forecast_rows")


JOBS = [legacy_csv_import, legacy_schema_union, archived_forecast_rows]
