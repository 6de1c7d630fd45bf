"""Recover pages that were rejected because of header drift.

Each layout column is profiled from valid pages: its accepted labels and its distribution of value
kinds. Every column of a drifted header is scored against every column of its layout by label,
values and position, and the best pairs are greedily matched one to one. Pages with the same header
are scored together. The result is a proposal for review and is never published.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yardbook.functions.arrays import nested_literal
from yardbook.functions.spans import width_of
from yardbook.functions.text import DASH, blank_to_dash, dash_to_zero, to_double
from yardbook.keys import LEAGUE_WEEK
from yardbook.operators.cells import unnest
from yardbook.operators.joins import join_summary
from yardbook.plans.pages.publishing import fixed_layout_jobs, get_job_readers
from yardbook.runtime import materialize
from yardbook.sites import box, sheets
from yardbook.sites.catalog import BOX, PAGED, Site, per_site
from yardbook.sources.clubs import read_clubs
from yardbook.sources.layouts import Layouts, read_layouts

LAYOUT_KEY = ["site", "layout_code"]
HEADER_KEY = [*LAYOUT_KEY, "labels"]
_TABLE_ROW_KEY = ["page_id", "site", *LEAGUE_WEEK, "layout_code", "row_no"]
_PLAYER_IDENTITY_COLUMNS = ["player_name", "team", "pos"]

# Scores are on the scale of a per-value log-likelihood ratio. A known label outweighs other terms.
_KNOWN_LABEL = 10.0
_SIMILAR_LABEL = 3.0
_SAME_PLACE = 1.0
_ENOUGH = 0.5
# Probability that a column contains a value typical of the layout's other columns.
_OUTLIER_SHARE = 0.05


def _classify_value(text: Column) -> Column:
    """Classify a value as empty, a code, words, or a whole or fractional number by log2 bucket."""
    bucket = F.floor(F.log2(F.least(F.abs(to_double(text)), F.lit(1e6)) * 4 + 1)).cast(
        "string"
    )
    number_type = F.when(text.contains("."), " fractional").otherwise(" whole")
    return (
        F.when(to_double(text).isNotNull(), F.concat(bucket, number_type))
        .when(blank_to_dash(text) == DASH, "empty")
        .when(F.length(text) <= 4, "code")
        .otherwise("words")
    )


def _normalize_label(label: Column) -> Column:
    """Uppercase a label and strip non-alphanumerics and placeholders for empty header levels."""
    return F.regexp_replace(
        F.upper(label), r"UNNAMED: \d+(_LEVEL_\d+)?|[^\p{L}\p{Nd}]", ""
    )


def _get_rejected_tables(checked: DataFrame) -> DataFrame:
    return sheets.explode_sheets(checked.filter(~sheets.is_valid())).filter(
        F.col("fault") == "header"
    )


def _has_column_layout() -> Column:
    """Check whether a table has a column layout.

    Snap counts may have any columns, and the layout for team totals describes rows instead.
    """
    return ~BOX.owns_row() | F.col("layout_code").isin(box.SECTIONS)


def _extract_drifted_cells(checked: DataFrame) -> DataFrame:
    """Return the cells under rejected headers. A ragged header is treated as empty labels."""
    blank_labels = F.array_repeat(F.lit(""), F.size("cells"))
    rows = sheets.explode_sheet_rows(
        _get_rejected_tables(checked).filter(_has_column_layout())
    )
    rows = rows.withColumns(
        {"labels": F.coalesce("labels", blank_labels), "each": F.col("cells")}
    )
    return unnest(
        rows.filter(F.size("cells") == F.size("labels")), "each", "col_no", "cell_text"
    )


def _compute_kind_distribution(cells: DataFrame, column_key: list[str]) -> DataFrame:
    """Compute the ``share`` of each value ``kind`` per column. There are at most about 50 kinds."""
    counts = cells.groupBy(
        *column_key, _classify_value(F.col("cell_text")).alias("kind")
    ).count()
    total = F.sum("count").over(Window.partitionBy(*column_key))
    return counts.withColumn("share", F.col("count") / total)


def _compute_value_scores(valid_sheets: DataFrame) -> DataFrame:
    """Build a map per layout from column position and value kind to a log-likelihood ratio."""
    cells = unnest(
        sheets.explode_sheet_rows(valid_sheets).select(*LAYOUT_KEY, "cells"),
        "cells",
        "place",
        "cell_text",
    )
    width = F.max("place").over(Window.partitionBy(*LAYOUT_KEY))
    mean_share = F.sum("share").over(Window.partitionBy(*LAYOUT_KEY, "kind")) / width
    weight = F.log((1 - _OUTLIER_SHARE) * F.col("share") / mean_share + _OUTLIER_SHARE)
    entries = F.collect_list(F.struct(_at("place", "kind"), "weight"))
    kind_weights = _compute_kind_distribution(cells, [*LAYOUT_KEY, "place"]).withColumn(
        "weight", weight
    )
    return kind_weights.groupBy(*LAYOUT_KEY).agg(
        F.map_from_entries(entries).alias("evidence")
    )


def _get_accepted_labels(valid_sheets: DataFrame) -> DataFrame:
    """Return the positions seen on valid pages for each layout and normalized label (``plain``)."""
    labels = unnest(
        valid_sheets.select(*HEADER_KEY).distinct(), "labels", "place", "label"
    )
    by_label = labels.groupBy(
        *LAYOUT_KEY, _normalize_label(F.col("label")).alias("plain")
    )
    return by_label.agg(F.collect_set("place").alias("known_at"))


def _at(place: Column | str, kind: Column | str) -> Column:
    return F.concat_ws(":", place, kind)


def map_drifted_labels(checked: DataFrame, layouts: Layouts) -> DataFrame:
    """Return one row per rejected header column, with its matched ``out_column``, if any."""
    valid_sheets = sheets.explode_sheets(checked).filter(
        sheets.is_valid() & _has_column_layout()
    )
    label = F.element_at("labels", F.col("col_no"))
    profiles = (
        _compute_kind_distribution(
            _extract_drifted_cells(checked), [*HEADER_KEY, "col_no"]
        )
        .groupBy(*HEADER_KEY, "col_no")
        .agg(
            F.sort_array(F.collect_list(F.struct("kind", "share"))).alias("kinds"),
            F.sum("count").alias("value_count"),
        )
        .withColumn("plain", _normalize_label(label))
    )
    profiles = join_summary(
        profiles, _get_accepted_labels(valid_sheets), [*LAYOUT_KEY, "plain"], "left"
    )
    profiles = join_summary(
        profiles, _compute_value_scores(valid_sheets), LAYOUT_KEY, "left"
    )

    def get_layout(site: Site) -> Column:
        columns_by_code = {
            code: [c._asdict() for c in columns]
            for code, columns in layouts.of(site.name).items()
        }
        data_type = "map<string, array<struct<page_label string, out_column string>>>"
        return nested_literal(columns_by_code, data_type)[F.col("layout_code")]

    candidates = F.transform(per_site(get_layout), _score_candidate)
    headers = profiles.groupBy(*HEADER_KEY).agg(
        _match_greedily(F.flatten(F.collect_list(candidates))).alias("taken"),
        F.max("value_count").alias("row_count"),
    )
    header_columns = unnest(
        headers.withColumn("each", F.col("labels")), "each", "col_no", "page_label"
    )
    column_matches = F.filter(
        "taken", lambda candidate: candidate["col_no"] == F.col("col_no")
    )
    return header_columns.withColumn("taken", F.explode_outer(column_matches)).select(
        *HEADER_KEY,
        "col_no",
        "page_label",
        "taken.out_column",
        F.coalesce("taken.change", F.lit("added")).alias("change"),
        "taken.score",
        "row_count",
    )


def _score_candidate(expected: Column, index: Column) -> Column:
    """Score the current drifted column against the layout column at ``index``."""
    position = index + 1
    label = F.col("plain")
    expected_label = _normalize_label(expected["page_label"])
    is_known_label = (label == expected_label) | F.array_contains(
        "known_at", position
    ).eqNullSafe(True)
    is_same_position = position == F.col("col_no")
    max_length = F.greatest(F.length(label), F.length(expected_label), F.lit(1))
    similarity = (1 - F.levenshtein(label, expected_label) / max_length) ** 2

    def add_kind_score(acc: Column, entry: Column) -> Column:
        weight = F.col("evidence")[_at(position, entry["kind"])]
        unseen_penalty = F.when(
            F.col("evidence").isNotNull(), F.log(F.lit(_OUTLIER_SHARE))
        )
        return acc + entry["share"] * F.coalesce(weight, unseen_penalty, F.lit(0.0))

    score = (
        F.when(is_known_label, _KNOWN_LABEL).otherwise(_SIMILAR_LABEL * similarity)
        + F.when(is_same_position, _SAME_PLACE).otherwise(0.0)
        + F.aggregate("kinds", F.lit(0.0), add_kind_score)
    )
    change = (
        F.when(~is_known_label, "renamed")
        .when(is_same_position, "none")
        .otherwise("moved")
    )
    return F.struct(
        F.round(score, 4).alias("score"),
        "col_no",
        expected["out_column"].alias("out_column"),
        change.alias("change"),
    )


def _match_greedily(candidates: Column) -> Column:
    """Select one-to-one matches from the candidates above the threshold, highest score first."""

    def add_if_unmatched(matches: Column, candidate: Column) -> Column:
        source_matched = F.array_contains(matches["col_no"], candidate["col_no"])
        target_matched = F.array_contains(
            matches["out_column"], candidate["out_column"]
        )
        return F.when(source_matched | target_matched, matches).otherwise(
            F.concat(matches, F.array(candidate))
        )

    ranked = F.sort_array(
        F.filter(candidates, lambda c: c["score"] > _ENOUGH), asc=False
    )
    empty_matches = F.array().cast(
        "array<struct<score double, col_no int, out_column string, change string>>"
    )
    return F.aggregate(ranked, empty_matches, add_if_unmatched)


def recover_cells(checked: DataFrame, layouts: Layouts) -> DataFrame:
    """Return the cells of pages with a header fault, each with its mapped layout column.

    A row's player, team and position come from its markup or page, falling back to its mapped
    cells.
    """
    mapping = map_drifted_labels(checked, layouts).withColumns(
        {
            f"{name}_at": F.min(
                F.when(F.col("out_column") == name, F.col("col_no") - 1)
            ).over(Window.partitionBy(*HEADER_KEY))
            for name in _PLAYER_IDENTITY_COLUMNS
        }
    )
    mapping = mapping.filter(F.col("out_column") != "player_name").fillna(
        0, ["player_name_at"]
    )
    text = F.col("cell_text")
    normalized_text = F.when(PAGED.owns_row(), dash_to_zero(text)).otherwise(text)
    return join_summary(
        _extract_drifted_cells(checked), mapping, [*HEADER_KEY, "col_no"]
    ).select(
        *_TABLE_ROW_KEY,
        "player_id",
        *(
            F.coalesce(name, F.get("cells", f"{name}_at")).alias(name)
            for name in _PLAYER_IDENTITY_COLUMNS
        ),
        "out_column",
        "page_label",
        "change",
        "score",
        "cell_text",
        to_double(normalized_text).alias("cell_number"),
    )


def find_unrecovered_rows(checked: DataFrame, recovered: DataFrame) -> DataFrame:
    """Return the rows under rejected headers that have no recovered cells, with the reason.

    An empty table is reported as a single row.
    """
    rejected_rows = _get_rejected_tables(checked).select("*", F.inline_outer("rows"))
    reason = (
        F.when(~_has_column_layout(), "the table has no layout of columns")
        .when(F.isnull("row_no"), "the table has no rows")
        .when(
            width_of(F.col("stretches")) != F.col("width"), "the row has another width"
        )
        .otherwise("no column was recognised")
    )
    join_key = F.struct("page_id", "layout_code", "row_no").alias("key")
    unrecovered = rejected_rows.select("*", join_key).join(
        recovered.select(join_key).distinct(), "key", "anti"
    )
    return unrecovered.select(
        *_TABLE_ROW_KEY,
        "player_id",
        *_PLAYER_IDENTITY_COLUMNS,
        reason.alias("not_recovered"),
    )


def _load_checked_pages(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Layouts]:
    layouts = read_layouts(spark, data_dir)
    game_reader = box.whole_game_reader(layouts, read_clubs(spark, data_dir))
    readers = [*get_job_readers(fixed_layout_jobs(layouts)), game_reader]
    return sheets.keep_current_pages(spark, data_dir, *readers), layouts


def drifted_label_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each label of a rejected header to a layout column and report how it changed."""
    return map_drifted_labels(*_load_checked_pages(spark, data_dir))


def drifted_layout_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the rows of pages rejected for header drift, as one row per cell.

    Each unrecovered row or empty table also gets one row, with the reason in ``not_recovered``.
    """
    checked, layouts = _load_checked_pages(spark, data_dir)
    recovered = materialize(recover_cells(checked, layouts))
    return recovered.unionByName(
        find_unrecovered_rows(checked, recovered), allowMissingColumns=True
    )


JOBS = [drifted_layout_repair, drifted_label_mapping]
