"""Table extraction from pages that have no layout, for exploring a new site.

Tables are numbered from 1 per page in start tag order, including nested tables. All jobs except
schema discovery are map-only and need no shuffle. Only the rare pages with long spans use a
separate code path, which distributes their cell expansion across many tasks.
"""

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.functions import elements as E
from yardbook.functions import readings
from yardbook.functions.arrays import evaluate_once, index_of, drop_first
from yardbook.functions.headers import number_repeats
from yardbook.functions.spans import MAX_COLUMNS, expand_row
from yardbook.functions.text import clean_text, to_type, type_name
from yardbook.operators.cells import explode_typed_cells, explode_typed_rows, unnest
from yardbook.operators.html import Reading, parse_pages
from yardbook.plans.pages import long_spans
from yardbook.plans.pages.long_spans import TABLE_KEY, explode_tables
from yardbook.runtime import new_scratch_path, repartition_if_small
from yardbook.sites import box
from yardbook.sites.catalog import BOX
from yardbook.sites.wide import column_type
from yardbook.sources.layouts import read_layouts
from yardbook.sources.tables import read_table, write_table

DEFAULT_SELECTORS = [
    "table#standings",
    "table.stats",
    "div.content a[href]",
    "a[name=n]",
]
LEADER_COLUMNS = (
    "player_name team pass_yd pass_sack_yd pass_rate rush_yd rush_td rec_td".split()
)


def extract_elements(pages: DataFrame, selectors: list[str]) -> DataFrame:
    """Return one row per page, selector and match. An unmatched selector gets ``match_no`` 0."""

    def to_match_struct(element: Column) -> Column:
        text = clean_text(E.text_of(element))
        href = E.get_attribute(element, "href")
        return F.struct(text.alias("element_text"), href.alias("href"))

    matches = F.transform(
        E.filter_by_selector(E.selected_elements(), F.col("selector")), to_match_struct
    )
    return (
        parse_pages(repartition_if_small(pages), dict.fromkeys(selectors, Reading.TEXT))
        .withColumn("selector", F.explode(F.lit(selectors)))
        .withColumn("matches", evaluate_once(matches))
        .withColumn("match_count", F.size("matches"))
        .select("*", F.posexplode_outer("matches").alias("index", "match"))
        .withColumn("match_no", F.coalesce(F.col("index") + 1, F.lit(0)))
        .select("page_id", "selector", "match_no", "match_count", "match.*")
    )


def parse_tables(pages: DataFrame, reading: Reading) -> DataFrame:
    """Add a ``page`` column with all tables parsed in the given read mode."""
    return parse_pages(repartition_if_small(pages), {"table": reading})


def _read_tables(
    spark: SparkSession, data_dir: str, reading: Reading = Reading.RAW
) -> DataFrame:
    return explode_tables(
        parse_tables(read_table(spark, data_dir, "other_pages"), reading)
    )


@cache
def _build_filled_table_struct() -> Column:
    table = F.col("table")
    width = F.col("table.filled.width")
    labels = readings.filled_header(table, width)["labels"]
    return F.struct(
        labels.alias("labels"), readings.filled_rows(table, width).alias("rows")
    )


def _parse_filled_tables(tables: DataFrame) -> DataFrame:
    return tables.select(*TABLE_KEY, F.inline(F.array(_build_filled_table_struct())))


def _unnest_rows(
    tables: DataFrame,
    rows: Column,
    parse_row: Callable[[Column], Column],
    *keep: Column | str
) -> DataFrame:
    parsed = tables.select(
        *TABLE_KEY, *keep, F.transform(rows, parse_row).alias("rows")
    )
    return unnest(parsed, "rows", "row_no", "row")


def select_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find elements by tag, id, class, attribute and descendant selectors.

    Runs :func:`extract_elements` with a few selectors that show how a site marks up its tables.
    """
    return extract_elements(
        read_table(spark, data_dir, "other_pages"), DEFAULT_SELECTORS
    )


def extract_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every table with its attributes and links, and return its labelled body cells.

    A cell yields one row for each column it spans. The written table has one parsed page per row.
    """
    parsed = parse_tables(read_table(spark, data_dir, "other_pages"), Reading.RAW)
    parsed = parsed.select(
        "page_id", long_spans.may_contain_long_span().alias("long_spans"), "page"
    )
    stored = write_table(parsed, out_dir or new_scratch_path(spark, "tables"))

    def expand_cells(row: Column) -> Column:
        def expand_colspan(cell: Column, text: Column) -> Column:
            cell_struct = F.struct(cell["tag"].alias("tag"), text.alias("cell_text"))
            return F.array_repeat(
                cell_struct, (cell["width"] / cell["cells"]).cast("int")
            )

        return F.flatten(E.map_cells(row, expand_colspan))

    table = F.col("table")
    tables = explode_tables(stored.filter(~F.col("long_spans")))
    width = readings.header_width(readings.header_levels(table))
    labels = readings.raw_header(table, width)["labels"].alias("labels")
    rows = _unnest_rows(tables, readings.body_rows(table), expand_cells, labels)
    label = F.try_element_at("labels", "col_no").alias("label")
    cells = unnest(rows, "row", "col_no", "cell")
    cells = cells.select(
        *TABLE_KEY, "row_no", "col_no", "cell.tag", label, "cell.cell_text"
    )
    long_span_pages = stored.filter("long_spans")
    return (
        cells
        if long_span_pages.isEmpty()
        else cells.unionByName(long_spans.raw_places(long_span_pages))
    )


def flatten_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each table's header levels into labels, and flag levels of unequal width.

    Duplicate labels are suffixed in both styles that layouts use: ``a, a2`` and ``a, a.1``. Both
    arrays are null if the header is ragged or has more than ``MAX_COLUMNS`` columns.
    """
    levels = F.col("levels")
    width = F.col("width")
    joined_labels = F.col("joined")
    tables = (
        _read_tables(spark, data_dir)
        .withColumn("levels", evaluate_once(readings.header_levels(F.col("table"))))
        .withColumn("width", readings.header_width(levels))
        .withColumn(
            "joined",
            F.when(width <= MAX_COLUMNS, readings.join_header_levels(levels, width)),
        )
    )
    return tables.select(
        *TABLE_KEY,
        F.size(levels).alias("level_count"),
        width.isNull().alias("ragged"),
        number_repeats(joined_labels).alias("labels"),
        number_repeats(joined_labels, dotted=True).alias("dotted_labels"),
    )


def extract_typed_cells(pages: DataFrame) -> DataFrame:
    """Return one row per data row and column of each table in ``pages``; see :func:`typed_table`."""
    long_span_pages = pages.filter(long_spans.may_contain_long_span())
    short_span_tables = explode_tables(
        parse_tables(pages.filter(~long_spans.may_contain_long_span()), Reading.FILLED)
    )
    cells = explode_typed_cells(
        explode_typed_rows(_parse_filled_tables(short_span_tables), *TABLE_KEY),
        *TABLE_KEY,
    )
    if long_span_pages.isEmpty():
        return cells
    return cells.unionByName(
        long_spans.filled_places(parse_tables(long_span_pages, Reading.FILLED))
    )


def typed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every table as a browser renders it, and infer a type for each column.

    Returns one row per data row and column, with spans filled, hidden content dropped and short
    rows padded.
    """
    return extract_typed_cells(read_table(spark, data_dir, "other_pages"))


def table_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tables by header and infer one schema per group, as a draft for a layout.

    Returns one row per header and column, with counts of tables and of missing values. Tables
    with more than ``MAX_COLUMNS`` columns are only counted, in a single row with a null header.
    """
    rows = F.col("rows")
    width = F.size("labels")
    table = F.col("table")
    non_null_counts = readings.aggregate_columns(
        rows, width, lambda acc, value: acc + value.isNotNull().cast("int")
    )
    column_profiles = F.arrays_zip(
        F.col("labels").alias("label"),
        readings.type_widths(rows, width).alias("widest"),
        non_null_counts.alias("values"),
    )
    tables = _read_tables(spark, data_dir, Reading.FILLED)
    tables = tables.withColumn(
        "table", F.when(table["filled"]["width"] <= MAX_COLUMNS, table)
    )
    keyed_tables = _parse_filled_tables(tables).select(
        F.array_join("labels", "|").alias("header_key"),
        F.size(rows).alias("height"),
        "*",
    )
    return (
        keyed_tables.select(
            "header_key",
            "height",
            F.posexplode_outer(column_profiles).alias("at", "column"),
        )
        .groupBy("header_key", (F.col("at") + 1).alias("col_no"))
        .agg(
            F.min("column.label").alias("label"),
            type_name(F.max("column.widest")).alias("column_type"),
            F.count("*").alias("table_count"),
            F.sum("column.values").alias("value_count"),
            F.sum(F.col("height") - F.col("column.values")).alias("missing_count"),
        )
        .filter(F.col("col_no").isNotNull() | F.col("header_key").isNull())
    )


def first_row_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ``td`` cells of tables without a ``thead``, using the first row as the header."""

    def extract_td_texts(row: Column) -> Column:
        return E.cell_texts(row, lambda cell: cell["tag"] == "td")

    tables = _read_tables(spark, data_dir).filter(~F.col("table.has_thead"))
    labels = E.map_cells(F.get("table.rows", 0), lambda _, text: text).alias("labels")
    rows = _unnest_rows(
        tables, drop_first(F.col("table.rows"), 1), extract_td_texts, labels
    )
    label = F.try_element_at("labels", "col_no").alias("label")
    cells = unnest(rows, "row", "col_no", "cell_text")
    return cells.select(*TABLE_KEY, "row_no", "col_no", label, "cell_text")


def cell_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ids, links and markup details of body cells, which are lost in plain text.

    Returns one row per cell that has a player id or a link.
    """

    def extract_cell_details(cell: Column, _: Column) -> Column:
        links = E.children(cell, "a")
        details = F.struct(
            E.player_id(cell).alias("player_id"),
            F.size(links).alias("link_count"),
            E.first_text(links).alias("link_text"),
            E.get_attribute(F.get(links, 0), "href").alias("link_href"),
            E.child_text(cell, "a", "playerName").alias("name_text"),
            E.child_text(cell, "em").alias("em_text"),
        )
        return F.when(E.player_id(cell).isNotNull() | (F.size(links) > 0), details)

    tables = _read_tables(spark, data_dir)
    body_rows = readings.body_rows(F.col("table"))
    rows = _unnest_rows(
        tables, body_rows, lambda row: E.map_cells(row, extract_cell_details)
    )
    cell_details = unnest(rows, "row", "cell_no", "cell").filter(
        F.col("cell").isNotNull()
    )
    return cell_details.select(*TABLE_KEY, "row_no", "cell_no", "cell.*")


def union_tables_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union player tables of any schema by label, keeping columns not in the offence layout.

    Known labels become typed columns regardless of position. The rest go into ``other_labels``
    and ``other_values``, so that columns a site adds stay visible; those arrays only cover the
    first ``MAX_COLUMNS`` columns.
    """
    layout = read_layouts(spark, data_dir).of(BOX.name)[box.OFFENSE]
    page_labels = {column.out_column: column.page_label for column in layout}
    labels = F.col("labels")
    header = readings.raw_header(F.col("table"), F.lit(MAX_COLUMNS))
    tables = (
        _read_tables(spark, data_dir)
        .withColumn("labels", evaluate_once(header["labels"]))
        .filter(F.array_contains(labels, "_Player"))
    )
    known_labels = list(page_labels.values())
    unknown_indices = F.array_compact(
        F.transform(labels, lambda label, i: F.when(~label.isin(known_labels), i))
    )
    leader_indices = F.array(
        *(index_of(labels, page_labels[name]) for name in LEADER_COLUMNS)
    )
    player_rows = F.filter(readings.body_rows(F.col("table")), E.is_player_row)
    header_columns = (
        "labels",
        unknown_indices.alias("others"),
        leader_indices.alias("wanted"),
    )
    rows = _unnest_rows(tables, player_rows, readings.raw_row, *header_columns)
    return rows.withColumn("row", expand_row(F.col("row"), F.size(labels))).select(
        *TABLE_KEY,
        "row_no",
        *(
            to_type(F.get("row", F.col("wanted")[i]), column_type(BOX, name)).alias(
                name
            )
            for i, name in enumerate(LEADER_COLUMNS)
        ),
        F.transform("others", lambda i: F.get(labels, i)).alias("other_labels"),
        F.transform("others", lambda i: F.get("row", i)).alias("other_values"),
    )


JOBS = [
    select_elements,
    extract_tables,
    flatten_headers,
    typed_table,
    table_schema_discovery,
    first_row_header,
    cell_links,
    union_tables_by_label,
]
