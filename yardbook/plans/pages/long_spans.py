"""Raw and filled cell extraction for pages whose spans are too long to expand inline.

If every span is below 100, an expanded table row is at most 100 times the size of its markup.
Pages with longer spans are unnested into blocks first, and ``operators.places`` distributes their
expansion across many tasks. Both code paths return the same rows, one per grid position.

Column numbers are ``int`` values. A table wide enough to overflow them yields a single row with
null row and column numbers, so that it is reported and the other tables are still read.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardbook.functions import elements as E
from yardbook.functions import readings
from yardbook.functions.spans import width_of
from yardbook.functions.text import clean_text, missing_to_null, to_double
from yardbook.operators import places
from yardbook.operators.cells import unnest
from yardbook.operators.joins import join_summary
from yardbook.runtime import materialize

TABLE_KEY = ["page_id", "table_no"]
_COLUMN_KEY = [*TABLE_KEY, "col_no"]
_LAST_COLUMN_NO = 2**31 - 1


def may_contain_long_span() -> Column:
    """Check whether ``html`` may contain a span of 100 or more, including entity-encoded ones."""
    return F.col("html").rlike(r"""(?iU)span\s*+=["'\s]*+(?:[0-9]{3}|[0-9]*+&)""")


def explode_tables(parsed: DataFrame) -> DataFrame:
    """Explode parsed pages into one row per ``table``, with its ``table_no`` and ``page``."""
    page_tables = parsed.select(
        "page_id", "page", E.selected_elements().alias("tables")
    )
    return unnest(page_tables, "tables", "table_no", "table")


def filled_places(parsed: DataFrame) -> DataFrame:
    """Extract each table's cells in filled mode, with labels and inferred column types."""
    filled = F.col("table.filled")
    cells = F.transform(filled["blocks"], lambda block: _split_block_into_cells(block))
    tables = explode_tables(parsed).select(
        *TABLE_KEY,
        filled["level_count"].alias("level_count"),
        filled["width"].alias("table_width"),
        F.flatten(cells).alias("blocks"),
    )
    blocks, oversized_tables = _build_cell_blocks(tables)
    blocks = blocks.withColumn("text", clean_text(F.col("text")))
    position = F.col("col_no") - 1, F.col("row_no") - 1
    level_label = readings.level_label(F.col("text"), *position, F.col("level_count"))
    value = missing_to_null(F.col("text"))
    labels = places.build_column_labels(blocks, TABLE_KEY, level_label, dotted=True)
    column_metadata = places.infer_column_types(blocks, TABLE_KEY, value).join(
        labels, _COLUMN_KEY, "left"
    )
    typed_cells = join_summary(
        places.explode_data_cells(blocks), column_metadata.hint("merge"), _COLUMN_KEY
    ).select(
        *TABLE_KEY,
        "row_no",
        "col_no",
        F.coalesce("label", (F.col("col_no") - 1).cast("string")).alias("label"),
        "column_type",
        value.alias("cell_text"),
        F.when(F.col("column_type") != "string", to_double(value)).alias("cell_number"),
    )
    return typed_cells.unionByName(oversized_tables, allowMissingColumns=True)


def raw_places(parsed: DataFrame) -> DataFrame:
    """Extract each table's body cells in raw mode, with each cell's tag and its label, if any."""

    def row_to_blocks(row: Column, row_index: Column) -> Column:
        def run_to_blocks(run: Column) -> Column:
            return _split_block_into_cells(
                run.withField("row", row_index).withField("height", F.lit(1)), "tag"
            )

        return F.flatten(F.transform(row["runs"], run_to_blocks))

    table, rows = F.col("table"), F.col("rows")
    has_uniform_header = readings.header_width(
        readings.header_levels(table)
    ).isNotNull()
    header_rows = F.filter(
        table["rows"], lambda row: (row["group"] == "thead") & F.col("is_even")
    )
    body_rows = readings.body_rows(table)
    tables = explode_tables(parsed).withColumn("is_even", has_uniform_header)
    blocks, oversized_tables = _build_cell_blocks(
        tables.withColumn("rows", F.concat(header_rows, body_rows)).select(
            *TABLE_KEY,
            F.size(header_rows).alias("level_count"),
            F.array_max(F.transform(rows["runs"], width_of)).alias("table_width"),
            F.flatten(F.transform(rows, row_to_blocks)).alias("blocks"),
        )
    )
    labels = places.build_column_labels(blocks, TABLE_KEY, F.col("text"), dotted=False)
    cells = join_summary(
        places.explode_data_cells(blocks), labels.hint("merge"), _COLUMN_KEY, "left"
    )
    text = F.col("text").alias("cell_text")
    cells = cells.select(*TABLE_KEY, "row_no", "col_no", "tag", "label", text)
    return cells.unionByName(oversized_tables, allowMissingColumns=True)


def _split_block_into_cells(block: Column, *extra_fields: str) -> Column:
    """Split a block of adjacent cells into one block per cell, each with its ``text``."""
    width = F.when(block["cells"] > 1, 1).otherwise(block["width"]).alias("width")
    shared_fields = [
        block[name].alias(name) for name in ("row", "height", *extra_fields)
    ]

    def build_cell(text: Column, index: Column) -> Column:
        return F.struct(
            *shared_fields,
            (block.column + index).alias("column"),
            width,
            text.alias("text"),
        )

    return F.transform(E.texts_of(block), build_cell)


def _build_cell_blocks(tables: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the blocks of tables within the column limit, and the keys of tables exceeding it."""
    blocks = materialize(tables.select("*", F.inline_outer("blocks")).drop("blocks"))
    is_oversized = F.col("table_width") > _LAST_COLUMN_NO
    valid_blocks = blocks.filter(~is_oversized & F.col("text").isNotNull())
    return valid_blocks, blocks.filter(is_oversized).select(*TABLE_KEY).distinct()
