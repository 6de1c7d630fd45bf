"""Operators for HTML tables stored as rows of blocks because they are too large for arrays.

A few bytes of ``colspan`` can expand to millions of cells, so a table is never held in memory in
full. Its blocks are exploded into cells across many tasks, and labels and types are computed per
column.

Each row of *blocks* has its table's ``keys`` and ``level_count``, a ``text``, and the rectangle it
covers: ``row``, ``column``, ``height`` and ``width``. Indices are 0-based, with header rows first.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardbook.functions.headers import add_duplicate_suffix
from yardbook.functions.text import type_name, type_width
from yardbook.operators.expand import repeat_rows
from yardbook.operators.ordered import order_groups


def explode_data_cells(blocks: DataFrame) -> DataFrame:
    """Return one row per non-header cell, with its block's columns, ``row_no`` and ``col_no``."""
    return _explode_blocks(blocks, F.col("level_count"), F.col("row") + F.col("height"))


def build_column_labels(
    blocks: DataFrame, keys: list[str], level: Column, dotted: bool
) -> DataFrame:
    """Build each ``col_no``'s ``label`` by concatenating its header cells' ``level`` top-down.

    A span repeats its label, so duplicates are numbered with a sort that splits large groups.
    """
    levels = F.sort_array(F.collect_list(F.struct("row_no", level.alias("text"))))[
        "text"
    ]
    header_cells = _explode_blocks(blocks, F.lit(0), F.col("level_count"))
    labels = header_cells.groupBy(*keys, "col_no").agg(
        F.array_join(levels, "_").alias("label")
    )
    label = add_duplicate_suffix(F.col("label"), F.col("place") - 1, dotted).alias(
        "label"
    )
    return order_groups(labels, [*keys, "label"], ["col_no"]).rows.select(
        *keys, "col_no", label
    )


def infer_column_types(blocks: DataFrame, keys: list[str], value: Column) -> DataFrame:
    """Infer the ``column_type`` of each ``col_no`` with data from the ``value`` of its blocks.

    Blocks that span the same column interval are aggregated before the interval is exploded.
    """
    data = blocks.filter(F.col("row") + F.col("height") > F.col("level_count"))
    intervals = data.groupBy(*keys, "column", "width").agg(
        F.max(type_width(value)).alias("widest")
    )
    col_no = (F.col("column") + F.col("_offset") + 1).cast("int").alias("col_no")
    by_column = repeat_rows(intervals, F.col("width"), "_offset").groupBy(*keys, col_no)
    return by_column.agg(type_name(F.max("widest")).alias("column_type"))


def _explode_blocks(blocks: DataFrame, start_row: Column, end_row: Column) -> DataFrame:
    first_row = F.greatest("row", start_row)
    height = F.least(F.col("row") + F.col("height"), end_row) - first_row
    coordinates = {
        "row_no": (first_row - start_row + F.expr("_offset DIV width") + 1).cast("int"),
        "col_no": (F.col("column") + F.col("_offset") % F.col("width") + 1).cast("int"),
    }
    cells = repeat_rows(blocks, height * F.col("width"), "_offset")
    return cells.withColumns(coordinates).drop("_offset")
