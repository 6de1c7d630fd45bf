"""Convert tables with dynamic schemas to long format, with one typed row per cell."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardbook.functions.arrays import evaluate_once
from yardbook.functions.readings import infer_column_types
from yardbook.functions.spans import expand_row
from yardbook.functions.text import to_double


def unnest(
    df: DataFrame, array_col: str, position_col: str, item_col: str
) -> DataFrame:
    """Explode ``array_col`` into ``item_col`` and a 1-based ``position_col``, dropping the array."""
    # For an inner explode Spark adds a size filter, which would evaluate the array two more times.
    exploded = df.select(
        "*", F.posexplode_outer(array_col).alias(position_col, item_col)
    ).drop(array_col)
    return exploded.filter(F.col(position_col).isNotNull()).withColumn(
        position_col, F.col(position_col) + 1
    )


def explode_typed_rows(tables: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode run-length encoded ``rows`` to ``row_no``, ``cells`` and ``types``, keeping ``labels``."""
    num_columns = F.size("labels")
    types = evaluate_once(infer_column_types(F.col("rows"), num_columns))
    typed_tables = tables.select(*keep_cols, "labels", "rows", types.alias("types"))
    rows = unnest(typed_tables, "rows", "row_no", "cells")
    return rows.withColumn("cells", expand_row(F.col("cells"), num_columns))


def explode_typed_cells(typed_rows: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode :func:`explode_typed_rows` output to cells with label, column type and numeric value."""
    cells = unnest(typed_rows, "cells", "col_no", "cell_text")
    column_type = F.element_at("types", F.col("col_no"))
    return cells.select(
        *keep_cols,
        "row_no",
        "col_no",
        F.element_at("labels", F.col("col_no")).alias("label"),
        column_type.alias("column_type"),
        "cell_text",
        F.when(column_type != "string", to_double(F.col("cell_text"))).alias(
            "cell_number"
        ),
    )
