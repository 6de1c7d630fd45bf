"""Measure, index and slice run-length encoded rows without expanding their spans.

A row is an array of contiguous *segments* starting at column 0. Each segment has a start
``column``, a ``width`` and ``texts``, which holds either one value per column or one shared value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

ROW_TYPE = "array<struct<column bigint, width bigint, texts array<string>>>"
# Maximum number of columns materialized in one array, whether a label list or a CSV record.
MAX_COLUMNS = 1 << 20


def make_segment(column: Column, width: Column, texts: Column) -> Column:
    """Build one segment of a run-length encoded row."""
    return F.struct(column.alias("column"), width.alias("width"), texts.alias("texts"))


def row_from_texts(texts: Column) -> Column:
    """Build a row with one column per item in ``texts``."""
    start = F.lit(0).cast("long")
    return F.transform(
        F.array(texts), lambda arr: make_segment(start, F.size(arr).cast("long"), arr)
    )


def width_of(row: Column) -> Column:
    """Return the total width of a row's segments."""
    return F.aggregate(
        row["width"], F.lit(0).cast("long"), lambda total, width: total + width
    )


def text_at(row: Column, column: Column | int) -> Column:
    """Return the text at a zero-based column index, or null if it is out of bounds."""

    def get_text(seg: Column) -> Column:
        return F.get(
            seg["texts"], ((column - seg["column"]) % F.size(seg["texts"])).cast("int")
        )

    matches = F.filter(
        row, lambda seg: (column - seg["column"]).between(0, seg["width"] - 1)
    )
    return F.get(F.transform(matches, get_text), 0)


def between(row: Column, start: int, stop: Column) -> Column:
    """Slice the columns in ``[start, stop)`` into a new row, reindexed from 0."""

    def clip_segment(seg: Column) -> Column:
        first = F.greatest(seg["column"], F.lit(start))
        texts = seg["texts"]
        width = F.least(seg["column"] + seg["width"], stop) - first
        sliced_texts = F.slice(
            texts, (first - seg["column"] + 1).cast("int"), width.cast("int")
        )
        segment_texts = F.when(F.size(texts) > 1, sliced_texts).otherwise(texts)
        return F.when(width > 0, make_segment(first - start, width, segment_texts))

    return F.array_compact(F.transform(row, clip_segment))


def expand_row(row: Column, limit: Column) -> Column:
    """Expand a row's first ``limit`` columns into an array with one value per column."""

    def expand_segment(seg: Column) -> Column:
        texts = seg["texts"]
        count = F.greatest(F.least(seg["width"], limit - seg["column"]), F.lit(0)).cast(
            "int"
        )
        return F.when(F.size(texts) == 1, F.array_repeat(texts[0], count)).otherwise(
            texts
        )

    return F.slice(F.flatten(F.transform(row, expand_segment)), 1, limit.cast("int"))


def cell_columns(row: Column) -> Column:
    """Return the start column of each cell."""
    starts = F.transform(
        row, lambda seg: F.transform(seg.texts, lambda _, i: seg.column + i)
    )
    return F.flatten(starts)
