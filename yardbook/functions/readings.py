"""Read an extracted HTML table in raw or filled mode.

*Raw* mode follows the markup: text is untrimmed, hidden content is kept, cells repeat across their
colspan, and rowspans and the footer are ignored. *Filled* mode follows the rendered table: a
rectangular grid of cleaned values with both colspans and rowspans filled in.

Both modes return run-length encoded rows and a *header* struct with the exact ``width`` and the
``labels`` of the first ``reach`` columns. Callers use ``reach`` to limit span expansion.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from yardbook.functions import spans
from yardbook.functions.arrays import bind
from yardbook.functions.elements import texts_of
from yardbook.functions.headers import flatten_levels, number_repeats
from yardbook.functions.text import clean_text, missing_to_null, type_name, type_width


def header(width: Column, labels: Column) -> Column:
    """Build a header struct from the total ``width`` and the ``labels`` of the leading columns."""
    return F.struct(width.cast("long").alias("width"), labels.alias("labels"))


def _filter_row_group(table: Column, group: str) -> Column:
    return F.filter(table["rows"], lambda row: row["group"] == group)


def body_rows(table: Column) -> Column:
    """Return the rows outside ``thead`` and ``tfoot``."""
    return _filter_row_group(table, "tbody")


def raw_row(row: Column) -> Column:
    """Return a run-length encoded row of untrimmed text, with each cell covering its colspan."""
    return F.transform(
        row["runs"],
        lambda run: spans.make_segment(run.column, run.width, texts_of(run)),
    )


def header_levels(table: Column) -> Column:
    """Apply :func:`raw_row` to each ``thead`` row."""
    return F.transform(_filter_row_group(table, "thead"), raw_row)


def header_width(levels: Column) -> Column:
    """Return the common width of all levels, 0 if there are none, or null if they are ragged."""
    widths = F.array_distinct(F.transform(levels, spans.width_of))
    return bind(
        widths, lambda arr: F.when(F.array_size(arr) <= 1, F.zeroifnull(F.get(arr, 0)))
    )


def join_header_levels(levels: Column, reach: Column) -> Column:
    """Flatten equal-width levels into the first ``reach`` labels, without deduplicating them."""
    return flatten_levels(
        F.transform(levels, lambda level: spans.expand_row(level, reach))
    )


def raw_header(table: Column, reach: Column) -> Column:
    """Build the raw header, with labels such as ``_Player, Passing_Yds, Passing_Yds2``.

    Both struct fields are null if the header is ragged.
    """

    def build_header(levels: Column) -> Column:
        labels = number_repeats(join_header_levels(levels, reach))
        return bind(
            header_width(levels),
            lambda width: header(width, F.when(width >= 0, labels)),
        )

    return bind(header_levels(table), build_header)


def label_starts(levels: Column) -> Column:
    """Return the ``column`` and unsuffixed ``label`` at each cell start, across all levels.

    Results are sorted by column and include every label's first column, regardless of span width.
    """

    def build_entry(column: Column) -> Column:
        texts = F.transform(levels, lambda level: spans.text_at(level, column))
        return F.struct(column.alias("column"), F.array_join(texts, "_").alias("label"))

    columns = F.array_distinct(F.flatten(F.transform(levels, spans.cell_columns)))
    return F.transform(F.sort_array(columns), build_entry)


def level_label(
    text: Column, column: Column, level_no: Column, level_count: Column
) -> Column:
    """Return one level of a filled-mode label: its cleaned text or an ``Unnamed`` placeholder."""
    suffix = F.when(level_count > 1, F.concat(F.lit("_level_"), level_no)).otherwise("")
    return F.when(text != "", text).otherwise(
        F.concat(F.lit("Unnamed: "), column, suffix)
    )


def filled_header(table: Column, reach: Column) -> Column:
    """Build the filled header from ``thead``, falling back to the leading rows of ``th`` cells."""
    filled = table["filled"]
    level_count = filled["level_count"]

    def build_level(row: Column, level_no: Column) -> Column:
        texts = spans.expand_row(row, reach)
        return F.transform(
            texts, lambda text, i: level_label(text, i, level_no, level_count)
        )

    levels = F.transform(
        _build_visible_rows(filled, F.lit(0), level_count, reach, clean_text),
        build_level,
    )
    labels = F.when(
        level_count > 0, number_repeats(flatten_levels(levels), dotted=True)
    )
    default_labels = _index_range(F.least(filled["width"], reach)).cast("array<string>")
    return header(filled["width"], labels.when(level_count == 0, default_labels))


def filled_value(text: Column) -> Column:
    """Return a cell's cleaned text, or null if it is a missing-value marker."""
    return bind(clean_text(text), missing_to_null)


def filled_rows(table: Column, reach: Column) -> Column:
    """Return the data rows, footer last, padded to the table width or at least to ``reach``."""
    filled = table["filled"]
    return _build_visible_rows(
        filled, filled["level_count"], filled["height"], reach, filled_value
    )


def _build_visible_rows(
    filled: Column,
    top: Column,
    bottom: Column,
    reach: Column,
    clean: Callable[[Column], Column],
) -> Column:
    """Split each block into one segment per row it covers, then group the segments by row."""

    def overlaps_range(block: Column) -> Column:
        return (
            (block.row < bottom)
            & (block.row + block.height > top)
            & (block.column < reach)
        )

    def split_block(block: Column) -> Column:
        rows = F.sequence(
            F.greatest(block.row, top), F.least(block.row + block.height, bottom) - 1
        )
        segment = spans.make_segment(
            block.column, block.width, F.transform(texts_of(block), clean)
        )
        return F.transform(
            rows, lambda row: F.struct(row.alias("row"), segment.alias("stretch"))
        )

    def group_by_row(segments: Column) -> Column:
        def split_rows(starts: Column) -> Column:
            def slice_row(index: Column) -> Column:
                start, stop = (
                    F.coalesce(F.get(starts, i), count) for i in (index, index + 1)
                )
                return F.slice(segments, start + 1, stop - start)

            return F.transform(_index_range(bottom - top), slice_row)

        count = F.size(segments)
        row_starts = F.transform(
            segments["column"], lambda column, i: F.when(column == 0, i)
        )
        return bind(F.array_compact(row_starts), split_rows)

    row_segments = F.flatten(
        F.transform(F.filter(filled["blocks"], overlaps_range), split_block)
    )
    return bind(F.sort_array(row_segments)["stretch"], group_by_row)


def _index_range(count: Column) -> Column:
    return F.transform(
        F.array_repeat(F.lit(0), count.cast("int")), lambda _, index: index
    )


def aggregate_columns(
    rows: Column, width: Column, merge: Callable[[Column, Column], Column]
) -> Column:
    """Reduce each column to one number with ``merge``, starting from 0.

    Only one row is expanded at a time.
    """
    zeros = F.array_repeat(F.lit(0), width.cast("int")).cast("array<int>")
    return F.aggregate(
        rows,
        zeros,
        lambda acc, row: F.zip_with(acc, spans.expand_row(row, width), merge),
    )


def type_widths(rows: Column, width: Column) -> Column:
    """Return the maximum ``type_width`` of each column."""
    return aggregate_columns(
        rows, width, lambda acc, value: F.greatest(acc, type_width(value))
    )


def infer_column_types(rows: Column, width: Column) -> Column:
    """Infer ``long``, ``double`` or ``string`` for each column of a table read in filled mode."""
    return F.transform(type_widths(rows, width), type_name)
