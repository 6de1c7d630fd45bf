"""The expected columns of each page table and their output names."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, Row, SparkSession

from yardbook.functions.arrays import nested_literal
from yardbook.runtime import collect_small
from yardbook.sources.tables import read_table

MAX_LAYOUT_ROWS = 10_000
# These columns have the same label in every output, even if no layout defines them.
FIXED_LABELS = {"player_name": "Name", "player_id": "ID", "team": "Team", "pos": "Pos"}


class LayoutColumn(NamedTuple):
    """An expected column. ``piece_no`` is a 1-based index into a hyphen-delimited value."""

    page_label: str
    piece_no: int | None
    out_label: str
    out_column: str


@dataclass(frozen=True)
class Layouts:
    """The layouts table, held on the driver because it determines output schemas at plan time."""

    rows: frozenset[Row]

    def of(self, site: str) -> dict[str, list[LayoutColumn]]:
        """Return a site's layouts, keyed by position code or table id."""
        layouts: dict[str, list[LayoutColumn]] = {}
        site_rows = [row for row in self.rows if row.site == site]
        for row in sorted(site_rows, key=lambda row: (row.layout_code, row.col_no)):
            column = LayoutColumn(
                row.page_label, row.piece_no, row.out_label, row.out_column
            )
            layouts.setdefault(row.layout_code, []).append(column)
        return layouts

    def widest(self, site: str) -> int:
        """Return the maximum column count across a site's layouts."""
        return max(map(len, self.of(site).values()), default=0)

    def page_labels(self, site: str, layout_code: Column | str) -> Column:
        """Return the labels expected for ``layout_code``, or null if the site lacks that layout."""
        labels = {
            key: [c.page_label for c in columns]
            for key, columns in self.of(site).items()
        }
        return nested_literal(labels, "map<string, array<string>>")[layout_code]

    def out_labels(self, site: str) -> dict[str, str]:
        """Map each of a site's output columns to its CSV label."""
        columns = [column for layout in self.of(site).values() for column in layout]
        return {
            column.out_column: column.out_label for column in columns
        } | FIXED_LABELS


def read_layouts(spark: SparkSession, data_dir: str) -> Layouts:
    """Collect the layouts table to the driver. Its size does not grow with the data."""
    layouts_df = read_table(spark, data_dir, "layouts")
    return Layouts(
        frozenset(collect_small(layouts_df, MAX_LAYOUT_ROWS, "layout columns"))
    )
