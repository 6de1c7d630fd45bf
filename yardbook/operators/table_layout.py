"""Grid layout of an HTML table's cells after resolving ``rowspan`` and ``colspan``."""

from bisect import bisect_left, bisect_right
from math import inf

from yardbook.operators.markup import Element, Page

# Listed in display order.
ROW_GROUPS = ("thead", "tbody", "tfoot")
_EMPTY_TEXT = (1, 1, 0)


def compute_table_layout(
    page: Page, groups: list[Element]
) -> tuple[int, int, int, list[tuple]]:
    """Return the visible table's width, height, header level count and the blocks that tile it.

    A block is a rectangle filled by either a single text or adjacent cells with one text each.
    Gaps become blocks with empty text. Where cells overlap, the earlier cell takes precedence.
    """
    grid = _Grid()
    row_no = 0
    thead_rows = 0
    leading_th_rows = 0
    for group in sorted(
        _filter_visible(groups), key=lambda group: ROW_GROUPS.index(group.tag.name)
    ):
        rows = _filter_visible(page.children(group, "tr"))
        group_end = row_no + len(rows)
        thead_rows += len(rows) * (group.tag.name == "thead")
        for row in rows:
            cells, column = _filter_visible(page.children(row, "th", "td")), 0
            if leading_th_rows == row_no and group.tag.name == "tbody":
                leading_th_rows += {cell.tag.name for cell in cells} == {"th"}
            for cell in cells:
                row_range = row_no, min(row_no + cell.tag.rowspan, group_end)
                if cell.is_run and cell.tag.colspan == 1:
                    column = grid.add_cells(*row_range, column, cell.start, cell.end)
                    continue
                for start, end in cell.apart() if cell.is_run else [page.shown(cell)]:
                    column = grid.add_span(
                        *row_range, column, cell.tag.colspan, start, end
                    )
            row_no += 1
    grid.pad(row_no)
    return grid.width, row_no, thead_rows or leading_th_rows, sorted(grid.blocks)


def _filter_visible(elements: list[Element]) -> list[Element]:
    return [element for element in elements if not element.tag.hidden]


class _Grid:
    """Cell occupancy stored as a skyline: columns between adjacent ``_edges`` share one depth."""

    def __init__(self):
        self.blocks, self.width = [], 0
        self._edges, self._depths = [0, inf], [0]

    def add_cells(
        self, row: int, bottom: int, column: int, start: int, end: int
    ) -> int:
        """Place one text fragment in each free column and return the column after the last one."""
        while start < end:
            column, segment_end = self._free(row, column)
            count = min(end - start, segment_end - column)
            self._cover(row, bottom, column, column + count, (count, start + 1, count))
            column, start = column + count, start + count
        return column

    def add_span(
        self, row: int, bottom: int, column: int, width: int, start: int, end: int
    ) -> int:
        """Place a spanning cell at the next free column and return the column after it."""
        column, _ = self._free(row, column)
        self._cover(row, bottom, column, column + width, (1, start + 1, end - start))
        return column + width

    def pad(self, height: int) -> None:
        self._cover(height, height, 0, self.width, _EMPTY_TEXT)

    def _free(self, row: int, column: int) -> tuple[int, float]:
        idx = bisect_right(self._edges, column) - 1
        while self._depths[idx] > row:
            idx += 1
        return max(column, self._edges[idx]), self._edges[idx + 1]

    def _cover(
        self, row: int, bottom: int, left: int, right: int, text_ref: tuple
    ) -> None:
        edges = self._edges
        depths = self._depths
        first = self._cut(left)
        last = self._cut(right)
        self.width = max(self.width, right)
        for idx in range(first, last):
            top = depths[idx]
            width = edges[idx + 1] - edges[idx]
            if top < row:
                self.blocks.append((top, edges[idx], row - top, width, *_EMPTY_TEXT))
                top = row
            if top < bottom:
                self.blocks.append((top, edges[idx], bottom - top, width, *text_ref))
                depths[idx] = bottom
        for idx in range(last, max(first - 1, 0), -1):
            if depths[idx] == depths[idx - 1]:
                del edges[idx], depths[idx]

    def _cut(self, column: int) -> int:
        idx = bisect_left(self._edges, column)
        if self._edges[idx] != column:
            self._edges.insert(idx, column)
            self._depths.insert(idx, self._depths[idx - 1])
        return idx
