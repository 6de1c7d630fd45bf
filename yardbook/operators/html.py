"""Extract elements and tables from a column of HTML, parsing each page once.

A parsed page stores its text fragments and the elements inside its cells only once. Elements
reference their text by offset, and spans are stored as counts rather than expanded. The size of a
parsed page is therefore proportional to its markup, regardless of table nesting or span sizes.
"""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from enum import IntFlag
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from yardbook.functions.arrays import nested_literal
from yardbook.operators.markup import Element, Page, Tag, TagCache
from yardbook.operators.table_layout import ROW_GROUPS, compute_table_layout
from yardbook.runtime import limit_python_batches

# A slice of the page's texts, with 1-based offset ``first`` and length ``pieces``. A single cell or
# element concatenates the fragments; adjacent ``cells`` that differ only in text get one each.
_TEXT_FIELDS = "first: int, pieces: int"
_MARKUP_FIELDS = "tag: string, attrs: map<string, string>"
PAGE_TYPE = f"""struct<
    elements: array<struct<
        element_no: int, nested_count: int, selectors: array<string>, {_MARKUP_FIELDS}, {_TEXT_FIELDS},
        has_thead: boolean,
        rows: array<struct<group: string, attrs: map<string, string>, runs: array<struct<
            {_MARKUP_FIELDS}, first_child: int, child_count: int,
            column: bigint, width: bigint, cells: int, {_TEXT_FIELDS}
        >>>>,
        filled: struct<width: bigint, height: int, level_count: int, blocks: array<struct<
            row: int, column: bigint, height: int, width: bigint, cells: int, {_TEXT_FIELDS}
        >>>
    >>,
    children: array<struct<{_MARKUP_FIELDS}, {_TEXT_FIELDS}>>,
    texts: array<string>
>"""

_PAGES_PER_CHUNK = 32
_CHARACTERS_PER_CHUNK = 1 << 19
_SELECTOR_STEP_PATTERN = re.compile(r"(?:[^\s\[]|\[[^\]]*\])+")
_CONDITION_PATTERN = re.compile(r"""([#.])([\w-]+)|\[([\w-]+)(=?)["']?(.*?)["']?\]""")


class Reading(IntFlag):
    """What to extract besides a table's text: raw ``rows`` or the rendered ``filled`` layout."""

    TEXT = 0
    RAW = 1
    FILLED = 2


def selectors_to_column(selectors: dict[str, Reading]) -> Column:
    """Convert selectors to a map literal, so that they can be chosen per page."""
    return nested_literal(selectors, "map<string, int>")


def parse_pages(pages: DataFrame, selectors: Column | dict[str, Reading]) -> DataFrame:
    """Add a ``page`` column with the elements of ``html`` that match any CSS selector, in order.

    A selector is a chain of descendant steps, each a tag with any of ``#id``, ``.class``,
    ``[name]`` and ``[name=value]``. Each element records the selectors it matched and how many of
    the following elements are nested inside it. Null HTML yields no elements. Use
    ``functions.elements`` and ``functions.readings`` to read the result.
    """
    data_type = DataType.fromDDL(PAGE_TYPE)
    arrow_type = to_arrow_type(data_type)

    def parse_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for html_batch, selector_batch in batches:
            for chunk in _parse_in_chunks(html_batch, selector_batch):
                yield pa.array(chunk, arrow_type)

    limit_python_batches(pages.sparkSession)
    # Marked nondeterministic only to stop the optimizer from duplicating the call into a filter.
    parse_udf = F.arrow_udf(parse_batches, data_type).asNondeterministic()
    selectors = (
        selectors if isinstance(selectors, Column) else selectors_to_column(selectors)
    )
    return pages.withColumn("page", parse_udf("html", selectors))


def _parse_in_chunks(
    html_batch: pa.Array, selector_batch: pa.Array
) -> Iterator[list[tuple]]:
    """Yield parsed pages in small chunks, since each takes several times the memory of its HTML."""
    tag_cache = TagCache()
    compile_selector = cache(_Selector)
    chunk = []
    char_count = 0
    for html, selectors in zip(html_batch, selector_batch):
        text, selector_entries = html.as_py() or "", selectors.as_py()
        if text and selector_entries:
            selector_modes = {
                compile_selector(css): mode for css, mode in selector_entries
            }
            chunk.append(_PageExtractor(Page(text, tag_cache)).of(selector_modes))
        else:
            chunk.append(([], [], []))
        char_count += len(text)
        if len(chunk) == _PAGES_PER_CHUNK or char_count >= _CHARACTERS_PER_CHUNK:
            yield chunk
            chunk, char_count = [], 0
    if chunk:
        yield chunk


class _Selector:
    def __init__(self, text: str):
        self.text = text
        steps = _SELECTOR_STEP_PATTERN.findall(text)
        self._names = [_CONDITION_PATTERN.sub("", step).lower() for step in steps]
        self._conditions = [_CONDITION_PATTERN.findall(step) for step in steps]
        self._fits = cache(self._test)
        if not steps or not all(re.fullmatch(r"[\w-]*", name) for name in self._names):
            raise ValueError(f"Unsupported selector: {text!r}")

    def select(self, page: Page) -> Iterator[Element]:
        tag_names, candidates = set(self._names), page.elements[1:]
        if "" not in tag_names:
            candidates = [
                element for element in candidates if element.tag.name in tag_names
            ]
        # Ancestors that matched the leading selector steps, outermost first.
        ancestors: list[Element] = []
        for element in candidates:
            while ancestors and ancestors[-1].stop <= element.number:
                ancestors.pop()
            if self._fits(element.tag, len(ancestors)):
                if len(ancestors) + 1 == len(self._names):
                    yield element
                else:
                    ancestors.append(element)

    def _test(self, tag: Tag, step: int) -> bool:
        conditions = (
            _matches_condition(tag, *condition) for condition in self._conditions[step]
        )
        return self._names[step] in ("", tag.name) and all(conditions)


def _matches_condition(
    tag: Tag, prefix: str, identifier: str, attr: str, equals: str, value: str
) -> bool:
    if prefix == ".":
        return identifier in tag.attrs.get("class", "").split()
    if prefix == "#":
        return tag.attrs.get("id") == identifier
    return tag.attrs.get(attr.lower()) == value if equals else attr.lower() in tag.attrs


class _PageExtractor:
    """Converts a page to a ``PAGE_TYPE`` value."""

    def __init__(self, page: Page):
        self._page, self._children = page, []
        self._first_child: dict[int, int] = {}

    def of(self, selector_modes: dict[_Selector, int]) -> tuple[list, list, list]:
        page = self._page
        matched_selectors = {}
        records = []
        for selector in selector_modes:
            for element in selector.select(page):
                matched_selectors.setdefault(element.number, []).append(selector)
        matches = [
            (i, text_range)
            for i in sorted(matched_selectors)
            for text_range in page.elements[i].apart()
        ]
        indices = [index for index, _ in matches]
        for element_no, (index, (start, end)) in enumerate(matches, 1):
            element, modes = page.elements[index], [
                Reading(selector_modes[s]) for s in matched_selectors[index]
            ]
            row_groups = page.children(element, *ROW_GROUPS)
            records.append(
                (
                    element_no,
                    bisect_left(indices, element.stop) - bisect_right(indices, index),
                    [selector.text for selector in matched_selectors[index]],
                    *(element.tag.name, element.tag.attrs, start + 1, end - start),
                    any(group.tag.name == "thead" for group in row_groups),
                    (
                        self._rows(row_groups)
                        if any(Reading.RAW in mode for mode in modes)
                        else None
                    ),
                    (
                        compute_table_layout(page, row_groups)
                        if any(Reading.FILLED in mode for mode in modes)
                        else None
                    ),
                )
            )
        return records, self._children, page.texts if records else []

    def _rows(self, row_groups: list[Element]) -> list[tuple]:
        rows = (
            (group, row)
            for group in row_groups
            for row in self._page.children(group, "tr")
        )
        return [(group.tag.name, row.tag.attrs, self._runs(row)) for group, row in rows]

    def _runs(self, row: Element) -> list[tuple]:
        runs, column = [], 0
        for cell in self._page.children(row, "th", "td"):
            tag = cell.tag
            child_count = cell.stop - cell.number - 1
            first_child = self._list_children(cell) if child_count else 1
            markup = tag.name, tag.attrs, first_child, child_count
            if cell.is_run and tag.colspan == 1:
                cell_count = cell.end - cell.start
                runs.append(
                    (
                        *markup,
                        column,
                        cell_count,
                        cell_count,
                        cell.start + 1,
                        cell_count,
                    )
                )
                column += cell_count
                continue
            for start, end in cell.apart():
                runs.append((*markup, column, tag.colspan, 1, start + 1, end - start))
                column += tag.colspan
        return runs

    def _list_children(self, cell: Element) -> int:
        """Record a cell's descendants and return their offset. Nested cells are already recorded."""
        if cell.number not in self._first_child:
            self._first_child[cell.number] = len(self._children) + 1
            for child in self._page.descendants(cell):
                text_slice = child.start + 1, child.end - child.start
                self._children.append((child.tag.name, child.tag.attrs, *text_slice))
                self._first_child[child.number] = len(self._children) + 1
        return self._first_child[cell.number]
