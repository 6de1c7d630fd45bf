"""Accessors and predicates for the elements, rows and cells extracted by ``operators.html``.

Text and a cell's nested elements are looked up in the ``page`` column, so extract them before
exploding a page into rows.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def selected_elements() -> Column:
    """Return the page elements matched by the selectors."""
    return F.col("page.elements")


def text_of(part: Column) -> Column:
    """Return the full, untrimmed text of an element."""
    return F.array_join(_pieces(part), "")


def first_text(elements: Column) -> Column:
    """Return the text of the first element, or null if there is none."""
    return F.get(F.transform(F.slice(elements, 1, 1), text_of), 0)


def texts_of(run: Column) -> Column:
    """Return the untrimmed text of each cell in a run or block."""
    fragments = _pieces(run)
    return F.when(run["cells"] > 1, fragments).otherwise(
        F.array(F.array_join(fragments, ""))
    )


def _pieces(part: Column) -> Column:
    return F.slice("page.texts", part["first"], part["pieces"])


def filter_by_selector(elements: Column, selector: Column | str) -> Column:
    """Return the page elements matched by ``selector``."""
    return F.filter(
        elements, lambda element: F.array_contains(element["selectors"], selector)
    )


def first_match(elements: Column, selector: Column | str) -> Column:
    """Return the first page element matched by ``selector``, or null."""
    return F.get(filter_by_selector(elements, selector), 0)


def filter_descendants(elements: Column, ancestor: Column) -> Column:
    """Return the page elements that are descendants of ``ancestor``."""
    return F.slice(elements, ancestor["element_no"] + 1, ancestor["nested_count"])


def get_attribute(element: Column, name: str) -> Column:
    """Return the decoded value of an attribute, or null."""
    return element["attrs"][name]


def has_class(element: Column, name: str) -> Column:
    """Check whether the element's CSS class list contains ``name`` as a whole token."""
    return F.array_contains(F.split(get_attribute(element, "class"), r"(?U)\s+"), name)


def children(cell: Column, tag: str) -> Column:
    """Return a cell's descendants with the given tag, at any depth."""
    descendants = F.slice("page.children", cell["first_child"], cell["child_count"])
    return F.filter(descendants, lambda child: child["tag"] == tag)


def child_text(cell: Column, tag: str, css_class: str | None = None) -> Column:
    """Return the text of a cell's first descendant with the tag and optional class, or null."""
    matches = children(cell, tag)
    if css_class is not None:
        matches = F.filter(matches, lambda child: has_class(child, css_class))
    return first_text(matches)


def map_cells(row: Column, func: Callable[[Column, Column], Column]) -> Column:
    """Apply ``func`` to the markup and untrimmed text of each cell in a row, ignoring spans."""

    def map_run(run: Column) -> Column:
        return F.transform(texts_of(run), lambda text: func(run, text))

    return F.flatten(F.transform(row["runs"], map_run))


def cell_texts(row: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the untrimmed text of each cell whose tag and attributes satisfy ``predicate``."""
    return F.flatten(F.transform(F.filter(row["runs"], predicate), texts_of))


def first_cell(row: Column) -> Column:
    """Return the markup of a row's first cell, or null if the row is empty."""
    return F.get(row["runs"], 0)


def is_player_row(row: Column) -> Column:
    """Check whether the first cell has exactly one link, ruling out repeated headers and totals."""
    return F.array_size(children(first_cell(row), "a")) == 1


def player_id(cell: Column) -> Column:
    """Return the player ID, which box scores store in an attribute of the name cell."""
    return get_attribute(cell, "data-append-csv")
