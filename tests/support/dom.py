"""A simple, unoptimized reference DOM built on ``html.parser``, sharing no code with yardbook."""

import re
from collections import Counter
from html.parser import HTMLParser

VOID_TAGS = {"br", "img", "meta", "hr", "input", "link", "col"}
ROW_GROUP_TAGS = {"thead", "tbody", "tfoot"}
CLOSED_BY = {
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr", "caption", "colgroup"},
    **dict.fromkeys(
        ROW_GROUP_TAGS, {"td", "th", "tr", "caption", "colgroup", *ROW_GROUP_TAGS}
    ),
}


class Node:
    def __init__(self, tag, attrs=(), parent=None):
        self.tag = tag
        self.parent = parent
        self.content = []
        self.attrs = {name: value or "" for name, value in reversed(attrs)}

    def ancestors(self):
        return [self.parent, *self.parent.ancestors()] if self.parent else []

    def descendants(self):
        for child in self.content:
            if isinstance(child, Node):
                yield child
                yield from child.descendants()

    def hidden(self):
        return "display:none" in self.attrs.get("style", "").replace(" ", "")

    def text(self):
        return "".join(
            part if isinstance(part, str) else part.text() for part in self.content
        )

    def shown(self):
        if self.hidden() or self.tag == "br":
            return "" if self.hidden() else " "
        return "".join(
            part if isinstance(part, str) else part.shown() for part in self.content
        )

    def fits(self, selector):
        base_selector, _, attr_selector = selector.removesuffix("]").partition("[")
        name, equals, value = attr_selector.partition("=")
        if name and (
            name not in self.attrs or equals and self.attrs[name] != value.strip('"')
        ):
            return False
        base_selector, _, element_id = base_selector.partition("#")
        tag, *classes = base_selector.split(".")
        has_classes = set(classes) <= set(self.attrs.get("class", "").split())
        return (
            self.tag == tag and has_classes and element_id in ("", self.attrs.get("id"))
        )

    def select(self, selector):
        *ancestor_steps, target_step = selector.split()

        def matches_ancestors(node):
            ancestors = iter(node.ancestors())
            return all(
                any(a.fits(step) for a in ancestors)
                for step in reversed(ancestor_steps)
            )

        candidates = (
            node for node in self.descendants() if target_step.startswith(node.tag)
        )
        return [
            node
            for node in candidates
            if node.fits(target_step) and matches_ancestors(node)
        ]

    def first(self, selector):
        return next(iter(self.select(selector)), None)

    def own(self, *tags):
        """Yield the rows or cells of this table or row, skipping nested tables."""
        for child in self.content:
            if isinstance(child, Node) and child.tag != "table":
                yield from [child] if child.tag in tags else child.own(*tags)


class _DomBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.at = Node("page")

    def _close(self, tags, outermost):
        for node in [self.at, *self.at.ancestors()]:
            if node.tag in tags:
                self.at = node.parent
                if not outermost:
                    return
            if node.tag == "table":
                return

    def handle_starttag(self, tag, attrs):
        if tag in CLOSED_BY:
            self._close(CLOSED_BY[tag], outermost=True)
        node = Node(tag, attrs, self.at)
        self.at.content.append(node)
        self.at = self.at if tag in VOID_TAGS else node

    def handle_endtag(self, tag):
        self._close({tag}, outermost=False)

    def handle_data(self, data):
        if self.at.tag not in ("script", "style"):
            self.at.content.append(data)


def parse(html):
    builder = _DomBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root


def normalize_whitespace(text):
    return " ".join(text.split())


def number(text, integer=False):
    if text is None or not re.fullmatch(
        r"[+-]?[0-9][0-9,]*(\.[0-9]+)?", normalize_whitespace(text)
    ):
        return None
    digits = normalize_whitespace(text).replace(",", "")
    return (None if "." in digits else int(digits)) if integer else float(digits)


def column_type(values):
    values = [value for value in values if value is not None]
    if any(number(value) is None for value in values):
        return "string"
    return "double" if not values or any("." in value for value in values) else "long"


def deduplicate_labels(labels, dotted=False):
    seen, result = Counter(), []
    for label in labels:
        seen[label] += 1
        suffix = f".{seen[label] - 1}" if dotted else str(seen[label])
        result.append(label if seen[label] == 1 else label + suffix)
    return result


def span(cell, attr_name):
    value = cell.attrs.get(attr_name, "").strip()
    return int(value) if value.isdigit() and int(value) > 0 else 1


def cells(row):
    return list(row.own("th", "td"))


def spanned(row):
    return [cell for cell in cells(row) for _ in range(span(cell, "colspan"))]


def body_rows(table):
    return [row for row in table.own("tr") if row.parent.tag not in ("thead", "tfoot")]


def player_rows(table):
    return [
        row
        for row in body_rows(table)
        if cells(row) and len(cells(row)[0].select("a")) == 1
    ]


def texts(row):
    return [cell.text() for cell in spanned(row)]


def header_levels(table):
    return [texts(row) for row in table.own("tr") if row.parent.tag == "thead"]


def raw_labels(table, dotted=False):
    levels = header_levels(table)
    if len({len(level) for level in levels}) > 1:
        return None
    return deduplicate_labels(["_".join(parts) for parts in zip(*levels)], dotted)


def read_filled_table(table):
    """Return the visible column labels and data rows, with rowspan and colspan expanded."""
    rows = [
        r
        for r in table.own("tr")
        if not r.hidden() and (r.parent is table or not r.parent.hidden())
    ]
    rows.sort(key=lambda row: {"thead": 0, "tfoot": 2}.get(row.parent.tag, 1))
    visible = [[cell for cell in cells(row) if not cell.hidden()] for row in rows]
    text_by_pos = {}
    for y, row in enumerate(rows):
        for cell in visible[y]:
            x = next(x for x in range(10**6) if (y, x) not in text_by_pos)
            for span_y in range(y, min(y + span(cell, "rowspan"), len(rows))):
                for span_x in range(x, x + span(cell, "colspan")):
                    if rows[span_y].parent is row.parent:
                        text_by_pos.setdefault(
                            (span_y, span_x), normalize_whitespace(cell.shown())
                        )
    width = max((x + 1 for _, x in text_by_pos), default=0)
    grid = [
        [text_by_pos.get((y, x), "") for x in range(width)] for y in range(len(rows))
    ]
    depth = sum(row.parent.tag == "thead" for row in rows)
    if not depth:
        is_header_row = [
            {c.tag for c in v} == {"th"} and r.parent.tag != "tfoot"
            for r, v in zip(rows, visible)
        ]
        depth = [*is_header_row, False].index(False)

    def build_label(x):
        unnamed = [
            f"Unnamed: {x}" + (f"_level_{y}" if depth > 1 else "") for y in range(depth)
        ]
        return (
            "_".join(grid[y][x] or unnamed[y] for y in range(depth))
            if depth
            else str(x)
        )

    na_values = {"", "NA", "N/A", "NaN", "null", "None"}
    values = [
        [None if text in na_values else text for text in row] for row in grid[depth:]
    ]
    return deduplicate_labels(map(build_label, range(width)), dotted=True), values
