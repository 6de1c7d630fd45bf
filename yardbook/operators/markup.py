"""Parse possibly malformed HTML into an element tree.

This is the only per-page step that Spark's built-in functions cannot do. Labeling, validation,
casting and everything else are Spark expressions over the parser's output.
"""

import re
from html import unescape

_TAG_TAIL_PATTERN = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"|'[^']*+'|)[^>=]*+)*+(?:>|\Z)"""
# Most of a page consists of text-only cells with the same start tag. Matching such a run as a
# single token makes this several times faster than the standard library's tokenizer.
_TOKEN_PATTERN = re.compile(
    rf"""(<(?: ((t[dh])(?=[\s>]){_TAG_TAIL_PATTERN}) [^<]*+</\3> (?:<\2[^<]*+</\3>)*+
             | (?i: script(?=[\s/>]).*?(?:</script(?=[\s/>])[^>]*+>|\Z) )
             | (?i: style(?=[\s/>]).*?(?:</style(?=[\s/>])[^>]*+>|\Z) )
             | /?[a-zA-Z]{_TAG_TAIL_PATTERN}
             | !--.*?(?:-->|\Z)
             | [!?][^>]*+>? ))""",
    re.DOTALL | re.VERBOSE | re.ASCII,
)
_TAG_PATTERN = re.compile(
    r"<(/?)(?!(?:script|style)[\s/>])([a-z][^\s/>]*)(.*)>", re.IGNORECASE | re.DOTALL
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
# In a URL, ``&copy=1`` is a query parameter, not a copyright sign.
_ATTRIBUTE_ENTITY_PATTERN = re.compile(
    r"&#\w+;?|&\w+;|&(?:amp|lt|gt|quot|nbsp)(?![\w=])"
)
# Python's int() rejects strings with thousands of digits. Truncating them is safe: the span still
# exceeds any table, and the entity any code point. The span cap is far above any column number,
# yet low enough that the sum of all spans on a page fits in a bigint.
_MAX_SPAN = 2**35
_SPAN_PATTERN = re.compile(r"\s*0*([1-9][0-9]{0,17})[0-9]*\s*")
_LONG_ENTITY_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# From the HTML standard: void elements, the nesting of table parts, and start tags that
# implicitly close an open element whose end tag was omitted.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_TABLE_CONTAINER_DEPTH = dict(table=0, thead=1, tbody=1, tfoot=1, tr=2)
_TABLE_PART_DEPTH = dict(
    caption=1, colgroup=1, thead=1, tbody=1, tfoot=1, tr=2, th=3, td=3
)
_BLOCK_TAGS = """address article aside blockquote details div dl fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul""".split()
_IMPLIED_END_TAGS = {block: {"p"} for block in _BLOCK_TAGS} | {
    "li": {"li", "p"},
    "dt": {"dt", "dd", "p"},
    "dd": {"dt", "dd", "p"},
    "option": {"option"},
    "optgroup": {"option", "optgroup"},
    "body": {"head"},
}
_CONTAINER_TAGS = {"table", "ul", "ol", "dl", "menu", "select"}


class Tag:
    """A start or end tag. Comments, scripts, styles and declarations have an empty ``name``."""

    def __init__(self, source: str):
        slash, name, attr_text = (
            match.groups() if (match := _TAG_PATTERN.match(source)) else ("", "", "")
        )
        attrs: dict[str, str] = {}
        for key, double_quoted, single_quoted, unquoted in _ATTRIBUTE_PATTERN.findall(
            attr_text
        ):
            value = double_quoted or single_quoted or unquoted
            if "&" in value:
                value = _ATTRIBUTE_ENTITY_PATTERN.sub(
                    lambda entity: _decode_entities(entity[0]), value
                )
            attrs.setdefault(key.lower(), value)
        self.name = name.lower()
        self.closing = bool(slash)
        self.attrs = attrs
        self.colspan = _parse_span(attrs["colspan"]) if "colspan" in attrs else 1
        self.rowspan = _parse_span(attrs["rowspan"]) if "rowspan" in attrs else 1
        self.hidden = "style" in attrs and "display:none" in "".join(
            attrs["style"].lower().split()
        )


def _decode_entities(text: str) -> str:
    return unescape(_LONG_ENTITY_PATTERN.sub(r"&#\1", text) if "&#" in text else text)


def _split_cell_run(source: str, start_tag: str) -> list[str]:
    end_tag_pos = source.rindex("<")
    cells = source[len(start_tag) : end_tag_pos].split(source[end_tag_pos:] + start_tag)
    return [_decode_entities(cell) for cell in cells] if "&" in source else cells


def _parse_span(value: str) -> int:
    return (
        min(int(match[1]), _MAX_SPAN)
        if (match := _SPAN_PATTERN.fullmatch(value))
        else 1
    )


class TagCache(dict):
    """Caches parsed tags by source text, since a site's pages reuse the same few tags."""

    def __missing__(self, source: str) -> Tag:
        tag = self[source] = Tag(source)
        return tag


class Element:
    """A node with descendants ``page.elements[number + 1:stop]`` and text ``page.texts[start:end]``.

    A run of cells with the same start tag is stored as one element, with one text fragment per cell.
    """

    __slots__ = ("tag", "number", "stop", "start", "end", "is_run")

    def __init__(self, tag: Tag, number: int, start: int, cells: int = 0):
        self.tag = tag
        self.number = number
        self.stop = number + 1
        self.start = start
        self.end = start + cells
        self.is_run = cells > 0

    def apart(self) -> list[tuple[int, int]]:
        """Return the element's ``(start, end)`` text range, or one range per cell for a run."""
        if self.is_run:
            return [(offset, offset + 1) for offset in range(self.start, self.end)]
        return [(self.start, self.end)]


class Page:
    """A page's elements and text fragments, in document order.

    The first element is the document root.
    """

    def __init__(self, html: str, tag_cache: TagCache):
        # The split alternates between text and each token's three capture groups.
        parts = _TOKEN_PATTERN.split(html)
        self.texts = texts = []
        self.elements = elements = [Element(tag_cache[""], 0, 0)]
        self._open = open_elements = elements.copy()
        self._shown: dict[int, tuple[int, int]] = {}
        for text, source, repeated_tag in zip(parts[::4], parts[1::4], parts[2::4]):
            if text:
                texts.append(_decode_entities(text) if "&" in text else text)
            offset = len(texts)
            run_start_tag = repeated_tag and f"<{repeated_tag}"
            tag = tag_cache[run_start_tag or source]
            name, innermost = tag.name, open_elements[-1]
            if tag.closing and name == innermost.tag.name:
                innermost.end, innermost.stop = offset, len(elements)
                open_elements.pop()
            elif tag.closing:
                self._end_named(name, offset)
            elif name:
                if run_start_tag:
                    texts += _split_cell_run(source, run_start_tag)
                if name in _TABLE_PART_DEPTH:
                    has_valid_parent = (
                        _TABLE_CONTAINER_DEPTH.get(innermost.tag.name)
                        == _TABLE_PART_DEPTH[name] - 1
                    )
                    if not (
                        has_valid_parent
                        or self._make_room(_TABLE_PART_DEPTH[name], offset, tag_cache)
                    ):
                        continue
                elif name in _IMPLIED_END_TAGS:
                    self._end_implied(_IMPLIED_END_TAGS[name], offset)
                elements.append(
                    Element(tag, len(elements), offset, len(texts) - offset)
                )
                if not run_start_tag and name not in _VOID_TAGS:
                    open_elements.append(elements[-1])
        texts.append(_decode_entities(parts[-1]))
        self._end_from(0, len(texts))

    def _make_room(self, depth: int, offset: int, tag_cache: TagCache) -> bool:
        """Insert the tags omitted before a table part. Return False if no table is open."""
        for ancestor in reversed(self._open):
            ancestor_depth = _TABLE_CONTAINER_DEPTH.get(ancestor.tag.name, depth)
            if ancestor_depth < depth:
                self._end_from(ancestor.number + 1, offset)
                for omitted_tag in ("<tbody>", "<tr>")[ancestor_depth : depth - 1]:
                    self.elements.append(
                        Element(tag_cache[omitted_tag], len(self.elements), offset)
                    )
                    self._open.append(self.elements[-1])
                return True
        return False

    def _end_from(self, index: int, offset: int) -> None:
        while self._open and self._open[-1].number >= index:
            element = self._open.pop()
            element.end, element.stop = offset, len(self.elements)

    def _end_named(self, tag_name: str, offset: int) -> None:
        for element in reversed(self._open):
            if element.tag.name == tag_name:
                self._end_from(element.number, offset)
                return
            if element.tag.name == "table":
                return

    def _end_implied(self, tag_names: set[str], offset: int) -> None:
        for element in self._open[::-1]:
            if element.tag.name in _CONTAINER_TAGS:
                return
            if element.tag.name in tag_names:
                self._end_from(element.number, offset)

    def descendants(self, element: Element) -> list[Element]:
        return self.elements[element.number + 1 : element.stop]

    def children(self, element: Element, *tag_names: str) -> list[Element]:
        """Return the direct children with any of the given tag names."""
        matches, index = [], element.number + 1
        while index < element.stop:
            child = self.elements[index]
            if child.tag.name in tag_names:
                matches.append(child)
            index = child.stop
        return matches

    def shown(self, element: Element) -> tuple[int, int]:
        """Return the range of an element's visible text, with line breaks replaced by spaces."""
        if element.number not in self._shown:
            descendants = self.descendants(element)
            if not any(
                node.tag.hidden or node.tag.name == "br" for node in descendants
            ):
                self._shown |= {
                    node.number: (node.start, node.end) for node in descendants
                }
                return element.start, element.end
            self._append_shown(element)
        return self._shown[element.number]

    def _append_shown(self, root: Element) -> None:
        """Append visible fragments to ``texts`` once, for ``root`` and its visible descendants."""
        texts = self.texts
        offset = root.start
        index = root.number
        stack = []
        while stack or index == root.number:
            if stack and stack[-1][0].stop <= index:
                element, start = stack.pop()
                texts += texts[offset : element.end]
                self._shown[element.number], offset = (start, len(texts)), element.end
                continue
            element = self.elements[index]
            texts += texts[offset : element.start]
            if element.tag.hidden:
                offset, index = element.end, element.stop
            else:
                stack.append((element, len(texts)))
                texts += [" "] if element.tag.name == "br" else []
                offset, index = element.start, index + 1
