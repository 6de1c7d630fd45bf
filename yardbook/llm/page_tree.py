"""Parse an HTML page into a tree of block elements, flattening inline markup to text."""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

from yardbook.operators.markup import Element, Page, Tag, TagCache

# From the HTML standard: elements that start a new line, and those that render no prose.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    section summary table td th tr ul""".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template textarea title video".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = frozenset("dd dt h2 h3 h4 h5 h6 li p pre".split())
_NAME_PART_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# An element whose subtree height exceeds this is a wrapper: normal pages do not nest this deeply.
_TREE_HEIGHT_THRESHOLD = 40


@dataclass(eq=False, slots=True)
class Node:
    """An element with ``children``, or a leaf with ``blocks`` of text.

    Consecutive plain paragraphs are merged into one untagged leaf, so articles of any length have
    the same structure. ``names`` holds the tokens of the element's class, id and role attributes.
    ``chars`` counts all characters and ``linked`` those inside links. ``headings`` holds the blocks
    that are headings, and ``titled`` is true if the text starts with a heading.
    """

    tag: str
    names: frozenset[str] = frozenset()
    children: list["Node"] = field(default_factory=list)
    blocks: list[str] = field(default_factory=list)
    chars: int = 0
    linked: int = 0
    titled: bool = False
    headings: set[str] = field(default_factory=set)
    height: int = 0

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += reversed(node.children)

    def lines(self) -> Iterator[str]:
        """Iterate over the text blocks of this node and its descendants."""
        return (block for node in self.walk() for block in node.blocks)

    def adopt(self, child: "Node") -> None:
        """Append a fully parsed child node, unless it has no text."""
        child.titled |= child.tag in _HEADING_TAGS
        if len(child.children) == 1 and child.children[0].tag == "":
            leaf = child.children.pop()
            child.blocks = leaf.blocks
            child.headings = (
                set(leaf.blocks) if child.tag in _HEADING_TAGS else leaf.headings
            )
            is_multi_block_item = child.tag == "li" and len(child.blocks) > 1
            if (
                child.tag in _PARAGRAPH_TAGS
                and not child.names
                and not is_multi_block_item
            ):
                child.tag = ""
        if not child.chars:
            return
        self.titled |= child.titled and not self.children
        self.height, nodes_to_update = max(self.height, child.height + 1), [self]
        if child.tag == "" and self.children and self.children[-1].tag == "":
            self.children[-1].blocks += child.blocks
            self.children[-1].headings |= child.headings
            nodes_to_update.append(self.children[-1])
        else:
            self.children.append(child)
        for node in nodes_to_update:
            node.chars += child.chars
            node.linked += child.linked


def parse_page(html: str, tag_cache: TagCache) -> Node:
    """Parse a page into a tree of its visible text.

    Tree alignment is recursive, so very deep trees are flattened first. A wrapper is merged into
    its parent if it has the same tag and names as an enclosing wrapper, or is nested inside
    ``_TREE_HEIGHT_THRESHOLD`` distinct wrappers. All other nodes keep their tag and names, at any
    depth.
    """
    page = Page(html, tag_cache)
    first_pass = _PageTreeBuilder(page, wrappers=set())
    return (
        _PageTreeBuilder(page, first_pass.tall).root
        if first_pass.tall
        else first_pass.root
    )


class _PageTreeBuilder:
    """Reads a page's text in order and appends each line to the innermost open block.

    ``tall`` collects the indices of the elements detected as wrappers.
    """

    def __init__(self, page: Page, wrappers: set[int]):
        self.texts, self.read_to = page.texts, 0
        self.wrappers = wrappers
        self.tall = set()
        self.root = Node("html")
        # Stack of open blocks: (element, node, signatures of the retained enclosing wrappers).
        self.open = [(page.elements[0], self.root, frozenset())]
        self.line: list[str] = []
        self.linked = self.link_end = 0
        index = 1
        while index < len(page.elements):
            element = page.elements[index]
            self._close_before(index)
            self._read(element.start)
            if (
                element.tag.name in _IGNORED_TAGS
                or element.tag.hidden
                or "hidden" in element.tag.attrs
            ):
                self.read_to, index = element.end, element.stop
            else:
                self._enter(element)
                index += 1
        self._close_before(index)
        self._read(len(self.texts))
        self._end_line()

    def _close_before(self, index: int) -> None:
        while len(self.open) > 1 and self.open[-1][0].stop <= index:
            self._read(self.open[-1][0].end)
            self._end_line()
            (element, node, _), parent = self.open.pop(), self.open[-1][1]
            if node is not parent:
                parent.adopt(node)
            if node.height > _TREE_HEIGHT_THRESHOLD:
                self.tall.add(element.number)

    def _enter(self, element: Element) -> None:
        name, (enclosing, parent, signatures) = element.tag.name, self.open[-1]
        if name in _BLOCK_TAGS or name in ("br", "hr"):
            self._end_line()
        if element.is_run:
            self.read_to = element.end
            for cell in self.texts[element.start : element.end]:
                self.open.append((element, _tag_to_node(element.tag), signatures))
                self.line.append(cell)
                self._end_line()
                parent.adopt(self.open.pop()[1])
        elif name in _BLOCK_TAGS:
            node = _tag_to_node(element.tag)
            is_only_child = (element.number, element.stop) == (
                enclosing.number + 1,
                enclosing.stop,
            )
            is_wrapper = element.number in self.wrappers
            is_duplicate = (name, node.names) in signatures
            if is_duplicate and (
                is_wrapper or is_only_child and enclosing.number in self.wrappers
            ):
                self.wrappers.add(element.number)
                node = parent
            elif is_wrapper and len(signatures) < _TREE_HEIGHT_THRESHOLD:
                signatures |= {(name, node.names)}
            elif is_wrapper:
                node = parent
            self.open.append((element, node, signatures))
        elif name == "a" and "href" in element.tag.attrs:
            self.link_end = element.end

    def _read(self, end: int) -> None:
        if end > self.read_to:
            self.line += self.texts[self.read_to : end]
            if self.link_end > self.read_to:
                link_texts = self.texts[self.read_to : min(end, self.link_end)]
                self.linked += len("".join(link_texts).strip())
            self.read_to = end

    def _end_line(self) -> None:
        if text := " ".join("".join(self.line).split()):
            link_chars = min(self.linked, len(text))
            self.open[-1][1].adopt(
                Node("", blocks=[text], chars=len(text), linked=link_chars)
            )
        self.line, self.linked = [], 0


def _tag_to_node(tag: Tag) -> Node:
    attr_text = " ".join(
        tag.attrs.get(attribute, "") for attribute in ("class", "id", "role")
    )
    return Node(
        tag.name, frozenset(map(str.lower, _NAME_PART_PATTERN.findall(attr_text)))
    )
