"""Wrapper induction: infer a site's template by aligning the DOM trees of its pages.

Each page is aligned to a tree of slots using simple tree matching (Yang, "Identifying syntactic
differences between two programs", 1991), and unmatched nodes are added as new slots. Comparing a
slot's values across pages then shows whether it is constant or variable.
"""

from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import islice, pairwise

import numpy as np

from yardbook.llm.page_tree import Node
from yardbook.llm.ragged import counts_to_offsets, get_parent_indices

# Number of sibling pairs at which vectorized matching outperforms loops. Results are identical.
_ARRAY_PAIRS = 400
CONSTANT_SHARE = 0.5
BOILERPLATE_SHARE = 0.75
BOILERPLATE_MIN_VALUES = 4
FIELD_MIN_VALUES = 3
_FIELD_CHARS = 100
_SIGNATURE_CHARS = 50


@dataclass(eq=False)
class Slot:
    """A position in the template tree, with the aligned node from each article."""

    tag: str
    names: frozenset[str]
    children: list["Slot"] = field(default_factory=list)
    nodes: dict[object, Node] = field(default_factory=dict)

    def walk(self) -> Iterator["Slot"]:
        """Yield this slot and its descendants in document order."""
        yield self
        for child in self.children:
            yield from child.walk()

    def varying_blocks(self, node: Node) -> list[str]:
        """Return a leaf's text blocks without boilerplate. Call only after adding all pages."""
        if tuple(node.blocks) in self._constants:
            return []
        return [block for block in node.blocks if block not in self._stock_blocks]

    @cached_property
    def is_field(self) -> bool:
        """Whether this slot is one line that always starts with the same word, such as a byline."""
        prefixes = {
            get_field_prefix(node) for node in self.nodes.values() if node.blocks
        }
        has_enough_values = len(self._values) >= FIELD_MIN_VALUES
        return has_enough_values and len(prefixes) == 1 and None not in prefixes

    @cached_property
    def is_thread(self) -> bool:
        """Whether this looks like a comment thread: only signed entries, with several on some page."""
        entries_by_page = [get_entries(node) for node in self.nodes.values()]
        has_multiple_entries = any(len(entries) > 1 for entries in entries_by_page)
        return has_multiple_entries and all(
            is_signed(entry) for entries in entries_by_page for entry in entries
        )

    @cached_property
    def _values(self) -> Counter:
        return Counter(
            tuple(node.blocks) for node in self.nodes.values() if node.blocks
        )

    @cached_property
    def _constants(self) -> set[tuple[str, ...]]:
        """The recurring values, if together they cover most articles. A notice may have variants."""
        recurring = {value: count for value, count in self._values.items() if count > 1}
        is_constant = sum(recurring.values()) > CONSTANT_SHARE * self._values.total()
        return set(recurring) if is_constant else set()

    @cached_property
    def _stock_blocks(self) -> set[str]:
        """Boilerplate paragraphs that appear in nearly every value of a variable slot."""
        min_count = max(BOILERPLATE_MIN_VALUES, BOILERPLATE_SHARE * len(self._values))
        block_counts = Counter(block for value in self._values for block in set(value))
        return {block for block, count in block_counts.items() if count >= min_count}


class Wrapper:
    """A template induced from one site's pages. ``slot_of`` maps each page node to its slot."""

    def __init__(self):
        self.root = Slot("html", frozenset())
        self.slot_of: dict[Node, Slot] = {}

    def add(self, page: Node, article: object) -> None:
        """Align a page and merge it into the template.

        Pages with the same ``article`` count once, so duplicates are not mistaken for boilerplate.
        """
        self._merge(self.root, page, article, _Matching())

    def _merge(
        self, slot: Slot, node: Node, article: object, matching: "_Matching"
    ) -> None:
        self.slot_of[node] = slot
        slot.nodes.setdefault(article, node)
        if not node.children:
            return
        matches = dict(matching.pairs(slot, node))
        merged = []
        next_slot_index = 0
        for child_index, child in enumerate(node.children):
            if child_index in matches:
                merged += slot.children[next_slot_index : matches[child_index] + 1]
                next_slot_index = matches[child_index] + 1
            else:
                merged.append(Slot(child.tag, child.names))
            self._merge(merged[-1], child, article, matching)
        slot.children = merged + slot.children[next_slot_index:]


class _Matching:
    """Simple tree matching: the maximum-weight mapping that preserves parents and sibling order.

    Nodes match if their tags are equal, and are weighted by the similarity of their names.
    """

    def __init__(self):
        self._weights: dict[tuple[Slot, Node], float] = {}

    def weight(self, slot: Slot, node: Node) -> float:
        if slot.tag != node.tag:
            return 0
        if (slot, node) not in self._weights:
            children_weight = 0
            if node.children:
                for row in self._rows(slot, node):
                    children_weight = row[-1]
            same_first_block = (
                bool(node.blocks) and _get_first_block(slot) == node.blocks[0]
            )
            self._weights[slot, node] = _compute_name_similarity(slot, node.names) * (
                1 + same_first_block + children_weight
            )
        return self._weights[slot, node]

    def pairs(self, slot: Slot, node: Node) -> Iterator[tuple[int, int]]:
        """Yield (node child index, slot child index) for each pair of matched children."""
        gain_masks = [
            _compute_gain_masks(prev_row, row)
            for prev_row, row in pairwise(self._rows(slot, node))
        ]
        i = len(slot.children) - 1
        j = len(node.children) - 1
        while i >= 0 and j >= 0:
            slot_mask, node_mask = gain_masks[i]
            if not slot_mask >> j & 1:
                i -= 1
            elif not node_mask >> j & 1:
                j -= 1
            else:
                yield j, i
                i, j = i - 1, j - 1

    def _rows(self, slot: Slot, node: Node) -> Iterator[Sequence[float]]:
        """Yield the rows of the dynamic programming (DP) table.

        Cell (i, j) is the best weight for the slot's first i children and the node's first j.
        """
        if len(slot.children) * len(node.children) >= _ARRAY_PAIRS:
            yield from _BatchMatching([node]).rows(slot)
            return
        row = [0.0] * (len(node.children) + 1)
        yield row
        for slot_child in slot.children:
            prev_row, row = row, [0.0]
            for j, node_child in enumerate(node.children):
                row.append(
                    max(
                        row[j],
                        prev_row[j + 1],
                        prev_row[j] + self.weight(slot_child, node_child),
                    )
                )
            yield row


class _BatchMatching:
    """Vectorized :class:`_Matching` weights and DP rows for one slot against many nodes."""

    def __init__(self, nodes: list[Node]):
        self.looks: dict[tuple[str, frozenset[str]], int] = {}
        self.look = np.array(
            [
                self.looks.setdefault((node.tag, node.names), len(self.looks))
                for node in nodes
            ]
        )
        self.starting_with = defaultdict(list)
        for node_index, node in enumerate(nodes):
            if node.blocks:
                self.starting_with[node.blocks[0]].append(node_index)
        # The nodes' DP rows are concatenated, each with a leading zero and then one cell per child.
        widths = np.array([len(node.children) + 1 for node in nodes])
        self.owner = get_parent_indices(widths)
        self.offsets = counts_to_offsets(widths)
        self.cells = np.delete(np.arange(len(self.owner)), self.offsets[:-1])
        children = [child for node in nodes for child in node.children]
        self.below = _BatchMatching(children) if children else None

    def weights(self, slot: Slot) -> np.ndarray:
        similarities = [
            _compute_name_similarity(slot, names) if tag == slot.tag else 0
            for tag, names in self.looks
        ]
        base_weights = np.ones(len(self.look))
        base_weights[self.starting_with.get(_get_first_block(slot), [])] = 2
        if slot.children and self.below and any(similarities):
            base_weights += deque(self.rows(slot), maxlen=1)[0][self.offsets[1:] - 1]
        return np.array(similarities)[self.look] * base_weights

    def rows(self, slot: Slot) -> Iterator[np.ndarray]:
        row = np.zeros(len(self.owner))
        yield row
        for slot_child in slot.children:
            # Complex numbers compare by real part first, so the running maximum resets per node.
            keyed_weights = self.owner.astype(complex)
            match_weights = row[self.cells - 1] + self.below.weights(slot_child)
            keyed_weights.imag[self.cells] = np.maximum(row[self.cells], match_weights)
            row = np.maximum.accumulate(keyed_weights).imag
            yield row


def _compute_gain_masks(
    prev_row: Sequence[float], row: Sequence[float]
) -> tuple[int, int]:
    """Return two bitmasks: cells greater than the cell above, and greater than the cell to the left."""
    if isinstance(row, np.ndarray):
        masks = np.packbits(
            [row[1:] > prev_row[1:], row[1:] > row[:-1]], axis=1, bitorder="little"
        )
        return tuple(int.from_bytes(mask.tobytes(), "little") for mask in masks)
    slot_mask = node_mask = 0
    for j, weight in enumerate(row[1:]):
        slot_mask |= (weight > prev_row[j + 1]) << j
        node_mask |= (weight > row[j]) << j
    return slot_mask, node_mask


def _compute_name_similarity(slot: Slot, names: frozenset[str]) -> float:
    return (len(slot.names & names) + 0.1) / (len(slot.names | names) + 0.1)


def _get_first_block(slot: Slot) -> str | None:
    """Return the first block of a slot's first node, used to break ties between similar siblings."""
    blocks = next(iter(slot.nodes.values())).blocks
    return blocks[0] if blocks else None


def get_field_prefix(leaf: Node) -> str | None:
    """Return the first word of a leaf if it is a candidate field, otherwise None.

    Paragraphs often share a first word by chance, so a long line must start with a label and colon.
    """
    if (
        leaf.tag in ("", "h1")
        or len(leaf.blocks) > 1
        or not _may_be_field(leaf.blocks[0])
    ):
        return None
    return leaf.blocks[0].partition(" ")[0]


def get_entries(node: Node) -> list[Node]:
    """Return a node's children, skipping its heading if it has one."""
    return node.children[node.titled :]


def _may_be_field(line: str) -> bool:
    return len(line) <= _FIELD_CHARS or any(
        word.endswith(":") for word in line.split(" ", 2)[:2]
    )


def is_signed(entry: Node) -> bool:
    """Check whether an entry has a short non-heading line, such as an author name, before more text."""
    first_line, *next_lines = islice(entry.lines(), 2)
    is_outline = entry.titled or any(
        child.tag in ("ol", "ul") for child in entry.children[:2]
    )
    is_container = entry.tag in ("article", "div", "li", "section")
    return (
        bool(next_lines)
        and len(first_line) <= _SIGNATURE_CHARS
        and is_container
        and not is_outline
    )
