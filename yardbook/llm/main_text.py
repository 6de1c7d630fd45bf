"""Extract the main text of web pages using per-host wrapper induction.

Constant nodes form the site template and varying slots hold content. Menus, ads and comments also
vary, so the article is taken from the slot with the most varying prose across the site's pages.
Boilerplate, link lists and template widgets inside that slot are removed.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import takewhile
from statistics import fmean

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardbook.llm.documents import text_or_empty
from yardbook.llm.host_template import (
    REPORT_SCHEMA,
    HostSlotStats,
    build_cohort_report,
    map_nodes_to_slots,
)
from yardbook.llm.host_template import aggregate_slot_stats
from yardbook.llm.page_tree import Node, parse_page
from yardbook.llm.wrapper import Slot, Wrapper
from yardbook.operators.joins import join_summary
from yardbook.operators.markup import TagCache
from yardbook.runtime import materialize_table

COHORT_PAGES = 40
_COHORT_KEYS = ("host", "cohort")
_HOST_PATTERN = r"^(?:[A-Za-z][\w+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:]*)"

# Tags and class, id or role tokens that conventionally mark the boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_COMMENT_NAMES = frozenset(
    "comment comments discussion replies reply responses".split()
)
_HEADER_NAMES = frozenset("banner header masthead".split())
_BOILERPLATE_NAMES = (_COMMENT_NAMES | _HEADER_NAMES).union(
    """ad ads advert advertisement alert breadcrumb breadcrumbs byline complementary consent
    contentinfo cookie cookies disclaimer footer login menu modal nav navbar navigation newsletter
    notice pager pagination popup promo related search share sidebar signup social sponsor sponsored
    subscribe toolbar widget""".split()
)
# Boilerplate tokens that are just as likely to name the topic of an article section.
_TOPIC_NAMES = frozenset(
    "consent discussion related responses search share social".split()
)
# Full headings that identify boilerplate when the markup does not.
_BOILERPLATE_HEADING_PATTERN = re.compile(
    r"[\W\d]*((readers?'? |user |recent )?(comments?|replies|responses)|leave a (comment|reply)"
    r"|advertisements?|sponsored( \w+)?|related (articles|links|posts|stories))[\W\d]*",
    re.IGNORECASE,
)
_QUALIFIERS = ("has", "no", "with")
_ARTICLE_TAGS = ("article", "main")
_FLOW_TAGS = frozenset("blockquote dl figure li ol ul".split())
_LINK_DENSITY_THRESHOLD = 0.5
_LABEL_CHARS = 80


def extract_main_text(pages: DataFrame, cohort_pages: int = COHORT_PAGES) -> DataFrame:
    """Return each page's ``page_id``, ``url`` and article ``text``, with one line per block.

    A host's pages are hash-partitioned into cohorts of about ``cohort_pages`` that are aligned
    independently, so a host of any size is distributed across the cluster. The template and the
    article slot are determined from all of the host's pages. A host with multiple cohorts is
    therefore parsed twice: once to collect statistics and once to extract the articles.

    Null HTML, or HTML without an article, produces empty text. Null URLs count as one host. A
    single-page host has no constant nodes, so extraction relies on its markup. Every input row,
    including duplicates, produces one output row, and other columns are ignored. Pages are never
    truncated. Ties between article candidates go to the node that ends first. Empty input returns
    no rows.
    """
    host = F.lower(F.regexp_extract(text_or_empty("url"), _HOST_PATTERN, 1)).alias(
        "host"
    )
    with_host = pages.select("page_id", "url", text_or_empty("html"), host)
    large_hosts = with_host.groupBy("host").agg(
        F.ceil(F.count("*") / cohort_pages).alias("cohorts")
    )
    large_hosts = materialize_table(large_hosts.filter(F.col("cohorts") > 1))
    cohort = F.pmod(
        F.xxhash64("page_id", "url", "html"), F.coalesce("cohorts", F.lit(1))
    )
    with_cohort = join_summary(with_host, large_hosts, ["host"], "left").withColumn(
        "cohort", cohort
    )
    large_host_pages = with_cohort.filter(F.col("cohorts") > 1).select(
        "host", "cohort", "html"
    )
    reports = large_host_pages.groupBy(*_COHORT_KEYS).applyInArrow(
        _build_cohort_report, REPORT_SCHEMA
    )
    slot_stats = materialize_table(
        aggregate_slot_stats(reports, outlines_at_once=cohort_pages)
    )
    cohorts = with_cohort.groupBy(*_COHORT_KEYS).cogroup(
        slot_stats.groupBy(*_COHORT_KEYS)
    )
    output_schema = with_host.select(
        "page_id", "url", F.col("url").alias("text")
    ).schema
    return cohorts.applyInArrow(_extract_cohort, output_schema)


def extract_site_articles(
    htmls: list[str], judged: pa.Table | None = None
) -> list[str]:
    """Induce a wrapper from pages of one site and use it to extract each page's article.

    If ``htmls`` is only a subset of the site, ``judged`` supplies the site-wide slot statistics.
    """
    wrapper, trees, _ = _align_pages(htmls)
    slot_of = map_nodes_to_slots(wrapper, judged) if judged else wrapper.slot_of
    layouts = {html: _Layout(tree, slot_of) for html, tree in trees.items()}
    if judged:
        mean_scores = {slot: slot.usual_prose for slot in slot_of.values()}
    else:
        mean_scores = {
            slot: fmean(scores)
            for slot, scores in _collect_content_scores_by_slot(
                layouts.values()
            ).items()
        }
    return [
        layouts[html].article(lambda node: mean_scores[slot_of[node]]) for html in htmls
    ]


def _collect_content_scores_by_slot(
    layouts: Iterable["_Layout"],
) -> dict[Slot, list[float]]:
    scores_by_slot = defaultdict(list)
    for layout in layouts:
        for node, score in layout.prose.items():
            scores_by_slot[layout.slot_of[node]].append(score)
    return scores_by_slot


def _align_pages(htmls: list[str]) -> tuple[Wrapper, dict[str, Node], dict[Node, str]]:
    """Return the wrapper, each page's tree and each tree's article, independent of page order."""
    tag_cache, wrapper = TagCache(), Wrapper()
    trees = {html: parse_page(html, tag_cache) for html in sorted(set(htmls))}
    articles = {tree: _extract_single_page_text(tree) for tree in trees.values()}
    for tree, article in articles.items():
        wrapper.add(tree, article)
    return wrapper, trees, articles


def _extract_single_page_text(page: Node) -> str:
    """Extract a preliminary article from the page alone, for use in duplicate detection."""
    wrapper = Wrapper()
    wrapper.add(page, article=None)
    layout = _Layout(page, wrapper.slot_of)
    return layout.article(layout.prose.get)


def _build_cohort_report(key: tuple[pa.Scalar, ...], pages: pa.Table) -> pa.Table:
    wrapper, _, articles = _align_pages(pages["html"].to_pylist())
    scores = _collect_content_scores_by_slot(
        _Layout(tree, wrapper.slot_of) for tree in articles
    )
    return build_cohort_report(
        *(part.as_py() for part in key), wrapper, articles, scores
    )


def _extract_cohort(pages: pa.Table, judged: pa.Table) -> pa.Table:
    texts = pa.array(
        extract_site_articles(pages["html"].to_pylist(), judged), pa.string()
    )
    return pages.select(["page_id", "url"]).append_column("text", texts)


class _Layout:
    """A page without its boilerplate, with a content score in ``prose`` for each remaining node.

    Scores are halved at each container as they propagate up the tree, so they peak at the node that
    directly contains the paragraphs.
    """

    def __init__(self, page: Node, slot_of: dict[Node, Slot | HostSlotStats]):
        self.page, self.slot_of = page, slot_of
        self.prose: dict[Node, float] = {}
        self.parent: dict[Node, Node] = {}
        self.shared_prose: set[Node] = set()
        self._weigh(page, in_article=False)

    def article(self, score_fn: Callable[[Node], float]) -> str:
        """Return the headline and the text around the node that ``score_fn`` ranks highest."""
        best_node = max(
            (node for node in self.prose if self.prose[node]),
            key=score_fn,
            default=None,
        )
        if best_node is None:
            return ""
        region = self._region(best_node)
        leaves = [node for root in region for node in root.walk() if node.blocks]
        self.shared_prose = self._shared_prose(leaves)
        content = dict(
            pair for node in region for pair in self._content(node, best_node)
        )
        return "\n".join(
            [*self._headline(list(content)), *_with_headings(leaves, content)]
        )

    def _varying(self, node: Node) -> list[str]:
        if node in self.shared_prose:
            return node.blocks
        return node.blocks and self.slot_of[node].varying_blocks(node)

    def _shared_prose(self, leaves: list[Node]) -> set[Node]:
        """Find passages that repeat because of near-duplicate pages rather than the template.

        They have the same class, id or role tokens as the varying prose, or make up most of the
        article.
        """
        paragraphs = [
            leaf for leaf in leaves if leaf.tag in ("", "p") and leaf in self.prose
        ]
        varying_chars = {
            leaf: sum(map(len, self._varying(leaf))) for leaf in paragraphs
        }
        styles = {leaf.names for leaf in paragraphs if varying_chars[leaf]}
        passages = [
            leaf for leaf in paragraphs if max(map(len, leaf.blocks)) > _LABEL_CHARS
        ]
        passages = [leaf for leaf in passages if leaf.names in styles or not styles]
        is_mostly_shared = 2 * sum(map(varying_chars.get, passages)) < sum(
            leaf.chars for leaf in passages
        )
        return {leaf for leaf in passages if is_mostly_shared or leaf.names}

    def _weigh(self, node: Node, in_article: bool) -> float:
        """Score a node and its descendants, and return the score to propagate to its parent."""
        score = sum(map(len, self._varying(node))) * (
            1.01 - node.linked / max(node.chars, 1)
        )
        in_article |= node.tag == "article"
        paragraphs = (child for child in node.children if child.tag == "p")
        prose_styles = {p.names for p in paragraphs if not self._is_furniture(p)}
        for child in node.children:
            # A paragraph styled like the surrounding prose is kept regardless of link density.
            is_prose = child.tag == "p" and child.names in prose_styles
            if (
                is_prose
                or not self._is_furniture(child)
                or in_article
                and _is_topic_section(child)
            ):
                self.parent[child] = node
                score += self._weigh(child, in_article)
        if self.slot_of[node].is_thread:
            score /= 8
        self.prose[node] = score * _get_markup_weight(node)
        is_paragraph = node.tag == "" or node.tag in _FLOW_TAGS or len(node.blocks) == 1
        return score if is_paragraph else score / 2

    def _is_furniture(self, node: Node) -> bool:
        if node.tag in ("", "h1"):
            return False
        has_boilerplate_name = (
            node.names & _BOILERPLATE_NAMES and node.names.isdisjoint(_QUALIFIERS)
        )
        if not (
            has_boilerplate_name
            or node.tag in _BOILERPLATE_TAGS
            or _has_boilerplate_heading(node)
        ):
            return _is_link_list(node)
        # A form or a class such as "sidebar-left" may also wrap the article itself.
        tags = {descendant.tag for descendant in node.walk()}
        if 2 * (node.chars - node.linked) > self.page.chars - self.page.linked:
            wraps_article = (
                "h1" in tags or "article" in tags and not node.names & _COMMENT_NAMES
            )
        else:
            wraps_article = "h1" in tags and not _HEADER_NAMES & {node.tag, *node.names}
        return not (wraps_article or "main" in tags)

    def _region(self, best_node: Node) -> list[Node]:
        """Expand ``best_node`` to its enclosing ``article``, or else to its matching siblings."""
        for node in self._ancestry(best_node):
            if node.tag == "article":
                return [node]
        if best_node.tag == "":
            best_node = self.parent[best_node]
        if best_node is self.page or not (
            best_node.names or best_node.tag == "section"
        ):
            return [best_node]
        siblings = self.parent[best_node].children
        return [
            s for s in siblings if (s.tag, s.names) == (best_node.tag, best_node.names)
        ]

    def _ancestry(self, node: Node | None) -> Iterator[Node]:
        while node:
            yield node
            node = self.parent.get(node)

    def _content(self, node: Node, best_node: Node) -> Iterator[tuple[Node, list[str]]]:
        """Yield ``(leaf, blocks)`` for each leaf in the subtree that belongs to the article."""
        is_off_path = node not in self._ancestry(best_node)
        if (
            node.tag == "h1"
            or node.tag == "table"
            and is_off_path
            and self.prose.get(node)
        ):
            # Headlines and data table values can legitimately repeat across pages.
            yield from ((leaf, leaf.blocks) for leaf in node.walk() if leaf.blocks)
        elif node in self.prose and not (is_off_path and self._is_widget(node)):
            if node.blocks:
                yield node, self._varying(node)
            for child in node.children:
                yield from self._content(child, best_node)

    def _is_widget(self, node: Node) -> bool:
        """Check if a node is a field, a thread, or a container starting with a template label."""
        slot = self.slot_of[node]
        if slot.is_field or slot.is_thread:
            return True
        if (
            not node.children
            or node.tag in _ARTICLE_TAGS
            or node.tag == "section"
            and node.titled
        ):
            return False
        first = _get_first_leaf(node)
        return (
            len(first.blocks[0]) <= _LABEL_CHARS
            and self._varying(first)[:1] != first.blocks[:1]
        )

    def _headline(self, leaves: list[Node]) -> list[str]:
        """Return the last varying ``h1`` before the article's leaves, unless they include one."""
        headline = []
        if leaves and all(leaf.tag != "h1" for leaf in leaves):
            for node in takewhile(lambda node: node is not leaves[0], self.page.walk()):
                if node.tag == "h1" and not node.linked:
                    headline = self._varying(node) or headline
        return headline


def _with_headings(leaves: list[Node], content: dict[Node, list[str]]) -> list[str]:
    """Return the leaves' ``content`` blocks, plus any recurring headings that introduce them."""
    lines, keep = [], False
    for leaf in reversed(leaves):
        selected = set(content.get(leaf, ()))
        for block in reversed(leaf.blocks):
            if (
                keep := block in selected
                or keep
                and leaf in content
                and block in leaf.headings
            ):
                lines.append(block)
    return lines[::-1]


def _is_topic_section(node: Node) -> bool:
    """Whether a section of prose merely has a name that furniture might, as in related-work."""
    is_section = node.tag == "section" or node.tag == "div" and node.titled
    if not is_section or node.names & (_BOILERPLATE_NAMES - _TOPIC_NAMES):
        return False
    has_passage = any(len(line) > _LABEL_CHARS for line in node.lines())
    return has_passage and not (_is_link_list(node) or _has_boilerplate_heading(node))


def _get_markup_weight(node: Node) -> float:
    """Return a score multiplier that boosts nodes whose markup indicates the article."""
    if node.tag == "article":
        return 2
    return 1.5 if any(child.tag == "h1" for child in node.children) else 1


def _get_first_leaf(node: Node) -> Node:
    return next(descendant for descendant in node.walk() if descendant.blocks)


def _has_boilerplate_heading(node: Node) -> bool:
    if not node.titled or node.tag in _ARTICLE_TAGS:
        return False
    return bool(_BOILERPLATE_HEADING_PATTERN.fullmatch(next(node.lines())))


def _is_link_list(node: Node) -> bool:
    """Check if a node is mostly links and contains no long passage with low link density."""
    if node.linked <= _LINK_DENSITY_THRESHOLD * node.chars or node.tag in _ARTICLE_TAGS:
        return False
    leaves = (descendant for descendant in node.walk() if descendant.blocks)
    return all(
        leaf.linked > _LINK_DENSITY_THRESHOLD * leaf.chars or leaf.chars <= _LABEL_CHARS
        for leaf in leaves
    )
