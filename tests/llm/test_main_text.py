"""Tests for wrapper induction on synthetic sites with known article text."""

import html
import re
from functools import cache
from itertools import product

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import create_table_df, prose, with_colliding_columns
from tests.support.compare import assert_rows
from yardbook.llm.main_text import extract_main_text, extract_site_articles
from yardbook.llm.page_tree import parse_page
from yardbook.llm.queries import page_texts
from yardbook.llm.wrapper import Wrapper, _Matching
from yardbook.operators.markup import TagCache

SITES = {
    "semantic": """<header><h1>The Site</h1></header><nav>{links}</nav><main><article>
        <header><h1>{title}</h1></header>{first}<aside>{advert}</aside>{rest}
        <form>Mail <input></form>
        </article><section id="comments"><h2>Comments</h2>{comments}</section></main>
        <footer>{advert}</footer>""",
    "named": """<body class="has-sidebar"><form><div class="page with-sidebar">
        <div class="cookie-notice">{advert}</div><div class="post"><h1>{title}</h1>
        <div class="postBody">{first}<div class="ad-slot">{advert}</div>{rest}</div></div>
        <div class="sidebar"><p>{advert}</div><div class="comments">{comments}</div>
        </div></form>""",
    "nameless": """<div>{links}</div><div><p>{legal}</p></div>
        <div><div><h1>{title}</h1>{first}{rest}
        <p>Subscribe for more stories like this.</p><div>Share this story</div><ul>{links}</ul>
        <div><h3>What readers say</h3>{comments}</div></div><div><p>{advert}</p></div></div>
        <div>{legal}</div>""",
    "obfuscated": """<div class="x1">{links}</div><div class="qa">{advert}</div><div class="zk">
        <div class="mw"><h1>{title}</h1>{first}{rest}</div><div class="rb">{comments}</div></div>
        <div class="tf">{legal}</div>""",
    "tables": """<table><tr><td colspan=2>The Site</td></tr><tr><td>{links}<td><h1>{title}</h1>
        {first}{rest}<td>{advert}</td><tr><td>{legal}</td></table>""",
    "sections": """<div>{links}</div><div><h1>{title}</h1><section>{first}</section>
        <section>{rest}</section></div><div>{legal}</div>""",
    "inline adverts": """<article><h1>{title}</h1><div class="k">By {name}, 3 May</div>{first}
        <div class="q">Advertisement: {advert} <a href="/x">More</a></div>{rest}
        <div class="r">{comments}</div></article>""",
    "comment list": """<div id="main"><div class="e"><h1>{title}</h1>{first}{rest}</div>
        <h3>Responses</h3><ol>{items}</ol></div>""",
}


def page(site: str, page_id: int) -> tuple[str, str]:
    """Return the HTML and expected article text for a synthetic page of the given site."""
    blocks = [prose((page_id, n), 25 + 7 * (n % 3)) for n in range(2 + page_id % 5)]
    linked = (
        re.sub(r" (\w+) ", r" <a href=x>\1</a>\n ", block, count=1) for block in blocks
    )
    paragraphs = [f"<p>{block}" for block in linked]
    comments = [
        f"<b>{prose((page_id, 'who', n), 2)}</b><p>{prose((page_id, 'says', n), 20)}</p>"
        for n in range(page_id * 3 % 7)
    ]
    parts = {
        "title": prose((page_id, "title"), 5),
        "name": prose((page_id, "name"), 2),
        "first": f"{paragraphs[0]}</p>",
        "rest": "".join(paragraphs[1:]) + "</p>",
        "links": "".join(
            f"<li><a href=/>{prose((page_id, 'link', n), 3)}</a>" for n in range(6)
        ),
        "advert": prose((page_id, "advert"), 15),
        "comments": "".join(f"<div>{comment}</div>" for comment in comments),
        "items": "".join(f"<li>{comment}</li>" for comment in comments),
        "legal": prose("legal", 400),
    }
    return SITES[site].format(**parts), "\n".join([parts["title"], *blocks])


@pytest.mark.parametrize("site", SITES)
def test_extracts_article_without_boilerplate(site):
    htmls, articles = zip(*(page(site, page_id) for page_id in range(10)))
    assert extract_site_articles(list(htmls)) == list(articles)


@pytest.mark.parametrize("site", ["semantic", "named"])
def test_single_page_extraction_uses_markup_hints(site):
    for markup, article in (page(site, page_id) for page_id in range(5)):
        assert extract_site_articles([markup]) == [article]


def test_detecting_prose_like_boilerplate_requires_page_alignment():
    htmls, articles = zip(*(page("tables", page_id) for page_id in range(2)))
    assert prose("legal", 400) in extract_site_articles([htmls[0]])[0]
    assert extract_site_articles(list(htmls)) == list(articles)


def test_duplicate_articles_are_not_treated_as_boilerplate():
    markup, article = page("semantic", 1)
    duplicates = [markup.replace("<footer>", f"<footer>visit {n}") for n in range(5)]
    other_markup, other_article = page("semantic", 2)
    assert extract_site_articles([*duplicates, other_markup]) == [
        *[article] * 5,
        other_article,
    ]


def test_decodes_entities_and_normalizes_only_whitespace():
    markup = """<title>t</title><article>
        <p> a&nbsp;&amp;\n<b>b</b>c &#x1F600;<script>"<p>x"</script>
        <!-- y --><p hidden>z<p>d<br>e<ul><li>f<li>f</ul><table><tr><td>g</td><td>h</td></table>i"""
    assert extract_site_articles([markup]) == ["a & bc 😀\nd\ne\nf\nf\ng\nh\ni"]


def test_preserves_all_lines_of_very_deep_and_wide_pages():
    deep = "<article>" + "".join(f"<div>deep {n}" for n in range(1500))
    wide = "<article>" + "".join(f"<div>wide {n}</div>" for n in range(3000))
    page_lines = [
        text.split("\n")
        for text in extract_site_articles([deep, wide, wide.replace("wide", "also")])
    ]
    assert [len(lines) for lines in page_lines] == [1500, 3000, 3000]


@pytest.mark.parametrize("wrapper", ["<div>", "<div class=row><div class=column>"])
@pytest.mark.parametrize("site", SITES)
def test_deeply_nested_wrapper_divs_do_not_affect_extraction(site, wrapper):
    htmls, articles = zip(*(page(site, page_id) for page_id in range(10)))
    assert extract_site_articles([wrapper * 500 + markup for markup in htmls]) == list(
        articles
    )


@pytest.mark.parametrize("style, copies", [(" class=t", 2), ("", 4)])
def test_near_duplicate_articles_are_not_treated_as_boilerplate(style, copies):
    shared = [prose(("shared", n), 30) for n in range(6)]
    articles = [
        ["Revised", *shared[:3], prose(n, 30), *shared[3:]] for n in range(copies)
    ]
    articles.append([prose(("other", n), 30) for n in range(4)])
    htmls = [
        f"<nav>Home</nav><article><h1>{title}</h1>{''.join(f'<p{style}>{p}' for p in paragraphs)}"
        for title, *paragraphs in articles
    ]
    assert extract_site_articles(htmls) == list(map("\n".join, articles))


@pytest.mark.parametrize("length", [60, 500])
def test_detects_boilerplate_after_many_styled_paragraphs(length):
    htmls, articles = [], []
    for page_id, num_paragraphs in enumerate([10] * 5 + [length]):
        title, *blocks = (prose((page_id, n), 30) for n in range(num_paragraphs + 1))
        body = "".join(f"<p class=t>{block}</p>" for block in blocks)
        htmls.append(
            f"<article><h1>{title}</h1>{body}<div>Share this story</div></article>"
        )
        articles.append("\n".join([title, *blocks]))
    assert extract_site_articles(htmls) == articles


def test_vectorized_and_loop_based_matching_agree(monkeypatch):
    trees = [
        parse_page(page(site, n)[0], TagCache()) for site in SITES for n in range(4)
    ]

    def get_slot_ids(array_threshold: float) -> list[int]:
        monkeypatch.setattr("yardbook.llm.wrapper._ARRAY_PAIRS", array_threshold)
        wrapper, slot_ids = Wrapper(), {}
        for tree in trees:
            wrapper.add(tree, article=tree)
        return [
            slot_ids.setdefault(slot, len(slot_ids))
            for slot in wrapper.slot_of.values()
        ]

    assert get_slot_ids(1) == get_slot_ids(float("inf"))


def test_matching_weight_equals_recursive_reference():
    @cache
    def score_siblings(slots: tuple, nodes: tuple) -> float:
        if not (slots and nodes):
            return 0
        matched = score_trees(slots[0], nodes[0]) + score_siblings(slots[1:], nodes[1:])
        return max(
            matched, score_siblings(slots[1:], nodes), score_siblings(slots, nodes[1:])
        )

    def score_trees(left, right) -> float:
        name_score = (len(left.names & right.names) + 0.1) / (
            len(left.names | right.names) + 0.1
        )
        same_first_block = bool(left.blocks) and left.blocks[:1] == right.blocks[:1]
        child_score = score_siblings(tuple(left.children), tuple(right.children))
        return (
            (left.tag == right.tag) * name_score * (1 + same_first_block + child_score)
        )

    trees = [parse_page(page(site, n)[0], TagCache()) for site in SITES for n in (1, 2)]
    for left, right in product(trees, trees):
        wrapper = Wrapper()
        wrapper.add(left, article=None)
        assert _Matching().weight(wrapper.root, right) == pytest.approx(
            score_trees(left, right)
        )


def test_keeps_content_sections_with_boilerplate_like_ids():
    htmls, articles = [], []
    for page_id in range(5):
        parts = [prose((page_id, n), 30) for n in range(7)]
        sections = zip(
            ["related-work", "social-impact", "discussion", "sponsored"], parts[2:]
        )
        body = "".join(
            f"<section id={name}><p>{text}</section>" for name, text in sections
        )
        links = f"<section class=related><a href=x>{parts[6]}</a></section>"
        htmls.append(
            f"<article><h1>{parts[0]}</h1><p>{parts[1]}</p>{body}{links}</article>"
        )
        articles.append("\n".join(parts[:5]))
    assert extract_site_articles(htmls) == articles


def test_splits_large_host_and_returns_one_row_per_input_row(spark):
    samples = [page("nameless", page_id) for page_id in range(45)]
    rows = [
        (n, f"https://Big.example/{n}", markup) for n, (markup, _) in enumerate(samples)
    ]
    expected = [(*row[:2], article) for row, (_, article) in zip(rows, samples)]
    edge_cases = [
        (None, None, None),
        (50, "no url", ""),
        (51, "//a.example", "<nav>menu</nav>"),
    ]
    pages_df = with_colliding_columns(
        create_table_df(spark, "pages", rows + rows[:1] + edge_cases)
    )
    expected += expected[:1] + [(*row[:2], "") for row in edge_cases]
    assert_rows(extract_main_text(pages_df, cohort_pages=20), expected)
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_infers_template_from_all_pages_of_a_host(spark):
    samples, passage = [], prose("passage", 30)

    def add_page(
        host: str, page_id: int, extra_html: str = "", extra_lines: tuple[str, ...] = ()
    ) -> None:
        title = prose((page_id, "title"), 4)
        body = prose((page_id, "body"), 40)
        markup = f"<article><h1>{title}</h1><p>{body}</p>{extra_html}</article>"
        samples.append((host, markup, "\n".join([title, body, *extra_lines])))

    for n in range(200):
        add_page("stock", n, "<p>Subscribe for more stories.</p>" * (n % 5 > 0))
        add_page(
            "passage", n, *((f"<p>{passage}</p>", (passage,)) if n % 20 < 13 else ())
        )
        rare_ad = f"<div class=ad>{prose((n, 'advert'), 9)}</div>" * (n % 25 == 0)
        add_page("rotating", n, f"{rare_ad}<div>{prose(('notice', n % 50), 8)}</div>")
        add_page("copies", n % 50, f"<footer>visit {n}</footer>")
        # One outlier sidebar has more text than its cohort's articles, but less than the host's.
        story = [prose((n, "story", part), 30) for part in range(2)]
        sidebar = [prose((n, "side", part), 4 if n else 2_000) for part in range(2)]
        template = "<div class=one><p>{}<p>{}</div><div class=two><p>{}<p>{}</div>"
        samples.append(("outlier", template.format(*story, *sidebar), "\n".join(story)))
    samples += [(site, *page(site, n)) for site in SITES for n in range(40)]
    rows = [(n, f"//{host}/{n}", markup) for n, (host, markup, _) in enumerate(samples)]
    expected = [(*row[:2], article) for row, (*_, article) in zip(rows, samples)]
    assert_rows(
        extract_main_text(create_table_df(spark, "pages", rows), cohort_pages=10),
        expected,
    )


def test_sample_page_text_matches_article_element(spark, corpus_dir):
    expected = []
    for row in pq.read_table(f"{corpus_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        blocks = (
            re.sub("<[^>]*>", "", block) for block in re.split("<p>|</h1>", article)
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((row["page_id"], row["url"], text, len(text)))
    assert_rows(page_texts(spark, corpus_dir), expected)


def test_preserves_tables_and_nested_lists_in_article():
    markup = """<div class="layout sidebar-left"><div><h1>{0}</h1><p>{1}</p>
        <table><tr><th>Name<th>In stock<tr><td>{2}<td>yes</table>
        <ul><li>{3}<ul><li>{4}</ul><li>{5}<ul><li>{6}</ul></ul></div></div><footer>{legal}"""
    pages = [
        [prose((page_id, n), 30 if n == 1 else 2) for n in range(7)]
        for page_id in range(6)
    ]
    texts = extract_site_articles(
        [markup.format(*parts, legal=prose("legal", 400)) for parts in pages]
    )
    for text, parts in zip(texts, pages):
        assert text.split("\n") == [
            *parts[:2],
            "Name",
            "In stock",
            parts[2],
            "yes",
            *parts[3:],
        ]


ARTICLE_BODIES = {
    "a lead that always starts alike": (
        "<p class=lead>The {0}<p>{1}<p>{2}",
        "The {0}|{1}|{2}",
    ),
    "sections under recurring headings": (
        "<section><h2>Aims</h2><p>{0}<p>{1}</section><section><h2>Discussion</h2><p>{2}</section>",
        "Aims|{0}|{1}|Discussion|{2}",
    ),
    "a list under a recurring heading": (
        "<p>{0}<p>{1}</p><section><h2>Method</h2><ol><li>{2}<li>{3}</ol></section>",
        "{0}|{1}|Method|{2}|{3}",
    ),
    "recurring headings without sections": (
        "<p>{0}<h2>Ingredients</h2><ul><li>{3}</ul><h2>Method</h2><p>{1}<p>{2}<h2>More</h2>",
        "{0}|Ingredients|{3}|Method|{1}|{2}",
    ),
    "a section that is all template": (
        "<p>{0}<p>{1}</p><section><h2>About us</h2><p>We write stories.</section>",
        "{0}|{1}",
    ),
    "a paragraph that is mostly a link": (
        "<p class=t>{0}<p class=t><a href=x>{1}</a> {3}<p class=t>{2}<p class=u><a href=x>{3}</a>",
        "{0}|{1} {3}|{2}",
    ),
}
PAGE_TEMPLATES = {
    "marked": "<nav>Home</nav><article>{article}</article><div class=comments>{comments}</div>",
    "unmarked": "<div class=m>{article}</div><div class=z><h3>5 Comments</h3>{comments}</div>",
}


@pytest.mark.parametrize("frame", PAGE_TEMPLATES)
@pytest.mark.parametrize("body", ARTICLE_BODIES)
def test_extracts_full_article_despite_longer_anonymous_comments(body, frame):
    (markup, text), htmls, articles = ARTICLE_BODIES[body], [], []
    for page_id in range(8):
        title, *parts = (
            prose((page_id, n), size) for n, size in enumerate([4, 30, 30, 30, 3])
        )
        comments = "".join(
            f"<div><p>{prose((page_id, 'says', n), 80)}</div>" for n in range(5)
        )
        article = f"<h1>{title}</h1>{markup.format(*parts)}"
        htmls.append(PAGE_TEMPLATES[frame].format(article=article, comments=comments))
        articles.append("\n".join([title, *text.format(*parts).split("|")]))
    assert extract_site_articles(htmls) == articles
