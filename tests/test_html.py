"""Tests for HTML parsing. All markup is synthetic, and much of it is deliberately malformed."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import dom, expected_tables
from tests.support.compare import assert_rows, collect_rows
from tests.support.inputs import other_pages
from tests.support.random_html import random_page
from tests.support.shapes import get_expected_columns
from yardbook.functions import readings
from yardbook.functions.spans import MAX_COLUMNS, expand_row
from yardbook.operators.html import Reading
from yardbook.operators.markup import Page, TagCache
from yardbook.plans.pages import extraction, long_spans
from yardbook.plans.pages.long_spans import explode_tables


def extract_texts(html: str, tag: str) -> list[str]:
    page = Page(html, TagCache())
    matches = [element for element in page.elements if element.tag.name == tag]
    return [
        "".join(page.texts[start:end])
        for element in matches
        for start, end in element.apart()
    ]


def parse_html_tables(frame, *html: str):
    pages_df = frame("other_pages", *other_pages(*html))
    return explode_tables(
        extraction.parse_tables(pages_df, Reading.RAW | Reading.FILLED)
    )


def expand_rows(rows):
    return F.transform(rows, lambda row: expand_row(row, F.lit(MAX_COLUMNS)))


@pytest.mark.parametrize(
    "html, tag, expected",
    [
        ("<TABLE><Tr><TD>a<td>b</TD><tr><td>c</table>d", "td", ["a", "b", "c"]),
        ("<table><td>a<table><td>b</table>c<td>d", "td", ["abc", "b", "d"]),
        ("<div><table><td>a</div>b</table>c</div>d", "div", ["abc"]),
        ("<table><caption>a<tr><td>b</table>", "caption", ["a"]),
        (
            "<table><td>a</td><TD>b</TD><td>&lt;td&gt;</td><td></td>",
            "td",
            ["a", "b", "<td>", ""],
        ),
        ("<div><td>outside a table</td></div>", "td", []),
        ("<p>a<p>b<div>c</div>", "p", ["a", "b"]),
        ("<ul><li>a<ul><li>b<li>c</ul><li>d</ul>", "li", ["abc", "b", "c", "d"]),
        ("<p>a<!-- <p>b --><script>'<p>c'</script><STYLE>p>d{}</STYLE>e", "p", ["ae"]),
        ("<p>a<!-- never closed <p>b", "p", ["a"]),
        (
            "<p>1 < 2 <img alt='a > b' title=\"<!--\"> & 3&#233;&nbsp;",
            "p",
            ["1 < 2  & 3é\xa0"],
        ),
        ("<p>a<br/>b</i><a href='cut off", "p", ["ab"]),
        ("<b>" * 5000 + "deep", "b", ["deep"] * 5000),
    ],
    ids=lambda value: str(value)[:30],
)
def test_element_boundaries_follow_html_closing_rules(html, tag, expected):
    assert extract_texts(html, tag) == expected


def test_attributes_are_decoded_and_first_duplicate_is_kept():
    tag = TagCache()[
        """<A HREF="?a=1&amp;b=2&copy=3" href=other Name = n hidden title='"x"'>"""
    ]
    assert tag.attrs == {
        "href": "?a=1&b=2&copy=3",
        "name": "n",
        "hidden": "",
        "title": '"x"',
    }


@pytest.mark.parametrize(
    "span, expected", [(" 7 ", 7), ("02", 2), ("0", 1), ("-2", 1), ("2.0", 1), ("", 1)]
)
def test_colspan_defaults_to_one_unless_positive_integer(span, expected):
    assert TagCache()[f'<td colspan="{span}">'].colspan == expected


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.randoms(use_true_random=True))
def test_nesting_matches_standard_parser(rng):
    html = random_page(rng)
    for tag in ("table", "tr", "td", "a"):
        assert extract_texts(html, tag) == [
            node.text() for node in dom.parse(html).select(tag)
        ]


@settings(max_examples=500, deadline=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(
            ["<", ">", "/", "td", "tr", "table", "<td>", "</td>", "=", '"', " ", "!--"]
        )
    )
)
def test_parser_handles_arbitrary_markup(tokens):
    page = Page("<table>" + "".join(tokens), TagCache())
    assert all(element.number < element.stop for element in page.elements)


def test_reads_table_in_raw_and_filled_modes(frame):
    html = """<table><tfoot><tr><td colspan=2>Total<td>1,234</tfoot>
        <thead><tr><th><th colspan=2>Passing<tr><th>Player<th>Yds<th>Yds</thead>
        <tr><td rowspan=9> Al<br>Able <td>N/A<td>5<span style="display: none">0</span></tr>
        <tr style="display:none"><td>x<td>y</tr>
        <tr><td>1.5</table>"""
    table, width = F.col("table"), F.lit(3)
    rows = readings.filled_rows(table, width)
    result_df = parse_html_tables(frame, html).select(
        readings.raw_header(table, width)["labels"].alias("raw_labels"),
        expand_rows(F.transform(readings.body_rows(table), readings.raw_row)).alias(
            "raw_rows"
        ),
        readings.filled_header(table, width)["labels"].alias("labels"),
        expand_rows(rows).alias("rows"),
        readings.infer_column_types(rows, width).alias("types"),
    )
    assert collect_rows(result_df) == [
        {
            "raw_labels": ["_Player", "Passing_Yds", "Passing_Yds2"],
            "raw_rows": [[" AlAble ", "N/A", "50"], ["x", "y"], ["1.5"]],
            "labels": ["Unnamed: 0_level_0_Player", "Passing_Yds", "Passing_Yds.1"],
            "rows": [
                ["Al Able", None, "5"],
                ["Al Able", "1.5", None],
                ["Total", "Total", "1,234"],
            ],
            "types": ["string", "string", "long"],
        }
    ]


def test_selectors_match_exact_class_names_without_duplicates(frame):
    html = """<div class="a b"><div class=b><table><tr><td class=x>1</td><td class=x>2</td>
        <td title="x y"><i>3</i></table></div></div><div class=b-locked><i>4</i></div>"""
    selectors = ["div.b td.x", "div.b i", '[title="x y"]', "DIV.a.b div.a"]
    elements_df = extraction.extract_elements(
        frame("other_pages", *other_pages(html)), selectors
    )
    assert_rows(
        elements_df.select("selector", "match_no", "match_count", "element_text"),
        [
            ("div.b td.x", 1, 2, "1"),
            ("div.b td.x", 2, 2, "2"),
            ("div.b i", 1, 1, "3"),
            ('[title="x y"]', 1, 1, "3"),
            ("DIV.a.b div.a", 0, 0, None),
        ],
    )


@pytest.mark.parametrize("job", extraction.JOBS)
def test_job_matches_reference_on_random_malformed_pages(spark, make_tables, job):
    rng = random.Random(7)
    pages = other_pages(
        None, "", "<table></table>", *(random_page(rng) for _ in range(300))
    )
    data_dir = make_tables(other_pages=pages)
    expected = list(getattr(expected_tables, job.__name__)(data_dir))
    assert expected
    assert_rows(job(spark, data_dir), expected, get_expected_columns(job))


def test_oversized_entity_does_not_corrupt_surrounding_text():
    html = f"<p>a&amp;b &#{'9' * 5000}; &#{'0' * 5000}65; &lt;</p>"
    assert extract_texts(html, "p") == ["a&b \ufffd A <"]


def test_supports_very_large_spans(frame):
    spans = [999_999, 1_000_000, "9" * 5000]
    rowspan_pages = [
        f"<table><tr><td rowspan={span}>a<td>b<tr><td>c</table>" for span in spans
    ]
    result_df = parse_html_tables(frame, *rowspan_pages).select(
        expand_rows(readings.filled_rows(F.col("table"), F.lit(9)))
    )
    assert_rows(result_df, [([["a", "b"], ["a", "c"]],)] * 3)

    colspan_page = "<table><thead><tr><th colspan=1000000>Yds<th>TD</thead></table>"
    labels = readings.raw_header(F.col("table"), F.lit(MAX_COLUMNS))["labels"]
    result_df = parse_html_tables(frame, colspan_page).select(F.slice(labels, -3, 3))
    assert_rows(result_df, [(["Yds999999", "Yds1000000", "TD"],)])


def test_header_reports_full_width_but_only_requested_labels(frame):
    html = "<table><thead><tr><th colspan=9999999999>a<th>b</thead></table>"
    readers = readings.raw_header, readings.filled_header
    headers_df = parse_html_tables(frame, html).select(
        F.inline(F.array(*(reader(F.col("table"), F.lit(2)) for reader in readers)))
    )
    assert_rows(headers_df, [(10**10, ["a", "a2"]), (10**10, ["a", "a.1"])])


@pytest.mark.parametrize("filler", ["", "<br>", "<i style='display:none'>x</i>"])
def test_parsed_size_grows_linearly_with_nesting_depth(frame, filler):
    def measure_parsed_bytes(depth: int) -> int:
        html = "".join(
            f"<table><tr><td>level {level}{filler}" for level in range(depth)
        )
        pages_df = frame("other_pages", *other_pages(html))
        parsed_df = extraction.parse_tables(pages_df, Reading.RAW | Reading.FILLED)
        return parsed_df.select("page").toArrow().nbytes

    assert measure_parsed_bytes(1600) < 4.1 * measure_parsed_bytes(400) < 1_500_000


@pytest.mark.parametrize("job", [extraction.extract_tables, extraction.typed_table])
def test_deeply_nested_tables_include_descendant_text(spark, make_tables, job):
    html = "".join(f"<table><tr><td>{level}," for level in range(400))
    cells_df = job(spark, make_tables(other_pages=other_pages(html))).select(
        "table_no", "cell_text"
    )
    expected_texts = [
        "".join(f"{inner}," for inner in range(level, 400)) for level in range(400)
    ]
    assert_rows(cells_df, enumerate(expected_texts, 1))


@pytest.mark.parametrize(
    "job, places",
    [
        (extraction.typed_table, long_spans.filled_places),
        (extraction.extract_tables, long_spans.raw_places),
    ],
)
def test_exploding_span_blocks_matches_reference_cells(frame, make_tables, job, places):
    rng = random.Random(8)
    duplicate_labels_page = (
        "<table><tr><th>Unnamed: 1<th><th colspan=2>a<tr><td>1</table>"
    )
    malformed_pages = (random_page(rng) for _ in range(200))
    pages = other_pages("<table><tr></table>", duplicate_labels_page, *malformed_pages)
    parsed_df = extraction.parse_tables(
        frame("other_pages", *pages), Reading.RAW | Reading.FILLED
    )
    expected = getattr(expected_tables, job.__name__)(make_tables(other_pages=pages))
    assert_rows(places(parsed_df), expected, get_expected_columns(job))


def test_large_span_expansion_is_distributed_across_partitions(frame, set_conf):
    set_conf({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k"})
    html = (
        "<table><tr><th colspan=4000>n<tr><td colspan=3999 rowspan=99>1<td>x"
        + "<tr>" * 99
    )
    cells_df = extraction.extract_typed_cells(frame("other_pages", *other_pages(html)))
    summary_df = cells_df.withColumn("task", F.spark_partition_id()).agg(
        F.count("*"),
        F.sum("cell_number"),
        F.count_if(F.col("column_type") == "string"),
        F.max_by("label", "col_no"),
        F.size(F.collect_set("task")) > 1,
    )
    assert_rows(summary_df, [(400_000, 3999.0 * 99, 100, "n.3999", True)])


@pytest.mark.parametrize("job", extraction.JOBS)
def test_column_index_overflow_does_not_fail_job(spark, make_tables, job):
    valid_page = "<table id=standings><tr><th>a<tr><td><a>1</a></table>"
    valid_page += "<table><thead><tr><th>_Player</thead><tr><td><a>Al</a></table>"
    overflow_page = f"<table><thead><tr><th colspan={10**30}>a</thead><td colspan=9999999999>b</table>"
    actual = collect_rows(
        job(spark, make_tables(other_pages=other_pages(valid_page, overflow_page)))
    )
    baseline = collect_rows(
        job(spark, make_tables(other_pages=other_pages(valid_page)))
    )
    assert baseline and all(row in actual for row in baseline)
    assert all(row.get("col_no") is None for row in actual if row not in baseline)
