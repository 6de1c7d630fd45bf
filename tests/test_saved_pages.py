"""Tests for saved-page directories, which may contain too many files to list on the driver."""

import pytest

from tests.support.compare import assert_rows
from yardbook.sources.html_files import read_html_files, read_listed_files
from yardbook.sources.plain_files import write_whole_files

# Synthetic pages: with a trailing newline, without one, and empty.
PAGES = {"1/a.html": "<p>é\r\n", "1/2/b.html": "<p>", "c [1].html": ""}


def list_html_input_files(df) -> list[str]:
    return [path for path in df.inputFiles() if path.endswith(".html")]


@pytest.mark.parametrize("is_mounted", [True, False])
def test_saved_pages_round_trip(spark, tmp_path, remote, is_mounted):
    folder = f"{tmp_path if is_mounted else remote}/crawl"
    (tmp_path / "outside.html").write_text("<p>")
    write_whole_files(
        spark.createDataFrame(PAGES.items(), "path string, text string"), folder
    )
    absent = ["gone.html", "../outside.html", "1", None]
    listing = spark.createDataFrame(zip([*PAGES, *absent]), "path string")
    df = read_listed_files(listing, folder)
    expected = [(*page, False) for page in PAGES.items()] + [
        (path, None, True) for path in absent
    ]
    assert_rows(df.select("path", "html", "is_absent"), expected)
    assert not (is_mounted and list_html_input_files(df))


def test_html_files_are_discovered_recursively_on_executors(spark, tmp_path, remote):
    names = [
        "2021/3/7_1.html",
        "a/b/c/d/2021/3/7_2.html",
        "_drafts/2021/3/7_3.html",
        "7_4.txt",
    ]
    for name in names:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("<p>é")
    (tmp_path / "2021/3/7_5.html").touch()
    for folder in (remote, str(tmp_path)):
        df = read_html_files(spark, folder)
        assert_rows(df.drop("path"), [(n, 7, 2021, 3, 5, "<p>é") for n in (1, 2)])
    assert not list_html_input_files(df)
