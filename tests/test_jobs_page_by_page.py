"""Compare HTML parsing jobs with a page-by-page reference implementation in plain Python."""

import pytest

from tests.support import expected_pages, expected_tables
from tests.support.compare import assert_rows
from tests.support.page_by_page import crawl_of
from tests.support.shapes import get_expected_columns
from yardbook.plans.crawl import manifest
from yardbook.plans.pages import combined, extraction, games, publishing, validation

SITE_JOBS = [
    *publishing.JOBS,
    *validation.JOBS,
    *games.JOBS,
    *combined.JOBS,
    manifest.page_offsets,
]


@pytest.mark.parametrize("job", SITE_JOBS)
def test_job_matches_reference_on_stored_pages(spark, data_dir, job):
    expected = list(getattr(expected_pages, job.__name__)(crawl_of(data_dir)))
    assert expected
    result_df = job(spark, data_dir).drop("detail")
    assert_rows(
        result_df,
        expected,
        [name for name in get_expected_columns(job) if name != "detail"],
    )


@pytest.mark.parametrize("job", extraction.JOBS)
def test_job_matches_reference_on_other_pages(spark, data_dir, job):
    expected = list(getattr(expected_tables, job.__name__)(data_dir))
    assert expected
    assert_rows(job(spark, data_dir), expected, get_expected_columns(job))
