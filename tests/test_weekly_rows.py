"""Tests that a site's rows are computed from its pages only once, regardless of row count."""

from dataclasses import replace

from tests.support.inputs import make_request
from tests.support.markup import make_kicker_page
from yardbook.plans.pages.publishing import bypos_job, publish_requested_weeks


def test_range_partitioned_rows_are_computed_once(
    spark, frame, layouts, tmp_path, split_groups
):
    job = bypos_job(layouts)
    rows_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(len(batch))
            yield batch

    def build_weekly_rows(validated):
        df = job.weekly_rows(validated)
        return df.mapInArrow(count_rows, df.schema)

    fetches = frame(
        "stored_pages", make_kicker_page(*(f"Kicker {n}" for n in range(30)))
    )
    jobs = [replace(job, weekly_rows=build_weekly_rows)]
    report = publish_requested_weeks(
        frame("scrape_runs", make_request("bypos")), fetches, jobs, str(tmp_path)
    )
    assert report.first()["row_count"] == rows_computed.value == 30
