"""Test that exports do not need a separate task or driver request for each league week."""

import uuid

from tests.support.inputs import make_box_row
from tests.support.markup import make_kicker_page
from yardbook.plans.pages.named_files import export_weeks
from yardbook.plans.pages.publishing import bypos_job
from yardbook.plans.results.records import box_csv_export

LEAGUES = range(1, 151)


def measure_max_stage_tasks(spark, action) -> tuple[object, int]:
    """Run an action and return its result and the maximum task count across its stages."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    return result, max(stage.numTasks for stage in stages if stage)


def test_box_scores_are_read_back_without_a_task_per_league(spark, make_tables):
    data_dir = make_tables(
        box_rows=[make_box_row("al", league_id=league) for league in LEAGUES]
    )
    rows, max_tasks = measure_max_stage_tasks(
        spark, lambda: box_csv_export(spark, data_dir).collect()
    )
    assert sorted((row.league_id, row.line_no) for row in rows) == [
        (n, 1) for n in LEAGUES
    ]
    assert max_tasks < len(LEAGUES)


def test_named_files_are_read_back_without_a_task_per_file(
    spark, frame, layouts, tmp_path
):
    fetches_df = frame(
        "stored_pages",
        *(make_kicker_page("Al", league_id=league) for league in LEAGUES)
    )
    jobs = [bypos_job(layouts)]
    out_dir = str(tmp_path)
    files, max_tasks = measure_max_stage_tasks(
        spark, lambda: export_weeks(fetches_df, jobs, out_dir, {}).collect()
    )
    assert sorted((file.league_id, len(file.records)) for file in files) == [
        (n, 1) for n in LEAGUES
    ]
    assert max_tasks < len(LEAGUES)
