"""Check that jobs expressible in SQL return exactly the rows of their reference query."""

import pytest

from tests.support.compare import assert_matches_sql
from yardbook.plans.crawl import audit, manifest
from yardbook.plans.forecasts import (
    accuracy,
    agreement,
    consensus,
    identity,
    quality,
    revisions,
)
from yardbook.plans.results import players, records, teams

ORDERED_JOBS = [
    audit.page_change_history,
    records.box_csv_export,
    players.player_season_totals,
    players.rolling_player_form,
    players.player_team_stints,
    revisions.forecast_revision_history,
]
JOBS = [
    *ORDERED_JOBS,
    manifest.page_manifest,
    manifest.crawl_coverage,
    manifest.output_file_names,
    audit.page_scan,
    audit.url_context_audit,
    records.box_stat_corrections,
    records.natural_outer_merge,
    teams.points_allowed_by_position,
    quality.team_lookup,
    quality.scrape_schedule_check,
    quality.forecast_quality_report,
    consensus.consensus_projections,
    consensus.weekly_position_ranks,
    agreement.site_agreement,
    accuracy.pregame_forecasts,
    accuracy.site_accuracy,
    identity.player_id_matching,
]


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_matches_sql(job, spark, data_dir)


@pytest.mark.parametrize("job", ORDERED_JOBS)
def test_splitting_large_groups_preserves_results(spark, small_dir, split_groups, job):
    assert_matches_sql(job, spark, small_dir)
