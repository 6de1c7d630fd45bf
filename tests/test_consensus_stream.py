"""Test that incremental consensus updates avoid an extra shuffle of the stored forecasts."""

from tests.support.compare import assert_rows
from tests.support.inputs import make_forecast
from tests.support.writes import capture_write_plans
from yardbook.streaming.forecasts import Consensus


def test_micro_batch_preserves_unaffected_players(
    spark, frame, clubs, tmp_path, monkeypatch, set_conf
):
    plans = capture_write_plans(monkeypatch, set_conf)
    job = Consensus(spark, str(tmp_path), clubs)
    first_batch = [
        make_forecast("grid", "Al", 1),
        make_forecast("grid", "Bo", 2),
        make_forecast("grid", "Cy", 3, league_id=2),
    ]
    for batch in (first_batch, [make_forecast("paged", "Al", 9)]):
        job.apply(job.prepare(frame("forecast_rows", *batch)))
    consensus_df = job.result.read().select("name_key", "site_count", "fpt_mean")
    assert_rows(consensus_df, [("al", 2, 5.0), ("bo", 1, 2.0), ("cy", 1, 3.0)])
    assert plans and not any(
        "SortMergeJoin" in plan or "ExistingRDD" in plan for plan in plans
    )
